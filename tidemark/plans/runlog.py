"""The run log: append-only start and end calls, folded into one row per run on read.

A run is written twice: a start call when it begins and an end call with its
status, row count and error details when it finishes. Calls are appended and
never updated in place, so retries, late deliveries and repeated deliveries
are all safe. Folding rules:

* a run is a ``PipelineID`` with a start call (if a run has several starts,
  the one with the smallest ``event_id`` names it);
* its final end is the end call with the greatest ``(event_time, event_id)``;
  ends of runs that never started are ignored;
* without an end the run is ``Running`` with no end time.

Copies of one call share an ``event_id``. The fold only uses ``min_by`` and
``max_by``, which copies cannot change, so it needs no de-duplication shuffle.
Counting reports de-duplicate on ``event_id`` first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.times import wall_time
from tidemark.sources import tables

# Reference time for how long a never-ended run has been open.
STUCK_AS_OF = dt.datetime(2024, 1, 1, 0, 0, 0)

FOLDED_COLUMNS = [
    "PipelineID",
    "PipelineName",
    "GroupName",
    "StartTime",
    "EndTime",
    "Status",
    "RowsProcessed",
    "ErrorActivity",
    "ErrorMessage",
]


def fold(events: DataFrame) -> DataFrame:
    """One row per started run, with its final end applied."""
    is_start = F.col("event_type") == "start"
    is_end = F.col("event_type") == "end"
    start = F.struct("event_time", "PipelineName", "GroupName")
    end = F.struct("event_time", "Status", "RowsProcessed", "ErrorActivity", "ErrorMessage")
    per_run = events.groupBy("PipelineID").agg(
        F.min_by(F.when(is_start, start), F.when(is_start, F.col("event_id"))).alias("_start"),
        F.max_by(F.when(is_end, end), F.when(is_end, F.struct("event_time", "event_id"))).alias("_end"),
    )
    ended = F.col("_end").isNotNull()
    return per_run.filter(F.col("_start").isNotNull()).select(
        "PipelineID",
        F.col("_start.PipelineName").alias("PipelineName"),
        F.col("_start.GroupName").alias("GroupName"),
        F.col("_start.event_time").alias("StartTime"),
        F.col("_end.event_time").alias("EndTime"),
        F.when(ended, F.col("_end.Status")).otherwise(F.lit("Running")).alias("Status"),
        F.col("_end.RowsProcessed").alias("RowsProcessed"),
        F.col("_end.ErrorActivity").alias("ErrorActivity"),
        F.col("_end.ErrorMessage").alias("ErrorMessage"),
    )


def duration_seconds(start: str = "StartTime", end: str = "EndTime"):
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def recent(folded: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` runs with the greatest ``PipelineID`` (a top-k, not a full sort)."""
    return (
        folded.orderBy(F.desc("PipelineID"))
        .limit(n)
        .select(
            "PipelineID",
            "Status",
            "ErrorActivity",
            "StartTime",
            "EndTime",
            duration_seconds().cast("long").alias("DurationSec"),
        )
    )


def daily(folded: DataFrame) -> DataFrame:
    d = duration_seconds()
    return folded.groupBy(F.to_date("StartTime").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("Status") == "Succeeded").alias("succeeded"),
        F.count_if(F.col("Status") == "Failed").alias("failed"),
        F.count_if(F.col("Status") == "Running").alias("running"),
        F.avg(d).cast("double").alias("avg_duration_sec"),
        F.max(d).cast("long").alias("max_duration_sec"),
    )


def failed(folded: DataFrame) -> DataFrame:
    return folded.filter(F.col("Status") == "Failed").select(
        "PipelineID",
        "StartTime",
        "EndTime",
        "ErrorActivity",
        "ErrorMessage",
        F.length("ErrorMessage").cast("int").alias("message_chars"),
    )


def stuck(events: DataFrame, as_of=STUCK_AS_OF) -> DataFrame:
    """Runs with a start call and no end call, and how many whole hours they have been open."""
    is_start = F.col("event_type") == "start"
    start = F.struct("event_time", "PipelineName", "GroupName")
    per_run = events.groupBy("PipelineID").agg(
        F.min_by(F.when(is_start, start), F.when(is_start, F.col("event_id"))).alias("_start"),
        F.count_if(F.col("event_type") == "end").alias("_ends"),
    )
    open_seconds = F.timestamp_diff("SECOND", F.col("_start.event_time"), wall_time(as_of))
    return per_run.filter(F.col("_start").isNotNull() & (F.col("_ends") == 0)).select(
        "PipelineID",
        F.col("_start.PipelineName").alias("PipelineName"),
        F.col("_start.GroupName").alias("GroupName"),
        F.col("_start.event_time").alias("StartTime"),
        F.floor(open_seconds / 3600).cast("long").alias("open_hours"),
    )


def anomalies(events: DataFrame) -> DataFrame:
    """End calls for runs that never started, and runs ended more than once."""
    e = events.dropDuplicates(["event_id"])
    is_end = F.col("event_type") == "end"
    order = F.struct("event_time", "event_id")
    per_run = e.groupBy("PipelineID").agg(
        F.count_if(F.col("event_type") == "start").alias("_starts"),
        F.count_if(is_end).alias("ends"),
        F.min_by(F.when(is_end, F.col("Status")), F.when(is_end, order)).alias("first_status"),
        F.max_by(F.when(is_end, F.col("Status")), F.when(is_end, order)).alias("last_status"),
    )
    kind = F.when((F.col("_starts") == 0) & (F.col("ends") > 0), "orphan_end").when(
        F.col("ends") >= 2, "ended_again"
    )
    return per_run.withColumn("anomaly", kind).filter(F.col("anomaly").isNotNull()).select(
        "PipelineID", "anomaly", F.col("ends").cast("long"), "first_status", "last_status"
    )


def lineage(warehouse: DataFrame, folded: DataFrame) -> DataFrame:
    """Warehouse rows per run that last wrote them, with that run's folded status."""
    per_run = warehouse.groupBy("PipelineID").agg(
        F.count(F.lit(1)).alias("rows"), F.max("LastUpdatedDate").alias("last_updated")
    )
    status = folded.select("PipelineID", F.col("Status").alias("run_status"))
    return per_run.join(status, "PipelineID", "left").select("PipelineID", "rows", "run_status", "last_updated")


# ----- run log records written by the loader --------------------------------
RUN_EVENT_FIELDS = [
    ("event_id", T.LongType()),
    ("PipelineID", T.LongType()),
    ("event_type", T.StringType()),
    ("event_time", T.TimestampNTZType()),
    ("PipelineName", T.StringType()),
    ("GroupName", T.StringType()),
    ("Status", T.StringType()),
    ("RowsProcessed", T.LongType()),
    ("ErrorActivity", T.StringType()),
    ("ErrorMessage", T.StringType()),
]
RUN_EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RUN_EVENT_FIELDS])


# ----- jobs over a folder of tables ----------------------------------------
def run_log_fold(spark: SparkSession, base: str) -> DataFrame:
    """The run log, one row per run, folded from its start and end calls."""
    return fold(tables.read_run_events(spark, base))


def recent_runs(spark: SparkSession, base: str) -> DataFrame:
    """The five latest runs with status, failing activity, times and duration."""
    return recent(fold(tables.read_run_events(spark, base)))


def run_history_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per start date: runs, outcomes and durations."""
    return daily(fold(tables.read_run_events(spark, base)))


def failed_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose final status is Failed, with the full error message."""
    return failed(fold(tables.read_run_events(spark, base)))


def stuck_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs that started and never ended."""
    return stuck(tables.read_run_events(spark, base))


def run_log_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Orphan end calls and runs ended more than once."""
    return anomalies(tables.read_run_events(spark, base))


def warehouse_run_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse rows grouped by the run that last wrote them, with its logged status."""
    return lineage(tables.read_warehouse(spark, base), fold(tables.read_run_events(spark, base)))


# ----- reference SQL (DuckDB, tables as views by name) ------------------------
_FOLD_CTE = """
WITH e AS (SELECT DISTINCT * FROM run_events),
starts AS (
  SELECT *, row_number() OVER (PARTITION BY PipelineID ORDER BY event_id) AS rn
  FROM e WHERE event_type = 'start'),
ends AS (
  SELECT *, row_number() OVER (PARTITION BY PipelineID ORDER BY event_time DESC, event_id DESC) AS rn
  FROM e WHERE event_type = 'end'),
folded AS (
  SELECT s.PipelineID, s.PipelineName, s.GroupName, s.event_time AS StartTime,
         x.event_time AS EndTime, CASE WHEN x.PipelineID IS NULL THEN 'Running' ELSE x.Status END AS Status,
         x.RowsProcessed, x.ErrorActivity, x.ErrorMessage
  FROM starts s LEFT JOIN ends x ON x.PipelineID = s.PipelineID AND x.rn = 1
  WHERE s.rn = 1)
"""

FOLDED_RUN_LOG_SQL = _FOLD_CTE + "SELECT * FROM folded"

RECENT_RUNS_SQL = (
    _FOLD_CTE
    + """SELECT PipelineID, Status, ErrorActivity, StartTime, EndTime,
       CAST(date_diff('second', StartTime, EndTime) AS BIGINT) AS DurationSec
FROM folded ORDER BY PipelineID DESC LIMIT 5"""
)

DAILY_RUN_HISTORY_SQL = (
    _FOLD_CTE
    + """SELECT CAST(StartTime AS DATE) AS run_date, count(*) AS runs,
       count(*) FILTER (WHERE Status = 'Succeeded') AS succeeded,
       count(*) FILTER (WHERE Status = 'Failed') AS failed,
       count(*) FILTER (WHERE Status = 'Running') AS running,
       avg(date_diff('second', StartTime, EndTime)) AS avg_duration_sec,
       CAST(max(date_diff('second', StartTime, EndTime)) AS BIGINT) AS max_duration_sec
FROM folded GROUP BY 1"""
)

FAILED_RUNS_SQL = (
    _FOLD_CTE
    + """SELECT PipelineID, StartTime, EndTime, ErrorActivity, ErrorMessage,
       CAST(length(ErrorMessage) AS INTEGER) AS message_chars
FROM folded WHERE Status = 'Failed'"""
)

STUCK_RUNS_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
s AS (SELECT *, row_number() OVER (PARTITION BY PipelineID ORDER BY event_id) AS rn FROM e WHERE event_type = 'start')
SELECT PipelineID, PipelineName, GroupName, event_time AS StartTime,
       CAST(floor(date_diff('second', event_time, TIMESTAMP '2024-01-01 00:00:00') / 3600) AS BIGINT) AS open_hours
FROM s WHERE rn = 1 AND PipelineID NOT IN (SELECT PipelineID FROM e WHERE event_type = 'end')
"""

RUN_LOG_ANOMALIES_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
ends AS (SELECT *, row_number() OVER (PARTITION BY PipelineID ORDER BY event_time, event_id) AS a,
                row_number() OVER (PARTITION BY PipelineID ORDER BY event_time DESC, event_id DESC) AS z
         FROM e WHERE event_type = 'end'),
per AS (SELECT PipelineID, count(*) AS ends,
               max(CASE WHEN a = 1 THEN Status END) AS first_status,
               max(CASE WHEN z = 1 THEN Status END) AS last_status
        FROM ends GROUP BY PipelineID)
SELECT PipelineID,
       CASE WHEN PipelineID NOT IN (SELECT PipelineID FROM e WHERE event_type = 'start') THEN 'orphan_end'
            ELSE 'ended_again' END AS anomaly,
       ends, first_status, last_status
FROM per
WHERE PipelineID NOT IN (SELECT PipelineID FROM e WHERE event_type = 'start') OR ends >= 2
"""

WAREHOUSE_RUN_LINEAGE_SQL = (
    _FOLD_CTE
    + """SELECT w.PipelineID, count(*) AS rows, any_value(f.Status) AS run_status, max(w.LastUpdatedDate) AS last_updated
FROM claim_warehouse w LEFT JOIN folded f ON f.PipelineID = w.PipelineID
GROUP BY w.PipelineID"""
)
