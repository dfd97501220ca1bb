"""Run status and daily run windows maintained from the stream of run-log calls.

Both views keep their state in Spark's state store, checkpointed in a shared
folder, so they survive restarts. No call is dropped for lateness: the
aggregations have no watermark, and a call that arrives late simply updates
the state of its run or day. Copies of a call (same ``event_id``) are
harmless to the status view, which only keeps the first start and the
greatest end; the daily counts drop copies with a streaming de-duplication on
``event_id``.

Without a watermark that state holds every run and call id ever seen, so the
queries keep it in RocksDB (local disk, checkpointed) rather than on the heap,
unless the session chose another state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import prefer_rocksdb_state, scratch_dir
from tidemark.sources import tables
from tidemark.sources.store import SnapshotStore
from tidemark.streaming.sources import read_table_stream


def _is_start():
    return F.col("event_type") == "start"


def _is_end():
    return F.col("event_type") == "end"


def status_state(calls: DataFrame) -> DataFrame:
    """Streaming per-run state: first start and greatest end so far."""
    end = F.struct("event_time", "Status")
    return calls.groupBy("PipelineID").agg(
        F.min_by(F.when(_is_start(), F.col("event_time")), F.when(_is_start(), F.col("event_id"))).alias("StartTime"),
        F.max_by(F.when(_is_end(), end), F.when(_is_end(), F.struct("event_time", "event_id"))).alias("_end"),
    )


def status_view(state: DataFrame) -> DataFrame:
    """Current status of every started run from the per-run state."""
    ended = F.col("_end").isNotNull()
    return state.filter(F.col("StartTime").isNotNull()).select(
        "PipelineID",
        "StartTime",
        F.col("_end.event_time").alias("EndTime"),
        F.when(ended, F.col("_end.Status")).otherwise(F.lit("Running")).alias("Status"),
        F.timestamp_diff("SECOND", F.col("StartTime"), F.col("_end.event_time")).cast("long").alias("DurationSec"),
    )


def daily_counts(calls: DataFrame) -> DataFrame:
    """Streaming per-day call counts over de-duplicated calls."""
    unique = calls.dropDuplicates(["event_id"])
    return unique.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_if(_is_start()).alias("starts"),
        F.count_if(_is_end() & (F.col("Status") == "Succeeded")).alias("succeeded_ends"),
        F.count_if(_is_end() & (F.col("Status") == "Failed")).alias("failed_ends"),
    )


def daily_runs(calls: DataFrame) -> DataFrame:
    """Streaming per-day distinct runs (exact: de-duplicate (day, run), then count)."""
    pairs = calls.select(F.to_date("event_time").alias("day"), "PipelineID").dropDuplicates(["day", "PipelineID"])
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("distinct_runs"))


def materialise(stream: DataFrame, root: str, name: str) -> None:
    """Run ``stream`` (complete mode) over what is available; keep each result as a snapshot."""
    store = SnapshotStore(stream.sparkSession, root)
    prefer_rocksdb_state(stream.sparkSession)

    def write(df: DataFrame, batch_id: int) -> None:
        store.write_snapshot(df, "views", name, batch_id + 1)

    q = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    store = SnapshotStore(spark, root)
    run = store.latest_run("views", name)
    if run is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store.snapshot_path("views", name, run))


def run_events_stream_status(spark: SparkSession, base: str) -> DataFrame:
    """Current status of every run, maintained from the stream of run-log calls."""
    root = scratch_dir(spark, "run-status")
    calls = read_table_stream(spark, base, "run_events", tables.RUN_EVENTS_SCHEMA)
    state = status_state(calls)
    materialise(state, root, "run_state")
    return status_view(latest(spark, root, "run_state", state.schema))


def run_events_stream_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day: start calls, successful and failed end calls, and distinct runs, from the stream."""
    root = scratch_dir(spark, "run-daily")
    calls = read_table_stream(spark, base, "run_events", tables.RUN_EVENTS_SCHEMA)
    counts, runs = daily_counts(calls), daily_runs(calls)
    materialise(counts, root, "daily_counts")
    materialise(runs, root, "daily_runs")
    c = latest(spark, root, "daily_counts", counts.schema)
    r = latest(spark, root, "daily_runs", runs.schema)
    return c.join(r, "day", "full").select(
        "day",
        F.coalesce("starts", F.lit(0)).cast("long").alias("starts"),
        F.coalesce("succeeded_ends", F.lit(0)).cast("long").alias("succeeded_ends"),
        F.coalesce("failed_ends", F.lit(0)).cast("long").alias("failed_ends"),
        F.coalesce("distinct_runs", F.lit(0)).cast("long").alias("distinct_runs"),
    )
