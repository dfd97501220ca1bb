"""Loads that stop, split files, folder tables and time zones, on a few claims made up for the test."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tidemark.functions.casting import safe_date, safe_decimal
from tidemark.functions.times import wall_time
from tidemark.plans.loader import EntityLoader
from tidemark.sources.landing import land_csv, landing_runs
from tidemark.sources.store import SnapshotStore
from tidemark.sources.tables import feed_schema
from tidemark.spec import CLAIM, MEMBER
from tidemark.streaming.claims import start_claim_stream
from tidemark.streaming.sources import read_table_stream

AT = dt.datetime(2024, 1, 5, 3, 0, 0)


def feed(spark, *claims):
    """Rows of (file, claim, member); a file lands an hour after the one before it."""
    schema = feed_schema(CLAIM)
    rows = []
    for file_id, claim, member in claims:
        given = {"file_id": file_id, "ClaimID": claim, "MemberID": member, "ProviderID": "P1", "PaidAmount": "1.00"}
        given["LoadDate"] = AT + dt.timedelta(hours=file_id)
        rows.append(tuple(given.get(name) for name in schema.names))
    return spark.createDataFrame(rows, schema)


def new_loader(spark, folder):
    loader = EntityLoader(spark, SnapshotStore(spark, str(folder)), CLAIM)
    loader.seed(spark.createDataFrame([], CLAIM.dw_schema()), spark.createDataFrame([], CLAIM.hold_schema()))
    return loader


def ids(frame):
    return sorted(r["ClaimID"] for r in frame.select("ClaimID").collect())


def test_a_stream_reads_a_folder_table_and_refuses_a_split_file(spark, tmp_path):
    table = str(tmp_path / "claim_feed.parquet")
    loader = new_loader(spark, tmp_path / "store")

    def load():
        records = read_table_stream(spark, str(tmp_path), "claim_feed", feed_schema(CLAIM))
        start_claim_stream(records, loader, str(tmp_path / "progress")).awaitTermination()

    feed(spark, (1, "A1", "M1"), (2, "A2", "M2")).repartition(2).write.parquet(table)
    load()
    assert ids(loader.warehouse()) == ["A1", "A2"]
    time.sleep(1.1)
    feed(spark, (1, "A3", "M3")).write.mode("append").parquet(table)
    with pytest.raises(Exception, match="already loaded"):
        load()
    assert ids(loader.warehouse()) == ["A1", "A2"]


def test_wall_times_do_not_depend_on_the_process_time_zone(spark):
    zone = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        assert spark.range(1).select(wall_time(AT).cast("string")).first()[0] == "2024-01-05 03:00:00"
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()


def test_text_that_ends_in_a_line_break_is_no_date_or_amount(spark):
    texts = spark.createDataFrame([("2024-01-15\n", "12.5\n"), ("20240115\r", "1\r")], "d string, a string")
    assert texts.where(safe_date("d").isNotNull() | safe_decimal("a").isNotNull()).count() == 0
    assert spark.range(1).select(safe_date(F.lit("1/5/2024"))).first()[0] == dt.date(2024, 1, 5)


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_the_text_of_files_is_not_shuffled_to_find_the_new_ones(spark, tmp_path):
    loader = EntityLoader(spark, SnapshotStore(spark, str(tmp_path / "store")), MEMBER)
    loader.seed(spark.createDataFrame([], MEMBER.dw_schema()), spark.createDataFrame([], MEMBER.hold_schema()))
    files = spark.createDataFrame([(1, AT, "MemberID\n"), (2, AT, None)], "file_id bigint, run_at timestamp_ntz, content string")
    new = loader._pending(landing_runs(land_csv(files, MEMBER)))
    assert {r["file_id"] for r in new.collect()} == {1, 2}
    assert "hashpartitioning" not in plan_of(new)
