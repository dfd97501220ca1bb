"""Loads of whole entities against a plain sequential model, and what each load leaves stored."""

import csv
import datetime as dt
import io
import shutil

import pytest
from pyspark.sql import functions as F

from tests import model
from tidemark.plans import claims, finance, members
from tidemark.plans.runlog import fold
from tidemark.sources import tables
from tidemark.sources.landing import land_csv, landed_records
from tidemark.spec import CLAIM, MEMBER
from tidemark.streaming.claims import start_claim_stream
from tidemark.streaming.sources import read_table_stream
from tests.test_loader_recovery import AT, feed, ids, new_loader

HEADER = "MemberID,FullName,BirthDate,PlanCode,CoverageFrom,CoverageTo,SourceSystem"


def rows(df):
    return [{k: bytes(v) if isinstance(v, bytearray) else v for k, v in r.asDict().items()} for r in df.collect()]


def by_key(found, surrogate):
    return {r["AlternateKey"]: {k: v for k, v in r.items() if k != surrogate} for r in found}


def plainly_landed(content):
    """A roster file read by Python's own CSV reader; None if it is refused."""
    if content is None:
        return None
    header, *records = list(csv.reader(io.StringIO(content, newline=""), strict=True)) or [[]]
    if any(header.count(c) != 1 for c in MEMBER.text_columns) or any(len(r) != len(header) for r in records):
        return None
    records = [{c: r[header.index(c)] or None for c in MEMBER.text_columns} for r in records]
    return None if any(len(r[c] or "") > w for r in records for c, w in MEMBER.widths.items()) else records


def member_rows(spark, base):
    files = rows(tables.read_csv_files(spark, base, MEMBER))
    landed = {f["file_id"]: plainly_landed(f["content"]) for f in files}
    records = [{"file_id": i, "LoadDate": f["run_at"], **r} for f in files for i in [f["file_id"]] for r in landed[i] or []]
    return records, [{**f, "byte_size": None if landed[f["file_id"]] is None else 1} for f in files]


def test_awkward_csv_files_land_whole_or_not_at_all(spark):
    # Rosters made up for the test.
    long_quotes = '"' + '""' * 40 + '"'
    files = {
        1: f'{HEADER}\r\nM1,"Ada ""A"", of\nOslo",2000-01-01," ","",,S\r\n,,,,,,\r\n',
        2: "﻿Notes,SourceSystem,CoverageTo,CoverageFrom,PlanCode,BirthDate,FullName,MemberID\nx,s,t,f,p,b,n,M2",
        3: f"{HEADER}\nM3,{long_quotes},,,,,\nM3,a,,,,",
        4: HEADER,
        5: "",
        6: None,
        7: f'{HEADER}\nM7,a"b"c,,,,,',
        8: f'{HEADER}\nM8,"never closed,,,,,\n',
        9: f"{HEADER},FullName\nM9,a,,,,,,b",
        10: f"{HEADER}\nM10,{long_quotes},,,,,",
        11: f"{HEADER}\n{'M' * 21},a,,,,,",
    }
    given = spark.createDataFrame([(i, AT, c) for i, c in files.items()], "file_id bigint, run_at timestamp_ntz, content string")
    landed = land_csv(given, MEMBER)
    reasons = {r["file_id"]: r["reason"] for r in landed.select("file_id", "reason").collect()}
    assert reasons == {1: None, 2: None, 3: "fields", 4: None, 5: "header", 6: "absent", 7: "quotes", 8: "quotes", 9: "header", 10: None, 11: "width"}
    got = {(r["file_id"], r["MemberID"]): r for r in landed_records(landed, MEMBER).collect()}
    assert set(got) == {(1, "M1"), (1, None), (2, "M2"), (10, "M10")}
    assert got[1, "M1"]["FullName"] == 'Ada "A", of\nOslo' and got[1, "M1"]["PlanCode"] == " "
    assert got[1, "M1"]["CoverageFrom"] is None and got[10, "M10"]["FullName"] == '"' * 40


def test_a_load_stores_only_what_it_changes_until_a_merge_pays(spark, tmp_path):
    loader = new_loader(spark, tmp_path / "store")
    first = feed(spark, *[(1, f"A{i}", "M1") for i in range(20)])
    one = feed(spark, (2, "A3", "M2"), (2, "A4", "M1"))
    many = feed(spark, *[(3, f"A{i}", "M3") for i in range(12)])
    for rows_of_run in (first, one, many):
        runs = rows_of_run.select("file_id", F.col("LoadDate").alias("run_at"), F.lit(True).alias("present")).distinct()
        loader.apply(rows_of_run, runs, batch_by="day")
    _, loaded, changed, merged = loader.commits()
    assert [(c["changed"], c["rows_written"], c["compacted"]) for c in (loaded, changed, merged)] == [(20, 20, False), (1, 21, True), (12, 12, False)]
    assert changed["since"] == loaded["read_to"] < merged["read_to"]
    # Each commit's own warehouse stays readable.
    assert loader.warehouse(loaded).filter("MemberID = 'M2'").isEmpty()
    assert ids(loader.warehouse(changed).filter("MemberID = 'M2'")) == ["A3"]
    assert {r[0]: r[1] for r in loader.warehouse().groupBy("MemberID").count().collect()} == {"M1": 8, "M3": 12}


def test_weeks_loaded_in_one_commit_stay_readable_one_by_one(spark, tmp_path):
    # Claims made up for the test, one file a week.
    loader = new_loader(spark, tmp_path / "store")
    weekly = feed(spark, (1, "A1", "M1"), (1, "A2", "M1"), (2, "A1", "M2"), (3, "B1", "M3"), (4, "B1", "M3"))
    at = F.lit(AT) + F.make_dt_interval(F.col("file_id").cast("int") * 7)
    runs = weekly.select("file_id", at.cast("timestamp_ntz").alias("run_at"), F.lit(True).alias("present")).distinct()
    assert len(loader.apply(weekly, runs, batch_by="week", batches_per_commit=4)) == 1
    weeks = loader.batch_states()
    assert [(w["changed"], w["warehouse_rows"]) for w in weeks] == [(2, 2), (1, 2), (1, 3), (0, 3)]
    seen = [{r["ClaimID"]: r["MemberID"] for r in loader.warehouse(w).collect()} for w in weeks]
    assert seen == [{"A1": "M1", "A2": "M1"}, {"A1": "M2", "A2": "M1"}] + 2 * [{"A1": "M2", "A2": "M1", "B1": "M3"}]
    keys = {(r["ClaimID"], r["ClaimSK"]) for w in weeks for r in loader.warehouse(w).collect()}
    assert sorted(number for _, number in keys) == [1, 2, 3]


def test_a_run_later_than_its_landing_time_keeps_its_rows(spark, tmp_path):
    loader = new_loader(spark, tmp_path / "store")
    rows_of_run = feed(spark, (1, "A1", "M1"))
    runs = spark.createDataFrame([(1, AT + dt.timedelta(days=2), True)], "file_id bigint, run_at timestamp_ntz, present boolean")
    loader.apply(rows_of_run, runs, batch_by="day")
    assert ids(loader.warehouse()) == ["A1"]


def test_a_stream_that_lost_its_progress_loses_no_file(spark, tmp_path):
    table = str(tmp_path / "claim_feed.parquet")
    loader = new_loader(spark, tmp_path / "store")

    def load():
        records = read_table_stream(spark, str(tmp_path), "claim_feed", tables.feed_schema(CLAIM))
        start_claim_stream(records, loader, str(tmp_path / "progress")).awaitTermination()

    feed(spark, (1, "A1", "M1")).write.parquet(table)
    load()
    shutil.rmtree(tmp_path / "progress")
    feed(spark, (2, "A2", "M2")).write.mode("append").parquet(table)
    load()
    assert ids(loader.warehouse()) == ["A1", "A2"]
    assert loader.committed_files().count() == 2


def test_claims_are_held_against_open_ended_coverage(spark):
    day = dt.date
    held = [("M1", day(2024, 1, 1), day(2024, 1, 31)), ("M2", None, day(2024, 1, 31)), ("M3", None, None)]
    known = spark.createDataFrame(held, "MemberID string, CoverageFrom date, CoverageTo date")
    served = [
        (1, "M1", day(2024, 1, 1)), (2, "M1", day(2024, 1, 31)), (3, "M1", day(2024, 2, 1)), (4, "M1", day(2023, 12, 31)), (5, "M1", None),
        (6, "M2", day(1990, 1, 1)), (7, "M2", day(2024, 2, 1)), (8, "M3", day(2024, 2, 1)), (9, "m1", day(2024, 1, 2)), (10, "M9", None),
    ]
    stored = spark.createDataFrame([(i, f"C{i}", m, d, None) for i, m, d in served], "ClaimSK long, ClaimID string, MemberID string, ServiceFromDate date, PaidAmount decimal(18,2)")
    got = {r["ClaimSK"]: r["problem"] for r in members.without_coverage(stored, known).collect()}
    assert got == {3: "not_covered", 4: "not_covered", 7: "not_covered", 9: "unknown_member", 10: "unknown_member"}


def test_last_running_total_of_a_month_is_its_total(spark, data_root):
    cells = finance.claims_payment_triangle(spark, f"{data_root}/sf0.01").collect()
    for month in {c["service_month"] for c in cells}:
        lags = sorted((c for c in cells if c["service_month"] == month), key=lambda c: c["lag_months"])
        assert lags[-1]["paid_to_date"] == sum(c["paid"] for c in lags)
