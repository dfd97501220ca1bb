"""Typing, keys, fingerprints and the single-run phases on small rows built here.

All claim rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import model
from tidemark.functions import alternate_key, null_safe_hash, row_hash, safe_date, safe_decimal
from tidemark.operators.checks import added_unique_violations, null_counts, unique_violations, width_violations
from tidemark.operators.extract import extract
from tidemark.operators.load import classify, load_conflicts
from tidemark.operators.numbering import dense_number, key_prefix_bucket, running_total
from tidemark.operators.stage import quarantine, stage
from tidemark.spec import CLAIM

DATE_CASES = {
    "2024-01-15": dt.date(2024, 1, 15),
    " 2024-01-15 ": dt.date(2024, 1, 15),
    "20240115": dt.date(2024, 1, 15),
    "01/15/2024": dt.date(2024, 1, 15),
    "1/5/2024": dt.date(2024, 1, 5),
    "2024/01/15": dt.date(2024, 1, 15),
    "2024-01-15 10:00:00": dt.date(2024, 1, 15),
    "2024-01-15 junk": None,
    "2024-02-30": None,
    "": None,
    "2024": None,
    "not-a-date": None,
    "2024-1-15": None,
}
AMOUNT_CASES = {
    "12.345": Decimal("12.35"),
    "-12.345": Decimal("-12.35"),
    "150": Decimal("150.00"),
    " 150.000": Decimal("150.00"),
    "+5": Decimal("5.00"),
    "5.": Decimal("5.00"),
    ".5": Decimal("0.50"),
    "1e3": None,
    "$5": None,
    "$12.00": None,
    "1,000.00": None,
    "": None,
    "N/A": None,
    "12345678901234567": None,
    "1234567890123456.99": Decimal("1234567890123456.99"),
}


def test_safe_date_table(spark):
    df = spark.createDataFrame([(k,) for k in DATE_CASES], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", safe_date("s").alias("d")).collect()}
    assert got == DATE_CASES


def test_safe_decimal_table(spark):
    df = spark.createDataFrame([(k,) for k in AMOUNT_CASES], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", safe_decimal("s").alias("d")).collect()}
    assert got == AMOUNT_CASES


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789./- +-:e$,", max_size=22), min_size=1, max_size=30))
def test_typing_matches_the_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", safe_date("s").alias("d"), safe_decimal("s").alias("a")).collect()
    for r in rows:
        assert r["d"] == model.parse_date(r["s"]), r["s"]
        assert r["a"] == model.parse_amount(r["s"]), r["s"]


def _layout_text(layout, y, m, d, hh, mi, ss):
    if layout == 0:
        return f"{y:04d}-{m:02d}-{d:02d}"
    if layout == 1:
        return f"{y:04d}{m:02d}{d:02d}"
    if layout == 2:
        return f"{m}/{d}/{y:04d}"
    if layout == 3:
        return f"{y:04d}/{m:02d}/{d:02d}"
    return f"{y:04d}-{m:02d}-{d:02d} {hh:02d}:{mi:02d}:{ss:02d}"


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 4),
            st.integers(1, 9999),
            st.integers(0, 13),
            st.integers(0, 32),
            st.integers(0, 25),
            st.integers(0, 61),
            st.integers(0, 61),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_dates_in_every_layout_match_the_model(spark, parts):
    texts = [_layout_text(*p) for p in parts]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", safe_date("s").alias("d")).collect():
        assert r["d"] == model.parse_date(r["s"]), r["s"]


def test_key_hash_is_utf16le_and_exact(spark):
    df = spark.createDataFrame([("C001",), ("c001",), ("C001 ",)], "id string")
    keys = [bytes(r[0]).hex() for r in df.select(alternate_key(F.lit("CSV-IMPORT"), "id")).collect()]
    assert keys[0] == "7dacc6e3de73932f1512b581836cd5976105a9ab8f74a840a3e6dc49ac2e1a32"
    assert len(set(keys)) == 3


def _claims(spark, rows):
    cols = ["ClaimID", "MemberID", "ProviderID", "ServiceFromDate", "ServiceToDate", "PaidAmount",
            "BilledAmount", "ClaimStatus", "AdjudicationDate", "SourceSystem"]
    data = [tuple(r.get(c) for c in cols) + (dt.datetime(2025, 1, 1),) for r in rows]
    return spark.createDataFrame(data, CLAIM.src_schema())


BASE = dict(ClaimID="C1", MemberID="M1", ProviderID="P1", ServiceFromDate="2024-01-15",
            ServiceToDate="2024-01-16", PaidAmount="10", BilledAmount=None, ClaimStatus="PAID",
            AdjudicationDate="2024-02-01", SourceSystem="FILE")


def _typed(spark, rows):
    raw = extract(_claims(spark, rows), CLAIM)
    return raw.drop("_rows", "_conflict")


def test_default_hash_misses_a_null_moving_between_columns(spark):
    a = _typed(spark, [BASE])
    b = _typed(spark, [dict(BASE, PaidAmount=None, BilledAmount="10")])
    cols = CLAIM.hash_columns
    ha, hb = (df.select(row_hash(cols)).first()[0] for df in (a, b))
    sa, sb = (df.select(null_safe_hash(cols)).first()[0] for df in (a, b))
    assert ha == hb
    assert sa != sb


def test_null_safe_hash_ignores_separator_tricks(spark):
    df = spark.createDataFrame([("a~b", "c"), ("a", "b~c"), ("", None), (None, "")], "x string, y string")
    hashes = [bytes(r[0]) for r in df.select(null_safe_hash(["x", "y"])).collect()]
    assert len(set(hashes)) == 4
    assert all(len(h) == 16 for h in hashes)


def test_conflicting_rows_are_flagged_and_repeats_collapse(spark):
    rows = [BASE, dict(BASE, PaidAmount="10.00"), dict(BASE, ClaimID="C2"), dict(BASE, ClaimID="C2", MemberID="M9")]
    raw = extract(_claims(spark, rows), CLAIM)
    got = {(r["ClaimID"], r["_conflict"]) for r in raw.collect()}
    assert got == {("C1", False), ("C2", True)}
    assert raw.filter("ClaimID = 'C1'").first()["_rows"] == 2


def _dw_from(spark, raw, run_id=1, run_ts=dt.datetime(2025, 1, 1)):
    stg = stage(raw, spark.createDataFrame([], CLAIM.hold_schema()), CLAIM, run_id, run_ts)
    from tidemark.operators.load import merge_scd1

    return merge_scd1(spark.createDataFrame([], CLAIM.dw_schema()), classify(stg, spark.createDataFrame([], CLAIM.dw_schema()), CLAIM), CLAIM, run_id, run_ts, 0)


def test_change_to_null_is_an_update_that_stores_null(spark):
    raw1 = _typed(spark, [BASE]).select(*CLAIM.core_columns, "LoadDate")
    dw = _dw_from(spark, raw1)
    raw2 = _typed(spark, [dict(BASE, AdjudicationDate=None)]).select(*CLAIM.core_columns, "LoadDate")
    stg = stage(raw2, spark.createDataFrame([], CLAIM.hold_schema()), CLAIM, 2, dt.datetime(2025, 1, 2))
    c = classify(stg, dw, CLAIM)
    assert c.first()["DataChangeCode"] == 2
    from tidemark.operators.load import merge_scd1

    new = merge_scd1(dw, c, CLAIM, 2, dt.datetime(2025, 1, 2), 1).first()
    assert new["AdjudicationDate"] is None and new["ClaimSK"] == 1 and new["PipelineID"] == 2


def test_missing_stored_hash_is_a_change_and_blank_member_is_valid(spark):
    raw = _typed(spark, [dict(BASE, MemberID=" ")]).select(*CLAIM.core_columns, "LoadDate")
    dw = _dw_from(spark, raw).withColumn("RowHash", F.lit(None).cast("binary"))
    stg = stage(raw, spark.createDataFrame([], CLAIM.hold_schema()), CLAIM, 2, dt.datetime(2025, 1, 2))
    row = classify(stg, dw, CLAIM).first()
    assert row["IsError"] is False and row["DataChangeCode"] == 2


def test_hold_supersede_and_retry(spark):
    ts = dt.datetime(2025, 1, 2)
    held_rows = _typed(spark, [dict(BASE, ClaimID="H1", MemberID=None), dict(BASE, ClaimID="H2", ProviderID=None)])
    hold = quarantine(stage(held_rows.select(*CLAIM.core_columns, "LoadDate"), spark.createDataFrame([], CLAIM.hold_schema()), CLAIM, 1, ts), CLAIM, ts)
    raw = _typed(spark, [dict(BASE, ClaimID="H1", MemberID=None, PaidAmount="99")]).select(*CLAIM.core_columns, "LoadDate")
    stg = stage(raw, hold, CLAIM, 2, ts)
    got = {(r["ClaimID"], r["_retried"], r["HoldReason"]) for r in stg.collect()}
    assert got == {("H1", False, "MemberID; "), ("H2", True, "ProviderID; ")}


def test_natural_key_held_under_another_system_refuses_the_load(spark):
    raw = _typed(spark, [BASE]).select(*CLAIM.core_columns, "LoadDate")
    legacy = _dw_from(spark, raw).withColumn("SourceSystem", F.lit("LEGACY-EXTRACT")).withColumn(
        "AlternateKey", alternate_key(F.lit("LEGACY-EXTRACT"), F.col("ClaimID"))
    )
    stg = stage(raw, spark.createDataFrame([], CLAIM.hold_schema()), CLAIM, 2, dt.datetime(2025, 1, 2))
    assert [r[0] for r in load_conflicts(classify(stg, legacy, CLAIM), legacy, CLAIM).collect()] == ["C1"]


def test_incremental_cutoff_is_inclusive(spark):
    cut = dt.datetime(2024, 4, 1)
    rows = [(f"C{i}", cut + dt.timedelta(seconds=d)) for i, d in enumerate((-1, 0, 1))]
    src = spark.createDataFrame(
        [(cid, "M", "P", None, None, None, None, None, None, None, ts) for cid, ts in rows], CLAIM.src_schema()
    )
    got = sorted(r["ClaimID"] for r in extract(src, CLAIM, since=cut).collect())
    assert got == ["C1", "C2"]


def test_checks_report_violations(spark):
    df = spark.createDataFrame([(1, "a" * 21, None), (1, "b", "x"), (2, "b", None)], "k long, s string, t string")
    w = width_violations(df, {"s": 20, "t": 20}).collect()
    assert [(r["column"], r["violations"], r["max_length"]) for r in w] == [("s", 1, 21)]
    assert {r["column"]: r["nulls"] for r in null_counts(df, ["s", "t"]).collect()} == {"s": 0, "t": 2}
    assert {(r["key_column"], r["value"], r["rows"]) for r in unique_violations(df, ["k", "s"]).collect()} == {
        ("k", "1", 2), ("s", "b", 2)}


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["a", "b", "c", "d", None])), max_size=12, unique_by=lambda t: t[0]),
    st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["a", "e", "f", None])), max_size=8),
)
def test_added_key_check_equals_a_check_of_the_whole_table(spark, existing, added):
    # Only existing tables without repeats qualify: the check relies on it.
    seen = [s for _, s in existing if s is not None]
    if len(seen) != len(set(seen)):
        return
    schema = "k int, s string"
    old = spark.createDataFrame(existing, schema)
    new = spark.createDataFrame(added, schema)
    whole = {(r["key_column"], r["value"]) for r in unique_violations(old.unionByName(new), ["k", "s"]).collect()}
    got = {(r["key_column"], r["value"]) for r in added_unique_violations(old, new, ["k", "s"]).collect()}
    assert got == whole


@pytest.mark.parametrize("n", [1, 25, 3000])
def test_dense_number_equals_global_row_number(spark, n):
    from pyspark.sql import Window

    df = spark.range(n).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("k"))
    numbered = dense_number(df, ["k"], key_prefix_bucket("k"), "sk", 100)
    ref = df.withColumn("sk", F.row_number().over(Window.orderBy("k")) + 100)
    assert sorted(numbered.collect()) == sorted(ref.collect())


def test_running_total_matches_a_plain_window(spark):
    from pyspark.sql import Window

    df = spark.range(500).select(
        (F.lit(dt.datetime(2024, 1, 1)) + F.make_interval(mins=F.col("id") * 37)).alias("ts"),
        F.col("id").alias("file_id"),
        (F.col("id") % 7 - 3).alias("v"),
    )
    got = running_total(df, "v", ["ts", "file_id"], F.floor(F.unix_seconds("ts") / 3600), "c")
    ref = df.withColumn("c", F.sum("v").over(Window.orderBy("ts", "file_id").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(got.select("file_id", "c").collect()) == sorted(ref.select("file_id", "c").collect())
