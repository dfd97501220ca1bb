"""The next run among files that fail, on a few claims made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.checks import CheckFailed
from tidemark.plans import claims, feed_quality
from tidemark.sources.store import SnapshotStore
from tidemark.sources.tables import feed_schema
from tidemark.spec import CLAIM

AT = dt.datetime(2024, 1, 5, 3, 0, 0)
FILES = (
    "file_id bigint, run_at timestamp_ntz, byte_size bigint, "
    "SourceTableName string, SourceFolderPath string, SourceFileName string"
)


def write_tables(spark, folder, rows, absent=()):
    """Tables with the (file, claim, member) rows given, and an empty warehouse and hold."""
    schema = feed_schema(CLAIM)
    feed, files = [], {}
    for file_id, claim, member in rows:
        at = files[file_id] = AT + dt.timedelta(hours=file_id)
        given = {"file_id": file_id, "ClaimID": claim, "MemberID": member, "ProviderID": "P1", "LoadDate": at}
        feed.append(tuple(given.get(name) for name in schema.names))
    listed = [(f, at, None if f in absent else 1, CLAIM.name, "in", f"{f}.csv") for f, at in files.items()]
    spark.createDataFrame(feed, schema).write.parquet(f"{folder}/claim_feed.parquet")
    spark.createDataFrame(listed, FILES).write.parquet(f"{folder}/feed_files.parquet")
    spark.createDataFrame([], CLAIM.dw_schema()).write.parquet(f"{folder}/claim_warehouse.parquet")
    spark.createDataFrame([], CLAIM.hold_schema()).write.parquet(f"{folder}/claim_hold.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def late_success(spark, tmp_path_factory):
    """File 1 is absent, 2 to 11 hold a value that is too wide, 12 and 13 load."""
    rows = [(f, f"C{f}", "M" * 21 if f < 12 else "M1") for f in range(1, 14)]
    rows += [(12, "C1", None), (12, "C12", "M1")]
    return write_tables(spark, tmp_path_factory.mktemp("late"), rows, absent=(1,))


def test_files_that_fail_are_passed_over(spark, late_success):
    loaded = claims.claims_load_next_file(spark, late_success)
    assert [(r["ClaimID"], r["PipelineID"], r["ClaimSK"]) for r in loaded.collect()] == [("C12", 12, 1)]
    assert [r["ClaimID"] for r in claims.claims_quarantine_next_file(spark, late_success).collect()] == ["C1"]
    assert [tuple(r) for r in claims.claims_surrogate_keys_next_file(spark, late_success).collect()] == [("C12", 1)]
    counts = {r["layer"]: r["rows"] for r in claims.claims_layer_counts_next_file(spark, late_success).collect()}
    assert counts == {"src": 3, "raw": 2, "stg": 2, "hold": 1, "dw": 1}


def test_only_the_rows_of_that_file_are_read(spark, late_success):
    plan = claims.NextRun(spark, late_success).warehouse._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(file_id,12)" in plan
    assert "InMemoryTableScan" not in plan


def test_a_run_stores_its_hold_and_warehouse_beside_the_old_ones(spark, late_success, tmp_path):
    store, run = SnapshotStore(spark, str(tmp_path / "store")), claims.NextRun(spark, late_success)
    run.store_hold(store)
    run.store_warehouse(store)
    stored = {layer: store.read_snapshot(CLAIM.name, layer, 12, schema) for layer, schema in (("hold", CLAIM.hold_schema()), ("dw", CLAIM.dw_schema()))}
    assert {layer: [r["ClaimID"] for r in rows.collect()] for layer, rows in stored.items()} == {"hold": ["C1"], "dw": ["C12"]}
    assert spark.read.parquet(f"{late_success}/claim_warehouse.parquet").count() == 0


def test_a_run_that_would_repeat_a_key_stores_no_warehouse(spark, late_success, tmp_path):
    store, run = SnapshotStore(spark, str(tmp_path / "store")), claims.NextRun(spark, late_success)
    other = run.inserted.withColumn(CLAIM.key_column, F.lit(b"another source"))
    run.dw0 = spark.createDataFrame(other.collect(), other.schema)
    with pytest.raises(CheckFailed, match="C12"):
        run.store_warehouse(store)
    assert store.complete_runs(CLAIM.name, "dw") == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_and_cutoff_match_the_replay(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    own = claims.feed_replay(spark, base).events.filter("NOT _retried")
    history = claims.claims_change_history(spark, base)
    assert sorted(map(tuple, history.collect())) == sorted(map(tuple, own.select(history.columns).collect()))
    values = [c for c in CLAIM.dw_columns if c != CLAIM.surrogate_key]
    loaded = claims.claims_incremental_load(spark, base).select(values)
    replayed = claims.feed_replay(spark, base, since=claims.INCREMENTAL_SINCE).warehouse.select(values)
    assert loaded.count() == replayed.count()
    assert loaded.exceptAll(replayed).isEmpty()


def test_differences_are_those_of_the_whole_warehouses(spark, data_root):
    base = f"{data_root}/sf0.001"
    replay = claims.feed_replay(spark, base)
    old = {r["ClaimID"]: r for r in replay.dw0.collect()}
    new = {r["ClaimID"]: r for r in replay.warehouse.collect()}
    expected = {
        (claim, "updated" if claim in old else "inserted", old[claim]["PaidAmount"] if claim in old else None, r["PaidAmount"])
        for claim, r in new.items()
        if old.get(claim) != r
    }
    found = claims.warehouse_diff_final(spark, base).collect()
    assert len(found) == len(expected)
    assert {(r["ClaimID"], r["change"], r["old_paid"], r["new_paid"]) for r in found} == expected


def test_no_run_succeeds(spark, tmp_path):
    base = write_tables(spark, tmp_path / "t", [(1, "C1", "M" * 21)])
    for query in (claims.claims_stage_next_file, claims.claims_load_next_file):
        assert query(spark, base).count() == 0


def test_identifiers_are_upper_cased_character_by_character(spark, tmp_path):
    spellings = ["straße", "STRASSE", "Straße ", "é1", "É1"]
    base = write_tables(spark, tmp_path / "t", [(1, claim, "M1") for claim in spellings])
    found = {r["normal_id"]: r["spellings"] for r in feed_quality.claims_key_variants(spark, base).collect()}
    assert found == {"STRAßE": ["Straße ", "straße"], "É1": ["É1", "é1"]}
