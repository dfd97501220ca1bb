"""The all-files-at-once replay must equal loading the files one by one."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import model
from tidemark.plans.claims import feed_replay
from tidemark.spec import CLAIM

pytestmark = pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _model(spark, base):
    feed = _rows(spark.read.parquet(f"{base}/claim_feed.parquet"))
    files = _rows(spark.read.parquet(f"{base}/feed_files.parquet"))
    dw = _rows(spark.read.parquet(f"{base}/claim_warehouse.parquet"))
    hold = _rows(spark.read.parquet(f"{base}/claim_hold.parquet"))
    for r in dw:
        r["RowHash"] = bytes(r["RowHash"]) if r["RowHash"] is not None else None
        r["AlternateKey"] = bytes(r["AlternateKey"])
    for r in hold:
        r["AlternateKey"] = bytes(r["AlternateKey"])
    return model.run_files(feed, files, dw, hold), max(r["ClaimSK"] for r in dw)


def _norm(r):
    return {k: (bytes(v) if isinstance(v, (bytearray, memoryview)) else v) for k, v in r.items()}


def test_warehouse_hold_and_log(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    (dw, held, log, outcomes), max_sk = _model(spark, base)
    r = feed_replay(spark, base)

    got_dw = {bytes(x["AlternateKey"]): _norm(x) for x in _rows(r.warehouse)}
    assert set(got_dw) == set(dw)
    for k, want in dw.items():
        got = got_dw[k]
        for c, v in want.items():
            if c == "ClaimSK":
                continue
            assert got[c] == v, (c, got, want)
    old = {k: v["ClaimSK"] for k, v in dw.items() if v["ClaimSK"] <= max_sk}
    new_sks = [got_dw[k]["ClaimSK"] for k in dw if k not in old]
    assert all(got_dw[k]["ClaimSK"] == sk for k, sk in old.items())
    assert len(set(new_sks)) == len(new_sks) and all(sk > max_sk for sk in new_sks)

    got_hold = {bytes(x["AlternateKey"]): _norm(x) for x in _rows(r.hold)}
    assert got_hold == {k: _norm(v) for k, v in held.items()}

    got_log = {x["file_id"]: x for x in _rows(r.run_log)}
    assert set(got_log) == {e["file_id"] for e in log}
    for e in log:
        g = got_log[e["file_id"]]
        for c, v in e.items():
            assert g[c] == v, (c, g, e)

    got_out = {
        (x["file_id"], bytes(x["AlternateKey"])): x["outcome"]
        for x in _rows(r.events.filter(~F.col("_retried")))
    }
    assert got_out == {(o["file_id"], o["AlternateKey"]): o["outcome"] for o in outcomes}


def test_loading_a_file_again_changes_nothing_unless_the_state_is_broken(spark, data_root, folder):
    r = feed_replay(spark, f"{data_root}/{folder}")
    events = r.events
    again = r.replay_counts().collect()
    assert {x["file_id"] for x in again} == {x["file_id"] for x in r.succeeded.collect()}
    assert all((x["inserted"], x["updated"], x["held"]) == (0, 0, x["held_before"]) for x in again)

    # Made up for the test: every insert is lost, and no stored fingerprint is that of its row.
    first_writes = events.groupBy("AlternateKey").agg(F.min_by("outcome", F.struct("run_at", "file_id")).alias("first"))
    inserted, kept = (first_writes.filter(F.col("first") == o).count() for o in ("inserted", "unchanged"))
    lost = F.when(F.col("outcome") == "inserted", "unchanged").otherwise(F.col("outcome"))
    r.events = events.withColumns({"outcome": lost, "_dw_hash": F.lit(b"broken")})
    broken = r.replay_counts().agg(F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated")).first()
    assert (broken["inserted"] or 0) >= inserted and (broken["updated"] or 0) >= kept


def _with_valid_holds(spark, base, mode):
    """The sample hold with valid rows added (made up for the test).

    ``filled``: required fields filled on every third held row. ``twins``:
    also hold some of those claims under a second source system, so their
    natural key would be inserted twice and every run fails. ``late``: hold
    one landed claim valid under both source systems; only a run that brings
    that claim in invalid can load, and the run that does is not the first.
    """
    from tidemark.functions.hashing import alternate_key
    from tidemark.sources import tables

    hold = tables.read_hold(spark, base, CLAIM)
    cols = hold.columns
    if mode == "late":
        feed = tables.read_feed(spark, base, CLAIM)
        files = tables.read_feed_files(spark, base).filter(F.col("byte_size").isNotNull())
        known = tables.read_warehouse(spark, base, CLAIM).select("ClaimID").unionByName(hold.select("ClaimID"))
        late = (
            feed.filter(F.col("MemberID").isNull() & F.col("ClaimID").isNotNull())
            .join(files, "file_id")
            .join(known, "ClaimID", "left_anti")
            .groupBy("ClaimID")
            .agg(F.min(F.struct("run_at", "file_id")).alias("_first"))
            .orderBy(F.desc("_first"), "ClaimID")
            .limit(1)
        )
        given = {"ClaimID": F.col("ClaimID"), "MemberID": F.lit("M-HELD"), "ProviderID": F.lit("P-HELD")}
        made = []
        for system in ("CSV-IMPORT", "LEGACY-EXTRACT"):
            given["SourceSystem"] = F.lit(system)
            given["AlternateKey"] = alternate_key(F.lit(system), F.col("ClaimID"))
            made.append(
                late.select(
                    *[given.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in hold.schema.fields]
                )
            )
        return hold.unionByName(made[0]).unionByName(made[1])
    marked = hold.withColumn("_n", F.row_number().over(Window.orderBy("AlternateKey")))
    filled = marked.select(
        *[
            F.when(F.col("_n") % 3 == 0, F.coalesce(F.col(c), F.lit(f"{c[0]}-FILLED"))).otherwise(F.col(c)).alias(c)
            if c in ("MemberID", "ProviderID")
            else F.col(c)
            for c in cols
        ],
        "_n",
    )
    out = filled.drop("_n")
    if mode == "twins":
        twin = filled.filter(F.col("_n") % 9 == 0).drop("_n")
        twin = twin.withColumn("SourceSystem", F.lit("LEGACY-EXTRACT")).withColumn(
            "AlternateKey", alternate_key(F.lit("LEGACY-EXTRACT"), F.col("ClaimID"))
        )
        out = out.unionByName(twin.select(*cols))
    return out


def test_hold_retry_cost_adds_up_to_the_run_log(spark, data_root, folder):
    from tidemark.plans.claims import hold_retry_cost

    base = f"{data_root}/{folder}"
    (_, _, log, _), _ = _model(spark, base)
    want = {e["file_id"]: e for e in log if e["status"] == "Succeeded"}
    got = {x["file_id"]: x for x in _rows(hold_retry_cost(spark, base))}
    assert set(got) == set(want)
    held_before = None
    for fid in sorted(got, key=lambda f: (got[f]["run_at"], f)):
        g, e = got[fid], want[fid]
        assert g["retried"] == e["retried"] and g["held_after"] == e["held"]
        assert g["hold_before"] == g["superseded"] + g["retried"]
        assert g["retried"] == g["retried_loaded"] + g["retried_still_held"]
        assert g["held_after"] == g["retried_still_held"] + g["newly_held"]
        if held_before is not None:
            assert g["hold_before"] == held_before
        held_before = g["held_after"]
