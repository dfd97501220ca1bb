"""Persisted layers, restart after a stop, continuous loads and the group load, on the smallest tables."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from tidemark.plans import  runlog
from tidemark.plans.claims import feed_replay
from tidemark.sources import tables
from tidemark.streaming import run_events as event_stream


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def _by_key(df, drop=("ClaimSK",)):
    return {bytes(r["AlternateKey"]): {k: v for k, v in r.asDict().items() if k not in drop} for r in df.collect()}


def _same_warehouse(a, b, start_after):
    assert _by_key(a) == _by_key(b)
    sks = [r["ClaimSK"] for r in a.collect()]
    assert len(set(sks)) == len(sks)
    old = {bytes(r["AlternateKey"]): r["ClaimSK"] for r in b.collect() if r["ClaimSK"] <= start_after}
    assert all(sk == old[k] for k, sk in ((bytes(r["AlternateKey"]), r["ClaimSK"]) for r in a.collect()) if k in old)


def test_run_event_stream_views_equal_batch_fold(spark, base):
    streamed = event_stream.run_events_stream_status(spark, base)
    folded = runlog.fold(tables.read_run_events(spark, base)).select(
        "PipelineID", "StartTime", "EndTime", "Status", runlog.duration_seconds().cast("long").alias("DurationSec")
    )
    assert sorted(streamed.collect()) == sorted(folded.collect())
    daily = {r["day"]: r.asDict() for r in event_stream.run_events_stream_daily(spark, base).collect()}
    ev = tables.read_run_events(spark, base).dropDuplicates(["event_id"]).collect()
    for day, row in daily.items():
        todays = [e for e in ev if e["event_time"].date() == day]
        assert row["starts"] == sum(e["event_type"] == "start" for e in todays)
        assert row["distinct_runs"] == len({e["PipelineID"] for e in todays})
