"""Three small runs from CSV files through the loader, with exact counts, keys and hashes.

The claim rows below are made up for the test.
"""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.plans.loader import EntityLoader
from tidemark.plans.runlog import fold
from tidemark.sources.landing import LandedFile, land_files
from tidemark.sources.store import SnapshotStore
from tidemark.spec import CLAIM

HEADER = "ClaimID,MemberID,ProviderID,ServiceFromDate,ServiceToDate,PaidAmount,BilledAmount,ClaimStatus,AdjudicationDate,SourceSystem"

DAY_1 = [
    "C001,M1,P1,2024-01-15,2024-01-16,100.00,150.00,PAID,2024-02-01,FILE",
    "C001,M1,P1,2024-01-15,2024-01-16,100.0,150,PAID,2024-02-01,FILE",
    "C002,,P2,2024-01-17,2024-01-17,0.00,80.00,PENDING,,FILE",
    "C003,,,2024-01-18,2024-01-18,0.00,60.00,DENIED,2024-02-03,FILE",
    "C004,M4,P4,2024-02-30,2024-03-01,N/A,12.345,PAID,2024-03-10,FILE",
    ",M9,P9,2024-01-19,2024-01-19,5.00,5.00,PAID,2024-02-04,FILE",
    "C005,M5,P5,2024-01-20,2024-01-21,40.00,50.00,PAID,2024-02-05,FILE",
    "C006,M6,P6,2024-01-22,2024-01-22,70.00,70.00,PAID,2024-02-06,FILE",
]
DAY_2 = [
    "C001,M1,P1,2024-01-15,2024-01-16,120.00,150.00,PAID,2024-02-01,FILE",
    "C002,M2,P2,2024-01-17,2024-01-17,0.00,80.00,PENDING,,FILE",
    "C004,M4,P4,2024-02-30,2024-03-01,N/A,12.345,PAID,2024-03-10,FILE",
    "C005,M5,,2024-01-20,2024-01-21,45.00,50.00,PAID,2024-02-05,FILE",
    "C007,M7,P7,2024-01-23,2024-01-24,10.00,20.00,PAID,2024-02-07,FILE",
]


def _write(folder, name, lines, header=HEADER):
    path = folder / name
    path.write_text("\n".join([header] + lines) + "\n", encoding="utf-8")
    return str(path)


def _empty_state(spark):
    return (
        spark.createDataFrame([], CLAIM.dw_schema()),
        spark.createDataFrame([], CLAIM.hold_schema()),
    )


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    store = SnapshotStore(spark, str(folder / f"store-{uuid.uuid4().hex[:6]}"))
    loader = EntityLoader(spark, store, CLAIM)
    loader.seed(*_empty_state(spark))
    days = [DAY_1, DAY_2, DAY_2]
    snapshots = []
    for n, lines in enumerate(days, start=1):
        path = _write(folder, f"claims_{n}.csv", lines)
        feed, runs = land_files(spark, [LandedFile(n, path, dt.datetime(2025, 1, n))], CLAIM)
        loader.apply(feed, runs, batch_by="all")
        snapshots.append({r["ClaimID"]: r.asDict() for r in loader.warehouse().collect()})
    counts = {r["file_id"]: r.asDict() for r in loader.run_counts().collect()}
    return loader, counts, snapshots


EXPECTED = {
    1: dict(landed=8, extracted=6, retried=0, staged=4, held=2, inserted=4, updated=0, unchanged=0),
    2: dict(landed=5, extracted=5, retried=1, staged=4, held=2, inserted=2, updated=1, unchanged=1),
    3: dict(landed=5, extracted=5, retried=1, staged=4, held=2, inserted=0, updated=0, unchanged=4),
}


@pytest.mark.parametrize("run", [1, 2, 3])
def test_run_counts(golden, run):
    _, counts, snapshots = golden
    got = counts[run]
    assert got["status"] == "Succeeded"
    for k, v in EXPECTED[run].items():
        assert got[k] == v, (run, k, got)
    assert len(snapshots[run - 1]) == {1: 4, 2: 6, 3: 6}[run]


def test_final_keys_and_runs(golden):
    _, _, snapshots = golden
    final = snapshots[-1]
    assert {c: r["ClaimSK"] for c, r in final.items()} == {
        "C001": 3, "C002": 5, "C004": 1, "C005": 4, "C006": 2, "C007": 6,
    }
    assert {c: r["PipelineID"] for c, r in final.items()} == {
        "C001": 2, "C002": 2, "C004": 1, "C005": 1, "C006": 1, "C007": 2,
    }
    assert final["C001"]["PaidAmount"] == Decimal("120.00")
    assert final["C005"]["PaidAmount"] == Decimal("40.00")
    c004 = final["C004"]
    assert c004["ServiceFromDate"] is None and c004["PaidAmount"] is None
    assert c004["BilledAmount"] == Decimal("12.35")


def test_hash_vectors(golden):
    _, _, snapshots = golden
    final = snapshots[-1]
    assert bytes(final["C001"]["AlternateKey"]).hex() == (
        "7dacc6e3de73932f1512b581836cd5976105a9ab8f74a840a3e6dc49ac2e1a32"
    )
    assert bytes(snapshots[0]["C001"]["RowHash"]).hex() == "d1638a6330e8084ed6cde0c7432ba398"
    assert bytes(final["C001"]["RowHash"]).hex() == "15e1225d61a3e11115b285d03098d5a4"
    assert bytes(final["C004"]["RowHash"]).hex() == "03e017d1c66d0ae1e901b79686a7a3dd"


def test_hold_and_run_log(golden, spark):
    loader, _, _ = golden
    hold = {r["ClaimID"]: r["HoldReason"] for r in loader.hold().collect()}
    assert hold == {"C003": "MemberID; ProviderID; ", "C005": "ProviderID; "}
    log = {r["PipelineID"]: r["Status"] for r in fold(loader.run_events()).collect()}
    assert log == {1: "Succeeded", 2: "Succeeded", 3: "Succeeded"}


def test_replay_skips_warehouse_write(golden):
    loader, _, _ = golden
    # The replay (batch 3) changed nothing, so the newest warehouse snapshot is batch 2's.
    assert loader.store.latest_run(CLAIM.name, "dw") == 2


def test_reordered_header_lands_the_same(spark, tmp_path):
    cols = HEADER.split(",")
    order = list(reversed(range(len(cols))))
    lines = [",".join(line.split(",")[i] for i in order) for line in DAY_2]
    a = _write(tmp_path, "a.csv", DAY_2)
    b = _write(tmp_path, "b.csv", lines, header=",".join(cols[i] for i in order))
    fa, _ = land_files(spark, [LandedFile(1, a, dt.datetime(2025, 1, 1))], CLAIM)
    fb, _ = land_files(spark, [LandedFile(1, b, dt.datetime(2025, 1, 1))], CLAIM)
    assert sorted(fa.collect()) == sorted(fb.collect())


def test_malformed_or_missing_file_fails_landing(spark, tmp_path):
    bad = _write(tmp_path, "bad.csv", DAY_2[:1] + [DAY_2[1] + ",EXTRA"])
    feed, runs = land_files(
        spark,
        [
            LandedFile(1, bad, dt.datetime(2025, 1, 1)),
            LandedFile(2, str(tmp_path / "absent.csv"), dt.datetime(2025, 1, 2)),
        ],
        CLAIM,
    )
    assert {r["file_id"]: r["present"] for r in runs.collect()} == {1: False, 2: False}
    assert feed.count() == 0


def test_a_malformed_file_refuses_only_itself(spark, tmp_path):
    good = _write(tmp_path, "good.csv", DAY_1)
    bad = _write(tmp_path, "bad.csv", DAY_2[:1] + [DAY_2[1] + ",EXTRA"])
    reversed_header = ",".join(reversed(HEADER.split(",")))
    reversed_rows = [",".join(reversed(r.split(","))) for r in DAY_2]
    shuffled = _write(tmp_path, "shuffled.csv", reversed_rows, header=reversed_header)
    feed, runs = land_files(
        spark,
        [
            LandedFile(1, good, dt.datetime(2025, 1, 1)),
            LandedFile(2, bad, dt.datetime(2025, 1, 2)),
            LandedFile(3, str(tmp_path / "absent.csv"), dt.datetime(2025, 1, 3)),
            LandedFile(4, shuffled, dt.datetime(2025, 1, 4)),
        ],
        CLAIM,
    )
    assert {r["file_id"]: r["present"] for r in runs.collect()} == {1: True, 2: False, 3: False, 4: True}
    counts = {r["file_id"]: r["count"] for r in feed.groupBy("file_id").count().collect()}
    assert counts == {1: len(DAY_1), 4: len(DAY_2)}
    # Columns match by each file's own header, whatever their order.
    first = feed.filter(F.col("file_id") == 4).orderBy("ClaimID").first()
    assert (first["ClaimID"], first["MemberID"], first["SourceSystem"]) == ("C001", "M1", "FILE")


def test_over_wide_value_fails_the_run(spark, tmp_path):
    wide = _write(tmp_path, "wide.csv", ["C" + "1" * 20 + ",M1,P1,2024-01-15,2024-01-16,1.00,1.00,PAID,,FILE"])
    loader = EntityLoader(spark, SnapshotStore(spark, str(tmp_path / "store")), CLAIM)
    loader.seed(*_empty_state(spark))
    feed, runs = land_files(spark, [LandedFile(1, wide, dt.datetime(2025, 1, 1))], CLAIM)
    loader.apply(feed, runs, batch_by="all")
    row = loader.run_counts().filter(F.col("file_id") == 1).first()
    assert row["status"] == "Failed" and row["failed_phase"] == "land"
    assert loader.warehouse().count() == 0
