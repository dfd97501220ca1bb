"""Continuous claim loading: every micro-batch of landed files is applied as loader runs.

The stream carries landed claim records. ``foreachBatch`` hands each
micro-batch to :class:`EntityLoader`, which applies its files in
``(LoadDate, file_id)`` order, each file as its own run, and commits them.
Progress is kept twice: Spark's checkpoint records which input files were
read, and the loader's commit markers record which files were applied. A
micro-batch that is replayed after a crash finds its files committed and
applies nothing, so no file is applied twice, and the hold is always written
before the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.loader import EntityLoader
from tidemark.plans.replay import runs_from_feed
from tidemark.session import scratch_dir
from tidemark.sources import tables
from tidemark.sources.store import SnapshotStore
from tidemark.spec import CLAIM, EntitySpec
from tidemark.streaming.sources import read_table_stream


def stream_name(store: SnapshotStore, checkpoint: str) -> str:
    """The stream's own name, kept in its checkpoint folder.

    Batch numbers start anew when a checkpoint is lost. So does the name, so
    that the loader does not take new files for old ones.
    """
    folder = f"{checkpoint}/stream"
    if not store.record_names(folder):
        store.write_record(folder, uuid.uuid4().hex[:12], {})
    return store.record_names(folder)[0]


def start_claim_stream(
    records: DataFrame,
    loader: EntityLoader,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start loading a stream of landed claim records with ``loader``."""
    spec: EntitySpec = loader.spec
    stream = stream_name(loader.store, checkpoint)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        runs = runs_from_feed(batch, spec)
        loader.apply(batch, runs, batch_by="all", delivery=f"{stream}-{batch_id}")

    w = records.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def stream_load(spark: SparkSession, base: str, root: str) -> EntityLoader:
    """Stream every landed claim record of ``base`` into a loader seeded from its tables."""
    loader = EntityLoader(spark, SnapshotStore(spark, root), CLAIM, pipeline_name="stream_claim")
    loader.seed(tables.read_warehouse(spark, base, CLAIM), tables.read_hold(spark, base, CLAIM))
    records = read_table_stream(spark, base, "claim_feed", tables.feed_schema(CLAIM))
    q = start_claim_stream(records, loader, f"{root}/_checkpoint")
    q.awaitTermination()
    return loader


def _batch_counts(loader: EntityLoader) -> DataFrame:
    runs = loader.run_counts()
    return runs.select(
        "file_id",
        "status",
        F.col("landed"),
        F.col("extracted"),
        "retried",
        "staged",
        "held",
        "inserted",
        "updated",
        "unchanged",
    )


def claims_stream_load(spark: SparkSession, base: str) -> DataFrame:
    """The warehouse after the continuous load has applied every landed file."""
    return stream_load(spark, base, scratch_dir(spark, "claim-stream")).warehouse()


def claims_stream_hold(spark: SparkSession, base: str) -> DataFrame:
    """The hold after the continuous load's last successful file."""
    return stream_load(spark, base, scratch_dir(spark, "claim-stream")).hold()


def claims_stream_batch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file of the continuous load: outcome and phase row counts."""
    return _batch_counts(stream_load(spark, base, scratch_dir(spark, "claim-stream")))
