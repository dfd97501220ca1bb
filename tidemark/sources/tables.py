"""Readers for the loader's tables, each with an explicit schema (never inferred).

Tables are stored as Parquet, one folder or file per table under a base path:
``claim_feed`` (landed records as text), ``feed_files`` (one row per landed
file), ``claim_warehouse`` and ``claim_hold`` (state left by earlier loads),
``run_events`` (the append-only run log), ``load_groups`` and ``entity_loads``
(load configuration).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import CLAIM, EntitySpec


def feed_schema(spec: EntitySpec = CLAIM) -> T.StructType:
    return T.StructType([T.StructField("file_id", T.LongType())] + spec.src_schema().fields)


CSV_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("SourceTableName", T.StringType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("SourceTableName", T.StringType()),
        T.StructField("SourceFolderPath", T.StringType()),
        T.StructField("SourceFileName", T.StringType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("byte_size", T.LongType()),
    ]
)

RUN_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("PipelineID", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("PipelineName", T.StringType()),
        T.StructField("GroupName", T.StringType()),
        T.StructField("Status", T.StringType()),
        T.StructField("RowsProcessed", T.LongType()),
        T.StructField("ErrorActivity", T.StringType()),
        T.StructField("ErrorMessage", T.StringType()),
    ]
)

LOAD_GROUPS_SCHEMA = T.StructType(
    [
        T.StructField("GroupID", T.LongType()),
        T.StructField("GroupName", T.StringType()),
        T.StructField("GroupDescription", T.StringType()),
        T.StructField("IsActive", T.BooleanType()),
        T.StructField("CreatedDate", T.TimestampNTZType()),
    ]
)

ENTITY_LOADS_SCHEMA = T.StructType(
    [
        T.StructField("SourceTableLoadID", T.LongType()),
        T.StructField("GroupID", T.LongType()),
        T.StructField("LoadOrder", T.IntegerType()),
        T.StructField("SourceTableName", T.StringType()),
        T.StructField("TargetSchemaName", T.StringType()),
        T.StructField("TargetTableName", T.StringType()),
        T.StructField("SourceFolderPath", T.StringType()),
        T.StructField("SourceFileName", T.StringType()),
        T.StructField("ExtractStoredProc", T.StringType()),
        T.StructField("StageStoredProc", T.StringType()),
        T.StructField("LoadStoredProc", T.StringType()),
        T.StructField("IsActive", T.BooleanType()),
        T.StructField("CreatedDate", T.TimestampNTZType()),
    ]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    # Select by name and cast to the declared type, so physical int widths or
    # column order in the files never leak into results.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, base: str, spec: EntitySpec = CLAIM) -> DataFrame:
    return _read(spark, base, spec.tables.records, feed_schema(spec))


def read_feed_files(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "feed_files", FEED_FILES_SCHEMA)


def read_csv_files(spark: SparkSession, base: str, spec: EntitySpec) -> DataFrame:
    """An entity's files with their CSV text."""
    files = _read(spark, base, spec.tables.files, CSV_FILES_SCHEMA)
    return files.filter(F.col("SourceTableName") == spec.name).drop("SourceTableName")


def read_warehouse(spark: SparkSession, base: str, spec: EntitySpec = CLAIM) -> DataFrame:
    """The entity's stored warehouse; empty if it has none yet."""
    name = spec.tables.warehouse
    return _read(spark, base, name, spec.dw_schema()) if name else spark.createDataFrame([], spec.dw_schema())


def read_hold(spark: SparkSession, base: str, spec: EntitySpec = CLAIM) -> DataFrame:
    """The entity's stored quarantine; empty if it has none yet."""
    name = spec.tables.hold
    return _read(spark, base, name, spec.hold_schema()) if name else spark.createDataFrame([], spec.hold_schema())


def read_run_events(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "run_events", RUN_EVENTS_SCHEMA)


def read_load_groups(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "load_groups", LOAD_GROUPS_SCHEMA)


def read_entity_loads(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "entity_loads", ENTITY_LOADS_SCHEMA)
