"""Streaming readers over table folders, with the loader's fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table_stream(
    spark: SparkSession, base: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name`` under ``base``, one file or a folder of part files (new files become new rows)."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return r.parquet(f"{base}/{name}.parquet")
    # Spark streams folders only: a table of one file is the file of that name in its folder.
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream a landing folder where each arriving file is one landed claim file."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(landing_dir)
