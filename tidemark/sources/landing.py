"""Landing: turn the CSV text of many files into records of text, in one scan.

A file is one row with its whole text, so thousands of files with different
headers land in one job. Fields are comma separated; a field in double quotes
may hold commas, line breaks and doubled quotes. Every field stays text (types
apply later), taken **by name** from the file's own header, so column order
does not matter and unknown columns are ignored. Empty fields, quoted or not,
land as NULL. Nothing is inferred.

A file lands whole or not at all. ``reason`` says why one was refused:

=================== ==========================================================
``absent``          there was no file
``quotes``          a quote is never closed, or stands inside an unquoted field
``header``          a needed column is missing or named twice
``fields``          a record has more or fewer fields than the header
``width``           a needed value is wider than declared
=================== ==========================================================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import wall_time
from tidemark.spec import EntitySpec

# One row holds a file's whole text, which Spark bounds at two gigabytes.
LARGEST_FILE = 1 << 30

# Possessive throughout: neither pattern backtracks or recurses on long fields.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'
_WHOLE_RECORD = rf"\A(?:{_FIELD})++\z"


@dataclass(frozen=True)
class LandedFile:
    file_id: int
    path: str
    run_at: object


def _fields(record: Column) -> Column:
    """The values of one CSV record, unquoted; empty ones are NULL."""

    def value(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)), value)


def _once(value: Column) -> Column:
    """A value as a generated row's, so that no filter above it computes it anew."""
    return F.explode(F.array(value))


def land_csv(files: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per file of ``files`` (``file_id``, ``run_at``, ``content``): why it was refused, or its records.

    ``reason`` is NULL for a file that lands. ``records`` holds the fields of
    each of its records, and ``places`` where the needed columns stand in them.
    """
    text = F.regexp_replace("content", r"^\uFEFF", "")
    lines = files.withColumn("_lines", _once(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0))))
    split = lines.withColumn("_split", _once(F.transform("_lines", _fields)))
    header = F.get("_split", F.lit(0))
    placed = split.withColumns(
        {
            "_fields": F.size(header),
            "_named_once": F.forall(
                F.array(*[F.lit(c) for c in spec.text_columns]),
                lambda name: F.size(F.filter(header, lambda h: h == name)) == 1,
            ),
            "records": F.slice("_split", F.lit(2), F.greatest(F.size("_split") - 1, F.lit(0))),
        }
    ).withColumn("places", _once(F.array(*[F.array_position(header, c) for c in spec.text_columns])))
    quotes = F.length("content") - F.length(F.replace("content", F.lit('"'), F.lit("")))
    badly_quoted = F.exists("_lines", lambda line: ~F.concat(F.lit(","), line).rlike(_WHOLE_RECORD))

    def too_wide(record: Column) -> Column:
        over = F.lit(False)
        for i, name in enumerate(spec.text_columns):
            value = F.get(record, F.get("places", F.lit(i)).cast("int") - 1)
            over = over | F.coalesce(F.length(value) > spec.widths[name], F.lit(False))
        return over

    reason = (
        F.when(F.col("content").isNull(), "absent")
        .when((quotes % 2 == 1) | badly_quoted, "quotes")
        .when(~F.coalesce(F.col("_named_once"), F.lit(False)), "header")
        .when(F.exists("records", lambda record: F.size(record) != F.col("_fields")), "fields")
        .when(F.exists("records", too_wide), "width")
    )
    return placed.select("file_id", "run_at", _once(reason).alias("reason"), "places", "records")


def landed_records(landed: DataFrame, spec: EntitySpec) -> DataFrame:
    """The records of the files that landed: ``file_id``, each needed field as text, and the landing time."""
    record = F.explode(F.when(F.col("reason").isNull(), F.col("records")))
    rows = landed.select("file_id", "run_at", "places", record.alias("_record"))
    fields = [
        F.get("_record", F.get("places", F.lit(i)).cast("int") - 1).alias(name)
        for i, name in enumerate(spec.text_columns)
    ]
    return rows.select("file_id", *fields, F.col("run_at").alias(spec.load_date_column))


def landing_runs(landed: DataFrame) -> DataFrame:
    """One load run per file; the run of a refused file fails at landing."""
    return landed.select("file_id", "run_at", F.col("reason").isNull().alias("present"))


def read_files(spark: SparkSession, files: list[LandedFile]) -> DataFrame:
    """The text of files on shared storage: ``file_id``, ``run_at``, ``content`` (NULL when absent), in one scan."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    rows, found = [], []
    for file in files:
        path = hadoop.Path(file.path)
        fs = path.getFileSystem(conf)
        exists = fs.exists(path)
        if exists and fs.getFileStatus(path).getLen() > LARGEST_FILE:
            raise ValueError(f"{file.path}: over {LARGEST_FILE} bytes; split it into several files")
        if exists:
            found.append(file.path)
        rows.append((file.file_id, str(file.run_at), fs.makeQualified(path).toUri().toString()))
    listed = spark.createDataFrame(rows, "file_id bigint, run_at string, _path string")
    listed = listed.withColumn("run_at", F.col("run_at").cast("timestamp_ntz"))
    if not found:
        return listed.select("file_id", "run_at", F.lit(None).cast("string").alias("content"))
    texts = spark.read.text(found, wholetext=True).select(F.col("_metadata.file_path").alias("_path"), F.col("value").alias("content"))

    def one_slash(df: DataFrame) -> DataFrame:
        # file:/a and file:///a name the same file.
        return df.withColumn("_path", F.regexp_replace("_path", "^([^:/]+):/+", "$1:/"))

    return one_slash(listed).join(one_slash(texts), "_path", "left").select("file_id", "run_at", "content")


def land_files(spark: SparkSession, files: list[LandedFile], spec: EntitySpec) -> tuple[DataFrame, DataFrame]:
    """Land files from shared storage: ``(feed, runs)``, as the loader takes them."""
    landed = land_csv(read_files(spark, files), spec)
    return landed_records(landed, spec), landing_runs(landed)
