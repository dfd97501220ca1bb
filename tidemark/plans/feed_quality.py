"""Feed quality reports: what each landed file holds before any load touches it.

All reports read the landed text (``claim_feed``) and, where a report is per
listed file, the file register (``feed_files``). Each is one or two
aggregations keyed by file; repeated rows and hot keys are reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.validation import hold_reason
from tidemark.plans import duckdb_typing as _d
from tidemark.operators.checks import count_width_violations, width_violations
from tidemark.operators.extract import collapse_versions, typed_records, typed_value
from tidemark.sources import tables
from tidemark.spec import AMOUNT, CLAIM, DATE

SPEC = CLAIM
NK = SPEC.natural_key


def _stack(pairs) -> DataFrame:
    return F.explode(F.array(*pairs))


def claims_width_violations(spark: SparkSession, base: str) -> DataFrame:
    """Per file and column: landed values longer than the declared width."""
    feed = tables.read_feed(spark, base, SPEC)
    return width_violations(feed, SPEC.widths, by=["file_id"]).select(
        "file_id", "column", F.col("violations").cast("long"), F.col("max_length").cast("int"), "example"
    )


def claims_unparseable_values(spark: SparkSession, base: str) -> DataFrame:
    """Per file and typed column: text that types to NULL and would load silently as NULL."""
    feed = tables.read_feed(spark, base, SPEC)
    typed_cols = [c.name for c in SPEC.business_columns if c.kind in (DATE, AMOUNT)]
    pairs = [
        F.struct(F.lit(c).alias("column"), F.col(c).alias("text"), typed_value(SPEC, c).cast("string").alias("typed"))
        for c in typed_cols
    ]
    cells = feed.select("file_id", _stack(pairs).alias("_c")).select("file_id", "_c.*")
    bad = cells.filter(F.col("text").isNotNull() & F.col("typed").isNull())
    return bad.groupBy("file_id", "column").agg(
        F.count(F.lit(1)).alias("bad_values"),
        F.count_distinct("text").alias("distinct_bad"),
        F.min("text").alias("example"),
    )


def claims_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per file: rows, exact-text distinct rows, typed distinct rows and distinct claim ids."""
    feed = tables.read_feed(spark, base, SPEC).filter(F.col(NK).isNotNull())
    # Each count groups the result of the one before, so every row is shuffled once at most.
    names = SPEC.business_names
    texts = feed.groupBy("file_id", *names).agg(F.count(F.lit(1)).alias("rows"))
    typed = texts.select("file_id", "rows", *[typed_value(SPEC, c).alias(c) for c in names])
    typed = typed.groupBy("file_id", *names).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("texts"))
    claims = typed.groupBy("file_id", NK).agg(
        F.sum("rows").alias("rows"), F.sum("texts").alias("texts"), F.count(F.lit(1)).alias("typed")
    )
    return claims.groupBy("file_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("texts").alias("text_distinct"),
        F.sum("typed").alias("typed_distinct"),
        F.count(F.lit(1)).alias("key_distinct"),
    )


def claims_amount_control_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per present file: billed and paid totals as landed, as extracted and as valid."""
    feed = tables.read_feed(spark, base, SPEC)
    present = tables.read_feed_files(spark, base).filter(F.col("byte_size").isNotNull()).select("file_id")
    money = "decimal(38,2)"
    typed = typed_records(feed, SPEC, keep=["file_id"], drop_null_keys=False)
    rows = typed.groupBy("file_id", *SPEC.business_names).agg(F.count(F.lit(1)).alias("_rows"))
    kept = F.col(NK).isNotNull()
    valid = kept & F.col("MemberID").isNotNull() & F.col("ProviderID").isNotNull()

    def total(value, name: str):
        return F.coalesce(F.sum(value).cast(money), F.lit(0).cast(money)).alias(name)

    totals = rows.groupBy("file_id").agg(
        total(F.col("BilledAmount") * F.col("_rows"), "landed_billed"),
        total(F.col("PaidAmount") * F.col("_rows"), "landed_paid"),
        total(F.when(kept, F.col("BilledAmount")), "extracted_billed"),
        total(F.when(kept, F.col("PaidAmount")), "extracted_paid"),
        total(F.when(valid, F.col("BilledAmount")), "valid_billed"),
        total(F.when(valid, F.col("PaidAmount")), "valid_paid"),
    )
    return totals.join(present, "file_id", "left_semi")


def _upper(text):
    """Upper case character by character: one whose upper case is longer, such as the German sharp s, stays."""
    each = F.transform(F.split(text, ""), lambda c: F.when(F.length(F.upper(c)) == 1, F.upper(c)).otherwise(c))
    return F.when(F.length(F.upper(text)) == F.length(text), F.upper(text)).otherwise(F.array_join(each, ""))


def claims_key_variants(spark: SparkSession, base: str) -> DataFrame:
    """Claim identifiers that differ only by case or surrounding spaces."""
    feed_ids = tables.read_feed(spark, base, SPEC).select(NK, F.lit(False).alias("_wh"))
    wh_ids = tables.read_warehouse(spark, base, SPEC).select(NK, F.lit(True).alias("_wh"))
    ids = (
        feed_ids.unionByName(wh_ids)
        .filter(F.col(NK).isNotNull())
        .groupBy(NK)
        .agg(F.max("_wh").alias("_wh"))
    )
    normal = _upper(F.trim(F.col(NK)))
    return (
        ids.groupBy(normal.alias("normal_id"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sort_array(F.collect_list(NK)).alias("spellings"),
            F.count_if("_wh").alias("in_warehouse"),
        )
        .filter(F.col("variants") >= 2)
    )


def claims_extract_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Per present file: claims that arrive as two or more different typed rows."""
    feed = tables.read_feed(spark, base, SPEC)
    present = tables.read_feed_files(spark, base).filter(F.col("byte_size").isNotNull()).select("file_id")
    rows = feed.filter(F.col(NK).isNotNull()).join(present, "file_id")
    typed = F.struct(*[typed_value(SPEC, c).alias(c) for c in SPEC.business_names])
    per_claim = rows.groupBy("file_id", NK).agg(
        F.count_distinct(typed).alias("versions"), F.count(F.lit(1)).alias("rows")
    )
    return per_claim.filter(F.col("versions") >= 2)


def landing_stats(feed: DataFrame) -> DataFrame:
    return feed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        count_width_violations(feed, SPEC.widths).alias("over_width"),
        F.count_if(F.col(NK).isNull()).alias("null_claim_ids"),
    )


def claims_landing_report(spark: SparkSession, base: str) -> DataFrame:
    """Per listed file: whether it lands, its row count and width violations."""
    files = tables.read_feed_files(spark, base)
    stats = landing_stats(tables.read_feed(spark, base, SPEC))
    j = files.join(stats, "file_id", "left")

    def n(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    status = (
        F.when(F.col("byte_size").isNull(), "absent")
        .when(n("over_width") > 0, "rejected")
        .when(n("landed_rows") == 0, "empty")
        .otherwise("landed")
    )
    return j.select(
        "file_id",
        status.alias("status"),
        n("landed_rows").alias("landed_rows"),
        n("over_width").alias("over_width"),
        n("null_claim_ids").alias("null_claim_ids"),
    )


def claims_hold_reasons_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per extractable file: how many of its extracted claims lack each required field."""
    feed = tables.read_feed(spark, base, SPEC)
    files = tables.read_feed_files(spark, base).filter(F.col("byte_size").isNotNull()).select("file_id")
    wide = landing_stats(feed).filter(F.col("over_width") > 0).select("file_id")
    versions = collapse_versions(typed_records(feed, SPEC, keep=["file_id"]), SPEC, by=["file_id"])
    conflicted = versions.filter("_conflict").select("file_id").distinct()
    ok = files.join(wide, "file_id", "left_anti").join(conflicted, "file_id", "left_anti")
    rows = versions.join(ok, "file_id").withColumn("HoldReason", hold_reason(SPEC.required))
    return rows.filter(F.col("HoldReason").isNotNull()).groupBy("file_id", "HoldReason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def feed_late_and_resent_files(spark: SparkSession, base: str) -> DataFrame:
    """Files that landed after their nominal date or were sent again under the same name."""
    files = tables.read_feed_files(spark, base)
    digits = F.regexp_extract("SourceFileName", r"claims_([0-9]{8})", 1)
    nominal = F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
    name = ["SourceFolderPath", "SourceFileName"]
    first = files.groupBy(*name).agg(
        F.min_by("file_id", F.struct("run_at", "file_id")).alias("_first"),
        F.min(F.struct("run_at", "file_id")).alias("_first_order"),
    )
    j = files.join(first, name, "left")
    resend = F.when(F.struct("run_at", "file_id") > F.col("_first_order"), F.col("_first"))
    out = j.select(
        "file_id",
        F.date_diff(F.to_date("run_at"), nominal).cast("int").alias("days_late"),
        resend.alias("resend_of"),
    )
    return out.filter((F.col("days_late") > 0) | F.col("resend_of").isNotNull())


def feed_top_providers(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` providers with the most landed records, with their share of records."""
    feed = tables.read_feed(spark, base, SPEC).filter(F.col("ProviderID").isNotNull())
    counts = feed.groupBy("ProviderID").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    top = counts.orderBy(F.desc("rows"), F.asc("ProviderID")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(_rank_window()).cast("int")
    )
    return ranked.select(
        "rank", "ProviderID", "rows", (F.col("rows") / total).cast("double").alias("share")
    )


def _rank_window():
    from pyspark.sql import Window

    # The window only ever sees the n rows that survive the top-n limit.
    return Window.orderBy(F.desc("rows"), F.asc("ProviderID"))


def feed_provider_heavy_hitters(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    """Providers carrying at least ``threshold`` of landed records: the skewed join keys."""
    feed = tables.read_feed(spark, base, SPEC).filter(F.col("ProviderID").isNotNull())
    counts = feed.groupBy("ProviderID").agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / counts.agg(F.sum("rows")).scalar()
    return counts.filter(share >= threshold).select("ProviderID", share.cast("double").alias("est_share"))


def feed_distinct_claims_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per file: distinct claim identifiers and rows.

    Counted exactly: a file holds fewer identifiers than a sketch of them would
    take bytes. A very large file's are counted by many tasks.
    """
    claims = tables.read_feed(spark, base, SPEC).groupBy("file_id", NK).agg(F.count(F.lit(1)).alias("rows"))
    return claims.groupBy("file_id").agg(
        F.count(NK).cast("double").alias("approx_claims"),
        F.sum("rows").alias("rows"),
    )


def feed_column_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per landed text column: NULLs, longest value, approximate distinct values, blanks.

    The columns are stacked into (column, value) pairs and profiled by one
    grouped aggregation, so each column gets its own HyperLogLog++ sketch
    (1% relative error) in its own group.
    """
    feed = tables.read_feed(spark, base, SPEC)
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in SPEC.text_columns]
    cells = feed.select(_stack(pairs).alias("_p")).select("_p.column", "_p.value")
    return cells.groupBy("column").agg(
        F.count_if(F.col("value").isNull()).cast("long").alias("nulls"),
        F.max(F.length("value")).cast("int").alias("max_chars"),
        F.approx_count_distinct("value", 0.01).cast("double").alias("approx_distinct"),
        F.count_if(F.trim(F.col("value")) == "").cast("long").alias("empty_or_blank"),
    )


def _text_uses(feed: DataFrame, columns: list[str]) -> DataFrame:
    cells = feed.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("text"))
    return cells.filter(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("uses"))


def claims_safe_dates(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct landed date text, the date the loader gives it (or NULL), and its uses."""
    from tidemark.functions.casting import safe_date

    feed = tables.read_feed(spark, base, SPEC)
    cols = [c.name for c in SPEC.business_columns if c.kind == DATE]
    uses = _text_uses(feed, cols)
    return uses.select("text", safe_date("text", SPEC.date_formats).alias("typed"), "uses")


def claims_safe_decimals(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct landed amount text, the decimal the loader gives it (or NULL), and its uses."""
    from tidemark.functions.casting import safe_decimal

    feed = tables.read_feed(spark, base, SPEC)
    cols = [c.name for c in SPEC.business_columns if c.kind == AMOUNT]
    uses = _text_uses(feed, cols)
    return uses.select(
        "text", safe_decimal("text", SPEC.amount_precision, SPEC.amount_scale).alias("typed"), "uses"
    )



# ----- reference SQL (DuckDB, tables as views by name) ------------------------

_TEXT = _d.BUSINESS + ["SourceSystem"]

CLAIM_ALTERNATE_KEYS_SQL = (
    "SELECT ClaimID, " + _d.business_key("'CSV-IMPORT~' || ClaimID") + " AS AlternateKey "
    "FROM (SELECT DISTINCT ClaimID FROM claim_feed WHERE ClaimID IS NOT NULL)"
)

CLAIM_ROW_HASHES_SQL = (
    "SELECT " + ", ".join(_d.BUSINESS) + ", " + _d.fingerprint() + " AS RowHash FROM (SELECT DISTINCT "
    + ", ".join(_d.BUSINESS) + ", SourceSystem FROM (" + _d.TYPED_FEED + "))"
)

SAFE_DATES_SQL = (
    "SELECT text, " + _d.typed_date("text") + " AS typed, count(*) AS uses FROM ("
    + " UNION ALL ".join(f"SELECT {c} AS text FROM claim_feed" for c in _d.DATES)
    + ") WHERE text IS NOT NULL GROUP BY text"
)

SAFE_DECIMALS_SQL = (
    "SELECT text, " + _d.typed_amount("text") + " AS typed, count(*) AS uses FROM ("
    + " UNION ALL ".join(f"SELECT {c} AS text FROM claim_feed" for c in _d.AMOUNTS)
    + ") WHERE text IS NOT NULL GROUP BY text"
)

TYPED_LANDING_SQL = (
    "SELECT file_id, LoadDate, AlternateKey, SourceSystem, " + ", ".join(_d.BUSINESS) + " FROM (" + _d.TYPED_FEED + ")"
)

AMOUNT_CONTROL_TOTALS_SQL = f"""
WITH present AS (SELECT file_id FROM feed_files WHERE byte_size IS NOT NULL),
landed AS (
  SELECT file_id, sum({_d.typed_amount('BilledAmount')}) AS lb, sum({_d.typed_amount('PaidAmount')}) AS lp
  FROM claim_feed WHERE file_id IN (SELECT file_id FROM present) GROUP BY file_id),
x AS (SELECT DISTINCT file_id, {", ".join(_d.BUSINESS)} FROM ({_d.TYPED_FEED})),
ext AS (
  SELECT file_id, sum(BilledAmount) AS eb, sum(PaidAmount) AS ep,
         sum(BilledAmount) FILTER (WHERE MemberID IS NOT NULL AND ProviderID IS NOT NULL) AS vb,
         sum(PaidAmount) FILTER (WHERE MemberID IS NOT NULL AND ProviderID IS NOT NULL) AS vp
  FROM x GROUP BY file_id)
SELECT l.file_id,
  CAST(coalesce(lb, 0) AS DECIMAL(38,2)) AS landed_billed, CAST(coalesce(lp, 0) AS DECIMAL(38,2)) AS landed_paid,
  CAST(coalesce(eb, 0) AS DECIMAL(38,2)) AS extracted_billed, CAST(coalesce(ep, 0) AS DECIMAL(38,2)) AS extracted_paid,
  CAST(coalesce(vb, 0) AS DECIMAL(38,2)) AS valid_billed, CAST(coalesce(vp, 0) AS DECIMAL(38,2)) AS valid_paid
FROM landed l LEFT JOIN ext e ON e.file_id = l.file_id
"""

WIDTH_VIOLATIONS_SQL = (
    "SELECT file_id, col AS \"column\", count(*) AS violations, CAST(max(length(v)) AS INTEGER) AS max_length, "
    "min(v) AS example FROM ("
    + " UNION ALL ".join(
        f"SELECT file_id, '{c}' AS col, {c} AS v FROM claim_feed WHERE length({c}) > {50 if c == 'SourceSystem' else 20}"
        for c in _TEXT
    )
    + ") GROUP BY file_id, col"
)

UNPARSEABLE_VALUES_SQL = (
    "SELECT file_id, col AS \"column\", count(*) AS bad_values, count(DISTINCT v) AS distinct_bad, min(v) AS example FROM ("
    + " UNION ALL ".join(
        f"SELECT file_id, '{c}' AS col, {c} AS v FROM claim_feed WHERE {c} IS NOT NULL AND ({_d.typed(c)}) IS NULL"
        for c in _d.DATES + _d.AMOUNTS
    )
    + ") GROUP BY file_id, col"
)

DUPLICATE_ROWS_SQL = (
    "SELECT file_id, count(*) AS rows, "
    "count(DISTINCT (" + ", ".join(_d.BUSINESS) + ")) AS text_distinct, "
    "count(DISTINCT (" + ", ".join(_d.typed(c) for c in _d.BUSINESS) + ")) AS typed_distinct, "
    "count(DISTINCT ClaimID) AS key_distinct FROM claim_feed WHERE ClaimID IS NOT NULL GROUP BY file_id"
)

KEY_VARIANTS_SQL = """
WITH ids AS (
  SELECT ClaimID, bool_or(wh) AS wh FROM (
    SELECT ClaimID, false AS wh FROM claim_feed UNION ALL SELECT ClaimID, true AS wh FROM claim_warehouse)
  WHERE ClaimID IS NOT NULL GROUP BY ClaimID)
SELECT upper(trim(ClaimID)) AS normal_id, count(*) AS variants, list_sort(list(ClaimID)) AS spellings,
       count(*) FILTER (WHERE wh) AS in_warehouse
FROM ids GROUP BY 1 HAVING count(*) >= 2
"""

EXTRACT_CONFLICTS_SQL = (
    "SELECT file_id, ClaimID, count(DISTINCT (" + ", ".join(_d.typed(c) for c in _d.BUSINESS) + ")) AS versions, "
    "count(*) AS rows FROM claim_feed WHERE ClaimID IS NOT NULL "
    "AND file_id IN (SELECT file_id FROM feed_files WHERE byte_size IS NOT NULL) "
    "GROUP BY file_id, ClaimID HAVING versions >= 2"
)

LANDING_REPORT_SQL = f"""
WITH s AS (SELECT file_id, count(*) AS n, sum({_d.WIDTH_OVER}) AS w, count(*) FILTER (WHERE ClaimID IS NULL) AS nulls
           FROM claim_feed GROUP BY file_id)
SELECT f.file_id,
  CASE WHEN f.byte_size IS NULL THEN 'absent' WHEN coalesce(w, 0) > 0 THEN 'rejected'
       WHEN coalesce(n, 0) = 0 THEN 'empty' ELSE 'landed' END AS status,
  CAST(coalesce(n, 0) AS BIGINT) AS landed_rows, CAST(coalesce(w, 0) AS BIGINT) AS over_width,
  CAST(coalesce(nulls, 0) AS BIGINT) AS null_claim_ids
FROM feed_files f LEFT JOIN s ON s.file_id = f.file_id
"""

HOLD_REASONS_BY_FILE_SQL = f"""
WITH x AS (SELECT DISTINCT file_id, {", ".join(_d.BUSINESS)} FROM ({_d.TYPED_FEED})
           WHERE file_id IN ({_d.EXTRACTABLE_FILES}))
SELECT file_id,
  concat(CASE WHEN MemberID IS NULL THEN 'MemberID; ' ELSE '' END, CASE WHEN ProviderID IS NULL THEN 'ProviderID; ' ELSE '' END) AS HoldReason,
  count(*) AS rows
FROM x WHERE MemberID IS NULL OR ProviderID IS NULL GROUP BY 1, 2
"""

LATE_AND_RESENT_FILES_SQL = """
WITH f AS (
  SELECT *, CAST(date_diff('day', try_strptime(nullif(regexp_extract(SourceFileName, 'claims_([0-9]{8})', 1), ''), '%Y%m%d')::DATE,
                CAST(run_at AS DATE)) AS INTEGER) AS days_late,
         first_value(file_id) OVER (PARTITION BY SourceFolderPath, SourceFileName ORDER BY run_at, file_id) AS first_id
  FROM feed_files)
SELECT file_id, days_late, CASE WHEN first_id <> file_id THEN first_id END AS resend_of
FROM f WHERE days_late > 0 OR first_id <> file_id
"""

TOP_PROVIDERS_SQL = """
WITH c AS (SELECT ProviderID, count(*) AS rows FROM claim_feed WHERE ProviderID IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, ProviderID) AS INTEGER) AS rank, ProviderID, rows,
       rows / (SELECT sum(rows) FROM c) AS share
FROM c ORDER BY rows DESC, ProviderID LIMIT 10
"""
