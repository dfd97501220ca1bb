"""Claim loading jobs over a folder of tables.

Every function here takes ``(spark, base)``, where ``base`` is the folder
holding the tables (``claim_feed``, ``feed_files``, ``claim_warehouse``,
``claim_hold`` ...), and returns a DataFrame. The full-history jobs apply every
landed file, each as its own run in ``(run_at, file_id)`` order, through
:class:`tidemark.plans.replay.Replay`. The next-run jobs run the classic
phases (extract, stage, classify, load) for the first file whose run
succeeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import null_safe_hash, row_hash
from tidemark.functions.times import wall_time
from tidemark.plans import duckdb_typing as _d
from tidemark.operators.checks import require_not_null, require_unique_after_adding
from tidemark.operators.load import CHANGED, apply_changes, classify, load_conflicts, max_surrogate, merge_scd1, new_rows, require_loadable
from tidemark.operators.stage import quarantine, stage
from tidemark.plans.entities import load_entity
from tidemark.plans.replay import RUN_ORDER, Replay, runs_from_feed_files
from tidemark.session import scratch_dir
from tidemark.sources import tables
from tidemark.sources.store import SnapshotStore
from tidemark.spec import CLAIM

SPEC = CLAIM
K = SPEC.key_column

# Cutoff of the incremental refresh: files landed at or after it are applied.
INCREMENTAL_SINCE = dt.datetime(2024, 4, 1)

# Files tested together when looking for the next run that succeeds: at first, and at most.
FILES_TESTED = 8
MOST_FILES_TESTED = 1024


def feed_replay(spark: SparkSession, base: str, **options) -> Replay:
    """Every listed claim file applied in order to the stored warehouse and hold."""
    feed = tables.read_feed(spark, base, SPEC)
    runs = runs_from_feed_files(tables.read_feed_files(spark, base), SPEC.name)
    return Replay(
        feed=feed,
        runs=runs,
        dw0=tables.read_warehouse(spark, base, SPEC),
        hold0=tables.read_hold(spark, base, SPEC),
        spec=SPEC,
        **options,
    )


def _stored(store: SnapshotStore, df: DataFrame, layer: str, run_id: int) -> DataFrame:
    """``df`` written as a complete snapshot of a layer, and read from there."""
    store.write_snapshot(df, SPEC.name, layer, run_id, SPEC.max_records_per_file)
    return store.read_snapshot(SPEC.name, layer, run_id, df.schema)


# ----- full history --------------------------------------------------------
def claims_feed_load(spark: SparkSession, base: str) -> DataFrame:
    """The claim warehouse after loading every landed file in order, with all layers and the run log stored."""
    return load_entity(spark, base, SPEC).warehouse()


def claims_feed_hold(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine left after loading every landed file in order, with all layers and the run log stored."""
    return load_entity(spark, base, SPEC).hold()


def claims_feed_run_log(spark: SparkSession, base: str) -> DataFrame:
    """Per file: run outcome, failing phase and phase row counts, as the load logged them."""
    return load_entity(spark, base, SPEC).run_counts().drop("batch", "started_at", "ended_at", "delivery", "checksum")


def claims_layer_counts_final(spark: SparkSession, base: str) -> DataFrame:
    """Rows per layer as the last successful run left them."""
    return feed_replay(spark, base).layer_counts()


def claims_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Per successful run and key of its own file: held, inserted, updated or unchanged.

    Read from the staged rows of every run, which stay in the shared folder.
    """
    store = SnapshotStore(spark, scratch_dir(spark, "change-history"))

    def keep(layer: str, df: DataFrame) -> DataFrame:
        return _stored(store, df, layer, 0)

    replay = feed_replay(spark, base, keep=keep)
    staged = replay.outcomes.filter(~F.col("_retried"))
    replay.release()
    return staged.select("file_id", K, SPEC.natural_key, "outcome", "DataChangeCode")


def claims_scd2_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every claim, stored or written by a run, with the time during which it was current."""
    v = feed_replay(spark, base).versions_written()
    return v.select(
        SPEC.natural_key,
        F.col("version").cast("int").alias("version"),
        *[c for c in SPEC.core_columns if c != SPEC.natural_key],
        F.col("_from").alias("EffectiveStartDate"),
        F.col("_to").alias("EffectiveEndDate"),
        F.col("_last").alias("IsCurrent"),
        "PipelineID",
        SPEC.hash_column,
    )


def hold_age_final(spark: SparkSession, base: str) -> DataFrame:
    """Per key left in quarantine: held since when, and how many runs retried it."""
    return feed_replay(spark, base).hold_age


def claims_incremental_load(spark: SparkSession, base: str, since=INCREMENTAL_SINCE) -> DataFrame:
    """The warehouse after applying only files landed at or after ``since``, with all layers and the run log stored."""
    return load_entity(spark, base, SPEC, since=since).warehouse()


def claims_replay_noop(spark: SparkSession, base: str) -> DataFrame:
    """Per successful file, the inserts and updates of applying it again: always none."""
    return feed_replay(spark, base).replay_counts()


def warehouse_diff_final(spark: SparkSession, base: str) -> DataFrame:
    """Claims inserted or changed by loading every file, with old and new amounts."""
    # Only written keys can differ, and only in the columns that a run writes.
    r = feed_replay(spark, base)
    values = [c for c in r.written_values.columns if c not in (K, "_writes")]
    new = r.written_values.select(K, "_writes", F.struct(*values).alias("_new"))
    old = r.dw0.select(K, F.struct(*values).alias("_old"))
    changed = F.col("_old").isNull() | ~F.col("_old").eqNullSafe(F.col("_new"))
    return new.join(old, K, "left").filter(changed).select(
        F.col(f"_new.{SPEC.natural_key}").alias(SPEC.natural_key),
        F.when(F.col("_old").isNull(), "inserted").otherwise("updated").alias("change"),
        F.col("_old.PaidAmount").alias("old_paid"),
        F.col("_old.BilledAmount").alias("old_billed"),
        F.col("_new.PaidAmount").alias("new_paid"),
        F.col("_new.BilledAmount").alias("new_billed"),
        F.col("_new.ClaimStatus").alias("new_status"),
        F.col("_writes").cast("long").alias("writes"),
    )


# ----- the next run --------------------------------------------------------
class NextRun:
    """The phases of the first run that succeeds, from the stored warehouse and hold.

    Failed runs change nothing, so files are tested a few at a time, in order,
    until one succeeds; only the rows of the files tested are read. If no run
    succeeds, nothing is staged, and warehouse and hold stay as they are.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.dw0 = tables.read_warehouse(spark, base, SPEC)
        self.hold0 = tables.read_hold(spark, base, SPEC)
        feed = tables.read_feed(spark, base, SPEC)
        listed = runs_from_feed_files(tables.read_feed_files(spark, base), SPEC.name).filter("present")
        first, at_once = None, FILES_TESTED
        while True:
            files = listed.orderBy(*RUN_ORDER).limit(at_once).collect()
            tested = F.col("file_id").isin([f["file_id"] for f in files])
            replay = Replay(feed=feed.filter(tested), runs=listed.filter(tested), dw0=self.dw0, hold0=self.hold0, spec=SPEC)
            first = replay.first_success
            replay.release()
            if first is not None or len(files) < at_once:
                break
            last_at, last_id = wall_time(files[-1]["run_at"]), F.lit(files[-1]["file_id"])
            listed = listed.filter((F.col("run_at") > last_at) | ((F.col("run_at") == last_at) & (F.col("file_id") > last_id)))
            at_once = min(2 * at_once, MOST_FILES_TESTED)
        self.file_id, self.run_at = first or (None, None)
        own = F.col("file_id") == F.lit(self.file_id).cast("long")
        self.src = feed.filter(own)
        self.raw = replay.versions.filter(own).select(*SPEC.core_columns, SPEC.load_date_column)

    @property
    def stg(self) -> DataFrame:
        staged = stage(self.raw, self.hold0, SPEC, self.file_id, self.run_at)
        return staged if self.file_id is not None else staged.limit(0)

    @property
    def classified(self) -> DataFrame:
        return classify(self.stg, self.dw0, SPEC)

    @property
    def hold(self) -> DataFrame:
        return self.hold0 if self.file_id is None else quarantine(self.stg, SPEC, self.run_at)

    @property
    def inserted(self) -> DataFrame:
        return new_rows(self.classified, SPEC, self.file_id, self.run_at, max_surrogate(self.dw0, SPEC))

    @property
    def warehouse(self) -> DataFrame:
        if self.file_id is None:
            return self.dw0
        return merge_scd1(self.dw0, self.classified, SPEC, self.file_id, self.run_at, max_surrogate(self.dw0, SPEC))

    def store_hold(self, store: SnapshotStore) -> DataFrame:
        """The new hold as a snapshot of its own; the old one stays as it is."""
        return self.hold0 if self.file_id is None else _stored(store, self.hold, "hold", self.file_id)

    def store_warehouse(self, store: SnapshotStore) -> DataFrame:
        """The new warehouse as a snapshot of its own, written once the rows that the run adds or changes pass all checks."""
        if self.file_id is None:
            return self.dw0
        staged = _stored(store, self.classified, "stg", self.file_id)
        require_loadable(staged, self.dw0, SPEC)
        added = _stored(store, new_rows(staged, SPEC, self.file_id, self.run_at, max_surrogate(self.dw0, SPEC)), "added", self.file_id)
        require_not_null(added, SPEC.dw_not_null, "load")
        changed = staged.filter(F.col("DataChangeCode") == CHANGED)
        require_not_null(changed, [c for c in SPEC.dw_not_null if c in SPEC.core_columns], "load")
        require_unique_after_adding(self.dw0, added, SPEC.dw_unique_keys, "load")
        whole = apply_changes(self.dw0, staged, SPEC, self.file_id, self.run_at).unionByName(added)
        return _stored(store, whole, "dw", self.file_id)


def claims_stage_next_file(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows of the next run: its extracted rows plus retried held rows."""
    nr = NextRun(spark, base)
    return nr.stg.drop("_retried")


def claims_quarantine_next_file(spark: SparkSession, base: str) -> DataFrame:
    """The hold after the next run, stored as a new snapshot."""
    return NextRun(spark, base).store_hold(SnapshotStore(spark, scratch_dir(spark, "next-hold")))


def claims_change_classify_next_file(spark: SparkSession, base: str) -> DataFrame:
    """Next run's staged keys as new (1), changed (2) or unchanged (0); NULL when invalid."""
    c = NextRun(spark, base).classified
    return c.select(K, SPEC.natural_key, (~F.col("IsError")).alias("valid"), "DataChangeCode")


def claims_load_next_file(spark: SparkSession, base: str) -> DataFrame:
    """The warehouse after the next run, checked and stored as a new snapshot after the hold."""
    store, run = SnapshotStore(spark, scratch_dir(spark, "next-load")), NextRun(spark, base)
    run.store_hold(store)
    return run.store_warehouse(store)


def claims_surrogate_keys_next_file(spark: SparkSession, base: str) -> DataFrame:
    """Surrogate keys given to the claims the next run inserts."""
    return NextRun(spark, base).inserted.select(SPEC.natural_key, SPEC.surrogate_key)


def claims_layer_counts_next_file(spark: SparkSession, base: str) -> DataFrame:
    """Rows per layer after the next run, as the loader's verification query reports them."""
    nr = NextRun(spark, base)
    stg = nr.stg

    def count(layer: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(layer).alias("layer"), "rows")

    return (
        count("src", nr.src)
        .unionByName(count("raw", stg))
        .unionByName(count("stg", stg))
        .unionByName(count("hold", nr.hold))
        .unionByName(count("dw", nr.warehouse))
    )


def next_run_load_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Natural keys the next run's inserts would repeat (empty when it can load)."""
    nr = NextRun(spark, base)
    return load_conflicts(nr.classified, nr.dw0, SPEC)


# ----- per-file phases against the given state ------------------------------
def _extractable(r: Replay) -> DataFrame:
    """Files that are present, within widths and without conflicting keys."""
    ok = r.run_status.filter(F.col("failed_phase").isNull() | (F.col("failed_phase") == "load"))
    return ok.select("file_id")


def claims_extract(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows of every extractable file, one per (file, key)."""
    r = feed_replay(spark, base)
    v = r.versions.join(_extractable(r), "file_id")
    return v.select("file_id", *SPEC.core_columns, SPEC.load_date_column)


def claims_stage_rows(spark: SparkSession, base: str) -> DataFrame:
    """Validation flag, hold reason and fingerprint of each extractable file's own rows."""
    r = feed_replay(spark, base)
    v = r.versions.join(_extractable(r), "file_id")
    return v.select("file_id", K, SPEC.natural_key, "IsError", "HoldReason", SPEC.hash_column)


def claims_hold_supersede(spark: SparkSession, base: str) -> DataFrame:
    """Per extractable file: the held keys it supersedes, and how many held rows it retries."""
    r = feed_replay(spark, base)
    keys = r.versions.join(_extractable(r), "file_id").select("file_id", K)
    hold = r.hold0.select(K, SPEC.natural_key, "HoldReason")
    superseded = keys.join(hold, K)
    hold_n = r.hold0_rows
    per_file = superseded.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    return superseded.join(per_file, "file_id").select(
        "file_id", K, SPEC.natural_key, "HoldReason", (F.lit(hold_n) - F.col("_n")).cast("long").alias("retried")
    )


def claims_change_preview(spark: SparkSession, base: str) -> DataFrame:
    """Per extractable file: its valid rows classified against the stored warehouse."""
    r = feed_replay(spark, base)
    v = r.versions.join(_extractable(r), "file_id").filter(F.col("_valid"))
    stored = r.dw0.select(K, F.col(SPEC.hash_column).alias("_stored"), F.lit(True).alias("_in_dw"))
    j = v.join(stored, K, "left")
    h = F.col(SPEC.hash_column)
    return j.groupBy("file_id").agg(
        F.count_if(F.col("_in_dw").isNull()).alias("new"),
        F.count_if(F.col("_in_dw").isNotNull() & (F.col("_stored").isNull() | (F.col("_stored") != h))).alias("changed"),
        F.count_if(F.col("_in_dw").isNotNull() & (F.col("_stored") == h)).alias("unchanged"),
    )


def claims_null_safe_change_preview(spark: SparkSession, base: str) -> DataFrame:
    """Per extractable file: how its changes to stored claims look under both fingerprints.

    Only valid rows whose key the warehouse holds are compared. ``changed``
    uses the stored default fingerprint (a missing one counts as changed);
    ``changed_null_safe`` compares NULL-safe fingerprints of the row and of
    the stored content. ``missed`` are changes the default fingerprint cannot
    see (a NULL moving between columns, a ``~`` inside a value); ``spurious``
    are rows it reports as changed although the content is equal (a missing
    or stale stored fingerprint). Together they size what switching the
    entity to the NULL-safe mode would rehash and reclassify.
    """
    r = feed_replay(spark, base)
    v = r.versions.join(_extractable(r), "file_id").filter(F.col("_valid"))
    v = v.select("file_id", K, SPEC.hash_column, null_safe_hash(SPEC.hash_columns).alias("_safe"))
    stored = r.dw0.select(
        K, F.col(SPEC.hash_column).alias("_stored"), null_safe_hash(SPEC.hash_columns).alias("_stored_safe")
    )
    j = v.join(stored, K)
    h = F.col(SPEC.hash_column)
    changed = F.col("_stored").isNull() | (F.col("_stored") != h)
    changed_safe = F.col("_stored_safe") != F.col("_safe")
    return j.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(changed).alias("changed"),
        F.count_if(changed_safe).alias("changed_null_safe"),
        F.count_if(changed_safe & ~changed).alias("missed"),
        F.count_if(changed & ~changed_safe).alias("spurious"),
    )


def hold_retry_cost(spark: SparkSession, base: str) -> DataFrame:
    """Per successful run: what the quarantine carried into it and what it left.

    ``hold_before`` rows were held when the run started; ``superseded`` of
    them arrived again in its file; the other ``retried`` rows rejoined the
    run, ``retried_loaded`` of them valid (only ever at the first run, when
    the starting hold has valid rows) and ``retried_still_held`` not. With
    ``newly_held``, the run's own invalid rows, they make ``held_after``.
    """
    r = feed_replay(spark, base)
    c = r.run_counts
    return r.succeeded.join(c, "file_id").select(
        "file_id",
        "run_at",
        F.col("_hold_before").alias("hold_before"),
        (F.col("_hold_before") - F.col("retried")).cast("long").alias("superseded"),
        "retried",
        F.col("_valid_retried").alias("retried_loaded"),
        (F.col("retried") - F.col("_valid_retried")).cast("long").alias("retried_still_held"),
        F.col("_invalid_own").alias("newly_held"),
        F.col("held").alias("held_after"),
    )


# ----- keys and fingerprints ------------------------------------------------
def _typed_distinct(spark: SparkSession, base: str) -> DataFrame:
    from tidemark.operators.extract import typed_records

    typed = typed_records(tables.read_feed(spark, base, SPEC), SPEC)
    return typed.select(*SPEC.core_columns).distinct()


def claim_alternate_keys(spark: SparkSession, base: str) -> DataFrame:
    """The business key of every distinct landed claim identifier."""
    from tidemark.functions.hashing import canonical_key

    ids = tables.read_feed(spark, base, SPEC).select(SPEC.natural_key).filter(F.col(SPEC.natural_key).isNotNull())
    return ids.distinct().select(SPEC.natural_key, canonical_key(SPEC.natural_key, SPEC.source_system).alias(K))


def claim_row_hashes(spark: SparkSession, base: str) -> DataFrame:
    """The change fingerprint of every distinct typed claim version."""
    d = _typed_distinct(spark, base)
    return d.select(*SPEC.business_names, row_hash(SPEC.hash_columns).alias("RowHash"))


def claim_row_hashes_null_safe(spark: SparkSession, base: str) -> DataFrame:
    """The NULL-safe fingerprint of every distinct typed claim version."""
    d = _typed_distinct(spark, base)
    return d.select(*SPEC.business_names, null_safe_hash(SPEC.hash_columns).alias("SafeHash"))


def claims_typed_landing(spark: SparkSession, base: str) -> DataFrame:
    """Every landed record with a claim identifier, typed and stamped, repeats kept."""
    from tidemark.operators.extract import typed_records

    t = typed_records(tables.read_feed(spark, base, SPEC), SPEC, keep=["file_id"])
    return t.select("file_id", SPEC.load_date_column, *SPEC.core_columns)



# ----- reference SQL (DuckDB, tables as views by name) ------------------------
_EXTRACTED = f"""
WITH x AS (
  SELECT DISTINCT file_id, AlternateKey, SourceSystem, {", ".join(_d.BUSINESS)} FROM ({_d.TYPED_FEED})
  WHERE file_id IN ({_d.EXTRACTABLE_FILES})),
ld AS (SELECT file_id, max(LoadDate) AS LoadDate FROM claim_feed GROUP BY file_id)
"""

EXTRACTED_ROWS_SQL = (
    _EXTRACTED
    + f"SELECT x.file_id, AlternateKey, SourceSystem, {', '.join(_d.BUSINESS)}, ld.LoadDate "
    "FROM x JOIN ld ON ld.file_id = x.file_id"
)

STAGED_ROW_FLAGS_SQL = (
    _EXTRACTED
    + "SELECT file_id, AlternateKey, ClaimID, (MemberID IS NULL OR ProviderID IS NULL) AS IsError, "
    "CASE WHEN MemberID IS NULL OR ProviderID IS NULL THEN concat(CASE WHEN MemberID IS NULL THEN 'MemberID; ' ELSE '' END, "
    "CASE WHEN ProviderID IS NULL THEN 'ProviderID; ' ELSE '' END) END AS HoldReason, "
    + _d.fingerprint()
    + " AS RowHash FROM x"
)

CHANGE_PREVIEW_SQL = (
    _EXTRACTED
    + ", v AS (SELECT x.file_id, x.AlternateKey, "
    + _d.fingerprint("x.", "x.SourceSystem")
    + """ AS h, w.AlternateKey IS NOT NULL AS in_dw, w.RowHash AS stored
  FROM x LEFT JOIN claim_warehouse w ON w.AlternateKey = x.AlternateKey
  WHERE x.MemberID IS NOT NULL AND x.ProviderID IS NOT NULL)
SELECT file_id, count(*) FILTER (WHERE NOT in_dw) AS new,
  count(*) FILTER (WHERE in_dw AND (stored IS NULL OR stored <> h)) AS changed,
  count(*) FILTER (WHERE in_dw AND stored = h) AS unchanged
FROM v GROUP BY file_id"""
)

NULL_SAFE_CHANGE_PREVIEW_SQL = (
    _EXTRACTED
    + ", v AS (SELECT x.file_id, "
    + _d.fingerprint("x.", "x.SourceSystem")
    + " AS h, "
    + _d.null_safe_fingerprint("x.", "x.SourceSystem")
    + " AS hs, w.RowHash AS stored, "
    + _d.null_safe_fingerprint("w.", "w.SourceSystem")
    + """ AS stored_safe
  FROM x JOIN claim_warehouse w ON w.AlternateKey = x.AlternateKey
  WHERE x.MemberID IS NOT NULL AND x.ProviderID IS NOT NULL)
SELECT file_id, count(*) AS matched,
  count(*) FILTER (WHERE stored IS NULL OR stored <> h) AS changed,
  count(*) FILTER (WHERE stored_safe <> hs) AS changed_null_safe,
  count(*) FILTER (WHERE stored_safe <> hs AND stored IS NOT NULL AND stored = h) AS missed,
  count(*) FILTER (WHERE (stored IS NULL OR stored <> h) AND stored_safe = hs) AS spurious
FROM v GROUP BY file_id"""
)

HOLD_SUPERSEDE_SQL = (
    _EXTRACTED
    + """, s AS (SELECT x.file_id, h.AlternateKey, h.ClaimID, h.HoldReason FROM x JOIN claim_hold h ON h.AlternateKey = x.AlternateKey)
SELECT file_id, AlternateKey, ClaimID, HoldReason,
  (SELECT count(*) FROM claim_hold) - count(*) OVER (PARTITION BY file_id) AS retried
FROM s"""
)
