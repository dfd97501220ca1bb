"""The entity loader: apply landed files to persisted layers, with a run log and safe restarts.

:meth:`EntityLoader.apply` loads the files that no earlier call loaded, in
``(run_at, file_id)`` order. Files are grouped into calendar batches, and one
or more batches are computed together and become visible in one commit. Every
file is its own run with its own outcome; :class:`Replay` computes them
together. For each commit the loader

1. logs the start of every file's run;
2. writes the raw and staged rows of its files, each with its batch;
3. writes what changed in the hold, then what changed in the warehouse, so a
   load that changes one claim stores one row. A batch that changes nothing
   stores nothing. Rows are counted and checked during these writes;
4. writes every run's outcome, counts and times;
5. writes a small commit record that names the snapshots of every layer, and
   tells what each batch read and changed, so the warehouse after each batch
   stays readable.

Readers follow the newest commit record: the last whole warehouse, overlaid
with the changes stored since. When those reach half its size they are merged
into a new whole, which keeps both reads and writes in proportion to the data.
Keys and fingerprints that follow from the rest of their row are stored empty,
and made anew by readers.

A load that stops half-way has no commit record. Its files are loaded again by
the next call, from the state before it, with all files that have landed
since. No file is applied twice, and none is skipped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.hashing import alternate_key, fingerprint, with_derived, without_derived
from tidemark.functions.times import wall_time
from tidemark.functions.validation import hold_reason, is_error
from tidemark.operators.checks import CheckFailed, require_unique_after_adding, unique_violations
from tidemark.operators.numbering import key_prefix_bucket
from tidemark.plans.replay import Replay
from tidemark.plans.runlog import RUN_EVENT_SCHEMA
from tidemark.sources.store import SnapshotStore, utc_now
from tidemark.spec import EntitySpec

# Stored changes are merged into a new whole table once they reach this share of its rows.
MERGE_SHARE = 0.5

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("failed_phase", T.StringType()),
        *[
            T.StructField(n, T.LongType())
            for n in ("landed", "dropped", "extracted", "retried", "staged", "held", "inserted", "updated", "unchanged")
        ],
        T.StructField("batch", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("delivery", T.StringType()),
        T.StructField("checksum", T.DecimalType(38, 0)),
    ]
)


class StopRequested(Exception):
    """Raised by the loader's test hook to simulate a crash at a chosen point."""


@dataclass
class BatchResult:
    seq: int
    files: int
    succeeded: int
    failed: int
    inserted: int
    updated: int
    warehouse_written: bool


def batch_label(batch_by: str) -> Column:
    """Name of the calendar batch (``day``, ``week``, ``month`` ...) of a run: its first date, or ``all``."""
    if batch_by == "all":
        return F.lit("all")
    return F.date_format(F.date_trunc(batch_by, F.col("run_at").cast("timestamp")), "yyyy-MM-dd")


class EntityLoader:
    def __init__(self, spark: SparkSession, store: SnapshotStore, spec: EntitySpec, pipeline_name: str | None = None):
        self.spark = spark
        self.store = store
        self.spec = spec
        self.name = spec.name
        self.pipeline_name = pipeline_name or f"load_{spec.name.lower()}"

    # ----- commits ---------------------------------------------------------
    @property
    def _commit_dir(self) -> str:
        return self.store.layer_dir(self.name, "_commits")

    def commits(self) -> list[dict]:
        """The records of all commits, oldest first."""
        return [self.store.read_record(self._commit_dir, n) for n in self.store.record_names(self._commit_dir)]

    def state(self) -> dict | None:
        """The newest commit record, or None before seeding."""
        names = self.store.record_names(self._commit_dir)
        return self.store.read_record(self._commit_dir, names[-1]) if names else None

    def _committed_attempts(self) -> set[str]:
        return set(self.store.record_names(self._commit_dir))

    def _seeded(self, state: dict | None) -> dict:
        state = state or self.state()
        if state is None:
            raise RuntimeError(f"{self.name}: no warehouse yet; seed the loader first")
        return state

    def _history(self, layer: str, schema: T.StructType) -> DataFrame:
        """Every committed snapshot of a layer as one table, each row with its ``batch``."""
        done = self._committed_attempts()
        paths = [p for (seq, attempt), p in sorted(self.store.attempts(self.name, layer).items()) if f"{seq:012d}.{attempt}" in done]
        return self._full(self.store.read_layer(self.name, layer, paths, schema))

    # ----- layers ------------------------------------------------------------
    def _derived(self, df: DataFrame) -> dict[str, Column]:
        """The columns of a layer that usually follow from its others, and how."""
        s = self.spec
        made = {s.key_column: alternate_key(s.source_system_column, s.natural_key), s.hash_column: fingerprint(s.hash_columns, s.null_safe_hash)}
        return {c: how for c, how in made.items() if c in df.columns}

    def _lean(self, df: DataFrame) -> DataFrame:
        """Rows as they are stored."""
        return df.withColumns({c: without_derived(c, how) for c, how in self._derived(df).items()})

    def _full(self, df: DataFrame) -> DataFrame:
        """Stored rows as they were given."""
        return df.withColumns({c: with_derived(c, how) for c, how in self._derived(df).items()})

    def _overlaid(self, layer: str, stored: dict, schema: T.StructType, left: Column | None = None) -> DataFrame:
        """A whole table with the changes stored since laid over it, newest per key; ``left`` marks keys that left it."""
        k = self.spec.key_column
        whole = self.store.read_layer(self.name, f"{layer}_whole", [stored["whole"]], schema).drop("run")
        if not stored["changes"]:
            return self._full(whole)
        extra = [T.StructField("held", T.BooleanType())] if left is not None else []
        changes = self.store.read_layer(
            self.name, layer, stored["changes"], T.StructType([*schema.fields, *extra, T.StructField("batch", T.StringType())])
        )
        if "until" in stored:
            # The state within a commit, after one of its batches.
            changes = changes.filter((F.col("run") != stored["within"]) | (F.col("batch") <= stored["until"]))
        if _is_due(stored):
            return self._merged(whole, changes, left).select(*schema.names)
        whole, changes = self._full(whole), self._full(changes)
        # Rows numbered after the whole table was stored are new, so they replace none of its rows.
        # Older changes name the same keys as the newest, so these need not be sorted out first.
        replaced = changes.filter(F.col(self.spec.surrogate_key) <= stored["largest"]) if "largest" in stored else changes
        if stored["repeats"]:
            newest = Window.partitionBy(k).orderBy(F.desc("run"), F.desc("batch"))
            changes = changes.withColumn("_nth", F.row_number().over(newest)).filter("_nth = 1")
        kept = whole.join(replaced.select(k), k, "left_anti").select(*schema.names)
        if left is not None:
            changes = changes.filter(~left)
        return kept.unionByName(changes.select(*schema.names))

    def _merged(self, whole: DataFrame, changes: DataFrame, left: Column | None) -> DataFrame:
        """A whole table and changes of much of it, as they are stored, brought together in one shuffle.

        Rows are dealt out by the start of their key. Keys and fingerprints are made anew after that.
        """
        k = self.spec.key_column
        rows = whole.unionByName(changes, allowMissingColumns=True)
        rows = rows.withColumn("_key", with_derived(k, self._derived(rows)[k])).withColumn("_bucket", key_prefix_bucket("_key")).drop("_key")
        rows = self._full(rows.repartition("_bucket"))
        # Rows of the whole table have no run, so they come last; without a change of their key, all stay.
        newest = Window.partitionBy("_bucket", k).orderBy(F.desc_nulls_last("run"), F.desc("batch"))
        rows = rows.withColumns({"_nth": F.row_number().over(newest), "_newest": F.first("run").over(newest)})
        changed = F.col("_nth") == 1 if left is None else (F.col("_nth") == 1) & ~left
        return rows.filter(F.when(F.col("run").isNull(), F.col("_newest").isNull()).otherwise(changed))

    def warehouse(self, state: dict | None = None) -> DataFrame:
        """The warehouse after the newest commit, or after the one whose record is given."""
        return self._overlaid("dw", self._seeded(state)["warehouse"], self.spec.dw_schema())

    def batch_states(self) -> list[dict]:
        """Per batch, oldest first: how far it read, what it changed, and its ``warehouse``, for :meth:`warehouse` to read."""
        states = []
        for name in self.store.record_names(self._commit_dir):
            commit = self.store.read_record(self._commit_dir, name)
            for b in commit.get("batches", []):
                states.append({**b, "compacted": False, "warehouse": {**commit["unmerged"], "within": name, "until": b["batch"], "rows": b["warehouse_rows"]}})
            if commit["seq"] and commit["compacted"]:
                # The merge at the end of a commit is the work of its last batch.
                states[-1].update(compacted=True, warehouse=commit["warehouse"])
        return states

    def hold(self, state: dict | None = None) -> DataFrame:
        """The quarantine after the newest commit, or after the one whose record is given."""
        state = self._seeded(state)
        held = self._overlaid("hold", state["hold"], self.spec.hold_schema(), ~F.col("held"))
        if state["held_at"] is None:
            return held
        # Rows still held rejoin every run, so the last successful one dates and judges them all.
        return held.withColumns({"InsertDate": wall_time(state["held_at"]), "HoldReason": hold_reason(self.spec.required)})

    def raw_history(self) -> DataFrame:
        """The extracted rows of every file loaded."""
        fields = [T.StructField("file_id", T.LongType()), *self.spec.raw_schema().fields, T.StructField("batch", T.StringType())]
        return self._history("raw", T.StructType(fields))

    def staged_history(self) -> DataFrame:
        """The staged rows of every successful run, with what became of each."""
        more = [("outcome", T.StringType()), ("retried", T.BooleanType()), ("batch", T.StringType())]
        return self._history("stg", T.StructType([*self.spec.stg_schema().fields, *[T.StructField(n, t) for n, t in more]]))

    def run_counts(self) -> DataFrame:
        """Per applied file: status, failing phase, phase row counts and times."""
        return self._history("runs", RUNS_SCHEMA).drop("run")

    def committed_files(self) -> DataFrame:
        return self.run_counts().select("file_id", "delivery", "checksum")

    def batches(self) -> DataFrame:
        """Per batch: its files in order, outcomes, layer sizes after it, and whether it stored warehouse rows.

        Sized by the calendar, not by the data.
        """
        first = self.store.read_record(self._commit_dir, self.store.record_names(self._commit_dir)[0])
        stored = [(b["batch"],) for b in self.batch_states() if b["changed"]]
        in_order = F.transform(F.array_sort(F.collect_list(F.struct("run_at", "file_id"))), lambda r: r["file_id"])
        done = F.col("status") == "Succeeded"
        per_batch = self.run_counts().groupBy("batch").agg(
            in_order.alias("file_ids"),
            F.count_if(done).alias("succeeded"),
            F.count_if(~done).alias("failed"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("inserted", "updated", "unchanged")],
            F.max_by("held", F.when(done, F.struct("run_at", "file_id"))).alias("_held"),
        )
        so_far = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
        rewritten = self.spark.createDataFrame(stored, "batch string").distinct().withColumn("_stored", F.lit(True))
        return per_batch.join(rewritten, "batch", "left").select(
            "batch",
            "file_ids",
            "succeeded",
            "failed",
            "inserted",
            "updated",
            "unchanged",
            F.coalesce(F.last("_held", True).over(so_far), F.lit(first["hold"]["rows"])).cast("long").alias("held"),
            (F.lit(first["warehouse"]["rows"]) + F.sum("inserted").over(so_far)).cast("long").alias("warehouse_rows"),
            F.coalesce("_stored", F.lit(False)).alias("warehouse_rewritten"),
        )

    # ----- seeding ---------------------------------------------------------
    def seed(self, warehouse: DataFrame, hold: DataFrame) -> None:
        """Start from an existing warehouse and hold, unless already seeded."""
        if self.state() is not None:
            return
        s = self.spec
        attempt = uuid.uuid4().hex[:8]
        rows = Observation()
        counted = warehouse.select(*s.dw_columns).observe(rows, F.count(F.lit(1)).alias("rows"), F.max(s.surrogate_key).alias("largest"))
        dw = self.store.write_snapshot(self._lean(counted), self.name, "dw_whole", 0, s.max_records_per_file, attempt)
        held = Observation()
        counted = hold.select(*s.hold_columns).observe(held, F.count(F.lit(1)).alias("rows"), F.count_if(~is_error(s.required)).alias("valid"))
        quarantine = self.store.write_snapshot(self._lean(counted), self.name, "hold_whole", 0, s.max_records_per_file, attempt)
        record = {
            "seq": 0,
            "warehouse": _whole(dw, rows.get.get("rows") or 0, largest=rows.get.get("largest") or 0),
            "hold": _whole(quarantine, held.get.get("rows") or 0),
            "largest_key": rows.get.get("largest") or 0,
            "valid_held": held.get.get("valid") or 0,
            # No run can load into a warehouse that holds a natural key twice.
            "repeats_keys": not unique_violations(warehouse, [s.natural_key]).isEmpty(),
            "held_at": None,
            "read_to": None,
        }
        self.store.write_record(self._commit_dir, f"{0:012d}.{attempt}", record)

    # ----- run log -----------------------------------------------------------
    def _log_starts(self, runs: DataFrame, name: str, group: str | None) -> DataFrame:
        """Log the start of every run; returns the runs as logged."""
        checksum = F.col("checksum") if "checksum" in runs.columns else F.lit(None)
        calls = runs.select(
            # A run has one start and one end; a file loaded again after a stop repeats its start.
            (F.col("file_id") * 2).alias("event_id"),
            F.col("file_id").alias("PipelineID"),
            F.lit("start").alias("event_type"),
            wall_time(utc_now()).alias("event_time"),
            F.lit(self.pipeline_name).alias("PipelineName"),
            F.lit(group).cast("string").alias("GroupName"),
            F.lit("Running").alias("Status"),
            F.lit(None).cast("long").alias("RowsProcessed"),
            F.lit(None).cast("string").alias("ErrorActivity"),
            F.lit(None).cast("string").alias("ErrorMessage"),
            "run_at",
            "present",
            "batch",
            checksum.cast("decimal(38,0)").alias("checksum"),
        )
        path = f"{self.store.runlog_dir}/{self.name}-start={name}"
        calls.write.mode("errorifexists").parquet(path)
        logged = self.spark.read.schema(calls.schema).parquet(path)
        return logged.select(F.col("PipelineID").alias("file_id"), "run_at", "present", "batch", "checksum")

    def run_events(self) -> DataFrame:
        """The loader's own run log: start and end calls of every file's run."""
        base = self.store.runlog_dir
        starts = [f"{base}/{n}" for n in self.store.folders(base) if n.startswith(f"{self.name}-start=")]
        if not starts:
            return self.spark.createDataFrame([], RUN_EVENT_SCHEMA)
        columns = F.struct(*[f.name for f in RUN_EVENT_SCHEMA.fields])
        started = self.spark.read.schema(RUN_EVENT_SCHEMA).parquet(*starts)
        started = started.groupBy("event_id").agg(F.min_by(columns, "event_time").alias("_call")).select("_call.*")
        failed = F.col("status") == "Failed"
        ended = self.run_counts().select(
            (F.col("file_id") * 2 + 1).alias("event_id"),
            F.col("file_id").alias("PipelineID"),
            F.lit("end").alias("event_type"),
            F.col("ended_at").alias("event_time"),
            F.lit(None).cast("string").alias("PipelineName"),
            F.lit(None).cast("string").alias("GroupName"),
            F.col("status").alias("Status"),
            F.col("extracted").alias("RowsProcessed"),
            F.when(failed, F.concat(F.lit(f"{self.name}."), "failed_phase")).alias("ErrorActivity"),
            F.when(
                failed, F.concat(F.lit(f"{self.name} run refused at "), "failed_phase", F.lit(" (file "), F.col("file_id").cast("string"), F.lit(")"))
            ).alias("ErrorMessage"),
        )
        return started.unionByName(ended)

    # ----- applying files ---------------------------------------------------
    def _refuse_split_files(self, runs: DataFrame, delivery: str) -> None:
        """Refuse a delivery with rows of a loaded file, unless it repeats whole files of another stream.

        A stream reads nothing twice, so if it brings rows of a file that it
        brought before, the file was split. A stream that lost its progress
        starts over under a new name and brings the old files again, whole.
        """
        stream = delivery.rsplit("-", 1)[0]
        given = runs if "checksum" in runs.columns else runs.withColumn("checksum", F.lit(None))
        loaded = self.committed_files().select("file_id", F.col("delivery").alias("_by"), F.col("checksum").alias("_loaded"))
        same = (F.col("checksum") == F.col("_loaded")) & ~F.coalesce(F.col("_by").startswith(f"{stream}-"), F.lit(False))
        split = given.join(loaded, "file_id").filter(~F.coalesce(same, F.lit(False))).select("file_id").limit(5).collect()
        if split:
            raise CheckFailed("land", f"{self.name}: more rows arrived for files already loaded: {[r[0] for r in split]}")

    def _pending(self, runs: DataFrame) -> DataFrame:
        """The runs whose files no commit has loaded.

        Runs may be told from the text of their files, which must not be
        shuffled for this, so the ids of the loaded files go to them.
        """
        return runs.join(F.broadcast(self.committed_files().select("file_id")), "file_id", "left_anti")

    def apply(
        self,
        feed: DataFrame,
        runs: DataFrame,
        *,
        batch_by: str = "month",
        batches_per_commit: int = 1,
        group: str | None = None,
        stop_after_hold_of_batch: int | None = None,
        delivery: str | None = None,
    ) -> list[BatchResult]:
        """Apply every run in ``runs`` not yet committed, in order, a few calendar batches at a time.

        A stream names each ``delivery``, which holds whole files only. One that
        is committed is a repetition and is skipped.
        """
        if delivery is not None:
            if any(attempt.endswith(f"_{delivery}") for attempt in self._committed_attempts()):
                return []
            self._refuse_split_files(runs, delivery)
        pending = self._pending(runs).withColumn("batch", batch_label(batch_by))
        # The calendar's batches, not files, each with the range of its file ids.
        batches = (
            pending.groupBy("batch")
            .agg(F.min("file_id").alias("first"), F.max("file_id").alias("last"), F.max("run_at").cast("string").alias("read_to"))
            .orderBy("batch")
            .collect()
        )
        results = []
        for i in range(0, len(batches), batches_per_commit):
            chosen = batches[i : i + batches_per_commit]
            stop = stop_after_hold_of_batch == i // batches_per_commit + 1
            results.append(self._apply_batches(feed, pending, chosen, batch_label(batch_by), group, stop, delivery))
        return results

    def _apply_batches(self, feed, pending, batches, batch: Column, group, stop, delivery) -> BatchResult:
        s = self.spec
        before = self._seeded(None)
        seq = before["seq"] + 1
        attempt = uuid.uuid4().hex[:8] + (f"_{delivery}" if delivery else "")
        name = f"{seq:012d}.{attempt}"
        started = utc_now()
        runs = self._log_starts(pending.filter(F.col("batch").between(batches[0]["batch"], batches[-1]["batch"])), name, group)
        # Only these files' rows are read: the range of ids reaches the Parquet scan.
        ids = F.col("file_id").between(min(b["first"] for b in batches), max(b["last"] for b in batches))
        rows = feed.filter(ids).join(runs.select("file_id"), "file_id", "left_semi")
        stored = self.warehouse(before)
        effect: dict = {}

        def keep(layer: str, df: DataFrame) -> DataFrame:
            """Store what the replay computes as the layer it is, and go on from there."""
            counts = {}
            if layer == "raw":
                df = df.join(runs.select("file_id", "batch"), "file_id")
            elif layer == "stg":
                outcome = F.col("outcome")
                df = df.withColumns({"PipelineID": F.col("file_id"), "IsError": ~F.col("_valid"), "retried": F.col("_retried")})
                counts = {what: F.count_if(outcome == what) for what in ("inserted", "updated")}
            effect.update(self._write(df, layer, seq, attempt, **counts))
            return self._full(self.spark.read.schema(df.schema).parquet(self._path(layer, seq, attempt)))

        r = Replay(
            feed=rows,
            runs=runs.select("file_id", "run_at", "present"),
            dw0=stored,
            hold0=self.hold(before),
            spec=s,
            known_state=(before["largest_key"], before["hold"]["rows"], before["valid_held"], before["repeats_keys"]),
            keep=keep,
            batch=batch,
        )
        hold_effect = self._write(r.hold_changes(), "hold", seq, attempt, rows=F.count(F.lit(1)))
        if stop:
            raise StopRequested(f"stopped after the hold write of batch {seq}")

        dw_effect = {"rows": 0, "largest": None}
        if effect["inserted"] + effect["updated"]:
            nulls = {f"_null_{c}": F.count_if(F.col(c).isNull()) for c in s.dw_not_null}
            dw_effect = self._write(r.warehouse_changes(), "dw", seq, attempt, rows=F.count(F.lit(1)), largest=F.max(s.surrogate_key), **nulls)
            # Nobody reads these rows before the commit, so these checks still refuse them in time.
            missing = {c: dw_effect[f"_null_{c}"] for c in s.dw_not_null if dw_effect[f"_null_{c}"]}
            if missing:
                raise CheckFailed("load", f"{self.name}: NULL in required columns: {missing}")
            if effect["inserted"]:
                written = self.spark.read.schema(s.dw_schema()).parquet(self._path("dw", seq, attempt))
                identity = dict.fromkeys([*s.dw_unique_keys, s.source_system_column, s.natural_key])
                added = written.filter(F.col(s.surrogate_key) > before["largest_key"]).select(*identity)
                if len(batches) > 1:
                    added = added.distinct()
                added = self._full(added).select(*s.dw_unique_keys)
                # They are numbered after every stored row, so only their other keys can meet stored ones.
                others = stored.withColumn(s.surrogate_key, F.lit(None).cast("long"))
                require_unique_after_adding(others, added, s.dw_unique_keys, "load")

        log = r.run_log.join(runs.select("file_id", "batch", "checksum"), "file_id").withColumns(
            {"started_at": wall_time(started), "ended_at": wall_time(utc_now()), "delivery": F.lit(delivery).cast("string")}
        )
        done = F.col("status") == "Succeeded"
        last = F.max(F.when(done, F.struct("run_at", "file_id", "held")))
        totals = self._write(
            log.select(*RUNS_SCHEMA.names), "runs", seq, attempt, files=F.count(F.lit(1)), succeeded=F.count_if(done), extracted=F.sum(F.when(done, F.col("extracted"))), at=last["run_at"].cast("string"), held=last["held"]
        )

        record = self._record(before, seq, attempt, len(batches), effect, hold_effect, dw_effect, totals)
        record["batches"] = self._batch_records(before, batches, seq, attempt, dw_effect["rows"] > 0)
        record["read_to"] = max(b["read_to"] for b in batches)
        if before["read_to"] is not None:
            record["read_to"] = max(record["read_to"], before["read_to"])
        self.store.write_record(self._commit_dir, name, record)
        # Cached frames of a finished batch would only slow the planning of
        # every later query, which is matched against each cached plan.
        r.release()
        return BatchResult(
            seq=seq,
            files=totals["files"],
            succeeded=totals["succeeded"],
            failed=totals["files"] - totals["succeeded"],
            inserted=effect["inserted"],
            updated=effect["updated"],
            warehouse_written=dw_effect["rows"] > 0,
        )

    def _path(self, layer: str, seq: int, attempt: str) -> str:
        return f"{self.store.layer_dir(self.name, layer)}/run={seq:012d}.{attempt}"

    def _write(self, df: DataFrame, layer: str, seq: int, attempt: str, **counts: Column) -> dict:
        """Write a layer's rows of one commit as they lie, each with its batch, and return what was counted on the way."""
        taken = Observation()
        if counts:
            df = df.observe(taken, *[c.alias(n) for n, c in counts.items()])
        self.store.write_snapshot(self._lean(df), self.name, layer, seq, self.spec.max_records_per_file, attempt)
        return dict(taken.get) if counts else {}

    def _batch_records(self, before: dict, batches, seq: int, attempt: str, changed: bool) -> list[dict]:
        """What each batch of a commit read and changed; sized by the calendar."""
        runs = self.spark.read.schema(RUNS_SCHEMA).parquet(self._path("runs", seq, attempt))
        per_batch = runs.groupBy("batch").agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("inserted"), F.lit(0)).alias("inserted"))
        told = {r["batch"]: r for r in per_batch.collect()}
        written = {}
        if changed:
            stored = self.spark.read.schema("batch string").parquet(self._path("dw", seq, attempt))
            written = dict(stored.groupBy("batch").count().collect())
        records, rows, read_to = [], before["warehouse"]["rows"], before["read_to"]
        for b in batches:
            run = told[b["batch"]]
            rows += run["inserted"]
            records.append(
                {"batch": b["batch"], "since": read_to, "files": run["files"], "changed": written.get(b["batch"], 0), "warehouse_rows": rows}
            )
            read_to = b["read_to"] if read_to is None else max(read_to, b["read_to"])
        return records

    def _record(self, before, seq, attempt, n_batches, effect, hold_effect, dw_effect, totals) -> dict:
        """The commit record of the new state; stored changes that have grown large are merged into a new whole first."""
        record = {
            "seq": seq,
            "largest_key": max(before["largest_key"], dw_effect["largest"] or 0),
            # Valid held rows load at the first run that succeeds.
            "valid_held": 0 if totals["succeeded"] else before["valid_held"],
            "repeats_keys": before["repeats_keys"],
            "held_at": totals["at"] or before["held_at"],
            "since": before["read_to"],
            "files": totals["files"],
            "succeeded": totals["succeeded"],
            "extracted": totals["extracted"] or 0,
            "changed": dw_effect["rows"],
            "compacted": False,
        }
        sizes = {"warehouse": before["warehouse"]["rows"] + effect["inserted"], "hold": before["hold"]["rows"]}
        if totals["succeeded"]:
            sizes["hold"] = totals["held"]
        for part, layer, written in (("warehouse", "dw", dw_effect["rows"]), ("hold", "hold", hold_effect["rows"])):
            stored = dict(before[part], rows=sizes[part])
            if written:
                stored["repeats"] = bool(stored["changes"]) or n_batches > 1
                stored["changes"] = [*stored["changes"], self._path(layer, seq, attempt)]
                stored["changed_rows"] += written
            record[part] = stored
        record["unmerged"] = record["warehouse"]
        for part, layer, read in (("warehouse", "dw", self.warehouse), ("hold", "hold", self.hold)):
            stored = record[part]
            if _is_due(stored):
                whole = self.store.write_snapshot(self._lean(read(record)), self.name, f"{layer}_whole", seq, self.spec.max_records_per_file, attempt)
                record[part] = _whole(whole, stored["rows"], **({"largest": record["largest_key"]} if part == "warehouse" else {}))
                record["compacted"] = record["compacted"] or part == "warehouse"
        record["rows_written"] = record["changed"] + (record["warehouse"]["rows"] if record["compacted"] else 0)
        return record


def _is_due(stored: dict) -> bool:
    """Whether a table's stored changes have grown so large that they are merged into a new whole."""
    return stored["repeats"] and stored["changed_rows"] >= MERGE_SHARE * stored["rows"]


def _whole(path: str, rows: int, **more: int) -> dict:
    """A table stored whole, without later changes; a warehouse also tells its ``largest`` surrogate key."""
    return {"whole": path, "rows": rows, "changes": [], "changed_rows": 0, "repeats": False, **more}


def require_file_present(runs: DataFrame, entity: str) -> None:
    """A load with no present file fails like a missing source file."""
    if runs.filter(F.col("present")).limit(1).count() == 0:
        raise CheckFailed("land", f"{entity}: no landed file to load (missing file)")
