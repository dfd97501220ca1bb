"""Layer snapshots and the run log on shared storage, without in-place updates.

Parquet tables cannot be updated in place, and overwriting a path while it is
being read destroys it. So every write of a layer goes to a new folder::

    <root>/<entity>/<layer>/run=<run_id>.<attempt>/part-*.parquet   (+ _SUCCESS)

Readers take the newest run whose folder carries the ``_SUCCESS`` marker,
which Spark's committer writes only after every file of the job is in place.
A half-written snapshot is therefore never visible, and the snapshot being
read stays intact while the next one is written. A write never replaces or
deletes a folder: an attempt that died half-way is simply ignored, and the
retry writes a new attempt folder beside it.

The run log is append-only: each start or end call adds one small file under
``<root>/_runlog/``; :func:`tidemark.plans.runlog.fold` turns it into one row
per run.

File-system calls go through the Hadoop ``FileSystem`` of the session, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.runlog import RUN_EVENT_SCHEMA


# Runs that are not a file's own, such as group runs, are numbered from here.
FIRST_RUN_ID = 1 << 61


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.first_run_id = FIRST_RUN_ID
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ----- file-system helpers ------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def folders(self, path: str) -> list[str]:
        """Names of the folders in a folder."""
        return sorted(self._children(path))

    def _file_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isFile()]

    # ----- small records --------------------------------------------------
    def record_names(self, folder: str) -> list[str]:
        """Names of the records in a folder, oldest first."""
        return sorted(n[:-5] for n in self._file_names(folder) if n.endswith(".json"))

    def write_record(self, folder: str, name: str, content: dict) -> None:
        """Write a small JSON record under a new name; readers see all of it or nothing."""
        path = f"{folder}/{name}.json"
        if self._exists(path):
            raise FileExistsError(path)
        draft = f"{folder}/.{name}.{uuid.uuid4().hex[:8]}"
        out = self._fs.create(self._Path(draft), False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        if not self._fs.rename(self._Path(draft), self._Path(path)):
            raise OSError(f"could not write {path}")

    def read_record(self, folder: str, name: str) -> dict:
        stream = self._fs.open(self._Path(f"{folder}/{name}.json"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    # ----- snapshots -----------------------------------------------------
    def layer_dir(self, entity: str, layer: str) -> str:
        return f"{self.root}/{entity}/{layer}"

    def attempts(self, entity: str, layer: str) -> dict[tuple[int, str], str]:
        """(run id, attempt) to folder, of every complete snapshot."""
        base = self.layer_dir(entity, layer)
        found: dict[tuple[int, str], str] = {}
        for name in sorted(self._children(base)):
            if name.startswith("run=") and self._exists(f"{base}/{name}/_SUCCESS"):
                run, _, attempt = name[4:].partition(".")
                found[int(run), attempt] = f"{base}/{name}"
        return found

    def _complete(self, entity: str, layer: str) -> dict[int, str]:
        """Run id to the folder of its first complete attempt."""
        found: dict[int, str] = {}
        for (run, _), path in self.attempts(entity, layer).items():
            found.setdefault(run, path)
        return found

    def snapshot_path(self, entity: str, layer: str, run_id: int) -> str:
        """The complete snapshot folder of a run (raises if there is none)."""
        found = self._complete(entity, layer)
        if int(run_id) not in found:
            raise FileNotFoundError(f"no complete {layer} snapshot for run {run_id}")
        return found[int(run_id)]

    def complete_runs(self, entity: str, layer: str) -> list[int]:
        """Run ids whose snapshot of ``layer`` is complete, oldest first."""
        return sorted(self._complete(entity, layer))

    def latest_run(self, entity: str, layer: str) -> int | None:
        runs = self.complete_runs(entity, layer)
        return runs[-1] if runs else None

    def has_snapshot(self, entity: str, layer: str, run_id: int) -> bool:
        return int(run_id) in self._complete(entity, layer)

    def write_snapshot(
        self,
        df: DataFrame,
        entity: str,
        layer: str,
        run_id: int,
        max_records: int | None = None,
        attempt: str | None = None,
    ) -> str:
        """Write ``df`` as the complete snapshot of ``layer`` for ``run_id``.

        ``max_records`` bounds the rows of every written file. Without an
        ``attempt``, an existing complete snapshot of the same run is left as
        it is. Writers whose rerun may hold other rows name their attempt, and
        read the one that they committed.
        """
        if attempt is None:
            found = self._complete(entity, layer)
            if int(run_id) in found:
                return found[int(run_id)]
        path = f"{self.layer_dir(entity, layer)}/run={int(run_id):012d}.{attempt or uuid.uuid4().hex[:8]}"
        # Keys and fingerprints hardly compress, so the other columns should do so well.
        w = df.write.mode("errorifexists").option("compression", "zstd")
        if max_records:
            w = w.option("maxRecordsPerFile", int(max_records))
        w.parquet(path)
        return path

    def read_snapshot(self, entity: str, layer: str, run_id: int, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.snapshot_path(entity, layer, run_id))

    def read_layer(self, entity: str, layer: str, paths: list[str], schema: T.StructType) -> DataFrame:
        """Several snapshots as one table; ``run`` tells them apart, in the order they were written."""
        if not paths:
            return self.spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
        whole = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
        return self.spark.read.option("basePath", self.layer_dir(entity, layer)).schema(whole).parquet(*paths)

    def read_latest(self, entity: str, layer: str, schema) -> DataFrame | None:
        run = self.latest_run(entity, layer)
        if run is None:
            return None
        return self.read_snapshot(entity, layer, run, schema)

    # ----- run log ---------------------------------------------------------
    @property
    def runlog_dir(self) -> str:
        return f"{self.root}/_runlog"

    def next_pipeline_id(self) -> int:
        """One writer per store: the next run id is the logged maximum plus one.

        File runs are known by their file's id, so these start far above them.
        """
        names = self._children(self.runlog_dir)
        ids = [int(n.split("=")[1].split("-")[0]) for n in names if n.startswith("call=")]
        return max([self.first_run_id - 1, *ids]) + 1

    def append_call(
        self,
        pipeline_id: int,
        event_type: str,
        event_time: dt.datetime,
        *,
        name: str | None = None,
        group: str | None = None,
        status: str,
        rows: int | None = None,
        error_activity: str | None = None,
        error_message: str | None = None,
    ) -> None:
        """Append one start or end call of a run (one tiny file, never rewritten)."""
        seq = len([n for n in self._children(self.runlog_dir) if n.startswith("call=")])
        row = (
            int(pipeline_id) * 2 + (event_type == "end"),
            int(pipeline_id),
            event_type,
            event_time,
            name,
            group,
            status,
            rows,
            error_activity,
            error_message,
        )
        df = self.spark.createDataFrame([row], RUN_EVENT_SCHEMA).coalesce(1)
        df.write.mode("errorifexists").parquet(f"{self.runlog_dir}/call={int(pipeline_id):012d}-{seq:09d}")

    def run_events(self) -> DataFrame:
        if not self._children(self.runlog_dir):
            return self.spark.createDataFrame([], RUN_EVENT_SCHEMA)
        return self.spark.read.schema(RUN_EVENT_SCHEMA).parquet(f"{self.runlog_dir}/call=*")


def utc_now() -> dt.datetime:
    """Whole-second UTC wall time without zone, the loader's audit clock."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def count_rows(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).first()[0])
