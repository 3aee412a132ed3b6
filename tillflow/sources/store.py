"""Table store: stored tables as Parquet snapshots plus a small control table.

Plain Parquet cannot be updated in place, and Spark refuses to overwrite a
path it is reading.  So every write of a table produces a new snapshot
folder, and the switch to it is a single appended row in the control table
(``_control``), written only after the snapshot is complete.  A job that dies
half-way leaves an unreferenced folder behind and the previous snapshot stays
current, so a rerun is safe.  The control table also holds each bronze
table's high-watermark and the row counts of every write.

Paths are plain strings handed to Spark's readers and writers, so the root
may be any shared file system the cluster can reach.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.sources import schemas

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("staged", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("removed", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("watermark", T.TimestampNTZType()),
        T.StructField("progress", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
    ]
)

# Folder-name prefix of a partition inside a snapshot, and the value Spark
# writes for a NULL partition key.
PART_COLUMN = "__part"
NULL_PART = "__HIVE_DEFAULT_PARTITION__"

# Ids and texts fill most of the tables; this codec stores them in far less space than Spark's default.
CODEC = "zstd"


@dataclass
class Commit:
    """One committed write of a table."""

    table_name: str
    seq: int
    path: str | None
    run_id: str
    operation: str
    staged: int | None = None
    updated: int | None = None
    inserted: int | None = None
    removed: int | None = None
    rows: int | None = None
    watermark: dt.datetime | None = None
    progress: str | None = None
    committed_at: dt.datetime | None = None
    parts: list[str] | None = None


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


class TableStore:
    """Snapshots of the pipeline's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """Open the store at ``root``; ``new`` says the folder was just created
        empty, so there is no control table to read yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = uuid.uuid4().hex[:12]
        self._latest: dict[str, Commit] | None = {} if new else None
        self._seq = 0
        self._pending: list[Commit] | None = None
        # Folders that this object has written, with the table each was for.
        self._made: dict[str, str] = {}

    # ------------------------------------------------------------ control table
    @property
    def control_path(self) -> str:
        return _join(self.root, "_control")

    def _load(self) -> dict[str, Commit]:
        if self._latest is None:
            self._latest = {}
            try:
                log = self.spark.read.schema(CONTROL_SCHEMA).parquet(self.control_path)
                newest = log.groupBy("table_name").agg(F.max_by(F.struct(*log.columns), "seq").alias("c"))
                # One row per table: bounded by the number of tables, not by data.
                for row in newest.select("c.*").collect():
                    self._latest[row["table_name"]] = Commit(**row.asDict())
            except Exception as exc:  # no control table yet: an empty store
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
            self._seq = max([c.seq for c in self._latest.values()], default=0)
        return self._latest

    def commits(self) -> DataFrame:
        """The whole control table (every write ever committed)."""
        if not self._load():
            return self.spark.createDataFrame([], CONTROL_SCHEMA)
        return self.spark.read.schema(CONTROL_SCHEMA).parquet(self.control_path)

    def _append(self, commit: Commit) -> None:
        commit.committed_at = dt.datetime.now()
        self._load()[commit.table_name] = commit
        if self._pending is not None:
            self._pending.append(commit)
        else:
            self._flush([commit])

    def _flush(self, commits: list[Commit]) -> None:
        rows = [tuple(getattr(c, f.name) for f in CONTROL_SCHEMA.fields) for c in commits]
        if rows:
            self.spark.createDataFrame(rows, CONTROL_SCHEMA).coalesce(1).write.mode("append").parquet(
                self.control_path
            )

    @contextmanager
    def transaction(self):
        """Group the commits of several writes into one control-table append.

        Inside the block later writes already read the new snapshots; the
        switch becomes visible to other readers only when the block ends
        without an error.  If it fails, the control table is unchanged and
        every table keeps its previous snapshot.
        """
        if self._pending is not None:
            yield self
            return
        self._pending = []
        before = dict(self._load())
        try:
            yield self
        except BaseException:
            self._latest = before
            self._pending = None
            raise
        pending, self._pending = self._pending, None
        self._flush(pending)

    def _next_seq(self) -> int:
        self._load()
        self._seq += 1
        return self._seq

    # ------------------------------------------------------------ tables
    def exists(self, name: str) -> bool:
        c = self._load().get(name)
        return c is not None and c.path is not None

    def last_commit(self, name: str) -> Commit | None:
        return self._load().get(name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current snapshot of a table; a missing table reads as empty.

        Tables of the pipeline are read with their declared schema; other
        tables with the schema stored in their files.
        """
        schema = schema or schemas.TABLE_SCHEMAS.get(name)
        c = self._load().get(name)
        if c is None or c.path is None:
            if schema is None:
                raise KeyError(f"table {name} does not exist and has no declared schema")
            return self.spark.createDataFrame([], schema)
        if c.parts is not None and not c.parts:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        table = reader.parquet(*(c.parts or [c.path]))
        # Folders of a clustered table add their own column, which is no part of the table.
        return table.select(*schema.fieldNames()) if schema is not None else table.drop(PART_COLUMN)

    # ------------------------------------------------------------ partitions
    @staticmethod
    def part_key(part_path: str) -> str:
        """Partition value of a part folder (``.../__part=<value>``)."""
        return part_path.rsplit(f"{PART_COLUMN}=", 1)[-1]

    def is_partitioned(self, name: str) -> bool:
        c = self._load().get(name)
        return c is not None and c.parts is not None

    def parts(self, name: str) -> list[str]:
        c = self._load().get(name)
        return list(c.parts or []) if c else []

    def read_parts(self, name: str, keys: set[str], schema: T.StructType | None = None) -> DataFrame:
        """Only the parts of ``name`` whose partition value is in ``keys``."""
        schema = schema or schemas.TABLE_SCHEMAS[name]
        chosen = [p for p in self.parts(name) if self.part_key(p) in keys]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*chosen)

    def watermark(self, name: str) -> dt.datetime | None:
        c = self._load().get(name)
        return c.watermark if c else None

    def progress(self, name: str) -> str | None:
        c = self._load().get(name)
        return c.progress if c else None

    def snapshot_path(self, name: str, seq: int) -> str:
        return _join(self.root, "tables", name, f"v{seq:08d}-{self.run_id}")

    def staging_path(self, label: str) -> str:
        return _join(self.root, "_staging", self.run_id, f"{label}-{uuid.uuid4().hex[:8]}")

    def stage(self, df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
        """Materialise ``df`` once in the shared staging area and read it back.

        This cuts the lineage (a lost executor recomputes from the staged
        files, not from the raw logs) and lets several consumers share one
        computation.  With ``folder`` the rows lie in one folder per value of
        that column, so a filter on it reads only those rows.
        """
        path = self.staging_path(label)
        self._made[path] = label.rsplit("-", 1)[0]
        writer = df.hint("rebalance", F.col(folder)).write.partitionBy(folder) if folder else df.write
        writer.mode("errorifexists").parquet(path, compression=CODEC)
        return self.spark.read.schema(df.schema).parquet(path)

    def write(
        self,
        name: str,
        df: DataFrame,
        operation: str,
        counts: dict | None = None,
        watermark_col: str | None = None,
        progress: str | None = None,
        layout=None,
        schema: T.StructType | None = None,
        partition_by=None,
        replaced: set[str] | None = None,
    ) -> Commit:
        """Write a new snapshot of ``name`` and commit it.

        ``counts`` gives the change counts (staged, updated, inserted,
        removed), or is a callable returning them once the write has run, as
        for counts observed during the write itself (no second pass).
        ``watermark_col`` records the greatest value of that column in the
        written snapshot as the table's high-watermark; only a write that
        replaces the whole table can move it back.

        With ``partition_by`` (a Column giving each row's partition value) the
        rows are written in one folder per value, and the snapshot is a list
        of part folders.  ``replaced`` names the partition values whose old
        parts the written rows replace; the old parts of every other value
        stay in the snapshot unchanged, so a write that touches a few
        partitions rewrites only those.  ``replaced=None`` replaces all.
        """
        schema = schema or schemas.TABLE_SCHEMAS.get(name)
        seq = self._next_seq()
        path = self.snapshot_path(name, seq)
        self._made[path] = name
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]) if schema else df
        metrics = [F.count(F.lit(1)).alias("rows")]
        if watermark_col:
            metrics.append(F.max(watermark_col).alias("watermark"))
        if partition_by is not None:
            out = out.withColumn(PART_COLUMN, partition_by)
            metrics.append(F.collect_set(PART_COLUMN).alias("written_parts"))
            metrics.append(F.count_if(F.col(PART_COLUMN).isNull()).alias("null_parts"))
        obs = Observation(f"write_{name}_{seq}")
        out = out.observe(obs, *metrics)
        writer = layout(out) if layout else out.write
        if partition_by is not None:
            writer = writer.partitionBy(PART_COLUMN)
        writer.mode("errorifexists").parquet(path, compression=CODEC)
        try:
            got = obs.get
        except Exception:
            # Plans that Spark folds into an empty local relation may report no
            # metrics row; recount from the written files instead.
            got = self.spark.read.schema(out.schema).parquet(path).agg(*metrics).first().asDict()
        prev = self._load().get(name)
        commit = Commit(name, seq, path, self.run_id, operation, rows=int(got.get("rows") or 0))
        if partition_by is not None:
            written = sorted(got.get("written_parts") or []) + ([NULL_PART] if got.get("null_parts") else [])
            kept = []
            if replaced is not None and prev is not None and prev.parts is not None:
                kept = [p for p in prev.parts if self.part_key(p) not in replaced]
            commit.parts = kept + [f"{path}/{PART_COLUMN}={v}" for v in written]
        marks = [m for m in (got.get("watermark") if watermark_col else None, prev.watermark if prev else None) if m]
        if watermark_col and replaced is None:
            commit.watermark = got.get("watermark")
        else:
            commit.watermark = max(marks) if marks else None
        got_counts = counts() if callable(counts) else (counts or {})
        for k, v in got_counts.items():
            setattr(commit, k, None if v is None else int(v))
        commit.progress = progress if progress is not None or prev is None else prev.progress
        self._append(commit)
        return commit

    def record(self, name: str, operation: str, **fields) -> Commit:
        """Commit metadata only (e.g. advance a watermark without new rows)."""
        prev = self._load().get(name)
        if prev is not None:
            fields = {"watermark": prev.watermark, "progress": prev.progress, "parts": prev.parts, "rows": prev.rows} | fields
        commit = Commit(name, self._next_seq(), prev.path if prev else None, self.run_id, operation, **fields)
        self._append(commit)
        return commit


    # ------------------------------------------------------------ clean-up
    def scattered_parts(self, name: str) -> set[str]:
        """Partition values whose rows lie in more than one folder, after small additions."""
        counts = Counter(map(self.part_key, self.parts(name)))
        return {key for key, n in counts.items() if n > 1}

    def remove_superseded(self) -> dict[str, int]:
        """Remove staged data and old versions that this object wrote and no table uses now.

        Gives the number of files removed per table.  Only folders written
        through this object are looked at, so other jobs' staged data and older
        versions stay.  The control table keeps its rows.  Frames read earlier
        from staged or replaced data can't be used afterwards.
        """
        if self._pending is not None:
            raise RuntimeError("superseded data can only be removed after the transaction has ended")
        self._latest = None
        used = {p for c in self._load().values() for p in ([c.path] if c.parts is None else c.parts)}
        jvm = self.spark._jvm
        removed: Counter[str] = Counter()
        for path, name in list(self._made.items()):
            folder = jvm.org.apache.hadoop.fs.Path(path)
            files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
            if path in used or not files.exists(folder):
                continue
            parts = {f"{path}/{status.getPath().getName()}": status.getPath() for status in files.listStatus(folder)}
            kept = used & parts.keys()
            gone = [p for key, p in parts.items() if key not in kept and PART_COLUMN in key] if kept else [folder]
            for each in gone:
                removed[name] += files.getContentSummary(each).getFileCount()
                files.delete(each, True)
            if not kept:
                del self._made[path]
        return dict(removed)
