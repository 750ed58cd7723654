"""Keyed tables stored as date-partitioned Parquet.

A :class:`Warehouse` is a folder of tables, each described by a
:class:`~adspark.specs.TableSpec`.  A merge first writes its batch to a staging
folder, so the batch is computed once.  Only the dates it carries are then read,
merged and staged, and the staged rows replace those date partitions with a
dynamic partition overwrite.  A failure before that leaves the target as it was;
a publish that stopped midway is finished by the next merge or by
:meth:`Warehouse.recover`.  If the first batch of a new table comes dealt by date, it is
staged as the table will be and becomes it in one move, so its rows are written once.
Reads never write.  A table has one writer at a time.

Tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless a root is given.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adspark.operators.merge import INSERTED, DuplicateKeyError, duplicate_keys, merge_update, upsert_replace
from adspark.specs import TableSpec


# Marks in a staging folder: all rows are written; they replaced the table's.
READY = "_READY"
PUBLISHED = "_PUBLISHED"

# Names the partition of rows without a date.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# Tables are read many times, so they are worth a denser codec than Spark's default.
CODEC = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


@dataclass
class MergeResult:
    """What a keyed write did: the dates it touched, the batch's rows and, for an
    update, how many of them were new keys."""

    table: str
    dates: list
    rows: int
    inserted: int | None = None


class Warehouse:
    """A folder of date-partitioned keyed tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Warehouse:
        """A new, empty warehouse for one run, under the shared folder."""
        return cls(spark, f"{shared_root(spark)}/adspark/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether a table's folder holds data or a commit marker.  Clusters may
        write no markers, so data alone counts."""
        fs = _FileSystem.of(self.spark, self.path(name))
        if fs is not None:
            names = fs.children(self.path(name)) if fs.exists(self.path(name)) else []
            return any(n == "_SUCCESS" or not n.startswith(("_", ".")) for n in names)
        try:
            self.spark.read.parquet(self.path(name))
            return True
        except AnalysisException:
            return False

    def read(self, spec: TableSpec, dates: list | None = None) -> DataFrame:
        """The table's rows in spec column order; empty if it was never written.

        With ``dates``, only those date partitions are listed and read.
        """
        if not self.exists(spec.name):
            return self.spark.createDataFrame([], spec.schema)
        root = self.path(spec.name)
        reader = self.spark.read.schema(spec.schema)
        if dates is not None and spec.partition_by:
            present = self._partition_folders(spec)
            paths = [
                self._partition_path(spec, d)
                for d in dates
                if present is None or self._partition_folder(spec, d) in present
            ]
            if not paths:
                return self.spark.createDataFrame([], spec.schema)
            df = reader.option("basePath", root).parquet(*paths)
        else:
            df = reader.parquet(root)
        return df.select(*spec.columns)

    def numbered(self, name: str, label: str) -> list[int]:
        """The numbers of a side output's folders ``<label>=<number>``, in order."""
        fs, prefix = _FileSystem.of(self.spark, self.path(name)), f"{label}="
        if fs is None:
            raise RuntimeError("the warehouse's folders cannot be listed from here")
        names = fs.children(self.path(name)) if fs.exists(self.path(name)) else []
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))

    @staticmethod
    def _partition_folder(spec: TableSpec, value) -> str:
        text = NULL_FOLDER if value is None else str(value)
        return f"{spec.partition_by}={text}"

    def _partition_path(self, spec: TableSpec, value) -> str:
        return f"{self.path(spec.name)}/{self._partition_folder(spec, value)}"

    def _partition_folders(self, spec: TableSpec) -> set[str] | None:
        """Names of a table's partition folders, from one listing of its root;
        None when the file system cannot be listed from here."""
        fs = _FileSystem.of(self.spark, self.path(spec.name))
        if fs is None:
            return None
        prefix = f"{spec.partition_by}="
        return {name for name in fs.children(self.path(spec.name)) if name.startswith(prefix)}

    def latest_date(self, spec: TableSpec):
        """The greatest non-null date partition of a table, from its folder
        names alone (no data is read); None for an empty table."""
        if not self.exists(spec.name):
            return None
        folders = self._partition_folders(spec)
        if folders is None:
            return self.read(spec).agg(F.max(spec.partition_by)).first()[0]
        return max((d for d in _folder_dates(spec, folders) if d is not None), default=None)

    def create_tables(self, *specs: TableSpec) -> None:
        """Creates each table that does not exist yet; existing tables are untouched."""
        for spec in specs:
            if not self.exists(spec.name):
                self._write(self.spark.createDataFrame([], spec.schema), spec, self.path(spec.name), "overwrite")

    def register_views(self, *specs: TableSpec) -> list[str]:
        """Registers each written table as a temporary view under its name, so
        it can be queried with ``spark.sql``; returns the names registered.

        The views read the tables' folders, so date filters in SQL prune
        partitions just as DataFrame filters do.
        """
        names = []
        for spec in specs:
            if self.exists(spec.name):
                self.read(spec).createOrReplaceTempView(spec.name)
                names.append(spec.name)
        return names

    def import_table(self, spec: TableSpec, rows: DataFrame) -> None:
        """Writes a table's full contents (first import of a feed's history)."""
        self._write(rows.select(*spec.columns), spec, self.path(spec.name), "overwrite")

    def append(self, name: str, rows: DataFrame) -> None:
        """Appends rows to an unkeyed side output (rejects, quarantine)."""
        rows.write.mode("append").parquet(self.path(name))

    def read_side(self, name: str, schema) -> DataFrame:
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def upsert(
        self, spec: TableSpec, batch: DataFrame, key, mode: str = "replace", update_columns: list[str] | None = None, dealt: bool = False
    ) -> MergeResult:
        """Merges ``batch`` into the table by ``key`` and persists it.

        ``mode="replace"`` replaces matched rows whole; ``mode="update"``
        updates the batch's columns on every matched copy and keeps the rest.
        A batch that holds a key twice is refused with
        :class:`~adspark.operators.merge.DuplicateKeyError` before anything is
        written to the table.  An empty batch writes nothing.  ``dealt`` tells that
        the batch is partitioned by date already, so that a new table needs no shuffle.
        """
        if mode not in ("replace", "update"):
            raise ValueError(f"unknown merge mode {mode!r}")
        self.recover(spec)
        if dealt and mode == "replace":
            fs = _FileSystem.of(self.spark, self.path(spec.name))
            if fs is not None and not fs.exists(self.path(spec.name)):
                return self._create(fs, spec, batch, key)
        stage, staged = self.stage_batch(spec, batch if mode == "update" else batch.select(*spec.columns))
        stages = [stage]
        try:
            result = self._merge(spec, staged, key, mode, update_columns, stages)
        except Exception:
            self._remove_own(*stages)
            raise
        self._remove_own(*stages[:-1])
        if result.rows:
            self._publish(spec, stages[-1])
        self._remove_own(stages[-1])
        return result

    def _create(self, fs: _FileSystem, spec: TableSpec, batch: DataFrame, key) -> MergeResult:
        """Makes a new table of a batch that is dealt by date.  Repeated keys are looked for while it is
        written, where the rows of a date are together anyway."""
        counted, seen = counted_keys(_typed(spec, batch.select(*spec.columns)), [spec.partition_by, *key])
        stage = self._new_stage(spec)
        try:
            with uncoalesced(self.spark):
                counted.write.partitionBy(spec.partition_by).option("compression", CODEC).parquet(stage)
            if (seen.get["most"] or 0) > 1:
                raise DuplicateKeyError(f"batch holds duplicate keys on {list(key)}")
            result = MergeResult(spec.name, _folder_dates(spec, fs.children(stage)), seen.get["rows"] or 0)
            result.inserted = result.rows
            if result.rows:
                fs.rename(stage, self.path(spec.name))
                return result
        except Exception:
            self._remove_own(stage)
            raise
        self._remove_own(stage)
        return result

    def _merge(self, spec: TableSpec, staged: DataFrame, key, mode: str, update_columns, stages: list[str]) -> MergeResult:
        """Merges a staged batch with the table's rows of its dates into one more
        stage.  If the table has none of them, the batch itself is what to publish."""
        rows_by_date = staged_dates(staged, spec.partition_by, key)
        dates = sorted(rows_by_date, key=lambda d: (d is None, d)) if spec.partition_by else []
        result = MergeResult(spec.name, dates, sum(rows_by_date.values()))
        if not result.rows or not self._holds_any(spec, dates):
            result.inserted = result.rows
            return result
        current = self.read(spec, dates if spec.partition_by else None)
        if mode == "update":
            new_keys = Observation()
            merged = merge_update(current, staged, key, update_columns)
            merged = merged.observe(new_keys, F.count_if(INSERTED).alias("n")).drop(INSERTED)
            stages.append(self.stage_batch(spec, merged)[0])
            result.inserted = new_keys.get["n"]
        else:
            # Rows of a table without a key replace nothing.
            merged = upsert_replace(current, staged, key) if key else current.unionByName(staged)
            stages.append(self.stage_batch(spec, merged)[0])
        return result

    def _holds_any(self, spec: TableSpec, dates: list) -> bool:
        """Whether the table may hold rows of any of the dates."""
        if not self.exists(spec.name):
            return False
        present = self._partition_folders(spec) if spec.partition_by else None
        return present is None or any(self._partition_folder(spec, d) in present for d in dates)

    def stage_batch(self, spec: TableSpec, rows: DataFrame) -> tuple[str, DataFrame]:
        """Writes ``rows`` to a new staging folder of this warehouse and returns
        the folder and the staged rows read back, typed as the table is.

        Reading the staged copy cuts the lineage, so rows are computed once, and a
        table can be overwritten from rows that were computed by reading it.
        """
        stage, typed = self._new_stage(spec), _typed(spec, rows)
        typed.write.parquet(stage)
        return stage, self.spark.read.schema(typed.schema).parquet(stage)

    def _new_stage(self, spec: TableSpec) -> str:
        return self.path(f"_staging/{spec.name}-{uuid.uuid4().hex[:12]}")

    def _publish(self, spec: TableSpec, stage: str) -> None:
        """Replaces the table's partitions that a stage covers.  The stage is marked
        ready first, so that :meth:`recover` can publish it again, which gives the
        same table however far the first attempt came."""
        fs = _FileSystem.of(self.spark, stage)
        if fs is not None:
            fs.touch(f"{stage}/{READY}")
        staged = self.spark.read.schema(spec.schema).parquet(stage)
        self._write(staged, spec, self.path(spec.name), "overwrite", dynamic=True)

    def recover(self, *specs: TableSpec) -> None:
        """Finishes publishes that stopped midway.  Only a table's writer may call
        this, as every merge does before it reads the table."""
        for spec in specs:
            folder, _, prefix = self.path(f"_staging/{spec.name}-").rpartition("/")
            fs = _FileSystem.of(self.spark, folder)
            if fs is None or not fs.exists(folder):
                continue
            for name in fs.children(folder):
                stage = f"{folder}/{name}"
                ours = re.fullmatch(re.escape(prefix) + "[0-9a-f]{12}", name)
                if ours and fs.exists(f"{stage}/{READY}") and not fs.exists(f"{stage}/{PUBLISHED}"):
                    self._publish(spec, stage)
                    fs.touch(f"{stage}/{PUBLISHED}")

    def _write(self, rows: DataFrame, spec: TableSpec, path: str, mode: str, dynamic: bool = False) -> None:
        writer_rows = rows
        if spec.partition_by:
            # Rebalancing on the partition column sends each date to its own
            # writer, and adaptive execution splits a heavy date over several.
            writer_rows = rows.hint("rebalance", spec.partition_by)
        w = writer_rows.write.mode(mode).option("compression", CODEC)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
        if spec.partition_by:
            w = w.partitionBy(spec.partition_by)
            with uncoalesced(self.spark):
                w.parquet(path)
        else:
            w.parquet(path)

    def _remove_own(self, *stages: str) -> None:
        """Deletes staging folders this warehouse created in the same run."""
        for stage in stages:
            fs = _FileSystem.of(self.spark, stage)
            if fs is not None:
                fs.delete(stage)


@contextmanager
def uncoalesced(spark: SparkSession):
    """Keeps adaptive execution from merging small shuffle partitions while a
    date-partitioned table is written.

    Merging would hand hundreds of small dates to one task, which then writes
    every date's file in turn; without it each date is written by its own task,
    and skewed dates are still split.  The previous setting is restored.
    """
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_keyed(wh: Warehouse, batch: DataFrame, spec: TableSpec, mode: str = "replace") -> MergeResult:
    """Persists a keyed merge of ``batch`` into ``spec``'s table in ``wh`` by the
    table's key: ``replace`` swaps matched rows whole, ``update`` sets the
    batch's columns on matched rows.  An empty batch writes nothing."""
    return wh.upsert(spec, batch, spec.key, mode=mode)


class _FileSystem:
    """The Hadoop file system behind a path (existence, listing, delete)."""

    def __init__(self, spark: SparkSession, jfs, jvm):
        self._fs = jfs
        self._jvm = jvm

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> _FileSystem | None:
        jvm = getattr(spark, "_jvm", None)
        if jvm is None:
            return None
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return cls(spark, jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jvm)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        return bool(self._fs.isDirectory(self._path(path)))

    def children(self, path: str) -> list[str]:
        return [st.getPath().getName() for st in self._fs.listStatus(self._path(path))]

    def touch(self, path: str) -> None:
        self._fs.create(self._path(path)).close()

    def rename(self, path: str, to: str) -> None:
        if not self._fs.rename(self._path(path), self._path(to)):
            raise OSError(f"could not move {path} to {to}")

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


def _typed(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """The rows with the types of the table's columns."""
    return rows.select(*[F.col(c).cast(spec.schema[c].dataType).alias(c) for c in rows.columns])


def _folder_dates(spec: TableSpec, names) -> list:
    """The dates among a table's folder names in order, null last."""
    prefix = f"{spec.partition_by}="
    values = [n[len(prefix):] for n in names if n.startswith(prefix)]
    dates = sorted(dt.date.fromisoformat(v) for v in values if v != NULL_FOLDER)
    return dates + [None] * (NULL_FOLDER in values)


def counted_keys(rows: DataFrame, key) -> tuple[DataFrame, Observation]:
    """``rows`` with one row per key (null matching null), and how many ``rows`` there
    were and ``most`` had one key, known once they are written."""
    key = list(dict.fromkeys(key))
    rest = [c for c in rows.columns if c not in key]
    seen = Observation()
    counted = rows.groupBy(*key).agg(F.max(F.struct(*rest)).alias("_row"), F.count("*").alias("_copies"))
    counted = counted.observe(seen, F.sum("_copies").alias("rows"), F.max("_copies").alias("most"))
    return counted.select(*[F.col(c) if c in key else F.col("_row")[c].alias(c) for c in rows.columns]), seen


def rows_per_key(batch: DataFrame, date_col: str | None, key) -> DataFrame:
    """Rows per date and key, with a hash in place of the key, so that its texts are
    not shuffled.  Different keys may share a hash."""
    day = F.col(date_col) if date_col else F.lit(None).cast("date")
    # Hashes skip nulls, so which columns are null is hashed too.
    hashed = [F.xxhash64(*key, *[F.isnull(k) for k in key]).alias("_key")] if key else []
    return batch.groupBy(day.alias("_day"), *hashed).agg(F.count("*").alias("_rows"))


def staged_dates(batch: DataFrame, date_col: str | None, key) -> dict:
    """The batch's rows per date, counted in the pass that looks for repeated keys,
    which are refused with :class:`~adspark.operators.merge.DuplicateKeyError`.

    Only if a hash of a key repeats on a date are the keys themselves compared.  One
    value per day comes to the driver, however many rows the batch has.
    """
    per_day = rows_per_key(batch, date_col, key).groupBy("_day").agg(F.sum("_rows"), F.max("_rows")).collect()
    if key and any(most > 1 for _, _, most in per_day):
        columns = dict.fromkeys([date_col, *key] if date_col else key)
        if not duplicate_keys(batch, columns).isEmpty():
            raise DuplicateKeyError(f"batch holds duplicate keys on {list(key)}")
    return {date: rows for date, rows, _ in per_day}


def batch_dates(batch: DataFrame, date_col: str = "date") -> list:
    """The distinct dates a batch carries.

    The result is bounded by the calendar span of the batch (one value per
    day), not by its row count, so it is safe to bring to the driver; it turns
    into a partition filter on the target.
    """
    return sorted((r[0] for r in batch.select(date_col).distinct().collect()), key=lambda d: (d is None, d))


def date_in(col: str, dates: list) -> F.Column:
    """Partition filter for a list of dates, the null partition included if listed.

    Written as one SQL ``IN`` list, so a long list of dates costs one
    expression to build and still prunes partitions.
    """
    real = sorted({as_date(d) for d in dates if d is not None})
    name = "`" + col.replace("`", "``") + "`"
    cond = F.expr(f"{name} IN ({', '.join(f"DATE'{d.isoformat()}'" for d in real)})") if real else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(col).isNull()
    return cond


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
