"""Stored results: an append-only versioned log and a replace-by-version table.

Plain Parquet has no transactions, and overwriting a path while reading it
destroys it, so both sinks only ever write new folders and mark them done
with Spark's ``_SUCCESS`` file. Readers list committed folders only:

* :class:`VersionedLog` keeps one folder per run (``run-<stamp>.<attempt>``).
  A run that is already committed appends nothing; a run that failed half-way
  left no ``_SUCCESS``, is ignored by readers and is written again under a new
  attempt name, so a rerun after a stop leaves the log as one clean run would.
* :class:`VersionedTable` keeps whole table versions (``v-<n>.<attempt>``); an
  upsert writes the merged table as the next version, so a failed write leaves
  the previous version readable.

Nothing is ever deleted or overwritten; pruning old versions is left to the
deployment's retention policy.

Folders are addressed through Hadoop's FileSystem API, so the same code works
on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.expressions import DateLike, to_datetime


RUN_STAMP = "%Y%m%dT%H%M%S%f"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def committed_children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Sub-folders of ``root`` named ``prefix...`` that hold a ``_SUCCESS`` marker, sorted by name."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (one machine, so local disk
    is shared by every task), a new temporary folder is used; on a cluster an
    unset checkpoint folder is an error. No session setting is changed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return tempfile.mkdtemp(prefix="tallyframe-")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the scratch root for one job's stored tables."""
    return f"{scratch_root(spark)}/tallyframe/{label}-{uuid.uuid4().hex[:12]}"


def run_stamp(run_ts: DateLike) -> str:
    """A sortable folder stamp for a run time."""
    return to_datetime(run_ts).strftime(RUN_STAMP)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def write_counted(df: DataFrame, folder: str) -> int:
    """Write ``df`` as Parquet and return its row count, observed in the same job."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(folder)
    return int(seen.get["rows"])


def _folder_rows(spark: SparkSession, folder: str, known: dict[str, int]) -> int:
    if folder not in known:
        known[folder] = spark.read.parquet(folder).count()
    return known[folder]


class VersionedLog:
    """Append-only log with one committed folder per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._rows: dict[str, int] = {}

    def runs(self) -> list[str]:
        """Committed run folders, one per run time (the first committed attempt)."""
        picked: dict[str, str] = {}
        for name in committed_children(self.spark, self.root, "run-"):
            picked.setdefault(name.split(".")[0], name)
        return [picked[k] for k in sorted(picked)]

    def has_run(self, run_ts: DateLike) -> bool:
        stamp = f"run-{run_stamp(run_ts)}"
        return any(r.split(".")[0] == stamp for r in self.runs())

    def last_run_before(self, run_ts: DateLike) -> dt.datetime | None:
        """The time of the newest committed run before ``run_ts``, whether it wrote rows or not."""
        stamps = [r.split(".")[0].removeprefix("run-") for r in self.runs()]
        earlier = [s for s in stamps if s < run_stamp(run_ts)]
        return dt.datetime.strptime(earlier[-1], RUN_STAMP) if earlier else None

    def read(self, schema: T.StructType, before: DateLike | None = None, through: DateLike | None = None) -> DataFrame:
        """All committed rows; ``before`` leaves out runs from that time on, ``through`` runs after it."""
        runs = self.runs()
        if through is not None:
            runs = [r for r in runs if r.split(".")[0] <= f"run-{run_stamp(through)}"]
        if before is not None:
            runs = [r for r in runs if r.split(".")[0] < f"run-{run_stamp(before)}"]
        if not runs:
            return _empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{r}" for r in runs])

    def new_attempt(self, run_ts: DateLike) -> str:
        """A folder name for an attempt at a run."""
        return f"run-{run_stamp(run_ts)}.{uuid.uuid4().hex[:8]}"

    def write_beside(self, label: str, rows: DataFrame, attempt: str) -> DataFrame:
        """Store a further table of a run and read it back. It counts once :meth:`append` commits the same attempt."""
        folder = f"{self.root}/{label}/{attempt}"
        rows.write.mode("errorifexists").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def read_beside(self, label: str, schema: T.StructType, before: DateLike) -> DataFrame:
        """The further tables of the committed runs before a time."""
        runs = [r for r in self.runs() if r.split(".")[0] < f"run-{run_stamp(before)}"]
        if not runs:
            return _empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{label}/{r}" for r in runs])

    def append(self, rows: DataFrame, run_ts: DateLike, attempt: str | None = None) -> int:
        """Write one run's rows; returns how many were written (0 if the run is stored)."""
        if self.has_run(run_ts):
            return 0
        folder = f"{self.root}/{attempt or self.new_attempt(run_ts)}"
        n = write_counted(rows, folder)
        self._rows[folder] = n
        return n

    def count(self, through: DateLike | None = None) -> int:
        """Rows stored over all committed runs, or those up to ``through`` (counts are remembered)."""
        runs = self.runs()
        if through is not None:
            runs = [r for r in runs if r.split(".")[0] <= f"run-{run_stamp(through)}"]
        return sum(_folder_rows(self.spark, f"{self.root}/{r}", self._rows) for r in runs)

    def rows_of(self, run_ts: DateLike) -> int:
        """Rows stored by the run at ``run_ts`` (0 if it is not committed)."""
        stamp = f"run-{run_stamp(run_ts)}"
        for r in self.runs():
            if r.split(".")[0] == stamp:
                return _folder_rows(self.spark, f"{self.root}/{r}", self._rows)
        return 0


class VersionedTable:
    """A table whose every write is a new committed version of one run; readers take the newest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._rows: dict[str, int] = {}

    def version(self, through: DateLike | None = None) -> str | None:
        """The newest committed version, or the newest of runs up to ``through``."""
        found: dict[str, str] = {}
        for name in committed_children(self.spark, self.root, "run-"):
            found.setdefault(name.split(".")[0], name)
        stamps = [s for s in found if through is None or s <= f"run-{run_stamp(through)}"]
        return found[max(stamps)] if stamps else None

    def has_run(self, run_ts: DateLike) -> bool:
        newest = self.version(run_ts)
        return newest is not None and newest.split(".")[0] == f"run-{run_stamp(run_ts)}"

    def _folders(self, version: str) -> list[str]:
        """Where a version's rows are: its own folder, and for a merge also that of the rows merged in."""
        fs, merged = _fs(self.spark, f"{self.root}/merged/{version}")
        return [f"{self.root}/{version}"] + ([f"{self.root}/merged/{version}"] if fs.exists(merged) else [])

    def read(self, schema: T.StructType, through: DateLike | None = None) -> DataFrame:
        version = self.version(through)
        if version is None:
            return _empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*self._folders(version))

    def write(self, df: DataFrame, run_ts: DateLike) -> str:
        folder = f"{self.root}/run-{run_stamp(run_ts)}.{uuid.uuid4().hex[:8]}"
        self._rows[folder] = write_counted(df, folder)
        return folder

    def merge(self, source: DataFrame, keys: list[str], run_ts: DateLike) -> None:
        """Write the next version: ``source`` upserted by ``keys`` into the newest one, NULL keys matching.

        The source is written once, as part of the version, and only keys are compared. The version counts once the
        rows that no source row replaces are written too. Repeated keys in the source are rejected.
        """
        attempt = f"run-{run_stamp(run_ts)}.{uuid.uuid4().hex[:8]}"
        merged = f"{self.root}/merged/{attempt}"
        self._rows[merged] = write_counted(source, merged)
        source = self.spark.read.schema(source.schema).parquet(merged)
        target = self.read(source.schema)
        new = F.col("new")
        sides = source.select(*keys, F.lit(1).alias("new")).unionByName(target.select(*keys, F.lit(0).alias("new")))
        repeated, kept = sides.groupBy(*keys).agg(F.sum(new).alias("new")).agg(F.count_if(new > 1), F.count_if(new == 0)).first()
        if repeated:
            raise ValueError(f"source has repeated keys on {keys}")
        rest = not_replaced(target, source, keys) if kept else _empty(self.spark, target.schema)
        folder = f"{self.root}/{attempt}"
        self._rows[folder] = write_counted(rest, folder)

    def count(self, through: DateLike | None = None) -> int:
        """Rows of the newest committed version, or of the newest up to ``through``."""
        version = self.version(through)
        return sum(_folder_rows(self.spark, f, self._rows) for f in self._folders(version)) if version else 0


def current_and_unseen(df: DataFrame, existing: DataFrame, keys: list[str], period: str,
                       current: dt.date) -> DataFrame:
    """Rows whose key is not stored yet, plus every row of the current period.

    The key match is null-safe, so a NULL key behaves like any other value.
    ``df`` is computed once: stored keys are flagged in one join.
    """
    stored = _renamed_keys(existing, keys).withColumn("_stored", F.lit(True))
    flagged = df.join(stored, _null_safe_match(keys), "left")
    return flagged.where((F.col(period) == F.lit(current).cast("date")) | F.col("_stored").isNull()).select(*df.columns)


def _renamed_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*[F.col(k).alias(f"_key_{k}") for k in keys]).distinct()


def _null_safe_match(keys: list[str]):
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_key_{k}"))
        cond = c if cond is None else cond & c
    return cond


def assert_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Reject a source with repeated keys (NULL keys compare equal)."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"source has repeated keys on {keys}")


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace matched rows and insert new ones, NULL keys matching; nothing is deleted."""
    return not_replaced(target, source, keys).unionByName(source.select(*target.columns))


def not_replaced(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key does not occur in ``source``, NULL keys matching."""
    return target.join(_renamed_keys(source, keys), _null_safe_match(keys), "left_anti")
