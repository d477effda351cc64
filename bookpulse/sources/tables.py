"""Readers, writers and the job workspace.

Every job reads its inputs from a data folder holding one Parquet table per
name (``<folder>/<name>.parquet``) and writes its own tables under a
workspace folder.  The workspace is the shared folder the cluster names in
``spark.checkpoint.dir``; jobs never fall back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: list[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Parquet scan of one input table with its declared schema.

    Column pruning and filters applied later reach the scan through Catalyst.
    """
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_csv_lenient(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV with quoted multi-line cells; a cell that fails its type is null.

    Columns are matched to the declared schema by header name, so the file's
    column order does not matter.  Multi-line CSV cannot be split, so convert
    it to Parquet once before heavy work.
    """
    header = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
        .columns
    )
    by_name = {f.name: f for f in schema.fields}
    file_schema = T.StructType(
        [by_name.get(c, T.StructField(c, T.StringType())) for c in header]
    )
    df = (
        spark.read.schema(file_schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.select(*[c for c in schema.fieldNames() if c in header])


def write_table(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """Overwriting Parquet sink; a rerun replaces the table, never appends."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def _marker(path: str) -> str:
    return path.rstrip("/") + ".state"


def _set_marker(spark: SparkSession, path: str, done: bool) -> None:
    write_table(spark.createDataFrame([(done,)], "done boolean"), _marker(path))


def write_complete(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write a table between two marker writes, so a reader can tell a
    finished table from one a stopped run left half written."""
    _set_marker(spark, path, False)
    write_table(df, path)
    _set_marker(spark, path, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` was written by :func:`write_complete` to the end."""
    try:
        rows = spark.read.parquet(_marker(path)).collect()
    except AnalysisException as err:
        # a run that stopped while it wrote a marker leaves an empty folder
        if any(sign in str(err) for sign in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return False
        raise
    return bool(rows) and bool(rows[0]["done"])


class CommitLog:
    """Append-only log of committed versions, one folder per entry.

    An entry becomes visible only when its write commits, and entries are
    never rewritten, so a stop at any point leaves the log consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, version: int, entry: DataFrame) -> None:
        write_table(entry, os.path.join(self.path, f"version={version}"))

    def _read(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def entries(self) -> list:
        """Committed entries in version order (empty when none)."""
        df = self._read()
        return [] if df is None else df.orderBy("version").collect()

    def newest(self):
        """A row of the newest entry, or None; the others stay where they are."""
        df = self._read()
        return None if df is None else df.orderBy(F.desc("version")).first()

    def last(self):
        entries = self.entries()
        return entries[-1] if entries else None


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs write their tables under it"
        )
    return root


class Workspace:
    """Where one job keeps its tables.

    Table folders are derived from the job name and the input folder (and an
    optional version), so rerunning a job replaces its tables.
    """

    def __init__(
        self, spark: SparkSession, job: str, data_dir: str, root: str | None = None, version: str = ""
    ):
        self.spark = spark
        self.root = root or shared_root(spark)
        digest = hashlib.sha1(f"{os.path.abspath(data_dir)}|{version}".encode()).hexdigest()[:12]
        self.base = os.path.join(self.root, "bookpulse", digest, job)

    def table(self, name: str) -> str:
        return os.path.join(self.base, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the job's table ``name`` and return it read back."""
        path = self.table(name)
        write_table(df, path)
        return self.spark.read.parquet(path)


FILE_IDENTITY = ["path", "modificationTime", "length"]


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, modification time and length of the Parquet files at ``path``; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return files.option("pathGlobFilter", "*.parquet").load(path).select(*FILE_IDENTITY)


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A digest of the Parquet files under ``data_dir`` (paths, sizes, times).

    The per-file hashes are combined in one aggregate, so only a single row
    reaches the driver.
    """
    files = input_files(spark, data_dir).select(F.xxhash64(*FILE_IDENTITY).alias("h"))
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("x")).collect()[0]
    return f"{row['n']}-{row['x']}"


def state_folder(spark: SparkSession, source: str, folder: str) -> str:
    """Where under ``folder`` the state built from the files of ``source`` lives.

    New files continue the state.  When a file that it was built from was
    replaced or removed, the state starts again in a folder of its own.
    """
    files = input_files(spark, source)
    log = CommitLog(spark, os.path.join(folder, "inputs"))
    last = log.newest()
    generation, version = (last["generation"], last["version"]) if last else (1, 0)
    if last:
        known = spark.read.parquet(log.path).where(F.col("generation") == generation).select(*FILE_IDENTITY)
        if known.join(files, FILE_IDENTITY, "left_anti").limit(1).count():
            generation += 1
        else:
            files = files.join(known, FILE_IDENTITY, "left_anti")
    if files.limit(1).count():
        log.append(version + 1, files.withColumn("generation", F.lit(generation)))
    return os.path.join(folder, f"state-{generation}")


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small reference table, refusing one over ``limit`` rows.

    Only fixed-size inputs (word lists, prompts, top-k anchors) go through
    here.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} holds more than {limit} rows")
    return rows
