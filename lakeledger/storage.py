"""Table storage on a shared folder: append-only tables and versioned keyed tables.

* Append-only tables (raw, silver, rejects, load history) are Parquet partitioned by
  ``load_id``. A load overwrites the folder of its own id and no other, so a retried or
  replayed load replaces its earlier attempt whole, also when it has fewer rows or none.
* Keyed tables (the cohort summary) are written whole into a new version folder on every
  merge and the highest finished version is current, so a merge never overwrites the files
  it is reading.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeledger.session import new_run_dir

VERSION_PREFIX = "version="
# Folders that a task writes side by side; rows of further ones are sorted by folder first.
OPEN_FOLDERS = 50


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` from a copy in the shared folder, so that several uses compute it only once."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give the session's option ``key`` another value for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Lakehouse:
    """The four layers (raw, silver, curated, analytics) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table.lower()}"

    # Append-only tables -------------------------------------------------------------------

    def append(self, layer: str, table: str, rows: DataFrame, load_id: int, partition_by: Sequence[str] = ()) -> None:
        """Write ``rows`` as the ``load_id`` partition of the table, replacing an earlier attempt.

        ``partition_by`` adds partition columns below the load (for example the valuation date),
        so readers that filter on them read only the matching folders. A task keeps a file open in each
        of them, instead of holding all its rows to sort them by folder.
        """
        writer = rows.drop("load_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with setting(rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS if partition_by else 0)):
            writer.parquet(f"{self.path(layer, table)}/load_id={load_id}")

    def read(self, layer: str, table: str, schema: StructType | None = None) -> DataFrame:
        """All rows of an append-only table; an empty frame of ``schema`` before the first load.

        With ``schema``, partition columns take their declared types instead of inferred ones.
        """
        path = self.path(layer, table)
        if not path_exists(self.spark, path) or not any("=" in name for name in list_children(self.spark, path)):
            if schema is None:
                raise FileNotFoundError(path)
            return self.spark.createDataFrame([], schema)
        if schema is not None:
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.read.parquet(path)

    def read_load(self, layer: str, table: str, load_id: int, schema: StructType | None = None) -> DataFrame:
        """Rows written by one load; partition pruning reads only its folders.

        A load that wrote no rows reads as an empty frame of ``schema``.
        """
        path = self.path(layer, table)
        if not path_exists(self.spark, path) or not any("=" in name for name in list_children(self.spark, path)):
            if schema is None:
                raise FileNotFoundError(f"{path}/load_id={load_id}")
            return self.spark.createDataFrame([], schema).withColumn("load_id", F.lit(load_id).cast("bigint"))
        reader = self.spark.read
        if schema is not None:
            if "load_id" not in schema.names:
                schema = StructType([*schema.fields, StructField("load_id", LongType())])
            reader = reader.schema(schema)
        return reader.parquet(path).filter(F.col("load_id") == load_id)

    def load_ids(self, layer: str, table: str) -> list[int]:
        """Ids of the loads that wrote to an append-only table, also of those without rows."""
        names = list_children(self.spark, self.path(layer, table))
        return sorted(int(name.removeprefix("load_id=")) for name in names if name.startswith("load_id="))

    def read_files(self, layer: str, table: str, files: Sequence[str], schema: StructType) -> DataFrame:
        """The rows of some files or folders of an append-only table, with its partition columns."""
        if not files:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(layer, table)).parquet(*files)

    def latest_load(self, layer: str, table: str, schema: StructType, before: int | None = None) -> DataFrame:
        """What the latest load left, for tables that every load writes anew; or the latest one ``before`` a load."""
        ids = [i for i in self.load_ids(layer, table) if before is None or i < before]
        return self.read_files(layer, table, [f"{self.path(layer, table)}/load_id={i}" for i in ids[-1:]], schema)

    # Versioned keyed tables ---------------------------------------------------------------

    def _newest(self, layer: str, table: str) -> int:
        """Number of the newest finished version, 0 if there is none."""
        base = self.path(layer, table)
        names = sorted((n for n in list_children(self.spark, base) if n.startswith(VERSION_PREFIX)), reverse=True)
        done = (n for n in names if path_exists(self.spark, f"{base}/{n}/_SUCCESS"))
        return int(next(done, f"{VERSION_PREFIX}0").removeprefix(VERSION_PREFIX))

    def current(self, layer: str, table: str, schema: StructType | None = None) -> DataFrame:
        """The newest finished version of a keyed table; empty of ``schema`` if none exists."""
        path = self.current_path(layer, table)
        if path is None:
            if schema is None:
                raise FileNotFoundError(self.path(layer, table))
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def current_path(self, layer: str, table: str) -> str | None:
        newest = self._newest(layer, table)
        return f"{self.path(layer, table)}/{VERSION_PREFIX}{newest:09d}" if newest else None

    def write_version(self, layer: str, table: str, rows: DataFrame) -> str:
        """Write ``rows`` as the next version of a keyed table and return its folder."""
        out = f"{self.path(layer, table)}/{VERSION_PREFIX}{self._newest(layer, table) + 1:09d}"
        rows.write.mode("errorifexists").parquet(out)
        return out


def merge_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: source rows replace target rows with the same key; other target rows are kept.

    Nothing is deleted. A source holding one key twice is an error, because the result of
    applying it would depend on the order of its rows.
    """
    keys = list(keys)
    dupes = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise ValueError(f"merge source holds key {[dupes[0][k] for k in keys]} more than once")
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))
