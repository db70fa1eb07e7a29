"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.session import new_run_dir


# Most bytes of rows that Spark hands to Python at once, where the session does not say.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches for the rest of the session, unless it has a limit of its own.

    A worker holds several copies of a batch and keeps that memory for later tasks.
    """
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_BYTES))


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table below ``root``, in a session with limited batches."""
    limit_batches(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


# Spark then removes the shuffle files of a job when the job ends, not when the driver collects garbage.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later jobs then start from files that survive a lost executor, and read only the columns they need.
    What was shuffled for the write is removed after it.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, job)
    before = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def crc32_of_id(column: str = "doc_id") -> Column:
    """CRC-32 of an id written as decimal text, to split rows into folds that never change."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs in the result."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


# Results of ``Remembered`` are kept for words of at most this many characters.
REMEMBERED_CHARS = 40


class Remembered(dict):
    """What ``compute`` gives for the words met so far, for up to twice ``limit`` of them.

    New words join a young generation. When it is full it becomes the old one, whose words stay only if they
    are met again, so frequent words are computed once however many rare ones pass.
    """

    def __init__(self, compute: Callable[[str], object], limit: int):
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}

    def __missing__(self, word: str):
        found = self.old.get(word)
        if found is None:
            found = self.compute(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= self.limit:
                self.old = dict(self)
                self.clear()
            self[word] = found
        return found


def range_cuts(docs: DataFrame, ranges: int) -> list:
    """Ascending ids that cut ``docs`` into about equal ranges; range n begins at cut n - 1."""
    shares = [i / ranges for i in range(1, ranges)] or [1.0]
    return sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] or []))


# Size of the filter below, 2 MB at any number of keys.
FILTER_BITS = 1 << 24


def filter_place(key: Column) -> Column:
    """Place of a binary key in a filter, the same as ``zlib.crc32(key) % FILTER_BITS``."""
    return F.crc32(key) % FILTER_BITS


def filter_of(keys: DataFrame) -> bytes:
    """A bit for every place that one of the binary ``key`` values takes; all other keys with such a place pass as well."""
    place = filter_place(F.col("key")) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = bytearray(FILTER_BITS // 8)
    for part, bits in parts.collect():
        found[(part - 1) * len(bits) : part * len(bits)] = bits
    return bytes(found)
