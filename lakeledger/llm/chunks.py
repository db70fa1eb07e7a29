"""Deduplication of passages by content-defined chunks.

A gear hash over the last 32 bytes decides where a chunk ends, so an insertion moves the boundaries next
to it and no others. Chunks are compared by digest: of equal chunks the first one stays. A short rest at
the end of a text is compared together with the chunk before it, so it goes from copies and not by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.repeats import ROW, keyed, without_ranges

# Chunks end where the upper bits of the hash are zero, but not before the least and at the latest at the
# most length.
BOUNDARY_BITS = 5
LEAST_BYTES = 40
MOST_BYTES = 1024
GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """Gear hash after every byte: the sum of the table values of the last 32 bytes, each shifted by its age."""
    total = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for age in (1, 2, 4, 8, 16):
        older = total[:-age] << np.uint32(age)
        total = total.copy()
        total[age:] += older
    return total


def chunk_ends(data: bytes) -> list[int]:
    """End of every chunk, the last one being the end of the data; empty data has none."""
    ends, start = [], 0
    for hit in [*(np.flatnonzero(gear_hashes(data) >> np.uint32(32 - BOUNDARY_BITS) == 0) + 1).tolist(), len(data)]:
        while hit - start > MOST_BYTES:
            start += MOST_BYTES
            ends.append(start)
        if hit - start >= LEAST_BYTES or hit == len(data) > start:
            ends.append(hit)
            start = hit
    return ends


def chunked(docs: DataFrame) -> DataFrame:
    """``digest``, ``start`` and ``length`` of every chunk, with the ``doc_id`` and ``text_hash`` of its row.

    A chunk shorter than ``LEAST_BYTES`` ends its text. Its digest includes the chunk before it, since so few
    bytes repeat by chance; without one it is the whole text. No other chunk has such a digest, because where
    a chunk ends depends on its own bytes only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, digest, starts, lengths = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                data, before, start = (text.as_py() or "").encode("utf-8", "surrogatepass"), 0, 0
                for end in chunk_ends(data):
                    compared = start if end - start >= LEAST_BYTES else before
                    row.append(i)
                    digest.append(xxhash.xxh3_64_intdigest(data[compared:end]))
                    starts.append(start)
                    lengths.append(end - start)
                    before, start = start, end
            rows = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(digest, dtype=np.uint64).view(np.int64)),
                    batch.column(0).take(rows),
                    batch.column(1).take(rows),
                    pa.array(starts, pa.int32()),
                    pa.array(lengths, pa.int32()),
                ],
                ["digest", *ROW, "start", "length"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"digest long, doc_id {id_type}, text_hash int, start int, length int"
    return keyed(docs).select(*ROW, "text").mapInArrow(cut, schema)


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` in which every chunk of text stays only where it occurs first.

    The first occurrence is the one in the smallest ``doc_id`` (null before all), there the earliest. The
    result is that of ``without_ranges`` with ``n_repeated``: bytes in chunks that occur elsewhere as well,
    first occurrences included. Null texts count as empty; of fully repeated rows all keep their text or
    lose the same parts, since nothing tells them apart.
    """
    chunks = chunked(docs)
    place = F.struct(*ROW, "start")
    again = chunks.groupBy("digest").agg(F.count("*").alias("times"), F.min(place).alias("first")).where("times > 1")
    part = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    ranges = (
        chunks.join(again, "digest")
        .groupBy(*ROW)
        .agg(
            # Aggregates skip null, so first occurrences are counted but not listed.
            F.collect_set(F.when(~place.eqNullSafe(F.col("first")), part)).alias("ranges"),
            F.sum("length").alias("n_repeated"),
        )
    )
    return without_ranges(docs, ranges)
