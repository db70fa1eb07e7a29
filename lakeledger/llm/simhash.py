"""SimHash near-duplicate detection with pigeonring candidate filtering.

Every text gets a 64-bit fingerprint: a bit is set when it is set in over half of the text's shingle
hashes. Two texts are linked when their fingerprints differ in at most ``distance`` bits.

The bits are laid out as a ring of ``distance + 1`` segments. If two fingerprints differ in at most
``distance`` bits, some segment starts a chain in which the first ``n`` segments differ, for every
``n``, in at most ``n * distance / segments`` bits. The first segment of that chain is therefore equal
and the second differs in one bit at most, so one of its halves is equal too. Fingerprints meet on
those equal bits, the longer chains prune the pairs that met, and only what is left gets the full check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.common import stored
from lakeledger.llm.components import connected_components

BITS = 64
SHINGLE_SEED = 42
# Shingles whose bits are counted at once, and fingerprints compared with the rest of a bucket at once.
COUNT_BLOCK = 1 << 15
COMPARE_BLOCK = 64
# Buckets up to this size are compared side by side with all others of a batch.
SMALL_BUCKET = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned integer; a text without words (or null) has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), COUNT_BLOCK):
        spans = zip(starts[at : at + COUNT_BLOCK].tolist(), ends[at : at + COUNT_BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SHINGLE_SEED) for a, b in spans], dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprint_column(text: F.Column, shingle_words: int) -> F.Column:
    """Fingerprints of a text column, as the signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each ring segment."""
    edges = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(start: int, width: int) -> int:
    return ((1 << width) - 1) << start


def _bucket_masks(distance: int) -> list[tuple[int, int]]:
    """(first segment, mask of the bits that must be equal) for every kind of bucket."""
    ring = _segments(distance)
    masks = []
    for i, (start, width) in enumerate(ring):
        after, length = ring[(i + 1) % len(ring)]
        half = length // 2
        own = _mask(start, width)
        if len(ring) == 1:
            masks.append((i, own))
        else:
            masks.append((i, own | _mask(after, half)))
            masks.append((i, own | _mask(after + half, length - half)))
    return masks


def _chain_masks(distance: int) -> np.ndarray:
    """For each start and each chain length from 2: the bits of the chain."""
    ring = _segments(distance)
    rows = []
    for i in range(len(ring)):
        total = _mask(*ring[i])
        row = []
        for n in range(1, len(ring)):
            total |= _mask(*ring[(i + n) % len(ring)])
            row.append(total)
        rows.append(row)
    return np.array(rows, dtype=np.uint64).reshape(len(ring), len(ring) - 1)


def _near(differing: np.ndarray, start: np.ndarray, chains: np.ndarray, distance: int) -> np.ndarray:
    """Which XORs of two fingerprints pass every chain from ``start`` on and the full check."""
    alive = np.arange(differing.size)
    segments = chains.shape[1] + 1
    for n in range(2, segments + 1):
        bits = np.bitwise_count(differing[alive] & chains[start[alive], n - 2])
        alive = alive[bits <= n * distance // segments]
    return alive[np.bitwise_count(differing[alive]) <= distance]


def _links(kind: np.ndarray, key: np.ndarray, value: np.ndarray, starts: np.ndarray, chains: np.ndarray, distance: int):
    """Links that connect every pair of near fingerprints within complete buckets (sorted by kind, key)."""
    new = np.flatnonzero(np.concatenate(([True], (kind[1:] != kind[:-1]) | (key[1:] != key[:-1]))))
    sizes = np.diff(np.append(new, kind.size))
    left, right = [], []
    bucket = np.repeat(np.arange(new.size), sizes)
    small = sizes[bucket] <= SMALL_BUCKET
    for step in range(1, SMALL_BUCKET):
        rows = np.flatnonzero(small[:-step] & (bucket[:-step] == bucket[step:])) if kind.size > step else []
        if not len(rows):
            break
        hit = rows[_near(value[rows] ^ value[rows + step], starts[kind[rows]], chains, distance)]
        left.append(value[hit])
        right.append(value[hit + step])
    for b in np.flatnonzero(sizes > SMALL_BUCKET):
        members = value[new[b] : new[b] + sizes[b]]
        for a, c in _spanning_links(members, starts[kind[new[b]]], chains, distance):
            left.append(a)
            right.append(c)
    empty = np.array([], dtype=np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _spanning_links(members: np.ndarray, start: int, chains: np.ndarray, distance: int):
    """Breadth-first search over a large bucket: one link per reached member instead of all pairs."""
    waiting = members
    while waiting.size:
        frontier, waiting = waiting[:1], waiting[1:]
        while frontier.size and waiting.size:
            block, frontier = frontier[:COMPARE_BLOCK], frontier[COMPARE_BLOCK:]
            differing = block[:, None] ^ waiting[None, :]
            hit = _near(differing.ravel(), np.full(differing.size, start), chains, distance)
            reached, first = np.unique(hit % waiting.size, return_index=True)
            if reached.size:
                yield block[hit[first] // waiting.size], waiting[reached]
                frontier = np.concatenate((frontier, waiting[reached]))
                waiting = np.delete(waiting, reached)


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    The links span the same components as all near pairs would, without listing the pairs of a
    large group. ``distance`` is at least 1; equal fingerprints need no link.
    """
    masks = _bucket_masks(distance)
    signed = [int(np.array(m, dtype=np.uint64).view(np.int64)) for _, m in masks]
    starts = np.array([i for i, _ in masks])
    chains = _chain_masks(distance)
    buckets = fingerprints.select(
        F.col("fingerprint").alias("value"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("kind"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                    for k, m in enumerate(signed)
                ]
            )
        ).alias("bucket"),
    ).select("bucket.kind", "bucket.key", "value")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: tuple | None = None
        parts: list[tuple] = []

        def found(columns):
            a, b = _links(*columns, starts, chains, distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            kind, key, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            parts.append((kind, key, value.view(np.uint64)))
            if rest is not None and (kind[-1], key[-1]) == rest:
                continue  # still the same bucket as at the end of the last batch
            rest = (kind[-1], key[-1])
            kind, key, value = (np.concatenate(c) for c in zip(*parts))
            last = np.flatnonzero((kind != kind[-1]) | (key != key[-1]))
            cut = int(last[-1]) + 1 if last.size else 0
            if cut:
                yield found((kind[:cut], key[:cut], value[:cut]))
            parts = [(kind[cut:], key[cut:], value[cut:])]
        if parts:
            yield found(tuple(np.concatenate(c) for c in zip(*parts)))

    met = buckets.repartition("kind", "key").sortWithinPartitions("kind", "key")
    return met.mapInArrow(compare, "a long, b long")


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """``fingerprint`` and ``root`` for every fingerprint that is near another one."""
    links = near_links(fingerprints.select("fingerprint").distinct(), distance)
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed long) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that the document reaches over links of at most
    ``distance`` differing bits, itself included. Null and empty texts have fingerprint 0 and link
    like any other; repeated rows get a row each; a component without any non-null id has a null one.
    Columns besides ``doc_id`` and ``text`` are ignored.
    """
    marked = stored(
        docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "simhash"
    )
    known = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = linked_fingerprints(known, distance)
    named = stored(
        known.join(roots, "fingerprint", "left").select(
            "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id"
        ),
        "simhash-components",
    )
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = named.join(least, "root").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """The documents without near duplicates: of every component the row with the smallest id stays.

    All columns are returned unchanged. Ids that are null come last; among rows with one id the
    choice falls on the smallest row hash, and of fully repeated rows one stays.
    """
    row = [F.xxhash64(*docs.columns), F.hash(*docs.columns)]
    marked = stored(
        docs.select(
            F.col("doc_id").isNull().alias("no_id"),
            "doc_id",
            row[0].alias("row_a"),
            row[1].alias("row_b"),
            fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"),
        ),
        "simhash-rows",
    )
    order = F.min(F.struct("no_id", "doc_id", "row_a", "row_b")).alias("best")
    known = marked.groupBy("fingerprint").agg(order)
    roots = linked_fingerprints(known, distance)
    kept = (
        known.join(roots, "fingerprint", "left")
        .groupBy(F.coalesce("root", "fingerprint").alias("root"))
        .agg(F.min("best").alias("best"))
        .select(F.col("best.row_a").alias("kept_a"), F.col("best.row_b").alias("kept_b"))
    )
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), row[0].alias("kept_a"), row[1].alias("kept_b"))
    return (
        keyed.join(kept, ["kept_a", "kept_b"], "left_semi").dropDuplicates(["kept_a", "kept_b"]).select("doc.*")
    )
