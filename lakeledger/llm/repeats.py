"""Removal of long passages that occur more than once in a corpus, found with suffix arrays.

Every 200-byte string is assigned to one of its 50-byte substrings, the one with the smallest hash (its
anchor). Equal strings have equal anchors, so neighbouring strings with one anchor travel together as a
segment, and anchors that occur once rule out most of the corpus. Segments that are equal as a whole are
repeated as a whole. Different segments of one anchor may share a part: their suffixes are sorted, and a
stack scan over the common prefix lengths yields the tree of repeated strings. Its nodes that cannot be
extended to the left are the maximal repeats, with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.common import stored

LENGTH = 200
ANCHOR = 50
WINDOW = LENGTH - ANCHOR + 1
# Bytes of a text that are looked at together.
CHUNK = 1 << 22
# Bytes of segments that share a suffix array, and the most different segments of an anchor that get one.
ARRAY_BYTES = 1 << 19
MANY_SEGMENTS = 2000

_random = np.random.default_rng(7)
_BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_random.integers(1 << 62, 1 << 63)) * 8 + 5 & (1 << 64) - 1
_MIX = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    if _powers["up"].size < size:
        room = 1 << (size - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(room, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"][:size], _powers["down"][:size]


class RollingHash:
    """64-bit hashes of arbitrary substrings of one byte string."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power(data.size + 1)
        self.sums = np.zeros(data.size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:-1], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Hashes of the strings from ``start`` to ``end`` (arrays or slices of equal length)."""
        mixed = (self.sums[end] - self.sums[start]) * self.down[start]
        mixed ^= mixed >> np.uint64(31)
        return mixed * _MIX

    def every(self, length: int) -> np.ndarray:
        """Hashes of all strings of ``length`` bytes."""
        count = self.sums.size - length
        return self.of(slice(0, count), slice(length, length + count))


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, start and length of the segments of a text.

    Together they hold every 200-byte string of the text once.
    """
    found = []
    for base in range(0, max(0, len(data) - LENGTH + 1), CHUNK):
        part = np.frombuffer(data, dtype=np.uint8)[base : base + CHUNK + LENGTH - 1]
        rolling = RollingHash(part)
        short = rolling.every(ANCHOR)
        # The position breaks ties: the first of equal anchors counts.
        keyed = (short & ~np.uint64(CHUNK * 2 - 1)) | np.arange(short.size, dtype=np.uint64)
        blocks = np.full((-(-short.size // WINDOW), WINDOW), ~np.uint64(0))
        blocks.ravel()[: short.size] = keyed
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = part.size - LENGTH + 1
        least = np.minimum(behind[:count], ahead[WINDOW - 1 : WINDOW - 1 + count]) & np.uint64(CHUNK * 2 - 1)
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        end = np.append(first[1:], count) + LENGTH - 1
        found.append((short[least[first].astype(np.int64)], rolling.of(first, end), first + base, end - first))
    if not found:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(map(np.concatenate, zip(*found)))


class SuffixArray:
    """Suffix array with common prefix lengths over several strings; common prefixes end with a string."""

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) for s in strings])
        self.data = np.frombuffer(b"".join(strings), dtype=np.uint8)
        self.first = np.cumsum(sizes) - sizes
        self.left = np.repeat(self.first + sizes, sizes) - np.arange(self.data.size)
        # Ranks of the prefixes of 1, 2, 4, ... bytes; a suffix that is shorter has a rank of its own.
        self.ranks = [self.data.astype(np.int32)]
        width = 1
        while width < sizes.max():
            rank = self.ranks[-1].astype(np.int64)
            after = np.zeros_like(rank)
            after[:-width] = rank[width:] + 1
            after[self.left <= width] = 0
            pair = rank * (int(rank.max()) + 2) + after
            self.order = np.argsort(pair, kind="stable")
            changed = np.concatenate(([0], np.diff(pair[self.order]) != 0))
            rank[self.order] = np.cumsum(changed)
            self.ranks.append(rank.astype(np.int32))
            width *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix length of the suffixes at ``a`` and ``b``."""
        total = np.zeros(a.size, dtype=np.int64)
        most = np.minimum(self.left[a], self.left[b])
        for level in range(len(self.ranks) - 1, -1, -1):
            width = 1 << level
            fits = np.flatnonzero(total + width <= most)
            same = self.ranks[level][a[fits] + total[fits]] == self.ranks[level][b[fits] + total[fits]]
            total[fits[same]] += width
        return total

    def maximal_repeats(self, least: int) -> Iterator[tuple[int, np.ndarray]]:
        """Length and all occurrences of the repeated strings of at least this length that are maximal.

        A parent in the tree comes after its children. A string is left out when the same byte precedes
        all its occurrences, since the string that begins there has the same ones.
        """
        order = self.order[self.left[self.order] >= least]
        if order.size < 2:
            return
        shared = self.common(order[:-1], order[1:])
        before = np.where(np.isin(order, self.first), -1 - np.arange(order.size), self.data[order - 1])
        differs = np.concatenate(([0], np.cumsum(before[1:] != before[:-1])))
        stack: list[tuple[int, int]] = []
        at = np.flatnonzero(shared >= least)
        # A step at the end of every run of long common prefixes closes what is open there.
        ends = at[np.append(np.diff(at) > 1, True)] + 1 if at.size else at
        steps = np.sort(np.concatenate((at, ends)))
        lengths = np.append(shared, 0)[steps]
        for i, length in zip(steps.tolist(), np.where(lengths >= least, lengths, 0).tolist()):
            left = i
            while stack and stack[-1][0] > length:
                size, left = stack.pop()
                if differs[left] != differs[i]:
                    yield size, order[left : i + 1]
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, left))


def repeated_parts(strings: list[bytes]) -> list[list[tuple[int, int]]]:
    """Parts (start, end) of each string that lie in a 200-byte string found elsewhere in the list."""
    array = SuffixArray(strings)
    reach = np.zeros(array.data.size, dtype=np.int64)
    for length, places in array.maximal_repeats(LENGTH):
        reach[places] = np.maximum(reach[places], length)
    index = np.arange(reach.size)
    covered = np.maximum.accumulate(np.where(reach > 0, index + reach, 0)) > index
    return [_runs(covered[a : a + len(s)]) for a, s in zip(array.first.tolist(), strings)]


def _runs(covered: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


# Spark jobs --------------------------------------------------------------------------------------

ROW = ["doc_id", "text_hash"]
PARTS = "digest long, parts array<struct<start: int, end: int>>"


def _segment_rows(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segments((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in batch.column(2)]
            row = pa.array(np.repeat(np.arange(len(found)), [f[0].size for f in found]))
            anchor, digest, start, length = (np.concatenate(c) for c in zip(*found)) if found else segments(b"")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)),
                    pa.array(digest.view(np.int64)),
                    batch.column(0).take(row),
                    batch.column(1).take(row),
                    pa.array(start.astype(np.int32)),
                    pa.array(length.astype(np.int32)),
                ],
                ["anchor", "digest", *ROW, "start", "length"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*ROW, "text").mapInArrow(
        cut, f"anchor long, digest long, doc_id {id_type}, text_hash int, start int, length int"
    )


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["of_doc_id"]) & (left["text_hash"] == right["of_text_hash"])


def _contents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Bytes of the segments in ``chosen``, each cut from the document that stands for it."""
    wanted = chosen.groupBy(F.col("sample.doc_id").alias("of_doc_id"), F.col("sample.text_hash").alias("of_text_hash")).agg(
        F.collect_list(F.struct("anchor", "digest", "many", "sample.start", "sample.length")).alias("wanted")
    )
    met = docs.join(wanted, _same_row(docs, wanted)).select(F.encode("text", "utf-8").alias("data"), "wanted")
    return (
        met.select("data", F.explode("wanted").alias("s"))
        .select("s.anchor", "s.digest", "s.many", F.substring("data", F.col("s.start") + 1, F.col("s.length")).alias("content"))
        # A document whose row is repeated gives its segments more than once.
        .dropDuplicates(["anchor", "digest"])
    )


def _shared_parts(contents: DataFrame) -> DataFrame:
    """Parts that different segments of one anchor share, from suffix arrays over whole anchors."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for frame in frames:
            for _, group in frame.groupby((frame.anchor != frame.anchor.shift()).cumsum(), sort=False):
                new = not held or held[-1].anchor.iloc[-1] != group.anchor.iloc[0]
                if new and size >= ARRAY_BYTES:
                    yield _parts(pd.concat(held))
                    held, size = [], 0
                held.append(group)
                size += group.content.map(len).sum()
        if held:
            yield _parts(pd.concat(held))

    def _parts(rows: pd.DataFrame) -> pd.DataFrame:
        parts = repeated_parts(rows.content.tolist())
        named = [[{"start": a, "end": b} for a, b in p] for p in parts]
        return pd.DataFrame({"digest": rows.digest.to_numpy(), "parts": named})

    few = contents.where("not many").select("anchor", "digest", "content")
    return few.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(scan, PARTS)


def _counted_parts(contents: DataFrame) -> DataFrame:
    """The same for anchors with very many segments, whose 200-byte strings are counted one by one.

    So no task gets all surroundings of a passage that a large part of the corpus shares.
    """

    def strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for digest, content in zip(frame.digest, frame.content):
                hashes = RollingHash(np.frombuffer(content, dtype=np.uint8)).every(LENGTH).view(np.int64)
                yield pd.DataFrame({"digest": digest, "start": np.arange(hashes.size, dtype=np.int32), "string": hashes})

    each = stored(
        contents.where("many").select("digest", "content").mapInPandas(strings, "digest long, start int, string long"), "strings"
    )
    twice = each.groupBy("string").count().where("count > 1").select("string")
    part = F.struct("start", (F.col("start") + LENGTH).alias("end"))
    return each.join(twice, "string").groupBy("digest").agg(F.collect_list(part).alias("parts"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges of every document (``doc_id``, ``text_hash``) that are repeated somewhere in ``docs``."""
    rows = stored(_segment_rows(docs), "all-segments")
    # From a written table both sides of the join are shuffled, so Spark can split a very frequent anchor.
    again = stored(rows.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    kept = stored(rows.join(again, "anchor"), "segments")
    sample = F.min(F.struct(*ROW, "start", "length")).alias("sample")
    distinct = stored(kept.groupBy("anchor", "digest").agg(F.count("*").alias("times"), sample), "distinct-segments")
    shared = distinct.groupBy("anchor").agg(F.count("*").alias("different")).where("different > 1")
    chosen = distinct.join(shared, "anchor").withColumn("many", F.col("different") > MANY_SEGMENTS)
    contents = stored(_contents(docs, chosen.where("times = 1 or different > 1")), "segment-contents")
    whole = distinct.where("times > 1").select("digest", F.array(F.struct(F.lit(0).alias("start"), F.col("sample.length").alias("end"))).alias("parts"))
    parts = whole.unionByName(_shared_parts(contents)).unionByName(_counted_parts(contents)).where(F.size("parts") > 0)
    part = F.struct((F.col("start") + F.col("p.start")).alias("start"), (F.col("start") + F.col("p.end")).alias("end"))
    return (
        kept.join(parts, "digest")
        .select(*ROW, "start", F.explode("parts").alias("p"))
        .groupBy(*ROW)
        .agg(F.collect_set(part).alias("ranges"))
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without every byte that lies in a 200-byte string which occurs more than once.

    All copies go, also those inside one document; strings are judged on the input. The result is that of
    ``without_ranges``. Null texts count as empty; columns besides ``doc_id`` and ``text`` are not read.
    """
    return without_ranges(docs, repeated_ranges(keyed(docs).select("doc_id", "text_hash", "text")))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_hash``, which tells rows of one id but different texts apart."""
    return docs.withColumn("text_hash", F.hash("text"))


def without_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``docs`` without the byte ranges listed for their ``doc_id`` and ``text_hash``.

    Adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of gapless
    runs that went, and the further columns of ``ranges``. Columns with these names are replaced; all others
    and repeated rows stay.
    """

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, r) for t, r in zip(texts, ranges)], columns=["kept", "n_removed", "n_spans"])

    more = ranges.columns[3:]
    own = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans", *more)]
    of_row = ranges.select(F.col("doc_id").alias("of_doc_id"), F.col("text_hash").alias("of_text_hash"), *ranges.columns[2:])
    data = F.encode(F.coalesce(docs["text"], F.lit("")), "utf-8")
    # The hash is no column here, since ``docs`` may have one of that name.
    same_row = docs["doc_id"].eqNullSafe(of_row["of_doc_id"]) & (F.hash(docs["text"]) == of_row["of_text_hash"])
    return (
        docs.join(of_row, same_row, "left")
        .select(*[docs[c] for c in own], *[of_row[c] for c in more], F.octet_length(data).cast("long").alias("n_bytes"), cut(data, of_row["ranges"]).alias("c"))
        .select(*own, "n_bytes", "c.kept", "c.n_removed", "c.n_spans", *more)
    )


def readable(data: Column | str) -> Column:
    """Bytes as text, without the remains of characters that were cut in two."""

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return values.map(lambda d: d.decode("utf-8", "ignore"))

    return decode(data)


def _cut(data: bytes, ranges) -> tuple[bytes, int, int]:
    if ranges is None:
        return data, 0, 0
    kept, at, spans = [], 0, 0
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if start > at or not spans:
            kept.append(data[at:start])
            spans += 1
        at = max(at, end)
    kept.append(data[at:])
    rest = b"".join(kept)
    return rest, len(data) - len(rest), spans
