"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is split into pre-tokens. Most of them are vocabulary entries, and a minimal perfect hash finds
those in one probe. The others are merged from single bytes: a heap hands out the best adjacent pair,
and a linked list of the remaining pieces keeps every merge local.
"""

from __future__ import annotations

import base64
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.common import Remembered

# How a text is cut before any merge; no token crosses these cuts.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pre-tokens that a worker remembers in each of two generations.
REMEMBERED = 300_000
KEYS_PER_BUCKET = 4
MIXER = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
# Stands in the list of pieces for one that was merged into its left neighbour; no pair with it is a token.
GONE = (1 << 32) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """Minimal perfect hash: every key has a slot of its own in a table of exactly as many slots.

    Keys fall into small buckets; each bucket, the largest first, gets the first seed that sends all
    its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.seeds = [0] * max(1, self.size // KEYS_PER_BUCKET)
        buckets: dict[int, list[int]] = {}
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(h % len(self.seeds), []).append(h)
        taken = np.zeros(self.size, dtype=bool)
        tries = np.arange(1024, dtype=np.uint64)
        for bucket, hashes in sorted(buckets.items(), key=lambda b: -len(b[1])):
            first = 0
            while True:
                slots = self._mix(np.array(hashes, dtype=np.uint64)[:, None], tries[None, :] + np.uint64(first))
                good = ~taken[slots].any(axis=0)
                ordered = np.sort(slots, axis=0)
                good &= (ordered[1:] != ordered[:-1]).all(axis=0)
                if good.any():
                    seed = int(good.argmax())
                    self.seeds[bucket] = first + seed
                    taken[slots[:, seed]] = True
                    break
                first += tries.size

    def _mix(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (seeds * np.uint64(MIXER))) * np.uint64(MIXER)
        return ((mixed >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def slot(self, key: bytes) -> int:
        """Slot of ``key``; a key outside the table gets some slot as well."""
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % len(self.seeds)]
        return ((((h ^ (seed * MIXER & MASK)) * MIXER) & MASK) >> 32) % self.size


class Encoder:
    """Encoder and decoder for one vocabulary; its size is that of the vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.hash = PerfectHash(list(ranks))
        self.token_at: list[tuple[bytes, int]] = [(b"", -1)] * len(ranks)
        for token, rank in ranks.items():
            self.token_at[self.hash.slot(token)] = (token, rank)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.tokens = pa.array([b""] * (max(ranks.values()) + 1), pa.binary()).to_pylist()
        for token, rank in ranks.items():
            self.tokens[rank] = token
        # Any two tokens that form a third one may merge, whichever way the vocabulary was trained.
        self.merged = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._prepare()

    def _prepare(self) -> None:
        self.split = regex.compile(self.pattern).findall
        self.known = Remembered(self._pre_token, REMEMBERED)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("split", "known")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._prepare()

    def _pre_token(self, word: str) -> bytes:
        data = word.encode("utf-8", "surrogatepass")
        token, rank = self.token_at[self.hash.slot(data)]
        return array("i", (rank,) if token == data else self._merge(data)).tobytes()

    def _merge(self, data: bytes) -> list[int]:
        """Merge the pair of lowest rank, the leftmost first, until no pair is a token."""
        ids = [self.byte_ids[b] for b in data]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merged = self.merged
        pairs = [(a << 32) | b for a, b in zip(ids, ids[1:])]
        heap = [(merged[pair] << 32) | i for i, pair in enumerate(pairs) if pair in merged]
        heapify(heap)
        while heap:
            best = heappop(heap)
            i, rank = best & 0xFFFFFFFF, best >> 32
            j = after[i]
            if j >= n or merged.get((ids[i] << 32) | ids[j]) != rank:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j] = rank, GONE
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                pair = (rank << 32) | ids[k]
                if pair in merged:
                    heappush(heap, (merged[pair] << 32) | i)
            h = before[i]
            if h >= 0:
                pair = (ids[h] << 32) | rank
                if pair in merged:
                    heappush(heap, (merged[pair] << 32) | h)
        return [i for i in ids if i != GONE]

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; null gives none."""
        return array("i", self.flat(text)).tolist()

    def flat(self, text: str | None) -> bytes:
        """The token ids of a text as 32-bit integers, one after the other."""
        return b"".join(map(self.known.__getitem__, self.split(text or "")))

    def decode(self, ids) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def encoded(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of ``text`` (none for null and empty texts).

    A column of that name is replaced; all other columns and repeated rows stay as they are.
    """
    sent = docs.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        one = sent.value.flat
        found = [one(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, found)]) // array("i").itemsize
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))

    # Marked as non-deterministic, so that Spark never encodes a text again for a later use of the ids.
    return docs.withColumn("ids", encode.asNondeterministic()("text"))


def decoded(frame: DataFrame, encoder: Encoder) -> DataFrame:
    """``frame`` with the column ``decoded``: the bytes that its ``ids`` stand for (null ids: none)."""
    sent = frame.sparkSession.sparkContext.broadcast(encoder.tokens)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = sent.value.__getitem__
        values = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        return pa.array([b"".join(map(token, values[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.binary())

    return frame.withColumn("decoded", decode("ids"))
