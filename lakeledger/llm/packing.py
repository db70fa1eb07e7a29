"""Packing of tokenized documents into training sequences with a grouping genetic algorithm.

Documents longer than a sequence are cut; what remains is a bin packing problem. It is split into
blocks of bounded size. For each block several islands evolve packings of their own: a crossover takes
whole well-filled sequences from one parent, keeps the other parent's sequences that share no document
with them, and puts the displaced documents where they fit best. Between rounds every island sends its
best packing to the next island. An island is one row, so blocks and islands run in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.bpe import SPLIT_PATTERN, read_ranks
from lakeledger.llm.common import stored

# Id that ends every document.
END_ID = 0
# Pieces of a block on average, islands of a block, migration rounds and children of an island per round.
BLOCK_PIECES = 4000
ISLANDS = 3
ROUNDS = 2
CHILDREN = 6
# Share of a parent's sequences, the fullest first, from which a crossover takes half.
WELL_FILLED = 0.8

PIECES = "piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its token ids and one ``END_ID``; null and empty texts are that id alone. One that is
    longer than ``capacity`` is cut into pieces of ``capacity`` ids, of which the first takes the rest.
    Repeated rows are packed as often as they occur; columns besides ``doc_id`` and ``text`` are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=sent.value, special_tokens={}).encode_ordinary
        for batch in batches:
            row, number, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_ID], dtype="<u4")
                ends = range(ids.size % capacity or capacity, ids.size + 1, capacity) if ids.size > capacity else [ids.size]
                at = 0
                for n, end in enumerate(ends):
                    row.append(i)
                    number.append(n)
                    start.append(at)
                    length.append(end - at)
                    crc.append(zlib.crc32(ids[at:end].tobytes()))
                    at = end
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(number, pa.int32())]
            columns += [pa.array(c, pa.int64()) for c in (start, length, crc)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, {PIECES}")


Packing = list[list[int]]


def best_fit(packing: Packing, items: list[int], lengths: list[int], capacity: int) -> Packing:
    """Put each item into the sequence that it fills best, or a new one; ``packing`` is extended in place."""
    free = sorted(((capacity - sum(lengths[i] for i in p)) << 32) | n for n, p in enumerate(packing))
    for item in items:
        size = lengths[item]
        at = bisect_left(free, size << 32)
        if at < len(free):
            space = free.pop(at)
            packing[space & 0xFFFFFFFF].append(item)
            space -= size << 32
        else:
            space = ((capacity - size) << 32) | len(packing)
            packing.append([item])
        insort(free, space)
    return packing


def fitness(packing: Packing, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; of equally many, unevenly filled ones are, as they leave room to gain."""
    return -len(packing), sum((sum(lengths[i] for i in p) / capacity) ** 2 for p in packing)


def crossover(giver: Packing, taker: Packing, lengths: list[int], capacity: int, random: np.random.Generator) -> Packing:
    """Inject half of the giver's well-filled sequences into the taker's packing."""
    fullest = sorted(giver, key=lambda p: -sum(lengths[i] for i in p))[: max(1, int(len(giver) * WELL_FILLED))]
    child = [list(p) for p, take in zip(fullest, random.random(len(fullest)) < 0.5) if take]
    placed = {i for p in child for i in p}
    displaced = []
    for p in taker:
        if placed.isdisjoint(p):
            child.append(list(p))
        else:
            displaced += [i for i in p if i not in placed]
    # The emptiest sequence is dissolved as well: its documents may fit elsewhere.
    if child:
        emptiest = min(range(len(child)), key=lambda n: sum(lengths[i] for i in child[n]))
        displaced += child.pop(emptiest)
    return best_fit(child, sorted(displaced, key=lambda i: -lengths[i]), lengths, capacity)


def evolve(lengths: list[int], elite: Packing | None, migrant: Packing | None, capacity: int, seed: int) -> Packing:
    """Best packing of an island after one round; without an elite the island is settled first."""
    random = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    people = [p for p in (elite, migrant) if p]
    while len(people) < 3:
        noise = random.normal(1, 0.02 * (len(people) + seed % ISLANDS), len(lengths))
        people.append(best_fit([], np.argsort(-np.array(lengths) * noise, kind="stable").tolist(), lengths, capacity))
        if len(people[-1]) == least:
            return people[-1]
    ranked = sorted(((fitness(p, lengths, capacity), n, p) for n, p in enumerate(people)), reverse=True)
    for n in range(CHILDREN):
        if len(ranked[0][2]) == least:
            break
        a, b = random.choice(len(ranked), 2, replace=False)
        child = crossover(ranked[a][2], ranked[b][2], lengths, capacity, random)
        ranked[-1] = max(ranked[-1], (fitness(child, lengths, capacity), len(people) + n, child))
        ranked.sort(reverse=True)
    return ranked[0][2]


def _packing(places: np.ndarray | None) -> Packing | None:
    """Sequences of item numbers from the sequence number of every item."""
    if places is None:
        return None
    order = np.argsort(places, kind="stable")
    return [p.tolist() for p in np.split(order, np.flatnonzero(np.diff(places[order])) + 1)]


def _places(packing: Packing, size: int) -> np.ndarray:
    places = np.empty(size, dtype=np.int32)
    for n, items in enumerate(packing):
        places[items] = n
    return places


ISLAND = "block long, island int, ids array<long>, lengths array<int>, places array<int>, sequences int"


def _round(islands: DataFrame, capacity: int, number: int) -> DataFrame:
    """Every island takes in its neighbour's best packing and evolves."""
    neighbours = islands.select(
        "block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("places").alias("migrant")
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best = []
            for r in frame.itertuples():
                seed = (r.block * ROUNDS + number) * ISLANDS + r.island
                packing = evolve(r.lengths.tolist(), _packing(r.places), _packing(r.migrant), capacity, seed)
                best.append((_places(packing, len(r.lengths)), len(packing)))
            yield frame.drop(columns="migrant").assign(places=[b[0] for b in best], sequences=[b[1] for b in best])

    return islands.join(neighbours, ["block", "island"]).mapInPandas(run, ISLAND)


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset`` in as few sequences of ``capacity`` as found.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns and repeated rows stay. The
    pieces of a sequence follow each other without gaps from offset 0. An empty table gives an empty one.
    """
    numbered = stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    short = numbered.where(F.col("length") < capacity)
    blocks = max(1, round(short.count() / BLOCK_PIECES))
    settled = (
        short.groupBy((F.pmod(F.xxhash64("piece_id"), F.lit(blocks))).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("piece_id", F.col("length").cast("int").alias("length")))).alias("p"))
        .select(
            "block",
            F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
            F.col("p.piece_id").alias("ids"),
            F.col("p.length").alias("lengths"),
            F.lit(None).cast("array<int>").alias("places"),
            F.lit(None).cast("int").alias("sequences"),
        )
    )
    islands = stored(settled, "islands")
    for number in range(ROUNDS):
        islands = stored(_round(islands, capacity, number), "islands")
    best = islands.groupBy("block").agg(F.min_by(F.struct("ids", "lengths", "places"), F.struct("sequences", "island")).alias("b"))

    def lay(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                order = np.argsort(r.places, kind="stable")
                place, length = r.places[order].astype(np.int64), r.lengths[order].astype(np.int64)
                before = np.cumsum(length) - length
                first = np.searchsorted(place, place)
                yield pd.DataFrame({"piece_id": r.ids[order], "sequence_id": (r.block << 32) | place, "offset": before - before[first]})

    laid = best.select("block", "b.*").mapInPandas(lay, "piece_id long, sequence_id long, offset long")
    return numbered.join(laid, "piece_id", "left").select(
        *pieces.columns,
        # A full piece is a sequence of its own.
        F.coalesce("sequence_id", -1 - F.col("piece_id")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Tokenize ``docs`` with the rank file ``vocabulary`` and pack them: one row per piece."""
    return packed(tokenized_pieces(docs, read_ranks(vocabulary), capacity), capacity)
