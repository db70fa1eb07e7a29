"""Ranked lexical search: the best documents of a whole corpus for every item of a set of queries.

The corpus becomes an inverted index in blocks of documents. Its terms are shared out to a few owners, the
rare ones to the first. Items travel in bundles: for each block a bundle carries the scores that its documents
have so far from owner to owner, and every owner adds what its own terms contribute. The last one leaves the
best documents of the block, from which the best of all are taken.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.joins import broadcast_if_small
from lakeledger.llm.common import FILTER_BITS, filter_of, stored

# Documents of a block and items of a bundle on average, which keep the scores that a task holds near 8 MB.
BLOCK = 2048
BUNDLE = 512
# An owner has the terms that occur in at most this share of the documents, and in more than the one before.
OWNERS = (1 / 64, 1 / 8, 1.0)
_POSTINGS = "array<struct<term:binary,at:array<int>,times:array<int>>>"
_BUNDLE = "bundle int, block long, docs array<long>, lengths array<long>, cells array<int>, scores array<long>"
# Capitals to small letters, all other ASCII characters but letters and digits to blanks.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or b"").translate(_LETTERS).split()


def search(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents of every item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id``, an integer, and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Documents with equal scores rank by ascending id, null first, and repeated rows rank one by one. Rows
    with the same ``item_id`` are one item with the terms of all. An item without terms, or whose terms no document
    has, gives no rows, and neither does an empty table.
    """
    wanted = stored(_terms_of(items), "search-terms")
    blocks = stored(_index(docs, filter_of(wanted.select(F.col("term").alias("key")))), "search-index")
    # Two numbers for the whole corpus: its documents and their terms.
    documents, length = blocks.agg(
        F.coalesce(F.sum(F.size("docs")), F.lit(0)), F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0))
    ).first()
    ids = wanted.select("item_id").distinct()
    bundles = max(1, -(-ids.count() // BUNDLE))
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int")
    place = F.row_number().over(Window.partitionBy("bundle").orderBy("item_id")) - 1
    ids = stored(ids.withColumn("bundle", bundle).withColumn("place", place), "search-items")
    most = ids.groupBy("bundle").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    owned = stored(_owned_terms(wanted, ids, blocks, documents), "search-owners")

    none = lambda kind: F.array().cast(f"array<{kind}>")
    carried = blocks.select(
        F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"), "block", "docs", "lengths", none("int").alias("cells"), none("long").alias("scores")
    )
    for owner in range(len(OWNERS)):
        mine = broadcast_if_small(owned.where(F.col("owner") == owner).drop("owner"))
        postings = blocks.select(F.col("block").alias("within"), F.explode("postings").alias("p")).select("within", "p.*").join(mine, "term")
        add = _adder(documents, length, most, best if owner == len(OWNERS) - 1 else None)
        carried = carried.groupBy("bundle", "block").cogroup(postings.drop("term").groupBy("bundle", "within")).applyInArrow(add, _BUNDLE)
    left = carried.select("bundle", "docs", F.explode(F.arrays_zip("cells", "scores")).alias("c")).select(
        "bundle",
        F.floor(F.col("c.cells") / F.size("docs")).cast("int").alias("place"),
        F.get("docs", F.col("c.cells") % F.size("docs")).alias("doc_id"),
        F.col("c.scores").alias("score"),
    )
    rank = F.row_number().over(Window.partitionBy("bundle", "place").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    return left.withColumn("rank", rank).where(F.col("rank") <= best).join(ids, ["bundle", "place"]).select("item_id", "rank", "doc_id", "score")


def _terms_of(items: DataFrame) -> DataFrame:
    """``item_id`` and ``term``, each pair once."""

    @F.arrow_udf("array<binary>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([terms(text.as_py()) for text in texts], pa.list_(pa.binary()))

    return items.select("item_id", F.explode(split(F.col("text").cast("binary"))).alias("term")).distinct()


def _index(docs: DataFrame, wanted: bytes) -> DataFrame:
    """Blocks of documents with terms: ``docs``, ``lengths`` and ``postings`` of the terms that pass the filter ``wanted``."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, mask = sent.value, FILTER_BITS - 1
        block = TaskContext.get().partitionId() << 32
        doc_ids, lengths, postings = [], array("q"), defaultdict(lambda: (array("i"), array("i")))
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                found = terms(text.as_py())
                if not found:
                    continue
                for term, times in Counter(found).items():
                    place = crc32(term) & mask
                    if bits[place >> 3] >> (place & 7) & 1:
                        at, counts = postings[term]
                        at.append(len(doc_ids))
                        counts.append(times)
                doc_ids.append(doc_id.as_py())
                lengths.append(len(found))
                if len(doc_ids) == BLOCK:
                    yield _block(block, doc_ids, lengths, postings)
                    block += 1
                    doc_ids, lengths = [], array("q")
                    postings.clear()
        if doc_ids:
            yield _block(block, doc_ids, lengths, postings)

    columns = F.col("doc_id").cast("long"), F.col("text").cast("binary")
    return docs.select(*columns).mapInArrow(index, f"block long, docs array<long>, lengths array<long>, postings {_POSTINGS}")


def _block(block: int, doc_ids: list, lengths: array, postings: dict[bytes, tuple[array, array]]) -> pa.RecordBatch:
    def lists(side: int) -> pa.ListArray:
        arrays = [found[side] for found in postings.values()]
        ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*arrays, array("i")]).astype(np.int32))

    found = pa.StructArray.from_arrays([pa.array(postings, pa.binary()), lists(0), lists(1)], ["term", "at", "times"])
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    columns = [pa.array([block]), one(pa.array(doc_ids, pa.int64())), one(pa.array(lengths, pa.int64())), one(found)]
    return pa.RecordBatch.from_arrays(columns, ["block", "docs", "lengths", "postings"])


def _owned_terms(wanted: DataFrame, ids: DataFrame, blocks: DataFrame, documents: int) -> DataFrame:
    """Every term of a bundle with its ``owner``, ``weight`` and the places of the ``items`` that have it."""
    holders = blocks.select(F.explode("postings").alias("p")).groupBy("p.term").agg(F.sum(F.size("p.at")).alias("holders"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("holders") + 1)))
    owner = F.lit(len(OWNERS) - 1)
    for n in range(len(OWNERS) - 2, -1, -1):
        owner = F.when(F.col("holders") <= OWNERS[n] * documents, n).otherwise(owner)
    placed = wanted.join(broadcast_if_small(ids), wanted["item_id"].eqNullSafe(ids["item_id"]))
    return placed.groupBy("bundle", "term").agg(F.collect_list("place").alias("items")).join(holders, "term").select(
        "bundle", "term", "items", weight.alias("weight"), owner.alias("owner")
    )


def _adder(documents: int, length: int, items: int, best: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with a bundle and a block: add its terms, and with ``best`` leave only so many documents an item.

    The corpus has ``documents`` with terms and ``length`` terms, and a bundle has at most so many ``items``.
    """

    def add(carried: pa.Table, postings: pa.Table) -> pa.Table:
        values = lambda table, column, row=0: table[column][row].values.to_numpy(zero_copy_only=False)
        lengths = values(carried, "lengths")
        smooth = 100 - 90 + 90 * lengths * documents // length
        scores = np.zeros((items, len(lengths)), dtype=np.int64)
        scores.ravel()[values(carried, "cells")] = values(carried, "scores")
        for row, weight in enumerate(postings["weight"].to_pylist()):
            at, times = values(postings, "at", row), values(postings, "times", row).astype(np.int64)
            scores[np.ix_(values(postings, "items", row), at)] += weight * (10**9 * times // (1000 * times + 8 * smooth[at]))
        if best:
            doc_ids = carried["docs"][0].values
            order = np.lexsort((doc_ids.fill_null(0).to_numpy(), doc_ids.is_valid().to_numpy(zero_copy_only=False)))
            ranked = np.argsort(-scores[:, order], axis=1, kind="stable")[:, best:]
            np.put_along_axis(scores, order[ranked], 0, axis=1)
        cells = np.flatnonzero(scores)
        one = lambda found, kind: pa.array([found], pa.list_(kind))
        return pa.table({
            **{name: carried[name] for name in ("bundle", "block", "docs", "lengths")},
            "cells": one(cells.astype(np.int32), pa.int32()),
            "scores": one(scores.ravel()[cells], pa.int64()),
        })

    return add
