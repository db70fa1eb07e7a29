"""Merkle manifest of a corpus: one digest for all documents, and a proof for each of them.

Every document is a leaf. The leaves of a language, in ascending order of their ids, are hashed eight at a
time until one node is left, its subroot; the subroots are hashed likewise up to the root. Aligned blocks
of leaves keep each level of their small tree as one string of hex digits, so that a parent is the hash of
a substring of fixed width, and the siblings of a node are the substrings to its left and right. The tops
of the blocks are the leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.joins import broadcast_if_small
from lakeledger.llm.common import stored

RUN = 8
# Levels that a block climbs in one round, and the leaves that it has for it.
LEVELS = 3
BLOCK = RUN**LEVELS
# Hex digits of a digest.
DIGEST = 64
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF = "array<struct<left:binary,right:binary>>"


def digest(*parts: Column) -> Column:
    """Hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*[part.cast("binary") for part in parts]), 256)


def leaf(**changed: Column) -> Column:
    """Digest of a document: each of its columns with its byte count, or ``-`` for null.

    A column named in ``changed`` is taken from there instead.
    """

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[written(changed.get(name, F.col(name))) for name in LEAF_COLUMNS])


def folded(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    up = F.aggregate(
        proof, start.cast("binary"), lambda node, level: digest(level["left"], node, level["right"]).cast("binary")
    )
    return up.cast("string")


def siblings(proof: Column) -> Column:
    """All digests of a proof in one binary value, level by level, from left to right."""
    return F.aggregate(proof, F.lit("").cast("binary"), lambda all, level: F.concat(all, level["left"], level["right"]))


def manifest(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every document, and the columns in ``carry``.

    ``docs`` has the columns of ``LEAF_COLUMNS``; others do not count. A proof lists the digests to the left
    and right of the node on every level. A null id comes first in its language, equal ids are ordered by
    their leaves, and documents without a language form one of their own, the first. An empty table gives
    no rows. Texts are hashed where they are read; only digests are shuffled.
    """
    carried = F.struct("doc_id", "leaf", *carry).alias("item")
    leaves = stored(docs.select("lang", leaf().alias("leaf"), "doc_id", *carry), "merkle-leaves")
    placed = _numbered(leaves.select(F.struct("lang").alias("tree"), F.struct("doc_id", "leaf").alias("key"), carried), "leaf")
    rounds, subroots = _climb(placed)
    top = subroots.select(F.struct(F.lit(0).alias("all")).alias("tree"), F.col("tree").alias("key"), F.struct("tree", F.col("node").alias("subroot")).alias("item"))
    over, root = _climb(_numbered(top, "subroot"))
    root = root.select("tree", F.lit(0).cast("long").alias("at"), F.struct(F.col("node").alias("root")).alias("known"), F.array().cast(_PROOF).alias("above"))
    languages = _descend(over, root).select(
        F.col("item.tree").alias("tree"), F.lit(0).cast("long").alias("at"), F.struct("item.subroot", "known.root").alias("known"), F.col("proof").alias("above")
    )
    return _descend(rounds, languages).select("item.*", "known.subroot", "known.root", "proof").select(
        "doc_id", "leaf", "subroot", "root", "proof", *carry
    )


def _numbered(items: DataFrame, node: str) -> DataFrame:
    """``tree``, the place ``at`` of every item among those of its tree by ``key``, its ``node`` and the ``item``.

    Items are sorted in ranges, and each range continues the count of those before it, so that a tree with most
    of all items is spread over many tasks.
    """
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(items.repartitionByRange(tasks, "tree", "key").withColumn("range", F.spark_partition_id()), "merkle-ranges")
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("size"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("tree")
    counts = counts.select(
        "tree", "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"), F.sum("size").over(whole).alias("count")
    )
    own = F.row_number().over(Window.partitionBy("tree", "range").orderBy("key")) - 1
    # A row for each range, and one more for each further tree that begins in it.
    return ranged.withColumn("own", own).join(broadcast_if_small(counts), ["tree", "range"]).select(
        "tree", (F.col("first") + F.col("own")).alias("at"), "count", F.col(f"item.{node}").alias("node"), "item"
    )


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round from the leaves up, and the single ``node`` left of each ``tree``."""
    rounds = []
    while True:
        blocks = stored(_blocks(nodes), "merkle-blocks")
        rounds.append(blocks)
        nodes = blocks.select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("count") / BLOCK).alias("count"), F.col("top").alias("node"), F.struct("tree").alias("item")
        )
        # The largest count tells whether any tree still has several nodes.
        if (nodes.agg(F.max("count")).first()[0] or 0) <= 1:
            return rounds, nodes.select("tree", "node")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of up to ``BLOCK`` nodes, with one string for each level and the ``top``, a single node."""
    block = F.floor(F.col("at") / BLOCK).alias("block")
    found = nodes.groupBy("tree", block).agg(
        F.max("count").alias("count"), F.array_sort(F.collect_list(F.struct("at", "node", "item"))).alias("nodes")
    )
    found = found.withColumn("level0", F.array_join(F.col("nodes.node"), "").cast("binary"))
    for n in range(LEVELS):
        # A tree whose nodes fit into fewer levels ends there.
        found = found.withColumn(f"level{n + 1}", F.when(F.col("count") > RUN**n, _parents(F.col(f"level{n}"))))
    tops = [F.col(f"level{n}") for n in range(LEVELS, -1, -1)]
    return found.withColumn("top", F.coalesce(*tops).cast("string")).withColumn("items", F.col("nodes.item")).drop("nodes")


def _parents(level: Column) -> Column:
    """The level above: the digests of all runs of a level, in one string."""
    width = RUN * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda n: F.sha2(F.substring(level, n * width + 1, F.lit(width)), 256)), "").cast("binary")


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``item``, ``known`` and ``proof`` of every leaf, from the blocks of all rounds and what lies above the last.

    ``above`` has the ``known`` values of every ``tree`` and the siblings ``above`` its node at place ``at``.
    """
    for blocks in reversed(rounds):
        placed = blocks.join(above.withColumnRenamed("at", "block"), ["tree", "block"])
        entries = F.transform(
            "items", lambda item, n: F.struct((F.col("block") * BLOCK + n).alias("at"), item.alias("item"), F.concat(_around(n), F.col("above")).alias("proof"))
        )
        found = placed.select("tree", "known", F.explode(entries).alias("e")).select("tree", "known", "e.*")
        above = found.select("tree", "at", "known", F.col("proof").alias("above"))
    return found.select("item", "known", "proof")


def _around(place: Column) -> Column:
    """The siblings of the node at a ``place`` of a block, and of its ancestors within the block."""
    levels = []
    for n in range(LEVELS):
        node = F.floor(place / RUN**n).cast("int")
        inside = node % RUN
        level, start = F.col(f"level{n}"), (node - inside) * DIGEST
        left = F.substring(level, start + 1, inside * DIGEST)
        right = F.substring(level, (node + 1) * DIGEST + 1, (RUN - 1 - inside) * DIGEST)
        levels.append(F.when(F.col(f"level{n + 1}").isNotNull(), F.struct(left.alias("left"), right.alias("right"))))
    return F.array_compact(F.array(*levels))
