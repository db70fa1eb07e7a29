"""Document fingerprints by MinHash, and near duplicates found with them.

A text is the set of its word shingles. Universal hash functions order that set in many random ways,
and the smallest hash under each order makes up the signature: two signatures agree in about the share
of places that the Jaccard similarity of the two sets says.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeledger.llm.common import stored
from lakeledger.llm.components import connected_components

SHINGLE_WORDS = 5
PERMUTATIONS = 128
# Two texts meet when four neighbouring places agree, which are 64 bits. At a similarity of 0.8 a pair
# is missed with probability (1 - 0.8 ** 4) ** 32, less than one in ten million.
SIMILARITY = 0.8
# Shingles that are permuted at once.
BLOCK = 1 << 12
# Places whose lowest bits may differ between two signatures before their shingles are compared. At a similarity
# of 0.8 one place in ten differs; more than 37 of 128 do with a probability below one in a hundred million.
DIFFERING = 37
# Each band has a set that all others in it are compared with first. It is the first by one of so many orders, so
# that the sets of a large group meet several such centres and nearly all of them join one class.
ORDERS = 8
# Sets of a large group that tell which changes are common in it.
SAMPLE = 32
# Two sets are similar if they have at most this share of the sum of their sizes not in common.
SHARE = (1 - SIMILARITY) / (1 + SIMILARITY)
# Size of the filter that finds the documents whose shingles are compared, 2 MB at any number of documents.
FILTER_BITS = 1 << 24

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
_WORD_FACTORS = _random.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of all runs of five words; a text with fewer words is one shingle, one without none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if not words:
        return hashes
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total += hashes[i : i + count] * _WORD_FACTORS[i]
        total ^= total >> np.uint64(29)
    return np.unique(total)


def signature(found: np.ndarray) -> np.ndarray:
    """16 bits of the smallest hash under every permutation; without shingles all places are zero."""
    if not found.size:
        return np.zeros(PERMUTATIONS, dtype=np.uint16)
    least = np.full(PERMUTATIONS, (1 << 64) - 1, dtype=np.uint64)
    for at in range(0, found.size, BLOCK):
        mixed = found[None, at : at + BLOCK] * _FACTORS[:, None]
        mixed += _SHIFTS[:, None]
        np.minimum(least, mixed.min(axis=1), out=least)
    return (least >> np.uint64(16)).astype(np.uint16)


def set_hash(found: np.ndarray) -> int | None:
    """Hash that stands for a set of shingles; none for an empty one."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64)) if found.size else None


def sketch(places: np.ndarray) -> tuple[int, int]:
    """Lowest bits of all places of a signature, as two 64-bit numbers."""
    low, high = np.packbits((places & 1).astype(bool)).view(np.int64)
    return int(low), int(high)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of places in which two signatures agree."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def with_successors(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``follows``, with every document in one task with its successor.

    Each task gets one range of ids in ascending order (null first, equal ids by a hash of the text) and
    after it, marked by ``follows``, the document that comes next; after the last comes the first. So
    texts are shuffled once, and no task holds more than its range.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / tasks for i in range(1, tasks)] or [1.0]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100 * tasks)).first()[0] or []))
    above = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("doc_id")) if cuts else F.array()
    own = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(above)).alias("range")
    # One row for each range, so at most one for each task.
    heads = docs.select("doc_id", own).groupBy("range").agg(F.min(F.struct("doc_id")).alias("head")).orderBy("range").collect()
    # By range: its first document, and the range before it that has documents; before the first comes the last.
    first, previous = [None] * tasks, [None] * tasks
    for at, row in enumerate(heads):
        first[row["range"]], previous[row["range"]] = row["head"]["doc_id"], heads[at - 1]["range"]
    id_type = docs.schema["doc_id"].dataType
    of_range = lambda values, kind: F.get(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("range"))
    before = F.when(F.col("doc_id").eqNullSafe(of_range(first, id_type)), of_range(previous, "int"))
    places = F.array(
        F.struct(F.col("range"), F.lit(False).alias("follows")), F.struct(before.alias("range"), F.lit(True).alias("follows"))
    )
    return (
        docs.select("doc_id", "text", own)
        .select("doc_id", "text", F.explode(places).alias("place"))
        .where("place.range is not null")
        .repartitionById(tasks, F.col("place.range"))
        .sortWithinPartitions("place.follows", "doc_id", F.xxhash64("text"))
        .select("doc_id", "text", "place.follows")
    )


FINGERPRINTS = (
    "n_chars long, edited string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double, "
    "shingle_set long, low long, high long"
)


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document, of an edited copy of it, and how alike they are.

    The edited copy ends with the beginning of the next document. Returns ``doc_id``, ``n_chars``, the text
    ``edited``, both fingerprints, the likeness to the edited copy and to the next document, the hash of the
    document's shingles and the sketch of its fingerprint (``low``, ``high``). Null texts count as empty; repeated rows get a row each; other columns are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, follows in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                found = shingles(text)
                own = signature(found)
                if held is not None:
                    rows.append(_compared(*held, text, own))
                if follows:
                    held = None
                    break
                held = doc_id, text, own, set_hash(found)
            yield pa.RecordBatch.from_pylist(rows, schema=layout)
            if held is None and rows:
                return

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {FINGERPRINTS}"
    layout = to_arrow_schema(StructType.fromDDL(schema))
    return with_successors(docs).mapInArrow(compare, schema)


def _compared(doc_id, text: str, own: np.ndarray, shingle_set: int | None, following: str, next_signature: np.ndarray) -> dict:
    changed = edited(text, following)
    other = signature(shingles(changed))
    low, high = sketch(own)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited": changed,
        "fingerprint": own.tobytes(),
        "edited_fingerprint": other.tobytes(),
        "near_edited": likeness(own, other),
        "near_next": likeness(own, next_signature),
        "shingle_set": shingle_set,
        "low": low,
        "high": high,
    }


def _banded(docs: DataFrame) -> DataFrame:
    """``doc_id``, distinct ``shingles`` and the ``bands`` of the signature of every text with words."""

    @F.pandas_udf("shingles array<long>, bands array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [shingles(t) for t in texts]
        bands = [signature(f).view(np.int64) for f in found]
        return pd.DataFrame({"shingles": [f.view(np.int64) for f in found], "bands": bands})

    return stored(docs.select("doc_id", of("text").alias("f")).select("doc_id", "f.*").where(F.size("shingles") > 0), "minhash")


def similar_documents(probes: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents whose word shingles have at least this Jaccard similarity to those of a probe.

    Signatures meet in Spark on equal bands, and the shingle sets of the pairs that met are compared in
    full. Returns ``probe_id``, ``doc_id`` and ``jaccard``, one row per pair of ids. Texts without words
    match nothing. The work grows with the number of probes, so ``probes`` should be a chosen set.
    """
    left, right = _banded(probes), _banded(docs)
    met = (
        left.select(F.col("doc_id").alias("probe_id"), F.posexplode("bands").alias("band", "key"))
        .join(right.select("doc_id", F.posexplode("bands").alias("band", "key")), ["band", "key"])
        .select("probe_id", "doc_id")
        .distinct()
    )
    sets = met.join(left.select(F.col("doc_id").alias("probe_id"), F.col("shingles").alias("a")), "probe_id").join(
        right.select("doc_id", F.col("shingles").alias("b")), "doc_id"
    )
    common = F.size(F.array_intersect("a", "b"))
    return (
        sets.select("probe_id", "doc_id", (common / (F.size("a") + F.size("b") - common)).alias("jaccard"))
        .where(F.col("jaccard") >= similarity)
        .groupBy("probe_id", "doc_id")
        .agg(F.max("jaccard").alias("jaccard"))
    )


def with_classes(marked: DataFrame, docs: DataFrame) -> DataFrame:
    """``marked`` with the near-duplicate class of every row, found among all ``docs``.

    ``marked`` has the columns of ``fingerprints_with_edits`` but for the texts. Two shingle sets with equal
    bands and at least the Jaccard similarity ``SIMILARITY`` are linked, and linked sets are one class. Adds
    ``class_id``, the smallest ``doc_id`` of the class, and ``n_links``, the verified links of the row's set.

    First every set is compared with one centre of each of its bands, then with those in other classes that
    differ from a common centre in the same shingles. So all linked sets get one class, while neither the sets of
    one class nor those that only share a template are all compared with each other. ``n_links`` counts the links
    that were looked at. Texts without words have a class each.
    """
    band = lambda i: F.xxhash64(i, F.substring("fingerprint", i * 8 + 1, F.lit(8)))
    keys = marked.where("shingle_set is not null").select(
        F.col("shingle_set").alias("node"), F.explode(F.transform(F.sequence(F.lit(0), F.lit(PERMUTATIONS // 4 - 1)), band)).alias("key")
    )
    # Copies have one set, so they meet nobody by themselves.
    centre = F.min_by("node", F.xxhash64("node", F.pmod("key", F.lit(ORDERS)))).alias("centre")
    several = F.min("node") < F.max("node")
    shared = stored(keys.groupBy("key").agg(centre, several.alias("several")).where("several").drop("several"), "shared-bands")
    met = stored(keys.join(shared, "key").distinct(), "met-bands")
    sets = _shingle_sets(marked, met.select("node").distinct(), docs)
    links = stored(_verified(met.where("centre <> node").select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct(), sets), "links")
    roots = stored(connected_components(links), "classes")
    placed = stored(met.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root")), "placed-bands")
    several = placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("key")
    open_bands = stored(placed.join(several, "key"), "open-bands")
    new = _between_classes(open_bands, sets).join(links, ["a", "b"], "left_anti")
    links = stored(links.unionByName(_verified(new, sets)), "all-links")
    roots = connected_components(links)
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    # Sets of a single row without links are left out: such a row is its own class.
    of_set = marked.where("shingle_set is not null").groupBy(F.col("shingle_set").alias("node")).agg(F.min("doc_id").alias("least"), F.count("*").alias("times"))
    nodes = of_set.join(roots, "node", "left").where("times > 1 or root is not null").withColumn("root", F.coalesce("root", "node"))
    nodes = stored(nodes, "class-members")
    named = nodes.groupBy("root").agg(F.min("least").alias("class_id"))
    found = stored(nodes.join(named, "root").join(ends, "node", "left").select("node", "class_id", "n_links"), "class-names")
    return marked.join(found, marked["shingle_set"] == found["node"], "left").select(
        *[marked[c] for c in marked.columns],
        F.when(found["node"].isNull(), marked["doc_id"]).otherwise(found["class_id"]).alias("class_id"),
        F.coalesce(found["n_links"], F.lit(0)).alias("n_links"),
    )


def _between_classes(bands: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets in different classes that may be similar, enough to join all classes with similar sets.

    ``bands`` has ``key``, ``node`` and ``root``. Every set is described by the shingles in which it differs from the
    most typical set of its band, the centre. Two sets that are similar differ from each other in few shingles. So if
    one of them is not similar to the centre, they share some of these differences, and meet on the rarest. If both are
    similar to it, they are joined through it. Sets with edits of their own do not meet, however many have one template.
    """
    sizes = bands.groupBy("key").agg(F.count("*").alias("size"))
    typical = bands.join(sizes, "key").groupBy("node").agg(F.sum("size").alias("weight"))
    centre = F.max_by(F.struct("node", "root"), F.struct("weight", "node")).alias("centre")
    centres = bands.join(typical, "node").groupBy("key").agg(centre).select("key", F.col("centre.node").alias("centre"), F.col("centre.root").alias("centre_root"))
    spokes = stored(bands.join(centres, "key").where("centre <> node").select("centre", "centre_root", "node", "root").distinct(), "spokes")
    own = sets.select("node", F.col("shingles").alias("own"))
    middle = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("middle"))
    changes = F.concat(F.array_except("own", "middle"), F.array_except("middle", "own")).alias("changes")
    counts = [F.size("own").alias("n"), F.size("middle").alias("n_centre")]
    changed = stored(spokes.join(own, "node").join(middle, "centre").select(*spokes.columns, *counts, changes), "changes")
    changed = changed.withColumn("d", F.size("changes")).withColumn("far", F.col("d") > _most_changes("n", "n_centre"))
    near = changed.where("not far and root <> centre_root").select(F.col("centre").alias("x"), F.col("node").alias("y"))
    # Fewest changes that a similar set shares. A set that is not far meets only far ones, which share more than half.
    shared = F.when(F.col("far"), F.ceil((F.col("d") - _most_changes("n", "n_centre")) / 2)).otherwise(
        F.floor((F.col("d") + SHARE * (F.col("n_centre") - F.col("n"))) / 2) + 1
    )
    rare_first = F.concat(F.array_except("changes", "common"), F.array_intersect("common", "changes"))
    ordered = F.when(F.col("common").isNull(), F.col("changes")).otherwise(rare_first)
    places = changed.join(_common_changes(changed), "centre", "left").select(
        "centre", "node", "root", "n", "d", "far", F.posexplode(F.slice(ordered, 1, (F.col("d") - shared + 1).cast("int"))).alias("place", "change")
    )
    x, y = places.where("far").alias("x"), places.alias("y")
    # Where two sets first meet, enough changes must follow in both.
    left = F.least(F.col("x.d") - F.col("x.place"), F.col("y.d") - F.col("y.place"))
    needed = (F.col("x.d") + F.col("y.d") - _most_changes("x.n", "y.n")) / 2
    meet = (F.col("x.centre") == F.col("y.centre")) & (F.col("x.change") == F.col("y.change")) & (F.col("x.root") != F.col("y.root"))
    once = ~F.col("y.far") | (F.col("x.node") < F.col("y.node"))
    met = x.join(y, meet & once & (left >= needed)).select(F.col("x.node").alias("x"), F.col("y.node").alias("y"))
    return met.unionByName(near).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _most_changes(n: str, other: str) -> Column:
    """Most shingles that similar sets of these sizes have not in common, a little more for rounding."""
    return SHARE * (F.col(n) + F.col(other)) + 1e-6


def _common_changes(changed: DataFrame) -> DataFrame:
    """``centre`` and its ``common`` changes, rarest first, as about ``SAMPLE`` sets of each large group have them.

    They only order the changes. Any order that all sets of a group have finds those alike; this one lets few others meet.
    """
    groups = changed.groupBy("centre").agg(F.count("*").alias("size")).where(F.col("size") >= 2 * SAMPLE)
    some = changed.join(groups, "centre").where(F.pmod(F.xxhash64("node"), F.floor(F.col("size") / SAMPLE)) == 0)
    times = some.select("centre", F.explode("changes").alias("change")).groupBy("centre", "change").agg(F.count("*").alias("times")).where("times > 1")
    return times.groupBy("centre").agg(F.array_sort(F.collect_list(F.struct("times", "change")))["change"].alias("common"))


def _shingle_sets(marked: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node``, ``shingles``, their number ``n`` and the sketch of the given sets, each from one document that has it."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = zip(frame.wanted, frame.low, frame.high, map(shingles, frame.text))
            found = [(node, f.view(np.int64), f.size, low, high) for node, low, high, f in rows if set_hash(f) == node]
            yield pd.DataFrame(found, columns=["node", "shingles", "n", "low", "high"])

    sample = marked.groupBy(F.col("shingle_set").alias("node")).agg(F.min(F.struct("doc_id", "low", "high")).alias("sample"))
    of_sample = [F.col("sample.doc_id").alias("of_doc_id"), "sample.low", "sample.high"]
    wanted = stored(sample.join(nodes, "node").select(F.col("node").alias("wanted"), *of_sample), "wanted-sets")
    docs = _perhaps_among(docs, wanted.select(F.col("of_doc_id").alias("doc_id")))
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["of_doc_id"])).select("wanted", "low", "high", "text")
    return stored(texts.mapInPandas(cut, "node long, shingles array<long>, n int, low long, high long"), "shingle-sets")


def _perhaps_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents in ``ids`` and of few others, so that a join shuffles few texts."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for row in parts.collect():
        bits[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    flat = bits.ravel()

    @F.pandas_udf("boolean")
    def marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy() - 1
        return pd.Series((flat[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return docs.select("doc_id", "text").where(marked(place))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are similar enough.

    Pairs that the sizes of their sets or their sketches rule out go first, so that few sets are shuffled.
    """

    def joined(found: DataFrame, *columns: str) -> DataFrame:
        for end in ("a", "b"):
            found = found.join(sets.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns]), end)
        return found

    differing = F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b"))) + F.bit_count(F.col("high_a").bitwiseXOR(F.col("high_b")))
    sizes_fit = F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")
    likely = joined(pairs, "n", "low", "high").where(sizes_fit & (differing <= DIFFERING)).select("a", "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    alike = common >= SIMILARITY * (F.size("shingles_a") + F.size("shingles_b") - common)
    return joined(stored(likely.distinct(), "likely-pairs"), "shingles").where(alike).select("a", "b")
