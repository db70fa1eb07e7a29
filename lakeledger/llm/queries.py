"""Corpus jobs over the ``documents`` table of a data folder: (spark, root) -> DataFrame."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import bpe, chunks, licenses, merkle, minhash, packing, pii, quality, repeats, search, simhash, tokenfiles, toxicity
from lakeledger.llm.common import crc32_of_id, read_documents, stored

SIMHASH_WORDS = 4
SIMHASH_BITS = 4
TOXIC_SCORE = 0.7
SEQUENCE_TOKENS = 2048
# Rank files in the tokenizer folder.
PACKING_VOCABULARY = "byte_bpe_50k.tiktoken"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
# Id that ends a document in the token files.
TOKEN_FILE_END = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def chunk_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document when repeated content-defined chunks stay only once."""
    found = chunks.without_repeated_chunks(read_documents(spark, root))
    return found.select("doc_id", "n_bytes", F.coalesce("n_repeated", F.lit(0)).alias("n_repeated"), "n_removed", "n_spans", _sha256(F.col("kept")).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without all 200-byte strings that occur more than once."""
    found = repeats.without_repeats(read_documents(spark, root))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", _sha256(F.col("kept")).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.judged(read_documents(spark, root)).select("doc_id", *counts, "base_failed", "kept")


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy of it, how alike they are, and near duplicates."""
    docs = read_documents(spark, root)
    # Digests are kept as bytes until the end, which takes half the space of hex digits.
    digest = F.unhex(_sha256(F.encode("edited", "utf-8"))).alias("edited_sha256")
    marked = minhash.fingerprints_with_edits(docs).select(digest, "*").drop("edited")
    found = minhash.with_classes(stored(marked, "fingerprints"), docs)
    digits = [F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    return found.select("doc_id", "n_chars", *digits, "near_edited", "near_next", "class_id", "n_links")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    vocabulary = tokenizer_file(PACKING_VOCABULARY)
    return packing.packed_documents(read_documents(spark, root), vocabulary, SEQUENCE_TOKENS)


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names."""
    return licenses.summary(licenses.scanned(read_documents(spark, root)))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out third."""
    docs = read_documents(spark, root)
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"), ~toxicity.held_out())
    return toxicity.scored(docs, model, TOXIC_SCORE).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "offending",
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document by SimHash."""
    found = simhash.near_duplicates(read_documents(spark, root), SIMHASH_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, and places as ``kind:start:end``."""
    names = [kind.name for kind in pii.KINDS]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(names))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == n)).cast("long").alias(f"n_{n}") for n in names]
    found = pii.with_spans(read_documents(spark, root)).select("doc_id", "spans")
    return found.select("doc_id", *counts, _sha256(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    encoder = bpe.Encoder(bpe.read_ranks(tokenizer_file(MULTILINGUAL_VOCABULARY)))
    found = bpe.decoded(bpe.encoded(read_documents(spark, root), encoder), encoder)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join("ids", ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, tried on a copy of the corpus in which a third of the texts lost its capitals."""
    tampered = F.when(F.pmod(crc32_of_id(), F.lit(3)) == 0, merkle.leaf(text=F.translate("text", ascii_uppercase, ascii_lowercase)))
    found = merkle.manifest(read_documents(spark, root).withColumn("tampered", tampered), carry=["tampered"])
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        _sha256(merkle.siblings(F.col("proof"))).alias("proof_sha256"),
        merkle.folded(F.coalesce("tampered", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in binary token files, as read back from them."""
    parts = tokenfiles.write(read_documents(spark, root), tokenizer_file(WORD_VOCABULARY), TOKEN_FILE_END)
    return tokenfiles.read(parts)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of the corpus that best match each benchmark item."""
    return search.search(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
