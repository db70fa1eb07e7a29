"""The jobs that write or search whole corpora, compared with plain Python over small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeledger.llm import merkle, queries, search, tokenfiles

LAYOUT = "doc_id long, text string, lang string, source string, n_chars long, leaf string, term string, part string"
SMALL_LETTERS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def rows() -> list[tuple]:
    """Nulls in every column, repeated rows and ids, empty and very long texts, and more leaves than a block holds."""
    text = lambda i: f"Common Word{i % 7} rare{i} It's 12 éÉ {'again ' * (i % 5)}x{i % 3}."
    found = [(i, text(i), ("en", "en", "en", "de", None)[i % 5], f"s{i % 4}", len(text(i))) for i in range(900)]
    found += [(None, None, None, None, None), (901, "", "fr", "", 0), (902, " \n\t \x1c", "é", "s", 5), (903, "Ends, oddly.\x1fYes <|endoftext|>", "é", "s", 5)]
    found += [(904, "Word1 " * 60_000, "en", "s", 1), (905, "same text", "en", "s", 1), (905, "same text", "en", "s", 1), (905, "other Text", "en", "s", 1)]
    return found


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with both tables, and an empty one."""
    full, empty = tmp_path_factory.mktemp("full"), tmp_path_factory.mktemp("empty")
    items = [(1, "word1 rare5 COMMON"), (2, "It's again, again"), (2, "12"), (3, None), (4, "unheard"), (None, "éÉ x1"), (5, "same text")]
    for folder, some in ((full, slice(None)), (empty, slice(0))):
        docs = spark.createDataFrame([(*r, "k", "t", "p") for r in rows()[some]], LAYOUT)
        docs.repartition(5).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(items[some], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(full), str(empty), items


def ordered(found) -> list[tuple]:
    return sorted(map(tuple, found), key=repr)


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha256(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climbed(nodes: list[str]) -> tuple[str, list[list]]:
    """The top of a tree, and the siblings of every leaf on its way up."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for at in runs:
            run = nodes[at : at + 8]
            for n, leaves in enumerate(under[at : at + 8]):
                for i in leaves:
                    paths[i].append((run[:n], run[n + 1 :]))
        under = [sum(under[at : at + 8], []) for at in runs]
        nodes = [sha256(*nodes[at : at + 8]) for at in runs]
    return nodes[0], paths


def test_manifest(spark, tables):
    trees = {}
    for row in rows():
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(row, row[1]), row))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = [climbed([leaf for *_, leaf, _ in sorted(trees[lang], key=lambda e: e[:3])]) for lang in names]
    root, above = climbed([top for top, _ in tops])
    want = []
    for lang, (subroot, paths), rest in zip(names, tops, above):
        for (*_, leaf, row), path in zip(sorted(trees[lang], key=lambda e: e[:3]), paths):
            tampered = row[0] is not None and row[1] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            node = leaf_of(row, row[1].translate(SMALL_LETTERS)) if tampered else leaf
            for left, right in path + rest:
                node = sha256(*left, node, *right)
            proof = sha256(*[s for left, right in path + rest for s in left + right])
            want.append((row[0], leaf, subroot, root, proof, node, node == root))
    found = queries.manifest_proofs(spark, tables[0])
    assert ordered(found.collect()) == ordered(want)
    assert {w[-1] for w in want} == {True, False}
    assert queries.manifest_proofs(spark, tables[1]).count() == 0


def test_manifest_of_one_document(spark):
    alone = spark.createDataFrame([(7, "text", "en", "s", 4)], "doc_id long, text string, lang string, source string, n_chars long")
    row = merkle.manifest(alone).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []


def test_search(spark, tables, monkeypatch):
    # Small blocks and bundles, so that there are many of both.
    monkeypatch.setattr(search, "BLOCK", 50)
    monkeypatch.setattr(search, "BUNDLE", 2)
    terms = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(SMALL_LETTERS))
    docs = [(r[0], Counter(terms(r[1]))) for r in rows() if terms(r[1])]
    total, length = len(docs), sum(c.total() for _, c in docs)
    holders = Counter(term for _, counts in docs for term in counts)
    items: dict = {}
    for item, text in tables[2]:
        items.setdefault(item, set()).update(terms(text))
    want = []
    for item, wanted in items.items():
        scores = []
        for doc_id, counts in docs:
            smooth = 100 - 90 + 90 * counts.total() * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * smooth))
                for t in wanted & counts.keys()
            )
            scores += [(-score, doc_id is not None, doc_id or 0, doc_id)] if score else []
        want += [(item, n + 1, s[-1], -s[0]) for n, s in enumerate(sorted(scores)[:10])]
    assert ordered(queries.benchmark_matches(spark, tables[0]).collect()) == ordered(want)
    assert queries.benchmark_matches(spark, tables[1]).count() == 0


def test_token_files(spark, tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY))
    library.encode_special_tokens = True
    ids = [(r[0], [*library.encode(r[1] or "", add_special_tokens=False).ids, queries.TOKEN_FILE_END]) for r in rows()]
    ids.sort(key=lambda d: (d[0] is not None, d[0] or 0, np.array(d[1], "<u2").tobytes()))
    want, start = [], 0
    for doc_id, found in ids:
        want.append((doc_id, start, len(found), zlib.crc32(np.array(found, "<u4").tobytes())))
        start += len(found)
    assert ordered(queries.token_files(spark, tables[0]).collect()) == ordered(want)
    assert queries.token_files(spark, tables[1]).count() == 0
    parts = tokenfiles.write(spark.read.parquet(f"{tables[0]}/documents.parquet"), queries.tokenizer_file(queries.WORD_VOCABULARY), 2).collect()
    corpus = tokenfiles.TokenCorpus(parts)
    assert len(parts) > 1 and [corpus[n].tolist() for n in range(len(corpus))] == [found for _, found in ids]
    with pytest.raises(IndexError):
        corpus[len(corpus)]


@pytest.fixture
def word_encoder():
    return tokenfiles.WordEncoder(Tokenizer.from_file(queries.tokenizer_file(queries.WORD_VOCABULARY)).to_str(), "<u2")


def test_words_get_the_ids_of_whole_texts(word_encoder):
    rng = random.Random(3)
    letters = [chr(c) for c in range(0x21, 0x530) if not chr(c).isspace()]
    # Combining marks, letters that only look like plain ones, and scripts without spaces.
    odd = ["e\u0301", "\u0345", "\u212a", "\u1e9e", "ﬁ", "각", "漢字", "²", "٣", "€", "’s", "<|endoftext|>"]
    ends = ["'s", "'T", "'re", "'Ve", "'ll", "'d", "'m", "''", ",'", "-", "...", "$$$", "19", "(", "ΑΣ", "İ", "ſ", "'ſ", "the", "Word"]
    texts = [f"{a}{c}{b} {c} {c}{c}" for c in letters for a, b in (("", ""), ("a", "'s"), ("'", "e"), ("1", "."))]
    texts += [" ".join("".join(rng.choice(rng.choice((letters, odd, ends, ends))) for _ in range(rng.randint(1, 6))) for _ in range(9)) for _ in range(5000)]
    want = [word_encoder.library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(word_encoder.encode(text), "<u2").tolist() for text in texts] == want


def test_rare_words_skip_the_normalizer(word_encoder):
    library, asked = word_encoder.library, []

    class Counted:
        def encode(self, text, **options):
            asked.append(text)
            return library.encode(text, **options)

    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgéß", k=12)) for _ in range(500)]
    text = " ".join(f"({word.capitalize()}-{word}), {word}..." for word in words)
    want = library.encode(text, add_special_tokens=False).ids
    word_encoder.library = Counted()
    assert np.frombuffer(word_encoder.encode(text), "<u2").tolist() == want
    assert sorted(asked) == ["(", "),", "-", "..."]
