"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests, personal data included.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from lakeledger.llm import bpe, chunks, licenses, minhash, packing, pii, quality, queries, repeats, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, kept string, ranges string, spans string, digest string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[str | None]:
    """Odd texts, copies, near copies and shared passages."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = [text(60) for _ in range(3)], text(200)
    found: list[str | None] = [None, None, "", "", "   ", "a" * 1000, "ab" * 150, "x" * 199, "x" * 200, "one two", base, base]
    for i in range(80):
        edited = base.split()
        edited[rng.randrange(200)] = f"edit{i}"
        found += [text(40) + rng.choice(shared) + text(20), " ".join(edited), text(rng.randint(1, 90)) + "\n" + text(9)]
    return found


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids, in a table whose other columns clash with names that the operators use."""
    rows = [(i, t, "en", "web", "k", "r", "s", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).persist()


def by_id(frame, *columns):
    return {r[0]: tuple(r[1:]) for r in frame.select("doc_id", *columns).collect()}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@pytest.mark.parametrize("many", [2000, 2])
def test_repeats_match_counting_every_string(docs, texts, many, monkeypatch):
    monkeypatch.setattr(repeats, "MANY_SEGMENTS", many)
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    found = by_id(repeats.without_repeats(docs), "n_bytes", "n_removed", "n_spans", "kept")
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if times[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        runs = sum(x and not (i and gone[i - 1]) for i, x in enumerate(gone))
        assert found[n] == (len(d), sum(gone), runs, bytes(b for b, x in zip(d, gone) if not x))


def test_maximal_repeats_list_all_occurrences():
    array = repeats.SuffixArray([b"xabcy", b"zabcw", b"qabcy"])
    found = {(length, tuple(sorted(places.tolist()))) for length, places in array.maximal_repeats(3)}
    assert found == {(3, (1, 6, 11)), (4, (1, 11))}


def test_chunks_cover_the_text_and_survive_an_insertion(texts):
    data = texts[10].encode()
    cut = lambda d: [d[a:b] for a, b in zip([0, *chunks.chunk_ends(d)], chunks.chunk_ends(d))]
    assert b"".join(cut(data)) == data
    assert set(cut(data)[-5:]) <= set(cut(b"inserted " + data))
    assert chunks.chunk_ends(b"") == []


def test_repeated_chunks_stay_once(docs):
    found = by_id(chunks.without_repeated_chunks(docs), "n_bytes", "n_removed", "n_repeated")
    assert found[10][1] == 0 and found[10][2] > 0
    assert found[11][1] == found[11][0]


def test_copies_go_completely_whatever_their_length(spark, texts):
    whole = [texts[10][:n] for n in (1, 39, 40, 41, *range(300, 400, 9))]
    ends = [texts[12][:200] + " the end", texts[13][:200] + " the end"]
    frame = spark.createDataFrame(list(enumerate([*whole, *ends, *whole])), "doc_id long, text string")
    found = by_id(chunks.without_repeated_chunks(frame), "n_bytes", "n_removed", "kept")
    copies = [found[len(whole) + len(ends) + i] for i in range(len(whole))]
    assert [(n, gone) for n, gone, _ in copies] == [(len(t.encode()),) * 2 for t in whole]
    assert all(found[len(whole) + i][2].endswith(b" the end") for i in range(2))


def test_quality_measures_match_brute_force(docs, texts):
    found = by_id(quality.judged(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for n, text in enumerate(texts):
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found[n] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed)


def test_quality_limits_reject_what_is_unusual(spark, texts):
    good = [t for t in texts if t and len(t.split()) > 60 and t.count("\n")]
    junk = " ".join(w + "%%%" for w in good[0].split())
    frame = spark.createDataFrame(list(enumerate([*good, junk])), "doc_id long, text string")
    kept = by_id(quality.judged(frame.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s")})), "kept")
    assert not kept.pop(len(good))[0]
    assert all(k for k, in kept.values())


def symbol_texts(rng: random.Random, count: int, symbols: int) -> list[str]:
    """Texts of 100 different words of five letters, with so many symbols each."""
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    return [" ".join([*(word() for _ in range(100)), *["%"] * symbols]) for _ in range(count)]


def test_quality_limits_of_small_sources_follow_their_own_documents(spark):
    rng = random.Random(8)
    # Symbols are usual in the formulas of one source; in the large source and for a single text they are not.
    groups = {"plain": (600, 0), "formulas": (150, 26), "single": (1, 200)}
    rows = [(source, text) for source, (count, symbols) in groups.items() for text in symbol_texts(rng, count, symbols)]
    frame = spark.createDataFrame([(i, t, "en", s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    # Repeated symbols count as repeated words, so only the limit of the symbol rate is looked at.
    found = quality.judged(frame).groupBy("source").agg(F.sum((F.col("symbol_rate") <= F.col("symbol_rate_limit")).cast("int")))
    assert dict(map(tuple, found.collect())) == {"plain": 600, "formulas": 150, "single": 0}


def test_quality_limits_hold_where_many_documents_are_junk(spark):
    texts = symbol_texts(random.Random(9), 100, 0)
    lines = lambda text: [" ".join(text.split()[i : i + 10]) for i in range(0, 100, 10)]
    # Three documents in ten repeat four of fourteen lines, one repeats six of sixteen.
    repeated = lambda i: 6 if i == 0 else 4 if i <= 30 else 0
    rows = [(i, "\n".join(lines(t) + lines(t)[: repeated(i)]), "en", "web") for i, t in enumerate(texts)]
    found = by_id(quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), "duplicate_line_rate", "duplicate_line_rate_limit")
    assert all((rate <= limit) == (i > 0) for i, (rate, limit) in found.items())


def test_fingerprints_compare_with_the_next_document(docs, texts):
    found = by_id(minhash.fingerprints_with_edits(docs), "n_chars", "edited", "fingerprint", "near_edited", "near_next")
    plain = [t or "" for t in texts]
    for n, (text, following) in enumerate(zip(plain, [*plain[1:], plain[0]])):
        assert found[n][:2] == (len(text), minhash.edited(text, following))
        assert (found[n][4] == 1.0) >= (text == following)
    assert found[10][2] == found[11][2]


def test_similar_documents_match_exact_jaccard(docs, texts):
    sets = {i: set(minhash.shingles(t).tolist()) for i, t in enumerate(texts)}
    probes = docs.where("doc_id % 50 = 10")
    found = {(r.probe_id, r.doc_id) for r in minhash.similar_documents(probes, docs).collect()}
    near = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    assert found == {(p, i) for p in sets if p % 50 == 10 for i in sets if near(sets[p], sets[i])}


def test_near_duplicate_classes_match_all_pairs(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = by_id(queries.edit_fingerprints(spark, str(tmp_path)), "class_id", "n_links")
    sets = [set(minhash.shingles(t).tolist()) for t in texts]
    near = [[j for j, b in enumerate(sets) if i == j or a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    root = list(range(len(sets)))
    while (new := [min(root[j] for j in n) for n in near]) != root:
        root = new
    assert {i: c for i, (c, _) in found.items()} == dict(enumerate(root))
    linked = {i for i, n in enumerate(near) if any(sets[j] != sets[i] for j in n)}
    assert {i for i, (_, links) in found.items() if links} == linked


def test_letters_from_one_template_are_not_all_compared(spark, tmp_path, monkeypatch):
    """Each letter has edits of its own, so none is like another, but for the last two, which share most of theirs."""
    template = [f"word{i}" for i in range(120)]
    letters = [" ".join(template)]
    for i in range(1000):
        edits = {10 + i % 20: f"name{i}", 40 + i % 17: f"date{i}", 65 + i % 13: f"place{i}", 90 + i % 19: f"sum{i}"}
        letters.append(" ".join(edits.get(at, word) for at, word in enumerate(template)))
    letters.append(letters[-1].replace("sum999", "sum1000"))
    spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    compared, verified = [], minhash._verified
    monkeypatch.setattr(minhash, "_verified", lambda pairs, sets: compared.append(pairs.count()) or verified(pairs, sets))
    found = by_id(queries.edit_fingerprints(spark, str(tmp_path)), "class_id", "n_links")
    assert found == {i: (i, 0) for i in range(1000)} | {1000: (1000, 1), 1001: (1000, 1)}
    # All pairs are half a million.
    assert sum(compared) < 64 * len(letters)


def test_packing_is_gapless_and_close_to_the_bound(docs, ranks):
    rows = packing.packed(packing.tokenized_pieces(docs, ranks, 256), 256).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 256 + 1
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_crossover_keeps_every_document_once():
    import numpy as np

    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 300).tolist()
    parents = [packing.best_fit([], rng.permutation(300).tolist(), lengths, 100) for _ in range(2)]
    child = packing.crossover(*parents, lengths, 100, rng)
    assert sorted(i for p in child for i in p) == list(range(300))
    assert all(sum(lengths[i] for i in p) <= 100 for p in child)


def test_license_rules_and_suppression():
    _, found = licenses.detect("Under the GNU General Public License, version 3 or later.")
    assert [(d.label, d.start, d.end, d.mention) for d in found] == [("gpl", 2, 6, True), ("gpl-3.0", 2, 10, False)]
    assert licenses.detect("CC-BY cc by")[1][-1].start == 2
    assert licenses.detect(None) == (0, [])
    assert licenses.detect("permit licenses") == (2, [])


def phrases(parsed) -> list[str]:
    """Texts that a parsed expression matches: all choices, with and without optional parts."""
    found = [""]
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                more = [chr(value)]
            case "IN":
                more = [chr(c) for _, c in value]
            case "BRANCH":
                more = [p for branch in value[1] for p in phrases(branch)]
            case "SUBPATTERN":
                more = phrases(value[3])
            case "MAX_REPEAT":
                more = [*([""] if value[0] == 0 else []), *phrases(value[2])]
            case "ANY":
                more = ["x "]
            case _:
                more = [""]
        found = [a + b for a in found for b in more]
    return found


def test_every_license_rule_fires_on_its_own_phrases():
    for rule in licenses.rules():
        found = phrases(re._parser.parse(rule.find.pattern.decode()))
        own = [f" {' '.join(p.split())} ".encode() for p in found]
        assert all(b" " + rule.keyword in p for p in own), rule
        present = set(licenses._keywords().findall(own[0]))
        assert rule.label in {label for _, _, label, _ in licenses._hits(own[0], present)}, rule


@pytest.mark.parametrize(
    "text, label",
    [
        ("Licensed under Apache 2.0", "apache-2.0"),
        ("License: MIT", "mit"),
        ("This tool is MIT-licensed.", "mit"),
        ("released under the BSD license", "bsd"),
        ("The above copyright notice and this permission notice shall be included in all copies", "mit"),
        ("Everyone is permitted to copy and distribute verbatim copies of this license document", "gpl"),
    ],
)
def test_license_statements_quoted_alone(text, label):
    assert label in {d.label for d in licenses.detect(text)[1]}


def test_license_summary_of_texts_without_any(docs, texts):
    found = by_id(licenses.summary(licenses.scanned(docs)), "n_base", "first_word", "labels", "score")
    assert len(found) == len(texts) and found[0] == (0, None, "", 0.0)


def test_toxicity_finds_held_out_documents_and_sentences(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(300)]
    sentence = lambda: " ".join(rng.choice(words) for _ in range(8))
    rows = []
    for i in range(600):
        parts = [sentence() for _ in range(5)]
        if i % 4 == 0:
            parts[i % 5] += rng.choice([" vile", " rotten", " vile rotten"])
        rows.append((i, ". ".join(parts), int(i % 4 == 0)))
    frame = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.drop("toxic"), frame.select("doc_id", "toxic"), ~toxicity.held_out())
    found = by_id(toxicity.scored(frame, model, 0.7), "score", "offending")
    assert sum((found[i][0] >= 0.7) == bool(t) for i, _, t in rows) > 0.97 * len(rows)
    assert found[600][0] == found[601][0] == 0
    span = found[0][1][0]
    assert re.search("vile|rotten", rows[0][1][span.start : span.end])


def test_toxicity_gathers_only_weighted_features(spark, monkeypatch):
    gathered, fit = [], toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", lambda *columns: gathered.extend(columns) or fit(*columns))
    rows = [(i, f"plain words of text {i}. " * 50 + "quite vile" * (i % 2), i % 2) for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    assert sum(column.size for column in gathered) < 10 * len(rows)
    assert model.score("vile") > 0 and model.score("plain words") == 0


def test_simhash_components_match_all_pairs(docs, texts):
    marks = []
    for text in texts:
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(marks)))
    for _ in marks:
        new = [min(root[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4) for a in marks]
        if new == root:
            break
        root = new
    found = by_id(simhash.near_duplicates(docs, 4, 4), "fingerprint", "component_id")
    assert {i: (m & (1 << 64) - 1, c) for i, (m, c) in found.items()} == dict(enumerate(zip(marks, root)))
    assert {r.doc_id for r in simhash.keep_one_of_each(docs, 4, 4).collect()} == set(root)


def test_personal_data_spans_and_masks(spark):
    rows = [
        "mail a.b@c-d.e.f or +1 (389) 555-5010", "é🎉 card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "host 10.0.0.255 and 10.0.0.256", "a@b.c_d@e.f", "GB82 WEST 1234 5698 7654 32", "ssn 123-45-6789", "ref 123-45-6789",
        "1" * 50_000, "x" * 50_000, None, "",
    ]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {i: [(s.kind, s.start, s.end) for s in spans] for i, (spans,) in by_id(pii.with_spans(frame), "spans").items()}
    assert found[0] == [("email", 5, 16), ("phone", 20, 37)]
    assert found[1] == [("card", 8, 27)]
    assert found[2] == [("ip", 5, 15)]
    assert found[3] == [("email", 0, 5), ("email", 5, 11)]
    assert [k for k, *_ in found[4] + found[5]] == ["iban", "ssn"]
    assert not any(found[i] for i in range(6, 11))
    masked = by_id(pii.masked(frame), "text")
    assert masked[0] == ("mail [email] or [phone]",) and masked[9] == (None,)


def test_byte_pairs_match_the_library(encoder, ranks):
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    letters = "ab \n\t\x1c\x85\xa0​漢é́ßЖ12²½'s'llI!?\r\x00_🎉"
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 14)))
        assert encoder.encode(text) == known.encode_ordinary(text)
        assert encoder.decode(encoder.encode(text)) == text.encode()


def test_byte_pairs_round_trip(docs, texts, encoder):
    found = by_id(bpe.decoded(bpe.encoded(docs, encoder), encoder), "decoded")
    assert {i: d for i, (d,) in found.items()} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_passage_operators_keep_a_column_named_like_their_key(docs):
    named = docs.select("doc_id", "text", F.concat(F.lit("own"), "doc_id").alias("text_hash"))
    for job in (repeats.without_repeats, chunks.without_repeated_chunks):
        assert by_id(job(named), "text_hash") == {r.doc_id: (r.text_hash,) for r in named.collect()}


def test_empty_tables_and_null_ids(spark, docs, encoder, ranks):
    jobs = [
        lambda d: repeats.without_repeats(d), lambda d: chunks.without_repeated_chunks(d), quality.judged,
        minhash.fingerprints_with_edits, lambda d: packing.packed(packing.tokenized_pieces(d, ranks, 64), 64),
        licenses.scanned, lambda d: simhash.near_duplicates(d, 4, 4), lambda d: simhash.keep_one_of_each(d, 4, 4),
        pii.masked, lambda d: bpe.encoded(d, encoder),
    ]
    base = docs.select("doc_id", "text", "lang", "source")
    odd = spark.createDataFrame([(None, "a b c", None, None), (None, None, None, "s"), (1, "a b c", None, None)] * 2, base.schema)
    for job in jobs:
        assert job(base.limit(0)).count() == 0
        assert job(odd).count() > 0
