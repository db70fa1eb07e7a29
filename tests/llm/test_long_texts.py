"""Texts with very many matches, and bank accounts among other words. All numbers are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from lakeledger.llm import licenses, pii


def test_licenses_of_a_text_with_many_mentions():
    start = time.monotonic()
    words, found = licenses.detect("under the mit license and gpl " * 70_000)
    assert words == 420_000 and len(found) >= 140_000 and [d.start for d in found] == sorted(d.start for d in found)
    assert time.monotonic() - start < 60


def test_hits_inside_others_are_left_out():
    hits = [(0, 9, "wide", 50), (2, 5, "inside", 50), (2, 5, "above", 90), (0, 9, "twin", 50), (4, 12, "beyond", 50), (3, 4, "deep", 10)]
    assert sorted(h[2] for h in licenses._not_contained(hits)) == ["above", "beyond", "twin"]


def test_personal_data_of_a_text_with_many_addresses(spark):
    text = "10.20.30.40 " * 50_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    spans = pii.with_spans(docs).select(F.inline("spans")).collect()
    assert [(s.start, s.end) for s in spans] == [(n * 12, n * 12 + 11) for n in range(50_000)]
    assert pii.masked(docs).first().text == "[ip] " * 50_000
    assert time.monotonic() - start < 120


@pytest.mark.parametrize(
    "text, masked",
    [
        ("IBAN BE68 5390 0754 7034 PAY", "IBAN [iban] PAY"),
        ("to DE89370400440532013000 AND", "to [iban] AND"),
        ("BE68 5390 0754 7035 PAY", "BE68 5390 0754 7035 PAY"),
    ],
)
def test_bank_accounts_end_where_their_country_says(spark, text, masked):
    assert pii.masked(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text == masked
