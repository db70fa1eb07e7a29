"""Personal data in texts, found with Spark's own functions.

Regular expressions propose spans. Checksums and limits confirm them: Luhn for payment cards, mod 97 for
bank accounts. Words just before a span raise its score; kinds that many harmless numbers look like
are only reported with such words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.common import computed_once

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``valid`` judges a match, ``context`` matches words that raise the score.

    Quantifiers that never need to give back are possessive, and a match may only begin where a run of
    its characters begins, so that long runs take linear time and no deep recursion.
    """

    name: str
    pattern: str
    score: float
    valid: Callable[[Column], Column]
    context: str
    # Cuts what the pattern took too much at the end of a match.
    own: Callable[[Column], Column] = lambda match: match


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]++", "")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _is_address(match: Column) -> Column:
    # Leading zeros do not count, and three digits always fit an integer.
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0++(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))


def _is_account(match: Column) -> Column:
    """Whether the characters, first four last and letters as 10 to 35, leave 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


def _account_number(match: Column) -> Column:
    """The match up to the length that accounts of its country have, spaces not counted; unknown countries keep all."""
    length = F.try_element_at(F.create_map(*[F.lit(v) for pair in ACCOUNT_LENGTHS.items() for v in pair]), F.substring(match, 1, 2))
    return F.coalesce(F.regexp_substr(match, F.concat(F.lit("^(?:[A-Z0-9] ?){"), length - 1, F.lit("}[A-Z0-9]"))), match)


# Characters of a bank account number (IBAN) by country.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24,
    "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29,
    "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24,
    "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
KINDS = (
    Kind("email", EMAIL, 0.9, lambda m: F.lit(True), "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, _is_address, "address|host|server|ip"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.7, _is_card, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, lambda m: F.length(_digits(m)).between(9, 15), "phone|call|tel|mobile"),
)
MORE_KINDS = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", 0.8, _is_account, "iban|account|bank", _account_number),
    Kind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", 0.3, lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), "ssn|social security"),
)


SPAN = "struct<kind: string, start: int, end: int, score: double>"
# Items whose results are gathered at once. Growing one list for all of them would copy it for each.
GATHERED = 512


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in code points with exclusive ends, in their order in the text."""

    def one(state: Column, part: Column) -> Column:
        """Adds the span of a match; ``near`` is the text just before it."""
        start = state["at"] + F.length(part["gap"])
        near = F.right(F.concat(state["near"], part["gap"]), F.lit(CONTEXT_CHARS))
        own = kind.own(part["match"])
        score = F.lit(kind.score) + F.when(F.lower(near).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        checked = F.when(kind.valid(own), F.least(score, F.lit(1.0))).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(own)).alias("end"), checked.alias("score"))
        return F.struct(
            (start + F.length(part["match"])).alias("at"),
            F.right(F.concat(near, part["match"]), F.lit(CONTEXT_CHARS)).alias("near"),
            F.concat(state["spans"], F.array(span.cast(SPAN))).alias("spans"),
        )

    def several(state: Column, parts: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), state["near"].alias("near"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return computed_once(
            F.aggregate(parts, begin, one),
            lambda s: F.struct(s["at"].alias("at"), s["near"].alias("near"), F.concat(state["done"], F.array(s["spans"])).alias("done")),
        )

    def place(found: Column) -> Column:
        # The part after the last match has no match.
        gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(found))
        parts = F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
        begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("near"), F.array().cast(f"array<array<{SPAN}>>").alias("done"))
        spans = F.aggregate(_in_groups(parts), begin, several, lambda state: F.flatten(state["done"]))
        return F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return computed_once(found, lambda f: F.when(F.size(f) > 0, place(f)).otherwise(F.array().cast(f"array<{SPAN}>")))


def _in_groups(items: Column) -> Column:
    """A list that is not empty in lists of up to ``GATHERED`` items."""
    cut = lambda all: F.transform(
        F.sequence(F.lit(1), F.size(all), F.lit(GATHERED)), lambda first: F.slice(all, first, F.lit(GATHERED))
    )
    return computed_once(items, cut)


def _all_spans(kinds: tuple[Kind, ...]) -> Column:
    return F.concat(*[spans_of(F.coalesce("text", F.lit("")), kind) for kind in kinds])


def with_spans(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS + MORE_KINDS) -> DataFrame:
    """``docs`` with the column ``spans``: the personal data of ``text``, kind by kind as listed.

    Null and empty texts have none. A column named ``spans`` is replaced; other columns and repeated rows stay.
    """
    return docs.withColumn("spans", _all_spans(kinds))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind in brackets; null texts stay null."""

    def rebuilt(spans: Column) -> Column:
        placed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        rest = lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(F.col("text"), a["at"] + 1, F.length("text")))
        return F.aggregate(_in_groups(F.sort_array(placed)), none, several, rest)

    def several(state: Column, spans: Column) -> Column:
        """Replaces a group of spans, in a copy of the text that they cover."""
        first, last = state["at"], F.array_max(F.transform(spans, lambda s: s["end"]))
        begin = F.struct(first.alias("at"), F.array().cast("array<string>").alias("parts"))
        covered = F.substring(F.col("text"), first + 1, F.greatest(last - first, F.lit(0)))
        return computed_once(
            computed_once(covered, lambda c: F.aggregate(spans, begin, lambda s, span: one(s, span, c, first))),
            lambda s: F.struct(s["at"].alias("at"), F.concat(state["parts"], F.array(F.array_join(s["parts"], ""))).alias("parts")),
        )

    def one(state: Column, span: Column, covered: Column, first: Column) -> Column:
        new = span["start"] >= state["at"]
        before = F.substring(covered, state["at"] - first + 1, span["start"] - state["at"])
        parts = F.array(before, F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["parts"], parts)).otherwise(state["parts"]).alias("parts"),
        )

    replaced = computed_once(_all_spans(KINDS + MORE_KINDS), lambda spans: F.when(F.size(spans) > 0, rebuilt(spans)).otherwise(F.col("text")))
    return docs.withColumn("text", replaced)
