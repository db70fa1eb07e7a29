"""Quality filter whose limits follow the data of each language and source.

Every document gets a few measures of its words and lines, computed with Spark's own functions. Mergeable
quantile sketches of the measures are built per language and source, and a document fails where it lies
far outside of what is usual there. The fewer documents a group has, the more the limits of its language
count as well, without a step at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.common import computed_once, stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Size parameter of the sketches: ranks are off by about one per cent.
SKETCH_K = 200
# The limits of the language weigh as much as so many documents of the group: they decide about a handful
# of documents, which say little about what is usual, and hardly matter for a hundred.
LANGUAGE_ROWS = 10
# A limit lies this many times the spread between lower quantile and median above the median, and at
# least the given step above it, so that groups with hardly any spread keep their ordinary documents.
# Unusual documents lie above the median, where they would widen the spread and hide themselves.
LOWER = 0.25
SPREADS = 4.0
# Measures with limits and the smallest step between median and limit. Short texts repeat a third of their
# lines without being junk.
RATES = {"symbol_rate": 0.02, "repeat_rate": 0.4, "duplicate_line_rate": 0.35, "word_chars_mean": 2.0}
# Measures that are at most 1. Their limits go no further than halfway from the median to 1.
SHARES = {"symbol_rate", "repeat_rate", "duplicate_line_rate"}


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def twice(ordered: Column) -> Column:
        same = lambda w, k: F.coalesce(F.get(ordered, k)["h"] == w["h"], F.lit(False))
        return F.filter(ordered, lambda w, k: same(w, k - 1) | same(w, k + 1))

    starts = F.sort_array(F.transform(computed_once(F.sort_array(windows), twice), lambda w: w["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda a, i: F.struct(i.alias("last"), (a["words"] + F.least(F.lit(3), i - a["last"])).alias("words")),
        lambda a: a["words"],
    )
    return F.when(F.size(words) < 3, 0).otherwise(covered)


def _word_measures(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def measured(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every row, with ``doc_id``, ``lang`` and ``source``.

    Null and empty texts count as texts without words.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    # A line counts when it has a word, that is any character but blanks.
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = lambda found: F.struct(
        F.size(found).alias("all"), (F.size(found) - F.size(F.array_distinct(found))).alias("repeated")
    )
    counts = docs.select(
        "doc_id",
        "lang",
        "source",
        computed_once(words, _word_measures).alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        computed_once(lines, line_counts).alias("l"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")
    return counts.select(
        "doc_id",
        "lang",
        "source",
        "w.n_words",
        "w.word_chars",
        "n_symbols",
        F.col("l.repeated").cast("long").alias("n_dup_lines"),
        "w.n_repeat_words",
        share(F.col("n_symbols"), F.col("w.word_chars")).alias("symbol_rate"),
        share(F.col("w.n_repeat_words"), F.col("w.n_words")).alias("repeat_rate"),
        share(F.col("l.repeated"), F.col("l.all")).alias("duplicate_line_rate"),
        share(F.col("w.word_chars"), F.col("w.n_words")).alias("word_chars_mean"),
    )


def _limit(sketch: Column, rate: str) -> Column:
    lower, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (LOWER, 0.5))
    limit = middle + F.greatest(SPREADS * (middle - lower), F.lit(RATES[rate]))
    return F.least(limit, (1 + middle) / 2) if rate in SHARES else limit


def limits(measures: DataFrame) -> DataFrame:
    """Upper limit of every rate for each language and source (null is a group of its own)."""
    sketches = measures.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *[F.kll_sketch_agg_double(rate, F.lit(SKETCH_K)).alias(rate) for rate in RATES]
    )
    groups = stored(sketches, "quality-sketches")
    languages = groups.groupBy(F.col("lang").alias("of")).agg(
        *[F.kll_merge_agg_double(rate, F.lit(SKETCH_K)).alias(f"merged_{rate}") for rate in RATES]
    )
    own = F.col("rows") / (F.col("rows") + LANGUAGE_ROWS)
    blended = lambda rate: own * _limit(F.col(rate), rate) + (1 - own) * _limit(F.col(f"merged_{rate}"), rate)
    return groups.join(languages, F.col("lang").eqNullSafe(F.col("of"))).select(
        F.col("lang").alias("group_lang"),
        F.col("source").alias("group_source"),
        *[blended(rate).alias(f"{rate}_limit") for rate in RATES],
    )


def judged(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (needs ``doc_id``, ``text``, ``lang``, ``source``).

    ``base_failed`` marks texts that are too short or repeat most of their words; ``kept`` is false for
    those and for documents beyond a limit of their group. Repeated rows get a row each, and other
    columns are ignored.
    """
    measures = stored(measured(docs), "quality-measures")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    usual = F.lit(True)
    for rate in RATES:
        usual = usual & (F.col(rate) <= F.col(f"{rate}_limit"))
    group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    return (
        measures.join(limits(measures), group, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & usual)
        .drop("group_lang", "group_source")
    )
