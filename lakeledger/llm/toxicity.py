"""Toxicity scores from multiple-instance learning.

Only whole documents are labelled, but a document is toxic because of some sentences. Every sentence
gets a probability from its words, and the document's score is their noisy-or: the chance that at
least one sentence is toxic. The sentence weights are learned from the document labels through that
noisy-or, so afterwards they also tell which sentences are to blame.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.common import crc32_of_id
from lakeledger.session import shared_root

# Words and their first letters are hashed into so many weights.
FEATURES = 1 << 20
PREFIX_LENGTHS = (4, 5)
# The model is fitted on at most so many labelled documents of each class.
SAMPLE_PER_CLASS = 2000
# A feature gets a weight if so many toxic documents (and such a share of them) have it, and so many times
# more often than others.
LEAST_DOCUMENTS = 3
LEAST_SHARE = 0.007
LEAST_RATIO = 8
EPOCHS = 60
LEARNING_RATE = 0.1
DECAY = 1e-4
# Log odds of a sentence with weighted words before these count.
FIRST_BIAS = -3.0
# Words whose weight a worker remembers.
CACHED_WORDS = 200_000

SENTENCE = re.compile(r"[^.!?\n]+")
# Sentence ends become line breaks and other ASCII punctuation becomes blanks.
_PUNCTUATION = bytes(
    10 if chr(b) in ".!?\n" else 32 if b < 128 and not chr(b).isalnum() else b for b in range(256)
)


def _sentences(text: str | None) -> list[list[bytes]]:
    """Lower-cased words of every sentence that has any."""
    plain = (text or "").lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION)
    return [words for words in map(bytes.split, plain.split(b"\n")) if words]


def _features(word: bytes) -> list[int]:
    """Hashed features of a word: itself, marked as whole, and its beginnings."""
    letters = word.decode("utf-8", "surrogatepass")
    starts = [letters[:n].encode("utf-8", "surrogatepass") for n in PREFIX_LENGTHS if len(letters) >= n]
    return [zlib.crc32(p) % FEATURES for p in (b"=" + word, *starts)]


@dataclass
class SentenceModel:
    """Weight of every hashed feature and the bias of a sentence; its size is fixed."""

    weights: np.ndarray
    bias: float
    known: dict[bytes, float] = field(default_factory=dict)

    def __getstate__(self):
        return {"weights": self.weights, "bias": self.bias, "known": {}}

    def word(self, word: bytes) -> float:
        value = self.known.get(word)
        if value is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            value = self.known[word] = float(self.weights[_features(word)].sum())
        return value

    def score(self, text: str | None) -> float:
        """Noisy-or of the sentence probabilities; sentences without any weighted word are clean."""
        sums = [evidence for words in _sentences(text) if (evidence := sum(map(self.word, words)))]
        return float(-np.expm1(-np.logaddexp(0, np.array(sums) + self.bias).sum())) if sums else 0.0

    def offending(self, text: str | None, least: float) -> list[tuple[int, int, float]]:
        """(start, end, probability) of the sentences that reach ``least``, in code points."""
        found = []
        for m in SENTENCE.finditer(text or ""):
            if (p := self.score(m.group())) >= least:
                found.append((m.start(), m.end(), p))
        return found


def _weighted_features(sample: DataFrame, documents: dict[int, int]) -> np.ndarray:
    """Features that get a weight, ascending; ``documents`` counts the rows of ``sample`` by ``toxic``."""
    having = sample.select("toxic", F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature")
    share = lambda toxic: F.count_if(F.col("toxic") == toxic) / F.lit(float(documents[toxic]))
    least = max(LEAST_SHARE, LEAST_DOCUMENTS / documents[1])
    used = having.agg(share(1).alias("among"), share(0).alias("others")).where(
        (F.col("among") >= least) & (F.col("among") >= LEAST_RATIO * F.col("others"))
    )
    return np.sort(used.select("feature").toArrow()["feature"].to_numpy())


def _fit(labels: np.ndarray, sentences: np.ndarray, sizes: np.ndarray, feature: np.ndarray, used: np.ndarray) -> SentenceModel:
    """Minimise the noisy-or's log loss with Adam over the sampled documents.

    ``sentences`` counts those of each document that have features with a weight, ``sizes`` such features of
    each sentence, and ``feature`` holds their places in ``used``.
    """
    doc_of_sentence = np.repeat(np.arange(labels.size, dtype=np.int32), sentences)
    sentence_of = np.repeat(np.arange(sizes.size, dtype=np.int32), sizes)
    toxic = labels.astype(bool)
    w, moment, square = (np.zeros(used.size + 1) for _ in range(3))
    w[-1] = FIRST_BIAS
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    for step in range(1, EPOCHS + 1):
        z = np.bincount(sentence_of, weights=w[feature], minlength=sizes.size) + w[-1]
        total = np.maximum(np.bincount(doc_of_sentence, weights=np.logaddexp(0, z), minlength=labels.size), 1e-12)
        slope = np.where(toxic, -1 / np.expm1(np.minimum(total, 500)), 1.0) * share
        down = slope[doc_of_sentence] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, weights=down[sentence_of], minlength=used.size), down.sum())
        gradient[:-1] += DECAY * w[:-1]
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w -= LEARNING_RATE * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        # Words can only speak for toxicity.
        w[:-1] = np.maximum(w[:-1], 0)
    weights = np.zeros(FEATURES, dtype=np.float32)
    weights[used] = w[:-1]
    return SentenceModel(weights, float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, learn: F.Column | None = None) -> SentenceModel:
    """Fit the sentence model on labelled documents (``labels``: ``doc_id``, ``toxic``).

    ``learn`` restricts the ids that may be learned from. Of each class at most
    ``SAMPLE_PER_CLASS`` documents are used, chosen by a hash of the id. Of their features
    only those that get a weight reach the driver, which are few beside the words of the texts.
    Null labels are ignored, and an id with several labels counts as toxic if any says so. Without examples of both classes every score is 0.
    """
    usable = labels.where("toxic is not null and doc_id is not null")
    if learn is not None:
        usable = usable.where(learn)
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = None
    for toxic in (0, 1):
        part = usable.where(F.col("toxic") == toxic).orderBy(*order).limit(SAMPLE_PER_CLASS)
        chosen = part if chosen is None else chosen.unionByName(part)

    @F.pandas_udf("sizes array<int>, features array<int>")
    def features(texts: pd.Series) -> pd.DataFrame:
        found = [[[f for w in s for f in _features(w)] for s in _sentences(t)] for t in texts]
        return pd.DataFrame({"sizes": [[len(s) for s in t] for t in found], "features": [[f for s in t for f in s] for t in found]})

    # The chosen ids are few by construction, so they travel to the documents.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    shared_root(docs.sparkSession)
    sample = rows.select(F.col("toxic").cast("int").alias("toxic"), features("text").alias("f")).select("toxic", "f.*").checkpoint()
    documents = dict(sample.groupBy("toxic").count().collect())
    if len(documents) < 2:
        return SentenceModel(np.zeros(FEATURES, dtype=np.float32), -np.inf)
    used = _weighted_features(sample, documents)

    @F.pandas_udf("sizes array<int>, features array<int>")
    def weighted(sizes: pd.Series, features: pd.Series) -> pd.DataFrame:
        found = []
        for size, feature in zip(sizes, features):
            known = np.isin(feature, used)
            sentence = np.repeat(np.arange(len(size)), size)[known]
            found.append((np.unique(sentence, return_counts=True)[1], np.searchsorted(used, feature[known])))
        return pd.DataFrame(found, columns=["sizes", "features"])

    kept = sample.select("toxic", weighted("sizes", "features").alias("f")).select("toxic", "f.*").toArrow()
    flat = lambda name: kept[name].combine_chunks().flatten().to_numpy()
    return _fit(kept["toxic"].to_numpy(), pc.list_value_length(kept["sizes"]).to_numpy(), flat("sizes"), flat("features"), used)


def score_column(docs: DataFrame, model: SentenceModel, text: F.Column) -> F.Column:
    """Score (0 to 1) of a text column; null and empty texts score 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(sent.value.score).astype("float64")

    return score(text)


def scored(docs: DataFrame, model: SentenceModel, threshold: float) -> DataFrame:
    """``doc_id``, ``score`` and, for documents that reach ``threshold``, the ``offending`` sentences.

    ``offending`` lists start, end (code points, end exclusive) and score of the sentences that reach
    half the threshold. One row per input row; other columns than ``doc_id`` and ``text`` are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<struct<start: int, end: int, score: double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        own = sent.value
        scores = [own.score(t) for t in texts]
        spans = [
            [dict(zip(("start", "end", "score"), s)) for s in own.offending(t, threshold / 2)] if p >= threshold else []
            for t, p in zip(texts, scores)
        ]
        return pd.DataFrame({"score": scores, "offending": spans})

    return docs.select("doc_id", score("text").alias("found")).select("doc_id", "found.score", "found.offending")


def held_out(column: str = "doc_id") -> F.Column:
    """Whether a document belongs to the third that is never learned from."""
    return F.coalesce(crc32_of_id(column) % 3 == 1, F.lit(False))
