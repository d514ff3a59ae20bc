"""Text quality scored by a factorisation machine.

A text's features are its distinct words, hashed; how it is built (shares of
capitals, digits, symbols and repeated words, word and line lengths); and its
length.  Besides a weight, each feature has a short vector, and every pair of
features adds the dot product of its vectors: capitals may be fine in a short
headline and a bad sign in a long text.  All pairs together are scored in
linear time, as half the square of the vectors' sum less the sum of their squares.

The model is learnt from a bounded sample of labelled texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.tables import held_out, sample_keys
from sentimill.session import ship_package
from sentimill.sources.tables import read_table

WORD_BITS = 14
RANK = 4
BINS = 12
STATISTICS = 9
WORDS_FROM = STATISTICS * BINS
SIZE = WORDS_FROM + (1 << WORD_BITS)


def _statistics(text: str, words: list[str], distinct: Counter) -> list[float]:
    """How a text is built, each value scaled to 0-1."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    share = lambda mask: float(np.count_nonzero(mask)) / max(1, len(codes))
    ascii_ = np.bincount(np.minimum(codes, 128), minlength=129)
    letters = ascii_[65:91].sum() + ascii_[97:123].sum()
    symbols = ascii_[33:48].sum() + ascii_[58:65].sum() + ascii_[91:97].sum() + ascii_[123:127].sum() - ascii_[44] - ascii_[46]
    most = distinct.most_common(1)[0][1] if distinct else 0
    return [
        ascii_[65:91].sum() / max(1, letters),
        ascii_[48:58].sum() / max(1, len(codes)),
        min(1.0, 5 * symbols / max(1, len(codes))),
        ascii_[9:33].sum() / max(1, len(codes)),
        share(codes > 127),
        len(distinct) / max(1, len(words)),
        most / max(1, len(words)),
        min(1.0, len(codes) / max(1, len(words)) / 20),
        min(1.0, np.log10(len(words) + 1) / 5),
    ]


def features(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of all non-zero features; a null text counts as empty."""
    rows, ids, values = [], [], []
    for row, text in enumerate(texts):
        text = text or ""
        words = text.split()
        distinct = Counter(words)
        stats = [k * BINS + min(BINS - 1, int(v * BINS)) for k, v in enumerate(_statistics(text, words, distinct))]
        hashed = [WORDS_FROM + (zlib.crc32(w.encode("utf-8", "surrogatepass")) >> (32 - WORD_BITS)) for w in distinct]
        ids += stats + hashed
        values += [1.0] * len(stats) + [max(1, len(hashed)) ** -0.5] * len(hashed)
        rows += [row] * (len(stats) + len(hashed))
    return np.array(rows, np.int64), np.array(ids, np.int64), np.array(values)


@dataclass
class FactorisationMachine:
    """A bias, a weight per feature and a vector per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, rows: np.ndarray, ids: np.ndarray, values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The score before the logistic function, and the summed vectors, of each row."""
        odds = self.bias + np.bincount(rows, self.weights[ids] * values, count)
        summed = np.empty((RANK, count))
        for k in range(RANK):
            part = self.vectors[k, ids] * values
            summed[k] = np.bincount(rows, part, count)
            odds += (summed[k] ** 2 - np.bincount(rows, part**2, count)) / 2
        return odds, summed

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability of good quality for each text."""
        odds, _ = self.sums(*features(texts), len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(texts: pd.Series, labels: np.ndarray, steps: int = 200, rate: float = 0.03, penalty: float = 2e-4) -> FactorisationMachine:
    """Train on labelled texts by full-batch gradient steps with adaptive rates (Adam).

    Without both labels in the sample there is nothing to tell apart, and the
    model gives every text the sample's share of good ones (one half if it is empty).
    """
    good = (labels.sum() + 1) / (len(labels) + 2)
    start = np.random.default_rng(0).normal(0, 0.02, (RANK, SIZE))
    model = FactorisationMachine(float(np.log(good / (1 - good))), np.zeros(SIZE), start)
    if len(set(labels)) < 2:
        return FactorisationMachine(model.bias, model.weights, np.zeros((RANK, SIZE)))
    rows, ids, values = features(texts)
    state = np.vstack((model.weights, model.vectors))
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        model.weights, model.vectors = state[0], state[1:]
        odds, summed = model.sums(rows, ids, values, len(texts))
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(labels)
        pull = error[rows] * values
        slope = np.empty_like(state)
        slope[0] = np.bincount(ids, pull, SIZE)
        for k in range(RANK):
            slope[k + 1] = np.bincount(ids, pull * (summed[k, rows] - model.vectors[k, ids] * values), SIZE)
        slope += penalty * state
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        state = state - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        model.bias -= rate * float(error.sum())
    model.weights, model.vectors = state[0], state[1:]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_label: int = 2000) -> FactorisationMachine:
    """Learn from at most ``per_label`` texts of each label, chosen by a hash of their keys.

    Good texts outnumber bad ones in most corpora, so the sample may be more even
    than the corpus; that makes the score stricter.  Rows with a null key or label
    teach nothing.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    chosen = F.broadcast(sample_keys(known, "key", "label", per_label))
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key").toPandas()
    sample = sample.sort_values("key", kind="stable")
    return fit(sample["text"], sample["label"].to_numpy(float))


def quality_score(spark: SparkSession, model: FactorisationMachine, text: str = "text") -> Column:
    """The probability that a text is of good quality, as a column; null and empty texts score alike."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(sent.value.score(texts))

    return scored(F.col(text))


ACCEPTED = 0.7


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scored = docs.select("doc_id", quality_score(spark, learn_quality(docs, labels)).alias("score"))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
