"""Hard negatives of anchors: the best-scoring rows of other labels, no better than a positive.

Scores are inner products of integer vectors, so they are exact and ties are real.
Every anchor is held against every row, but most scores needn't be computed:

1. Each row stores its norm and its angles to a few reference directions.
2. By the triangle inequality, the angle between an anchor and a row is at least the
   difference of their angles to a reference, and at most their sum.  The cosines of
   both, times the norms, bound the score.  Rows that lie near the same reference
   are put in blocks, which share one interval of angles and of norms.
3. Only if the bounds of a block overlap the window of scores that an anchor still looks
   for are the scores of its rows computed.

Anchors are taken in groups of bounded size.  For each, two passes over the rows find
first the positives, then the negatives in each positive's window.  Every task keeps
only its best few rows for an anchor, so little is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.llm.tables import shared_path, written
from sentimill.llm.vectors import finite, matrix, same_width
from sentimill.session import ship_package
from sentimill.sources.tables import read_table

REFERENCES = 16
# Rows that share one interval of angles, and anchors that one pass serves.
BLOCK, ANCHORS = 256, 8192
# More than the error of a rounded angle and of the bounds computed from it.
ANGLE_ERROR, SCORE_ERROR = 1e-6, 1e-6


def reference_directions(width: int) -> np.ndarray:
    """Fixed random unit vectors, one per column."""
    directions = np.random.default_rng(12).normal(size=(width, REFERENCES))
    return directions / np.linalg.norm(directions, axis=0)


def described(rows: DataFrame) -> DataFrame:
    """``rows`` (``key, label, ints``) with each vector's ``norm`` and its ``angles`` to the reference directions."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("ints"))
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ reference_directions(vectors.shape[1]) / np.where(norms > 0, norms, 1)[:, None]
            angles = np.arccos(cosines.clip(-1, 1))
            # Neighbours stand together, so that blocks of them have narrow intervals.
            order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))
            columns = [*batch.columns, pa.array(norms), pa.FixedSizeListArray.from_arrays(angles.ravel(), REFERENCES).cast(pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "norm", "angles"]).take(pa.array(order))

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(work, f"{kinds}, norm double, angles array<double>")


def score_bounds(anchors: dict[str, np.ndarray], norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """No score of an anchor with a row of the block lies below the first or above the second bound."""
    low, high = angles.min(axis=0) - ANGLE_ERROR, angles.max(axis=0) + ANGLE_ERROR
    own = anchors["angles"]
    nearest = np.maximum(low - own, own - high).max(axis=1).clip(0, math.pi)
    farthest = np.minimum(own + high, 2 * math.pi - own - low).min(axis=1).clip(0, math.pi)

    def scaled(cosine: np.ndarray, for_positive: float, for_negative: float) -> np.ndarray:
        return anchors["norm"] * cosine * np.where(cosine > 0, for_positive, for_negative)

    lowest = scaled(np.cos(farthest), norms.min(), norms.max())
    highest = scaled(np.cos(nearest), norms.max(), norms.min())
    error = 1 + SCORE_ERROR * anchors["norm"] * norms.max()
    return np.floor(lowest - error), np.ceil(highest + error)


class Best:
    """The best rows found so far for each window, at most ``most``."""

    def __init__(self, low: np.ndarray, no_keys: np.ndarray, most: int):
        self.low, self.most = low.copy(), most
        self.rows = [np.zeros(0, np.int64), no_keys, np.zeros(0, np.int64)]
        self._new: list[tuple[np.ndarray, ...]] = []
        self._waiting = 0

    def add(self, windows: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        """Take note of rows; they are sorted in once there are enough to be worth it."""
        self._new.append((windows, keys, scores))
        self._waiting += len(windows)
        if self._waiting > len(self.rows[0]):
            self.settle()

    def settle(self) -> None:
        """Keep the best of all rows and raise the lowest scores of windows that have enough."""
        window, key, score = map(np.concatenate, zip(self.rows, *self._new))
        order = np.lexsort((key, -score, window))
        window, key, score = window[order], key[order], score[order]
        nth = np.arange(len(window)) - np.searchsorted(window, window)
        self.rows = [column[nth < self.most] for column in (window, key, score)]
        # An equal score may still come with a smaller key.
        last = nth == self.most - 1
        self.low[window[last]] = np.maximum(self.low[window[last]], score[last])
        self._new, self._waiting = [], 0


def best_rows(rows: DataFrame, anchors: dict[str, np.ndarray], windows: dict[str, np.ndarray], same_label: bool, most: int) -> DataFrame:
    """The first ``most`` rows of each window: ``window, key, score, nth``, by descending score, ties by key.

    A window has the place of its anchor and the lowest and highest score it takes
    (``anchor, low, high``).  Rows with an anchor's label are looked for, or all
    others; those with its key are left out.
    """
    sent = rows.sparkSession.sparkContext.broadcast((anchors, windows))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = sent.value
        owner, high = windows["anchor"], windows["high"]
        best = Best(windows["low"], anchors["key"][:0], most)
        for batch in batches:
            keys, labels, norms = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("key", "label", "norm"))
            vectors, angles = matrix(batch.column("ints")), matrix(batch.column("angles"))
            for start in range(0, len(keys), BLOCK):
                part = slice(start, start + BLOCK)
                lowest, highest = score_bounds(anchors, norms[part], angles[part])
                looking = np.flatnonzero((highest[owner] >= best.low) & (lowest[owner] <= high))
                if not len(looking):
                    continue
                scored, place = np.unique(owner[looking], return_inverse=True)
                left, right = same_width(anchors["ints"][scored], vectors[part])
                scores = np.rint(left @ right.T)
                fits = (anchors["label"][scored][:, None] == labels[part]) == same_label
                # No window takes a score that is not a number.
                scores[~fits | (anchors["key"][scored][:, None] == keys[part])] = np.nan
                scores = scores[place]
                window, row = np.nonzero((scores >= best.low[looking][:, None]) & (scores <= high[looking][:, None]))
                best.add(looking[window], keys[part][row], scores[window, row].astype(np.int64))
        best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.rows], ["window", "key", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(work, f"window long, key {kind}, score long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "key")
    return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= most)


def _columns(rows: pa.Table) -> dict[str, np.ndarray]:
    """Anchors as arrays, in place of their rows."""
    arrays = {name: rows.column(name).to_numpy() for name in ("key", "label", "norm")}
    return arrays | {name: matrix(rows.column(name)) for name in ("ints", "angles")}


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: float = 256,
) -> DataFrame:
    """Triples for contrastive training: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)``.  An anchor's positives are the
    ``positives`` rows of its label with the highest inner products.  For each
    come up to ``negatives`` rows of other labels, the best first, whose scores
    are at most the positive's and at least ``percent`` per cent of it.  Ties go to the
    smaller key, which must be a whole number.

    Rows with a null key or label, a null vector, or a null or non-finite
    component take no part.  Vectors of different lengths are compared as if the
    shorter ended in zeros.  Repeated rows are rows of their own, but an anchor is
    searched once (the least of its rows) and never paired with its own key.  An empty
    table, or one without anchors, gives an empty one.  Other columns are left
    out.  Scores are exact while products of two norms stay below 2^52, which a
    component of some 100,000 doesn't endanger.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = vectors.where(finite(vector) & F.col(key).isNotNull() & F.col(label).isNotNull())
    rows = usable.select(F.col(key).alias("key"), F.col(label).alias("label"), whole.alias("ints"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = written(described(rows), "vectors")
    least = F.min(F.struct("label", "ints", "norm", "angles")).alias("row")
    anchors = written(rows.where("is_anchor").groupBy("key").agg(least).select("key", "row.*"), "anchors")
    groups = max(1, -(-anchors.count() // ANCHORS))
    path, kind = shared_path(vectors, "hard-negatives"), vectors.schema[key].dataType.simpleString()
    result = f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(path)
    for group in range(groups):
        chosen = _columns(anchors.where(F.pmod(F.xxhash64("key"), F.lit(groups)) == group).orderBy("key").toArrow())
        if not len(chosen["key"]):
            continue
        everything = np.full(len(chosen["key"]), 2**62)
        whole_range = {"anchor": np.arange(len(everything)), "low": -everything, "high": everything}
        best = best_rows(rows, chosen, whole_range, True, positives).orderBy("window", "nth").toArrow()
        anchor, positive, high = (best.column(name).to_numpy() for name in ("window", "key", "score"))
        low = -(-percent * high // 100)
        found = best_rows(rows, chosen, {"anchor": anchor, "low": low, "high": high}, False, negatives)
        pairs = pa.table({"window": np.arange(len(anchor)), "anchor_id": chosen["key"][anchor], "positive_id": positive, "positive_score": high})
        triples = found.join(F.broadcast(spark.createDataFrame(pairs)), "window")
        triples.select(
            F.col("anchor_id").cast(kind),
            F.col("positive_id").cast(kind),
            F.col("nth").alias("rank"),
            F.col("key").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(result).parquet(path)


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh row first gets the next label, so that some near neighbours carry
    different ones.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
