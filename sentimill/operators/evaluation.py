"""Cross-validation folds and ROC AUC.

Folds come from the review id, not from partitioning, so they are the same
on every run and every engine: the first eight hex digits of
``md5("<seed>:<review_id>")`` read as an unsigned integer, modulo ``k``.

ROC AUC is MLlib's ``BinaryClassificationEvaluator`` with ``numBins=0``:
the exact curve over distinct scores, computed by a distributed sort, with
tied scores forming one curve segment (a tie between a positive and a
negative counts one half).  A class-free input has no defined AUC; the
helpers return ``None`` rather than MLlib's 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.operators.history import number_within_key

NUM_FOLDS = 10
FOLD_SEED = 42


def fold_of(id_col: Column | str, k: int = NUM_FOLDS, seed: int = FOLD_SEED) -> Column:
    """Fold number in ``[0, k)`` from ``md5("<seed>:<id>")``."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(k)).cast("int")


def assign_folds(df: DataFrame, k: int = NUM_FOLDS, seed: int = FOLD_SEED, id_col: str = "review_id") -> DataFrame:
    """Add the ``fold`` column."""
    return df.withColumn("fold", fold_of(id_col, k, seed))


def balanced_folds(df: DataFrame, by: Sequence[str] = ("label",), key: str = "review_id", k: int = NUM_FOLDS) -> DataFrame:
    """Add a ``fold`` column that deals each group of ``by`` evenly: fold sizes differ by at most one.

    Rows are numbered in an order that depends on ``key`` only, so the same reviews always
    get the same folds.  ``key`` must be unique.  A group is numbered in pieces, so
    a label with most of all rows isn't one task's work.
    """
    grouped = df.withColumns({"_group": F.to_json(F.struct(*by)), "_order": F.xxhash64(key)})
    numbered = number_within_key(grouped, "_group", ["_order", key], key)
    return numbered.withColumn("fold", ((F.col("__seq") - 1) % k).cast("int")).drop("_group", "_order", "__seq", "__next")


def fold_balance(df: DataFrame) -> DataFrame:
    """Reviews, positives and negatives per fold, and whether the fold can be scored."""
    g = df.groupBy("fold").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("long").alias("negatives"),
    )
    return g.withColumn("usable", (F.col("positives") > 0) & (F.col("negatives") > 0))


def auc_evaluator(score_col: str = "probability", label_col: str = "label") -> BinaryClassificationEvaluator:
    """Exact area under ROC; a vector score column is read at index 1 (the positive class)."""
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )


def class_counts(df: DataFrame, label_col: str = "label") -> tuple[int, int]:
    """Positives and negatives in ``df`` (two numbers)."""
    row = df.agg(
        F.coalesce(F.sum(F.when(F.col(label_col) == 1, 1)), F.lit(0)).alias("p"),
        F.coalesce(F.sum(F.when(F.col(label_col) == 0, 1)), F.lit(0)).alias("n"),
    ).first()
    return int(row["p"]), int(row["n"])


def roc_auc(scored: DataFrame, score_col: str = "probability", label_col: str = "label") -> float | None:
    """Exact ROC AUC, or ``None`` when either class is absent."""
    pos, neg = class_counts(scored, label_col)
    if pos == 0 or neg == 0:
        return None
    df = scored.select(F.col(score_col), F.col(label_col).cast("double").alias(label_col))
    return float(auc_evaluator(score_col, label_col).evaluate(df))


def roc_auc_table(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """One row: ``auc, positives, negatives`` for a fixed numeric score."""
    pos, neg = class_counts(scored, label_col)
    auc = None
    if pos and neg:
        df = scored.select(F.col(score_col), F.col(label_col).cast("double").alias(label_col))
        auc = float(auc_evaluator(score_col, label_col).evaluate(df))
    spark = scored.sparkSession
    return spark.createDataFrame([(auc, pos, neg)], "auc double, positives bigint, negatives bigint")


def auc_by_group(scored: DataFrame, by: Sequence[str], score_col: str = "probability", label_col: str = "label") -> DataFrame:
    """``by..., auc``: exact ROC AUC of every group, null for one without both classes.

    The area is the share of (positive, negative) pairs in which the positive scores higher,
    a tie counting one half.  For each distinct score that takes the number of negatives below
    it.  Scores are sorted across tasks, so a large group is spread; a small
    table with one row per task and group adds up what lies below each task's part.
    """
    positive = (F.col(label_col) == 1).cast("long")
    counts = scored.groupBy(*by, F.col(score_col).alias("_score")).agg(F.sum(positive).alias("_p"), F.sum(1 - positive).alias("_n"))
    # Range boundaries come from sampling, so the parts are fixed before they are used.
    parts = counts.repartitionByRange(*by, "_score").withColumn("_part", F.spark_partition_id()).checkpoint()
    lower = Window.partitionBy("_part", *by).orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_n").over(lower), F.lit(0))
    won = parts.withColumn("_won", F.col("_p") * (below + F.col("_n") / 2)).groupBy("_part", *by).agg(*[F.sum(c).alias(c) for c in ("_won", "_p", "_n")])
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    won = won.withColumn("_won", F.col("_won") + F.col("_p") * F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    pairs = F.sum("_p") * F.sum("_n")
    return won.groupBy(*by).agg(F.when(pairs > 0, F.sum("_won") / pairs).alias("auc"))
