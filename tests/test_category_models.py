"""Models per category, and the AUC of many groups at once."""

import random

from pyspark.sql import functions as F
from sentimill.operators.evaluation import auc_by_group, roc_auc


def test_auc_by_group_equals_mllib(spark):
    rng = random.Random(2)
    # One group holds most rows, scores tie often, and the last group lacks a class.
    rows = [(rng.choice(["a", "a", "a", "b", None, "c"]), rng.randint(0, 40) / 40, float(rng.random() < 0.3)) for _ in range(3000)]
    rows = [(g, s, 1.0 if g == "c" else y) for g, s, y in rows]
    scored = spark.createDataFrame(rows, "category string, probability double, label double").repartition(5)
    found = {row["category"]: row["auc"] for row in auc_by_group(scored, ["category"]).collect()}
    for group, auc in found.items():
        expected = roc_auc(scored.where(F.col("category").eqNullSafe(F.lit(group))))
        assert auc is None if expected is None else abs(auc - expected) < 1e-9
    assert set(found) == {"a", "b", None, "c"} and found["c"] is None
