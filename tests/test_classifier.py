"""Folds, ROC AUC, hashed features, IDF and the logistic-regression fits."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from compare import data_dir
from sentimill.operators import features as FE
from sentimill.operators.evaluation import assign_folds, roc_auc
from sentimill.plans import reports, text_features


def test_folds_follow_md5_rule(spark):
    ids = [1, 2, 42, 1000001, 7000000001, 123456789012]
    df = assign_folds(spark.createDataFrame([(i,) for i in ids], "review_id long"))
    got = {r.review_id: r.fold for r in df.collect()}
    for i in ids:
        expected = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10
        assert got[i] == expected


def test_auc_ties_count_half(spark):
    rows = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.4, 1.0), (0.2, 0.0)]
    df = spark.createDataFrame(rows, "score double, label double")
    assert roc_auc(df, "score", "label") == pytest.approx(0.75)
    only_pos = spark.createDataFrame([(0.3, 1.0), (0.5, 1.0)], "score double, label double")
    assert roc_auc(only_pos, "score", "label") is None


def test_roc_auc_by_score_brute_force(spark):
    tables = data_dir("sf0.001")
    got = reports.roc_auc_by_score(spark, tables).first()
    raw = spark.read.parquet(f"{tables}/food_reviews.parquet").select(
        "review_id", "helpful_yes", "helpful_total", "score"
    ).distinct()
    from sentimill.operators.reviews import label_reviews

    pts = [
        ((r.helpful_yes / r.helpful_total) if r.helpful_total and r.helpful_yes is not None else 0.0, r.label)
        for r in label_reviews(raw).collect()
    ]
    pos = [s for s, y in pts if y == 1]
    neg = [s for s, y in pts if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got.positives == len(pos) and got.negatives == len(neg)
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_hashing_buckets_and_tfidf(spark):
    docs = spark.createDataFrame(
        [(1, ["good", "good", "tea"]), (2, ["tea"]), (3, ["great", "tea"])], "review_id long, stems array<string>"
    )
    counts = FE.hashed_term_counts(docs)
    tf = {(r.review_id, r.bucket): r.tf for r in counts.collect()}
    assert tf == {(1, 168): 2.0, (1, 229): 1.0, (2, 229): 1.0, (3, 229): 1.0, (3, 750): 1.0}
    idf = FE.idf_table(counts, 3)
    assert idf.count() == 1000
    w = {(r.review_id, r.bucket): r.weight for r in FE.tfidf_long(counts, idf).collect()}
    assert w[(1, 168)] == pytest.approx(2 * math.log(4 / 2))
    assert w[(1, 229)] == 0.0 and w[(3, 750)] == pytest.approx(math.log(4 / 2))


def test_empty_review_hashes_one_empty_term(spark):
    docs = spark.createDataFrame([(1, []), (2, ["a", ""])], "review_id long, stems array<string>")
    got = sorted((r.review_id, r.bucket, r.tf) for r in FE.hashed_term_counts(docs).collect())
    assert got[0] == (1, 372, 1.0)
    assert [g[0] for g in got].count(2) == 1


def test_tfidf_features_are_tf_times_idf(spark):
    tables = data_dir("sf0.01")
    weights = text_features.tfidf_features(spark, tables)
    counts = text_features.hashed_term_counts(spark, tables)
    idf = text_features.idf_table(spark, tables)
    joined = counts.join(idf, "bucket").join(weights, ["review_id", "bucket"], "full_outer")
    assert joined.where(F.col("weight").isNull() | F.col("tf").isNull()).count() == 0
    assert joined.where(F.abs(F.col("weight") - F.col("tf") * F.col("idf")) > 1e-9).count() == 0
    labels = {r.review_id: r.label for r in weights.select("review_id", "label").distinct().collect()}
    assert len(labels) == counts.select("review_id").distinct().count()
