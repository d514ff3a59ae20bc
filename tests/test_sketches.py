"""Approximate jobs keep their stated error bounds."""

import math

from pyspark.sql import functions as F

from compare import data_dir
from sentimill.plans import phrase_reports, reports


def _exact_positive_counts(spark, tables):
    occ = phrase_reports.class_phrases(spark, tables, 1, "strict")
    return occ, {r.phrase: r.n for r in occ.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).collect()}


def _check_bounds(got, exact, total, report_fraction, error_fraction):
    for phrase, n in exact.items():
        if n > report_fraction * total:
            assert phrase in got, phrase
    for phrase, est in got.items():
        assert est >= exact[phrase]
        assert est - exact[phrase] <= error_fraction * total
        assert exact[phrase] >= (report_fraction - error_fraction) * total


def test_heavy_hitters_bounds(spark):
    tables = data_dir("sf0.01")
    occ, exact = _exact_positive_counts(spark, tables)
    total = sum(exact.values())
    got = {r.phrase: r.est_n for r in phrase_reports.approx_heavy_hitter_phrases(spark, tables).collect()}
    _check_bounds(got, exact, total, 1 / 1000, 1 / 2000)


def test_approx_distinct_reviewers(spark):
    tables = data_dir("sf0.01")
    got = reports.approx_distinct_reviewers(spark, tables)
    raw = spark.read.parquet(f"{tables}/food_reviews.parquet")
    exact = raw.groupBy("product_id").agg(
        F.countDistinct("review_id").alias("reviews"), F.countDistinct("user_id").alias("users")
    )
    rows = got.join(exact, "product_id").collect()
    assert len(rows) == exact.count()
    assert all(r.reviews == r["reviews"] for r in rows)
    close = sum(abs(r.approx_users - r.users) <= 0.1 * r.users for r in rows)
    assert close >= 0.95 * len(rows)


def test_approx_distinct_phrases(spark):
    tables = data_dir("sf0.01")
    got = {(r.label, r.profile): (r.approx_phrases, r.n_total) for r in phrase_reports.approx_distinct_phrases(spark, tables).collect()}
    exact = phrase_reports.phrase_count_table(spark, tables).groupBy("label", "profile").agg(
        F.count(F.lit(1)).alias("d"), F.sum("n").alias("t")
    ).collect()
    for r in exact:
        approx, total = got[(r.label, r.profile)]
        assert total == r.t
        assert abs(approx - r.d) <= 0.05 * r.d


def test_length_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    from sentimill.operators.normalize import add_tokens
    from sentimill.operators.reviews import label_reviews

    raw = spark.read.parquet(f"{tables}/food_reviews.parquet").select("review_id", "text", "score").distinct()
    lengths = {}
    for r in add_tokens(label_reviews(raw)).select("label", F.size("tokens").alias("n")).collect():
        lengths.setdefault(r.label, []).append(r.n)
    for r in reports.approx_review_length_quantiles(spark, tables).collect():
        values = sorted(lengths[r.label])
        count = len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            target = math.ceil(q * count)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, v
            assert min(abs(k - target) for k in ranks) <= 0.01 * count
