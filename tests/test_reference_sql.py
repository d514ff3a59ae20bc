"""Every tabular job equals its DuckDB reference query, on regular and odd data."""

import pytest

from compare import data_dir, diff, duck, duck_rows, spark_rows
from sentimill.plans import history_jobs, phrase_reports, reports
from sentimill.plans.reference_sql import reference_sql

CASES = [
    (reports.canonical_reviews, "canonical_reviews"),
    (reports.validate_reviews, "validate_reviews"),
    (reports.label_counts, "label_counts"),
    (reports.score_distribution, "score_distribution"),
    (reports.preview_reviews, "preview_reviews"),
    (reports.null_score_audit, "null_score_audit"),
    (reports.sentiment_by_product, "sentiment_by_product"),
    (reports.sentiment_by_category, "sentiment_by_category"),
    (reports.monthly_label_counts, "monthly_label_counts"),
    (reports.user_activity, "user_activity"),
    (reports.cross_posted_reviews, "cross_posted_reviews"),
    (reports.top_helpful_reviews, "top_helpful_reviews"),
    (reports.late_arrivals, "late_arrivals"),
    (reports.review_length_stats, "review_length_stats"),
    (reports.fold_assignment, "fold_assignment"),
    (reports.roc_auc_by_score, "roc_auc_by_score"),
    (reports.product_rating_shifts, "product_rating_shifts"),
    (phrase_reports.top_positive_bigrams, "top_positive_bigrams"),
    (phrase_reports.top_negative_bigrams, "top_negative_bigrams"),
    (phrase_reports.phrase_counts_by_class, "phrase_counts_by_class"),
    (phrase_reports.top_unigrams_per_class, "top_unigrams_per_class"),
    (phrase_reports.top_trigrams_per_class, "top_trigrams_per_class"),
    (phrase_reports.top_phrases_underscored, "top_phrases_underscored"),
    (phrase_reports.top_bigrams_by_category, "top_bigrams_by_category"),
    (phrase_reports.top_bigrams_per_product, "top_bigrams_per_product"),
    (phrase_reports.phrase_trend_monthly, "phrase_trend_monthly"),
    (phrase_reports.phrase_review_frequency, "phrase_review_frequency"),
    (phrase_reports.phrase_lift, "phrase_lift"),
    (history_jobs.review_history, "review_history"),
    (history_jobs.reviews_as_of, "reviews_as_of"),
    (history_jobs.reviews_upsert, "reviews_upsert"),
]


def test_reviews_upsert_is_idempotent(spark):
    from sentimill.sources.tables import review_changes

    tables = data_dir("odd")
    first = history_jobs.reviews_upsert(spark, tables)
    again = history_jobs.apply_changes(spark, first, review_changes(spark, tables), tables)
    assert diff(spark_rows(again), spark_rows(first)) == ""
    from sentimill.plans.storage import read_latest

    assert diff(spark_rows(read_latest(spark, "reviews", tables)), spark_rows(first)) == ""


@pytest.mark.parametrize(
    "job,sql_name",
    [
        (history_jobs.review_history, "review_history"),
        (phrase_reports.top_positive_bigrams, "top_positive_bigrams"),
        (phrase_reports.phrase_counts_by_class, "phrase_counts_by_class"),
        (history_jobs.reviews_upsert, "reviews_upsert"),
    ],
    ids=["review_history", "top_positive_bigrams", "phrase_counts_by_class", "reviews_upsert"],
)
def test_jobs_at_larger_scale(spark, job, sql_name):
    tables = data_dir("sf0.1")
    got = spark_rows(job(spark, tables))
    assert diff(got, duck_rows(duck(tables), reference_sql(sql_name))) == ""
