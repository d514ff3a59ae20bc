"""Review-table jobs: the canonical table, data-quality checks and reports.

Every function takes ``(spark, tables_dir)``, reads the raw tables from
``tables_dir`` and returns a DataFrame.  Jobs whose product is a table that
other jobs consume also write it under the shared warehouse (see
``sentimill.plans.storage``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators import reviews as R
from sentimill.operators.evaluation import assign_folds, fold_balance, roc_auc_table
from sentimill.operators.normalize import add_tokens
from sentimill.operators.shifts import rating_shifts
from sentimill.plans.storage import publish
from sentimill.sources.tables import food_reviews, products


def canonical_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned review table: one row per review, parsed score, sentiment label."""
    df = R.canonical_reviews(food_reviews(spark, tables_dir))
    return publish(df, spark, "canonical_reviews", tables_dir)


def validate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the rules downstream jobs rely on, one row per review and check."""
    df = R.validate_reviews(food_reviews(spark, tables_dir), products(spark, tables_dir))
    return publish(df, spark, "review_violations", tables_dir)


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance of the canonical reviews."""
    raw = food_reviews(spark, tables_dir).select("review_id", "score")
    return R.label_counts(R.label_reviews(R.distinct_reviews(raw)))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per parsed star score (unparsable as null) with the label each gets."""
    raw = food_reviews(spark, tables_dir).select("review_id", "score")
    return R.score_distribution(R.label_reviews(R.distinct_reviews(raw)))


def preview_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 labelled reviews with the smallest ids."""
    raw = food_reviews(spark, tables_dir).select("review_id", "text", "score")
    # The ids are picked first, so that only 20 texts are moved.
    first = F.broadcast(R.preview(raw.select("review_id").distinct(), 20))
    df = R.label_reviews(R.distinct_reviews(raw.join(first, "review_id", "left_semi")))
    return R.preview(df.select("review_id", "text", "score", "label"), 20)


def null_score_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews labelled negative only because their score could not be parsed."""
    return R.null_score_audit(food_reviews(spark, tables_dir))


def sentiment_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews, positives, positive share, scored reviews and mean parsed score."""
    raw = food_reviews(spark, tables_dir).select("review_id", "product_id", "score")
    return R.sentiment_by_product(R.label_reviews(R.distinct_reviews(raw)))


def sentiment_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised catalogue category: reviews, products, positives, positive share, mean score."""
    raw = food_reviews(spark, tables_dir).select("review_id", "product_id", "score")
    return R.sentiment_by_category(R.label_reviews(R.distinct_reviews(raw)), products(spark, tables_dir))


def monthly_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per calendar month of writing and sentiment label (undated reviews form a null month)."""
    raw = food_reviews(spark, tables_dir).select("review_id", "review_time", "score")
    return R.monthly_label_counts(R.label_reviews(R.distinct_reviews(raw)))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: reviews, products, mean score, positive share, first and last review time."""
    raw = food_reviews(spark, tables_dir).select("review_id", "user_id", "product_id", "score", "review_time")
    return R.user_activity(R.label_reviews(R.distinct_reviews(raw)))


def cross_posted_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews one user posted with the same exact text under two or more products."""
    raw = food_reviews(spark, tables_dir).select("review_id", "user_id", "product_id", "text")
    return R.cross_posted_reviews(R.distinct_reviews(raw))


def top_helpful_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the three reviews the most readers found helpful."""
    raw = food_reviews(spark, tables_dir).select(
        "review_id", "product_id", "helpful_yes", "helpful_total", "score"
    )
    return R.top_helpful_reviews(R.label_reviews(R.distinct_reviews(raw)))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival month: rows, rows arriving more than two days after writing, largest delay, undated rows."""
    return R.late_arrivals(food_reviews(spark, tables_dir))


def review_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per class, before and after stop-word removal."""
    raw = food_reviews(spark, tables_dir).select("review_id", "text", "score")
    df = add_tokens(R.label_reviews(R.distinct_reviews(raw)))
    size_t = F.size("tokens")
    nonempty = F.size(F.filter("tokens", lambda t: t != ""))
    return df.groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.when(nonempty == 0, 1).otherwise(0)).cast("long").alias("empty_reviews"),
        F.min(size_t).alias("min_tokens"),
        F.max(size_t).alias("max_tokens"),
        F.avg(size_t).alias("mean_tokens"),
        F.avg(F.size("filtered")).alias("mean_filtered"),
        F.sum(size_t).cast("long").alias("total_tokens"),
    )


def fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible ten-fold split and each fold's class balance."""
    raw = food_reviews(spark, tables_dir).select("review_id", "score")
    df = assign_folds(R.label_reviews(R.distinct_reviews(raw)))
    return fold_balance(df).select("fold", "reviews", "positives", "negatives", "usable")


def roc_auc_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the helpfulness ratio against the label (a fixed stand-in score)."""
    raw = food_reviews(spark, tables_dir).select("review_id", "helpful_yes", "helpful_total", "score")
    df = R.label_reviews(R.distinct_reviews(raw))
    ratio = F.when(F.col("helpful_total").isNull() | (F.col("helpful_total") == 0), F.lit(0.0)).otherwise(
        F.col("helpful_yes").cast("double") / F.col("helpful_total")
    )
    scored = df.select(F.coalesce(ratio, F.lit(0.0)).alias("score"), F.col("label").cast("double").alias("label"))
    return roc_auc_table(scored, "score", "label")


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Exact reviews and HyperLogLog++ distinct reviewers per product."""
    raw = food_reviews(spark, tables_dir).select("review_id", "product_id", "user_id")
    return R.distinct_reviews(raw).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of token counts per class."""
    raw = food_reviews(spark, tables_dir).select("review_id", "text", "score")
    df = add_tokens(R.label_reviews(R.distinct_reviews(raw)))
    q = F.percentile_approx(F.size("tokens"), [0.25, 0.5, 0.75, 0.99], accuracy)
    g = df.groupBy("label").agg(q.alias("q"))
    return g.select(
        "label",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def product_rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product with 20 scored reviews or more, the moment its ratings changed most and whether that is more than chance."""
    columns = ["product_id", "review_id", "review_time", "score"]
    scored = R.labelled_reviews(food_reviews(spark, tables_dir), None, columns).where(F.col("review_time").isNotNull() & F.col("score").between(1, 5))
    return rating_shifts(scored.select(columns))
