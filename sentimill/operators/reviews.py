"""The canonical review table and the reports computed directly from it.

Raw review deliveries repeat whole records (a redelivered record is the same
row under the same ``review_id``).  Every job reads reviews through
``canonical_reviews``: one row per review, score parsed, label attached.

Scale notes
-----------
* De-duplication is one shuffle keyed by the review (ids are near-unique,
  so it is never skewed).  Reports project first and de-duplicate with a
  hash ``distinct``; the canonical table itself is keyed on ``review_id``
  alone, so it holds one row per id even if copies ever differed.
* Per-product and per-user reports aggregate with partial aggregation, so a
  product holding a large share of all reviews is folded map-side before the
  shuffle.
* The catalogue join projects ``products`` to the two columns it needs; the
  planner broadcasts it only when its measured size is under the broadcast
  threshold (and adaptive execution re-checks at run time), otherwise it
  falls back to a shuffle join with skew splitting.
* Per-group top-k uses ``row_number() <= k``, which Spark plans as a
  partial per-partition group limit before the shuffle, so a hot group
  ships at most ``k`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.functions.scores import parse_score, sentiment_label

REVIEW_COLUMNS = [
    "review_id", "product_id", "user_id", "profile_name", "helpful_yes", "helpful_total",
    "score", "review_time", "summary", "text", "received_at",
]
CANONICAL_COLUMNS = [
    "review_id", "product_id", "user_id", "profile_name", "helpful_yes", "helpful_total",
    "score", "label", "review_time", "summary", "text", "received_at",
]


def distinct_reviews(raw: DataFrame) -> DataFrame:
    """Drop redelivered copies from (a projection of) the raw review rows.

    Copies of a review are whole identical rows, so a ``distinct`` over the
    projected columns leaves one row per review.  It plans as a hash
    aggregate with map-side partial aggregation.
    """
    return raw.distinct()


def unique_reviews(raw: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per review id, whatever the other columns hold (any copy is kept)."""
    return raw.dropDuplicates([key])


def label_reviews(df: DataFrame, score_col: str = "score") -> DataFrame:
    """Replace the raw score by the parsed score and attach the sentiment label."""
    parsed = parse_score(score_col)
    return df.withColumn(score_col, parsed).withColumn("label", sentiment_label(score_col))


def canonical_reviews(raw: DataFrame) -> DataFrame:
    """Cleaned review table: one row per review, ``score`` parsed, ``label`` attached."""
    return label_reviews(unique_reviews(raw)).select(*CANONICAL_COLUMNS)


def labelled_reviews(raw: DataFrame, label: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """Canonical reviews (only ``columns``) restricted to one class.

    Copies of a review are whole identical rows, so the class filter runs
    *before* de-duplication (it reaches the scan), and de-duplication is a
    ``distinct`` over the projected columns: a hash aggregate with map-side
    partial aggregation, where keeping "the first" value of a long text
    column would force a sort-based aggregate.
    """
    df = raw.select(*(columns or REVIEW_COLUMNS))
    df = label_reviews(df) if "score" in df.columns else df
    if label is not None:
        df = df.where(F.col("label") == label)
    return df.distinct()


def label_counts(reviews: DataFrame) -> DataFrame:
    """Class balance: reviews per label."""
    return reviews.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def score_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per parsed score (null kept as its own group), with the score's label."""
    counts = reviews.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("score", sentiment_label("score").alias("label"), "n")


def preview(df: DataFrame, n: int = 20, order_col: str = "review_id") -> DataFrame:
    """First ``n`` rows by ``order_col`` (a top-n, planned as a take-ordered)."""
    return df.orderBy(order_col).limit(n)


def null_score_audit(raw: DataFrame) -> DataFrame:
    """Reviews whose score could not be parsed, with the raw text as stored."""
    df = raw.select("review_id", F.col("score").alias("raw_score"))
    return (
        df.where(parse_score("raw_score").isNull())
        .distinct()
        .select("review_id", "raw_score", F.lit(0).cast("int").alias("label"))
    )


def normalize_category(category: Column | str) -> Column:
    """Trimmed, lower-cased category with spaces around ``/`` removed."""
    c = F.col(category) if isinstance(category, str) else category
    return F.regexp_replace(F.lower(F.trim(c)), " */ *", "/")


def with_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the normalised product category (null for unknown products)."""
    cat = products.select("product_id", normalize_category("category").alias("category"))
    return reviews.join(cat, "product_id", "left")


def _share(num: Column, den: Column) -> Column:
    return (num / den).cast("double")


def sentiment_by_product(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, positives, positive share, scored reviews and mean score."""
    g = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("label").cast("long").alias("positives"),
        F.count("score").alias("scored"),
        F.avg("score").alias("mean_score"),
    )
    return g.select(
        "product_id", "reviews", "positives",
        _share(F.col("positives"), F.col("reviews")).alias("positive_share"),
        "scored", "mean_score",
    )


def sentiment_by_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per normalised category: reviews, products, positives, positive share and mean score."""
    g = with_category(reviews, products).groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("product_id").alias("products"),
        F.sum("label").cast("long").alias("positives"),
        F.avg("score").alias("mean_score"),
    )
    return g.select(
        "category", "reviews", "products", "positives",
        _share(F.col("positives"), F.col("reviews")).alias("positive_share"),
        "mean_score",
    )


def month_of(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp (wall-clock, so independent of the session time zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def monthly_label_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per month of writing and label."""
    return (
        reviews.groupBy(month_of("review_time").alias("month"), "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def user_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer activity; one partial aggregate plus one distinct count of products."""
    g = reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("product_id").alias("products"),
        F.avg("score").alias("mean_score"),
        F.sum("label").alias("positives"),
        F.min("review_time").alias("first_review"),
        F.max("review_time").alias("last_review"),
    )
    return g.select(
        "user_id", "reviews", "products", "mean_score",
        _share(F.col("positives"), F.col("reviews")).alias("positive_share"),
        "first_review", "last_review",
    )


def cross_posted_reviews(reviews: DataFrame) -> DataFrame:
    """Same user, same exact text, posted under two or more products."""
    has_text = F.col("text").isNotNull() & (F.regexp_replace("text", "[ \\t\\n\\x0B\\f\\r]", "") != "")
    g = reviews.where(has_text).groupBy("user_id", "text").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("product_id").alias("products"),
        F.min("review_id").alias("first_review_id"),
    )
    return g.where(F.col("products") >= 2)


def top_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """Top ``k`` rows per group by ``order`` (ties must be broken by ``order``)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    rn = F.row_number().over(w)
    out = df.withColumn("__rank", rn).where(F.col("__rank") <= k)
    if rank_col:
        return out.withColumnRenamed("__rank", rank_col)
    return out.drop("__rank")


def top_helpful_reviews(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` reviews per product by helpful votes, then total votes, then smaller id."""
    df = reviews.where(F.col("helpful_yes").isNotNull()).select(
        "product_id", "review_id", "helpful_yes", "helpful_total", "label"
    )
    order = [F.desc("helpful_yes"), F.desc_nulls_last("helpful_total"), F.asc("review_id")]
    top = top_per_group(df, ["product_id"], order, k, rank_col="rank")
    return top.select("product_id", F.col("rank").cast("int"), "review_id", "helpful_yes", "helpful_total", "label")


def late_arrivals(raw: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per arrival month: rows, rows arriving more than ``late_after_days`` after writing."""
    df = distinct_reviews(raw.select("review_id", "review_time", "received_at"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("review_time"), F.col("received_at"))
    whole_days = (delay_us / F.lit(86_400_000_000)).cast("long")
    late = F.when(delay_us > F.lit(late_after_days * 86_400_000_000), 1).otherwise(0)
    return df.groupBy(month_of("received_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(late).cast("long").alias("late"),
        F.max(whole_days).alias("max_delay_days"),
        F.sum(F.when(F.col("review_time").isNull(), 1).otherwise(0)).cast("long").alias("undated"),
    )


def validate_reviews(raw: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (review, failed check) for quarantine."""
    score = parse_score("score")
    earliest = F.lit("2000-01-01 00:00:00").cast(raw.schema["review_time"].dataType)
    checks = [
        ("score_unparsable", score.isNull()),
        ("score_out_of_range", score.isNotNull() & ((score < 1) | (score > 5))),
        ("text_missing", F.col("text").isNull() | (F.regexp_replace("text", "[ \\t\\n\\x0B\\f\\r]", "") == "")),
        ("helpful_inconsistent", F.col("helpful_yes") > F.col("helpful_total")),
        ("time_missing", F.col("review_time").isNull() | (F.col("review_time") < earliest)),
    ]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    in_row = raw.select("review_id", F.explode(failed).alias("check")).distinct()
    ids = raw.select("review_id", "product_id").distinct()
    unknown = ids.join(products.select("product_id"), "product_id", "left_anti")
    return in_row.unionByName(unknown.select("review_id", F.lit("product_unknown").alias("check")))
