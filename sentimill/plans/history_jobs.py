"""Version-history and change-feed jobs over the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentimill.operators import history as H
from sentimill.operators.reviews import distinct_reviews
from sentimill.plans.storage import publish
from sentimill.sources.tables import food_reviews, review_changes

AS_OF = "2012-01-01 00:00:00"


def review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every review with its validity interval, written for reuse."""
    df = H.review_history(food_reviews(spark, tables_dir), review_changes(spark, tables_dir))
    return publish(df, spark, "review_history", tables_dir)


def reviews_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The review table as it stood at ``as_of`` (UTC)."""
    return H.reviews_as_of(food_reviews(spark, tables_dir), review_changes(spark, tables_dir), as_of)


def apply_changes(spark: SparkSession, current: DataFrame, changes: DataFrame, tables_dir: str) -> DataFrame:
    """Merge a change feed into the review table and publish the result as its newest version.

    The table is versioned, so the merge reads one version and writes the
    next; applying the same feed again yields an identical version.
    """
    return publish(H.merge_changes(current, changes), spark, "reviews", tables_dir)


def reviews_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated export with the whole change feed merged into it.

    Only the merged table is published: readers see the previous version
    until it is complete, also if the merge fails.
    """
    start = distinct_reviews(food_reviews(spark, tables_dir)).select(*H.TABLE_COLUMNS)
    return apply_changes(spark, start, review_changes(spark, tables_dir), tables_dir)
