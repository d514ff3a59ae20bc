"""Readers for the raw review tables.

Tables are Parquet, one dataset per name under a folder: the review export
(``food_reviews``), the product catalogue (``products``), the review change
feed (``review_changes``) and the physical lines of landed CSV review files
(``review_csv_lines``).  Reading goes through ``spark.read.parquet`` so that
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FOOD_REVIEWS_SCHEMA = (
    "review_id bigint, product_id string, user_id string, profile_name string, "
    "helpful_yes int, helpful_total int, score string, review_time timestamp, "
    "summary string, text string, received_at timestamp"
)
PRODUCTS_SCHEMA = (
    "product_id string, title string, brand string, category string, price double, listed_at timestamp"
)
REVIEW_CHANGES_SCHEMA = (
    "change_id bigint, review_id bigint, op string, changed_at timestamp, product_id string, "
    "user_id string, profile_name string, helpful_yes int, helpful_total int, score string, "
    "review_time timestamp, summary string, text string"
)
CSV_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"

SCHEMAS = {
    "food_reviews": FOOD_REVIEWS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "review_changes": REVIEW_CHANGES_SCHEMA,
    "review_csv_lines": CSV_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def food_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw review export."""
    return read_table(spark, tables_dir, "food_reviews")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalogue."""
    return read_table(spark, tables_dir, "products")


def review_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review change feed."""
    return read_table(spark, tables_dir, "review_changes")


def review_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The physical lines of landed CSV review files."""
    return read_table(spark, tables_dir, "review_csv_lines")
