"""Normalisation and feature jobs: token table, stem vocabulary, hashed TF, IDF, TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators import features as FE
from sentimill.operators import reviews as R
from sentimill.operators.normalize import add_filtered, add_stems, normalize_reviews, stem_vocabulary
from sentimill.plans.storage import publish
from sentimill.sources.tables import food_reviews


def stem_reviews(reviews: DataFrame) -> DataFrame:
    """``review_id, label, text, filtered, stems`` of any table with ``review_id, text, score``."""
    return add_stems(add_filtered(R.labelled_reviews(reviews, None, ["review_id", "text", "score"])))


def _labelled(spark: SparkSession, tables_dir: str, label: int | None = None) -> DataFrame:
    return R.labelled_reviews(food_reviews(spark, tables_dir), label, ["review_id", "text", "score"])


def stemmed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``review_id, label, text, filtered, stems`` for every distinct review."""
    return stem_reviews(food_reviews(spark, tables_dir))


def normalized_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's tokens, stop-word-free tokens and stems, written for reuse."""
    df = normalize_reviews(_labelled(spark, tables_dir))
    return publish(df, spark, "normalized_reviews", tables_dir)


def stem_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct filtered tokens with stem, occurrences and review count, written for reuse."""
    df = stem_vocabulary(add_filtered(_labelled(spark, tables_dir)))
    return publish(df, spark, "stem_vocabulary", tables_dir)


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term frequencies of each review's classifier terms, long form."""
    return FE.hashed_term_counts(stemmed_reviews(spark, tables_dir))


def _review_count(spark: SparkSession, tables_dir: str) -> int:
    """Number of reviews; reads and shuffles their ids only."""
    return food_reviews(spark, tables_dir).select("review_id").distinct().count()


def idf_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and smoothed IDF of all 1,000 buckets over every review."""
    m = _review_count(spark, tables_dir)
    return FE.idf_table(FE.hashed_term_counts(stemmed_reviews(spark, tables_dir)), m)


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's TF-IDF weights with whole-corpus IDF, long form, written for reuse.

    The long-form counts are persisted because they feed both the IDF
    aggregate and the weighting, and stemming should run once.
    """
    counts = FE.hashed_term_counts(stemmed_reviews(spark, tables_dir), keep=["review_id", "label"]).persist()
    try:
        # Reviews of stop words only have no term, but count as documents.
        idf = FE.idf_table(counts, _review_count(spark, tables_dir))
        weights = FE.tfidf_long(counts, idf, keep=["review_id", "label"])
        cols = weights.select("review_id", F.col("label").cast("int"), "bucket", "weight")
        return publish(cols, spark, "tfidf_features", tables_dir)
    finally:
        counts.unpersist()
