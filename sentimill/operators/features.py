"""Hashed term-frequency and TF-IDF features.

The classifier's terms are a review's stems joined by single spaces and cut
again by the tokenizer, so trailing empty stems vanish and a review of only
stop words becomes one empty term.  Each term goes to bucket
``murmur3_x86_32(utf8(term), seed=42) mod num_features`` -- exactly what
Spark ML's ``HashingTF`` computes, so the same transformer is used here and
inside the fitted pipelines.

Long-form tables (``review_id, bucket, tf``) are produced without any
shuffle: ``HashingTF`` builds each review's sparse vector, and the vector's
stored indices and values are exploded in the JVM (the sparse vector is
rendered to JSON and read back as ``struct<indices, values>``).  The IDF
table is a 1,000-row aggregate with partial aggregation, and TF-IDF joins
that table with a broadcast whose size is bounded by ``num_features``.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.functions.text import join_tokens, tokenize

NUM_FEATURES = 1000

_SPARSE_JSON = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def classifier_terms(stems_col: str = "stems"):
    """The terms the classifier hashes: stems re-joined, then re-tokenised."""
    return tokenize(join_tokens(stems_col))


def hashing_tf(num_features: int = NUM_FEATURES, input_col: str = "terms", output_col: str = "tf") -> HashingTF:
    """MLlib ``HashingTF`` with the given width."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def add_tf(df: DataFrame, num_features: int = NUM_FEATURES, terms_col: str = "terms", out_col: str = "tf") -> DataFrame:
    """Add the hashed term-count vector of ``terms_col``."""
    return hashing_tf(num_features, terms_col, out_col).transform(df)


def vector_size(df: DataFrame, vec_col: str = "tf") -> int:
    """Number of features of a vector column."""
    return df.select(vec_col).first()[0].size


def sparse_to_long(df: DataFrame, vec_col: str, keep: list[str], index_col: str = "bucket", value_col: str = "value") -> DataFrame:
    """Explode the stored entries of a vector column into ``keep..., index, value`` rows."""
    parsed = df.select(*keep, F.from_json(F.to_json(F.struct(F.col(vec_col).alias("v"))), _SPARSE_JSON).alias("__s"))
    entries = parsed.select(*keep, F.explode(F.arrays_zip("__s.v.indices", "__s.v.values")).alias("__e"))
    return entries.select(*keep, F.col("__e.indices").alias(index_col), F.col("__e.values").alias(value_col))


def hashed_term_counts(stemmed: DataFrame, num_features: int = NUM_FEATURES, keep: list[str] | None = None) -> DataFrame:
    """``review_id, bucket, tf`` for every bucket a review's terms land in."""
    keep = keep or ["review_id"]
    with_terms = stemmed.select(*keep, classifier_terms().alias("terms"))
    tf = add_tf(with_terms, num_features)
    return sparse_to_long(tf, "tf", keep, "bucket", "tf")


def idf_table(term_counts: DataFrame, num_docs: int, num_features: int = NUM_FEATURES) -> DataFrame:
    """``bucket, doc_freq, idf`` for all buckets; ``idf = ln((m + 1) / (df + 1))``."""
    spark = term_counts.sparkSession
    df = term_counts.where(F.col("tf") != 0).groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    full = buckets.join(F.broadcast(df), "bucket", "left").select(
        "bucket", F.coalesce("doc_freq", F.lit(0)).cast("long").alias("doc_freq")
    )
    idf = F.ln((F.lit(num_docs) + 1) / (F.col("doc_freq") + 1))
    return full.select("bucket", "doc_freq", idf.alias("idf"))


def tfidf_long(term_counts: DataFrame, idf: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep..., bucket, weight`` with ``weight = tf * idf``; ``idf`` has ``num_features`` rows."""
    keep = keep or ["review_id"]
    joined = term_counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
    return joined.select(*keep, "bucket", (F.col("tf") * F.col("idf")).alias("weight"))
