"""Normalised token sequences of reviews.

``normalize_reviews`` adds three arrays to a review table:

* ``tokens``   -- lower-cased text cut at each ASCII white-space character;
* ``filtered`` -- ``tokens`` without stop words, order and repeats kept;
* ``stems``    -- the Porter2 stem of every filtered token.

Tokenising and stop-word removal are JVM expressions.  Stemming is the one
step without a Spark built-in; it runs as an Arrow-batched UDF with a
per-worker memo, on the partitions where the tokens already are, so the
token arrays are never shuffled.  ``stem_vocabulary`` aggregates the corpus
vocabulary (partial aggregation first, so frequent terms are combined
map-side) and stems each distinct term once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.functions.stemmer import stem_term, stem_tokens
from sentimill.functions.text import remove_stopwords, tokenize
from sentimill.session import ship_package


def add_tokens(df: DataFrame, text_col: str = "text", stopwords=None) -> DataFrame:
    """Add ``tokens`` and ``filtered`` arrays computed from ``text_col``."""
    return df.withColumn("tokens", tokenize(text_col)).withColumn(
        "filtered", remove_stopwords("tokens", stopwords)
    )


def add_filtered(df: DataFrame, text_col: str = "text", stopwords=None) -> DataFrame:
    """Add only the stop-word-free token array as ``filtered``."""
    return df.withColumn("filtered", remove_stopwords(tokenize(text_col), stopwords))


def add_stems(df: DataFrame, tokens_col: str = "filtered", out_col: str = "stems") -> DataFrame:
    """Add the Porter2 stems of ``tokens_col`` (Arrow UDF, memoised per worker)."""
    ship_package(df.sparkSession)
    return df.withColumn(out_col, stem_tokens(tokens_col))


def normalize_reviews(reviews: DataFrame, stopwords=None, with_stems: bool = True) -> DataFrame:
    """``review_id, label, tokens, filtered[, stems]`` for every review."""
    df = add_tokens(reviews.select("review_id", "label", "text"), stopwords=stopwords)
    cols = ["review_id", "label", "tokens", "filtered"]
    if with_stems:
        df = add_stems(df)
        cols.append("stems")
    return df.select(*cols)


def stem_vocabulary(filtered: DataFrame, tokens_col: str = "filtered") -> DataFrame:
    """Distinct filtered tokens with their stem, total occurrences and review count.

    Each row is one review.  Its distinct terms are found within the row, so tasks keep
    one entry per term of the vocabulary and none per review and term.
    """
    ship_package(filtered.sparkSession)
    entry = lambda occurrences, reviews: lambda term: F.struct(term.alias("term"), F.lit(occurrences).alias("occ"), F.lit(reviews).alias("rev"))
    entries = F.concat(F.transform(tokens_col, entry(1, 0)), F.transform(F.array_distinct(tokens_col), entry(0, 1)))
    vocab = filtered.select(F.inline(entries)).groupBy("term").agg(
        F.sum("occ").cast("long").alias("occurrences"),
        F.sum("rev").cast("long").alias("reviews"),
    )
    return vocab.select("term", stem_term("term").alias("stem"), "occurrences", "reviews")
