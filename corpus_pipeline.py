"""Preparation of a text corpus for training, from raw documents to packed sequences.

Each stage takes the documents that the one before kept, as written Parquet:

1. quality: texts that the quality classifier rejects go;
2. near-duplicates: one document of each group stays;
3. decontamination: documents that hold passages of a benchmark go;
4. personal data: every span is replaced by its kind, like ``<EMAIL>``;
5. packing: the texts become token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.decontaminate import find_contamination
from sentimill.llm.near_duplicates import near_duplicates
from sentimill.llm.packing import RANKS_FILE, pack_texts, packed_pieces
from sentimill.llm.personal_data import BASE, find_personal_data, masked
from sentimill.llm.quality import ACCEPTED, learn_quality, quality_score
from sentimill.llm.tables import held_out, written
from sentimill.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learnt from the labels in ``tables_dir``."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    return docs.where(quality_score(spark, learn_quality(docs, labels)) >= ACCEPTED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by five-word shingles.

    Of repeated rows with the same ``doc_id`` and text, one stays.
    """
    kept = docs.join(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")
    return kept.select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark in ``tables_dir``."""
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.where(F.col("n_hit") > 0).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked and ``n_chars`` counted again."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = find_personal_data(rows, key="row")
    text = masked(F.col("row.text"), F.concat(*BASE, "inferred"))
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_pieces(pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
