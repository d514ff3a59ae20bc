"""Tables as folders of part files, replaced tables, interrupted writes and odd documents."""

import os
from collections import defaultdict
from fractions import Fraction

import pytest
from compare import data_dir, spark_rows

from sentimill.operators import phrases as P
from sentimill.operators.normalize import add_filtered
from sentimill.plans import phrase_reports, reports, stream_jobs, text_features
from sentimill.plans.storage import publish, read_latest, table_root
from sentimill.sources.tables import food_reviews


def as_folders(spark, source, target):
    """Copy the review tables into folders of several part files."""
    for name in ("food_reviews", "products", "review_changes"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(3).write.mode("append").parquet(f"{target}/{name}.parquet")
    return str(target)


@pytest.mark.parametrize(
    "stream,batch",
    [
        (stream_jobs.stream_label_counts, reports.label_counts),
        (stream_jobs.stream_reviews_to_table, reports.canonical_reviews),
        (stream_jobs.stream_top_positive_bigrams, phrase_reports.top_positive_bigrams),
    ],
)
def test_streams_read_folder_tables(spark, tmp_path, stream, batch):
    tables = as_folders(spark, data_dir("sf0.001"), tmp_path)
    assert sorted(map(str, spark_rows(stream(spark, tables)))) == sorted(map(str, spark_rows(batch(spark, tables))))


def test_reviews_without_terms_count_as_documents(spark, tmp_path):
    # Made-up reviews; the last holds a blank and a stop word only.
    rows = [(1, "green tea", "5"), (2, "green leaves", "1"), (3, "  the", "4")]
    spark.createDataFrame(rows, "review_id long, text string, score string").write.parquet(f"{tmp_path}/food_reviews.parquet")
    idf = {r["bucket"]: r["idf"] for r in text_features.idf_table(spark, str(tmp_path)).collect()}
    tf = {(r["review_id"], r["bucket"]): r["tf"] for r in text_features.hashed_term_counts(spark, str(tmp_path)).collect()}
    weights = {(r["review_id"], r["bucket"]): r["weight"] for r in text_features.tfidf_features(spark, str(tmp_path)).collect()}
    assert weights and all(abs(w - tf[k] * idf[k[1]]) < 1e-12 for k, w in weights.items())


def test_newest_complete_version_counts_even_if_empty(spark, tmp_path):
    tables = str(tmp_path)
    assert read_latest(spark, "found", tables) is None
    publish(spark.range(3), spark, "found", tables)
    publish(spark.range(0), spark, "found", tables)
    os.makedirs(f"{table_root(spark, 'found', tables).removeprefix('file:')}/run=99990101-interrupted")
    assert read_latest(spark, "found", tables).count() == 0


def test_phrase_shift_equals_direct_count(spark):
    tables = data_dir("sf0.001")
    raw = food_reviews(spark, tables).where("review_time is not null")
    reviews = defaultdict(list)
    for r in raw.select("product_id", "review_time", "review_id").distinct().collect():
        reviews[r["product_id"]].append((r["review_time"], r["review_id"]))
    held = defaultdict(set)
    texts = add_filtered(raw.select("review_id", "text").distinct())
    for r in P.phrase_occurrences(texts, "strict", keep=("review_id",)).collect():
        held[r["review_id"]].add(r["phrase"])
    want = {}
    for product, rows in reviews.items():
        rows.sort()
        half = len(rows) // 2
        if half:
            share = lambda part, p: Fraction(sum(p in held[i] for _, i in part), len(part))
            shifts = {p: share(rows[half:], p) - share(rows[:half], p) for p in set().union(*(held[i] for _, i in rows))}
            order = sorted((p for p in shifts if shifts[p]), key=lambda p: (-abs(shifts[p]), p))
            want |= {(product, p): float(shifts[p]) for p in order[:5]}
    got = {(r["product_id"], r["phrase"]): r["shift"] for r in phrase_reports.product_phrase_shift(spark, tables).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)
