"""Streaming jobs: arrival in several files, restarts from the checkpoint, equality with batch jobs."""

import os
import shutil
import uuid

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff, duck, duck_rows, spark_rows
from sentimill.operators import phrases as P
from sentimill.operators import reviews as R
from sentimill.plans import history_jobs, phrase_reports
from sentimill.plans import stream_jobs as SJ
from sentimill.plans.reference_sql import reference_sql
from sentimill.streaming import jobs as S
from sentimill.streaming import phrase_counts
from sentimill.streaming.stored_table import StoredTable


def _split(table_path, out_dir, prefix, sort_col, parts, descending=False):
    table = pq.read_table(table_path)
    order = "descending" if descending else "ascending"
    table = table.take(pc.sort_indices(table, sort_keys=[(sort_col, order)]))
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def arrivals(scratch_dir):
    """The sf0.01 tables cut into arrival-ordered files: 4 review files and 3 change files (newest first)."""
    src = data_dir("sf0.01")
    staged = os.path.join(scratch_dir, f"arrivals-{uuid.uuid4().hex}")
    os.makedirs(staged)
    reviews = _split(f"{src}/food_reviews.parquet", staged, "food_reviews", "received_at", 4)
    changes = _split(f"{src}/review_changes.parquet", staged, "review_changes", "changed_at", 3, descending=True)
    return src, staged, reviews, changes


def _two_phase(run, files, scratch_dir, **kw):
    """Run a stream over the first half of the files, stop, add the rest, restart from the checkpoint."""
    base = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex}")
    source = os.path.join(base, "source")
    os.makedirs(source)
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, source)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    run(source, out, ckpt, **kw)
    for f in files[half:]:
        shutil.copy(f, source)
    run(source, out, ckpt, **kw)
    run(source, out, ckpt, **kw)
    return out


def test_dedupe_and_canonical_streams(spark, arrivals, scratch_dir):
    src, _, reviews, _ = arrivals
    out = _two_phase(lambda s, o, c: SJ.run_dedupe(spark, s, o, c, max_files_per_trigger=1), reviews, scratch_dir)
    deduped = spark.read.parquet(out)
    batch = spark.read.parquet(f"{src}/food_reviews.parquet").distinct()
    assert diff(spark_rows(deduped), spark_rows(batch)) == ""
    out = _two_phase(lambda s, o, c: SJ.run_reviews_to_table(spark, s, o, c, max_files_per_trigger=1), reviews, scratch_dir)
    canonical = R.canonical_reviews(spark.read.parquet(f"{src}/food_reviews.parquet"))
    assert diff(spark_rows(spark.read.parquet(out)), spark_rows(canonical)) == ""


def test_label_counts_stream(spark, arrivals, scratch_dir):
    src, _, reviews, _ = arrivals
    out = _two_phase(lambda s, o, c: SJ.run_label_counts(spark, s, o, c, max_files_per_trigger=1), reviews, scratch_dir)
    got = S.read_label_counts(spark, out)
    raw = spark.read.parquet(f"{src}/food_reviews.parquet")
    assert diff(spark_rows(got), spark_rows(R.label_counts(R.canonical_reviews(raw)))) == ""


def test_top_positive_bigrams_stream(spark, arrivals, scratch_dir):
    src, _, reviews, _ = arrivals
    out = _two_phase(lambda s, o, c: SJ.run_positive_phrase_counts(spark, s, o, c, max_files_per_trigger=1), reviews, scratch_dir)
    got = P.top_phrases(S.read_phrase_counts(spark, out), 100)
    assert diff(spark_rows(got), spark_rows(phrase_reports.top_positive_bigrams(spark, src))) == ""


def test_incremental_phrase_counts(spark, arrivals, scratch_dir):
    src, _, reviews, _ = arrivals
    out = _two_phase(lambda s, o, c: SJ.run_class_phrase_counts(spark, s, o, c, max_files_per_trigger=2), reviews, scratch_dir)
    got = phrase_counts.count_table(spark, out).read()
    assert diff(spark_rows(got), spark_rows(phrase_reports.phrase_count_table(spark, src))) == ""


def test_incremental_phrase_counts_go_on_where_they_left_off(spark, arrivals, scratch_dir):
    src, _, reviews, _ = arrivals
    tables = os.path.join(scratch_dir, f"tables-{uuid.uuid4().hex}")
    parts = os.path.join(tables, "food_reviews.parquet")
    os.makedirs(parts)
    runs = []
    for name in reviews[:2]:
        shutil.copy(name, parts)
        got = SJ.incremental_phrase_counts(spark, tables)
        assert diff(spark_rows(got), spark_rows(phrase_reports.phrase_count_table(spark, tables))) == ""
        runs.append({path.split("/store/")[0] for path in got.inputFiles()})
    # The second call goes on in the first one's store; a changed file starts a new one.
    assert runs[0] == runs[1] and len(runs[0]) == 1
    shutil.copy(reviews[2], os.path.join(parts, os.path.basename(reviews[0])))
    got = SJ.incremental_phrase_counts(spark, tables)
    assert diff(spark_rows(got), spark_rows(phrase_reports.phrase_count_table(spark, tables))) == ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrase_counts_with_edits_match_a_fresh_count(spark, scale):
    tables = data_dir(scale)
    expected = duck_rows(duck(tables), reference_sql("phrase_counts_with_edits"))
    assert diff(spark_rows(SJ.phrase_counts_with_edits(spark, tables)), expected) == ""


def test_phrase_counts_with_edits_in_batches_and_after_restarts(spark, arrivals, scratch_dir):
    src, _, _, changes = arrivals

    def run(source, store, checkpoint):
        phrase_counts.start_counts(spark.read.parquet(f"{src}/food_reviews.parquet"), store)
        SJ.run_phrase_counts_with_edits(spark, source, store, checkpoint, max_files_per_trigger=1)

    out = _two_phase(run, changes, scratch_dir)
    expected = duck_rows(duck(src), reference_sql("phrase_counts_with_edits"))
    assert diff(spark_rows(phrase_counts.count_table(spark, out).read()), expected) == ""


def test_stored_table_rewrites_only_touched_buckets(spark, scratch_dir):
    table = StoredTable(spark, os.path.join(scratch_dir, uuid.uuid4().hex), "k int, n bigint", ["k"], buckets=8)
    add = lambda old, new: old.union(new).groupBy("k").agg(F.sum("n").alias("n")).where("n != 0")
    table.update(0, spark.range(100).selectExpr("int(id) k", "1 n"), add)
    before = set(table.read().inputFiles())
    for number in (1, 1, 0):
        # An update that was applied before changes nothing.
        table.update(number, spark.createDataFrame([(5, 2), (200, 1)], "k int, n bigint"), add)
    assert {r["k"]: r["n"] for r in table.read().collect()} == {**dict.fromkeys(range(100), 1), 5: 3, 200: 1}
    assert 6 <= len({f.split("bucket=")[1][0] for f in before & set(table.read().inputFiles())}) < 8
    table.update(2, table.read().selectExpr("k", "-n n"), add)
    assert table.read().isEmpty() and table.last_update() == 2


def test_upsert_stream_ignores_arrival_order(spark, arrivals, scratch_dir):
    src, _, _, changes = arrivals
    out = _two_phase(lambda s, o, c: SJ.run_change_winners(spark, s, o, c, max_files_per_trigger=1), changes, scratch_dir)
    from sentimill.operators.history import TABLE_COLUMNS

    base = R.distinct_reviews(spark.read.parquet(f"{src}/food_reviews.parquet")).select(*TABLE_COLUMNS)
    schema = S.change_winner_stream(spark.read.parquet(f"{src}/review_changes.parquet")).schema
    got = S.read_merged_table(spark, base, out, schema)
    assert diff(spark_rows(got), spark_rows(history_jobs.reviews_upsert(spark, src))) == ""


def test_windowed_counts_with_and_without_lateness(spark, arrivals, scratch_dir):
    src, _, reviews, _ = arrivals
    lenient = _two_phase(
        lambda s, o, c: SJ.run_windowed_label_counts(spark, s, o, c, max_files_per_trigger=1, delay="36500 days"),
        reviews, scratch_dir,
    )
    raw = R.canonical_reviews(spark.read.parquet(f"{src}/food_reviews.parquet")).where(F.col("review_time").isNotNull())
    daily = raw.groupBy(F.to_date("review_time").alias("day")).agg(
        F.sum(F.col("label")).cast("long").alias("positives"), F.sum(1 - F.col("label")).cast("long").alias("negatives")
    )
    assert diff(spark_rows(S.read_windowed_counts(spark, lenient)), spark_rows(daily)) == ""
    strict = _two_phase(
        lambda s, o, c: SJ.run_windowed_label_counts(spark, s, o, c, max_files_per_trigger=1, delay="3 days"),
        reviews, scratch_dir,
    )
    counted = S.read_windowed_counts(spark, strict).agg(F.sum(F.col("positives") + F.col("negatives"))).first()[0]
    assert 0 < counted < raw.count()
