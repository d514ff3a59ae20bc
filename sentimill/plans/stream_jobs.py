"""Streaming jobs run to completion over the tables in a folder.

Each function streams a table from ``tables_dir`` with an ``availableNow``
trigger into a fresh run folder (checkpoint plus sink) under the shared
warehouse, then returns the sink's contents.  The lower-level ``run_*``
functions take explicit sink and checkpoint folders, so a deployment can
run them continuously and restart them from the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentimill.operators import phrases as P
from sentimill.operators.history import TABLE_COLUMNS
from sentimill.operators.reviews import distinct_reviews
from sentimill.plans.classifier import load_or_fit_model
from sentimill.plans.storage import continued_run_dir, fresh_run_dir
from sentimill.sources.tables import food_reviews, review_changes
from sentimill.streaming import jobs as S
from sentimill.streaming import late_reviews, phrase_counts


def _reviews_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return S.stream_table(spark, folder, "food_reviews*.parquet", max_files_per_trigger)


def _changes_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return S.stream_table(spark, folder, "review_changes*.parquet", max_files_per_trigger)


def run_dedupe(spark, source_dir, sink, checkpoint, max_files_per_trigger=None):
    """Stream review records from ``source_dir`` into ``sink`` with redeliveries dropped."""
    return S.to_parquet(S.dedupe_reviews(_reviews_stream(spark, source_dir, max_files_per_trigger)), sink, checkpoint)


def run_reviews_to_table(spark, source_dir, sink, checkpoint, max_files_per_trigger=None):
    """Stream review records into the canonical review table at ``sink``."""
    return S.to_parquet(S.canonical_stream(_reviews_stream(spark, source_dir, max_files_per_trigger)), sink, checkpoint)


def run_label_counts(spark, source_dir, log, checkpoint, max_files_per_trigger=None):
    """Maintain running label counts in the log at ``log``."""
    return S.to_epoch_log(S.label_count_stream(_reviews_stream(spark, source_dir, max_files_per_trigger)), log, checkpoint)


def run_positive_phrase_counts(spark, source_dir, log, checkpoint, max_files_per_trigger=None):
    """Maintain running strict-profile phrase counts of positive reviews in ``log``."""
    stream = S.positive_phrase_count_stream(_reviews_stream(spark, source_dir, max_files_per_trigger))
    return S.to_epoch_log(stream, log, checkpoint)


def run_class_phrase_counts(spark, source_dir, store, checkpoint, max_files_per_trigger=None):
    """Add new reviews' phrases to the counts per label and profile in ``store``."""
    phrase_counts.count_new_reviews(_reviews_stream(spark, source_dir, max_files_per_trigger), store, checkpoint)


def run_phrase_counts_with_edits(spark, source_dir, store, checkpoint, max_files_per_trigger=None):
    """Apply the change feed to the counts in ``store``, which ``phrase_counts.start_counts`` has begun."""
    phrase_counts.apply_changes(_changes_stream(spark, source_dir, max_files_per_trigger), store, checkpoint)


def run_windowed_label_counts(spark, source_dir, log, checkpoint, max_files_per_trigger=None, delay="3 days"):
    """Maintain daily label counts by writing time, with a watermark of ``delay``."""
    stream = S.windowed_label_count_stream(_reviews_stream(spark, source_dir, max_files_per_trigger), delay)
    return S.to_epoch_log(stream, log, checkpoint)


def run_score(spark, source_dir, sink, checkpoint, model, max_files_per_trigger=None):
    """Score each newly arriving review once with ``model`` into ``sink``."""
    return S.to_parquet(S.score_stream(_reviews_stream(spark, source_dir, max_files_per_trigger), model), sink, checkpoint)


def run_change_winners(spark, source_dir, log, checkpoint, max_files_per_trigger=None):
    """Maintain the winning change per review from the change feed in ``log``."""
    stream = S.change_winner_stream(_changes_stream(spark, source_dir, max_files_per_trigger))
    return S.to_epoch_log(stream, log, checkpoint)


def stream_dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review records with redeliveries dropped, first copy of each review kept."""
    run = fresh_run_dir(spark, "stream_dedupe_reviews")
    run_dedupe(spark, tables_dir, f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def stream_reviews_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical review table, built incrementally from the arriving records."""
    run = fresh_run_dir(spark, "stream_reviews_to_table")
    run_reviews_to_table(spark, tables_dir, f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def stream_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running class balance over the arriving reviews."""
    run = fresh_run_dir(spark, "stream_label_counts")
    run_label_counts(spark, tables_dir, f"{run}/log", f"{run}/checkpoint")
    return S.read_label_counts(spark, f"{run}/log")


def stream_top_positive_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 strict-cleaned phrases of positive reviews, maintained as reviews arrive."""
    run = fresh_run_dir(spark, "stream_top_positive_bigrams")
    run_positive_phrase_counts(spark, tables_dir, f"{run}/log", f"{run}/checkpoint")
    return P.top_phrases(S.read_phrase_counts(spark, f"{run}/log"), 100)


def incremental_phrase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-class phrase count table, kept current by merging each batch's new reviews.

    A later call reads only the files that were added since, unless earlier ones have changed.
    """
    run = continued_run_dir(spark, "incremental_phrase_counts", tables_dir, food_reviews(spark, tables_dir))
    run_class_phrase_counts(spark, tables_dir, f"{run}/store", f"{run}/checkpoint")
    return phrase_counts.count_table(spark, f"{run}/store").read()


def phrase_counts_with_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase counts per class and profile after all edits, deletes and additions of the change feed.

    All reviews are counted once; each change then takes back what the review gave before.
    """
    run = fresh_run_dir(spark, "phrase_counts_with_edits")
    phrase_counts.start_counts(food_reviews(spark, tables_dir), f"{run}/store")
    run_phrase_counts_with_edits(spark, tables_dir, f"{run}/store", f"{run}/checkpoint")
    return phrase_counts.count_table(spark, f"{run}/store").read()


def stream_windowed_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily positive/negative counts by writing time, dropping records behind the watermark."""
    run = fresh_run_dir(spark, "stream_windowed_label_counts")
    run_windowed_label_counts(spark, tables_dir, f"{run}/log", f"{run}/checkpoint")
    return S.read_windowed_counts(spark, f"{run}/log")


def run_late_review_audit(spark, source_dir, out, checkpoint, max_files_per_trigger=None):
    """Count reviews by day of writing and keep those of closed days apart, in logs under ``out``."""
    late_reviews.count_and_audit(_reviews_stream(spark, source_dir, max_files_per_trigger), out, checkpoint)


def stream_late_review_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews that came too late for the daily counts, with the watermark that closed their day."""
    run = fresh_run_dir(spark, "stream_late_review_audit")
    run_late_review_audit(spark, tables_dir, f"{run}/logs", f"{run}/checkpoint")
    return late_reviews.read_late(spark, f"{run}/logs")


def stream_score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arriving review scored once with the saved sentiment model."""
    model = load_or_fit_model(spark, tables_dir)
    run = fresh_run_dir(spark, "stream_score_reviews")
    run_score(spark, tables_dir, f"{run}/table", f"{run}/checkpoint", model)
    return spark.read.parquet(f"{run}/table")


def stream_reviews_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table with the change feed applied continuously from a stream."""
    run = fresh_run_dir(spark, "stream_reviews_upsert")
    run_change_winners(spark, tables_dir, f"{run}/log", f"{run}/checkpoint")
    base = distinct_reviews(food_reviews(spark, tables_dir)).select(*TABLE_COLUMNS)
    schema = S.change_winner_stream(review_changes(spark, tables_dir)).schema
    return S.read_merged_table(spark, base, f"{run}/log", schema)
