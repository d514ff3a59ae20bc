"""Phrase counts that stay right while reviews arrive, are edited and are deleted.

Counts live in a stored table of ``label, profile, phrase, n``.  Each batch of a stream
is turned into differences, which are merged into the buckets they touch; no
review is counted again.  For edits and deletes, a second stored table holds each
review's current text and label, so that what it gave before can be taken back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators import phrases as P
from sentimill.operators import reviews as R
from sentimill.operators.normalize import add_filtered
from sentimill.streaming.jobs import utc_instant
from sentimill.streaming.stored_table import StoredTable

KEY = ["label", "profile", "phrase"]
# A deleted review keeps its row, so that changes older than the delete are known as such.
REVIEW_SCHEMA = "review_id bigint, changed_at timestamp, change_id bigint, live boolean, label int, text string"


def count_table(spark: SparkSession, store: str) -> StoredTable:
    """The stored phrase counts under ``store``."""
    return StoredTable(spark, f"{store}/counts", "label int, profile string, phrase string, n bigint", KEY)


def review_table(spark: SparkSession, store: str) -> StoredTable:
    """The stored current reviews under ``store``."""
    return StoredTable(spark, f"{store}/reviews", REVIEW_SCHEMA, ["review_id"])


def differences(reviews: DataFrame) -> DataFrame:
    """``label, profile, phrase, n``: the phrases of ``reviews``, counted ``times`` (1 or -1) each."""
    found = P.phrase_occurrences_all_profiles(add_filtered(reviews), keep=("label", "times"))
    return found.groupBy(*KEY).agg(F.sum("times").alias("n")).where(F.col("n") != 0)


def add_counts(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Both tables' counts added up; phrases that no longer occur go."""
    return current.unionByName(changes).groupBy(*KEY).agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def _each_batch(stream: DataFrame, checkpoint: str, apply) -> None:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def count_new_reviews(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Add the phrases of reviews that weren't seen before to the stored counts."""
    counts = count_table(stream.sparkSession, store)

    def apply(batch: DataFrame, number: int) -> None:
        if number > counts.last_update():
            changes = differences(R.label_reviews(batch).withColumn("times", F.lit(1))).persist()
            counts.update(number, changes, add_counts)
            changes.unpersist()

    _each_batch(stream.select("review_id", "score", "text").dropDuplicates(["review_id"]), checkpoint, apply)


def start_counts(reviews: DataFrame, store: str) -> None:
    """Count all of ``reviews`` (``review_id, score, text``) once, as the state before any change.

    Does nothing if the store has been started before.
    """
    spark = reviews.sparkSession
    labelled = R.labelled_reviews(reviews, None, ["review_id", "score", "text"])
    nothing = {"changed_at": F.lit(None).cast("timestamp"), "change_id": F.lit(None).cast("bigint"), "live": F.lit(True)}
    table = review_table(spark, store)
    table.update(0, labelled.withColumns(nothing).select(*_columns()), lambda _, new: new)
    counts = count_table(spark, store)
    if counts.last_update() < 0:
        counts.update(0, differences(table.read().withColumn("times", F.lit(1))), lambda _, new: new)


def _columns() -> list[str]:
    return [column.split()[0] for column in REVIEW_SCHEMA.split(", ")]


def _latest(rows: DataFrame) -> DataFrame:
    """Each review's row with the latest change; a row without any change is the earliest."""
    payload = F.struct(*[c for c in _columns() if c != "review_id"])
    best = rows.groupBy("review_id").agg(F.max_by(payload, F.struct("changed_at", "change_id")).alias("row"))
    return best.select("review_id", "row.*")


def apply_changes(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Apply a stream of change events to the stored counts, in any order and batching.

    A review's latest change counts, ties by the larger ``change_id``.  For each review that a
    batch changes, the phrases of its new text are added and those of the one before are
    taken back.  Redelivered events and those older than the last one applied change nothing.
    """
    spark = stream.sparkSession
    table, counts = review_table(spark, store), count_table(spark, store)

    def apply(batch: DataFrame, number: int) -> None:
        # The store's start has number 0.
        number += 1
        if number <= table.last_update():
            return
        live = F.col("op") != "delete"
        changed_at = utc_instant(F.col("changed_at"), batch.schema["changed_at"].dataType)
        events = R.label_reviews(batch).withColumns({"live": live, "changed_at": changed_at})
        latest = _latest(events.select(*_columns()))
        order = lambda side: F.struct(f"{side}.changed_at", f"{side}.change_id")
        before = table.read_for(latest).alias("before")
        pairs = latest.alias("after").join(before, "review_id", "left")
        newer = F.col("before.changed_at").isNull() | (order("after") > order("before"))
        states = F.array(
            F.struct(F.lit(1).alias("times"), *[F.col(f"after.{c}").alias(c) for c in _columns()[1:]]),
            F.struct(F.lit(-1).alias("times"), *[F.col(f"before.{c}").alias(c) for c in _columns()[1:]]),
        )
        changed = pairs.where(newer).select("review_id", F.inline(states)).persist()
        counted = differences(changed.where("live")).persist()
        # The counts go first: if the job ends in between, they know this batch and the reviews follow.
        counts.update(number, counted, add_counts)
        table.update(number, changed.where("times = 1").select(*_columns()), lambda old, new: _latest(old.unionByName(new)))
        changed.unpersist()
        counted.unpersist()

    _each_batch(stream.select("change_id", "review_id", "op", "changed_at", "score", "text"), checkpoint, apply)
