"""Review versions, point-in-time reconstruction and change-feed merges.

The review table changes through a feed of ``upsert`` and ``delete`` events.
Events may be redelivered (same ``change_id``, identical row), arrive out of
order, and tie on ``changed_at`` within one review; the event with the latest
``(changed_at, change_id)`` wins.

* ``merge_changes`` picks each review's winning event with a ``max_by``
  aggregate -- partial aggregation folds a review with very many events
  map-side -- and applies it to the table with one outer join.  Order of
  arrival does not matter and re-applying the same feed is a no-op.
* ``review_history`` numbers every version of every review and gives it a
  validity interval; numbering splits a review with very many versions
  over several tasks (``number_within_key``).
* ``reviews_as_of`` filters the history to the versions valid at a moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_COLUMNS = [
    "product_id", "user_id", "profile_name", "helpful_yes", "helpful_total", "score",
    "review_time", "summary", "text",
]
TABLE_COLUMNS = ["review_id", *RECORD_COLUMNS, "received_at"]
HISTORY_VALUE_COLUMNS = ["score", "text", "helpful_yes", "helpful_total"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Repeated events (same ``change_id``) count once; repeats are identical rows."""
    return changes.distinct()


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning event of every review: ``review_id, op, changed_at, change_id, record...``.

    ``max_by`` over ``(changed_at, change_id)`` is order-insensitive and
    idempotent, so duplicates and late events cannot change the winner.
    """
    payload = F.struct("op", "changed_at", "change_id", *RECORD_COLUMNS)
    order = F.struct("changed_at", "change_id")
    win = changes.groupBy("review_id").agg(F.max_by(payload, order).alias("w"))
    return win.select("review_id", "w.*")


def merge_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change feed to a review table keyed by ``review_id``.

    Deletes remove the review; upserts replace the whole record (nulls are
    values) or insert a new review with ``received_at`` null; reviews
    without changes keep their row.
    """
    latest = latest_changes(changes).select(
        "review_id", "op", *[F.col(c).alias(f"__new_{c}") for c in RECORD_COLUMNS]
    )
    joined = table.select(*TABLE_COLUMNS).join(latest, "review_id", "full_outer")
    changed = F.col("op").isNotNull()
    out = joined.where(~changed | (F.col("op") != "delete")).select(
        "review_id",
        *[F.when(changed, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) for c in RECORD_COLUMNS],
        "received_at",
    )
    return out


VERSION_ORDER = ["valid_from", "__src", "change_id"]


def review_versions(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """The original record and every change of every review, to be put in ``VERSION_ORDER``.

    At equal times the original record comes before changes, and changes follow ``change_id``.
    """
    originals = reviews.select("review_id", "received_at", *HISTORY_VALUE_COLUMNS).distinct().select(
        "review_id",
        F.col("received_at").alias("valid_from"),
        F.lit(0).alias("__src"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"),
        *HISTORY_VALUE_COLUMNS,
    )
    is_delete = F.col("op") == "delete"
    events = distinct_changes(changes.select("review_id", "changed_at", "change_id", "op", *HISTORY_VALUE_COLUMNS)).select(
        "review_id",
        F.col("changed_at").alias("valid_from"),
        F.lit(1).alias("__src"),
        "change_id",
        is_delete.alias("deleted"),
        *[F.when(is_delete, F.lit(None)).otherwise(F.col(c)).alias(c) for c in HISTORY_VALUE_COLUMNS],
    )
    return originals.unionByName(events)


def review_history(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every review with ``valid_from``/``valid_to`` and a version number."""
    numbered = number_within_key(review_versions(reviews, changes), "review_id", VERSION_ORDER, "valid_from")
    return numbered.select(
        "review_id",
        F.col("__seq").cast("int").alias("version"),
        "valid_from",
        F.col("__next").alias("valid_to"),
        "deleted",
        "change_id",
        *HISTORY_VALUE_COLUMNS,
    )


def number_within_key(df: DataFrame, key: str, order: list[str], next_of: str) -> DataFrame:
    """Add ``__seq`` (1, 2, ... per ``key`` in ``order``) and ``__next`` (``next_of`` of the following row).

    A window partitioned by ``key`` alone would put every row of a hot key
    into one task.  Instead the rows are range-partitioned on
    ``(key, order)`` -- a hot key's rows are split over several
    partitions -- and numbered per (partition, key) piece.  A small table
    with one row per piece (its row count and first ``next_of`` value) gives
    each piece its offset and the value that follows its last row.  ``order``
    must be unique within a key.

    The piece assignment is checkpointed (to ``spark.checkpoint.dir``) before
    it is used twice: range boundaries come from sampling, so two
    evaluations of the partitioning could cut keys differently.
    """
    pieces = df.repartitionByRange(key, *order).withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    w = Window.partitionBy("__pid", key).orderBy(*order)
    local = pieces.withColumn("__rn", F.row_number().over(w)).withColumn("__lead", F.lead(next_of).over(w))
    summary = local.groupBy("__pid", key).agg(
        F.count(F.lit(1)).alias("__cnt"),
        F.min_by(F.col(next_of), F.struct(*order)).alias("__first"),
    )
    wk = Window.partitionBy(key).orderBy("__pid")
    summary = summary.select(
        "__pid",
        key,
        F.coalesce(F.sum("__cnt").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lead("__first").over(wk).alias("__next_piece"),
    )
    out = local.join(summary, ["__pid", key])
    return out.withColumn("__seq", F.col("__offset") + F.col("__rn")).withColumn(
        "__next", F.coalesce(F.col("__lead"), F.col("__next_piece"))
    ).drop("__pid", "__rn", "__lead", "__offset", "__next_piece")


def reviews_as_of(reviews: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The live, non-deleted version of each review at ``as_of``.

    Later versions are left out first.  The last of the others is the live one, and their number is its version.
    """
    versions = review_versions(reviews, changes)
    ts = F.lit(as_of).cast(versions.schema["valid_from"].dataType)
    last = F.max_by(F.struct("valid_from", "deleted", *HISTORY_VALUE_COLUMNS), F.struct(*VERSION_ORDER))
    live = (
        versions.where(F.col("valid_from").isNull() | (F.col("valid_from") <= ts))
        .groupBy("review_id")
        .agg(F.count("*").cast("int").alias("version"), last.alias("last"))
    )
    return live.where("last.valid_from is not null and not last.deleted").select(
        "review_id", "version", *[F.col(f"last.{c}").alias(c) for c in HISTORY_VALUE_COLUMNS]
    )
