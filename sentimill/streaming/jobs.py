"""Structured Streaming jobs over arriving review records and change events.

Sources are folders of Parquet files read with ``readStream`` (a file
pattern picks the table's files); every job checkpoints to a folder the
caller names, so it can be stopped at any point and restarted without loss
or double counting.

Sinks are exactly-once in one of two ways:

* append-only results (de-duplicated records, canonical rows, scores) go to
  the Parquet file sink, whose commit log records which files belong to
  which micro-batch;
* running aggregates and per-key winners run in ``update`` mode and each
  micro-batch appends the keys it changed, tagged with its batch id, to a
  log.  Readers resolve the log per key with an idempotent rule (counts
  only grow, so the current count is the maximum; change winners are
  resolved by their ``(changed_at, change_id)`` order), so a replayed or
  interrupted micro-batch changes nothing and nothing is ever deleted.

State for "seen review ids" and for counts lives in the state store; with a
large key space, configure the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sentimill.operators import history as H
from sentimill.operators import phrases as P
from sentimill.operators import reviews as R
from sentimill.operators.classify import score
from sentimill.operators.features import classifier_terms
from sentimill.operators.normalize import add_filtered, add_stems
from sentimill.session import ship_package


def stream_table(
    spark: SparkSession, folder: str, pattern: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a table: the Parquet files matching ``pattern`` in ``folder``.

    If ``folder`` holds the table as a folder of part files (the pattern
    without its ``*``), these are streamed.  The schema is taken from the
    files already there (footers only).
    """
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern.replace('*', '')}")
    store = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(table) and store.getFileStatus(table).isDirectory():
        folder, pattern = str(table), "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def to_parquet(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append a stream to a Parquet folder, exactly once."""
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


def to_epoch_log(stream: DataFrame, log: str, checkpoint: str, available_now: bool = True):
    """Append each micro-batch's updated rows, tagged with the batch id, to a log folder.

    A replayed micro-batch appends the same rows again; readers resolve
    the log per key with an order-insensitive, idempotent rule, so repeats
    (and rows of an interrupted attempt) change nothing.
    """

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("append").parquet(log)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All rows of an epoch log (empty when nothing has been written yet)."""
    try:
        return spark.read.parquet(log)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", epoch bigint")


# ---- record streams --------------------------------------------------------

def dedupe_reviews(stream: DataFrame) -> DataFrame:
    """Drop redelivered review records; every seen id stays in state."""
    return stream.dropDuplicates(["review_id"])


def canonical_stream(stream: DataFrame) -> DataFrame:
    """Parsed, labelled, de-duplicated review rows (the canonical table's columns)."""
    return R.label_reviews(dedupe_reviews(stream)).select(*R.CANONICAL_COLUMNS)


def label_count_stream(stream: DataFrame) -> DataFrame:
    """Running reviews per label over newly seen reviews."""
    reviews = R.label_reviews(dedupe_reviews(stream.select("review_id", "score")))
    return reviews.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def read_label_counts(spark: SparkSession, log: str) -> DataFrame:
    """Current label counts from a count log."""
    rows = read_log(spark, log, "label int, n bigint")
    return rows.groupBy("label").agg(F.max("n").alias("n"))


def positive_phrase_count_stream(stream: DataFrame, profile: str = "strict") -> DataFrame:
    """Running phrase counts of newly seen positive reviews."""
    reviews = R.label_reviews(dedupe_reviews(stream.select("review_id", "score", "text")))
    occ = P.phrase_occurrences(add_filtered(reviews.where(F.col("label") == 1)), profile)
    return P.phrase_counts(occ)


def read_phrase_counts(spark: SparkSession, log: str) -> DataFrame:
    """Current phrase counts from a count log."""
    rows = read_log(spark, log, "phrase string, n bigint")
    return rows.groupBy("phrase").agg(F.max("n").alias("n"))


def windowed_label_count_stream(stream: DataFrame, delay: str = "3 days", window: str = "1 day") -> DataFrame:
    """Daily (UTC) positive/negative counts by writing time; records later than the watermark are dropped."""
    events = stream.select("review_id", "score", "review_time").where(F.col("review_time").isNotNull())
    events = events.withColumn("review_time", utc_instant(F.col("review_time"), stream.schema["review_time"].dataType))
    events = events.withWatermark("review_time", delay).dropDuplicatesWithinWatermark(["review_id"])
    labelled = R.label_reviews(events)
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    return labelled.groupBy(F.window("review_time", window).alias("w")).agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("long").alias("negatives"),
    ).select(day.alias("day"), "positives", "negatives")


def utc_instant(ts, data_type):
    """A wall-clock (``timestamp_ntz``) UTC time as an instant, independent of the session time zone."""
    if isinstance(data_type, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))
    return ts


def read_windowed_counts(spark: SparkSession, log: str) -> DataFrame:
    """Current daily counts from a count log."""
    rows = read_log(spark, log, "day date, positives bigint, negatives bigint")
    return rows.groupBy("day").agg(F.max("positives").alias("positives"), F.max("negatives").alias("negatives"))


def score_stream(stream: DataFrame, model: PipelineModel) -> DataFrame:
    """Score each newly seen review once with a fitted pipeline (not refitted)."""
    ship_package(stream.sparkSession)
    reviews = R.label_reviews(dedupe_reviews(stream.select("review_id", "score", "text")))
    stemmed = add_stems(add_filtered(reviews))
    feats = stemmed.select("review_id", F.col("label").cast("double").alias("label"), classifier_terms().alias("terms"))
    return score(model, feats, keep=("review_id",))


# ---- change-feed stream -----------------------------------------------------

def change_winner_stream(changes: DataFrame) -> DataFrame:
    """Running winning change per review; repeats and out-of-order events cannot displace a newer one."""
    return H.latest_changes(changes).select("review_id", "op", "changed_at", "change_id", *H.RECORD_COLUMNS)


def read_merged_table(spark: SparkSession, base: DataFrame, log: str, changes_schema) -> DataFrame:
    """The review table: ``base`` with every logged winning change applied."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in changes_schema.fields)
    winners = read_log(spark, log, schema).drop("epoch")
    return H.merge_changes(base, winners)

