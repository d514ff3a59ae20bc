"""Daily review counts that keep what arrives too late in a side table.

A day of writing closes once the watermark has passed its end.  The watermark
moves once a day of arrival: it is the latest writing time among all reviews that
arrived on earlier days, less an allowed delay.  Unlike a watermark that
moves with each micro-batch, it doesn't depend on how the stream is cut, as long as
reviews come in the order of ``received_at``.

Each micro-batch appends to three logs under one folder:

* ``days``: the latest writing time of each day of arrival;
* ``late``: reviews of closed days, with the watermark that closed them;
* ``counts``: the other dated reviews by day of writing and label.

A micro-batch that is run again after a stop appends the same rows with the same
``epoch``, and readers take equal rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.operators.reviews import label_reviews
from sentimill.streaming.jobs import dedupe_reviews, utc_instant

DELAY_HOURS = 48


def utc_day(reviews: DataFrame, name: str) -> Column:
    """The UTC date of a time column, whatever the session's time zone."""
    instant = utc_instant(F.col(name), reviews.schema[name].dataType)
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def latest_by_day(reviews: DataFrame) -> DataFrame:
    """``arrived, latest``: the latest writing time among each day's arrivals.

    A writing time after the arrival is wrong and doesn't count.
    """
    written = F.when(F.col("review_time") <= F.col("received_at"), F.col("review_time"))
    days = reviews.where(F.col("received_at").isNotNull()).groupBy(utc_day(reviews, "received_at").alias("arrived"))
    return days.agg(F.max(written).alias("latest"))


def watermarks(days: DataFrame, delay_hours: int = DELAY_HOURS) -> DataFrame:
    """``arrived, watermark`` from the log of days; one row a day, so one task can order them."""
    earlier = Window.orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)
    latest = days.groupBy("arrived").agg(F.max("latest").alias("latest")).withColumn("before", F.max("latest").over(earlier))
    return latest.select("arrived", (F.col("before") - F.expr(f"interval {delay_hours} hours")).alias("watermark"))


def count_and_audit(stream: DataFrame, out: str, checkpoint: str, delay_hours: int = DELAY_HOURS) -> None:
    """Run the stream over all that has arrived; call again with the same folders to go on."""

    def write_batch(batch: DataFrame, epoch: int) -> None:
        def append(rows: DataFrame, log: str) -> None:
            rows.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("append").parquet(f"{out}/{log}")

        batch = batch.persist()
        try:
            append(latest_by_day(batch), "days")
            marks = watermarks(batch.sparkSession.read.parquet(f"{out}/days"), delay_hours)
            placed = batch.withColumn("arrived", utc_day(batch, "received_at")).join(marks, "arrived", "left")
            # The next midnight is at or before the watermark if the watermark lies on a later day.
            placed = placed.withColumn("closed", F.coalesce(utc_day(placed, "review_time") < utc_day(placed, "watermark"), F.lit(False)))
            append(placed.where("closed").select(*batch.columns, "watermark"), "late")
            counted = label_reviews(placed.where("not closed and review_time is not null"))
            append(counted.groupBy(utc_day(placed, "review_time").alias("day"), "label").agg(F.count("*").alias("n")), "counts")
        finally:
            batch.unpersist()

    writer = dedupe_reviews(stream).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_late(spark: SparkSession, out: str) -> DataFrame:
    """The side table: each late review once, with the watermark that closed its day."""
    return spark.read.parquet(f"{out}/late").distinct().drop("epoch")


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """``day, label, n``: reviews that came in time."""
    return spark.read.parquet(f"{out}/counts").distinct().groupBy("day", "label").agg(F.sum("n").alias("n"))
