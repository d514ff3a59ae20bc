"""The side table of late reviews: against reference SQL, cut into batches and restarted."""

import os
import shutil
import uuid

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import data_dir, diff, duck, duck_rows, spark_rows
from sentimill.plans import stream_jobs
from sentimill.plans.reference_sql import reference_sql
from sentimill.streaming import late_reviews


def test_late_reviews_do_not_depend_on_batches(spark, scratch_dir):
    tables = data_dir("sf0.01")
    expected = duck_rows(duck(tables), reference_sql("late_reviews"))
    assert len(expected) > 0
    assert diff(spark_rows(stream_jobs.stream_late_review_audit(spark, tables)), expected) == ""

    base = os.path.join(scratch_dir, f"late-{uuid.uuid4().hex}")
    os.makedirs(f"{base}/source")
    table = pq.read_table(f"{tables}/food_reviews.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    size = -(-table.num_rows // 3)
    for part in range(3):
        pq.write_table(table.slice(part * size, size), f"{base}/source/food_reviews-{part}.parquet")
        stream_jobs.run_late_review_audit(spark, f"{base}/source", f"{base}/logs", f"{base}/checkpoint")
    late = late_reviews.read_late(spark, f"{base}/logs")
    assert diff(spark_rows(late), expected) == ""

    # Each dated review is either late or counted.
    dated = spark.read.parquet(f"{tables}/food_reviews.parquet").where("review_time is not null").select("review_id").distinct().count()
    assert late_reviews.read_counts(spark, f"{base}/logs").agg(F.sum("n")).first()[0] + len(expected) == dated

    # Logs written twice, as after a stop in the middle of a batch, change nothing.
    for log in ("late", "counts"):
        for name in [n for n in os.listdir(f"{base}/logs/{log}") if n.startswith("part-")]:
            shutil.copy(f"{base}/logs/{log}/{name}", f"{base}/logs/{log}/again-{name}")
    assert late_reviews.read_late(spark, f"{base}/logs").count() == len(expected)
