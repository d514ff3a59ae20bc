"""Spark's own CSV reader for review exports.

``read_reviews_csv`` reads CSV files with a header, inferred column types
and ``DROPMALFORMED`` mode, without quote escaping or multi-line records
(Spark's defaults, so every line is one record and files split freely),
and keeps ``Text`` and ``Score``.  Column pruning inside the CSV parser is
switched off so that the set of dropped records does not depend on which
columns are selected.  Pass ``schema`` to skip the inference pass, and
``options`` for anything else the reader accepts (``escape``,
``multiLine``, ...).

``csv_file_lines`` reads the files' physical lines instead, numbered as
``csv_records`` takes them.  Files still split freely there, although a quoted
record may run over several lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_reviews_csv(
    spark: SparkSession,
    path: str,
    schema=None,
    mode: str = "DROPMALFORMED",
    columns: tuple[str, ...] = ("Text", "Score"),
    **options,
) -> DataFrame:
    """Read review CSV files; see the module notes for the defaults."""
    reader = spark.read.option("header", True).option("mode", mode).option("columnPruning", False)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def csv_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of all text files at ``path``; lines end in LF or CRLF.

    Every split of a file is read by one task, in order.  Its lines are numbered from the
    number of lines in the file's earlier splits, so no file has to fit into a task.  The
    lines are checkpointed first: their numbers then come from one reading.
    """
    meta = F.col("_metadata")
    rows = spark.read.text(path, lineSep="\n").select(
        meta["file_path"].alias("file_name"),
        meta["file_block_start"].alias("start"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    rows = rows.checkpoint()
    splits = rows.groupBy("file_name", "start").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    number = (F.col("row") - F.col("first") + F.col("before") + 1).cast("int")
    return rows.join(splits, ["file_name", "start"]).select("file_name", number.alias("line_no"), "line")


def select_reviews(df: DataFrame, id_col: str | None = "Id", text_col: str = "Text", score_col: str = "Score") -> DataFrame:
    """Keep the review id, text and score under the names later stages use.

    ``review_id, text, score``; without an id column the id is left out.
    """
    cols = [F.col(text_col).alias("text"), F.col(score_col).alias("score")]
    if id_col:
        cols.insert(0, F.col(id_col).cast("bigint").alias("review_id"))
    return df.select(*cols)
