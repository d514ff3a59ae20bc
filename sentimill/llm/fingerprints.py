"""Document fingerprints: threshold-scaled sketches of word shingles.

Every shingle hash below a fixed fraction of the hash range is kept, so a
sketch grows with its document and two sketches of very unequal documents
can still be compared: both hold all their hashes below the same threshold.
The union of two sketches is the sketch of both documents together.

Short documents have few hashes below the threshold, so the smallest
``LEAST`` ones are always kept.  Each sketch states up to which hash it is
complete, and two sketches are compared up to the smaller of these bounds.

All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.sources.tables import read_table

SHINGLE = 5
FRACTION = 1 / 32
LEAST = 64
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def with_sketch(df: DataFrame, out: str, text: str) -> DataFrame:
    """Add ``out``: ``bound`` and the sorted ``hashes`` up to it of a text's shingles.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words, hashes = f"_{out}_words", f"_{out}_hashes"
    limit = LOWEST + int(FRACTION * (1 << 64))
    df = df.withColumn(words, F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " "))
    last = F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1))
    shingles = F.transform(F.sequence(F.lit(1), last), lambda at: F.xxhash64(F.slice(words, at, SHINGLE)))
    df = df.withColumn(
        hashes, F.when(F.col(words) == F.array(F.lit("")), F.array().cast("array<long>")).otherwise(F.array_sort(F.array_distinct(shingles)))
    )
    below = F.size(F.filter(hashes, lambda h: h <= limit))
    kept = F.slice(hashes, 1, F.greatest(below, F.lit(LEAST)))
    bound = F.when(F.size(hashes) <= LEAST, F.lit(HIGHEST)).when(below >= LEAST, F.lit(limit)).otherwise(F.get(hashes, F.lit(LEAST - 1)))
    return df.withColumn(out, F.struct(bound.alias("bound"), kept.alias("hashes"))).drop(words, hashes)


def merged(a: Column, b: Column) -> Column:
    """The sketch of two documents together."""
    bound = F.least(a["bound"], b["bound"])
    hashes = F.filter(F.array_sort(F.array_union(a["hashes"], b["hashes"])), lambda h: h <= bound)
    return F.struct(bound.alias("bound"), hashes.alias("hashes"))


def _compared(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Numbers of hashes that two sketches share, and of each, up to their common bound."""
    bound = F.least(a["bound"], b["bound"])
    size = lambda hashes: F.size(F.filter(hashes, lambda h: h <= bound))
    return size(F.array_intersect(a["hashes"], b["hashes"])), size(a["hashes"]), size(b["hashes"])


def jaccard(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of both documents; 1 for two without words."""
    common, m, n = _compared(a, b)
    return F.when(m + n == 0, (F.size(a["hashes"]) == F.size(b["hashes"])).cast("double")).otherwise(common / (m + n - common))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first document's shingles that the second has too; 1 if it has none."""
    common, m, _ = _compared(a, b)
    return F.when(m == 0, (F.size(a["hashes"]) == 0).cast("double")).otherwise(common / m)


def as_text(sketch: Column) -> Column:
    """A sketch as a string: its bound, then its hashes, in hexadecimal."""
    return F.concat(F.hex(sketch["bound"]), F.lit(":"), F.array_join(F.transform(sketch["hashes"], F.hex), ","))


def with_next(df: DataFrame, key: str, out: str, *columns: str) -> DataFrame:
    """Add struct ``out``: ``columns`` of the row with the next larger ``key``; the last row gets the first's.

    Rows are dealt into ranges of the key that hold about as many rows each.
    The first row of a range is also sent to the range before it, so each
    range finds its neighbours alone and rows move once.  Ties of ``key`` are
    ordered by ``columns``; null keys count as the smallest.
    """
    spark = df.sparkSession
    order = F.coalesce(F.col(key).cast("long"), F.lit(LOWEST))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.select(order.alias("k")).agg(
        F.min("k"), F.percentile_approx("k", [i / ranges for i in range(1, ranges)], 20 * ranges)
    ).first()
    first = sorted({cuts[0], *(cuts[1] or [])}) if cuts[0] is not None else [0]
    starts = F.split(F.lit(",".join(map(str, first))), ",").cast("array<long>")
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(first).bit_length()))))
    # Binary search for the last range that starts at or before the key.
    place = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step) <= F.col("_order"), at + step).otherwise(at)
    )
    rows = df.withColumn("_order", order).withColumn("_range", place)
    before = F.pmod(F.col("_range") - 1, F.lit(len(first)))
    own = F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest"))
    copy = F.struct(before.alias("at"), F.lit(True).alias("guest"))
    rows = rows.withColumn("_place", F.explode(F.when(F.get(starts, F.col("_range")) == F.col("_order"), F.array(own, copy)).otherwise(F.array(own))))
    along = Window.partitionBy("_place.at").orderBy("_place.guest", "_order", *columns)
    return rows.withColumn(out, F.lead(F.struct(*columns)).over(along)).where(~F.col("_place.guest")).drop("_order", "_range", "_place")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, text, sketch`` of every text; a null text counts as empty.

    Every input row gives one output row, repeated rows and rows with a null
    key included.  Other columns of ``docs`` are left out.
    """
    return with_sketch(docs.select(F.col(key).alias(key), F.coalesce(F.col(text), F.lit("")).alias("text")), "sketch", "text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited copy and with the next document.

    The edited copy has its last quarter replaced by the beginning of the next document.
    """
    df = with_next(fingerprints(read_table(spark, tables_dir, "documents")), "doc_id", "next", "text", "sketch")
    df = df.withColumn("n_chars", F.length("text"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    df = df.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars") - quarter), F.substring("next.text", F.lit(1), quarter)))
    df = with_sketch(df, "edited_sketch", "edited")
    own, edited, following = F.col("sketch"), F.col("edited_sketch"), F.col("next.sketch")
    return df.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(own).alias("fingerprint"),
        as_text(edited).alias("edited_fingerprint"),
        jaccard(own, edited).alias("near_edited"),
        jaccard(own, following).alias("near_next"),
        containment(own, following).alias("contained_in_next"),
    )
