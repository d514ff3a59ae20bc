"""Moments at which a product's ratings changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Strength that only one in a hundred products without any change exceeds.
SIGNIFICANT = 1.63
LEAST_REVIEWS = 20


def rating_shifts(reviews: DataFrame) -> DataFrame:
    """Per product, the point in time that best parts its ratings into two levels.

    ``reviews`` has ``product_id, review_id, review_time, score`` without nulls.  A product's scores
    are added up in the order of time.  Without a change the sum grows evenly; the shift lies where it
    is farthest from that, the first such place if there are several.  The distance is compared in
    whole numbers, so rounding never decides.

    A product's reviews are sorted across tasks.  Each task adds up its own part, and a small table
    with one row per task and product gives what came before.
    """
    order = ["review_time", "review_id"]
    # Range boundaries come from sampling, so the parts are fixed before they are used.
    parts = reviews.repartitionByRange("product_id", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("part", "product_id").orderBy(*order)
    rows = parts.withColumns({"k": F.row_number().over(within), "sum": F.sum("score").over(within.rowsBetween(Window.unboundedPreceding, 0)), "next": F.lead("review_time").over(within)})
    pieces = parts.groupBy("part", "product_id").agg(
        F.count("*").alias("rows"), F.sum("score").alias("scores"), F.sum(F.col("score") * F.col("score")).alias("squares"), F.min("review_time").alias("first")
    )
    product = Window.partitionBy("product_id")
    earlier = product.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "part",
        "product_id",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("rows", "scores")],
        F.lead("first").over(product.orderBy("part")).alias("first_after"),
        *[F.sum(c).over(product).alias(name) for c, name in (("rows", "n"), ("scores", "total"), ("squares", "squares"))],
    ).where(F.col("n") >= LEAST_REVIEWS)
    k, before = F.col("k") + F.col("rows_before"), F.col("sum") + F.col("scores_before")
    placed = rows.join(pieces, ["part", "product_id"]).select(
        "product_id", "n", "total", "squares", k.alias("k"), before.alias("before"), F.coalesce("next", "first_after").alias("shifted_at")
    )
    # n times the distance between the sum and what an even growth would give.
    distance = F.abs(F.col("n") * F.col("before") - F.col("k") * F.col("total"))
    best = F.max_by(F.struct("k", "before", "shifted_at", distance.alias("distance")), F.struct(distance, -F.col("k"))).alias("best")
    found = placed.where(F.col("k") < F.col("n")).groupBy("product_id", "n", "total", "squares").agg(best).select("*", "best.*")
    spread = F.sqrt((F.col("n") * F.col("squares") - F.col("total") * F.col("total")).cast("double"))
    changes = F.col("distance") > 0
    strength = F.when(changes, F.col("distance") / (spread * F.sqrt("n"))).otherwise(0.0)
    return found.select(
        "product_id",
        F.col("n").alias("reviews"),
        F.when(changes, F.col("shifted_at")).alias("shifted_at"),
        F.when(changes, F.col("before") / F.col("k")).alias("mean_before"),
        F.when(changes, (F.col("total") - F.col("before")) / (F.col("n") - F.col("k"))).alias("mean_after"),
        strength.alias("strength"),
        (strength > SIGNIFICANT).alias("significant"),
    )
