"""Shifts in products' ratings."""

import datetime as dt
import random

from sentimill.operators.shifts import rating_shifts


def test_planted_shifts_are_found_and_none_in_shuffled_scores(spark):
    rng = random.Random(6)
    start, rows = dt.datetime(2010, 1, 1), []
    for product in range(60):
        # One product has most reviews; even ones drop by two stars halfway, odd ones only vary.
        size = 4000 if product == 0 else 60
        scores = [rng.choice((4, 5)) - (2 if k >= size // 2 else 0) for k in range(size)]
        if product % 2:
            rng.shuffle(scores)
        rows += [(f"P{product}", product * 10_000 + k, start + dt.timedelta(hours=k), s) for k, s in enumerate(scores)]
    rows += [("same", 900_000 + k, start, 3) for k in range(25)] + [("few", 910_000 + k, start, 1 + k % 5) for k in range(19)]
    rng.shuffle(rows)
    reviews = spark.createDataFrame(rows, "product_id string, review_id long, review_time timestamp, score int").repartition(6)
    found = {row["product_id"]: row for row in rating_shifts(reviews).collect()}
    assert len(found) == 61 and "few" not in found
    for product in range(0, 60, 2):
        row, half = found[f"P{product}"], 2000 if product == 0 else 30
        assert row["significant"] and row["shifted_at"] == start + dt.timedelta(hours=half) and row["mean_before"] > row["mean_after"] + 1
    assert sum(found[f"P{product}"]["significant"] for product in range(1, 60, 2)) <= 2
    assert found["same"]["strength"] == 0 and found["same"]["shifted_at"] is None and not found["same"]["significant"]
