"""Hard negatives equal those of a search over all scores."""

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from sentimill.llm import hard_negatives as H


def brute_force(rows, is_anchor):
    """All triples by comparing each anchor with every row, in whole numbers."""
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    rows = [(key, [math.floor(256 * x) for x in vector], label) for key, vector, label, *_ in rows]
    anchors = {}
    for key, vector, label in rows:
        if is_anchor(key):
            anchors[key] = min(anchors.get(key, (label, vector)), (label, vector))
    out = []
    for anchor, (label, vector) in anchors.items():
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), key, own == label) for key, other, own in rows if key != anchor)
        for minus, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and 80 * -minus <= 100 * -s[0] <= 100 * -minus][:5]
            out += [(anchor, positive, rank + 1, key, -minus, -score) for rank, (score, key, _) in enumerate(fits)]
    return sorted(out)


def test_same_triples_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK", 16)
    monkeypatch.setattr(H, "ANCHORS", 20)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = []
    for k in range(900):
        size = rng.choice((0.1, 1, 3))
        rows.append((k, [float(np.float32(size * (x + rng.gauss(0, 0.2)))) for x in rng.choice(centres)], k % 3, "x"))
    # Ties, repeated rows, and rows that are zero, short, empty, incomplete or without label or key.
    rows += [(1000 + k, rows[10][1], k % 2, "x") for k in range(60)] + rows[:25]
    odd = [[0.0] * 8, [1.0, 2.0], [], None, [None] * 8, [math.nan] * 8, [math.inf] * 8]
    rows += [(2000 + 7 * k, vector, k % 3, "x") for k, vector in enumerate(odd)] + [(3000, centres[0], None, "x"), (None, centres[0], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score string").repartition(3)
    found = H.hard_negatives(table, F.col("vec_id") % 7 == 0)
    want = brute_force([tuple(r) for r in table.collect()], lambda key: key % 7 == 0)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 500
    assert H.hard_negatives(table.limit(0), F.lit(True)).count() == H.hard_negatives(table, F.lit(False)).count() == 0


def test_bounds_hold_and_exclude_rows():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6)) * rng.choice([1, 30, 500], (400, 1))
    norms = np.linalg.norm(vectors, axis=1)
    angles = np.arccos((vectors @ H.reference_directions(6) / norms[:, None]).clip(-1, 1))
    order = np.argsort(angles.argmin(axis=1))
    anchors = {"norm": norms, "angles": angles}
    narrower = 0
    for start in range(0, 400, 10):
        part = order[start : start + 10]
        low, high = H.score_bounds(anchors, norms[part], angles[part])
        scores = vectors @ vectors[part].T
        assert (low <= scores.min(axis=1)).all() and (high >= scores.max(axis=1)).all()
        narrower += (high < norms * norms[part].max() * 0.9).sum()
    assert narrower > 1000


def test_given_embeddings(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    moved = [(key, vector, (label + 1) % 10 if key % 7 == 0 else label) for key, vector, label in rows]
    assert sorted(map(tuple, H.embedding_hard_negatives(spark, tables).collect())) == brute_force(moved, lambda key: key % 100 == 0)
