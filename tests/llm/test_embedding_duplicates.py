"""Links between vectors equal those found by comparing all pairs, but for a few at the threshold."""

import math
import random

import numpy as np
import pytest

from sentimill.llm import embedding_duplicates as E


def brute_force(rows, least=0.98):
    """``(key, links, component)`` of each row from all cosines."""
    width = max(len(v) for _, v, _ in rows if v is not None)
    usable = [k for k, (key, v, label) in enumerate(rows) if None not in (key, v, label) and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    vectors = np.array([rows[k][1] + [0.0] * (width - len(rows[k][1])) for k in usable])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.array([rows[k][2] for k in usable])
    near = (vectors @ vectors.T >= least) & (labels[:, None] == labels)
    group = np.array([rows[k][0] for k in usable])
    while True:
        lowest = np.where(near, group, group.max()).min(axis=1)
        if (lowest == group).all():
            break
        group = lowest
    found = {k: (int(near[i].sum()) - 1, int(group[i])) for i, k in enumerate(usable)}
    return sorted(((key, *found.get(k, (0, key))) for k, (key, _, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("block", [2048, 64])
def test_same_groups_as_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(E, "BLOCK", block)
    rng = random.Random(4)

    def near(vector, by):
        return [x + by * rng.gauss(0, 1) for x in vector]

    centres = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(150)]
    # A third of all rows are near-copies of one vector, others are exact or scaled copies.
    rows = [(k, near(centres[0], 0.03), 1) for k in range(400)]
    rows += [(400 + k, near(rng.choice(centres), 0.05), k % 2) for k in range(600)]
    rows += [(1000 + k, centres[7], 1) for k in range(150)] + [(1150 + k, [2 * x for x in centres[7]], 1) for k in range(50)]
    odd = [[0.0] * 32, centres[3][:20], [], None, [None] * 32, [math.nan] * 32, [math.inf] * 32]
    rows += [(2000 + k, vector, 1) for k, vector in enumerate(odd)] + [(3000, centres[7], None), (None, centres[7], 1)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, kept string").repartition(3)
    found = E.similar_vectors(table).collect()
    assert all(row["kept"] == (row["component_id"] == row["vec_id"]) for row in found if row["vec_id"] is not None)
    assert sorted((tuple(row)[:3] for row in found), key=str) == brute_force(rows)
    # Repeated rows count each other.
    twice = E.similar_vectors(table.where("vec_id < 3").union(table.where("vec_id < 3"))).collect()
    assert [row["n_links"] for row in twice] == [5] * 6 and sum(row["kept"] for row in twice) == 2
    assert E.similar_vectors(table.limit(0)).count() == 0


def test_recall_near_the_threshold(spark):
    rng = np.random.default_rng(6)
    first = E.unit(rng.normal(size=(1500, 64)))
    aside = rng.normal(size=first.shape)
    aside = E.unit(aside - (aside * first).sum(axis=1)[:, None] * first)
    second = 0.981 * first + math.sqrt(1 - 0.981**2) * aside
    rows = [(2 * k + side, v.tolist(), 1) for k, pair in enumerate(zip(first, second)) for side, v in enumerate(pair)]
    found = E.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("not kept and component_id = vec_id - 1 and n_links = 1").count() >= 0.98 * len(first)
    assert found.where("component_id div 2 != vec_id div 2").isEmpty()
