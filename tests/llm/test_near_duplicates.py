"""Near-duplicate groups against a comparison of all pairs."""

import random

from corpus_rows import odd_documents, sentence

from sentimill.llm import near_duplicates as module
from sentimill.llm.near_duplicates import REGISTERS, components, likely, near_duplicates


def groups(texts, size, percent=80):
    """Smallest reachable document and set size by comparing every pair."""

    def shingles(text):
        w = (text or "").split()
        k = min(size, len(w))
        return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set()

    sets, root = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in texts}


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = sentence(rng, rng.choice([4, 30, 200])).split()
        for edits in (0, 0, 1, 3, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
    docs = odd_documents(spark, texts)
    rows = {k: t for k, t in docs.select("doc_id", "text").collect() if k is not None}
    for size in (2, 5):
        found = near_duplicates(docs, size=size).collect()
        assert len(found) == docs.count()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == groups(rows, size)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found if r["doc_id"] is not None)
        assert [(r["component_id"], r["kept"]) for r in found if r["doc_id"] is None] == [(None, True)]


def test_estimate_keeps_links_at_the_threshold(spark):
    # At a similarity of 0.8, fewer than 45 equal registers come once in millions of pairs.
    sketches = [(equal, [1] * equal + [2] * (REGISTERS - equal)) for equal in (30, 45, 52, 64)] + [(REGISTERS, [1] * REGISTERS)]
    classes = spark.createDataFrame(sketches, "doc long, registers array<int>")
    pairs = classes.selectExpr("doc a", f"{REGISTERS}L b").where("a < b")
    assert {r["a"] for r in likely(pairs, classes, 80).collect()} == {45, 52, 64}


def test_search_goes_on_if_the_first_landmarks_meet_nothing(spark, monkeypatch):
    pairs = module.candidate_pairs
    monkeypatch.setattr(module, "candidate_pairs", lambda members: pairs(members).where("false"))
    text = sentence(random.Random(9), 200)
    docs = spark.createDataFrame([(1, text), (2, f"{text} end"), (3, "other words")], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3}


def test_crowded_group_is_searched_completely(spark, monkeypatch):
    # Most pairs of these texts share a bucket but are only 0.5 to 0.8 similar; few links hold the groups together.
    monkeypatch.setattr(module, "BLOCK", 60)
    rng = random.Random(11)
    base = sentence(rng, 150).split()
    texts = {}
    for k in range(260):
        copy = list(base)
        for _ in range(rng.choice((2, 8, 9, 10, 11, 14))):
            copy[rng.randrange(len(copy))] = sentence(rng, 1)
        texts[k] = " ".join(copy)
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size=2).collect()
    want = groups(texts, 2)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want
    assert len({component for _, component in want.values()}) > 20


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r["doc"]: r["component"] for r in components(links).collect()} == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_empty_table(spark):
    assert near_duplicates(odd_documents(spark).limit(0)).count() == 0
