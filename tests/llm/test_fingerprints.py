"""Fingerprints against exact shingle sets."""

import random

from corpus_rows import odd_documents, sentence
from pyspark.sql import functions as F

from sentimill.llm.fingerprints import as_text, containment, fingerprints, jaccard, merged, with_next, with_sketch


def test_likeness_estimates(spark):
    rng = random.Random(13)
    a, b = sentence(rng, 3000), sentence(rng, 3000)
    rows = [("same", a, a), ("half", a, a[: len(a) // 2]), ("none", a, b), ("short", "a b c d e f", "a b c d e g"), ("empty", "", " ")]
    df = with_sketch(with_sketch(spark.createDataFrame(rows, "name string, x string, y string"), "s", "x"), "t", "y")
    s, t = F.col("s"), F.col("t")
    union = with_sketch(df.withColumn("both", F.concat_ws(" | ", "x", "y")), "u", "both")
    got = {r[0]: r[1:] for r in df.select("name", jaccard(s, t), containment(t, s), as_text(s) == as_text(t)).collect()}
    assert got["same"] == (1.0, 1.0, True) and got["empty"] == (1.0, 1.0, True)
    assert got["none"][0] == 0 and abs(got["half"][0] - 0.5) < 0.15 and got["half"][1] > 0.95
    assert abs(got["short"][0] - 1 / 3) < 1e-9
    together = union.where("name = 'none'").select(jaccard(merged(s, t), F.col("u"))).first()[0]
    assert together > 0.9


def test_next_document_by_key_with_wrap_around(spark):
    rng = random.Random(17)
    keys = rng.sample(range(10_000), 500)
    df = spark.createDataFrame([(k, str(k)) for k in keys], "doc_id long, text string").repartition(5)
    order = sorted(keys)
    want = dict(zip(order, map(str, order[1:] + order[:1])))
    assert {r["doc_id"]: r["next"]["text"] for r in with_next(df, "doc_id", "next", "text").collect()} == want
    assert with_next(df.limit(1), "doc_id", "next", "text").count() == 1
    assert with_next(df.limit(0), "doc_id", "next", "text").count() == 0


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert with_next(fingerprints(docs), "doc_id", "next", "text", "sketch").count() == docs.count()
