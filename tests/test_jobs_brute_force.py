"""Jobs without reference SQL, checked against brute-force Python or MLlib recomputations."""

from collections import Counter

import numpy as np
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from compare import data_dir
from sentimill.functions.stemmer import stem
from sentimill.plans import phrase_reports, text_features


def test_normalized_reviews_match_ml_transformers_and_stemmer(spark):
    tables = data_dir("sf0.01")
    norm = text_features.normalized_reviews(spark, tables)
    raw = spark.read.parquet(f"{tables}/food_reviews.parquet").select(
        "review_id", F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    ml = StopWordsRemover(inputCol="t", outputCol="f").transform(Tokenizer(inputCol="text", outputCol="t").transform(raw))
    joined = norm.join(ml.select("review_id", "t", "f"), "review_id")
    assert joined.count() == raw.count() == norm.count()
    assert joined.where((F.col("tokens") != F.col("t")) | (F.col("filtered") != F.col("f"))).count() == 0
    for r in norm.select("filtered", "stems").collect():
        assert r.stems == [stem(t) for t in r.filtered]


def test_stem_vocabulary_counts(spark):
    tables = data_dir("sf0.01")
    vocab = {r.term: r for r in text_features.stem_vocabulary_job(spark, tables).collect()}
    occurrences, reviews = Counter(), Counter()
    for r in text_features.normalized_reviews(spark, tables).select("filtered").collect():
        occurrences.update(r.filtered)
        reviews.update(set(r.filtered))
    assert set(vocab) == set(occurrences)
    for term, row in vocab.items():
        assert (row.occurrences, row.reviews, row.stem) == (occurrences[term], reviews[term], stem(term))


def _strict(piece):
    import re

    if any(m in piece for m in ("/><", "br", "<", "/>")):
        return None
    out = re.sub(r"[^A-Za-z0-9 ]+\Z", "", re.sub(r"^[^A-Za-z0-9 ]+", "", piece.strip(" "))).strip(" ")
    return out if " " in out else None


def test_top_positive_stem_bigrams_brute_force(spark):
    tables = data_dir("sf0.01")
    got = [(r.phrase, r.n) for r in phrase_reports.top_positive_stem_bigrams(spark, tables).collect()]
    counts = Counter()
    norm = text_features.normalized_reviews(spark, tables).where("label = 1").select("stems")
    for r in norm.collect():
        s = r.stems
        for a, b in zip(s, s[1:]):
            for piece in f"{a} {b}".split(","):
                phrase = _strict(piece)
                if phrase is not None:
                    counts[phrase] += 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    assert got == expected


def test_phrase_lexicon_separates_held_out_reviews(spark):
    from sentimill.operators import phrases as P
    from sentimill.operators.evaluation import roc_auc
    from sentimill.operators.normalize import add_filtered

    # Made-up reviews: praise and complaint phrases that carry the label, plus filler.
    rows = []
    for i in range(60):
        label = i % 2
        text = ("great tea lovely cup " if label else "awful tea stale cup ") + "plain words here"
        rows.append((i, label, 0 if i < 40 else 9, text))
    rows.append((100, 1, 9, "unrelated words only"))
    reviews = add_filtered(spark.createDataFrame(rows, "review_id long, label int, fold int, text string"))
    occ = P.phrase_occurrences(reviews, "light", keep=("review_id", "label", "fold"))
    lexicon = P.phrase_lift(P.phrase_counts(occ.where("fold = 0"), by=("label",)), min_total=5)
    held_out = reviews.where("fold = 9")
    scored = P.lexicon_scores(occ.where("fold = 9"), lexicon, held_out)
    got = {r.review_id: r for r in scored.collect()}
    assert len(got) == 21 and got[100].matched == 0 and got[100].score == 0.0
    pairs = scored.where("review_id != 100").select("score", F.col("label").cast("double").alias("label"))
    assert roc_auc(pairs, "score", "label") == 1.0


def test_phrase_lexicon_auc_job(spark):
    tables = data_dir("sf0.01")
    rows = {r.split: r for r in phrase_reports.phrase_lexicon_auc(spark, tables).collect()}
    assert set(rows) == {"train", "test"}
    total = spark.read.parquet(f"{tables}/food_reviews.parquet").select("review_id").distinct().count()
    assert rows["train"].reviews + rows["test"].reviews == total
    for r in rows.values():
        assert 0 <= r.covered <= r.reviews and 0.0 <= r.auc <= 1.0
