"""Phrase jobs: most frequent n-grams per sentiment class and their breakdowns.

All of them start from the canonical reviews, tokenise and drop stop words
in the JVM, explode n-gram pieces, clean them under a profile and count.
Class filters are applied before de-duplication so they reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.functions.phrases import clean_grams, underscore_phrase, word_count
from sentimill.functions.text import ngrams
from sentimill.operators import phrases as P
from sentimill.operators import reviews as R
from sentimill.operators.evaluation import assign_folds, roc_auc
from sentimill.operators.normalize import add_filtered, add_stems
from sentimill.plans.storage import publish
from sentimill.sources.tables import food_reviews, products

TOP_K = 100


def _filtered(spark: SparkSession, tables_dir: str, label: int | None, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = ["review_id", "text", "score", *extra]
    return add_filtered(R.labelled_reviews(food_reviews(spark, tables_dir), label, cols))


def class_phrases(spark: SparkSession, tables_dir: str, label: int, profile: str, n: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept phrase occurrences of one class under one profile."""
    return P.phrase_occurrences(_filtered(spark, tables_dir, label, tuple(c for c in keep if c != "review_id")), profile, n=n, keep=keep)


def top_bigrams(reviews: DataFrame, label: int, profile: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent bigrams of one class, from any table with ``review_id, text, score``."""
    texts = add_filtered(R.labelled_reviews(reviews, label, ["review_id", "text", "score"]))
    return P.top_phrases(P.phrase_counts(P.phrase_occurrences(texts, profile)), k)


def top_positive_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent strict-cleaned bigrams of positive reviews."""
    return top_bigrams(food_reviews(spark, tables_dir), 1, "strict")


def top_negative_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent light-cleaned bigrams of negative reviews."""
    return top_bigrams(food_reviews(spark, tables_dir), 0, "light")


def phrase_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label, profile, phrase, n`` for both classes and both profiles (not written)."""
    occ = P.phrase_occurrences_all_profiles(_filtered(spark, tables_dir, None), keep=("label",))
    return P.phrase_counts(occ, by=("label", "profile"))


def phrase_counts_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full phrase count table, every class and profile, written for reuse."""
    return publish(phrase_count_table(spark, tables_dir), spark, "phrase_counts_by_class", tables_dir)


def top_positive_stem_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict-cleaned bigrams of stems in positive reviews, top 100."""
    stemmed = add_stems(_filtered(spark, tables_dir, 1))
    occ = P.phrase_occurrences(stemmed, "strict", tokens_col="stems")
    return P.top_phrases(P.phrase_counts(occ), TOP_K)


def top_unigrams_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent non-empty filtered tokens of each class, ranked."""
    df = _filtered(spark, tables_dir, None)
    terms = df.select("label", F.explode("filtered").alias("term")).where(F.col("term") != "")
    counts = P.phrase_counts(terms, by=("label",), phrase_col="term")
    top = P.top_phrases_per_group(counts, ["label"], TOP_K, phrase_col="term", rank_col="rank")
    return top.select("label", F.col("rank").cast("int"), "term", "n")


def top_trigrams_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent light-cleaned trigrams of each class."""
    occ = P.phrase_occurrences(_filtered(spark, tables_dir, None), "light", n=3, keep=("label",))
    counts = P.phrase_counts(occ, by=("label",))
    return P.top_phrases_per_group(counts, ["label"], TOP_K).select("label", "phrase", "n")


def top_phrases_underscored(spark: SparkSession, tables_dir: str, min_words: int = 2) -> DataFrame:
    """Top phrases per class (positive strict, negative light) joined by underscores."""
    grams = ngrams("filtered", 2)
    phrases = F.when(F.col("label") == 1, clean_grams(grams, "strict")).otherwise(clean_grams(grams, "light"))
    occ = _filtered(spark, tables_dir, None).select("label", F.explode(phrases).alias("phrase"))
    kept = P.phrase_counts(occ, by=("label",)).where(word_count(F.col("phrase")) >= min_words)
    merged = kept.groupBy("label", underscore_phrase(F.col("phrase")).alias("phrase")).agg(
        F.sum("n").cast("long").alias("n")
    )
    return P.top_phrases_per_group(merged, ["label"], TOP_K).select("label", "phrase", "n")


def top_bigrams_by_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top strict-cleaned phrases per normalised product category and class."""
    reviews = R.labelled_reviews(food_reviews(spark, tables_dir), None, ["review_id", "text", "score", "product_id"])
    df = add_filtered(R.with_category(reviews, products(spark, tables_dir)))
    occ = P.phrase_occurrences(df, "strict", keep=("category", "label"))
    counts = P.phrase_counts(occ, by=("category", "label"))
    return P.top_phrases_per_group(counts, ["category", "label"], k).select("category", "label", "phrase", "n")


def top_bigrams_per_product(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top light-cleaned phrases of every product's negative reviews."""
    occ = class_phrases(spark, tables_dir, 0, "light", keep=("product_id",))
    counts = P.phrase_counts(occ, by=("product_id",))
    return P.top_phrases_per_group(counts, ["product_id"], k).select("product_id", "phrase", "n")


def phrase_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of the overall top positive phrases.

    One pass over the text: occurrences are counted per (phrase, month)
    (undated reviews under a null month, so they still count toward the
    ranking), the top 100 phrases come from those counts, and the dated
    months of the top phrases are returned.
    """
    occ = class_phrases(spark, tables_dir, 1, "strict", keep=("review_time",))
    # The (phrase, month) counts feed both the ranking and the output, so
    # they are materialised once in the checkpoint folder.
    monthly = occ.groupBy("phrase", R.month_of("review_time").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    monthly = monthly.checkpoint(eager=True)
    totals = monthly.groupBy("phrase").agg(F.sum("n").cast("long").alias("n"))
    top = P.top_phrases(totals, TOP_K).select("phrase")
    return monthly.where(F.col("month").isNotNull()).join(F.broadcast(top), "phrase").select("phrase", "month", "n")


def phrase_review_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the top positive and negative phrases: occurrences, reviews and products.

    The top 100 phrases of each class come first, so only their occurrences
    are shuffled to count reviews and products.
    """
    parts = []
    for label, profile in ((1, "strict"), (0, "light")):
        occ = class_phrases(spark, tables_dir, label, profile, keep=("review_id", "product_id"))
        top = P.top_phrases(P.phrase_counts(occ), TOP_K).select("phrase")
        found = occ.join(F.broadcast(top), "phrase")
        per_review = found.groupBy("phrase", "review_id", "product_id").agg(F.count(F.lit(1)).alias("c"))
        stats = per_review.groupBy("phrase").agg(
            F.sum("c").cast("long").alias("n"),
            F.count(F.lit(1)).alias("reviews"),
            F.countDistinct("product_id").alias("products"),
        )
        parts.append(stats.select(F.lit(label).alias("label"), "phrase", "n", "reviews", "products"))
    return parts[0].unionByName(parts[1])


def history_halves(reviews: DataFrame) -> DataFrame:
    """``review_id, product_id, late, first_reviews, second_reviews`` of dated reviews.

    A product's reviews, by time and then id, are cut in the middle (the first
    half is the smaller one); ``late`` marks the second half.  Days are counted
    first, so only the reviews of the day of the cut are ranked, however many
    reviews a product has.
    """
    dated = reviews.where(F.col("review_time").isNotNull()).withColumn("day", F.to_date("review_time"))
    per_day = dated.groupBy("product_id", "day").agg(F.count("*").alias("n"))
    product = Window.partitionBy("product_id")
    total = F.sum("n").over(product)
    per_day = per_day.withColumns(
        {"before": F.sum("n").over(product.orderBy("day")) - F.col("n"), "first": F.floor(total / 2), "second": total - F.floor(total / 2)}
    ).withColumn("cut", (F.col("before") < F.col("first")) & (F.col("first") < F.col("before") + F.col("n")))
    placed = dated.join(per_day, ["product_id", "day"])
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy("review_time", "review_id"))
    cut = placed.where("cut").withColumn("late", F.col("before") + rank > F.col("first"))
    rest = placed.where("not cut").withColumn("late", F.col("before") >= F.col("first"))
    return cut.unionByName(rest).select(
        "review_id", "product_id", "late", F.col("first").alias("first_reviews"), F.col("second").alias("second_reviews")
    )


def product_phrase_shift(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` phrases per product whose share of reviews changed most between the halves of its history.

    Sizes of shifts are compared as whole numbers: within a product, all have the same denominator.
    """
    raw = food_reviews(spark, tables_dir).where(F.col("review_time").isNotNull())
    halves = history_halves(raw.select("review_id", "product_id", "review_time").distinct()).where(F.col("first_reviews") > 0)
    texts = add_filtered(raw.select("review_id", "text").distinct())
    phrases = P.phrase_occurrences(texts, "strict", keep=("review_id",)).distinct()
    first, second = F.col("first_reviews"), F.col("second_reviews")
    counts = (
        phrases.join(halves, "review_id")
        .groupBy("product_id", "phrase", "first_reviews", "second_reviews")
        .agg(F.count_if(~F.col("late")).alias("early_n"), F.count_if("late").alias("late_n"))
        .withColumn("size", F.abs(F.col("late_n") * first - F.col("early_n") * second))
        .where(F.col("size") > 0)
    )
    top = R.top_per_group(counts, ["product_id"], [F.desc("size"), F.asc("phrase")], k, rank_col="rank")
    early_share, late_share = F.col("early_n") / first, F.col("late_n") / second
    return top.select(
        "product_id", "phrase", early_share.alias("first_share"), late_share.alias("second_share"), (late_share - early_share).alias("shift")
    )


def phrase_lift(spark: SparkSession, tables_dir: str, min_total: int = 20) -> DataFrame:
    """Which light-profile phrases lean positive or negative."""
    occ = P.phrase_occurrences(_filtered(spark, tables_dir, None), "light", keep=("label",))
    # Counts feed both the class totals and the per-phrase lift: materialise once.
    counts = P.phrase_counts(occ, by=("label",)).checkpoint(eager=True)
    return P.phrase_lift(counts, min_total)


def approx_distinct_phrases(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct phrases per class and profile, with exact totals."""
    occ = P.phrase_occurrences_all_profiles(_filtered(spark, tables_dir, None), keep=("label",))
    return occ.groupBy("label", "profile").agg(
        F.approx_count_distinct("phrase", rsd).alias("approx_phrases"),
        F.count(F.lit(1)).alias("n_total"),
    )


def approx_heavy_hitter_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict positive phrases above 1/1000 of all occurrences, counts over-estimated by at most 1/2000."""
    # A sketch of 16,384 items errs by about 1/9000 of all occurrences, so fewer than 2,000 phrases can pass.
    found = class_phrases(spark, tables_dir, 1, "strict").agg(
        F.count("*").alias("total"), F.expr("approx_top_k(phrase, 2000, 16384)").alias("top")
    )
    top = found.select("total", F.inline("top"))
    return top.where(F.col("count") * 1000 > F.col("total")).select(F.col("item").alias("phrase"), F.col("count").alias("est_n"))


def phrase_lexicon_auc(spark: SparkSession, tables_dir: str, test_folds: tuple[int, ...] = (7, 8, 9), min_total: int = 20) -> DataFrame:
    """How well a phrase lexicon alone separates the classes, as a transparent baseline for the classifier.

    The lexicon is the light-profile phrase lift learned on the training
    folds only (folds 0-6 of ``fold_assignment``); every review is scored by
    the mean lift of its phrases found in the lexicon (0 when none is).
    One row per split: reviews, reviews with at least one lexicon phrase,
    and the exact ROC AUC of the score against the label.
    """
    reviews = assign_folds(R.labelled_reviews(food_reviews(spark, tables_dir), None, ["review_id", "text", "score"]))
    reviews = add_filtered(reviews).persist()
    try:
        occ = P.phrase_occurrences(reviews, "light", keep=("review_id", "label", "fold"))
        is_test = F.col("fold").isin(list(test_folds))
        train_counts = P.phrase_counts(occ.where(~is_test), by=("label",)).checkpoint(eager=True)
        lexicon = P.phrase_lift(train_counts, min_total)
        rows = []
        for split, cond in (("train", ~is_test), ("test", is_test)):
            scored = P.lexicon_scores(occ.where(cond), lexicon, reviews.where(cond)).persist()
            agg = scored.agg(
                F.count(F.lit(1)).alias("reviews"), F.sum((F.col("matched") > 0).cast("long")).alias("covered")
            ).first()
            auc = roc_auc(scored.select("score", F.col("label").cast("double").alias("label")), "score", "label")
            rows.append((split, int(agg["reviews"]), int(agg["covered"] or 0), auc))
            scored.unpersist()
    finally:
        reviews.unpersist()
    return spark.createDataFrame(rows, "split string, reviews bigint, covered bigint, auc double")
