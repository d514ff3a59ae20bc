"""Phrase extraction, counting and ranking.

A phrase occurrence is a cleaned piece of an n-gram of a review's filtered
tokens (see ``sentimill.functions.phrases`` for the cleanup profiles).  The
operators here keep everything as DataFrames:

* ``phrase_occurrences`` cleans each review's n-gram pieces inside the
  review's array and explodes only the kept phrases -- a narrow, map-only
  stage that evaluates every cleanup expression once per piece;
* ``phrase_counts`` is a ``groupBy().count()``; partial aggregation folds
  frequent phrases map-side, so hot phrases never concentrate in one task;
* ``top_phrases`` is ``orderBy(...).limit(k)``, planned as a distributed
  take-ordered (one small final merge, no global sort);
* ``top_phrases_per_group`` uses ``row_number() <= k``, planned with a
  partial group limit before the shuffle, so a hot group ships at most
  ``k`` rows per partition.

Ties are always broken by phrase ascending (binary UTF-8 order, which is
code-point order) so lists are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.functions.phrases import CleanupProfile, clean_grams, get_profile
from sentimill.functions.text import ngrams
from sentimill.operators.reviews import top_per_group

PROFILE_NAMES = ("strict", "light")


def phrase_occurrences(
    df: DataFrame,
    profile: str | CleanupProfile,
    tokens_col: str = "filtered",
    n: int = 2,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per kept phrase occurrence: ``keep..., phrase``.

    Cleanup runs inside the per-review array (each piece is cleaned once)
    and only kept phrases are exploded into rows.
    """
    return df.select(*keep, F.explode(clean_grams(ngrams(tokens_col, n), profile)).alias("phrase"))


def phrase_occurrences_all_profiles(
    df: DataFrame,
    profiles: tuple[str, ...] = PROFILE_NAMES,
    tokens_col: str = "filtered",
    n: int = 2,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Occurrences under several profiles in one pass: ``keep..., profile, phrase``."""
    grams = ngrams(tokens_col, n)
    per_profile = F.array(
        *[F.struct(F.lit(get_profile(p).name).alias("profile"), clean_grams(grams, p).alias("phrases")) for p in profiles]
    )
    rows = df.select(*keep, F.inline(per_profile))
    return rows.select(*keep, "profile", F.explode("phrases").alias("phrase"))


def phrase_counts(occurrences: DataFrame, by: tuple[str, ...] = (), phrase_col: str = "phrase") -> DataFrame:
    """Occurrence count per phrase (and per ``by`` group)."""
    return occurrences.groupBy(*by, phrase_col).agg(F.count(F.lit(1)).alias("n"))


def top_phrases(counts: DataFrame, k: int = 100, phrase_col: str = "phrase") -> DataFrame:
    """The ``k`` most frequent phrases, ties by phrase ascending."""
    return counts.orderBy(F.desc("n"), F.asc(phrase_col)).limit(k)


def top_phrases_per_group(
    counts: DataFrame, by: list[str], k: int, phrase_col: str = "phrase", rank_col: str | None = None
) -> DataFrame:
    """The ``k`` most frequent phrases of every group, ties by phrase ascending."""
    return top_per_group(counts, by, [F.desc("n"), F.asc(phrase_col)], k, rank_col=rank_col)


def phrase_lift(counts: DataFrame, min_total: int = 20) -> DataFrame:
    """Log ratio of a phrase's share of positive and of negative occurrences.

    ``counts`` holds ``label, phrase, n`` for one profile.  The two class
    totals are computed by a distributed aggregate and brought back as two
    numbers, then used as literals -- no join of phrases against totals.
    """
    per_phrase = counts.groupBy("phrase").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).cast("long").alias("n1"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).cast("long").alias("n0"),
    )
    totals = counts.agg(
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("n"))), F.lit(0)).cast("long").alias("N1"),
        F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("n"))), F.lit(0)).cast("long").alias("N0"),
    ).first()
    n1_total, n0_total = int(totals["N1"]), int(totals["N0"])
    kept = per_phrase.where((F.col("n1") + F.col("n0")) >= min_total)
    lift = F.ln(((F.col("n1") + 1) / F.lit(n1_total + 1)) / ((F.col("n0") + 1) / F.lit(n0_total + 1)))
    return kept.select("phrase", "n1", "n0", lift.alias("lift"))


def lexicon_scores(occurrences: DataFrame, lexicon: DataFrame, reviews: DataFrame) -> DataFrame:
    """Score reviews by the mean lift of their phrases found in a phrase lexicon.

    ``occurrences`` holds ``review_id, phrase``; ``lexicon`` holds
    ``phrase, lift``; ``reviews`` holds ``review_id, label``.  Reviews with no
    lexicon phrase score 0 (no evidence either way).  Returns
    ``review_id, label, matched, score``.
    """
    hits = occurrences.join(lexicon.select("phrase", "lift"), "phrase")
    per_review = hits.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("matched"), F.avg("lift").alias("score")
    )
    scored = reviews.select("review_id", "label").join(per_review, "review_id", "left")
    return scored.select(
        "review_id", "label",
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
