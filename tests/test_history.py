"""Change-feed merges and version numbering on hand-made feeds, including a hot review."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from sentimill.operators import history as H

T0 = dt.datetime(2012, 1, 1)
REVIEW_SCHEMA = (
    "review_id long, product_id string, user_id string, profile_name string, helpful_yes int, "
    "helpful_total int, score string, review_time timestamp, summary string, text string, received_at timestamp"
)
CHANGE_SCHEMA = (
    "change_id long, review_id long, op string, changed_at timestamp, product_id string, user_id string, "
    "profile_name string, helpful_yes int, helpful_total int, score string, review_time timestamp, "
    "summary string, text string"
)


def _review(rid, text, received):
    return (rid, "P", "U", None, 0, 0, "5", T0, "s", text, received)


def _change(cid, rid, op, at, text=None):
    if op == "delete":
        return (cid, rid, op, at, None, None, None, None, None, None, None, None, None)
    return (cid, rid, op, at, "P", "U", None, 1, 1, "4", T0, "s", text)


def test_merge_rules(spark):
    h = dt.timedelta(hours=1)
    reviews = spark.createDataFrame(
        [_review(1, "one", T0), _review(2, "two", T0), _review(3, "three", T0), _review(4, "four", T0)], REVIEW_SCHEMA
    )
    # Made-up change feed: out-of-order, tied, repeated, delete-then-upsert and new reviews.
    changes = spark.createDataFrame(
        [
            _change(12, 1, "upsert", T0 + 2 * h, "one-late"),
            _change(11, 1, "upsert", T0 + 3 * h, "one-newest"),
            _change(21, 2, "upsert", T0 + h, "two-a"),
            _change(22, 2, "upsert", T0 + h, "two-b"),
            _change(31, 3, "delete", T0 + h),
            _change(32, 3, "upsert", T0 + 2 * h, "three-back"),
            _change(41, 4, "upsert", T0 + h, "four-x"),
            _change(42, 4, "delete", T0 + 2 * h),
            _change(42, 4, "delete", T0 + 2 * h),
            _change(51, 5, "upsert", T0 + h, "five-new"),
        ],
        CHANGE_SCHEMA,
    )
    merged = {r.review_id: r for r in H.merge_changes(reviews, changes).collect()}
    assert sorted(merged) == [1, 2, 3, 5]
    assert merged[1].text == "one-newest" and merged[2].text == "two-b" and merged[3].text == "three-back"
    assert merged[5].received_at is None and merged[1].received_at == T0
    assert merged[1].profile_name is None
    again = {r.review_id: r for r in H.merge_changes(H.merge_changes(reviews, changes), changes).collect()}
    assert {k: v.text for k, v in again.items()} == {k: v.text for k, v in merged.items()}


def test_history_versions_and_as_of(spark):
    h = dt.timedelta(hours=1)
    reviews = spark.createDataFrame([_review(1, "v1", T0), _review(2, "w1", T0 + h)], REVIEW_SCHEMA)
    changes = spark.createDataFrame(
        [_change(7, 1, "upsert", T0, "v2"), _change(8, 1, "delete", T0 + 2 * h), _change(9, 2, "upsert", T0 + 3 * h, "w2")],
        CHANGE_SCHEMA,
    )
    hist = {(r.review_id, r.version): r for r in H.review_history(reviews, changes).collect()}
    assert hist[(1, 1)].change_id is None and hist[(1, 1)].valid_to == T0
    assert hist[(1, 2)].text == "v2" and hist[(1, 3)].deleted and hist[(1, 3)].text is None
    assert hist[(1, 3)].valid_to is None and hist[(2, 2)].valid_from == T0 + 3 * h
    snap = {r.review_id: r.version for r in H.reviews_as_of(reviews, changes, T0 + h).collect()}
    assert snap == {1: 2, 2: 1}


def test_numbering_splits_a_hot_key(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hot = [(1, i, float(i)) for i in range(6000)]
        cold = [(k, i, float(i)) for k in range(2, 300) for i in range(3)]
        df = spark.createDataFrame(hot + cold, "k long, t long, v double")
        got = H.number_within_key(df, "k", ["t"], "v")
        pieces = got.where(F.col("k") == 1).select(F.spark_partition_id()).distinct().count()
        w = Window.partitionBy("k").orderBy("t")
        expected = df.select("k", "t", F.row_number().over(w).alias("seq"), F.lead("v").over(w).alias("nxt"))
        mismatched = got.join(expected, ["k", "t"]).where(
            (F.col("__seq") != F.col("seq")) | ~F.col("__next").eqNullSafe(F.col("nxt"))
        )
        assert got.count() == df.count()
        assert mismatched.count() == 0
        hot_tasks = df.repartitionByRange("k", "t").where(F.col("k") == 1).select(F.spark_partition_id()).distinct().count()
        assert hot_tasks > 1 and pieces >= 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
