"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from compare import data_dir
from sentimill.plans import phrase_reports, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_bigrams_is_take_ordered_and_jvm_only(spark):
    df = phrase_reports.top_positive_bigrams(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<review_id:bigint,score:string,text:string>" in plan


def test_scan_reads_only_needed_columns(spark):
    df = phrase_reports.top_negative_bigrams(spark, data_dir("sf0.001"))
    text = _plan(df)
    assert "review_id" in text and "profile_name" not in text and "summary" not in text


def test_per_group_top_k_limits_before_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = phrase_reports.top_bigrams_per_product(spark, data_dir("sf0.001"))
        assert "WindowGroupLimit" in _plan(df)
        helpful = reports.top_helpful_reviews(spark, data_dir("sf0.001"))
        assert "WindowGroupLimit" in _plan(helpful)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
