"""From CSV files at a path to phrases and a tuned classifier."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from sentimill.operators.evaluation import balanced_folds


def test_balanced_folds(spark):
    rows = spark.range(1037).selectExpr("id review_id", "int(id % 3 = 0) label", "if(id % 2 = 0, null, 'tea') category")
    folds = balanced_folds(rows, ["category", "label"])
    sizes = folds.groupBy("category", "label", "fold").count().groupBy("category", "label")
    spread = sizes.agg(F.max("count") - F.min("count"), F.count("*")).collect()
    assert len(spread) == 4 and all(row[2] <= 1 and row[3] == 10 for row in spread)
    again = balanced_folds(rows.repartition(7), ["category", "label"])
    assert folds.count() == 1037 and again.exceptAll(folds).isEmpty()
