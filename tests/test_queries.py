"""Named queries over the smallest landed tables and the odd-rows copy."""

import os

import pytest

from tallyspark.plans import queries as q


def test_one_row_per_key(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    pl = q.clean_profit_loss(spark, root)
    assert pl.count() == pl.select("symbol", "year_label").distinct().count()
    scores = q.health_scores(spark, root).collect()
    assert all(0.0 <= r["overall_score"] <= 100.0 for r in scores)
