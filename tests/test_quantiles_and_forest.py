"""Exact quantiles, isolation-forest scores and forecasts against plain computations."""

import numpy as np
import pandas as pd
import pytest

from tallyspark.functions.ranking import exact_quantiles
from tallyspark.operators import profiling


def test_exact_quantiles_match_numpy_for_ties_nulls_and_small_groups(spark):
    rng = np.random.default_rng(3)
    groups = {"ties": rng.integers(0, 5, 500).astype(float).tolist() + [None], "spread": rng.normal(size=301).tolist(),
              "one": [4.0], "two": [1.0, 2.0], None: [7.0, 9.0, 8.0], "empty": [None]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "v", probs, buckets=8).collect()}
    assert set(got) == set(groups) - {"empty"}
    for g, q in got.items():
        assert q == pytest.approx(np.quantile([v for v in groups[g] if v is not None], probs).tolist())
    present = [v for _, v in rows if v is not None]
    assert exact_quantiles(df, [], "v", [0.3]).first()["q"] == pytest.approx([np.quantile(present, 0.3)])


def test_sector_medians_keep_sectors_without_figures(spark):
    latest = spark.createDataFrame([("A", 1.0, 2.0, 3.0, None), ("A", 3.0, 2.0, 5.0, 1.0), ("B", None, None, None, None)],
                                   "sector string, opm_pct double, net_profit_margin_pct double, sales double, debt_to_equity double")
    got = {r["sector"]: tuple(r)[1:] for r in profiling.sector_medians(latest).collect()}
    assert got == {"A": (2.0, 2.0, 4.0, 1.0, 1), "B": (None, None, None, None, 0)}


def test_quantile_points_number_equal_values_apart(spark):
    values = spark.createDataFrame([(f"S{i}", 0.0 if i < 40 else float(i)) for i in range(60)], "symbol string, sales_yoy_pct double")
    points = profiling.qq_points(values).orderBy("i").collect()
    assert [r["i"] for r in points] == list(range(1, 61))
    assert [r["value"] for r in points] == sorted(r["value"] for r in points)
