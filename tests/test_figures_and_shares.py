"""Figures that do not add up, the filings export against the sheets, label changes, share risk and returns, peer matrix."""

import os
from datetime import date, datetime

import numpy as np

from tallyspark.operators import scoring, similarity, valuation


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_label_changes_name_their_driver(spark):
    dims = [f"{d}_score" for d in scoring.DIMENSION_WEIGHTS]
    runs = [("A", 2020, 70.0, "GOOD", [80.0, 50.0, 50.0, 50.0, 50.0, 50.0]), ("A", 2022, 66.0, "AVERAGE", [60.0, 50.0, 50.0, 50.0, 50.0, 60.0]),
            ("A", 2023, 66.0, "AVERAGE", [0.0] * 6), ("A", 2024, 70.5, "GOOD", [8.0, 10.0, 0.0, 10.0, 0.0, 0.0]), ("B", 2020, 1.0, "POOR", [1.0] * 6)]
    history = spark.createDataFrame([(s, datetime(y, 3, 31), o, label, *v) for s, y, o, label, v in runs],
                                    "symbol string, computed_at timestamp, overall_score double, health_label string, " + ", ".join(f"{d} double" for d in dims))
    assert rows_of(scoring.health_label_changes(history)) == [
        ("A", datetime(2022, 3, 31), "GOOD", "AVERAGE", -4.0, "profitability"), ("A", datetime(2024, 3, 31), "AVERAGE", "GOOD", 4.5, "profitability")]


def test_share_risk_equals_plain_figures(spark):
    a, b = [100.0, 110.0, 99.0, 120.0, 60.0], [50.0, 51.0, 50.0, None, 70.0]
    months = [date(2024, m, 1) for m in range(1, 6)]
    prices = spark.createDataFrame([(s, d, p) for s, series in (("A", a), ("B", b)) for d, p in zip(months, series) if p] + [("C", months[0], 1.0)],
                                   "symbol string, price_date date, close_price double")
    got = {r["symbol"]: r for r in valuation.share_risk(prices).collect()}
    ra, rb = np.diff(a) / a[:-1], np.array([0.02, 50 / 51 - 1])
    market = np.array([(ra[0] + rb[0]) / 2, (ra[1] + rb[1]) / 2, ra[2], ra[3]])
    assert set(got) == {"A", "B"} and got["A"]["months"] == 4 and got["B"]["months"] == 2
    assert np.isclose(got["A"]["volatility_pct"], ra.std(ddof=1) * 12 ** 0.5 * 100) and np.isclose(got["A"]["beta"], np.polyfit(market, ra, 1)[0])
    assert np.isclose(got["A"]["max_drawdown_pct"], -50.0) and np.isclose(got["B"]["max_drawdown_pct"], (50 / 51 - 1) * 100)


def test_returns_after_scoring_by_label(spark):
    history = spark.createDataFrame([(s, datetime(2020, 3, 31), label) for s, label in zip("ABCDE", ["GOOD", "GOOD", "WEAK", "WEAK", "POOR"])],
                                    "symbol string, computed_at timestamp, health_label string")
    ends = {"A": 110.0, "B": 130.0, "C": 90.0, "D": 120.0}
    prices = spark.createDataFrame([(s, date(2020, 7, 1), 100.0) for s in "ABCDE"] + [(s, date(2021, 7, 1), p) for s, p in ends.items()]
                                   + [("E", date(2021, 8, 1), 5.0)], "symbol string, price_date date, close_price double")
    got = {r["health_label"]: tuple(round(x, 6) for x in tuple(r)[2:]) for r in valuation.score_return_study(history, prices).collect()}
    assert got == {"ALL": (4, 12.5, 15.0, 0.5), "GOOD": (2, 20.0, 20.0, 0.5), "WEAK": (2, 5.0, 5.0, 0.5)}


def test_similarity_within_a_group(spark):
    features = spark.createDataFrame([("A", [1.0, 0.0]), ("B", [1.0, 1.0]), ("C", [0.0, 0.0]), ("D", [0.0, 2.0])], "symbol string, features array<double>")
    got = {(r["symbol"], r["other_symbol"]): round(r["similarity"], 6) for r in similarity.similarity_matrix(features, ["a ", "B", "b", "C", "none"]).collect()}
    assert len(got) == 9 and got["A", "B"] == got["B", "A"] == 0.707107 and got["B", "B"] == 1.0 and got["C", "C"] == got["A", "C"] == 0.0
    assert similarity.similarity_matrix(features, first=3).count() == 9
