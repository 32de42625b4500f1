"""Cell cleaning, period parsing, rounding and CAGR on hand-made values."""

from pyspark.sql import functions as F

from tallyspark.functions.cells import clean_cell, parse_number, symbol_of, ticker_symbol
from tallyspark.functions.numeric import cagr, minmax_score
from tallyspark.functions.periods import with_period


def test_cells(spark):
    rows = [(" 12.5 ",), ("12d",), ("1,234.50",), ("--",), ("(45.2)",), ("NULL",), ("nan",), ("",), (None,), ("-3",)]
    df = spark.createDataFrame(rows, "c string").select(parse_number("c").alias("n"), clean_cell("c").alias("t"))
    got = [r["n"] for r in df.collect()]
    assert got == [12.5, None, None, None, None, None, None, None, None, -3.0]
    sym = spark.createDataFrame([(" abc&d ",), ("Null",)], "c string").select(symbol_of("c").alias("s")).collect()
    assert [r["s"] for r in sym] == ["ABC&D", None]
    t = spark.createDataFrame([("xy-z.NS",)], "c string").select(ticker_symbol("c").alias("s")).first()["s"]
    assert t == "XY-Z"


def test_periods(spark):
    cases = {
        "TTM": ("TTM", None, 999999, True, False),
        "ttm": ("TTM", None, 999999, True, False),
        "2024.5": ("Sep 2024", 2025, 202409, False, True),
        "2024": ("Mar 2024", 2024, 202403, False, False),
        "2024.0": ("Mar 2024", 2024, 202403, False, False),
        "mar-24": ("Mar 2024", 2024, 202403, False, False),
        "Dec 2012": ("Dec 2012", 2013, 201212, False, False),
        "Mar 2016 9m": ("Mar 2016 (9m)", 2016, 201604, False, True),
        "Abc 2019": ("Abc 2019", 2019, 201903, False, False),
        "FY??": ("FY??", None, 0, False, False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    out = with_period(df, "t").collect()
    for r in out:
        assert (r["year_label"], r["fiscal_year"], r["sort_order"], r["is_ttm"], r["is_half_year"]) == cases[r["t"]]


def test_cagr_and_minmax(spark):
    df = spark.createDataFrame([(100.0, 133.1, 3), (0.0, 5.0, 3), (100.0, 0.0, 3), (100.0, -5.0, 3), (100.0, -5.0, 1)],
                               "s double, e double, y int")
    got = [r[0] for r in df.select(cagr("s", "e", "y")).collect()]
    assert got == [10.0, None, -100.0, None, -105.0]
    mm = spark.createDataFrame([(None,), (-50.0,), (10.0,), (100.0,)], "x double").select(minmax_score("x", -20, 40))
    assert [r[0] for r in mm.collect()] == [None, 0.0, 50.0, 100.0]
