"""Score history by year, subtotals, the forecast backtest, valuation and side-by-side growth."""

import os
from datetime import date, datetime

import numpy as np
from pyspark.sql import functions as F

from tallyspark.operators import growth, measures, profiling, scoring, valuation
from tallyspark.plans import jobs
from tallyspark.plans.books import Books
from tallyspark.session import scratch_folder
from tallyspark.sources.warehouse import Warehouse

PL = "symbol string, year_label string, fiscal_year int, sort_order int, sales double, net_profit double, eps double, dividend_payout_pct double"


def pl_rows(symbol, sales, first=2018, **more):
    return [(symbol, f"Mar {first + i}", first + i, (first + i) * 100 + 3, s, more.get("profit", s), more.get("eps"), more.get("payout")) for i, s in enumerate(sales)]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_years_are_scored_as_if_later_rows_were_unknown(spark, data_dir):
    b = Books(spark, os.path.join(data_dir, "sf0.001")).run
    runs = scoring.scores_by_year(b.pl, b.bs, b.cf, b.master).collect()
    years = sorted({r["computed_at"].year for r in runs})
    assert years == sorted(r[0] for r in b.pl.select("fiscal_year").dropna().distinct().collect())
    for year in (years[0], years[-3]):
        pl, bs, cf = (t.filter(F.col("fiscal_year") <= year) for t in (b.pl, b.bs, b.cf))
        rates = growth.period_cagr(pl).toDF("symbol", "period", "compounded_sales_growth_pct", "compounded_profit_growth_pct")
        alone = scoring.health_scores(scoring.dimension_scores(pl, bs, cf, rates), b.master, f"{year}-03-31 00:00:00")
        assert rows_of(alone) == sorted((tuple(r) for r in runs if r["computed_at"].year == year), key=repr)


def test_backfill_replaces_its_own_days_only(spark, data_dir):
    root, warehouse = os.path.join(data_dir, "sf0.001"), scratch_folder(spark, "warehouse")
    wh = Warehouse(spark, warehouse)
    jobs.write_score_run(wh, Books(spark, root).scores("2025-01-02 02:00:00"), "2025-01-02 02:00:00")
    files = lambda: sorted(r[0] for r in wh.read("fact_ml_scores").filter("run_day = '2025-01-02'").select(F.input_file_name()).distinct().collect())
    other_day, written = files(), rows_of(jobs.backfill_score_history(spark, root, warehouse))
    history = rows_of(wh.read("fact_ml_scores"))
    assert [r[:-1] for r in history if r[-1] != date(2025, 1, 2)] == written
    jobs.backfill_score_history(spark, root, warehouse)
    assert rows_of(wh.read("fact_ml_scores")) == history and files() == other_day
    wh.replace_slices("fact_ml_scores", wh.read("fact_ml_scores").limit(0), [date(2025, 1, 2)])
    assert rows_of(wh.read("fact_ml_scores").drop("run_day")) == written


def test_a_second_refresh_changes_no_count(spark, data_dir):
    root, warehouse = os.path.join(data_dir, "sf0.001"), scratch_folder(spark, "warehouse")
    counts = []
    for _ in range(2):
        jobs.refresh_warehouse(spark, root, warehouse, "2025-01-02 02:00:00")
        counts.append({r["table_name"]: r["row_count"] for r in jobs.warehouse_counts(spark, warehouse).collect()})
    assert counts[0] == counts[1] and len(counts[0]) == 15 and all(counts[0].values())
    methods = {r["method"] for r in Warehouse(spark, warehouse).read("fact_anomaly_flags").collect()}
    assert methods == {"zscore", "isolation_forest"}


def test_totals_come_from_the_rows(spark):
    master = spark.createDataFrame([("A", "X", 10.0), ("B", "X", None), ("C", "Y", 4.0)], "symbol string, sector string, roe_percentage double")
    pl = spark.createDataFrame(pl_rows("A", [100.0, 150.0], profit=5.0) + pl_rows("B", [300.0, None, 90.0], profit=-1.0) + pl_rows("C", [0.0, 8.0])
                               + pl_rows("GONE", [9.0]) + [("A", "TTM", None, 999999, 7.0, 7.0, None, None)], PL)
    rates = spark.createDataFrame([("A", "3Y", 4.0, None), ("B", "3Y", 8.0, None), ("C", "TTM", 1.0, 6.0), ("GONE", "3Y", 99.0, 99.0)],
                                  "symbol string, period string, compounded_sales_growth_pct double, roe_pct double")
    got = {(r["level"], r["member"], r["fiscal_year"]): r for r in measures.growth_measure_totals(pl, rates, master).collect()}
    assert len(got) == 3 + 3 + 2 + 4 + 2 + 4
    assert got["company", "A", 2019]["revenue_yoy_pct"] == 50.0 and got["company", "B", 2020]["revenue_yoy_pct"] is None
    assert got["sector", "X", 2019]["revenue_yoy_pct"] == -62.5 and got["company", "C", 2019]["revenue_yoy_pct"] is None
    assert round(got["market", "all", 2019]["revenue_yoy_pct"], 6) == -60.5 and got["sector", "X", None]["revenue_yoy_pct"] is None
    assert got["market", "all", None]["cagr_3y"] == 6.0 and got["market", "all", 2018]["avg_roe_pct"] == 7.0
    assert got["sector", "X", 2018]["avg_roe_pct"] == 10.0 and got["sector", "Y", 2018]["roe_last_year_pct"] == 6.0 and got["company", "A", 2018]["cagr_5y"] is None


def test_sector_totals_equal_the_sector_measures(spark, data_dir):
    b = Books(spark, os.path.join(data_dir, "odd")).run
    totals = measures.growth_measure_totals(b.pl, b.growth, b.master).filter("level = 'sector'").collect()
    near = lambda x: None if x is None else round(x, 6)
    assert {(r["member"], r["fiscal_year"]): (near(r["revenue_yoy_pct"]), near(r["profit_yoy_pct"])) for r in totals} == {
        (r["sector"], r["fiscal_year"]): (near(r["revenue_yoy_pct"]), near(r["profit_yoy_pct"])) for r in measures.yoy_measures(b.pl, b.master).collect()}
    by_sector = {r["sector"]: r for r in measures.cagr_measures(b.growth, b.master).join(measures.roe_measures(b.master, b.growth), "sector").collect()}
    for r in totals:
        for c in ("cagr_3y", "cagr_5y", "cagr_10y", "avg_roe_pct", "roe_last_year_pct"):
            assert near(r[c]) == near(by_sector[r["member"]][c])


def test_trailing_year_roe_needs_no_history(spark):
    pl = spark.createDataFrame(pl_rows("ONE", [10.0]) + [(s, "TTM", None, 999999, 1.0, 1.0, None, None) for s in ("NONE", "ONE")], PL)
    master = spark.createDataFrame([("NONE", 7.0), ("ONE", 8.0)], "symbol string, roe_percentage double")
    assert rows_of(growth.roe_proxy(pl, master)) == [("NONE", "TTM", 7.0), ("ONE", "TTM", 8.0)]


def test_valuation(spark):
    master = spark.createDataFrame([("A", "X", 50.0), ("B", "X", 0.0), ("C", "X", None), ("D", "Y", 1.0)], "symbol string, sector string, book_value double")
    pl = spark.createDataFrame(pl_rows("A", [1.0], eps=4.0, payout=20.0) + [("A", "TTM", None, 999999, 1.0, 1.0, 5.0, 90.0)]
                               + pl_rows("B", [1.0], eps=10.0) + pl_rows("C", [1.0], eps=-2.0, payout=5.0), PL)
    prices = spark.createDataFrame([("A", date(2024, 1, 1), 1.0), ("A", date(2024, 2, 1), 100.0), ("B", date(2024, 1, 1), 100.0), ("C", date(2024, 1, 1), 9.0)],
                                   "symbol string, price_date date, close_price double")
    assert rows_of(valuation.valuation_ratios(master, pl, prices)) == [
        ("A", "X", date(2024, 2, 1), 100.0, 5.0, 20.0, 2.0, 1.0, 15.0), ("B", "X", date(2024, 1, 1), 100.0, 10.0, 10.0, None, None, 15.0),
        ("C", "X", date(2024, 1, 1), 9.0, -2.0, None, None, None, 15.0)]


def test_growth_side_by_side(spark):
    pl = spark.createDataFrame(pl_rows("A", [100.0, 110.0, 121.0], first=2015) + [("A", "Sep 2016 (6m)", 2017, 201610, 242.0, 1.0, None, None)] + pl_rows("B", [1.0]), PL)
    row = profiling.growth_heatmap(pl, range(2016, 2018)).collect()
    assert len(row) == 1 and round(row[0]["fy2016"], 6) == 10.0 and round(row[0]["fy2017"], 6) == 35.0  # 110 to 242, then to 121
    parsed = spark.createDataFrame([("A", "3Y", 4.0), ("A", "TTM", 1.0), ("B", "5Y", None)], "symbol string, period string, compounded_sales_growth_pct double")
    assert rows_of(profiling.cagr_by_period(parsed)) == [("A", 4.0, None, None)]


def test_restricted_books_share_clean_tables(spark, data_dir):
    books = Books(spark, os.path.join(data_dir, "sf0.001"))
    older = books.restricted(F.col("fiscal_year") < 2020)
    assert older.prices is books.run.prices and older.master is books.run.master
    assert older.pl.inputFiles() == books.run.pl.inputFiles()
    assert older.pl.agg(F.max("fiscal_year")).first()[0] == 2019
    assert older.pl.count() == books.pl.filter("fiscal_year < 2020").count()


def test_computed_growth_rows_replace_stated_ones_with_one_search_of_prices(spark):
    pl = spark.createDataFrame([("A", 2022, 1, "Mar 2022", 100.0, 10.0), ("A", 2023, 2, "Mar 2023", 110.0, 11.0)],
                               "symbol string, fiscal_year int, sort_order int, year_label string, sales double, net_profit double")
    master = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "symbol string, roe_percentage double")
    prices = spark.createDataFrame([("A", date(2020, 1, 1), 100.0), ("A", date(2024, 1, 1), 100.0)], "symbol string, price_date date, close_price double")
    parsed = spark.createDataFrame([(s, "3Y", 7.0, 7.0, 7.0, 7.0) for s in "ABC"], "symbol string, period string, " + ", ".join(f"{c} double" for c in growth.GROWTH_COLUMNS[2:]))
    out = growth.growth_analysis(pl, prices, master, parsed)
    assert sorted((r["symbol"], r["period"], r["compounded_sales_growth_pct"]) for r in out.collect()) == [("A", "10Y", 10.0), ("A", "3Y", 10.0), ("A", "5Y", 10.0), ("B", "3Y", 7.0)]
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
