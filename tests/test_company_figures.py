"""Figures per company and sector, worked out by hand from the small statements."""

from datetime import date, datetime

import numpy as np
import pytest
from small_books import SCORES, small_books, values

from tallyspark.operators import clean, growth, measures, panel, profiling, scoring, serving, similarity


@pytest.fixture(scope="module")
def books(spark):
    return small_books(spark)


@pytest.fixture(scope="module")
def latest(books):
    master, pl, bs, cf = books
    return serving.latest_known(pl, bs, cf, master)


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame([("A", "3Y", 12.5, 15.0, 1.0, 5.0), ("A", "10Y", 4.0, None, None, 20.0), ("A", "TTM", 9.0, None, None, None), ("B", "3Y", 7.5, None, None, 3.0),
                                  ("B", "TTM", None, None, 2.0, 6.0)],
                                 "symbol string, period string, compounded_sales_growth_pct double, compounded_profit_growth_pct double, stock_price_cagr_pct double, roe_pct double")


@pytest.fixture(scope="module")
def runs(spark):
    old, new = datetime(2024, 1, 1), datetime(2025, 1, 1)
    return spark.createDataFrame([("A", old, 20.0, 20.0, 20.0, 20.0, 20.0, 20.0, 20.0, "POOR"), ("A", new, 57.0, 80.0, 60.0, 40.0, 20.0, 100.0, 50.0, "AVERAGE"),
                                  ("B", new, 90.0, 90.0, 90.0, 90.0, 90.0, 90.0, 90.0, "EXCELLENT"), ("C", new, 40.0, 40.0, 40.0, 40.0, 40.0, 40.0, 40.0, "WEAK")], SCORES)


@pytest.fixture(scope="module")
def scores(runs):
    return runs.filter("computed_at = '2025-01-01'")


def test_distributions_of_latest_figures(latest):
    stats = {r[0]: r[1:] for r in values(profiling.summary_statistics(latest))}
    assert stats["sales"] == (3, 93.333333, round(float(np.std([50, 80, 150], ddof=1)), 6), 50.0, 65.0, 80.0, 115.0, 150.0)
    assert stats["free_cash_flow"][3:] == (-6.0, -3.0, 0.0, 2.0, 4.0)
    assert values(profiling.histogram(latest, "sales", 4)) == [(1, 50.0, 75.0, 1), (2, 75.0, 100.0, 1), (3, 100.0, 125.0, 0), (4, 125.0, 150.0, 1)]
    assert values(profiling.bucket_counts(latest, "debt_to_equity", [0, 0.5, 1, 2.5])) == [(0.0, 0.5, 1), (0.5, 1.0, 1), (1.0, 2.5, 0)]  # 2.5 lies outside
    corr = {r[:2]: r[2] for r in values(profiling.correlation_matrix(latest))}
    assert corr["sales", "roe_percentage"] == corr["roe_percentage", "sales"] == -1.0 and corr["sales", "roce_percentage"] is None
    assert corr["sales", "opm_pct"] == round(float(np.corrcoef([150, 50, 80], [20, 10, 40])[0, 1]), 6)


def test_missing_figures_and_reported_years(spark, books):
    shares = {r[:2]: r[2:] for r in values(profiling.null_profile(books[1]))}
    assert shares["B", "sales"] == (0.5, False) and shares["B", "eps"] == (1.0, True) and shares["A", "dividend_payout_pct"] == (0.333333, False)
    years = spark.createDataFrame([(s, y) for s, n in (("four", 4), ("five", 5), ("eight", 8)) for y in [*range(n), 0, None]], "symbol string, fiscal_year int")
    assert values(profiling.year_coverage(years)) == [("eight", 8, "8_plus"), ("five", 5, "under_8"), ("four", 4, "under_5")]


def test_outliers_lie_strictly_beyond_the_fences(spark):
    rows = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 2, 3, 4, 100])] + [("none", None)], "symbol string, debt_to_equity double")
    assert values(profiling.iqr_outliers(rows)) == [("4", 100.0, 2.0, 4.0, -1.0, 7.0)]
    assert values(profiling.iqr_outliers(rows.filter("symbol != '4'").unionByName(spark.createDataFrame([("edge", 4.0)], rows.schema)))) == []


def test_rankings_and_bands(books, latest, rates):
    master, pl, _bs, cf = books
    assert values(profiling.pivot_metric(pl, master, "X"), "symbol", "fy2021", "fy2022", "fy2023") == [("A", None, 20.0, None), ("B", None, 10.0, 10.0)]
    assert values(profiling.fcf_distribution(cf, master)) == [(1, "C", 4.0, True, False), (2, "B", 0.0, False, False), (3, "A", -6.0, False, True)]
    assert values(profiling.interest_coverage_risk(pl, master)) == [("A", 3.0, "Watch"), ("B", 1.0, "High Risk"), ("C", 2.5, "Watch")]
    assert values(profiling.average_dividend_payout(pl, master)) == [(1, "A", 150.0, "High"), (2, "C", 70.0, "High"), (3, "B", 0.0, "Low")]
    assert values(profiling.profit_leverage_quadrant(latest)) == [
        ("A", 20.0, 0.0, 20.0, 0.8, "low", "low"), ("B", 10.0, 2.5, 20.0, 0.8, "low", "high"), ("C", 40.0, 0.8, 20.0, 0.8, "high", "low")]
    assert values(profiling.roe_spread(rates, 1)) == [(1, "A", 20.0, 5.0, 15.0)]
    assert values(profiling.label_distribution(master, "sector")) == [("X", 2), ("Y", 2)]
    assert values(serving.top_bottom_n(latest, "sales", 2)) == [("bottom", 1, "B", 50.0), ("bottom", 2, "C", 80.0), ("top", 1, "A", 150.0), ("top", 2, "C", 80.0)]


def test_population(books, rates):
    master, pl = books[:2]
    got = dict(values(profiling.population_counts({"dim_company": master, "fact_profit_loss": pl}, rates, pl)))
    assert got == {"dim_company": 4, "fact_profit_loss": 7, "stock_cagr_rows": 2, "priced_symbols": 4}


def test_periods_in_order(books):
    master, pl, _bs, cf = books
    assert values(panel.period_growth(pl).filter("symbol in ('A', 'B')")) == [
        ("A", "Mar 2022", None, None), ("A", "Mar 2023", 50.0, -150.0), ("A", "TTM", 20.0, None), ("B", "Mar 2022", None, None), ("B", "Mar 2023", None, None)]
    assert values(panel.last_n_periods(pl, 2).filter("symbol = 'A'")) == [("A", "Mar 2023", 2, 150.0, -5.0, None), ("A", "TTM", 1, 180.0, 12.0, 250.0)]
    assert values(panel.align_profit_and_cash(pl, cf, master)) == [
        ("A", 2022, 10.0, 30.0, 3.0), ("A", 2023, -5.0, 24.0, -4.8), ("B", 2023, 20.0, 10.0, 0.5), ("C", 2023, 8.0, 16.0, 2.0)]
    assert {r[1] for r in values(panel.annual_rows(pl))} == {"Mar 2022", "Mar 2023"}


def test_growth_rates(spark, books):
    pl = books[1]
    assert values(growth.ttm_growth(pl)) == [("A", "TTM", 20.0, None)]  # the last fiscal year made a loss
    parsed = spark.createDataFrame([("B", "3Y")], "symbol string, period string")
    assert values(growth.fallback_cagr(pl, parsed)) == [("A", "10Y", 34.16, 9.54), ("A", "3Y", 34.16, 9.54), ("A", "5Y", 34.16, 9.54), ("A", "TTM", 20.0, 119900.0)]
    prices = spark.createDataFrame([("A", date(2010, 1, 1), 50.0), ("A", date(2021, 2, 1), 100.0), ("A", date(2021, 3, 1), 1.0), ("A", date(2024, 1, 1), 200.0),
                                    ("ONE", date(2024, 1, 1), 9.0)], "symbol string, price_date date, close_price double")
    rate = lambda times, start: round((times ** (365.25 / (date(2024, 1, 1) - start).days) - 1) * 100, 2)
    old = rate(4, date(2010, 1, 1))
    assert values(growth.stock_cagr(prices)) == [("A", "10Y", old), ("A", "3Y", rate(2, date(2021, 2, 1))), ("A", "5Y", old)]
    dealt = growth.stock_cagr(prices, tasks=5)
    assert dealt.rdd.getNumPartitions() == 5 and values(dealt) == values(growth.stock_cagr(prices))


def test_dimension_scores(books, rates):
    _master, pl, _bs, cf = books
    mm = lambda x, lo, hi: (min(max(x, lo), hi) - lo) / (hi - lo) * 100
    known = "symbol in ('A', 'C')"
    assert values(scoring.score_growth(pl, rates).filter(known)) == [("A", 50.0), ("C", 7.14)]  # C has no rates: growth of 0
    assert values(scoring.score_cashflow(cf, pl).filter(known)) == [
        (s, round(0.4 * mm(ocf, -5000, 50000) + 0.3 * mm(fcf, -10000, 40000) + 0.3 * mm(ratio, -2, 5), 2)) for s, ocf, fcf, ratio in (("A", 24, -6, -4.8), ("C", 16, 4, 2))]
    assert values(scoring.score_dividend(pl).filter("symbol != 'Z'")) == [("A", 30.0), ("B", 0.0), ("C", 40.0)]
    assert values(scoring.score_trend(pl)) == [("A", 50.0, -15.0, 62.5), ("B", 0.0, 20.0, 75.0), ("C", 0.0, 0.0, 56.25), ("Z", 0.0, 0.0, 56.25)]


def test_company_lists(books, runs):
    master = books[0]
    symbols = lambda **how: [r["symbol"] for r in serving.list_companies(master, **how).orderBy("pos").collect()]
    assert symbols(search="co A") == ["A"] and symbols(sector="x") == ["A", "B"] and symbols(ordering="-symbol") == ["D", "C", "B", "A"]
    assert symbols(score_history=runs, health_label="poor") == ["A"] and symbols(ordering="company_name")[-1] == "D"
    assert values(serving.paginate(serving.list_companies(master), 2, 3), "pos", "symbol", "total") == [(4, "D", 4)]
    assert values(serving.company_detail(master.withColumns({c: master.company_name for c in ("website", "about_company")}), ["A", "a", "A", "NONE"]), "symbol") == [("A",)]


def test_histories_and_peers(spark, books, runs, rates):
    master, pl = books[:2]
    assert values(serving.statement_history(pl, master).filter("symbol != 'B'"), "symbol", "pos", "year_label") == [
        ("A", 1, "Mar 2022"), ("A", 2, "Mar 2023"), ("A", 3, "TTM"), ("C", 1, "Mar 2023")]
    assert values(serving.company_analysis(rates), "symbol", "pos", "period") == [("A", 1, "10Y"), ("A", 2, "3Y"), ("A", 3, "TTM"), ("B", 1, "3Y"), ("B", 2, "TTM")]
    assert values(serving.score_history(runs, 1), "symbol", "pos", "overall_score") == [("A", 1, 57.0), ("B", 1, 90.0), ("C", 1, 40.0)]
    peers = spark.createDataFrame([("A", 1, "Z", 0.9), ("A", 2, "B", 0.8), ("Z", 1, "A", 0.9), ("A", 3, "C", 0.7)], "symbol string, peer_rank int, peer_symbol string, similarity_score double")
    assert values(serving.company_peers(peers, master)) == [("A", 2, "B", "beta ltd", "X", 0.8), ("A", 3, "C", "Gamma", "Y", 0.7)]
    assert values(similarity.peer_sector_check(peers, master)) == [
        ("A", 1, "Z", "X", "Unknown", False), ("A", 2, "B", "X", "X", True), ("A", 3, "C", "X", "Y", False), ("Z", 1, "A", "Unknown", "X", False)]


def test_score_boards(books, scores):
    master = books[0]
    assert values(serving.leaderboard(scores, master, 2), "rank", "symbol", "overall_score", "growth_score") == [(1, "B", 90.0, 90.0), (2, "A", 57.0, 60.0)]
    assert values(serving.leaderboard(scores, master, sector="y"), "rank", "symbol") == [(1, "C")]
    assert values(serving.top_n_per_sector(scores, master, 1)) == [("X", 1, "B", 90.0), ("Y", 1, "C", 40.0)]
    assert values(serving.compare_companies(master, scores, ["c", "none", "C", "d"])) == [
        (1, "C", True, "Gamma", 5.0, 0.0, 40.0, "WEAK"), (2, "NONE", False, None, None, None, None, None),
        (3, "C", True, "Gamma", 5.0, 0.0, 40.0, "WEAK"), (4, "D", True, None, 5.0, 30.0, None, None)]
    assert values(serving.sector_summary(scores, master), "pos", "sector", "company_count", "avg_overall", "avg_dividend") == [(1, "X", 2, 73.5, 95.0), (2, "Y", 1, 40.0, 40.0)]
    assert values(serving.health_overview(scores, master)) == [(3, 1, 1, 1, 33.3, 62.33, "B")]


def test_company_pages(books, scores):
    master, pl, bs, cf = books
    assert values(serving.company_kpis(pl, bs, cf, master)) == [
        ("A", 180.0, 20.0, 12.0, 30.0, 3.0, 120.0, 24.0, 2.0, "Debt Free"), ("B", 50.0, None, 20.0, 10.0, None, 20.0, 10.0, 0.5, "High"),
        ("C", 80.0, None, 8.0, 40.0, 4.0, 50.0, 16.0, 2.0, "High")]
    assert values(serving.leverage_overview(pl, bs, master)) == [(1, 1, 1, 2)]
    assert values(serving.leverage_rankings(pl, bs, master, scores)) == [
        ("de_vs_score", 1, "B", 2.5, 1.0, 90.0), ("highest_de", 1, "B", 2.5, 1.0, None), ("highest_de", 2, "A", 0.0, 1.5, None),
        ("lowest_de", 1, "A", 0.0, 1.5, None), ("lowest_de", 2, "B", 2.5, 1.0, None), ("top_borrowings", 1, "B", 50.0, 1.0, None)]
    assert values(serving.dividend_overview(pl, master)) == [(2, 106.67, 2, 1)]
    capped = {r[:2]: r[2] for r in values(serving.shareholder_series(pl, master), "symbol", "year_label", "payout_capped")}
    assert len(capped) == 6 and capped["A", "TTM"] == 200.0 and capped["A", "Mar 2023"] is None


def test_sector_measures(books, rates):
    master, pl, bs, cf = books
    assert values(measures.revenue_measures(pl, master)) == [("X", 2022, 100.0, 10.0, 15.0), ("X", 2023, 200.0, 15.0, 10.0), ("X", None, 180.0, 12.0, 30.0), ("Y", 2023, 80.0, 8.0, 40.0)]
    assert values(measures.yoy_measures(pl, master)) == [("X", 2022, None, None), ("X", 2023, 100.0, 50.0), ("X", None, None, None), ("Y", 2023, None, None)]
    assert values(measures.profitability_measures(pl, master).filter("fiscal_year = 2023")) == [("X", 2023, 7.5, 2.333333, 82.5), ("Y", 2023, 10.0, 2.5, 60.0)]
    assert values(measures.cagr_measures(rates, master)) == [("X", 10.0, None, 4.0)]
    assert values(measures.roe_measures(master, rates)) == [("X", 15.0, 6.0), ("Y", 30.0, None)]
    assert values(measures.leverage_measures(bs, master)) == [("X", 2022, 0.5, 50.0, 0.25), ("X", 2023, 1.25, 50.0, 0.28), ("Y", 2022, 0.8, 40.0, 0.5), ("Y", 2023, None, None, 0.5)]
    assert values(measures.latest_leverage_measures(bs, master)) == [
        ("A", date(2023, 3, 31), 0.0, True), ("B", date(2023, 3, 31), 2.5, False), ("C", date(2022, 3, 31), 0.8, False)]
    assert values(measures.cash_measures(cf, pl, master)) == [("X", 2022, 10.0, 3.0, 1), ("X", 2023, -6.0, 2.266667, 0), ("Y", 2022, None, None, 0), ("Y", 2023, 4.0, 2.0, 1)]
    assert values(measures.dividend_measures(pl, master)) == [("A", 150.0, True), ("B", 0.0, False), ("C", 70.0, True)]


def test_health_measures(books, runs):
    assert values(measures.health_measures(runs)) == [("A", 57.0, "AVERAGE", "#F7DC6F"), ("B", 90.0, "EXCELLENT", "#2ECC71"), ("C", 40.0, "WEAK", "#F0A500")]
    assert values(measures.attention_measures(runs, books[0])) == [("X", 1, 0), ("Y", 0, 1)]


def test_load_checks(spark, books):
    master, pl, bs, cf = books
    assert values(clean.orphan_report(master, {"profitandloss": pl, "cashflow": cf.filter("symbol = 'A'")})) == [("profitandloss", "Z", 1)]
    years = spark.createDataFrame([("Mar 2022", 202203), ("2022", 202203), ("TTM", 999999)], "year_label string, sort_order int")
    assert values(clean.quality_checks(master, pl, bs, cf, years, clean.health_bands(spark))) == [
        ("company_count", 4, False), ("duplicate_sort_order", 1, False), ("health_band_count", 5, True), ("orphans_balance_sheet", 1, False),
        ("orphans_cash_flow", 1, False), ("orphans_profit_loss", 1, False)]
