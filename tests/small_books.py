"""Statements of three companies and of one that the master lacks, small enough to check every figure by hand."""

NUMBERS = lambda names: ", ".join(f"{n} double" for n in names.split())
PERIOD = "symbol string, year_label string, fiscal_year int, sort_order int, "
MASTER = "symbol string, company_name string, sector string, " + NUMBERS("roe_percentage roce_percentage")
PL = PERIOD + NUMBERS("sales net_profit opm_pct dividend_payout_pct eps interest_coverage operating_profit interest expenses net_profit_margin_pct")
BS = PERIOD + NUMBERS("equity_capital reserves borrowings total_assets debt_to_equity equity_ratio")
CF = PERIOD + NUMBERS("operating_activity free_cash_flow")
SCORES = ("symbol string, computed_at timestamp, overall_score double, "
          + NUMBERS("profitability_score growth_score leverage_score cashflow_score dividend_score trend_score") + ", health_label string")


def period(symbol, year):
    return (symbol, "TTM", None, 999999) if year is None else (symbol, f"Mar {year}", year, year * 100 + 3)


def small_books(spark):
    """(master, pl, bs, cf)"""
    master = [("A", "Alpha Co", "X", 10.0, 5.0), ("B", "beta ltd", "X", 20.0, 5.0), ("C", "Gamma", "Y", None, 5.0), ("D", None, "Y", 30.0, 5.0)]
    pl = [("A", 2022, 100.0, 10.0, 20.0, 50.0, 1.0, 6.0, 20.0, 4.0, 80.0, 10.0), ("A", 2023, 150.0, -5.0, None, None, 2.0, 3.0, 30.0, 10.0, 120.0, -4.0),
          ("A", None, 180.0, 12.0, 30.0, 250.0, 3.0, 1.5, 54.0, 6.0, 126.0, 7.0), ("B", 2022, None, 0.0, 10.0, 0.0, None, None, None, None, None, None),
          ("B", 2023, 50.0, 20.0, 10.0, 0.0, None, 1.0, 5.0, 5.0, 45.0, 40.0), ("C", 2023, 80.0, 8.0, 40.0, 70.0, 4.0, 2.5, 32.0, 12.8, 48.0, 10.0),
          ("Z", 2023, 999.0, 999.0, 99.0, 99.0, 99.0, 0.5, 99.0, 99.0, 99.0, 99.0)]
    bs = [("A", 2022, 10.0, 90.0, 50.0, 400.0, 0.5, 0.25), ("A", 2023, 10.0, 110.0, 0.0, 400.0, 0.0, 0.3), ("B", 2023, 5.0, 15.0, 50.0, 100.0, 2.5, 0.2),
          ("C", 2022, 20.0, 30.0, 40.0, 100.0, 0.8, 0.5), ("C", 2023, 20.0, 30.0, None, 100.0, None, None), ("Z", 2023, 1.0, 1.0, 1000.0, 1.0, 500.0, 2.0)]
    cf = [("A", 2022, 30.0, 10.0), ("A", 2023, 24.0, -6.0), ("B", 2023, 10.0, 0.0), ("C", 2022, None, None), ("C", 2023, 16.0, 4.0), ("Z", 2023, 9999.0, 9999.0)]
    rows = lambda table: [(*period(*r[:2]), *r[2:]) for r in table]
    return (spark.createDataFrame(master, MASTER), spark.createDataFrame(rows(pl), PL), spark.createDataFrame(rows(bs), BS), spark.createDataFrame(rows(cf), CF))


def values(df, *columns):
    """The rows as sorted tuples, numbers to six places."""
    near = lambda v: round(v, 6) if isinstance(v, float) else v
    return sorted((tuple(near(v) for v in r) for r in df.select(*(columns or df.columns)).collect()), key=repr)
