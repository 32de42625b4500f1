"""Cleaning, latest values, growth and scores on small hand-made statements."""

import re

from pyspark.sql import functions as F

from tallyspark.operators import clean, growth, panel, scoring
from tallyspark.sources.tables import sheet_schema


def pl_sheet(spark, rows):
    """rows: (company_id, year, sales, operating_profit, interest, net_profit, eps, payout, source_row)."""
    cols = sheet_schema("profitandloss").fieldNames()
    out = []
    for cid, year, sales, op, interest, np_, eps, payout, row in rows:
        rec = dict.fromkeys(cols)
        rec.update(id=str(row), company_id=cid, year=year, sales=sales, operating_profit=op, interest=interest,
                   net_profit=np_, eps=eps, dividend_payout=payout, source_file="pl_000.xlsx", source_row=row)
        out.append(tuple(rec[c] for c in cols))
    return spark.createDataFrame(out, sheet_schema("profitandloss"))


def test_clean_profit_loss_keeps_last_and_derives(spark):
    raw = pl_sheet(spark, [
        ("abc ", "Mar 2023", "100", "20", "5", "10", "1", "20", 1),
        ("ABC", "mar-23", "200", "40", "0", "20", "2", "nan", 2),   # same period later in load order wins
        ("ABC", "FY??", "1", "1", "1", "1", "1", "1", 3),           # junk period is dropped
        (None, "Mar 2023", "1", "1", "1", "1", "1", "1", 4),        # no company is dropped
        ("ABC", " TTM ", "0", "5", "2", "-1", "12d", None, 5),
    ])
    pl = {r["year_label"]: r for r in clean.clean_profit_loss(raw).collect()}
    assert set(pl) == {"Mar 2023", "TTM"}
    row = pl["Mar 2023"]
    assert row["sales"] == 200.0 and row["dividend_payout_pct"] is None
    assert row["net_profit_margin_pct"] == 10.0 and row["interest_coverage"] is None
    ttm = pl["TTM"]
    assert ttm["fiscal_year"] is None and ttm["net_profit_margin_pct"] is None and ttm["eps"] is None
    assert ttm["interest_coverage"] == 2.5


def test_balance_sheet_ratios(spark):
    cols = sheet_schema("balancesheet").fieldNames()
    rec = dict.fromkeys(cols)
    rec.update(company_id="X", year="2020", equity_capital="10", reserves="-30", borrowings="50", total_assets="100",
               source_file="bs.xlsx", source_row=1)
    raw = spark.createDataFrame([tuple(rec[c] for c in cols)], sheet_schema("balancesheet"))
    row = clean.clean_balance_sheet(raw).first()
    assert row["debt_to_equity"] is None and row["equity_ratio"] == -0.2


def _pl(spark, rows):
    return spark.createDataFrame(rows, "symbol string, year_label string, fiscal_year int, sort_order int, "
                                       "sales double, net_profit double, eps double")


def test_latest_snapshot_mixes_years(spark):
    pl = _pl(spark, [("A", "Mar 2023", 2023, 202303, 10.0, 1.0, 5.0), ("A", "Mar 2024", 2024, 202403, 12.0, 1.0, None),
                     ("A", "TTM", None, 999999, 99.0, 9.0, 9.0)])
    row = panel.latest_values(pl, ["sales", "eps"]).first()
    assert row["sales"] == 12.0 and row["eps"] == 5.0


def test_yoy_growth_forward_fill(spark):
    pl = _pl(spark, [("A", f"Mar {y}", y, y * 100 + 3, s, 1.0, 1.0) for y, s in [(2020, 100.0), (2021, None), (2022, 150.0)]])
    got = [r["sales_yoy_pct"] for r in panel.yoy_growth(pl).orderBy("year_label").collect()]
    assert got == [None, 0.0, 50.0]


def test_period_cagr_short_history(spark):
    pl = _pl(spark, [("A", f"Mar {y}", y, y * 100 + 3, s, s, 1.0) for y, s in [(2020, 100.0), (2021, 110.0), (2022, 121.0)]])
    rows = growth.period_cagr(pl).collect()
    assert sorted(r["period"] for r in rows) == ["10Y", "3Y", "5Y"]
    assert all(r["sales_cagr_pct"] == 10.0 and r["profit_cagr_pct"] == 10.0 for r in rows)


def test_roe_proxy(spark):
    pl = _pl(spark, [("A", f"Mar {y}", y, y * 100 + 3, 1.0, p, 1.0) for y, p in [(2020, 10.0), (2021, 20.0), (2022, 30.0), (2023, 40.0)]])
    master = spark.createDataFrame([("A", 12.0)], "symbol string, roe_percentage double")
    got = {r["period"]: r["roe_pct"] for r in growth.roe_proxy(pl, master).collect()}
    assert got["3Y"] == 47.37


def test_scores_examples(spark):
    pl = spark.createDataFrame([("A", "Mar 2024", 2024, 202403, 100.0, 20.0, 10.0, 15.0)],
                               "symbol string, year_label string, fiscal_year int, sort_order int, sales double, "
                               "operating_profit double, net_profit_margin_pct double, interest_coverage double")
    assert scoring.score_profitability(pl).first()["profitability_score"] == 50.0
    bs = spark.createDataFrame([("A", "Mar 2024", 2024, 202403, None, None)],
                               "symbol string, year_label string, fiscal_year int, sort_order int, "
                               "debt_to_equity double, equity_ratio double")
    assert scoring.score_leverage(bs).first()["leverage_score"] == 30.0


def test_health_label_bounds(spark):
    df = spark.createDataFrame([(85.0,), (84.99,), (70.0,), (50.0,), (35.0,), (34.99,)], "s double")
    got = [r[0] for r in df.select(clean.health_label("s")).collect()]
    assert got == ["EXCELLENT", "GOOD", "GOOD", "AVERAGE", "WEAK", "POOR"]


def test_missing_dimensions_count_as_fifty(spark):
    dims = spark.createDataFrame([("A", 90.0, None, None, None, None, None)],
                                 "symbol string, profitability_score double, growth_score double, leverage_score double, "
                                 "cashflow_score double, dividend_score double, trend_score double")
    master = spark.createDataFrame([("A",)], "symbol string")
    row = scoring.health_scores(dims, master, "2025-01-01 00:00:00").first()
    assert row["overall_score"] == 60.0 and row["health_label"] == "AVERAGE"


def test_percentile_ranks_share_ties(spark):
    from tallyspark.functions.ranking import with_average_rank
    df = spark.createDataFrame([("a", 10.0), ("b", 20.0), ("c", 20.0), ("d", 30.0), ("e", None)], "s string, v double")
    got = {r["s"]: r["r"] for r in with_average_rank(df, "v", "r", buckets=2).collect()}
    assert got == {"a": 1.0, "b": 2.5, "c": 2.5, "d": 4.0, "e": None}
    assert [x / 4 * 100 for x in (got["a"], got["b"], got["d"])] == [25.0, 62.5, 100.0]


def test_global_position_is_dense_and_ordered(spark):
    from tallyspark.functions.ranking import with_global_position
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    out = with_global_position(df, [F.col("v").desc()], "pos", partitions=5).orderBy("pos").collect()
    assert [r["pos"] for r in out] == list(range(1, 1001))
    assert [r["v"] for r in out] == sorted((r["v"] for r in out), reverse=True)


def test_statement_cleaning_stays_short_enough_to_be_compiled(spark, capsys):
    rows = spark.createDataFrame([], sheet_schema("profitandloss"))
    clean.clean_profit_loss(rows, dedupe=False).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000  # the JVM only interprets longer methods
