"""BI measures at a caller-chosen grain (default: sector and fiscal year).

Every fact is aggregated to the grain on its own before facts are combined,
so two facts never multiply each other's rows. Division by zero or NULL gives
NULL. Trailing-twelve-month rows stay in and form the group whose fiscal year
is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import ratio
from tallyspark.operators.clean import health_color, health_label

GRAIN = ["sector", "fiscal_year"]


def with_sector(fact: DataFrame, master: DataFrame) -> DataFrame:
    """Fact rows of known companies with the company's sector."""
    return fact.join(master.select("symbol", "sector"), "symbol", "inner")


def revenue_measures(pl: DataFrame, master: DataFrame, by: list[str] = GRAIN) -> DataFrame:
    """Total revenue, total net profit and average operating margin."""
    return with_sector(pl, master).groupBy(*by).agg(
        F.sum("sales").alias("total_revenue"), F.sum("net_profit").alias("total_net_profit"),
        F.avg("opm_pct").alias("avg_opm_pct"))


def yoy_measures(pl: DataFrame, master: DataFrame) -> DataFrame:
    """Revenue and profit growth against the previous fiscal year of the same sector."""
    cur = revenue_measures(pl, master)
    prev = cur.select("sector", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                      F.col("total_revenue").alias("_pr"), F.col("total_net_profit").alias("_pp"))
    joined = cur.join(prev, ["sector", "fiscal_year"], "left")
    return joined.select("sector", "fiscal_year",
                         ((ratio("total_revenue", "_pr") - 1.0) * 100.0).alias("revenue_yoy_pct"),
                         ((ratio("total_net_profit", "_pp") - 1.0) * 100.0).alias("profit_yoy_pct"))


def cagr_measures(growth: DataFrame, master: DataFrame) -> DataFrame:
    """Mean 3, 5 and 10 year sales CAGR per sector."""
    g = F.col("compounded_sales_growth_pct")
    return with_sector(growth, master).groupBy("sector").agg(
        F.avg(F.when(F.col("period") == "3Y", g)).alias("cagr_3y"),
        F.avg(F.when(F.col("period") == "5Y", g)).alias("cagr_5y"),
        F.avg(F.when(F.col("period") == "10Y", g)).alias("cagr_10y"))


def _subtotals(rows: DataFrame, by: list[str], *measures: Column) -> DataFrame:
    """Measures per company, per sector and for the market, from one aggregate: (level, member, *by, measures).

    ``rows`` has symbol and sector. Every total comes from the rows themselves.
    """
    sets = [["symbol", *by], ["sector", *by], by]
    out = rows.groupingSets(sets, "symbol", "sector", *by).agg(
        F.grouping("symbol").alias("_no_symbol"), F.grouping("sector").alias("_no_sector"), *measures)
    level = F.when(F.col("_no_symbol") == 0, "company").when(F.col("_no_sector") == 0, "sector").otherwise("market")
    member = F.when(F.col("_no_symbol") == 0, F.col("symbol")).when(F.col("_no_sector") == 0, F.col("sector")).otherwise("all")
    return out.withColumns({"level": level, "member": member}).drop("symbol", "sector", "_no_symbol", "_no_sector")


def growth_measure_totals(pl: DataFrame, growth: DataFrame, master: DataFrame) -> DataFrame:
    """Growth, CAGR and ROE per company, per sector and for the market, as a matrix with subtotals shows them.

    Yearly growth compares a year's sum with that of the fiscal year before it; trailing-twelve-month rows form a
    null year without growth. The other measures do not depend on the year and repeat.
    """
    yearly = _subtotals(with_sector(pl.select("symbol", "fiscal_year", "sales", "net_profit"), master), ["fiscal_year"],
                        F.sum("sales").alias("_s"), F.sum("net_profit").alias("_p"))
    # A member has one row a year, a few dozen in all.
    order = Window.partitionBy("level", "member").orderBy("fiscal_year")
    follows = F.lag("fiscal_year").over(order) == F.col("fiscal_year") - 1
    change = lambda c: (ratio(c, F.when(follows, F.lag(c).over(order))) - 1.0) * 100.0
    yearly = yearly.select("level", "member", "fiscal_year", change("_s").alias("revenue_yoy_pct"), change("_p").alias("profit_yoy_pct"))
    in_period = lambda period, c: F.avg(F.when(F.col("period") == period, F.col(c)))
    stated = _subtotals(with_sector(growth, master), [], *[in_period(p, "compounded_sales_growth_pct").alias(f"cagr_{p.lower()}") for p in ("3Y", "5Y", "10Y")],
                        in_period("TTM", "roe_pct").alias("roe_last_year_pct"))
    roe = _subtotals(master, [], F.avg("roe_percentage").alias("avg_roe_pct"))
    out = yearly.join(stated, ["level", "member"], "left").join(roe, ["level", "member"], "left")
    return out.select("level", "member", "fiscal_year", "revenue_yoy_pct", "profit_yoy_pct", "cagr_3y", "cagr_5y", "cagr_10y", "avg_roe_pct", "roe_last_year_pct")


def profitability_measures(pl: DataFrame, master: DataFrame, by: list[str] = GRAIN) -> DataFrame:
    """Net margin, interest coverage and expense ratio as ratios of sums."""
    sums = with_sector(pl, master).groupBy(*by).agg(
        F.sum("net_profit").alias("_np"), F.sum("sales").alias("_s"), F.sum("operating_profit").alias("_op"),
        F.sum("interest").alias("_i"), F.sum("expenses").alias("_e"))
    return sums.select(*by, (100.0 * ratio("_np", "_s")).alias("net_profit_margin_pct"),
                       ratio("_op", "_i").alias("interest_coverage"),
                       (100.0 * ratio("_e", "_s")).alias("expense_ratio_pct"))


def roe_measures(master: DataFrame, growth: DataFrame) -> DataFrame:
    """Average stated ROE per sector and average trailing-year ROE of the growth rows."""
    stated = master.groupBy("sector").agg(F.avg("roe_percentage").alias("avg_roe_pct"))
    ttm = (with_sector(growth.filter(F.col("period") == "TTM"), master)
           .groupBy("sector").agg(F.avg("roe_pct").alias("roe_last_year_pct")))
    return stated.join(ttm, "sector", "left")


def leverage_measures(bs: DataFrame, master: DataFrame, by: list[str] = GRAIN) -> DataFrame:
    """Average D/E, total borrowings and pooled equity ratio."""
    sums = with_sector(bs, master).groupBy(*by).agg(
        F.avg("debt_to_equity").alias("avg_debt_to_equity"), F.sum("borrowings").alias("total_borrowings"),
        F.sum("equity_capital").alias("_c"), F.sum("reserves").alias("_r"), F.sum("total_assets").alias("_a"))
    return sums.select(*by, "avg_debt_to_equity", "total_borrowings",
                       ratio(F.col("_c") + F.col("_r"), "_a").alias("equity_ratio"))


def latest_leverage_measures(bs: DataFrame, master: DataFrame) -> DataFrame:
    """Each company's mean D/E at its last 31-March date with a known D/E, and a debt-free flag."""
    rows = with_sector(bs.filter(F.col("fiscal_year").isNotNull()), master)
    per_date = rows.groupBy("symbol", F.make_date("fiscal_year", F.lit(3), F.lit(31)).alias("year_date")).agg(
        F.avg("debt_to_equity").alias("de"))
    picked = per_date.groupBy("symbol").agg(
        F.max_by(F.struct("year_date", "de"), F.when(F.col("de").isNotNull(), F.col("year_date"))).alias("_l"))
    de = F.col("_l.de")
    return picked.select("symbol", F.col("_l.year_date").alias("latest_date"), de.alias("latest_debt_to_equity"),
                         F.when(de.isNotNull(), de < 0.1).alias("debt_free"))


def cash_measures(cf: DataFrame, pl: DataFrame, master: DataFrame, by: list[str] = GRAIN) -> DataFrame:
    """Free cash flow, cash conversion of profit and positive-FCF row count."""
    cash = with_sector(cf, master).groupBy(*by).agg(
        F.sum("free_cash_flow").alias("free_cash_flow"), F.sum("operating_activity").alias("_ocf"),
        F.count_if(F.col("free_cash_flow") > 0).alias("positive_fcf_rows"))
    profit = with_sector(pl, master).groupBy(*by).agg(F.sum("net_profit").alias("_np"))
    joined = _null_safe_join(cash, profit, by)
    return joined.select(*by, "free_cash_flow", ratio("_ocf", "_np").alias("cash_conversion"), "positive_fcf_rows")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys where NULL matches NULL (the TTM group has a NULL fiscal year)."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_k_{k}" for k in keys])


def dividend_measures(pl: DataFrame, master: DataFrame) -> DataFrame:
    """Average payout per company and whether >= 80% of its known payouts are positive."""
    p = F.col("dividend_payout_pct")
    agg = with_sector(pl, master).groupBy("symbol").agg(
        F.avg(p).alias("avg_payout_pct"), F.count_if(p > 0).alias("_pay"), F.count(p).alias("_known"))
    return agg.select("symbol", "avg_payout_pct",
                      F.when(F.col("_known") > 0, F.col("_pay") / F.col("_known") >= 0.8).alias("consistent_payer"))


def health_measures(history: DataFrame) -> DataFrame:
    """Latest score per company (largest score at its last run), its label and colour."""
    last = history.groupBy("symbol").agg(F.max("computed_at").alias("_t"))
    at_last = history.join(last, "symbol").filter(F.col("computed_at") == F.col("_t"))
    best = at_last.groupBy("symbol").agg(F.max("overall_score").alias("latest_score"))
    labelled = best.withColumn("label", health_label("latest_score"))
    return labelled.withColumn("color", health_color("label"))


def attention_measures(history: DataFrame, master: DataFrame) -> DataFrame:
    """Per sector: companies in excellent health and needing attention in the last run."""
    newest = history.agg(F.max("computed_at")).scalar()
    last_run = with_sector(history.filter(F.col("computed_at") == newest), master)
    lab = F.col("health_label")
    return last_run.groupBy("sector").agg(
        F.count_if(lab == "EXCELLENT").alias("excellent"),
        F.count_if(lab.isin("WEAK", "POOR")).alias("needing_attention"))
