"""Multi-year growth: CAGR of sales and profit, a return-on-equity proxy, share-price CAGR.

A company's fiscal history is collected into one sorted array per company (a
few dozen periods at most, bounded by the calendar), and the periods 10Y, 5Y
and 3Y are read off it by position with ``element_at``. The array work runs as
JVM higher-order functions, not Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import cagr, round_half_away
from tallyspark.operators.panel import annual_rows

CAGR_PERIODS = [("10Y", 10), ("5Y", 5), ("3Y", 3)]
GROWTH_COLUMNS = ["symbol", "period", "compounded_sales_growth_pct", "compounded_profit_growth_pct",
                  "stock_price_cagr_pct", "roe_pct"]


def _periods(include_ttm: bool = False) -> Column:
    items = [F.struct(F.lit(p).alias("period"), F.lit(y).alias("years")) for p, y in CAGR_PERIODS]
    if include_ttm:
        items.append(F.struct(F.lit("TTM").alias("period"), F.lit(1).alias("years")))
    return F.array(*items)


def fiscal_histories(pl: DataFrame) -> DataFrame:
    """(symbol, h, n): each company's fiscal rows as an array sorted in history order."""
    row = F.struct("fiscal_year", "sort_order", "year_label", "sales", "net_profit")
    return (
        annual_rows(pl).groupBy("symbol")
        .agg(F.sort_array(F.collect_list(row)).alias("h"))
        .withColumn("n", F.size("h"))
    )


def ttm_rows(pl: DataFrame) -> DataFrame:
    """Each company's trailing-twelve-months row (the one row without a fiscal year)."""
    return pl.filter(F.col("fiscal_year").isNull()).select(
        "symbol", F.col("sales").alias("ttm_sales"), F.col("net_profit").alias("ttm_profit"))


def period_cagr(pl: DataFrame, histories: DataFrame | None = None) -> DataFrame:
    """Sales and profit CAGR for 10Y, 5Y, 3Y from k = min(years, n - 1) rows back."""
    h = histories if histories is not None else fiscal_histories(pl)
    per = h.filter(F.col("n") >= 2).select("symbol", "h", "n", F.inline(_periods()))
    k = F.least(F.col("years"), F.col("n") - 1)
    start = F.element_at("h", F.col("n") - k)
    end = F.element_at("h", F.col("n"))
    both_positive = (start["net_profit"] > 0) & (end["net_profit"] > 0)
    return per.select(
        "symbol", "period",
        cagr(start["sales"], end["sales"], k).alias("sales_cagr_pct"),
        F.when(both_positive, cagr(start["net_profit"], end["net_profit"], k)).alias("profit_cagr_pct"),
    )


def ttm_growth(pl: DataFrame, histories: DataFrame | None = None) -> DataFrame:
    """One-year growth from the last fiscal row to the trailing-twelve-months row."""
    h = histories if histories is not None else fiscal_histories(pl)
    joined = h.filter(F.col("n") >= 1).join(ttm_rows(pl), "symbol")
    last = F.element_at("h", -1)
    ls, lp = last["sales"], last["net_profit"]
    ts, tp = F.col("ttm_sales"), F.col("ttm_profit")
    return joined.select(
        "symbol", F.lit("TTM").alias("period"),
        F.when(ls != 0, cagr(ls, ts, 1)).alias("sales_cagr_pct"),
        F.when((lp > 0) & (tp > 0), cagr(lp, tp, 1)).alias("profit_cagr_pct"),
    )


def _array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def roe_proxy(pl: DataFrame, master: DataFrame, histories: DataFrame | None = None) -> DataFrame:
    """Return-on-equity proxy: mean of the last k profits over the mean of the last k
    running totals of profit, in percent.

    It divides by cumulative profit, not by equity, hence "proxy". Missing
    profits are skipped. Without k + 1 profits or with a denominator <= 0 the
    company's stated ROE is used instead. The trailing year has a row whatever
    the length of the fiscal history, the other periods from two fiscal rows on.
    """
    h = histories if histories is not None else fiscal_histories(pl)
    has_ttm = pl.filter(F.col("fiscal_year").isNull()).select("symbol").distinct().withColumn("has_ttm", F.lit(True))
    profits = F.filter(F.transform("h", lambda r: r["net_profit"]), lambda x: x.isNotNull())
    base = (
        h.join(has_ttm, "symbol", "full")
        .withColumns({"n": F.coalesce("n", F.lit(0)), "p": F.coalesce(profits, F.array().cast("array<double>"))})
        .withColumn("m", F.size("p"))
        .withColumn("c", F.transform("p", lambda x, i: _array_sum(F.slice("p", 1, i + 1))))
        .join(master.select("symbol", "roe_percentage"), "symbol", "left")
    )
    per = base.select("symbol", "n", "p", "m", "c", "has_ttm", "roe_percentage", F.inline(_periods(True)))
    per = per.filter(F.when(F.col("period") == "TTM", F.col("has_ttm")).otherwise(F.col("n") >= 2))
    k = F.when(F.col("period") == "TTM", F.lit(1)).otherwise(F.greatest(F.least(F.col("years"), F.col("n") - 1), F.lit(1)))
    start = F.greatest(F.col("m") - k + 1, F.lit(1))
    num = _array_sum(F.slice("p", start, k)) / k
    den = _array_sum(F.slice("c", start, k)) / k
    enough = F.col("m") >= k + 1
    proxy = F.when(enough & (den > 0), round_half_away(100.0 * num / den, 2))
    return per.select("symbol", "period",
                      F.when(enough & (den > 0), proxy).otherwise(F.col("roe_percentage")).alias("roe_pct"))


def stock_cagr(prices: DataFrame, tasks: int | None = None) -> DataFrame:
    """Share-price CAGR for 10Y, 5Y, 3Y with an as-of lookup of the starting price.

    The start is the last price on or before (last date - years + 45 days);
    the span is measured in days / 365.25 from that price to the last one.
    Prices are sorted by symbol, in ``tasks`` tasks if given.
    """
    if tasks:
        prices = prices.repartition(tasks, "symbol")
    w = Window.partitionBy("symbol")
    dated = (prices.withColumn("_last", F.max("price_date").over(w))
             .withColumn("_count", F.count(F.lit(1)).over(w))
             .filter(F.col("_count") >= 2))
    aggs = [F.max_by(F.col("close_price"), F.col("price_date")).alias("last_close"),
            F.max("price_date").alias("last_date")]
    for period, years in CAGR_PERIODS:
        target = F.date_add(F.add_months(F.col("_last"), -12 * years), 45)
        aggs.append(F.max_by(F.struct(F.col("price_date").alias("d"), F.col("close_price").alias("c")),
                             F.when(F.col("price_date") <= target, F.col("price_date"))).alias(f"s{years}"))
    starts = dated.groupBy("symbol").agg(*aggs)
    per = starts.select("symbol", "last_close", "last_date", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(f"s{y}").alias("start")) for p, y in CAGR_PERIODS])))
    span = F.datediff(F.col("last_date"), F.col("start.d")) / 365.25
    ok = F.col("start").isNotNull() & (span >= 0.5) & (F.col("start.c") > 0) & (F.col("last_close") >= 0)
    value = (F.pow(F.col("last_close") / F.col("start.c"), 1.0 / span) - 1.0) * 100.0
    return per.select("symbol", "period", F.when(ok, round_half_away(value, 2)).alias("stock_cagr_pct"))


def statement_growth(pl: DataFrame, master: DataFrame) -> DataFrame:
    """Sales and profit growth computed from statements, for companies of the master."""
    h = fiscal_histories(pl)
    return period_cagr(pl, h).unionByName(ttm_growth(pl, h)).join(master.select("symbol"), "symbol", "left_semi")


def computed_growth(pl: DataFrame, prices: DataFrame, master: DataFrame, price_tasks: int | None = None) -> DataFrame:
    """Growth rows computed from statements and prices, for companies of the master."""
    out = (statement_growth(pl, master).join(roe_proxy(pl, master), ["symbol", "period"], "left")
           .join(stock_cagr(prices, price_tasks), ["symbol", "period"], "left"))
    return out.select(
        "symbol", "period",
        F.col("sales_cagr_pct").alias("compounded_sales_growth_pct"),
        F.col("profit_cagr_pct").alias("compounded_profit_growth_pct"),
        F.col("stock_cagr_pct").alias("stock_price_cagr_pct"),
        "roe_pct",
    )


def growth_analysis(pl: DataFrame, prices: DataFrame, master: DataFrame, parsed: DataFrame, price_tasks: int | None = None) -> DataFrame:
    """The growth-analysis fact: parsed rows of known companies, overwritten by computed rows."""
    computed = computed_growth(pl, prices, master, price_tasks)
    # Statements alone decide which rows are computed, so prices are not searched for these keys.
    kept = (parsed.join(master.select("symbol"), "symbol", "left_semi")
            .join(statement_growth(pl, master).select("symbol", "period"), ["symbol", "period"], "left_anti"))
    return kept.select(*GROWTH_COLUMNS).unionByName(computed.select(*GROWTH_COLUMNS))


def fallback_cagr(pl: DataFrame, parsed: DataFrame) -> DataFrame:
    """Dashboard CAGR for companies without growth rows, over all rows incl. TTM.

    NULL sales and profit count as 0, profit is floored at 0.01; TTM uses k = 1.
    """
    row = F.struct("sort_order", "year_label",
                   F.coalesce(F.col("sales"), F.lit(0.0)).alias("s"),
                   F.greatest(F.coalesce(F.col("net_profit"), F.lit(0.0)), F.lit(0.01)).alias("p"))
    hist = (pl.join(parsed.select("symbol").distinct(), "symbol", "left_anti")
            .groupBy("symbol").agg(F.sort_array(F.collect_list(row)).alias("h"))
            .withColumn("n", F.size("h")).filter(F.col("n") >= 2))
    per = hist.select("symbol", "h", "n", F.inline(_periods(True)))
    k = F.when(F.col("period") == "TTM", F.lit(1)).otherwise(F.least(F.col("years"), F.col("n") - 1))
    start = F.element_at("h", F.col("n") - k)
    end = F.element_at("h", F.col("n"))

    def rate(a: Column, b: Column) -> Column:
        return F.when((a > 0) & (b > 0), round_half_away((F.pow(b / a, 1.0 / k) - 1.0) * 100.0, 2))

    return per.select("symbol", "period", rate(start["s"], end["s"]).alias("sales_cagr_pct"),
                      rate(start["p"], end["p"]).alias("profit_cagr_pct"))
