"""Value companies by their share prices: ratios, risk, and returns after a health score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.ranking import exact_quantiles
from tallyspark.operators.panel import latest_snapshot
from tallyspark.session import stable_checkpoint


def valuation_ratios(master: DataFrame, pl: DataFrame, prices: DataFrame) -> DataFrame:
    """Price to earnings, price to book and dividend yield of known companies with a price, and their sector's median P/E.

    Earnings per share are those of the trailing twelve months, or else the latest reported ones. Ratios over
    earnings, book value or a price that are not above 0 are null.
    """
    latest = prices.groupBy("symbol").agg(F.max("price_date").alias("price_date"), F.max_by("close_price", "price_date").alias("close_price"))
    trailing = pl.filter(F.col("fiscal_year").isNull()).groupBy("symbol").agg(F.max("eps").alias("_ttm"))
    reported = latest_snapshot(pl, ["eps", "dividend_payout_pct"]).withColumnRenamed("eps", "_reported")
    joined = (master.select("symbol", "sector", "book_value").join(latest, "symbol").join(trailing, "symbol", "left").join(reported, "symbol", "left")
              .withColumn("eps", F.coalesce("_ttm", "_reported")))
    eps, price = F.col("eps"), F.col("close_price")
    valued = stable_checkpoint(joined.select(
        "symbol", "sector", "price_date", "close_price", "eps", F.when(eps > 0, price / eps).alias("pe"),
        F.when(F.col("book_value") > 0, price / F.col("book_value")).alias("pb"),
        F.when((eps > 0) & (price > 0), F.col("dividend_payout_pct") * eps / price).alias("dividend_yield_pct")))
    medians = exact_quantiles(valued, ["sector"], "pe", [0.5]).select("sector", F.col("q")[0].alias("sector_median_pe"))
    return valued.join(medians, "sector", "left").select(
        "symbol", "sector", "price_date", "close_price", "eps", "pe", "pb", "dividend_yield_pct", "sector_median_pe")


def monthly_returns(prices: DataFrame) -> DataFrame:
    """(symbol, price_date, monthly_return) against the price on the same day of the calendar month before, where there is one above 0."""
    next_month = F.add_months("price_date", 1)
    before = prices.filter((F.col("close_price") > 0) & (F.dayofmonth(next_month) == F.dayofmonth("price_date"))).select(
        "symbol", next_month.alias("price_date"), F.col("close_price").alias("_base"))
    return prices.join(before, ["symbol", "price_date"]).select("symbol", "price_date", (F.col("close_price") / F.col("_base") - 1.0).alias("monthly_return"))


def share_risk(prices: DataFrame) -> DataFrame:
    """Yearly volatility, slope against the market's mean return, and worst fall from a peak, per share with two returns or more."""
    returns = monthly_returns(prices)
    market = returns.groupBy("price_date").agg(F.avg("monthly_return").alias("_market"))  # one row a date
    moves = returns.join(F.broadcast(market), "price_date").groupBy("symbol").agg(
        F.count("monthly_return").alias("months"), (F.stddev_samp("monthly_return") * F.sqrt(F.lit(12.0)) * 100.0).alias("volatility_pct"),
        F.regr_slope("monthly_return", "_market").alias("beta")).filter(F.col("months") >= 2)
    so_far = Window.partitionBy("symbol").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    peaks = prices.withColumn("_peak", F.max("close_price").over(so_far))
    falls = peaks.filter(F.col("_peak") > 0).groupBy("symbol").agg(F.min((F.col("close_price") / F.col("_peak") - 1.0) * 100.0).alias("max_drawdown_pct"))
    return moves.join(falls, "symbol", "left").withColumn("max_drawdown_pct", F.coalesce("max_drawdown_pct", F.lit(0.0)))


def score_return_study(history: DataFrame, prices: DataFrame) -> DataFrame:
    """Share returns in the year from July after each scoring run, by health label and for ALL companies of the run."""
    july = prices.filter((F.month("price_date") == 7) & (F.dayofmonth("price_date") == 1))
    at = lambda shift, name: july.select("symbol", (F.year("price_date") - shift).alias("fiscal_year"), F.col("close_price").alias(name))
    change = (F.col("_end") / F.col("_start") - 1.0) * 100.0
    earned = (history.select("symbol", F.year("computed_at").alias("fiscal_year"), "health_label")
              .join(at(0, "_start").filter(F.col("_start") > 0), ["symbol", "fiscal_year"]).join(at(1, "_end"), ["symbol", "fiscal_year"])
              .select("fiscal_year", F.explode(F.array("health_label", F.lit("ALL"))).alias("health_label"), change.alias("earned")).filter(F.col("earned").isNotNull()))
    earned = stable_checkpoint(earned)
    # A run has a handful of labels, so there are few medians.
    medians = stable_checkpoint(exact_quantiles(earned, ["fiscal_year", "health_label"], "earned", [0.5]).select(
        "fiscal_year", "health_label", F.col("q")[0].alias("median_return_pct")))
    of_all = medians.filter("health_label = 'ALL'").select("fiscal_year", F.col("median_return_pct").alias("_all"))
    found = earned.join(F.broadcast(of_all), "fiscal_year").groupBy("fiscal_year", "health_label").agg(
        F.count(F.lit(1)).alias("companies"), F.avg("earned").alias("mean_return_pct"), F.avg((F.col("earned") > F.col("_all")).cast("double")).alias("beat_share"))
    return found.join(medians, ["fiscal_year", "health_label"]).select(
        "fiscal_year", "health_label", "companies", "mean_return_pct", "median_return_pct", "beat_share")
