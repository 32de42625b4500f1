"""Financial health scores: six 0-100 dimension scores and a weighted overall score.

Each dimension reads each company's latest values (last non-null per column
over fiscal years) and maps them through fixed min-max bands. Every score is
rounded to 2 decimals before weighting. The only whole-population step, the
percentile ranks of the trend score, uses the distributed ranking helper.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import minmax_score, ratio, round_half_away, weighted_sum
from tallyspark.functions.ranking import with_average_rank
from tallyspark.operators.clean import health_label
from tallyspark.operators.growth import period_cagr
from tallyspark.operators.panel import annual_rows, history_order, latest_values, yoy_growth
from tallyspark.session import stable_checkpoint

# Overall-score weights per dimension, in display order.
DIMENSION_WEIGHTS = {
    "profitability": 0.25,
    "growth": 0.20,
    "leverage": 0.15,
    "cashflow": 0.20,
    "dividend": 0.10,
    "trend": 0.10,
}
MISSING_SCORE = 50.0
SCORE_COLUMNS = [f"{d}_score" for d in DIMENSION_WEIGHTS]
HEALTH_COLUMNS = ["symbol", "computed_at", "overall_score", *SCORE_COLUMNS, "health_label"]


def run_time(as_of: datetime | str) -> Column:
    """A run time as a timestamp literal, read in the session time zone."""
    text = as_of.strftime("%Y-%m-%d %H:%M:%S") if isinstance(as_of, datetime) else str(as_of)
    return F.to_timestamp(F.lit(text))


def _score(terms: list[tuple[float, Column]]) -> Column:
    return round_half_away(weighted_sum(terms), 2)


def score_profitability(pl: DataFrame) -> DataFrame:
    """0.4 mm(net margin, -20, 40) + 0.4 mm(operating margin, -10, 50) + 0.2 mm(coverage, 0, 30)."""
    latest = latest_values(pl, ["net_profit_margin_pct", "operating_profit", "sales", "interest_coverage"])
    op_margin = F.when(F.col("sales") != 0, 100.0 * F.col("operating_profit") / F.col("sales"))
    return latest.select("symbol", _score([
        (0.4, minmax_score("net_profit_margin_pct", -20, 40)),
        (0.4, minmax_score(op_margin, -10, 50)),
        (0.2, minmax_score("interest_coverage", 0, 30)),
    ]).alias("profitability_score"))


def score_growth(pl: DataFrame, growth: DataFrame) -> DataFrame:
    """0.5 mm(3Y sales CAGR, else mean yearly sales growth, else 0; -5, 30) + 0.5 mm(3Y profit CAGR, -10, 40)."""
    companies = annual_rows(pl).select("symbol").distinct()
    three = growth.filter(F.col("period") == "3Y").select(
        "symbol", F.col("compounded_sales_growth_pct").alias("_s3"),
        F.col("compounded_profit_growth_pct").alias("_p3"))
    mean_yoy = yoy_growth(pl).groupBy("symbol").agg(F.avg("sales_yoy_pct").alias("_yoy"))
    joined = companies.join(three, "symbol", "left").join(mean_yoy, "symbol", "left")
    s = F.coalesce(F.col("_s3"), F.col("_yoy"), F.lit(0.0))
    return joined.select("symbol", _score([
        (0.5, minmax_score(s, -5, 30)),
        (0.5, minmax_score("_p3", -10, 40)),
    ]).alias("growth_score"))


def score_leverage(bs: DataFrame) -> DataFrame:
    """0.6 mm(-D/E, -10, 0) with a missing D/E taken as 5, + 0.4 mm(equity ratio, 0, 1)."""
    latest = latest_values(bs, ["debt_to_equity", "equity_ratio"])
    de = F.coalesce(F.col("debt_to_equity"), F.lit(5.0))
    return latest.select("symbol", _score([
        (0.6, minmax_score(-de, -10, 0)),
        (0.4, minmax_score("equity_ratio", 0, 1)),
    ]).alias("leverage_score"))


def score_cashflow(cf: DataFrame, pl: DataFrame) -> DataFrame:
    """0.4 mm(OCF, -5000, 50000) + 0.3 mm(FCF, -10000, 40000) + 0.3 mm(OCF / profit, -2, 5)."""
    cash = latest_values(cf, ["operating_activity", "free_cash_flow"])
    profit = latest_values(pl, ["net_profit"])
    joined = cash.join(profit, "symbol", "left")
    conversion = ratio("operating_activity", "net_profit")
    return joined.select("symbol", _score([
        (0.4, minmax_score("operating_activity", -5000, 50000)),
        (0.3, minmax_score("free_cash_flow", -10000, 40000)),
        (0.3, minmax_score(conversion, -2, 5)),
    ]).alias("cashflow_score"))


def score_dividend(pl: DataFrame) -> DataFrame:
    """0.6 mm(years with payout > 0, 0, 12) + 0.4 mm(latest payout, 0, 80)."""
    order = F.struct(*history_order())
    payout = F.col("dividend_payout_pct")
    agg = annual_rows(pl).groupBy("symbol").agg(
        F.count_if(payout > 0).alias("_years"),
        F.max_by(payout, F.when(payout.isNotNull(), order)).alias("_latest"),
    )
    return agg.select("symbol", _score([
        (0.6, minmax_score("_years", 0, 12)),
        (0.4, minmax_score("_latest", 0, 80)),
    ]).alias("dividend_score"))


def trend_slopes(pl: DataFrame, years_back: int = 3, newest: Column | None = None) -> DataFrame:
    """Least-squares slopes of sales and profit on row number over recent fiscal years.

    Recent means fiscal_year >= ``newest`` (default: the largest fiscal year of any company) - years_back.
    """
    rows = annual_rows(pl)
    newest = rows.agg(F.max("fiscal_year")).scalar() if newest is None else newest
    recent = rows.filter(F.col("fiscal_year") >= newest - years_back)
    w = Window.partitionBy("symbol").orderBy(*history_order())
    numbered = recent.withColumn("_x", (F.row_number().over(w) - 1).cast("double"))
    slopes = numbered.groupBy("symbol").agg(
        F.regr_slope("sales", "_x").alias("_ss"), F.regr_slope("net_profit", "_x").alias("_ps"))
    return slopes.select(
        "symbol",
        round_half_away(F.coalesce(F.col("_ss"), F.lit(0.0)), 6).alias("sales_slope"),
        round_half_away(F.coalesce(F.col("_ps"), F.lit(0.0)), 6).alias("profit_slope"),
    )


def score_trend(pl: DataFrame, run: Column | None = None) -> DataFrame:
    """Mean of the percentile ranks, among all companies, of the sales and profit slopes.

    Percentile = average 1-based rank (ties share the mean rank) / companies * 100. With ``run``, the
    newest fiscal year of each row's scoring run, companies are compared within their run.
    """
    slopes = trend_slopes(pl, newest=run).withColumn("_run", F.lit(0) if run is None else run)
    slopes = stable_checkpoint(slopes)
    companies = slopes.groupBy("_run").agg(F.count(F.lit(1)).alias("_companies"))  # one row a run
    by_profit = with_average_rank(slopes.select("symbol", "_run", "profit_slope"), "profit_slope", "_rp", by=("_run",))
    ranked = (with_average_rank(slopes, "sales_slope", "_rs", by=("_run",)).join(by_profit.select("symbol", "_rp"), "symbol")
              .join(F.broadcast(companies), "_run"))
    percentile = lambda rank: F.col(rank) / F.col("_companies") * 100.0
    return ranked.select("symbol", "sales_slope", "profit_slope",
                         round_half_away((percentile("_rs") + percentile("_rp")) / 2.0, 2).alias("trend_score"))


def dimension_scores(pl: DataFrame, bs: DataFrame, cf: DataFrame, growth: DataFrame, run: Column | None = None) -> DataFrame:
    """All six dimension scores per company, outer-joined; a missing score stays NULL. ``run`` is as in ``score_trend``."""
    frames = [
        score_profitability(pl),
        score_growth(pl, growth),
        score_leverage(bs),
        score_cashflow(cf, pl),
        score_dividend(pl),
        score_trend(pl, run).select("symbol", "trend_score"),
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.join(frame, "symbol", "full")
    return out


def overall_scores(scores: DataFrame, computed_at: Column) -> DataFrame:
    """Weighted overall score and label from dimension scores per company; a missing dimension counts as 50."""
    filled = scores.select("symbol", computed_at.alias("computed_at"), *[F.coalesce(F.col(c), F.lit(MISSING_SCORE)).alias(c) for c in SCORE_COLUMNS])
    overall = round_half_away(
        sum(F.col(f"{d}_score") * F.lit(w) for d, w in DIMENSION_WEIGHTS.items()), 2)
    return filled.withColumn("overall_score", overall).withColumn("health_label", health_label("overall_score")).select(*HEALTH_COLUMNS)


def health_scores(scores: DataFrame, master: DataFrame, as_of: datetime | str) -> DataFrame:
    """Weighted overall score and label per known company, from its dimension scores, for one run time ``as_of``.

    A missing dimension counts as 50; dimension columns hold the filled values.
    """
    return overall_scores(scores.join(master.select("symbol"), "symbol", "left_semi"), run_time(as_of))


def scores_by_year(pl: DataFrame, bs: DataFrame, cf: DataFrame, master: DataFrame) -> DataFrame:
    """What each fiscal year's scores would have been: one run per fiscal year of ``pl``, from the rows up to that year.

    All runs are scored at once. A statement row belongs to the run of its own year and to those of
    later years, and (run, company) takes the place of the company. The stated growth figures carry no dates, so
    growth comes from the statements alone. A run is dated 31 March of its year.
    """
    years = annual_rows(pl).agg(F.array_sort(F.collect_set("fiscal_year")).alias("years"))  # one row, bounded by the calendar

    def by_run(rows: DataFrame) -> DataFrame:
        dated = annual_rows(rows).withColumn("_years", years.scalar())
        later = F.filter("_years", lambda y: y >= F.col("fiscal_year"))
        return dated.withColumn("_run", F.explode(later)).withColumn("symbol", F.struct(F.col("_run").alias("run"), "symbol")).drop("_years", "_run")

    pl, bs, cf = by_run(pl), by_run(bs), by_run(cf)
    growth = period_cagr(pl).select("symbol", "period", F.col("sales_cagr_pct").alias("compounded_sales_growth_pct"),
                                    F.col("profit_cagr_pct").alias("compounded_profit_growth_pct"))
    scored = dimension_scores(pl, bs, cf, growth, run=F.col("symbol.run"))
    out = overall_scores(scored, F.make_timestamp(F.col("symbol.run"), F.lit(3), F.lit(31), F.lit(0), F.lit(0), F.lit(0)))
    return out.withColumn("symbol", F.col("symbol.symbol")).join(master.select("symbol"), "symbol", "left_semi").select(*HEALTH_COLUMNS)


def score_contributions(scores: DataFrame) -> DataFrame:
    """Six rows per company: dimension, weight, filled score and score * weight."""
    rows = F.array(*[F.struct(F.lit(d).alias("dimension"), F.lit(w).alias("weight"),
                              F.col(f"{d}_score").alias("score")) for d, w in DIMENSION_WEIGHTS.items()])
    out = scores.select("symbol", F.inline(rows))
    return out.withColumn("contribution", F.col("score") * F.col("weight"))


def weight_sensitivity(scores: DataFrame, delta: float = 0.05) -> DataFrame:
    """Mean absolute change of the overall score when one weight is raised by ``delta``
    (capped at 1) and all weights are renormalised; one aggregate for all six."""
    aggs = []
    for d in DIMENSION_WEIGHTS:
        raised = {k: (min(w + delta, 1.0) if k == d else w) for k, w in DIMENSION_WEIGHTS.items()}
        total = sum(raised.values())
        new = sum(F.col(f"{k}_score") * F.lit(w / total) for k, w in raised.items())
        aggs.append(F.avg(F.abs(new - F.col("overall_score"))).alias(d))
    wide = scores.agg(*aggs)
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("mean_abs_change")) for d in DIMENSION_WEIGHTS])))
    top = F.max("mean_abs_change").over(Window.partitionBy(F.lit(0)))
    return long.withColumn("most_sensitive", F.col("mean_abs_change") == top)


def health_label_changes(history: DataFrame) -> DataFrame:
    """Runs in which a company's health label differs from its run before, with the dimension that moved the score most that way."""
    order = Window.partitionBy("symbol").orderBy("computed_at")
    before = F.lag(F.struct("overall_score", "health_label", *SCORE_COLUMNS)).over(order)
    moved = history.withColumn("_before", before).filter(F.col("_before.health_label") != F.col("health_label"))
    change = round_half_away(F.col("overall_score") - F.col("_before.overall_score"), 2)
    # Of equal shares the first dimension wins, as the one with the greatest negative place.
    shares = [F.struct(round_half_away(F.signum(change) * (F.col(f"{d}_score") - F.col(f"_before.{d}_score")) * w, 4).alias("share"),
                       F.lit(-i).alias("place"), F.lit(d).alias("dimension")) for i, (d, w) in enumerate(DIMENSION_WEIGHTS.items())]
    return moved.select("symbol", "computed_at", F.col("_before.health_label").alias("previous_label"), "health_label",
                        change.alias("score_change"), F.array_max(F.array(*shares))["dimension"].alias("driver"))
