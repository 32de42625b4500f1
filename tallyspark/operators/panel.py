"""Per-company time-series operators over cleaned statement rows.

Every window here is partitioned by ``symbol``: a company's history is a few
dozen periods at most, so each partition stays small however many companies
there are, and one shuffle on ``symbol`` serves the whole stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import ratio, round_half_away

PL_MEASURES = ["sales", "operating_profit", "net_profit", "opm_pct", "eps", "dividend_payout_pct",
               "net_profit_margin_pct", "interest_coverage"]


def history_order() -> list[Column]:
    """Order of a company's fiscal history: fiscal year, then period, then label."""
    return [F.col("fiscal_year"), F.col("sort_order"), F.col("year_label")]


def history_window() -> Window:
    return Window.partitionBy("symbol").orderBy(*history_order())


def period_window() -> Window:
    """Order of all periods, trailing twelve months last: sort_order, then label."""
    return Window.partitionBy("symbol").orderBy("sort_order", "year_label")


def annual_rows(df: DataFrame) -> DataFrame:
    """Rows with a fiscal year (trailing-twelve-month rows left out; part years kept)."""
    return df.filter(F.col("fiscal_year").isNotNull())


def latest_values(df: DataFrame, columns: list[str], keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Per key, the last non-null value of each column in history order.

    One hash aggregate of ``max_by`` per column, with the order key nulled
    where the value is null, so one output row may mix years.
    """
    order = F.struct(*history_order())
    return annual_rows(df).groupBy(*keys).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns
    ])


def latest_snapshot(pl: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per company, last non-null value of each profit-and-loss measure over fiscal years."""
    return latest_values(pl, columns or PL_MEASURES)


def last_row(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per company, the whole row with the largest sort_order (ties by label), TTM included."""
    order = F.struct(F.col("sort_order"), F.col("year_label"))
    picked = df.groupBy("symbol").agg(F.max_by(F.struct(*columns), order).alias("_r"))
    return picked.select("symbol", "_r.*")


def yoy_growth(pl: DataFrame) -> DataFrame:
    """Year-on-year growth of sales and net profit per fiscal row, after forward fill."""
    w = history_window()
    filled = annual_rows(pl).withColumns({
        "_fs": F.last("sales", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_fp": F.last("net_profit", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    })
    out = filled.withColumns({
        "sales_yoy_pct": (ratio("_fs", F.lag("_fs").over(w)) - 1.0) * 100.0,
        "net_profit_yoy_pct": (ratio("_fp", F.lag("_fp").over(w)) - 1.0) * 100.0,
    })
    return out.select("symbol", "year_label", "sales_yoy_pct", "net_profit_yoy_pct")


def period_growth(pl: DataFrame) -> DataFrame:
    """Growth from one period to the next (TTM included), NULL as 0, base must be > 0."""
    w = period_window()
    s = F.coalesce(F.col("sales"), F.lit(0.0))
    p = F.coalesce(F.col("net_profit"), F.lit(0.0))
    staged = pl.withColumns({"_s": s, "_p": p})
    prev_s = F.lag("_s").over(w)
    prev_p = F.lag("_p").over(w)
    out = staged.withColumns({
        "sales_growth_pct": F.when(prev_s > 0, round_half_away((F.col("_s") - prev_s) / prev_s * 100.0, 1)),
        "profit_growth_pct": F.when(prev_p > 0, round_half_away((F.col("_p") - prev_p) / prev_p * 100.0, 1)),
    })
    return out.select("symbol", "year_label", "sales_growth_pct", "profit_growth_pct")


def last_n_periods(pl: DataFrame, n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """The last n rows per company by period order (TTM included), pos 1 = latest."""
    cols = columns or ["sales", "net_profit", "dividend_payout_pct"]
    w = Window.partitionBy("symbol").orderBy(F.col("sort_order").desc(), F.col("year_label").desc())
    ranked = pl.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n)
    return ranked.select("symbol", "year_label", F.col("pos").cast("int").alias("pos"), *cols)


def last_row_per_fiscal_year(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per (symbol, fiscal_year), the row with the largest sort_order (ties by label)."""
    order = F.struct(F.col("sort_order"), F.col("year_label"))
    picked = annual_rows(df).groupBy("symbol", "fiscal_year").agg(
        F.max_by(F.struct(*columns), order).alias("_r"))
    return picked.select("symbol", "fiscal_year", "_r.*")


def align_profit_and_cash(pl: DataFrame, cf: DataFrame, master: DataFrame | None = None) -> DataFrame:
    """Net profit beside operating cash flow per company and fiscal year.

    Each statement contributes its last row of the year, so two labels in one
    fiscal year never multiply rows. ocf_to_profit is 0 when profit is 0.
    """
    p = last_row_per_fiscal_year(pl, ["net_profit"])
    c = last_row_per_fiscal_year(cf, ["operating_activity"])
    joined = p.join(c, ["symbol", "fiscal_year"], "inner")
    if master is not None:
        joined = joined.join(master.select("symbol"), "symbol", "left_semi")
    np_ = F.col("net_profit")
    ocf = F.col("operating_activity")
    return joined.select(
        "symbol", "fiscal_year", "net_profit", "operating_activity",
        F.when(np_.isNull() | ocf.isNull(), F.lit(None).cast("double"))
        .when(np_ == 0, F.lit(0.0)).otherwise(ocf / np_).alias("ocf_to_profit"),
    )
