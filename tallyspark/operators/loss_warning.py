"""Chance that a company reports a loss next fiscal year, learned from all companies' past statements.

Every past year of every company is one example: its figures are drawn from the years before it, its outcome is
whether it ended in a loss. A logistic regression over them runs as distributed Spark aggregates, so nothing is
sampled and only its few coefficients reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import ratio
from tallyspark.operators.panel import annual_rows, last_row_per_fiscal_year
from tallyspark.session import stable_checkpoint

SIGNALS = ["loss_odds", "last_loss", "margin_safety", "operating_margin", "cash_margin", "debt_to_equity"]


def _within(value: Column, low: float, high: float) -> Column:
    """``value`` held between two limits, 0 if unknown."""
    return F.coalesce(F.least(F.greatest(value, F.lit(low)), F.lit(high)), F.lit(0.0))


def yearly_signals(pl: DataFrame, bs: DataFrame, cf: DataFrame, targets: list[int]) -> DataFrame:
    """(symbol, target_year, reported_loss, signals): each company's reported years and ``targets``, seen from the years before.

    Years without any earlier profit-and-loss row are left out.
    """
    keys = ["symbol", "fiscal_year"]
    asked = annual_rows(pl).select("symbol").distinct().withColumn("fiscal_year", F.explode(F.array(*map(F.lit, targets))))
    years = (last_row_per_fiscal_year(pl, ["sales", "operating_profit", "net_profit"]).withColumn("_reported", F.lit(1))
             .join(last_row_per_fiscal_year(bs, ["debt_to_equity"]), keys, "left")
             .join(last_row_per_fiscal_year(cf, ["operating_activity"]), keys, "left")
             .join(asked, keys, "full"))
    earlier = Window.partitionBy("symbol").orderBy("fiscal_year").rangeBetween(Window.unboundedPreceding, -1)
    loss = F.col("net_profit") < 0
    staged = years.withColumns({"_loss": loss.cast("double"), "_margin": _within(ratio("net_profit", "sales"), -1.0, 1.0),
                                "_operating": ratio("operating_profit", "sales"), "_cash": ratio("operating_activity", "sales")})
    losses, known = F.coalesce(F.sum("_loss").over(earlier), F.lit(0.0)), F.count("_loss").over(earlier)
    return staged.select(
        "symbol", F.col("fiscal_year").cast("int").alias("target_year"), loss.alias("reported_loss"), F.count("_reported").over(earlier).alias("_years"),
        F.log((losses + 0.1) / (known - losses + 0.9)).alias("loss_odds"),  # as if one more year had been a tenth of a loss
        F.coalesce(F.last("_loss", ignorenulls=True).over(earlier), F.lit(0.0)).alias("last_loss"),
        _within(F.avg("_margin").over(earlier) / (F.coalesce(F.stddev_pop("_margin").over(earlier), F.lit(0.0)) + 0.02), -5.0, 5.0).alias("margin_safety"),
        _within(F.avg("_operating").over(earlier), -1.0, 1.0).alias("operating_margin"),
        _within(F.avg("_cash").over(earlier), -1.0, 1.0).alias("cash_margin"),
        _within(F.last("debt_to_equity", ignorenulls=True).over(earlier), -5.0, 5.0).alias("debt_to_equity"),
    ).filter(F.col("_years") > 0).drop("_years")


def loss_warning(pl: DataFrame, bs: DataFrame, cf: DataFrame, targets: tuple[int, ...] = (2024, 2025)) -> DataFrame:
    """(symbol, target_year, loss_probability, reported_loss) for every company with an earlier statement.

    The model of a target year learns only from outcomes of earlier years. ``reported_loss`` is null while the outcome is unknown.
    """
    to_vector = VectorAssembler(inputCols=SIGNALS, outputCol="features")
    signals = stable_checkpoint(yearly_signals(pl, bs, cf, list(targets)))
    outcomes = signals.filter(F.col("reported_loss").isNotNull()).select(
        "target_year", F.col("reported_loss").cast("double").alias("label"), F.lit(1.0).alias("weight"), *SIGNALS)
    # One light example of either outcome, so that there is a model even without any known loss or profit.
    light = signals.sparkSession.createDataFrame([(0.0,), (1.0,)], "label double").select(
        F.lit(None).cast("int").alias("target_year"), "label", F.lit(0.01).alias("weight"), *[F.lit(0.0).alias(c) for c in SIGNALS])
    parts = []
    for year in targets:
        past = outcomes.filter(F.col("target_year") < year).unionByName(light)
        model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-9, maxIter=200).fit(to_vector.transform(past))
        scored = model.transform(to_vector.transform(signals.filter(F.col("target_year") == year)))
        parts.append(scored.select("symbol", "target_year", vector_to_array("probability")[1].alias("loss_probability"), "reported_loss"))
    return reduce(DataFrame.unionByName, parts)
