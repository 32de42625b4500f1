"""Chances of a loss: what they may depend on, and how well they order companies."""

import os

from pyspark.sql import functions as F

from tallyspark.operators.loss_warning import loss_warning
from tallyspark.plans.books import Books


def chances(tables, targets=(2024, 2025)):
    return {(r["symbol"], r["target_year"]): (r["loss_probability"], r["reported_loss"]) for r in loss_warning(*tables, targets).collect()}


def test_only_earlier_years_count(spark, data_dir):
    b = Books(spark, os.path.join(data_dir, "sf0.001")).run
    tables = [b.pl, b.bs, b.cf]
    later = F.coalesce(F.col("fiscal_year") >= 2024, F.lit(True))
    changed = [b.pl.withColumn("net_profit", F.when(later, -1e6).otherwise(F.col("net_profit"))).withColumn("sales", F.when(later, 1.0).otherwise(F.col("sales"))),
               b.bs.filter(~later), b.cf.filter(~later)]
    before, after = chances(tables, (2024,)), chances(changed, (2024,))
    assert set(before) == set(after) == {(r["symbol"], 2024) for r in b.pl.filter("fiscal_year < 2024").select("symbol").distinct().collect()}
    assert all(abs(before[key][0] - after[key][0]) <= 0.001 for key in before)


def test_usual_losers_are_found(spark, data_dir):
    b = Books(spark, os.path.join(data_dir, "sf0.01")).run
    known = [(p, loss) for (_, year), (p, loss) in chances([b.pl, b.bs, b.cf]).items() if year == 2024 and loss is not None]
    losses, profits = ([p for p, loss in known if loss is side] for side in (True, False))
    above = sum((a > b) + (a == b) / 2 for a in losses for b in profits) / (len(losses) * len(profits))
    assert above >= 0.9 and abs(sum(p for p, _ in known) / len(known) - len(losses) / len(known)) <= 0.05


def test_few_or_no_statements(spark):
    pl = spark.createDataFrame([("A", "Mar 2023", 2023, 202303, 0.0, None, None), ("B", "Mar 2024", 2024, 202403, 5.0, 1.0, -2.0), ("C", "TTM", None, 999999, 5.0, 1.0, -2.0)],
                               "symbol string, year_label string, fiscal_year int, sort_order int, sales double, operating_profit double, net_profit double")
    bs = spark.createDataFrame([], "symbol string, year_label string, fiscal_year int, sort_order int, debt_to_equity double")
    cf = spark.createDataFrame([], "symbol string, year_label string, fiscal_year int, sort_order int, operating_activity double")
    got = chances([pl, bs, cf])
    assert set(got) == {("A", 2024), ("A", 2025), ("B", 2025)} and all(0 <= p <= 1 and loss is None for p, loss in got.values())
    assert chances([pl.limit(0), bs, cf]) == {}
