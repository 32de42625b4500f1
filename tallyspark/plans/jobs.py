"""Batch jobs that load and refresh the warehouse.

Each step computes its table from the landed files and swaps it in as a new
table version, so a job stopped at any step can simply be run again: steps
already done rewrite identical tables and nothing is duplicated.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import anomalies, audit, clean, insights, scoring, trends
from tallyspark.plans.books import Books
from tallyspark.session import stable_checkpoint
from tallyspark.sources.csv_files import scan_csv, write_csv
from tallyspark.sources.sql_dump import ingest_sql_dump
from tallyspark.sources.tables import CsvSheets
from tallyspark.sources.warehouse import WAREHOUSE_SCHEMAS, Warehouse, create_warehouse

STAR_TABLES = ["dim_company", "dim_sector", "dim_year", "dim_health_label", "fact_profit_loss",
               "fact_balance_sheet", "fact_cash_flow", "fact_analysis", "fact_pros_cons", "fact_documents"]


def _with_year_id(fact: DataFrame, dim_year: DataFrame) -> DataFrame:
    """Attach year_id by label; rows whose label is not in the period dimension drop out."""
    return fact.join(dim_year.select("year_label", "year_id"), "year_label", "inner")


def load_star(spark: SparkSession, raw_root: str, warehouse_root: str, books: Books | None = None) -> DataFrame:
    """Load the cleaned sheets into the star schema; return (table_name, row_count).

    Facts of unknown companies or periods are dropped; ``load_outcomes`` counts them per file and ``load_quarantine``
    keeps them. Dimensions keep their ids across reloads (new sectors and periods are numbered after the existing
    ones). ``sector_mapping`` holds the sector given to each company.
    """
    b = books or Books(spark, raw_root).run
    wh = Warehouse(spark, warehouse_root)
    create_warehouse(spark, warehouse_root)
    wh.upsert("dim_company", b.master, ["symbol"])
    wh.replace_table("sector_mapping", b.master.select("symbol", "sector"))
    wh.replace_table("load_outcomes", audit_load(spark, raw_root, warehouse_root, b))
    wh.replace_table("dim_sector", clean.build_sector_dim(b.master, wh.read("dim_sector")))
    dim_year = clean.build_dim_year(b.raw.profitandloss, b.raw.balancesheet, b.raw.cashflow,
                                    existing=wh.read("dim_year"))
    wh.replace_table("dim_year", dim_year)
    wh.upsert("dim_health_label", clean.health_bands(spark), ["label_name"])
    years = wh.read("dim_year")
    for name, fact in (("fact_profit_loss", b.pl), ("fact_balance_sheet", b.bs), ("fact_cash_flow", b.cf)):
        wh.upsert(name, _with_year_id(b.known(fact), years).drop("year_label", "fiscal_year", "sort_order"),
                  ["symbol", "year_id"])
    wh.upsert("fact_analysis", b.known(b.parsed_growth), ["symbol", "period"])
    manual = b.known(b.pros_cons).withColumns({"rule": F.lit(None).cast("string"),
                                               "confidence": F.lit(None).cast("double")})
    wh.replace_slices("fact_pros_cons", manual, ["MANUAL"])
    wh.replace_table("fact_documents", clean.load_report_links(b.raw.report_links, b.master))
    return wh.counts(STAR_TABLES)


def write_score_run(wh: Warehouse, scores: DataFrame, as_of: datetime | str) -> None:
    """Replace the run day of ``as_of`` in the score history with ``scores`` (even if empty)."""
    run_day = F.to_date(scoring.run_time(as_of))
    day = wh.spark.range(1).select(run_day.alias("d")).first()["d"]
    wh.replace_slices("fact_ml_scores", scores.withColumn("run_day", F.lit(day)), [day])


def backfill_score_history(spark: SparkSession, raw_root: str, warehouse_root: str) -> DataFrame:
    """Fill the score history with a run per past fiscal year; returns the scores written.

    Each run replaces the rows of its own run day and no others, so a repeated backfill changes nothing.
    """
    b = Books(spark, raw_root).run
    b.write_ahead("master", "pl", "bs", "cf")
    scores = stable_checkpoint(scoring.scores_by_year(b.pl, b.bs, b.cf, b.master))
    by_day = scores.withColumn("run_day", F.to_date("computed_at"))
    days = b.pl.filter(F.col("fiscal_year").isNotNull()).select(F.make_date("fiscal_year", F.lit(3), F.lit(31)).alias("d")).distinct()
    Warehouse(spark, warehouse_root).replace_slices("fact_ml_scores", by_day, sorted(r["d"] for r in days.collect()))
    return scores


def audit_load(spark: SparkSession, raw_root: str, warehouse_root: str, books: Books | None = None) -> DataFrame:
    """What became of each landed statement and growth row, counted per file; rejected rows go to ``load_quarantine``."""
    b = books or Books(spark, raw_root)
    sheets = {name: getattr(b.raw, name) for name in (*clean.STATEMENT_NUMBERS, "analysis")}
    rows = stable_checkpoint(audit.landed_rows(sheets, b.master))
    Warehouse(spark, warehouse_root).replace_table("load_quarantine", rows.filter(F.col("outcome").isNotNull()))
    return audit.count_outcomes(rows)


def load_filings_export(spark: SparkSession, raw_root: str, warehouse_root: str) -> DataFrame:
    """Rows of the filings database's text dump; ``filings_statements`` counts the statements read and skipped."""
    rows, report = ingest_sql_dump(Books(spark, raw_root).raw.dump_lines)
    Warehouse(spark, warehouse_root).replace_table("filings_statements", report)
    return rows


def reconcile_filings(spark: SparkSession, raw_root: str, warehouse_root: str) -> DataFrame:
    """Compare the filings database's export with the sheets, row by row; unmatched rows go to ``filings_unmatched``."""
    raw = Books(spark, raw_root).raw
    exported = load_filings_export(spark, raw_root, warehouse_root)
    sheets = audit.sheet_filings({"analysis": raw.analysis, "prosandcons": raw.prosandcons, "documents": raw.report_links})
    pairs = stable_checkpoint(audit.pair_off(exported, sheets))
    left = F.inline(F.array(*[F.struct(F.lit(side).alias("side"), (F.col(f"{side}_rows") - F.col("matched")).alias("copies")) for side in ("export", "sheet")]))
    Warehouse(spark, warehouse_root).replace_table("filings_unmatched", pairs.select("table_name", "row_id", "vals", left).filter(F.col("copies") > 0))
    tables = spark.createDataFrame([(name,) for name in ("analysis", "prosandcons", "documents")], "table_name string")
    totals = pairs.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("export_rows", "sheet_rows", "matched")])
    known = tables.join(totals, "table_name", "left").fillna(0)
    return known.select("table_name", "export_rows", "sheet_rows", "matched", (F.col("export_rows") - F.col("matched")).alias("only_in_export"),
                        (F.col("sheet_rows") - F.col("matched")).alias("only_in_sheets"))


def publish_clean_csv(spark: SparkSession, csv_root: str, raw_root: str, out_root: str) -> DataFrame:
    """Clean sheets that landed as CSV folders under ``csv_root`` and publish nine tables as CSV under ``out_root``.

    The sector map comes from ``raw_root``. Returns rows, null cells and characters of each table as read back.
    """
    b = Books(spark, raw_root, raw=CsvSheets(spark, csv_root, raw_root)).run
    tables = {"companies": b.master, "sector_mapping": b.master.select("symbol", "sector"), "profitandloss": b.pl, "balancesheet": b.bs,
              "cashflow": b.cf, "analysis": b.parsed_growth, "prosandcons": b.pros_cons,
              "documents": clean.load_report_links(b.raw.report_links, b.master), "dim_year": b.dim_year}
    parts = []
    for name, table in tables.items():
        write_csv(table, f"{out_root}/{name}")
        back = scan_csv(spark, f"{out_root}/{name}", table.schema)
        nulls = sum((F.col(c).isNull().cast("long") for c in back.columns), F.lit(0))
        length = sum((F.coalesce(F.length(c), F.lit(0)) for c, kind in back.dtypes if kind == "string"), F.lit(0))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count"), total(nulls).alias("null_cells"), total(length).alias("text_length"))
                     .select(F.lit(name).alias("table_name"), "row_count", "null_cells", "text_length"))
    return reduce(DataFrame.unionByName, parts)


def nightly_scoring(spark: SparkSession, raw_root: str, warehouse_root: str, as_of: datetime | str, books: Books | None = None) -> DataFrame:
    """Score every company for ``as_of``, replace that day's scores and the ML insights."""
    b = books or Books(spark, raw_root).run
    wh = Warehouse(spark, warehouse_root)
    create_warehouse(spark, warehouse_root)
    scores = b.scores(as_of)
    write_score_run(wh, scores, as_of)
    feats = insights.statement_features(b.pl, b.bs, b.cf, b.growth, b.master)
    machine = insights.statement_strengths(feats).unionByName(insights.statement_risks(feats))
    wh.replace_slices("fact_pros_cons", machine.select("symbol", "is_pro", F.col("message").alias("text"), "source", "rule", "confidence"), ["ML"])
    return scores.select("symbol", "computed_at", "overall_score", "health_label")


def refresh_warehouse(spark: SparkSession, raw_root: str, warehouse_root: str, as_of: datetime | str) -> DataFrame:
    """The whole nightly batch in dependency order; returns the six load checks."""
    b = Books(spark, raw_root).run
    wh = Warehouse(spark, warehouse_root)
    load_star(spark, raw_root, warehouse_root, b)
    checks = clean.quality_checks(b.master, b.pl, b.bs, b.cf, wh.read("dim_year"), wh.read("dim_health_label"))
    wh.upsert("fact_stock_price", b.prices, ["symbol", "price_date"])
    wh.upsert("fact_analysis", b.growth, ["symbol", "period"])
    nightly_scoring(spark, raw_root, warehouse_root, as_of, b)
    forest = anomalies.isolation_forest(anomalies.anomaly_features(b.pl, b.bs, b.cf))
    flags = b.known(anomalies.combine_anomaly_flags(anomalies.zscore_anomalies(b.pl, b.bs, b.master), forest, as_of))
    wh.replace_slices("fact_anomaly_flags", flags, ["zscore", "isolation_forest"])
    peers = b.peers
    known = b.master.select("symbol")
    peers = peers.join(known, "symbol", "left_semi").join(known.withColumnRenamed("symbol", "peer_symbol"),
                                                          "peer_symbol", "left_semi")
    wh.replace_table("fact_peer_mapping", peers)
    wh.replace_table("fact_trend_labels", trends.trend_labels(b.pl, b.master))
    return checks


def warehouse_counts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """(table_name, row_count) of every warehouse table."""
    return Warehouse(spark, warehouse_root).counts(list(WAREHOUSE_SCHEMAS))


def restatement_batches(b: Books) -> tuple[DataFrame, DataFrame]:
    """(target, batch): profit-and-loss cleaned from original files and from restatement files."""
    raw = b.raw.profitandloss
    restated = F.col("source_file").contains("_restated")
    return clean.clean_profit_loss(raw.filter(~restated)), clean.clean_profit_loss(raw.filter(restated))


RESTATED_COLUMNS = ["symbol", "year_label", "sales", "operating_profit", "net_profit", "eps"]


def merge_restatements(target: DataFrame, batch: DataFrame, warehouse_root: str) -> DataFrame:
    """Load ``target`` as table ``profit_loss_restated`` and merge ``batch`` into it; ``from_batch`` marks its rows.

    Batch keys replace target rows (NULLs included), new keys are added. The merged table appears as a new
    version at once, and ``Warehouse.last_upsert`` tells how many rows there were before and after.
    """
    wh = Warehouse(target.sparkSession, warehouse_root)
    wh.replace_table("profit_loss_restated", target.select(*RESTATED_COLUMNS, F.lit(False).alias("from_batch")))
    wh.upsert("profit_loss_restated", batch.select(*RESTATED_COLUMNS, F.lit(True).alias("from_batch")), ["symbol", "year_label"])
    return wh.read("profit_loss_restated")
