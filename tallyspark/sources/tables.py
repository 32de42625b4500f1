"""Declared schemas and readers for the landed raw tables.

Sheet tables hold every data cell as text, named by position, plus the lineage
columns ``source_file`` and ``source_row`` that define load order. Schemas are
declared here and never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.sources.csv_files import scan_csv

_LINEAGE = [("source_file", T.StringType()), ("source_row", T.LongType())]

SHEET_COLUMNS: dict[str, list[str]] = {
    "companies": ["id", "symbol", "company_logo", "company_name", "chart_link", "about_company",
                  "website", "nse_profile", "bse_profile", "face_value", "book_value",
                  "roce_percentage", "roe_percentage"],
    "profitandloss": ["id", "company_id", "year", "sales", "expenses", "operating_profit",
                      "opm_percentage", "other_income", "interest", "depreciation",
                      "profit_before_tax", "tax_percentage", "net_profit", "eps", "dividend_payout"],
    "balancesheet": ["id", "company_id", "year", "equity_capital", "reserves", "borrowings",
                     "other_liabilities", "total_liabilities", "fixed_assets", "cwip",
                     "investments", "other_asset", "total_assets"],
    "cashflow": ["id", "company_id", "year", "operating_activity", "investing_activity",
                 "financing_activity", "net_cash_flow"],
    "analysis": ["id", "company_id", "compounded_sales_growth", "compounded_profit_growth",
                 "stock_price_cagr", "roe"],
    "prosandcons": ["id", "company_id", "pros", "cons"],
    "report_links": ["id", "company_id", "year", "annual_report_url"],
}


def sheet_schema(name: str) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in SHEET_COLUMNS[name]]
    fields += [T.StructField(c, t, True) for c, t in _LINEAGE]
    return T.StructType(fields)


SECTOR_MAP_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType(), True),
    T.StructField("sector", T.StringType(), True),
])

PRICE_QUOTES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType(), True),
    T.StructField("price_date", T.DateType(), True),
    T.StructField("close", T.DoubleType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("source_row", T.LongType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])

DUMP_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

RAW_SCHEMAS: dict[str, T.StructType] = {name: sheet_schema(name) for name in SHEET_COLUMNS}
RAW_SCHEMAS["sector_map"] = SECTOR_MAP_SCHEMA
RAW_SCHEMAS["price_quotes"] = PRICE_QUOTES_SCHEMA
RAW_SCHEMAS["dump_lines"] = DUMP_LINES_SCHEMA


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy access to the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)


class CsvSheets(RawTables):
    """Landed tables whose sheets are CSV folders ``<csv_root>/<name>``; other tables are read as usual."""

    def __init__(self, spark: SparkSession, csv_root: str, root: str):
        super().__init__(spark, root)
        self.csv_root = csv_root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SHEET_COLUMNS:
            return scan_csv(self.spark, f"{self.csv_root}/{name}", RAW_SCHEMAS[name])
        return super().__getattr__(name)
