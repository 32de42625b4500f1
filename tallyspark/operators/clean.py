"""Clean raw sheet rows into typed, deduplicated rows of the warehouse.

Every function here is DataFrame in, DataFrame out. Deduplication keeps the
last row in load order (``source_file``, then ``source_row``) per key with one
hash aggregate of ``max_by``; the partial aggregate collapses repeated keys
before the shuffle, so a key repeated many times costs no more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.cells import clean_cell, exact_cell, parse_number, symbol_of
from tallyspark.functions.numeric import ratio, round_half_away
from tallyspark.functions.periods import PERIOD_FIELDS, is_period, with_period



def load_order() -> Column:
    """Sort key of load order: source file, then row within it."""
    return F.struct(F.col("source_file"), F.col("source_row"))


PL_AMOUNTS = ["sales", "expenses", "operating_profit", "other_income", "interest", "depreciation",
              "profit_before_tax", "net_profit", "eps"]
PL_PERCENTS = {"opm_pct": "opm_percentage", "tax_pct": "tax_percentage",
               "dividend_payout_pct": "dividend_payout"}
PL_COLUMNS = ["symbol", "year_label", "fiscal_year", "sort_order", "sales", "expenses",
              "operating_profit", "opm_pct", "other_income", "interest", "depreciation",
              "profit_before_tax", "tax_pct", "net_profit", "eps", "dividend_payout_pct",
              "net_profit_margin_pct", "expense_ratio_pct", "interest_coverage"]

BS_AMOUNTS = ["equity_capital", "reserves", "borrowings", "other_liabilities", "total_liabilities",
              "fixed_assets", "cwip", "investments", "other_asset", "total_assets"]
BS_COLUMNS = ["symbol", "year_label", "fiscal_year", "sort_order", *BS_AMOUNTS,
              "debt_to_equity", "equity_ratio"]

CF_AMOUNTS = ["operating_activity", "investing_activity", "financing_activity", "net_cash_flow"]
CF_COLUMNS = ["symbol", "year_label", "fiscal_year", "sort_order", *CF_AMOUNTS, "free_cash_flow"]

COMPANY_TEXT = ["company_logo", "website", "nse_profile", "bse_profile", "chart_link", "about_company"]
COMPANY_NUMBERS = ["face_value", "book_value", "roce_percentage", "roe_percentage"]
COMPANY_COLUMNS = ["symbol", "company_name", "sector", "company_logo", "website", "nse_profile",
                   "bse_profile", "chart_link", "about_company", *COMPANY_NUMBERS]

GROWTH_CELLS = {
    "compounded_sales_growth_pct": "compounded_sales_growth",
    "compounded_profit_growth_pct": "compounded_profit_growth",
    "stock_price_cagr_pct": "stock_price_cagr",
    "roe_pct": "roe",
}

DEFAULT_SECTOR = "Other"

# Health bands: label, lowest score, highest score, display colour.
HEALTH_BANDS = [
    ("EXCELLENT", 85.0, 100.0, "#2ECC71"),
    ("GOOD", 70.0, 85.0, "#82E0AA"),
    ("AVERAGE", 50.0, 70.0, "#F7DC6F"),
    ("WEAK", 35.0, 50.0, "#F0A500"),
    ("POOR", 0.0, 35.0, "#E74C3C"),
]


def dedupe_keep_last(df: DataFrame, keys: list[str], order: Column | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (default: load order)."""
    order = load_order() if order is None else order
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_last"))
    return picked.select(*keys, "_last.*")


# --------------------------------------------------------------------------- companies

def sector_mapping(sector_map: DataFrame) -> DataFrame:
    """(symbol, sector) with the symbol trimmed and upper-cased, the sector trimmed."""
    return (
        sector_map.select(symbol_of("symbol").alias("symbol"), clean_cell("sector").alias("sector"))
        .filter(F.col("symbol").isNotNull())
        .groupBy("symbol").agg(F.min("sector").alias("sector"))
    )


def clean_company_master(companies: DataFrame, sector_map: DataFrame) -> DataFrame:
    """dim_company: one cleaned row per symbol, sector from the map, else 'Other'."""
    typed = companies.select(
        symbol_of("symbol").alias("symbol"),
        clean_cell("company_name").alias("company_name"),
        *[exact_cell(c).alias(c) for c in COMPANY_TEXT],
        *[round_half_away(parse_number(c), 2).alias(c) for c in COMPANY_NUMBERS],
        "source_file", "source_row",
    ).filter(F.col("symbol").isNotNull())
    latest = dedupe_keep_last(typed, ["symbol"]).drop("source_file", "source_row")
    mapped = latest.join(sector_mapping(sector_map), "symbol", "left")
    return mapped.select(
        "symbol", "company_name",
        F.coalesce(F.col("sector"), F.lit(DEFAULT_SECTOR)).alias("sector"),
        *COMPANY_TEXT, *COMPANY_NUMBERS,
    ).select(*COMPANY_COLUMNS)


# --------------------------------------------------------------------------- periods

def statement_rows(raw: DataFrame, numbers: dict[str, str], dedupe: bool = True) -> DataFrame:
    """Symbol, parsed period and typed numbers of a statement sheet, bad rows dropped.

    With ``dedupe`` False every kept row stays, with its load-order columns. The numbers are parsed as one
    array: an expression for each would make the generated method too long for the JVM to compile.
    """
    texts = raw.select(
        symbol_of("company_id").alias("symbol"),
        clean_cell("year").alias("_year"),
        F.transform(F.array(*numbers.values()), parse_number).alias("_numbers"),
        "source_file", "source_row",
    )
    texts = texts.filter(F.col("symbol").isNotNull() & is_period("_year"))
    kept = with_period(texts, "_year").drop("_year", "is_half_year", "is_ttm")
    if dedupe:
        kept = dedupe_keep_last(kept, ["symbol", "year_label"])
    return kept.select("symbol", "year_label", "fiscal_year", "sort_order", *[F.col("_numbers")[i].alias(name) for i, name in enumerate(numbers)],
                       *([] if dedupe else ["source_file", "source_row"]))


# The number columns read from each statement sheet, by their cleaned names.
STATEMENT_NUMBERS = {
    "profitandloss": {c: c for c in PL_AMOUNTS} | PL_PERCENTS,
    "balancesheet": {c: c for c in BS_AMOUNTS},
    "cashflow": {c: c for c in CF_AMOUNTS},
}


def clean_profit_loss(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed profit-and-loss rows per (symbol, year_label) with margins and coverage.

    With ``dedupe`` False all readable rows are kept with source_file and source_row.
    """
    rows = statement_rows(raw, STATEMENT_NUMBERS["profitandloss"], dedupe)
    sales = F.col("sales")
    return rows.withColumns({
        "net_profit_margin_pct": F.when(sales > 0, round_half_away(100.0 * ratio("net_profit", sales), 2)),
        "expense_ratio_pct": F.when(sales > 0, round_half_away(100.0 * ratio("expenses", sales), 2)),
        "interest_coverage": F.when(F.col("interest") > 0,
                                    round_half_away(ratio("operating_profit", "interest"), 2)),
    }).select(*PL_COLUMNS, *([] if dedupe else ["source_file", "source_row"]))


def clean_balance_sheet(raw: DataFrame) -> DataFrame:
    """Typed balance-sheet rows with debt-to-equity and equity ratio (4 decimals)."""
    rows = statement_rows(raw, STATEMENT_NUMBERS["balancesheet"])
    equity = F.coalesce(F.col("equity_capital"), F.lit(0.0)) + F.coalesce(F.col("reserves"), F.lit(0.0))
    assets = F.col("total_assets")
    return rows.withColumns({
        "debt_to_equity": F.when(equity > 0, round_half_away(ratio("borrowings", equity), 4)),
        "equity_ratio": F.when(assets > 0, round_half_away(ratio(equity, assets), 4)),
    }).select(*BS_COLUMNS)


def clean_cash_flow(raw: DataFrame) -> DataFrame:
    """Typed cash-flow rows with free cash flow = operating + investing (NULL as 0)."""
    rows = statement_rows(raw, STATEMENT_NUMBERS["cashflow"])
    fcf = F.coalesce(F.col("operating_activity"), F.lit(0.0)) + F.coalesce(F.col("investing_activity"), F.lit(0.0))
    return rows.withColumn("free_cash_flow", fcf).select(*CF_COLUMNS)


DIM_YEAR_SCHEMA = T.StructType([
    T.StructField("year_id", T.IntegerType()),
    T.StructField("year_label", T.StringType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("sort_order", T.IntegerType()),
    T.StructField("is_ttm", T.BooleanType()),
    T.StructField("is_half_year", T.BooleanType()),
    T.StructField("year_date", T.DateType()),
])


def build_dim_year(*sheets: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The period dimension from the ``year`` cells of the statement sheets.

    New labels are numbered after the current maximum id in (sort_order,
    label) order; labels already in ``existing`` keep their id. year_date is
    31 March of the fiscal year. The set of distinct labels is small and
    bounded by the period vocabulary, so numbering it in one window is cheap.
    Spellings that give one label can differ in is_half_year ('2024.5' and
    'Sep 2024'); the label is half-year if any of its spellings is.
    """
    cells = None
    for sheet in sheets:
        part = sheet.select(clean_cell("year").alias("t"))
        cells = part if cells is None else cells.unionByName(part)
    periods = (
        with_period(cells.filter(F.col("t").isNotNull()).distinct(), "t")
        .groupBy("year_label")
        .agg(*[F.max(c).alias(c) for c in PERIOD_FIELDS if c != "year_label"])
    )
    periods = periods.withColumn(
        "year_date", F.when(F.col("fiscal_year").isNotNull(), F.make_date(F.col("fiscal_year"), F.lit(3), F.lit(31)))
    )
    order = F.row_number().over(
        _single_window().orderBy(F.col("sort_order"), F.col("year_label"))
    )
    if existing is None:
        fresh = periods.withColumn("year_id", order.cast("int"))
        return fresh.select(*DIM_YEAR_SCHEMA.fieldNames())
    known = existing.select(*DIM_YEAR_SCHEMA.fieldNames())
    known = known.withColumn(
        "year_date",
        F.coalesce(F.col("year_date"),
                   F.when(F.col("fiscal_year").isNotNull(),
                          F.make_date(F.col("fiscal_year"), F.lit(3), F.lit(31)))),
    )
    top = known.agg(F.coalesce(F.max("year_id"), F.lit(0))).first()[0]
    unseen = periods.join(known.select("year_label"), "year_label", "left_anti")
    added = unseen.withColumn("year_id", (F.lit(int(top)) + order).cast("int"))
    return known.unionByName(added.select(*DIM_YEAR_SCHEMA.fieldNames()))


def _single_window():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(0))


# --------------------------------------------------------------------------- growth cells

_GROWTH_PERIOD = r"(?i)([0-9]+)\s*years?"
_GROWTH_VALUE = r"(-?[0-9]+(\.[0-9]+)?)\s*%"


def _cell_period(cell: Column) -> Column:
    n = F.regexp_extract(cell, _GROWTH_PERIOD, 1)
    return (
        F.when(cell.isNull(), F.lit(None).cast("string"))
        .when(n != "", F.concat(n, F.lit("Y")))
        .when(F.upper(cell).contains("TTM"), F.lit("TTM"))
    )


def _cell_value(cell: Column) -> Column:
    v = F.regexp_extract(cell, _GROWTH_VALUE, 1)
    return F.when(v != "", v.cast("double"))


def growth_period() -> Column:
    """The period that a row of growth cells is about, from the first cell that names one."""
    return F.coalesce(*[_cell_period(clean_cell(src)) for src in GROWTH_CELLS.values()])


def parse_growth_metrics(raw: DataFrame) -> DataFrame:
    """Growth cells such as '10 Years: 21%' to one row per (symbol, period)."""
    cells = {dst: clean_cell(src) for dst, src in GROWTH_CELLS.items()}
    typed = raw.select(
        symbol_of("company_id").alias("symbol"),
        growth_period().alias("period"),
        *[_cell_value(c).alias(dst) for dst, c in cells.items()],
        "source_file", "source_row",
    ).filter(F.col("symbol").isNotNull() & F.col("period").isNotNull())
    return dedupe_keep_last(typed, ["symbol", "period"]).drop("source_file", "source_row").select(
        "symbol", "period", *GROWTH_CELLS.keys())


# --------------------------------------------------------------------------- insights and links

def unpivot_pros_cons(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """Each (pros, cons) row to 0-2 rows of (symbol, is_pro, text, 'MANUAL').

    With ``keep_order`` the load-order columns and a pro-before-con index are
    kept for consumers that need the sheet order.
    """
    rows = raw.select(
        symbol_of("company_id").alias("symbol"),
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_pro"), clean_cell("pros").alias("text"), F.lit(0).alias("side")),
            F.struct(F.lit(False).alias("is_pro"), clean_cell("cons").alias("text"), F.lit(1).alias("side")),
        )),
        "source_file", "source_row",
    ).filter(F.col("symbol").isNotNull() & F.col("text").isNotNull())
    rows = rows.withColumn("source", F.lit("MANUAL"))
    if keep_order:
        return rows
    return rows.select("symbol", "is_pro", "text", "source")


def report_link_rows(raw: DataFrame) -> DataFrame:
    """(symbol, year, annual_report_url) of every report-link row, before any company check."""
    return raw.select(
        symbol_of("company_id").alias("symbol"),
        clean_cell("year").alias("year"),
        clean_cell("annual_report_url").alias("annual_report_url"),
    )


def load_report_links(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Annual-report links of known companies, every row kept (no deduplication)."""
    return report_link_rows(raw).join(master.select("symbol"), "symbol", "left_semi")


# --------------------------------------------------------------------------- lookup dimensions

def build_sector_dim(master: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """dim_sector: distinct sector names; unseen names numbered after the current maximum.

    Sector names are a small, bounded vocabulary, so one window numbers them.
    """
    names = master.select(F.col("sector").alias("sector_name")).filter(F.col("sector_name").isNotNull()).distinct()
    order = F.row_number().over(_single_window().orderBy(F.col("sector_name")))
    if existing is None:
        return names.withColumn("sector_id", order.cast("int")).select("sector_id", "sector_name")
    known = existing.select("sector_id", "sector_name")
    top = known.agg(F.coalesce(F.max("sector_id"), F.lit(0))).first()[0]
    unseen = names.join(known.select("sector_name"), "sector_name", "left_anti")
    added = unseen.select((F.lit(int(top)) + order).cast("int").alias("sector_id"), "sector_name")
    return known.unionByName(added)


HEALTH_LABEL_SCHEMA = T.StructType([
    T.StructField("label_id", T.IntegerType()),
    T.StructField("label_name", T.StringType()),
    T.StructField("min_score", T.DoubleType()),
    T.StructField("max_score", T.DoubleType()),
    T.StructField("color_hex", T.StringType()),
])


def health_bands(spark) -> DataFrame:
    """The five health-label bands as a literal table."""
    rows = [(i + 1, name, lo, hi, color) for i, (name, lo, hi, color) in enumerate(HEALTH_BANDS)]
    return spark.createDataFrame(rows, HEALTH_LABEL_SCHEMA)


def health_label(score: str | Column, bands=HEALTH_BANDS) -> Column:
    """Label of a score: the first band (highest first) whose lower bound it reaches."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for name, lo, _hi, _color in bands[:-1]:
        expr = F.when(s >= lo, F.lit(name)) if expr is None else expr.when(s >= lo, F.lit(name))
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(bands[-1][0])))


def health_color(label: str | Column, bands=HEALTH_BANDS) -> Column:
    lab = F.col(label) if isinstance(label, str) else label
    expr = None
    for name, _lo, _hi, color in bands:
        expr = F.when(lab == name, F.lit(color)) if expr is None else expr.when(lab == name, F.lit(color))
    return expr


# --------------------------------------------------------------------------- checks

def orphan_report(master: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """(source_table, symbol, dropped_rows) for symbols the company master lacks."""
    known = master.select("symbol")
    out = None
    for name, df in sources.items():
        part = (
            df.select("symbol").filter(F.col("symbol").isNotNull())
            .join(known, "symbol", "left_anti")
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("dropped_rows"))
            .select(F.lit(name).alias("source_table"), "symbol", "dropped_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def quality_checks(master: DataFrame, pl: DataFrame, bs: DataFrame, cf: DataFrame,
                   dim_year: DataFrame, bands: DataFrame, min_companies: int = 80,
                   strict: bool = False) -> DataFrame:
    """The six load checks as (check_name, value, passed).

    With ``strict`` a failed check raises instead of only being reported.
    """
    known = master.select("symbol")

    def orphans(df):
        return df.select("symbol").join(known, "symbol", "left_anti").agg(F.count(F.lit(1)).alias("value"))

    dup = (dim_year.groupBy("sort_order").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > 1).agg(F.count(F.lit(1)).alias("value")))
    parts = [
        ("company_count", master.agg(F.count(F.lit(1)).alias("value")), F.col("value") >= min_companies),
        ("orphans_profit_loss", orphans(pl), F.col("value") == 0),
        ("orphans_balance_sheet", orphans(bs), F.col("value") == 0),
        ("orphans_cash_flow", orphans(cf), F.col("value") == 0),
        ("duplicate_sort_order", dup, F.col("value") == 0),
        ("health_band_count", bands.agg(F.count(F.lit(1)).alias("value")), F.col("value") == 5),
    ]
    out = None
    for name, df, test in parts:
        row = df.select(F.lit(name).alias("check_name"), F.col("value").cast("long").alias("value"),
                        test.alias("passed"))
        out = row if out is None else out.unionByName(row)
    if strict:
        failed = [r["check_name"] for r in out.filter(~F.col("passed")).collect()]
        if failed:
            raise ValueError(f"quality checks failed: {', '.join(failed)}")
    return out
