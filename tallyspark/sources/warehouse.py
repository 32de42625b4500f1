"""A Parquet warehouse of versioned tables with atomic replace and upsert, and of tables kept in slices.

Tables in ``SLICED_BY`` are partitioned: replacing a slice, such as the scores of one run day, writes the
files of that slice and leaves all others alone. Every other table lives in ``<root>/<name>/v=<n>/``. A write builds the next version
in full (Spark's commit protocol writes ``_SUCCESS`` last) and readers take the
highest committed version, so a reader never sees a half-written table and a
failed write leaves the previous version in place. Every write is a pure
function of its inputs, so rerunning a step after a failure gives the same
table: upserts and slice replacements are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators import clean

_D = T.DoubleType()
_S = T.StringType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_company": _schema(("symbol", _S), ("company_name", _S), ("sector", _S), ("company_logo", _S),
                           ("website", _S), ("nse_profile", _S), ("bse_profile", _S), ("chart_link", _S),
                           ("about_company", _S), ("face_value", _D), ("book_value", _D),
                           ("roce_percentage", _D), ("roe_percentage", _D)),
    "dim_sector": _schema(("sector_id", _I), ("sector_name", _S)),
    "dim_year": clean.DIM_YEAR_SCHEMA,
    "dim_health_label": clean.HEALTH_LABEL_SCHEMA,
    "fact_profit_loss": _schema(("symbol", _S), ("year_id", _I), *[(c, _D) for c in clean.PL_COLUMNS[4:]]),
    "fact_balance_sheet": _schema(("symbol", _S), ("year_id", _I), *[(c, _D) for c in clean.BS_COLUMNS[4:]]),
    "fact_cash_flow": _schema(("symbol", _S), ("year_id", _I), *[(c, _D) for c in clean.CF_COLUMNS[4:]]),
    "fact_analysis": _schema(("symbol", _S), ("period", _S), ("compounded_sales_growth_pct", _D),
                             ("compounded_profit_growth_pct", _D), ("stock_price_cagr_pct", _D), ("roe_pct", _D)),
    "fact_pros_cons": _schema(("symbol", _S), ("is_pro", T.BooleanType()), ("text", _S), ("source", _S),
                              ("rule", _S), ("confidence", _D)),
    "fact_anomaly_flags": _schema(("symbol", _S), ("metric", _S), ("year_label", _S), ("fiscal_year", _I),
                                  ("z_score", _D), ("direction", _S), ("method", _S), ("flagged_at", T.DateType())),
    "fact_peer_mapping": _schema(("symbol", _S), ("peer_rank", _I), ("peer_symbol", _S), ("similarity_score", _D)),
    "fact_trend_labels": _schema(("symbol", _S), ("metric", _S), ("trend", _S), ("slope", _D), ("slope_pct", _D)),
    "fact_documents": _schema(("symbol", _S), ("year", _S), ("annual_report_url", _S)),
    "fact_ml_scores": _schema(("symbol", _S), ("computed_at", T.TimestampType()), ("overall_score", _D),
                              ("profitability_score", _D), ("growth_score", _D), ("leverage_score", _D),
                              ("cashflow_score", _D), ("dividend_score", _D), ("trend_score", _D),
                              ("health_label", _S), ("run_day", T.DateType())),
    "fact_stock_price": _schema(("symbol", _S), ("price_date", T.DateType()), ("close_price", _D)),
}


# Tables kept in one partition per value of a column.
SLICED_BY = {"fact_ml_scores": "run_day", "fact_pros_cons": "source", "fact_anomaly_flags": "method"}


class Warehouse:
    """Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(self._conf)

    def _versions(self, name: str) -> list[int]:
        base = self._path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        out = []
        for status in self._fs.listStatus(base):
            leaf = status.getPath().getName()
            if leaf.startswith("v=") and self._fs.exists(self._path(f"{self.root}/{name}/{leaf}/_SUCCESS")):
                out.append(int(leaf[2:]))
        return sorted(out)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(f"{self.root}/{name}")) if name in SLICED_BY else bool(self._versions(name))

    def read(self, name: str, before: int | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The latest committed version of a table (empty with its schema if absent).

        With ``before``, the latest version numbered below it.
        """
        schema = schema or WAREHOUSE_SCHEMAS.get(name)
        if name in SLICED_BY:
            rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}") if self.exists(name) else self.spark.createDataFrame([], schema)
            return rows.select(*schema.fieldNames())
        versions = [v for v in self._versions(name) if before is None or v < before]
        if not versions:
            if schema is None:
                raise KeyError(name)
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/{name}/v={versions[-1]}")

    def write_version(self, name: str, df: DataFrame, version: int) -> None:
        """Write (or rewrite, identically) one numbered version of a table."""
        self._write(name, df, version)

    def _write(self, name: str, df: DataFrame, version: int | None = None) -> int:
        versions = self._versions(name)
        version = (versions[-1] + 1 if versions else 1) if version is None else version
        schema = WAREHOUSE_SCHEMAS.get(name)
        out = df if schema is None else df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out.write.mode("overwrite").parquet(f"{self.root}/{name}/v={version}")
        return version

    def create(self, name: str) -> bool:
        """Declare an empty typed table if it is absent; True when created."""
        if self.exists(name):
            return False
        if name in SLICED_BY:
            return self._fs.mkdirs(self._path(f"{self.root}/{name}"))
        self._write(name, self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]))
        return True

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Swap in ``df`` as the whole table."""
        self._write(name, df)

    def replace_slices(self, name: str, batch: DataFrame, values: list) -> None:
        """Make ``batch`` the whole content of the slices ``values``, which may leave some empty; other slices' files stay."""
        column, schema = SLICED_BY[name], WAREHOUSE_SCHEMAS[name]
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        for value in values:
            rows.filter(F.col(column) == F.lit(value)).drop(column).write.mode("overwrite").parquet(f"{self.root}/{name}/{column}={value}")

    def insert_if_absent(self, name: str, batch: DataFrame, keys: list[str]) -> None:
        """Add only batch rows whose keys the table does not hold."""
        current = self.read(name)
        new = batch.join(current.select(*keys), keys, "left_anti")
        self._write(name, current.unionByName(new.select(*current.columns)))

    def upsert(self, name: str, batch: DataFrame, keys: list[str]) -> DataFrame:
        """Batch rows replace the rows of their keys (NULLs included); new keys are inserted.

        ``batch`` must hold one row per key. Returns one row of counts: rows_before, upserted, rows_after.
        ``last_upsert`` reads them later.
        """
        current = self.read(name)
        before = current.count()
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in current.schema.fields])
        versions = self._versions(name)
        folder = f"{self.root}/{name}/v={versions[-1] + 1 if versions else 1}"
        # The batch is written once, as the first files of the next version, which stays uncommitted until kept rows have joined them.
        rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(before == 0).lower()).parquet(folder)
        added = self.spark.read.schema(current.schema).parquet(folder)
        upserted = added.count()
        if before:
            current.join(added.select(*keys), keys, "left_anti").select(*current.columns).write.mode("append").parquet(folder)
        after = self.read(name).count()
        counts = self.spark.createDataFrame([(before, upserted, after)],
                                            "rows_before long, upserted long, rows_after long")
        self._write(f"upsert_counts/{name}", counts)
        return counts

    def last_upsert(self, name: str) -> DataFrame:
        """The counts of a table's last upsert."""
        return self.read(f"upsert_counts/{name}")

    def counts(self, names: list[str]) -> DataFrame:
        """(table_name, row_count) of the given tables."""
        rows = [(n, self.read(n).count()) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count long")


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Declare all warehouse tables that are absent; existing data is left alone."""
    wh = Warehouse(spark, root)
    created = [(name, wh.create(name)) for name in WAREHOUSE_SCHEMAS]
    return spark.createDataFrame(created, "table_name string, created boolean")
