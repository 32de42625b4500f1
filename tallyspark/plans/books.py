"""One cleaned, lazily built view of a landing folder.

``Books`` wires the operators together: raw sheets -> clean tables -> growth
-> scores. Every object reads the landed files anew, and its clean tables are
plans over Parquet, so a query reads only the columns it needs. Facts that need the
same tables many times take them from ``run``: there each table is written once as
Parquet, in a new folder under the shared checkpoint folder, when it is first needed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import clean, growth, scoring, similarity
from tallyspark.sources import prices
from tallyspark.sources.tables import RawTables
from tallyspark.session import write_once

# Default run time of a score run when the caller gives none.
DEFAULT_AS_OF = "2025-01-02 02:00:00"
SCORED_TABLES = ["master", "pl", "bs", "cf", "parsed_growth", "prices"]


class Books:
    """Cleaned tables and derived facts of one landing folder ``root``.

    With ``staged``, tables are written once and read back. ``raw`` gives the landed tables if they are not Parquet under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, staged: bool = False, raw: RawTables | None = None):
        self.spark = spark
        self.root = root
        self.raw = raw or RawTables(spark, root)
        self._staged = staged

    @cached_property
    def run(self) -> "Books":
        """The same tables, written once each for the run of one query or job."""
        return self if self._staged else Books(self.spark, self.root, staged=True, raw=self.raw)

    def _keep(self, df: DataFrame) -> DataFrame:
        return write_once(df, "books") if self._staged else df

    def restricted(self, statement_filter: Column) -> "Books":
        """Books over some of the statement rows, for example those of fiscal years before a cut-off; both share the tables of ``run``."""
        run, part = self.run, Books(self.spark, self.root, staged=True, raw=self.raw)
        run.write_ahead(*SCORED_TABLES)
        for name in SCORED_TABLES:
            table = getattr(run, name)
            setattr(part, name, table.filter(statement_filter) if name in ("pl", "bs", "cf") else table)
        return part

    # ----------------------------------------------------------------- clean layer
    @cached_property
    def master(self) -> DataFrame:
        return self._keep(clean.clean_company_master(self.raw.companies, self.raw.sector_map))

    @cached_property
    def pl(self) -> DataFrame:
        return self._keep(clean.clean_profit_loss(self.raw.profitandloss))

    @cached_property
    def bs(self) -> DataFrame:
        return self._keep(clean.clean_balance_sheet(self.raw.balancesheet))

    @cached_property
    def cf(self) -> DataFrame:
        return self._keep(clean.clean_cash_flow(self.raw.cashflow))

    @cached_property
    def parsed_growth(self) -> DataFrame:
        return self._keep(clean.parse_growth_metrics(self.raw.analysis))

    @cached_property
    def dim_year(self) -> DataFrame:
        return clean.build_dim_year(self.raw.profitandloss, self.raw.balancesheet, self.raw.cashflow)

    @cached_property
    def pros_cons(self) -> DataFrame:
        return clean.unpivot_pros_cons(self.raw.prosandcons)

    @cached_property
    def prices(self) -> DataFrame:
        return self._keep(prices.ingest_prices(self.raw.price_quotes))

    def known(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose symbol is in the company master."""
        return df.join(self.master.select("symbol"), "symbol", "left_semi")

    # ----------------------------------------------------------------- derived facts
    @cached_property
    def growth(self) -> DataFrame:
        return self._keep(growth.growth_analysis(self.pl, self.prices, self.master, self.parsed_growth, prices.tasks_for(self.raw.price_quotes)))

    @cached_property
    def stock_cagr(self) -> DataFrame:
        return growth.stock_cagr(self.prices, prices.tasks_for(self.raw.price_quotes))

    def write_ahead(self, *names: str) -> None:
        """Write tables that do not depend on one another at the same time."""
        with ThreadPoolExecutor(len(names)) as pool:
            list(pool.map(lambda name: getattr(self, name), names))

    @cached_property
    def dimension_scores(self) -> DataFrame:
        run = self.run
        run.write_ahead(*SCORED_TABLES)
        return run._keep(scoring.dimension_scores(run.pl, run.bs, run.cf, run.growth))

    def scores(self, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
        """health_scores for one run time."""
        return scoring.health_scores(self.dimension_scores, self.run.master, as_of)

    @cached_property
    def latest_scores(self) -> DataFrame:
        """Each company's latest score run (a single run at the default time)."""
        return self.scores()

    def features(self, preset: str = "peer") -> DataFrame:
        """Standardised company feature vectors of a preset."""
        run = self.run
        run.write_ahead("master", "pl", "bs", "cf", "parsed_growth")
        return run._keep(similarity.company_features(run.pl, run.bs, run.cf, run.parsed_growth, run.master, preset))

    @cached_property
    def peers(self) -> DataFrame:
        """Exact five nearest peers by cosine similarity of the peer features."""
        return self.run._keep(similarity.cosine_peers(self.features("peer")))


def latest_run(history: DataFrame) -> DataFrame:
    """Each company's run with the largest computed_at from a score history."""
    picked = history.groupBy("symbol").agg(F.max_by(F.struct(*[c for c in history.columns if c != "symbol"]),
                                                    F.col("computed_at")).alias("_r"))
    return picked.select("symbol", "_r.*")
