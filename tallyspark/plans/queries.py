"""Named queries over a landing folder: each takes (spark, root, **options) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the landed
tables under ``root`` through :class:`Books` and returns a lazily planned
DataFrame with flat, named columns; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import ( clean, clustering, growth as growth_ops, loss_warning as warning, measures,
                                  panel, profiling, scoring, serving, similarity, valuation)
from tallyspark.plans import jobs
from tallyspark.plans.books import DEFAULT_AS_OF, Books
from tallyspark.session import scratch_folder
from tallyspark.sources import sql_dump, warehouse


# --------------------------------------------------------------------------- clean layer

def clean_company_master(spark: SparkSession, root: str) -> DataFrame:
    """dim_company: cleaned company master with sector."""
    return Books(spark, root).master


def clean_profit_loss(spark: SparkSession, root: str) -> DataFrame:
    """Typed profit-and-loss rows per company and period."""
    return Books(spark, root).pl


def clean_balance_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Typed balance-sheet rows per company and period."""
    return Books(spark, root).bs


def clean_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Typed cash-flow rows per company and period."""
    return Books(spark, root).cf


def build_dim_year(spark: SparkSession, root: str) -> DataFrame:
    """The period dimension of the three statement sheets."""
    return Books(spark, root).dim_year


def parse_growth_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Parsed growth cells, one row per company and period."""
    return Books(spark, root).parsed_growth


def unpivot_pros_cons(spark: SparkSession, root: str) -> DataFrame:
    """Manual insights: one row per non-empty pro or con."""
    return Books(spark, root).pros_cons


def load_report_links(spark: SparkSession, root: str) -> DataFrame:
    """Annual-report links of known companies."""
    b = Books(spark, root)
    return clean.load_report_links(b.raw.report_links, b.master)


def build_lookup_dims(spark: SparkSession, root: str) -> DataFrame:
    """The sector dimension of a first build."""
    return clean.build_sector_dim(Books(spark, root).master)


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Symbols the sheets mention that the company master lacks, with rows lost."""
    b = Books(spark, root)
    return clean.orphan_report(b.master, {
        "profitandloss": b.pl, "balancesheet": b.bs, "cashflow": b.cf, "analysis": b.parsed_growth,
        "prosandcons": b.pros_cons, "report_links": clean.report_link_rows(b.raw.report_links),
    })


def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The six load checks, reported as rows."""
    b = Books(spark, root)
    return clean.quality_checks(b.master, b.pl, b.bs, b.cf, b.dim_year, clean.health_bands(spark))


# --------------------------------------------------------------------------- panel

def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the last non-null value of each profit-and-loss measure."""
    return panel.latest_snapshot(Books(spark, root).pl)


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year sales and profit growth per fiscal period."""
    return panel.yoy_growth(Books(spark, root).pl)


def growth_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales growth per company, one column per fiscal year from 2016 to 2025."""
    return profiling.growth_heatmap(Books(spark, root).pl, range(2016, 2026))


def cagr_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Stated sales growth over 3, 5 and 10 years side by side."""
    return profiling.cagr_by_period(Books(spark, root).parsed_growth)


def valuation_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Price to earnings, price to book and dividend yield beside the sector's median."""
    b = Books(spark, root).run
    b.write_ahead("master", "pl", "prices")
    return valuation.valuation_ratios(b.master, b.pl, b.prices)


def period_growth(spark: SparkSession, root: str) -> DataFrame:
    """Period-to-period sales and profit growth, TTM included."""
    return panel.period_growth(Books(spark, root).pl)


def last_n_periods(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The last n statement rows per company."""
    return panel.last_n_periods(Books(spark, root).pl, n)


def align_profit_and_cash(spark: SparkSession, root: str) -> DataFrame:
    """Net profit beside operating cash flow per company and fiscal year."""
    b = Books(spark, root)
    return panel.align_profit_and_cash(b.pl, b.cf, b.master)


# --------------------------------------------------------------------------- growth

def period_cagr(spark: SparkSession, root: str) -> DataFrame:
    """Sales and profit CAGR over 10, 5 and 3 years."""
    return growth_ops.period_cagr(Books(spark, root).pl)


def ttm_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth from the last fiscal year to the trailing twelve months."""
    return growth_ops.ttm_growth(Books(spark, root).pl)


def roe_proxy(spark: SparkSession, root: str) -> DataFrame:
    """Return-on-equity proxy per company and period."""
    b = Books(spark, root)
    return growth_ops.roe_proxy(b.pl, b.master)


def stock_cagr(spark: SparkSession, root: str) -> DataFrame:
    """Share-price CAGR over 10, 5 and 3 years."""
    return Books(spark, root).stock_cagr


def growth_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The growth-analysis fact: parsed rows overwritten by computed ones."""
    return Books(spark, root).growth


def fallback_cagr(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard CAGR for companies without growth rows."""
    b = Books(spark, root)
    return growth_ops.fallback_cagr(b.pl, b.parsed_growth)


def ingest_prices(spark: SparkSession, root: str) -> DataFrame:
    """The stock-price fact from landed quotes."""
    return Books(spark, root).prices


# --------------------------------------------------------------------------- scores

def score_profitability(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_profitability(Books(spark, root).pl)


def score_growth(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return scoring.score_growth(b.pl, b.growth)


def score_leverage(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_leverage(Books(spark, root).bs)


def score_cashflow(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return scoring.score_cashflow(b.cf, b.pl)


def score_dividend(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_dividend(Books(spark, root).pl)


def score_trend(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_trend(Books(spark, root).pl)


def health_scores(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weighted health score and label per company for one run time."""
    return Books(spark, root).scores(as_of)


def score_contributions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scoring.score_contributions(Books(spark, root).scores(as_of))


def weight_sensitivity(spark: SparkSession, root: str, delta: float = 0.05) -> DataFrame:
    return scoring.weight_sensitivity(Books(spark, root).latest_scores, delta)


# --------------------------------------------------------------------------- insights


# --------------------------------------------------------------------------- serving routes

def list_companies(spark: SparkSession, root: str, search: str | None = None, sector: str | None = None,
                   health_label: str | None = None, ordering: str = "symbol") -> DataFrame:
    """Filtered, ordered company list."""
    b = Books(spark, root)
    return serving.list_companies(b.master, b.latest_scores if health_label else None, search, sector, health_label, ordering)


def paginate(spark: SparkSession, root: str, page: int = 2, size: int = 20) -> DataFrame:
    """One page of the default company list with the total count."""
    return serving.paginate(list_companies(spark, root), page, size)


def company_detail(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    return serving.company_detail(Books(spark, root).master, symbols)


def _peers(b: Books) -> DataFrame:
    return b.peers


def _features_of(b: Books, preset: str) -> DataFrame:
    return b.features(preset)


def statement_history(spark: SparkSession, root: str, kind: str = "pl") -> DataFrame:
    b = Books(spark, root)
    statement = {"pl": b.pl, "bs": b.bs, "cf": b.cf}[kind]
    return serving.statement_history(statement, b.master, kind)


def balance_sheet_history(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """All balance-sheet values of known companies in period order."""
    b = Books(spark, root)
    return serving.full_history(b.bs, b.master, symbols)


def cash_flow_history(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """All cash-flow values of known companies in period order."""
    b = Books(spark, root)
    return serving.full_history(b.cf, b.master, symbols)


def company_analysis(spark: SparkSession, root: str) -> DataFrame:
    return serving.company_analysis(Books(spark, root).growth)


def company_peers(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return serving.company_peers(_peers(b), b.master)


def leaderboard(spark: SparkSession, root: str, n: int = 20, sector: str | None = None) -> DataFrame:
    b = Books(spark, root)
    return serving.leaderboard(b.latest_scores, b.master, n, sector)


# Symbols of the default comparison request: the first three of the master plus one unknown.
def compare_companies(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    b = Books(spark, root)
    if symbols is None:
        symbols = [r["symbol"] for r in b.master.select("symbol").orderBy("symbol").limit(3).collect()]
        symbols = [s.lower() for s in symbols] + ["NOT-A-COMPANY"]
    return serving.compare_companies(b.master, b.latest_scores, symbols)


def sector_summary(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return serving.sector_summary(b.latest_scores, b.master)


def health_overview(spark: SparkSession, root: str, label: str | None = None, sector: str | None = None) -> DataFrame:
    b = Books(spark, root)
    return serving.health_overview(b.latest_scores, b.master, label, sector)


def company_kpis(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return serving.company_kpis(b.pl, b.bs, b.cf, b.master)


def leverage_overview(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return serving.leverage_overview(b.pl, b.bs, b.master)


def leverage_rankings(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return serving.leverage_rankings(b.pl, b.bs, b.master, b.latest_scores)


def dividend_overview(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return serving.dividend_overview(b.pl, b.master)


def shareholder_series(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return serving.shareholder_series(b.pl, b.master)


def top_bottom_n(spark: SparkSession, root: str, metric: str = "sales", n: int = 10) -> DataFrame:
    b = Books(spark, root)
    latest = panel.latest_snapshot(b.pl).join(b.master.select("symbol"), "symbol", "left_semi")
    return serving.top_bottom_n(latest, metric, n)


def top_n_per_sector(spark: SparkSession, root: str, n: int | None = 4) -> DataFrame:
    b = Books(spark, root)
    return serving.top_n_per_sector(b.latest_scores, b.master, n)


# --------------------------------------------------------------------------- BI measures

def revenue_measures(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return measures.revenue_measures(b.pl, b.master)


def yoy_measures(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return measures.yoy_measures(b.pl, b.master)


def growth_measure_totals(spark: SparkSession, root: str) -> DataFrame:
    """Growth, CAGR and ROE measures with totals per company, sector and market."""
    b = Books(spark, root).run
    b.write_ahead("master", "pl", "parsed_growth", "prices")
    return measures.growth_measure_totals(b.pl, b.growth, b.master)


def cagr_measures(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return measures.cagr_measures(b.growth, b.master)


def profitability_measures(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return measures.profitability_measures(b.pl, b.master)


def roe_measures(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return measures.roe_measures(b.master, b.growth)


def leverage_measures(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return measures.leverage_measures(b.bs, b.master)


def latest_leverage_measures(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return measures.latest_leverage_measures(b.bs, b.master)


def cash_measures(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return measures.cash_measures(b.cf, b.pl, b.master)


def dividend_measures(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return measures.dividend_measures(b.pl, b.master)


# --------------------------------------------------------------------------- profiling

def _latest(b: Books) -> DataFrame:
    return serving.latest_known(b.pl, b.bs, b.cf, b.master)


def summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    return profiling.summary_statistics(_latest(Books(spark, root)))


def approx_summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    return profiling.summary_statistics(_latest(Books(spark, root)), approximate=True)


def histogram(spark: SparkSession, root: str, column: str = "sales", bins: int = 30) -> DataFrame:
    return profiling.histogram(_latest(Books(spark, root)), column, bins)


# Default bucket edges of the health-score distribution.
SCORE_EDGES = [0, 10, 20, 30, 40, 50, 60, 70, 80, 90, 101]


def bucket_counts(spark: SparkSession, root: str, edges: list[float] = SCORE_EDGES) -> DataFrame:
    return profiling.bucket_counts(Books(spark, root).latest_scores, "overall_score", edges)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profiling.correlation_matrix(_latest(Books(spark, root)))


def sector_medians(spark: SparkSession, root: str) -> DataFrame:
    return profiling.sector_medians(_latest(Books(spark, root)))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_profile(Books(spark, root).pl)


def year_coverage(spark: SparkSession, root: str) -> DataFrame:
    return profiling.year_coverage(Books(spark, root).pl)


def iqr_outliers(spark: SparkSession, root: str, metric: str = "debt_to_equity") -> DataFrame:
    return profiling.iqr_outliers(_latest(Books(spark, root)), metric)


def growth_normality(spark: SparkSession, root: str) -> DataFrame:
    return profiling.growth_normality(panel.yoy_growth(Books(spark, root).pl))


def qq_points(spark: SparkSession, root: str) -> DataFrame:
    return profiling.qq_points(panel.yoy_growth(Books(spark, root).pl))


def pivot_metric(spark: SparkSession, root: str, sector: str = "IT Services") -> DataFrame:
    b = Books(spark, root)
    return profiling.pivot_metric(b.pl, b.master, sector)


def fcf_distribution(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return profiling.fcf_distribution(b.cf, b.master)


def interest_coverage_risk(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return profiling.interest_coverage_risk(b.pl, b.master)


def average_dividend_payout(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return profiling.average_dividend_payout(b.pl, b.master)


def profit_leverage_quadrant(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profit_leverage_quadrant(_latest(Books(spark, root)))


def roe_spread(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return profiling.roe_spread(Books(spark, root).growth, n)


def population_counts(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    tables = {"dim_company": b.master, "fact_profit_loss": b.known(b.pl), "fact_balance_sheet": b.known(b.bs),
              "fact_cash_flow": b.known(b.cf), "fact_analysis": b.growth, "fact_pros_cons": b.known(b.pros_cons),
              "fact_stock_price": b.prices}
    return profiling.population_counts(tables, b.growth, b.prices)


# --------------------------------------------------------------------------- anomalies


# --------------------------------------------------------------------------- features, peers, clusters

def company_features(spark: SparkSession, root: str, preset: str = "peer") -> DataFrame:
    return _features_of(Books(spark, root), preset)


def cosine_peers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return similarity.cosine_peers(_features_of(Books(spark, root), "peer"), k)


def approx_cosine_peers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return similarity.approx_cosine_peers(_features_of(Books(spark, root), "peer"), k)


def peer_sector_check(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return similarity.peer_sector_check(_peers(b), b.master)


def kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each company at the best number of clusters."""
    return clustering.kmeans_clusters(Books(spark, root).features("cluster"))


def kmeans_report(spark: SparkSession, root: str) -> DataFrame:
    """Inertia and silhouette for every number of clusters tried."""
    return clustering.kmeans_report(Books(spark, root).features("cluster"))


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean features of each cluster."""
    b = Books(spark, root).run
    raw = similarity.raw_company_features(b.pl, b.bs, b.cf, b.parsed_growth, b.master, "cluster")
    return clustering.cluster_profiles(raw, clustering.kmeans_clusters(b.features("cluster")), b.master)


def cluster_sector_counts(spark: SparkSession, root: str) -> DataFrame:
    """Companies per sector and cluster."""
    b = Books(spark, root).run
    return clustering.cluster_sector_counts(clustering.kmeans_clusters(b.features("cluster")), b.master)


def dbscan_clusters(spark: SparkSession, root: str, eps: float = 1.5, min_samples: int = 3) -> DataFrame:
    return clustering.dbscan_clusters(_features_of(Books(spark, root), "cluster"), eps, min_samples)


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    return clustering.pca_projection(_features_of(Books(spark, root), "cluster"))


# --------------------------------------------------------------------------- trends and forecasts


def loss_warning(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a loss in the next fiscal year, and in the one before it to test the chances."""
    b = Books(spark, root).run
    b.write_ahead("pl", "bs", "cf")
    return warning.loss_warning(b.pl, b.bs, b.cf)


# --------------------------------------------------------------------------- sources, sinks and jobs

def ingest_sql_dump(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the complete INSERT statements of the filings dump."""
    return jobs.load_filings_export(spark, root, scratch_folder(spark, "warehouse"))


def export_sql_inserts(spark: SparkSession, root: str) -> DataFrame:
    """The manual pros and cons as reloadable INSERT statements (written to a scratch folder too)."""
    pros_cons = Books(spark, root).pros_cons
    lines = sql_dump.export_sql_inserts(pros_cons, "fact_pros_cons", ["symbol", "is_pro", "text", "source"],
                                        keep=["symbol", "is_pro"])
    sql_dump.write_sql_inserts(lines, scratch_folder(spark, "pros-cons-sql"))
    return lines


def warehouse_counts_after_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the nightly batch into a new warehouse folder and count the rows of all its tables."""
    folder = scratch_folder(spark, "warehouse")
    jobs.refresh_warehouse(spark, root, folder, as_of)
    return jobs.warehouse_counts(spark, folder)


def backfill_score_history(spark: SparkSession, root: str) -> DataFrame:
    """Score every past fiscal year into a new warehouse folder."""
    return jobs.backfill_score_history(spark, root, scratch_folder(spark, "warehouse"))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Landed statement and growth rows per file and outcome; rejected rows are quarantined."""
    return jobs.audit_load(spark, root, scratch_folder(spark, "warehouse"))


def health_label_changes(spark: SparkSession, root: str) -> DataFrame:
    """Label changes from one past fiscal year's scoring run to the next."""
    return scoring.health_label_changes(backfill_score_history(spark, root))


def score_return_study(spark: SparkSession, root: str) -> DataFrame:
    """Share returns in the year after each past scoring run, by health label."""
    return valuation.score_return_study(backfill_score_history(spark, root), Books(spark, root).prices)


def share_risk(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, worst fall and market slope of every share."""
    return valuation.share_risk(Books(spark, root).run.prices)


def reconcile_filings_export(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the filings export and the sheets share, and those that only one has."""
    return jobs.reconcile_filings(spark, root, scratch_folder(spark, "warehouse"))


def peer_similarity_matrix(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """Similarity of every pair within a group of companies."""
    return similarity.similarity_matrix(_features_of(Books(spark, root), "peer"), symbols)


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Declare the typed warehouse tables in a new folder; reports which were created."""
    return warehouse.create_warehouse(spark, scratch_folder(spark, "warehouse"))


def load_star(spark: SparkSession, root: str) -> DataFrame:
    """Load the star schema into a new warehouse folder and report row counts."""
    return jobs.load_star(spark, root, scratch_folder(spark, "warehouse"))


def refresh_warehouse(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the nightly batch into a new warehouse folder; returns the load checks."""
    return jobs.refresh_warehouse(spark, root, scratch_folder(spark, "warehouse"), as_of)


def nightly_scoring(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Score all companies for a run time and publish the day's scores and insights."""
    return jobs.nightly_scoring(spark, root, scratch_folder(spark, "warehouse"), as_of)


def upsert_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Merge restated profit-and-loss rows into the originally loaded rows."""
    target, batch = jobs.restatement_batches(Books(spark, root))
    return jobs.merge_restatements(target, batch, scratch_folder(spark, "warehouse"))
