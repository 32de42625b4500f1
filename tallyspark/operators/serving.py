"""Query routes and dashboard datasets as DataFrames.

Each route runs for all companies at once (optionally filtered), so one
set-based query replaces one request per company. Top-n lists use
``orderBy().limit(n)`` (a bounded top-k, never a full sort into one task);
whole-list positions use the distributed position helper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import round_half_away
from tallyspark.functions.ranking import with_global_position
from tallyspark.operators.panel import last_row, latest_values, period_growth
from tallyspark.operators.scoring import SCORE_COLUMNS


def _ci_equal(c: str, value: str) -> Column:
    return F.lower(F.col(c)) == value.lower()


def _number_top(df: DataFrame, order: list[Column], n: int, name: str = "pos") -> DataFrame:
    """The first n rows in ``order``, numbered 1..n (a bounded top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))


# --------------------------------------------------------------------------- company routes

ORDERINGS = {"symbol", "company_name", "sector"}


def list_companies(master: DataFrame, score_history: DataFrame | None = None, search: str | None = None,
                   sector: str | None = None, health_label: str | None = None,
                   ordering: str = "symbol") -> DataFrame:
    """Filtered company list: every search term in symbol or name, sector and label
    ignoring case; positions by the ordering (``-`` for descending), ties by symbol."""
    rows = master
    for term in (search or "").split():
        t = term.lower()
        rows = rows.filter(F.lower("symbol").contains(t) | F.coalesce(F.lower("company_name").contains(t), F.lit(False)))
    if sector is not None:
        rows = rows.filter(_ci_equal("sector", sector))
    if health_label is not None and score_history is not None:
        labelled = score_history.filter(_ci_equal("health_label", health_label)).select("symbol")
        rows = rows.join(labelled, "symbol", "left_semi")
    desc = ordering.startswith("-")
    key = ordering.lstrip("-")
    if key not in ORDERINGS:
        raise ValueError(f"unknown ordering {ordering!r}")
    primary = F.col(key).desc_nulls_last() if desc else F.col(key).asc_nulls_last()
    order = [primary, F.col("symbol").asc()]
    listed = rows.select("symbol", "company_name", "sector")
    return with_global_position(listed, order).select("pos", "symbol", "company_name", "sector")


def paginate(listed: DataFrame, page: int = 2, size: int = 20, max_size: int = 100) -> DataFrame:
    """One page of a positioned list, with the list's total count on each row."""
    size = min(size, max_size)
    total = listed.agg(F.count(F.lit(1))).scalar()
    lo, hi = (page - 1) * size, page * size
    return listed.filter((F.col("pos") > lo) & (F.col("pos") <= hi)).select(
        "pos", "symbol", total.cast("long").alias("total"))


def company_detail(master: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Master columns of the requested symbols (exact match)."""
    rows = master if symbols is None else master.filter(F.col("symbol").isin(list(symbols)))
    return rows.select("symbol", "company_name", "sector", "website", "about_company",
                       "roce_percentage", "roe_percentage")


def _first_texts(rows: DataFrame, limit: int) -> DataFrame:
    """Per (symbol, is_pro): texts of the first ``limit`` rows by (grp, o1, o2, o3)."""
    w = Window.partitionBy("symbol", "is_pro").orderBy("grp", "o1", "o2", "o3")
    firsts = rows.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= limit)
    return firsts.groupBy("symbol", "is_pro").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_n", "text"))), lambda r: r["text"]).alias("texts"))


def company_profile(master: DataFrame, latest_scores: DataFrame, manual: DataFrame, machine: DataFrame,
                    peers: DataFrame, limit: int = 5) -> DataFrame:
    """One nested profile per company: latest score, first pros and cons, ranked peers.

    ``manual`` carries load order (source_file, source_row, side); ``machine`` is
    rule-based insights ordered by rule number.
    """
    man = manual.select("symbol", "is_pro", "text", F.lit(0).alias("grp"),
                        F.col("source_file").alias("o1"), F.col("source_row").cast("long").alias("o2"),
                        F.col("side").cast("long").alias("o3"))
    ml = machine.select("symbol", "is_pro", F.col("message").alias("text"), F.lit(1).alias("grp"),
                        F.lit("").alias("o1"), F.regexp_extract("rule", r"([0-9]+)", 1).cast("long").alias("o2"),
                        F.lit(0).cast("long").alias("o3"))
    texts = _first_texts(man.unionByName(ml), limit)
    pros = texts.filter(F.col("is_pro")).select("symbol", F.col("texts").alias("pros"))
    cons = texts.filter(~F.col("is_pro")).select("symbol", F.col("texts").alias("cons"))
    known = master.select("symbol")
    peer_rows = (peers.join(known, "symbol", "left_semi")
                 .join(known.withColumnRenamed("symbol", "peer_symbol"), "peer_symbol", "left_semi"))
    peer_lists = peer_rows.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct(
        F.col("peer_rank").cast("int").alias("peer_rank"), "peer_symbol",
        F.col("similarity_score").cast("double").alias("similarity_score")))).alias("peers"))
    scores = latest_scores.select("symbol", F.col("overall_score").alias("latest_overall_score"),
                                  F.col("health_label").alias("latest_label"))
    empty_text = F.array().cast("array<string>")
    empty_peers = F.array().cast("array<struct<peer_rank:int,peer_symbol:string,similarity_score:double>>")
    out = (master.select("symbol", "company_name", "sector")
           .join(scores, "symbol", "left").join(pros, "symbol", "left").join(cons, "symbol", "left")
           .join(peer_lists, "symbol", "left"))
    return out.select("symbol", "company_name", "sector", "latest_overall_score", "latest_label",
                      F.coalesce("pros", empty_text).alias("pros"), F.coalesce("cons", empty_text).alias("cons"),
                      F.coalesce("peers", empty_peers).alias("peers"))


STATEMENT_VALUES = {
    "pl": ["sales", "net_profit", "eps"],
    "bs": ["borrowings", "total_assets", "debt_to_equity"],
    "cf": ["operating_activity", "investing_activity", "free_cash_flow"],
}


def statement_history(statement: DataFrame, master: DataFrame, kind: str = "pl") -> DataFrame:
    """A statement's rows of known companies, numbered by period order (TTM last)."""
    w = Window.partitionBy("symbol").orderBy("sort_order", "year_label")
    rows = statement.join(master.select("symbol"), "symbol", "left_semi")
    return rows.select("symbol", F.row_number().over(w).cast("int").alias("pos"), "year_label", "fiscal_year",
                       *STATEMENT_VALUES[kind])


def full_history(statement: DataFrame, master: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Every value of a statement's known companies, numbered like statement_history."""
    w = Window.partitionBy("symbol").orderBy("sort_order", "year_label")
    rows = statement.join(master.select("symbol"), "symbol", "left_semi")
    if symbols is not None:
        rows = rows.filter(F.col("symbol").isin(symbols))
    lead = ["symbol", "year_label", "fiscal_year"]
    return rows.select("symbol", F.row_number().over(w).cast("int").alias("pos"), "year_label", "fiscal_year",
                       *[c for c in rows.columns if c not in (*lead, "sort_order")])


def company_analysis(growth: DataFrame) -> DataFrame:
    """Growth rows numbered per company by the period text (10Y, 3Y, 5Y, TTM)."""
    w = Window.partitionBy("symbol").orderBy("period")
    return growth.select("symbol", "period", F.row_number().over(w).cast("int").alias("pos"),
                         "compounded_sales_growth_pct", "compounded_profit_growth_pct",
                         "stock_price_cagr_pct", "roe_pct")


def score_history(history: DataFrame, n: int = 5) -> DataFrame:
    """Each company's n newest score runs, newest first."""
    w = Window.partitionBy("symbol").orderBy(F.col("computed_at").desc())
    ranked = history.withColumn("pos", F.row_number().over(w).cast("int")).filter(F.col("pos") <= n)
    return ranked.select("symbol", "pos", "computed_at", "overall_score", "health_label")


def company_peers(peers: DataFrame, master: DataFrame) -> DataFrame:
    """Peers with both ends known, with the peer's name and sector; ranks as computed."""
    names = master.select(F.col("symbol").alias("peer_symbol"), F.col("company_name").alias("peer_name"),
                          F.col("sector").alias("peer_sector"))
    rows = peers.join(master.select("symbol"), "symbol", "left_semi").join(names, "peer_symbol", "inner")
    return rows.select("symbol", "peer_rank", "peer_symbol", "peer_name", "peer_sector", "similarity_score")


def leaderboard(latest_scores: DataFrame, master: DataFrame, n: int = 20, sector: str | None = None) -> DataFrame:
    """Top n companies by overall score (latest run), dimension scores NULL as 0."""
    rows = latest_scores.join(master.select("symbol", "company_name", "sector"), "symbol")
    if sector is not None:
        rows = rows.filter(_ci_equal("sector", sector))
    order = [F.col("overall_score").desc_nulls_last(), F.col("symbol").asc()]
    top = _number_top(rows, order, n, "rank")
    return top.select("rank", "symbol", "company_name", "sector", "overall_score", "health_label",
                      *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SCORE_COLUMNS])


def compare_companies(master: DataFrame, latest_scores: DataFrame, symbols: list[str]) -> DataFrame:
    """Requested symbols side by side, in request order; unknown ones give a not-found row."""
    if not symbols:
        raise ValueError("compare_companies needs at least one symbol")
    spark = master.sparkSession
    request = spark.createDataFrame([(i + 1, s.upper()) for i, s in enumerate(symbols)], "pos int, symbol string")
    known = master.select("symbol", "company_name", "roce_percentage", "roe_percentage", F.lit(True).alias("_k"))
    rows = request.join(known, "symbol", "left").join(
        latest_scores.select("symbol", "overall_score", "health_label"), "symbol", "left")
    found = F.coalesce(F.col("_k"), F.lit(False))
    return rows.select(
        "pos", "symbol", found.alias("found"), "company_name",
        F.when(found, F.coalesce("roce_percentage", F.lit(0.0))).alias("roce"),
        F.when(found, F.coalesce("roe_percentage", F.lit(0.0))).alias("roe"),
        F.when(found, F.col("overall_score")).alias("overall_score"),
        F.when(found, F.col("health_label")).alias("health_label"),
    )


def sector_summary(latest_scores: DataFrame, master: DataFrame) -> DataFrame:
    """Mean scores per sector over scored companies, best sector first.

    Sectors are a small, bounded set, so numbering them needs one small window.
    """
    rows = latest_scores.join(master.select("symbol", "sector"), "symbol")
    means = rows.groupBy("sector").agg(
        F.count_distinct("symbol").alias("company_count"),
        round_half_away(F.avg("overall_score"), 2).alias("avg_overall"),
        *[round_half_away(F.avg(c), 2).alias("avg_" + c.replace("_score", "")) for c in SCORE_COLUMNS],
    )
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("avg_overall").desc_nulls_last(), F.col("sector"))
    return means.select(F.row_number().over(w).cast("int").alias("pos"), "sector", "company_count",
                        "avg_overall", *["avg_" + c.replace("_score", "") for c in SCORE_COLUMNS])


def anomaly_feed(flags: DataFrame, method: str | None = "zscore", metric: str | None = None,
                 symbol: str | None = None, limit: int = 200) -> DataFrame:
    """The newest flags (by fiscal year) matching the filters, capped at ``limit``."""
    rows = flags
    if method is not None:
        rows = rows.filter(F.col("method") == method)
    if metric is not None:
        rows = rows.filter(F.col("metric") == metric)
    if symbol is not None:
        rows = rows.filter(F.col("symbol") == symbol)
    order = [F.col("fiscal_year").desc_nulls_last(), F.col("symbol"), F.col("metric"), F.col("year_label")]
    top = _number_top(rows, order, limit)
    return top.select("pos", "symbol", "metric", "year_label", "fiscal_year", "z_score", "direction")


# --------------------------------------------------------------------------- dashboards

GOOD_LABELS = ["EXCELLENT", "GOOD"]
WEAK_LABELS = ["WEAK", "POOR"]


def health_overview(latest_scores: DataFrame, master: DataFrame, label: str | None = None,
                    sector: str | None = None) -> DataFrame:
    """Headline health figures over the (filtered) scored companies, one row."""
    rows = latest_scores.join(master.select("symbol", "sector"), "symbol")
    if label is not None:
        rows = rows.filter(F.col("health_label") == label)
    if sector is not None:
        rows = rows.filter(F.col("sector") == sector)
    lab = F.col("health_label")
    agg = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab.isin(GOOD_LABELS)).alias("good"),
        F.count_if(lab == "AVERAGE").alias("average"),
        F.count_if(lab.isin(WEAK_LABELS)).alias("weak"),
        round_half_away(F.avg("overall_score"), 2).alias("mean_score"),
        F.min_by("symbol", F.struct(-F.col("overall_score"), F.col("symbol"))).alias("top_symbol"),
    )
    return agg.select("total", "good", "average", "weak",
                      F.when(F.col("total") > 0, round_half_away(100.0 * F.col("good") / F.col("total"), 1))
                      .alias("good_share_pct"), "mean_score", "top_symbol")


def company_kpis(pl: DataFrame, bs: DataFrame, cf: DataFrame, master: DataFrame) -> DataFrame:
    """Headline figures from each company's last statement rows (TTM included)."""
    p = last_row(pl, ["year_label", "sales", "net_profit", "opm_pct", "eps"])
    growth = period_growth(pl).select("symbol", "year_label", "sales_growth_pct")
    p = p.join(growth, ["symbol", "year_label"], "left")
    b = last_row(bs, ["equity_capital", "reserves", "borrowings", "debt_to_equity"]).withColumn("_has_bs", F.lit(True))
    c = last_row(cf, ["operating_activity"])
    rows = p.join(master.select("symbol"), "symbol", "left_semi").join(b, "symbol", "left").join(c, "symbol", "left")
    np_ = F.col("net_profit")
    has_bs = F.col("_has_bs").isNotNull()
    return rows.select(
        "symbol", F.col("sales").alias("revenue"), F.col("sales_growth_pct").alias("revenue_growth_pct"),
        "net_profit", "opm_pct", "eps",
        F.when(has_bs, F.coalesce("equity_capital", F.lit(0.0)) + F.coalesce("reserves", F.lit(0.0))).alias("net_worth"),
        F.col("operating_activity").alias("ocf"),
        (F.col("operating_activity") / F.when(np_.isNull() | (np_ == 0), F.lit(1.0)).otherwise(np_)).alias("cash_conversion"),
        F.when(~has_bs, F.lit(None).cast("string"))
        .when(F.col("borrowings") == 0, F.lit("Debt Free"))
        .when(F.col("debt_to_equity") < 1, F.lit("Low"))
        .otherwise(F.lit("High")).alias("leverage_class"),
    )


def _last_leverage(pl: DataFrame, bs: DataFrame, master: DataFrame) -> DataFrame:
    b = last_row(bs, ["borrowings", "debt_to_equity"])
    p = last_row(pl, ["interest_coverage"])
    return (master.select("symbol").join(b.withColumn("_has_bs", F.lit(True)), "symbol", "left")
            .join(p, "symbol", "left"))


def leverage_overview(pl: DataFrame, bs: DataFrame, master: DataFrame) -> DataFrame:
    """Counts of nearly debt-free, low, high leverage and weak coverage (overlapping)."""
    rows = _last_leverage(pl, bs, master)
    d, c = F.col("debt_to_equity"), F.col("interest_coverage")
    return rows.agg(F.count_if(d < 0.1).alias("near_debt_free"), F.count_if(d < 1).alias("low_leverage"),
                    F.count_if(d >= 2).alias("high_leverage"), F.count_if(c < 2).alias("weak_coverage"))


def leverage_rankings(pl: DataFrame, bs: DataFrame, master: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Ranked lists of the debt page, one row per (list, pos)."""
    rows = _last_leverage(pl, bs, master).filter(F.col("_has_bs").isNotNull())
    d, b = F.col("debt_to_equity"), F.col("borrowings")

    def listed(name, df, value, order, n):
        top = _number_top(df.withColumn("value", value), order, n)
        return top.select(F.lit(name).alias("list"), "pos", "symbol", "value",
                          F.col("interest_coverage").alias("coverage"), F.lit(None).cast("double").alias("overall_score"))

    sym = F.col("symbol").asc()
    parts = [
        listed("top_borrowings", rows.filter(b > 0), b, [F.col("value").desc(), sym], 15),
        listed("lowest_de", rows.filter(d >= 0), d, [F.col("value").asc(), sym], 12),
        listed("highest_de", rows.filter(d.isNotNull()), d, [F.col("value").desc(), sym], 40),
    ]
    scored = rows.filter((d > 0) & (d < 20)).join(latest_scores.select("symbol", "overall_score"), "symbol")
    scored = scored.filter(F.col("overall_score").isNotNull())
    vs = with_global_position(scored.withColumn("value", d), [sym]).select(
        F.lit("de_vs_score").alias("list"), "pos", "symbol", "value", F.col("interest_coverage").alias("coverage"),
        "overall_score")
    out = parts[0]
    for part in parts[1:] + [vs]:
        out = out.unionByName(part)
    return out


def dividend_overview(pl: DataFrame, master: DataFrame) -> DataFrame:
    """Headline dividend figures from each company's last profit-and-loss row."""
    rows = last_row(pl, ["dividend_payout_pct"]).join(master.select("symbol"), "symbol", "left_semi")
    p = F.col("dividend_payout_pct")
    return rows.agg(F.count_if(p > 0).alias("payers"), round_half_away(F.avg(p), 2).alias("mean_payout"),
                    F.count_if(p > 60).alias("high_payers"), F.count_if(p.isNull() | (p == 0)).alias("non_payers"))


def shareholder_series(pl: DataFrame, master: DataFrame, cap: float = 200.0) -> DataFrame:
    """Payout capped for charting (NULL kept) and EPS per company and period."""
    rows = pl.join(master.select("symbol"), "symbol", "left_semi")
    p = F.col("dividend_payout_pct")
    return rows.select("symbol", "year_label", "sort_order",
                       F.when(p.isNotNull(), F.least(p, F.lit(cap))).alias("payout_capped"), "eps")


def top_bottom_n(latest: DataFrame, metric: str = "sales", n: int = 10) -> DataFrame:
    """The n largest and n smallest latest values of ``metric``."""
    rows = latest.filter(F.col(metric).isNotNull()).select("symbol", F.col(metric).alias("value"))
    top = _number_top(rows, [F.col("value").desc(), F.col("symbol")], n).withColumn("side", F.lit("top"))
    bottom = _number_top(rows, [F.col("value").asc(), F.col("symbol")], n).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("side", "pos", "symbol", "value")


def top_n_per_sector(latest_scores: DataFrame, master: DataFrame, n: int | None = 4) -> DataFrame:
    """Companies ranked by overall score within each sector; keep ranks <= n.

    With a limit Spark applies the per-sector limit before the shuffle as well
    (window group limit), so a sector holding most companies ships only n rows
    per map task.
    """
    rows = latest_scores.join(master.select("symbol", "sector"), "symbol")
    w = Window.partitionBy("sector").orderBy(F.col("overall_score").desc_nulls_last(), F.col("symbol"))
    ranked = rows.withColumn("sector_rank", F.row_number().over(w).cast("int"))
    if n is not None:
        ranked = ranked.filter(F.col("sector_rank") <= n)
    return ranked.select("sector", "sector_rank", "symbol", "overall_score")


def latest_known(pl: DataFrame, bs: DataFrame, cf: DataFrame, master: DataFrame) -> DataFrame:
    """Latest non-null values of the key figures of known companies, all statements."""
    p = latest_values(pl, ["sales", "operating_profit", "net_profit", "opm_pct", "eps", "dividend_payout_pct",
                           "net_profit_margin_pct", "interest_coverage"])
    b = latest_values(bs, ["debt_to_equity", "equity_ratio", "borrowings"])
    c = latest_values(cf, ["operating_activity", "free_cash_flow"])
    return (master.select("symbol", "sector", "roe_percentage", "roce_percentage")
            .join(p, "symbol", "left").join(b, "symbol", "left").join(c, "symbol", "left"))
