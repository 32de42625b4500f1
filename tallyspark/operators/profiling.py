"""Distribution profiles of the companies' latest figures.

Statistics are single aggregates (partial on each map task, merged after the
shuffle). Exact quantiles number the values of each group in ranges, so that no
task holds a whole group; the approximate variants use ``percentile_approx``
sketches, which need one pass only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.ranking import exact_quantiles, with_global_position
from tallyspark.operators.panel import annual_rows, latest_values, yoy_growth
from tallyspark.session import stable_checkpoint

SUMMARY_METRICS = ["sales", "net_profit", "opm_pct", "net_profit_margin_pct", "interest_coverage",
                   "debt_to_equity", "equity_ratio", "operating_activity", "free_cash_flow"]
CORRELATION_METRICS = ["sales", "net_profit", "opm_pct", "net_profit_margin_pct", "interest_coverage",
                       "debt_to_equity", "equity_ratio", "roe_percentage", "roce_percentage"]


def _long(latest: DataFrame, metrics: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return latest.select("symbol", F.inline(rows)).filter(F.col("value").isNotNull())


def summary_statistics(latest: DataFrame, metrics: list[str] = SUMMARY_METRICS, approximate: bool = False,
                       accuracy: int = 10000) -> DataFrame:
    """n, mean, sample sd, min, quartiles (linear interpolation), max per metric."""
    v = F.col("value")
    probs = [0.25, 0.5, 0.75]
    long = _long(latest, metrics)
    stats = [F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"), F.min(v).alias("min"), F.max(v).alias("max")]
    if approximate:  # one pass, so nothing is staged
        agg = long.groupBy("metric").agg(*stats, F.percentile_approx(v, probs, accuracy).alias("q"))
    else:
        long = stable_checkpoint(long)
        agg = long.groupBy("metric").agg(*stats).join(exact_quantiles(long, ["metric"], "value", probs), "metric")
    return agg.select("metric", "n", "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min",
                      F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


def histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins between min and max (last bin closed); empty bins included."""
    x = F.col(column)
    present = values.filter(x.isNotNull())
    lo_hi = present.agg(F.min(x).alias("a"), F.max(x).alias("b"))
    a0 = lo_hi.select("a").scalar()
    b0 = lo_hi.select("b").scalar()
    a = F.when(a0 == b0, a0 - 0.5).otherwise(a0)
    b = F.when(a0 == b0, b0 + 0.5).otherwise(b0)
    width = (b - a) / bins
    idx = F.least(F.floor((x - a) / width).cast("int") + 1, F.lit(bins))
    counts = present.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = values.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select("bin", (a + (F.col("bin") - 1) * width).alias("lower"), (a + F.col("bin") * width).alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def bucket_counts(values: DataFrame, column: str, edges: list[float]) -> DataFrame:
    """Counts in half-open buckets [edge_i, edge_i+1); empty buckets kept, outside values dropped."""
    x = F.col(column).cast("double")
    edge_array = F.array(*[F.lit(float(e)) for e in edges])
    idx = F.size(F.filter(edge_array, lambda e: e <= x))
    inside = values.filter(x.isNotNull() & (x >= edges[0]) & (x < edges[-1]))
    counts = inside.groupBy(idx.alias("_i")).agg(F.count(F.lit(1)).alias("count"))
    spark = values.sparkSession
    grid = spark.createDataFrame([(i + 1, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)],
                                 "_i int, lower double, upper double")
    return grid.join(counts, "_i", "left").select("lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def correlation_matrix(latest: DataFrame, metrics: list[str] = CORRELATION_METRICS) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair of metrics.

    NULL with fewer than 2 common companies or zero variance among them. One
    aggregate computes all pairs.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(metrics):
        for b in metrics[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            key = f"{a}__{b}"
            aggs += [F.count(xa).alias(f"n_{key}"), F.covar_samp(xa, xb).alias(f"c_{key}"),
                     F.stddev_samp(xa).alias(f"sa_{key}"), F.stddev_samp(xb).alias(f"sb_{key}")]
            pairs.append((a, b, key))
    wide = latest.agg(*aggs)
    structs = []
    for a, b, key in pairs:
        n, c, sa, sb = (F.col(f"{p}_{key}") for p in ("n", "c", "sa", "sb"))
        corr = F.when((n >= 2) & (sa > 0) & (sb > 0), c / (sa * sb))
        structs.append(F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), corr.alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("metric_a"), F.lit(a).alias("metric_b"), corr.alias("corr")))
    return wide.select(F.inline(F.array(*structs)))


def sector_medians(latest: DataFrame) -> DataFrame:
    """Median latest margins, revenue and D/E per sector, with the count of known D/E."""
    names = {"opm_pct": "median_opm_pct", "net_profit_margin_pct": "median_net_margin_pct", "sales": "median_sales",
             "debt_to_equity": "median_debt_to_equity"}
    latest = stable_checkpoint(latest.select("sector", *names))
    long = latest.select("sector", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names])))
    medians = exact_quantiles(long, ["sector", "metric"], "value", [0.5]).groupBy(F.col("sector").alias("_sector")).agg(
        *[F.max(F.when(F.col("metric") == m, F.col("q")[0])).alias(name) for m, name in names.items()])
    sectors = latest.groupBy("sector").agg(F.count("debt_to_equity").alias("de_count"))
    joined = sectors.join(medians, F.col("sector").eqNullSafe(F.col("_sector")), "left")
    return joined.select("sector", *names.values(), "de_count")


NULL_PROFILE_METRICS = ["sales", "expenses", "operating_profit", "net_profit", "eps", "dividend_payout_pct", "interest"]


def null_profile(pl: DataFrame, metrics: list[str] = NULL_PROFILE_METRICS, threshold: float = 0.5) -> DataFrame:
    """Share of rows with a missing value per company and measure."""
    agg = pl.groupBy("symbol").agg(*[F.avg(F.col(m).isNull().cast("double")).alias(m) for m in metrics])
    rows = agg.select("symbol", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("null_fraction")) for m in metrics])))
    return rows.withColumn("mostly_missing", F.col("null_fraction") > threshold)


def year_coverage(pl: DataFrame) -> DataFrame:
    """Distinct fiscal years per company, banded under 5, under 8, 8 and more."""
    agg = annual_rows(pl).groupBy("symbol").agg(F.count_distinct("fiscal_year").alias("n_years"))
    n = F.col("n_years")
    return agg.withColumn("band", F.when(n < 5, "under_5").when(n < 8, "under_8").otherwise("8_plus"))


def iqr_outliers(latest: DataFrame, metric: str = "debt_to_equity", k: float = 1.5) -> DataFrame:
    """Companies strictly outside the interquartile fences of a latest figure."""
    x = F.col(metric)
    present = stable_checkpoint(latest.filter(x.isNotNull()).select("symbol", x))
    q = exact_quantiles(present, [], metric, [0.25, 0.75]).scalar()
    rows = present.select("symbol", x.alias("value")).withColumns({"q1": q[0], "q3": q[1]})
    iqr = F.col("q3") - F.col("q1")
    rows = rows.withColumns({"lower": F.col("q1") - k * iqr, "upper": F.col("q3") + k * iqr})
    return rows.filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(
        "symbol", "value", "q1", "q3", "lower", "upper")


def growth_normality(values: DataFrame, column: str = "sales_yoy_pct", low: float = -100.0,
                     high: float = 200.0) -> DataFrame:
    """D'Agostino-Pearson omnibus test of yearly growth rates (values strictly inside (low, high)).

    Skewness and excess kurtosis are the population moment estimators; Z1 is
    D'Agostino's skewness score, Z2 the Anscombe-Glynn kurtosis score,
    K2 = Z1^2 + Z2^2 and p = exp(-K2 / 2) (chi-square with 2 degrees of freedom).
    """
    x = F.col(column)
    kept = stable_checkpoint(values.filter(x.isNotNull() & (x > low) & (x < high)).select(x))
    agg = kept.agg(F.count(x).alias("n"), F.skewness(x).alias("g1"),
                   F.kurtosis(x).alias("g2"))
    n = F.when(F.col("n") >= 8, F.col("n").cast("double"))  # the test needs 8 values; with fewer all of it is null
    g1, g2 = F.when(F.col("n") >= 8, F.col("g1")), F.when(F.col("n") >= 8, F.col("g2"))
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1.0 + F.sqrt(2.0 * (beta2 - 1.0))
    delta = 1.0 / F.sqrt(F.log(F.sqrt(w2)))
    alpha = F.sqrt(2.0 / (w2 - 1.0))
    ya = y / alpha
    z1 = delta * F.log(ya + F.sqrt(ya * ya + 1.0))
    b2 = g2 + 3.0
    mean_b2 = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    xk = (b2 - mean_b2) / F.sqrt(var_b2)
    sqrt_beta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + F.sqrt(1.0 + 4.0 / (sqrt_beta1 * sqrt_beta1)))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + xk * F.sqrt(2.0 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1.0 - 2.0 / a) / F.abs(denom), 1.0 / 3.0)
    z2 = (term1 - term2) / F.sqrt(2.0 / (9.0 * a))
    k2 = F.when((F.col("n") >= 8) & (denom != 0), z1 * z1 + z2 * z2)
    median = exact_quantiles(kept, [], column, [0.5]).scalar()
    staged = agg.withColumns({"k2": k2, "median": median[0]})
    return staged.select("n", "median", F.col("g1").alias("skewness"), F.col("g2").alias("excess_kurtosis"), "k2",
                         F.exp(-F.col("k2") / 2.0).alias("p_value"))


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of p in (0, 1): Acklam's rational approximation
    (relative error below 1.2e-9), as a column expression."""
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
    p_low = 0.02425

    def poly(coef, t):
        out = F.lit(coef[0])
        for k in coef[1:]:
            out = out * t + k
        return out

    q_tail = F.sqrt(-2.0 * F.log(p))
    lower = poly(c, q_tail) / (poly(d, q_tail) * q_tail + 1.0)
    q_up = F.sqrt(-2.0 * F.log(1.0 - p))
    upper = -poly(c, q_up) / (poly(d, q_up) * q_up + 1.0)
    q = p - 0.5
    r = q * q
    central = poly(a, r) * q / (poly(b, r) * r + 1.0)
    return F.when(p < p_low, lower).when(p > 1 - p_low, upper).otherwise(central)


def qq_points(values: DataFrame, column: str = "sales_yoy_pct", low: float = -100.0, high: float = 200.0) -> DataFrame:
    """Normal Q-Q points (Filliben positions) with the least-squares line of value on quantile."""
    x = F.col(column)
    kept = values.filter(x.isNotNull() & (x > low) & (x < high)).select(x.alias("value"), F.xxhash64(*values.columns).alias("_tie"))
    # Gaps give many growth rates of exactly 0; the row's hash spreads equal values over tasks.
    numbered = with_global_position(kept, [F.col("value").asc(), F.col("_tie").asc()], "i", kind="long")
    n = numbered.agg(F.count(F.lit(1))).scalar().cast("double")
    i = F.col("i").cast("double")
    mn = F.pow(F.lit(0.5), 1.0 / n)
    m = F.when(i == n, mn).when(i == 1, 1.0 - mn).otherwise((i - 0.3175) / (n + 0.365))
    points = numbered.withColumn("theoretical", normal_quantile(m))
    line = points.agg(F.regr_slope("value", "theoretical").alias("s"), F.regr_intercept("value", "theoretical").alias("c"))
    slope = line.select("s").scalar()
    intercept = line.select("c").scalar()
    return points.select(F.col("i").cast("long").alias("i"), "theoretical", "value",
                         slope.alias("slope"), intercept.alias("intercept"))


def pivot_metric(pl: DataFrame, master: DataFrame, sector: str = "IT Services", first_year: int = 2015,
                 last_year: int = 2024, value: str = "opm_pct") -> DataFrame:
    """Mean of ``value`` by company and fiscal year for one sector, one column per year."""
    members = master.filter(F.col("sector") == sector).select("symbol")
    rows = pl.join(members, "symbol", "left_semi").filter(F.col("fiscal_year").between(first_year, last_year))
    years = list(range(first_year, last_year + 1))
    wide = rows.groupBy("symbol").pivot("fiscal_year", years).agg(F.avg(value))
    return wide.select("symbol", *[F.col(str(y)).cast("double").alias(f"fy{y}") for y in years])


def fcf_distribution(cf: DataFrame, master: DataFrame) -> DataFrame:
    """Companies ranked by latest free cash flow, with cash-generative flags."""
    latest = latest_values(cf, ["free_cash_flow"]).join(master.select("symbol"), "symbol", "left_semi")
    latest = latest.filter(F.col("free_cash_flow").isNotNull())
    ranked = with_global_position(latest, [F.col("free_cash_flow").desc(), F.col("symbol").asc()])
    return ranked.select("pos", "symbol", "free_cash_flow", (F.col("free_cash_flow") > 0).alias("positive"),
                         (F.col("free_cash_flow") < 0).alias("negative"))


def interest_coverage_risk(pl: DataFrame, master: DataFrame) -> DataFrame:
    """Latest interest coverage classified Safe (> 5), Watch (> 2) or High Risk."""
    latest = latest_values(pl, ["interest_coverage"]).join(master.select("symbol"), "symbol", "left_semi")
    c = F.col("interest_coverage")
    return latest.filter(c.isNotNull()).select(
        "symbol", "interest_coverage",
        F.when(c > 5, "Safe").when(c > 2, "Watch").otherwise("High Risk").alias("risk"))


def average_dividend_payout(pl: DataFrame, master: DataFrame) -> DataFrame:
    """Mean payout per company over all its periods, ranked and banded."""
    rows = pl.join(master.select("symbol"), "symbol", "left_semi")
    avg = rows.groupBy("symbol").agg(F.avg("dividend_payout_pct").alias("avg_payout_pct"))
    avg = avg.filter(F.col("avg_payout_pct").isNotNull())
    a = F.col("avg_payout_pct")
    banded = avg.withColumn("band", F.when(a >= 30, "High").when(a >= 10, "Moderate").otherwise("Low"))
    ranked = with_global_position(banded, [a.desc(), F.col("symbol").asc()])
    return ranked.select("pos", "symbol", "avg_payout_pct", "band")


def profit_leverage_quadrant(latest: DataFrame) -> DataFrame:
    """Latest operating margin and D/E against the medians of both."""
    rows = latest.filter(F.col("opm_pct").isNotNull() & F.col("debt_to_equity").isNotNull())
    rows = stable_checkpoint(rows.select("symbol", "opm_pct", "debt_to_equity"))
    m_opm = exact_quantiles(rows, [], "opm_pct", [0.5]).scalar()
    m_de = exact_quantiles(rows, [], "debt_to_equity", [0.5]).scalar()
    staged = rows.select("symbol", "opm_pct", "debt_to_equity", m_opm[0].alias("m_opm"), m_de[0].alias("m_de"))
    return staged.withColumns({
        "margin": F.when(F.col("opm_pct") > F.col("m_opm"), "high").otherwise("low"),
        "leverage": F.when(F.col("debt_to_equity") > F.col("m_de"), "high").otherwise("low"),
    })


def label_distribution(rows: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-null value of ``column``."""
    return rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count"))


def roe_spread(growth: DataFrame, n: int = 10) -> DataFrame:
    """Companies whose ROE varies most across growth periods (top n by max - min)."""
    agg = growth.filter(F.col("roe_pct").isNotNull()).groupBy("symbol").agg(
        F.max("roe_pct").alias("max_roe"), F.min("roe_pct").alias("min_roe"))
    agg = agg.withColumn("spread", F.col("max_roe") - F.col("min_roe"))
    order = [F.col("spread").desc(), F.col("symbol").asc()]
    top = agg.orderBy(*order).limit(n)
    top = top.withColumn("pos", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))
    return top.select("pos", "symbol", "max_roe", "min_roe", "spread")


def population_counts(tables: dict[str, DataFrame], growth: DataFrame, prices: DataFrame) -> DataFrame:
    """Row counts per table, growth rows with a stock CAGR, and priced symbols."""
    parts = [df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("name"), "value")
             for name, df in tables.items()]
    parts.append(growth.agg(F.count("stock_price_cagr_pct").alias("value"))
                 .select(F.lit("stock_cagr_rows").alias("name"), "value"))
    parts.append(prices.agg(F.count_distinct("symbol").alias("value"))
                 .select(F.lit("priced_symbols").alias("name"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("name", F.col("value").cast("long").alias("value"))


def growth_heatmap(pl: DataFrame, years: range) -> DataFrame:
    """Yearly sales growth, a row per company and a column ``fyYYYY`` per fiscal year.

    Growth is measured over the whole history before years are chosen; full and part years of one fiscal year share their mean.
    """
    growth = yoy_growth(pl).filter(F.col("sales_yoy_pct").isNotNull()).join(pl.select("symbol", "year_label", "fiscal_year"), ["symbol", "year_label"])
    chosen = growth.filter(F.col("fiscal_year").between(years[0], years[-1]))
    return chosen.groupBy("symbol").agg(*[F.avg(F.when(F.col("fiscal_year") == y, F.col("sales_yoy_pct"))).alias(f"fy{y}") for y in years])


def cagr_by_period(parsed: DataFrame, periods: tuple[str, ...] = ("3Y", "5Y", "10Y")) -> DataFrame:
    """Stated sales growth, a row per company and a column per period."""
    value = F.col("compounded_sales_growth_pct")
    stated = parsed.filter(value.isNotNull() & F.col("period").isin(*periods))
    return stated.groupBy("symbol").agg(*[F.max(F.when(F.col("period") == p, value)).alias(f"cagr_{p.lower()}") for p in periods])
