"""Values of single operators on small hand-made tables, and fresh reads of changed files."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import clean, clustering, profiling
from tallyspark.plans import queries as q
from tallyspark.session import scratch_folder


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_a_label_is_half_year_if_any_spelling_is(spark, partitions):
    sheets = [spark.createDataFrame([(x,)], "year string").repartition(partitions) for x in ("2024.5", "Sep 2024", "Mar 2024")]
    got = {r["year_label"]: r["is_half_year"] for r in clean.build_dim_year(*sheets).collect()}
    assert got == {"Sep 2024": True, "Mar 2024": False}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 8])
def test_growth_normality_needs_eight_values(spark, n):
    values = spark.createDataFrame([(float(i * i),) for i in range(n)], "sales_yoy_pct double")
    row = profiling.growth_normality(values).first()
    assert row["n"] == n and (row["k2"] is not None) == (n >= 8) and (row["p_value"] is not None) == (n >= 8)


def test_a_long_chain_is_one_density_cluster(spark):
    chain = spark.createDataFrame([(f"P{i:03d}", [float(i), 0.0]) for i in range(300)], "symbol string, features array<double>")
    got = clustering.dbscan_clusters(chain, eps=1.0, min_samples=2)
    assert [r["cluster_key"] for r in got.select("cluster_key").distinct().collect()] == ["P000"]


def test_kmeans_report_finds_planted_clusters_with_exact_silhouettes(spark):
    rng = np.random.default_rng(2)
    points = np.vstack([rng.normal(c, 0.3, (20, 2)) for c in (0, 5, 10)])
    features = spark.createDataFrame([(f"S{i:02d}", p.tolist()) for i, p in enumerate(points)], "symbol string, features array<double>")
    report = {r["k"]: r for r in clustering.kmeans_report(features, ks=range(2, 5)).collect()}
    assert [k for k, r in report.items() if r["chosen"]] == [3]
    groups = points.reshape(3, 20, 2)
    assert report[3]["inertia"] == pytest.approx(((groups - groups.mean(axis=1, keepdims=True)) ** 2).sum())
    distance, own = np.linalg.norm(points[:, None] - points[None], axis=2), np.repeat(range(3), 20)
    mean = np.stack([distance[:, own == c].sum(axis=1) / (20 - (own == c)) for c in range(3)], axis=1)
    a, b = mean[range(60), own], np.where(own[:, None] == range(3), np.inf, mean).min(axis=1)
    assert report[3]["silhouette"] == pytest.approx(((b - a) / np.maximum(a, b)).mean())
    clusters = clustering.kmeans_clusters(features, ks=range(2, 5))
    assert [r["cluster"] for r in clusters.orderBy("symbol").collect()] == own.tolist()
    master = spark.createDataFrame([(f"S{i:02d}", "X" if i < 20 else "Y") for i in range(59)], "symbol string, sector string")
    counts = {(r["sector"], r["cluster"]): r["companies"] for r in clustering.cluster_sector_counts(clusters, master).collect()}
    assert counts == {("X", 0): 20, ("X", 1): 0, ("X", 2): 0, ("Y", 0): 0, ("Y", 1): 20, ("Y", 2): 19}


def test_a_changed_table_is_seen_by_the_next_call(spark, data_dir):
    root = scratch_folder(spark, "landing")
    for name in ("companies", "sector_map"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    before = q.clean_company_master(spark, root).count()
    spark.createDataFrame(spark.read.parquet(f"{root}/companies.parquet").where("symbol is not null").limit(3).collect(),
                          spark.read.parquet(f"{root}/companies.parquet").schema).write.mode("overwrite").parquet(f"{root}/companies.parquet")
    assert q.clean_company_master(spark, root).count() <= 3 < before
    assert q.list_companies(spark, root).count() <= 3  # reads no scores, whose tables are not there
