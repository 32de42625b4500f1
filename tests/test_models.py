"""Anomalies, trends, peers, clusters and projection checked against brute force."""

import numpy as np
import pytest

from tallyspark.operators import clustering, similarity


def _series(spark, values, symbol="A", column="sales"):
    rows = [(symbol, f"Mar {2010 + i}", 2010 + i, (2010 + i) * 100 + 3, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"symbol string, year_label string, fiscal_year int, sort_order int, {column} double")


def _random_features(spark, n=60, dims=5, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, dims))
    x[0] = 0.0  # a zero vector takes part in no pair
    rows = [(f"S{i:03d}", [float(v) for v in x[i]]) for i in range(n)]
    return x, spark.createDataFrame(rows, "symbol string, features array<double>")


def test_cosine_peers_match_brute_force(spark):
    x, df = _random_features(spark)
    got = similarity.cosine_peers(df, k=5, block_size=16).collect()
    norms = np.linalg.norm(x, axis=1)
    expected = {}
    for i in range(len(x)):
        if norms[i] == 0:
            continue
        sims = [(-(x[i] @ x[j]) / (norms[i] * norms[j]), f"S{j:03d}") for j in range(len(x)) if j != i and norms[j] > 0]
        expected[f"S{i:03d}"] = [s for _, s in sorted(sims)[:5]]
    actual = {}
    for r in sorted(got, key=lambda r: (r["symbol"], r["peer_rank"])):
        actual.setdefault(r["symbol"], []).append(r["peer_symbol"])
    assert actual == expected


def test_approx_peers_recall(spark):
    _x, df = _random_features(spark, n=80, seed=5)
    exact = {(r["symbol"], r["peer_symbol"]) for r in similarity.cosine_peers(df, k=5).collect()}
    approx = {(r["symbol"], r["peer_symbol"]) for r in similarity.approx_cosine_peers(df, k=5).collect()}
    assert len(exact & approx) >= 0.9 * len(exact)


def test_dbscan_planted_clusters(spark):
    rng = np.random.default_rng(1)
    pts = np.vstack([rng.normal(0, 0.2, (10, 3)), rng.normal(10, 0.2, (10, 3)), [[50.0, 50.0, 50.0]]])
    rows = [(f"P{i:02d}", [float(v) for v in p]) for i, p in enumerate(pts)]
    out = {r["symbol"]: r for r in clustering.dbscan_clusters(spark.createDataFrame(rows, "symbol string, features array<double>")).collect()}
    assert {out[f"P{i:02d}"]["cluster_key"] for i in range(10)} == {"P00"}
    assert {out[f"P{i:02d}"]["cluster_key"] for i in range(10, 20)} == {"P10"}
    assert out["P20"]["cluster_key"] is None and not out["P20"]["is_core"]


def test_pca_matches_numpy(spark):
    x, df = _random_features(spark, n=40, dims=4, seed=9)
    got = {r["symbol"]: r for r in clustering.pca_projection(df).collect()}
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(centred.T, bias=True))
    top = vectors[:, np.argmax(values)]
    top = top if top[np.argmax(np.abs(top))] > 0 else -top
    assert np.allclose([got[f"S{i:03d}"]["pc1"] for i in range(40)], centred @ top, atol=1e-9)
    assert got["S001"]["evr1"] == pytest.approx(values.max() / values.sum())
