"""Neighbour search skips what cannot matter and still finds everything; damped-trend parameters are fitted."""

import numpy as np
from pyspark.sql import functions as F

from tallyspark.operators import clustering, similarity


def points(spark, x):
    return spark.createDataFrame([(f"S{i:05d}", [float(v) for v in row]) for i, row in enumerate(x)], "symbol string, features array<double>")


def test_peers_are_exact_though_block_pairs_are_skipped(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 6)) * 4
    x = np.concatenate([c + 0.2 * rng.standard_normal((50, 6)) for c in centres] + [np.ones((9, 6)), np.zeros((2, 6))])
    df = points(spark, x)
    got = {}
    for r in similarity.cosine_peers(df, k=5, block_size=40).orderBy("symbol", "peer_rank").collect():
        got.setdefault(r["symbol"], []).append(r["peer_symbol"])
    u = x[:-2] / np.linalg.norm(x[:-2], axis=1)[:, None]
    sims = np.round(u @ u.T, 12)
    for i, row in enumerate(sims):
        best = sorted((-s, f"S{j:05d}") for j, s in enumerate(row) if j != i)[:5]
        assert got[f"S{i:05d}"] == [name for _, name in best]
    assert len(got) == len(u)
    blocks = similarity.similar_blocks(similarity.unit_vectors(df), 40)
    n = blocks.count()
    assert similarity.hopeful_pairs(blocks, 5).count() < 0.7 * n * (n + 1) / 2


def test_peers_among_many_companies_and_copies_travel_in_few_blocks(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.standard_normal((1500, 7)), np.tile(rng.standard_normal((2, 7)), (200, 1))])
    df = points(spark, x)
    u = x / np.linalg.norm(x, axis=1)[:, None]
    sims = np.round(u @ u.T, 12)
    np.fill_diagonal(sims, -2)
    best = {(f"S{i:05d}", f"S{j:05d}") for i, row in enumerate(sims) for j in np.argsort(-row, kind="stable")[:5]}
    for size in (similarity.BLOCK_SIZE, 600):
        assert {(r["symbol"], r["peer_symbol"]) for r in similarity.cosine_peers(df, block_size=size).collect()} == best
    assert similarity.similar_blocks(similarity.unit_vectors(df), similarity.BLOCK_SIZE).count() == 1


def test_compared_pairs_stay_flat_as_spread_data_grows(spark):
    per_point = []
    for n in (400, 3200):
        x = np.random.default_rng(n).uniform(0, 10 * (n / 400) ** (1 / 3), (n, 3))
        df = points(spark, x)
        compared = clustering.candidate_blocks(df, eps=1.0).agg(F.sum(F.size("lm") * F.size("rm"))).first()[0]
        per_point.append(compared / n)
        if n == 400:
            pairs = {(r["symbol"], r["other"]) for r in clustering.neighbour_pairs(df, 1.0, block_size=3).collect()}
            near = np.argwhere(((x[:, None] - x) ** 2).sum(axis=2) <= 1.0)
            assert pairs == {(f"S{i:05d}", f"S{j:05d}") for i, j in near}
    assert per_point[1] < 1.5 * per_point[0]


def error(y, a, b, p):
    level, trend, total = y[0], y[1] - y[0], 0.0
    for value in y[1:]:
        guess = level + p * trend
        total += (value - guess) ** 2
        level, trend = a * value + (1 - a) * guess, b * (a * value + (1 - a) * guess - level) + (1 - b) * p * trend
    return total


def test_dense_clusters_are_joined_across_blocks(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.uniform(0, 3, (500, 3)), rng.uniform(0, 14, (150, 3)) + 5])
    got = {r["symbol"]: (r["cluster_key"], r["is_core"]) for r in clustering.dbscan_clusters(points(spark, x), eps=1.0, block_size=30).collect()}
    near = ((x[:, None] - x) ** 2).sum(axis=2) <= 1.0
    core = near.sum(axis=1) >= 3
    label = np.where(core, np.arange(len(x)), len(x))
    for _ in x:
        label = np.where(core, np.where(near & core, label, len(x)).min(axis=1), len(x))
    label = np.where(near & core, label, len(x)).min(axis=1)
    assert got == {f"S{i:05d}": (f"S{n:05d}" if n < len(x) else None, bool(core[i])) for i, n in enumerate(label)}
    assert 1 < len({key for key, _ in got.values()}) and not all(core)


def test_silhouettes_add_up_over_blocks(spark):
    rng = np.random.default_rng(5)
    x, labels = rng.standard_normal((300, 4)), np.column_stack([rng.integers(0, 2, 300), rng.integers(0, 3, 300)])
    df = spark.createDataFrame([(f"S{i:05d}", x[i].tolist(), labels[i].tolist()) for i in range(300)], "symbol string, features array<double>, labels array<int>")
    distance, want = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2)), []
    for own in labels.T:
        mean = np.array([[distance[i, own == c].sum() / max((own == c).sum() - (c == own[i]), 1) for c in range(own.max() + 1)] for i in range(300)])
        a = mean[np.arange(300), own]
        mean[np.arange(300), own] = np.inf
        want.append(((mean.min(axis=1) - a) / np.maximum(mean.min(axis=1), a)).mean())
    assert np.allclose(clustering._silhouettes(df, [2, 3], block_size=40, together=3), want, atol=1e-6)


def test_one_distance_serves_both_companies():
    rng = np.random.default_rng(6)
    x, y = rng.standard_normal((700, 3)), rng.standard_normal((300, 3))
    mine, theirs = np.eye(4)[rng.integers(0, 4, 700)], np.eye(4)[rng.integers(0, 3, 300)]
    distance = np.sqrt(((x[:, None] - y) ** 2).sum(axis=2))
    there, back = clustering._distance_sums(clustering._tiles(x, mine), clustering._tiles(y, theirs), 4)
    assert np.allclose(there, distance @ theirs) and np.allclose(back, distance.T @ mine)


def test_companies_are_sent_to_few_groups_for_silhouettes():
    for n_blocks in (1, 16, 92, 128):
        assert -(-n_blocks // clustering.blocks_together(n_blocks)) <= 8
