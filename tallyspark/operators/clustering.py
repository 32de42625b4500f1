"""Clustering and projection of company feature vectors.

k-means advances every k and restart together: an iteration is one pass that sends
out all centres and brings back their members' sums. DBSCAN compares blocks of points
in touching cells, joins core points within and between blocks, and labels
what is connected by iterative minimum-label propagation, cutting lineage with reliable
checkpoints. PCA aggregates the (features x features) covariance in one pass,
so only a dims x dims matrix reaches the driver, whatever the company count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.blocks import BLOCK_SIZE, block_rows, each_block, each_pair, pack, unpack
from tallyspark.functions.numeric import round_half_away
from tallyspark.functions.projection import principal_axes
from tallyspark.functions.shipping import ship_by_value
from tallyspark.operators.similarity import PRESETS
from tallyspark.session import stable_checkpoint

START_SAMPLE = 2000
LEAF, TILE = 256, 1024  # rows and columns of a distance table that fits a core's cache


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1), 0.0)


def _start_centres(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++: each centre is drawn in proportion to its squared distance from those before."""
    chosen = [points[rng.integers(len(points))]]
    while len(chosen) < k:
        far = _squared(points, np.array(chosen)).min(axis=1)
        chosen.append(points[rng.choice(len(points), p=far / far.sum()) if far.sum() > 0 else rng.integers(len(points))])
    return np.array(chosen)


def _fit_all(features: DataFrame, ks: list[int], restarts: int, seed: int) -> dict[int, tuple[float, np.ndarray]]:
    """Per k, the lowest inertia over all restarts and its centres; ``features`` must be cheap to read again."""
    sample = features.orderBy(F.xxhash64("symbol"), "symbol").limit(START_SAMPLE).select("features").toPandas()
    if sample.empty:
        return {}
    points, rng = np.stack(sample["features"]), np.random.default_rng(seed)
    models = [_start_centres(points, k, rng) for k in ks for _ in range(restarts)]
    inertia, moving = [np.inf] * len(models), set(range(len(models)))
    dims = points.shape[1]
    while moving:
        sent = features.sparkSession.sparkContext.broadcast({m: models[m] for m in moving})

        def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    x, rows = np.stack(frame["features"]), []
                    for m, centres in sent.value.items():
                        distance = _squared(x, centres)
                        nearest = distance.argmin(axis=1)
                        member = np.eye(len(centres))[nearest]
                        sums = np.column_stack([member.sum(0), member.T @ distance.min(axis=1), member.T @ x])
                        rows += [(m, c, *sums[c]) for c in np.flatnonzero(sums[:, 0])]
                    yield pd.DataFrame(rows, columns=["m", "c", *[f"s{i}" for i in range(dims + 2)]])

        sums = [f"s{i}" for i in range(dims + 2)]
        found = (features.select("features").mapInPandas(gather, "m int, c int, " + ", ".join(f"{s} double" for s in sums))
                 .groupBy("m", "c").agg(*[F.sum(s).alias(s) for s in sums]).toPandas())
        for m, rows in found.groupby("m"):
            values, new = rows[sums].to_numpy(), models[m].copy()
            new[rows["c"].to_numpy()] = values[:, 2:] / values[:, :1]
            cost = values[:, 1].sum()
            if np.abs(new - models[m]).max() < 1e-6 or cost > inertia[m] * (1 - 1e-6):
                moving.discard(m)
            inertia[m], models[m] = min(cost, inertia[m]), new
        sent.unpersist()
    best = {}
    for m, (cost, centres) in enumerate(zip(inertia, models)):
        k = ks[m // restarts]
        if k not in best or cost < best[k][0]:
            best[k] = (float(cost), centres)
    return best


def _assign(features: DataFrame, models: dict[int, np.ndarray]) -> DataFrame:
    """(symbol, features, labels): the nearest centre under each model, in the models' order."""
    sent = list(models.values())

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.stack(frame["features"])
                yield frame.assign(labels=list(np.column_stack([_squared(x, c).argmin(axis=1) for c in sent]).astype(np.int32)))

    return features.select("symbol", "features").mapInPandas(label, "symbol string, features array<double>, labels array<int>")


def _tiles(x: np.ndarray, member: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row numbers, points, clusters with a member, membership in these) of small parts of ``x``, each of companies with similar labels."""
    order, out = np.lexsort(member.T[::-1]), []
    for at in range(0, len(x), LEAF):
        rows = order[at:at + LEAF]
        used = np.flatnonzero(member[rows].any(axis=0))
        out.append((rows, x[rows], used, member[np.ix_(rows, used)]))
    return out


def _distance_sums(left: list, right: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of distances per row and cluster: of ``left`` to the members on the right, and the other way round.

    Both sides are ``_tiles``; each distance is computed once."""
    ahead = [(np.column_stack([x, (x ** 2).sum(axis=1), np.ones(len(x))]), used, member) for _, x, used, member in left]
    sums = [[np.zeros((len(rows), width)) for rows, *_ in side] for side in (left, right)]
    for (_, y, found, others), back in zip(right, sums[1]):
        across = np.vstack([-2.0 * y.T, np.ones(len(y)), (y ** 2).sum(axis=1)])
        for (x, used, member), there in zip(ahead, sums[0]):
            distance = x @ across
            np.sqrt(np.maximum(distance, 0.0, out=distance), out=distance)
            there[:, found] += distance @ others
            back[:, used] += (member.T @ distance).T
    back_in_order = lambda side, parts: np.concatenate(parts)[np.argsort(np.concatenate([rows for rows, *_ in side]))]
    return back_in_order(left, sums[0]), back_in_order(right, sums[1])


def blocks_together(n_blocks: int, groups: int = 8, most: int = 16) -> int:
    """How many blocks to compare at once, so that there are ``groups`` groups of blocks as long as a task can hold two of them."""
    return min(-(-n_blocks // groups), most)


def _silhouettes(assigned: DataFrame, sizes: list[int], block_size: int = BLOCK_SIZE, together: int | None = None) -> list[float]:
    """Mean silhouette of each labelling by plain Euclidean distance. Exact, so every company is
    compared with all others: each task takes two groups of blocks of companies, or one group by itself, and sends on
    one row of sums per company. A company is sent out once for every group, not for every block."""
    total = assigned.count()
    n_blocks = max(1, -(-total // block_size), min(32, total // 1024))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    width = int(starts[-1])
    blocks = stable_checkpoint(assigned.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks))).groupBy("block").agg(
        F.collect_list("symbol").alias("symbols"), F.flatten(F.collect_list("features")).alias("x"), F.flatten(F.collect_list("labels")).alias("labels")))
    together = together or blocks_together(n_blocks)
    groups, group = -(-n_blocks // together), F.floor(F.col("block") / together)
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint")))
    sent = blocks.select("block", "symbols", "x", "labels", group.alias("group"), others.alias("other")).select(
        "symbols", "x", "labels", "group", F.least("group", "other").alias("left"), F.greatest("group", "other").alias("right"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in block_rows(batch)]
        tiles, totals = [], [np.zeros((len(r["symbols"]), width)) for r in rows]
        for r in rows:
            labels = r["labels"].reshape(-1, len(sizes))
            member = np.zeros((len(labels), width))
            member[np.arange(len(labels))[:, None], labels + starts[:-1]] = 1.0
            tiles.append(_tiles(r["x"].reshape(len(labels), -1), member))
        for i, one in enumerate(rows):
            for j in range(i, len(rows)):
                same_pair = (one["left"], one["right"]) == (rows[j]["left"], rows[j]["right"])
                if same_pair and (one["left"] == one["right"] or one["group"] != rows[j]["group"]):
                    there, back = _distance_sums(tiles[i], tiles[j], width)
                    totals[i] += there
                    if i != j:
                        totals[j] += back
        for r, total in zip(rows, totals):
            ends = np.arange(len(total) + 1, dtype=np.int32) * width
            yield pa.record_batch([pa.array(r["symbols"], pa.string()), pa.ListArray.from_arrays(ends, total.ravel())], names=["symbol", "d"])

    # Every pair of groups has a task of its own.
    parts = sent.repartitionById(groups * (groups + 1) // 2, (F.col("right") * (F.col("right") + 1) / 2 + F.col("left")).cast("int")).mapInArrow(sums, "symbol string, d array<double>")
    totals = parts.groupBy("symbol").agg(F.array(*[F.sum(F.col("d")[i]) for i in range(width)]).alias("d")).join(
        assigned.select("symbol", "labels"), "symbol")
    counts = assigned.agg(*[F.count_if(F.col("labels")[m] == c) for m, size in enumerate(sizes) for c in range(size)]).first()
    scores = []
    for m, size in enumerate(sizes):
        own = F.col("labels")[m]
        count = F.array(*[F.lit(counts[int(starts[m]) + c]) for c in range(size)])
        a = F.get(F.col("d"), own + int(starts[m])) / F.nullif(F.get(count, own) - 1, F.lit(0))
        b = F.least(*[F.when((own != c) & F.lit(counts[int(starts[m]) + c] > 0), F.col("d")[int(starts[m]) + c] / max(counts[int(starts[m]) + c], 1))
                      for c in range(size)], F.lit(None).cast("double"))
        scores.append(F.avg(F.coalesce((b - a) / F.nullif(F.greatest(a, b), F.lit(0.0)), F.lit(0.0))))
    return [float(x or 0.0) for x in totals.agg(*scores).first()]


def _best_fit(features: DataFrame, ks, restarts: int, seed: int) -> tuple[list[tuple], DataFrame | None, int]:
    """(k, inertia, silhouette, chosen) per k, the assignment of all k, and the chosen one's place in it."""
    fits = _fit_all(features, list(ks), restarts, seed)
    if not fits:
        return [], None, 0
    assigned = stable_checkpoint(_assign(features, {k: centres for k, (_, centres) in fits.items()}))
    silhouettes = _silhouettes(assigned, list(fits))
    at = int(np.argmax(silhouettes))
    return [(k, fits[k][0], s, i == at) for i, (k, s) in enumerate(zip(fits, silhouettes))], assigned, at


def kmeans_report(features: DataFrame, ks=range(2, 10), restarts: int = 10, seed: int = 42) -> DataFrame:
    """Inertia and silhouette per k (best of ``restarts`` starts), and which k is chosen."""
    rows, _, _ = _best_fit(features, ks, restarts, seed)
    return features.sparkSession.createDataFrame(rows, "k int, inertia double, silhouette double, chosen boolean")


def kmeans_clusters(features: DataFrame, ks=range(2, 10), restarts: int = 10, seed: int = 42) -> DataFrame:
    """Cluster assignment at the k with the best silhouette, with that k's inertia and silhouette.

    Clusters are renumbered by their smallest member symbol, so numbering is
    stable across runs with the same assignment.
    """
    rows, assigned, at = _best_fit(features, ks, restarts, seed)
    if assigned is None:
        return features.sparkSession.createDataFrame([], "symbol string, cluster int, k int, inertia double, silhouette double")
    k, inertia, silhouette, _ = rows[at]
    assigned = assigned.select("symbol", F.col("labels")[at].alias("label"))
    # At most max(ks) clusters: numbering them in one window is bounded.
    order = assigned.groupBy("label").agg(F.min("symbol").alias("_first")).select(
        "label", (F.dense_rank().over(Window.orderBy("_first")) - 1).alias("cluster"))
    return assigned.join(order, "label").select("symbol", F.col("cluster").cast("int").alias("cluster"), F.lit(k).alias("k"),
                                                F.lit(inertia).alias("inertia"), F.lit(silhouette).alias("silhouette"))


def cluster_profiles(raw_features: DataFrame, clusters: DataFrame, master: DataFrame,
                     names: dict[int, str] | None = None, preset: str = "cluster") -> DataFrame:
    """Mean unscaled feature per cluster (2 decimals), in long form, with company counts.

    Cluster names default to 'Cluster <n>'; callers may pass their own names.
    """
    names = names or {}
    feats = PRESETS[preset]
    rows = raw_features.join(clusters.select("symbol", "cluster"), "symbol")
    agg = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("company_count"),
                                      *[round_half_away(F.avg(f), 2).alias(f) for f in feats])
    name_expr = F.concat(F.lit("Cluster "), F.col("cluster").cast("string"))
    for cid, label in names.items():
        name_expr = F.when(F.col("cluster") == cid, F.lit(label)).otherwise(name_expr)
    long = agg.select("cluster", name_expr.alias("cluster_name"), "company_count", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean_value")) for f in feats])))
    return long


def cluster_sector_counts(clusters: DataFrame, master: DataFrame) -> DataFrame:
    """Companies per sector and cluster; a sector and a cluster without a common company count 0."""
    known = stable_checkpoint(clusters.join(master.select("symbol", "sector"), "symbol").select("sector", "cluster"))
    numbers = known.agg(F.collect_set("cluster").alias("c"))  # as many as k at most
    grid = known.select("sector").distinct().select("sector", F.explode(numbers.scalar()).alias("cluster"))
    counts = known.groupBy("sector", "cluster").agg(F.count(F.lit(1)).alias("companies"))
    return grid.join(counts, ["sector", "cluster"], "left").withColumn("companies", F.coalesce("companies", F.lit(0)))


def _touching_blocks(features: DataFrame, eps: float, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of points by the cells of a grid, and the pairs (lb, rb), lb <= rb, of blocks in the same or in touching cells.

    The grid spans the first principal axes, with cells as wide as ``eps``. Projection never lengthens a
    distance, so all neighbours within ``eps`` are in such pairs. Full cells are cut into several blocks.
    """
    axes = principal_axes(features, "features")
    used = min(3, len(axes.vectors))
    side = eps * (1 + 1e-9) or 1.0
    places = [F.floor(axes.place(F.col("features"), a) / side) for a in range(used)] or [F.lit(0).cast("long")]
    placed = stable_checkpoint(features.select("symbol", F.col("features").alias("u"), F.array(*places).alias("cell")))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).alias("parts"))
    part = F.pmod(F.xxhash64("symbol"), F.col("parts"))
    blocks = stable_checkpoint(pack(placed.join(sizes, "cell").withColumn("part", part), "cell", "part")
                               .withColumn("block", F.concat_ws("_", F.col("cell").cast("array<string>"), F.col("part").cast("string"))))
    steps = [F.array(*[F.lit(d).cast("long") for d in step]) for step in product((-1, 0, 1), repeat=len(places))]
    around = F.transform(F.array(*steps), lambda step: F.zip_with("cell", step, lambda x, d: x + d))
    pairs = (blocks.select(F.col("block").alias("lb"), F.explode(around).alias("cell"))
             .join(blocks.select("cell", F.col("block").alias("rb")), "cell").where("lb <= rb").select("lb", "rb"))
    return blocks.select("block", "symbols", "x"), pairs


def candidate_blocks(features: DataFrame, eps: float, block_size: int = BLOCK_SIZE) -> DataFrame:
    """(lm, rm): the symbols of each two blocks that can hold neighbours within ``eps``, both ways round."""
    blocks, pairs = _touching_blocks(features, eps, block_size)
    both = pairs.union(pairs.where("lb < rb").select("rb", "lb"))
    return (both.join(blocks.select(F.col("block").alias("lb"), F.col("symbols").alias("lm")), "lb")
            .join(blocks.select(F.col("block").alias("rb"), F.col("symbols").alias("rm")), "rb").select("lm", "rm"))


def _near(x: np.ndarray, y: np.ndarray, limit: float, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row of x, row of y) at most ``limit`` apart, squared; a row that has ``most`` looks no further."""
    rows, count, found = np.arange(len(x)), np.zeros(len(x), np.int64), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(y), TILE):
        part = y[at:at + TILE]
        for start in range(0, len(rows), LEAF):
            some = rows[start:start + LEAF]
            hits = np.flatnonzero(_squared(x[some], part) <= limit)
            found.append((some[hits // len(part)], at + hits % len(part)))
            count[some] += np.bincount(hits // len(part), minlength=len(some))
        if most is not None:
            rows = rows[count[rows] < most]
    return tuple(np.concatenate(c) for c in zip(*found))


def neighbour_pairs(features: DataFrame, eps: float, block_size: int = BLOCK_SIZE) -> DataFrame:
    """All (symbol, other) pairs at Euclidean distance <= eps, each point its own neighbour."""
    def search(left: dict, right: dict) -> dict:
        (names, x), (others, y) = unpack(left), unpack(right)
        row, column = _near(x, y, eps * eps)
        one, other = names[row], others[column]
        return {"symbol": one, "other": other} if left is right else {"symbol": np.concatenate([one, other]), "other": np.concatenate([other, one])}

    return each_pair(*_touching_blocks(features, eps, block_size), search, "symbol string, other string")


def _merged(x: np.ndarray, label: np.ndarray, limit: float) -> np.ndarray:
    """Each row's smallest label within reach, over steps of at most ``limit``, squared; rows with one label are together already."""
    out, waiting = label.copy(), np.arange(len(x))
    while len(waiting):
        own = label[waiting] == label[waiting[0]]
        todo, reached, waiting = [waiting[own]], [waiting[own]], waiting[~own]
        while todo and len(waiting):
            rows = todo.pop()
            size = max(LEAF * TILE // len(waiting), 16)
            if len(rows) > size:
                todo.append(rows[size:])
            hit = (_squared(x[rows[:size]], x[waiting]) <= limit).any(axis=0)
            if hit.any():
                new = np.isin(label[waiting], label[waiting[hit]])
                todo.append(waiting[new])
                reached.append(waiting[new])
                waiting = waiting[~new]
        rows = np.concatenate(reached)
        out[rows] = label[rows].min()
    return out


def _smallest_reached(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node of ``links`` (a, b) reaches."""
    edges = stable_checkpoint(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = edges.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    while True:
        proposed = edges.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("_new"))
        # The label is itself a node of the group: what it has reached is taken over,
        # so the reach of labels doubles each round.
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("_ahead"))
        updated = stable_checkpoint(labels.join(proposed, "node").join(ahead, "label").select(
            "node", F.least("label", "_new", "_ahead").alias("label"), F.col("label").alias("_old")))
        labels = updated.select("node", "label")
        if updated.filter("label != _old").isEmpty():
            return labels


def dbscan_clusters(features: DataFrame, eps: float = 1.5, min_samples: int = 3, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Density clusters named by the smallest core symbol; non-core points near a core
    join the smallest such cluster; the rest is noise (NULL cluster_key).

    Dense data has nearly as many neighbours as pairs, so they are never listed: most points show within their own block
    that they are cores, and only the others, which have few neighbours or lie apart, are searched for everywhere. Cores are then joined
    within each block, and blocks tell each other only which of their groups touch."""
    limit = eps * eps
    blocks, pairs = _touching_blocks(features, eps, block_size)
    pairs = stable_checkpoint(pairs)

    def crowded(block: dict) -> dict:
        symbols, x = unpack(block)
        count = np.bincount(_near(x, x, limit, min_samples)[0], minlength=len(x))
        return {"block": [block["block"]], "symbols": [symbols], "x": [block["x"]], "core": [count >= min_samples]}

    blocks = stable_checkpoint(each_block(blocks, crowded, "block string, symbols array<string>, x array<double>, core array<boolean>"))

    def around(left: dict, right: dict) -> dict:
        out = []
        for one, other in [(left, right), (right, left)][:1 if left is right else 2]:
            (names, x), (others, y) = unpack(one), unpack(other)
            open_rows = np.flatnonzero(~one["core"].astype(bool))
            row, column = _near(x[open_rows], y, limit, min_samples)
            out.append((names[open_rows[row]], others[column]))
        return dict(zip(("symbol", "other"), (np.concatenate(c) for c in zip(*out))))

    near = stable_checkpoint(each_pair(blocks, pairs, around, "symbol string, other string"))
    late = near.groupBy("symbol").agg(F.count(F.lit(1)).alias("_deg")).filter(F.col("_deg") >= min_samples).select("symbol")
    members = blocks.select("block", F.explode(F.arrays_zip("symbols", "core")).alias("m")).select("block", F.col("m.symbols").alias("symbol"), F.col("m.core").alias("core"))
    late = members.join(late, "symbol", "left_semi").groupBy("block").agg(F.collect_list("symbol").alias("late"))

    def join_cores(block: dict) -> dict:
        symbols, x = unpack(block)
        core = block["core"].astype(bool)
        if block["late"] is not None:
            core |= np.isin(symbols.astype(str), block["late"].astype(str))
        symbols, x = symbols[core], x[core]
        return {"block": [block["block"]], "symbols": [symbols], "x": [x.ravel()], "label": [symbols[_merged(x, np.arange(len(x)), limit)]]}

    cores = stable_checkpoint(each_block(blocks.join(late, "block", "left"), join_cores,
                                         "block string, symbols array<string>, x array<double>, label array<string>").where(F.size("symbols") > 0))

    def touching(left: dict, right: dict) -> dict:
        names, label = np.unique(np.concatenate([left["label"], right["label"]]).astype(str), return_inverse=True)
        merged = _merged(np.concatenate([unpack(left)[1], unpack(right)[1]]), label, limit)
        links = np.unique(np.stack([label, merged], axis=1)[label != merged], axis=0)
        return {"a": names[links[:, 0]], "b": names[links[:, 1]]}

    known = cores.select("block")
    between = (pairs.where("lb < rb").join(known.withColumnRenamed("block", "lb"), "lb", "left_semi")
               .join(known.withColumnRenamed("block", "rb"), "rb", "left_semi"))
    groups = _smallest_reached(each_pair(cores, between, touching, "a string, b string"))
    labels = (cores.select(F.explode(F.arrays_zip("symbols", "label")).alias("m")).select(F.col("m.symbols").alias("symbol"), F.col("m.label").alias("node"))
              .join(groups, "node", "left").select("symbol", F.coalesce("label", "node").alias("label")))
    labels = stable_checkpoint(labels)
    border = (near.join(labels.select("symbol"), "symbol", "left_anti")
              .join(labels.withColumnRenamed("symbol", "other"), "other").groupBy("symbol").agg(F.min("label").alias("label")))
    assigned = labels.withColumn("is_core", F.lit(True)).unionByName(border.withColumn("is_core", F.lit(False)))
    return features.select("symbol").join(assigned, "symbol", "left").select(
        "symbol", F.col("label").alias("cluster_key"), F.coalesce("is_core", F.lit(False)).alias("is_core"))


def pca_projection(features: DataFrame, k: int = 2) -> DataFrame:
    """Projection on the leading principal components, with explained-variance ratios.

    Each component is signed so that its largest-magnitude entry is positive.
    """
    axes, cols = principal_axes(features, "features"), {}
    for c in range(k):
        known = c < len(axes.vectors)
        cols[f"pc{c + 1}"] = axes.place(F.col("features"), c) if known else F.lit(0.0)
        cols[f"evr{c + 1}"] = F.lit(float(axes.shares[c]) if known else 0.0)
    return features.select("symbol", *[e.alias(name) for name, e in cols.items()])


ship_by_value(__name__)
