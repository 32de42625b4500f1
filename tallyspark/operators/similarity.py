"""Company feature vectors and cosine-similarity peers.

Exact peers are found in blocks of some thousand similar companies. Every company first finds its k best peers within
its block; the weakest of these is what others have to beat. How similar a group's companies can be at most follows from
its centre and radius, so groups that cannot improve a list are skipped, whole blocks first, then parts of them. The other
blocks meet in pairs, and only candidates that can be among the best leave that task. Blocks are large because
each company is sent out once for every block. The approximate variant adds random-hyperplane hashing so that
only companies sharing a hash bucket in some table are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.blocks import BLOCK_SIZE, each_block, each_pair, pack, unpack
from tallyspark.functions.numeric import round_half_away
from tallyspark.functions.projection import principal_axes
from tallyspark.functions.ranking import exact_quantiles
from tallyspark.functions.shipping import ship_by_value
from tallyspark.session import stable_checkpoint

# Feature order of the peer preset; the cluster preset drops the last one.
PEER_FEATURES = ["opm_pct", "net_profit_margin_pct", "dividend_payout_pct", "debt_to_equity", "equity_ratio",
                 "operating_activity", "free_cash_flow", "sales_cagr_3y", "roe_percentage", "interest_coverage"]
PRESETS = {"peer": PEER_FEATURES, "cluster": PEER_FEATURES[:-1]}


def raw_company_features(pl: DataFrame, bs: DataFrame, cf: DataFrame, parsed_growth: DataFrame,
                         master: DataFrame, preset: str = "peer") -> DataFrame:
    """Per-company feature means (all cleaned rows, TTM included), gaps filled with the
    feature's exact median over companies. Companies are those with any statement row."""
    names = PRESETS[preset]
    p = pl.groupBy("symbol").agg(F.avg("opm_pct").alias("opm_pct"),
                                 F.avg("net_profit_margin_pct").alias("net_profit_margin_pct"),
                                 F.avg("dividend_payout_pct").alias("dividend_payout_pct"),
                                 F.avg("interest_coverage").alias("interest_coverage"))
    b = bs.groupBy("symbol").agg(F.avg("debt_to_equity").alias("debt_to_equity"),
                                 F.avg("equity_ratio").alias("equity_ratio"))
    c = cf.groupBy("symbol").agg(F.avg("operating_activity").alias("operating_activity"),
                                 F.avg("free_cash_flow").alias("free_cash_flow"))
    g = parsed_growth.filter(F.col("period") == "3Y").select(
        "symbol", F.col("compounded_sales_growth_pct").alias("sales_cagr_3y"))
    symbols = pl.select("symbol").unionByName(bs.select("symbol")).unionByName(cf.select("symbol")).distinct()
    joined = (symbols.join(p, "symbol", "left").join(b, "symbol", "left").join(c, "symbol", "left")
              .join(g, "symbol", "left").join(master.select("symbol", "roe_percentage"), "symbol", "left"))
    joined = stable_checkpoint(joined.select("symbol", *names))
    # One median per feature comes back and becomes a literal.
    long = joined.select(F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names])))
    medians = {r["feature"]: r["q"][0] for r in exact_quantiles(long, ["feature"], "value", [0.5]).collect()}
    filled = joined.select("symbol", *[F.coalesce(F.col(n), F.lit(medians.get(n)).cast("double")).alias(n) for n in names])
    return filled


def standardize(df: DataFrame, names: list[str]) -> DataFrame:
    """(x - mean) / population std per column; a constant column becomes 0."""
    stats = df.agg(*[F.avg(n).alias(f"m_{n}") for n in names], *[F.stddev_pop(n).alias(f"s_{n}") for n in names]).first()
    cols = []
    for n in names:
        m, s = stats[f"m_{n}"], stats[f"s_{n}"]
        cols.append((F.col(n) - F.lit(m)) / F.lit(s) if s else F.lit(0.0))
    return df.select("symbol", F.array(*cols).alias("features"))


def company_features(pl: DataFrame, bs: DataFrame, cf: DataFrame, parsed_growth: DataFrame, master: DataFrame,
                     preset: str = "peer") -> DataFrame:
    """Standardised per-company feature vectors (symbol, features array<double>)."""
    raw = raw_company_features(pl, bs, cf, parsed_growth, master, preset)
    return standardize(raw, PRESETS[preset])


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def unit_vectors(features: DataFrame) -> DataFrame:
    """Features scaled to unit length; zero vectors take part in no pair."""
    norm = F.sqrt(_dot(F.col("features"), F.col("features")))
    staged = features.withColumn("_norm", norm).filter(F.col("_norm") > 0)
    return staged.select("symbol", F.transform("features", lambda x: x / F.col("_norm")).alias("u"))


def _final_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Candidates (symbol, peer, sim) to the k best per symbol, ties by peer symbol."""
    w = Window.partitionBy("symbol").orderBy(F.col("sim").desc(), F.col("peer_symbol").asc())
    ranked = candidates.withColumn("peer_rank", F.row_number().over(w).cast("int")).filter(F.col("peer_rank") <= k)
    return ranked.select("symbol", "peer_rank", "peer_symbol", round_half_away("sim", 4).alias("similarity_score"))


CANDIDATE_SCHEMA = "symbol string, peer_symbol string, sim double"
LEAF = 256


def _leaves(u: np.ndarray) -> list[np.ndarray]:
    """The rows of ``u`` in groups of neighbours, cut in half along their widest side until they are small."""
    todo, out = [np.arange(len(u))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            out.append(np.sort(rows))
            continue
        order = np.argpartition(u[rows, np.ptp(u[rows], axis=0).argmax()], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return out


def _most_similar(u: np.ndarray, floor: np.ndarray, v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of u, row of v, similarity) of the k rows of v most similar to each row of u, as far as they reach its ``floor``.

    Similarities are compared at 12 decimals, so that equal ones tie everywhere; the first rows of v win ties."""
    leaves = _leaves(v)
    centres = np.array([v[leaf].mean(axis=0) for leaf in leaves])
    radius = np.array([np.sqrt(((v[leaf] - c) ** 2).sum(axis=1).max()) for leaf, c in zip(leaves, centres)])
    gap = np.sqrt(np.maximum(1.0 - 2.0 * u @ centres.T + (centres ** 2).sum(axis=1), 0.0)) - radius
    near = 1.0 - np.maximum(gap, 0.0) ** 2 / 2.0 >= floor[:, None] - 1e-9  # unit vectors at distance d have similarity 1 - d * d / 2
    found, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0

    def best() -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        row, other, sim = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((other, -sim, row))
        row, other, sim = row[order], other[order], sim[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        return [(row[keep], other[keep], sim[keep])]

    for at, leaf in enumerate(leaves):
        rows = np.flatnonzero(near[:, at])
        for start in range(0, len(rows), 1024):
            part = rows[start:start + 1024]
            sims = u[part] @ v[leaf].T
            hits = np.flatnonzero(sims >= floor[part, None] - 1e-11)
            found.append((part[hits // len(leaf)], leaf[hits % len(leaf)], np.round(sims.ravel()[hits], 12)))
            waiting += len(hits)
        if waiting > 2_000_000:
            found, waiting = best(), 0
    return best()[0]


def _first_floor(u: np.ndarray, k: int) -> np.ndarray:
    """How similar the k-th best peer of each row is at least, as its neighbours tell; -2 if they are too few."""
    floor = np.full(len(u), -2.0)
    for leaf in _leaves(u):
        if len(leaf) > k:
            floor[leaf] = np.partition(u[leaf] @ u[leaf].T, -k - 1, axis=1)[:, -k - 1]  # a row is most similar to itself
    return floor


def _floor(u: np.ndarray, k: int) -> np.ndarray:
    """How similar the k-th best peer of each row is among all rows; -2 if they are too few."""
    if len(u) <= k:
        return np.full(len(u), -2.0)
    row, _, sim = _most_similar(u, _first_floor(u, k), u, k + 1)
    return sim[np.searchsorted(row, np.arange(len(u)), side="right") - 1]


def similar_blocks(units: DataFrame, block_size: int) -> DataFrame:
    """Blocks of unit vectors, grouped by where they lie along their first principal axes."""
    axes = principal_axes(units, "u")
    used = min(3, len(axes.vectors))
    count = units.count()
    cuts_per_axis = math.ceil((count / block_size) ** (1 / used)) - 1 if used else 0
    placed = units.withColumn("_cell", F.lit(0).cast("long"))
    if cuts_per_axis > 0:
        at = [i / (cuts_per_axis + 1) for i in range(1, cuts_per_axis + 1)]
        cuts = units.agg(*[F.percentile_approx(axes.place(F.col("u"), a), at, 1000).alias(f"c{a}") for a in range(used)]).first()
        for a in range(used):
            place = axes.place(F.col("u"), a)
            above = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts[a]]), lambda c: c < F.col("_place")))
            placed = placed.withColumn("_place", place).withColumn("_cell", F.col("_cell") * (cuts_per_axis + 1) + above).drop("_place")
    placed = stable_checkpoint(placed)
    sizes = placed.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).alias("_parts"))
    part = F.pmod(F.xxhash64("symbol"), F.col("_parts"))
    return pack(placed.join(sizes, "_cell").withColumn("block", F.col("_cell") * (1 << 24) + part), "block")


def hopeful_pairs(blocks: DataFrame, k: int) -> DataFrame:
    """(lb, rb), lb <= rb: the block pairs that can hold one of the k best peers of any member."""
    def summarise(block: dict) -> dict:
        _, u = unpack(block)
        centre = u.mean(axis=0)
        radius = np.sqrt(((u - centre) ** 2).sum(axis=1).max())
        return {"block": [block["block"]], "centre": [centre], "radius": [radius], "weakest": [_first_floor(u, k).min()]}

    # One short row per block of some thousand companies.
    known = each_block(blocks, summarise, "block bigint, centre array<double>, radius double, weakest double").orderBy("block").toPandas()
    shared = blocks.sparkSession.sparkContext.broadcast(known)

    def partners(batches):
        every = shared.value
        ids, radius, weakest = (every[c].to_numpy() for c in ("block", "radius", "weakest"))
        centres = np.array(every["centre"].tolist(), dtype=float)
        for pdf in batches:
            out = []
            for block in pdf["block"]:
                i = int(np.searchsorted(ids, block))
                gap = np.sqrt(((centres - centres[i]) ** 2).sum(axis=1)) - radius - radius[i]
                most = 1.0 - np.maximum(gap, 0.0) ** 2 / 2.0
                hopeful = (most >= np.minimum(weakest, weakest[i]) - 1e-9) & (ids >= block)
                hopeful[i] = True
                out += [(block, int(other)) for other in ids[hopeful]]
            yield pd.DataFrame(out, columns=["lb", "rb"])

    return blocks.select("block").mapInPandas(partners, "lb long, rb long")


def _first_copies(units: DataFrame, k: int) -> DataFrame:
    """Of companies with equal vectors the first k + 1: the others are nobody's k best peers."""
    place = F.row_number().over(Window.partitionBy("u").orderBy("symbol"))
    return units.withColumn("_place", place).where(F.col("_place") <= k + 1).drop("_place")


def _for_all_copies(units: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """The k best per company, from the k + 1 best (itself included) of the first company with its vector."""
    first = units.groupBy("u").agg(F.min("symbol").alias("_first"))
    members = units.join(first, "u").select(F.col("symbol").alias("_member"), F.col("_first").alias("symbol"))
    peers = members.join(found, "symbol").where("_member != peer_symbol").select(F.col("_member").alias("symbol"), "peer_symbol", "sim")
    return _final_top_k(peers, k)


def cosine_peers(features: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Exact k most similar companies per company by cosine similarity."""
    units = stable_checkpoint(unit_vectors(features))
    blocks = stable_checkpoint(similar_blocks(stable_checkpoint(_first_copies(units, k)), block_size))
    floors = each_block(blocks, lambda block: {name: [value] for name, value in (block | {"floor": _floor(unpack(block)[1], k)}).items()},
                        "block bigint, symbols array<string>, x array<double>, floor array<double>")

    def search(left: dict, right: dict) -> dict:
        out = []
        for one, other in [(left, right), (right, left)][:1 if left is right else 2]:
            (names, u), (others, v) = unpack(one), unpack(other)
            row, column, sim = _most_similar(u, one["floor"], v, k + 1)
            out.append((names[row], others[column], sim))
        return dict(zip(("symbol", "peer_symbol", "sim"), (np.concatenate(c) for c in zip(*out))))

    return _for_all_copies(units, each_pair(stable_checkpoint(floors), hopeful_pairs(blocks, k), search, CANDIDATE_SCHEMA), k)


def similarity_matrix(features: DataFrame, symbols: list[str] | None = None, first: int = 20) -> DataFrame:
    """Cosine similarity of every ordered pair within a group of companies (default: the ``first`` by symbol); 0 for a zero vector."""
    if symbols is None:
        group = features.orderBy("symbol").limit(first)
    else:
        group = features.filter(F.col("symbol").isin(*{s.strip().upper() for s in symbols if s}))
    group = stable_checkpoint(group.select("symbol", F.col("features").alias("v"), F.sqrt(_dot(F.col("features"), F.col("features"))).alias("norm")))
    others = group.agg(F.collect_list(F.struct("symbol", "v", "norm")).alias("o"))  # the group, as long as the request
    pairs = group.withColumn("_all", others.scalar()).select("symbol", "v", "norm", F.explode("_all").alias("o"))
    similarity = F.coalesce(F.try_divide(_dot(F.col("v"), F.col("o.v")), F.col("norm") * F.col("o.norm")), F.lit(0.0))
    return pairs.select("symbol", F.col("o.symbol").alias("other_symbol"), similarity.alias("similarity"))


def _hyperplanes(dims: int, tables: int, bits: int, seed: int) -> list[list[list[float]]]:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((tables, bits, dims)).round(12).tolist()


def hash_shape(companies: int, bucket: int = 100) -> tuple[int, int]:
    """(tables, bits): enough hyperplanes for some ``bucket`` companies a bucket, and more tables as buckets get narrower."""
    bits = max(5, round(math.log2(max(companies, 1) / bucket)))
    return 16 + 4 * (bits - 5), bits


def approx_cosine_peers(features: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE, seed: int = 7) -> DataFrame:
    """Approximate k nearest peers: compare only companies sharing a random-hyperplane
    bucket in at least one of several hash tables; similarities are exact.

    Buckets stay about as large however many companies there are, so compared pairs per company grow with their logarithm."""
    units = stable_checkpoint(unit_vectors(features))
    targets = stable_checkpoint(_first_copies(units, k))
    tables, bits = hash_shape(targets.count())
    dims = len(features.select("features").first()["features"]) if features.take(1) else 0
    if dims == 0:
        return _final_top_k(units.select("symbol", F.lit(None).cast("string").alias("peer_symbol"),
                                         F.lit(None).cast("double").alias("sim")).limit(0), k)
    planes = np.array(_hyperplanes(dims, tables, bits, seed)).reshape(-1, dims)

    def sign(frames):
        for frame in frames:
            if len(frame):
                above = np.stack(frame["u"]) @ planes.T >= 0
                yield frame.assign(sigs=list(above.reshape(-1, tables, bits) @ (1 << np.arange(bits))))

    hashed = targets.mapInPandas(sign, "symbol string, u array<double>, sigs array<bigint>").select("symbol", "u", F.posexplode("sigs").alias("t", "sig"))
    sizes = hashed.groupBy("t", "sig").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).alias("parts")).where("parts > 1")
    # Buckets too full for one block are few, as each holds more than ``block_size`` companies.
    parted = hashed.join(F.broadcast(sizes), ["t", "sig"], "left")
    part = F.coalesce(F.pmod(F.xxhash64("symbol"), F.col("parts")), F.lit(-1))
    blocks = stable_checkpoint(pack(parted.withColumn("part", part), "t", "sig", "part").withColumn("block", F.concat_ws("_", "t", "sig", "part")))

    def search(left: dict, right: dict) -> dict:
        (names, u), (others, v) = unpack(left), unpack(right)
        row, column, sim = _most_similar(u, _first_floor(u, k), v, k + 1)
        return {"symbol": names[row], "peer_symbol": others[column], "sim": sim}

    full = blocks.where("part >= 0").select("t", "sig", "block")
    pairs = full.withColumnRenamed("block", "lb").join(full.withColumnRenamed("block", "rb"), ["t", "sig"])
    found = each_block(blocks.where("part < 0").select("symbols", "x"), lambda block: search(block, block), CANDIDATE_SCHEMA)
    found = found.unionByName(each_pair(blocks.select("block", "symbols", "x"), pairs, search, CANDIDATE_SCHEMA))
    return _for_all_copies(units, found.groupBy("symbol", "peer_symbol").agg(F.max("sim").alias("sim")), k)


def peer_sector_check(peers: DataFrame, master: DataFrame) -> DataFrame:
    """Each peer row with both companies' sectors ('Unknown' outside the master)."""
    sectors = master.select("symbol", "sector")
    rows = peers.join(sectors, "symbol", "left").join(
        sectors.select(F.col("symbol").alias("peer_symbol"), F.col("sector").alias("peer_sector")), "peer_symbol", "left")
    s = F.coalesce("sector", F.lit("Unknown"))
    ps = F.coalesce("peer_sector", F.lit("Unknown"))
    return rows.select("symbol", "peer_rank", "peer_symbol", s.alias("sector"), ps.alias("peer_sector"),
                       (s == ps).alias("same_sector"))


ship_by_value(__name__)
