"""Reject texts whose statistics are multivariate outliers for their language and source.

Each text is described by a short vector of transformed statistics. For every
(language, source) the minimum-covariance-determinant estimate of centre and
spread is found by concentration steps: take the ``SUPPORT`` share of rows that
are nearest by Mahalanobis distance, re-estimate from them, and repeat until no
determinant shrinks. The covariance of the nearest rows is scaled up to that of all rows, and
a text is rejected when its squared distance from its group's centre exceeds a chi-square
quantile that one usual text in ``1 / REJECTED`` exceeds. Everything is
DataFrame work; each step is one pass over a narrow table of statistics and
aggregates partially, and the estimates go to the rows, so one large source is no bottleneck.

A few rows say little about their group's spread. So each group has its own centre, but its spread is drawn towards
the spread that rows have around their centres in all groups, as if ``PRIOR_ROWS`` such rows belonged to the group:
small groups lean on it, and large ones hardly notice.

Null texts count as empty. Rows that fail the base rules are rejected and take
no part in the estimates. Null languages and sources form groups of their own.
Repeated rows count as often as they occur, and an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stable_checkpoint

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SUPPORT = 0.75
FEATURES = ("log_word_length", "symbol_share", "duplicate_share", "repeated_share")
REJECTED = 0.001
PRIOR_ROWS = 50
# Most groups whose estimates are sent to all tasks, some 300 bytes each.
BROADCAST_GROUPS = 200_000
# Smallest spread that counts, per feature: keeps groups without any symbols or repeats from rejecting the first one. Each is small
# enough for its feature to reject alone: in such a group, from 27% of lines or words repeated.
FLOOR = (0.05, 0.05, 0.12, 0.12)


def _chi_square(x: float, freedom: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def _chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, freedom) < share else (low, middle)
    return high


CUTOFF = _chi_square_quantile(1 - REJECTED, len(FEATURES))
# Covariance of all rows over that of their nearest SUPPORT share, for normal features.
CONSISTENCY = SUPPORT / _chi_square(_chi_square_quantile(SUPPORT, len(FEATURES)), len(FEATURES) + 2)


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns in ``keep`` and the base statistics of ``text`` as a struct ``stats``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.select(
        F.struct(*keep).alias("kept"), F.array_remove(F.split(text, SPACE), "").alias("words"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.when(F.contains(text, F.lit("\n")), lines).alias("lines"))
    out = out.withColumn("h", F.transform("words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):  # hashes of runs of 2, 4 and 8 words, each from those of half the length
        out = out.withColumn("h", F.transform("h", lambda h, i: F.xxhash64(h, F.get(F.col("h"), i + step))))
    out = out.withColumn("h", F.slice("h", 1, F.greatest(F.size("h") - (REPEAT_WINDOW - 1), F.lit(0))))
    placed = F.sort_array(F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("placed", F.when(F.size(F.array_distinct("h")) < F.size("h"), placed))
    neighbour = lambda k: F.get(F.col("placed"), k)["h"]
    twice = F.transform("placed", lambda x, k: F.when(
        x["h"].eqNullSafe(neighbour(k - 1)) | x["h"].eqNullSafe(neighbour(k + 1)), x["i"]))
    covered = F.aggregate(
        F.sort_array(F.filter(twice, lambda i: i.isNotNull())), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, i: F.struct((i + REPEAT_WINDOW).alias("end"),
                                 (done["n"] + i + REPEAT_WINDOW - F.greatest(done["end"], i)).alias("n")),
        lambda done: done["n"])
    return out.select("kept.*", F.struct(
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.col("n_symbols"),
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("bigint").alias("n_dup_lines"),
        F.coalesce(F.size("lines"), F.lit(1)).cast("bigint").alias("n_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words")).alias("stats"))


def base_failed(stats: Column) -> Column:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def feature_vector(stats: Column) -> Column:
    """Variance-stabilised statistics, in the order of ``FEATURES``."""
    share = lambda part, whole: F.sqrt(F.coalesce(F.try_divide(part, whole), F.lit(0.0)))
    return F.array(F.log1p(F.coalesce(F.try_divide(stats["word_chars"], stats["n_words"]), F.lit(0.0))),
                   share(stats["n_symbols"], stats["word_chars"]),
                   share(stats["n_dup_lines"], stats["n_lines"]),
                   share(stats["n_repeat_words"], stats["n_words"]))


def _squared_distance(x: Column, fit: Column) -> Column:
    """Mahalanobis distance by forward substitution with the Cholesky factor in ``fit``."""
    y, d = [], len(FEATURES)
    for i in range(d):
        rest = x[i] - fit["centre"][i]
        for j in range(i):
            rest = rest - fit["root"][i * d + j] * y[j]
        y.append(rest / fit["root"][i * d + i])
    return sum((v * v for v in y[1:]), y[0] * y[0])


def _with_cholesky(moments: DataFrame) -> DataFrame:
    """(cell, n, moments, fit) from columns c0.. (centre) and s00, s10, s11.. (covariance)."""
    d = len(FEATURES)
    moments = moments.withColumn("moments", F.struct(*[c for c in moments.columns if c not in ("cell", "n")]))
    for i in range(d):
        for j in range(i + 1):
            rest = F.col(f"s{i}{j}") + (F.lit(FLOOR[i] ** 2) if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(FLOOR[i] ** 2 / 4))) if i == j
                                         else rest / F.col(f"l{j}{j}"))
    root = F.array(*[F.col(f"l{i}{j}") if j <= i else F.lit(0.0) for i in range(d) for j in range(d)])
    return moments.select("cell", "n", "moments", F.struct(
        F.array(*[F.col(f"c{i}") for i in range(d)]).alias("centre"), root.alias("root"),
        sum((2 * F.log(F.col(f"l{i}{i}")) for i in range(1, d)), 2 * F.log("l00")).alias("log_det")).alias("fit"))


def _to_all(groups: DataFrame) -> DataFrame:
    """One row per group, sent to all tasks unless there are too many."""
    return F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups


def minimum_covariance_fits(rows: DataFrame) -> DataFrame:
    """(cell, n, moments) from rows (cell, x): centre c0.. and covariance s00, s10.. of each cell's tightest ``SUPPORT`` share of its n rows."""
    d = range(len(FEATURES))
    quartiles = rows.groupBy("cell").agg(*[
        F.percentile_approx(F.col("x")[i], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(f"q{i}") for i in d])
    fits = stable_checkpoint(_with_cholesky(quartiles.select(
        "cell", F.lit(0).cast("bigint").alias("n"), *[F.col(f"q{i}")[1].alias(f"c{i}") for i in d],
        *[(F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"s{i}{j}")
          for i in d for j in range(i + 1)])))
    first = True
    while True:
        near = rows.join(_to_all(fits), "cell").select("cell", "x", _squared_distance(F.col("x"), F.col("fit")).alias("d2"))
        cut = stable_checkpoint(near.groupBy("cell").agg(F.percentile_approx("d2", F.lit(SUPPORT), F.lit(1000)).alias("cut"), F.count("*").alias("n")))
        moments = near.join(_to_all(cut), "cell").where("d2 <= cut").groupBy("cell", "n").agg(
            *[F.avg(F.col("x")[i]).alias(f"c{i}") for i in d],
            *[(CONSISTENCY * F.covar_pop(F.col("x")[i], F.col("x")[j])).alias(f"s{i}{j}") for i in d for j in range(i + 1)])
        new = stable_checkpoint(_with_cholesky(moments))
        if not first:  # a step that does not shrink a cell's determinant leaves its fit as it was
            both = fits.select("cell", F.struct("n", "moments", "fit").alias("old")).join(new.select("cell", F.struct("n", "moments", "fit").alias("new")), "cell")
            shrinks = F.col("new.fit.log_det") < F.col("old.fit.log_det") - 1e-3
            if both.where(shrinks).isEmpty():
                return fits
            new = stable_checkpoint(both.select("cell", F.when(shrinks, F.col("new")).otherwise(F.col("old")).alias("kept")).select("cell", "kept.*"))
        fits, first = new, False


def group_fits(vectors: DataFrame) -> DataFrame:
    """(cell, fit) from rows (cell, x): each group's centre and spread, the latter drawn towards that of all groups."""
    own = minimum_covariance_fits(vectors)
    from_centre = F.array(*[F.col("x")[i] - F.col(f"moments.c{i}") for i in range(len(FEATURES))])
    apart = stable_checkpoint(vectors.join(_to_all(own), "cell").select(F.lit("all").alias("cell"), from_centre.alias("x")))
    every = minimum_covariance_fits(apart).select("moments.*").first()
    if every is None:
        return own.select("cell", "fit")
    share = F.col("n") / (F.col("n") + PRIOR_ROWS)
    drawn = lambda c: share * F.col(f"moments.{c}") + (1 - share) * F.lit(every[c]) if c.startswith("s") else F.col(f"moments.{c}")
    return _with_cholesky(own.select("cell", "n", *[drawn(c).alias(c) for c in every.asDict()])).select("cell", "fit")


def judge_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns in ``keep`` with the structs ``stats`` and ``verdict`` (base_failed, distance, kept).

    They are staged together, so keep only what names the row.
    """
    cell = F.to_json(F.struct("lang", "source"))
    rows = text_statistics(docs.select(F.struct(*keep).alias("row"), cell.alias("cell"), "text"), ["row", "cell"])
    rows = stable_checkpoint(rows.withColumn("failed", base_failed(F.col("stats"))))
    vectors = stable_checkpoint(rows.where("not failed").select("cell", feature_vector(F.col("stats")).alias("x")))
    fits = stable_checkpoint(group_fits(vectors))
    judged = rows.join(_to_all(fits), "cell", "left")
    distance = F.when(~F.col("failed"), _squared_distance(feature_vector(F.col("stats")), F.col("fit")))
    return judged.select("row.*", "stats", F.struct(
        F.col("failed").alias("base_failed"), distance.alias("distance"),
        (~F.col("failed") & (F.coalesce(distance, F.lit(0.0)) <= CUTOFF)).alias("kept")).alias("verdict"))
