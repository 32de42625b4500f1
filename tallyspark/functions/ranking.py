"""Whole-table positions and ranks without funnelling rows through one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves every
row into a single partition. These helpers instead range-partition the rows on
the sort key, number rows inside each partition, and add per-partition offsets.
Only one number per partition reaches the driver, so the work stays spread out
however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import stable_checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos",
                         partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1.. in the given total order, as a column of type ``kind``.

    ``order`` should end with a unique tie-break so the numbering is
    deterministic. The range-partitioned, numbered rows are checkpointed so that
    a lost executor cannot renumber them differently.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    staged = stable_checkpoint(staged)
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    counts = staged.groupBy(part.alias("_part")).count().collect()  # one row per partition
    offsets: dict[int, int] = {}
    running = 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[int(row["_part"])] = running
        running += int(row["count"])
    if not offsets:
        return staged.drop("_row_id").withColumn(name, F.lit(None).cast(kind))
    offset_map = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    pos = (offset_map[part] + local + 1).cast(kind)
    return staged.withColumn(name, pos).drop("_row_id")


def with_average_rank(df: DataFrame, value: str, name: str, buckets: int = 64, by: tuple[str, ...] = ()) -> DataFrame:
    """Add the exact 1-based ascending rank of ``value``, ties sharing their mean rank.

    Rows are ranked within each group of ``by``, which must name few distinct keys, such as runs.
    Rows with a NULL value get a NULL rank and do not count. Approximate
    quantiles cut a group's values into at most ``buckets`` ranges (a bounded array,
    used only to spread the work); per-bucket counts give each range's offset,
    and ranks inside a range come from a window partitioned by range. Ties never
    straddle two ranges, so the ranks are exact. Everything stays lazy.
    """
    v = F.col(value)
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("_all"))
    present = df.filter(v.isNotNull()).select(group.alias("_g"), v.alias("_v"))
    counts = present.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_ties"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy("_g").agg(F.percentile_approx("_v", probs, 10000).alias("_cuts"))
    bucketed = (counts.join(F.broadcast(cuts), "_g")
                .withColumn("_b", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))))
                .drop("_cuts"))
    sizes = bucketed.groupBy("_g", "_b").agg(F.sum("_ties").alias("_n"))
    # At most `buckets` rows a group: a running sum over them is cheap and bounded.
    offsets = sizes.select("_g", "_b", (F.sum("_n").over(Window.partitionBy("_g").orderBy("_b")) - F.col("_n")).alias("_off"))
    inside = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (bucketed.join(F.broadcast(offsets), ["_g", "_b"])
              .withColumn("_below", F.coalesce(F.sum("_ties").over(inside), F.lit(0)))
              .select(*[F.col(f"_g.{c}") for c in by], F.col("_v").alias(value),
                      (F.col("_off") + F.col("_below") + (F.col("_ties") + 1) / 2.0).alias(name)))
    return df.join(ranked, on=[*by, value], how="left")


def exact_quantiles(df: DataFrame, group: list[str], value: str, probs: list[float], buckets: int = 64) -> DataFrame:
    """Exact quantiles with linear interpolation: one row per group, with ``q`` holding one value per probability.

    ``group`` must name few distinct keys, such as metrics or sectors; a group may hold any number of
    rows. Equal values are counted first. Approximate quantiles then cut each group into ranges, which
    only spread the work, and each range numbers its own values, so no task sees a whole group. NULL
    values do not count, and a group without values has no row. ``df`` is read several times, so
    callers stage it when it is the result of a long plan.
    """
    key = F.struct(*[F.col(c) for c in group]) if group else F.struct(F.lit(0).alias("_all"))
    counts = (df.filter(F.col(value).isNotNull()).select(key.alias("_g"), F.col(value).cast("double").alias("_v"))
              .groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_ties")))
    cut_at = [i / buckets for i in range(1, buckets)]
    # One row of at most `buckets` numbers per group, and at most `buckets` offsets per group: small enough to broadcast.
    cuts = counts.groupBy("_g").agg(F.percentile_approx("_v", cut_at, 1000).alias("_cuts"), F.sum("_ties").alias("_n"))
    # They are used twice and must be the same both times, which approximate quantiles computed anew need not be.
    cuts = stable_checkpoint(cuts)
    placed = (counts.join(F.broadcast(cuts), "_g")
              .withColumn("_b", F.size(F.filter("_cuts", lambda c: c < F.col("_v")))).drop("_cuts"))
    sizes = placed.groupBy("_g", "_b").agg(F.sum("_ties").alias("_s"))
    before = F.sum("_s").over(Window.partitionBy("_g").orderBy("_b")) - F.col("_s")
    inside = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_off") + F.coalesce(F.sum("_ties").over(inside), F.lit(0))
    numbered = placed.join(F.broadcast(sizes.select("_g", "_b", before.alias("_off"))), ["_g", "_b"]).withColumn("_first", first)

    def value_at(position: Column) -> Column:
        covers = (F.col("_first") <= position) & (position < F.col("_first") + F.col("_ties"))
        return F.max(F.when(covers, F.col("_v")))

    found, quantiles = [], []
    for i, p in enumerate(probs):
        position = (F.col("_n") - 1) * F.lit(float(p))
        found += [value_at(F.floor(position)).alias(f"_lo{i}"), value_at(F.ceil(position)).alias(f"_hi{i}")]
        share = position - F.floor(position)
        quantiles.append(F.when(share == 0, F.col(f"_lo{i}")).otherwise((1 - share) * F.col(f"_lo{i}") + share * F.col(f"_hi{i}")))
    out = numbered.groupBy("_g", "_n").agg(*found)
    return out.select(*[F.col(f"_g.{c}") for c in group], F.array(*quantiles).alias("q"))
