"""Blocks of points, and work on pairs of blocks.

A block is one row with the points' symbols in order and their coordinates one after another. Where every
point may have to meet every other, blocks are sent to one another, so a task holds
a few blocks at a time and each point travels once for every block, not for every other point.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.shipping import ship_by_value
from tallyspark.session import stable_checkpoint

BLOCK_SIZE = 16384
MOST_TASKS = 1000
TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
TYPES |= {f"array<{name}>": pa.list_(kind) for name, kind in TYPES.items()}


def pack(points: DataFrame, *by: str) -> DataFrame:
    """One row per value of ``by``, with the points' ``symbols`` in order and their coordinates ``u`` as ``x``."""
    rows = points.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("symbol", "u"))).alias("_m"))
    return rows.select(*by, F.col("_m.symbol").alias("symbols"), F.flatten(F.col("_m.u")).alias("x"))


def unpack(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, points) of a block."""
    return block["symbols"], block["x"].reshape(len(block["symbols"]), -1)


def block_rows(table: pa.Table | pa.RecordBatch) -> list[dict]:
    """Rows as dicts, lists as arrays."""
    columns = {name: table.column(name) for name in table.schema.names}
    value = lambda v: v.values.to_numpy(zero_copy_only=False) if isinstance(v, pa.ListScalar) and v.is_valid else v.as_py()
    return [{name: value(column[i]) for name, column in columns.items()} for i in range(table.num_rows)]


def _batch(columns: dict, schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name], TYPES[kind]) for name, kind in fields], names=[name for name, _ in fields])


def each_block(blocks: DataFrame, run: Callable[[dict], dict], schema: str) -> DataFrame:
    """The rows of ``run(block)``, a dict of columns, for each block."""
    def rows(batches):
        for batch in batches:
            for block in block_rows(batch):
                yield _batch(run(block), schema)

    return blocks.mapInArrow(rows, schema)


def each_pair(blocks: DataFrame, pairs: DataFrame, run: Callable[[dict, dict], dict], schema: str) -> DataFrame:
    """The rows of ``run(left, right)``, a dict of columns, for each pair (lb, rb) of blocks.

    Pairs are dealt to at most ``MOST_TASKS`` groups, each with the few blocks that its pairs need."""
    pairs = stable_checkpoint(pairs.select("lb", "rb"))
    tasks = min(max(pairs.count(), 1), MOST_TASKS)
    sides = (pairs.select("lb", "rb", F.pmod(F.xxhash64("lb", "rb"), F.lit(tasks)).alias("task"), F.explode(F.array_distinct(F.array("lb", "rb"))).alias("block"))
             .join(blocks, "block").repartition(tasks, "task"))

    def both(table: pa.Table) -> pa.Table:
        found = defaultdict(dict)
        for row in block_rows(table):
            found[row["lb"], row["rb"]][row["block"]] = row
        return pa.Table.from_batches([_batch(run(sides[lb], sides[rb]), schema) for (lb, rb), sides in found.items()])

    return sides.groupBy("task").applyInArrow(both, schema)


ship_by_value(__name__)
