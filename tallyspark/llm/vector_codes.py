"""Compress vectors to short codes: cut them into parts and name each part by its nearest codebook entry.

Components become integers (4,096 steps to one), so all distances, means and ties are exact. Each part position
has a codebook of its own, which starts as that part of the vectors with the smallest ids and is
improved by Lloyd's rounds: assign every part to its nearest entry, then move each entry to the mean of its parts.

Entries soon stop moving, and most parts stay where they are. A part whose entry stayed fixed keeps its exact distance;
no other fixed entry can have come closer, so it is compared with the moved entries alone. Only the other
parts go through their whole codebook again. Equal distances go to the lower entry.

Vectors and their assignments stay cached in the cluster between rounds; a lost executor's share is computed again
from the source. Only codebook sums reach the driver.

Vectors that are null or empty, or hold null or non-finite components, are dropped, as are those with another length than
the one with the smallest id. Components beyond 100,000 count as that, so that distances fit 64 bits. With fewer
vectors than entries, codebooks are shorter. Repeated rows are coded alike, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.shipping import ship_by_value
from tallyspark.session import stable_checkpoint

SCALE = 4096
LARGEST = 100_000.0
STATE = "vec_id bigint, label int, vector array<int>, codes binary, distances array<bigint>"


def as_integers(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the usable rows, with integer components."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN counts as the largest number
    near = lambda x: F.greatest(F.least(x.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(near(x) * SCALE).cast("int"))
    return vectors.where(finite & (F.size("embedding") > 0)).select(F.col("vec_id").cast("bigint"), F.col("label").cast("int"), whole.alias("vector"))


def _distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((part[:, None, :] - entries) ** 2).sum(axis=2)


def reassign(part: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> int:
    """Bring the codes and exact distances of one part position up to date; return how many distances that took."""
    stale = np.flatnonzero(moved[codes])
    fixed = np.flatnonzero(~moved[codes])
    every = _distances(part[stale], entries)
    codes[stale] = every.argmin(axis=1)
    distances[stale] = every.min(axis=1)
    changed = np.flatnonzero(moved)
    if len(changed) and len(fixed):
        some = _distances(part[fixed], entries[changed])
        best = some.argmin(axis=1)
        distance, code = some[np.arange(len(fixed)), best], changed[best]
        closer = (distance < distances[fixed]) | (distance == distances[fixed]) & (code < codes[fixed])
        codes[fixed[closer]], distances[fixed[closer]] = code[closer], distance[closer]
    return every.size + len(changed) * len(fixed)


def _arrays(batch: pa.RecordBatch, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vectors by part, codes, distances) of a batch of the state."""
    n = batch.num_rows
    vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, parts, -1)
    codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).astype(np.int64).reshape(n, parts)
    return vectors, codes, batch.column("distances").flatten().to_numpy(zero_copy_only=False).reshape(n, parts).copy()


def _assign(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` after the entries marked in ``moved`` have changed to those in ``books`` (part, entry, place)."""
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, codes, distances = _arrays(batch, parts)
            for p in range(parts):
                column, distance = codes[:, p].copy(), distances[:, p].copy()
                reassign(vectors[:, p], column, distance, books[p], moved[p])
                codes[:, p], distances[:, p] = column, distance
            offsets = np.arange(0, batch.num_rows * parts + 1, parts, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(distances.ravel()))], names=batch.schema.names)

    return state.mapInArrow(assign, STATE)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the rounded-down mean of its parts."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            vectors, codes, _ = _arrays(batch, parts)
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], vectors[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel()), pa.array(counts.repeat(width))], names=["place", "total", "n"])

    sums = (state.mapInArrow(add, "place bigint, total bigint, n bigint").groupBy("place")
            .agg(F.sum(F.col("total").cast("decimal(20, 0)")).alias("total"), F.sum("n").alias("n")).where("n > 0"))
    out = books.copy()
    for r in sums.collect():  # one row per codebook component
        out.flat[r["place"]] = int(r["total"]) // r["n"]
    return out


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes (vec_id, label, codes, error) of vectors (vec_id, embedding, label), and the codebooks (part, entry, place).

    ``codes`` holds one byte a part, and ``error`` the squared distance to the vector that they stand for.
    """
    usable = as_integers(vectors)
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    if not first:
        return usable.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("bigint").alias("error")), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0]["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components do not divide into {parts} equal parts")
    usable = usable.where(F.size("vector") == length)
    start = [r["vector"] for r in first if len(r["vector"]) == length]
    books = np.array(start, np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    moved = np.ones(books.shape[:2], bool)
    state = cached = usable.select("*", F.lit(bytes(parts)).alias("codes"), F.array_repeat(F.lit(0).cast("bigint"), parts).alias("distances"))
    for _ in range(rounds):
        state = _assign(state, books, moved).persist()
        new = _means(state, books)
        moved, books = (new != books).any(axis=2), new
        cached.unpersist()
        cached = state
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda a, x: a + x)
    codes = stable_checkpoint(_assign(state, books, moved).select("vec_id", "label", "codes", error.alias("error")))
    cached.unpersist()
    return codes, books


ship_by_value(__name__)
