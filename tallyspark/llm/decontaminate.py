"""Find and remove passages of benchmark texts in training documents.

Texts are lower-cased (A-Z) and cut into words of digits, letters and
non-ASCII characters. Every run of ``WINDOW`` words of a benchmark item is a
window; an item with fewer words is one window. The windows' hashes are
broadcast, every document word position is looked up, and each match is
verified on the words themselves.

The broadcast is bounded: more than ``max_windows`` windows are searched in
several passes over the documents, each with its own part of the windows.

Null and empty texts have no words and are clean. Repeated rows are judged one
by one. Items without an id, or without words, are ignored; without items every
document is clean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.shipping import ship_by_value
from tallyspark.llm.words import byte_table, sliced, split_words, text_bytes, window_hash
from tallyspark.session import stable_checkpoint

WINDOW = 10
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
FOUND = "struct<n_words:bigint,spans:array<struct<first:int,last:int>>,item_ids:array<string>>"
WINDOWS = "array<struct<size:int,words:binary>>"


def _windows_of(texts: pa.Array, size: int) -> pa.Array:
    """The distinct windows of each text."""
    out = []
    for part in sliced(texts):
        w = split_words(part, byte_table(SEPARATORS))
        first = w.first()
        for a, b in zip(first, first[1:]):
            words = [w.vocabulary[c] for c in w.code[a:b]]
            n = min(size, len(words))
            found = {b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
            out.append([{"size": n, "words": x} for x in sorted(found)])
    return pa.array(out, pa.list_(pa.struct([("size", pa.int32()), ("words", pa.binary())])))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """(size, words, item_ids): every distinct window and the items that hold it."""
    windows = F.arrow_udf(lambda texts: _windows_of(texts, size), WINDOWS)
    return (benchmark.where("item_id is not null and text is not null")
            .select(F.col("item_id").cast("string").alias("item_id"), F.explode(windows("text")).alias("w"))
            .groupBy("w.size", "w.words").agg(F.collect_set("item_id").alias("item_ids")))


class _Searcher:
    """Looks up the windows of one pass; built once per Python worker."""

    def __init__(self, rows: list[tuple[int, bytes, list[str]]]):
        self.items = {(size, words): ids for size, words, ids in rows}
        self.by_size = {}
        for size in {r[0] for r in rows}:
            texts = pa.array([b.decode() for s, b, _ in rows if s == size], pa.string())
            keys = []
            for part in sliced(texts):
                w = split_words(part, byte_table(SEPARATORS))
                keys.append(window_hash(w.hash, size)[w.first()[:-1]])
            keys = np.sort(np.concatenate(keys))
            maybe = np.zeros(1 << 20, bool)
            maybe[keys & np.uint64((1 << 20) - 1)] = True
            self.by_size[size] = keys, maybe

    def search(self, texts: pa.Array) -> pa.Array:
        counts, spans, items = [], [], []
        for part in sliced(texts):
            w = split_words(part, byte_table(SEPARATORS))
            first = w.first()
            change = np.zeros(len(w.row) + 1, np.int32)
            found: dict[int, set[str]] = {}
            for size, (keys, maybe) in self.by_size.items():
                h = window_hash(w.hash, size)
                at = np.flatnonzero(maybe[h & np.uint64((1 << 20) - 1)])
                at = at[w.row[at] == w.row[at + size - 1]]
                at = at[keys[np.minimum(np.searchsorted(keys, h[at]), len(keys) - 1)] == h[at]]
                for i in at.tolist():
                    ids = self.items.get((size, b" ".join([w.vocabulary[c] for c in w.code[i:i + size]])))
                    if ids:
                        change[i] += 1
                        change[i + size] -= 1
                        found.setdefault(int(w.row[i]), set()).update(ids)
            hit = np.cumsum(change)[:-1] > 0
            counts.append(np.diff(first))
            part_spans = [[] for _ in range(len(part))]
            for r in found:
                own = np.concatenate([[False], hit[first[r]:first[r + 1]], [False]])
                edge = np.flatnonzero(own[1:] != own[:-1]).tolist()
                part_spans[r] = [{"first": a, "last": b - 1} for a, b in zip(edge[::2], edge[1::2])]
            spans += part_spans
            items += [sorted(found.get(r, ())) for r in range(len(part))]
        span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64()),
             pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
            names=["n_words", "spans", "item_ids"])


def _search_column(windows: DataFrame) -> Column:
    """Column expression over ``text``; ``windows`` is one bounded part."""
    rows = windows.sparkSession.sparkContext.broadcast(
        [(r["size"], bytes(r["words"]), list(r["item_ids"])) for r in windows.collect()])
    built = []

    def search(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(_Searcher(rows.value))
        return built[0].search(texts)

    return F.arrow_udf(search, FOUND)("text")


def find_contamination(docs: DataFrame, benchmark: DataFrame, name: str = "found",
                       size: int = WINDOW, max_windows: int = 250_000) -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, spans of hit words (first and last
    word, counted from 0, overlapping windows merged) and the ids of the items found."""
    windows = stable_checkpoint(benchmark_windows(benchmark, size))
    passes = -(-windows.count() // max_windows) or 1
    if passes == 1:
        return docs.withColumn(name, _search_column(windows))
    part = F.pmod(F.xxhash64("size", "words"), F.lit(passes))
    out = docs.withColumn(name, _search_column(windows.where(part == 0)))
    for k in range(1, passes):
        out = stable_checkpoint(out).withColumn("__more", _search_column(windows.where(part == k)))
        out = out.withColumn(name, F.struct(
            F.col(name)["n_words"].alias("n_words"),
            _merged(F.concat(F.col(name)["spans"], F.col("__more")["spans"])).alias("spans"),
            F.array_union(F.col(name)["item_ids"], F.col("__more")["item_ids"]).alias("item_ids"))).drop("__more")
    return out


def _merged(spans: Column) -> Column:
    """Sorted spans with touching and overlapping ones joined."""
    empty = F.array().cast("array<struct<first:int,last:int>>")
    joined = lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["last"] + 1 >= s["first"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"),
            F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last")))),
    ).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(F.array_sort(spans), empty, joined)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = texts.to_pylist()
    for r, found in enumerate(spans.to_pylist()):
        if found:
            one = pa.array([out[r]], pa.string())
            w, data = split_words(one, byte_table(SEPARATORS)), text_bytes(one)[0]
            edges = [0, *(x for s in found for x in (w.start[s["first"]], w.end[s["last"]])), len(data)]
            out[r] = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
    return pa.array(out, pa.string())


def cut_spans(text: Column, spans: Column) -> Column:
    """``text`` without the hit words and what stands between them; other text stays as it is."""
    return F.arrow_udf(_cut, "string")(text, spans)


ship_by_value(__name__)
