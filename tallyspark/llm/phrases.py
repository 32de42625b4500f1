"""Mine collocations: phrases of two to four words that occur together more than their parts suggest.

A word stream of any size is counted as a suffix tree cut off at the longest phrase, built in parts:

1. Prefixes are sized first. Words are counted; a word with more occurrences than a part may
   hold is extended by its next word, and again while that is not enough.
2. Prefixes are dealt into groups that fit a memory budget. Every position of the corpus sends its
   next few words, counted before they move, to the group of its prefix.
3. Each group sorts its suffixes, which puts the leaves of its subtrees in order; the total of the
   leaves under a node is the frequency of that node's phrase.

Prefixes that were extended are split over groups, so their frequencies come from the first step.

A phrase is scored by how much of its parts' use it makes up, at its weakest cut. Phrases that
mostly occur inside a longer one are dropped. Counts, scores and ranks are exact.

Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends; phrases never cross
pieces. Languages are counted apart; a null language counts as ``und``. Null and empty texts have no
words, and an empty table gives no phrases. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.shipping import ship_by_value
from tallyspark.llm.words import byte_table, mix, pack_numbers, sliced, split_words, text_bytes, unpack_numbers
from tallyspark.session import stable_checkpoint

PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
BLANKS = b"\x20\x09"
LONGEST = 4
CHUNK_BYTES = 8 << 20
# Suffixes that one task may hold at a time. Groups are filled to a quarter on average, and no prefix takes over an eighth.
BUDGET = 4_000_000
SHARES = 200  # parts of a language that are ranked on their own first
UNKNOWN = "und"

Heavy = dict[str, dict[bytes, int]]  # per language, the prefixes too large for one group, with their frequencies


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language, in chunks of bounded size."""
    langs = batch.column("lang").dictionary_encode()
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        for texts in sliced(batch.column("text").filter(pc.equal(langs.indices, code)), CHUNK_BYTES):
            yield lang, texts


def _suffixes(texts: pa.Array, depth: int) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """(vocabulary, word hashes, suffixes, counts): the distinct runs of up to ``depth`` words, in order.

    Suffixes are rows of 1-based vocabulary places; places after the end of a piece are 0.
    """
    words, (data, _) = split_words(texts, byte_table(PIECE_ENDS + BLANKS)), text_bytes(texts)
    ends = np.flatnonzero(~byte_table(PIECE_ENDS)[data])
    piece = np.searchsorted(ends, words.start)
    starts = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(words.row, prepend=-1) != 0))
    gap = np.zeros(len(words.code), np.int64)
    gap[starts] = 1
    place = np.arange(len(gap)) + np.cumsum(gap)
    stream = np.zeros(len(gap) + len(starts) + depth + 1, np.int32)
    stream[place] = words.code + 1
    columns = [stream[place]]
    for k in range(1, depth):
        columns.append(np.where(columns[-1] > 0, stream[place + k], 0))
    rows, counts = _summed(np.stack(columns, axis=1), np.ones(len(gap), np.int64))
    return words.vocabulary, words.hash_of_code(), rows, counts


def _summed(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, with the sum of their counts."""
    if not len(rows):
        return rows, counts
    order = np.lexsort(_packed(rows)[::-1])
    rows, counts = rows[order], counts[order]
    first = np.flatnonzero(_new_from(rows, rows.shape[1]))
    return rows[first], np.add.reduceat(counts, first)


def _packed(rows: np.ndarray) -> list[np.ndarray]:
    """The columns as sort keys, two to a 64-bit number."""
    wide = lambda k: rows[:, k].astype(np.int64)
    return [wide(k) << 32 | rows[:, k + 1] if k + 1 < rows.shape[1] else wide(k) for k in range(0, rows.shape[1], 2)]


def _new_from(rows: np.ndarray, depth: int) -> np.ndarray:
    """Whether each of the sorted rows differs from the one before in its first ``depth`` places."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :depth] != rows[:-1, :depth]).any(axis=1)
    return new


def _within(rows: np.ndarray, depth: int, vocabulary: list[bytes], wanted: dict[bytes, int]) -> np.ndarray:
    """Whether the first ``depth`` words of each of the sorted rows are a phrase of ``wanted``."""
    at = np.flatnonzero(_new_from(rows, depth))
    found = [all(row) and b" ".join([vocabulary[k - 1] for k in row]) in wanted for row in rows[at, :depth].tolist()]
    return np.repeat(np.array(found, bool), np.diff(at, append=len(rows)))


def _count_prefixes(docs: DataFrame, depth: int, heavy: Heavy) -> DataFrame:
    """(lang, phrase, a): frequencies of the runs of ``depth`` words that extend a heavy prefix, or of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in _by_language(batch):
                if depth > 1 and not heavy.get(lang):
                    continue
                vocabulary, _, rows, counts = _suffixes(texts, depth)
                use = rows[:, -1] > 0
                if depth > 1 and len(rows):
                    use &= _within(rows, depth - 1, vocabulary, heavy[lang])
                phrases = [b" ".join([vocabulary[k - 1] for k in row]) for row in rows[use].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                                                  pa.array(counts[use])], names=["lang", "phrase", "a"])

    return (docs.mapInArrow(count, "lang string, phrase string, a bigint").groupBy("lang", "phrase").agg(F.sum("a").alias("a")))


def _deal_suffixes(docs: DataFrame, groups: dict[str, int], heavy: Heavy) -> DataFrame:
    """The suffixes of the corpus in packed blocks, each of one language and group, with the words it uses."""
    def route(lang: str, vocabulary: list[bytes], hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        key = hashes[rows[:, 0] - 1]
        split, wanted = np.ones(len(rows), bool), heavy.get(lang, {})
        for depth in range(1, LONGEST):
            at = np.flatnonzero(split)
            if not len(at) or not wanted:
                break
            split[at] = _within(rows[at], depth, vocabulary, wanted)
            following = np.append(hashes, np.uint64(0))[rows[:, depth] - 1]  # 0, the end of a piece, takes the last
            key = np.where(split, mix(key * np.uint64(3) + following), key)
        return (mix(key) % np.uint64(groups.get(lang, 1))).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in _by_language(batch):
                vocabulary, hashes, rows, counts = _suffixes(texts, LONGEST)
                group = route(lang, vocabulary, hashes, rows) if len(rows) else np.zeros(0, np.int64)
                order = np.argsort(group, kind="stable")
                group = group[order]
                blocks = []
                for own in np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []:
                    used = np.flatnonzero(np.bincount(rows[own].ravel(), minlength=1))
                    used = used[used > 0]
                    place = np.zeros(len(vocabulary) + 1, np.int32)
                    place[used] = np.arange(1, len(used) + 1)
                    words = b" ".join([vocabulary[k - 1] for k in used.tolist()])
                    blocks.append((zstandard.compress(words, 3), pack_numbers(place[rows[own]].T.ravel()), pack_numbers(counts[own])))
                parts = group[np.flatnonzero(np.diff(group, prepend=-1))]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(parts), pa.string()), pa.array(parts),
                                                  *[pa.array([b[k] for b in blocks], pa.binary()) for k in range(3)]],
                                                 names=["lang", "part", "words", "suffixes", "counts"])

    return docs.mapInArrow(deal, "lang string, part bigint, words binary, suffixes binary, counts binary")


def _read_subtrees(blocks: DataFrame, least: int, heavy: Heavy) -> DataFrame:
    """(lang, phrase, a) of all phrases that occur ``least`` times, but for the heavy prefixes."""
    def grow(key: tuple, table: pa.Table) -> pa.Table:
        lang, places, rows, leaves = key[0].as_py(), {}, [], []
        for words, suffixes, counts in zip(table["words"], table["suffixes"], table["counts"]):
            words = zstandard.decompress(words.as_py()).split(b" ")
            place = np.array([0, *[places.setdefault(w, len(places) + 1) for w in words]], np.int32)
            rows.append(place[unpack_numbers(suffixes.as_py())].reshape(LONGEST, -1).T)
            leaves.append(unpack_numbers(counts.as_py()).astype(np.int64))
        rows, leaves = _summed(np.concatenate(rows), np.concatenate(leaves))
        vocabulary, phrases, totals, split = list(places), [], [], heavy.get(lang, {})
        for depth in range(1, LONGEST + 1):
            nodes = np.flatnonzero(_new_from(rows, depth))
            total = np.add.reduceat(leaves, nodes)
            keep = (total >= least) & (rows[nodes, depth - 1] > 0)
            for node, a in zip(rows[nodes[keep], :depth].tolist(), total[keep].tolist()):
                phrase = b" ".join([vocabulary[k - 1] for k in node])
                if phrase not in split:
                    phrases.append(phrase)
                    totals.append(a)
        return pa.table({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                         "a": pa.array(totals, pa.int64())})

    return blocks.groupBy("lang", "part").applyInArrow(grow, "lang string, phrase string, a bigint")


def count_phrases(docs: DataFrame, least: int, budget: int = BUDGET) -> tuple[DataFrame, DataFrame, int]:
    """Frequencies of all phrases of one to four words that occur ``least`` times, for docs (lang, text).

    Returns the phrases (lang, phrase, a), the words of each language (lang, n), and a limit: at most
    4 * words / limit phrases are more frequent than that.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    spark, limit, heavy, found = docs.sparkSession, max(budget // 8, 1), {}, []
    large = F.when(F.col("a") > limit, F.struct("phrase", "a"))
    # At most words / limit prefixes of each length reach the driver.
    totals = stable_checkpoint(_count_prefixes(docs, 1, heavy).groupBy("lang").agg(F.sum("a").alias("n"), F.collect_list(large).alias("large")))
    longer = totals.select("lang", F.inline("large")).collect()
    for depth in range(2, LONGEST + 1):
        found += longer
        for r in longer:
            heavy.setdefault(r["lang"], {})[r["phrase"].encode()] = r["a"]
        if depth == LONGEST or not longer:
            break
        last = {lang: {p: a for p, a in phrases.items() if p.count(b" ") == depth - 2} for lang, phrases in heavy.items()}
        longer = _count_prefixes(docs, depth, last).where(F.col("a") > limit).collect()
    # Languages that fit one group need no entry, so these are at most 4 * words / budget.
    groups = {r["lang"]: 4 * r["n"] // budget + 1 for r in totals.where(F.col("n") * 4 >= budget).select("lang", "n").collect()}
    phrases = _read_subtrees(_deal_suffixes(docs, groups, heavy), least, heavy)
    if found:
        phrases = phrases.union(spark.createDataFrame(found, phrases.schema).where(F.col("a") >= least))
    return stable_checkpoint(phrases), totals.select("lang", "n"), limit


def _frequency(parts: DataFrame, phrases: DataFrame, limit: int) -> DataFrame:
    """``parts`` with the frequency f of each (lang, part).

    Very frequent parts are in a great many phrases, so these few are looked up where the phrases are.
    """
    of = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f"))
    known = parts.join(F.broadcast(of.where(F.col("f") > limit)), ["lang", "part"], "left")
    rest = known.where("f is null").drop("f").join(of.where(F.col("f") <= limit), ["lang", "part"])
    return known.where("f is not null").unionByName(rest)


def collocations(docs: DataFrame, least: int = 30, inside_percent: int = 80, top: int = 2000, budget: int = BUDGET) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    a is the phrase's frequency, l and r those of the two parts at its weakest cut, n all words of the
    language, and score the floor of 2,000,000 a / (l + r). Phrases with at least ``inside_percent``
    per cent of their occurrences inside one longer phrase are left out.
    """
    phrases, totals, limit = count_phrases(docs, least, budget)
    words = F.split("phrase", " ")
    candidates = phrases.withColumn("w", words).where(F.size("w") > 1)
    join = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    # A longer phrase never occurs more often than one a word shorter inside it, so one word more is enough to look at.
    inner = (candidates.where(F.size("w") > 2)
             .select("lang", F.explode(F.array(join(F.lit(1), F.size("w") - 1), join(F.lit(2), F.size("w") - 1))).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = (candidates.join(inner, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a"))).drop("around"))
    cuts = F.flatten(F.transform(F.sequence(F.lit(1), F.size("w") - 1), lambda k: F.array(
        F.struct(k.alias("k"), F.lit(True).alias("left"), join(F.lit(1), k).alias("part")),
        F.struct(k.alias("k"), F.lit(False).alias("left"), join(k + 1, F.size("w") - k).alias("part")))))
    parts = _frequency(kept.select("lang", "phrase", "a", F.inline(cuts)), phrases, limit)
    side = lambda k, left: F.max(F.when((F.col("k") == k) & (F.col("left") == left), F.col("f")))
    sides = parts.groupBy("lang", "phrase", "a").agg(
        *[side(k, left).alias(f"{'l' if left else 'r'}{k}") for k in range(1, LONGEST) for left in (True, False)])
    # The product can pass 64 bits.
    score = lambda k: F.expr(f"(cast(a as decimal(20, 0)) * 2000000) div (l{k} + r{k})")
    weakest = F.array_min(F.filter(F.array(*[F.struct(score(k).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
                                             for k in range(1, LONGEST)]), lambda c: c["score"].isNotNull()))
    scored = sides.select("lang", "phrase", "a", weakest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share hold the best of all; shares keep a large language out of one task.
    shared = scored.withColumn("share", F.pmod(F.hash("phrase"), F.lit(SHARES)))
    for group in (["lang", "share"], ["lang"]):
        shared = shared.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first)).cast("bigint")).where(F.col("rank") <= top)
    return shared.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


ship_by_value(__name__)
