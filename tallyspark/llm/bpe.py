"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Texts are cut into pre-tokens in blocks. Each block keeps the sequence of its
pre-tokens as positions in its own list of distinct ones; the lists are dealt out
by word over the cluster, so that every occurrence of a word meets in one task, which
encodes it once. The ids go back to their blocks and are put in place by position.
Decoding looks every id up in the table of token bytes, which the vocabulary bounds.

Ids are packed as little-endian unsigned 32-bit integers. Null and empty texts have
no tokens. Rows may repeat in part or in full; each keeps its own result. A very long
text makes a block of its own. Special tokens in texts are ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.shipping import ship_by_value
from tallyspark.llm.words import as_bytes, mix, pack_numbers, sliced, text_bytes, unpack_numbers

# The split pattern published with the rank files; _split_points states the same rules for arrays.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_PIECES = 800_000
SLICE_BYTES = 1 << 20
LETTER, NUMBER, OTHER, SPACE, END = range(5)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _class_table() -> np.ndarray:
    """The class of every code point that a text can hold."""
    table = np.full(0x110000, OTHER, np.uint8)
    for base in (x for x in range(0, 0x110000, 0x800) if x != 0xD800):  # surrogates are in no text
        text = "".join(map(chr, range(base, base + 0x800)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for m in regex.finditer(pattern, text):
                table[base + m.start():base + m.end()] = kind
    return table


def _piece_starts(codes: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """True where ``PATTERN`` starts a match. Every text is followed by one END."""
    start = np.ones(len(kind), bool)
    start[1:] = kind[1:] != kind[:-1]
    # The last blank before other text stands alone, or leads the next piece if it is a plain space.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != END))
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    # An apostrophe that starts a piece takes a known suffix from the letters behind it.
    at = np.flatnonzero(codes == 39)
    at = at[start[at] & (kind[np.minimum(at + 1, len(kind) - 1)] == LETTER)]
    if len(at):
        one, two = codes[at + 1], codes[np.minimum(at + 2, len(codes) - 1)]
        size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        for pair in ("re", "ve", "ll"):
            size[(one == ord(pair[0])) & (two == ord(pair[1])) & (kind[np.minimum(at + 2, len(kind) - 1)] == LETTER)] = 2
        at, size = at[size > 0], size[size > 0]
        start[at + 1] = False
        behind = at + 1 + size
        start[behind[kind[behind] == LETTER]] = True
    return start


def split_pieces(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All pre-tokens of the texts in order, and how many each text has."""
    data, offsets = text_bytes(texts)
    ends = offsets[1:] + np.arange(len(texts))
    joined = np.insert(data, offsets[1:], 0)  # one zero byte behind each text
    lead = np.flatnonzero((joined & 0xC0) != 0x80)
    codes = np.frombuffer(joined.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = classes[codes]
    kind[np.searchsorted(lead, ends)] = END
    first = np.flatnonzero(_piece_starts(codes, kind))
    real = kind[first] != END
    begin = np.append(lead[first], len(joined))
    row = np.searchsorted(ends, begin[:-1][real])
    bounds = np.concatenate([[0], np.cumsum((begin[1:] - begin[:-1])[real])])
    pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pieces, np.bincount(row, minlength=len(texts))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, list[pa.Array]]]:
    """(key, distinct pieces, the piece at each position, pieces per text, kept columns) of each block.

    The key is a hash of the distinct pieces, so blocks with the same key have the same list.
    """
    classes = _class_table()

    def block():
        coded = pa.chunked_array(pieces).unify_dictionaries().combine_chunks()
        places = coded.indices.to_numpy(zero_copy_only=False)
        rank = np.empty(len(coded.dictionary), np.uint32)  # frequent pieces get small numbers, which compress well
        order = np.argsort(-np.bincount(places, minlength=len(rank)), kind="stable")
        rank[order] = np.arange(len(rank))
        words = coded.dictionary.take(pa.array(order))
        digest = xxhash.xxh3_64()
        for buffer in words.buffers()[1:]:
            digest.update(buffer or b"")
        return digest.intdigest() >> 1, words, rank[places], np.concatenate(counts), kept

    pieces, counts, kept, size = [], [], [], 0
    for batch in batches:
        done = 0
        for part in sliced(batch.column("text"), SLICE_BYTES):
            found, per_text = split_pieces(part, classes)
            pieces.append(found.dictionary_encode())
            counts.append(per_text)
            kept.append(batch.column("kept").slice(done, len(part)))
            done += len(part)
            size += len(found)
            if size >= BLOCK_PIECES:
                done_block = block()
                pieces, counts, kept, size = [], [], [], 0
                pa.default_memory_pool().release_unused()
                yield done_block
    if counts:
        yield block()


def _shards(words: pa.Array, shards: int) -> np.ndarray:
    """The shard of each (non-empty) word, from a hash of its bytes."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int64)[:len(words) + 1]
    place = np.arange(int(ends[-1]), dtype=np.uint64) - np.repeat(ends[:-1], np.diff(ends)).astype(np.uint64)
    place <<= np.uint64(8)
    place += np.frombuffer(data, np.uint8)[:len(place)]
    return (mix(np.add.reduceat(mix(place), ends[:-1])) % np.uint64(shards)).astype(np.int32)


def _word_lists(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """One row per block and shard with the block's words that belong to the shard."""
    for key, words, *_ in _blocks(batches):
        if len(words):
            shard = _shards(words, shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                own = as_bytes(words.take(pa.array(order[a:b])))
                rows.append((int(shard[order[a]]), key, pack_numbers(order[a:b]), pack_numbers(np.array(list(map(len, own)))),
                             zstandard.compress(b"".join(own), 3)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], names=["shard", "block", "slots", "lengths", "words"])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, words, places, counts, kept in _blocks(batches):
        rows = pa.concat_arrays(kept)
        yield pa.RecordBatch.from_arrays([
            pa.array([key], pa.int64()), pa.array([pack_numbers(places)], pa.binary()),
            pa.array([pack_numbers(counts)], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
        ], names=["block", "places", "counts", "kept"])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep: list[str]) -> DataFrame:
    """The columns in ``keep`` (as struct ``kept``), ``token_ids`` (packed) and ``n_tokens`` of each ``text``.

    ``docs`` is read twice and must give the same rows in the same order, as a table does;
    if it does not, the job fails rather than give wrong ids.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    source = docs.select(F.struct(*keep).alias("kept"), "text")
    kept_type = source.schema["kept"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table.value, special_tokens={}), {}
        for batch in batches:
            for row in range(len(batch)):
                found, at = [], 0
                words = zstandard.decompress(batch.column("words")[row].as_py())
                for length in unpack_numbers(batch.column("lengths")[row].as_py()).tolist():
                    word, at = words[at:at + length], at + length
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = encoding.encode_ordinary(word.decode())
                    found.append(ids)
                yield pa.RecordBatch.from_arrays([
                    batch.column("block").slice(row, 1), batch.column("slots").slice(row, 1),
                    pa.array([pack_numbers(np.array([len(x) for x in found]))], pa.binary()),
                    pa.array([pack_numbers(np.array([i for x in found for i in x]))], pa.binary())], names=["block", "slots", "sizes", "ids"])
                if len(known) > 200_000:
                    known.clear()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, lists = None, []
        for batch in batches:
            for row in range(len(batch)):
                block, slots, sizes, ids, places, counts = (batch.column(c)[row].as_py() for c in (
                    "block", "slots", "sizes", "ids", "places", "counts"))
                if block != at:
                    at, lists, start = block, [], None
                if places is None:
                    lists.append((unpack_numbers(slots), unpack_numbers(sizes), unpack_numbers(ids)))
                    continue
                places, counts = unpack_numbers(places), unpack_numbers(counts)
                if start is None:
                    start, length, flat = _id_table(lists)
                if len(places) and (int(places.max()) >= len(length) or not length[places].all()):
                    raise ValueError("the input gave other rows when it was read again")
                rows = batch.column("kept")[row].values
                first = np.concatenate([[0], np.cumsum(counts.astype(np.int64))])
                step = max(1, len(counts) * 500_000 // max(len(places), 1))
                for a in range(0, len(counts), step):
                    b = min(a + step, len(counts))
                    own = places[first[a]:first[b]]
                    tokens = _gather(flat, start[own], length[own])
                    ends = np.concatenate([[0], np.cumsum(length[own])])[first[a:b + 1] - first[a]]
                    packed = pa.Array.from_buffers(pa.binary(), b - a, [
                        None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(tokens.astype("<u4"))])
                    yield pa.RecordBatch.from_arrays([rows.slice(a, b - a), packed, pa.array(np.diff(ends), pa.int64())],
                                                     names=["kept", "token_ids", "n_tokens"])

    shards = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = (source.mapInArrow(lambda batches: _word_lists(batches, shards),
                                 "shard int, block bigint, slots binary, lengths binary, words binary")
               .repartition("shard").mapInArrow(encode, "block bigint, slots binary, sizes binary, ids binary"))
    sequences = source.mapInArrow(_sequences, f"block bigint, places binary, counts binary, kept array<{kept_type}>")
    return (encoded.unionByName(sequences, allowMissingColumns=True)
            .repartition("block").sortWithinPartitions("block", F.col("places").isNotNull())
            .mapInArrow(assemble, f"kept {kept_type}, token_ids binary, n_tokens bigint"))


def _id_table(lists: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length) of each piece's ids in one flat array."""
    if not lists:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
    slots, sizes, ids = (np.concatenate(x) for x in zip(*lists))
    start, length = np.zeros(int(slots.max()) + 1, np.int64), np.zeros(int(slots.max()) + 1, np.int64)
    length[slots] = sizes
    start[slots] = np.cumsum(sizes.astype(np.int64)) - sizes
    return start, length, ids


def _gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices flat[start:start+length], one behind the other."""
    before = np.cumsum(length) - length
    return flat[np.repeat(start - before, length) + np.arange(int(length.sum()))]


def decode_tokens(token_ids: Column, ranks: dict[bytes, int], spark) -> Column:
    """The bytes that packed ids stand for."""
    table = spark.sparkContext.broadcast(ranks)

    def decode(column: pa.Array) -> pa.Array:
        tokens = [b""] * (max(table.value.values(), default=0) + 1)
        for token, rank in table.value.items():
            tokens[rank] = token
        length = np.array([len(t) for t in tokens], np.int64)
        start, flat = np.cumsum(length) - length, np.frombuffer(b"".join(tokens), np.uint8)
        out = []
        for packed in column:
            ids = np.frombuffer(packed.as_py() or b"", "<u4")
            out.append(_gather(flat, start[ids], length[ids]).tobytes())
        return pa.array(out, pa.binary())

    return F.arrow_udf(decode, "binary")(token_ids)


ship_by_value(__name__)
