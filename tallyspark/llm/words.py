"""Split whole columns of texts into words with array operations.

A word is a run of bytes marked in a 256-entry table. All separators used here
are ASCII, so runs never cut a UTF-8 character. Texts are handled in slices of
a few megabytes; one longer text makes a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from tallyspark.functions.shipping import ship_by_value

SLICE_BYTES = 4 << 20


def byte_table(separators: bytes) -> np.ndarray:
    """True for every byte value that belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets of each text); nulls count as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0]: ends[-1]], ends - ends[0]


def give_back_memory() -> None:
    """Return freed memory to the system, which workers would otherwise hold on to between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress small integers byte plane by byte plane."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 3)


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def sliced(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows with about ``limit`` bytes each."""
    if len(texts) == 0:
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start)
    give_back_memory()


def as_bytes(values: pa.Array) -> list[bytes]:
    """The values of a large_binary array without nulls."""
    if len(values) == 0:
        return []
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64)[values.offset: values.offset + len(values) + 1].tolist()
    whole = data.to_pybytes() if data is not None else b""
    return [whole[a:b] for a, b in zip(ends, ends[1:])]


@dataclass
class Words:
    row: np.ndarray         # row of each word
    start: np.ndarray       # first byte of each word, counted over the slice
    end: np.ndarray         # byte after it
    offsets: np.ndarray     # first byte of each text
    code: np.ndarray        # index into vocabulary
    vocabulary: list[bytes]
    hash: np.ndarray        # 64-bit hash of each word

    def first(self) -> np.ndarray:
        """Index of the first word of each row, with the total at the end."""
        return np.searchsorted(self.row, np.arange(len(self.offsets)))

    def hash_of_code(self) -> np.ndarray:
        """The hash of each word of the vocabulary."""
        hashes = np.zeros(len(self.vocabulary), np.uint64)
        hashes[self.code] = self.hash
        return hashes


def split_words(texts: pa.Array, table: np.ndarray, lower: bool = True) -> Words:
    data, offsets = text_bytes(texts)
    if lower:
        data = lower_ascii(data)
    inside = table[data]
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside.copy()
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside.copy()
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    letters = data[inside]
    bounds = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    vocabulary = as_bytes(coded.dictionary)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), dtype=np.uint64, count=len(vocabulary))
    return Words(row, start, end, offsets, code, vocabulary, hashes[code] if len(code) else np.zeros(0, np.uint64))


def window_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` words (order counts); shorter input gives none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * k * k + 4 * k + 1)) % 2**64 | 1)
        total += (hashes[k: k + n] ^ (hashes[k: k + n] >> np.uint64(29))) * factor
    return mix(total)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalising bit mixer, a bijection on 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


ship_by_value(__name__)
