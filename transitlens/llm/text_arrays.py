"""Texts as NumPy byte arrays.

Spark hands tasks its rows as Arrow batches, whose string columns are one
buffer of UTF-8 bytes plus row offsets.  The helpers here cut such a batch into
blocks of bounded size and find and hash the words of a whole block at once, so
no Python string is made per word or per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
#: A random 64-bit value for each byte; hashes are polynomials over them.
BYTE_VALUES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_bytes = np.arange(256)
#: Byte tables: A-Z in lower case, and the bytes that belong to a word.
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
NOT_SPACE = ~np.isin(_bytes, [9, 10, 11, 12, 13, 32])
ALNUM = ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 97) & (_bytes <= 122)) | ((_bytes >= 65) & (_bytes <= 90)) | (
    _bytes >= 128)


class Block(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes and, one
    longer than the rows, where each row begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block in order: where they begin and end in its bytes, a
    64-bit hash each, and, one longer than the rows, each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; null is empty."""
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        wide = np.int32
    else:
        column, wide = column.cast(pa.large_binary()), np.int64
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column cut between rows into blocks of about ``limit`` bytes; a
    longer row is a block of its own."""
    data, offsets = column_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits; a one-to-one mapping."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def powers(n: int, way: str = "up") -> np.ndarray:
    """BASE to the powers 0 to n - 1; ``down``: of its inverse."""
    if len(_powers[way]) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), BASE if way == "up" else BASE_INVERSE)
        factors[0] = 1
        _powers[way] = np.multiply.accumulate(factors)
    return _powers[way][:n]


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` gets any span's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal for equal bytes, wherever the spans lie."""
    return (sums[ends] - sums[starts]) * powers(len(sums), "down")[starts]


def words(block: Block, in_word: np.ndarray = NOT_SPACE) -> Words:
    """Words are the longest runs of ``in_word`` bytes within a row; their
    hashes ignore the case of A-Z."""
    n = len(block.data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(block.offsets), np.int64))
    inside = in_word[block.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[edges] = inside[edges]
    stops[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = mix(span_hashes(prefix_hashes(block.data, BYTE_VALUES[LOWER]), starts, ends))
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words and, one longer than the
    rows, each row's first; a row of fewer words has them all as one shingle."""
    counts = np.diff(found.offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(found.offsets[:-1] - offsets[:-1], n) + np.arange(offsets[-1])
    length = np.repeat(np.minimum(counts, size), n)
    total = length.astype(np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    for i, factor in enumerate(powers(size + 1)[1:]):
        total += np.where(i < length, padded[at + i], np.uint64(0)) * factor
    return mix(total), offsets


def signed(h: np.ndarray) -> np.ndarray:
    """The same bits as Spark's LONG."""
    return h.view(np.int64)
