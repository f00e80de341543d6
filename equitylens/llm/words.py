"""Words of many texts at once, as numpy arrays over Arrow's UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: White space as a separator of words: space and the control characters 9 to 13.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])

_BYTE = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``document``: the row of each word; ``start``, ``length``: its bytes;
    ``hash``: 64 bits of its letters; ``counts``: words of each row."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    counts: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row begins; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text, one row at least."""
    offsets = utf8(batch[column])[1]
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled, so that every bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words(column: pa.Array, separators: np.ndarray = SPACES, fold: bool = True) -> Words:
    """Runs of bytes that aren't separators; ``fold`` takes A-Z as a-z."""
    data, offsets = utf8(column)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    start, where = np.flatnonzero(begins), np.flatnonzero(inside)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64), np.zeros(len(column), np.int64))
    first = np.flatnonzero(begins[where])
    length = np.diff(np.append(first, len(where)))
    place = np.arange(len(where)) - np.repeat(first, length)
    power = np.cumprod(np.full(int(length.max()), _STEP))
    letters = (_FOLDED if fold else _BYTE)[data[where]]
    hashes = mixed(np.add.reduceat(letters * power[place], first) + length.astype(np.uint64))
    document = np.searchsorted(offsets, start, "right") - 1
    return Words(document, start, length, hashes, np.bincount(document, minlength=len(column)))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and where each row begins in
    them; a row with fewer words has its whole sequence as one.

    The first six bits fall with the number of letters, so that in sorted order
    long runs, which are rarely shared by chance, come first.
    """
    counts, n = found.counts, len(found.hash)
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(n)
    hashes, lengths = np.append(found.hash, np.zeros(size, np.uint64)), np.append(found.length, np.zeros(size, np.int64))
    total, letters = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for k in range(size):
        total = np.where(left > k, mixed(total + hashes[k : k + n] + np.uint64(k + 1)), total)
        letters += np.where(left > k, lengths[k : k + n], 0)
    rarity = (63 - np.minimum(letters, 63)).astype(np.uint64) << np.uint64(58)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    keep = np.arange(n) - np.repeat(ends - counts, counts) < np.repeat(runs, counts)
    return (rarity | total >> np.uint64(6))[keep], np.append(0, np.cumsum(runs))
