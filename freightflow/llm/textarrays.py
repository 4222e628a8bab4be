"""Words, lines and hashes of whole Arrow batches of text, in numpy.

The functions work on the UTF-8 bytes of many texts at once, so no Python loop
runs per text or per word. A byte range's hash is a difference of two prefix
sums of a polynomial, which makes the hash of any word, line or window cost the
same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes (a longer text alone),
#: which bounds the memory of a Python worker.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Texts:
    """The UTF-8 bytes of consecutive texts; ``bounds[i]:bounds[i+1]`` is text i."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def prefix_hash(self, fold_case: bool = False) -> np.ndarray:
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data]
        values *= _power_table(_BASE, len(values) + 1)[: len(values)]
        out = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values, out=out[1:])
        return out

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """Index of the text that each byte position lies in."""
        return np.searchsorted(self.bounds, starts, side="right") - 1


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; equal bytes hash alike wherever they stand."""
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts (null as empty) in slices of about ``size`` bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64, count=n + 1 + column.offset)[column.offset:]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        bounds = offsets[first : last + 1]
        yield Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0], first)
        first = last


@dataclass
class Pieces:
    """Byte ranges inside texts, in order; ``of[i]:of[i+1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.of) - 1), np.diff(self.of))


def words(texts: Texts) -> Pieces:
    """Maximal runs of characters other than ASCII white space."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    np.logical_not(_SPACES[texts.data], out=inside[1:-1])
    cut = np.zeros(len(texts.data) + 1, dtype=bool)
    cut[texts.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Pieces(starts, ends, np.searchsorted(starts, texts.bounds))


def lines(texts: Texts) -> Pieces:
    r"""The pieces between ``\n`` characters; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, texts.bounds[1:]]), kind="stable")
    counts = np.searchsorted(breaks, texts.bounds[1:]) - np.searchsorted(breaks, texts.bounds[:-1]) + 1
    return Pieces(starts, ends, np.concatenate([[0], np.cumsum(counts)]))


def windows(pieces: Pieces, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of ``n`` consecutive pieces of one text."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    last = np.repeat(pieces.of[1:], np.diff(pieces.of))
    at = np.flatnonzero(np.arange(len(hashes)) + n <= last)
    total = np.zeros(len(at), dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[at + i]
    return at, mix(total)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds, 0 for empty ranges."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
