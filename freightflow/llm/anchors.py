"""Anchors: a few places of a text that every copy of a passage shares.

Of all short strings inside a window the one with the smallest hash is the
window's anchor. Equal windows have equal anchors at equal distances, and
neighbouring windows mostly share theirs, so comparing the windows at equal
anchors finds every repeat while only one string in many is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from freightflow.llm.textarrays import Texts, range_hash

GRAM = 64
_PLACE_BITS = 28  # a stretch is shorter than 2**28 bytes
_STRETCH = 1 << 21


@dataclass
class Anchors:
    """Anchor ``i`` serves the windows that start at ``first[i] .. last[i]``."""

    owner: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    gram: np.ndarray
    context: np.ndarray


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(texts: Texts, window: int, size: int = _STRETCH) -> Iterator[tuple[int, Texts]]:
    """A slice of texts as it is, or one long text in stretches, which bounds the
    memory; with the place in the text where each begins. Stretches overlap, so that
    every window lies whole in exactly one of them."""
    size = max(size, 2 * window)
    if len(texts) != 1 or len(texts.data) <= size:
        yield 0, texts
        return
    for begin in range(0, len(texts.data) - window + 1, size - window + 1):
        data = texts.data[begin : begin + size]
        yield begin, Texts(data, np.array([0, len(data)]), texts.first)


def anchors(texts: Texts, window: int) -> Anchors:
    """The anchors of all windows of the slice's texts; none crosses two texts.

    ``context`` is a hash of the bytes that the anchor's windows cover together
    and of the anchor's place in them."""
    if len(texts.data) >= 1 << _PLACE_BITS:
        raise ValueError("the windows are too long")
    starts = np.arange(max(0, len(texts.data) - window + 1))
    owner = texts.owner(starts)
    starts = starts[starts + window <= texts.bounds[owner + 1]]
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Anchors(none, none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    prefix = texts.prefix_hash()
    places = np.arange(len(texts.data) - GRAM + 1)
    order = range_hash(prefix, places, places + GRAM)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    at = (_sliding_min((order & ~low) | places.astype(np.uint64), window - GRAM + 1)[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, last = starts[new], starts[np.concatenate([new[1:] - 1, [len(starts) - 1]])]
    at = at[new]
    shape = ((at - first) * window + (last - first)).astype(np.uint64)
    context = range_hash(prefix, first, last + window) + shape * np.uint64(0x9E3779B97F4A7C15)
    return Anchors(texts.owner(first), at, first, last, order[at], context)
