"""Document fingerprints by one-permutation MinHash, in DataFrame functions.

All shingles of a text are hashed once. The top bits of a hash name its bin and
each bin keeps its smallest hash. Empty bins borrow from a bin that is found by
a fixed random walk of their own (optimal densification), so the fingerprints of
short texts compare as well as those of long ones. Only the low bits of each bin
are stored, and the likeness is corrected for the matches that they make by
chance.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightflow.llm.columns import filled, let, words

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
_TRIES = 8
_PER_LONG = 64 // BITS

_draw = random.Random(7)
_STEPS = [2 * _draw.randrange(BINS // 2) + 1 for _ in range(BINS)]
_STARTS = [_draw.randrange(BINS) for _ in range(BINS)]


def _bin(x: Column) -> Column:
    return F.shiftright(x, 56)


def _shingle_hashes(text: Column) -> Column:
    """Hashes of the runs of five words; a shorter text is one run."""

    def of(h: Column) -> Column:
        runs = F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *(h[i + k] for k in range(1, SHINGLE_WORDS))),
        )
        return F.when(F.size(h) >= SHINGLE_WORDS, runs).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(
            F.array().cast("array<bigint>")
        )

    return let(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)), of)


def _bins(hashes: Column) -> Column:
    """The smallest hash of each bin, null where the bin is empty.

    One sentinel per bin, its largest possible value, joins the hashes before
    they are sorted, so the first value of each bin stands at a known place.
    """
    sentinels = F.array(*(F.lit(((b - BINS // 2) << 56) | ((1 << 56) - 1)) for b in range(BINS)))

    def first(values: Column) -> Column:
        return F.filter(values, lambda x, i: (i == 0) | (_bin(x) != _bin(values[F.greatest(i - 1, F.lit(0))])))

    return F.transform(
        let(F.sort_array(F.concat(hashes, sentinels)), first),
        lambda x: F.when(x.bitwiseAND(F.lit((1 << 56) - 1)) != F.lit((1 << 56) - 1), x),
    )


def _densified(bins: Column) -> Column:
    """Fill each empty bin from the first filled one on its own walk over all bins."""
    steps, starts = F.array(*map(F.lit, _STEPS)), F.array(*map(F.lit, _STARTS))

    def fill(known: Column) -> Column:
        def borrow(i: Column, turn: Column) -> Column:
            return F.coalesce(
                *(known[(steps[i] * (turn * _TRIES + k) + starts[i]).bitwiseAND(F.lit(BINS - 1))] for k in range(_TRIES))
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(BINS // _TRIES - 1)),
            known,
            lambda state, turn: F.when(
                F.exists(state, lambda x: x.isNull()),
                F.transform(state, lambda x, i: F.coalesce(x, borrow(i, turn))),
            ).otherwise(state),
        )

    return let(bins, lambda b: F.when(F.exists(b, lambda x: x.isNotNull()), fill(b)).otherwise(F.array_repeat(F.lit(0).cast("long"), BINS)))


def _packed(full: Column) -> Column:
    """The low bits of all bins, side by side in longs."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BINS // _PER_LONG - 1)),
        lambda j: F.aggregate(
            F.slice(full, j * _PER_LONG + 1, _PER_LONG),
            F.lit(0).cast("long"),
            lambda acc, x: F.shiftleft(acc, BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << BITS) - 1))),
        ),
    )


def fingerprint(text: str | Column) -> Column:
    """The packed fingerprint of a text as an array of longs.

    Equal texts have equal fingerprints. Null counts as the empty text; texts
    without words all have the same fingerprint, which is zero throughout.
    """
    column = filled(text) if isinstance(text, str) else F.coalesce(text, F.lit(""))
    return let(_densified(_bins(_shingle_hashes(column))), _packed)


def to_hex(packed: Column) -> Column:
    """The fingerprint as text, one hexadecimal digit per bin."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts' shingle sets; null
    if one of them is null."""
    ones = F.lit(int("1" * _PER_LONG, 16))

    def differing(x: Column, y: Column) -> Column:
        return let(
            x.bitwiseXOR(y),
            lambda d: F.bit_count(
                d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseOR(F.shiftrightunsigned(d, 2)).bitwiseOR(F.shiftrightunsigned(d, 3)).bitwiseAND(ones)
            ),
        )

    wrong = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda acc, n: acc + n)
    chance = 1 / (1 << BITS)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), (1 - wrong / BINS - chance) / (1 - chance)))
