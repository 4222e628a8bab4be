"""Quality rules on repetition: how much of a text lies in repeated passages.

For each text the share of its characters that lie in n-grams of words seen
earlier in the same text is measured for several lengths, and the share that
lies in repeated lines. A text passes when every share stays under its limit.
Short n-grams repeat in any long text, so their limits are wider.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.llm.textarrays import Pieces, Texts, lines, mix, range_hash, slices, sums, windows, words

#: Largest share of characters inside repeated n-grams, by words per n-gram.
NGRAM_LIMITS = {5: 0.30, 7: 0.28, 10: 0.25}
#: Largest share of characters inside repeated lines.
LINE_LIMIT = 0.30
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether an equal one stands earlier in the same text, and
    whether one stands anywhere else in it."""
    keys = mix(hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in one of the n-word windows."""
    steps = np.zeros(size + 1, dtype=np.int64)
    steps[:size] += np.bincount(starts, minlength=size)[:size]
    steps -= np.bincount(starts + n, minlength=size + 1)[: size + 1]
    return np.cumsum(steps[:size]) > 0


def measure(texts: Texts, ngrams: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts and repeated shares of every text of a slice."""
    found: Pieces = words(texts)
    prefix = texts.prefix_hash()
    hashes, owner = range_hash(prefix, found.starts, found.ends), found.owners()
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    size = chars[found.ends] - chars[found.starts]
    out = {
        "n_words": np.diff(found.of),
        "word_chars": sums(size, found.of),
        "n_symbols": sums(_SYMBOLS[texts.data], texts.bounds),
    }
    whole = lines(texts)
    filled = np.searchsorted(found.starts, whole.ends) > np.searchsorted(found.starts, whole.starts)
    line_owner = whole.owners()
    again = np.zeros(len(filled), bool)
    again[filled] = _repeats(line_owner[filled], range_hash(prefix, whole.starts[filled], whole.ends[filled]))[0]
    out["n_dup_lines"] = sums(again, whole.of)
    total = np.maximum(out["word_chars"], 1)
    out["line_share"] = sums((chars[whole.ends] - chars[whole.starts]) * again, whole.of) / total
    at, seen = windows(found, hashes, 3)
    out["n_repeat_words"] = sums(_covered(at[_repeats(owner[at], seen)[1]], 3, len(hashes)), found.of)
    for n in ngrams:
        at, seen = windows(found, hashes, n)
        inside = _covered(at[_repeats(owner[at], seen)[0]], n, len(hashes))
        out[f"ngram{n}_share"] = sums(size * inside, found.of) / total
    return out


def repetition(
    df: DataFrame,
    text: str = "text",
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """``df`` plus a struct column ``repetition`` with the counts and shares of
    each row's text, ``base_failed`` and ``kept``.

    Null and empty texts have no words, so they fail for being short. Rows are
    judged one by one: repeated rows, ties and other columns, whatever their
    names, play no part, and an existing column ``repetition`` is replaced. An
    empty table gives an empty table. No rows are shuffled.
    """
    lengths = tuple(sorted(ngram_limits))
    shares = ["line_share", *(f"ngram{n}_share" for n in lengths)]
    kind = pa.struct([(c, pa.int64()) for c in MEASURES] + [(c, pa.float64()) for c in shares])
    schema = ", ".join([f"{c}: bigint" for c in MEASURES] + [f"{c}: double" for c in shares])

    @F.arrow_udf(f"struct<{schema}>")
    def measured(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in column:
            parts = [measure(part, lengths) for part in slices(batch)]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([p[f.name] for p in parts]) if parts else [], f.type) for f in kind],
                fields=list(kind),
            )

    found = F.col("repetition")
    short = found["n_words"] < min_words
    repeated = 100 * found["n_repeat_words"] > max_repeat_percent * found["n_words"]
    within = found["line_share"] <= line_limit
    for n in lengths:
        within = within & (found[f"ngram{n}_share"] <= ngram_limits[n])
    failed = short | repeated
    return (
        df.withColumn("repetition", measured(F.col(text)))
        .withColumn("repetition", F.struct("repetition.*", failed.alias("base_failed"), (~failed & within).alias("kept")))
    )
