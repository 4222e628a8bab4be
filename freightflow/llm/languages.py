"""Tell the language of a text by cross-parsing it with labelled samples.

Each language has a suffix automaton of sample texts. Reading a text with it, the
longest match from each place is one phrase and the next phrase starts behind it. The
better the sample knows the language, the longer the matches and the fewer the
phrases: their number times log2 of the sample's size, divided by the text's length,
estimates the cross entropy. The language with the lowest estimate wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightflow.llm.automata import parsing_table, suffix_automaton

UNKNOWN = "und"
#: Texts are read side by side in stretches of this many symbols, each parsed from its
#: own beginning, which adds at most one phrase a stretch.
_STRETCH = 1024
#: About so many symbols are read side by side at once, which bounds a worker's memory.
_SLICE = 1 << 21
_GAP = ord(" ")


def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Speller:
    """Turns texts into letters in lower case with one gap between words."""

    def __init__(self):
        self.letters = _letters()

    def spell(self, text: str) -> Iterator[np.ndarray]:
        """Code points of the letters and gaps of a text, in pieces."""
        for at in range(0, len(text), _SLICE):
            points = np.frombuffer(text[at : at + _SLICE].lower().encode("utf-32-le", "replace"), np.uint32)
            letter = self.letters[points]
            kept = letter.copy()
            kept[1:] |= letter[:-1]
            yield np.where(letter, points, _GAP)[kept]


@dataclass
class LanguageModel:
    """What is learned: names in order of preference, edges of their automata, sizes
    of their samples and the code points that stand for the symbols from 1."""

    names: list[str]
    edges: list[np.ndarray]
    sizes: list[int]
    alphabet: np.ndarray

    def predict(self, text: Column) -> Column:
        """Struct ``lang``, ``score`` of a text column. The score is how much fewer
        normalised phrases the best language needs than the second best, from 0 (as
        many) towards 1, and 1 if only one language was learned. A null text, or one
        without a letter, is ``und`` with score 0, and so is every text if no language
        was learned. Ties go to the language with more labelled rows."""
        model = self

        @F.arrow_udf(T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()))
        def guess(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parser = CrossParser(model)
            for column in columns:
                best, score = parser.best(column)
                names = pa.array([*model.names, UNKNOWN])
                yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], names=["lang", "score"])

        return guess(text.cast("string"))


class CrossParser:
    """Reads many texts with all automata at once."""

    def __init__(self, model: LanguageModel):
        self.speller = Speller()
        self.symbol = np.zeros(0x110000, np.uint8)
        self.symbol[model.alphabet] = np.arange(1, len(model.alphabet) + 1)
        self.width = len(model.alphabet) + 1
        tables = [parsing_table(e, self.width) for e in model.edges]
        self.roots = np.cumsum([0, *(len(t) for t in tables)])[:-1].astype(np.int32)
        self.table = np.concatenate([t + 2 * r for t, r in zip(tables, self.roots)]).ravel() if tables else np.zeros(0, np.int32)
        self.weights = np.log2(np.maximum(model.sizes, 2))

    def phrases(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of phrases per language and stretch."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state = np.repeat(self.roots[:, None], len(starts), axis=1)
        count = np.zeros(state.shape, np.int32)
        open_ = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        for step, n in enumerate(open_):
            found = self.table[state[:, :n] * self.width + symbols[starts[:n] + step]]
            count[:, :n] += found & 1
            state[:, :n] = found >> 1
        out = np.empty_like(count)
        out[:, order] = count
        return out

    def best(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language (their number if unknown) and its score."""
        languages = len(self.roots)
        sizes, counts = np.zeros(len(column), np.int64), np.zeros((languages, len(column)), np.int64)
        held: list[np.ndarray] = []
        owners: list[int] = []

        def read() -> None:
            lengths = np.array([len(h) for h in held])
            bounds = np.cumsum([0, *lengths])
            parts = -(-lengths // _STRETCH)
            piece = np.repeat(np.arange(len(held)), parts)
            inside = np.arange(len(piece)) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = bounds[piece] + inside * _STRETCH
            found = self.phrases(np.concatenate(held), starts, np.minimum(bounds[piece + 1] - starts, _STRETCH))
            np.add.at(counts.T, np.array(owners)[piece], found.T)
            held.clear()
            owners.clear()

        waiting = 0
        for k, row in enumerate(column):
            for points in self.speller.spell(row.as_py() or ""):
                if languages and len(points):
                    sizes[k] += len(points)
                    held.append(self.symbol[points])
                    owners.append(k)
                    waiting += len(points)
                if waiting >= _SLICE:
                    read()
                    waiting = 0
        if held:
            read()
        cost = np.vstack([counts * self.weights[:, None], np.full(len(column), np.inf)]) if languages else np.zeros((1, len(column)))
        best = np.where(sizes > 0, cost.argmin(axis=0), languages)
        if languages == 0:
            return best, np.zeros(len(column))
        least, second = np.sort(cost, axis=0)[:2]
        return best, np.where(sizes > 0, 1 - least / np.maximum(second, 1e-9), 0.0)


def learn_languages(
    df: DataFrame, lang: str = "lang", text: str = "text", sample_rows: int = 100, sample_letters: int = 40_000, alphabet: int = 120
) -> LanguageModel:
    """Learn from labelled texts: for each language from a sample of at most
    ``sample_rows`` different texts, chosen by their hashes, and of these from at most
    ``sample_letters`` characters, an equal share from the middle of each text.

    Rows without a label or a letter teach nothing. The ``alphabet`` (at most 254) most
    widely used letters of all samples are told apart, others count as unknown. Each
    language's automaton is built by a task of its own, and the driver gets about 1 MB a
    language. A worker that predicts holds up to ``6 * alphabet * sample_letters`` bytes
    a language.
    """
    rows = df.select(F.col(lang).alias("lang"), F.col(text).cast("string").alias("text")).where("lang is not null")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    lot = F.xxhash64(F.lit("sample"), "text")
    share = sample_letters // sample_rows
    middle = F.greatest(F.lit(1), F.floor((F.char_length("text") - share) / 2).cast("int"))
    # The first filter leaves about four times the texts wanted, so few rows are shuffled.
    few = rows.join(F.broadcast(sizes), "lang").where(F.pmod(lot, F.lit(1 << 30)) * F.col("rows") < float(4 * sample_rows << 30))
    pieces = (
        few.where(F.col("text").rlike("\\p{L}"))
        .select("lang", "rows", lot.alias("lot"), F.substring("text", middle, F.lit(share)).alias("text"))
        .groupBy("lang", "rows", "lot").agg(F.any_value("text").alias("text"))
    )
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample = pieces.withColumn("turn", turn).where(F.col("turn") <= sample_rows)

    def build(table: pa.Table) -> pa.Table:
        speller = Speller()
        texts = table.sort_by("turn").column("text").to_pylist()
        points = [x for t in texts for x in [*speller.spell(t), np.array([_GAP], np.uint32)]]
        symbols = np.concatenate(points).tolist()
        return pa.table(
            {
                "lang": table.column("lang").slice(0, 1),
                "rows": table.column("rows").slice(0, 1),
                "size": [len(symbols)],
                "edges": [suffix_automaton(symbols).tobytes()],
            }
        )

    built = sample.groupBy("lang").applyInArrow(build, "lang string, rows bigint, size bigint, edges binary").collect()
    built.sort(key=lambda r: (-r["rows"], r["lang"]))
    edges = [np.frombuffer(r["edges"], np.int32).reshape(-1, 3) for r in built]
    points, uses = np.unique(np.concatenate([e[:, 1] for e in edges] or [np.zeros(0, np.int32)]), return_counts=True)
    known = np.sort(points[np.argsort(-uses, kind="stable")[: min(alphabet, 254)]])
    symbols = [np.searchsorted(known, e[:, 1]) for e in edges]
    seen = [np.isin(e[:, 1], known) for e in edges]
    edges = [np.column_stack([e[:, 0], s + 1, e[:, 2]])[k].astype(np.int32) for e, s, k in zip(edges, symbols, seen)]
    return LanguageModel([r["lang"] for r in built], edges, [r["size"] for r in built], known)
