"""Pack tokenised documents into sequences of equal length with no padding.

Documents are gathered in groups that fill a number of windows almost.
Karmarkar-Karp differencing spreads them whole over the windows: it keeps partial
partitions, each a list of window loads, and merges the two most uneven ones so
that the fullest window of one meets the emptiest of the other. The windows come
out nearly equal; while one exceeds its capacity, their number rises. The small
gaps left are filled with the documents that come next, which are cut for it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.llm.tokens import WordIds

Piece = tuple[object, int, int]  # document, first token, number of tokens


def _flat(tree: tuple) -> list[int]:
    """The items of nested pairs."""
    out, stack = [], [tree]
    while stack:
        part = stack.pop()
        if isinstance(part, tuple):
            stack += part
        else:
            out.append(part)
    return out


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over windows with near-equal sums; each window lists its items.

    A partial partition holds only the windows that have items, fullest first, as
    (load, items); it begins as one item and never grows beyond all windows.
    """
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    tie = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # The fullest windows of one meet the emptiest of the other, which may have no items yet.
        alone = windows - len(b)
        met = [(x + y, (p, q)) for (x, p), (y, q) in zip(a[alone:], reversed(b))] if len(a) > alone else []
        merged = a[:alone] + met + b[: len(b) - len(met)]
        merged.sort(key=lambda w: -w[0])
        tie += 1
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, tie, merged))
    found = [_flat(items) if isinstance(items, tuple) else [items] for _, items in heap[0][2]] if heap else []
    return found + [[] for _ in range(windows - len(found))]


def balance(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Whole pieces in windows with near-equal sums, none over its capacity: as few
    windows as hold their sum, and more for as long as one is exceeded."""
    sizes = [n for _, _, n in pieces]
    count = -(-sum(sizes) // capacity)
    while True:
        windows = difference(sizes, count)
        over = sum(max(0, sum(sizes[i] for i in w) - capacity) for w in windows)
        if not over:
            return [[pieces[i] for i in w] for w in windows if w]
        count += -(-over // capacity)


def fill_windows(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Pack pieces into as few windows as hold them; what one has over its capacity
    is cut off and fills the gaps of others."""
    count = -(-sum(n for _, _, n in pieces) // capacity)
    windows = [[pieces[i] for i in own] for own in difference([n for _, _, n in pieces], count)]
    loads = [sum(n for _, _, n in w) for w in windows]
    spare: list[Piece] = []
    for w, load in zip(windows, loads):
        while load > capacity:
            doc, start, n = w.pop()
            keep = max(0, n - (load - capacity))
            if keep:
                w.append((doc, start, keep))
            spare.append((doc, start + keep, n - keep))
            load -= n - keep
    for w, load in zip(windows, loads):
        while load < capacity and spare:
            doc, start, n = spare.pop()
            take = min(n, capacity - load)
            w.append((doc, start, take))
            if take < n:
                spare.append((doc, start + take, n - take))
            load += take
    return windows


class _Packer:
    """Packs one task's documents; holds little more than two groups of windows."""

    def __init__(self, capacity: int, group: int, first_sequence: int):
        self.capacity, self.group, self.sequence = capacity, group, first_sequence
        self.pieces: list[Piece] = []
        self.size = 0
        self.open: list[tuple[int, list[Piece]]] = []  # balanced windows, with the room left in each
        self.done: list[tuple] = []

    def _emit(self, window: list[Piece]) -> None:
        offset = 0
        for (key, ids), start, n in window:
            self.done.append((key, start, n, ids[start : start + n].tobytes(), len(ids), self.sequence, offset))
            offset += n
        self.sequence += 1

    def add(self, key: object, ids: np.ndarray) -> None:
        doc, start = (key, ids), 0
        while len(ids) - start >= self.capacity:
            self._emit([(doc, start, self.capacity)])
            start += self.capacity
        while self.open and start < len(ids):
            room, window = self.open.pop()
            take = min(room, len(ids) - start)
            window.append((doc, start, take))
            start += take
            if take < room:
                self.open.append((room - take, window))
            else:
                self._emit(window)
        if start == len(ids):
            return
        if self.size + len(ids) - start > self.group * self.capacity:
            self._close_group()
        self.pieces.append((doc, start, len(ids) - start))
        self.size += len(ids) - start

    def _close_group(self) -> None:
        for window in balance(self.pieces, self.capacity):
            room = self.capacity - sum(n for _, _, n in window)
            if room:
                self.open.append((room, window))
            else:
                self._emit(window)
        self.pieces, self.size = [], 0

    def finish(self) -> None:
        """Pack the rest; what doesn't fill a window goes into short windows whose
        lengths are powers of two."""
        pieces = self.pieces + [piece for _, window in self.open for piece in window]
        short, left = [], sum(n for _, _, n in pieces) % self.capacity
        while left:
            want = 1 << (left.bit_length() - 1)
            left -= want
            short.append([])
            while want:
                doc, start, n = pieces.pop()
                take = min(n, want)
                short[-1].append((doc, start + n - take, take))
                if take < n:
                    pieces.append((doc, start, n - take))
                want -= take
        for window in (fill_windows(pieces, self.capacity) if pieces else []) + short:
            self._emit(window)
        self.pieces, self.size, self.open = [], 0, []


def pack(
    df: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = 4096,
    end_id: int = 2,
    group: int = 64,
) -> DataFrame:
    """The documents' tokens in sequences of ``capacity``, a power of two.

    One row per piece of a document: the id column, ``start`` (tokens of the
    document before it), ``length``, ``ids`` (little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Every
    document ends with ``end_id``; null and empty texts consist of it alone.
    Other columns are left out. Repeated rows are packed independently, and an
    empty table gives an empty one.

    Each task packs its own rows, ``group`` windows at a time, so nothing is
    shuffled and memory doesn't depend on the table's size. Only the last windows
    of a task may be shorter than ``capacity``; their lengths are powers of two.
    """
    kind = df.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        packer = _Packer(capacity, group, TaskContext.get().partitionId() << 32)
        end = np.array([end_id], "<u4")
        target = None

        def flush() -> pa.RecordBatch:
            columns = list(zip(*packer.done))
            packer.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, target)], names=names)

        for batch in batches:
            target = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [doc_id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            for key, body in zip(batch.column(0), batch.column(1)):
                packer.add(key.as_py(), np.concatenate([words.encode(body.as_py() or ""), end]))
                if len(packer.done) >= 1000:
                    yield flush()
        packer.finish()
        if packer.done:
            yield flush()

    return df.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(packed, schema)
