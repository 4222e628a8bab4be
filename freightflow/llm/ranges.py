"""Cut byte ranges out of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KINDS = {"kept": pa.binary(), "n_removed": pa.int64(), "n_spans": pa.int64()}


def cut_ranges(body: bytes, starts: list[int], ends: list[int], least: int = 1) -> tuple[bytes, int, int]:
    """``body`` without the given ranges, which may overlap; the number of bytes
    removed and of the runs they form. Runs shorter than ``least`` stay."""
    steps = np.zeros(len(body) + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(steps[:-1]) > 0, [False]]).view(np.int8)))
    runs = [(a, b) for a, b in edges.reshape(-1, 2) if b - a >= least]
    bounds = [0, *(x for run in runs for x in run), len(body)]
    return b"".join(body[a:b] for a, b in zip(bounds[::2], bounds[1::2])), int(sum(b - a for a, b in runs)), len(runs)


@F.arrow_udf(T.StructType().add("kept", T.BinaryType()).add("n_removed", T.LongType()).add("n_spans", T.LongType()))
def without_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array, least: pa.Array) -> pa.Array:
    """``cut_ranges`` for a column of texts; null ranges leave the text whole."""
    found = []
    for text, a, b, n in zip(texts, starts, ends, least):
        body = text.as_py().encode()
        found.append(cut_ranges(body, a.as_py(), b.as_py(), n.as_py()) if a.is_valid else (body, 0, 0))
    columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(_KINDS.values())]
    return pa.StructArray.from_arrays(columns, fields=[pa.field(*f) for f in _KINDS.items()])
