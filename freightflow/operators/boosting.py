"""Gradient-boosted regression trees over a few numeric features and one indicator per
group (for example per part), for any number of groups.

Exactly one indicator of a row is set. So a row keeps the number of its group instead of
one value per indicator, and training grows with the rows alone. The rows are dealt into
blocks that hold all rows of some groups: the best indicator of a block is found where the
block lies, and only sums per bin of the numeric features leave a task. Each level of a
tree is one job over the cached blocks, also where several models grow side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.session import ensure_checkpoint_dir

BINS = 32
GROUPS = 256  # in a block; their numbers in it fit a byte
BLOCK_ROWS = 100_000  # of a block without groups
TASK_ROWS = 250_000  # below that, starting a task takes longer than its work
STORED = 4  # trees after which what is left to explain is stored; until then, tasks work it out
REBUILT = 20  # trees after which what is left to explain is worked out from the labels again

_TREES = "tree int, features array<int>, cuts array<double>, leaves array<double>"

#: Per level, one split per node: (feature, cut), or None. Rows above the cut go right; at
#: the indicators, which come after the numeric features, rows of other groups do.
Levels = list[list[tuple[int, float] | None]]


def places(levels: Levels, columns, groups: np.ndarray | None) -> np.ndarray:
    """The node that each row reaches below ``levels``, counted from the left."""
    at = np.zeros(len(columns[0]), np.uint8)
    for level in levels:
        right = np.zeros(len(at), bool)
        for node, split in enumerate(level):
            if split:
                feature, cut = split
                beyond = ~(columns[feature] <= cut) if feature < len(columns) else groups != cut
                right |= beyond & (at == node)
        at = 2 * at + right
    return at


def gains(sums, rows, total: float, count: int) -> np.ndarray:
    """By how much each split lowers the squared error; ``sums`` and ``rows`` are those of
    its left side."""
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = sums**2 / rows + (total - sums) ** 2 / (count - rows) - total**2 / max(count, 1)
    return np.where((rows > 0) & (rows < count), gain, 0.0)


@dataclass
class Block:
    first: int  # number of its first group
    codes: np.ndarray  # the bin of each numeric feature, one row per feature
    groups: np.ndarray | None  # counted from the first
    left: np.ndarray  # what the trees so far leave to explain

    def places(self, levels: Levels) -> np.ndarray:
        here = [[s and (s[0], s[1] - self.first * (s[0] == len(self.codes))) for s in level] for level in levels]
        return places(here, self.codes, self.groups)

    def after(self, trees: list[tuple[Levels, np.ndarray]]) -> Block:
        left = self.left.copy()
        for levels, leaves in trees:
            left -= leaves.take(self.places(levels))
        return Block(self.first, self.codes, self.groups, left)


#: Sums and row counts per node, numeric feature and bin, and the best indicator per node as
#: (gain, group, sum, rows).
Sums = tuple[np.ndarray, list[tuple[float, int, float, int]]]


def _block_sums(block: Block, levels: Levels, nodes: list[tuple[float, int]]) -> Sums:
    at = block.places(levels).astype(np.int64)

    def per_node(codes: np.ndarray, width: int) -> np.ndarray:
        key = at * width + codes
        size = len(nodes) * width
        return np.stack([np.bincount(key, block.left, size), np.bincount(key, minlength=size)]).reshape(2, len(nodes), width)

    best = [(0.0, 0, 0.0, 0)] * len(nodes)
    if block.groups is not None:
        sums, rows = per_node(block.groups, GROUPS)
        for node, whole in enumerate(nodes):
            gain = gains(sums[node], rows[node], *whole)
            k = int(gain.argmax())
            if gain[k] > 0:
                best[node] = (float(gain[k]), block.first + k, float(sums[node, k]), int(rows[node, k]))
    return np.stack([per_node(codes, BINS) for codes in block.codes], 2), best


def _together(a: Sums, b: Sums) -> Sums:
    return a[0] + b[0], [max(pair, key=lambda best: best[0]) for pair in zip(a[1], b[1])]


def _level_sums(blocks: Iterator[tuple[int, Block]], levels: list[Levels], nodes: list[list[tuple[float, int]]]) -> Iterator[tuple[int, Sums]]:
    """The sums of each model that has blocks here."""
    found = {}
    for model, block in blocks:
        sums = _block_sums(block, levels[model], nodes[model])
        found[model] = _together(found[model], sums) if model in found else sums
    yield from found.items()


def _split(found: Sums, nodes: list[tuple[float, int]]) -> tuple[list[tuple[int, int] | None], list[tuple[float, int]]]:
    """The best split of each node, and the (sum, rows) of the nodes below."""
    (sums, rows), best = found[0].cumsum(-1), found[1]
    splits, below = [], []
    for node, (total, count) in enumerate(nodes):
        gain = gains(sums[node], rows[node], total, count)
        feature, cut = np.unravel_index(gain.argmax(), gain.shape)
        most, group, *side = best[node]
        split = (int(feature), int(cut))
        if most > gain[split]:
            split = (len(gain), group)
        else:
            most, side = gain[split], (float(sums[node][split]), int(rows[node][split]))
        if most <= 0:
            split, side = None, (total, count)
        splits.append(split)
        below += [tuple(side), (total - side[0], count - side[1])]
    return splits, below


def _grow(blocks: RDD, wholes: list[tuple[float, int]], depth: int) -> list[tuple[Levels, list[tuple[float, int]]]]:
    """One tree per model, level by level: its splits and the (sum, rows) of its leaves."""
    levels, nodes = [[] for _ in wholes], [[whole] for whole in wholes]
    for _ in range(depth):
        parts = blocks.mapPartitions(lambda b, levels=levels, nodes=nodes: _level_sums(b, levels, nodes)).collect()
        level = [_split(reduce(_together, [sums for at, sums in parts if at == model]), nodes[model]) for model in range(len(wholes))]
        levels = [[*above, splits] for above, (splits, _) in zip(levels, level)]
        nodes = [below for _, below in level]
    return list(zip(levels, nodes))


def _blocks(rows: DataFrame, numeric: list[str], label: str, group: str | None, cuts: list[np.ndarray], mean: float, count: int) -> RDD:
    """The rows as blocks, spread over the tasks."""
    number = F.floor(F.col(group) / GROUPS) if group else F.pmod(F.xxhash64(*numeric, label), F.lit(count // BLOCK_ROWS + 1))
    values = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(numeric)]
    wanted = rows.select(number.cast("bigint").alias("block"), *values, F.col(label).cast("double").alias("y"), (F.col(group) if group else F.lit(0)).cast("bigint").alias("member"))

    def pack(table: pa.Table) -> pa.Table:
        # In a fixed order, so that sums and with them the trees come out the same again.
        table = table.sort_by([(c, "ascending") for c in table.column_names])
        codes = np.stack([np.searchsorted(cut, table[f"x{i}"].to_numpy()) for i, cut in enumerate(cuts)]).astype(np.uint8)
        block = table["block"][0].as_py()
        members = (table["member"].to_numpy() - block * GROUPS).astype(np.uint8) if group else np.empty(0, np.uint8)
        body = [codes.tobytes(), members.tobytes(), (table["y"].to_numpy() - mean).tobytes()]
        return pa.table({"block": [block], **{c: pa.array([b], pa.binary()) for c, b in zip(("codes", "members", "y"), body)}})

    def unpack(row) -> Block:
        codes = np.frombuffer(row.codes, np.uint8).reshape(len(numeric), -1)
        return Block(row.block * GROUPS if group else 0, codes, np.frombuffer(row.members, np.uint8) if group else None, np.frombuffer(row.y))

    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, count // TASK_ROWS + 1)
    packed = wanted.groupBy("block").applyInArrow(pack, "block bigint, codes binary, members binary, y binary")
    ensure_checkpoint_dir(rows.sparkSession)
    return packed.repartition(tasks).checkpoint().rdd.map(unpack)


@dataclass
class BoostedTrees:
    """The fitted trees; the first is a single leaf, the mean label."""

    numeric: list[str]
    group: str | None
    trees: list[tuple[Levels, np.ndarray]]

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus ``prediction``."""
        trees, grouped = self.trees, self.group is not None

        def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for batch in batches:
                columns = [c.to_numpy(float) for c in batch]
                groups = columns.pop() if grouped else None
                yield pd.Series(sum(leaves[places(levels, columns, groups)] for levels, leaves in trees))

        score.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]], "return": Iterator[pd.Series]}
        inputs = [F.col(c).cast("double") for c in [*self.numeric, *([self.group] if grouped else [])]]
        return rows.withColumn("prediction", F.pandas_udf(score, "double")(*inputs))

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per tree, its nodes from the top and from the left; nodes without a
        split have feature -1."""
        rows = []
        for k, (levels, leaves) in enumerate(self.trees):
            splits = [s or (-1, 0.0) for level in levels for s in level]
            rows.append((k, [s[0] for s in splits], [float(s[1]) for s in splits], leaves.tolist()))
        return spark.createDataFrame(rows, _TREES).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame, numeric: list[str], group: str | None) -> BoostedTrees:
        trees = []
        for row in table.orderBy("tree").collect():
            splits = [(f, c) if f >= 0 else None for f, c in zip(row.features, row.cuts)]
            depth = len(row.leaves).bit_length() - 1
            trees.append(([splits[2**d - 1 : 2 ** (d + 1) - 1] for d in range(depth)], np.array(row.leaves)))
        return cls(numeric, group, trees)


@dataclass
class Sample:
    """What one model learns from."""

    cuts: list[np.ndarray]
    mean: float
    count: int
    blocks: RDD


def _sample(rows: DataFrame, numeric: list[str], label: str, group: str | None) -> Sample:
    shares = F.array(*[F.lit(k / BINS) for k in range(1, BINS)])
    quantiles = [F.percentile_approx(F.col(c).cast("double"), shares, 10000).alias(f"q{i}") for i, c in enumerate(numeric)]
    count, mean, *found = rows.agg(F.count(label), F.avg(F.col(label).cast("double")), *quantiles).first()
    if not count:
        raise ValueError("no rows to learn from")
    cuts = [np.unique(np.array(q or [], float)) for q in found]
    return Sample(cuts, mean, count, _blocks(rows.where(F.col(label).isNotNull()), numeric, label, group, cuts, mean, count))


def _after(blocks: RDD, trees: list[list[tuple[Levels, np.ndarray]]]) -> RDD:
    """The blocks after more trees, each given as one per model."""
    return blocks.map(lambda b: (b[0], b[1].after([tree[b[0]] for tree in trees])))


def fit_side_by_side(samples: list[DataFrame], numeric, label: str, group: str | None = None, maxIter: int = 100, maxDepth: int = 3,
                     stepSize: float = 0.1, lossType: str = "squared", seed: int | None = None) -> list[BoostedTrees]:
    """One model per table of rows, as ``fit_trees`` learns it. A level of all models is one
    job, so several take hardly more jobs than one."""
    if lossType != "squared" or not 1 <= maxDepth <= 7:
        raise ValueError("only squared loss and depths of 1 to 7 are supported")
    numeric, spark = list(numeric), samples[0].sparkSession
    with ThreadPoolExecutor(8) as pool:
        found = list(pool.map(inheritable_thread_target(spark)(lambda rows: _sample(rows, numeric, label, group)), samples))
    context = spark.sparkContext
    tasks = min(context.defaultParallelism, sum(s.count for s in found) // TASK_ROWS + 1)
    named = [s.blocks.map(lambda block, model=model: (model, block)) for model, s in enumerate(found)]
    start = (context.union(named).coalesce(tasks) if len(named) > 1 else named[0]).persist(StorageLevel.MEMORY_AND_DISK)
    models = [BoostedTrees(numeric, group, [([], np.array([s.mean]))]) for s in found]
    totals = [0.0] * len(found)
    grown, since = [], []
    before = stored = start
    for _ in range(maxIter):
        trees = []
        for model, (levels, leaves) in enumerate(_grow(_after(stored, since) if since else stored, list(zip(totals, (s.count for s in found))), maxDepth)):
            values = np.array([stepSize * s / n if n else 0.0 for s, n in leaves])
            totals[model] = sum(s - v * n for (s, n), v in zip(leaves, values))
            trees.append((levels, values))
            # The cut of bin b is the b-th; the last bin has none, and no split ends there.
            cuts = found[model].cuts
            real = [[s and (s[0], float(cuts[s[0]][s[1]]) if s[0] < len(numeric) else s[1]) for s in level] for level in levels]
            models[model].trees.append((real, values))
        grown.append(trees)
        since.append(trees)
        if len(since) == STORED:
            source, new = (start, list(grown)) if len(grown) % REBUILT == 0 else (stored, since)
            if before not in (start, stored):
                before.unpersist()
            before, stored, since = stored, _after(source, new).persist(StorageLevel.MEMORY_AND_DISK), []
    for blocks in (before, stored, start):
        blocks.unpersist()
    return models


def fit_trees(rows: DataFrame, numeric, label: str, group: str | None = None, **settings) -> BoostedTrees:
    """Learn ``label`` from the ``numeric`` columns and, if named, one indicator per value
    of ``group`` (whole numbers from 0). ``rows`` should be a stored table.

    The settings are maxIter, maxDepth, stepSize, lossType and seed, as MLlib names them.
    Every tree sees every row, so nothing is drawn at random and any ``seed`` gives the same
    trees. Cuts lie at the 32-quantiles of a feature."""
    return fit_side_by_side([rows], numeric, label, group, **settings)[0]
