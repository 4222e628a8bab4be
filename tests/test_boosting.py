"""Boosted trees with one indicator per group, against plain ones over a column per group."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from freightflow.operators import forecast as fc
from freightflow.operators import boosting
from freightflow.operators.boosting import BoostedTrees, fit_trees


def plain_boosting(columns, y, trees, depth, step):
    """Predictions of boosted trees that try every cut of every column."""
    found = np.full(len(y), y.mean())
    for _ in range(trees):
        left, nodes = y - found, [np.ones(len(y), bool)]
        for _ in range(depth):
            below = []
            for rows in nodes:
                best, side = 0.0, None
                for column in columns:
                    for cut in np.unique(column[rows])[:-1]:
                        a, b = rows & (column <= cut), rows & (column > cut)
                        gain = left[a].sum() ** 2 / a.sum() + left[b].sum() ** 2 / b.sum() - left[rows].sum() ** 2 / rows.sum()
                        if gain > best + 1e-9:
                            best, side = gain, (a, b)
                below += side or (rows,)
            nodes = below
        for rows in nodes:
            found[rows] += step * left[rows].mean()
    return found


def test_trees_equal_those_over_one_column_per_group(spark):
    rng = np.random.default_rng(7)
    group = np.repeat(np.arange(0, 900, 60), 12)  # over several blocks
    x, z = rng.integers(0, 9, len(group)), rng.integers(0, 5, len(group))
    y = 3.0 * x + 40 * (group == 540) - 25 * (group == 120) + rng.normal(size=len(group))
    rows = spark.createDataFrame([tuple(map(float, r)) for r in zip(group, x, z, y)], "part double, x double, z double, y double")
    rows = rows.withColumn("part", F.col("part").cast("int"))
    model = fit_trees(rows, ["x", "z"], "y", "part", maxIter=25, maxDepth=3, stepSize=0.3)
    again = BoostedTrees.from_table(model.table(spark), ["x", "z"], "part")
    expected = plain_boosting([x, z, *[(group == g).astype(int) for g in np.unique(group)]], y, 25, 3, 0.3)
    for trees in (model, again):
        got = {r.y: r.prediction for r in trees.predict(rows).collect()}
        assert np.allclose([got[v] for v in y], expected)


def test_model_learns_from_a_catalog_of_many_parts(spark):
    # Rows as wide as this catalog would take 32 GB.
    parts, first = 40_000, dt.date(2024, 1, 1)
    rows = spark.range(parts * 5).select(
        F.date_add(F.lit(first), (F.col("id") % 5).cast("int")).alias("order_date"), F.format_string("part %06d", F.floor(F.col("id") / 5)).alias("part_name"),
        (F.col("id") % 97).alias("total_quantity"), *[(F.col("id") % 97).cast("double").alias(f) for f in fc.NUMERIC_FEATURES], F.lit("train").alias("split"))
    layout = fc.feature_layout(fc.part_positions(rows)).cache()
    model = fc.train_demand_model(rows, layout, dict(fc.GBT_SETTINGS, maxIter=20))
    error = model.predict(rows).agg(F.avg(F.abs(F.col("prediction") - F.col("total_quantity")))).first()[0]
    assert error < 5


def test_small_blocks_share_a_task(spark):
    # Every level of every tree starts all tasks, so their number sets the time.
    rows = spark.range(220_000).select((F.col("id") % 9).cast("double").alias("x"), F.pmod(F.xxhash64("id"), F.lit(20)).cast("double").alias("y"))
    blocks = boosting._blocks(rows, ["x"], "y", None, [np.arange(8.0)], 0.0, 220_000)
    assert blocks.getNumPartitions() == 1
    assert sum(len(b.left) for b in blocks.collect()) == 220_000


def test_models_side_by_side_equal_separate_ones_in_as_many_jobs(spark):
    rows = spark.range(400).select(
        (F.col("id") % 11).cast("double").alias("x"), F.pmod(F.xxhash64("id"), F.lit(5)).cast("double").alias("z"), (F.col("id") % 70).cast("int").alias("part"))
    rows = rows.withColumn("y", F.col("x") * F.col("z") + 9 * (F.col("part") == 33).cast("int")).cache()
    samples = [rows.where(F.col("x") <= most) for most in (4, 7, 10)]
    settings = dict(maxIter=12, maxDepth=2, stepSize=0.4)
    context, jobs = spark.sparkContext, {}
    for count in (1, 3):
        context.setJobGroup(f"{count} models", "")
        models = boosting.fit_side_by_side(samples[:count], ["x", "z"], "y", "part", **settings)
        jobs[count] = len(context.statusTracker().getJobIdsForGroup(f"{count} models"))
    context.setJobGroup("others", "")
    for model, sample in zip(models, samples):
        assert model.table(spark).collect() == fit_trees(sample, ["x", "z"], "y", "part", **settings).table(spark).collect()
    assert jobs[1] >= 24 and jobs[3] - jobs[1] < 24  # twelve trees of two levels more would be 24 jobs a model
