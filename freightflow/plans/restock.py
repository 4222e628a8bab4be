"""Parts whose stock won't last the week that the forecast expects, and a replay of
past weeks that shows how far to trust the forecast.

Both use the demand model whose input has six features for any number of parts.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightflow.operators import forecast as fc
from freightflow.session import ensure_checkpoint_dir
from freightflow.sources.io import overwrite_parquet

log = logging.getLogger(__name__)

#: All trees grow together, one level of all of them a pass over the rows, so a forest
#: needs a tenth of the passes of boosting.
FOREST = dict(numTrees=40, maxDepth=6, minInstancesPerNode=5, subsamplingRate=0.7, seed=42)

Predictor = Callable[[DataFrame], DataFrame]


def part_stock(snapshots: DataFrame) -> DataFrame:
    """(part_name, stock_units): units in all warehouses on the latest snapshot date.
    Repeated rows count once and unknown stock is left out."""
    latest = snapshots.agg(F.max("snapshot_date")).scalar()
    today = snapshots.where(F.col("snapshot_date") == latest).distinct()
    return today.groupBy("part_name").agg(F.sum("warehouse_inventory").alias("stock_units"))


def restock_alerts(forecast: DataFrame, stock: DataFrame) -> DataFrame:
    """Every part of the forecast with its expected demand, its stock, and whether the
    demand exceeds it (null where the stock isn't known)."""
    expected = forecast.groupBy("part_name").agg(F.sum("predicted_quantity").alias("next_7_day_total"))
    return expected.join(stock, "part_name", "left").select(
        "part_name", "stock_units", "next_7_day_total", (F.col("next_7_day_total") > F.col("stock_units")).alias("runs_short")
    )


def short_lags(demand: DataFrame) -> DataFrame:
    """Calendar and lag features of every row with an earlier one. Where there are fewer
    than seven, the oldest and the mean of all stand in, as in the roll-forward; so a
    model learns from parts with few orders, too, which are most of a catalog."""
    along = Window.partitionBy("part_name").orderBy("order_date")
    prior = along.rowsBetween(-fc.WINDOW_ROWS, -1)
    q = F.col("total_quantity")
    lags = {"lag_1": F.lag(q).over(along), "lag_7": F.first(q).over(prior), "rolling_mean_7": F.avg(q).over(prior)}
    return fc.calendar_features(demand).withColumns(lags).where("lag_1 is not null")


def _stored(df: DataFrame, path: str) -> DataFrame:
    overwrite_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def _learn(rows: DataFrame, cutoff: dt.date, **trees) -> Predictor:
    """The model learned from the rows up to ``cutoff``; without any, the mean of a
    part's last rows."""
    known = rows.where(F.col("order_date") <= F.lit(cutoff)).withColumn("split", F.lit("train"))
    return fc.rolling_mean_predictor if known.isEmpty() else fc.train_part_mean_model(known, **trees)


def restock_run(demand: DataFrame, snapshots: DataFrame, work: str) -> DataFrame:
    """Learn from the demand series, forecast seven days for every part and compare them
    with the stock.

    The hold-out errors of the model and of repeating the previous total are logged and
    stored in ``work/holdout``. A model that does worse than that isn't used: the last
    total is repeated then, which happens with a handful of hold-out rows.
    """
    demand = _stored(demand, f"{work}/daily_demand")
    split = _stored(fc.time_split(fc.lag_features(fc.calendar_features(demand))), f"{work}/split")
    cutoff = split.where("split = 'train'").agg(F.max("order_date")).first()[0] or dt.date.max
    model = _learn(_stored(short_lags(demand), f"{work}/lagged"), cutoff, regressor=RandomForestRegressor(**FOREST))
    predictors = {"model": model, "lag_1": fc.lag_1_predictor}
    errors = [fc.evaluate_forecast(fc.score_holdout(split, p)).select(F.lit(name).alias("predictor"), "*") for name, p in predictors.items()]
    overwrite_parquet(errors[0].union(errors[1]).coalesce(1), f"{work}/holdout")
    found = {r.predictor: r for r in demand.sparkSession.read.parquet(f"{work}/holdout").collect()}
    for r in found.values():
        log.info("restock forecast hold-out: %s rows=%d mae=%.3f rmse=%.3f", *r)
    best = min(found, key=lambda name: (found[name].mae, name != "model"), default="model")
    return restock_alerts(fc.recursive_forecast(demand, predictors[best]), part_stock(snapshots))


def replay_week(demand: DataFrame, predict: Predictor, cutoff: dt.date, horizon: int = fc.HORIZON) -> DataFrame:
    """The rows of the ``horizon`` days after ``cutoff``, predicted in date order from the
    rows up to it: (cutoff_date, step, total_quantity, prediction, last_value). Each
    prediction takes the place of the total in the next one's lags. Parts without an
    earlier row are left out."""
    ensure_checkpoint_dir(demand.sparkSession)
    ahead = demand.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.date_add(F.lit(cutoff), horizon)))
    # At most one row per part and day.
    weeks = ahead.groupBy("part_name").agg(F.sort_array(F.collect_list(F.struct("order_date", "total_quantity"))).alias("week"))
    state = fc.last_values(demand.where(F.col("order_date") <= F.lit(cutoff))).join(weeks, "part_name")
    state = state.select("part_name", "week", "history", F.element_at("history", -1).alias("last_value"), F.array().cast("array<double>").alias("found"))
    for step in range(horizon):
        scored = predict(fc.step_features(state, F.get("week", F.lit(step))["order_date"]))
        state = scored.select("part_name", "week", fc.next_history().alias("history"), "last_value", F.concat("found", F.array("prediction")).alias("found")).checkpoint()
    rows = state.select(F.posexplode("week").alias("at", "row"), "found", "last_value")
    return rows.select(
        F.lit(cutoff).alias("cutoff_date"), (F.col("at") + 1).alias("step"), "row.total_quantity", F.get("found", F.col("at")).alias("prediction"), "last_value"
    )


def backtest(demand: DataFrame, work: str, weeks: int = 8, settings=None, side_by_side: int = 8) -> DataFrame:
    """Replay the last ``weeks`` weeks, each with a new model that learns from the rows up
    to its cutoff: per cutoff and step the mean absolute error of the model and of
    repeating the last known total.

    All models train in the same jobs. Then ``side_by_side`` weeks are replayed at a time,
    and each week's rows are written to ``work`` when they are done.
    """
    demand = _stored(demand, f"{work}/daily_demand")
    lagged = _stored(short_lags(demand), f"{work}/lagged")
    spark = demand.sparkSession
    latest = demand.agg(F.max("order_date")).first()[0]
    cutoffs = [latest - dt.timedelta(days=fc.HORIZON * k) for k in range(1, weeks + 1)] if latest else []
    first = lagged.agg(F.min("order_date")).first()[0] or dt.date.max
    learned = [c for c in cutoffs if c >= first]
    models = dict(zip(learned, fc.train_part_mean_models(lagged, learned, settings))) if learned else {}

    def replay(cutoff: dt.date) -> None:
        predict = models.get(cutoff, fc.rolling_mean_predictor)
        overwrite_parquet(replay_week(demand, predict, cutoff), f"{work}/weeks/cutoff={cutoff}")

    with ThreadPoolExecutor(side_by_side) as pool:
        list(pool.map(inheritable_thread_target(spark)(replay), cutoffs))
    schema = "cutoff_date date, step int, total_quantity bigint, prediction double, last_value double"
    rows = spark.read.schema(schema).parquet(*[f"{work}/weeks/cutoff={c}" for c in cutoffs]) if cutoffs else spark.createDataFrame([], schema)
    miss = lambda value: F.avg(F.abs(F.col(value) - F.col("total_quantity")))
    return rows.groupBy("cutoff_date", "step").agg(
        F.count(F.lit(1)).alias("test_rows"), miss("prediction").alias("model_mae"), miss("last_value").alias("last_value_mae")
    )
