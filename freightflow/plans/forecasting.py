"""The demand forecast job: features, training, evaluation, model storage and
the 7-day roll-forward, all distributed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators import forecast as fc
from freightflow.operators.boosting import BoostedTrees
from freightflow.session import new_workspace
from freightflow.sources import tables
from freightflow.sources.io import overwrite_parquet

log = logging.getLogger(__name__)


@dataclass
class TrainedForecast:
    demand: DataFrame
    split: DataFrame
    model: fc.DemandModel
    model_dir: str


def featured_demand(fact: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(daily demand, demand with calendar and lag features)."""
    demand = fc.daily_demand(fact, parts)
    return demand, fc.lag_features(fc.calendar_features(demand))


def train(spark: SparkSession, fact: DataFrame, parts: DataFrame, workspace: str,
          settings=None) -> TrainedForecast:
    """Build the features, write the demand and the split rows to
    ``workspace`` (so the boosting rounds read a compact table instead of
    recomputing the star schema), fit the model and save it with its layout."""
    demand, lagged = featured_demand(fact, parts)
    overwrite_parquet(demand, f"{workspace}/daily_demand")
    demand = spark.read.parquet(f"{workspace}/daily_demand")
    overwrite_parquet(fc.feature_layout(fc.part_positions(demand)), f"{workspace}/feature_layout")
    layout = spark.read.parquet(f"{workspace}/feature_layout")
    # The cutoff and the rows both come from the features, so these are stored first.
    overwrite_parquet(fc.lag_features(fc.calendar_features(demand)), f"{workspace}/features")
    overwrite_parquet(fc.time_split(spark.read.parquet(f"{workspace}/features")), f"{workspace}/split")
    split = spark.read.parquet(f"{workspace}/split")
    model = fc.train_demand_model(split, layout, settings)
    model_dir = f"{workspace}/demand_model"
    save_model(model, model_dir)
    return TrainedForecast(demand, split, model, model_dir)


def save_model(model: fc.DemandModel, model_dir: str) -> None:
    """Store the trees and their feature layout side by side, replacing any
    earlier model at the same place. The model's own layout table must lie elsewhere."""
    overwrite_parquet(model.trees.table(model.layout.sparkSession), f"{model_dir}/trees")
    overwrite_parquet(model.layout, f"{model_dir}/feature_layout")


def load_model(spark: SparkSession, model_dir: str) -> fc.DemandModel:
    trees = BoostedTrees.from_table(spark.read.parquet(f"{model_dir}/trees"), list(fc.NUMERIC_FEATURES), "part_index")
    return fc.DemandModel(trees, spark.read.parquet(f"{model_dir}/feature_layout"))


def holdout_report(trained: TrainedForecast) -> DataFrame:
    """MAE, RMSE and row count of the model on the hold-out, logged; the
    lag_1 yardstick is logged beside it."""
    scored = fc.score_holdout(trained.split, trained.model.predict)
    report = fc.evaluate_forecast(scored)
    row = report.first()
    if row is None:
        log.info("demand model: empty hold-out, evaluation skipped")
    else:
        base = fc.evaluate_forecast(fc.score_holdout(trained.split, fc.lag_1_predictor)).first()
        log.info("demand model hold-out: rows=%d mae=%.3f rmse=%.3f (lag_1 mae=%.3f)",
                 row.test_rows, row.mae, row.rmse, base.mae)
    return report


def roll_forward(spark: SparkSession, trained: TrainedForecast) -> DataFrame:
    """7 days per part; the per-part state is checkpointed after each step
    into the shared checkpoint folder, so each step scores a short plan."""
    return fc.recursive_forecast(trained.demand, trained.model.predict)


def demand_forecast_run(spark: SparkSession, fact: DataFrame, parts: DataFrame, workspace: str,
                        forecast_path: str, settings=None) -> DataFrame:
    """Train, evaluate, save the model, forecast and replace the forecast
    table at ``forecast_path``; returns the written table."""
    trained = train(spark, fact, parts, workspace, settings)
    holdout_report(trained)
    overwrite_parquet(roll_forward(spark, trained), forecast_path)
    return spark.read.parquet(forecast_path)


# The last model trained for each (application, landed-table folder), with the
# state of the files it was trained on: the published queries over one folder
# share a training run until the landed data change.
_TRAINED: dict[tuple[str, str], tuple[int, TrainedForecast]] = {}


def landed_state(spark: SparkSession, root: str) -> int | None:
    """A hash of the names, sizes and times of the files that demand comes from."""
    seen = None
    for name in (tables.SHIPMENTS, tables.SNAPSHOTS):
        # Without their content, so that no file is opened.
        files = spark.read.format("binaryFile").load(tables.table_path(root, name)).select("path", "length", "modificationTime")
        found = files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
        seen = hash((seen, found))
    return seen


def trained_for(spark: SparkSession, root: str, inputs: Callable[[], tuple[DataFrame, DataFrame]]) -> TrainedForecast:
    """The model of the tables at ``root``. ``inputs`` gives the shipment fact and the parts;
    it's called only if a model has to be trained."""
    key, state = (spark.sparkContext.applicationId, root), landed_state(spark, root)
    if _TRAINED.get(key, (None,))[0] != state:
        _TRAINED[key] = state, train(spark, *inputs(), new_workspace(spark, "demand-model"))
    return _TRAINED[key][1]
