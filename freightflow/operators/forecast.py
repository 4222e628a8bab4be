"""Daily part demand forecasting on Spark SQL.

The demand series has one row per part and order date with orders. Features
are the weekday and day of month, the previous day's total (``lag_1``), the
total seven rows back (``lag_7``) and the mean of the seven previous rows,
all counted in rows of the series (gaps are not filled). One global
gradient-boosted regressor learns over all parts, with one indicator per part.

The roll-forward keeps one row per part holding its last date and its last
seven values; each of the seven steps derives the features from that array,
scores every part at once with the model and slides the array. The driver
loops over steps, never over parts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightflow.operators.boosting import BoostedTrees, fit_side_by_side, fit_trees
from freightflow.session import ensure_checkpoint_dir

NUMERIC_FEATURES = ("day_of_week", "day_of_month", "lag_1", "lag_7", "rolling_mean_7")
HORIZON = 7
WINDOW_ROWS = 7

# Gradient boosting settings: 100 trees of depth 3, learning rate 0.1,
# squared-error loss, seed 42.
GBT_SETTINGS = dict(maxIter=100, maxDepth=3, stepSize=0.1, lossType="squared", seed=42)


def daily_demand(fact: DataFrame, parts: DataFrame) -> DataFrame:
    """Total quantity per order date and part name, over all statuses. The
    fact is summed by (date, part key) first, so only partial sums reach the
    join with the part dimension."""
    per_key = (
        fact.where(F.col("part_key").isNotNull())
        .groupBy(F.col("order_date_key").alias("order_date"), "part_key")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    )
    return per_key.join(parts.select("part_key", "part_name"), "part_key").select(
        "order_date", "part_name", "total_quantity"
    )


def calendar_features(demand: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Adds day_of_week (Monday 0 .. Sunday 6) and day_of_month."""
    return demand.withColumns(
        {
            "day_of_week": F.weekday(date_col).cast("int"),
            "day_of_month": F.dayofmonth(date_col).cast("int"),
        }
    )


def lag_features(featured: DataFrame) -> DataFrame:
    """Adds lag_1, lag_7 and rolling_mean_7 per part, in rows of the series.

    The window is per part and ordered by date, so it holds one row per day
    that part had orders: bounded by the calendar, not by the shipment volume.
    """
    w = Window.partitionBy("part_name").orderBy("order_date")
    prior = w.rowsBetween(-WINDOW_ROWS, -1)
    q = F.col("total_quantity")
    return featured.withColumns(
        {
            "lag_1": F.lag(q, 1).over(w),
            "lag_7": F.lag(q, WINDOW_ROWS).over(w),
            "rolling_mean_7": F.when(
                F.count(q).over(prior) == WINDOW_ROWS, F.avg(q).over(prior)
            ),
        }
    )


def part_positions(demand: DataFrame) -> DataFrame:
    """(part_name, part_index): the 0-based rank of every name of the series in
    ascending order, before any row is dropped.

    The distinct names are sorted by range, and each partition counts on from
    the ones before it, so no task and no driver holds all names."""
    ensure_checkpoint_dir(demand.sparkSession)
    lined = (
        demand.select("part_name")
        .distinct()
        .repartitionByRange("part_name")
        .sortWithinPartitions("part_name")
        .select("part_name", F.monotonically_increasing_id().alias("at"))
        .checkpoint()
    )
    # The upper bits of the id are the partition, the lower 33 the row in it.
    placed = lined.select("part_name", F.shiftright("at", 33).alias("range"), F.col("at").bitwiseAND((1 << 33) - 1).alias("row"))
    ranges = placed.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    # One row per partition, so small enough to broadcast at any size.
    return placed.join(F.broadcast(ranges.select("range", before.alias("before"))), "range").select(
        "part_name", (F.col("before") + F.col("row")).cast("int").alias("part_index")
    )


def encode_parts(demand: DataFrame, positions: DataFrame) -> DataFrame:
    """(order_date, part_name, part_index) for every demand row."""
    return demand.join(positions, "part_name").select("order_date", "part_name", "part_index")


def feature_layout(positions: DataFrame) -> DataFrame:
    """(feature_position, feature) of the model input: the numeric features, then
    one indicator 'part_<name>' per part at 5 + part index."""
    numeric = positions.sparkSession.createDataFrame(list(enumerate(NUMERIC_FEATURES)), "feature_position int, feature string")
    return numeric.union(
        positions.select(F.col("part_index") + len(NUMERIC_FEATURES), F.concat(F.lit("part_"), "part_name"))
    )


def time_split(lagged: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Rows with every feature known, labelled 'train' up to the cutoff
    (latest remaining date minus ``horizon`` days) and 'test' after it. The
    cutoff is a scalar subquery evaluated once."""
    complete = lagged.dropna(subset=list(NUMERIC_FEATURES))
    cutoff = complete.agg(F.date_sub(F.max("order_date"), horizon)).scalar()
    return complete.withColumn(
        "split", F.when(F.col("order_date") <= cutoff, F.lit("train")).otherwise(F.lit("test"))
    )


@dataclass
class DemandModel:
    """The fitted trees and the stored layout of their input, which holds the
    position of every part."""

    trees: BoostedTrees
    layout: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus ``prediction``; rows need part_name and the numeric
        features. A part that the model doesn't know is an error."""
        return self.trees.predict(with_positions(rows, self.layout)).select(*rows.columns, "prediction")


def with_positions(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """``rows`` plus the ``part_index`` that ``layout`` gives their part."""
    first = len(NUMERIC_FEATURES)
    known = layout.where(F.col("feature_position") >= first).select(
        F.expr("substring(feature, 6)").alias("part_name"), (F.col("feature_position") - first).alias("_position")
    )
    unknown = F.raise_error(F.concat(F.lit("no indicator for part "), F.coalesce("part_name", F.lit("NULL"))))
    return rows.join(known, "part_name", "left").withColumn("part_index", F.coalesce("_position", unknown.cast("int"))).drop("_position")


def train_demand_model(split: DataFrame, layout: DataFrame, settings=None) -> DemandModel:
    """Fit the global regressor on the 'train' rows (target total_quantity).
    ``layout`` should be a stored table, as every prediction reads it."""
    train = with_positions(split.where(F.col("split") == "train"), layout)
    return DemandModel(fit_trees(train, NUMERIC_FEATURES, "total_quantity", "part_index", **(settings or GBT_SETTINGS)), layout)


PART_MEAN_FEATURES = (*NUMERIC_FEATURES, "part_mean")


def _filled(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part_mean", F.coalesce("part_mean", "rolling_mean_7"))


def _with_earlier_mean(train: DataFrame) -> DataFrame:
    earlier = Window.partitionBy("part_name").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    return _filled(train.withColumn("part_mean", F.avg("total_quantity").over(earlier)))


def _part_mean_predictor(means: DataFrame, score: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    def predict(rows: DataFrame) -> DataFrame:
        scored = score(_filled(rows.join(means, "part_name", "left")))
        return scored.select(*rows.columns, F.col("prediction").cast("double"))

    return predict


def train_part_mean_model(split: DataFrame, settings=None, regressor=None) -> Callable[[DataFrame], DataFrame]:
    """Fit a regressor whose input has six features however many parts there are,
    for catalogs too large for one indicator per part; returns its predictor.

    The part's mean demand takes the place of the indicators. A training row gets
    the mean of the part's earlier training rows, so its own target can't leak into
    it; later rows get the mean of all of them. Where there are none,
    ``rolling_mean_7`` stands in. ``split`` should be a stored table, as every
    prediction reads the means from it. ``regressor`` is an MLlib tree regressor; by
    default it's gradient boosting with ``settings``."""
    train = split.where(F.col("split") == "train")
    means = train.groupBy("part_name").agg(F.avg("total_quantity").alias("part_mean"))
    known = _with_earlier_mean(train)
    if regressor is None:
        score = fit_trees(known, PART_MEAN_FEATURES, "total_quantity", **(settings or GBT_SETTINGS)).predict
    else:
        assembler = VectorAssembler(inputCols=list(PART_MEAN_FEATURES), outputCol="features", handleInvalid="keep")
        trees = regressor.copy().setFeaturesCol("features").setLabelCol("total_quantity")
        fitted = trees.fit(assembler.transform(known).select("features", F.col("total_quantity").cast("double")))

        def score(rows: DataFrame) -> DataFrame:
            return fitted.transform(assembler.transform(rows))

    return _part_mean_predictor(means, score)


def train_part_mean_models(rows: DataFrame, cutoffs: list[dt.date], settings=None) -> list[Callable[[DataFrame], DataFrame]]:
    """One model per cutoff as ``train_part_mean_model`` fits it, each learned only from the
    ``rows`` dated up to its cutoff, of which there must be some. The models grow side by side."""
    ensure_checkpoint_dir(rows.sparkSession)
    # The mean of a part's earlier rows is the same for every later cutoff.
    known = _with_earlier_mean(rows.where(F.col("order_date") <= F.lit(max(cutoffs)))).checkpoint()
    upto = [F.avg(F.when(F.col("order_date") <= F.lit(c), F.col("total_quantity"))).alias(f"mean_{k}") for k, c in enumerate(cutoffs)]
    means = known.groupBy("part_name").agg(*upto).checkpoint()
    models = fit_side_by_side([known.where(F.col("order_date") <= F.lit(c)) for c in cutoffs], PART_MEAN_FEATURES, "total_quantity", **(settings or GBT_SETTINGS))
    return [_part_mean_predictor(means.select("part_name", F.col(f"mean_{k}").alias("part_mean")), m.predict) for k, m in enumerate(models)]


def score_holdout(split: DataFrame, predictor: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The 'test' rows with the prediction, one step ahead from true lags."""
    test = split.where(F.col("split") == "test")
    return predictor(test).select("order_date", "part_name", "total_quantity", "prediction")


def evaluate_forecast(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """One row: test_rows, MAE and RMSE; no row when there is nothing scored."""
    err = F.col(prediction) - F.col("total_quantity").cast("double")
    return (
        scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
        )
        .where(F.col("test_rows") > 0)
    )


def last_values(demand: DataFrame, keep: int = WINDOW_ROWS) -> DataFrame:
    """Per part: its last order date and its last ``keep`` totals in date
    order. A per-part top-k (Spark plans it as a group limit), so each part
    contributes at most ``keep`` rows to the collection."""
    w = Window.partitionBy("part_name").orderBy(F.desc("order_date"))
    recent = demand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= keep)
    return recent.groupBy("part_name").agg(
        F.max("order_date").alias("last_date"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("order_date", "total_quantity"))),
            lambda s: s["total_quantity"].cast("double"),
        ).alias("history"),
    )


def step_features(state: DataFrame, day: Column) -> DataFrame:
    """The features of each part on ``day``, from the last totals in ``history``. With
    fewer than seven of them, the oldest and the mean of all stand in."""
    h = F.col("history")
    n = F.size(h)
    window = F.slice(h, F.greatest(n - (WINDOW_ROWS - 1), F.lit(1)), WINDOW_ROWS)
    return state.withColumns(
        {
            "order_date": day,
            "day_of_week": F.weekday(day).cast("int"),
            "day_of_month": F.dayofmonth(day).cast("int"),
            "lag_1": F.element_at(h, -1),
            "lag_7": F.when(n >= WINDOW_ROWS, F.element_at(h, -WINDOW_ROWS)).otherwise(
                F.element_at(h, 1)
            ),
            "rolling_mean_7": F.aggregate(window, F.lit(0.0), lambda a, x: a + x) / F.size(window),
        }
    )


def next_history() -> Column:
    """``history`` moved on by one row, the ``prediction``."""
    h = F.concat(F.col("history"), F.array(F.col("prediction")))
    return F.slice(h, F.greatest(F.size(h) - (WINDOW_ROWS - 1), F.lit(1)), WINDOW_ROWS)


def recursive_forecast(demand: DataFrame, predictor: Callable[[DataFrame], DataFrame],
                       horizon: int = HORIZON, cut_lineage: Callable | None = None) -> DataFrame:
    """``horizon`` days per part from the part's own last date, each step's
    prediction fed into the next step's lags. ``predictor`` adds a
    ``prediction`` column to rows with part_name and the numeric features.
    Predictions are neither clipped nor rounded; every part gets exactly
    ``horizon`` rows.

    Each step reads the previous step's history several times, so left as
    one plan the expressions would nest exponentially. ``cut_lineage`` is
    applied to the per-part state after every step; the default is a reliable
    ``checkpoint`` into the session's checkpoint folder (one row per part)."""
    if cut_lineage is None:
        ensure_checkpoint_dir(demand.sparkSession)

        def cut_lineage(d):
            return d.checkpoint(eager=True)

    state = last_values(demand).withColumn(
        "forecast", F.array().cast("array<struct<order_date:date,predicted_quantity:double>>")
    )
    for step in range(1, horizon + 1):
        scored = predictor(step_features(state, F.date_add("last_date", step)))
        state = scored.select(
            "part_name",
            "last_date",
            next_history().alias("history"),
            F.concat(
                "forecast",
                F.array(F.struct("order_date", F.col("prediction").alias("predicted_quantity"))),
            ).alias("forecast"),
        )
        state = cut_lineage(state)
    return state.select("part_name", F.explode("forecast").alias("f")).select(
        "f.order_date", "part_name", "f.predicted_quantity"
    )


def rolling_mean_predictor(rows: DataFrame) -> DataFrame:
    """Naive forecast: predict the step's rolling_mean_7."""
    return rows.withColumn("prediction", F.col("rolling_mean_7").cast("double"))


def lag_1_predictor(rows: DataFrame) -> DataFrame:
    """Yardstick: predict the previous value."""
    return rows.withColumn("prediction", F.col("lag_1").cast("double"))
