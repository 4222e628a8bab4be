"""One function per published query: ``f(spark, root) -> DataFrame``.

``root`` is the folder holding the landed tables (``<root>/<table>.parquet``).
Queries that only read return lazy DataFrames; queries that are jobs (ingest,
loads, builds, monitors, appends) write into the folder ``work`` and return what
they wrote, read back. Given the same folder again, streams resume, histories and
logs grow, and other outputs are replaced. Without one, each call takes a fresh
folder under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators import checks, drift, expand, metrics, perturb, reports, stock, validate
from freightflow.operators import forecast as fc
from freightflow.operators.recover import recover_quarantined
from freightflow.plans import ingest, marts, monitor, restock
from freightflow.functions.parse import parse_local_timestamp
from freightflow.functions.times import wall_time
from freightflow.plans.current import CurrentShipments, overdue
from freightflow.plans.models import demand_models, star_models, valid_from_landed
from freightflow.plans.periods import ShipmentSummaries
from freightflow.session import new_workspace
from freightflow.sources import tables
from freightflow.sources.io import overwrite_parquet, read_or_none
from freightflow.streaming.scans import best_scan_per_shipment, typed_scans

# ---------------------------------------------------------------- validation


def coerce_shipment_types(spark: SparkSession, root: str) -> DataFrame:
    return validate.coerce_shipment_types(tables.landed_shipments(spark, root))


def validate_shipments(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_shipments(tables.landed_shipments(spark, root))


def conform_raw_shipments(spark: SparkSession, root: str) -> DataFrame:
    return validate.conform_by_name(tables.landed_shipments(spark, root), validate.SHIPMENT_SCHEMA)


def duplicate_shipment_ids(spark: SparkSession, root: str) -> DataFrame:
    return validate.duplicate_shipment_ids(tables.landed_shipments(spark, root))


def valid_shipments(spark: SparkSession, root: str) -> DataFrame:
    return valid_from_landed(tables.landed_shipments(spark, root))


def quarantined_shipments(spark: SparkSession, root: str) -> DataFrame:
    annotated = validate.annotate_shipments(tables.landed_shipments(spark, root))
    return validate.quarantined_shipments(annotated)


def quarantine_gate(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Whole table as one batch: stage, quarantine, then gate (raises when
    the rejected share exceeds 10%, after both outputs are written)."""
    ws = work or new_workspace(spark, "quarantine-gate")
    landed = tables.landed_shipments(spark, root)
    run_date = landed.agg(F.max(F.to_date("loaded_at")).cast("string")).first()[0] or "empty"
    return ingest.ingest_batch(landed, f"{ws}/staged/shipments", f"{ws}/quarantine", run_date)


def reject_reasons_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per load day and rule, each day validated on its own."""
    landed = tables.landed_shipments(spark, root).withColumn("load_date", F.to_date("loaded_at"))
    return validate.reject_reasons(validate.annotate_shipments(landed, batch_keys=["load_date"]))


def daily_shipment_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    ws = work or new_workspace(spark, "daily-ingest")
    return ingest.ingest_by_load_day(
        tables.landed_shipments(spark, root),
        f"{ws}/staged/shipments", f"{ws}/quarantine/shipments", f"{ws}/gate",
    )


def recover_quarantined_shipments(spark: SparkSession, root: str) -> DataFrame:
    return recover_quarantined(tables.landed_shipments(spark, root))


# ---------------------------------------------------------------- current shipments


def incremental_shipment_merge(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge the landed days that are new or changed into the table of current
    shipments kept in ``work``."""
    return CurrentShipments(spark, work or new_workspace(spark, "current-shipments")).merge(tables.landed_shipments(spark, root))


def overdue_shipments(spark: SparkSession, root: str, work: str | None = None, as_of=None) -> DataFrame:
    """Undelivered shipments past their promised date on ``as_of``, by default the
    latest load day, with their last scan."""
    landed = tables.landed_shipments(spark, root)
    if as_of is None:
        as_of = landed.agg(F.to_date(F.max("loaded_at"))).scalar()
    scans = best_scan_per_shipment(typed_scans(tables.tracking_scans(spark, root)))
    return overdue(incremental_shipment_merge(spark, root, work), scans, as_of)


def distinct_shipments_any_period(spark: SparkSession, root: str, work: str | None = None, first_day=None, last_day=None) -> DataFrame:
    """Rows and estimated distinct shipments of a period, from the daily summaries kept
    in ``work``, which are brought up to date first."""
    summaries = ShipmentSummaries(spark, work or new_workspace(spark, "shipment-summaries"))
    summaries.update(tables.landed_shipments(spark, root))
    return summaries.distinct_shipments(first_day, last_day)


# ---------------------------------------------------------------- star schema


def _model(name: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return star_models(spark, root, stage_once=False)[name]

    query.__name__ = name
    query.__doc__ = f"The {name} model built from the landed tables."
    return query


stg_shipments = _model("stg_shipments")
stg_inventory_snapshots = _model("stg_inventory_snapshots")
stg_status_history = _model("stg_status_history")
dim_carrier = _model("dim_carrier")
dim_warehouse = _model("dim_warehouse")
dim_part = _model("dim_part")
fact_shipments = _model("fact_shipments")
fact_inventory_snapshot = _model("fact_inventory_snapshot")
fact_shipment_status_history = _model("fact_shipment_status_history")


def expand_milestones(spark: SparkSession, root: str) -> DataFrame:
    return expand.expand_milestones(valid_from_landed(tables.landed_shipments(spark, root)))


def inventory_snapshot_grid(spark: SparkSession, root: str) -> DataFrame:
    return expand.snapshot_grid(tables.part_catalog(spark, root), tables.stock_snapshots(spark, root))


def snapshot_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Catalog parts expected, present and missing per warehouse and day."""
    stg_inv = star_models(spark, root, stage_once=False)["stg_inventory_snapshots"]
    return expand.snapshot_coverage(stg_inv, tables.part_catalog(spark, root))


def build_status_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    ws = work or new_workspace(spark, "status-history")
    target = f"{ws}/shipment_status_history"
    marts.build_status_history(valid_from_landed(tables.landed_shipments(spark, root)), target)
    return spark.read.parquet(target)


def load_raw_tables(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    ws = work or new_workspace(spark, "raw-load")
    return marts.load_raw_tables(spark, root, f"{ws}/raw")


def build_star_schema(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load the raw tables, build and write the marts, run the check suite
    (stored beside the marts) and return the row count of every model."""
    ws = work or new_workspace(spark, "star-schema")
    marts.load_raw_tables(spark, root, f"{ws}/raw")
    counts, _suite = marts.build_star_schema(spark, f"{ws}/raw", f"{ws}/marts")
    return counts


# ---------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(star_models(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique(star_models(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_accepted_values(star_models(spark, root, stage_once=False))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_relationships(star_models(spark, root))


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_suite(star_models(spark, root))


# ---------------------------------------------------------------- metrics


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return star_models(spark, root, stage_once=False)["stg_shipments"]


def _stock(spark: SparkSession, root: str) -> DataFrame:
    """Staged snapshots; the stock fact only adds keys to them."""
    return star_models(spark, root, stage_once=False)["stg_inventory_snapshots"]


def _shipment_fact(spark: SparkSession, root: str) -> DataFrame:
    return star_models(spark, root, stage_once=False)["fact_shipments"]


def otif_pct(spark: SparkSession, root: str) -> DataFrame:
    return metrics.otif_pct(_shipment_fact(spark, root))


def avg_lead_time_days(spark: SparkSession, root: str) -> DataFrame:
    return metrics.avg_lead_time_days(_shipment_fact(spark, root))


def delay_rate_pct(spark: SparkSession, root: str) -> DataFrame:
    return metrics.delay_rate_pct(_shipment_fact(spark, root))


def stockout_rate_pct(spark: SparkSession, root: str) -> DataFrame:
    return metrics.stockout_rate_pct(_stock(spark, root))


def carrier_performance(spark: SparkSession, root: str) -> DataFrame:
    return metrics.carrier_performance(_staged(spark, root))


def delay_rate_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return metrics.delay_rate_by_carrier(_staged(spark, root))


def carrier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return metrics.carrier_scorecard(_staged(spark, root))


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.headline_metrics(_staged(spark, root), _stock(spark, root))


def daily_metrics(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Build the facts from the whole landed tables, compute the headline row
    and publish it for readers; returns the published row."""
    ws = work or new_workspace(spark, "daily-metrics")
    published = f"{ws}/published/daily_metrics"
    overwrite_parquet(
        headline_metrics(spark, root),
        published,
    )
    return spark.read.parquet(published)


def status_transition_avg_hours(spark: SparkSession, root: str) -> DataFrame:
    events = star_models(spark, root, stage_once=False)["fact_shipment_status_history"]
    return metrics.status_transition_avg_hours(events)


def milestone_transition_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours between consecutive planned milestones. Valid shipment ids are
    unique, so each shipment's pairs come straight from its own row."""
    valid = valid_from_landed(tables.landed_shipments(spark, root))
    return metrics.milestone_transition_avg_hours(expand.milestone_pairs(valid))


def approx_lead_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_lead_time_percentiles(_staged(spark, root))


def carrier_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    return metrics.carrier_weekly_trend(_staged(spark, root))


def scan_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    scans = tables.tracking_scans(spark, root).withColumn("event_ts", parse_local_timestamp("event_ts"))
    return metrics.scan_arrival_delay(scans, valid_from_landed(tables.landed_shipments(spark, root)))


def approx_daily_distinct_shipments(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_daily_distinct_shipments(tables.landed_shipments(spark, root))


# ---------------------------------------------------------------- stock and orders


def stockout_impact(spark: SparkSession, root: str) -> DataFrame:
    return stock.stockout_impact(_stock(spark, root), _staged(spark, root))


def stock_at_order(spark: SparkSession, root: str) -> DataFrame:
    m = star_models(spark, root)
    return stock.stock_at_order(m["stg_inventory_snapshots"], m["stg_shipments"])


def monthly_stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    return stock.monthly_stock_turnover(_stock(spark, root), _staged(spark, root), tables.part_catalog(spark, root))


# ---------------------------------------------------------------- drift


def profile_batch(spark: SparkSession, root: str) -> DataFrame:
    return drift.profile_batch(tables.landed_shipments(spark, root))


def previous_profile(spark: SparkSession, root: str) -> DataFrame:
    return drift.previous_profile(tables.profile_history(spark, root))


def row_count_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.row_count_drift(tables.profile_history(spark, root))


def null_rate_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.null_rate_drift(tables.profile_history(spark, root))


def new_category_values(spark: SparkSession, root: str) -> DataFrame:
    return drift.new_category_values(tables.profile_history(spark, root))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.schema_drift(tables.profile_history(spark, root))


def missing_expected_columns(spark: SparkSession, root: str) -> DataFrame:
    return drift.missing_expected_columns(tables.profile_history(spark, root))


def drift_findings_all_runs(spark: SparkSession, root: str) -> DataFrame:
    return drift.drift_findings_all_runs(tables.profile_history(spark, root))


def drift_findings_by_load_day(spark: SparkSession, root: str) -> DataFrame:
    return monitor.findings_by_load_day(tables.landed_shipments(spark, root))


def perturbation_drift_findings(spark: SparkSession, root: str) -> DataFrame:
    return monitor.perturbation_findings(tables.landed_shipments(spark, root))


def _history_copy(spark: SparkSession, root: str, ws: str) -> str:
    """The profile history kept in ``ws``, which starts as a copy of the stored one
    (the input stays read-only)."""
    path = f"{ws}/quality_history"
    if read_or_none(spark, path) is None:
        overwrite_parquet(tables.profile_history(spark, root), path)
    return path


def _next_run(history: DataFrame, landed: DataFrame):
    """The next run id, the latest time of all stored runs and loads, and the
    latest load."""
    row = history.agg(F.max("run_id"), F.max("run_ts")).first()
    loaded = landed.agg(F.max("loaded_at")).first()[0]
    stamps = [t for t in (row[1], loaded) if t is not None]
    run_ts = max(stamps) if stamps else None
    next_id = 0 if row[0] is None else row[0] + 1
    return next_id, run_ts, loaded


def append_profile(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append the profile of the landed shipments to a copy of the stored
    history as the next run of the default feed."""
    ws = work or new_workspace(spark, "append-profile")
    path = _history_copy(spark, root, ws)
    landed = tables.landed_shipments(spark, root)
    run_id, run_ts, _ = _next_run(spark.read.parquet(path), landed)
    return monitor.append_profile(landed, path, run_id, monitor.DEFAULT_FEED,
                                  wall_time(run_ts) + F.expr("INTERVAL 1 SECOND"))


def drift_monitor_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Profile the newest load day, compare it with the newest stored profile
    of the default feed, store the findings and append the new profile."""
    ws = work or new_workspace(spark, "drift-monitor")
    path = _history_copy(spark, root, ws)
    landed = tables.landed_shipments(spark, root)
    run_id, run_ts, loaded = _next_run(spark.read.parquet(path), landed)
    stamp = wall_time(run_ts) + F.expr("INTERVAL 1 SECOND")
    found = monitor.drift_monitor_run(
        spark, monitor.latest_load_day(landed, loaded), path, f"{ws}/findings",
        monitor.DEFAULT_FEED, run_id, stamp,
    )
    return found


# ---------------------------------------------------------------- perturbations


def drop_rows(spark: SparkSession, root: str) -> DataFrame:
    return perturb.drop_rows(tables.landed_shipments(spark, root))


def null_out(spark: SparkSession, root: str) -> DataFrame:
    return perturb.null_out(tables.landed_shipments(spark, root))


def relabel_rows(spark: SparkSession, root: str) -> DataFrame:
    return perturb.relabel_rows(tables.landed_shipments(spark, root))


def drop_column(spark: SparkSession, root: str) -> DataFrame:
    return perturb.drop_column(tables.landed_shipments(spark, root))


def add_column(spark: SparkSession, root: str) -> DataFrame:
    return perturb.add_column(tables.landed_shipments(spark, root))


# ---------------------------------------------------------------- reports


def latest_reports(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_reports(tables.report_log(spark, root))


def report_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_history(tables.report_log(spark, root))


def append_reports(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Store the reports of the newest report day, stamped with the newest
    report time, in a new report log."""
    ws = work or new_workspace(spark, "append-reports")
    log = tables.report_log(spark, root)
    run_ts = log.agg(F.max("run_ts")).first()[0]
    todays = log.where(F.to_date("run_ts") == F.to_date(wall_time(run_ts)))
    return reports.append_reports(todays, f"{ws}/report_log", run_ts)


# ---------------------------------------------------------------- forecasting


def _trained(spark: SparkSession, root: str):
    from freightflow.plans.forecasting import trained_for

    return trained_for(spark, root, lambda: demand_models(spark, root))


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return fc.daily_demand(*demand_models(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return fc.calendar_features(daily_demand(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return fc.lag_features(calendar_features(spark, root))


def encode_parts(spark: SparkSession, root: str) -> DataFrame:
    demand = daily_demand(spark, root)
    return fc.encode_parts(demand, fc.part_positions(demand))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    return fc.time_split(lag_features(spark, root)).select(
        "order_date", "part_name", "total_quantity", "split"
    )


def train_demand_model(spark: SparkSession, root: str) -> DataFrame:
    trained = _trained(spark, root)
    return fc.score_holdout(trained.split, trained.model.predict)


def part_mean_demand_model(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The hold-out rows scored by the model for large catalogs, whose input does
    not grow with the number of parts."""
    target = f"{work or new_workspace(spark, 'part-mean-model')}/split"
    overwrite_parquet(fc.time_split(lag_features(spark, root)), target)
    split = spark.read.parquet(target)
    return fc.score_holdout(split, fc.train_part_mean_model(split))


def evaluate_forecast(spark: SparkSession, root: str) -> DataFrame:
    from freightflow.plans.forecasting import holdout_report

    return holdout_report(_trained(spark, root))


def feature_layout(spark: SparkSession, root: str) -> DataFrame:
    """The layout stored beside the saved model."""
    trained = _trained(spark, root)
    return spark.read.parquet(f"{trained.model_dir}/feature_layout").orderBy("feature_position")


def recursive_forecast(spark: SparkSession, root: str) -> DataFrame:
    from freightflow.plans.forecasting import roll_forward

    return roll_forward(spark, _trained(spark, root))


def naive_recursive_forecast(spark: SparkSession, root: str) -> DataFrame:
    return fc.recursive_forecast(daily_demand(spark, root), fc.rolling_mean_predictor)


def forecast_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.forecast_totals(recursive_forecast(spark, root))


def top_forecast_parts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_forecast_parts(recursive_forecast(spark, root))


def demand_forecast_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Train on the whole landed history, evaluate, save the model and
    replace the demand_forecast table; returns the written forecast."""
    from freightflow.plans.forecasting import demand_forecast_run as run

    ws = work or new_workspace(spark, "demand-forecast")
    fact, parts = demand_models(spark, root)
    return run(spark, fact, parts, ws, f"{ws}/demand_forecast")


def write_demand_forecast(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Replace the demand_forecast table with the newest forecast."""
    ws = work or new_workspace(spark, "forecast-table")
    target = f"{ws}/demand_forecast"
    overwrite_parquet(recursive_forecast(spark, root), target)
    return spark.read.parquet(target)


def restock_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Parts whose stock won't cover the demand forecast for the next 7 days."""
    return restock.restock_run(daily_demand(spark, root), _stock(spark, root), work or new_workspace(spark, "restock"))


def forecast_backtest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """How far the demand forecast was off in eight past weeks, one to seven rows ahead."""
    return restock.backtest(daily_demand(spark, root), work or new_workspace(spark, "backtest"))


# ---------------------------------------------------------------- streaming


def streaming_shipment_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from freightflow.streaming.ingest import streaming_shipment_ingest as run

    return run(spark, root, work or new_workspace(spark, "stream-ingest"))


def streaming_latest_shipment_status(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from freightflow.streaming.scans import streaming_latest_shipment_status as run

    return run(spark, root, work or new_workspace(spark, "stream-latest-status"))


def streaming_hourly_scan_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from freightflow.streaming.scans import streaming_hourly_scan_counts as run

    return run(spark, root, work or new_workspace(spark, "stream-hourly-scans"))


def streaming_drift_monitor(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from freightflow.streaming.drift import streaming_drift_monitor as run

    return run(spark, root, work or new_workspace(spark, "stream-drift"))


def streaming_silent_shipments(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from freightflow.streaming.silence import streaming_silent_shipments as run

    return run(spark, root, work or new_workspace(spark, "stream-silence"))


def streaming_delivery_conflicts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from freightflow.streaming.conflicts import streaming_delivery_conflicts as run

    return run(spark, root, work or new_workspace(spark, "stream-conflicts"))


# ---------------------------------------------------------------- the daily chain


def daily_batch(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the whole daily chain; returns the step log."""
    from freightflow.plans.batch import run_daily_batch

    return run_daily_batch(spark, root, work or new_workspace(spark, "daily-batch"))
