"""The daily batch: every job of the day in order, stopping on a failed gate
or a failed check.

Steps: ingest (validate, stage, quarantine, gate), status history, raw table
load, star schema with its check suite, drift monitor, demand forecast,
headline metrics, and the report log. Each step writes under the run's work
folder; the result is a step log (step, status, rows, detail), one row per
step that ran or was skipped.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators import metrics
from freightflow.operators.checks import CheckSuiteFailed, raise_on_failures
from freightflow.operators.reports import append_reports
from freightflow.plans import forecasting, ingest, marts, monitor
from freightflow.sources import tables
from freightflow.sources.io import overwrite_parquet

log = logging.getLogger(__name__)

STEPS = (
    "ingest",
    "status_history",
    "load_raw_tables",
    "star_schema",
    "drift_monitor",
    "demand_forecast",
    "metrics",
    "reports",
)
LOG_SCHEMA = "step string, status string, row_count bigint, detail string"


def _metrics_text(row) -> str:
    return (
        f"On-time delivery {row.otif_pct}%, mean lead time {row.avg_lead_time_days} days, "
        f"delay rate {row.delay_rate_pct}%, stock-out rate {row.stockout_rate_pct}%."
    )


def run_daily_batch(spark: SparkSession, root: str, work: str, feed: str = monitor.DEFAULT_FEED,
                    history_path: str | None = None, report_log_path: str | None = None,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """Run the chain over the landed tables at ``root``; outputs go under
    ``work``. The profile history and report log default to copies of the
    landed ones under ``work`` (the landed tables are never written). The
    profile and the reports are stamped with ``run_ts``, by default the time of
    the call (UTC)."""
    work = work.rstrip("/")
    run_ts = run_ts or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    steps: list[tuple[str, str, int | None, str]] = []
    landed = tables.landed_shipments(spark, root)

    def finish() -> DataFrame:
        done = {s[0] for s in steps}
        rows = steps + [(s, "skipped", None, "batch stopped") for s in STEPS if s not in done]
        return spark.createDataFrame(rows, LOG_SCHEMA)

    # 1. ingest the landed batch and apply the gate
    run_date = landed.agg(F.max(F.to_date("loaded_at")).cast("string")).first()[0] or "empty"
    try:
        gate = ingest.ingest_batch(landed, f"{work}/staged/shipments", f"{work}/quarantine",
                                   run_date).first()
        steps.append(("ingest", "passed", gate.valid_rows, f"rejected {gate.rejected_rows}"))
    except ingest.QuarantineGateFailed as failed:
        steps.append(("ingest", "failed", None, str(failed)))
        return finish()
    staged = spark.read.parquet(f"{work}/staged/shipments")

    # 2. lifecycle milestones of the staged shipments
    events = marts.build_status_history(staged, f"{work}/shipment_status_history")
    steps.append(("status_history", "passed", events, "milestones written"))

    # 3. full-refresh load of the typed raw tables, the shipments as staged above
    loaded = marts.load_raw_tables(spark, root, f"{work}/raw", staged).collect()
    steps.append(("load_raw_tables", "passed", sum(r.row_count for r in loaded), "3 tables"))

    # 4. star schema and its declared checks
    counts, suite = marts.build_star_schema(spark, f"{work}/raw", f"{work}/marts")
    try:
        raise_on_failures(suite)
        steps.append(("star_schema", "passed", counts.agg(F.sum("row_count")).first()[0], "35 checks"))
    except CheckSuiteFailed as failed:
        steps.append(("star_schema", "failed", len(failed.failures), str(failed)))
        return finish()
    facts = {n: spark.read.parquet(f"{work}/marts/{n}") for n in marts.DIMENSIONS + marts.FACTS}

    # 5. drift of the newest load day against the stored profiles (never stops)
    history = history_path or f"{work}/quality_history"
    if history_path is None:
        overwrite_parquet(tables.profile_history(spark, root), history)
    last_id = spark.read.parquet(history).agg(F.max("run_id")).first()[0]
    run_id = 0 if last_id is None else last_id + 1
    findings = monitor.drift_monitor_run(spark, monitor.latest_load_day(landed), history,
                                         f"{work}/drift_findings", feed, run_id, run_ts)
    steps.append(("drift_monitor", "passed", findings.count(), "findings stored"))

    # 6. demand forecast
    written = forecasting.demand_forecast_run(
        spark, facts["fact_shipments"], facts["dim_part"], f"{work}/forecasting",
        f"{work}/demand_forecast",
    )
    steps.append(("demand_forecast", "passed", written.count(), "7 days per part"))

    # 7. headline metrics, published for readers
    headline = metrics.headline_metrics(facts["fact_shipments"], facts["fact_inventory_snapshot"])
    overwrite_parquet(headline, f"{work}/published/daily_metrics")
    row = spark.read.parquet(f"{work}/published/daily_metrics").first()
    steps.append(("metrics", "passed", 1, _metrics_text(row)))

    # 8. reports: a plain-text metrics summary and a drift summary
    log_path = report_log_path or f"{work}/report_log"
    if report_log_path is None:
        overwrite_parquet(tables.report_log(spark, root), log_path)
    texts = spark.createDataFrame(
        [("metrics_summary", _metrics_text(row)),
         ("quality_review", f"{findings.count()} drift finding(s) for feed {feed}.")],
        "report_type string, content string",
    )
    append_reports(texts, log_path, run_ts)
    steps.append(("reports", "passed", 2, "appended to the report log"))
    return finish()
