"""Batch profiles and drift findings between consecutive profiles.

A profile is one row: row_count, null_rates (map column -> share of NULLs),
distinct_statuses (sorted, NULL left out) and columns (sorted lower-case names,
load stamp left out). Profiles are computed with one aggregate per batch, or
one grouped aggregate for many batches at once.

Comparisons work on *pairs*: a frame with the current profile fields and the
predecessor's fields prefixed ``prev_`` (all NULL when there is none). Every
check is a projection of the pairs, so one call covers any number of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightflow.functions.times import wall_time
from freightflow.sources.tables import LOAD_STAMP, SHIPMENT_COLUMNS

MONITORED_NULLABLE = ("part_name", "carrier_name", "warehouse_id")
CATEGORY_COLUMN = "status"
PROFILE_FIELDS = ("row_count", "null_rates", "distinct_statuses", "columns")
FINDING_COLUMNS = ("check_name", "column_name", "value", "previous_value", "current_value")
FINDINGS = (
    "array<struct<_order:int,check_name:string,column_name:string,value:string,"
    "previous_value:double,current_value:double>>"
)


def profile_batch(df: DataFrame, group_by=(), monitored=MONITORED_NULLABLE,
                  category=CATEGORY_COLUMN, ignore=(LOAD_STAMP,)) -> DataFrame:
    """Profile ``df`` (one row), or each group of ``group_by`` (one row each).

    Only monitored columns present in ``df`` enter the map, so a dropped
    column is reported by the schema checks instead of breaking the profile.
    An empty batch has row_count 0 and null rates 0.0.
    """
    lower = {c.lower(): c for c in df.columns}
    present = [m for m in monitored if m in lower]
    names = sorted(c.lower() for c in df.columns if c not in ignore and c not in group_by)
    n = F.count(F.lit(1))
    rates = [
        F.coalesce(
            F.try_divide(F.count_if(F.col(lower[m]).isNull()).cast("double"), n.cast("double")),
            F.lit(0.0),
        )
        for m in present
    ]
    null_rates = F.map_from_arrays(
        F.array(*[F.lit(m) for m in present]).cast("array<string>"),
        F.array(*rates).cast("array<double>"),
    )
    if category in lower:
        statuses = F.sort_array(F.collect_set(F.col(lower[category])))
    else:
        statuses = F.array().cast("array<string>")
    return df.groupBy(*group_by).agg(
        n.alias("row_count"),
        null_rates.alias("null_rates"),
        statuses.alias("distinct_statuses"),
        F.array(*[F.lit(c) for c in names]).cast("array<string>").alias("columns"),
    )


def previous_profile(history: DataFrame, before=None) -> DataFrame:
    """Per feed, the stored profile with the greatest run_ts (ties: greatest
    run_id), optionally only among runs strictly before ``before``. A grouped
    ``max_by``: partial aggregation, one row per feed and task shuffled."""
    h = history if before is None else history.where(F.col("run_ts") < wall_time(before))
    cols = [c for c in history.columns if c != "feed"]
    best = h.groupBy("feed").agg(
        F.max_by(F.struct(*cols), F.struct("run_ts", "run_id")).alias("_p")
    )
    return best.select(*[F.col(f"_p.{c}").alias(c) if c != "feed" else F.col("feed") for c in history.columns])


def history_pairs(history: DataFrame) -> DataFrame:
    """Every stored run with its predecessor in the same feed, by (run_ts,
    run_id). The window is per feed and holds one row per run, so its size is
    the number of runs of a feed, not the size of any batch."""
    w = Window.partitionBy("feed").orderBy("run_ts", "run_id")
    prev = {f"prev_{f}": F.lag(f).over(w) for f in PROFILE_FIELDS}
    return history.withColumns(prev).withColumn(
        "has_prev", F.lag(F.lit(True)).over(w).isNotNull()
    )


def consecutive_pairs(profiles: DataFrame, order_col: str) -> DataFrame:
    """Pairs for a frame of per-batch profiles (e.g. one per load day): each
    batch with the previous batch present.

    The input holds one aggregated row per batch (a year of daily batches is
    365 rows), so this ordering window runs in a single task by design; it
    never sees shipment rows."""
    w = Window.orderBy(order_col)
    prev = {f"prev_{f}": F.lag(f).over(w) for f in PROFILE_FIELDS}
    return profiles.withColumns(prev).withColumn(
        "has_prev", F.lag(F.lit(True)).over(w).isNotNull()
    )


# Each check is a column: the findings of one pair as an array of structs. A
# frame of pairs is read once, however many checks are listed from it.


def _finding(order: int, check: str, column=None, value=None, previous=None, current=None) -> Column:
    def typed(x, kind: str) -> Column:
        return (x if isinstance(x, Column) else F.lit(x)).cast(kind)

    return F.struct(
        F.lit(order).alias("_order"),
        F.lit(check).alias("check_name"),
        typed(column, "string").alias("column_name"),
        typed(value, "string").alias("value"),
        typed(previous, "double").alias("previous_value"),
        typed(current, "double").alias("current_value"),
    )


def _listed(condition: Column, findings: Column) -> Column:
    """``findings`` where the condition holds and they are known, else none."""
    return F.coalesce(F.when(condition, findings), F.array().cast(FINDINGS))


def row_count_findings(pct: float = 20.0) -> Column:
    """The row count moved strictly more than ``pct`` percent either way; a
    previous count of 0 never fires."""
    now, prev = F.col("row_count").cast("double"), F.col("prev_row_count").cast("double")
    change = F.abs(F.try_divide(now - prev, prev) * F.lit(100.0))
    return _listed(
        F.col("has_prev") & (prev > 0) & (change > F.lit(pct)),
        F.array(_finding(1, "row_count", previous=prev, current=now)),
    )


def null_rate_findings(rise: float = 0.02) -> Column:
    """Monitored columns whose null rate rose strictly more than ``rise``
    (double arithmetic). A key or map missing from the predecessor counts as
    rate 0."""
    before = F.transform(
        F.map_entries("null_rates"),
        lambda e: _finding(2, "null_rate", column=e["key"], current=e["value"],
                           previous=F.coalesce(F.try_element_at("prev_null_rates", e["key"]), F.lit(0.0))),
    )
    return _listed(F.col("has_prev"), F.filter(before, lambda f: f["current_value"] - f["previous_value"] > F.lit(rise)))


def new_value_findings() -> Column:
    """Statuses present now and absent from the predecessor."""
    new = F.array_except("distinct_statuses", "prev_distinct_statuses")
    return _listed(F.col("has_prev"), F.transform(new, lambda v: _finding(3, "new_value", column=CATEGORY_COLUMN, value=v)))


def schema_findings() -> Column:
    """Columns removed or added since the predecessor."""
    def changed(value: str, left: str, right: str) -> Column:
        names = F.array_except(left, right)
        return _listed(F.col("has_prev"), F.transform(names, lambda c: _finding(4, "schema", column=c, value=value)))

    return F.concat(changed("removed", "prev_columns", "columns"), changed("added", "columns", "prev_columns"))


def missing_column_findings(expected=SHIPMENT_COLUMNS) -> Column:
    """Expected columns absent from the profile; first runs included."""
    absent = F.array_except(F.array(*map(F.lit, expected)), F.col("columns"))
    return _listed(F.lit(True), F.transform(absent, lambda c: _finding(5, "missing_column", column=c)))


def drift_findings(pairs: DataFrame, ids, pct: float = 20.0, rise: float = 0.02,
                   expected=SHIPMENT_COLUMNS) -> DataFrame:
    """All findings of ``pairs`` in one shape: ``ids`` + check_name,
    column_name, value, previous_value, current_value, in check order
    row_count, null_rate, new_value, schema, missing_column."""
    ids = list(ids)
    found = F.concat(
        row_count_findings(pct), null_rate_findings(rise), new_value_findings(),
        schema_findings(), missing_column_findings(expected),
    )
    return pairs.select(*ids, F.inline(found)).orderBy(*ids, "_order", "column_name", "value").drop("_order")


# Per-check views of the stored history, each in its own shape.

def row_count_drift(history: DataFrame, pct: float = 20.0) -> DataFrame:
    return history_pairs(history).select("feed", "run_id", F.inline(row_count_findings(pct))).select(
        "feed", "run_id", F.col("previous_value").cast("bigint").alias("previous_row_count"),
        F.col("current_value").cast("bigint").alias("current_row_count"),
    )


def null_rate_drift(history: DataFrame, rise: float = 0.02) -> DataFrame:
    return history_pairs(history).select("feed", "run_id", F.inline(null_rate_findings(rise))).select(
        "feed", "run_id", "column_name", F.col("previous_value").alias("previous_rate"),
        F.col("current_value").alias("current_rate"),
    )


def new_category_values(history: DataFrame) -> DataFrame:
    return history_pairs(history).select("feed", "run_id", F.inline(new_value_findings())).select("feed", "run_id", "value")


def schema_drift(history: DataFrame) -> DataFrame:
    return history_pairs(history).select("feed", "run_id", F.inline(schema_findings())).select(
        "feed", "run_id", F.col("value").alias("change"), "column_name"
    )


def missing_expected_columns(history: DataFrame, expected=SHIPMENT_COLUMNS) -> DataFrame:
    return history.select("feed", "run_id", F.inline(missing_column_findings(expected))).select(
        "feed", "run_id", "column_name"
    )


def drift_findings_all_runs(history: DataFrame, pct: float = 20.0, rise: float = 0.02) -> DataFrame:
    """Every run of the history compared with its predecessor, all checks."""
    return drift_findings(history_pairs(history), ["feed", "run_id"], pct, rise)


def pair_profiles(current: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Pairs from a current profile frame and an optional previous profile of
    at most one row. The previous profile enters as one scalar subquery (a
    struct of its fields), evaluated once and shared by every use; an empty
    ``previous`` gives NULLs and ``has_prev`` false."""
    if previous is None:
        prev_cols = {f"prev_{f}": F.lit(None) for f in PROFILE_FIELDS}
        return current.withColumns(prev_cols).withColumn("has_prev", F.lit(False))
    prev = previous.select(
        F.struct(F.lit(True).alias("present"), *[F.col(f) for f in PROFILE_FIELDS])
    ).scalar()
    prev_cols = {f"prev_{f}": prev[f] for f in PROFILE_FIELDS}
    return current.withColumns(prev_cols).withColumn(
        "has_prev", F.coalesce(prev["present"], F.lit(False))
    )
