"""Declared constraint checks of the star schema.

Each check returns the offending values (an empty result passes). Row checks
of one model are fused into a single aggregate; uniqueness and relationship
checks first aggregate by value, so copies are combined map-side before any
shuffle and the anti-join against the parent only sees distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The declared checks of the star schema.
NOT_NULL = (
    ("stg_shipments", "shipment_id"),
    ("stg_shipments", "quantity"),
    ("stg_shipments", "cost"),
    ("stg_inventory_snapshots", "part_name"),
    ("stg_inventory_snapshots", "warehouse_id"),
    ("stg_inventory_snapshots", "warehouse_inventory"),
    ("stg_status_history", "shipment_id"),
    ("stg_status_history", "event_status"),
    ("dim_carrier", "carrier_key"),
    ("dim_warehouse", "warehouse_key"),
    ("dim_part", "part_key"),
    ("dim_date", "date_key"),
    ("fact_shipments", "shipment_id"),
    ("fact_shipments", "carrier_key"),
    ("fact_shipments", "warehouse_key"),
    ("fact_shipments", "part_key"),
    ("fact_inventory_snapshot", "part_key"),
    ("fact_inventory_snapshot", "warehouse_key"),
    ("fact_inventory_snapshot", "warehouse_inventory"),
    ("fact_shipment_status_history", "shipment_id"),
    ("fact_shipment_status_history", "event_status"),
)
UNIQUE = (
    ("stg_shipments", "shipment_id"),
    ("dim_carrier", "carrier_key"),
    ("dim_warehouse", "warehouse_key"),
    ("dim_part", "part_key"),
    ("dim_date", "date_key"),
    ("fact_shipments", "shipment_id"),
)
ACCEPTED_VALUES = (
    ("stg_shipments", "status", ("delivered", "in_transit", "delayed")),
    (
        "stg_status_history",
        "event_status",
        ("created", "picked", "packed", "shipped", "out_for_delivery", "delivered"),
    ),
)
RELATIONSHIPS = (
    ("fact_shipments", "carrier_key", "dim_carrier", "carrier_key"),
    ("fact_shipments", "warehouse_key", "dim_warehouse", "warehouse_key"),
    ("fact_shipments", "part_key", "dim_part", "part_key"),
    ("fact_inventory_snapshot", "part_key", "dim_part", "part_key"),
    ("fact_inventory_snapshot", "warehouse_key", "dim_warehouse", "warehouse_key"),
    ("fact_shipment_status_history", "shipment_id", "fact_shipments", "shipment_id"),
)

_VALUE_SCHEMA = "model string, column_name string, value string, occurrences bigint"


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(c):
    # Dates print as YYYY-MM-DD, which is what a cast to string gives.
    return F.col(c).cast("string")


def check_not_null(models: dict, declared=NOT_NULL) -> DataFrame:
    """One row per declared column: (model, column_name, null_rows).
    The columns of one model are counted by one fused aggregate."""
    by_model: dict[str, list[str]] = {}
    for model, column in declared:
        by_model.setdefault(model, []).append(column)
    frames = []
    for model, columns in by_model.items():
        counts = models[model].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        stacked = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                    for c in columns
                ]
            )
        )
        frames.append(
            counts.select(stacked.alias("s")).select(
                F.lit(model).alias("model"), "s.column_name", "s.null_rows"
            )
        )
    return _union(frames)


def check_unique(models: dict, declared=UNIQUE) -> DataFrame:
    """Non-NULL values occurring in more than one row, per declared column."""
    frames = []
    for model, column in declared:
        frames.append(
            models[model]
            .where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                _as_text(column).alias("value"),
                "occurrences",
            )
        )
    return _union(frames)


def check_accepted_values(models: dict, declared=ACCEPTED_VALUES) -> DataFrame:
    """Distinct non-NULL values outside the allowed list, compared as exact
    text, with the number of rows carrying each."""
    frames = []
    for model, column, allowed in declared:
        col = F.col(column)
        frames.append(
            models[model]
            .where(col.isNotNull() & ~col.isin(*allowed))
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                _as_text(column).alias("value"),
                "occurrences",
            )
        )
    return _union(frames)


def check_relationships(models: dict, declared=RELATIONSHIPS) -> DataFrame:
    """Distinct non-NULL child values with no equal parent value, with the
    number of child rows carrying each. The child is aggregated by value
    before the anti-join, so the shuffle carries distinct values only."""
    frames = []
    for child, column, parent, field in declared:
        values = (
            models[child]
            .where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
        parents = models[parent].select(F.col(field).alias(column)).where(F.col(column).isNotNull())
        orphans = values.join(parents.distinct(), column, "left_anti")
        frames.append(
            orphans.select(
                F.lit(child).alias("model"),
                F.lit(column).alias("column_name"),
                _as_text(column).alias("value"),
                "occurrences",
            )
        )
    return _union(frames)


def declared_checks(spark: SparkSession) -> DataFrame:
    """The list of all declared checks: (model, test_name, column_name)."""
    rows = (
        [(m, "not_null", c) for m, c in NOT_NULL]
        + [(m, "unique", c) for m, c in UNIQUE]
        + [(m, "accepted_values", c) for m, c, _ in ACCEPTED_VALUES]
        + [(m, "relationships", c) for m, c, _, _ in RELATIONSHIPS]
    )
    return spark.createDataFrame(rows, "model string, test_name string, column_name string")


def check_suite(models: dict) -> DataFrame:
    """All declared checks, one row each: failures and passed.

    failures counts NULL rows (not_null), distinct repeated values (unique),
    distinct outside values (accepted_values) and child rows without a parent
    (relationships).
    """
    spark = next(iter(models.values())).sparkSession
    not_null = check_not_null(models).select(
        "model", F.lit("not_null").alias("test_name"), "column_name",
        F.col("null_rows").alias("failures"),
    )
    unique = check_unique(models).groupBy("model", "column_name").agg(
        F.count(F.lit(1)).alias("failures")
    ).withColumn("test_name", F.lit("unique"))
    accepted = check_accepted_values(models).groupBy("model", "column_name").agg(
        F.count(F.lit(1)).alias("failures")
    ).withColumn("test_name", F.lit("accepted_values"))
    related = check_relationships(models).groupBy("model", "column_name").agg(
        F.sum("occurrences").alias("failures")
    ).withColumn("test_name", F.lit("relationships"))
    found = _union([not_null, unique, accepted, related])
    return (
        declared_checks(spark)
        .join(found, ["model", "test_name", "column_name"], "left")
        .select(
            "model",
            "test_name",
            "column_name",
            F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
            (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"),
        )
    )


class CheckSuiteFailed(RuntimeError):
    """Raised when a declared star-schema check fails; carries the failures."""

    def __init__(self, failures):
        self.failures = failures
        listed = ", ".join(f"{m}.{c} {t} ({n})" for m, t, c, n in failures)
        super().__init__(f"{len(failures)} star-schema check(s) failed: {listed}")


def raise_on_failures(suite: DataFrame) -> None:
    """Stop the batch when any check failed. Only failing checks (at most the
    number of declared checks) reach the driver."""
    failed = suite.where(~F.col("passed")).select("model", "test_name", "column_name", "failures")
    rows = [tuple(r) for r in failed.collect()]
    if rows:
        raise CheckSuiteFailed(rows)
