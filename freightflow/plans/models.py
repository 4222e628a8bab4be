"""The star schema models of one set of landed tables, built lazily."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators import star
from freightflow.operators.validate import annotate_shipments, valid_shipments
from freightflow.session import ensure_checkpoint_dir
from freightflow.sources import tables


def valid_from_landed(landed: DataFrame) -> DataFrame:
    """All landed rows form one batch; the valid rows with typed values."""
    return valid_shipments(annotate_shipments(landed))


class StarModels(Mapping):
    """The star schema models of one landed-table folder, each built on first
    use.

    The shipment dimensions and the shipment fact all derive from the staged
    shipments. With ``stage_once`` the staged shipments are validated once and
    written as a reliable checkpoint into the shared checkpoint folder the
    first time a shipment-derived model is used, so a query that uses several
    of them (a fact and its dimension, or the whole check suite) reads the
    staged rows instead of repeating the validation per model. Models that do
    not depend on shipments (scan and snapshot staging) never trigger it."""

    NAMES = (
        "stg_shipments", "stg_inventory_snapshots", "stg_status_history", "dim_carrier",
        "dim_warehouse", "dim_part", "dim_date", "fact_shipments", "fact_inventory_snapshot",
        "fact_shipment_status_history",
    )

    def __init__(self, spark: SparkSession, root: str, stage_once: bool = True):
        self.spark = spark
        self.root = root
        self.stage_once = stage_once
        self._built: dict[str, DataFrame] = {}

    def __iter__(self):
        return iter(self.NAMES)

    def __len__(self):
        return len(self.NAMES)

    def _stg(self) -> DataFrame:
        if "stg_shipments" not in self._built:
            valid = valid_from_landed(tables.landed_shipments(self.spark, self.root))
            stg = star.stg_shipments(valid)
            if self.stage_once:
                ensure_checkpoint_dir(self.spark)
                stg = stg.checkpoint(eager=True)
            self._built["stg_shipments"] = stg
        return self._built["stg_shipments"]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.NAMES:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def _build(self, name: str) -> DataFrame:
        if name == "stg_inventory_snapshots":
            return star.stg_inventory_snapshots(tables.stock_snapshots(self.spark, self.root))
        if name == "stg_status_history":
            return star.stg_status_history(tables.tracking_scans(self.spark, self.root))
        if name == "fact_shipment_status_history":
            return star.fact_shipment_status_history(self["stg_status_history"])
        if name == "dim_date":
            return star.dim_date(self.spark)
        stg = self._stg()
        if name == "stg_shipments":
            return stg
        if name == "dim_carrier":
            return star.dim_carrier(stg)
        if name == "dim_warehouse":
            return star.dim_warehouse(stg)
        if name == "dim_part":
            return star.dim_part(stg, self["stg_inventory_snapshots"])
        if name == "fact_shipments":
            return star.fact_shipments(stg)
        return star.fact_inventory_snapshot(self["stg_inventory_snapshots"], self["dim_warehouse"])


def star_models(spark: SparkSession, root: str, stage_once: bool = True) -> StarModels:
    """Staging models, dimensions and facts from the landed tables at ``root``."""
    return StarModels(spark, root, stage_once)


def demand_models(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The shipment fact and the part dimension as the demand series needs them.

    The staged shipments are summed per order date and part before they are stored, so
    what is stored and read again grows with the series, not with the shipments."""
    models = star_models(spark, root, stage_once=False)
    ensure_checkpoint_dir(spark)
    ordered = models["stg_shipments"].groupBy("order_date", "part_name").agg(F.sum("quantity").alias("quantity")).checkpoint()
    return star.fact_shipments(ordered), star.dim_part(ordered, models["stg_inventory_snapshots"])


def models_from_staging(spark: SparkSession, stg: DataFrame, stg_inv: DataFrame,
                        stg_events: DataFrame) -> dict[str, DataFrame]:
    warehouses = star.dim_warehouse(stg)
    return {
        "stg_shipments": stg,
        "stg_inventory_snapshots": stg_inv,
        "stg_status_history": stg_events,
        "dim_carrier": star.dim_carrier(stg),
        "dim_warehouse": warehouses,
        "dim_part": star.dim_part(stg, stg_inv),
        "dim_date": star.dim_date(spark),
        "fact_shipments": star.fact_shipments(stg),
        "fact_inventory_snapshot": star.fact_inventory_snapshot(stg_inv, warehouses),
        "fact_shipment_status_history": star.fact_shipment_status_history(stg_events),
    }
