"""Continuous shipment ingest with the per-day gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightflow.plans.ingest import GATE_COLUMNS, ingest_by_load_day
from freightflow.sources.io import overwrite_parquet, read_or_none, replace_partitions
from freightflow.sources.runs import with_load_date
from freightflow.streaming.common import landed_stream, run_available
from freightflow.streaming.days import pending_days


class StreamingIngest:
    """Land each micro-batch under ``landing``, by load day and batch, and store how many
    rows of each day it brought. When days complete, validate them with the batch
    ingest, which replaces their staged, quarantine and gate partitions.

    Replaying a batch rewrites its own folders. When more rows of a finished day arrive,
    also after a restart, the day is validated again as a whole. A micro-batch reads the
    small counts and the rows of the days that it completes, not what landed before."""

    def __init__(self, spark: SparkSession, work: str, threshold: float = 0.10):
        self.spark = spark
        self.work = work.rstrip("/")
        self.threshold = threshold
        self.landing = f"{self.work}/landing"
        self.counts = f"{self.work}/counts"
        self.staged = f"{self.work}/staged/shipments"
        self.quarantine = f"{self.work}/quarantine/shipments"
        self.gate = f"{self.work}/gate"

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = with_load_date(batch).withColumn("batch", F.lit(batch_id))
        replace_partitions(rows, self.landing, ["load_date", "batch"])
        counts = with_load_date(batch).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))
        overwrite_parquet(counts.coalesce(1), f"{self.counts}/batch={batch_id}")
        self.finalize(batch.schema, include_last=False)

    def finalize(self, schema: T.StructType, include_last: bool) -> None:
        """Validate the days that are complete; ``schema`` is that of the landed rows."""
        counts = read_or_none(self.spark, self.counts)
        if counts is None:
            return
        arrived = counts.groupBy("load_date").agg(F.sum("rows").alias("rows"))
        gate = read_or_none(self.spark, self.gate)
        done = None if gate is None else gate.select("load_date", F.col("total_rows").alias("rows"))
        # Bounded by the calendar.
        days = [r.load_date for r in pending_days(arrived, done, include_last).collect()]
        if days:
            complete = self.spark.read.schema(schema).option("basePath", self.landing).parquet(*[f"{self.landing}/load_date={d}" for d in days])
            ingest_by_load_day(complete.select(*schema.names), self.staged, self.quarantine, self.gate, self.threshold,
                               replace_gate_days=True)

    def run(self, stream: DataFrame) -> DataFrame:
        run_available(stream, self.handle_batch, f"{self.work}/_checkpoint", "shipment_ingest")
        self.finalize(stream.schema, include_last=True)
        gate = self.spark.read.parquet(self.gate)
        return gate.select("load_date", *GATE_COLUMNS).orderBy("load_date")


def streaming_shipment_ingest(spark: SparkSession, root: str, work: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    stream = landed_stream(spark, root, "shipments_raw", max_files_per_trigger)
    return StreamingIngest(spark, work).run(stream)
