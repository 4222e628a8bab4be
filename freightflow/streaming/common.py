"""Stream sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freightflow.sources.tables import table_path


def landed_stream(spark: SparkSession, root: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a landed table with the table's schema.

    A table that is a folder of files is watched as a folder (new files are
    new data). A table landed as a single file is watched through a glob
    anchored at its folder, so the same job runs on both layouts."""
    path = table_path(root, table)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]):
        return reader.option("basePath", root.rstrip("/")).parquet(f"{path[:-1]}[{path[-1]}]")
    return reader.parquet(path)


def run_available(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str, output_mode: str = "append",
                  processing_time: str | None = None) -> StreamingQuery:
    """Run ``handle_batch`` on every micro-batch of ``stream``.

    By default everything available now is processed and the call returns
    when it is done; rerunning with the same checkpoint resumes after the last
    committed batch. With ``processing_time`` (for example "1 minute") the
    query keeps running on that trigger and is returned at once; the caller
    owns it (``awaitTermination`` / ``stop``)."""
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
