"""Streams of delivered rows and helpers to run streaming queries to completion.

A delivery folder holds Parquet files of feed rows, one or more files per load,
arriving in load order.  The file source remembers which files it has read in
the query's checkpoint, so a rerun takes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def delivery_stream(spark: SparkSession, folder: str, schema: StructType,
                    files_per_trigger: int = 1) -> DataFrame:
    """Stream the rows of a delivery folder, oldest files first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None
                  ) -> StreamingQuery:
    """Run a streaming write over everything available now, then stop.

    A rerun resumes from ``checkpoint`` and processes only input that arrived
    since; an interrupted run is redone from the last committed micro-batch.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
