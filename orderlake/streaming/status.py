"""Streaming jobs over the fulfilment event log.

Events are deduplicated by ``change_id`` in streaming state with no
watermark: late events count fully whatever their delay, so the set of seen
ids is kept for the life of the query (the price of exact counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import utc_hour
from orderlake.operators.audit import status_text
from orderlake.plans.context import work_dir
from orderlake.sources import tables
from orderlake.streaming.sinks import current_rows, run_available


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None,
                 source: str | None = None) -> DataFrame:
    """Read one table as a file stream; new files are picked up as they land.

    By default the stream is the table under ``root``, a file or a folder of files; ``source`` names
    a folder that receives the table's rows as a series of Parquet files.
    """
    schema = tables.read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source is not None:
        return reader.parquet(source)
    # As a pattern, the path may be one file or a folder of part files.
    return reader.parquet(tables.table_path(root, f"{name}*").replace("*.parquet", "[.]parquet"))


def _events(stream: DataFrame) -> DataFrame:
    return (stream.dropDuplicates(["change_id"])
            .select("change_id", "order_id", status_text("status").alias("status"), "changed_at"))


def latest_status_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: latest status and distinct event count per order."""
    return _events(stream).groupBy("order_id").agg(
        F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "change_id")).alias("s"),
        F.count(F.lit(1)).alias("events"),
    ).select("order_id", F.col("s.status").alias("status"), F.col("s.changed_at").alias("status_at"), "events")


def hourly_counts_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: distinct events per UTC hour of occurrence and status."""
    return (_events(stream).groupBy(utc_hour("changed_at").alias("hour_start"), "status")
            .agg(F.count(F.lit(1)).alias("events")))


def current_order_status(spark: SparkSession, root: str, state_dir: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Keep each order's latest status as events arrive; returns the current table.

    ``state_dir`` holds the checkpoint and the output; rerunning with the same
    folder resumes from the stored state and reads only newly arrived files.
    """
    state_dir = state_dir or work_dir(spark, "current_order_status")
    stream = table_stream(spark, root, tables.STATUS_CHANGES, source=source)
    run_available(latest_status_stream(stream), f"{state_dir}/checkpoint", f"{state_dir}/updates")
    return current_rows(spark, f"{state_dir}/updates", ["order_id"])


def status_events_hourly(spark: SparkSession, root: str, state_dir: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Distinct fulfilment events per hour of occurrence and status, kept current as events arrive."""
    state_dir = state_dir or work_dir(spark, "status_events_hourly")
    stream = table_stream(spark, root, tables.STATUS_CHANGES, source=source)
    run_available(hourly_counts_stream(stream), f"{state_dir}/checkpoint", f"{state_dir}/updates")
    return current_rows(spark, f"{state_dir}/updates", ["hour_start", "status"])
