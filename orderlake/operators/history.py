"""Fulfilment event log: status history, latest status and lead times.

Events are first reduced to one row per ``change_id`` (copies of a delivery
share it) with the status trimmed and lower-cased. Everything else is keyed
by ``order_id``, whose event count is small, so per-order windows stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.audit import status_text

_MICROS_PER_HOUR = 3_600_000_000.0


def clean_events(events: DataFrame) -> DataFrame:
    """One row per change_id with the normalized status."""
    return (events.dropDuplicates(["change_id"])
            .select("change_id", "order_id", status_text("status").alias("status"), "changed_at", "recorded_at"))


def order_status_history(events: DataFrame) -> DataFrame:
    """Type-2 history: one version per run of equal consecutive statuses, half-open intervals.

    Late-recorded events take their place by ``changed_at`` (then
    ``change_id``). An order has a handful of events, so one window per order
    serves all steps with a single sort.
    """
    order = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    starts = (clean_events(events).withColumn("_previous", F.lag("status").over(order))
              .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("status"))))
    return starts.select(
        "order_id", F.row_number().over(order).cast("int").alias("version"), "status",
        F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(order).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def latest_status(events: DataFrame) -> DataFrame:
    """Per order: status of its latest event (by changed_at, then change_id) and distinct event count."""
    ev = clean_events(events)
    return ev.groupBy("order_id").agg(
        F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "change_id")).alias("s"),
        F.count(F.lit(1)).alias("events"),
    ).select("order_id", F.col("s.status").alias("status"), F.col("s.changed_at").alias("status_at"), "events")


def fulfilment_lead_times(events: DataFrame) -> DataFrame:
    """Hours from the first 'placed' event to the first packed, shipped and delivered events."""
    ev = clean_events(events)

    def first(status: str):
        return F.min(F.when(F.col("status") == status, F.col("changed_at")))

    g = ev.groupBy("order_id").agg(first("placed").alias("placed_at"), first("packed").alias("p"),
                                   first("shipped").alias("s"), first("delivered").alias("d"))

    def hours(c: str):
        return ((F.unix_micros(c) - F.unix_micros("placed_at")) / F.lit(_MICROS_PER_HOUR)).cast("double")

    return g.where(F.col("placed_at").isNotNull()).select(
        "order_id", "placed_at", hours("p").alias("hours_to_packed"), hours("s").alias("hours_to_shipped"),
        hours("d").alias("hours_to_delivered"))
