"""The final order layer: brought up to date from new files, checked before it is shown, and cleaned of erased customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import customer_key
from orderlake.operators import erasure, prepare, quality
from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.plans.refresh import current_raw, publish_marts
from orderlake.schemas import LINE_COLUMNS, ORDER_COLUMNS
from orderlake.sources import landing, tables
from orderlake.sources.warehouse import Warehouse

LINEAGE = ("source_file", "landed_at")


class UnsoundVersion(ValueError):
    """A new version failed its checks; readers still see the one before."""


def publish_curated(warehouse: Warehouse, orders: DataFrame, lines: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """Write the curated orders and the rejected rows, check them, and only then turn readers to both.

    Rejected rows carry their file, text and reasons; ``refused`` adds rows
    turned away earlier. An order without an id is rejected. The outcome of
    the checks is written as ``curated_checks``; if one fails, readers keep
    the version before and ``UnsoundVersion`` is raised.
    """
    named = orders.where("order_id is not null")
    curated, _ = prepare.curated_split(named, lines, LINEAGE)
    missing = F.when(F.col("order_id").isNull(), F.array(F.lit("order_id_missing"))).otherwise(F.array())
    rejects = prepare.with_order_reasons(orders, None).where("order_id is null or not valid").select(
        "source_file", F.to_csv(F.struct(*ORDER_COLUMNS)).alias("raw_line"), F.concat(missing, "reasons").alias("reasons"))
    warehouse.publish("curated_rejects", rejects if refused is None else rejects.unionByName(refused))
    written = warehouse.publish("curated_orders", curated)
    check_curated(warehouse, written, named)
    warehouse.release("curated", ["curated_orders", "curated_rejects"])
    return warehouse.released("curated")["curated_orders"]


def check_curated(warehouse: Warehouse, curated: DataFrame, orders: DataFrame) -> None:
    """Raise ``UnsoundVersion`` unless each order id is filled and unique and every order with a valid delivery is there."""
    valid = prepare.with_order_reasons(orders, None).where("valid").select("order_id").distinct()
    found = {"order_id filled": curated.where("order_id is null"),
             "order_id unique": quality.check_unique(curated, "order_id"),
             "no valid order missing": valid.join(curated, "order_id", "left_anti")}
    counts = [(check, rows.count()) for check, rows in found.items()]
    warehouse.publish("curated_checks", warehouse.spark.createDataFrame(counts, "check_name string, failures long"))
    failed = [f"{check}: {failures}" for check, failures in counts if failures]
    if failed:
        raise UnsoundVersion("curated orders not released; " + ", ".join(failed))


def curate_files(orders: DataFrame, lines: DataFrame, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Curated orders from the raw rows and the waiting ``files``, released in ``warehouse`` if they are sound.

    Each line of a file is judged on its own. A file replaces the raw rows
    that came from it before, unless its text cannot be read. The layer is
    computed from all deliveries, so a second run, also after a stop, gives
    the same table, and an old delivery that arrives late never wins.
    """
    order_rows = warehouse.publish("landing_orders_checked", landing.dead_letter_split(files))
    line_rows = warehouse.publish("landing_lines_checked", landing.checked_line_rows(files))
    readable = files.where("body is not null").select("file_key")
    replaced = landing.routed_files(readable).select(F.col("file_key").alias("source_file"))
    times = files.select("file_key", F.col("modified_at").alias("landed_at"))
    new_orders = order_rows.where("accepted").join(times, "file_key").withColumnRenamed("file_key", "source_file")
    deliveries = (orders.join(replaced, "source_file", "left_anti").select(*ORDER_COLUMNS, *LINEAGE)
                  .unionByName(new_orders.select(*ORDER_COLUMNS, *LINEAGE)))
    all_lines = (lines.join(replaced, "source_file", "left_anti").select(*LINE_COLUMNS)
                 .unionByName(line_rows.where("accepted").select(*LINE_COLUMNS)))
    refused = order_rows.select("file_key", "raw_line", "reasons", "accepted").unionByName(
        line_rows.select("file_key", "raw_line", "reasons", "accepted")).where("not accepted")
    return publish_curated(warehouse, deliveries, all_lines,
                           refused.select(F.col("file_key").alias("source_file"), "raw_line", "reasons"))


def refresh_curated(spark: SparkSession, root: str) -> DataFrame:
    """The final order layer with tonight's files in it."""
    return curate_files(tables.order_headers(spark, root), tables.order_lines(spark, root), tables.landing_files(spark, root),
                        Warehouse(spark, work_dir(spark, "curated")))


def erase_customers(spark: SparkSession, root: str, requests: DataFrame, warehouse: Warehouse,
                    at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Store the order data under ``root`` anew without the personal data of the customers in ``requests``.

    ``warehouse`` must be new and opened with a secret, which later loads need
    too: they erase the same customers again, so replayed files and restored
    archives bring nothing back. Raw orders, marts, curated orders and the
    customer table are written there, and no version of them holds an erased
    value; the lines name no customer and are used where they are. The tables
    under ``root`` are not touched: delete them once readers have moved.
    Returns the raw orders.
    """
    if not warehouse.secret:
        raise ValueError("erasing customers needs a warehouse with a secret")
    orders, accounts = tables.order_headers(spark, root), tables.customer_accounts(spark, root)
    erasures = warehouse.publish("erasures", erasure.erasure_list(requests, warehouse.secret))
    gone = requests.select(customer_key("customer_id").alias("_gone"))
    warehouse.publish("customer_accounts", accounts.join(gone, customer_key(accounts["customer_id"]) == gone["_gone"], "left_anti"))
    path = f"{warehouse.root}/erased/raw_orders"
    erasure.erase(orders, erasures, accounts, warehouse.secret).write.mode("error").parquet(path)
    warehouse.adopt("raw_orders", path, "landed_at")
    warehouse.adopt("raw_order_details", tables.table_path(root, tables.ORDER_LINES), "landed_at")
    raw_orders, raw_lines = current_raw(warehouse)
    publish_marts(spark, warehouse, raw_orders, raw_lines, at)
    publish_curated(warehouse, raw_orders, raw_lines)
    return raw_orders.select(*ORDER_COLUMNS, *LINEAGE)
