"""Incremental changes: cursors, upserts, date-range backfills and per-order reprocessing.

Plain Parquet has no MERGE, so every operator returns the new table as a
DataFrame; the caller writes it to a new location before replacing the old.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.prepare import dedupe_latest


def incremental_rows(source: DataFrame, cursor: dt.datetime | None, column: str = "landed_at") -> DataFrame:
    """Source rows beyond the cursor, or all rows when there is no cursor.

    The cursor is a literal, so the predicate reaches the Parquet scan.
    """
    if cursor is None:
        return source
    return source.where(F.col(column) > F.lit(cursor).cast("timestamp"))


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Target and changes merged: per key the row with the greatest version wins; stale changes lose.

    Applying the same changes twice, or in another order, gives the same table.
    """
    return dedupe_latest(target.unionByName(changes), keys, order_by)


def backfill_range(target: DataFrame, fresh: DataFrame, start: dt.date, end: dt.date,
                   column: str = "order_date") -> DataFrame:
    """Target rows outside ``[start, end]`` plus fresh rows inside it, both ends inclusive."""
    inside = F.col(column).between(F.lit(start), F.lit(end))
    return target.where(~inside | F.col(column).isNull()).unionByName(fresh.where(inside))


def match_keys(rows: DataFrame, keys: DataFrame, how: str = "left_semi", column: str = "order_id") -> DataFrame:
    """Rows whose key is (or, with ``left_anti``, is not) among ``keys``; a null key equals a null key."""
    listed = keys.select(F.col(column).alias("_listed_key")).distinct()
    # Joined on plain equality, so that rows already dealt out by the key stay where they are; a null key is looked up apart.
    null_listed = keys.agg(F.coalesce(F.max(F.col(column).isNull()), F.lit(False))).scalar()
    wanted = how == "left_semi"
    if not wanted:
        return rows.join(listed, F.col(column) == F.col("_listed_key"), how).where(F.col(column).isNotNull() | ~null_listed)
    found = F.when(F.col(column).isNull(), null_listed).otherwise(F.col("_listed_key").isNotNull())
    return rows.join(listed, F.col(column) == F.col("_listed_key"), "left").where(found).drop("_listed_key")


def reprocess_keys(target: DataFrame, fresh: DataFrame, keys: DataFrame, column: str = "order_id") -> DataFrame:
    """Replace every target row of the listed keys with the fresh rows of those keys.

    An anti join removes old rows and a semi join picks the fresh ones, so
    removed lines disappear too. Rows without a key are one key of their own.
    """
    return match_keys(target, keys, "left_anti", column).unionByName(match_keys(fresh, keys, "left_semi", column))
