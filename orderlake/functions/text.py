"""Text expressions: file keys, customer codes, blank handling and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_stem(key: Column | str, suffix: str = ".csv") -> Column:
    """Base name of an object key with ``suffix`` removed, or null if the key does not end in it.

    The suffix test is case-sensitive, as object keys are.
    """
    k = _col(key)
    base = F.substring_index(k, "/", -1)
    return F.when(k.endswith(suffix), base.substr(F.lit(1), F.length(base) - F.lit(len(suffix))))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Trim surrounding white space; a value that is then empty becomes null."""
    t = strip_ws(c)
    return F.when(F.length(t) > 0, t)


def customer_key(c: Column | str) -> Column:
    """Canonical customer code: trimmed, upper-cased, null when blank."""
    return F.upper(blank_to_null(c))


def _money_text(x: Column) -> Column:
    body = F.format_number(F.abs(x), 2)
    return F.when(x.isNull(), F.lit("None")).when(
        x < 0, F.concat(F.lit("$-"), body)
    ).otherwise(F.concat(F.lit("$"), body))


def _fixed1(x: Column) -> Column:
    return F.when(x.isNull(), F.lit("None")).otherwise(F.format_string("%.1f", x))


def kpi_labels(total_orders: Column | str, total_revenue: Column | str,
               on_time_pct: Column | str, avg_days: Column | str) -> list[Column]:
    """Display text of the headline figures: ``1500``, ``$1,234.50``, ``50.0%``, ``11.2 days``."""
    o = _col(total_orders)
    return [
        F.when(o.isNull(), F.lit("None")).otherwise(o.cast("string")).alias("orders_text"),
        _money_text(_col(total_revenue)).alias("revenue_text"),
        F.concat(_fixed1(_col(on_time_pct)), F.lit("%")).alias("on_time_text"),
        F.concat(_fixed1(_col(avg_days)), F.lit(" days")).alias("days_text"),
    ]
