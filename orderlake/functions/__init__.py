"""Column expressions shared by the operators (dates, money, text)."""

from orderlake.functions.dates import (
    days_between,
    month_label,
    month_start,
    utc_date,
    utc_hour,
    utc_month,
)
from orderlake.functions.money import (
    MONEY,
    net_revenue,
    pct,
    round_even,
    round_money,
    safe_ratio,
    to_double,
)
from orderlake.functions.text import blank_to_null, customer_key, file_stem, kpi_labels, strip_ws

__all__ = [
    "MONEY",
    "blank_to_null",
    "customer_key",
    "days_between",
    "file_stem",
    "kpi_labels",
    "month_label",
    "month_start",
    "net_revenue",
    "pct",
    "round_even",
    "round_money",
    "safe_ratio",
    "strip_ws",
    "to_double",
    "utc_date",
    "utc_hour",
    "utc_month",
]
