"""Money and ratio expressions.

Revenue is computed in decimals so that sums do not depend on the order in
which partitions are combined; prices and discounts are taken to four
decimal places. Results are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type of a line's revenue: decimal(14,4) * decimal(10,0) * decimal(10,4).
MONEY = "decimal(32,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_revenue(price: Column | str, quantity: Column | str, discount: Column | str) -> Column:
    """``price * quantity * (1 - discount)`` computed exactly as a decimal(32,8)."""
    p = _col(price).cast("decimal(14,4)")
    q = _col(quantity).cast("decimal(10,0)")
    d = _col(discount).cast("decimal(10,4)")
    return (p * q * (F.lit(1).cast("decimal(1,0)") - d)).cast(MONEY)


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def round_money(c: Column | str, n: int = 2) -> Column:
    """Exact half-to-even rounding of a decimal amount, returned as double."""
    return F.bround(_col(c), n).cast("double")


def round_even(c: Column | str, n: int) -> Column:
    """Half-to-even rounding of a double: scale, round to the nearest even integer, unscale."""
    scale = float(10**n)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as double, null when ``b`` is zero or null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def pct(part: Column | str, whole: Column | str, n: int = 1) -> Column:
    """``part * 100 / whole`` rounded half to even to ``n`` decimals; null when ``whole`` is 0."""
    return round_even(F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double")), n)
