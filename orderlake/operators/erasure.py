"""Erasing customers: their personal data leaves the order rows, and stays out when old files are loaded again.

Who was erased is remembered only as hashes keyed with a secret. The secret
is kept by the caller, outside the tables: without it neither the list nor
the codes in the orders can be traced back to a customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import blank_to_null, customer_key

REDACTED = "REDACTED"
PERSONAL_COLUMNS = ("ship_name", "ship_address", "ship_postal_code")


def _keyed_hash(secret: str, kind: str, *values: Column) -> Column:
    # Null as soon as one value is null. The inner hashes keep ("ab", "c") apart from ("a", "bc").
    return F.upper(F.sha2(F.concat(F.lit(f"{secret}|{kind}"), *(F.sha2(v, 256) for v in values)), 256))


def customer_code(customer: Column | str, secret: str) -> Column:
    """The code that replaces a customer id in the orders."""
    return F.concat(F.lit("ERASED-"), F.substring(_keyed_hash(secret, "customer", customer_key(customer)), 1, 32))


def _place(address: str, city: str, secret: str) -> Column:
    return _keyed_hash(secret, "place", F.lower(blank_to_null(address)), F.lower(blank_to_null(city)))


def erasure_list(requests: DataFrame, secret: str) -> DataFrame:
    """The accounts to erase as ``(code, place)``; ``place`` stands for their address and city, null if either is blank."""
    return requests.select(customer_code("customer_id", secret).alias("code"), _place("address", "city", secret).alias("place")
                           ).where("code is not null").distinct()


def erase(orders: DataFrame, erasures: DataFrame, accounts: DataFrame, secret: str) -> DataFrame:
    """``orders`` with the personal data of erased customers replaced; every other value and row stays.

    An order belongs to an erased customer if it names them, or if it names
    no account and was shipped to their address. Of two erased customers at
    one address the one with the smaller code gets such an order. Nulls and
    blank customer ids stay. Erasing twice equals erasing once.
    """
    named = erasures.select(F.col("code").alias("_named")).distinct()
    residents = erasures.where("place is not null").groupBy(F.col("place").alias("_home")).agg(F.min("code").alias("_resident"))
    known = accounts.select(customer_key("customer_id").alias("_known")).where("_known is not null").distinct()
    joined = (orders.join(named, customer_code(orders["customer_id"], secret) == F.col("_named"), "left")
              .join(known, customer_key(orders["customer_id"]) == F.col("_known"), "left")
              .join(residents, _place("ship_address", "ship_city", secret) == F.col("_home"), "left"))
    code = F.coalesce("_named", F.when(F.col("_known").isNull(), F.col("_resident")))
    changed = {c: F.when(code.isNotNull() & F.col(c).isNotNull(), F.lit(REDACTED)).otherwise(F.col(c)) for c in PERSONAL_COLUMNS}
    changed["customer_id"] = F.when(code.isNotNull() & customer_key("customer_id").isNotNull(), code).otherwise(F.col("customer_id"))
    return joined.select(*(changed[c].alias(c) if c in changed else F.col(c) for c in orders.columns))
