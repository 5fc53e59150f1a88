"""Preparation layer: canonical form, validation rules, deduplication, enrichment and masking.

These steps turn raw rows into the curated order layer. None of them drops a
row silently: validation returns every row with its reasons, and the caller
splits accepted from rejected rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import blank_to_null, customer_key, strip_ws
from orderlake.operators.marts import shipping_performance
from orderlake.operators.staging import line_revenue_inputs, order_totals
from orderlake.schemas import ORDER_COLUMNS, ORDER_TEXT_COLUMNS

RAW_ORDER_COLUMNS = ORDER_COLUMNS + ["source_file", "landed_at"]

# Validation rules of an order row, in report order.
ORDER_RULES = [
    "customer_missing", "customer_unknown", "required_before_order",
    "shipped_before_order", "freight_negative",
]
# Validation rules of a line row, in report order.
LINE_RULES = [
    "quantity_not_positive", "discount_out_of_range", "price_negative",
    "order_unknown", "product_unknown",
]


def country_spellings(rows: DataFrame, column: str = "ship_country") -> DataFrame:
    """One canonical spelling per case-insensitive country: the most frequent trimmed form.

    Ties go to the smallest string. Returns ``(country_group, canonical)`` with
    one row per group; the groups are few next to the rows.
    """
    trimmed = blank_to_null(column)
    counts = (rows.select(trimmed.alias("spelling"))
              .where(F.col("spelling").isNotNull())
              .groupBy(F.lower("spelling").alias("country_group"), "spelling")
              .count())
    return counts.groupBy("country_group").agg(
        F.min_by("spelling", F.struct((-F.col("count")).alias("n"), F.col("spelling").alias("s")))
        .alias("canonical"))


def normalize_orders(rows: DataFrame) -> DataFrame:
    """Trim text, turn empty text into null, upper-case customer codes, one spelling per country.

    Non-text columns and ``source_file`` stay as they are; the row count is unchanged.
    """
    text = {c: blank_to_null(c) for c in ORDER_TEXT_COLUMNS}
    text["customer_id"] = customer_key("customer_id")
    cleaned = rows.withColumns(text)
    spellings = country_spellings(rows)
    joined = cleaned.join(spellings, F.lower(cleaned["ship_country"]) == spellings["country_group"], "left")
    return joined.select(
        *[F.col("canonical").alias(c) if c == "ship_country" else cleaned[c] for c in RAW_ORDER_COLUMNS])


def _reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def _known_customers(accounts: DataFrame) -> DataFrame:
    keys = accounts.select(customer_key("customer_id").alias("known_customer")).distinct()
    return keys


def order_rule_checks(known: Column | None = None) -> list[tuple[str, Column]]:
    """The order rules as (name, broken-if) pairs; ``known`` is true when the customer exists."""
    key = customer_key("customer_id")
    od, rd, sd, fr = (F.col(c) for c in ("order_date", "required_date", "shipped_date", "freight"))
    checks = [("customer_missing", key.isNull())]
    if known is not None:
        checks.append(("customer_unknown", key.isNotNull() & ~known))
    checks += [
        ("required_before_order", od.isNull() | rd.isNull() | (rd < od)),
        ("shipped_before_order", sd.isNotNull() & od.isNotNull() & (sd < od)),
        ("freight_negative", fr.isNull() | (fr < 0)),
    ]
    return checks


def with_order_reasons(rows: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Add ``reasons`` (broken rules in rule order) and ``valid`` to order rows.

    Without ``accounts`` the unknown-customer rule is not applied.
    """
    if accounts is None:
        checks = order_rule_checks(None)
        out = rows
    else:
        known = _known_customers(accounts)
        out = rows.join(known, customer_key(rows["customer_id"]) == known["known_customer"], "left")
        checks = order_rule_checks(F.col("known_customer").isNotNull())
    out = out.withColumn("reasons", _reasons(checks))
    if accounts is not None:
        out = out.drop("known_customer")
    return out.withColumn("valid", F.size("reasons") == 0)


def validate_orders(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every order row with the rules it breaks; repeated rows stay repeated."""
    return with_order_reasons(rows, accounts).select("order_id", "source_file", "landed_at", "reasons", "valid")


def validate_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with the range and lookup rules it breaks.

    Known order ids are deduplicated before the join so each line matches at
    most once; the product list is broadcast only below a checked size.
    """
    known_orders = orders.select(F.col("order_id").alias("known_order")).distinct()
    known_products = products.select(F.col("product_id").alias("known_product")).distinct()
    out = (lines
           .join(known_orders, lines["order_id"] == known_orders["known_order"], "left")
           .join(known_products, lines["product_id"] == known_products["known_product"], "left"))
    q, d, p = F.col("quantity"), F.col("discount"), F.col("unit_price")
    checks = [
        ("quantity_not_positive", q.isNull() | (q <= 0)),
        ("discount_out_of_range", d.isNull() | (d < 0) | (d > 1)),
        ("price_negative", p.isNull() | (p < 0)),
        ("order_unknown", F.col("known_order").isNull()),
        ("product_unknown", F.col("known_product").isNull()),
    ]
    return out.select("order_id", "product_id", "source_file",
                      _reasons(checks).alias("reasons")).withColumn("valid", F.size("reasons") == 0)


def dedupe_latest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values, taken whole.

    Written as a grouped ``max_by`` rather than a ranking window, so each task
    pre-aggregates before the shuffle and a key holding many rows is reduced
    on the map side instead of landing whole in one task. Of different rows
    with equal ``order_by`` values every run takes the same one.
    """
    cols = rows.columns
    rest = [c for c in cols if c not in keys]
    ordering = F.struct(*order_by, F.xxhash64(*rest))
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*cols)


def dedupe_latest_orders(rows: DataFrame) -> DataFrame:
    """The latest delivery of each order id (greatest landed_at, then source_file)."""
    return dedupe_latest(rows, ["order_id"], ["landed_at", "source_file"])


CURATED_COLUMNS = [
    "order_id", "customer_id", "order_date", "required_date", "shipped_date", "ship_country",
    "freight", "total_items", "total_revenue", "shipping_performance",
]


def curated_split(rows: DataFrame, lines: DataFrame, lineage: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Normalize and validate orders; return (curated orders, rejected rows with reasons).

    An unknown customer does not reject a row. Accepted rows are deduplicated
    to the latest delivery and get their line totals (0 without lines).
    ``lineage`` names further columns of the delivery to keep.
    """
    checked = with_order_reasons(normalize_orders(rows), None)
    rejected = checked.where(~F.col("valid")).drop("valid")
    accepted = dedupe_latest_orders(checked.where(F.col("valid")).drop("reasons", "valid"))
    totals = order_totals(lines)
    curated = accepted.join(totals, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "required_date", "shipped_date", "ship_country",
        "freight",
        F.coalesce("total_items", F.lit(0).cast("long")).alias("total_items"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        shipping_performance().alias("shipping_performance"), *lineage,
    )
    return curated, rejected


def _unknown(c: Column) -> Column:
    return F.coalesce(c, F.lit("unknown"))


def enrich_lines(lines: DataFrame, orders: DataFrame, products: DataFrame, accounts: DataFrame,
                 exact: bool = False) -> DataFrame:
    """Lines joined to their orders, with product and customer attributes or 'unknown'.

    The row count equals the product-revenue mart's: both dimensions have one
    row per key and are left-joined.
    """
    rev = line_revenue_inputs(lines).select("order_id", "product_id", "total_price")
    fact = rev.join(orders.select("order_id", "order_date", "customer_id"), "order_id", "inner")
    prod = products.select(
        F.col("product_id").alias("p_id"), strip_ws("product_name").alias("p_name"),
        F.col("category").alias("p_cat"))
    acct = accounts.select(
        customer_key("customer_id").alias("a_key"), F.col("company_name").alias("a_company"),
        F.col("country").alias("a_country"))
    out = (fact.join(prod, fact["product_id"] == prod["p_id"], "left")
           .join(acct, customer_key(fact["customer_id"]) == acct["a_key"], "left"))
    rev_col = F.col("total_price") if exact else F.col("total_price").cast("double")
    return out.select(
        "order_id", "product_id", rev_col.alias("net_revenue"), "order_date",
        _unknown(F.col("p_name")).alias("product_name"),
        _unknown(F.col("p_cat")).alias("category"),
        "customer_id",
        _unknown(F.col("a_company")).alias("company_name"),
        _unknown(F.col("a_country")).alias("customer_country"),
    )


def mask_pii(rows: DataFrame, salt: str) -> DataFrame:
    """Pseudonymize ship names (salted SHA-256), redact addresses, mask postal codes past 2 characters.

    Equal names give equal tokens under one salt; nulls stay null.
    """
    name = F.sha2(F.concat(F.lit(salt), F.lit("|"), F.col("ship_name")), 256)
    address = F.when(F.col("ship_address").isNotNull(), F.lit("REDACTED"))
    pc = F.col("ship_postal_code")
    postal = F.concat(F.substring(pc, 1, 2), F.repeat(F.lit("*"), F.greatest(F.length(pc) - 2, F.lit(0))))
    return rows.withColumns({"ship_name": name, "ship_address": address, "ship_postal_code": postal})
