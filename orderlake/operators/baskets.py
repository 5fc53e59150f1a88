"""Products that the same orders hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of one order that a task pairs with the order's other products at a time.
SLICE = 200


def products_bought_together(fact: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs that at least ``min_orders`` orders hold together, more often than chance explains.

    ``lift`` is the pair's number of orders over the number expected if
    products were bought independently; only pairs above 1 are returned. A
    product held by fewer than ``min_orders`` orders cannot be in such a pair
    and is dropped before pairing. An order with very many products is cut
    into slices, each paired with the whole order by another task.
    """
    holds = fact.select("order_id", "product_id").distinct()
    orders = holds.agg(F.countDistinct("order_id")).scalar()
    counts = holds.groupBy("product_id").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= min_orders)
    kept = holds.join(counts.select("product_id"), "product_id", "left_semi")
    slices = kept.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
    kept = kept.join(slices, "order_id")
    a = kept.select("order_id", F.pmod(F.hash("product_id"), "slices").alias("slice"), F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
                    F.col("product_id").alias("product_b"))
    pairs = (a.join(b, ["order_id", "slice"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"), F.col("held").alias(f"held_{side}")),
                           f"product_{side}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("held_a").cast("double") * F.col("held_b"))
    return pairs.select("product_a", "product_b", "orders_together", lift.alias("lift")).where("lift > 1")
