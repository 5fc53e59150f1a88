"""How document filters interact: what each removes in every order in which they can be applied.

A document's outcome in all orders follows from the set of filters that it
fails, its mask. Documents are therefore counted per mask first, and only
these few cells are folded over the orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import documents
from orderlake.sources.tables import read_table

BLANKS = "\t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """Which filters a text fails by itself: A too short, B few different words, C many capitals, D symbols."""
    words = F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")
    size = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {"A": size < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * size,
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted per part, mask and label: (part, mask, good, toxic, n).

    Bit i of ``mask`` is set if the documents fail the i-th filter. The last
    one, E, is failed by a text that a document with a smaller doc_id has too.
    Equal texts have equal bits otherwise, so they are counted per part and
    label before they meet, and a text with any number of copies stays small.
    """
    bits = [F.when(failed, F.lit(1 << FILTERS.index(name))).otherwise(0)
            for name, failed in text_failures(F.coalesce("text", F.lit(""))).items()]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                       sum(bits[1:], bits[0]).alias("mask"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_key"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.coalesce(F.max(c) == 1, F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    rows = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    cell = ["part", "mask", "good", "toxic"]
    # Rows that repeat doc_id and text are neither's copy: they count as one document that is there several times.
    known = rows.where("doc_id is not null").groupBy("doc_id", "text_key", *cell).agg(F.count(F.lit(1)).alias("n"))
    copies = known.groupBy("text_key", *cell).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("text_key"))
    originals = F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    split = copies.withColumn("originals", originals).select(*cell, F.explode(F.array(
        F.struct(F.lit(0).alias("e"), F.col("originals").alias("n")),
        F.struct(F.lit(1 << FILTERS.index("E")).alias("e"), (F.col("n") - F.col("originals")).alias("n")))).alias("s"))
    counted = split.select("part", (F.col("mask") + F.col("s.e")).alias("mask"), "good", "toxic", F.col("s.n").alias("n"))
    # Without a doc_id, no other one is smaller.
    nameless = rows.where("doc_id is null").select(*cell, F.lit(1).cast("long").alias("n"))
    return counted.unionByName(nameless).groupBy(*cell).agg(F.sum("n").alias("n"))


def fold_orders(cells: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with the documents counted there.

    Each cell folds over the array of all orders: a step removes the cell's
    documents if they are still there and fail its filter. That gives one
    weighted struct per order and step, and those of a part are added up.
    """
    orders = F.array(*[F.array(*[F.lit(1 << FILTERS.index(f)) for f in order]) for order in permutations(FILTERS)])

    def follow(order: Column) -> Column:
        def step(state: Column, bit: Column) -> Column:
            fails, there = F.col("mask").bitwiseAND(bit) > 0, state["there"]
            lost = fails & there
            flags = {"kept": there & ~fails, "removed": lost, "redundant": fails & ~there, "unique_fails": F.col("mask") == bit,
                     "good_lost": lost & F.col("good"), "toxic_lost": lost & F.col("toxic")}
            counts = F.struct(*[F.when(flags[c], F.col("n")).otherwise(0).cast("long").alias(c) for c in COUNTS])
            return F.struct((there & ~fails).alias("there"), F.concat(state["steps"], F.array(counts)).alias("steps"))

        steps = "array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"
        start = F.struct(F.lit(True).alias("there"), F.array().cast(steps).alias("steps"))
        return F.aggregate(order, start, step, lambda state: state["steps"])

    folded = cells.select("part", F.posexplode(F.flatten(F.transform(orders, follow))).alias("at", "c"))
    sums = folded.groupBy("part", "at").agg(*[F.sum(f"c.{c}").alias(c) for c in COUNTS])
    names = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    named = sums.select("part", F.element_at(names, (F.floor(F.col("at") / 5) + 1).cast("int")).alias("filter_order"),
                        (F.col("at") % 5 + 1).cast("int").alias("step"), *COUNTS)
    return named.withColumn("shapley", F.sum("removed").over(
        Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes at each step of all 120 orders, per language.

    Null texts count as empty, null languages as the language ''. A document
    with several label rows is good (or toxic) if one of them says so. No
    documents give no rows. ``shapley`` adds up what a step's filter removes
    over all orders.
    """
    return fold_orders(failure_cells(docs, labels))


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The filter audit of all documents."""
    return audit_filters(documents(spark, root), read_table(spark, root, "labels"))
