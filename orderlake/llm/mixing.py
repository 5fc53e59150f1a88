"""Mix text sources into one training order whose source weights change over the course of training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import documents, materialize

# Words are runs of characters other than space and \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"
# A schedule is a list of (training progress from 0 to 1, weight), joined by straight lines.
# Sources take these in turn; their mean weights are 5, 2 and 1: the first kind of source fades
# from the mix during training while the third grows.
SCHEDULES = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5)))
MAX_REPEATS = 3
# Documents of a source are ordered by a hash, whose leading bits split a source into this many slices.
SLICE_BITS = 12


def mean_weight(schedule: Sequence[tuple[float, float]]) -> float:
    """Area under a schedule from progress 0 to 1."""
    return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(schedule, schedule[1:]))


def progress_at(share: Column, schedule: Sequence[tuple[float, float]]) -> Column:
    """Training progress at which a source has given ``share`` (0 to 1) of all words it will give.

    Inverts the area under the schedule piece by piece. On a piece that starts
    at progress t with weight w and slope s, an area y is reached after
    2y / (w + sqrt(w * w + 2sy)).
    """
    total, before = mean_weight(schedule), 0.0
    found = F.lit(1.0)
    pieces = []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        pieces.append((before, t0, t1, w0, (w1 - w0) / (t1 - t0)))
        before += (t1 - t0) * (w0 + w1) / 2
    for start, t0, t1, w0, slope in reversed(pieces):
        area = F.greatest(share * total - start, F.lit(0.0))
        root = w0 + F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * area, F.lit(0.0)))
        here = F.least(t0 + F.when(root > 0, 2 * area / root).otherwise(0.0), F.lit(t1))
        found = here if start == pieces[-1][0] else F.when(share * total < start + (t1 - t0) * (
            w0 + w0 + slope * (t1 - t0)) / 2, here).otherwise(found)
    return found


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size) to the words each source is to give: adds ``turn`` and ``target``.

    All targets together are as large as all sources. Sources by code point,
    null last, take the weights in turn. No target exceeds ``max_repeats``
    times its source's size; what a source cannot give is shared out again by
    weight. That ends where every uncapped source gets the same amount per
    unit of weight, so the capped ones are those with the least to give per
    unit, and one pass over the sources in that order finds them. This table
    has one row per source.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = max_repeats * F.col("source_size").cast("double")
    rows = (sizes.withColumn("turn", turn)
            .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("turn")))
            .withColumn("limit", limit))
    everywhere = Window.partitionBy(F.lit(0))
    order = everywhere.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Amount per unit of weight if exactly the sources before this one are capped. It falls from the
    # first source on whose limit it respects, so the largest such amount is the one that holds.
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(above), F.lit(0.0)))
             / F.sum("weight").over(rest))
    fits = rows.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everywhere))
    return fits.select("source", "source_size", "turn",
                       F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))


def with_offsets(rows: DataFrame, name: str) -> DataFrame:
    """Add the words of all rows of the same source that come before a row, in hash order.

    A source is summed slice by slice, so even one that holds most documents
    spreads over thousands of groups.
    """
    keys = ["source_key", "slice"]
    slices = rows.groupBy(*keys).agg(F.sum("words").alias("slice_words"))
    earlier = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*keys, F.coalesce(F.sum("slice_words").over(earlier), F.lit(0)).alias("slice_start"))
    inside = Window.partitionBy(*keys).orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(slices, keys).withColumn(
        name, F.col("slice_start") + F.coalesce(F.sum("words").over(inside), F.lit(0))).drop("slice_start")


def with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join one row per source to all its documents, slice by slice, so that no task gathers a whole source."""
    keys = ["source_key", "slice"]
    return rows.join(rows.select(*keys).distinct().join(per_source, "source_key"), keys)


def gap_fillers(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """Documents among ``rows`` that fill each source's ``gap``: the longest that still fits, again and again.

    Sizes are counted per source first, so the choice is a fold over the
    different sizes up to the gap, which are no more than the longest document
    has words; then as many documents of each size are taken, in hash order.
    """
    short = with_source(rows, gaps).where((F.col("words") > 0) & (F.col("words") <= F.col("gap")))
    sizes = short.groupBy("source_key", "gap", "words").agg(F.count(F.lit(1)).alias("n"))
    longest_first = F.sort_array(F.collect_list(F.struct("words", "n")), asc=False)
    item = "struct<words:bigint,take:bigint>"

    def step(state: Column, size: Column) -> Column:
        take = F.least(size["n"], F.floor(state["left"] / size["words"]))
        taken = F.when(take > 0, F.array(F.struct(size["words"].alias("words"), take.alias("take")))).otherwise(
            F.array().cast(f"array<{item}>"))
        return F.struct((state["left"] - take * size["words"]).alias("left"), F.concat(state["taken"], taken).alias("taken"))

    start = F.struct(F.floor(F.col("gap") + 1e-6).alias("left"), F.array().cast(f"array<{item}>").alias("taken"))
    takes = sizes.groupBy("source_key", "gap").agg(longest_first.alias("sizes")).select(
        "source_key", F.explode(F.aggregate("sizes", start, step, lambda state: state["taken"])).alias("t")).select(
        F.col("source_key").alias("take_key"), F.col("t.words").alias("take_words"), F.col("t.take").alias("take"))
    # Documents of one size are told apart by their place in hash order, found slice by slice.
    same = F.concat_ws(":", F.col("words").cast("string"), "source_key")
    listed = short.join(takes, (F.col("source_key") == F.col("take_key")) & (F.col("words") == F.col("take_words"))).select(
        same.alias("source_key"), F.col("source_key").alias("own_key"), "slice", "order", "doc_id", "size", "words", "take")
    chosen = with_offsets(listed, "place").where(F.col("place") < F.col("take") * F.col("words"))
    return with_offsets(chosen.drop("source_key", "place").withColumnRenamed("own_key", "source_key"), "offset")


def mixing_plan(docs: DataFrame, schedules: Sequence[Sequence[tuple[float, float]]] = SCHEDULES,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Say how often, and when, training reads each document.

    Returns (source, doc_id, size, rows, source_size, target, copies,
    positions). ``positions`` holds one training progress from 0 to 1 per
    copy. A source gives whole passes over its documents, then part of a pass
    in hash order; the gap that the first document too long for it would leave
    is filled with others, longest first, so that its words come near its target. The
    same rows give the same plan. Rows with equal source, doc_id and size are
    one entry, with their number in ``rows``. Null texts have size 0, null
    sources form one source; an empty table gives an empty plan.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    entries = materialize(
        docs.select("source", F.col("doc_id").cast("long"), size.alias("size"))
        .groupBy("source", "doc_id", "size").agg(F.count("*").alias("rows")), "sizes")
    order = F.xxhash64("doc_id", "size")
    # Null and every name get different keys.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    rows = entries.select("*", (F.col("size") * F.col("rows")).alias("words"), order.alias("order"),
                          F.shiftrightunsigned(order, 64 - SLICE_BITS).alias("slice"), key.alias("source_key"))
    sizes = entries.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(sizes, [mean_weight(s) for s in schedules], max_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.select("source_size", "turn", "target", passes.alias("passes"), key.alias("source_key"),
                             (F.col("target") - passes * F.col("source_size")).alias("part"))

    # Stored, because the gaps, their fillers and the plan all start from it.
    placed = materialize(with_source(with_offsets(rows, "offset"), targets).withColumn(
        "chosen", F.col("offset") + F.col("words") <= F.col("part")), "placed")
    gaps = materialize(placed.groupBy("source_key").agg(
        (F.first("part") - F.sum(F.when(F.col("chosen"), F.col("words")).otherwise(0))).alias("gap")), "gaps")
    fill = gap_fillers(placed.where(~F.col("chosen")).select("source_key", "slice", "order", "doc_id", "size", "words"), gaps)
    fill = materialize(fill, "fillers").select(
        F.col("source_key").alias("fill_key"), F.col("order").alias("fill_order"),
        F.col("doc_id").alias("fill_id"), F.col("size").alias("fill_size"), F.col("offset").alias("fill_place"))
    match = ((F.col("source_key") == F.col("fill_key")) & (F.col("order") == F.col("fill_order"))
             & F.col("doc_id").eqNullSafe(F.col("fill_id")) & (F.col("size") == F.col("fill_size")))
    # Fillers follow the chosen documents in the partial pass.
    placed = with_source(placed.join(fill, match, "left"), gaps).withColumn(
        "fill_offset", F.col("part") - F.col("gap") + F.col("fill_place")).withColumn("extra", F.col("chosen") | F.col("fill_key").isNotNull())

    copies = F.least(F.col("passes") + F.col("extra").cast("int"), F.lit(max_repeats)).cast("int")
    # Middle of each copy in the words that its source gives.
    offset = lambda i: F.when(i == F.col("passes"), F.coalesce("fill_offset", "offset")).otherwise(F.col("offset"))
    share = lambda i: F.least((i * F.col("source_size") + offset(i) + F.col("words") / 2)
                              / F.greatest("target", F.lit(1.0)), F.lit(1.0))
    position = lambda i: F.coalesce(*(F.when(F.col("turn") == t, progress_at(share(i), s))
                                      for t, s in enumerate(schedules)))
    positions = F.array(*(F.when(F.col("copies") > i, position(F.lit(i))) for i in range(max_repeats)))
    return placed.withColumn("copies", copies).select(
        "source", "doc_id", "size", "rows", "source_size", "target", "copies",
        F.array_compact(positions).alias("positions"))


def mix_documents(docs: DataFrame, schedules: Sequence[Sequence[tuple[float, float]]] = SCHEDULES,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with their own columns.

    See ``mixing_plan``. The result is range-sorted by training position.
    """
    plan = mixing_plan(docs, schedules, max_repeats).select(
        F.col("source").alias("_source"), F.col("doc_id").alias("_id"), F.col("size").alias("_size"),
        F.explode("positions").alias("_position"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    rows = docs.join(plan, docs["source"].eqNullSafe(plan["_source"]) & docs["doc_id"].eqNullSafe(plan["_id"])
                     & (size == plan["_size"]))
    return rows.orderBy("_position", "doc_id").select(*(docs[c] for c in docs.columns))


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus under ``root``: its source's target and the words the mix takes, in training order."""
    plan = mixing_plan(documents(spark, root))
    rows = plan.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "source", "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
