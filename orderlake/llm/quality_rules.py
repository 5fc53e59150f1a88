"""Keep or reject documents by fixed limits and a decision list learned from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import documents
from orderlake.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Labelled documents to learn from, picked by a hash of their id; they are held on the driver.
MAX_LABELLED = 20_000
THRESHOLDS = 40
MAX_CONDITIONS = 4
MAX_RULES = 12
# A rule must be right about at least this share of the documents that it rejects in the pruning part.
MIN_PRECISION = 0.9


@dataclass(frozen=True)
class Condition:
    """A statistic at least (or at most) a threshold."""

    statistic: str
    at_least: bool
    threshold: float

    def holds(self, value: float) -> bool:
        return value >= self.threshold if self.at_least else value <= self.threshold

    def column(self, source: str) -> Column:
        value = F.col(source)[self.statistic]
        return value >= self.threshold if self.at_least else value <= self.threshold


def with_statistics(docs: DataFrame) -> DataFrame:
    """(row, stats): each document's own columns as one struct, and statistics of its whole text.

    Counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.
    Shares, for the learned rules: the same per word or per line, and upper-case
    letters, exclamation marks and different words.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), text.alias("text")).select(
        "row", "text", F.array_remove(F.split("text", BLANKS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n = F.size("words")
    # A hash for each run of five words, by the place of its first word.
    runs = F.when(n >= REPEAT_WORDS, F.transform(
        F.sequence(F.lit(0), n - REPEAT_WORDS),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(REPEAT_WORDS)))))
    rows = rows.select("row", "text", "words", "lines", runs.alias("runs"))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    # Only texts with a repeated run go on: equal runs meet by sorting, and their places are put in order again.
    rows = rows.withColumn("sorted", F.when(repeats, F.sort_array(
        F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))))
    same = lambda x, i: F.coalesce(F.get("sorted", i)["run"] == x["run"], F.lit(False))
    rows = rows.withColumn("places", F.sort_array(F.transform(
        F.filter("sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("places", lambda x, i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get("places", i + 1) - x, F.lit(REPEAT_WORDS)))),
        F.lit(0), lambda a, b: a + b)
    counts = rows.select(
        "row", n.cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("words")).alias("n_different"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_upper"), F.regexp_count("text", F.lit("!")).alias("n_exclaimed"))
    per = lambda part, whole: (F.col(part) / F.greatest(F.col(whole), F.lit(1))).alias(part.removeprefix("n_") + "_share")
    # A filter on a statistic would be moved below this step and compute it again for each of its terms;
    # it cannot move below the explosion of a one-element list.
    return counts.select("row", F.explode(F.array(F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        per("word_chars", "n_words"), per("n_symbols", "n_words"), per("n_dup_lines", "n_lines"),
        per("n_repeat_words", "n_words"), per("n_upper", "word_chars"), per("n_exclaimed", "n_words"),
        per("n_different", "n_words")))).alias("stats"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    words = F.col("stats")["n_words"]
    return (words < MIN_WORDS) | (100 * F.col("stats")["n_repeat_words"] > MAX_REPEAT_PERCENT * words)


def learn_rules(samples: Sequence[tuple[dict[str, float], bool]]) -> list[list[Condition]]:
    """Rules that pick out the samples marked True (bad), by sequential covering.

    A rule grows on two thirds of the samples: the condition that best
    separates what the rule still covers is added until no good sample is
    left. Then its last conditions are cut off as long as that does not make
    it worse on the other third. Samples that a rule covers are taken out and
    the next one is grown, until a rule is too often wrong. Sets of samples
    are bits of one integer, so a condition is tried with a few operations.
    """
    size = len(samples)
    third = sum(1 << i for i in range(2, size, 3))
    bad = sum(1 << i for i, (_, is_bad) in enumerate(samples) if is_bad)
    tests: dict[Condition, int] = {}
    for name in samples[0][0] if samples else ():
        values = [s[name] for s, _ in samples]
        ordered = sorted(values)
        for cut in sorted({ordered[i * (size - 1) // THRESHOLDS] for i in range(THRESHOLDS + 1)}):
            for at_least in (True, False):
                c = Condition(name, at_least, float(cut))
                tests[c] = sum(1 << i for i, v in enumerate(values) if c.holds(v))
    rules, left = [], (1 << size) - 1
    while len(rules) < MAX_RULES:
        grow, check = left & ~third, left & third
        rule, covered = [], grow
        while len(rule) < MAX_CONDITIONS and covered & ~bad and covered & bad:
            right, total = (covered & bad).bit_count(), covered.bit_count()

            def gain(mask: int) -> float:
                kept = covered & mask
                p, n = (kept & bad).bit_count(), kept.bit_count()
                return p * (p / n - right / total) if p else 0.0
            best = max(tests, key=lambda c: gain(tests[c]))
            if gain(tests[best]) <= 0:
                break
            rule.append(best)
            covered &= tests[best]

        def worth(length: int) -> float:
            kept = check
            for c in rule[:length]:
                kept &= tests[c]
            p, n = (kept & bad).bit_count(), kept.bit_count()
            return p / (n + 1)
        if not rule:
            break
        length = max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))
        rule, hit = rule[:length], left
        for c in rule:
            hit &= tests[c]
        judged = hit & third
        if not judged or (judged & bad).bit_count() < MIN_PRECISION * judged.bit_count():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def labelled_rules(docs: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Learn from documents whose label ``quality`` is 0 or 1, leaving out those that fail the fixed limits."""
    picked = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").cast("long").alias("label_id")).agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("label_id"), "label_id").limit(MAX_LABELLED))
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(picked), F.col("doc_id") == F.col("label_id")).select("doc_id", "text", "quality")
    rows = with_statistics(own).select("row.doc_id", "row.quality", base_failed().alias("failed"), "stats.*").collect()
    rows = sorted((r.asDict() for r in rows if not r["failed"]), key=lambda r: (hash(r["doc_id"]) * 2654435761 % 2 ** 32, r["doc_id"]))
    names = [c for c in (rows[0] if rows else ()) if c.endswith("_share") or c == "n_words"]
    return learn_rules([({c: r[c] for c in names}, r["quality"] == 0) for r in rows])


def verdict(rules: Sequence[Sequence[Condition]]) -> Column:
    """The decision list as one conditional expression: the first rule that holds rejects, otherwise keep."""
    out = F.when(base_failed(), F.lit(False))
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column("stats")
        out = out.when(holds, F.lit(False))
    return out.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(row, stats, base_failed, kept) for every document; ``row`` holds its own columns.

    Null texts have no words and fail. Repeated rows are judged alike. Without
    usable labels only the fixed limits reject.
    """
    rules = labelled_rules(docs, labels)
    return with_statistics(docs).select("row", "stats", base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns."""
    return judge_documents(docs, labels).where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and verdict for each document of the corpus under ``root``."""
    return judge_documents(documents(spark, root), read_table(spark, root, "labels")).select(
        "row.doc_id", *(F.col("stats")[c].alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")
