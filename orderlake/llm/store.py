"""Tables of a corpus and intermediate results shared between executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.context import work_dir
from orderlake.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from the files: a lost executor costs a re-read,
    and an expensive step runs once however many times its result is used.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts(sizes: Iterable[int], most: int) -> Iterator[slice]:
    """Cut rows of the given sizes into slices of at most ``most`` in total; a larger row stands alone."""
    start = total = end = 0
    for end, size in enumerate(sizes, 1):
        if total and total + size > most:
            yield slice(start, end - 1)
            start, total = end - 1, 0
        total += size
    if start < end:
        yield slice(start, end)
