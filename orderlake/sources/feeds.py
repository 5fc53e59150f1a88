"""The order feed in other formats: JSON lines and Parquet, read with the fixed feed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.schemas import ORDER_FEED

# Storage folder that holds the folders of about this many source files.
GROUP, GROUP_FILES = "file_group", 64


def write_feed_copy(rows: DataFrame, path: str, fmt: str, schema: StructType = ORDER_FEED) -> None:
    """Write the feed columns as ``fmt`` files, one file per source file, in folders named after it.

    Each task stores its folders in one of its own: it is moved into place
    at once, and readers list it with one task instead of one per source file.
    """
    cols = [f.name for f in schema.fields]
    n_files = rows.select("source_file").distinct().count()
    n_tasks = max(rows.sparkSession.sparkContext.defaultParallelism, n_files // GROUP_FILES + 1)
    (rows.select(*cols, F.pmod(F.hash("source_file"), F.lit(n_tasks)).alias(GROUP), "source_file")
     .repartitionById(n_tasks, F.col(GROUP))
     .write.mode("error").partitionBy(GROUP, "source_file").format(fmt).save(path))


def scan_feed(spark: SparkSession, path: str, fmt: str, schema: StructType = ORDER_FEED) -> DataFrame:
    """Read feed files of format ``fmt`` in place with the fixed schema, plus ``source_file``.

    Fields absent from a record are null and unknown fields are ignored. The
    source file comes from the partition folder when there is one, otherwise
    from the file's own path.
    """
    df = spark.read.format(fmt).schema(StructType(schema.fields)).load(path)
    if "source_file" in df.columns:
        return df.select(*[f.name for f in schema.fields], "source_file")
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether both hold the same rows, repeats counted, by number of rows and sum of row hashes."""
    def digest(rows: DataFrame) -> tuple:
        hashed = F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\x00null")) for c in left.columns))
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(hashed.cast("decimal(38,0)"))).first())
    return digest(left) == digest(right)
