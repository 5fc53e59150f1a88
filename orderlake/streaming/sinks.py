"""An exactly-once, restartable sink for streaming aggregates on plain Parquet.

Each micro-batch's updated rows are written under ``batch_id=<n>``, replacing
whatever an interrupted attempt of the same batch left there, so a restart
that replays a batch gives the same files. The current table is the newest
row of each key across batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def update_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch's updates idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Newest version of each key in an update log (grouped ``max_by`` on the batch id)."""
    log = spark.read.parquet(path)
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run_available(query_builder, checkpoint: str, sink_path: str, output_mode: str = "update"):
    """Run a streaming DataFrame over all data available now into an update log; returns when done."""
    q = (query_builder.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(update_log_writer(sink_path))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q
