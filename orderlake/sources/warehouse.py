"""Storage layout of the raw tables and the published marts.

Each load writes a folder of its own and is then added to the table's list of
loads; of a file loaded several times, readers see the rows of the newest load
only. They find it in short lists of the source files that each load holds. So reloading a file replaces exactly that file's rows and leaves all
other files untouched, and a load that stopped halfway is never seen. Within a
load, rows are partitioned by a hash of the source file, with a fixed number
of parts: the number of stored files follows the amount of data, not the
number of source files. Existing raw rows are adopted in place as the table's
base instead of being copied.

Marts and reports are published as immutable versions: each build writes a
new folder, then appends one pointer row naming it. Readers follow the
newest pointer, so they never see a half-written version. Tables that belong
together are released together: one more pointer names the version of each.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType, TimestampType

from orderlake.operators.erasure import erase
from orderlake.schemas import CLUSTER_KEYS, FEEDS

LOAD = "load"
PART = "file_part"
PARTS = 64
EMPTIED = "emptied"


def new_version() -> str:
    """A name for something written now; later names sort after earlier ones."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def raw_schema(table: str) -> StructType:
    """Feed columns, then the load time and the file key."""
    return StructType(FEEDS[table].fields + [
        StructField("ingested_at", TimestampType()), StructField("source_file", StringType())])


class Warehouse:
    """Raw tables and published versions under one shared root folder.

    A raw table is an adopted base dataset (existing raw rows, left where they
    are) plus an overlay written by loads and partitioned by source file hash. A
    file present in the overlay hides all of its base rows, so reloading a
    file replaces exactly that file's rows without rewriting anything else.

    A warehouse from which customers were erased needs the ``secret`` of that
    erasure for every load of orders, so that no file brings their data back.
    """

    def __init__(self, spark: SparkSession, root: str, secret: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.secret = secret
        self._created = False

    # ---- raw tables ------------------------------------------------------------------------

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def create_raw_tables(self) -> None:
        """Create both raw tables, empty, if they do not exist yet (an existing table is left alone)."""
        if self._created:
            return
        for table in FEEDS:
            empty = self.spark.createDataFrame([], raw_schema(table)).withColumns(
                {EMPTIED: F.lit(False), LOAD: F.lit("none"), PART: F.lit(0)})
            empty.write.mode("ignore").partitionBy(LOAD, PART).parquet(f"{self.raw_path(table)}/files")
        self._created = True

    def adopt(self, table: str, path: str, time_column: str = "ingested_at") -> None:
        """Register an existing dataset of raw rows as the table's base, without copying it.

        Adopting a path that is already a base changes nothing.
        """
        self.create_raw_tables()
        if any(p == path for p, _ in self._bases(table)):
            return
        entry = self.spark.createDataFrame([(path, time_column)], "path string, time_column string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.raw_path(table)}/_bases")

    def _bases(self, table: str) -> list[tuple[str, str]]:
        try:
            rows = self.spark.read.parquet(f"{self.raw_path(table)}/_bases").collect()
        except AnalysisException:
            return []
        return [(r.path, r.time_column) for r in rows]

    def _loads(self, table: str) -> list[Row]:
        """The finished loads, and whether each has a list of its source files (those stored by earlier releases have none)."""
        try:
            return self.spark.read.schema("load string, listed boolean").parquet(f"{self.raw_path(table)}/_loads").collect()
        except AnalysisException:
            return []

    def _newest_loads(self, table: str, loads: list[Row], rows: DataFrame) -> DataFrame:
        """For each source file of the ``loads``, whose rows are ``rows``, the newest load that holds it."""
        listed, others = ([r.load for r in loads if bool(r.listed) is kept] for kept in (True, False))
        held = rows.where(F.col(LOAD).isin(others)).select("source_file", LOAD)
        if listed:
            lists = self.spark.read.schema(f"source_file string, {LOAD} string").parquet(f"{self.raw_path(table)}/source_files")
            lists = lists.where(F.col(LOAD).isin(listed))
            held = lists.unionByName(held) if others else lists
        return held.groupBy("source_file").agg(F.max(LOAD).alias("_newest"))

    def raw(self, table: str, files: DataFrame | None = None) -> DataFrame:
        """Current rows of a raw table: base rows of files never reloaded, plus each loaded file's newest rows.

        ``files`` (``source_file``) picks the rows of those files; the base is
        searched only for files that no load holds.
        """
        cols = [f.name for f in raw_schema(table).fields]
        schema = StructType(raw_schema(table).fields + [
            StructField(EMPTIED, BooleanType()), StructField(LOAD, StringType()), StructField(PART, IntegerType())])
        loads = self._loads(table)
        rows = self.spark.read.schema(schema).parquet(f"{self.raw_path(table)}/files").where(F.col(LOAD).isin([r.load for r in loads]))
        newest = self._newest_loads(table, loads, rows)
        out = rows.where(~F.col(EMPTIED))
        if len(loads) > 1:
            held = newest.withColumnRenamed("source_file", "_file")
            out = out.join(held, F.col("source_file").eqNullSafe(F.col("_file")) & (F.col(LOAD) == F.col("_newest")), "left_semi")
        if files is not None:
            out = out.join(files, "source_file", "left_semi")
        out = out.select(*cols)
        for path, time_column in self._bases(table):
            base = self.spark.read.parquet(path).select(
                *[F.col(time_column).alias(c) if c == "ingested_at" else F.col(c) for c in cols])
            if files is not None:
                base = base.join(files.join(newest, "source_file", "left_anti"), "source_file", "left_semi")
            elif loads:
                base = base.join(newest, "source_file", "left_anti")
            out = base.select(*cols).unionByName(out)
        return out

    def replace_files(self, table: str, rows: DataFrame, emptied: DataFrame | None = None) -> None:
        """Replace the rows of every file present in ``rows``; files listed in ``emptied`` lose all theirs.

        One write covers all files, whose names never pass through the driver.
        Rows are clustered by file and sorted by the table's keys within each
        file. An emptied file gets one marker row, which hides its earlier rows
        and is never read as data. The write can be run again.
        """
        self.create_raw_tables()
        if table == "raw_orders" and self.has("erasures"):
            if self.secret is None:
                raise ValueError("customers were erased from this warehouse: open it with the secret of the erasure to load orders")
            rows = erase(rows, self.current("erasures"), self.current("customer_accounts"), self.secret)
        keyed = rows.select(*[f.name for f in raw_schema(table).fields], F.lit(False).alias(EMPTIED))
        if emptied is not None:
            marks = emptied.select("source_file", F.lit(True).alias(EMPTIED)).distinct()
            keyed = keyed.unionByName(marks, allowMissingColumns=True)
        # Rebalancing lets adaptive execution size the write tasks by bytes:
        # small parts share a task, a large part is split across several.
        keyed = (keyed.withColumn(PART, F.pmod(F.hash("source_file"), F.lit(PARTS))).hint("rebalance", PART)
                 .sortWithinPartitions(PART, "source_file", *CLUSTER_KEYS[table]))
        load = new_version()
        stored = f"{self.raw_path(table)}/files/{LOAD}={load}"
        keyed.write.mode("error").partitionBy(PART).parquet(stored)
        (self.spark.read.schema("source_file string").parquet(stored).distinct()
         .write.mode("error").parquet(f"{self.raw_path(table)}/source_files/{LOAD}={load}"))
        self.spark.createDataFrame([(load, True)], "load string, listed boolean").coalesce(1).write.mode("append").parquet(f"{self.raw_path(table)}/_loads")

    def delete_file(self, table: str, key: str) -> None:
        """Remove every row of one source file from a raw table."""
        self.replace_files(table, self.spark.createDataFrame([], raw_schema(table)),
                           self.spark.createDataFrame([(key,)], "source_file string"))

    # ---- published versions -----------------------------------------------------------------

    def _versions(self, name: str) -> str:
        return f"{self.root}/published/{name}"

    def _write_version(self, name: str, df: DataFrame, partition_by: list[str] | None,
                       column: str | None, parts: list[str] | None, visible: list[str]) -> str:
        version = new_version()
        writer = df.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self._versions(name)}/data/{version}")
        pointer = self.spark.createDataFrame(
            [(version, column, parts, visible)],
            "version string, part_column string, parts array<string>, columns array<string>")
        pointer.coalesce(1).write.mode("append").parquet(f"{self._versions(name)}/pointer")
        return f"{self._versions(name)}/data/{version}"

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                visible: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new full version of ``name``, then point readers at it.

        ``visible`` lists the columns readers see (by default all of ``df``'s);
        partition columns outside it are storage only. Returns the new version.
        """
        visible = visible or list(df.columns)
        column = partition_by[0] if partition_by and len(partition_by) == 1 else None
        path = self._write_version(name, df, partition_by, column, None, visible)
        return self.spark.read.parquet(path).select(*visible)

    def publish_parts(self, name: str, df: DataFrame, column: str, parts: list[str],
                      visible: list[str]) -> DataFrame:
        """Write a version that replaces only the listed partitions of ``name``.

        ``df`` must hold the complete new content of those partitions; every
        other partition keeps the content of earlier versions.
        """
        self._write_version(name, df.where(F.col(column).isin(parts)), [column], column, list(parts), visible)
        return self.current(name)

    def _pointers(self, name: str) -> list[Row]:
        return sorted(self.spark.read.parquet(f"{self._versions(name)}/pointer").collect(), key=lambda r: r.version)

    def has(self, name: str) -> bool:
        """Whether any version of ``name`` was published."""
        try:
            return bool(self._pointers(name))
        except AnalysisException:
            return False

    def release(self, name: str, tables: Sequence[str]) -> None:
        """Turn readers of ``released(name)`` to the newest versions of ``tables``, all at once."""
        versions = {table: self._pointers(table)[-1].version for table in tables}
        self.publish(name, self.spark.createDataFrame([(versions,)], "versions map<string, string>"))

    def released(self, name: str, storage_columns: bool = False) -> dict[str, DataFrame]:
        """The tables of the latest release, each as it was then."""
        versions = self.current(name).first().versions
        return {table: self.current(table, storage_columns, version) for table, version in versions.items()}

    def current(self, name: str, storage_columns: bool = False, version: str | None = None) -> DataFrame:
        """The newest content of ``name``, or that of ``version``: its last full version overlaid with later partial ones."""
        pointers = [p for p in self._pointers(name) if version is None or p.version <= version]
        fulls = [i for i, r in enumerate(pointers) if r.parts is None]
        if not fulls:
            raise ValueError(f"{name} has no full version; publish one before partial versions")
        full_at = fulls[-1]
        base, partials = pointers[full_at], pointers[full_at + 1:]
        claimed: set[str] = set()
        frames = []
        for p in reversed(partials):
            own = [x for x in p.parts if x not in claimed]
            if own:
                frames.append(self.spark.read.parquet(f"{self._versions(name)}/data/{p.version}")
                              .where(F.col(p.part_column).isin(own)))
                claimed.update(own)
        base_df = self.spark.read.parquet(f"{self._versions(name)}/data/{base.version}")
        if claimed:
            base_df = base_df.where(~F.col(base.part_column).isin(sorted(claimed)))
        frames.append(base_df)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        if storage_columns:
            return out
        return out.select(*pointers[-1].columns)
