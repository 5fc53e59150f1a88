"""Landing files: routing, record splitting, typed parsing, archiving and header drift.

A landing file arrives as one row ``(file_key, modified_at, size_bytes, body)``.
Only splitting a body into CSV records and fields runs in Python, which
passes the records of a body on in small batches while it reads it; routing,
typing, validation and per-file outcomes are Spark expressions and aggregates.

Parsing rules: the first record is the header and binds nothing (fields bind
by position); a leading byte-order mark and CRLF line ends are accepted;
quoted fields may hold commas, doubled quotes and line breaks; an empty field
or the text ``NULL`` is null. Blank records are not data rows.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from orderlake.functions import file_stem
from orderlake.operators.prepare import order_rule_checks
from orderlake.plans.context import work_dir
from orderlake.schemas import FEEDS, ROUTES

RECORDS = "file_key string, target_table string, line_number long, raw_line string, fields array<string>"

# Records and characters of text that a Python worker holds before it passes them on.
BATCH_RECORDS, BATCH_CHARS = 4_000, 2_000_000

# Names of stored files that the driver holds at a time while it lists a folder.
LISTING_BLOCK = 50_000

# Ship the record splitter to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BOM = "﻿"
# A whole quoted field with what must follow it, and the text of an unquoted one.
_QUOTED = re.compile(r'"([^"]*+(?:""[^"]*+)*+)"(?=,|\r?\n|\r?\Z)')
_PLAIN = re.compile(r"(?:[^,\r\n]|\r(?!\n|\Z))*+")


def _quoted_record(body: str, start: int) -> tuple[int, list[str]]:
    """End of the record at ``start`` and its fields; no fields if a quote is left open.

    A field is quoted if it starts with a quote; quotes inside other fields
    are plain text. A field whose closing quote is missing, or followed by
    more text, makes the record unreadable, and it ends with its first line.
    """
    at, fields = start, []
    while True:
        quoted = _QUOTED.match(body, at)
        if quoted:
            fields.append(quoted[1].replace('""', '"'))
            at = quoted.end()
        elif body.startswith('"', at):
            end = body.find("\n", start)
            return (len(body) if end < 0 else end), []
        else:
            plain = _PLAIN.match(body, at)
            fields.append(plain[0])
            at = plain.end()
        if not body.startswith(",", at):
            return body.find("\n", at) if "\n" in body[at:at + 2] else len(body), fields
        at += 1


def read_records(body: str) -> Iterator[tuple[int, str, list[str]]]:
    """Data records of one CSV text: line number (1 after the header), exact text and fields.

    Never raises: an unreadable record keeps its text and has no fields, so it
    fails the field count like any other malformed line.
    """
    at, header, number = int(body.startswith(_BOM)), True, 0
    while at < len(body):
        end = body.find("\n", at)
        end = len(body) if end < 0 else end
        fields = None
        if body.find('"', at, end) >= 0:
            end, fields = _quoted_record(body, at)
        text = body[at:end].removesuffix("\r")
        at = end + 1
        if header or not text:
            header = False
            continue
        number += 1
        yield number, text, text.split(",") if fields is None else fields


def split_records(body: str | None) -> list[dict]:
    """All records of :func:`read_records` at once, by name."""
    return [dict(zip(("line_number", "raw_line", "fields"), r)) for r in read_records(body or "")]


def record_batches(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each file ``(file_key, target_table, body)``, in batches that do not grow with the files."""
    types = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.list_(pa.string()))
    names = ("file_key", "target_table", "line_number", "raw_line", "fields")

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    rows, chars = [], 0
    for found in files:
        for file in zip(*found.columns):
            key, table, body = (v.as_py() for v in file)
            for number, text, fields in [(1, None, [])] if body is None else read_records(body):
                rows.append((key, table, number, text, fields))
                chars += len(text or "")
                if len(rows) >= BATCH_RECORDS or chars >= BATCH_CHARS:
                    yield batch(rows)
                    rows, chars = [], 0
    if rows:
        yield batch(rows)


def header_names(body: Column | str = "body") -> Column:
    """Header names of a CSV text: first line split on commas, BOM, spaces and CR removed."""
    b = F.col(body) if isinstance(body, str) else body
    first = F.regexp_replace(F.substring_index(b, "\n", 1), "^﻿", "")
    first = F.regexp_replace(first, "\r$", "")
    return F.when(F.length(b) > 0, F.transform(F.split(first, ","), lambda x: F.trim(x)))


# ---- routing -------------------------------------------------------------------------------

def route_files(files: DataFrame, routes: dict[str, str] = ROUTES) -> DataFrame:
    """Every landing file with its base name and target table (null when no route takes it).

    A key is routed when it ends in ``.csv`` (case-sensitive) and its base
    name without the suffix equals a route exactly. The routes are a literal
    map, so routing needs no join.
    """
    base = file_stem("file_key", ".csv")
    lookup = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])
    return files.withColumns({"base_name": base, "target_table": F.element_at(lookup, base)})


def routed_files(files: DataFrame, routes: dict[str, str] = ROUTES) -> DataFrame:
    """Only the files a route takes: (file_key, base_name, target_table)."""
    return route_files(files, routes).where(F.col("target_table").isNotNull()).select(
        "file_key", "base_name", "target_table")


# ---- records and typing --------------------------------------------------------------------

def records(files: DataFrame) -> DataFrame:
    """One row per data record: file_key, target_table, line_number, raw_line, fields.

    A file without readable text (a null body) gives one record without text
    and fields, so that it counts as malformed and not as empty.
    """
    return files.select("file_key", "target_table", "body").mapInArrow(record_batches, RECORDS)


def _null_text(v: Column) -> Column:
    return F.when(~v.isin("", "NULL"), v)


def _typed(v: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return v
    if isinstance(dtype, DateType):
        strict = v.rlike(r"^\d{4}-\d{2}-\d{2}$")
        return F.when(strict, F.try_to_date(v, "yyyy-MM-dd"))
    return v.try_cast(dtype)


def bind_fields(recs: DataFrame, schema: StructType) -> DataFrame:
    """Bind record fields by position to ``schema``.

    Adds one column per schema field plus ``wrong_field_count`` and
    ``unparseable`` flags; a field is unparseable when it has text that does
    not convert to its column type.
    """
    wrong = F.size("fields") != F.lit(len(schema.fields))
    texts = {f.name: F.when(~F.col("wrong_field_count"), _null_text(F.try_element_at("fields", F.lit(i))))
             for i, f in enumerate(schema.fields, 1)}
    # Texts are picked in a step of their own. Repeated inside every conversion, they make the generated code of
    # wide feeds so long that the JVM interprets it instead of compiling it.
    typed = {f.name: _typed(F.col(f.name), f.dataType) for f in schema.fields}
    bad = [F.col(f.name).isNotNull() & typed[f.name].isNull() for f in schema.fields]
    return recs.withColumn("wrong_field_count", wrong).withColumns(texts).withColumns(
        {"unparseable": F.array_contains(F.array(*bad), True), **typed})


def file_outcomes(files: DataFrame, bound: DataFrame) -> DataFrame:
    """Per routed file: data rows, bad rows and whether every row parsed.

    Files without data rows (header-only or empty) parse with 0 rows.
    """
    per_file = bound.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.col("wrong_field_count") | F.col("unparseable")).alias("bad_rows"))
    return (files.select("file_key", "target_table").join(per_file, "file_key", "left")
            .select("file_key", "target_table",
                    F.coalesce("data_rows", F.lit(0).cast("long")).alias("data_rows"),
                    F.coalesce("bad_rows", F.lit(0).cast("long")).alias("bad_rows"))
            .withColumn("parsed", F.col("bad_rows") == 0))


def parse_routed(files: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Parse the landing files routed to ``table``.

    Returns ``(rows, outcomes)``: typed rows of files in which every data row
    parses (feed columns plus ``source_file``), and one outcome row per routed file.
    """
    schema = FEEDS[table]
    mine = routed_files(files.select("file_key"), ROUTES).where(F.col("target_table") == table)
    with_body = files.join(mine.select("file_key", "target_table"), "file_key", "inner")
    bound = bind_fields(records(with_body), schema)
    outcomes = file_outcomes(mine, bound)
    good = outcomes.where("parsed").select("file_key")
    rows = bound.join(good, "file_key", "left_semi").select(
        *[f.name for f in schema.fields], F.col("file_key").alias("source_file"))
    return rows, outcomes


def archive_records(files: DataFrame, load_date) -> DataFrame:
    """Every data line of each routed file as unmodified text with its load date."""
    mine = files.join(routed_files(files.select("file_key")).select("file_key", "target_table"), "file_key")
    return records(mine).where(F.col("raw_line").isNotNull()).select("file_key", "line_number", "raw_line",
                                F.lit(load_date).cast("date").alias("load_date"))


def schema_drift(files: DataFrame) -> DataFrame:
    """Header columns missing, extra or out of place against the feed schema, per routed file."""
    routed = files.join(routed_files(files.select("file_key")), "file_key")
    actual = routed.select("file_key", F.posexplode_outer(header_names("body")).alias("pos", "column_name"))
    actual = actual.where(F.col("column_name").isNotNull()).select(
        "file_key", "column_name", (F.col("pos") + 1).cast("int").alias("actual_position"))
    expected_by_table = F.create_map(*[
        x for t, s in FEEDS.items() for x in (F.lit(t), F.array(*[F.lit(f.name) for f in s.fields]))])
    expected = routed.select("file_key", F.posexplode(F.element_at(expected_by_table, F.col("target_table")))
                             .alias("pos", "column_name")).select(
        "file_key", "column_name", (F.col("pos") + 1).cast("int").alias("expected_position"))
    j = expected.join(actual, ["file_key", "column_name"], "full")
    issue = (F.when(F.col("actual_position").isNull(), F.lit("missing"))
             .when(F.col("expected_position").isNull(), F.lit("extra"))
             .when(F.col("actual_position") != F.col("expected_position"), F.lit("moved")))
    return j.select("file_key", "column_name", issue.alias("issue"), "expected_position",
                    "actual_position").where(F.col("issue").isNotNull())


def _bound_lines(files: DataFrame, table: str) -> DataFrame:
    mine = files.join(routed_files(files.select("file_key")).where(F.col("target_table") == table)
                      .select("file_key", "target_table"), "file_key")
    return bind_fields(records(mine), FEEDS[table])


def checked_line_rows(files: DataFrame) -> DataFrame:
    """Every data line of the routed order_details files with its reasons for rejection (empty if accepted).

    A line is accepted if it has the right number of fields and all of them
    are filled and convertible.
    """
    columns = [f.name for f in FEEDS["raw_order_details"].fields]
    empty = reduce(Column.__or__, (F.col(c).isNull() for c in columns))
    reason = (F.when(F.col("wrong_field_count"), "wrong_field_count").when(F.col("unparseable"), "unparseable_value")
              .when(empty, "value_missing"))
    return _bound_lines(files, "raw_order_details").select(
        "file_key", "line_number", "raw_line", *columns, reason.isNull().alias("accepted"),
        F.array_compact(F.array(reason)).alias("reasons"))


def dead_letter_split(files: DataFrame) -> DataFrame:
    """Every data line of the routed orders files with its reasons for rejection (empty if accepted).

    A line with the wrong number of fields or an unconvertible value is
    malformed; a parsed line gets the order rules that need no lookup table.
    Accepted plus rejected lines equal all data lines.
    """
    schema = FEEDS["raw_orders"]
    bound = _bound_lines(files, "raw_orders")
    rules = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in order_rule_checks(None)]))
    reasons = (F.when(F.col("wrong_field_count"), F.array(F.lit("wrong_field_count")))
               .when(F.col("unparseable"), F.array(F.lit("unparseable_value")))
               .otherwise(rules))
    malformed = F.col("wrong_field_count") | F.col("unparseable")
    return bound.select(
        "file_key", "line_number", F.when(~malformed, F.col("order_id")).alias("order_id"),
        (F.size(reasons) == 0).alias("accepted"), reasons.alias("reasons"), "raw_line",
        *[f.name for f in schema.fields if f.name != "order_id"])


def walk_local(folder: str) -> Iterator[tuple[str, int, int]]:
    """Every file under a folder of a mounted disk: path as Hadoop names it, size and modification time (ms).

    Hadoop starts a process per file to list such a folder. Its own checksum files are left out, as it does.
    """
    for top, _, names in os.walk(folder, followlinks=True):
        for name in names:
            if not (name.startswith(".") and name.endswith(".crc")):
                path = os.path.join(top, name)
                if os.path.exists(path):
                    found = os.stat(path)
                    yield f"file:{path}".encode("utf-8", "replace").decode(), found.st_size, found.st_mtime_ns // 1_000_000


def walk_store(fs, folder) -> Iterator[tuple[str, int, int]]:
    """The same for any other store, through Hadoop."""
    found = fs.listFiles(folder, True)
    while found.hasNext():
        file = found.next()
        yield file.getPath().toString(), file.getLen(), file.getModificationTime()


def list_folder(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Every file under ``folder`` whose path inside it starts with ``prefix``: path, file_key, size_bytes, modified_at.

    Zero-byte files and names that Spark's readers pass over (those starting
    with ``_`` or a dot) are listed too. Only names, sizes and times are
    read, in one walk, and written to a table block by block. A folder that
    does not exist has no files.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    top = hadoop.Path(folder)
    fs = top.getFileSystem(spark._jsc.hadoopConfiguration())
    top = fs.makeQualified(top)
    start = hadoop.Path(top, prefix.rpartition("/")[0]) if "/" in prefix.strip("/") else top
    listing = f"{work_dir(spark, 'listing')}/files"
    schema = "path string, file_key string, size_bytes long, modified_ms long"
    spark.createDataFrame([], schema).write.parquet(listing)
    skip = len(top.toString().rstrip("/")) + 1
    found = iter(()) if not fs.exists(start) else (
        walk_local(start.toUri().getPath()) if fs.getScheme() == "file" else walk_store(fs, start))
    while block := [(path, path[skip:], size, time) for path, size, time in islice(found, LISTING_BLOCK)]:
        spark.createDataFrame(block, schema).write.mode("append").parquet(listing)
    return spark.read.schema(schema).parquet(listing).where(F.startswith("file_key", F.lit(prefix))).select(
        "path", "file_key", "size_bytes", F.timestamp_millis("modified_ms").alias("modified_at"))


def read_landing_folder(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Landing files found at any depth under ``folder``, as ``(file_key, modified_at, size_bytes, body)``.

    ``file_key`` is the path relative to ``folder``, exactly as the file is
    named, so the rest of the load runs as for the landing table. Zero-byte
    files have an empty body. The body is null where the content is not UTF-8
    or was not found when read; a load reports such a file as failed.
    """
    listed = list_folder(spark, folder, prefix)
    # Readers only enter a folder named _x or .x that is given by name: each file is read from its innermost
    # such folder, or else from the prefix's folder. Few folder names reach the driver.
    inner = F.regexp_extract(F.concat(F.lit("/"), "file_key"), r"^(.*/[_.][^/]*)/", 1)
    above = F.expr("left(path, length(path) - length(file_key))")
    source = F.concat(above, F.when(inner != "", F.substring(inner, 2, 1 << 30)).otherwise(prefix.rpartition("/")[0]))
    folders = listed.where("size_bytes > 0").select(source.alias("folder"), above.alias("above")).distinct().collect()
    columns = ["file_key", "modified_at", "size_bytes"]
    if not folders:
        return listed.select(*columns, F.when(F.col("size_bytes") == 0, "").alias("body"))
    stored = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .load([re.sub(r"([{}\[\]*?\\])", r"\\\1", r.folder) for r in folders])
              .withColumn("file_key", F.substring("path", len(folders[0].above) + 1, 1 << 30))
              .where(F.startswith("file_key", F.lit(prefix))))
    read = stored.select("file_key", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"),
                         F.try_validate_utf8(F.col("content").cast("string")).alias("body"))
    rest = listed.join(stored.select("file_key"), "file_key", "left_anti")
    return read.unionByName(rest.select(*columns, F.when(F.col("size_bytes") == 0, "").alias("body")))


def scan_csv(spark: SparkSession, paths: list[str], schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV feed files in place with Spark's CSV reader, columns bound by position.

    Nothing holds a file's whole text. Quoted fields may span lines; where the
    feed has none, ``multi_line=False`` also splits a large file between
    tasks. Malformed rows keep their text in ``_corrupt_record``;
    ``NULL`` and empty fields are null; ``source_file`` is the file path.
    """
    with_corrupt = StructType(schema.fields + [StructField("_corrupt_record", StringType())])
    df = (spark.read.schema(with_corrupt)
          .option("header", True).option("escape", '"').option("nullValue", "NULL")
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
          .option("dateFormat", "yyyy-MM-dd").option("multiLine", multi_line)
          .csv(paths))
    return df.withColumn("source_file", F.col("_metadata.file_path"))
