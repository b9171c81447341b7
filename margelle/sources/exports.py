"""Loading raw export files (comma-separated, with a header line).

Any number of files is read in one scan, whatever the order of their columns:
each record is kept as a list of cells, and each file's own header line tells
which cell is which. Every cell stays text, so codes such as '007' keep their
zeros. Order files may prefix their headers with 'Commande - '.

A first pass over the lines finds the widest header and the files with line
breaks inside cells. Those are read by one task each; all others are split.

What is known of whole files (headers, blocks, latest loads) is a row or a few
per file and goes to the records, which are never shuffled.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from margelle.constants import (
    CATALOG_HEADERS,
    LAYOUT_LINES,
    LAYOUT_RATES,
    MISSING_CELLS,
    ORDER_HEADER_PREFIX,
    ORDER_HEADERS,
)
from margelle.operators.orders import LINE_DETAIL_COLUMNS
from margelle.session import new_run_dir
from margelle.sources.sinks import materialize

# The last number of a file's name is its export id.
EXPORT_ID = r"([0-9]+)[^/0-9]*$"

_FILE, _BLOCK = "_metadata.file_path", "_metadata.file_block_start"


def _shape(spark: SparkSession, paths: str | list[str]) -> tuple[int, list[str]]:
    """The columns of the widest header, and the files with line breaks in cells."""
    reader = spark.read.option("recursiveFileLookup", True)
    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))
    lines = reader.text(paths).select(
        F.col(_FILE).alias("file"), F.struct(_BLOCK, F.monotonically_increasing_id()).alias("place"), "value", (quotes % 2 == 1).alias("open")
    )
    # A cell with a line break leaves its first line with an unpaired quote.
    files = lines.groupBy("file").agg(
        F.min_by(F.struct(F.length(F.regexp_replace("value", "[^,]", "")).alias("commas"), "open"), "place").alias("head"),
        F.bool_or("open").alias("broken"),
    )
    broken = files.where("broken").select("file", "head.open").collect()
    width = 1 + (files.agg(F.max("head.commas")).first()[0] or 0)
    for row in broken:
        if row.open:  # the header itself goes on in the next line
            uri = spark.sparkContext._jvm.java.net.URI(row.file)
            one = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri).toString()
            width = max(width, len(reader.option("multiLine", True).option("escape", '"').csv(one).columns))
    return width, [row.file for row in broken]


def _records(spark: SparkSession, paths: str | list[str], prefix: str = "") -> tuple[DataFrame, DataFrame]:
    """Every record (`file, line_no, cells`; the header is line 1), and each
    file's header (`file, titles`)."""
    width, broken = _shape(spark, paths)
    names = [f"c{i}" for i in range(width)]
    reader = spark.read.schema(", ".join(f"{n} string" for n in names)).option("recursiveFileLookup", True).option("escape", '"')
    raw = reader.csv(paths)
    if broken:
        raw = raw.where(~F.col(_FILE).isin(broken)).select("*", "_metadata")
        raw = raw.union(reader.option("multiLine", True).csv(paths).where(F.col(_FILE).isin(broken)).select("*", "_metadata"))
    # Written once: a record's number must not depend on a second scan.
    records = materialize(
        raw.select(F.col(_FILE).alias("file"), F.col(_BLOCK).alias("block"), F.monotonically_increasing_id().alias("seq"), F.array(*names).alias("cells")),
        new_run_dir(spark, "export-records"),
    )
    # The records of a block are numbered in a row; blocks start where the one before ends.
    blocks = records.groupBy("file", "block").agg(F.min("seq").alias("first"), F.count("*").alias("records"))
    before = F.sum("records").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    records = records.join(F.broadcast(blocks), ["file", "block"]).select("file", (F.col("seq") + F.col("shift")).alias("line_no"), "cells")

    def title(cell: Column) -> Column:
        return F.regexp_replace(F.replace(cell, F.lit(prefix), F.lit("")) if prefix else cell, r"^[\s\x{feff}]+|\s+$", "")

    return records, records.where("line_no = 1").select("file", F.transform("cells", title).alias("titles"))


def _named(records: DataFrame, heads: DataFrame, headers: dict[str, str], id_pattern: str) -> DataFrame:
    """The records with their cells by column name, headers included."""

    def cell(header: str) -> Column:
        value = F.get("cells", (F.array_position("titles", F.lit(header)) - 1).cast("int"))
        return F.when(~value.isin(MISSING_CELLS), value)

    return records.join(F.broadcast(heads), "file").select(
        *[c for c in heads.columns if c == "layout"],
        F.regexp_extract("file", id_pattern, 1).try_cast("long").alias("export_id"),
        "line_no",
        *[cell(header).alias(name) for header, name in headers.items()],
    )


def _stored(rows: DataFrame, target: str, keys: list[str]) -> DataFrame:
    """Add a load to the table at `target`; return the latest load of every file.

    Nothing is rewritten: a file loaded again hides its earlier rows. Header
    lines are stored too, so that a file without records hides them as well.
    """
    rows.write.parquet(f"{target}/load={time.time_ns()}")
    table = rows.sparkSession.read.parquet(target)
    latest = table.groupBy(*keys).agg(F.max("load").alias("load"))
    return table.join(F.broadcast(latest), [*keys, "load"]).where("line_no > 1").select(rows.columns)


def _catalog_records(spark: SparkSession, paths: str | list[str], id_pattern: str) -> DataFrame:
    records, heads = _records(spark, paths)
    missing = F.array_except(F.array(*[F.lit(h) for h in CATALOG_HEADERS]), "titles")
    if bad := heads.select("file", missing.alias("missing")).where(F.size("missing") > 0).collect():
        raise ValueError("missing catalog columns: " + "; ".join(f"{r.file}: {', '.join(r.missing)}" for r in bad))
    return _named(records, heads, CATALOG_HEADERS, id_pattern)


def read_catalog_files(spark: SparkSession, paths: str | list[str], id_pattern: str = EXPORT_ID) -> DataFrame:
    """The records of catalog export files, as `load_catalog_files` stores them.

    Fails if a file lacks one of the eight columns, naming both. `id_pattern` finds
    the export id in a file's path; it is NULL for a name without one.
    """
    return _catalog_records(spark, paths, id_pattern).where("line_no > 1")


def load_catalog_files(spark: SparkSession, paths: str | list[str], target: str, id_pattern: str = EXPORT_ID) -> DataFrame:
    """Load catalog export files into the catalog table at `target` and return it.

    Fails before anything is stored if a file lacks one of the eight columns,
    naming both. `id_pattern` finds the export id in a file's path.
    """
    return _stored(_catalog_records(spark, paths, id_pattern), target, ["export_id"])


def _order_records(spark: SparkSession, paths: str | list[str], id_pattern: str) -> DataFrame:
    records, heads = _records(spark, paths, ORDER_HEADER_PREFIX)
    header_of = {name: header for header, name in ORDER_HEADERS.items()}
    has_rate = F.array_contains("titles", header_of["margin_rate"])
    details = F.array_size(F.array_intersect("titles", F.array(*[F.lit(header_of[c]) for c in LINE_DETAIL_COLUMNS])))
    layout = F.when(details == len(LINE_DETAIL_COLUMNS), LAYOUT_LINES).when(has_rate, LAYOUT_RATES)
    heads = heads.withColumn("layout", layout)
    if bad := heads.where("layout is null").select("file").collect():
        raise ValueError("unknown order export layout: " + ", ".join(r.file for r in bad))
    return _named(records, heads, ORDER_HEADERS, id_pattern)


def read_order_files(spark: SparkSession, paths: str | list[str], id_pattern: str = EXPORT_ID) -> DataFrame:
    """The records of order export files of either layout (`layout` tells which),
    as `load_order_files` stores them."""
    return _order_records(spark, paths, id_pattern).where("line_no > 1")


def load_order_files(spark: SparkSession, paths: str | list[str], target: str, id_pattern: str = EXPORT_ID) -> DataFrame:
    """Load order export files of either layout into the order table at `target`.

    A file has layout 'B' if it has all three line detail columns, else 'A' if it
    has a margin rate; any other file stops the load. Absent columns are NULL.
    """
    return _stored(_order_records(spark, paths, id_pattern), target, ["layout", "export_id"])
