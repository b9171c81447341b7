"""Current-version tables and histories across successive exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margelle.constants import LAYOUT_LINES, LAYOUT_RATES
from margelle.operators import history
from margelle.operators.offers import explode_offers, has_catalog_defect
from margelle.operators.orders import has_order_defect
from margelle.session import new_run_dir
from margelle.sources import sinks
from margelle.sources.tables import Tables

CATALOG_COLUMNS = [
    "product_code",
    "export_id",
    "line_no",
    "exported_at",
    "product_key",
    "family_key",
    "brand_key",
    "supplier_key",
    "sale_price",
    "purchase_price",
    "offer_id",
]

ORDER_VERSION_COLUMNS = [
    "layout",
    "reference",
    "export_id",
    "line_no",
    "exported_at",
    "rep",
    "state",
    "gross_amount",
    "final_amount",
    "discount_amount",
]


def merge_current_catalog(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge catalog export lines into the current catalog table at `target`.

    The new version holds, per product code, the latest line of the previous
    version and the batch together; merging the same lines again, or batches
    in any order, gives the same table. Returns the published version.
    """
    current = sinks.read_current(spark, target)
    lines = batch.select(*CATALOG_COLUMNS)
    merged_input = lines if current is None else current.select(*CATALOG_COLUMNS).unionByName(lines)
    merged = history.latest_rows(merged_input, ["product_code"]).select(*CATALOG_COLUMNS)
    sinks.write_table(merged, target)
    return sinks.read_current(spark, target)


def upsert_current_catalog(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge every stored catalog export into a current catalog table."""
    target = target or f"{new_run_dir(spark, 'current-catalog')}/table"
    return merge_current_catalog(spark, Tables(spark, tables_dir).product_catalog, target)


ENTRY_KEYS = ["layout", "reference", "export_id", "line_no"]


def _order_versions(raw: DataFrame, layout: str) -> DataFrame:
    """One entry per (layout, reference, export line): the line and the number
    of copies of it that were loaded."""
    rows = raw.select(F.lit(layout).alias("layout"), *[c for c in ORDER_VERSION_COLUMNS if c != "layout"])
    return history.latest_rows(rows, ENTRY_KEYS, [F.count("*").alias("rows")]).select(
        *ORDER_VERSION_COLUMNS, "rows"
    )


def merge_current_orders(spark: SparkSession, batches: dict[str, DataFrame], target: str) -> DataFrame:
    """Merge order export lines (by layout code) into the order version table
    at `target`, in one write.

    The table keeps one entry per export line (with its copy count), so
    merging the same lines again replaces their entries instead of counting
    them twice, and batches can arrive in any order or grouping.
    """
    parts = [_order_versions(df, layout) for layout, df in batches.items()]
    entries = parts[0]
    for part in parts[1:]:
        entries = entries.unionByName(part)
    current = sinks.read_current(spark, target)
    if current is not None:
        kept = current.join(entries.select(*ENTRY_KEYS), ENTRY_KEYS, "left_anti")
        entries = kept.select(*entries.columns).unionByName(entries)
    sinks.write_table(entries, target)
    return sinks.read_current(spark, target)


def current_orders(versions: DataFrame) -> DataFrame:
    """The latest version per (layout, reference) with its version count."""
    payload = [c for c in ORDER_VERSION_COLUMNS if c not in ("layout", "reference")]
    return history.latest_rows(
        versions.select(*ORDER_VERSION_COLUMNS, "rows"), ["layout", "reference"], [F.sum("rows").alias("versions")]
    ).select("layout", "reference", *payload, "versions")


def upsert_current_orders(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    target = target or f"{new_run_dir(spark, 'current-orders')}/table"
    versions = merge_current_orders(
        spark, {LAYOUT_LINES: t.order_lines_export, LAYOUT_RATES: t.order_rates_export}, target
    )
    return current_orders(versions)


def price_changes_between_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_changes(explode_offers(Tables(spark, tables_dir).product_catalog))


def order_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from margelle.plans.sales_jobs import typed_lines

    return history.state_history(typed_lines(spark, tables_dir))


def export_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, distinct lines, first and last timestamps, late
    lines (over an hour before the file's last line) and defective lines.

    The sources are read once, into one narrow row per line and timestamp; all
    figures come from that table. Late lines need the file's last timestamp, so they
    are counted in a second pass over it.
    """
    t = Tables(spark, tables_dir)
    sources = {
        "product_catalog": has_catalog_defect(t.product_catalog),
        "order_lines_export": has_order_defect(t.order_lines_export, LAYOUT_LINES),
        "order_rates_export": has_order_defect(t.order_rates_export, LAYOUT_RATES),
    }
    keys = ["source", "export_id"]
    rows = reduce(
        DataFrame.unionByName,
        [flagged.select(F.lit(name).alias("source"), "export_id", "line_no", "exported_at", "has_defect") for name, flagged in sources.items()],
    )
    stamps = rows.groupBy(*keys, "line_no", "exported_at").agg(F.count("*").alias("rows"), F.bool_or("has_defect").alias("has_defect"))
    stamps = sinks.materialize(stamps, f"{new_run_dir(spark, 'export-file-summary')}/lines")
    # Copies of a line are few, so a line's timestamps meet in one row.
    lines = stamps.groupBy(*keys, "line_no").agg(
        F.sum("rows").alias("rows"), F.bool_or("has_defect").alias("has_defect"), F.min("exported_at").alias("first_at"), F.max("exported_at").alias("last_at")
    )
    files = lines.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.count("line_no").alias("distinct_lines"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count_if(F.col("has_defect") & F.col("line_no").isNotNull()).alias("defective_rows"),
    )
    late = F.col("exported_at") < F.col("last_at") - F.expr("INTERVAL 1 HOUR")
    late = stamps.join(files.select(*keys, "last_at"), keys).where(late).groupBy(*keys).agg(F.sum("rows").alias("late_rows"))
    return files.join(late, keys, "left").select(
        *keys, "rows", "distinct_lines", "first_at", "last_at", F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"), "defective_rows"
    )
