"""Sales-by-rep jobs over the stored order exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margelle.constants import DEFAULT_STATES, LAYOUT_LINES, LAYOUT_RATES
from margelle.operators import orders as order_ops
from margelle.operators import order_lines, reports
from margelle.operators.history import last_export_only
from margelle.session import new_run_dir
from margelle.sources import sinks
from margelle.sources.exports import EXPORT_ID, read_order_files
from margelle.sources.tables import Tables, read_table


def typed_lines(spark: SparkSession, tables_dir: str, keep_details: bool = False) -> DataFrame:
    raw = Tables(spark, tables_dir).order_lines_export
    order_ops.detect_layout(raw.columns)
    return order_ops.type_order_lines(raw, keep_details=keep_details)


def typed_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).order_rates_export
    order_ops.detect_layout(raw.columns)
    return order_ops.type_order_rates(raw)


LAYOUT_TABLES = {LAYOUT_LINES: "order_lines_export", LAYOUT_RATES: "order_rates_export"}


def layout_has_default_state(spark: SparkSession, tables_dir: str, layout: str) -> bool:
    """Whether the stored export of a layout has a default report state,
    probed on its state column alone."""
    raw = read_table(spark, tables_dir, LAYOUT_TABLES[layout], spread_small=False)
    return order_ops.has_default_state(raw, cleaned=False)


# ---------------------------------------------------------------- ingestion


def _ingest(spark: SparkSession, typed: DataFrame, layout: str, job: str) -> DataFrame:
    """Write the typed order table, then its quality counts (rows and rows
    without a margin rate) computed from the written table."""
    out = new_run_dir(spark, job)
    sinks.write_table(typed.select(*order_ops.ORDER_COLUMNS), f"{out}/orders")
    orders = sinks.read_current(spark, f"{out}/orders")
    sinks.write_table(reports.order_quality_counts(orders, layout), f"{out}/quality")
    return orders


def ingest_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, cost and clean layout-B orders; write and return the table."""
    return _ingest(spark, typed_lines(spark, tables_dir), LAYOUT_LINES, "order-lines")


def ingest_order_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and clean layout-A orders; write and return the table."""
    return _ingest(spark, typed_rates(spark, tables_dir), LAYOUT_RATES, "order-rates")


def validate_order_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_ops.order_defects(t.order_lines_export, LAYOUT_LINES).unionByName(
        order_ops.order_defects(t.order_rates_export, LAYOUT_RATES)
    )


def order_line_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line's own margin after discount, to find lines sold below cost
    that the order's total hides. Orders whose lines are unusable are written to a
    quarantine table beside the lines."""
    orders, out = Tables(spark, tables_dir).order_lines_export, new_run_dir(spark, "order-line-margins")
    sinks.write_report(order_lines.unusable_orders(orders), f"{out}/quarantine")
    sinks.write_report(order_lines.order_line_margins(orders), f"{out}/lines")
    return spark.read.parquet(f"{out}/lines")


# ---------------------------------------------------------------- reports


def _selected(spark: SparkSession, tables_dir: str, layout: str, keep_details: bool = False) -> DataFrame:
    if layout == LAYOUT_LINES:
        typed = typed_lines(spark, tables_dir, keep_details=keep_details)
    else:
        typed = typed_rates(spark, tables_dir)
    return order_ops.default_state_filter(typed, layout_has_default_state(spark, tables_dir, layout))


def _quality_counts(orders: DataFrame, layout: str) -> DataFrame:
    """The quality counts of one layout, or of each if `orders` hold both."""
    if layout:
        return reports.order_quality_counts(orders, layout)
    lines, rates = (reports.order_quality_counts(orders.where(F.col("layout") == x), x) for x in (LAYOUT_LINES, LAYOUT_RATES))
    return lines.unionByName(rates)


def run_sales_report(
    typed: DataFrame,
    out_dir: str,
    has_default: bool,
    layout: str = LAYOUT_LINES,
    reps: Sequence[str] = (),
    states: Sequence[str] = (),
) -> dict[str, str]:
    """Write the rep table (sorted by final revenue, no TOTAL), the order
    detail, the KPIs and the summary with its TOTAL row for the chosen `reps` and
    `states` (cleaned values; by default all reps and the default states), and the
    quality counts of all orders.

    The typed orders are written once, with a flag telling whether the filter
    keeps them; every report reads that table, so the exports are parsed a
    single time and a lost executor resumes from the written table.
    """
    spark = typed.sparkSession
    orders_dir = f"{out_dir}/typed_orders"
    states = states or (DEFAULT_STATES if has_default else ())
    keep = F.col("state").isin(list(states)) if states else F.lit(True)
    if reps:
        keep = keep & F.col("rep").isin(list(reps))
    typed.withColumn("selected", keep).write.parquet(orders_dir)
    written = spark.read.parquet(orders_dir)
    all_orders = written.drop("selected")
    selected = written.filter("selected").drop("selected")
    outputs = {
        "reps_by_revenue": reports.reps_by_revenue(selected).orderBy("rank"),
        "order_detail": reports.order_detail(selected),
        "sales_kpis": reports.sales_kpis(selected),
        "summary": reports.sales_summary(selected),
        "order_quality_counts": _quality_counts(all_orders, layout),
    }
    return sinks.run_together(
        {name: (lambda df=df, name=name: sinks.write_table(df, f"{out_dir}/{name}")) for name, df in outputs.items()}
    )


def sales_report_from_lines(
    spark: SparkSession, tables_dir: str, reps: Sequence[str] = (), states: Sequence[str] = ()
) -> DataFrame:
    """Rep summary with TOTAL of layout-B orders, by default of all reps and the
    default states; the full report is written and the summary returned as written."""
    typed = typed_lines(spark, tables_dir, keep_details=True)
    has_default = layout_has_default_state(spark, tables_dir, LAYOUT_LINES)
    written = run_sales_report(typed, new_run_dir(spark, "sales-report-lines"), has_default, LAYOUT_LINES, reps, states)
    return spark.read.parquet(written["summary"])


def sales_report_from_rates(
    spark: SparkSession, tables_dir: str, reps: Sequence[str] = (), states: Sequence[str] = ()
) -> DataFrame:
    """As `sales_report_from_lines`, for layout-A orders."""
    typed = typed_rates(spark, tables_dir)
    has_default = layout_has_default_state(spark, tables_dir, LAYOUT_RATES)
    written = run_sales_report(typed, new_run_dir(spark, "sales-report-rates"), has_default, LAYOUT_RATES, reps, states)
    return spark.read.parquet(written["summary"])


def sales_report_from_files(
    spark: SparkSession,
    order_files: str | list[str],
    out_dir: str,
    reps: Sequence[str] = (),
    states: Sequence[str] = (),
    id_pattern: str = EXPORT_ID,
) -> DataFrame:
    """The sales report straight from order export files of either layout.

    An order counts as its last file has it: where files of one layout repeat a
    reference, only the rows of the file with the greatest export id count. The
    reports are written below `out_dir`; returns the rep summary with its TOTAL row.
    """
    raw = sinks.materialize(read_order_files(spark, order_files, id_pattern), f"{new_run_dir(spark, 'order-files')}/orders")
    raw = last_export_only(raw, ["layout", "reference"]).withColumn("exported_at", F.lit(None).cast("timestamp"))
    lines = order_ops.type_order_lines(raw.where(F.col("layout") == LAYOUT_LINES), keep_details=True)
    rates = order_ops.type_order_rates(raw.where(F.col("layout") == LAYOUT_RATES))
    has_default = order_ops.has_default_state(raw, cleaned=False)
    typed = lines.withColumn("layout", F.lit(LAYOUT_LINES)).unionByName(
        rates.withColumn("layout", F.lit(LAYOUT_RATES)), allowMissingColumns=True
    )
    written = run_sales_report(typed, out_dir, has_default, "", reps, states)
    return spark.read.parquet(written["summary"])


def sales_summary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_summary(_selected(spark, tables_dir, LAYOUT_LINES))


def reps_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reps_by_revenue(_selected(spark, tables_dir, LAYOUT_LINES))


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_kpis(_selected(spark, tables_dir, LAYOUT_LINES))


def order_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_detail(_selected(spark, tables_dir, LAYOUT_LINES, keep_details=True))


def summary_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.summary_display(_selected(spark, tables_dir, LAYOUT_LINES))


def sales_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The TOTAL row of each layout's report."""
    parts = []
    for layout in (LAYOUT_LINES, LAYOUT_RATES):
        total = reports.sales_total(_selected(spark, tables_dir, layout))
        parts.append(total.select(F.lit(layout).alias("layout"), *[c for c in reports.SUMMARY_COLUMNS if c != "rep"]))
    return parts[0].unionByName(parts[1])


def order_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_quality_counts(typed_lines(spark, tables_dir), LAYOUT_LINES).unionByName(
        reports.order_quality_counts(typed_rates(spark, tables_dir), LAYOUT_RATES)
    )


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        reports.filter_options(typed_lines(spark, tables_dir), LAYOUT_LINES)
        .unionByName(reports.filter_options(typed_rates(spark, tables_dir), LAYOUT_RATES))
        .orderBy("layout", "dimension", "value")
    )


def busiest_rep(orders: DataFrame) -> str | None:
    """Display name of the rep key with the most order rows."""
    top = (
        orders.groupBy("rep_key", "rep")
        .count()
        .orderBy(F.desc("count"), F.asc("rep_key"))
        .select("rep")
        .take(1)
    )
    return top[0]["rep"] if top else None


def filter_orders(
    spark: SparkSession,
    tables_dir: str,
    reps: Sequence[str] | None = None,
    states: Sequence[str] = ("valide", "expedie", "(Inconnu)", ""),
) -> DataFrame:
    """Layout-B orders of the chosen reps and states (cleaned values).

    By default it drills into the busiest rep's orders in the live states,
    the unknown state and the blank state.
    """
    orders = typed_lines(spark, tables_dir)
    if reps is None:
        top = busiest_rep(orders)
        reps = [top] if top is not None else []
    return order_ops.filter_orders(orders, reps, list(states)).select(
        "export_id",
        "line_no",
        "reference",
        "rep",
        "state",
        "gross_amount",
        "final_amount",
        "margin_rate",
        "margin_value",
    )
