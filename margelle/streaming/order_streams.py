"""Streaming jobs over order export files (layout B)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from margelle.constants import DEFAULT_STATES
from margelle.functions import utc_day
from margelle.operators.orders import type_order_lines
from margelle.operators.reports import mean_rate, rep_measures
from margelle.sources import sinks
from margelle.sources.tables import SCHEMAS
from margelle.streaming.state import STATE_PARTITIONS, keeping_state

# Lines may arrive this late (by export timestamp) and still be counted.
LATE_LINES_ACCEPTED = "21 days"


def read_order_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["order_lines_export"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(
    df: DataFrame, mode: str, each_batch, checkpoint_dir: str, available_now: bool, state_partitions: int
) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    with keeping_state(df.sparkSession, state_partitions):
        return w.start()


def sales_by_rep_from_measures(measures: DataFrame) -> DataFrame:
    """Rep rows of the sales report from additive per-rep measures."""
    return measures.select(
        "rep",
        "orders",
        "gross_amount",
        "final_amount",
        mean_rate(F.col("rate_sum"), F.col("rate_count")).alias("avg_margin_rate"),
        (F.try_divide(F.col("margin_value"), F.nullif(F.col("gross_amount"), F.lit(0.0))) * 100).alias(
            "weighted_margin_rate"
        ),
    )


def start_sales_by_rep_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep the per-rep revenue table of live orders (states en_preparation,
    expedie, valide) up to date. The running sums live in the stream's state
    store; each micro-batch publishes the complete table as a new version."""
    orders = type_order_lines(read_order_stream(spark, source_dir, files_per_batch))
    live = orders.filter(F.col("state").isin(DEFAULT_STATES))
    measures = rep_measures(live)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_table(sales_by_rep_from_measures(batch), target)

    return _start(measures, "complete", publish, checkpoint_dir, available_now, state_partitions)


def start_daily_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Daily revenue per rep in UTC event-time windows of exported_at, with a
    watermark that accepts lines up to 21 days late. Each micro-batch's
    updated windows replace their earlier versions in the table at `target`."""
    orders = type_order_lines(read_order_stream(spark, source_dir, files_per_batch))
    live = orders.filter(F.col("state").isin(DEFAULT_STATES))
    daily = (
        live.withWatermark("exported_at", LATE_LINES_ACCEPTED)
        .groupBy("rep", F.window("exported_at", "1 day").alias("w"))
        .agg(
            F.count("reference").alias("orders"),
            F.coalesce(F.sum("gross_amount"), F.lit(0.0)).alias("gross_amount"),
            F.coalesce(F.sum("final_amount"), F.lit(0.0)).alias("final_amount"),
        )
        .select("rep", utc_day(F.col("w.start")).alias("day"), "orders", "gross_amount", "final_amount")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read twice, but the state is to be updated once
        try:
            current = sinks.read_current(batch.sparkSession, target)
            merged = batch if current is None else current.join(batch.select("rep", "day"), ["rep", "day"], "left_anti").unionByName(batch)
            sinks.write_table(merged, target)
        finally:
            batch.unpersist()

    return _start(daily, "update", merge, checkpoint_dir, available_now, state_partitions)


CURRENT_ORDER_SCHEMA = "reference string, exported_at timestamp, export_id long, line_no long, state string"


def start_order_state_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = 50,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep the current version of every order (layout B) as export files
    arrive: the latest line per reference lives in the stream's state store,
    and the orders a batch changed are appended, once per batch, to a
    changelog at `target` (read with `orders_per_current_state`), which is
    snapshotted every `compact_every` batches."""
    latest = (
        read_order_stream(spark, source_dir, files_per_batch)
        .filter(F.col("reference").isNotNull())
        .groupBy("reference")
        .agg(F.max(F.struct("exported_at", "export_id", "line_no", "state")).alias("_v"))
        .select("reference", "_v.exported_at", "_v.export_id", "_v.line_no", "_v.state")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, target, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_order_versions(batch.sparkSession, target)

    return _start(latest, "update", append, checkpoint_dir, available_now, state_partitions)


def orders_per_current_state(spark: SparkSession, target: str) -> DataFrame:
    """Orders per cleaned state of their current version, from the changelog
    written by `start_order_state_stream`."""
    from margelle.functions import clean_state
    from margelle.operators.history import latest_rows

    current = latest_rows(sinks.read_changes(spark, target, CURRENT_ORDER_SCHEMA), ["reference"])
    return current.groupBy(clean_state("state").alias("state")).agg(F.count("*").alias("orders"))


def compact_order_versions(spark: SparkSession, target: str) -> int:
    """Snapshot the current order versions so later reads skip the batches it
    covers. Safe to run while the stream runs; returns the last batch covered."""
    from margelle.operators.history import latest_rows

    return sinks.compact(spark, target, CURRENT_ORDER_SCHEMA, lambda df: latest_rows(df, ["reference"]))
