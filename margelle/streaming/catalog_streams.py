"""Streaming jobs over catalog export files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from margelle.operators import pricing
from margelle.operators.tiers import load_tier_sheet
from margelle.sources import sinks
from margelle.sources.tables import SCHEMAS
from margelle.streaming.state import STATE_PARTITIONS, keeping_state


def read_catalog_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Catalog export files (Parquet) arriving in `source_dir`, as a stream."""
    reader = spark.readStream.schema(SCHEMAS["product_catalog"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start_append(df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)


def start_price_import_stream(
    spark: SparkSession,
    source_dir: str,
    rules: DataFrame,
    tiers: DataFrame,
    start: datetime,
    end: datetime,
    target: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Price catalog lines as export files arrive.

    Each micro-batch is priced once; its import rows (with the source
    export_id and line_no) are appended to `target/import_rows` and its lines
    with unequal offer lists to `target/quarantine`, each exactly once per
    batch (read them with `sinks.read_batches`). Rules and tiers are static.
    """
    sheet = load_tier_sheet(tiers)

    def price(batch: DataFrame, batch_id: int) -> None:
        ledger = pricing.pricing_ledger(batch, rules, sheet).persist()
        try:
            rows = pricing.price_import_rows(ledger, start, end, keep_source=True)
            sinks.append_batch(rows, f"{target}/import_rows", batch_id)
            quarantined = ledger.filter(F.col("outcome") == pricing.OUTCOME_QUARANTINED).select(
                "export_id", "line_no", "product_code"
            )
            sinks.append_batch(quarantined, f"{target}/quarantine", batch_id)
        finally:
            ledger.unpersist()

    writer = (
        read_catalog_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(price)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


IMPORT_ROW_SCHEMA = (
    "export_id long, line_no long, offer_id string, type string, price long, "
    "start_at string, end_at string, price_text string"
)


def start_margin_alert_stream(
    spark: SparkSession,
    source_dir: str,
    rules: DataFrame,
    tiers: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append margin alerts (with source export_id and line_no) as export
    files arrive."""
    sheet = load_tier_sheet(tiers)
    ledger = pricing.pricing_ledger(read_catalog_stream(spark, source_dir, files_per_batch), rules, sheet)
    return _start_append(pricing.margin_alerts(ledger, keep_source=True), sink_dir, checkpoint_dir, available_now)


CURRENT_CATALOG_COLUMNS = [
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


def start_current_catalog_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = 50,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep the latest line per product code as export files arrive.

    The latest line of every product lives in the stream's state store and is
    updated with each micro-batch (O(batch) work, however large the catalog).
    The products a batch changed are appended to a changelog at `target`,
    exactly once per batch; `current_catalog` reads the current table from
    it, and every `compact_every` batches a snapshot lets later reads skip the
    batches before it. A replayed file holds the same lines, so it changes
    nothing.
    """
    from margelle.operators.history import VERSION_ORDER

    payload = [c for c in CURRENT_CATALOG_COLUMNS if c != "product_code" and c not in VERSION_ORDER]
    latest = (
        read_catalog_stream(spark, source_dir, files_per_batch)
        .filter(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.max(F.struct(*VERSION_ORDER, *payload)).alias("_latest"))
        .select("product_code", *[F.col(f"_latest.{c}").alias(c) for c in VERSION_ORDER + payload])
        .select(*CURRENT_CATALOG_COLUMNS)
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, target, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_current_catalog(batch.sparkSession, target)

    writer = latest.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with keeping_state(spark, state_partitions):
        return writer.start()


def _latest_products(changes: DataFrame) -> DataFrame:
    from margelle.operators.history import latest_rows

    return latest_rows(changes.select(*CURRENT_CATALOG_COLUMNS), ["product_code"]).select(*CURRENT_CATALOG_COLUMNS)


def current_catalog(spark: SparkSession, target: str) -> DataFrame:
    """The current catalog from the changelog of `start_current_catalog_stream`:
    the latest line per product code over the newest snapshot and the
    batches committed after it."""
    return _latest_products(sinks.read_changes(spark, target, SCHEMAS["product_catalog"]))


def compact_current_catalog(spark: SparkSession, target: str) -> int:
    """Snapshot the current catalog so later reads skip the batches it covers.
    Safe to run while the stream runs; returns the last batch covered."""
    return sinks.compact(spark, target, SCHEMAS["product_catalog"], _latest_products)
