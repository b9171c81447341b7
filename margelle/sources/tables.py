"""Readers for the stored export tables, with declared schemas.

Each export table is stored as Parquet with the business columns kept as the
text of the export file. Reading with a declared schema (instead of trusting
what the files say) makes a renamed or retyped column fail fast, and lets the
scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


_EXPORT_KEYS = [
    StructField("export_id", LongType(), True),
    StructField("line_no", LongType(), True),
    StructField("exported_at", TimestampType(), True),
]

SCHEMAS: dict[str, StructType] = {
    "product_catalog": StructType(
        _EXPORT_KEYS
        + _text(
            "product_code",
            "product_key",
            "family_key",
            "brand_key",
            "supplier_key",
            "sale_price",
            "purchase_price",
            "offer_id",
        )
    ),
    "exclusion_codes": StructType(_text("product_code")),
    "exclusion_suppliers": StructType(_text("supplier_key")),
    "exclusion_brands": StructType(_text("brand_key")),
    "exclusion_pairs": StructType(_text("supplier_key", "family_key")),
    "discount_tiers": StructType(
        [
            StructField("tier_order", IntegerType(), True),
            StructField("min_margin", DoubleType(), True),
            StructField("max_margin", DoubleType(), True),
            StructField("discount_pct", DoubleType(), True),
        ]
    ),
    "order_lines_export": StructType(
        _EXPORT_KEYS
        + _text(
            "reference",
            "rep",
            "state",
            "gross_amount",
            "final_amount",
            "discount_amount",
            "unit_costs",
            "line_totals",
            "quantities",
        )
    ),
    "order_rates_export": StructType(
        _EXPORT_KEYS
        + _text(
            "reference",
            "rep",
            "state",
            "gross_amount",
            "final_amount",
            "discount_amount",
            "margin_rate",
        )
    ),
}


# Tables that grow with the data; the others are small fixed rule sheets.
GROWING_TABLES = {"product_catalog", "exclusion_codes", "order_lines_export", "order_rates_export"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# A table that scans into more partitions than this is not small: at Spark's
# usual 128 MB a partition, it holds half a gigabyte or more.
SMALL_PARTITIONS = 4


def spread(df: DataFrame) -> DataFrame:
    """Spread a small table over all cores.

    Stored in one or two row groups, it would otherwise be parsed by one or two
    tasks while the other cores wait. Any other table is returned untouched,
    however many cores there are: shuffling its raw text would cost more.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_PARTITIONS + 1):
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_small: bool = True) -> DataFrame:
    """Read one stored table of `tables_dir` with its declared schema.

    Growing tables are spread over all cores when they scan into too few
    partitions, unless `spread_small` is False (for quick probes that stop
    early and should not pay for a shuffle)."""
    path = table_path(tables_dir, name)
    stored = spark.read.parquet(path).columns
    missing = [c for c in SCHEMAS[name].names if c not in stored]
    if missing:  # a declared column would silently read as NULL
        raise ValueError(f"{path} lacks the columns {missing}")
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return spread(df) if spread_small and name in GROWING_TABLES else df


class Tables:
    """The stored tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
