"""The pricing jobs for one fixed promotion, June 2025.

Pricing jobs run for today unless they are given a period. With a fixed one their
results can be compared between runs and with the SQL statements beside them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from margelle.plans import pricing_jobs

START = datetime(2025, 6, 1, 0, 0, 0)
END = datetime(2025, 6, 30, 23, 59, 0)


def price_import_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full pricing run; returns its price import rows."""
    return pricing_jobs.price_import_rows(spark, tables_dir, START, END)


def write_price_import_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data lines of the import file, as read back."""
    return pricing_jobs.write_price_import_csv(spark, tables_dir, START, END)
