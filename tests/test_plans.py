"""Physical plan checks: what the jobs must not do at scale."""

import datetime
import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from margelle.operators import pricing
from margelle.operators.orders import type_order_lines
from margelle.operators.reports import sales_summary
from margelle.operators.tiers import load_tier_sheet
from margelle.plans.pricing_jobs import rules_for
from margelle.sources.tables import SCHEMAS, Tables, table_path


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_pricing_never_shuffles_the_offers(spark, sf001):
    t = Tables(spark, sf001)
    catalog = spark.read.schema(SCHEMAS["product_catalog"]).parquet(table_path(sf001, "product_catalog"))
    ledger = pricing.pricing_ledger(catalog, rules_for(t), load_tier_sheet(t.discount_tiers))
    moment = datetime.datetime(2025, 6, 1)
    plan = _plan(pricing.price_import_rows(ledger, moment, moment))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sales_summary_reads_only_needed_columns(spark, sf001):
    raw = spark.read.schema(SCHEMAS["order_lines_export"]).parquet(table_path(sf001, "order_lines_export"))
    plan = _plan(sales_summary(type_order_lines(raw).filter(F.col("state") == "valide")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "line_totals" not in read_schema and "exported_at" not in read_schema
    assert "BatchEvalPython" not in plan


def test_grouping_is_partial_before_the_shuffle(spark, sf001):
    raw = spark.read.schema(SCHEMAS["order_lines_export"]).parquet(table_path(sf001, "order_lines_export"))
    plan = _plan(sales_summary(type_order_lines(raw)))
    assert "partial_sum" in plan and "partial_count" in plan
