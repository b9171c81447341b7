"""Analysis jobs over the stored catalog, pricing ledger and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margelle.constants import LAYOUT_LINES, LAYOUT_RATES
from margelle.operators import analytics as A
from margelle.operators import orders as order_ops
from margelle.operators import reports
from margelle.operators.exclusions import flag_exclusions
from margelle.operators.offers import explode_offers
from margelle.plans.pricing_jobs import ledger_for, rules_for
from margelle.plans.sales_jobs import layout_has_default_state, typed_lines, typed_rates
from margelle.sources.tables import Tables


def _offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_offers(Tables(spark, tables_dir).product_catalog)


def margin_by_supplier_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.margin_by_supplier_family(_offers(spark, tables_dir))


def exclusion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.exclusion_impact(flag_exclusions(explode_offers(t.product_catalog), rules_for(t)))


def duplicate_offer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_offer_ids(_offers(spark, tables_dir))


def rep_state_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rep_state_breakdown(typed_lines(spark, tables_dir))


def revenue_by_rep_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    has_default = layout_has_default_state(spark, tables_dir, LAYOUT_LINES)
    return A.revenue_by_rep_month(order_ops.default_state_filter(typed_lines(spark, tables_dir), has_default))


def _both_layouts_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = order_ops.default_state_filter(
        typed_lines(spark, tables_dir), layout_has_default_state(spark, tables_dir, LAYOUT_LINES)
    )
    rates = order_ops.default_state_filter(
        typed_rates(spark, tables_dir), layout_has_default_state(spark, tables_dir, LAYOUT_RATES)
    )
    return lines.unionByName(rates)


def top_reps_by_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_reps_by_margin(_both_layouts_selected(spark, tables_dir))


def combined_sales_by_rep(spark: SparkSession, tables_dir: str) -> DataFrame:
    union = typed_lines(spark, tables_dir).unionByName(typed_rates(spark, tables_dir))
    has_default = any(layout_has_default_state(spark, tables_dir, layout) for layout in (LAYOUT_LINES, LAYOUT_RATES))
    return reports.sales_summary(order_ops.default_state_filter(union, has_default))


def margin_rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.margin_rate_outliers(typed_lines(spark, tables_dir))


def discount_share_by_rep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.discount_share_by_rep(typed_lines(spark, tables_dir))


def top_suppliers_by_deal_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_suppliers_by_deal_discount(ledger_for(spark, tables_dir))


def deal_margin_shift_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.deal_margin_shift_by_brand(ledger_for(spark, tables_dir))


def tier_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.tier_coverage(ledger_for(spark, tables_dir))


def approx_distinct_offers_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_by_supplier(_offers(spark, tables_dir))


def approx_margin_quantiles_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    priced = A.priced_offers(_offers(spark, tables_dir))
    return A.approx_quantiles(priced, "family_key", "margin", A.QUANTILES, "offers")


def exact_margin_quantiles_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    priced = A.priced_offers(_offers(spark, tables_dir))
    return A.exact_quantiles(priced, "family_key", "margin", A.QUANTILES, "offers").select(
        "family_key", "offers", *A.QUANTILES
    )


def approx_order_value_quantiles_by_rep(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = typed_lines(spark, tables_dir).filter(F.col("gross_amount").isNotNull())
    return A.approx_quantiles(orders, "rep", "gross_amount", {"median": 50, "p95": 95}, "orders")


def rep_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw rep spelling of both order exports with its key and name."""
    from margelle.functions import rep_display, rep_key

    t = Tables(spark, tables_dir)
    raw = (
        t.order_lines_export.groupBy("rep").count()
        .unionByName(t.order_rates_export.groupBy("rep").count())
        .groupBy("rep")
        .agg(F.sum("count").alias("rows"))
    )
    keyed = raw.select(F.col("rep").alias("raw_rep"), rep_key("rep").alias("rep_key"), "rows")
    return keyed.select("raw_rep", "rep_key", rep_display("rep_key").alias("rep"), "rows")


def rep_alias_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rep keys that are word subsets of one another."""
    from margelle.operators.aliases import rep_alias_components as components

    return components(rep_directory(spark, tables_dir))


def tier_gap_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced offers that no discount tier catches, per family."""
    return A.tier_gap_offers(ledger_for(spark, tables_dir))
