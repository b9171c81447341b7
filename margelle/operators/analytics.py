"""Analyses over offers, the pricing ledger and typed orders.

Every grouping here aggregates partially before its shuffle, and results are
keyed by business groups (supplier, family, brand, rep, tier), so no task ever
holds the rows of a whole group. Top-k reports use Spark's distributed
ordered take; exact percentiles work on per-value counts, not on rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from margelle.constants import OUTCOME_DEAL, OUTCOME_REJECTED
from margelle.operators.pricing import offer_margin
from margelle.operators.reports import ranked

# Percentiles of the margin reports, in percent.
QUANTILES = {"p25": 25, "p50": 50, "p75": 75, "p90": 90}


def _zero(c):
    return F.coalesce(c, F.lit(0.0))


def priced_offers(offers: DataFrame) -> DataFrame:
    """Offers with a positive sale price and their margin."""
    return offers.filter(F.col("sale_price") > 0).withColumn(
        "margin", offer_margin(F.col("sale_price"), F.col("purchase_price"))
    )


def margin_by_supplier_family(offers: DataFrame) -> DataFrame:
    return (
        priced_offers(offers)
        .groupBy("supplier_key", "family_key")
        .agg(
            F.count("*").alias("offers"),
            F.avg("margin").alias("avg_margin"),
            F.min("margin").alias("min_margin"),
            F.max("margin").alias("max_margin"),
            F.count_if(F.col("purchase_price") > F.col("sale_price")).alias("below_cost"),
            F.avg("sale_price").alias("avg_sale_price"),
        )
    )


def exclusion_impact(flagged: DataFrame) -> DataFrame:
    """Offers, distinct products and sale value removed per rule and supplier."""
    return (
        flagged.filter(F.col("exclusion_reason").isNotNull())
        .groupBy("exclusion_reason", "supplier_key")
        .agg(
            F.count("*").alias("offers"),
            F.count_distinct("product_code").alias("products"),
            _zero(F.sum("sale_price")).alias("sale_value"),
        )
    )


def duplicate_offer_ids(offers: DataFrame) -> DataFrame:
    """Offer ids used by at least two distinct product codes.

    Offers are first reduced to distinct (offer_id, product_code) pairs with
    their occurrence counts, so the final grouping sees one row per code.
    """
    pairs = offers.groupBy("offer_id", "product_code").agg(F.count("*").alias("n"))
    return (
        pairs.groupBy("offer_id")
        .agg(
            F.count("product_code").alias("products"),
            F.sum("n").alias("occurrences"),
            F.array_sort(F.collect_list("product_code")).alias("codes"),
        )
        .filter(F.col("products") >= 2)
    )


def rep_state_breakdown(orders: DataFrame) -> DataFrame:
    """Sums per (rep, state) with subtotals per rep, per state and overall.

    The orders are aggregated once per (rep, state); the subtotals are a cube
    over that small table.
    """
    base = orders.groupBy("rep", "state").agg(
        F.count("reference").alias("orders"),
        _zero(F.sum("gross_amount")).alias("gross_amount"),
        _zero(F.sum("net_amount")).alias("net_amount"),
        _zero(F.sum("margin_value")).alias("margin_value"),
    )
    cube = base.cube("rep", "state").agg(
        F.grouping_id("rep", "state").alias("_g"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("gross_amount").alias("gross_amount"),
        F.sum("net_amount").alias("net_amount"),
        F.sum("margin_value").alias("margin_value"),
    )
    level = (
        F.when(F.col("_g") == 0, "rep_state")
        .when(F.col("_g") == 1, "rep")
        .when(F.col("_g") == 2, "state")
        .otherwise("all")
    )
    return cube.select("rep", "state", level.alias("level"), "orders", "gross_amount", "net_amount", "margin_value")


def revenue_by_rep_month(orders: DataFrame) -> DataFrame:
    from margelle.functions import utc_month

    return (
        orders.withColumn("month", utc_month(F.col("exported_at")))
        .groupBy("rep", "month")
        .agg(
            F.count("reference").alias("orders"),
            _zero(F.sum("gross_amount")).alias("gross_amount"),
            _zero(F.sum("final_amount")).alias("final_amount"),
            _zero(F.sum("margin_value")).alias("_mv"),
        )
        .select(
            "rep",
            "month",
            "orders",
            "gross_amount",
            "final_amount",
            (F.try_divide(F.col("_mv"), F.nullif(F.col("gross_amount"), F.lit(0.0))) * 100).alias(
                "weighted_margin_rate"
            ),
        )
    )


def top_reps_by_margin(orders: DataFrame, k: int = 10) -> DataFrame:
    per_rep = orders.groupBy("rep").agg(
        _zero(F.sum("margin_value")).alias("margin_value"),
        _zero(F.sum("gross_amount")).alias("gross_amount"),
    )
    order = [F.desc("margin_value"), F.asc("rep")]
    top = per_rep.orderBy(*order).limit(k)
    return ranked(top, order).select("rank", "rep", "margin_value", "gross_amount")


def top_suppliers_by_deal_discount(ledger: DataFrame, k: int = 20) -> DataFrame:
    per_supplier = (
        ledger.filter(F.col("outcome") == OUTCOME_DEAL)
        .groupBy("supplier_key")
        .agg(
            F.count("*").alias("deals"),
            _zero(F.sum(F.col("sale_price") - F.col("deal_price"))).alias("discount_value"),
        )
    )
    order = [F.desc("discount_value"), F.asc_nulls_last("supplier_key")]
    top = per_supplier.orderBy(*order).limit(k)
    return ranked(top, order).select("rank", "supplier_key", "deals", "discount_value")


def margin_rate_outliers(orders: DataFrame) -> DataFrame:
    """Orders whose margin rate is more than 3 population standard deviations
    from their rep's mean. Per-rep statistics (one row per rep) are joined back;
    adaptive execution broadcasts them when their measured size allows it."""
    rated = orders.filter(F.col("margin_rate").isNotNull())
    stats = rated.groupBy("rep").agg(
        F.avg("margin_rate").alias("rep_mean"), F.stddev_pop("margin_rate").alias("_std")
    )
    joined = rated.join(stats, "rep")
    return joined.filter(
        (F.col("_std") > 0) & (F.abs(F.col("margin_rate") - F.col("rep_mean")) > 3 * F.col("_std"))
    ).select(
        "export_id",
        "line_no",
        "reference",
        "rep",
        "margin_rate",
        "rep_mean",
        ((F.col("margin_rate") - F.col("rep_mean")) / F.col("_std")).alias("z"),
    )


def deal_margin_shift_by_brand(ledger: DataFrame) -> DataFrame:
    return (
        ledger.filter(F.col("outcome") == OUTCOME_DEAL)
        .groupBy("brand_key")
        .agg(
            F.count("*").alias("deals"),
            F.avg("margin").alias("avg_margin"),
            F.avg("deal_margin").alias("avg_deal_margin"),
            F.count_if(F.col("alert")).alias("alerts"),
            _zero(F.sum("sale_price")).alias("sale_value"),
            _zero(F.sum("deal_price")).alias("deal_value"),
        )
    )


def discount_share_by_rep(orders: DataFrame) -> DataFrame:
    per_rep = orders.groupBy("rep").agg(
        _zero(F.sum("gross_amount")).alias("gross_amount"),
        _zero(F.sum("discount_amount")).alias("discount_amount"),
        F.count_if(F.col("discount_amount") > 0).alias("discounted_orders"),
        F.count_if(F.col("net_amount") <= 0).alias("nonpositive_net"),
    )
    return per_rep.select(
        "rep",
        "gross_amount",
        "discount_amount",
        (F.try_divide(F.col("discount_amount"), F.nullif(F.col("gross_amount"), F.lit(0.0))) * 100).alias(
            "discount_share"
        ),
        "discounted_orders",
        "nonpositive_net",
    )


def tier_coverage(ledger: DataFrame) -> DataFrame:
    priced = ledger.filter(F.col("outcome").isin(OUTCOME_REJECTED, OUTCOME_DEAL))
    is_deal = F.col("outcome") == OUTCOME_DEAL
    return priced.groupBy("tier_order").agg(
        F.count("*").alias("offers"),
        F.count_if(is_deal).alias("deals"),
        F.avg("margin").alias("avg_margin"),
        F.avg(F.when(is_deal, F.col("deal_margin"))).alias("avg_deal_margin"),
        _zero(F.sum(F.when(is_deal, F.col("sale_price") - F.col("deal_price")))).alias("discount_total"),
    )


def approx_distinct_by_supplier(offers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct offers and products per supplier.

    A relative standard deviation of 1 % keeps estimates within 5 % of the
    exact count far beyond 95 % of the time.
    """
    return offers.groupBy("supplier_key").agg(
        F.approx_count_distinct("offer_id", rsd).alias("offers_est"),
        F.approx_count_distinct("product_code", rsd).alias("products_est"),
    )


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles: dict[str, int], count_name: str) -> DataFrame:
    """Approximate percentiles per group (rank error within n / 10000).

    `quantiles` maps output names to percents."""
    names = list(quantiles)
    agg = df.groupBy(key).agg(
        F.count("*").alias(count_name),
        F.percentile_approx(value, [quantiles[n] / 100 for n in names], 10_000).alias("_q"),
    )
    return agg.select(key, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def exact_quantiles(df: DataFrame, key: str, value: str, quantiles: dict[str, int], count_name: str) -> DataFrame:
    """Exact percentiles per group: the value at rank ceil(q x n), with q given
    in percent and the rank computed in integers.

    Rows are first counted per (group, value), so each group's window holds
    its distinct values, not its rows.
    """
    counts = df.groupBy(key, value).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(key).orderBy(value)
    cum = counts.withColumns(
        {
            "_cum": F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_total": F.sum("_n").over(Window.partitionBy(key)),
        }
    )
    picks = [
        F.min(F.when(F.col("_cum") >= F.expr(f"(_total * {int(pct)} + 99) div 100"), F.col(value))).alias(name)
        for name, pct in quantiles.items()
    ]
    return cum.groupBy(key).agg(F.max("_total").alias(count_name), *picks)


def tier_gap_offers(ledger: DataFrame) -> DataFrame:
    """Priced offers whose margin falls in no tier (a gap between tiers, or
    outside every tier), per family: how many, their margin range and value.
    Families with no such offer are absent."""
    gaps = ledger.filter(F.col("outcome").isin(OUTCOME_REJECTED, OUTCOME_DEAL) & F.col("tier_order").isNull())
    return gaps.groupBy("family_key").agg(
        F.count("*").alias("offers"),
        F.min("margin").alias("min_margin"),
        F.max("margin").alias("max_margin"),
        F.avg("margin").alias("avg_margin"),
        _zero(F.sum("sale_price")).alias("sale_value"),
    )
