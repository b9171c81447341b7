"""Sales reports per rep: summary with a total row, KPIs, display and detail.

The per-rep figures come from one grouped aggregation with map-side partial
aggregation, so a rep placing a large share of the orders costs no more than
any other. The summary's TOTAL row comes from the same rollup, and the KPIs
from the per-rep partial sums (a few rows), never by re-reading the orders.

Two weighted margin rates are reported, as the business defines them: per rep
it is margin value over GROSS revenue; in the TOTAL row and the KPIs it is
margin value over NET revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from margelle.constants import DEFAULT_STATES, TOTAL_LABEL
from margelle.functions import format_count, format_eur, format_pct

SUMMARY_COLUMNS = [
    "rep",
    "orders",
    "gross_amount",
    "final_amount",
    "avg_margin_rate",
    "weighted_margin_rate",
]

DETAIL_COLUMNS = [
    "reference",
    "rep",
    "state",
    "gross_amount",
    "final_amount",
    "margin_rate",
    "margin_value",
    "cost_amount",
    "unit_costs",
    "line_totals",
    "quantities",
]


def mean_rate(rate_sum, rate_count):
    """Mean margin rate from a sum and a count; NULL without rates."""
    return rate_sum / F.nullif(rate_count, F.lit(0))


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0.0))


def rep_measures(orders: DataFrame, keys: tuple[str, ...] = ("rep",)) -> DataFrame:
    """Additive per-group measures: every report figure derives from these."""
    return orders.groupBy(*keys).agg(
        F.count("reference").alias("orders"),
        _zero_if_null(F.sum("gross_amount")).alias("gross_amount"),
        _zero_if_null(F.sum("final_amount")).alias("final_amount"),
        _zero_if_null(F.sum("net_amount")).alias("net_amount"),
        _zero_if_null(F.sum("margin_value")).alias("margin_value"),
        F.sum("margin_rate").alias("rate_sum"),
        F.count("margin_rate").alias("rate_count"),
    )


def _rep_rows(measures: DataFrame) -> DataFrame:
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


def _total_measures(measures: DataFrame) -> DataFrame:
    return measures.agg(
        F.count("*").alias("groups"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        _zero_if_null(F.sum("gross_amount")).alias("gross_amount"),
        _zero_if_null(F.sum("final_amount")).alias("final_amount"),
        _zero_if_null(F.sum("net_amount")).alias("net_amount"),
        _zero_if_null(F.sum("margin_value")).alias("margin_value"),
        F.sum("rate_sum").alias("rate_sum"),
        F.coalesce(F.sum("rate_count"), F.lit(0)).alias("rate_count"),
    )


def sales_by_rep(orders: DataFrame) -> DataFrame:
    """One row per rep (no total)."""
    return _rep_rows(rep_measures(orders))


def sales_summary(orders: DataFrame) -> DataFrame:
    """One row per rep plus the TOTAL row; no rows for an empty selection.

    The orders are summed per rep once and the few rep rows then rolled up; per
    rep the weighted rate divides by gross revenue (NULL when it is 0), in the
    TOTAL row by net revenue (0 when it is 0).
    """
    sums = ["orders", "gross_amount", "final_amount", "net_amount", "margin_value", "rate_sum", "rate_count"]
    rolled = rep_measures(orders).rollup("rep").agg(F.grouping("rep").alias("_total"), *(F.sum(c).alias(c) for c in sums))
    total = F.col("_total") == 1
    gross, net, value = F.col("gross_amount"), F.col("net_amount"), F.col("margin_value")
    weighted = F.when(total & (net == 0), F.lit(0.0)).otherwise(
        F.try_divide(value, F.nullif(F.when(total, net).otherwise(gross), F.lit(0.0))) * 100
    )
    return rolled.select(
        F.when(total, F.lit(TOTAL_LABEL)).otherwise(F.col("rep")).alias("rep"),
        "orders",
        "gross_amount",
        "final_amount",
        mean_rate(F.col("rate_sum"), F.col("rate_count")).alias("avg_margin_rate"),
        weighted.alias("weighted_margin_rate"),
    )


def sales_total(orders: DataFrame) -> DataFrame:
    """The TOTAL row alone."""
    return sales_summary(orders).filter(F.col("rep") == TOTAL_LABEL)


def sales_kpis(orders: DataFrame) -> DataFrame:
    """Order count, net and final revenue, mean and weighted margin rate."""
    t = _total_measures(rep_measures(orders))
    net = F.col("net_amount")
    return t.select(
        F.col("orders").cast("long").alias("orders"),
        net.alias("net_revenue"),
        F.col("final_amount").alias("final_revenue"),
        mean_rate(F.col("rate_sum"), F.col("rate_count")).alias("avg_margin_rate"),
        F.when(net == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("margin_value"), net) * 100).alias(
            "weighted_margin_rate"
        ),
    )


def ranked(df: DataFrame, order_cols: list, rank_col: str = "rank") -> DataFrame:
    """Number the rows of a small result (one row per rep or supplier) in the
    given order. The input is bounded by the number of groups, not by data."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def reps_by_revenue(orders: DataFrame) -> DataFrame:
    """The exported rep table: reps ranked by final revenue, ties by name."""
    reps = sales_by_rep(orders)
    return ranked(reps, [F.desc("final_amount"), F.asc("rep")]).select("rank", *SUMMARY_COLUMNS)


def summary_display(orders: DataFrame) -> DataFrame:
    """The rep summary as formatted French text, TOTAL last."""
    summary = sales_summary(orders)
    is_total = F.col("rep") == TOTAL_LABEL
    order = [is_total.asc(), F.desc("final_amount"), F.asc("rep")]
    return ranked(summary, order, "sort_order").select(
        "sort_order",
        F.col("rep").alias("commercial"),
        format_count(F.col("orders")).alias("orders_text"),
        format_eur(F.col("gross_amount")).alias("gross_text"),
        format_eur(F.col("final_amount")).alias("final_text"),
        format_pct(F.col("avg_margin_rate")).alias("avg_rate_text"),
        format_pct(F.col("weighted_margin_rate")).alias("weighted_rate_text"),
    )


def order_detail(orders: DataFrame) -> DataFrame:
    """The per-order detail export (layout B keeps the raw line texts)."""
    return orders.select(*[c for c in DETAIL_COLUMNS if c in orders.columns])


def filter_options(orders: DataFrame, layout: str) -> DataFrame:
    """Distinct cleaned reps and states an analyst can filter on."""
    values = orders.select(
        F.lit(layout).alias("layout"),
        F.explode(
            F.array(
                F.struct(F.lit("rep").alias("dimension"), F.col("rep").alias("value")),
                F.struct(F.lit("state").alias("dimension"), F.col("state").alias("value")),
            )
        ).alias("o"),
    ).select("layout", "o.dimension", "o.value")
    return values.distinct().withColumn(
        "preselected", (F.col("dimension") == "state") & F.col("value").isin(DEFAULT_STATES)
    )


def order_quality_counts(orders: DataFrame, layout: str) -> DataFrame:
    """Rows, rows without a margin rate, and rows kept by the default filter."""
    in_default = F.col("state").isin(DEFAULT_STATES)
    counts = orders.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("margin_rate").isNull()).alias("no_rate"),
        F.count_if(in_default).alias("_default_rows"),
        F.count_if(in_default & F.col("reference").isNotNull()).alias("_default_refs"),
        F.count("reference").alias("_refs"),
    )
    any_default = F.col("_default_rows") > 0
    return counts.select(
        F.lit(layout).alias("layout"),
        "rows",
        "no_rate",
        F.when(any_default, F.col("_default_rows")).otherwise(F.col("rows")).alias("kept"),
        F.when(any_default, F.col("_default_refs")).otherwise(F.col("_refs")).alias("kept_with_reference"),
    )
