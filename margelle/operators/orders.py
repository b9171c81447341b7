"""Typing, costing and cleaning of order exports, and report filters.

Two export layouts exist. Layout B carries line details (unit costs and
quantities as '|'-packed integer cents and counts) from which each order's
cost and margin rate are computed. Layout A carries the margin rate directly.
Both become one typed order table with the same columns, so every report
runs unchanged on either layout or on their union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margelle.constants import DEFAULT_STATES, LAYOUT_LINES, LAYOUT_RATES
from margelle.functions import (
    clean_state,
    parse_decimal,
    parse_int_list,
    parse_long_int_list,
    rep_display,
    rep_key,
    round2_exact,
)

ORDER_COLUMNS = [
    "export_id",
    "line_no",
    "exported_at",
    "reference",
    "rep",
    "state",
    "gross_amount",
    "final_amount",
    "discount_amount",
    "net_amount",
    "cost_amount",
    "margin_rate",
    "margin_value",
]

LINE_DETAIL_COLUMNS = ["unit_costs", "line_totals", "quantities"]


def detect_layout(columns: Sequence[str]) -> str:
    """'B' when all three line-detail columns exist, else 'A' when a margin
    rate column exists; any other layout is an error."""
    if all(c in columns for c in LINE_DETAIL_COLUMNS):
        return LAYOUT_LINES
    if "margin_rate" in columns:
        return LAYOUT_RATES
    raise ValueError(
        "unknown order export layout: expected a margin_rate column or the "
        f"three line-detail columns {LINE_DETAIL_COLUMNS}"
    )


def _clean_rep_and_state(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "rep_key": rep_key("rep"),
            "state": clean_state("state"),
        }
    ).withColumn("rep", rep_display("rep_key"))


def order_cost_cents(costs: Column, qtys: Column) -> Column:
    """Sum of unit cost x quantity over the first min(len) positions, in cents,
    from parsed lists (`parse_int_list`); NULL when either list is NULL."""
    n = F.least(F.size(costs), F.size(qtys))
    products = F.slice(F.zip_with(costs, qtys, lambda a, b: F.try_multiply(a, b)), 1, n)
    return F.aggregate(products, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x))


def long_order_cost_cents(costs: Column, qtys: Column) -> Column:
    """As `order_cost_cents` for lists whose numbers or sum exceed 64 bits."""
    n = F.least(F.size(costs), F.size(qtys))
    products = F.slice(F.zip_with(costs, qtys, lambda a, b: a * b), 1, n)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def type_order_lines(raw: DataFrame, keep_details: bool = False) -> DataFrame:
    """The typed order table of a layout-B export (one row per export row).

    cost is computed from the line details; margin_rate is NULL when a token
    is bad, the two lists differ in length, or net revenue is not positive.
    """
    typed = raw.withColumns(
        {
            "gross_amount": parse_decimal("gross_amount"),
            "final_amount": parse_decimal("final_amount"),
            "discount_amount": F.coalesce(parse_decimal("discount_amount"), F.lit(0.0)),
            "_costs": parse_int_list("unit_costs"),
            "_qtys": parse_int_list("quantities"),
        }
    )
    costs, qtys = F.col("_costs"), F.col("_qtys")
    long_costs, long_qtys = parse_long_int_list("unit_costs"), parse_long_int_list("quantities")
    typed = typed.withColumns(
        {
            "_cost_cents": F.coalesce(
                order_cost_cents(costs, qtys).cast("double"), long_order_cost_cents(long_costs, long_qtys)
            ),
            "_same_length": F.coalesce(F.size(costs) == F.size(qtys), F.size(long_costs) == F.size(long_qtys)),
        }
    )
    typed = typed.withColumns(
        {
            "net_amount": F.col("gross_amount") - F.col("discount_amount"),
            "_cost": F.col("_cost_cents") / 100.0,
        }
    )
    net, cost = F.col("net_amount"), F.col("_cost")
    typed = typed.withColumns(
        {
            "cost_amount": round2_exact(cost),
            "margin_rate": F.when(
                F.col("_same_length") & (net > 0), round2_exact((net - cost) / net * 100)
            ),
        }
    ).withColumn("margin_value", F.col("net_amount") - F.col("cost_amount"))
    typed = _clean_rep_and_state(typed)
    extra = ["rep_key"] + (LINE_DETAIL_COLUMNS if keep_details else [])
    return typed.select(*ORDER_COLUMNS, *extra)


def type_order_rates(raw: DataFrame) -> DataFrame:
    """The typed order table of a layout-A export (one row per export row).

    The discount is parsed but ignored: net = gross, margin value =
    gross x rate / 100 and cost = gross - margin value. Nothing is rounded.
    """
    typed = raw.withColumns(
        {
            "gross_amount": parse_decimal("gross_amount"),
            "final_amount": parse_decimal("final_amount"),
            "discount_amount": F.coalesce(parse_decimal("discount_amount"), F.lit(0.0)),
            "margin_rate": parse_decimal("margin_rate"),
        }
    )
    typed = typed.withColumns(
        {
            "net_amount": F.col("gross_amount"),
            "margin_value": F.col("gross_amount") * F.col("margin_rate") / 100,
        }
    ).withColumn("cost_amount", F.col("gross_amount") - F.col("margin_value"))
    typed = _clean_rep_and_state(typed)
    return typed.select(*ORDER_COLUMNS, "rep_key")


def type_orders(raw: DataFrame, keep_details: bool = False) -> DataFrame:
    """Type an order export of either layout, detected from its columns."""
    if detect_layout(raw.columns) == LAYOUT_LINES:
        return type_order_lines(raw, keep_details=keep_details)
    return type_order_rates(raw)


def has_default_state(orders: DataFrame, cleaned: bool = True) -> bool:
    """Whether any order has one of the default report states.

    `orders` holds cleaned states, or raw export states when `cleaned` is
    False. Stops at the first match, so on real data it reads very little.
    """
    state = F.col("state") if cleaned else clean_state("state")
    return len(orders.select(state.alias("state")).filter(F.col("state").isin(DEFAULT_STATES)).take(1)) > 0


def default_state_filter(orders: DataFrame, has_default: bool | None = None) -> DataFrame:
    """Keep the default states when any occurs in the data; else keep all.

    `has_default` can be given when it was already found (for example from
    the raw export, which is cheaper to probe)."""
    if has_default is None:
        has_default = has_default_state(orders)
    if has_default:
        return orders.filter(F.col("state").isin(DEFAULT_STATES))
    return orders


def filter_orders(orders: DataFrame, reps: Sequence[str] = (), states: Sequence[str] = ()) -> DataFrame:
    """Keep orders whose cleaned rep is in `reps` and cleaned state in
    `states`; an empty list means no restriction."""
    out = orders
    if reps:
        out = out.filter(F.col("rep").isin(list(reps)))
    if states:
        out = out.filter(F.col("state").isin(list(states)))
    return out


def _order_findings(layout: str) -> Column:
    """An array with the name of each defect found (NULL for passed checks).

    Both layouts: missing_reference, bad_gross, bad_final, bad_discount.
    Layout B: bad_line_token, unequal_lines, net_not_positive. Layout A:
    bad_rate.
    """
    gross = parse_decimal("gross_amount")
    discount_text = F.col("discount_amount")
    discount = parse_decimal(discount_text)
    bad_discount = discount_text.isNotNull() & (discount_text != "") & discount.isNull()

    def defect(name: str, found: Column) -> Column:
        return F.when(found, F.lit(name))

    checks = [
        defect("missing_reference", F.col("reference").isNull()),
        defect("bad_gross", gross.isNull()),
        defect("bad_final", parse_decimal("final_amount").isNull()),
        defect("bad_discount", bad_discount),
    ]
    if layout == LAYOUT_LINES:
        costs, qtys = parse_long_int_list("unit_costs"), parse_long_int_list("quantities")
        lists_ok = costs.isNotNull() & qtys.isNotNull()
        net = gross - F.coalesce(discount, F.lit(0.0))
        checks += [
            defect("bad_line_token", ~lists_ok),
            defect("unequal_lines", lists_ok & (F.size(costs) != F.size(qtys))),
            defect("net_not_positive", gross.isNotNull() & ~bad_discount & (net <= 0)),
        ]
    else:
        checks.append(defect("bad_rate", parse_decimal("margin_rate").isNull()))
    return F.array(*checks)


def order_defects(raw: DataFrame, layout: str) -> DataFrame:
    """One row per export row and defect that makes its figures unusable."""
    return raw.select(
        F.lit(layout).alias("layout"),
        "export_id",
        "line_no",
        "reference",
        F.explode(F.filter(_order_findings(layout), lambda d: d.isNotNull())).alias("defect"),
    )


def has_order_defect(raw: DataFrame, layout: str) -> DataFrame:
    """The export rows with a boolean `has_defect`."""
    return raw.withColumn("has_defect", F.exists(_order_findings(layout), lambda d: d.isNotNull()))
