"""The lines inside orders, each with its own share of the order's discount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margelle.functions import clean_state, parse_decimal, parse_long_int_list, rep_display, rep_key
from margelle.operators.orders import LINE_DETAIL_COLUMNS


def _with_lists(raw: DataFrame) -> DataFrame:
    """Add the parsed line lists (NULL if a token is no integer) and whether they
    pair up."""
    lists = raw.withColumns({f"_{c}": parse_long_int_list(c) for c in LINE_DETAIL_COLUMNS})
    costs, totals, quantities = (F.size(f"_{c}") for c in LINE_DETAIL_COLUMNS)
    return lists.withColumn("_usable", F.coalesce((costs == totals) & (costs == quantities), F.lit(False)))


def unusable_orders(raw: DataFrame) -> DataFrame:
    """Order export rows whose lines can't be told apart, as stored: a missing
    list, a token that is no integer, or lists of unequal length."""
    return _with_lists(raw).filter("not _usable").select(*raw.columns)


def order_line_margins(raw: DataFrame) -> DataFrame:
    """One row per order line with its margin after discount, in euros.

    Costs are cents per unit, line totals cents for the whole line. The order's
    discount is spread over its lines in proportion to their totals, so that they
    carry all of it; it is NULL, like the margin, if the totals add up to 0.
    Repeated export rows give repeated lines. Nothing is rounded.
    """
    costs, totals, quantities = (F.col(f"_{c}") for c in LINE_DETAIL_COLUMNS)
    orders = _with_lists(raw).filter("_usable").select(
        "export_id",
        "line_no",
        "reference",
        rep_display(rep_key("rep")).alias("rep"),
        clean_state("state").alias("state"),
        F.coalesce(parse_decimal("discount_amount"), F.lit(0.0)).alias("_discount"),
        F.aggregate(totals, F.lit(0.0), lambda total, x: total + x).alias("_total"),
        F.posexplode(F.arrays_zip(costs.alias("cost"), totals.alias("total"), quantities.alias("quantity"))).alias("_at", "_line"),
    )
    line = F.col("_line")
    lines = orders.withColumns(
        {
            "position": (F.col("_at") + 1).cast("int"),
            "quantity": line["quantity"],
            "sale_amount": line["total"] / 100,
            "discount_amount": F.col("_discount") * F.try_divide(line["total"], F.col("_total")),
            "cost_amount": line["cost"] * line["quantity"] / 100,
        }
    )
    amounts = ["sale_amount", "discount_amount", "cost_amount"]
    margin = F.col("sale_amount") - F.col("discount_amount") - F.col("cost_amount")
    return lines.select("export_id", "line_no", "position", "reference", "rep", "state", "quantity", *amounts, margin.alias("margin_amount"))
