"""Margins of single order lines, on a few made-up orders."""

import pytest

from margelle.operators.order_lines import order_line_margins, unusable_orders
from margelle.sources.tables import SCHEMAS, Tables


def _orders(spark, *orders):
    rows = [(1, n, None, f"R{n}", " ann  LEE", "valide", "0", "0", discount, *lists) for n, (discount, *lists) in enumerate(orders, 2)]
    return spark.createDataFrame(rows, SCHEMAS["order_lines_export"])


def test_lines_carry_the_discount_of_their_order(spark):
    orders = _orders(spark, ("10", "500|2000", "3000|1000", "2|1"), (None, "100", "0", "3"), ("5", "100", "0", "3"))
    got = [tuple(r)[2:] for r in order_line_margins(orders).orderBy("line_no", "position").collect()]
    assert got == [
        (1, "R2", "Ann Lee", "valide", 2.0, 30.0, 7.5, 10.0, 12.5),
        (2, "R2", "Ann Lee", "valide", 1.0, 10.0, 2.5, 20.0, -12.5),
        (1, "R3", "Ann Lee", "valide", 3.0, 0.0, None, 3.0, None),
        (1, "R4", "Ann Lee", "valide", 3.0, 0.0, None, 3.0, None),
    ]


def test_orders_with_unusable_lines_are_set_aside(spark):
    orders = _orders(spark, (None, "1|2", "1", "1|2"), (None, None, "1", "1"), (None, "1", "1.5", "1"), (None, "1", "1", ""), (None, "1", "1", "1"))
    assert order_line_margins(orders).count() == 1
    assert sorted(r.reference for r in unusable_orders(orders).collect()) == ["R2", "R3", "R4", "R5"]


def test_discounts_add_up_on_stored_orders(spark, sf001):
    orders = Tables(spark, sf001).order_lines_export.dropDuplicates(["export_id", "line_no"])
    lines = order_line_margins(orders).groupBy("export_id", "line_no").sum("discount_amount")
    both = lines.join(orders, ["export_id", "line_no"]).selectExpr("`sum(discount_amount)` as spread", "try_cast(discount_amount as double) as whole")
    rows = both.where("spread is not null and whole is not null").collect()
    assert len(rows) > 100
    for r in rows:
        assert r.spread == pytest.approx(r.whole)
