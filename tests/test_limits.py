"""Values and rule lists at and beyond the sizes usual in practice."""

import random

import pytest
from pyspark.sql import functions as F

from margelle.functions import parse_decimal, parse_price
from margelle.operators import tiers
from margelle.operators.exclusions import supplier_family_grid
from margelle.operators.orders import type_order_lines
from margelle.operators.reports import sales_summary
from margelle.operators.tiers import load_tier_sheet
from margelle.sources.tables import read_table


def test_numbers_must_be_finite_and_end_the_text(spark):
    df = spark.createDataFrame([("9" * 400,), ("12\n",), ("12",), ("1,5",)], "t string")
    got = [tuple(r) for r in df.select(parse_decimal("t"), parse_price("t")).collect()]
    assert got == [(None, None), (None, None), (12.0, 12.0), (None, 1.5)]


def test_long_integers_still_give_a_cost(spark):
    columns = "export_id long, line_no long, exported_at timestamp, reference string, rep string, state string, "
    columns += "gross_amount string, final_amount string, discount_amount string, unit_costs string, line_totals string, quantities string"
    rows = [(1, 2, None, "r", "a b", "valide", "10", "10", None, costs, "1000", "2") for costs in ("0" * 20 + "300", "1" + "0" * 19)]
    got = type_order_lines(spark.createDataFrame(rows, columns)).select("cost_amount", "margin_rate").collect()
    assert got[0]["cost_amount"] == 6.0 and got[0]["margin_rate"] == 40.0
    assert got[1]["cost_amount"] == pytest.approx(2e17)


def test_mean_rate_keeps_small_and_large_rates(spark):
    rows = [("a", "r1", 1.0, 1.0, 1.0, 0.0, 4e-9), ("b", "r2", 1.0, 1.0, 1.0, 0.0, 1e21)]
    columns = "rep string, reference string, gross_amount double, final_amount double, net_amount double, margin_value double, margin_rate double"
    means = {r["rep"]: r["avg_margin_rate"] for r in sales_summary(spark.createDataFrame(rows, columns)).collect()}
    assert means == {"a": 4e-9, "b": 1e21, "TOTAL": pytest.approx(5e20)}


def test_long_pair_list(spark):
    pairs = spark.range(10_001).select(
        F.concat(F.lit("s"), F.col("id") % 3).alias("supplier_key"), F.concat(F.lit("f"), F.col("id")).alias("family_key")
    )
    assert supplier_family_grid(pairs).count() == 3 * 10_001


def test_long_tier_sheet(spark):
    rows = spark.range(1_001).select(
        F.col("id").cast("int").alias("tier_order"),
        F.col("id").cast("double").alias("min_margin"),
        (F.col("id") + 0.5).alias("max_margin"),
        F.lit(10.0).alias("discount_pct"),
    )
    sheet = load_tier_sheet(rows)
    margins = spark.createDataFrame([(1000.25,), (3.0,), (3.7,)], "m double").withColumn("n", sheet.match(F.col("m")))
    got = [tuple(r) for r in margins.select("n", sheet.discount_of(F.col("n"))).collect()]
    assert got == [(1000, 10.0), (3, 10.0), (None, None)]


@pytest.mark.parametrize("tree_ranges", [200, 0], ids=["nested", "searched"])
def test_overlapping_tiers_keep_their_priority(spark, monkeypatch, tree_ranges):
    monkeypatch.setattr(tiers, "TREE_RANGES", tree_ranges)
    rng = random.Random(tree_ranges)
    sheet = []
    for k in range(30):
        low = round(rng.uniform(-40, 90), rng.choice([0, 1, 2]))
        sheet.append(tiers.Tier(k * 5 + 1, low, rng.choice([low, low + 7, low - 1, low + 40.5]), float(k), f"{k}'"))
    margins = [round(rng.uniform(-60, 150), 2) for _ in range(500)] + [b + d for t in sheet for b in (t.min_margin, t.max_margin) for d in (-0.01, 0, 0.01)]
    looked_up = tiers.TierSheet(tuple(sheet))
    rows = spark.createDataFrame([(m,) for m in [None, *margins]], "m double").withColumn("n", looked_up.match(F.col("m")))
    for r in rows.select("m", "n", looked_up.discount_of(F.col("n")).alias("d"), looked_up.label_of(F.col("n")).alias("l")).collect():
        first = next((t for t in sheet if r.m is not None and t.min_margin <= r.m <= t.max_margin), None)
        assert (r.n, r.d, r.l) == ((first.tier_order, first.discount_pct, first.label) if first else (None, None, None)), r.m


def test_a_missing_column_is_named(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/product_catalog.parquet").drop("offer_id").write.parquet(f"{tmp_path}/product_catalog.parquet")
    with pytest.raises(ValueError, match="offer_id"):
        read_table(spark, str(tmp_path), "product_catalog")
