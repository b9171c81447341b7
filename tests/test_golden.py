"""Small hand-worked cases: every figure below was computed by hand from the
pricing and reporting rules. Product, supplier and rep names are made up for
the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from margelle.constants import OUTCOME_DEAL, REASON_REJECTED
from margelle.operators import pricing, reports
from margelle.operators.exclusions import exclusion_rules
from margelle.operators.orders import default_state_filter, type_order_lines, type_order_rates
from margelle.operators.tiers import load_tier_sheet
from margelle.sources.tables import SCHEMAS

T0 = datetime.datetime(2025, 3, 1, 8, 0, 0)

# code, product key, family, brand, supplier, sale prices, purchase prices, offer ids
CATALOG = [
    ("A01", "k01", "F9", "B9", "S9", "100", "60", "o01"),
    ("A02", "k02", "F9", "B9", "S9", "50,00|80", "40,00|56", "o02|o03"),
    ("A03", "k03", "F9", "B9", "S9", "100", "93", "o04"),
    ("A04", "k04", "F9", "B9", "S9", "100", "10", "o05"),
    ("A05", "k05", "F9", "B9", "S9", "100", "15", "o06"),
    ("A06", "k06", "F9", "B9", "S9", "100", "38", "o07"),
    ("A07", "k07", "F9", "B9", "S9", "0", "5", "o08"),
    ("A08", "k08", "F9", "B9", "S9", "abc", "5", "o09"),
    ("A09", "k09", "F9", "B9", "S9", "10", "5", None),
    ("A10", "k10", "F9", "B9", "S9", "10.006", "10", "o10"),
    ("A11", "k11", "F9", "B9", "S9", "9.5", "8.2", "o11"),
    ("X01", "k12", "F9", "B9", "S9", "100", "60", "o12"),
    ("X02", "k13", "F9", "B9", "S3", "100", "60", "o13"),
    ("A14", "k14", "F9", "B7", "S3", "100", "60", "o14"),
    ("A15", "k15", "F1", "B7", "S1", "100", "60", "o15"),
    ("A16", "k16", "F2", "B9", "S1", "100", "60", "o16"),
    ("A17", "k17", "F9", "B9", "S1", "100", "60", "o17"),
]

TIERS = [(1, 5.0, 15.0, 5.0), (2, 15.0, 30.0, 10.0), (3, 30.0, 60.0, 15.0), (4, 65.0, 100.0, 25.0)]

# offer -> (outcome, deal cents, deal margin, alert)
EXPECTED = {
    "o01": (OUTCOME_DEAL, 8500, 29.41, False),
    "o02": (OUTCOME_DEAL, 4500, 11.11, False),
    "o03": (OUTCOME_DEAL, 7200, 22.22, False),
    "o04": (OUTCOME_DEAL, 9500, 2.11, True),
    "o05": (OUTCOME_DEAL, 7500, 86.67, True),
    "o06": (OUTCOME_DEAL, 7500, 80.0, False),
    "o07": ("rejected", 10000, 62.0, False),
    "o08": ("skipped", None, None, False),
    "o10": (OUTCOME_DEAL, 1001, 0.1, True),
    "o11": (OUTCOME_DEAL, 902, 9.09, False),
    "o12": ("excluded", None, None, False),
    "o13": ("excluded", None, None, False),
    "o14": ("excluded", None, None, False),
    "o15": ("excluded", None, None, False),
    "o16": ("excluded", None, None, False),
    "o17": (OUTCOME_DEAL, 8500, 29.41, False),
}

REASONS = {
    "o12": "Exclus — Code AGZ",
    "o13": "Exclus — Fournisseur",
    "o14": "Exclus — Marque",
    "o15": "Exclus — Fournisseur × Famille",
    "o16": "Exclus — Fournisseur × Famille",
}


def _one_col(spark, name, values):
    return spark.createDataFrame([(v,) for v in values], SCHEMAS[name])


@pytest.fixture(scope="module")
def golden_ledger(spark):
    rows = [(1, i + 2, T0) + r for i, r in enumerate(CATALOG)]
    catalog = spark.createDataFrame(rows, SCHEMAS["product_catalog"])
    rules = exclusion_rules(
        _one_col(spark, "exclusion_codes", ["X01", "X02"]),
        _one_col(spark, "exclusion_suppliers", ["S3"]),
        _one_col(spark, "exclusion_brands", ["B7"]),
        spark.createDataFrame([("S1", "F1"), ("S2", "F2")], SCHEMAS["exclusion_pairs"]),
    )
    tiers = spark.createDataFrame(TIERS, SCHEMAS["discount_tiers"])
    return pricing.pricing_ledger(catalog, rules, load_tier_sheet(tiers)).cache()


def test_outcomes_prices_and_margins(golden_ledger):
    got = {
        r["offer_id"]: (r["outcome"], r["deal_cents"], r["deal_margin"], bool(r["alert"]))
        for r in pricing.classified_offers(golden_ledger).collect()
    }
    for offer, (outcome, cents, margin, alert) in EXPECTED.items():
        g = got[offer]
        assert g[0] == outcome, offer
        assert g[3] == alert, offer
        if outcome in (OUTCOME_DEAL, "rejected"):
            assert g[1] == cents, offer
            assert g[2] == pytest.approx(margin), offer


def test_exclusion_reasons(golden_ledger):
    got = {r["offer_id"]: r["reason"] for r in pricing.exclusion_report(golden_ledger).collect()}
    for offer, reason in REASONS.items():
        assert got[offer] == reason
    assert got["o07"] == REASON_REJECTED
    assert len(got) == 6


def test_funnel(golden_ledger):
    f = pricing.pricing_funnel(golden_ledger).collect()[0].asDict()
    assert f == {
        "products": 17,
        "quarantined": 0,
        "offers": 18,
        "dropped": 2,
        "excluded": 5,
        "eligible": 11,
        "skipped": 1,
        "rejected": 1,
        "deals": 9,
        "alerts": 3,
    }


def test_import_row_layout(golden_ledger):
    start = datetime.datetime(2025, 3, 1, 0, 0)
    end = datetime.datetime(2025, 3, 31, 23, 59)
    rows = pricing.price_import_rows(golden_ledger, start, end).filter(F.col("offer_id") == "o01").collect()
    assert [tuple(r) for r in rows] == [("o01", OUTCOME_DEAL, 8500, "2025-03-01 00:00:00", "2025-03-31 23:59:00", "85.00")]


def test_margin_ties_use_the_first_tier(golden_ledger):
    # o03: margin 30 lies in tiers 2 and 3; the first wins (10 %).
    row = golden_ledger.filter(F.col("offer_id") == "o03").collect()[0]
    assert row["margin"] == 30.0 and row["tier_order"] == 2 and row["discount_pct"] == 10.0


def _orders(spark, rows, name):
    full = [(2, i + 2, T0) + r for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS[name])


def test_sales_from_lines(spark):
    # reference, rep, state, gross, final, discount, unit costs, line totals, quantities
    rows = [
        ("C1", "Camille MARTIN", "valide", "200", "190", "20", "3000|2000", "12000|8000", "2|3"),
        ("C2", "martin camille", " expedie ", "100", "110", None, "5000", "10000", "1"),
        ("C3", "Jean-Pierre DURAND", "valide", "100", "105", "0", "1000|2000", "4000|6000", "2"),
        ("C4", None, "en_preparation", "50", "55", "0", "x", "5000", "1"),
        ("C5", "Camille Martin", "annule", "500", "500", "0", "10000", "50000", "1"),
        (None, "durand jean-pierre", "valide", "40", "0", "40", "1000", "4000", "1"),
    ]
    typed = type_order_lines(_orders(spark, rows, "order_lines_export"))
    got = {r["rep"]: r for r in reports.sales_summary(default_state_filter(typed)).collect()}
    expected = {
        "Camille Martin": (2, 300.0, 300.0, 41.665, 36.666667),
        "Durand Jean-pierre": (1, 140.0, 105.0, None, 50.0),
        "(Sans commercial)": (1, 50.0, 55.0, None, 0.0),
        "TOTAL": (4, 490.0, 460.0, 41.665, 41.860465),
    }
    assert set(got) == set(expected)
    for rep, (orders, gross, final, mean, weighted) in expected.items():
        r = got[rep]
        assert (r["orders"], r["gross_amount"], r["final_amount"]) == (orders, gross, final)
        assert r["avg_margin_rate"] == (None if mean is None else pytest.approx(mean))
        assert r["weighted_margin_rate"] == pytest.approx(weighted, rel=1e-6)


def test_sales_from_rates(spark):
    # reference, rep, state, gross, final, discount, margin rate
    rows = [
        ("D1", "Camille MARTIN", "valide", "200", "190", "20", "30"),
        ("D2", "martin camille", "expedie", "100", "110", None, "60"),
        ("D3", "Alex Petit", "valide", "100", "100", "0", "12,5"),
    ]
    typed = type_order_rates(_orders(spark, rows, "order_rates_export"))
    got = {r["rep"]: tuple(r)[1:] for r in reports.sales_summary(default_state_filter(typed)).collect()}
    assert got["Camille Martin"] == (2, 300.0, 300.0, 45.0, 40.0)
    assert got["Alex Petit"] == (1, 100.0, 100.0, None, 0.0)
    assert got["TOTAL"] == (3, 400.0, 400.0, 45.0, 30.0)


def test_no_default_state_keeps_everything(spark):
    rows = [("R1", "Ana Lima", "brouillon", "10", "10", None, "100", "1000", "1")]
    typed = type_order_lines(_orders(spark, rows, "order_lines_export"))
    assert default_state_filter(typed).count() == 1


def test_empty_selection_gives_no_rows(spark):
    rows = [("R1", "Ana Lima", "valide", "10", "10", None, "100", "1000", "1")]
    typed = type_order_lines(_orders(spark, rows, "order_lines_export")).filter("false")
    assert reports.sales_summary(typed).count() == 0
    assert reports.sales_kpis(typed).collect()[0]["orders"] == 0
