"""Random offers priced by the job and by a direct Python statement of the
pricing rules; both must agree to the cent."""

import datetime

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from margelle.constants import OUTCOME_DEAL
from margelle.operators import pricing
from margelle.operators.exclusions import exclusion_rules
from margelle.operators.tiers import load_tier_sheet
from margelle.sources.tables import SCHEMAS

T0 = datetime.datetime(2025, 6, 1)

TIERS = [(1, 5.0, 15.0, 5.0), (2, 15.0, 30.0, 10.0), (3, 30.0, 60.0, 15.0), (4, 65.0, 100.0, 25.0), (5, -50.0, 0.0, -3.5)]


def expected(sale: float, purchase: float):
    """(outcome, cents, deal margin) for one eligible offer."""
    if sale <= 0:
        return ("skipped", None, None)
    margin = round((sale - purchase) / sale * 100, 2)
    tier = next((t for t in TIERS if t[1] <= margin <= t[2]), None)
    if tier is None:
        price = round(sale * (1 - 0 / 100), 2)
        deal_margin = round((price - purchase) / price * 100, 2) if price > 0 else None
    else:
        price = float(np.round(np.float64(sale) * (1 - np.float64(tier[3]) / 100), 2))
        deal_margin = float(np.round((price - purchase) / price * 100, 2)) if price > 0 else None
    outcome = OUTCOME_DEAL if price != sale and deal_margin is not None else "rejected"
    return (outcome, int(round(price * 100)), deal_margin)


prices = st.decimals(min_value="0.00", max_value="500.00", places=3).map(float)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(prices, prices), min_size=1, max_size=60))
def test_job_prices_like_the_rules(spark, offers):
    rows = [
        (1, i + 2, T0, f"P{i}", "k", "f", "b", "s", repr(s), repr(p), f"o{i}") for i, (s, p) in enumerate(offers)
    ]
    catalog = spark.createDataFrame(rows, SCHEMAS["product_catalog"])
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("exclusion_codes", "exclusion_suppliers", "exclusion_brands", "exclusion_pairs")}
    rules = exclusion_rules(*empty.values())
    sheet = load_tier_sheet(spark.createDataFrame(TIERS, SCHEMAS["discount_tiers"]))
    got = {
        r["offer_id"]: (r["outcome"], r["deal_cents"], r["deal_margin"])
        for r in pricing.classified_offers(pricing.pricing_ledger(catalog, rules, sheet)).collect()
    }
    for i, (s, p) in enumerate(offers):
        want = expected(s, p)
        assert got[f"o{i}"][0] == want[0], (s, p)
        if want[0] != "skipped":
            assert got[f"o{i}"][1:] == want[1:], (s, p)
