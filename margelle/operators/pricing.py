"""Promotion pricing: from offers to outcomes, deal prices and reports.

`pricing_ledger` gives every list element of every catalog line one outcome:

* quarantined: the line's offer lists differ in length;
* dropped: a price or the offer id is missing;
* excluded: an exclusion rule matches;
* skipped: the sale price is zero or negative (it appears in no output);
* rejected: the deal price equals the sale price, or the deal margin is
  undefined (deal price zero or below);
* deal: the deal price is exported.

Every pricing output (import rows, alerts, exclusion report, funnel counts)
is a filter or an aggregate of this one table, so a run classifies each offer
exactly once and the outputs always agree with each other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margelle.constants import (
    ALERT_HIGH,
    ALERT_LOW,
    OUTCOME_DROPPED,
    OUTCOME_EXCLUDED,
    OUTCOME_DEAL,
    OUTCOME_QUARANTINED,
    OUTCOME_REJECTED,
    OUTCOME_SKIPPED,
    IMPORT_ROW_TYPE,
    REASON_REJECTED,
)
from margelle.functions import round2_exact, round2_scaled, to_cents
from margelle.operators.exclusions import flag_exclusions
from margelle.operators.offers import offer_candidates
from margelle.operators.tiers import TierSheet

CLASSIFIED_COLUMNS = [
    "export_id",
    "line_no",
    "position",
    "product_code",
    "offer_id",
    "sale_price",
    "purchase_price",
    "outcome",
    "exclusion_reason",
    "margin",
    "tier_order",
    "discount_pct",
    "deal_price",
    "deal_cents",
    "deal_margin",
    "alert",
]


def offer_margin(sale: Column, purchase: Column) -> Column:
    """Margin in percent of the sale price, rounded half to even on the exact
    binary value; NULL unless the sale price is positive."""
    return F.when(sale > 0, round2_exact((sale - purchase) / sale * 100))


def price_offers(offers: DataFrame, sheet: TierSheet, gate: Column | None = None) -> DataFrame:
    """Add margin, matched tier, deal price, deal margin and cents to offers
    with a positive sale price for which `gate` holds (other rows get NULLs).

    With a matched tier, the deal price and deal margin are rounded as
    rint(x * 100) / 100; without one, half to even on the exact binary value.
    """
    sale, purchase = F.col("sale_price"), F.col("purchase_price")
    positive = sale > 0 if gate is None else gate & (sale > 0)
    priced = offers.withColumn("margin", F.when(positive, offer_margin(sale, purchase)))
    priced = priced.withColumn("tier_order", sheet.match(F.col("margin")))
    tier = F.col("tier_order")
    matched = tier.isNotNull()
    priced = priced.withColumns(
        {
            "discount_pct": F.when(positive, F.coalesce(sheet.discount_of(tier), F.lit(0.0))),
            "tier_label": F.when(positive, F.coalesce(sheet.label_of(tier), F.lit(""))),
        }
    )
    raw_deal = sale * (1 - F.col("discount_pct") / 100)
    priced = priced.withColumn(
        "deal_price", F.when(matched, round2_scaled(raw_deal)).otherwise(round2_exact(raw_deal))
    )
    deal = F.col("deal_price")
    raw_margin = (deal - purchase) / deal * 100
    return priced.withColumns(
        {
            "deal_margin": F.when(
                deal > 0,
                F.when(matched, round2_scaled(raw_margin)).otherwise(round2_exact(raw_margin)),
            ),
            "deal_cents": to_cents(deal),
        }
    )


def deal_verdict(alert_low: float = ALERT_LOW, alert_high: float = ALERT_HIGH) -> tuple[Column, Column]:
    """Whether a priced offer's deal is exported, and whether it then alerts:
    its margin is strictly below `alert_low` or above `alert_high` (percent)."""
    is_deal = (F.col("deal_price") != F.col("sale_price")) & F.col("deal_margin").isNotNull()
    margin = F.col("deal_margin")
    return is_deal, F.coalesce(is_deal & ((margin < alert_low) | (margin > alert_high)), F.lit(False))


def pricing_ledger(
    catalog: DataFrame,
    rules: DataFrame,
    sheet: TierSheet,
    alert_low: float = ALERT_LOW,
    alert_high: float = ALERT_HIGH,
) -> DataFrame:
    """Every list element of every catalog line with its pricing outcome.

    Quarantined lines appear once, with a NULL position. Columns not applying
    to an outcome are NULL. A deal alerts when its margin is strictly below
    `alert_low` or strictly above `alert_high` (percent).
    """
    candidates = offer_candidates(catalog)
    flagged = flag_exclusions(candidates, rules)
    eligible = F.col("complete") & F.col("exclusion_reason").isNull()
    priced = price_offers(flagged, sheet, gate=eligible)
    is_deal, alert = deal_verdict(alert_low, alert_high)
    outcome = (
        F.when(F.col("quarantined"), F.lit(OUTCOME_QUARANTINED))
        .when(~F.col("complete"), F.lit(OUTCOME_DROPPED))
        .when(F.col("exclusion_reason").isNotNull(), F.lit(OUTCOME_EXCLUDED))
        .when(F.col("sale_price") <= 0, F.lit(OUTCOME_SKIPPED))
        .when(is_deal, F.lit(OUTCOME_DEAL))
        .otherwise(F.lit(OUTCOME_REJECTED))
    )
    ledger = priced.withColumn("outcome", outcome)
    ledger = ledger.withColumn("alert", (F.col("outcome") == OUTCOME_DEAL) & alert)
    # Offers that were dropped or quarantined carry no exclusion verdict.
    ledger = ledger.withColumn(
        "exclusion_reason",
        F.when(F.col("outcome") == OUTCOME_EXCLUDED, F.col("exclusion_reason")),
    )
    return computed_once(ledger, ["outcome", "alert", "exclusion_reason"])


def computed_once(df: DataFrame, computed: list[str]) -> DataFrame:
    """Pass the `computed` columns through a one-row generator so that later
    filters on them test the computed values. The other columns stay beside it,
    so that those a query does not use are not read.

    Without it the optimizer rewrites a filter on the outcome
    into the full pricing expression, which nests the margin, tier and
    rounding expressions many times over and is evaluated twice per row.
    """
    others = [c for c in df.columns if c not in computed]
    return df.select(*others, F.inline(F.array(F.struct(*computed)))).select(*df.columns)


def classified_offers(ledger: DataFrame) -> DataFrame:
    """One row per complete offer with its outcome (the classify table)."""
    return ledger.filter(
        F.col("outcome").isin(OUTCOME_EXCLUDED, OUTCOME_SKIPPED, OUTCOME_REJECTED, OUTCOME_DEAL)
    ).select(*CLASSIFIED_COLUMNS)


def tier_matches(ledger: DataFrame) -> DataFrame:
    """Eligible offers with a positive sale price, their margin and tier."""
    return ledger.filter(F.col("outcome").isin(OUTCOME_REJECTED, OUTCOME_DEAL)).select(
        "export_id",
        "line_no",
        "position",
        "offer_id",
        "sale_price",
        "purchase_price",
        "margin",
        "tier_order",
        "discount_pct",
        F.col("tier_label").alias("label"),
    )


def print_moment(moment: datetime) -> str:
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def price_import_rows(ledger: DataFrame, start: datetime, end: datetime, keep_source: bool = False) -> DataFrame:
    """Rows of the price import file: one per exported deal, repeats kept."""
    source = ["export_id", "line_no"] if keep_source else []
    return ledger.filter(F.col("outcome") == OUTCOME_DEAL).select(
        *source,
        "offer_id",
        F.lit(IMPORT_ROW_TYPE).alias("type"),
        F.col("deal_cents").alias("price"),
        F.lit(print_moment(start)).alias("start_at"),
        F.lit(print_moment(end)).alias("end_at"),
        F.call_function("format_number", F.col("deal_price"), F.lit("0.00")).alias("price_text"),
    )


def margin_alerts(ledger: DataFrame, keep_source: bool = False) -> DataFrame:
    """Exported deals whose deal margin is below 5 % or above 80 %."""
    source = ["export_id", "line_no"] if keep_source else []
    return ledger.filter(F.col("alert")).select(
        *source,
        "product_code",
        "offer_id",
        "sale_price",
        "purchase_price",
        "deal_price",
        "deal_cents",
        "deal_margin",
    )


def exclusion_report(ledger: DataFrame) -> DataFrame:
    """Offers left out by a rule or because the deal does not lower the price."""
    rejected = F.col("outcome") == OUTCOME_REJECTED
    return ledger.filter(F.col("outcome").isin(OUTCOME_EXCLUDED, OUTCOME_REJECTED)).select(
        "product_code",
        "offer_id",
        "sale_price",
        "purchase_price",
        F.when(rejected, F.lit(REASON_REJECTED)).otherwise(F.col("exclusion_reason")).alias("reason"),
        F.when(rejected, F.col("discount_pct")).alias("discount_pct"),
        F.when(rejected, F.col("tier_label")).alias("discount_label"),
    )


def rejected_offers(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("outcome") == OUTCOME_REJECTED).select(
        "product_code",
        "offer_id",
        "sale_price",
        "purchase_price",
        "margin",
        "tier_order",
        "discount_pct",
        "deal_price",
    )


def nonpositive_price_offers(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("outcome") == OUTCOME_SKIPPED).select(
        "export_id",
        "line_no",
        "product_code",
        "supplier_key",
        "offer_id",
        "sale_price",
        "purchase_price",
    )


def pricing_funnel(ledger: DataFrame) -> DataFrame:
    """Counts at each stage of a pricing run, in one aggregation."""
    o = F.col("outcome")
    return ledger.agg(
        F.count_if((o == OUTCOME_QUARANTINED) | (F.col("position") == 1)).alias("products"),
        F.count_if(o == OUTCOME_QUARANTINED).alias("quarantined"),
        F.count_if(F.col("position").isNotNull()).alias("offers"),
        F.count_if(o == OUTCOME_DROPPED).alias("dropped"),
        F.count_if(o == OUTCOME_EXCLUDED).alias("excluded"),
        F.count_if(o.isin(OUTCOME_SKIPPED, OUTCOME_REJECTED, OUTCOME_DEAL)).alias("eligible"),
        F.count_if(o == OUTCOME_SKIPPED).alias("skipped"),
        F.count_if(o == OUTCOME_REJECTED).alias("rejected"),
        F.count_if(o == OUTCOME_DEAL).alias("deals"),
        F.count_if(F.col("alert")).alias("alerts"),
    )


def quarantined_products(ledger: DataFrame) -> DataFrame:
    """Products that were not priced because their offer lists differ in length."""
    return ledger.filter(F.col("outcome") == OUTCOME_QUARANTINED).select(
        "export_id", "line_no", "product_code", "supplier_key"
    )
