"""Promotion pricing jobs over the stored catalog and rule tables."""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margelle.operators import offers as offer_ops
from margelle.operators import pricing
from margelle.operators.exclusions import exclusion_rules, flag_exclusions, supplier_family_grid
from margelle.operators.tiers import load_tier_sheet, scan_discount_tiers
from margelle.session import new_run_dir
from margelle.sources import sinks
from margelle.sources.exports import EXPORT_ID, read_catalog_files
from margelle.sources.tables import Tables
from margelle.sources.workbooks import exclusion_lists_from_workbook, tiers_from_workbook

def default_deal_period(today: date | None = None) -> tuple[datetime, datetime]:
    """The default promotion period: today from 00:00:00 to 23:59:00."""
    day = today or date.today()
    return datetime.combine(day, time(0, 0)), datetime.combine(day, time(23, 59))


def deal_period(start: datetime | None, end: datetime | None) -> tuple[datetime, datetime]:
    """The given period; a missing start or end is that of today."""
    first, last = default_deal_period()
    return start or first, end or last


def rules_for(tables: Tables) -> DataFrame:
    return exclusion_rules(
        tables.exclusion_codes, tables.exclusion_suppliers, tables.exclusion_brands, tables.exclusion_pairs
    )


def ledger_for(spark: SparkSession, tables_dir: str, catalog: DataFrame | None = None) -> DataFrame:
    """The pricing ledger of the stored catalog (or of `catalog`).

    Jobs with a single output read it lazily; the full pricing run writes it
    once and derives all of its outputs from the written table.
    """
    t = Tables(spark, tables_dir)
    sheet = load_tier_sheet(t.discount_tiers)
    return pricing.pricing_ledger(t.product_catalog if catalog is None else catalog, rules_for(t), sheet)


# ---------------------------------------------------------------- ingestion


def ingest_catalog_offers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unnest the catalog into a typed offer table and quarantine lines with
    unequal lists; both are written and published, and the offer table is
    returned as written."""
    catalog = offer_ops.check_catalog_columns(Tables(spark, tables_dir).product_catalog)
    out = out_dir or new_run_dir(spark, "offers")
    sinks.write_table(offer_ops.quarantined_lines(catalog), f"{out}/quarantine")
    sinks.write_table(offer_ops.explode_offers(catalog), f"{out}/offers")
    return sinks.read_current(spark, f"{out}/offers")


def validate_catalog_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offer_ops.catalog_defects(Tables(spark, tables_dir).product_catalog)


# ---------------------------------------------------------------- rules


def scan_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules_for(Tables(spark, tables_dir))


def scan_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_discount_tiers(Tables(spark, tables_dir).discount_tiers)


def exclusion_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_family_grid(Tables(spark, tables_dir).exclusion_pairs)


def exclusion_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    offers = offer_ops.explode_offers(t.product_catalog)
    return flag_exclusions(offers, rules_for(t)).select(
        "export_id", "line_no", "position", "product_code", "offer_id", "exclusion_reason"
    )


# ---------------------------------------------------------------- ledger views


def tier_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.tier_matches(ledger_for(spark, tables_dir))


def classify_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.classified_offers(ledger_for(spark, tables_dir))


def margin_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.margin_alerts(ledger_for(spark, tables_dir))


def exclusion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.exclusion_report(ledger_for(spark, tables_dir))


def rejected_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.rejected_offers(ledger_for(spark, tables_dir))


def nonpositive_price_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.nonpositive_price_offers(ledger_for(spark, tables_dir))


def pricing_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.pricing_funnel(ledger_for(spark, tables_dir))


# ---------------------------------------------------------------- full run


@dataclass
class PricingRun:
    """Where a pricing run wrote its outputs."""

    folder: str
    import_files: str
    alerts: str
    exclusions: str
    quarantine: str
    funnel: str
    ledger: str

    @classmethod
    def at(cls, folder: str) -> PricingRun:
        names = ("price_import", "margin_alerts", "exclusion_report", "quarantine", "pricing_funnel", "ledger")
        return cls(folder, *[f"{folder}/{name}" for name in names])


def run_pricing(
    spark: SparkSession,
    catalog: DataFrame,
    rules: DataFrame,
    tiers: DataFrame,
    start: datetime,
    end: datetime,
    out_dir: str,
) -> PricingRun:
    """The full pricing run: validate, classify once, write every output.

    The tier sheet and catalog columns are validated before anything is
    computed. The ledger is written once (cutting the lineage, so a lost
    executor recomputes from the written table, not from the raw scan) and every
    other output is derived from it. All outputs together replace those of the run before at `out_dir`, once they are complete:
    a failed run leaves that one untouched.
    """
    if end < start:
        warnings.warn(f"promotion ends ({end}) before it starts ({start})", stacklevel=2)
    offer_ops.check_catalog_columns(catalog)
    ledger = pricing.pricing_ledger(catalog, rules, load_tier_sheet(tiers))
    with sinks.replacing(spark, out_dir) as folder:
        run = PricingRun.at(folder)
        ledger.write.parquet(run.ledger)
        ledger = spark.read.parquet(run.ledger)
        sinks.run_together(
            {
                "import": lambda: sinks.write_price_import_csv(pricing.price_import_rows(ledger, start, end), run.import_files),
                "alerts": lambda: pricing.margin_alerts(ledger).write.parquet(run.alerts),
                "exclusions": lambda: pricing.exclusion_report(ledger).write.parquet(run.exclusions),
                "quarantine": lambda: pricing.quarantined_products(ledger).write.parquet(run.quarantine),
                "funnel": lambda: pricing.pricing_funnel(ledger).write.parquet(run.funnel),
            }
        )
    return PricingRun.at(out_dir)


def price_import_rows(
    spark: SparkSession,
    tables_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the full pricing job and return its price import rows (from the
    written ledger). The promotion lasts from `start` to `end`, by default today."""
    t, (start, end) = Tables(spark, tables_dir), deal_period(start, end)
    out = out_dir or f"{new_run_dir(spark, 'pricing')}/outputs"
    run = run_pricing(spark, t.product_catalog, rules_for(t), t.discount_tiers, start, end, out)
    return pricing.price_import_rows(spark.read.parquet(run.ledger), start, end)


def price_from_files(
    spark: SparkSession,
    catalog_files: str | list[str],
    exclusion_workbooks: str | list[str],
    tier_workbook: str,
    out_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    id_pattern: str = EXPORT_ID,
) -> DataFrame:
    """Price straight from the files that users hold: catalog exports (CSV), the
    exclusion lists and the discount tiers (XLSX).

    Missing columns or sheets stop the run and are all named. The import file, the
    reports and the quarantined products replace those of the run before at
    `out_dir`, all or none. Returns the price import rows.
    """
    start, end = deal_period(start, end)
    catalog = read_catalog_files(spark, catalog_files, id_pattern)
    lists = exclusion_lists_from_workbook(spark, exclusion_workbooks)
    rules = exclusion_rules(lists["codes"], lists["suppliers"], lists["brands"], lists["pairs"])
    run = run_pricing(spark, catalog, rules, tiers_from_workbook(spark, tier_workbook), start, end, out_dir)
    return pricing.price_import_rows(spark.read.parquet(run.ledger), start, end)


def write_price_import_csv(
    spark: SparkSession,
    tables_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the import file in place of the one before at `target`, and return its
    data lines as read back. The promotion lasts today unless told otherwise."""
    rows = pricing.price_import_rows(ledger_for(spark, tables_dir), *deal_period(start, end))
    target = target or f"{new_run_dir(spark, 'price-import')}/files"
    with sinks.replacing(spark, target) as folder:
        sinks.write_price_import_csv(rows, folder)
    return sinks.read_price_import_lines(spark, target)


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the margin alert, exclusion, rep revenue and order detail reports as
    Parquet tables in `out_dir`, each in place of the one before, and return each
    report's row count as read back from its folder."""
    from margelle.plans.sales_jobs import order_detail, reps_by_revenue

    out = out_dir or new_run_dir(spark, "reports")
    ledger = sinks.materialize(ledger_for(spark, tables_dir), f"{new_run_dir(spark, 'report-ledger')}/ledger")
    outputs = {
        "margin_alerts": pricing.margin_alerts(ledger),
        "exclusion_report": pricing.exclusion_report(ledger),
        "reps_by_revenue": reps_by_revenue(spark, tables_dir),
        "order_detail": order_detail(spark, tables_dir),
    }
    sinks.run_together({name: (lambda df=df, name=name: sinks.write_report(df, f"{out}/{name}")) for name, df in outputs.items()})
    counts = [spark.read.parquet(f"{out}/{name}").select(F.lit(name).alias("report"), F.count("*").alias("rows")) for name in outputs]
    return reduce(DataFrame.unionByName, counts)


def exports_first_exported_in(catalog: DataFrame, year: int, month: int) -> list[int]:
    """Export files whose earliest line was exported in the given UTC calendar
    month. One row per export file reaches the driver."""
    from margelle.functions import utc_day

    first = catalog.groupBy("export_id").agg(F.min("exported_at").alias("first_at"))
    day = utc_day(F.col("first_at"))
    chosen = first.filter((F.year(day) == year) & (F.month(day) == month)).select("export_id")
    return sorted(r["export_id"] for r in chosen.collect())


def rerun_pricing_for_exports(
    spark: SparkSession,
    catalog: DataFrame,
    rules: DataFrame,
    tiers: DataFrame,
    start: datetime,
    end: datetime,
    export_ids: list[int],
    target: str,
) -> DataFrame:
    """Re-price the chosen export files and replace only their rows in the
    import table at `target` (rows keyed by export_id and line_no).

    Rows of other exports are carried over untouched, and running it again
    with the same input publishes the same table. Returns the published table.
    """
    chosen = F.col("export_id").isin(list(export_ids))
    ledger = pricing.pricing_ledger(catalog.filter(chosen), rules, load_tier_sheet(tiers))
    fresh = pricing.price_import_rows(ledger, start, end, keep_source=True)
    current = sinks.read_current(spark, target)
    table = fresh if current is None else current.filter(~chosen).unionByName(fresh)
    sinks.write_table(table, target)
    return sinks.read_current(spark, target)
