"""Rule workbooks read as a Spark job, against the stored rule tables."""

import os

import pytest
from pyspark.sql import functions as F

from margelle.operators import pricing
from margelle.operators.exclusions import exclusion_rules
from margelle.operators.tiers import load_tier_sheet
from margelle.session import new_run_dir
from margelle.sources.tables import Tables
from margelle.sources.workbooks import exclusion_lists_from_workbook, tiers_from_workbook
from tests.xlsx import write_workbook


def _folder(spark):
    folder = new_run_dir(spark, "workbooks").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    return folder


def _values(df, *cols):
    return [[r[c] for c in cols] for r in df.collect()]


def test_rule_workbooks_price_like_the_tables(spark, sf001):
    t = Tables(spark, sf001)
    folder = _folder(spark)
    excl_path = os.path.join(folder, "exclusions.xlsx")
    write_workbook(
        excl_path,
        {
            "Code AGZ": [["Code AGZ"]] + _values(t.exclusion_codes, "product_code"),
            "Founisseur ": [["Identifiant fournisseur seul"]] + _values(t.exclusion_suppliers, "supplier_key"),
            "Marque": [["Identifiant marque seul"]] + _values(t.exclusion_brands, "brand_key"),
            "Fournisseur famille": [["Identifiant fournisseur", "Identifiant famille"]]
            + _values(t.exclusion_pairs, "supplier_key", "family_key"),
        },
    )
    tiers_path = os.path.join(folder, "tiers.xlsx")
    tier_rows = _values(t.discount_tiers.orderBy("tier_order"), "min_margin", "max_margin", "discount_pct")
    write_workbook(tiers_path, {"Feuil1": [["Marge minimale", "Marge maximale", "Remise"]] + tier_rows})

    lists = exclusion_lists_from_workbook(spark, excl_path)
    from_book = exclusion_rules(lists["codes"], lists["suppliers"], lists["brands"], lists["pairs"])
    from_tables = exclusion_rules(t.exclusion_codes, t.exclusion_suppliers, t.exclusion_brands, t.exclusion_pairs)
    assert from_book.exceptAll(from_tables).count() == 0 and from_tables.exceptAll(from_book).count() == 0

    tiers = tiers_from_workbook(spark, tiers_path)
    assert sorted(map(tuple, tiers.collect())) == sorted(map(tuple, t.discount_tiers.collect()))

    a = pricing.classified_offers(pricing.pricing_ledger(t.product_catalog, from_book, load_tier_sheet(tiers)))
    b = pricing.classified_offers(
        pricing.pricing_ledger(t.product_catalog, from_tables, load_tier_sheet(t.discount_tiers))
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_codes_keep_leading_zeros(spark):
    # A made-up code sheet with text cells holding leading zeros.
    path = os.path.join(_folder(spark), "codes.xlsx")
    write_workbook(
        path,
        {
            "Code AGZ": [["Code AGZ"], ["007"], ["0042"], [None]],
            "Founisseur ": [["Identifiant fournisseur seul"]],
            "Marque": [["Identifiant marque seul"]],
            "Fournisseur famille": [["Identifiant fournisseur", "Identifiant famille"], ["S1", None]],
        },
    )
    lists = exclusion_lists_from_workbook(spark, path)
    assert sorted(r[0] for r in lists["codes"].filter(F.col("product_code").isNotNull()).collect()) == ["0042", "007"]
    assert [tuple(r) for r in lists["pairs"].collect()] == [("S1", None)]


def test_workbooks_are_read_by_their_own_headers(spark):
    # Made-up lists in two workbooks whose columns stand in different orders.
    folder, sheets = _folder(spark), {"Code AGZ": [["Code AGZ"], ["NA"], ["1"]], "Founisseur ": [["Identifiant fournisseur seul"]]}
    sheets["Marque"] = [["note", "Identifiant marque seul"], ["x", "B1"], ["y", None]]
    pairs = [["Identifiant fournisseur", "Identifiant famille"], ["S1", "F1"], [None, None], ["S2", "null"]]
    write_workbook(f"{folder}/a.xlsx", sheets | {"Fournisseur famille": pairs})
    write_workbook(f"{folder}/b.xlsx", sheets | {"Fournisseur famille": [["Identifiant famille", "x", "Identifiant fournisseur"], ["F3", "-", "S3"]]})
    lists = exclusion_lists_from_workbook(spark, [f"{folder}/a.xlsx", f"{folder}/b.xlsx"])
    assert sorted(map(str, map(tuple, lists["pairs"].collect()))) == ["('S1', 'F1')", "('S2', None)", "('S3', 'F3')", "(None, None)"]
    assert sorted(str(r[0]) for r in lists["codes"].collect()) == ["1", "1", "None", "None"]
    assert sorted(str(r[0]) for r in lists["brands"].collect()) == ["B1", "B1", "None", "None"]


def test_missing_sheets_and_columns_are_all_named(spark):
    path = os.path.join(_folder(spark), "bad.xlsx")
    write_workbook(path, {"Code AGZ": [["Code"]], "Founisseur ": [["Identifiant fournisseur seul"]], "Marque": [["x"]]})
    with pytest.raises(ValueError, match="Code AGZ.*Identifiant marque seul.*no sheet 'Fournisseur famille'"):
        exclusion_lists_from_workbook(spark, path)
    with pytest.raises(ValueError, match="first sheet.*Marge minimale"):
        tiers_from_workbook(spark, path)
