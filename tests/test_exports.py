"""Reading raw export files. The file contents are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from margelle.operators import reports
from margelle.operators.orders import default_state_filter, type_orders
from margelle.operators.offers import explode_offers
from margelle.session import new_run_dir
from margelle.plans.sales_jobs import sales_report_from_files
from margelle.sources.exports import load_catalog_files, load_order_files, read_catalog_files, read_order_files

CATALOG_CSV = """Produit - pim_key,Produit - Code / Référence,Famille Produit - pim_key,Marque Produit - pim_key,Fournisseur produit - pim_key,OffreProduit - Prix de vente HT,OffreProduit - Prix d'achat HT,OffreProduit - Id
k01,007,F9,B9,S9,"50,00|80","40,00|56",o02|o03
k02,A01,F9,B9,S9,100,60,o01
"""

ORDERS_CSV = """Commande - Reference,Commande - Auteur,Commande - Etat,Commande - Prix produits (HT),Commande - Prix final (HT),Commande - taux_marge
D1,Camille MARTIN,valide,200,190,30
D2,martin camille,expedie,100,110,60
D3,Alex Petit,valide,100,100,"12,5"
"""


def _write(spark, name, text):
    folder = new_run_dir(spark, "export-files").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _target(spark):
    return new_run_dir(spark, "loaded")


def test_catalog_file_keeps_codes_and_any_column_order(spark):
    path = _write(spark, "catalog-1.csv", CATALOG_CSV)
    offers = explode_offers(load_catalog_files(spark, path, _target(spark)).withColumn("exported_at", F.lit(None).cast("timestamp")))
    assert [(r["product_code"], r["offer_id"], r["sale_price"]) for r in offers.orderBy("offer_id").collect()] == [
        ("A01", "o01", 100.0),
        ("007", "o02", 50.0),
        ("007", "o03", 80.0),
    ]


def test_loading_a_file_again_replaces_its_rows_only(spark):
    target, head = _target(spark), CATALOG_CSV.splitlines()[0]
    first, second = _write(spark, "a-1.csv", CATALOG_CSV), _write(spark, "a-2.csv", head + '\nk03," x\ny ",NA,nan,S1,NA|1,"1,5|2",NA\n')
    load_catalog_files(spark, [first, second], target)
    rows = load_catalog_files(spark, second, target).orderBy("export_id", "line_no").collect()
    assert [(r.export_id, r.line_no, r.product_code) for r in rows] == [(1, 2, "007"), (1, 3, "A01"), (2, 2, " x\ny ")]
    assert rows[-1].asDict() | {"product_code": 0} == {
        "export_id": 2, "line_no": 2, "product_code": 0, "product_key": "k03", "family_key": None, "brand_key": None,
        "supplier_key": "S1", "sale_price": "NA|1", "purchase_price": "1,5|2", "offer_id": None,
    }
    emptied = load_catalog_files(spark, _write(spark, "b-1.csv", head + "\n"), target)
    assert [r.export_id for r in emptied.collect()] == [2]


def test_catalog_file_missing_columns(spark):
    path = _write(spark, "bad-1.csv", "Produit - pim_key,OffreProduit - Id\nk,o\n")
    with pytest.raises(ValueError, match="bad-1.csv: Produit - Code"):
        load_catalog_files(spark, path, _target(spark))


def test_rate_layout_file_without_discount(spark):
    path = _write(spark, "orders-1.csv", ORDERS_CSV)
    raw = load_order_files(spark, path, _target(spark)).withColumn("exported_at", F.lit(None).cast("timestamp"))
    assert {r.layout for r in raw.collect()} == {"A"}
    rates = raw.drop("unit_costs", "line_totals", "quantities")
    summary = {r["rep"]: tuple(r)[1:] for r in reports.sales_summary(default_state_filter(type_orders(rates))).collect()}
    assert summary["Camille Martin"] == (2, 300.0, 300.0, 45.0, 40.0)
    assert summary["TOTAL"] == (3, 400.0, 400.0, 45.0, 30.0)


def test_unknown_order_layout(spark):
    path = _write(spark, "odd-1.csv", "Commande - Reference,Commande - Auteur\nR1,Ana\n")
    with pytest.raises(ValueError, match="layout.*odd-1.csv"):
        load_order_files(spark, path, _target(spark))


def test_files_of_a_hundred_columns_load_in_full(spark):
    extra = [f"extra {k}" for k in range(100)]
    lines = CATALOG_CSV.splitlines()
    wide = [",".join([*(extra if k == 0 else ["x"] * 100), line]) for k, line in enumerate(lines)]
    path = _write(spark, "wide-3.csv", "\n".join(wide))
    got, plain = read_catalog_files(spark, path), read_catalog_files(spark, _write(spark, "plain-3.csv", CATALOG_CSV))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_a_header_with_a_line_break(spark):
    head, *lines = CATALOG_CSV.splitlines()
    columns = ",".join(f"c{k}" for k in range(30))
    text = "\n".join([f'"a note\nin two lines",{columns},{head}', *[f'"n\n",{"," * 29},{line}' for line in lines]])
    assert [r.product_code for r in read_catalog_files(spark, _write(spark, "noted-4.csv", text)).orderBy("line_no").collect()] == ["007", "A01"]


def test_large_plain_files_are_split(spark):
    head = CATALOG_CSV.splitlines()[0]
    text = "\n".join([head, *[f"k{i},{i},F,B,S,10,5,o{i}" for i in range(3000)]])
    path = _write(spark, "large-5.csv", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_catalog_files(spark, [path, _write(spark, "quoted-6.csv", CATALOG_CSV + 'k3,"a\nb",F,B,S,1,1,o\n')])
        got = [(r.export_id, r.line_no, r.product_code) for r in rows.orderBy("export_id", "line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(5, i + 2, str(i)) for i in range(3000)] + [(6, 2, "007"), (6, 3, "A01"), (6, 4, "a\nb")]


def test_sales_report_counts_an_order_as_its_last_file_has_it(spark):
    later = "Reference,Auteur,Etat,Prix produits (HT),Prix final (HT),taux_marge\nD1,Camille Martin,annule,200,190,30\n,Alex Petit,valide,10,10,0\n"
    lines = "Reference,Auteur,Etat,Prix produits (HT),Prix final (HT),Remise (HT),Detail de commande - prixAchatHt,"
    lines += "Detail de commande - prixFinalHt,Detail de commande - Quantité\nD1,Camille Martin,valide,100,90,20,2000,10000,2\n"
    files = [_write(spark, "o-1.csv", ORDERS_CSV), _write(spark, "o-2.csv", later), _write(spark, "o-3.csv", lines)]

    def report(**chosen):
        rows = sales_report_from_files(spark, files, new_run_dir(spark, "report"), **chosen).collect()
        return {r.rep: (r.orders, r.gross_amount, r.weighted_margin_rate) for r in rows}

    # D1 of the rate layout was cancelled later; D1 of the line layout is another order.
    assert report() == {"Camille Martin": (2, 200.0, 50.0), "Alex Petit": (1, 110.0, 0.0), "TOTAL": (3, 310.0, pytest.approx(100 / 290 * 100))}
    assert report(reps=["Camille Martin"], states=["annule"]) == {"Camille Martin": (1, 200.0, 30.0), "TOTAL": (1, 200.0, 30.0)}


def test_records_are_not_shuffled_to_their_headers(spark, tmp_path):
    (tmp_path / "orders-1.csv").write_text("Reference,taux_marge\nA1,12\n", encoding="utf-8")
    (tmp_path / "orders-2.csv").write_text("taux_marge,Reference\n13,A2\n", encoding="utf-8")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = read_order_files(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
