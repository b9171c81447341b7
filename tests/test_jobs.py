"""Laws, round trips and edge cases of the jobs."""

import datetime
import itertools
import os

import pytest
from pyspark.sql import functions as F

from margelle.constants import OUTCOME_DEAL
from margelle.operators import pricing
from margelle.operators.aliases import rep_alias_components
from margelle.operators.exclusions import exclusion_rules
from margelle.operators.offers import check_catalog_columns, explode_offers, quarantined_lines
from margelle.operators.tiers import load_tier_sheet, scan_discount_tiers
from margelle.plans import analytics_jobs, history_jobs, june_campaign, pricing_jobs, sales_jobs
from margelle.session import new_run_dir
from margelle.sources import sinks
from margelle.sources.tables import SCHEMAS, Tables

T0 = datetime.datetime(2025, 6, 1, 8, 0, 0)


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    return pricing_jobs.ledger_for(spark, sf001).cache()


def test_funnel_law(ledger):
    f = pricing.pricing_funnel(ledger).collect()[0]
    assert f["offers"] == f["dropped"] + f["excluded"] + f["skipped"] + f["rejected"] + f["deals"]
    assert f["eligible"] == f["offers"] - f["dropped"] - f["excluded"]
    assert f["products"] >= f["quarantined"] > 0


def test_alerts_are_exported_deals(ledger):
    alerts = pricing.margin_alerts(ledger, keep_source=True).select("export_id", "line_no", "offer_id")
    rows = pricing.price_import_rows(ledger, T0, T0, keep_source=True).select("export_id", "line_no", "offer_id")
    assert alerts.exceptAll(rows).count() == 0
    assert alerts.filter("true").count() > 0


def test_repeated_exclusion_entries_change_nothing(spark, sf001):
    t = Tables(spark, sf001)
    once = exclusion_rules(t.exclusion_codes, t.exclusion_suppliers, t.exclusion_brands, t.exclusion_pairs)
    twice = exclusion_rules(
        t.exclusion_codes.unionByName(t.exclusion_codes),
        t.exclusion_suppliers.unionByName(t.exclusion_suppliers),
        t.exclusion_brands.unionByName(t.exclusion_brands),
        t.exclusion_pairs.unionByName(t.exclusion_pairs),
    )
    sheet = load_tier_sheet(t.discount_tiers)
    a = pricing.classified_offers(pricing.pricing_ledger(t.product_catalog, once, sheet))
    b = pricing.classified_offers(pricing.pricing_ledger(t.product_catalog, twice, sheet))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rep_rows_add_up_to_total(spark, sf001):
    rows = sales_jobs.sales_summary_lines(spark, sf001).collect()
    total = [r for r in rows if r["rep"] == "TOTAL"][0]
    reps = [r for r in rows if r["rep"] != "TOTAL"]
    assert sum(r["orders"] for r in reps) == total["orders"]
    assert sum(r["gross_amount"] for r in reps) == pytest.approx(total["gross_amount"])
    assert sum(r["final_amount"] for r in reps) == pytest.approx(total["final_amount"])


def test_breakdown_subtotals(spark, sf001):
    rows = analytics_jobs.rep_state_breakdown(spark, sf001).collect()
    cells = [r for r in rows if r["level"] == "rep_state"]
    overall = [r for r in rows if r["level"] == "all"][0]
    assert sum(r["orders"] for r in cells) == overall["orders"]
    assert sum(r["gross_amount"] for r in cells) == pytest.approx(overall["gross_amount"])


def test_missing_catalog_columns_are_named(spark):
    df = spark.createDataFrame([("a", "b")], "product_code string, offer_id string")
    with pytest.raises(ValueError, match="sale_price.*purchase_price|purchase_price"):
        check_catalog_columns(df)


def _catalog(spark, rows):
    return spark.createDataFrame([(1, i + 2, T0) + r for i, r in enumerate(rows)], SCHEMAS["product_catalog"])


def test_unequal_lists_are_quarantined(spark):
    # Made-up catalog lines: one with two prices but one id, one with a trailing empty id.
    cat = _catalog(
        spark,
        [
            ("P1", "k", "f", "b", "s", "1|2", "1|1", "o1"),
            ("P2", "k", "f", "b", "s", "3|4", "1|1", "o2|"),
        ],
    )
    assert [r["product_code"] for r in quarantined_lines(cat).collect()] == ["P1"]
    offers = explode_offers(cat).orderBy("position").collect()
    assert [(r["offer_id"], r["position"]) for r in offers] == [("o2", 1), ("", 2)]


def test_usable_tier_without_discount_is_rejected(spark):
    tiers = spark.createDataFrame([(1, 0.0, 10.0, 5.0), (2, 10.0, 20.0, None)], SCHEMAS["discount_tiers"])
    with pytest.raises(Exception, match="tier 2"):
        load_tier_sheet(tiers)
    unusable = spark.createDataFrame([(1, None, 10.0, None)], SCHEMAS["discount_tiers"])
    assert scan_discount_tiers(unusable).collect()[0]["usable"] is False


def test_price_import_csv_round_trip(spark):
    # Made-up offer ids holding the separator, a quote and spaces.
    ids = ["plain", "semi;colon", 'quo"te', " spaced ", ""]
    rows = spark.createDataFrame(
        [(i, OUTCOME_DEAL, 100 + n, "2025-06-01 00:00:00", "2025-06-30 23:59:00", "1.00") for n, i in enumerate(ids)],
        "offer_id string, type string, price long, start_at string, end_at string, price_text string",
    )
    folder = f"{new_run_dir(spark, 'csv-test')}/files"
    sinks.write_price_import_csv(rows, folder)
    back = spark.read.option("sep", ";").option("header", True).option("escape", '"').csv(folder)
    got = sorted((r[0] or "") for r in back.collect())
    assert got == sorted(ids)
    lines = [r["line"] for r in sinks.read_price_import_lines(spark, folder).collect()]
    assert 'semi;colon' not in [line.split(";")[0] for line in lines]
    assert any(line.startswith('"semi;colon";') for line in lines)


def test_publish_keeps_the_latest_and_empty_schemas(spark):
    target = f"{new_run_dir(spark, 'publish-test')}/table"
    assert sinks.read_current(spark, target) is None
    sinks.write_table(spark.createDataFrame([(1,)], "n int"), target)
    sinks.write_table(spark.createDataFrame([(2,), (3,)], "n int"), target)
    assert sorted(r["n"] for r in sinks.read_current(spark, target).collect()) == [2, 3]
    empty = f"{new_run_dir(spark, 'publish-test')}/empty"
    sinks.write_table(spark.createDataFrame([], "a string, b double"), empty)
    assert sinks.read_current(spark, empty).columns == ["a", "b"]


def test_current_catalog_merge_is_idempotent_and_order_free(spark, sf001):
    catalog = Tables(spark, sf001).product_catalog
    one = history_jobs.upsert_current_catalog(spark, sf001)
    target = f"{new_run_dir(spark, 'merge-test')}/table"
    ids = [r[0] for r in catalog.select("export_id").distinct().collect()]
    for export_id in reversed(ids):
        history_jobs.merge_current_catalog(spark, catalog.filter(F.col("export_id") == export_id), target)
    again = history_jobs.merge_current_catalog(spark, catalog.filter(F.col("export_id") == ids[0]), target)
    assert one.exceptAll(again).count() == 0 and again.exceptAll(one).count() == 0


def test_rerun_replaces_only_chosen_exports(spark, sf001):
    t = Tables(spark, sf001)
    rules = pricing_jobs.rules_for(t)
    target = f"{new_run_dir(spark, 'rerun-test')}/table"
    old = datetime.datetime(2024, 1, 1)
    first = pricing_jobs.rerun_pricing_for_exports(spark, t.product_catalog, rules, t.discount_tiers, old, old, [], target)
    ids = [r[0] for r in t.product_catalog.select("export_id").distinct().collect()]
    pricing_jobs.rerun_pricing_for_exports(spark, t.product_catalog, rules, t.discount_tiers, old, old, ids, target)
    start, end = june_campaign.START, june_campaign.END
    for _ in range(2):
        table = pricing_jobs.rerun_pricing_for_exports(
            spark, t.product_catalog, rules, t.discount_tiers, start, end, ids[:1], target
        )
    assert first.count() == 0
    chosen = table.filter(F.col("export_id") == ids[0])
    others = table.filter(F.col("export_id") != ids[0])
    assert chosen.filter(F.col("start_at") != "2025-06-01 00:00:00").count() == 0
    assert others.filter(F.col("start_at") != "2024-01-01 00:00:00").count() == 0
    assert chosen.count() > 0 and others.count() > 0


def test_approximate_distincts_are_close(spark, sf001):
    offers = explode_offers(Tables(spark, sf001).product_catalog)
    exact = {
        r["supplier_key"]: r
        for r in offers.groupBy("supplier_key")
        .agg(F.count_distinct("offer_id").alias("o"), F.count_distinct("product_code").alias("p"))
        .collect()
    }
    for r in analytics_jobs.approx_distinct_offers_by_supplier(spark, sf001).collect():
        e = exact[r["supplier_key"]]
        assert abs(r["offers_est"] - e["o"]) <= 0.05 * e["o"] + 1
        assert abs(r["products_est"] - e["p"]) <= 0.05 * e["p"] + 1


def test_approximate_quantiles_are_within_rank_error(spark, sf001):
    approx = {r["family_key"]: r for r in analytics_jobs.approx_margin_quantiles_by_family(spark, sf001).collect()}
    margins = (
        explode_offers(Tables(spark, sf001).product_catalog)
        .filter("sale_price > 0")
        .select("family_key", pricing.offer_margin(F.col("sale_price"), F.col("purchase_price")).alias("m"))
        .collect()
    )
    by_family = {}
    for r in margins:
        by_family.setdefault(r["family_key"], []).append(r["m"])
    for fam, values in by_family.items():
        values.sort()
        n = len(values)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            target = -(-int(q * 100) * n // 100)
            lo = values.index(approx[fam][name]) + 1
            hi = n - values[::-1].index(approx[fam][name])
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _brute_force_groups(keys):
    words = {k: set(k.split(" ")) for k in keys}
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.permutations(keys, 2):
        if len(words[a]) >= 2 and words[a] <= words[b]:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


def test_alias_groups_match_brute_force(spark):
    # Made-up rep keys: subsets, a one-word key, a chain and unrelated names.
    keys = ["ana garcia", "ana garcia lopez", "garcia lopez", "ana", "ana lopez maria garcia", "bob stone", "bob", "zoe yu"]
    df = spark.createDataFrame([(k,) for k in keys + ["(sans commercial)"]], "rep_key string")
    got = {r["rep_key"]: (r["group_key"], r["group_size"]) for r in rep_alias_components(df).collect()}
    assert got == _brute_force_groups(keys)


def test_alias_groups_on_stored_reps(spark, sf001):
    keys = [
        r["rep_key"]
        for r in analytics_jobs.rep_directory(spark, sf001).select("rep_key").distinct().collect()
        if r["rep_key"] != "(sans commercial)"
    ]
    got = {r["rep_key"]: (r["group_key"], r["group_size"]) for r in analytics_jobs.rep_alias_components(spark, sf001).collect()}
    assert got == _brute_force_groups(keys)


BATCH_JOBS = [
    pricing_jobs.ingest_catalog_offers,
    pricing_jobs.validate_catalog_exports,
    pricing_jobs.scan_exclusions,
    pricing_jobs.exclusion_grid,
    pricing_jobs.classify_offers,
    pricing_jobs.price_import_rows,
    pricing_jobs.write_price_import_csv,
    pricing_jobs.write_reports,
    pricing_jobs.pricing_funnel,
    sales_jobs.sales_report_from_lines,
    sales_jobs.sales_report_from_rates,
    sales_jobs.summary_display,
    sales_jobs.sales_total,
    sales_jobs.filter_orders,
    sales_jobs.validate_order_exports,
    sales_jobs.order_line_margins,
    history_jobs.upsert_current_catalog,
    history_jobs.upsert_current_orders,
    history_jobs.price_changes_between_exports,
    history_jobs.order_state_history,
    history_jobs.export_file_summary,
    analytics_jobs.duplicate_offer_ids,
    analytics_jobs.rep_state_breakdown,
    analytics_jobs.combined_sales_by_rep,
    analytics_jobs.margin_rate_outliers,
    analytics_jobs.exact_margin_quantiles_by_family,
    analytics_jobs.rep_alias_components,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_jobs_run_on_odd_rows(spark, job):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job(spark, odd).collect()


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0], ids=["broadcast", "shuffle"])
def test_large_code_lists_join_the_same_way(spark, sf001, monkeypatch, broadcast_bytes):
    from margelle.operators import exclusions

    t = Tables(spark, sf001)
    rules = pricing_jobs.rules_for(t)
    sheet = load_tier_sheet(t.discount_tiers)
    inline = pricing.classified_offers(pricing.pricing_ledger(t.product_catalog, rules, sheet)).collect()
    monkeypatch.setattr(exclusions, "INLINE_CODES_MAX", 10)
    monkeypatch.setattr(exclusions, "INLINE_RULES_MAX", 2)
    monkeypatch.setattr(exclusions, "BROADCAST_MAX_BYTES", broadcast_bytes)
    joined = pricing.classified_offers(pricing.pricing_ledger(t.product_catalog, rules, sheet)).collect()
    assert sorted(map(tuple, inline), key=repr) == sorted(map(tuple, joined), key=repr)


def test_exclusion_lists_match_odd_text_exactly(spark):
    from margelle.operators.exclusions import flag_exclusions

    # Made-up product codes holding quotes, backslashes, spaces and accents.
    codes = ["it's", "back\\slash", " lead", "trail ", "ünï", "a'b\\c", "%_", "007", "a\nb", "t\tab", "--c", "/*x*/", "x\\'y"]
    excluded = codes[:-1] + ["7", "IT'S"]
    cat = _catalog(spark, [(c, "k", "f", "b", "s", "10", "5", f"o{i}") for i, c in enumerate(codes)])
    rules = exclusion_rules(
        spark.createDataFrame([(c,) for c in excluded], SCHEMAS["exclusion_codes"]),
        spark.createDataFrame([], SCHEMAS["exclusion_suppliers"]),
        spark.createDataFrame([], SCHEMAS["exclusion_brands"]),
        spark.createDataFrame([], SCHEMAS["exclusion_pairs"]),
    )
    got = {r["product_code"]: r["exclusion_reason"] for r in flag_exclusions(explode_offers(cat), rules).collect()}
    assert got == {c: ("Exclus — Code AGZ" if c in excluded else None) for c in codes}


def test_replayed_micro_batch_is_appended_once(spark):
    target = f"{new_run_dir(spark, 'changelog-test')}/table"
    schema = "k string, v long"
    assert sinks.read_batches(spark, target, schema).count() == 0
    sinks.append_batch(spark.createDataFrame([("a", 1)], schema), target, 0)
    sinks.append_batch(spark.createDataFrame([("b", 2)], schema), target, 1)
    sinks.append_batch(spark.createDataFrame([("b", 2)], schema), target, 1)
    assert sorted(tuple(r) for r in sinks.read_batches(spark, target, schema).collect()) == [("a", 1), ("b", 2)]


def test_default_window_and_alert_bounds(spark):
    start, end = pricing_jobs.default_deal_period(datetime.date(2025, 3, 14))
    assert (start, end) == (datetime.datetime(2025, 3, 14, 0, 0), datetime.datetime(2025, 3, 14, 23, 59))
    rows = [("P1", "k", "f", "b", "s", "100", "90", "o1")]
    tiers = spark.createDataFrame([(1, 0.0, 50.0, 5.0)], SCHEMAS["discount_tiers"])
    rules = exclusion_rules(
        spark.createDataFrame([], SCHEMAS["exclusion_codes"]),
        spark.createDataFrame([], SCHEMAS["exclusion_suppliers"]),
        spark.createDataFrame([], SCHEMAS["exclusion_brands"]),
        spark.createDataFrame([], SCHEMAS["exclusion_pairs"]),
    )
    sheet = load_tier_sheet(tiers)
    # Margin 10 %, deal 95.00, deal margin 5.26 %: no alert at 5, an alert at 6.
    strict = pricing.pricing_ledger(_catalog(spark, rows), rules, sheet).collect()[0]
    tighter = pricing.pricing_ledger(_catalog(spark, rows), rules, sheet, alert_low=6.0).collect()[0]
    assert strict["deal_margin"] == 5.26 and strict["alert"] is False and tighter["alert"] is True


def test_alias_groups_follow_long_chains(spark):
    from margelle.operators.aliases import connected_components

    # A made-up chain of 30 linked nodes: labels must travel its whole length.
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(30)], "node string")
    edges = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(29)], "src string, dst string")
    labels = {r["node"]: r["label"] for r in connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {"n00"}
