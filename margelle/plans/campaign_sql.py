"""DuckDB SQL stating what the campaign jobs return."""

from margelle.constants import OUTCOME_DEAL, OUTCOME_REJECTED
from margelle.plans.pricing_sql import INGEST_CATALOG_OFFERS, PRICING_LEDGER_CTE
from margelle.plans.sales_sql import LINES_CTE, RATES_CTE

OFFER_PRICE_HISTORY = f"""
SELECT o.product_code, o.offer_id, o.sale_price, o.purchase_price, list_sort(list(DISTINCT o.export_id)) AS exports,
       min(c.exported_at) AS first_at, max(c.exported_at) AS last_at
FROM ({INGEST_CATALOG_OFFERS}) o JOIN (SELECT DISTINCT export_id, line_no, exported_at FROM product_catalog) c
  USING (export_id, line_no)
GROUP BY ALL
"""


def _current_ledger(where: str = "true", tiers: str = "discount_tiers") -> str:
    """The pricing ledger of the latest line of each product."""
    ledger = PRICING_LEDGER_CTE.replace("FROM product_catalog", "FROM latest").replace("discount_tiers", tiers)
    return f"""WITH latest AS (
  SELECT * FROM product_catalog WHERE product_code IS NOT NULL AND {where}
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY exported_at DESC, export_id DESC, line_no DESC) = 1
), {ledger} SELECT * FROM final"""


_BEFORE = "exported_at < TIMESTAMPTZ '2025-12-15 00:00:00+00'"
_DEALS = f"SELECT DISTINCT offer_id, deal_cents AS price FROM ({{}}) WHERE outcome = '{OUTCOME_DEAL}'"
IMPORT_CHANGES_SINCE_LAST_RUN = f"""
WITH new_run AS ({_DEALS.format(_current_ledger())}), old_run AS ({_DEALS.format(_current_ledger(_BEFORE))})
SELECT *, 'import' AS action FROM (FROM new_run EXCEPT FROM old_run)
UNION ALL SELECT *, 'withdraw' FROM (FROM old_run EXCEPT FROM new_run)
"""


def tier_sheet_impact(proposed: str) -> str:
    """The statement for a proposed tier sheet, given as a table or subquery."""
    side = f"""SELECT family_key, product_code, position, outcome = '{OUTCOME_DEAL}' AS deal, alert, purchase_price,
      CASE WHEN outcome = '{OUTCOME_DEAL}' THEN deal_price ELSE sale_price END AS paid
      FROM ({{}}) WHERE outcome IN ('{OUTCOME_DEAL}', '{OUTCOME_REJECTED}')"""
    return f"""
WITH a AS ({side.format(_current_ledger())}), b AS ({side.format(_current_ledger(tiers=proposed))})
SELECT a.family_key, count(*) AS offers, count(*) FILTER (WHERE a.deal) AS deals_now, count(*) FILTER (WHERE b.deal) AS deals_new,
       count(*) FILTER (WHERE a.alert) AS alerts_now, count(*) FILTER (WHERE b.alert) AS alerts_new,
       sum(a.paid) AS sales_now, sum(b.paid) AS sales_new,
       sum(a.paid) - sum(a.purchase_price) AS margin_now, sum(b.paid) - sum(a.purchase_price) AS margin_new,
       count(*) FILTER (WHERE a.paid <> b.paid) AS changed
FROM a JOIN b USING (product_code, position) GROUP BY a.family_key
"""


REVENUE_RESTATEMENT = f"""
WITH {LINES_CTE}, {RATES_CTE},
v AS (
  SELECT 'B' AS layout, reference, exported_at, export_id, line_no, rep, state, final_amount FROM lines_typed
  UNION ALL SELECT 'A', reference, exported_at, export_id, line_no, rep, state, final_amount FROM rates_typed
),
placed AS (
  SELECT *, state IN ('en_preparation', 'expedie', 'valide') AS live,
    row_number() OVER (PARTITION BY layout, reference ORDER BY exported_at, export_id, line_no) AS up,
    row_number() OVER (PARTITION BY layout, reference ORDER BY exported_at DESC, export_id DESC, line_no DESC) AS down
  FROM v WHERE reference IS NOT NULL
)
SELECT f.rep, CAST(date_trunc('month', timezone('UTC', f.exported_at)) AS DATE) AS month, count(*) AS orders,
       coalesce(sum(f.final_amount) FILTER (WHERE f.live), 0) AS reported_amount,
       coalesce(sum(c.final_amount) FILTER (WHERE c.live), 0) AS current_amount,
       count(*) FILTER (WHERE f.live AND NOT c.live) AS lost_orders,
       count(*) FILTER (WHERE c.live AND NOT f.live) AS revived_orders
FROM placed f JOIN placed c USING (layout, reference) WHERE f.up = 1 AND c.down = 1
GROUP BY 1, 2
"""


_FOLDED = r"ltrim(lower(regexp_replace({0}, '^[\s\x{{1c}}-\x{{1f}}\x{{85}}\x{{a0}}\x{{2000}}-\x{{200a}}\x{{3000}}]+|[\s\x{{1c}}-\x{{1f}}\x{{85}}\x{{a0}}\x{{2000}}-\x{{200a}}\x{{3000}}]+$', '', 'g')), '0')"

EXCLUSION_LIST_AUDIT = f"""
WITH latest AS (
  SELECT * FROM product_catalog WHERE product_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY exported_at DESC, export_id DESC, line_no DESC) = 1
), entries AS (
  SELECT 'code' AS list, product_code AS entry FROM exclusion_codes UNION SELECT 'supplier', supplier_key FROM exclusion_suppliers
  UNION SELECT 'brand', brand_key FROM exclusion_brands UNION SELECT 'pair_supplier', supplier_key FROM exclusion_pairs
  UNION SELECT 'pair_family', family_key FROM exclusion_pairs
), keys AS (
  SELECT 'code' AS list, product_code AS key FROM latest UNION ALL SELECT 'supplier', supplier_key FROM latest
  UNION ALL SELECT 'brand', brand_key FROM latest UNION ALL SELECT 'pair_supplier', supplier_key FROM latest
  UNION ALL SELECT 'pair_family', family_key FROM latest
), close AS (
  SELECT e.list, e.entry, k.key, count(*) AS n FROM entries e JOIN keys k
    ON e.list = k.list AND {_FOLDED.format('e.entry')} = {_FOLDED.format('k.key')} AND {_FOLDED.format('k.key')} <> ''
  WHERE NOT EXISTS (SELECT 1 FROM entries o WHERE o.list = k.list AND o.entry = k.key) GROUP BY ALL
)
SELECT list, entry, (SELECT count(*) FROM keys k WHERE k.list = e.list AND k.key = e.entry) AS matched,
  CAST(coalesce((SELECT sum(n) FROM close c WHERE c.list = e.list AND c.entry = e.entry), 0) AS BIGINT) AS missed,
  (SELECT key FROM close c WHERE c.list = e.list AND c.entry = e.entry ORDER BY n DESC, key LIMIT 1) AS suggestion
FROM entries e WHERE entry IS NOT NULL
"""

LOWEST_PRICE_BEFORE_DEAL = f"""
WITH prices AS (
  SELECT DISTINCT o.product_code, o.offer_id, o.sale_price, c.exported_at
  FROM ({INGEST_CATALOG_OFFERS}) o JOIN product_catalog c USING (export_id, line_no) WHERE o.sale_price > 0 AND c.{_BEFORE}
), spans AS (
  SELECT *, min(exported_at) OVER (PARTITION BY product_code, offer_id ORDER BY exported_at
    RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS until
  FROM prices
), lowest AS (
  SELECT product_code, offer_id, min(sale_price) AS lowest_price FROM spans
  WHERE until IS NULL OR until > TIMESTAMPTZ '2025-11-15 00:00:00+00' GROUP BY ALL
)
SELECT d.product_code, d.offer_id, d.sale_price, d.deal_price, l.lowest_price,
  (l.lowest_price - d.deal_price) / l.lowest_price * 100 AS real_cut_pct, d.deal_price < l.lowest_price AS real_cut
FROM ({_current_ledger(_BEFORE)}) d JOIN lowest l USING (product_code, offer_id) WHERE outcome = '{OUTCOME_DEAL}'
"""

MARGIN_CHANGE_BY_REP = f"""
WITH {LINES_CTE}, {RATES_CTE},
v AS (
  SELECT 'B' AS layout, reference, exported_at, export_id, line_no, rep, state, gross_amount, margin_value FROM lines_typed
  UNION ALL SELECT 'A', reference, exported_at, export_id, line_no, rep, state, gross_amount, margin_value FROM rates_typed
), o AS (
  SELECT *, CAST(date_trunc('month', timezone('UTC', min(exported_at) OVER (PARTITION BY layout, reference))) AS DATE) AS month
  FROM v WHERE reference IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY layout, reference ORDER BY exported_at DESC, export_id DESC, line_no DESC) = 1
), live AS (
  SELECT * FROM o WHERE state IN ('en_preparation', 'expedie', 'valide') AND gross_amount > 0 AND margin_value IS NOT NULL
), months AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM live)
), grid AS (
  SELECT DISTINCT m.month, m.previous, l.rep FROM months m JOIN live l ON l.month IN (m.month, m.previous) WHERE m.previous IS NOT NULL
), figures AS (
  SELECT g.month, g.rep,
    coalesce((SELECT sum(gross_amount) FROM live l WHERE l.month = g.month AND l.rep = g.rep), 0)
      / (SELECT sum(gross_amount) FROM live l WHERE l.month = g.month) AS share,
    (SELECT sum(margin_value) / sum(gross_amount) * 100 FROM live l WHERE l.month = g.month AND l.rep = g.rep) AS rate,
    coalesce((SELECT sum(gross_amount) FROM live l WHERE l.month = g.previous AND l.rep = g.rep), 0)
      / (SELECT sum(gross_amount) FROM live l WHERE l.month = g.previous) AS previous_share,
    (SELECT sum(margin_value) / sum(gross_amount) * 100 FROM live l WHERE l.month = g.previous AND l.rep = g.rep) AS previous_rate,
    (SELECT sum(margin_value) / sum(gross_amount) * 100 FROM live l WHERE l.month = g.previous) AS overall
  FROM grid g
)
SELECT month, rep, share, rate, previous_share, previous_rate,
  CASE WHEN rate IS NULL THEN 0 ELSE share * (rate - coalesce(previous_rate, overall)) END AS rate_effect,
  (share - previous_share) * (coalesce(previous_rate, overall) - overall) AS mix_effect
FROM figures
"""
