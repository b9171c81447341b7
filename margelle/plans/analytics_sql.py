"""DuckDB SQL stating what the analysis queries return.

Run over the stored tables registered as views under their table names.
"""

from margelle.constants import OUTCOME_DEAL
from margelle.plans.pricing_sql import PRICING_LEDGER_CTE
from margelle.plans.sales_sql import LINES_CTE, RATES_CTE, _default, _rep, _summary

_LEDGER = "WITH " + PRICING_LEDGER_CTE

MARGIN_BY_SUPPLIER_FAMILY = (
    _LEDGER
    + """
, priced AS (
  SELECT *, CAST(printf('%.2f', (sale_price - purchase_price) / sale_price * 100) AS DOUBLE) AS m
  FROM offers WHERE sale_price > 0
)
SELECT supplier_key, family_key, count(*) AS offers, avg(m) AS avg_margin, min(m) AS min_margin,
       max(m) AS max_margin, count(*) FILTER (WHERE purchase_price > sale_price) AS below_cost,
       avg(sale_price) AS avg_sale_price
FROM priced GROUP BY supplier_key, family_key
"""
)

EXCLUSION_IMPACT = (
    _LEDGER
    + """
SELECT exclusion_reason, supplier_key, count(*) AS offers, count(DISTINCT product_code) AS products,
       coalesce(sum(sale_price), 0) AS sale_value
FROM flagged WHERE exclusion_reason IS NOT NULL GROUP BY exclusion_reason, supplier_key
"""
)

DUPLICATE_OFFER_IDS = (
    _LEDGER
    + """
SELECT offer_id, count(DISTINCT product_code) AS products, count(*) AS occurrences,
       list_sort(list(DISTINCT product_code) FILTER (WHERE product_code IS NOT NULL)) AS codes
FROM offers GROUP BY offer_id HAVING count(DISTINCT product_code) >= 2
"""
)

TOP_SUPPLIERS_BY_DEAL_DISCOUNT = (
    _LEDGER
    + f"""
, s AS (
  SELECT supplier_key, count(*) AS deals, coalesce(sum(sale_price - deal_price), 0) AS discount_value
  FROM final WHERE outcome = '{OUTCOME_DEAL}' GROUP BY supplier_key
)
SELECT CAST(row_number() OVER (ORDER BY discount_value DESC, supplier_key ASC NULLS LAST) AS INTEGER) AS rank,
       supplier_key, deals, discount_value
FROM s ORDER BY discount_value DESC, supplier_key ASC NULLS LAST LIMIT 20
"""
)

DEAL_MARGIN_SHIFT_BY_BRAND = (
    _LEDGER
    + f"""
SELECT brand_key, count(*) AS deals, avg(margin) AS avg_margin, avg(deal_margin) AS avg_deal_margin,
       count(*) FILTER (WHERE alert) AS alerts, coalesce(sum(sale_price), 0) AS sale_value,
       coalesce(sum(deal_price), 0) AS deal_value
FROM final WHERE outcome = '{OUTCOME_DEAL}' GROUP BY brand_key
"""
)

TIER_COVERAGE = (
    _LEDGER
    + f"""
SELECT tier_order, count(*) AS offers, count(*) FILTER (WHERE outcome = '{OUTCOME_DEAL}') AS deals,
       avg(margin) AS avg_margin, avg(deal_margin) FILTER (WHERE outcome = '{OUTCOME_DEAL}') AS avg_deal_margin,
       coalesce(sum(sale_price - deal_price) FILTER (WHERE outcome = '{OUTCOME_DEAL}'), 0) AS discount_total
FROM final WHERE outcome IN ('{OUTCOME_DEAL}', 'rejected') GROUP BY tier_order
"""
)

EXACT_MARGIN_QUANTILES_BY_FAMILY = (
    _LEDGER
    + """
, priced AS (
  SELECT family_key, CAST(printf('%.2f', (sale_price - purchase_price) / sale_price * 100) AS DOUBLE) AS m
  FROM offers WHERE sale_price > 0
), ranked AS (
  SELECT family_key, m, row_number() OVER (PARTITION BY family_key ORDER BY m) AS k,
         count(*) OVER (PARTITION BY family_key) AS n
  FROM priced
)
SELECT family_key, max(n) AS offers,
       max(m) FILTER (WHERE k = (n * 25 + 99) // 100) AS p25,
       max(m) FILTER (WHERE k = (n * 50 + 99) // 100) AS p50,
       max(m) FILTER (WHERE k = (n * 75 + 99) // 100) AS p75,
       max(m) FILTER (WHERE k = (n * 90 + 99) // 100) AS p90
FROM ranked GROUP BY family_key
"""
)

REP_STATE_BREAKDOWN = f"""WITH {LINES_CTE}
SELECT rep, state,
       CASE WHEN GROUPING(rep) = 0 AND GROUPING(state) = 0 THEN 'rep_state'
            WHEN GROUPING(rep) = 0 THEN 'rep' WHEN GROUPING(state) = 0 THEN 'state' ELSE 'all' END AS level,
       count(reference) AS orders, coalesce(sum(gross_amount), 0) AS gross_amount,
       coalesce(sum(net_amount), 0) AS net_amount, coalesce(sum(margin_value), 0) AS margin_value
FROM lines_typed GROUP BY CUBE (rep, state)
"""

REVENUE_BY_REP_MONTH = f"""WITH {LINES_CTE}, sel AS ({_default('lines_typed')})
SELECT rep, CAST(date_trunc('month', CAST(timezone('UTC', exported_at) AS TIMESTAMP)) AS DATE) AS month,
       count(reference) AS orders, coalesce(sum(gross_amount), 0) AS gross_amount,
       coalesce(sum(final_amount), 0) AS final_amount,
       CASE WHEN coalesce(sum(gross_amount), 0) = 0 THEN NULL
            ELSE coalesce(sum(margin_value), 0) / sum(gross_amount) * 100 END AS weighted_margin_rate
FROM sel GROUP BY 1, 2
"""

TOP_REPS_BY_MARGIN = f"""WITH {LINES_CTE}, {RATES_CTE},
  u AS (SELECT rep, margin_value, gross_amount FROM ({_default('lines_typed')})
        UNION ALL SELECT rep, margin_value, gross_amount FROM ({_default('rates_typed')})),
  r AS (SELECT rep, coalesce(sum(margin_value), 0) AS margin_value, coalesce(sum(gross_amount), 0) AS gross_amount
        FROM u GROUP BY rep)
SELECT CAST(row_number() OVER (ORDER BY margin_value DESC, rep) AS INTEGER) AS rank, rep, margin_value, gross_amount
FROM r ORDER BY margin_value DESC, rep LIMIT 10
"""

COMBINED_SALES_BY_REP = f"""WITH {LINES_CTE}, {RATES_CTE},
  u AS (SELECT reference, rep, state, gross_amount, final_amount, net_amount, margin_rate, margin_value FROM lines_typed
        UNION ALL SELECT reference, rep, state, gross_amount, final_amount, net_amount, margin_rate, margin_value FROM rates_typed),
  sel AS ({_default('u')})
{_summary('sel')}
"""

MARGIN_RATE_OUTLIERS = f"""WITH {LINES_CTE},
  rated AS (SELECT * FROM lines_typed WHERE margin_rate IS NOT NULL),
  st AS (SELECT rep, avg(margin_rate) AS mu, stddev_pop(margin_rate) AS sd FROM rated GROUP BY rep)
SELECT export_id, line_no, reference, rated.rep, margin_rate, mu AS rep_mean, (margin_rate - mu) / sd AS z
FROM rated JOIN st ON rated.rep = st.rep
WHERE sd > 0 AND abs(margin_rate - mu) > 3 * sd
"""

DISCOUNT_SHARE_BY_REP = f"""WITH {LINES_CTE}
SELECT rep, coalesce(sum(gross_amount), 0) AS gross_amount, coalesce(sum(discount_amount), 0) AS discount_amount,
       CASE WHEN coalesce(sum(gross_amount), 0) = 0 THEN NULL
            ELSE coalesce(sum(discount_amount), 0) / sum(gross_amount) * 100 END AS discount_share,
       count(*) FILTER (WHERE discount_amount > 0) AS discounted_orders,
       count(*) FILTER (WHERE net_amount <= 0) AS nonpositive_net
FROM lines_typed GROUP BY rep
"""

TIER_GAP_OFFERS = (
    _LEDGER
    + f"""
SELECT family_key, count(*) AS offers, min(margin) AS min_margin, max(margin) AS max_margin,
       avg(margin) AS avg_margin, coalesce(sum(sale_price), 0) AS sale_value
FROM final WHERE outcome IN ('{OUTCOME_DEAL}', 'rejected') AND tier_order IS NULL GROUP BY family_key
"""
)

REP_ALIAS_COMPONENTS = f"""
WITH RECURSIVE
  raw AS (SELECT rep FROM order_lines_export UNION ALL SELECT rep FROM order_rates_export),
  keys AS (SELECT DISTINCT {_rep('rep')} AS rep_key FROM raw),
  nodes AS (SELECT rep_key FROM keys WHERE rep_key <> '(sans commercial)'),
  words AS (SELECT rep_key, list_distinct(string_split(rep_key, ' ')) AS w FROM nodes),
  links AS (
    SELECT a.rep_key AS s, b.rep_key AS d FROM words a JOIN words b
      ON a.rep_key <> b.rep_key AND len(a.w) >= 2 AND list_has_all(b.w, a.w)),
  edges AS (SELECT s, d FROM links UNION SELECT d, s FROM links),
  reach(node, label) AS (
    SELECT rep_key, rep_key FROM nodes
    UNION
    SELECT e.d, r.label FROM reach r JOIN edges e ON e.s = r.node),
  labelled AS (SELECT node AS rep_key, min(label) AS group_key FROM reach GROUP BY node)
SELECT rep_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size FROM labelled
"""
