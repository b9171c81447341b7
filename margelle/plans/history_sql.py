"""DuckDB SQL stating what the history queries return.

Run over the stored tables registered as views under their table names.
"""

from margelle.plans.pricing_sql import PRICING_LEDGER_CTE
from margelle.plans.sales_sql import LINES_CTE

UPSERT_CURRENT_CATALOG = """
SELECT product_code, r.export_id, r.line_no, r.exported_at, r.product_key, r.family_key, r.brand_key,
       r.supplier_key, r.sale_price, r.purchase_price, r.offer_id
FROM (
  SELECT product_code, arg_max(c, (exported_at, export_id, line_no)) AS r
  FROM product_catalog c WHERE product_code IS NOT NULL GROUP BY product_code
)
"""

UPSERT_CURRENT_ORDERS = """
SELECT layout, reference, r.export_id, r.line_no, r.exported_at, r.rep, r.state, r.gross_amount,
       r.final_amount, r.discount_amount, versions
FROM (
  SELECT 'B' AS layout, reference, arg_max(o, (exported_at, export_id, line_no)) AS r, count(*) AS versions
  FROM order_lines_export o WHERE reference IS NOT NULL GROUP BY reference
  UNION ALL
  SELECT 'A', reference, arg_max(o, (exported_at, export_id, line_no)), count(*)
  FROM (SELECT export_id, line_no, exported_at, reference, rep, state, gross_amount, final_amount,
               discount_amount FROM order_rates_export) o
  WHERE reference IS NOT NULL GROUP BY reference
)
"""

PRICE_CHANGES_BETWEEN_EXPORTS = (
    "WITH "
    + PRICING_LEDGER_CTE
    + """
, versions AS (
  SELECT DISTINCT export_id, line_no, position, exported_at, product_code, offer_id, sale_price
  FROM offers WHERE offer_id <> ''
), ordered AS (
  SELECT *, lag(sale_price) OVER (PARTITION BY product_code, offer_id
                                  ORDER BY exported_at, export_id, line_no, position) AS previous_price
  FROM versions
)
SELECT product_code, offer_id, exported_at AS changed_at, previous_price, sale_price AS new_price,
       CASE WHEN previous_price <> 0 THEN (sale_price - previous_price) / previous_price * 100 END AS change_pct
FROM ordered WHERE previous_price IS NOT NULL AND previous_price <> sale_price
"""
)

ORDER_STATE_HISTORY = f"""WITH {LINES_CTE},
v AS (SELECT DISTINCT export_id, line_no, exported_at, reference, state FROM lines_typed WHERE reference IS NOT NULL),
o AS (SELECT *, lag(state) OVER (PARTITION BY reference ORDER BY exported_at, export_id, line_no) AS prev,
             row_number() OVER (PARTITION BY reference ORDER BY exported_at, export_id, line_no) AS k
      FROM v)
SELECT reference, count(*) AS versions,
       list(state ORDER BY k) FILTER (WHERE prev IS NULL OR prev <> state) AS states,
       arg_max(state, k) AS current_state
FROM o GROUP BY reference
"""

_CATALOG_DEFECT_ROWS = """
  SELECT DISTINCT export_id, line_no FROM (
    SELECT c.*,
      CASE WHEN sale_price IS NULL OR sale_price IN ('NA','N/A','nan','NaN','NULL','None','null','') THEN [NULL::VARCHAR] ELSE string_split(sale_price, '|') END AS sp,
      CASE WHEN purchase_price IS NULL OR purchase_price IN ('NA','N/A','nan','NaN','NULL','None','null','') THEN [NULL::VARCHAR] ELSE string_split(purchase_price, '|') END AS pp,
      CASE WHEN offer_id IS NULL THEN [NULL::VARCHAR] ELSE string_split(offer_id, '|') END AS ip
    FROM product_catalog c)
  WHERE NOT (len(sp) = len(pp) AND len(sp) = len(ip))
     OR family_key IS NULL OR brand_key IS NULL OR supplier_key IS NULL
     OR NOT list_bool_and(list_transform(sp, lambda t: coalesce(regexp_full_match(replace(t, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)))
     OR NOT list_bool_and(list_transform(pp, lambda t: coalesce(regexp_full_match(replace(t, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)))
     OR list_bool_or(list_transform(ip, lambda t: t IS NULL OR t = ''))
"""

_ORDER_DEFECT_ROWS = """
  SELECT DISTINCT export_id, line_no FROM {table}
  WHERE reference IS NULL
     OR NOT coalesce(regexp_full_match(gross_amount, '{dec}'), false)
     OR NOT coalesce(regexp_full_match(final_amount, '{dec}'), false)
     OR (discount_amount IS NOT NULL AND discount_amount <> '' AND NOT regexp_full_match(discount_amount, '{dec}'))
     OR {extra}
"""

_DEC = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
_LINES_EXTRA = f"""(
        unit_costs IS NULL OR quantities IS NULL
        OR NOT list_bool_and(list_transform(string_split(unit_costs, '|'), lambda x: regexp_full_match(x, '[+-]?[0-9]{{1,18}}')))
        OR NOT list_bool_and(list_transform(string_split(quantities, '|'), lambda x: regexp_full_match(x, '[+-]?[0-9]{{1,18}}')))
        OR len(string_split(unit_costs, '|')) <> len(string_split(quantities, '|'))
        OR (regexp_full_match(gross_amount, '{_DEC}')
            AND NOT (discount_amount IS NOT NULL AND discount_amount <> '' AND NOT regexp_full_match(discount_amount, '{_DEC}'))
            AND CAST(gross_amount AS DOUBLE) - coalesce(CASE WHEN regexp_full_match(discount_amount, '{_DEC}') THEN CAST(discount_amount AS DOUBLE) END, 0) <= 0))"""
_RATES_EXTRA = f"NOT coalesce(regexp_full_match(margin_rate, '{_DEC}'), false)"


def _file_summary(source: str, defects: str) -> str:
    return f"""
SELECT '{source}' AS source, f.export_id, f.rows, f.distinct_lines, f.first_at, f.last_at,
       (SELECT count(*) FROM {source} x WHERE x.export_id = f.export_id
          AND x.exported_at < f.last_at - INTERVAL 1 HOUR) AS late_rows,
       (SELECT count(DISTINCT line_no) FROM ({defects}) d WHERE d.export_id = f.export_id) AS defective_rows
FROM (SELECT export_id, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
             min(exported_at) AS first_at, max(exported_at) AS last_at
      FROM {source} GROUP BY export_id) f
"""


EXPORT_FILE_SUMMARY = (
    _file_summary("product_catalog", _CATALOG_DEFECT_ROWS)
    + " UNION ALL "
    + _file_summary("order_lines_export", _ORDER_DEFECT_ROWS.format(table="order_lines_export", dec=_DEC, extra=_LINES_EXTRA))
    + " UNION ALL "
    + _file_summary("order_rates_export", _ORDER_DEFECT_ROWS.format(table="order_rates_export", dec=_DEC, extra=_RATES_EXTRA))
)

_TOKEN_OK = "coalesce(regexp_full_match(replace(t, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)"

VALIDATE_CATALOG_EXPORTS = f"""
WITH c AS (
  SELECT export_id, line_no, product_code, family_key, brand_key, supplier_key,
    CASE WHEN sale_price IS NULL OR sale_price IN ('NA','N/A','nan','NaN','NULL','None','null','') THEN [NULL::VARCHAR] ELSE string_split(sale_price, '|') END AS sp,
    CASE WHEN purchase_price IS NULL OR purchase_price IN ('NA','N/A','nan','NaN','NULL','None','null','') THEN [NULL::VARCHAR] ELSE string_split(purchase_price, '|') END AS pp,
    CASE WHEN offer_id IS NULL THEN [NULL::VARCHAR] ELSE string_split(offer_id, '|') END AS ip
  FROM product_catalog
), d AS (
  SELECT *, len(sp) = len(pp) AND len(sp) = len(ip) AS eq,
    list_filter(sp, lambda t: NOT {_TOKEN_OK}) AS bad_s,
    list_filter(pp, lambda t: NOT {_TOKEN_OK}) AS bad_p
  FROM c
)
SELECT export_id, line_no, product_code, defect, detail FROM (
  SELECT export_id, line_no, product_code, unnest([
    CASE WHEN NOT eq THEN {{'defect': 'unequal_lists', 'detail': NULL::VARCHAR}} END,
    CASE WHEN eq AND len(bad_s) > 0 THEN {{'defect': 'bad_sale_price', 'detail': bad_s[1]}} END,
    CASE WHEN eq AND len(bad_p) > 0 THEN {{'defect': 'bad_purchase_price', 'detail': bad_p[1]}} END,
    CASE WHEN eq AND list_bool_or(list_transform(ip, lambda t: t IS NULL)) THEN {{'defect': 'missing_offer_id', 'detail': NULL::VARCHAR}} END,
    CASE WHEN eq AND list_bool_or(list_transform(ip, lambda t: t = '')) THEN {{'defect': 'empty_offer_id', 'detail': ''}} END,
    CASE WHEN family_key IS NULL THEN {{'defect': 'missing_key', 'detail': 'family_key'}} END,
    CASE WHEN brand_key IS NULL THEN {{'defect': 'missing_key', 'detail': 'brand_key'}} END,
    CASE WHEN supplier_key IS NULL THEN {{'defect': 'missing_key', 'detail': 'supplier_key'}} END
  ]) AS x FROM d
) WHERE x IS NOT NULL
"""
VALIDATE_CATALOG_EXPORTS = VALIDATE_CATALOG_EXPORTS.replace(
    "SELECT export_id, line_no, product_code, defect, detail FROM (",
    "SELECT export_id, line_no, product_code, x.defect AS defect, x.detail AS detail FROM (",
)

