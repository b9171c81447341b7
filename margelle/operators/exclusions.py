"""Exclusion rules: which offers are kept out of a promotion, and why.

Four lists exclude offers: product codes, suppliers, brands and
(supplier, family) pairs. Matching is exact text. The pair list is read the
way the business has always applied it: an offer is excluded when its
supplier is any supplier of the list AND its family is any family of the list,
not necessarily from the same pair (so a NULL key matches a NULL entry there).
When several rules match, the strongest wins: pair, then brand, then
supplier, then code.

Rule lists are small business sheets, so after a bounded read they are applied
as set predicates inside the scan stage and pricing never shuffles the offers.
Only a code list too large for that (it grows with the catalog) is joined:
by broadcast while its size allows, else with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margelle.constants import REASON_BRAND, REASON_CODE, REASON_PAIR, REASON_SUPPLIER
from margelle.operators.sizing import BROADCAST_MAX_BYTES, text_bytes

RULE_CODE = "code"
RULE_SUPPLIER = "supplier"
RULE_BRAND = "brand"
RULE_PAIR = "pair"


def exclusion_rules(
    codes: DataFrame, suppliers: DataFrame, brands: DataFrame, pairs: DataFrame
) -> DataFrame:
    """One clean rule table (rule, value1, value2), one row per distinct rule.

    Single lists keep their text untouched and drop NULL entries; pair rows
    keep NULLs, since a NULL there matches a NULL product key.
    """

    def single(df: DataFrame, col: str, rule: str) -> DataFrame:
        return df.select(
            F.lit(rule).alias("rule"),
            F.col(col).alias("value1"),
            F.lit(None).cast("string").alias("value2"),
        ).filter(F.col("value1").isNotNull())

    pair_rows = pairs.select(
        F.lit(RULE_PAIR).alias("rule"),
        F.col("supplier_key").alias("value1"),
        F.col("family_key").alias("value2"),
    )
    return (
        single(codes, "product_code", RULE_CODE)
        .unionByName(single(suppliers, "supplier_key", RULE_SUPPLIER))
        .unionByName(single(brands, "brand_key", RULE_BRAND))
        .unionByName(pair_rows)
        .distinct()
    )


def supplier_family_grid(pairs: DataFrame) -> DataFrame:
    """Every (supplier, family) combination implied by the pair list: each
    distinct supplier of the list with each distinct family of it, NULL
    included as a value."""
    return pairs.select("supplier_key").distinct().crossJoin(pairs.select("family_key").distinct())


def _flag(
    offers: DataFrame,
    keys: DataFrame,
    offer_col: str,
    flag: str,
    spread: Column,
    null_safe: bool = False,
) -> DataFrame:
    """Left-join a distinct key list to the offers and add a boolean `flag`.

    The list is broadcast if its measured size allows. Only non-NULL entries are
    joined; with `null_safe`, an offer with a NULL
    key is flagged when the list holds a NULL (found by a one-row probe), so
    NULL keys never need to meet in one partition. When the list is too large
    to broadcast, offers with a NULL key get distinct non-matching join keys
    built from `spread`, so they do not all hash to one shuffle partition.
    """
    tmp = f"_{flag}_key"
    value = F.col(keys.columns[0])
    null_listed = null_safe and len(keys.filter(value.isNull()).limit(1).collect()) > 0
    keys = keys.filter(value.isNotNull()).select(value.alias(tmp)).distinct().withColumn(flag, F.lit(True))
    if text_bytes(keys.select(tmp)) <= BROADCAST_MAX_BYTES:
        joined = offers.join(F.broadcast(keys), F.col(offer_col) == keys[tmp], "left").drop(tmp)
    else:
        probe = f"_{flag}_probe"
        salted = offers.withColumn(
            probe,
            F.coalesce(F.col(offer_col), F.concat(F.lit("\u0000"), spread.cast("string"))),
        )
        joined = salted.join(keys, salted[probe] == keys[tmp], "left").drop(tmp, probe)
    matched = F.coalesce(F.col(flag), F.lit(False))
    if null_listed:
        matched = matched | F.col(offer_col).isNull()
    return joined.withColumn(flag, matched)


# Rule lists up to these sizes are applied as in-memory set predicates
# compiled into the scan; a longer list (the code list grows with the catalog)
# is joined to the offers instead.
INLINE_RULES_MAX = 20_000
INLINE_CODES_MAX = 20_000


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly `value`."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _member(col: str, values: list, null_safe: bool = False):
    """`col` is one of `values` (a NULL value matches a NULL when null_safe).

    The list becomes one SQL IN expression, which the optimizer turns into a
    hash-set lookup; building it as text costs one call however long it is.
    """
    present = sorted({v for v in values if v is not None})
    test = F.expr(f"`{col}` IN ({', '.join(sql_string(v) for v in present)})") if present else F.lit(False)
    if null_safe and any(v is None for v in values):
        test = test | F.col(col).isNull()
    return F.coalesce(test, F.lit(False))


def flag_exclusions(offers: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `exclusion_reason` to every offer (NULL when no rule matches).

    The offers need product_code, supplier_key, brand_key and family_key.
    Small rule lists (the usual case) are read once, in one bounded read, and
    applied as set predicates; a list too large for that is joined to the
    offers instead (by broadcast while its size allows, else shuffled).
    """
    bound = INLINE_RULES_MAX + INLINE_CODES_MAX
    rows = rules.limit(bound + 1).collect()
    if len(rows) <= bound:
        by_rule = {}
        for r in rows:
            by_rule.setdefault(r["rule"], []).append(r)
    else:
        by_rule = None
    spread = F.concat_ws(
        ":", *[F.col(c).cast("string") for c in ("export_id", "line_no", "position") if c in offers.columns]
    )
    limits = {RULE_CODE: INLINE_CODES_MAX}
    flagged = offers
    checks = [
        ("_by_code", RULE_CODE, "value1", "product_code", False),
        ("_by_supplier", RULE_SUPPLIER, "value1", "supplier_key", False),
        ("_by_brand", RULE_BRAND, "value1", "brand_key", False),
        ("_by_pair_supplier", RULE_PAIR, "value1", "supplier_key", True),
        ("_by_pair_family", RULE_PAIR, "value2", "family_key", True),
    ]
    for flag, rule, field, offer_col, null_safe in checks:
        listed = None if by_rule is None else by_rule.get(rule, [])
        if listed is not None and len(listed) <= limits.get(rule, INLINE_RULES_MAX):
            flagged = flagged.withColumn(flag, _member(offer_col, [r[field] for r in listed], null_safe))
        else:
            keys = rules.filter(F.col("rule") == rule).select(field)
            if not null_safe:
                keys = keys.filter(F.col(field).isNotNull())
            flagged = _flag(flagged, keys, offer_col, flag, spread, null_safe)
    reason = (
        F.when(F.col("_by_pair_supplier") & F.col("_by_pair_family"), F.lit(REASON_PAIR))
        .when(F.col("_by_brand"), F.lit(REASON_BRAND))
        .when(F.col("_by_supplier"), F.lit(REASON_SUPPLIER))
        .when(F.col("_by_code"), F.lit(REASON_CODE))
    )
    return flagged.withColumn("exclusion_reason", reason).drop(
        "_by_code", "_by_supplier", "_by_brand", "_by_pair_supplier", "_by_pair_family"
    )
