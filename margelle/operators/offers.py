"""Unnesting of catalog export lines into offers, with quarantine and defects.

A catalog line packs its offers into three '|'-separated lists (sale prices,
purchase prices, offer ids) aligned by position. A line whose lists differ in
length cannot be paired safely, so it is quarantined instead of failing the
whole run. The unnesting is a generator inside the scan stage: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margelle.functions import null_missing_words, parse_price, split_pipes

CATALOG_COLUMNS = [
    "product_code",
    "product_key",
    "family_key",
    "brand_key",
    "supplier_key",
    "sale_price",
    "purchase_price",
    "offer_id",
]

OFFER_COLUMNS = [
    "export_id",
    "line_no",
    "exported_at",
    "position",
    "product_code",
    "product_key",
    "family_key",
    "brand_key",
    "supplier_key",
    "offer_id",
    "sale_price",
    "purchase_price",
]


def check_catalog_columns(catalog: DataFrame) -> DataFrame:
    """Fail, naming every missing column, unless all catalog columns exist."""
    missing = [c for c in CATALOG_COLUMNS if c not in catalog.columns]
    if missing:
        raise ValueError(f"catalog is missing columns: {missing}")
    return catalog


def _lists(catalog: DataFrame) -> DataFrame:
    """Add the three split lists and whether their lengths agree."""
    return catalog.withColumns(
        {
            "_sale_parts": split_pipes("sale_price"),
            "_purchase_parts": split_pipes("purchase_price"),
            "_id_parts": split_pipes("offer_id"),
        }
    ).withColumn(
        "_equal_lists",
        (F.size("_sale_parts") == F.size("_purchase_parts"))
        & (F.size("_sale_parts") == F.size("_id_parts")),
    )


def offer_candidates(catalog: DataFrame) -> DataFrame:
    """Every list element of every catalog line, plus one row per quarantined
    line (with a NULL position).

    Columns: the export keys, the catalog keys, `position`, `offer_id`,
    `sale_price`, `purchase_price` (parsed), `quarantined` and `complete`
    (both prices and the id present). The pricing ledger and the funnel counts
    are built on this table, so it is the single place where lines are split.
    The three lists are zipped and exploded by a generator inside the scan
    stage, with no shuffle.
    """
    check_catalog_columns(catalog)
    lists = _lists(catalog)
    keys = [c for c in catalog.columns if c not in ("sale_price", "purchase_price", "offer_id")]
    zipped = F.arrays_zip(
        F.col("_sale_parts").alias("s"), F.col("_purchase_parts").alias("p"), F.col("_id_parts").alias("i")
    )
    quarantine_row = F.array(
        F.struct(
            F.lit(None).cast("string").alias("s"),
            F.lit(None).cast("string").alias("p"),
            F.lit(None).cast("string").alias("i"),
        )
    )
    exploded = lists.select(
        *keys,
        (~F.col("_equal_lists")).alias("quarantined"),
        F.posexplode(F.when(F.col("_equal_lists"), zipped).otherwise(quarantine_row)).alias("_pos", "_o"),
    )
    parsed = exploded.select(
        *keys,
        "quarantined",
        F.when(~F.col("quarantined"), F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_o.i").alias("offer_id"),
        parse_price(F.col("_o.s")).alias("sale_price"),
        parse_price(F.col("_o.p")).alias("purchase_price"),
    )
    return parsed.withColumn(
        "complete",
        ~F.col("quarantined")
        & F.col("sale_price").isNotNull()
        & F.col("purchase_price").isNotNull()
        & F.col("offer_id").isNotNull(),
    )


def explode_offers(catalog: DataFrame) -> DataFrame:
    """The typed offer table: one row per complete offer of a line whose lists
    agree, repeats kept, nothing deduplicated."""
    return offer_candidates(catalog).filter("complete").select(*OFFER_COLUMNS)


def quarantined_lines(catalog: DataFrame) -> DataFrame:
    """Catalog lines whose three offer lists differ in length, as stored."""
    check_catalog_columns(catalog)
    return _lists(catalog).filter(~F.col("_equal_lists")).select(*catalog.columns)


def _catalog_findings(catalog: DataFrame) -> tuple[DataFrame, Column]:
    """The catalog with its split lists, and an array of found defects
    (struct of defect and detail; NULL entries for checks that passed)."""
    lists = catalog.withColumns(
        {
            "_sale_parts": split_pipes(null_missing_words("sale_price")),
            "_purchase_parts": split_pipes(null_missing_words("purchase_price")),
            "_id_parts": split_pipes("offer_id"),
        }
    ).withColumn(
        "_equal_lists",
        (F.size("_sale_parts") == F.size("_purchase_parts"))
        & (F.size("_sale_parts") == F.size("_id_parts")),
    )

    def first_bad_price(parts: str) -> Column:
        bad = F.filter(parts, lambda t: parse_price(t).isNull())
        return F.when(F.size(bad) > 0, F.struct(F.get(bad, 0).alias("detail")))

    def defect(name: str, found: Column, detail: Column) -> Column:
        return F.when(found, F.struct(F.lit(name).alias("defect"), detail.cast("string").alias("detail")))

    equal = F.col("_equal_lists")
    bad_sale = first_bad_price("_sale_parts")
    bad_purchase = first_bad_price("_purchase_parts")
    null_id = F.exists("_id_parts", lambda t: t.isNull())
    empty_id = F.exists("_id_parts", lambda t: t == "")
    checks = [
        defect("unequal_lists", ~equal, F.lit(None)),
        defect("bad_sale_price", equal & bad_sale.isNotNull(), bad_sale["detail"]),
        defect("bad_purchase_price", equal & bad_purchase.isNotNull(), bad_purchase["detail"]),
        defect("missing_offer_id", equal & null_id, F.lit(None)),
        defect("empty_offer_id", equal & empty_id, F.lit("")),
    ] + [defect("missing_key", F.col(k).isNull(), F.lit(k)) for k in ("family_key", "brand_key", "supplier_key")]
    return lists, F.array(*checks)


def catalog_defects(catalog: DataFrame) -> DataFrame:
    """One row per catalog line and defect found, with the offending detail.

    Defects: unequal_lists; bad_sale_price / bad_purchase_price (a token that
    does not parse as a price); missing_offer_id (a NULL id element);
    empty_offer_id (an empty id); missing_key (a NULL family, brand or supplier
    key, detail = the column). Token checks run only on lines whose lists agree.
    The detail of a token defect is the first offending token.
    """
    check_catalog_columns(catalog)
    lists, checks = _catalog_findings(catalog)
    return lists.select(
        "export_id",
        "line_no",
        "product_code",
        F.inline(F.filter(checks, lambda d: d.isNotNull())),
    )


def has_catalog_defect(catalog: DataFrame) -> DataFrame:
    """The catalog lines with a boolean `has_defect` (any defect above)."""
    check_catalog_columns(catalog)
    lists, checks = _catalog_findings(catalog)
    return lists.withColumn("has_defect", F.exists(checks, lambda d: d.isNotNull())).select(
        *catalog.columns, "has_defect"
    )
