"""Discount tiers: validation, labels and the first-match lookup.

A tier sheet lists (min margin, max margin, discount) rows; the row order is
the priority. An offer gets the first tier whose inclusive bounds contain its
margin; a tier with a missing bound never matches, and no match means no
discount. The sheet is cut once into margin ranges that don't overlap, each with
its tier, and an offer's range is found by halving inside the scan stage: no join
and no shuffle.
"""

from __future__ import annotations

import heapq
import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margelle.functions import shortest_number

# Up to so many ranges become nested comparisons, which compile well; more are
# searched in an array.
TREE_RANGES = 200


def tier_label(min_margin: Column, max_margin: Column, discount_pct: Column) -> Column:
    """'Remise 10% (marge entre 5% et 15%)', numbers in shortest form."""
    return F.concat(
        F.lit("Remise "),
        shortest_number(discount_pct),
        F.lit("% (marge entre "),
        shortest_number(min_margin),
        F.lit("% et "),
        shortest_number(max_margin),
        F.lit("%)"),
    )


def scan_discount_tiers(tiers: DataFrame) -> DataFrame:
    """The tier sheet with `usable` and `label`; fails, naming the tier, when a
    usable tier has no discount."""
    usable = F.col("min_margin").isNotNull() & F.col("max_margin").isNotNull()
    checked = F.when(
        usable & F.col("discount_pct").isNull(),
        F.raise_error(F.concat(F.lit("discount tier "), F.col("tier_order").cast("string"), F.lit(" has no discount"))),
    )
    return tiers.select(
        "tier_order",
        "min_margin",
        "max_margin",
        F.coalesce(checked.cast("double"), F.col("discount_pct")).alias("discount_pct"),
        usable.alias("usable"),
        F.when(usable, tier_label(F.col("min_margin"), F.col("max_margin"), F.col("discount_pct"))).alias("label"),
    )


@dataclass(frozen=True)
class Tier:
    tier_order: int
    min_margin: float
    max_margin: float
    discount_pct: float
    label: str


def margin_ranges(tiers: tuple[Tier, ...]) -> list[tuple[float, int]]:
    """The sheet cut into ranges that don't overlap: `(start, place)`, ascending.

    A range goes from its start up to the next one. `place` is that of the first
    tier whose inclusive bounds hold the whole range, or -1 for none.
    """
    bounds = {b for t in tiers for b in (t.min_margin, t.max_margin)}
    # Just above a bound, the tier that ends there no longer applies.
    starts = sorted(bounds | {math.nextafter(b, math.inf) for b in bounds})
    ranges: list[tuple[float, int]] = []
    opened = sorted(range(len(tiers)), key=lambda i: tiers[i].min_margin)
    open_tiers: list[int] = []
    for start in starts:
        while opened and tiers[opened[0]].min_margin <= start:
            heapq.heappush(open_tiers, opened.pop(0))
        while open_tiers and tiers[open_tiers[0]].max_margin < start:
            heapq.heappop(open_tiers)
        place = open_tiers[0] if open_tiers else -1
        if not ranges or ranges[-1][1] != place:
            ranges.append((start, place))
    return ranges


def value_in_range(x: Column, starts: list, values: list, data_type: str) -> Column:
    """The value of the last of the ascending `starts` that is not above `x`, or
    NULL. It is found by halving: a few comparisons, however many there are."""
    if len(starts) > TREE_RANGES:
        edges, steps = F.lit(starts), [1 << k for k in reversed(range(len(starts).bit_length()))]
        place = F.aggregate(
            F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) <= x, at + step).otherwise(at)
        )
        return F.get(F.from_json(F.lit(json.dumps(values)), f"array<{data_type}>"), place - 1)

    def halve(low: int, high: int) -> Column:
        if high - low == 1:
            return F.lit(values[low]).cast(data_type)
        middle = (low + high) // 2
        return F.when(x < starts[middle], halve(low, middle)).otherwise(halve(middle, high))

    return F.when(x >= starts[0], halve(0, len(starts))) if starts else F.lit(None).cast(data_type)


@dataclass(frozen=True)
class TierSheet:
    """The usable tiers of a sheet, in priority order."""

    tiers: tuple[Tier, ...]

    def match(self, margin: Column) -> Column:
        """tier_order of the first tier whose bounds contain `margin`, or NULL."""
        ranges = margin_ranges(self.tiers)
        orders = [self.tiers[place].tier_order if place >= 0 else None for _, place in ranges]
        return value_in_range(margin, [start for start, _ in ranges], orders, "int")

    def discount_of(self, tier_order: Column) -> Column:
        """The discount of a matched tier (NULL for NULL)."""
        return value_in_range(tier_order, [t.tier_order for t in self.tiers], [t.discount_pct for t in self.tiers], "double")

    def label_of(self, tier_order: Column) -> Column:
        """The label of a matched tier (NULL for NULL)."""
        return value_in_range(tier_order, [t.tier_order for t in self.tiers], [t.label for t in self.tiers], "string")


def load_tier_sheet(tiers: DataFrame) -> TierSheet:
    """Validate the tier sheet and keep its usable tiers in priority order."""
    rows = scan_discount_tiers(tiers).filter("usable").orderBy("tier_order").collect()
    return TierSheet(
        tuple(
            Tier(r["tier_order"], r["min_margin"], r["max_margin"], r["discount_pct"], r["label"])
            for r in rows
        )
    )
