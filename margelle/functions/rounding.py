"""Two-decimal rounding as the pricing rules define it.

Prices and margins are rounded in two ways, and neither is Spark's `round`
(half up on the decimal expansion) nor `bround`:

* `round2_exact` rounds the exact binary value of the double half to even,
  which is what a correctly rounded decimal formatter does.
* `round2_scaled` multiplies by 100, rounds half to even and divides, which is
  how a discounted price is rounded when a tier matched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _round2_by_text(x: Column) -> Column:
    return F.call_function("format_number", x, F.lit("0.00")).cast("double")


def round2_exact(x: Column) -> Column:
    """Round to 2 decimals, half to even on the exact binary value.

    Fast path: y = x * 100 is within half an ulp of the exact product, so when
    y is farther than that from a half-cent boundary, rint(y) / 100 is the
    correctly rounded result (IEEE division rounds correctly). Values near a
    boundary, and very large values, are rounded through the exact decimal
    expansion instead (a correctly rounding formatter), which is slower.
    """
    y = x * 100
    distance_to_half = F.abs(F.abs(y - F.floor(y)) - 0.5)
    uncertain = (distance_to_half <= F.abs(y) * 1e-15) | (F.abs(x) >= 1e12)
    return F.when(uncertain, _round2_by_text(x)).otherwise(F.rint(y) / 100)


def round2_scaled(x: Column) -> Column:
    """Round to 2 decimals as rint(x * 100) / 100."""
    return F.rint(x * 100) / 100


def to_cents(x: Column) -> Column:
    """A euro amount as integer cents, rounded half to even."""
    return F.rint(x * 100).cast("long")
