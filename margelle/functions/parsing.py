"""Column expressions that turn export text into typed values.

Every business column of an export arrives as text. These helpers parse it
inside the JVM (no Python per row) and return SQL NULL for anything that is
not a clean value, so that later arithmetic never sees NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from margelle.constants import MISSING_WORDS

# A finite decimal number with a '.' separator: optional sign, digits, an
# optional fraction. No exponent, no grouping, no surrounding spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# The list separator as a regex; an escaped single character lets the JVM
# split without compiling a pattern for every row.
PIPE = r"\|"

# A '|'-packed list of whole integers, and one whose integers all fit 64 bits
# (18 digits always do).
INTEGER_LIST_PATTERN = r"^[+-]?[0-9]+(\|[+-]?[0-9]+)*\z"
SHORT_INTEGER_LIST_PATTERN = r"^[+-]?[0-9]{1,18}(\|[+-]?[0-9]{1,18})*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """Parse text that must be a finite '.' decimal; anything else is NULL.

    `try_cast` alone would accept 'NaN', 'inf' or '12d', so a pattern guards it;
    more digits than a double can hold would become infinity.
    """
    t = _col(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_price(text: Column | str) -> Column:
    """Parse a catalog price: every ',' becomes '.', then as `parse_decimal`."""
    return parse_decimal(F.translate(_col(text), ",", "."))


def null_missing_words(text: Column | str) -> Column:
    """NULL for whole cells that spell a missing value (NA, nan, NULL, ...)."""
    t = _col(text)
    return F.when(~t.isin(MISSING_WORDS), t)


def split_pipes(text: Column | str) -> Column:
    """Split a '|'-packed list, keeping empty tokens; a NULL cell is [NULL]."""
    t = _col(text)
    return F.when(t.isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.split(t, PIPE, -1))


def parse_int_list(text: Column | str) -> Column:
    """Parse a '|'-packed list of integers of up to 18 digits; NULL if the cell
    is NULL or any token is something else. One pattern checks the whole cell,
    then the split list is cast as an array (no per-token lambda)."""
    t = _col(text)
    return F.when(t.rlike(SHORT_INTEGER_LIST_PATTERN), F.split(t, PIPE, -1).cast("array<bigint>"))


def parse_long_int_list(text: Column | str) -> Column:
    """As `parse_int_list` for integers of any length, which become doubles."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_LIST_PATTERN), F.split(t, PIPE, -1).cast("array<double>"))
