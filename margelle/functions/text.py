"""Cleaning of rep names and order states, and printing of tier numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from margelle.constants import NO_REP_DISPLAY, NO_REP_KEY, NO_STATE

# Characters treated as white space in names and states: the Unicode white
# space set, the ASCII separators \x1c-\x1f and the next-line character.
WHITE_SPACE = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rep_key(raw: Column | str) -> Column:
    """Grouping key of a rep name: lower case, words sorted by code point and
    joined by one space; a NULL or blank name gives the placeholder key.

    'Arthur PITAULT', 'pitault  arthur' and 'PITAULT\\tArthur' share one key.
    White space runs become one space first, so the words are the parts of a
    plain split; the cleaned text is referenced once, so it is computed once.
    """
    spaced = F.trim(F.regexp_replace(F.lower(_col(raw)), WHITE_SPACE + "+", " "))
    words = F.split(F.nullif(spaced, F.lit("")), " ", -1)
    return F.coalesce(F.array_join(F.array_sort(words), " "), F.lit(NO_REP_KEY))


def rep_display(key: Column | str) -> Column:
    """Display name of a rep key: each word capitalized ('Jean-pierre');
    the placeholder key becomes '(Sans commercial)'."""
    k = _col(key)
    return F.when(k == NO_REP_KEY, F.lit(NO_REP_DISPLAY)).otherwise(F.initcap(k))


def clean_state(raw: Column | str) -> Column:
    """Order state: NULL becomes '(Inconnu)', then surrounding white space is
    stripped (a blank state becomes the empty string)."""
    s = F.coalesce(_col(raw), F.lit(NO_STATE))
    return F.regexp_replace(s, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def shortest_number(x: Column | str) -> Column:
    """A double printed in its shortest decimal form, without a trailing '.0'
    (10.0 -> '10', 7.5 -> '7.5', -2.0 -> '-2')."""
    return F.regexp_replace(_col(x).cast("string"), r"\.0$", "")
