"""Column-level functions: parsing, rounding, name cleaning and formatting."""
from margelle.functions.parsing import (
    null_missing_words,
    parse_decimal,
    parse_int_list,
    parse_long_int_list,
    parse_price,
    split_pipes,
)
from margelle.functions.rounding import round2_exact, round2_scaled, to_cents
from margelle.functions.text import clean_state, rep_display, rep_key, shortest_number

__all__ = [
    "clean_state",
    "null_missing_words",
    "parse_decimal",
    "parse_int_list",
    "parse_long_int_list",
    "parse_price",
    "rep_display",
    "rep_key",
    "round2_exact",
    "round2_scaled",
    "shortest_number",
    "split_pipes",
    "to_cents",
]
