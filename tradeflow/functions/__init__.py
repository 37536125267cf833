"""Column-level helpers: every function takes and returns a ``Column``."""

from tradeflow.functions.dates import file_year, normalise_dd, parse_ddmmyyyy
from tradeflow.functions.numbers import finite_or_null, parse_amount, parse_plain_decimal, ratio, round_half_up
from tradeflow.functions.text import (match_key, normalise_rut, null_if_token, product_text, strip_accents)

__all__ = [
    "file_year", "normalise_dd", "parse_ddmmyyyy",
    "finite_or_null", "parse_amount", "parse_plain_decimal", "ratio", "round_half_up",
    "match_key", "normalise_rut", "null_if_token", "product_text", "strip_accents",
]
