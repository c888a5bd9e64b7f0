"""Column expressions: text normalisation, strict parsing of text-typed numbers and dates,
and exact money arithmetic.  All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from tillroll.functions.money import MONEY, money, money_to_double, times_price
from tillroll.functions.parse import (
    is_readable_number,
    is_whole_number,
    parse_date,
    parse_decimal,
    parse_whole,
    utc_date,
)
from tillroll.functions.text import normalise_text, title_case, trim_spaces

__all__ = [
    "MONEY",
    "is_readable_number",
    "is_whole_number",
    "money",
    "money_to_double",
    "normalise_text",
    "parse_date",
    "parse_decimal",
    "parse_whole",
    "times_price",
    "title_case",
    "trim_spaces",
    "utc_date",
]
