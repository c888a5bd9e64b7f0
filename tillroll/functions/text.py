"""Text normalisation used by the cleansing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.entities import TITLE_ONLY, TITLE_TRIM, TRIM_ONLY


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every space-separated word and lower-case the rest.

    Only the space character separates words, so ``o'neil-SMITH`` becomes ``O'neil-smith``
    and a letter after a tab stays lower case.
    """
    return F.initcap(c)


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing space characters; tabs and inner runs of spaces survive."""
    return F.trim(c)


def normalise_text(c: Column, rule: str) -> Column:
    """Apply one of the entity text rules (title case and trim, title case only, trim only)."""
    if rule == TITLE_TRIM:
        return trim_spaces(title_case(c))
    if rule == TITLE_ONLY:
        return title_case(c)
    if rule == TRIM_ONLY:
        return trim_spaces(c)
    raise ValueError(f"unknown text rule {rule!r}")
