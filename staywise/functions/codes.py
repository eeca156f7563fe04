"""Mapping of free-text codes (currency, channel, country) to standard values."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.config import CHANNEL_SYNONYMS, CURRENCY_SYNONYMS
from staywise.functions.text import strip_whitespace


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    literal_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(literal_map, key)


def map_currency(col: Column, synonyms: dict[str, str] = CURRENCY_SYNONYMS) -> Column:
    """Map a booking currency spelling to its code, ignoring case and padding; else null."""
    return _lookup(synonyms, F.lower(strip_whitespace(col)))


def map_channel(col: Column, synonyms: dict[str, str] = CHANNEL_SYNONYMS) -> Column:
    """Map a sales-channel spelling to its label, ignoring case and padding; else null."""
    return _lookup(synonyms, F.lower(strip_whitespace(col)))


# A whole value made of 'S', '.', optional white space and 'Africa' (case-sensitive).
ABBREVIATED_SOUTH_AFRICA = r"^S\.\s*Africa$"


def standardise_country(col: Column) -> Column:
    """Rewrite the abbreviated 'S. Africa' spelling to 'South Africa'."""
    return F.when(
        col.rlike(r"(?U)" + ABBREVIATED_SOUTH_AFRICA), F.lit("South Africa")
    ).otherwise(col)


def upper_code(col: Column) -> Column:
    """Trim and upper-case a code without applying synonyms."""
    return F.upper(strip_whitespace(col))
