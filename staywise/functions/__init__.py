"""Column-level functions: each takes and returns a Spark Column."""

from staywise.functions.text import strip_whitespace, null_if_in, reader_missing_to_null, trim_and_nullify
from staywise.functions.dates import parse_mixed_timestamp, whole_days_between
from staywise.functions.numbers import parse_plain_number, parse_money
from staywise.functions.codes import map_currency, map_channel, standardise_country, upper_code
from staywise.functions.money import round_half_even_cents, exact_cents_sum, half_up_mean

__all__ = [
    "strip_whitespace", "null_if_in", "reader_missing_to_null", "trim_and_nullify",
    "parse_mixed_timestamp", "whole_days_between", "parse_plain_number", "parse_money",
    "map_currency", "map_channel", "standardise_country", "upper_code",
    "round_half_even_cents", "exact_cents_sum", "half_up_mean",
]
