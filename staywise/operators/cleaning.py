"""Cleaning of the raw sheets into typed tables. Projections only: no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise import config
from staywise.functions.codes import map_channel, map_currency, standardise_country, upper_code
from staywise.functions.dates import parse_mixed_timestamp
from staywise.functions.numbers import finite_or_null, plain_number_or_null, strip_money_noise
from staywise.functions.text import null_if_in, strip_whitespace, trim_and_nullify
from staywise.sources.sheets import apply_reader_markers


def clean_trim_nulls(bookings: DataFrame, columns=config.BUSINESS_COLUMNS) -> DataFrame:
    """Strip surrounding white space from every business cell; 'nan' and '<NA>' become null."""
    return bookings.withColumns({c: trim_and_nullify(F.col(c)) for c in columns})


def _without_sentinels(col):
    return null_if_in(col, config.CLEANING_SENTINELS)


def _staged(df: DataFrame, steps) -> DataFrame:
    """Apply column steps as separate projections.

    A step that uses a value more than once then reads a column instead of
    repeating the expression that made it; the optimizer keeps expensive
    values (regular expressions, parsing) computed once per row.
    """
    for step in steps:
        df = df.withColumns({c: fn(F.col(c)) for c, fn in step.items()})
    return df


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Typed booking rows, one per raw row, with every other column kept.

    Reader markers and trimming first; then dates are parsed, amounts read as
    numbers, and currency and channel mapped to their standard values.
    booking_id, property_id and updated_at stay trimmed text. Nothing is
    validated or repaired here.
    """
    cols = config.BUSINESS_COLUMNS
    trimmed = _staged(
        apply_reader_markers(bookings),
        [{c: strip_whitespace for c in cols}, {c: _without_sentinels for c in cols}],
    )
    amounts = config.AMOUNT_COLUMNS
    typed = {c: parse_mixed_timestamp for c in config.DATE_COLUMNS}
    typed.update({c: strip_money_noise for c in amounts})
    typed["currency"] = map_currency
    typed["booking_channel"] = map_channel
    return _staged(
        trimmed,
        [typed, {c: plain_number_or_null for c in amounts}, {c: finite_or_null for c in amounts}],
    )


def clean_properties(properties: DataFrame) -> DataFrame:
    """Trimmed property rows (no sentinel step), country standardised, room count numeric."""
    text = ("property_id", "property_name", "country", "region")
    trimmed = _staged(properties, [{c: strip_whitespace for c in (*text, "room_count")}])
    return _staged(
        trimmed,
        [{"country": standardise_country, "room_count": plain_number_or_null},
         {"room_count": finite_or_null}],
    ).select(*text, "room_count")


def clean_fx(fx: DataFrame) -> DataFrame:
    """Upper-cased trimmed codes and numeric rates; rates are not validated."""
    trimmed = _staged(
        fx.select("sheet_row", "currency", "exchange_rate", "rate_date"),
        [{"currency": upper_code, "exchange_rate": strip_whitespace, "rate_date": strip_whitespace}],
    )
    return _staged(
        trimmed, [{"exchange_rate": plain_number_or_null}, {"exchange_rate": finite_or_null}]
    )


# --------------------------------------------------------------------------
# DuckDB SQL stating the same cleaning over the raw tables, used by
# the tests as an independent statement of the expected results.

def _sql_text(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# Unicode white space and the separators U+001C..U+001F, as an RE2 class.
_SQL_WS = r"[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]"
_SQL_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def _sql_number(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '{_SQL_NUMBER}') "
            f"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END")


def _sql_money(x: str) -> str:
    return _sql_number(f"regexp_replace({x}, '[£€$R,{_SQL_WS[1:-1]}]', '', 'g')")


def sql_parse_mixed_timestamp(x: str) -> str:
    return (
        f"CASE WHEN contains({x}, '/') THEN CASE WHEN regexp_full_match({x}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS TIMESTAMP) END "
        f"WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}( \\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?)?') "
        f"THEN TRY_CAST({x} AS TIMESTAMP) END"
    )


def _sql_trimmed_cells(with_reader_markers: bool) -> str:
    def cell(c: str) -> str:
        if with_reader_markers:
            return f"CASE WHEN {c} IN ({_sql_text(config.READER_MISSING_MARKERS)}) THEN NULL ELSE {c} END"
        return c

    return (
        "SELECT source_file, sheet_row, landed_at, "
        + ", ".join(
            f"CASE WHEN s_{c} IN ('nan', '<NA>') THEN NULL ELSE s_{c} END AS {c}"
            for c in config.BUSINESS_COLUMNS
        )
        + " FROM (SELECT source_file, sheet_row, landed_at, "
        + ", ".join(_sql_strip(cell(c)) + f" AS s_{c}" for c in config.BUSINESS_COLUMNS)
        + " FROM booking_rows) raw_cells"
    )


# Trimming with the text sentinels only, as clean_trim_nulls does.
TRIM_NULLS_SQL = _sql_trimmed_cells(with_reader_markers=False)
# Reader markers first, then trimming and sentinels, as clean_bookings does.
TRIMMED_BOOKINGS_SQL = _sql_trimmed_cells(with_reader_markers=True)

CLEANED_BOOKINGS_SQL = f"""
SELECT source_file, sheet_row, landed_at, booking_id, property_id,
  {sql_parse_mixed_timestamp('check_in')} AS check_in,
  {sql_parse_mixed_timestamp('check_out')} AS check_out,
  {_sql_money('num_guests')} AS num_guests,
  {_sql_money('room_rate')} AS room_rate,
  CASE lower(currency) WHEN 'usd' THEN 'USD' WHEN 'us$' THEN 'USD' WHEN '$' THEN 'USD'
    WHEN 'eur' THEN 'EUR' WHEN 'euro' THEN 'EUR' WHEN '€' THEN 'EUR'
    WHEN 'gbp' THEN 'GBP' WHEN '£' THEN 'GBP' WHEN 'zar' THEN 'ZAR' WHEN 'r' THEN 'ZAR' END AS currency,
  {_sql_money('revenue')} AS revenue,
  CASE lower(booking_channel) WHEN 'direct' THEN 'Direct' WHEN 'website' THEN 'Website'
    WHEN 'ota' THEN 'OTA' WHEN 'o.t.a' THEN 'OTA' WHEN 'travel agent' THEN 'Travel Agent'
    WHEN 'travel  agent' THEN 'Travel Agent' END AS booking_channel,
  {sql_parse_mixed_timestamp('created_at')} AS created_at,
  updated_at
FROM ({TRIMMED_BOOKINGS_SQL}) trimmed
"""

CLEANED_PROPERTIES_SQL = f"""
SELECT property_id, property_name,
  CASE WHEN regexp_full_match(country, 'S\\.{_SQL_WS}*Africa') THEN 'South Africa' ELSE country END AS country,
  region, {_sql_number('room_count')} AS room_count
FROM (SELECT {_sql_strip('property_id')} AS property_id, {_sql_strip('property_name')} AS property_name,
  {_sql_strip('country')} AS country, {_sql_strip('region')} AS region,
  {_sql_strip('room_count')} AS room_count FROM property_sheet) p
"""

CLEANED_FX_SQL = f"""
SELECT sheet_row, upper({_sql_strip('currency')}) AS currency,
  {_sql_number(_sql_strip('exchange_rate'))} AS exchange_rate,
  {_sql_strip('rate_date')} AS rate_date
FROM fx_sheet
"""
