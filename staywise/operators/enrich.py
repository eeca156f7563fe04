"""Derived columns and dimension joins that turn accepted rows into modelled bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise import config
from staywise.functions.dates import whole_days_between
from staywise.functions.money import round_half_even_cents
from staywise.operators.cleaning import CLEANED_FX_SQL
from staywise.operators.validation import NIGHTS_SQL, VALIDATED_CTES_SQL


def with_num_nights(df: DataFrame) -> DataFrame:
    return df.withColumn("num_nights", whole_days_between(F.col("check_in"), F.col("check_out")))


def latest_fx_rates(clean_fx: DataFrame, currencies=config.KNOWN_CURRENCIES) -> DataFrame:
    """Per booking currency, the rate of the FX row with the highest sheet_row.

    The rate is kept even when null. Only codes a booking can carry are kept,
    so the result has at most ``len(currencies)`` rows whatever the sheet size.
    """
    return (
        clean_fx.where(F.col("currency").isin(*currencies))
        .groupBy(F.col("currency").alias("_fx_currency"))
        .agg(F.max_by("exchange_rate", "sheet_row").alias("fx_rate_to_zar"))
    )


def with_fx_rate(df: DataFrame, clean_fx: DataFrame) -> DataFrame:
    """Add ``fx_rate_to_zar``; null for a null or unlisted currency.

    The rate table has at most one row per known currency, so it is broadcast.
    """
    rates = F.broadcast(latest_fx_rates(clean_fx))
    return df.join(rates, F.col("currency") == F.col("_fx_currency"), "left").drop("_fx_currency")


def with_revenue_zar(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "revenue_zar", round_half_even_cents(F.col("revenue") * F.col("fx_rate_to_zar"))
    )


def property_attributes(clean_properties: DataFrame) -> DataFrame:
    return clean_properties.select(
        F.col("property_id").alias("_prop_id"), "property_name", "country", "region"
    )


def with_property_attributes(df: DataFrame, clean_properties: DataFrame) -> DataFrame:
    """Left equi-join on property_id; a property listed twice yields two rows.

    The property sheet grows with the data, so the strategy is left to the
    planner (broadcast when measured small, shuffle join with skew splitting
    otherwise).
    """
    return df.join(
        property_attributes(clean_properties), F.col("property_id") == F.col("_prop_id"), "left"
    ).drop("_prop_id")


def transform_bookings(accepted: DataFrame, clean_properties: DataFrame,
                       clean_fx: DataFrame) -> DataFrame:
    """Modelled bookings: nights, FX rate, ZAR revenue, property attributes, in the modelled column order.

    A step whose input columns are absent is left out, and so are the columns
    of the layout that the bookings lack. Other columns are dropped.
    """
    enriched = accepted
    if {"check_in", "check_out"} <= set(accepted.columns):
        enriched = with_num_nights(enriched)
    if "currency" in accepted.columns:
        enriched = with_fx_rate(enriched, clean_fx)
        if "revenue" in accepted.columns:
            enriched = with_revenue_zar(enriched)
    if "property_id" in accepted.columns:
        enriched = with_property_attributes(enriched, clean_properties)
    return enriched.select(*[c for c in config.MODELLED_COLUMNS if c in enriched.columns])


# --------------------------------------------------------------------------
# DuckDB SQL: modelled bookings from the validated rows.

LATEST_FX_SQL = """
SELECT currency, exchange_rate AS rate FROM (
  SELECT currency, exchange_rate,
    ROW_NUMBER() OVER (PARTITION BY currency ORDER BY sheet_row DESC) AS rn
  FROM cf WHERE currency IS NOT NULL) ranked
WHERE rn = 1
"""

MODELLED_BOOKINGS_SQL = f"""
SELECT v.booking_id, v.property_id, p.property_name, p.country, p.region,
  v.check_in, v.check_out, {NIGHTS_SQL.replace('check_', 'v.check_')} AS num_nights, v.num_guests,
  COALESCE(v.booking_channel, 'Unknown') AS booking_channel, v.currency, v.room_rate, v.revenue,
  fx.rate AS fx_rate_to_zar, round_even(v.revenue * fx.rate * 100, 0) / 100 AS revenue_zar,
  v.created_at
FROM vb v
LEFT JOIN ({LATEST_FX_SQL}) fx ON v.currency = fx.currency
LEFT JOIN cp p ON v.property_id = p.property_id
WHERE v.rejection_reason IS NULL
"""

# CTEs cb, cp, vb, cf (cleaned FX) and mb (modelled bookings).
MODELLED_CTES_SQL = (
    f"{VALIDATED_CTES_SQL}, cf AS ({CLEANED_FX_SQL}), mb AS ({MODELLED_BOOKINGS_SQL})"
)
