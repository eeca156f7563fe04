"""Dated exchange rates: validity intervals and conversion at the rate of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise import config
from staywise.functions.dates import parse_mixed_timestamp
from staywise.functions.money import round_half_even_cents
from staywise.operators.joins import broadcast_if_small


def daily_rates(clean_fx: DataFrame) -> DataFrame:
    """One rate per (currency, day): dated rows only, the highest sheet_row winning."""
    dated = clean_fx.withColumn("_day", parse_mixed_timestamp(F.col("rate_date")).cast("date"))
    usable = dated.where(
        F.col("currency").isNotNull() & F.col("exchange_rate").isNotNull() & F.col("_day").isNotNull()
    )
    return usable.groupBy("currency", F.col("_day").alias("valid_from")).agg(
        F.max_by("exchange_rate", "sheet_row").alias("rate")
    )


def fx_rate_intervals(clean_fx: DataFrame) -> DataFrame:
    """Per currency, [valid_from, valid_to) intervals of each rate; valid_to null for the last.

    The FX sheet is a calendar-sized dimension that does not grow with the
    bookings, so a window partitioned by currency is cheap here.
    """
    per_day = daily_rates(clean_fx)
    nxt = F.lead("valid_from").over(Window.partitionBy("currency").orderBy("valid_from"))
    return per_day.select("currency", "valid_from", nxt.alias("valid_to"), "rate")


def with_fx_rate_as_of(bookings: DataFrame, clean_fx: DataFrame,
                       day_col: str = "created_at") -> DataFrame:
    """Replace fx_rate_to_zar and revenue_zar by the rate in force on ``day_col``'s day.

    The as-of lookup becomes equi-joins: every closed interval is expanded to
    one row per day and joined on (currency, day); days on or after a
    currency's last rate day take that last rate (at most one row per known
    currency, broadcast). Both tables come from the FX sheet alone, which is
    sized by the calendar rather than by the bookings; the day table is
    broadcast only when its counted size is within the limit, otherwise the
    join shuffles. A day before a currency's first rate gets null.
    """
    day = F.col(day_col).cast("date")
    intervals = fx_rate_intervals(clean_fx).where(F.col("currency").isin(*config.KNOWN_CURRENCIES))
    per_day = intervals.where(F.col("valid_to").isNotNull()).select(
        F.col("currency").alias("_rate_currency"),
        F.explode(F.sequence("valid_from", F.date_sub("valid_to", 1))).alias("_rate_day"),
        F.col("rate").alias("_day_rate"),
    )
    last = intervals.where(F.col("valid_to").isNull()).select(
        F.col("currency").alias("_last_currency"),
        F.col("valid_from").alias("_last_from"),
        F.col("rate").alias("_last_rate"),
    )
    joined = (
        bookings.withColumn("_booking_day", day)
        .join(
            broadcast_if_small(per_day),
            (F.col("currency") == F.col("_rate_currency")) & (F.col("_booking_day") == F.col("_rate_day")),
            "left",
        )
        .join(F.broadcast(last), F.col("currency") == F.col("_last_currency"), "left")
    )
    rate = F.coalesce(
        F.col("_day_rate"),
        F.when(F.col("_booking_day") >= F.col("_last_from"), F.col("_last_rate")),
    )
    return (
        joined.withColumn("fx_rate_to_zar", rate)
        .withColumn("revenue_zar", round_half_even_cents(F.col("revenue") * F.col("fx_rate_to_zar")))
        .drop("_rate_currency", "_rate_day", "_day_rate", "_booking_day",
              "_last_currency", "_last_from", "_last_rate")
    )


def fx_rate_gaps(clean_fx: DataFrame, modelled: DataFrame, day_col: str = "created_at") -> DataFrame:
    """Per known currency: its rate history span, days with and without a rate, and
    the modelled bookings made on a day without one (they use an earlier day's rate).

    Days after a currency's last rate count for the bookings, but not as gap
    days, since their number has no end.

    Gap days come from expanding each validity interval longer than one day;
    the day table is sized by the FX calendar, and is broadcast only when its
    counted size is within the limit.
    """
    intervals = fx_rate_intervals(clean_fx).where(F.col("currency").isin(*config.KNOWN_CURRENCIES))
    spans = intervals.groupBy("currency").agg(
        F.min("valid_from").alias("first_rate_day"),
        F.max("valid_from").alias("last_rate_day"),
        F.count(F.lit(1)).alias("days_with_rate"),
    )
    gaps = intervals.where(F.datediff("valid_to", "valid_from") > 1).select(
        F.col("currency").alias("_gap_currency"),
        F.explode(F.sequence(F.date_add("valid_from", 1), F.date_sub("valid_to", 1))).alias("_gap_day"),
    )
    gap_days = gaps.groupBy(F.col("_gap_currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("gap_days"))
    last = spans.select(F.col("currency").alias("_last_currency"), "last_rate_day")
    booked = (
        modelled.groupBy("currency", F.col(day_col).cast("date").alias("_day")).agg(F.count(F.lit(1)).alias("_bookings"))
        .join(F.broadcast(last), F.col("currency") == F.col("_last_currency"))
        .join(broadcast_if_small(gaps),
              (F.col("currency") == F.col("_gap_currency")) & (F.col("_day") == F.col("_gap_day")), "left")
        .where(F.col("_gap_day").isNotNull() | (F.col("_day") > F.col("last_rate_day")))
        .groupBy(F.col("currency").alias("_booked_currency"))
        .agg(F.sum("_bookings").alias("bookings_on_gap_days"))
    )
    return (
        spans.join(gap_days, "currency", "left")
        .join(booked, F.col("currency") == F.col("_booked_currency"), "left")
        .select(
            "currency", "first_rate_day", "last_rate_day", "days_with_rate",
            F.coalesce(F.col("gap_days"), F.lit(0)).cast("long").alias("gap_days"),
            F.coalesce(F.col("bookings_on_gap_days"), F.lit(0)).cast("long")
            .alias("bookings_on_gap_days"),
        )
    )
