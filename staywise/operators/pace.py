"""How arrival months fill up: what was booked some days before, and what is still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.money import exact_cents_sum
from staywise.sources.storage import pin

DAYS_BEFORE = (180, 90, 60, 30, 0)


def _month(value: Column) -> Column:
    return F.trunc(value.cast("date"), "month")


def booking_pace(accepted_with_zar: DataFrame, days_before: tuple[int, ...] = DAYS_BEFORE) -> DataFrame:
    """Bookings and revenue of each arrival month that were made some days before it began.

    One pass counts all days_before at once. The same month a year earlier is
    taken from the counts, which are few.
    """
    made = accepted_with_zar.where(F.col("created_at").isNotNull()).select(
        _month(F.col("check_in")).alias("arrival_month"), "created_at", "revenue_zar")
    entries = []
    for days in days_before:
        early = F.col("created_at") < F.date_sub("arrival_month", days).cast("timestamp_ntz")
        entries.append(F.struct(
            F.lit(days).alias("days_before"), F.count_if(early).alias("bookings"),
            exact_cents_sum(F.when(early, F.col("revenue_zar"))).alias("revenue_zar")))
    by_month = made.groupBy("arrival_month").agg(F.array(*entries).alias("_entries"))
    same_month = Window.partitionBy(F.month("arrival_month"), "days_before").orderBy("arrival_month")
    earlier = F.lag(F.struct("arrival_month", "bookings")).over(same_month)
    return (
        by_month.select("arrival_month", F.inline("_entries"))
        .withColumn("_earlier", earlier)
        .withColumn("bookings_last_year", F.when(
            F.col("_earlier.arrival_month") == F.add_months("arrival_month", -12), F.col("_earlier.bookings")))
        .drop("_earlier")
    )


# DuckDB: the pace from CTE vbz (validated rows with revenue_zar), joined with the year before.
BOOKING_PACE_SQL = f"""
, made AS (SELECT CAST(date_trunc('month', check_in) AS DATE) AS m, created_at, revenue_zar FROM vbz
  WHERE rejection_reason IS NULL AND created_at IS NOT NULL),
pace AS (SELECT m, CAST(d AS INTEGER) AS d, count(*) FILTER (WHERE created_at < m - to_days(d)) AS n,
    CAST(sum(CAST(revenue_zar AS DECIMAL(38, 2))) FILTER (WHERE created_at < m - to_days(d)) AS DOUBLE) AS zar
  FROM made, unnest({list(DAYS_BEFORE)}) AS days(d) GROUP BY m, d)
SELECT p.m AS arrival_month, p.d AS days_before, p.n AS bookings, p.zar AS revenue_zar, y.n AS bookings_last_year
FROM pace p LEFT JOIN pace y ON y.m = p.m - INTERVAL 1 YEAR AND y.d = p.d
"""


def arrival_forecast(accepted: DataFrame, cutoff: dt.date, horizon: int = 6, history: int = 12) -> DataFrame:
    """Bookings to expect per channel and arrival month, from ``cutoff`` (a month's first day) on.

    A month's forecast is what was on the books before the cutoff plus the
    channel's usual pick-up: how many bookings arrivals of the last ``history``
    months gained, on average, after the same time before their month. Months
    whose time on the books began before the first landing tell nothing and are
    left out. Only rows that landed before the cutoff take part; ``actual``
    counts all of them, for comparison.
    """
    month = F.lit(cutoff)
    counts = pin(
        accepted.groupBy("booking_channel", _month(F.col("check_in")).alias("arrival_month"),
                         _month(F.col("landed_at")).alias("landed_month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = counts.where(F.col("landed_month") < month)
    first = known.agg(F.min("landed_month")).first()[0] or cutoff
    # Per time before arrival, the first month that was already on record then.
    since = [max(_shifted(cutoff, -history), _shifted(first, ahead)) for ahead in range(horizon)]
    gained = (
        known.where(F.col("arrival_month") < month)
        .select("booking_channel", "arrival_month", "landed_month", "n", F.explode(F.array(*[
            F.struct(F.lit(ahead).alias("ahead"), F.lit(start).alias("since"), F.lit(_months_between(start, cutoff)).alias("months"))
            for ahead, start in enumerate(since)])).alias("at"))
        .where((F.col("arrival_month") >= F.col("at.since"))
               & (F.col("landed_month") >= F.add_months("arrival_month", -F.col("at.ahead"))))
        .groupBy("booking_channel", F.add_months(month, F.col("at.ahead")).alias("arrival_month"))
        .agg((F.sum("n") / F.max("at.months")).alias("gain"))
    )
    months = F.array(*[F.lit(_shifted(cutoff, ahead)) for ahead in range(horizon)])
    wanted = known.select("booking_channel").distinct().select("booking_channel", F.explode(months).alias("arrival_month"))
    booked = counts.groupBy("booking_channel", "arrival_month").agg(
        F.sum(F.when(F.col("landed_month") < month, F.col("n"))).alias("on_books"), F.sum("n").alias("actual"))
    keys = ["booking_channel", "arrival_month"]
    on_books = F.coalesce("on_books", F.lit(0)).cast("long")
    return wanted.join(booked, keys, "left").join(gained, keys, "left").select(
        *keys, on_books.alias("on_books"), (on_books + F.coalesce("gain", F.lit(0.0))).alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))


def _shifted(month: dt.date, months: int) -> dt.date:
    years, index = divmod(month.month - 1 + months, 12)
    return dt.date(month.year + years, index + 1, 1)


def _months_between(start: dt.date, end: dt.date) -> int:
    return max(1, 12 * (end.year - start.year) + end.month - start.month)
