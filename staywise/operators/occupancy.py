"""Rooms in use: occupancy and revenue by month, and properties booked beyond their rooms.

Every accepted booking row takes one room on its nights: the date of check_in
and the dates after it, one for each whole night. Counts are aggregated per
property and date (or month) before anything is joined, so a property with very
many bookings is no bottleneck and repeated property rows multiply nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.sources.storage import pin

SPANS_PER_TASK = 250_000


def room_counts(properties: DataFrame) -> DataFrame:
    """The largest room count that the property sheet states for each property."""
    return properties.groupBy("property_id").agg(F.max("room_count").alias("room_count"))


def monthly_occupancy_revenue(stays: DataFrame, properties: DataFrame) -> DataFrame:
    """Nights, occupancy, average daily rate and revenue per available room, by property and month.

    ``stays`` has property_id, check_in, num_nights and revenue_zar. Every night
    earns an equal share of its stay's revenue; a stay without a night counts
    its revenue on the day of check_in.
    """
    first = F.to_date("check_in")
    last = F.date_add(first, F.greatest(F.col("num_nights") - 1, F.lit(0)).cast("int"))
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    spread = stays.select(
        "property_id", "num_nights", "revenue_zar", first.alias("first"), last.alias("last"), F.explode(months).alias("month")
    )
    nights = F.when(F.col("num_nights") > 0, F.date_diff(
        F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1).otherwise(0)
    share = F.when(F.col("num_nights") > 0, F.col("revenue_zar") * F.col("nights") / F.col("num_nights")).otherwise(
        F.col("revenue_zar"))
    sold = spread.withColumn("nights", nights.cast("long")).groupBy("property_id", "month").agg(
        F.sum("nights").alias("nights_sold"), F.sum(share).alias("room_revenue_zar"))
    available = F.when(F.col("room_count") > 0, F.col("room_count") * F.day(F.last_day("month")))
    return sold.join(room_counts(properties), "property_id", "left").withColumn(
        "room_nights_available", available
    ).select(
        "property_id", "month", "nights_sold", "room_revenue_zar", "room_nights_available",
        (F.col("nights_sold") / F.col("room_nights_available")).alias("occupancy"),
        F.when(F.col("nights_sold") > 0, F.col("room_revenue_zar") / F.col("nights_sold")).alias("avg_daily_rate_zar"),
        (F.col("room_revenue_zar") / F.col("room_nights_available")).alias("revpar_zar"),
    )


def overbooking_check(stays: DataFrame, properties: DataFrame) -> DataFrame:
    """Most rooms in use on one date, the first such date, and dates beyond the room count, by property.

    ``stays`` has property_id, check_in and num_nights. Properties within their
    capacity are listed too; nights_over is null where no room count is known.
    """
    spans = pin(
        stays.where("num_nights > 0").groupBy("property_id", F.to_date("check_in").alias("first"), "num_nights")
        .agg(F.count(F.lit(1)).alias("rooms"))
        .withColumn("last", F.date_add("first", F.col("num_nights").cast("int") - 1)).drop("num_nights")
    )
    # A task counts the nights of so many stays at most, however many there are in all.
    parts = max(stays.sparkSession.sparkContext.defaultParallelism, -(-spans.count() // SPANS_PER_TASK))
    months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))
    dates = F.sequence(F.greatest("first", "month"), F.least("last", F.last_day("month")))
    in_use = (
        spans.join(room_counts(properties), "property_id", "left").withColumn("month", F.explode(months))
        .repartition(parts, "property_id", "room_count", "month")
        .select("property_id", "room_count", "month", "rooms", F.explode(dates).alias("date"))
        .groupBy("property_id", "room_count", "month", "date").agg(F.sum("rooms").alias("rooms"))
    )
    over = F.when(F.col("room_count").isNotNull(), F.count_if(F.col("rooms") > F.col("room_count")))
    return in_use.groupBy("property_id", "room_count").agg(
        F.max("rooms").alias("peak_rooms"),
        F.max_by(F.col("date"), F.struct("rooms", -F.unix_date("date"))).alias("peak_date"),
        over.alias("nights_over"),
    )
