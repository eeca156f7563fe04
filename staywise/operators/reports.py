"""Business reports over modelled bookings.

Money is summed exactly in cents, so totals, ranks and top-k results do not
depend on how the rows are partitioned. Every sort has a deterministic
tie-break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.money import CENTS, exact_cents_sum, half_up_mean, is_large, with_large
from staywise.sources.sheets import with_dense_rank


def _totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        exact_cents_sum(F.col("revenue_zar")).alias("total_revenue_zar"),
        F.count("booking_id").alias("num_bookings"),
    )


def top_properties(modelled: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (name, country) groups with the highest ZAR revenue (a top-k, not a full sort)."""
    return (
        _totals(modelled, ["property_name", "country"])
        .orderBy(F.desc_nulls_last("total_revenue_zar"), F.asc_nulls_last("property_name"),
                 F.asc_nulls_last("country"))
        .limit(n)
    )


def monthly_revenue(modelled: DataFrame, year: int = 2025) -> DataFrame:
    """Revenue and bookings per check-in month of ``year``, ascending.

    The year is a half-open range on check_in, which the Parquet reader can
    use to skip row groups, rather than a function of the column.
    """
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    in_year = modelled.where((F.col("check_in") >= start) & (F.col("check_in") < end))
    month = F.trunc(F.col("check_in").cast("date"), "month").alias("check_in_month")
    return _totals(in_year.withColumn("check_in_month", month), ["check_in_month"]).orderBy(
        "check_in_month"
    )


def channel_stats(modelled: DataFrame) -> DataFrame:
    """Bookings, mean nights (1 place) and mean ZAR revenue (2 places) per channel.

    Means are exact: sums are integers or exact cents and the half-up rounding
    is done in integer arithmetic.
    """
    stats = modelled.groupBy("booking_channel").agg(
        F.count("booking_id").alias("num_bookings"),
        F.sum("num_nights").alias("_nights"),
        F.count("num_nights").alias("_n_nights"),
        F.sum(F.when(~is_large(F.col("revenue_zar")), F.col("revenue_zar").cast(CENTS))).alias("_revenue"),
        F.sum(F.when(is_large(F.col("revenue_zar")), F.col("revenue_zar"))).alias("_large"),
        F.count("revenue_zar").alias("_n_revenue"),
    )
    exact_mean = half_up_mean(F.col("_revenue"), F.col("_n_revenue"), 2)
    large_mean = with_large(F.col("_revenue").cast("double"), F.col("_large")) / F.nullif("_n_revenue", F.lit(0))
    return stats.select(
        "booking_channel",
        "num_bookings",
        half_up_mean(F.col("_nights"), F.col("_n_nights"), 1).alias("avg_nights"),
        F.when(F.col("_large").isNull(), exact_mean).otherwise(large_mean).alias("avg_revenue_zar"),
    ).orderBy(F.desc("num_bookings"), F.asc_nulls_last("booking_channel"))


def property_rank_in_country(modelled: DataFrame) -> DataFrame:
    """Rank each property by ZAR revenue within its country (ties share, gaps follow).

    rank = 1 + number of properties in the same country with a strictly
    higher total. It is computed from a global sort rather than a window
    partitioned by country, so one country holding most properties is still
    spread over many tasks: each property gets its global position in
    (country, total desc) order, and its rank is the position of the first
    property with the same country and total minus the country's first
    position, plus one.
    """
    totals = _totals(modelled, ["property_id", "property_name", "country"])
    ordered = with_dense_rank(
        totals,
        [F.asc_nulls_last("country"), F.desc_nulls_last("total_revenue_zar"),
         F.asc_nulls_last("property_id"), F.asc_nulls_last("property_name")],
        "_pos",
    )
    country_start = ordered.groupBy(F.col("country").alias("_c")).agg(F.min("_pos").alias("_c_start"))
    tie_start = ordered.groupBy(
        F.col("country").alias("_t"), F.col("total_revenue_zar").alias("_v")
    ).agg(F.min("_pos").alias("_t_start"))
    ranked = (
        ordered.join(country_start, F.col("country").eqNullSafe(F.col("_c")))
        .join(tie_start, F.col("country").eqNullSafe(F.col("_t"))
              & F.col("total_revenue_zar").eqNullSafe(F.col("_v")))
        .withColumn("revenue_rank_in_country",
                    (F.col("_t_start") - F.col("_c_start") + 1).cast("long"))
    )
    return ranked.select(
        "country", "property_name", "total_revenue_zar", "num_bookings", "revenue_rank_in_country"
    ).orderBy(F.asc_nulls_last("country"), "revenue_rank_in_country",
              F.asc_nulls_last("property_name"))
