"""Operational analyses of a load: delivery quality, data defects and
statistics that help tune the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.dates import whole_days_between
from staywise.functions.money import CENTS, exact_cents_sum, is_large
from staywise.operators.enrich import with_fx_rate, with_revenue_zar
from staywise.operators.quality import property_multiplicity
from staywise.operators.validation import REASON
from staywise.sources.sheets import ORDER, extract_order
from staywise.sources.storage import pin


def quarantine_rate_by_file(flagged: DataFrame) -> DataFrame:
    """Per landed workbook: rows, quarantined rows and their share."""
    return flagged.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col(REASON).isNotNull()).alias("quarantined_rows"),
    ).withColumn("quarantine_rate", (F.col("quarantined_rows") / F.col("raw_rows")).cast("double"))


def quarantine_trend_by_month(flagged: DataFrame) -> DataFrame:
    """Quarantined rows per landing month and reason."""
    month = F.trunc(F.col("landed_at").cast("date"), "month")
    return (
        flagged.where(F.col(REASON).isNotNull())
        .groupBy(month.alias("landing_month"), F.col(REASON).alias("rejection_reason"))
        .agg(F.count(F.lit(1)).alias("quarantined_rows"))
    )


def late_landing_rows(cleaned: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Rows that landed more than ``max_lag_days`` whole days after the booking was made."""
    lag = whole_days_between(F.col("created_at"), F.col("landed_at"))
    return (
        cleaned.withColumn("lag_days", lag)
        .where(F.col("created_at").isNotNull() & (F.col("lag_days") > max_lag_days))
        .select("source_file", "sheet_row", "booking_id", "created_at", "landed_at", "lag_days")
    )


def _swap_shift_days(ts: Column) -> Column:
    """Days that swapping day and month moves ``ts`` by; null when it cannot be swapped.

    A date can be swapped when its day is at most 12 and differs from its
    month; the swapped date keeps the year and the time of day.
    """
    day, month = F.dayofmonth(ts), F.month(ts)
    swapped = F.make_date(F.year(ts), day, month)
    return F.when((day <= 12) & (day != month), F.datediff(swapped, ts.cast("date")))


def with_swap(cleaned: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns with num_nights, billed_nights and the dates to swap (null: none).

    billed_nights is revenue over room rate where that is a whole number.
    Where the nights disagree with it, check_in alone is tried, then check_out
    alone, then both; ``swapped`` names the first swap that makes them agree. A
    swap moves a date by whole days (``_in_shift``, ``_out_shift``) and keeps its
    time, so the swapped stay length is the stay length plus the shift of
    check_out minus the shift of check_in.
    """
    ci, co = F.col("check_in"), F.col("check_out")
    dates = cleaned.select(*kept, ci.alias("_in"), co.alias("_out"),
                           F.try_divide(F.col("revenue"), F.col("room_rate")).alias("_ratio"),
                           F.col("room_rate").alias("_rate"))
    ci, co, ratio = F.col("_in"), F.col("_out"), F.col("_ratio")
    measured = dates.select(
        *kept,
        whole_days_between(ci, co).alias("num_nights"),
        F.when((F.col("_rate") > 0) & (ratio == F.floor(ratio)) & (ratio >= 1) & (ratio < 1e15),
               ratio.cast("long")).alias("billed_nights"),
        _swap_shift_days(ci).alias("_in_shift"),
        _swap_shift_days(co).alias("_out_shift"),
    )
    nights, b = F.col("num_nights"), F.col("billed_nights")
    swapped = (
        F.when(nights == b, F.lit(None))
        .when(nights - F.col("_in_shift") == b, F.lit("check_in"))
        .when(nights + F.col("_out_shift") == b, F.lit("check_out"))
        .when(nights + F.col("_out_shift") - F.col("_in_shift") == b, F.lit("both"))
    )
    return measured.withColumn("swapped", swapped)


def day_month_swap_candidates(cleaned: DataFrame) -> DataFrame:
    """Rows whose nights disagree with revenue / rate but agree after a day-month swap. Nothing is repaired.

    The matching rows are kept by exploding a one-element array filtered by
    the condition, rather than by a filter: a filter would be pushed below
    the projections and repeat the date parsing inside its condition.
    """
    key = ("source_file", "sheet_row", "booking_id")
    row = F.struct(*key, "num_nights", "billed_nights", "swapped")
    found = F.filter(F.array(row), lambda r: r["swapped"].isNotNull())
    return with_swap(cleaned, *key).select(F.inline(found))


VERSION_COLUMNS = ("property_id", "check_in", "check_out", "num_guests", "room_rate", "currency",
                   "revenue", "booking_channel", "created_at")


def duplicate_conflicts(cleaned: DataFrame, content=VERSION_COLUMNS) -> DataFrame:
    """Per repeated non-null booking id: rows, distinct content versions and whether amended.

    Two grouped aggregations (id and content, then id), both pre-aggregated on
    the map side, so a hot id never gathers its rows in one task.
    """
    versions = (
        cleaned.where(F.col("booking_id").isNotNull())
        .groupBy("booking_id", *content)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        versions.groupBy("booking_id")
        .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
        .withColumn("amended", F.col("n_versions") > 1)
    )


SAME_STAY = ("property_id", "check_in", "check_out", "num_guests", "currency", "revenue")


def double_entered_bookings(accepted: DataFrame, clean_fx: DataFrame) -> DataFrame:
    """Accepted bookings with different ids that describe the same stay, and the revenue counted too often.

    One row per group of at least two, named by its first booking in extract
    order. The bookings of a group earn the same, so the excess is one of them
    times all but the first. Only groups are joined with the rates.
    """
    groups = (
        accepted.where(F.col("booking_id").isNotNull())
        .groupBy(*SAME_STAY)
        .agg(F.min_by("booking_id", ORDER).alias("first_booking_id"), F.count(F.lit(1)).alias("n_bookings"))
        .where("n_bookings > 1")
    )
    zar, surplus = F.col("revenue_zar"), F.col("n_bookings") - 1
    excess = F.when(is_large(zar), zar * surplus).otherwise((zar.cast(CENTS) * surplus).cast("double"))
    return with_revenue_zar(with_fx_rate(groups, clean_fx)).select(
        "first_booking_id", *SAME_STAY, "n_bookings", excess.alias("excess_revenue_zar"))


# DuckDB: double entries from CTEs vb (validated rows) with revenue_zar.
DOUBLE_ENTERED_SQL = """
SELECT list(booking_id ORDER BY landed_at, source_file, sheet_row)[1] AS first_booking_id,
  property_id, check_in, check_out, num_guests, currency, revenue, count(*) AS n_bookings,
  CAST(sum(CAST(revenue_zar AS DECIMAL(38, 2))) - any_value(CAST(revenue_zar AS DECIMAL(38, 2))) AS DOUBLE)
    AS excess_revenue_zar
FROM vbz WHERE rejection_reason IS NULL AND booking_id IS NOT NULL
GROUP BY property_id, check_in, check_out, num_guests, currency, revenue HAVING count(*) > 1
"""


def property_quality_scorecard(flagged_with_zar: DataFrame) -> DataFrame:
    """Per booking property id: raw, accepted and quarantined rows, accepted revenue, listed."""
    accepted = F.col(REASON).isNull()
    return flagged_with_zar.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(accepted).alias("accepted_rows"),
        F.count_if(~accepted).alias("quarantined_rows"),
        exact_cents_sum(F.when(accepted, F.col("revenue_zar"))).alias("total_revenue_zar"),
        F.max("_listed").alias("listed"),
    )


def approx_distinct_bookings_by_month(modelled: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct booking ids per check-in month (HyperLogLog++) and exact row counts."""
    month = F.trunc(F.col("check_in").cast("date"), "month").alias("check_in_month")
    return modelled.groupBy(month).agg(
        F.approx_count_distinct("booking_id", relative_error).cast("double").alias("estimated_bookings"),
        F.count(F.lit(1)).alias("modelled_rows"),
    )


def approx_stay_quantiles_by_channel(modelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile nights per channel from mergeable quantile sketches."""
    q = F.percentile_approx("num_nights", [0.5, 0.9], accuracy)
    return modelled.groupBy("booking_channel").agg(
        F.count(F.lit(1)).alias("num_rows"), q.alias("_q")
    ).select(
        "booking_channel", "num_rows",
        F.col("_q")[0].cast("double").alias("median_nights"),
        F.col("_q")[1].cast("double").alias("p90_nights"),
    )


def property_limit_suggestions(accepted: DataFrame, min_rows: int = 50,
                               quantile: float = 0.99, accuracy: int = 10000) -> DataFrame:
    """Per property with enough accepted rows, the 99th percentile of nights and guests."""
    nights = whole_days_between(F.col("check_in"), F.col("check_out"))
    return (
        accepted.withColumn("_nights", nights)
        .groupBy("property_id")
        .agg(
            F.count(F.lit(1)).alias("accepted_rows"),
            F.percentile_approx("_nights", quantile, accuracy).cast("double")
            .alias("suggested_max_nights"),
            F.percentile_approx("num_guests", quantile, accuracy).cast("double")
            .alias("suggested_max_guests"),
        )
        .where(F.col("accepted_rows") >= min_rows)
    )


ANOMALY_FEATURES = ("nightly_price_zar", "num_nights", "num_guests")
# Smallest meaningful difference per feature: one cent, one night, one guest.
ANOMALY_UNITS = {"nightly_price_zar": 0.01, "num_nights": 1.0, "num_guests": 1.0}


def booking_anomaly_scores(accepted_with_zar: DataFrame, min_group_rows: int = 20,
                           accuracy: int = 10000) -> DataFrame:
    """Robust anomaly scores of accepted bookings against their property and channel.

    For each (property_id, booking_channel) the typical nightly ZAR price,
    stay length and party size are learnt as medians with the median absolute
    deviation (MAD) as spread. Each booking gets a robust z-score per feature,
    |x - median| / (1.4826 * MAD), and its anomaly score is the largest of
    them (a feature that is undefined, such as the nightly price of a
    zero-night stay, is skipped). The spread is at least 5% of the median and
    one unit of the feature, so a group whose values are nearly all equal
    still scores ordinary variation low and a real outlier high. Groups with fewer than ``min_group_rows`` rows are scored against
    the statistics of all accepted bookings instead. Medians and MADs come
    from mergeable quantile sketches, so a hot property is pre-aggregated on
    the map side.
    """
    rows = accepted_with_zar.withColumns(
        {
            "num_nights": whole_days_between(F.col("check_in"), F.col("check_out")),
        }
    ).withColumn(
        "nightly_price_zar",
        F.when(F.col("num_nights") > 0, F.col("revenue_zar") / F.col("num_nights")),
    )
    # Five passes follow, so the bookings are validated once and stored with the columns these need.
    group = ["property_id", "booking_channel"]
    rows = pin(rows.select("source_file", "sheet_row", "booking_id", *group, *ANOMALY_FEATURES))

    def medians(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias(f"{prefix}n")]
        aggs += [F.percentile_approx(f, 0.5, accuracy).cast("double").alias(f"{prefix}med_{f}")
                 for f in ANOMALY_FEATURES]
        return df.groupBy(*keys).agg(*aggs)

    def spreads(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.percentile_approx(F.abs(F.col(f) - F.col(f"{prefix}med_{f}")), 0.5, accuracy)
              .cast("double").alias(f"{prefix}mad_{f}") for f in ANOMALY_FEATURES]
        )

    # The few statistics of each group are complete before they meet the bookings again.
    typical = pin(medians(rows, group, "g_"))
    stats = typical.join(spreads(rows.join(typical, group), group, "g_"), group)
    # The statistics over all bookings are one row, joined on a constant key.
    one = F.lit(0).alias("_all")
    every = rows.select("*", one)
    overall = pin(medians(every, ["_all"], "a_"))
    overall = overall.join(spreads(every.join(F.broadcast(overall), "_all"), ["_all"], "a_"), "_all")
    with_all = every.join(pin(stats), group, "left").join(F.broadcast(pin(overall)), "_all")

    use_group = F.col("g_n") >= min_group_rows
    out = with_all.withColumn("stats_level", F.when(use_group, F.lit("property_channel"))
                              .otherwise(F.lit("all_bookings")))
    scores = []
    for f in ANOMALY_FEATURES:
        med = F.when(use_group, F.col(f"g_med_{f}")).otherwise(F.col(f"a_med_{f}"))
        mad = F.when(use_group, F.col(f"g_mad_{f}")).otherwise(F.col(f"a_mad_{f}"))
        # 1.4826 * MAD estimates the standard deviation of normal data.
        spread = F.greatest(mad * 1.4826, F.abs(med) * 0.05, F.lit(ANOMALY_UNITS[f]))
        z = F.abs(F.col(f) - med) / spread
        name = f"{f}_z"
        out = out.withColumn(name, z)
        scores.append(F.col(name))
    out = out.withColumn("anomaly_score", F.greatest(*scores))
    return out.select(
        "source_file", "sheet_row", "booking_id", "property_id", "booking_channel",
        "nightly_price_zar", "num_nights", "num_guests",
        *[f"{f}_z" for f in ANOMALY_FEATURES], "anomaly_score", "stats_level",
    )


def load_reconciliation(flagged: DataFrame, clean_properties: DataFrame) -> DataFrame:
    """Per landed file: raw, accepted, quarantined and modelled rows, and whether they balance.

    modelled_rows counts the rows the property join produces (an accepted
    booking whose property is listed twice becomes two rows) without
    performing the join: each accepted row is weighted by its property's
    number of sheet rows. balanced means raw = accepted + quarantined.
    """
    weighted = flagged.join(property_multiplicity(clean_properties),
                            F.col("property_id") == F.col("_mult_id"), "left")
    accepted = F.col(REASON).isNull()
    return (
        weighted.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(accepted).alias("accepted_rows"),
            F.count_if(~accepted).alias("quarantined_rows"),
            F.sum(F.when(accepted, F.coalesce(F.col("_copies"), F.lit(1)))).cast("long")
            .alias("modelled_rows"),
        )
        .withColumn("modelled_rows", F.coalesce(F.col("modelled_rows"), F.lit(0)).cast("long"))
        .withColumn("extra_modelled_rows", F.col("modelled_rows") - F.col("accepted_rows"))
        .withColumn("balanced",
                    F.col("raw_rows") == F.col("accepted_rows") + F.col("quarantined_rows"))
    )


PROPERTY_ATTRIBUTES = ("property_name", "country", "region", "room_count")


def property_sheet_conflicts(clean_properties: DataFrame, flagged: DataFrame) -> DataFrame:
    """Property ids listed more than once, whether the copies differ, and what they cost.

    For each repeated id: its sheet rows, the distinct attribute versions
    (nulls equal), whether they conflict, its accepted bookings and the extra
    modelled rows the repetition creates (bookings times copies minus one).
    """
    versions = (
        clean_properties.where(F.col("property_id").isNotNull())
        .groupBy("property_id", *PROPERTY_ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("property_id")
        .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )
    bookings = (
        flagged.where(F.col(REASON).isNull())
        .groupBy(F.col("property_id").alias("_booked_id"))
        .agg(F.count(F.lit(1)).alias("accepted_bookings"))
    )
    return (
        versions.join(bookings, F.col("property_id") == F.col("_booked_id"), "left")
        .select(
            "property_id", "n_rows", "n_versions",
            (F.col("n_versions") > 1).alias("conflicting"),
            F.coalesce(F.col("accepted_bookings"), F.lit(0)).cast("long").alias("accepted_bookings"),
        )
        .withColumn("extra_modelled_rows", F.col("accepted_bookings") * (F.col("n_rows") - 1))
    )


def duplicate_amendment_diff(cleaned: DataFrame, content=VERSION_COLUMNS) -> DataFrame:
    """For each repeated non-null booking id, the columns that differ between its
    first and its latest row in extract order (comma-separated, in column
    order; empty when the latest row is an unchanged re-send).

    First and latest rows come from min_by and max_by over the extract order,
    combined on the map side, so a hot id is reduced before the shuffle.
    """
    rows = cleaned if ORDER in cleaned.columns else cleaned.withColumn(ORDER, extract_order())
    payload = F.struct(*[F.col(c) for c in content])
    versions = (
        rows.where(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min_by(payload, F.col(ORDER)).alias("_first"),
            F.max_by(payload, F.col(ORDER)).alias("_latest"),
        )
        .where(F.col("n_rows") >= 2)
    )
    changed = F.concat_ws(",", *[
        F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_latest.{c}")), F.lit(c)) for c in content
    ])
    return versions.select("booking_id", "n_rows", changed.alias("changed_columns"),
                           (changed != "").alias("amended"))
