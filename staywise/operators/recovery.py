"""Repairs of quarantined bookings, validated again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.dates import whole_days_between
from staywise.operators.analysis import with_swap
from staywise.operators.validation import REASON, Rule, apply_rules

RECOVERY_COLUMNS = ("source_file", "sheet_row", "booking_id", "repair", "first_reason", "remaining_reason",
                    "check_in", "check_out", "num_nights", "revenue")


def repaired_bookings(flagged: DataFrame, rules: list[Rule]) -> DataFrame:
    """Quarantined rows of ``flagged`` that can be repaired, with the repair applied and their new reason.

    A row whose nights agree with its price once day and month of a date are
    swapped gets the swapped dates; one without revenue gets its rate times its
    nights. ``repair`` tells which, ``first_reason`` the reason before. The
    duplicate and property flags stay those of the whole load: they don't depend
    on what is repaired, so a duplicate remains one.
    """
    rejected = flagged.where(F.col(REASON).isNotNull()).withColumnRenamed(REASON, "first_reason")
    kept = [c for c in rejected.columns if not c.startswith("_hit_")]
    billable = F.when(F.col("revenue").isNull() & (F.col("room_rate") > 0) & (F.col("num_nights") > 0), F.lit("revenue"))
    chosen = with_swap(rejected, *kept).withColumn("repair", F.coalesce("swapped", billable)).where("repair IS NOT NULL")

    def moved(date: str, days: str):
        swap = F.col("repair").isin(date, "both")
        return F.when(swap, F.col(date) + F.make_dt_interval(days=F.col(days))).otherwise(F.col(date))

    repaired = chosen.withColumns({
        "check_in": moved("check_in", "_in_shift"), "check_out": moved("check_out", "_out_shift"),
        "revenue": F.when(F.col("repair") == "revenue", F.col("room_rate") * F.col("num_nights")).otherwise(F.col("revenue")),
    }).withColumn("num_nights", whole_days_between(F.col("check_in"), F.col("check_out")))
    return apply_rules(repaired.drop("billed_nights", "swapped", "_in_shift", "_out_shift"), rules)


def recovery_report(repaired: DataFrame) -> DataFrame:
    """What was repaired in each row, and the reason that remains (null: it can return)."""
    return repaired.withColumnRenamed(REASON, "remaining_reason").select(*RECOVERY_COLUMNS)
