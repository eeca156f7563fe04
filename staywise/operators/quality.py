"""Quality profiling of a load: stage counts, reason counts, summary, audits,
declarative column tests and pass/fail gates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise import config
from staywise.operators.validation import REASON
from staywise.sources.sheets import ORDER


def _one_row_counts(df: DataFrame, named: dict[str, Column], key: str, value: str) -> DataFrame:
    """One aggregate pass producing several counts, unpivoted to (key, value) rows."""
    wide = df.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in named.items()])
    return wide.unpivot([], list(named), key, value)


def distinct_property_ids(clean_properties: DataFrame) -> DataFrame:
    """Distinct non-null cleaned property ids."""
    return clean_properties.select("property_id").where(F.col("property_id").isNotNull()).distinct()


def distinct_currencies(accepted: DataFrame) -> DataFrame:
    """Distinct currencies of accepted rows, ascending."""
    return accepted.select("currency").distinct().orderBy("currency")


def unknown_channel_count(flagged: DataFrame) -> DataFrame:
    """Accepted rows whose cleaned channel is null (relabelled 'Unknown' later)."""
    return flagged.agg(
        F.count_if(F.col(REASON).isNull() & F.col("booking_channel").isNull())
        .cast("long").alias("unknown_channel_rows")
    )


def reason_counts(flagged: DataFrame) -> DataFrame:
    """Quarantined rows per winning reason with their 1-based position.

    Sorted by count descending; ties go to the reason whose first quarantined
    row comes first in extract order.
    """
    per_reason = (
        flagged.where(F.col(REASON).isNotNull())
        .groupBy(REASON)
        .agg(F.count(F.lit(1)).alias("row_count"), F.min(ORDER).alias("first_row"))
    )
    return _ranked_reasons(per_reason)


def _ranked_reasons(outcomes: DataFrame) -> DataFrame:
    # At most one row per distinct reason text, so an unpartitioned window is cheap.
    position = F.row_number().over(Window.orderBy(F.desc("row_count"), F.asc("first_row")))
    return outcomes.where(F.col(REASON).isNotNull()).select(
        F.col(REASON).alias("issue"), F.col("row_count").alias("count"), position.cast("long").alias("position"))


def property_multiplicity(clean_properties: DataFrame) -> DataFrame:
    """Rows per cleaned property id: how many modelled rows each booking of it becomes."""
    return (
        clean_properties.where(F.col("property_id").isNotNull())
        .groupBy(F.col("property_id").alias("_mult_id"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )


def outcome_counts(flagged: DataFrame, clean_properties: DataFrame) -> DataFrame:
    """Per rejection reason (null: accepted), its rows, their modelled rows and the first in extract order.

    The bookings are read once and shuffle only counts. The modelled rows are
    counted without making them: accepted rows of a property weigh as much as
    the property has rows in its sheet.
    """
    accepted = F.col(REASON).isNull()
    counted = flagged.groupBy(REASON, F.when(accepted, F.col("property_id")).alias("_booked_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(ORDER).alias("_first"))
    weighted = counted.join(property_multiplicity(clean_properties), F.col("_booked_id") == F.col("_mult_id"), "left")
    modelled = F.when(accepted, F.col("_n") * F.coalesce("_copies", F.lit(1))).otherwise(0)
    return weighted.groupBy(REASON).agg(
        F.sum("_n").alias("row_count"), F.sum(modelled).alias("modelled_rows"), F.min("_first").alias("first_row"))


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def dq_summary(outcomes: DataFrame) -> DataFrame:
    """Raw, kept and quarantined totals, then quarantined rows per reason, in order.

    ``outcomes`` comes from ``outcome_counts``. Kept counts the modelled rows,
    after the property join.
    """
    totals = outcomes.agg(
        _total(F.col("row_count")).alias("raw"), _total(F.col("modelled_rows")).alias("kept"),
        _total(F.when(F.col(REASON).isNotNull(), F.col("row_count"))).alias("quarantined"))
    entries = [
        F.struct(F.lit(issue).alias("issue"), F.col(name).alias("count"), F.lit(resolution).alias("resolution"),
                 F.lit(position).cast("long").alias("_pos"))
        for position, (name, (issue, resolution)) in enumerate(
            {"raw": config.SUMMARY_RAW, "kept": config.SUMMARY_KEPT, "quarantined": config.SUMMARY_QUARANTINED}.items(), 1)
    ]
    reasons = _ranked_reasons(outcomes).select(
        "issue", "count", F.lit(config.RESOLUTION_QUARANTINED).alias("resolution"), (F.col("position") + 3).alias("_pos"))
    return totals.select(F.inline(F.array(*entries))).unionByName(reasons).orderBy("_pos").drop("_pos")


def stage_row_counts(raw: dict[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    """Rows per stage: each raw input, both sides of the split, and each output.

    ``outcomes`` comes from ``outcome_counts``; the summary has three totals
    and a row per reason.
    """
    rejected = F.col(REASON).isNotNull()
    stages = outcomes.agg(
        _total(F.when(~rejected, F.col("row_count"))).alias("accepted"),
        _total(F.when(rejected, F.col("row_count"))).alias("quarantined"),
        _total(F.col("modelled_rows")).alias("modelled"),
        (F.count_if(rejected) + 3).alias("dq_summary"),
    )
    counts = stages.unpivot([], stages.columns, "stage", "row_count")
    for name, df in raw.items():
        counts = counts.unionByName(df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("row_count")))
    return counts


# ---------------------------------------------------------------- audit checks

def _row_checks(max_guests: int) -> dict[str, Column]:
    check_in, check_out = F.col("check_in"), F.col("check_out")
    revenue, guests, currency = F.col("revenue"), F.col("num_guests"), F.col("currency")
    return {
        config.AUDIT_DATE_ORDER: F.count_if(check_in >= check_out),
        config.AUDIT_REVENUE: F.count_if(revenue.isNull() | (revenue <= 0)),
        config.AUDIT_GUESTS_NULL: F.count_if(guests.isNull()),
        config.audit_guests_max_name(max_guests): F.count_if(guests > max_guests),
        config.AUDIT_CURRENCY: F.count_if(
            currency.isNull() | ~currency.isin(*config.KNOWN_CURRENCIES)
        ),
    }


def _single(name: str, count: Column, df: DataFrame) -> DataFrame:
    return df.agg(F.lit(name).alias("check_name"),
                  F.coalesce(count, F.lit(0)).cast("long").alias("issue_count"))


def audit_duplicate_ids(bookings: DataFrame) -> DataFrame:
    """Number of booking ids (null ids as one group) found on more than one row."""
    repeated = bookings.groupBy("booking_id").agg(F.count(F.lit(1)).alias("n"))
    return _single(config.AUDIT_DUPLICATES, F.count_if(F.col("n") > 1), repeated)


def audit_orphans(bookings: DataFrame, property_ids: DataFrame) -> DataFrame:
    """Rows whose property id is null or matches none of ``property_ids``.

    Bookings are counted per property first, so a property with very many of
    them is one row in the join.
    """
    booked = bookings.groupBy("property_id").agg(F.count(F.lit(1)).alias("_n"))
    return _single(config.AUDIT_ORPHANS, F.sum("_n"), booked.join(property_ids, "property_id", "left_anti"))


def audit_row_check(bookings: DataFrame, name: str, max_guests: int = config.MAX_GUESTS) -> DataFrame:
    """One of the row-level audit checks by its check name."""
    return _single(name, _row_checks(max_guests)[name], bookings)


def audit_report(bookings: DataFrame, property_ids: DataFrame,
                 max_guests: int = config.MAX_GUESTS) -> DataFrame:
    """All seven audit checks, one row each, largest count first.

    The five row checks share one scan as a single conditional aggregate.
    """
    row_checks = _one_row_counts(bookings, _row_checks(max_guests), "check_name", "issue_count")
    report = (
        audit_duplicate_ids(bookings)
        .unionByName(row_checks)
        .unionByName(audit_orphans(bookings, property_ids))
    )
    return report.orderBy(F.desc("issue_count"), "check_name")


# ------------------------------------------------------- declarative dq tests

def dq_tests_generic(modelled: DataFrame, property_ids: DataFrame,
                     not_null=("booking_id", "property_id", "check_in", "check_out", "revenue_zar"),
                     unique=("booking_id",),
                     accepted_values=None) -> DataFrame:
    """Not-null, unique, accepted-value and relationship tests with failing-row counts."""
    if accepted_values is None:
        accepted_values = {
            "booking_channel": config.KNOWN_CHANNELS,
            "currency": config.KNOWN_CURRENCIES,
        }
    checks: dict[str, Column] = {f"not_null:{c}": F.count_if(F.col(c).isNull()) for c in not_null}
    for c, values in accepted_values.items():
        checks[f"accepted_values:{c}"] = F.count_if(F.col(c).isNull() | ~F.col(c).isin(*values))
    tests = _one_row_counts(modelled, checks, "test", "failures")
    for c in unique:
        repeated = (
            modelled.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.lit(f"unique:{c}").alias("test"),
                 F.count_if(F.col("n") > 1).cast("long").alias("failures"))
        )
        tests = tests.unionByName(repeated)
    orphans = (
        modelled.select("property_id").join(property_ids, "property_id", "left_anti")
        .agg(F.lit("relationships:property_id").alias("test"),
             F.count(F.lit(1)).cast("long").alias("failures"))
    )
    tests = tests.unionByName(orphans)
    return tests.withColumn("passed", F.col("failures") == 0)


# ------------------------------------------------------------------ gates

class GateFailed(RuntimeError):
    """Raised when a load's quality gates block publishing."""


def quality_gates(flagged: DataFrame, stage_counts: DataFrame, audit: DataFrame,
                  max_quarantine_rate: float = 0.05,
                  row_count_bounds: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """One row per gate: (gate, value, limit, passed).

    quarantine_rate passes at or below ``max_quarantine_rate``; each bounded
    stage passes within its inclusive bounds; each audit check passes at 0.
    """
    rate = flagged.agg(
        F.lit("quarantine_rate").alias("gate"),
        F.try_divide(F.count_if(F.col(REASON).isNotNull()), F.count(F.lit(1))).cast("double").alias("value"),
        F.lit(float(max_quarantine_rate)).alias("limit"),
    ).withColumn("passed", F.coalesce(F.col("value") <= F.col("limit"), F.lit(True)))
    gates = rate
    if row_count_bounds:
        spark = flagged.sparkSession
        bounds = spark.createDataFrame(
            [(k, float(lo), float(hi)) for k, (lo, hi) in row_count_bounds.items()],
            "stage string, lo double, hi double",
        )
        bounded = stage_counts.join(F.broadcast(bounds), "stage").select(
            F.concat(F.lit("row_count:"), F.col("stage")).alias("gate"),
            F.col("row_count").cast("double").alias("value"),
            F.col("hi").alias("limit"),
            F.col("row_count").between(F.col("lo"), F.col("hi")).alias("passed"),
        )
        gates = gates.unionByName(bounded)
    audits = audit.select(
        F.concat(F.lit("audit:"), F.col("check_name")).alias("gate"),
        F.col("issue_count").cast("double").alias("value"),
        F.lit(0.0).alias("limit"),
        (F.col("issue_count") == 0).alias("passed"),
    )
    return gates.unionByName(audits)


def enforce_gates(gates: DataFrame) -> None:
    """Raise GateFailed when any gate failed; the gate table is a handful of rows."""
    failed = [r["gate"] for r in gates.where(~F.col("passed")).select("gate").collect()]
    if failed:
        raise GateFailed("publishing blocked by failed gates: " + ", ".join(sorted(failed)))
