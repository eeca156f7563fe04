"""Ready-to-run jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding booking_rows,
property_sheet, fx_sheet and stay_limits (Parquet), and returns a DataFrame.
Jobs that write outputs put them in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise import config
from staywise.operators import (
    analysis, cleaning, enrich, fx, occupancy, pace, quality, recovery, reports, upsert, validation, version_history,
)
from staywise.plans import batch, current_state, layout, report_run
from staywise.plans import version_history as stored_history
from staywise.sources import csv_files
from staywise.sources.sheets import read_landed_tables
from staywise.sources.sheets import scan_booking_extract as _scan_extract
from staywise.sources.storage import new_run_folder, pin
from staywise.sources.workbooks import read_landed_workbooks
from staywise.operators.cleaning import TRIM_NULLS_SQL, sql_parse_mixed_timestamp
from staywise.operators.enrich import MODELLED_CTES_SQL
from staywise.operators.validation import NIGHTS_SQL, VALIDATED_CTES_SQL

_KEY = ("source_file", "sheet_row")


def _load(spark: SparkSession, tables_dir: str) -> batch.BookingLoad:
    return batch.plan_load(read_landed_tables(spark, tables_dir))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).cleaned


def _flags(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    """Rows one rule flags: key, cleaned booking_id and property_id.

    Only the rules on repeated ids and unlisted properties look beyond the row.
    """
    raw = read_landed_tables(spark, tables_dir)
    rows = cleaning.clean_bookings(raw.bookings)
    if rule == "duplicate_id":
        rows = validation.with_duplicate_flag(rows)
    if rule == "orphan_property":
        rows = validation.with_listed_flag(
            rows, pin(quality.distinct_property_ids(cleaning.clean_properties(raw.properties))))
    predicate = next(r.predicate for r in validation.booking_rules() if r.name == rule)
    return rows.where(predicate).select(*_KEY, "booking_id", "property_id")


# ------------------------------------------------------------------ sources

def scan_booking_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed booking rows as text, reader markers applied, with their extract position."""
    return _scan_extract(read_landed_tables(spark, tables_dir).bookings)


# ----------------------------------------------------------------- cleaning

def clean_trim_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_landed_tables(spark, tables_dir).bookings
    return cleaning.clean_trim_nulls(raw).select(*_KEY, *config.BUSINESS_COLUMNS)


def clean_mixed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir).select(*_KEY, *config.DATE_COLUMNS)


def clean_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir).select(*_KEY, *config.AMOUNT_COLUMNS)


def clean_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir).select(*_KEY, "currency")


def clean_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir).select(*_KEY, "booking_channel")


def clean_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir).select(*config.CLEAN_BOOKING_COLUMNS)


def clean_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).properties.select("property_id", "country")


def clean_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).properties.select("property_id", "room_count")


def clean_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).properties


def clean_fx_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).fx.select("sheet_row", "currency")


def clean_fx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).fx


# --------------------------------------------------------------- validation

def rule_duplicate_id(spark, tables_dir):
    return _flags(spark, tables_dir, "duplicate_id").drop("property_id")


def rule_check_in_null(spark, tables_dir):
    return _flags(spark, tables_dir, "check_in_null").drop("property_id")


def rule_check_out_null(spark, tables_dir):
    return _flags(spark, tables_dir, "check_out_null").drop("property_id")


def rule_date_order(spark, tables_dir):
    return _flags(spark, tables_dir, "date_order").drop("property_id")


def rule_max_nights(spark, tables_dir):
    return _flags(spark, tables_dir, "max_nights").drop("property_id")


def rule_revenue_null(spark, tables_dir):
    return _flags(spark, tables_dir, "revenue_null").drop("property_id")


def rule_revenue_nonpositive(spark, tables_dir):
    return _flags(spark, tables_dir, "revenue_nonpositive").drop("property_id")


def rule_guests_null(spark, tables_dir):
    return _flags(spark, tables_dir, "guests_null").drop("property_id")


def rule_max_guests(spark, tables_dir):
    return _flags(spark, tables_dir, "max_guests").drop("property_id")


def rule_unknown_currency(spark, tables_dir):
    return _flags(spark, tables_dir, "unknown_currency").drop("property_id")


def rule_orphan_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags(spark, tables_dir, "orphan_property")


def validate_first_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).flagged.select(*_KEY, validation.REASON)


def validate_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).quarantine


def validate_default_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).accepted.select(*_KEY, "booking_channel")


def validate_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return validation.rule_hits(load.flagged, load.rules())


def validate_with_property_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First reason per row with each property's own stay limits (defaults otherwise)."""
    raw = read_landed_tables(spark, tables_dir)
    load = batch.plan_load(raw)
    flagged = validation.validate(load.cleaned, load.property_ids, limits=raw.limits)
    return flagged.select(*_KEY, validation.REASON)


# ---------------------------------------------------------------- transform

def derive_num_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.with_num_nights(_cleaned(spark, tables_dir)).select(*_KEY, "num_nights")


def join_fx_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return enrich.with_fx_rate(load.cleaned, load.fx).select(*_KEY, "currency", "fx_rate_to_zar")


def derive_revenue_zar(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    converted = enrich.with_revenue_zar(enrich.with_fx_rate(load.cleaned, load.fx))
    return converted.select(*_KEY, "revenue", "fx_rate_to_zar", "revenue_zar")


def join_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    joined = enrich.with_property_attributes(load.cleaned, load.properties)
    return joined.select(*_KEY, "property_id", "property_name", "country", "region")


def transform_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).modelled


# ------------------------------------------------------------------ quality

def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).stage_row_counts


def distinct_property_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).property_ids


def distinct_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_currencies(_load(spark, tables_dir).accepted)


def unknown_channel_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_channel_count(_load(spark, tables_dir).flagged)


def reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reason_counts(_load(spark, tables_dir).flagged)


def dq_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).summary


def _audit(spark, tables_dir, name):
    return quality.audit_row_check(_cleaned(spark, tables_dir), name)


def audit_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_duplicate_ids(_cleaned(spark, tables_dir))


def audit_date_order(spark, tables_dir):
    return _audit(spark, tables_dir, config.AUDIT_DATE_ORDER)


def audit_revenue(spark, tables_dir):
    return _audit(spark, tables_dir, config.AUDIT_REVENUE)


def audit_guests_null(spark, tables_dir):
    return _audit(spark, tables_dir, config.AUDIT_GUESTS_NULL)


def audit_guests_max(spark, tables_dir):
    return _audit(spark, tables_dir, config.audit_guests_max_name(config.MAX_GUESTS))


def audit_currency(spark, tables_dir):
    return _audit(spark, tables_dir, config.AUDIT_CURRENCY)


def audit_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return quality.audit_orphans(load.cleaned, load.property_ids)


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return quality.audit_report(load.cleaned, load.property_ids)


def dq_tests_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return quality.dq_tests_generic(load.modelled, load.property_ids)


# ------------------------------------------------------------------ reports

def top_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_properties(_load(spark, tables_dir).modelled)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue(_load(spark, tables_dir).modelled, 2025)


def channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_stats(_load(spark, tables_dir).modelled)


def property_rank_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.property_rank_in_country(_load(spark, tables_dir).modelled)


# -------------------------------------------------------------- whole loads

def booking_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load, writing all three outputs; returns the modelled rows as written."""
    out_dir = new_run_folder(spark, "booking_batch_load")
    _, outputs = batch.run_batch_load(read_landed_tables(spark, tables_dir), out_dir)
    return csv_files.scan_modelled_csv(spark, outputs.modelled_folder, view=None)


def workbook_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole load from landed .xlsx workbooks; returns the modelled rows as written."""
    files = spark.read.parquet(f"{tables_dir.rstrip('/')}/workbook_files.parquet")
    _, outputs = batch.run_batch_load(read_landed_workbooks(files), new_run_folder(spark, "workbook_batch_load"))
    return csv_files.scan_modelled_csv(spark, outputs.modelled_folder, view=None)


def sink_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "sink_clean_csv")
    csv_files.write_modelled_csv(_load(spark, tables_dir).modelled, folder)
    return csv_files.scan_modelled_csv(spark, folder, view=None)


def sink_quarantine_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "sink_quarantine_csv")
    csv_files.write_quarantine_csv(_load(spark, tables_dir).quarantine, folder)
    return csv_files.read_quarantine_csv(spark, folder)


def sink_dq_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "sink_dq_summary_csv")
    csv_files.write_dq_summary_csv(_load(spark, tables_dir).summary, folder)
    return csv_files.read_dq_summary_csv(spark, folder)


def scan_modelled_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV folder written by the batch load as table 'bookings'."""
    out_dir = new_run_folder(spark, "scan_modelled_csv")
    _, outputs = batch.run_batch_load(read_landed_tables(spark, tables_dir), out_dir)
    return csv_files.scan_modelled_csv(spark, outputs.modelled_folder, view="bookings")


def load_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gates after a load: quarantine share and the audit checks; outputs publish only on a pass."""
    out_dir = new_run_folder(spark, "load_quality_gate")
    _, gates, _ = batch.run_gated_load(read_landed_tables(spark, tables_dir), out_dir)
    return gates


# ----------------------------------------------------------------- analyses

def quarantine_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.quarantine_rate_by_file(_load(spark, tables_dir).flagged)


def quarantine_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.quarantine_trend_by_month(_load(spark, tables_dir).flagged)


def late_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.late_landing_rows(_cleaned(spark, tables_dir), max_lag_days=30)


def day_month_swap_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.day_month_swap_candidates(_cleaned(spark, tables_dir))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.duplicate_conflicts(_cleaned(spark, tables_dir))


def duplicate_amendment_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.duplicate_amendment_diff(_cleaned(spark, tables_dir))


def booking_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking's versions over all landed files, stored as a table that later files can extend."""
    target = new_run_folder(spark, "version-history")
    stored_history.extend_history(_cleaned(spark, tables_dir), target)
    return stored_history.read_history(spark, target)


def double_entered_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return analysis.double_entered_bookings(load.accepted, load.fx)


def quarantine_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair quarantined bookings and tell which pass now; those are written apart, in the modelled layout."""
    load = _load(spark, tables_dir)
    rejected = pin(load.flagged.where(F.col(validation.REASON).isNotNull()))
    repaired = pin(recovery.repaired_bookings(rejected, load.rules()))
    recovered = enrich.transform_bookings(validation.accepted_rows(repaired), load.properties, load.fx)
    csv_files.write_modelled_csv(recovered, new_run_folder(spark, "recovered-bookings"))
    return recovery.recovery_report(repaired)


def booking_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each arrival month was booked 180, 90, 60, 30 and 0 days before it began."""
    load = _load(spark, tables_dir)
    return pace.booking_pace(enrich.with_revenue_zar(enrich.with_fx_rate(load.accepted, load.fx)))


def arrival_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per channel for the six arrival months from July 2025, as forecast at their start."""
    return pace.arrival_forecast(_load(spark, tables_dir).accepted, dt.date(2025, 7, 1))


def property_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    with_zar = enrich.with_revenue_zar(enrich.with_fx_rate(load.flagged, load.fx))
    return analysis.property_quality_scorecard(with_zar)


def approx_distinct_bookings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.approx_distinct_bookings_by_month(_load(spark, tables_dir).modelled)


def approx_stay_quantiles_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.approx_stay_quantiles_by_channel(_load(spark, tables_dir).modelled)


def property_limit_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.property_limit_suggestions(_load(spark, tables_dir).accepted, min_rows=50)


def booking_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    with_zar = enrich.with_revenue_zar(enrich.with_fx_rate(load.accepted, load.fx))
    return analysis.booking_anomaly_scores(with_zar)



def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return analysis.load_reconciliation(load.flagged, load.properties)


def property_sheet_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return analysis.property_sheet_conflicts(load.properties, load.flagged)


def monthly_occupancy_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    stays = enrich.with_revenue_zar(enrich.with_fx_rate(enrich.with_num_nights(load.accepted), load.fx))
    return occupancy.monthly_occupancy_revenue(stays, load.properties)


def overbooking_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return occupancy.overbooking_check(enrich.with_num_nights(load.accepted), load.properties)


# ----------------------------------------------------------------------- FX

def fx_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.fx_rate_intervals(_load(spark, tables_dir).fx)


def fx_rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return fx.fx_rate_gaps(load.fx, load.modelled)


def fx_rate_as_of_created(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return fx.with_fx_rate_as_of(load.modelled, load.fx).select(*config.MODELLED_COLUMNS)


# ------------------------------------------------------- tables and reports

def booking_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all landed rows into a new stored current-state table and return its bookings."""
    load = _load(spark, tables_dir)
    flagged = validation.validate(load.cleaned, load.property_ids, check_duplicates=False)
    target = new_run_folder(spark, "current-state")
    current_state.merge_into_current_state(upsert.upsert_candidates(flagged, load.fx), target)
    return current_state.read_current_state(spark, target)


def partitioned_booking_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_run_folder(spark, "partitioned_booking_write")
    layout.write_partitioned_bookings(_load(spark, tables_dir).modelled, target)
    return layout.read_partitioned_bookings(spark, target)


def report_script_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then run the report script over the written modelled bookings; returns the audit."""
    out_dir = new_run_folder(spark, "report_script_run")
    load, outputs = batch.run_batch_load(read_landed_tables(spark, tables_dir), out_dir)
    run = report_run.run_reports(spark, outputs.modelled_folder, load.property_ids)
    written = run.write(f"{out_dir}/reports")
    return csv_files.read_csv_folder(spark, written["audit"], run.audit.schema)


# --------------------------------------------------------------------------
# DuckDB SQL for the jobs above, over the landed tables registered
# under their names. The tests compare each job with its statement.

_V = f"WITH {VALIDATED_CTES_SQL}"
_M = f"WITH {MODELLED_CTES_SQL}"
_BIZ = ", ".join(config.BUSINESS_COLUMNS)
_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in config.READER_MISSING_MARKERS)

SCAN_BOOKING_EXTRACT_SQL = (
    "SELECT ROW_NUMBER() OVER (ORDER BY landed_at, source_file, sheet_row) AS row_order, "
    + ", ".join(f"CASE WHEN {c} IN ({_MARKERS}) THEN NULL ELSE {c} END AS {c}"
                for c in config.BUSINESS_COLUMNS)
    + " FROM booking_rows"
)
CLEAN_TRIM_NULLS_SQL = f"SELECT source_file, sheet_row, {_BIZ} FROM ({TRIM_NULLS_SQL}) t"
CLEAN_MIXED_DATES_SQL = f"{_V} SELECT source_file, sheet_row, check_in, check_out, created_at FROM cb"
CLEAN_MONEY_SQL = f"{_V} SELECT source_file, sheet_row, num_guests, room_rate, revenue FROM cb"
CLEAN_CURRENCY_SQL = f"{_V} SELECT source_file, sheet_row, currency FROM cb"
CLEAN_CHANNEL_SQL = f"{_V} SELECT source_file, sheet_row, booking_channel FROM cb"
CLEAN_BOOKINGS_SQL = f"{_V} SELECT {', '.join(config.CLEAN_BOOKING_COLUMNS)} FROM cb"
CLEAN_COUNTRY_SQL = f"{_V} SELECT property_id, country FROM cp"
CLEAN_NUMERIC_SQL = f"{_V} SELECT property_id, room_count FROM cp"
CLEAN_PROPERTIES_SQL = f"{_V} SELECT property_id, property_name, country, region, room_count FROM cp"
CLEAN_FX_CODE_SQL = f"{_M} SELECT sheet_row, currency FROM cf"
CLEAN_FX_SQL = f"{_M} SELECT sheet_row, currency, exchange_rate, rate_date FROM cf"


def _rule_sql(hit: str, extra: str = "") -> str:
    return f"{_V} SELECT source_file, sheet_row, booking_id{extra} FROM vb WHERE h_{hit}"


RULE_DUPLICATE_ID_SQL = _rule_sql("duplicate_id")
RULE_CHECK_IN_NULL_SQL = _rule_sql("check_in_null")
RULE_CHECK_OUT_NULL_SQL = _rule_sql("check_out_null")
RULE_DATE_ORDER_SQL = _rule_sql("date_order")
RULE_MAX_NIGHTS_SQL = _rule_sql("max_nights")
RULE_REVENUE_NULL_SQL = _rule_sql("revenue_null")
RULE_REVENUE_NONPOSITIVE_SQL = _rule_sql("revenue_nonpositive")
RULE_GUESTS_NULL_SQL = _rule_sql("guests_null")
RULE_MAX_GUESTS_SQL = _rule_sql("max_guests")
RULE_ORPHAN_PROPERTY_SQL = _rule_sql("orphan_property", ", property_id")
RULE_UNKNOWN_CURRENCY_SQL = _rule_sql("unknown_currency")

VALIDATE_FIRST_REASON_SQL = f"{_V} SELECT source_file, sheet_row, rejection_reason FROM vb"
VALIDATE_SPLIT_SQL = (
    f"{_V} SELECT {', '.join(config.QUARANTINE_COLUMNS)} FROM vb WHERE rejection_reason IS NOT NULL"
)
VALIDATE_DEFAULT_CHANNEL_SQL = (
    f"{_V} SELECT source_file, sheet_row, COALESCE(booking_channel, 'Unknown') AS booking_channel "
    "FROM vb WHERE rejection_reason IS NULL"
)
_RULE_REASONS = [
    ("duplicate_id", config.REASON_DUPLICATE), ("check_in_null", config.REASON_CHECK_IN),
    ("check_out_null", config.REASON_CHECK_OUT), ("date_order", config.REASON_DATE_ORDER),
    ("max_nights", config.reason_max_nights(config.MAX_NIGHTS)),
    ("revenue_null", config.REASON_REVENUE_NULL),
    ("revenue_nonpositive", config.REASON_REVENUE_NONPOSITIVE),
    ("guests_null", config.REASON_GUESTS_NULL),
    ("max_guests", config.reason_max_guests(config.MAX_GUESTS)),
    ("orphan_property", config.REASON_ORPHAN), ("unknown_currency", config.REASON_CURRENCY),
]
VALIDATE_RULE_HITS_SQL = f"{_V} SELECT reason, hits FROM (" + " UNION ALL ".join(
    f"SELECT '{text}' AS reason, count(*) FILTER (WHERE h_{name}) AS hits FROM vb"
    for name, text in _RULE_REASONS
) + ") t WHERE hits > 0"

VALIDATE_WITH_PROPERTY_LIMITS_SQL = f"""{_V},
lim AS (
  SELECT l.property_id, min(l.max_nights) AS max_nights, min(l.max_guests) AS max_guests
  FROM stay_limits l
  JOIN (SELECT property_id, max(set_at) AS latest FROM stay_limits GROUP BY property_id) m
    ON l.property_id = m.property_id AND l.set_at = m.latest
  GROUP BY l.property_id),
lv AS (
  SELECT vb.*, COALESCE(lim.max_nights, 90) AS ln, COALESCE(lim.max_guests, 30) AS lg
  FROM vb LEFT JOIN lim ON vb.property_id = lim.property_id)
SELECT source_file, sheet_row, CASE
  WHEN h_duplicate_id THEN 'Duplicate booking_id – second occurrence removed'
  WHEN h_check_in_null THEN 'check_in could not be parsed'
  WHEN h_check_out_null THEN 'check_out could not be parsed'
  WHEN h_date_order THEN 'check_out on or before check_in'
  WHEN COALESCE({NIGHTS_SQL} > ln, false) THEN 'Stay length > ' || ln || ' nights (implausible outlier)'
  WHEN h_revenue_null THEN 'Revenue is missing'
  WHEN h_revenue_nonpositive THEN 'Revenue is zero or negative'
  WHEN h_guests_null THEN 'num_guests is missing'
  WHEN COALESCE(num_guests > lg, false) THEN 'num_guests > ' || lg || ' (implausible)'
  WHEN h_orphan_property THEN 'property_id not found in properties table'
  WHEN h_unknown_currency THEN 'Currency unknown or unmappable'
END AS rejection_reason
FROM lv
"""

DERIVE_NUM_NIGHTS_SQL = f"{_V} SELECT source_file, sheet_row, {NIGHTS_SQL} AS num_nights FROM cb"
_FX_JOIN = """FROM cb LEFT JOIN (
  SELECT currency AS fx_currency, exchange_rate AS fx_rate_to_zar FROM (
    SELECT currency, exchange_rate,
      ROW_NUMBER() OVER (PARTITION BY currency ORDER BY sheet_row DESC) AS rn
    FROM cf WHERE currency IS NOT NULL) r WHERE rn = 1) fx ON cb.currency = fx.fx_currency"""
JOIN_FX_RATE_SQL = f"{_M} SELECT source_file, sheet_row, currency, fx_rate_to_zar {_FX_JOIN}"
DERIVE_REVENUE_ZAR_SQL = (
    f"{_M} SELECT source_file, sheet_row, revenue, fx_rate_to_zar, "
    f"round_even(revenue * fx_rate_to_zar * 100, 0) / 100 AS revenue_zar {_FX_JOIN}"
)
JOIN_PROPERTIES_SQL = (
    f"{_V} SELECT cb.source_file, cb.sheet_row, cb.property_id, cp.property_name, cp.country, "
    "cp.region FROM cb LEFT JOIN cp ON cb.property_id = cp.property_id"
)
TRANSFORM_BOOKINGS_SQL = f"{_M} SELECT * FROM mb"

DISTINCT_PROPERTY_IDS_SQL = f"{_V} SELECT DISTINCT property_id FROM cp WHERE property_id IS NOT NULL"
DISTINCT_CURRENCIES_SQL = (
    f"{_V} SELECT DISTINCT currency FROM vb WHERE rejection_reason IS NULL ORDER BY currency"
)
UNKNOWN_CHANNEL_COUNT_SQL = (
    f"{_V} SELECT count(*) FILTER (WHERE rejection_reason IS NULL AND booking_channel IS NULL) "
    "AS unknown_channel_rows FROM vb"
)
_REASONS_CTE = """rc AS (
  SELECT rejection_reason AS issue, n AS count,
    ROW_NUMBER() OVER (ORDER BY n DESC, landed_at, source_file, sheet_row) AS position
  FROM (SELECT rejection_reason, landed_at, source_file, sheet_row,
      ROW_NUMBER() OVER (PARTITION BY rejection_reason ORDER BY landed_at, source_file, sheet_row) AS rn,
      COUNT(*) OVER (PARTITION BY rejection_reason) AS n
    FROM vb WHERE rejection_reason IS NOT NULL) q
  WHERE rn = 1)"""
REASON_COUNTS_SQL = f"{_V}, {_REASONS_CTE} SELECT issue, count, position FROM rc"
_SUMMARY_CTE = f"""{_REASONS_CTE},
summary AS (
  SELECT 'Total raw rows ingested' AS issue, (SELECT count(*) FROM vb) AS count, '—' AS resolution, 1 AS pos
  UNION ALL SELECT 'Rows in clean dataset', (SELECT count(*) FROM mb), 'Kept', 2
  UNION ALL SELECT 'Rows quarantined (total)',
    (SELECT count(*) FROM vb WHERE rejection_reason IS NOT NULL), 'Quarantined', 3
  UNION ALL SELECT issue, count, 'Quarantined', position + 3 FROM rc)"""
DQ_SUMMARY_SQL = f"{_M}, {_SUMMARY_CTE} SELECT issue, count, resolution FROM summary ORDER BY pos"
SINK_DQ_SUMMARY_CSV_SQL = (
    f"{_M}, {_SUMMARY_CTE} SELECT CAST(pos AS INTEGER) AS line, issue, count, resolution "
    "FROM summary ORDER BY pos"
)
STAGE_ROW_COUNTS_SQL = f"""{_M}, {_SUMMARY_CTE}
SELECT 'raw_bookings' AS stage, (SELECT count(*) FROM booking_rows) AS row_count
UNION ALL SELECT 'raw_properties', (SELECT count(*) FROM property_sheet)
UNION ALL SELECT 'raw_fx', (SELECT count(*) FROM fx_sheet)
UNION ALL SELECT 'accepted', (SELECT count(*) FROM vb WHERE rejection_reason IS NULL)
UNION ALL SELECT 'quarantined', (SELECT count(*) FROM vb WHERE rejection_reason IS NOT NULL)
UNION ALL SELECT 'modelled', (SELECT count(*) FROM mb)
UNION ALL SELECT 'dq_summary', (SELECT count(*) FROM summary)
"""

def _audit_cte(bookings: str) -> str:
    """CTE audit: all checks over the table or CTE ``bookings``."""
    return f"""audit AS (
UNPIVOT (
  SELECT
    count_if(nth_row = 2) AS "{config.AUDIT_DUPLICATES}",
    count_if(check_in >= check_out) AS "{config.AUDIT_DATE_ORDER}",
    count_if(NOT listed) AS "{config.AUDIT_ORPHANS}",
    count_if(coalesce(revenue, 0) <= 0) AS "{config.AUDIT_REVENUE}",
    count_if(num_guests IS NULL) AS "{config.AUDIT_GUESTS_NULL}",
    count_if(num_guests > {config.MAX_GUESTS}) AS "{config.audit_guests_max_name(config.MAX_GUESTS)}",
    count_if(currency IS NULL) AS "{config.AUDIT_CURRENCY}"
  FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id) AS nth_row,
      EXISTS (FROM cp WHERE cp.property_id = {bookings}.property_id) AS listed
    FROM {bookings})
) ON COLUMNS(*) INTO NAME check_name VALUE issue_count)"""


_AUDIT_CTE = _audit_cte("cb")


def _audit_sql(name: str) -> str:
    return f"{_V}, {_AUDIT_CTE} SELECT check_name, issue_count FROM audit WHERE check_name = '{name}'"


AUDIT_DUPLICATE_IDS_SQL = _audit_sql(config.AUDIT_DUPLICATES)
AUDIT_DATE_ORDER_SQL = _audit_sql(config.AUDIT_DATE_ORDER)
AUDIT_ORPHANS_SQL = _audit_sql(config.AUDIT_ORPHANS)
AUDIT_REVENUE_SQL = _audit_sql(config.AUDIT_REVENUE)
AUDIT_GUESTS_NULL_SQL = _audit_sql(config.AUDIT_GUESTS_NULL)
AUDIT_GUESTS_MAX_SQL = _audit_sql(config.audit_guests_max_name(config.MAX_GUESTS))
AUDIT_CURRENCY_SQL = _audit_sql(config.AUDIT_CURRENCY)
AUDIT_REPORT_SQL = (
    f"{_V}, {_AUDIT_CTE} SELECT check_name, issue_count FROM audit "
    "ORDER BY issue_count DESC, check_name"
)
LOAD_QUALITY_GATE_SQL = f"""{_V}, {_AUDIT_CTE}
SELECT 'quarantine_rate' AS gate,
  (SELECT count(*) FILTER (WHERE rejection_reason IS NOT NULL) / count(*) FROM vb) AS value,
  0.05::DOUBLE AS "limit",
  (SELECT count(*) FILTER (WHERE rejection_reason IS NOT NULL) / count(*) FROM vb) <= 0.05 AS passed
UNION ALL
SELECT 'audit:' || check_name, issue_count::DOUBLE, 0.0::DOUBLE, issue_count = 0 FROM audit
"""
DQ_TESTS_GENERIC_SQL = f"""{_M}
SELECT 'not_null:booking_id' AS test, count(*) FILTER (WHERE booking_id IS NULL) AS failures FROM mb
UNION ALL SELECT 'not_null:property_id', count(*) FILTER (WHERE property_id IS NULL) FROM mb
UNION ALL SELECT 'not_null:check_in', count(*) FILTER (WHERE check_in IS NULL) FROM mb
UNION ALL SELECT 'not_null:check_out', count(*) FILTER (WHERE check_out IS NULL) FROM mb
UNION ALL SELECT 'not_null:revenue_zar', count(*) FILTER (WHERE revenue_zar IS NULL) FROM mb
UNION ALL SELECT 'unique:booking_id', (SELECT count(*) FROM (SELECT booking_id FROM mb
    WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1) d)
UNION ALL SELECT 'accepted_values:booking_channel', count(*) FILTER (WHERE booking_channel IS NULL
    OR booking_channel NOT IN ('Direct', 'Website', 'OTA', 'Travel Agent', 'Unknown')) FROM mb
UNION ALL SELECT 'accepted_values:currency', count(*) FILTER (WHERE currency IS NULL
    OR currency NOT IN ('USD', 'EUR', 'GBP', 'ZAR')) FROM mb
UNION ALL SELECT 'relationships:property_id', count(*) FILTER (WHERE property_id IS NULL
    OR property_id NOT IN (SELECT property_id FROM cp WHERE property_id IS NOT NULL)) FROM mb
"""
DQ_TESTS_GENERIC_SQL = f"SELECT test, failures, failures = 0 AS passed FROM ({DQ_TESTS_GENERIC_SQL}) t"

_CENTS_SUM = "CAST(SUM(CAST(revenue_zar AS DECIMAL(38,2))) AS DOUBLE)"
TOP_PROPERTIES_SQL = f"""{_M}
SELECT property_name, country, {_CENTS_SUM} AS total_revenue_zar, count(booking_id) AS num_bookings
FROM mb GROUP BY property_name, country
ORDER BY total_revenue_zar DESC NULLS LAST, property_name ASC NULLS LAST, country ASC NULLS LAST
LIMIT 5
"""
MONTHLY_REVENUE_SQL = f"""{_M}
SELECT CAST(date_trunc('month', check_in) AS DATE) AS check_in_month,
  {_CENTS_SUM} AS total_revenue_zar, count(booking_id) AS num_bookings
FROM mb WHERE year(check_in) = 2025 GROUP BY 1 ORDER BY 1
"""
CHANNEL_STATS_SQL = f"""{_M}
SELECT booking_channel, num_bookings,
  CASE WHEN n_nights > 0 THEN sign(s_nights) * ((20 * abs(s_nights) + n_nights) // (2 * n_nights)) / 10.0 END
    AS avg_nights,
  CASE WHEN n_rev > 0 THEN sign(s_cents) * ((2 * abs(s_cents) + n_rev) // (2 * n_rev)) / 100.0 END
    AS avg_revenue_zar
FROM (SELECT booking_channel, count(booking_id) AS num_bookings,
    CAST(sum(num_nights) AS HUGEINT) AS s_nights, count(num_nights) AS n_nights,
    sum(CAST(round(revenue_zar * 100) AS HUGEINT)) AS s_cents, count(revenue_zar) AS n_rev
  FROM mb GROUP BY booking_channel) s
ORDER BY num_bookings DESC, booking_channel
"""
CHANNEL_STATS_SQL = (
    "SELECT booking_channel, num_bookings, CAST(avg_nights AS DOUBLE) AS avg_nights, "
    f"CAST(avg_revenue_zar AS DOUBLE) AS avg_revenue_zar FROM ({CHANNEL_STATS_SQL}) c"
)
PROPERTY_RANK_IN_COUNTRY_SQL = f"""{_M}
SELECT country, property_name, total_revenue_zar, num_bookings,
  RANK() OVER (PARTITION BY country ORDER BY total_revenue_zar DESC NULLS LAST) AS revenue_rank_in_country
FROM (SELECT property_id, property_name, country, {_CENTS_SUM} AS total_revenue_zar,
    count(booking_id) AS num_bookings FROM mb GROUP BY property_id, property_name, country) t
ORDER BY country, revenue_rank_in_country
"""
MODELLED_ROWS_SQL = f"{_M} SELECT * FROM mb"

_VB_ZAR = """vbz AS (SELECT vb.*, fx.rate AS fx_rate_to_zar,
    round_even(vb.revenue * fx.rate * 100, 0) / 100 AS revenue_zar
  FROM vb LEFT JOIN (SELECT currency AS c, exchange_rate AS rate FROM (
    SELECT currency, exchange_rate,
      ROW_NUMBER() OVER (PARTITION BY currency ORDER BY sheet_row DESC) AS rn
    FROM cf WHERE currency IS NOT NULL) r WHERE rn = 1) fx ON vb.currency = fx.c)"""

QUARANTINE_RATE_BY_FILE_SQL = f"""{_V}
SELECT source_file, max(landed_at) AS landed_at, count(*) AS raw_rows,
  count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS quarantined_rows,
  count(*) FILTER (WHERE rejection_reason IS NOT NULL) / count(*) AS quarantine_rate
FROM vb GROUP BY source_file
"""
QUARANTINE_TREND_BY_MONTH_SQL = f"""{_V}
SELECT CAST(date_trunc('month', landed_at) AS DATE) AS landing_month, rejection_reason,
  count(*) AS quarantined_rows
FROM vb WHERE rejection_reason IS NOT NULL GROUP BY 1, 2
"""
LATE_LANDING_ROWS_SQL = f"""{_V}
SELECT * FROM (SELECT source_file, sheet_row, booking_id, created_at, landed_at,
  CAST(floor((epoch_us(landed_at) - epoch_us(created_at)) / 86400000000.0) AS BIGINT) AS lag_days
  FROM cb WHERE created_at IS NOT NULL) t WHERE lag_days > 30
"""


def _sql_swap(ts: str) -> str:
    return (f"CASE WHEN day({ts}) <= 12 AND day({ts}) <> month({ts}) THEN make_timestamp("
            f"year({ts}), day({ts}), month({ts}), hour({ts}), minute({ts}), microsecond({ts}) / 1000000.0) END")


def _sql_nights(a: str, b: str) -> str:
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


DAY_MONTH_SWAP_CANDIDATES_SQL = f"""{_V}
SELECT source_file, sheet_row, booking_id, num_nights, billed_nights, CASE
    WHEN {_sql_nights(_sql_swap('check_in'), 'check_out')} = billed_nights THEN 'check_in'
    WHEN {_sql_nights('check_in', _sql_swap('check_out'))} = billed_nights THEN 'check_out'
    WHEN {_sql_nights(_sql_swap('check_in'), _sql_swap('check_out'))} = billed_nights THEN 'both'
  END AS swapped
FROM (SELECT *, {NIGHTS_SQL} AS num_nights,
    CASE WHEN revenue / room_rate = floor(revenue / room_rate) AND revenue / room_rate >= 1
      AND revenue / room_rate < 1e15 THEN CAST(revenue / room_rate AS BIGINT) END AS billed_nights
  FROM cb WHERE check_in IS NOT NULL AND check_out IS NOT NULL AND revenue IS NOT NULL
    AND room_rate IS NOT NULL AND room_rate > 0) t
WHERE billed_nights IS NOT NULL AND billed_nights <> num_nights AND swapped IS NOT NULL
"""
DUPLICATE_CONFLICTS_SQL = f"""{_V}
SELECT booking_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) > 1 AS amended
FROM (SELECT booking_id, count(*) AS n FROM cb WHERE booking_id IS NOT NULL
  GROUP BY booking_id, property_id, check_in, check_out, num_guests, room_rate, currency, revenue,
    booking_channel, created_at) v
GROUP BY booking_id HAVING sum(n) >= 2
"""
BOOKING_VERSION_HISTORY_SQL = f"{_V} {version_history.VERSION_HISTORY_SQL}"
DOUBLE_ENTERED_BOOKINGS_SQL = f"{_M}, {_VB_ZAR} {analysis.DOUBLE_ENTERED_SQL}"
BOOKING_PACE_SQL = f"{_M}, {_VB_ZAR} {pace.BOOKING_PACE_SQL}"
PROPERTY_QUALITY_SCORECARD_SQL = f"""{_M}, {_VB_ZAR}
SELECT property_id, count(*) AS raw_rows,
  count(*) FILTER (WHERE rejection_reason IS NULL) AS accepted_rows,
  count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS quarantined_rows,
  CAST(sum(CAST(revenue_zar AS DECIMAL(38,2))) FILTER (WHERE rejection_reason IS NULL) AS DOUBLE)
    AS total_revenue_zar,
  bool_or(NOT h_orphan_property) AS listed
FROM vbz GROUP BY property_id
"""
_INTERVALS_CTE = f"""iv AS (
  SELECT currency, valid_from, lead(valid_from) OVER (PARTITION BY currency ORDER BY valid_from) AS valid_to, rate
  FROM (SELECT currency, d AS valid_from, exchange_rate AS rate,
      ROW_NUMBER() OVER (PARTITION BY currency, d ORDER BY sheet_row DESC) AS rn
    FROM (SELECT *, CAST({sql_parse_mixed_timestamp('rate_date')} AS DATE) AS d FROM cf) x
    WHERE currency IS NOT NULL AND exchange_rate IS NOT NULL AND d IS NOT NULL) y
  WHERE rn = 1)"""
FX_RATE_INTERVALS_SQL = f"{_M}, {_INTERVALS_CTE} SELECT currency, valid_from, valid_to, rate FROM iv"
FX_RATE_AS_OF_CREATED_SQL = f"""{_M}, {_INTERVALS_CTE}
SELECT mb.booking_id, mb.property_id, mb.property_name, mb.country, mb.region, mb.check_in,
  mb.check_out, mb.num_nights, mb.num_guests, mb.booking_channel, mb.currency, mb.room_rate,
  mb.revenue, iv.rate AS fx_rate_to_zar, round_even(mb.revenue * iv.rate * 100, 0) / 100 AS revenue_zar,
  mb.created_at
FROM mb LEFT JOIN iv ON mb.currency = iv.currency
  AND CAST(mb.created_at AS DATE) >= iv.valid_from
  AND (iv.valid_to IS NULL OR CAST(mb.created_at AS DATE) < iv.valid_to)
"""
BOOKING_UPSERT_LATEST_SQL = f"""{_M}, {_VB_ZAR}
SELECT booking_id, property_id, check_in, check_out, {NIGHTS_SQL} AS num_nights, num_guests,
  COALESCE(booking_channel, 'Unknown') AS booking_channel, currency, room_rate, revenue,
  fx_rate_to_zar, revenue_zar, created_at, upd AS updated_at
FROM (SELECT *, {sql_parse_mixed_timestamp('updated_at')} AS upd,
    ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY
      {sql_parse_mixed_timestamp('updated_at')} DESC NULLS LAST,
      landed_at DESC, source_file DESC, sheet_row DESC) AS rn
  FROM vbz
  WHERE booking_id IS NOT NULL AND NOT (h_check_in_null OR h_check_out_null OR h_date_order
    OR h_max_nights OR h_revenue_null OR h_revenue_nonpositive OR h_guests_null OR h_max_guests
    OR h_orphan_property OR h_unknown_currency)) t
WHERE rn = 1
"""
PARTITIONED_BOOKING_WRITE_SQL = (
    f"{_M} SELECT *, CAST(date_trunc('month', check_in) AS DATE) AS check_in_month FROM mb"
)
REPORT_SCRIPT_RUN_SQL = f"{_M}, {_audit_cte('mb')} SELECT check_name, issue_count FROM audit ORDER BY issue_count DESC"

LOAD_RECONCILIATION_SQL = f"""{_V},
mult AS (SELECT property_id AS mid, count(*) AS copies FROM cp WHERE property_id IS NOT NULL
  GROUP BY property_id)
SELECT source_file, count(*) AS raw_rows,
  count(*) FILTER (WHERE rejection_reason IS NULL) AS accepted_rows,
  count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS quarantined_rows,
  CAST(COALESCE(sum(COALESCE(copies, 1)) FILTER (WHERE rejection_reason IS NULL), 0) AS BIGINT)
    AS modelled_rows,
  CAST(COALESCE(sum(COALESCE(copies, 1)) FILTER (WHERE rejection_reason IS NULL), 0) AS BIGINT)
    - count(*) FILTER (WHERE rejection_reason IS NULL) AS extra_modelled_rows,
  count(*) = count(*) FILTER (WHERE rejection_reason IS NULL)
    + count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS balanced
FROM vb LEFT JOIN mult ON vb.property_id = mult.mid
GROUP BY source_file
"""
PROPERTY_SHEET_CONFLICTS_SQL = f"""{_V}
SELECT v.property_id, v.n_rows, v.n_versions, v.n_versions > 1 AS conflicting,
  COALESCE(b.accepted_bookings, 0) AS accepted_bookings,
  COALESCE(b.accepted_bookings, 0) * (v.n_rows - 1) AS extra_modelled_rows
FROM (SELECT property_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
  FROM (SELECT property_id, count(*) AS n FROM cp WHERE property_id IS NOT NULL
    GROUP BY property_id, property_name, country, region, room_count) x
  GROUP BY property_id HAVING sum(n) > 1) v
LEFT JOIN (SELECT property_id, count(*) AS accepted_bookings FROM vb
  WHERE rejection_reason IS NULL GROUP BY property_id) b ON v.property_id = b.property_id
"""

FX_RATE_GAPS_SQL = f"""{_M}, {_INTERVALS_CTE},
known AS (SELECT * FROM iv WHERE currency IN ('USD', 'EUR', 'GBP', 'ZAR')),
gaps AS (SELECT currency, unnest(generate_series(valid_from + 1, valid_to - 1, INTERVAL 1 DAY)) AS d
  FROM known WHERE valid_to - valid_from > 1)
SELECT k.currency, k.first_rate_day, k.last_rate_day, k.days_with_rate,
  COALESCE(g.gap_days, 0) AS gap_days, COALESCE(b.n, 0) AS bookings_on_gap_days
FROM (SELECT currency, min(valid_from) AS first_rate_day, max(valid_from) AS last_rate_day,
    count(*) AS days_with_rate FROM known GROUP BY currency) k
LEFT JOIN (SELECT currency, count(*) AS gap_days FROM gaps GROUP BY currency) g ON k.currency = g.currency
LEFT JOIN (SELECT mb.currency, count(*) AS n FROM mb
  JOIN (SELECT currency, max(valid_from) AS last_day FROM known GROUP BY currency) l ON mb.currency = l.currency
  LEFT JOIN gaps ON mb.currency = gaps.currency AND CAST(mb.created_at AS DATE) = CAST(gaps.d AS DATE)
  WHERE gaps.d IS NOT NULL OR CAST(mb.created_at AS DATE) > l.last_day
  GROUP BY mb.currency) b ON k.currency = b.currency
"""

DUPLICATE_AMENDMENT_DIFF_SQL = f"""{_V},
ranked AS (SELECT *,
    ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY landed_at, source_file, sheet_row) AS up,
    ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY landed_at DESC, source_file DESC,
      sheet_row DESC) AS down,
    COUNT(*) OVER (PARTITION BY booking_id) AS n_rows
  FROM cb WHERE booking_id IS NOT NULL)
SELECT f.booking_id, f.n_rows, d.changed AS changed_columns, d.changed <> '' AS amended
FROM ranked f JOIN ranked l ON f.booking_id = l.booking_id AND f.up = 1 AND l.down = 1,
  LATERAL (SELECT concat_ws(',', CASE WHEN f.property_id IS DISTINCT FROM l.property_id THEN 'property_id' END, CASE WHEN f.check_in IS DISTINCT FROM l.check_in THEN 'check_in' END, CASE WHEN f.check_out IS DISTINCT FROM l.check_out THEN 'check_out' END, CASE WHEN f.num_guests IS DISTINCT FROM l.num_guests THEN 'num_guests' END, CASE WHEN f.room_rate IS DISTINCT FROM l.room_rate THEN 'room_rate' END, CASE WHEN f.currency IS DISTINCT FROM l.currency THEN 'currency' END, CASE WHEN f.revenue IS DISTINCT FROM l.revenue THEN 'revenue' END, CASE WHEN f.booking_channel IS DISTINCT FROM l.booking_channel THEN 'booking_channel' END, CASE WHEN f.created_at IS DISTINCT FROM l.created_at THEN 'created_at' END) AS changed) d
WHERE f.n_rows >= 2
"""
