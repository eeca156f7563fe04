"""Each job against an independent DuckDB statement of its result."""

import math
import os

import duckdb
import pytest

from staywise import jobs

TABLES = ("booking_rows", "property_sheet", "fx_sheet", "stay_limits")

CASES = {
    "scan_booking_extract": (jobs.scan_booking_extract, jobs.SCAN_BOOKING_EXTRACT_SQL),
    "clean_trim_nulls": (jobs.clean_trim_nulls, jobs.CLEAN_TRIM_NULLS_SQL),
    "clean_bookings": (jobs.clean_bookings, jobs.CLEAN_BOOKINGS_SQL),
    "clean_properties": (jobs.clean_properties, jobs.CLEAN_PROPERTIES_SQL),
    "clean_fx": (jobs.clean_fx, jobs.CLEAN_FX_SQL),
    "rule_duplicate_id": (jobs.rule_duplicate_id, jobs.RULE_DUPLICATE_ID_SQL),
    "rule_orphan_property": (jobs.rule_orphan_property, jobs.RULE_ORPHAN_PROPERTY_SQL),
    "validate_first_reason": (jobs.validate_first_reason, jobs.VALIDATE_FIRST_REASON_SQL),
    "validate_split": (jobs.validate_split, jobs.VALIDATE_SPLIT_SQL),
    "validate_rule_hits": (jobs.validate_rule_hits, jobs.VALIDATE_RULE_HITS_SQL),
    "validate_with_property_limits": (jobs.validate_with_property_limits,
                                      jobs.VALIDATE_WITH_PROPERTY_LIMITS_SQL),
    "derive_revenue_zar": (jobs.derive_revenue_zar, jobs.DERIVE_REVENUE_ZAR_SQL),
    "join_properties": (jobs.join_properties, jobs.JOIN_PROPERTIES_SQL),
    "transform_bookings": (jobs.transform_bookings, jobs.TRANSFORM_BOOKINGS_SQL),
    "stage_row_counts": (jobs.stage_row_counts, jobs.STAGE_ROW_COUNTS_SQL),
    "reason_counts": (jobs.reason_counts, jobs.REASON_COUNTS_SQL),
    "dq_summary": (jobs.dq_summary, jobs.DQ_SUMMARY_SQL),
    "audit_report": (jobs.audit_report, jobs.AUDIT_REPORT_SQL),
    "dq_tests_generic": (jobs.dq_tests_generic, jobs.DQ_TESTS_GENERIC_SQL),
    "load_quality_gate": (jobs.load_quality_gate, jobs.LOAD_QUALITY_GATE_SQL),
    "top_properties": (jobs.top_properties, jobs.TOP_PROPERTIES_SQL),
    "monthly_revenue": (jobs.monthly_revenue, jobs.MONTHLY_REVENUE_SQL),
    "channel_stats": (jobs.channel_stats, jobs.CHANNEL_STATS_SQL),
    "property_rank_in_country": (jobs.property_rank_in_country, jobs.PROPERTY_RANK_IN_COUNTRY_SQL),
    "quarantine_rate_by_file": (jobs.quarantine_rate_by_file, jobs.QUARANTINE_RATE_BY_FILE_SQL),
    "quarantine_trend_by_month": (jobs.quarantine_trend_by_month, jobs.QUARANTINE_TREND_BY_MONTH_SQL),
    "late_landing_rows": (jobs.late_landing_rows, jobs.LATE_LANDING_ROWS_SQL),
    "day_month_swap_candidates": (jobs.day_month_swap_candidates, jobs.DAY_MONTH_SWAP_CANDIDATES_SQL),
    "duplicate_conflicts": (jobs.duplicate_conflicts, jobs.DUPLICATE_CONFLICTS_SQL),
    "property_quality_scorecard": (jobs.property_quality_scorecard,
                                   jobs.PROPERTY_QUALITY_SCORECARD_SQL),
    "fx_rate_intervals": (jobs.fx_rate_intervals, jobs.FX_RATE_INTERVALS_SQL),
    "fx_rate_as_of_created": (jobs.fx_rate_as_of_created, jobs.FX_RATE_AS_OF_CREATED_SQL),
    "booking_upsert_latest": (jobs.booking_upsert_latest, jobs.BOOKING_UPSERT_LATEST_SQL),
    "booking_batch_load": (jobs.booking_batch_load, jobs.MODELLED_ROWS_SQL),
    "sink_quarantine_csv": (jobs.sink_quarantine_csv, jobs.VALIDATE_SPLIT_SQL),
    "sink_dq_summary_csv": (jobs.sink_dq_summary_csv, jobs.SINK_DQ_SUMMARY_CSV_SQL),
    "partitioned_booking_write": (jobs.partitioned_booking_write, jobs.PARTITIONED_BOOKING_WRITE_SQL),
    "report_script_run": (jobs.report_script_run, jobs.REPORT_SCRIPT_RUN_SQL),
    "load_reconciliation": (jobs.load_reconciliation, jobs.LOAD_RECONCILIATION_SQL),
    "property_sheet_conflicts": (jobs.property_sheet_conflicts, jobs.PROPERTY_SHEET_CONFLICTS_SQL),
    "fx_rate_gaps": (jobs.fx_rate_gaps, jobs.FX_RATE_GAPS_SQL),
    "booking_version_history": (jobs.booking_version_history, jobs.BOOKING_VERSION_HISTORY_SQL),
    "double_entered_bookings": (jobs.double_entered_bookings, jobs.DOUBLE_ENTERED_BOOKINGS_SQL),
    "booking_pace": (jobs.booking_pace, jobs.BOOKING_PACE_SQL),
    "duplicate_amendment_diff": (jobs.duplicate_amendment_diff, jobs.DUPLICATE_AMENDMENT_DIFF_SQL),
}
ODD_CASES = ("clean_bookings", "validate_first_reason", "transform_bookings", "dq_summary",
             "channel_stats", "property_rank_in_country", "booking_upsert_latest",
             "duplicate_conflicts", "validate_with_property_limits", "load_reconciliation",
             "property_sheet_conflicts", "duplicate_amendment_diff", "booking_version_history",
             "double_entered_bookings", "booking_pace")


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _compare(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = sorted((_norm(r) for r in df.collect()), key=_key)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    result = con.execute(sql)
    assert [d[0] for d in result.description] == df.columns
    want = sorted((_norm(r) for r in result.fetchall()), key=_key)
    assert got == want


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, name):
    _compare(spark, small_dir, name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    _compare(spark, os.path.join(data_root, "odd"), name)


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, small_dir):
    def snapshot():
        return {name: sorted((_norm(r) for r in CASES[name][0](spark, small_dir).collect()), key=_key)
                for name in ("transform_bookings", "dq_summary", "property_rank_in_country",
                             "channel_stats", "late_landing_rows")}

    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        first = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert snapshot() == first
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
