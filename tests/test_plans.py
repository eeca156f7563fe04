"""Physical plan checks: no Python in the hot path, bounded broadcasts, pushdown."""

import pytest

from staywise import jobs
from staywise.operators import reports
from staywise.operators.joins import broadcast_if_small
from staywise.plans.batch import plan_load
from staywise.sources.sheets import read_landed_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_runs_without_python_evaluation(spark, small_dir):
    load = plan_load(read_landed_tables(spark, small_dir))
    for df in (load.modelled, load.quarantine, load.summary):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_fx_rates_are_broadcast_and_duplicates_use_a_keyed_join(spark, small_dir):
    load = plan_load(read_landed_tables(spark, small_dir))
    text = load.modelled._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in text.lower()
    flagged = plan_text(load.flagged)
    # duplicate detection is an aggregate joined back, not a window over the id
    assert "Window" not in flagged


def test_reader_prunes_columns(spark, small_dir):
    load = plan_load(read_landed_tables(spark, small_dir))
    text = plan_text(load.cleaned.select("source_file", "sheet_row", "currency"))
    assert "ReadSchema: struct<source_file:string,sheet_row:int,currency:string>" in text


def test_year_filter_reaches_the_scan_of_a_table(spark, small_dir, scratch):
    from staywise.plans import layout

    load = plan_load(read_landed_tables(spark, small_dir))
    layout.write_partitioned_bookings(load.modelled, scratch)
    table = layout.read_partitioned_bookings(spark, scratch)
    text = plan_text(reports.monthly_revenue(table, 2025))
    assert "PushedFilters: [IsNotNull(check_in), GreaterThanOrEqual(check_in" in text


def test_rank_in_country_has_no_window_by_country(spark, small_dir):
    load = plan_load(read_landed_tables(spark, small_dir))
    ranked = reports.property_rank_in_country(load.modelled)
    text = ranked._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert all("country" not in line for line in windows)


def test_session_settings():
    from staywise.session import RECOMMENDED_CONF, shuffle_partitions_for

    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert shuffle_partitions_for(100 * 2**40) == 409600
    assert shuffle_partitions_for(10) == 8


def test_configure_applies_settings():
    from pyspark.sql import SparkSession

    from staywise.session import RECOMMENDED_CONF, configure

    builder = configure(SparkSession.builder, checkpoint_dir="/shared/ckpt", input_bytes=2**30)
    options = builder._options
    assert all(options[k] == v for k, v in RECOMMENDED_CONF.items())
    assert options["spark.checkpoint.dir"] == "/shared/ckpt"
    assert options["spark.sql.shuffle.partitions"] == "8"


def test_broadcast_only_under_the_row_limit(spark):
    from staywise.operators.joins import broadcast_if_small

    small = spark.range(3)
    assert "broadcast" in broadcast_if_small(small, max_rows=3)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(small, max_rows=2)._jdf.queryExecution().logical().toString().lower()


@pytest.mark.parametrize("name", [
    "clean_trim_nulls", "clean_mixed_dates", "clean_money", "clean_currency", "clean_channel", "clean_bookings",
    "clean_country", "clean_numeric", "clean_properties", "clean_fx_code", "clean_fx", "derive_num_nights",
    "join_fx_rate", "derive_revenue_zar", "join_properties", "distinct_property_ids", "audit_duplicate_ids",
    "audit_date_order", "audit_orphans", "audit_revenue", "audit_guests_null", "audit_guests_max", "audit_currency",
    "audit_report", "fx_rate_intervals", "late_landing_rows", "day_month_swap_candidates", "duplicate_conflicts",
])
def test_jobs_that_need_no_validation_are_lazy(spark, small_dir, name):
    spark.sparkContext.setJobGroup(f"lazy-{name}", name)
    try:
        getattr(jobs, name)(spark, small_dir)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(f"lazy-{name}")
    finally:
        spark.sparkContext.setJobGroup("tests", "tests")


def test_only_sides_with_few_rows_and_bytes_are_broadcast(spark):
    side = spark.createDataFrame([(i, "x" * 1000, None) for i in range(20)], "id long, text string, other string")

    def is_hinted(**limits):
        return "broadcast" in broadcast_if_small(side, **limits)._jdf.queryExecution().logical().toString().lower()

    assert is_hinted() and not is_hinted(max_rows=19) and not is_hinted(max_bytes=20_000)
    assert "broadcast" in broadcast_if_small(side.limit(0))._jdf.queryExecution().logical().toString().lower()
