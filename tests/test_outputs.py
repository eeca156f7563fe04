import datetime as dt

from pyspark.sql import functions as F

from staywise import config
from staywise.operators import analysis, enrich, upsert, validation
from staywise.plans import current_state, layout
from staywise.plans.batch import plan_load, run_batch_load
from tests.helpers import booking, prop, tables


def test_partitioned_write_one_month_and_overwrite(spark, scratch):
    rows = [booking(2, booking_id="a", property_id="P2"),
            booking(3, booking_id="b", check_in="2025-04-01 00:00:00", check_out="2025-04-02 00:00:00"),
            booking(4, booking_id="c")]
    load = plan_load(tables(spark, rows, properties=[prop("P1"), prop("P2")]))
    layout.write_partitioned_bookings(load.modelled, scratch)
    table = layout.read_partitioned_bookings(spark, scratch)
    march = table.where(F.col("check_in_month") == F.lit(dt.date(2025, 3, 1)))
    assert sorted(r["booking_id"] for r in march.collect()) == ["a", "c"]
    only_april = load.modelled.where(F.col("booking_id") == "b")
    layout.write_partitioned_bookings(only_april, scratch)
    again = layout.read_partitioned_bookings(spark, scratch)
    assert [r["booking_id"] for r in again.collect()] == ["b"]


def test_upsert_file_by_file_equals_all_at_once(spark, scratch):
    rows = [
        booking(2, booking_id="a", revenue="100", updated_at="2025-01-02 00:00:00", source_file="f1"),
        booking(3, booking_id="b", revenue="100", updated_at=None, source_file="f1"),
        booking(2, booking_id="a", revenue="150", updated_at="2025-01-05 00:00:00", source_file="f2",
                landed_at=dt.datetime(2025, 1, 6)),
        booking(3, booking_id="a", revenue="0", updated_at="2025-01-09 00:00:00", source_file="f2",
                landed_at=dt.datetime(2025, 1, 6)),
        booking(4, booking_id="b", revenue="120", updated_at=None, source_file="f2",
                landed_at=dt.datetime(2025, 1, 6)),
    ]
    load = plan_load(tables(spark, rows))
    flagged = validation.validate(load.cleaned, load.property_ids, check_duplicates=False)
    candidates = upsert.upsert_candidates(flagged, load.fx)
    at_once = upsert.merge_latest(None, candidates).select(*upsert.STATE_COLUMNS)
    # The last merge repeats an older file, which must not replace anything.
    for f in ("f1", "f2", "f1"):
        current_state.merge_into_current_state(candidates.where(F.col("_order.source_file") == f), scratch)
    state = current_state.read_current_state(spark, scratch)
    assert sorted(at_once.collect(), key=str) == sorted(state.collect(), key=str)
    latest = {r["booking_id"]: r["revenue"] for r in at_once.collect()}
    assert latest == {"a": 150.0, "b": 120.0}


def test_approximations_are_within_their_bounds(spark, small_dir):
    from staywise.sources.sheets import read_landed_tables

    load = plan_load(read_landed_tables(spark, small_dir))
    modelled = load.modelled.cache()
    month = F.trunc(F.col("check_in").cast("date"), "month").alias("check_in_month")
    exact = {r[0]: r[1] for r in modelled.groupBy(month).agg(F.count_distinct("booking_id")).collect()}
    for r in analysis.approx_distinct_bookings_by_month(modelled).collect():
        assert abs(r["estimated_bookings"] - exact[r["check_in_month"]]) <= 0.05 * exact[r["check_in_month"]]
    for r in analysis.approx_stay_quantiles_by_channel(modelled).collect():
        nights = sorted(x[0] for x in modelled.where(F.col("booking_channel") == r["booking_channel"])
                        .select("num_nights").collect())
        n = len(nights)
        for q, got in ((0.5, r["median_nights"]), (0.9, r["p90_nights"])):
            ranks = [i + 1 for i, v in enumerate(nights) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)
    modelled.unpersist()


def test_anomaly_scores_flag_an_outlier(spark):
    rows = [booking(i, booking_id=f"b{i}", revenue="300") for i in range(2, 40)]
    rows.append(booking(40, booking_id="odd", revenue="30000"))
    load = plan_load(tables(spark, rows))
    scored = analysis.booking_anomaly_scores(
        enrich.with_revenue_zar(enrich.with_fx_rate(load.accepted, load.fx))
    )
    top = scored.orderBy(F.desc("anomaly_score")).first()
    assert top["booking_id"] == "odd" and top["anomaly_score"] > 3
    assert scored.count() == 39


def test_partitioned_files_are_sorted_by_property(spark, small_dir, scratch):
    from staywise.sources.sheets import read_landed_tables
    from staywise.sources.storage import current_version

    load = plan_load(read_landed_tables(spark, small_dir))
    layout.write_partitioned_bookings(load.modelled, scratch)
    files = (
        spark.read.parquet(current_version(spark, scratch))
        .select(F.input_file_name().alias("file"), "property_id", "check_in_month")
        .toPandas()
    )
    assert files["file"].nunique() > 1
    for _, part in files.groupby("file", sort=False):
        ids = list(part["property_id"])
        assert ids == sorted(ids)
        assert part["check_in_month"].nunique() == 1
