"""Small reports whose right results were worked out by hand."""

import datetime as dt

from staywise import config
from staywise.operators import analysis, quality, reports
from staywise.plans.batch import plan_load
from tests.helpers import booking, tables


def test_limits_are_the_99th_of_100_stays(spark):
    start = dt.datetime(2025, 1, 1)
    guests = [2.0] * 98 + [7.0, 9.0]
    rows = [("P1", start, start + dt.timedelta(days=i + 1), guests[i]) for i in range(100)]
    rows += [("P2", start, start + dt.timedelta(days=1), 2.0)] * 49
    accepted = spark.createDataFrame(
        rows, "property_id string, check_in timestamp_ntz, check_out timestamp_ntz, num_guests double")
    found = analysis.property_limit_suggestions(accepted).collect()
    assert [tuple(row) for row in found] == [("P1", 100, 99.0, 7.0)]


def test_monthly_revenue_counts_the_year_of_arrival(spark):
    stays = [("2024-12-31", "2025-01-02", "ZAR", "50"), ("2025-01-01", "2025-01-02", "ZAR", "100.10"),
             ("2025-01-31", "2025-02-03", "USD", "2"), ("2025-12-31", "2026-01-02", "ZAR", "7"),
             ("2026-01-01", "2026-01-02", "ZAR", "9")]
    rows = [booking(i + 2, booking_id=f"b{i}", check_in=f"{a} 00:00:00", check_out=f"{b} 00:00:00", currency=c, revenue=r)
            for i, (a, b, c, r) in enumerate(stays)]
    found = reports.monthly_revenue(plan_load(tables(spark, rows)).modelled).collect()
    # 100.10 + 2 * 18.5 in January.
    assert [tuple(row) for row in found] == [(dt.date(2025, 1, 1), 137.1, 2), (dt.date(2025, 12, 1), 7.0, 1)]


def test_audit_counts_every_failing_row(spark):
    rows = [booking(2, booking_id="a"), booking(3, booking_id="b", property_id="P9"),
            booking(4, booking_id="c", property_id=None, revenue="-1"), booking(5, booking_id="d", revenue=None),
            booking(6, booking_id="e", revenue="0", currency="XYZ"), booking(7, booking_id="f", num_guests=None),
            booking(8, booking_id="g", check_out="2025-03-01 00:00:00")]
    load = plan_load(tables(spark, rows))
    found = {row["check_name"]: row["issue_count"]
             for row in quality.audit_report(load.cleaned, load.property_ids).collect()}
    assert {name: count for name, count in found.items() if count} == {
        config.AUDIT_REVENUE: 3, config.AUDIT_ORPHANS: 2, config.AUDIT_CURRENCY: 1,
        config.AUDIT_GUESTS_NULL: 1, config.AUDIT_DATE_ORDER: 1}
    assert len(found) == 7
