import datetime as dt
from collections import Counter

from staywise.operators import occupancy

STAYS = "property_id string, check_in timestamp_ntz, num_nights long, revenue_zar double"
ROOMS = "property_id string, room_count double"


def _stay(property_id, month, day, nights, revenue):
    return property_id, dt.datetime(2025, month, day, 15), nights, revenue


def test_stay_is_spread_over_the_months_of_its_nights(spark):
    stays = spark.createDataFrame([
        _stay("P1", 1, 30, 4, 400.0),  # two nights in January, two in February
        _stay("P1", 1, 31, 0, 30.0),
        _stay("P2", 2, 1, 1, None),
    ], STAYS)
    rooms = spark.createDataFrame([("P1", 2.0), ("P1", 1.0), ("P2", None)], ROOMS)
    got = {(r["property_id"], r["month"].month): tuple(r)[2:] for r in
           occupancy.monthly_occupancy_revenue(stays, rooms).collect()}
    assert got == {
        ("P1", 1): (2, 230.0, 62.0, 2 / 62, 115.0, 230 / 62),
        ("P1", 2): (2, 200.0, 56.0, 2 / 56, 100.0, 200 / 56),
        ("P2", 2): (1, None, None, None, None, None),
    }


def test_peak_of_rooms_in_use(spark):
    stays = spark.createDataFrame([
        _stay("P1", 1, 1, 2, 1.0), _stay("P1", 1, 2, 2, 1.0), _stay("P1", 1, 5, 1, 1.0), _stay("P1", 1, 5, 1, 1.0),
        _stay("P1", 1, 2, 0, 1.0), _stay("P2", 1, 1, 1, 1.0), _stay("P3", 1, 1, 0, 1.0),
    ], STAYS)
    rooms = spark.createDataFrame([("P1", 1.0), ("P1", None), ("P2", None)], ROOMS)
    got = {tuple(r) for r in occupancy.overbooking_check(stays, rooms).collect()}
    assert got == {("P1", 1.0, 2, dt.date(2025, 1, 2), 2), ("P2", None, 1, dt.date(2025, 1, 1), None)}


def test_tasks_grow_with_the_stays(spark, monkeypatch):
    monkeypatch.setattr(occupancy, "SPANS_PER_TASK", 3)
    stays = spark.createDataFrame([_stay("P1", 1 + i % 12, 1 + i % 28, 40, 1.0) for i in range(84)], STAYS)
    checked = occupancy.overbooking_check(stays, spark.createDataFrame([("P1", 2.0)], ROOMS))
    assert "RepartitionByExpression" in (plan := checked._jdf.queryExecution().optimizedPlan().toString())
    assert ", 28" in next(line for line in plan.splitlines() if "RepartitionByExpression" in line)
    nights = Counter(dt.date(2025, 1 + i % 12, 1 + i % 28) + dt.timedelta(n) for i in range(84) for n in range(40))
    peak = max(nights.values())
    assert [tuple(r) for r in checked.collect()] == [
        ("P1", 2.0, peak, min(d for d in nights if nights[d] == peak), sum(n > 2 for n in nights.values()))]
