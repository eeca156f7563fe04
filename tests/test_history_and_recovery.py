import datetime as dt
import random

from pyspark.sql import functions as F

from staywise import config
from staywise.operators import enrich, pace, recovery, validation
from staywise.operators.version_history import bookings_as_of
from staywise.plans.batch import plan_load
from staywise.plans.version_history import extend_history, read_history
from tests.helpers import booking, tables

DAY = dt.datetime(2025, 1, 1)


def test_history_is_the_same_however_files_are_grouped(spark, scratch):
    rng = random.Random(3)
    rows = []
    for file in range(5):
        for row in range(2, 32):
            # Made-up rows; one id has a third of them, and its revenue often returns to an old value.
            rows.append(booking(row, booking_id=rng.choice(["HOT", f"B{rng.randrange(12)}", f"B{rng.randrange(12)}", None]),
                                revenue=rng.choice(["1", "2", None]), source_file=f"f{file}", landed_at=DAY + dt.timedelta(days=file // 2)))
    cleaned = plan_load(tables(spark, rows)).cleaned
    for name, groups in {"once": [range(5)], "one by one": [[i] for i in range(5)], "two": [[0, 1, 2], [3, 4]]}.items():
        for group in groups:
            extend_history(cleaned.where(F.col("source_file").isin([f"f{i}" for i in group])), f"{scratch}/{name}")
    versions, last = [], {}
    for row in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if row[3] is None:
            continue
        revenue = row[10] and float(row[10])
        known = last.get(row[3])
        if known is None or known[2] != revenue:
            if known is not None:
                known[5] = row[2]
            last[row[3]] = [row[3], known[1] + 1 if known else 1, revenue, 0, row[2], None]
            versions.append(last[row[3]])
        last[row[3]][3] += 1
    expected = sorted(map(tuple, versions), key=lambda v: v[:2])
    for name in ("once", "one by one", "two"):
        history = read_history(spark, f"{scratch}/{name}")
        got = history.select("booking_id", "version", "revenue", "n_rows", "valid_from", "valid_to").collect()
        assert sorted(map(tuple, got), key=lambda v: v[:2]) == expected
    known = bookings_as_of(history, DAY + dt.timedelta(hours=5))
    assert {r["booking_id"] for r in known.collect()} == {r[3] for r in rows if r[2] == DAY and r[3]}
    assert known.count() == known.select("booking_id").distinct().count()


def test_repaired_bookings(spark):
    rows = [
        # Billed three nights, but the arrival's day and month are swapped.
        booking(2, "swap", check_in="2025-03-04 00:00:00", check_out="2025-04-06 00:00:00", revenue="300", num_guests="99"),
        booking(3, "late", check_in="2025-05-01 00:00:00", check_out="2025-04-04 00:00:00", revenue="8900"),
        booking(4, "free", revenue=None), booking(5, "free", revenue=None), booking(6, "unknown", revenue=None, room_rate="0"),
        booking(7, "fine"), booking(8, "both", check_in="2025-08-07 00:00:00", check_out="2025-07-08 00:00:00", revenue="3000"),
    ]
    load = plan_load(tables(spark, rows))
    repaired = recovery.repaired_bookings(load.flagged, load.rules())
    got = {r["sheet_row"]: (r["repair"], r["first_reason"], r["remaining_reason"], r["num_nights"], r["revenue"])
           for r in recovery.recovery_report(repaired).collect()}
    guests = config.reason_max_guests(config.MAX_GUESTS)
    assert got == {
        2: ("check_in", guests, guests, 3, 300.0), 3: ("check_in", config.REASON_DATE_ORDER, None, 89, 8900.0),
        4: ("revenue", config.REASON_REVENUE_NULL, None, 3, 300.0),
        5: ("revenue", config.REASON_DUPLICATE, config.REASON_DUPLICATE, 3, 300.0),
        8: ("both", config.REASON_DATE_ORDER, None, 30, 3000.0)}
    returned = enrich.transform_bookings(validation.accepted_rows(repaired), load.properties, load.fx)
    assert returned.columns == list(config.MODELLED_COLUMNS)
    assert {r["booking_id"]: r["check_in"] for r in returned.collect()} == {
        "late": dt.datetime(2025, 1, 5), "free": dt.datetime(2025, 3, 1), "both": dt.datetime(2025, 7, 8)}


def test_modelled_layout_without_some_columns(spark):
    load = plan_load(tables(spark, [booking(2)]))
    lacking = enrich.transform_bookings(load.accepted.drop("currency", "created_at"), load.properties, load.fx)
    absent = {"currency", "created_at", "fx_rate_to_zar", "revenue_zar"}
    assert lacking.columns == [c for c in config.MODELLED_COLUMNS if c not in absent]
    assert lacking.first()["num_nights"] == 3


def test_forecast_adds_the_usual_pick_up(spark):
    def landed(month, arrivals):
        """Made-up bookings of a file that lands in a month: how many arrive in which month of 2025."""
        return [(dt.datetime(2025, month, 3), "OTA", dt.datetime(2025, arrival, 5))
                for arrival, n in arrivals.items() for _ in range(n)]

    # Every month gains 4 bookings in the month before it and 6 in the month itself.
    rows = [row for month in range(1, 8) for row in landed(month, {month: 6, month + 1: 4})]
    schema = "landed_at timestamp_ntz, booking_channel string, check_in timestamp_ntz"

    def forecast(rows):
        found = pace.arrival_forecast(spark.createDataFrame(rows, schema), dt.date(2025, 6, 1), horizon=2)
        return {r["arrival_month"].month: (r["on_books"], r["forecast"], r["actual"]) for r in found.collect()}

    # Arrivals of January landed before the first file, so only later months tell about a month ahead.
    assert forecast(rows) == {6: (4, 10.0, 10), 7: (0, 10.0, 10)}
    earlier = [row for row in rows if row[0] < dt.datetime(2025, 6, 1)]
    assert {k: v[:2] for k, v in forecast(earlier + landed(6, {6: 500})).items()} == {6: (4, 10.0), 7: (0, 10.0)}
    assert forecast(rows[-10:]) == {}
