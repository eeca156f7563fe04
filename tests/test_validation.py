import datetime as dt

from staywise import config
from staywise.operators import quality, reports, validation
from staywise.plans.batch import plan_load
from tests.helpers import booking, prop, tables


def reasons(load):
    return {(r["sheet_row"]): r["rejection_reason"]
            for r in load.flagged.select("sheet_row", validation.REASON).collect()}


def test_duplicates_follow_extract_order_and_null_ids(spark):
    later = dt.datetime(2025, 2, 1)
    rows = [
        booking(2, booking_id="B1", revenue="0"),            # first, invalid
        booking(3, booking_id="B1"),                         # valid copy: still a duplicate
        booking(4, booking_id="B2"),
        booking(5, booking_id="B2"),
        booking(6, booking_id="B2"),
        booking(7, booking_id=None),
        booking(8, booking_id="nan"),                        # a missing id after cleaning
        booking(2, booking_id="B3", source_file="f0.xlsx", landed_at=later),
        booking(9, booking_id="B3"),                         # landed first, so it wins
    ]
    load = plan_load(tables(spark, rows))
    r = {(x["source_file"], x["sheet_row"]): x[validation.REASON] for x in load.flagged.collect()}
    assert r[("f1.xlsx", 3)] == config.REASON_DUPLICATE
    assert r[("f1.xlsx", 2)] == config.REASON_REVENUE_NONPOSITIVE
    assert [r[("f1.xlsx", n)] for n in (4, 5, 6)] == [None, config.REASON_DUPLICATE,
                                                       config.REASON_DUPLICATE]
    assert r[("f1.xlsx", 7)] is None and r[("f1.xlsx", 8)] == config.REASON_DUPLICATE
    assert r[("f1.xlsx", 9)] is None and r[("f0.xlsx", 2)] == config.REASON_DUPLICATE


def test_rule_priority_and_limits(spark):
    rows = [
        booking(2, booking_id="a", check_in="2025-01-01 00:00:00", check_out="2025-04-01 00:00:00",
                num_guests="30"),                                              # 90 nights: ok
        booking(3, booking_id="b", check_in="2025-01-01 00:00:00", check_out="2025-04-02 00:00:00"),
        booking(4, booking_id="c", num_guests="31"),
        booking(5, booking_id="d", num_guests="30.5"),
        booking(6, booking_id="e", check_out="2025-03-01 00:00:00", revenue="0"),  # dates win
        booking(7, booking_id="f", revenue=None, num_guests=None),             # revenue wins
        booking(8, booking_id="g", property_id=None),
        booking(9, booking_id="h", currency="XYZ"),
        booking(10, booking_id="i", check_in="31/02/2025"),
        booking(11, booking_id="j", check_out="TBC"),
        booking(12, booking_id="k", num_guests="two"),
        booking(13, booking_id="l", check_in="2025-03-01 14:00:00", check_out="2025-03-02 10:00:00"),
    ]
    r = reasons(plan_load(tables(spark, rows)))
    assert r[2] is None
    assert r[3] == config.reason_max_nights(90)
    assert r[4] == config.reason_max_guests(30) and r[5] == config.reason_max_guests(30)
    assert r[6] == config.REASON_DATE_ORDER
    assert r[7] == config.REASON_REVENUE_NULL
    assert r[8] == config.REASON_ORPHAN
    assert r[9] == config.REASON_CURRENCY
    assert r[10] == config.REASON_CHECK_IN and r[11] == config.REASON_CHECK_OUT
    assert r[12] == config.REASON_GUESTS_NULL
    assert r[13] is None


def test_rule_hits_count_overlaps(spark):
    rows = [booking(2, booking_id="a", check_out="2025-03-01 00:00:00", revenue="0"),
            booking(3, booking_id="b", revenue=None, num_guests=None)]
    load = plan_load(tables(spark, rows))
    hits = {r["reason"]: r["hits"] for r in validation.rule_hits(load.flagged, load.rules()).collect()}
    assert hits == {config.REASON_DATE_ORDER: 1, config.REASON_REVENUE_NONPOSITIVE: 1,
                    config.REASON_REVENUE_NULL: 1, config.REASON_GUESTS_NULL: 1}


def test_unknown_channel_only_relabelled_when_accepted(spark):
    rows = [booking(2, booking_id="a", booking_channel="Walk-in"),
            booking(3, booking_id="b", booking_channel="Phone", currency="XYZ")]
    load = plan_load(tables(spark, rows))
    assert load.accepted.first()["booking_channel"] == config.UNKNOWN_CHANNEL
    assert load.quarantine.first()["booking_channel"] is None
    assert quality.unknown_channel_count(load.flagged).first()[0] == 1


def test_fx_last_row_wins_and_missing_rate_keeps_booking(spark):
    rows = [booking(2, booking_id="a", currency="usd", revenue="10"),
            booking(3, booking_id="b", currency="EUR", revenue="10")]
    fx = [(2, "USD", "17", "x"), (3, " usd ", "18.5", "x"), (4, "ZAR", "1", "x")]
    modelled = {r["booking_id"]: r for r in plan_load(tables(spark, rows, fx=fx)).modelled.collect()}
    assert modelled["a"]["fx_rate_to_zar"] == 18.5 and modelled["a"]["revenue_zar"] == 185.0
    assert modelled["b"]["fx_rate_to_zar"] is None and modelled["b"]["revenue_zar"] is None


def test_repeated_property_multiplies_rows_and_summary_counts_after_join(spark):
    rows = [booking(2, booking_id="a"), booking(3, booking_id="b", property_id="P2")]
    props = [prop("P1"), prop("P1"), prop("P2", name="Other")]
    load = plan_load(tables(spark, rows, properties=props))
    assert load.modelled.count() == 3
    summary = [(r["issue"], r["count"]) for r in load.summary.collect()]
    assert summary == [("Total raw rows ingested", 2), ("Rows in clean dataset", 3),
                       ("Rows quarantined (total)", 0)]


def test_summary_orders_ties_by_first_occurrence(spark):
    rows = [booking(2, booking_id="a", currency="XYZ"), booking(3, booking_id="b", revenue="0"),
            booking(4, booking_id="c", revenue="0"), booking(5, booking_id="d", currency="XYZ")]
    load = plan_load(tables(spark, rows))
    issues = [r["issue"] for r in load.summary.collect()][3:]
    assert issues == [config.REASON_CURRENCY, config.REASON_REVENUE_NONPOSITIVE]


def test_reports_ties_and_same_named_properties(spark):
    rows = [booking(2, booking_id="a", property_id="P1", revenue="100"),
            booking(3, booking_id="b", property_id="P2", revenue="100"),
            booking(4, booking_id="c", property_id="P3", revenue="50")]
    props = [prop("P1", name="Twin"), prop("P2", name="Twin"), prop("P3", name="Small")]
    modelled = plan_load(tables(spark, rows, properties=props)).modelled
    top = reports.top_properties(modelled).collect()
    assert [(r["property_name"], r["total_revenue_zar"], r["num_bookings"]) for r in top] == [
        ("Twin", 200.0, 2), ("Small", 50.0, 1)]
    ranks = sorted(r["revenue_rank_in_country"] for r in reports.property_rank_in_country(modelled).collect())
    assert ranks == [1, 1, 3]


def test_channel_stats_round_half_up_exactly(spark):
    # Nights 6 and 7 -> mean 6.5; revenue means chosen to end in a half cent.
    rows = [booking(2, booking_id="a", check_out="2025-03-07 00:00:00", revenue="0.01"),
            booking(3, booking_id="b", check_out="2025-03-08 00:00:00", revenue="0.02")]
    stats = reports.channel_stats(plan_load(tables(spark, rows)).modelled).first()
    assert stats["avg_nights"] == 6.5 and stats["avg_revenue_zar"] == 0.02


def test_property_limits_override_defaults(spark):
    rows = [booking(2, booking_id="a", check_out="2025-03-20 00:00:00"),
            booking(3, booking_id="b", num_guests="13"),
            booking(4, booking_id="c", property_id="P2", num_guests="25")]
    limits = [("P1", 45, 20, dt.datetime(2024, 1, 1), None),
              ("P1", 10, 12, dt.datetime(2024, 6, 1), "revised"),
              ("P2", None, None, dt.datetime(2024, 1, 1), None)]
    raw = tables(spark, rows, properties=[prop("P1"), prop("P2")], limits=limits)
    load = plan_load(raw)
    flagged = validation.validate(load.cleaned, load.property_ids, limits=raw.limits)
    r = {x["sheet_row"]: x[validation.REASON] for x in flagged.collect()}
    assert r == {2: "Stay length > 10 nights (implausible outlier)",
                 3: "num_guests > 12 (implausible)", 4: None}


def test_day_month_swap_candidates(spark):
    from staywise.operators import analysis

    rows = [
        # 1 night billed as 2; no swap gives 2 nights
        booking(2, booking_id="a", check_in="2025-02-27 14:00:00", check_out="2025-03-01 10:00:00",
                room_rate="100", revenue="200"),
        # 92 nights billed as 5; check_in 4 Jan read as 1 Apr gives 5
        booking(3, booking_id="b", check_in="2025-01-04 00:00:00", check_out="2025-04-06 00:00:00",
                room_rate="100", revenue="500"),
        # 32 nights billed as 2; check_out 3 Apr read as 4 Mar gives 2
        booking(4, booking_id="e", check_in="2025-03-02 00:00:00", check_out="2025-04-03 00:00:00",
                room_rate="100", revenue="200"),
        booking(5, booking_id="c", room_rate="100", revenue="300"),   # agrees already
        booking(6, booking_id="d", check_in="2025-01-13 00:00:00", check_out="2025-01-20 00:00:00",
                room_rate="100", revenue="200"),                        # day 13: cannot swap
        booking(7, booking_id="f", check_in="2025-01-04 00:00:00", check_out="2025-04-06 00:00:00",
                room_rate="0", revenue="500"),                          # no rate: skipped
    ]
    load = plan_load(tables(spark, rows))
    got = {r["booking_id"]: (r["num_nights"], r["billed_nights"], r["swapped"])
           for r in analysis.day_month_swap_candidates(load.cleaned).collect()}
    assert got == {"b": (92, 5, "check_in"), "e": (32, 2, "check_out")}


def test_empty_load(spark):
    load = plan_load(tables(spark, []))
    assert [(r["issue"], r["count"]) for r in load.summary.collect()] == [
        ("Total raw rows ingested", 0), ("Rows in clean dataset", 0), ("Rows quarantined (total)", 0)]
    assert reports.channel_stats(load.modelled).count() == 0
    assert quality.reason_counts(load.flagged).count() == 0
    audit = quality.audit_report(load.cleaned, load.property_ids)
    assert sorted(r["issue_count"] for r in audit.collect()) == [0] * 7
    stages = load.stage_row_counts
    assert {r["stage"]: r["row_count"] for r in stages.collect()} == {
        "raw_bookings": 0, "raw_properties": 1, "raw_fx": 2, "accepted": 0, "quarantined": 0, "modelled": 0, "dq_summary": 3}
    gates = {r["gate"]: r["passed"] for r in quality.quality_gates(load.flagged, stages, audit).collect()}
    assert all(gates.values())


def test_duplicates_with_a_hot_id_match_a_brute_force(spark):
    import random

    rng = random.Random(7)
    rows, landed = [], dt.datetime(2025, 1, 1)
    for i in range(600):
        # A third of the rows share one id; some ids are null; the rest repeat rarely.
        bid = "HOT" if i % 3 == 0 else (None if i % 17 == 0 else f"B{rng.randrange(150)}")
        f = f"f{rng.randrange(4)}.xlsx"
        rows.append(booking(i + 2, booking_id=bid, source_file=f,
                            landed_at=landed + dt.timedelta(days=int(f[1]))))
    load = plan_load(tables(spark, rows))
    got = {(r["source_file"], r["sheet_row"]): r["_is_duplicate"]
           for r in load.flagged.select("source_file", "sheet_row", "_is_duplicate").collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    seen, expected = set(), {}
    for r in ordered:
        expected[(r[0], r[1])] = r[3] in seen
        seen.add(r[3])
    assert got == expected


def test_huge_amounts_are_summed(spark):
    from staywise.operators import reports

    # Made-up amounts, one beyond the range of exact cents.
    rows = spark.createDataFrame(
        [("b1", "OTA", 1e37, 2, "Lodge", "South Africa"), ("b2", "OTA", 0.1, 4, "Lodge", "South Africa"),
         ("b3", "Direct", 0.2, 1, "Inn", "South Africa"), ("b4", "Direct", 0.1, 2, "Inn", "South Africa")],
        "booking_id string, booking_channel string, revenue_zar double, num_nights long, property_name string, country string")
    top = [(r["property_name"], r["total_revenue_zar"]) for r in reports.top_properties(rows).collect()]
    assert top == [("Lodge", 1e37), ("Inn", 0.3)]
    means = {r["booking_channel"]: r["avg_revenue_zar"] for r in reports.channel_stats(rows).collect()}
    assert means == {"OTA": 5e36, "Direct": 0.15}
