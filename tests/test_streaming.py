import datetime as dt

from pyspark.sql import functions as F

from staywise import config
from staywise.operators.validation import with_duplicate_flag
from staywise.sources.storage import pin
from staywise.streaming import load as load_module
from staywise.streaming.load import StreamingBookingLoad
from tests.helpers import booking, counted, tables


def _land(spark, folder, rows):
    spark.createDataFrame(rows, config.BOOKING_ROWS_SCHEMA).coalesce(1).write.parquet(folder)


def test_stream_keeps_seen_ids_across_batches_and_restarts(spark, scratch):
    day1, day2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    first = [booking(2, booking_id="a", source_file="f1", landed_at=day1),
             booking(3, booking_id="b", source_file="f1", landed_at=day1),
             booking(4, booking_id="b", source_file="f1", landed_at=day1)]
    second = [booking(2, booking_id="a", revenue="999", source_file="f2", landed_at=day2),
              booking(3, booking_id="c", currency="XYZ", source_file="f2", landed_at=day2)]
    raw = tables(spark, [])
    load = StreamingBookingLoad(raw.properties, raw.fx, f"{scratch}/out")
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"

    _land(spark, f"{landing}/1", first)
    load.start(f"{landing}/*/*.parquet", checkpoint).awaitTermination()
    _land(spark, f"{landing}/2", second)
    load.start(f"{landing}/*/*.parquet", checkpoint).awaitTermination()
    load.start(f"{landing}/*/*.parquet", checkpoint).awaitTermination()   # nothing new

    modelled = sorted(r["booking_id"] for r in load.modelled(spark).collect())
    reasons = {(r["source_file"], r["sheet_row"]): r["rejection_reason"]
               for r in load.quarantine(spark).collect()}
    assert modelled == ["a", "b"]
    assert reasons == {("f1", 4): config.REASON_DUPLICATE, ("f2", 2): config.REASON_DUPLICATE,
                       ("f2", 3): config.REASON_CURRENCY}
    summary = [(r["issue"], r["count"]) for r in load.dq_summary(spark).collect()]
    assert summary[:3] == [("Total raw rows ingested", 5), ("Rows in clean dataset", 2),
                           ("Rows quarantined (total)", 3)]

    # A replayed batch that was already committed writes nothing.
    last = load.commits(spark).orderBy(F.desc("batch_id")).first()
    load.process_batch(spark.createDataFrame(second, config.BOOKING_ROWS_SCHEMA), last["batch_id"], last["stream"])
    assert load.quarantine(spark).count() == 3

    # Another stream's batch with the same number is loaded.
    other = [booking(2, booking_id="d", source_file="f3", landed_at=day2)]
    load.process_batch(spark.createDataFrame(other, config.BOOKING_ROWS_SCHEMA), last["batch_id"], "other")
    assert sorted(r["booking_id"] for r in load.modelled(spark).collect()) == ["a", "b", "d"]


def test_batch_is_read_once(spark, scratch):
    raw = tables(spark, [booking(row, booking_id=str(row)) for row in range(2, 12)])
    batch, computed = counted(raw.bookings)
    load = StreamingBookingLoad(raw.properties, raw.fx, scratch)
    load.process_batch(batch, 0)
    assert load.modelled(spark).count() == 10
    assert computed.value == 10


def test_ids_known_from_before_are_duplicates(spark):
    rows = tables(spark, [booking(2, booking_id="a"), booking(3, booking_id="b"), booking(4, booking_id="b"),
                          booking(5, booking_id=None), booking(6, booking_id="")]).bookings
    known = spark.createDataFrame([("a",), (None,), ("z",)], "booking_id string")
    flagged = with_duplicate_flag(rows, known_ids=known)
    assert {r["sheet_row"]: r["_is_duplicate"] for r in flagged.collect()} == {2: True, 3: False, 4: True, 5: True, 6: False}


def test_accepted_rows_are_stored_once_besides_the_outputs(spark, scratch, monkeypatch):
    stored = []

    def noted(df):
        table = pin(df)
        if "revenue" in table.columns:
            stored.append(table.count())
        return table

    monkeypatch.setattr(load_module, "pin", noted)
    day2 = dt.datetime(2025, 1, 2)
    raw = tables(spark, [booking(2, booking_id="a"), booking(3, booking_id=None), booking(4, booking_id="a"),
                         booking(5, booking_id=None), booking(6, booking_id="b", revenue="0", landed_at=day2)])
    load = StreamingBookingLoad(raw.properties, raw.fx, scratch)
    load.process_batch(raw.bookings, 0)
    assert stored == [5, 3]
    assert sorted(r["sheet_row"] for r in load.quarantine(spark).collect()) == [4, 5, 6]
    assert {tuple(r) for r in load.reason_counts_by_landing_day(spark).collect()} == {
        (dt.date(2025, 1, 1), config.REASON_DUPLICATE, 2), (day2.date(), config.REASON_REVENUE_NONPOSITIVE, 1)}
    assert [r["count"] for r in load.dq_summary(spark).collect()] == [5, 2, 3, 2, 1]
