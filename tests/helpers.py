"""Builders of small raw tables for tests."""

from __future__ import annotations

import datetime as dt

from staywise import config
from staywise.sources.sheets import LandedTables

LANDED = dt.datetime(2025, 1, 1, 8, 0, 0)


def booking(row, booking_id="B1", property_id="P1", check_in="2025-03-01 00:00:00",
            check_out="2025-03-04 00:00:00", num_guests="2", room_rate="100", currency="ZAR",
            revenue="300", booking_channel="Direct", created_at="2025-02-01 09:00:00",
            updated_at=None, source_file="f1.xlsx", landed_at=LANDED):
    return (source_file, row, landed_at, booking_id, property_id, check_in, check_out, num_guests,
            room_rate, currency, revenue, booking_channel, created_at, updated_at)


def prop(property_id="P1", name="Lodge", country="South Africa", region="Cape", rooms="10"):
    return (property_id, name, country, region, rooms)


def tables(spark, bookings, properties=None, fx=None, limits=None) -> LandedTables:
    properties = properties if properties is not None else [prop()]
    fx = fx if fx is not None else [(2, "ZAR", "1", "2025-01-01"), (3, "USD", "18.5", "2025-01-01")]
    return LandedTables(
        bookings=spark.createDataFrame(bookings, config.BOOKING_ROWS_SCHEMA),
        properties=spark.createDataFrame(properties, config.PROPERTY_SHEET_SCHEMA),
        fx=spark.createDataFrame(fx, config.FX_SHEET_SCHEMA),
        limits=spark.createDataFrame(limits or [], config.STAY_LIMITS_SCHEMA),
    )


def counted(df):
    """The same rows, and a counter of how often one of them was computed."""
    computed = df.sparkSession.sparkContext.accumulator(0)

    def count(row):
        computed.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(count), df.schema), computed


def shuffled_bytes(spark, action):
    """Bytes of the shuffle files that ``action`` adds to a local session."""
    def files():
        kept = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
        return {kept.apply(i).getPath(): kept.apply(i).length() for i in range(kept.size())}

    before = files()
    action()
    return sum(size for path, size in files().items() if path not in before and path.endswith(".data"))
