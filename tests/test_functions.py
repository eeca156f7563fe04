import datetime as dt

import pytest
from pyspark.sql import functions as F

from staywise.functions.codes import map_channel, map_currency, standardise_country, upper_code
from staywise.functions.dates import parse_mixed_timestamp, whole_days_between
from staywise.functions.money import half_up_mean, round_half_even_cents
from staywise.functions.numbers import parse_money, parse_plain_number
from staywise.functions.text import reader_missing_to_null, strip_whitespace, trim_and_nullify


def one(spark, value, fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("  a b \t", "a b"), (" x ", "x"), ("\x1cx\x1f", "x"), ("   ", ""),
    (" y　", "y"), (None, None),
])
def test_strip_whitespace(spark, raw, expected):
    assert one(spark, raw, strip_whitespace) == expected


@pytest.mark.parametrize("raw,expected", [
    (" nan ", None), ("<NA>", None), ("NaN", "NaN"), ("N/A", "N/A"), ("  ", ""),
])
def test_trim_and_nullify(spark, raw, expected):
    assert one(spark, raw, trim_and_nullify) == expected


@pytest.mark.parametrize("raw,expected", [
    ("", None), ("N/A", None), (" N/A", " N/A"), ("null", None), ("n/a", None), ("x", "x"),
])
def test_reader_markers(spark, raw, expected):
    assert one(spark, raw, reader_missing_to_null) == expected


@pytest.mark.parametrize("raw,expected", [
    ("6/5/2025", dt.datetime(2025, 5, 6)),
    ("06/04/2024", dt.datetime(2024, 4, 6)),
    ("05/16/2025", None), ("2025/05/16", None), ("31/02/2025", None), ("16/05/25", None),
    ("16/05/2025 10:00", None), ("45670", None), ("TBC", None), ("", None), (None, None),
    ("2025-01-13 00:00:00", dt.datetime(2025, 1, 13)),
    ("2025-01-13 14:05", dt.datetime(2025, 1, 13, 14, 5)),
    ("2025-02-30", None),
])
def test_parse_mixed_timestamp(spark, raw, expected):
    assert one(spark, raw, parse_mixed_timestamp) == expected


@pytest.mark.parametrize("raw,expected", [
    ("R 1,200.50", 1200.5), ("12,5", 125.0), ("-$5", -5.0), ("2.0", 2.0), (" 300 ", 300.0),
    ("US$100", None), ("r100", None), ("(100)", None), ("two", None), ("NaN", None),
    ("inf", None), ("5d", None), ("1e400", None), ("", None), ("£ 7", 7.0), ("€1e3", 1000.0),
])
def test_parse_money(spark, raw, expected):
    assert one(spark, raw, parse_money) == expected


@pytest.mark.parametrize("raw,expected", [
    ("42.0", 42.0), ("42", 42.0), ("1,200", None), ("many", None), ("tbc", None), ("NaN", None),
])
def test_parse_plain_number(spark, raw, expected):
    assert one(spark, raw, parse_plain_number) == expected


@pytest.mark.parametrize("raw,expected", [
    ("usd", "USD"), (" US$ ", "USD"), ("$", "USD"), ("Euro", "EUR"), ("€", "EUR"), ("£", "GBP"),
    ("R", "ZAR"), ("zar", "ZAR"), ("Rand", None), ("U.S.D", None), ("XYZ", None), ("JPY", None),
    ("", None), (None, None),
])
def test_map_currency(spark, raw, expected):
    assert one(spark, raw, map_currency) == expected


@pytest.mark.parametrize("raw,expected", [
    ("DIRECT", "Direct"), ("website", "Website"), ("o.t.a", "OTA"), ("O.T.A.", None),
    ("travel  agent", "Travel Agent"), ("Travel Agent", "Travel Agent"), ("travel   agent", None),
    ("Walk-in", None), ("Phone", None),
])
def test_map_channel(spark, raw, expected):
    assert one(spark, raw, map_channel) == expected


@pytest.mark.parametrize("raw,expected", [
    ("S.Africa", "South Africa"), ("S. Africa", "South Africa"), ("s. africa", "s. africa"),
    ("S. AFRICA", "S. AFRICA"), ("Kenya", "Kenya"), (None, None),
])
def test_standardise_country(spark, raw, expected):
    assert one(spark, raw, standardise_country) == expected


def test_upper_code(spark):
    assert one(spark, " euro ", upper_code) == "EURO"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Africa/Johannesburg"])
def test_whole_days_between_is_zone_free(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame(
            [
                (dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 10, 2, 30), 1),
                (dt.datetime(2025, 3, 1, 14, 0), dt.datetime(2025, 3, 2, 10, 0), 0),
                (dt.datetime(2025, 3, 2, 0, 0), dt.datetime(2025, 3, 1, 12, 0), -1),
                (dt.datetime(2025, 1, 1), dt.datetime(2025, 4, 1), 90),
            ],
            "a timestamp_ntz, b timestamp_ntz, expected long",
        )
        got = rows.select(whole_days_between(F.col("a"), F.col("b")).alias("n"), "expected").collect()
        assert all(r["n"] == r["expected"] for r in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("x,expected", [(0.125, 0.12), (1.015, 1.01), (0.545, 0.55), (2.5, 2.5)])
def test_round_half_even_cents(spark, x, expected):
    assert one(spark, x, round_half_even_cents, "double") == expected


def test_half_up_mean(spark):
    df = spark.createDataFrame([(133, 20), (-133, 20), (5, 0), (1, 3)], "s long, n long")
    got = [r[0] for r in df.select(half_up_mean(F.col("s"), F.col("n"), 1)).collect()]
    assert got == [6.7, -6.7, None, 0.3]
