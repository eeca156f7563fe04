"""Constants that define the cleaning, validation and output layouts."""

from __future__ import annotations

from pyspark.sql import types as T

# Default stay limits; a stay longer than this many nights, or a party larger
# than this many guests, is rejected.
MAX_NIGHTS = 90
MAX_GUESTS = 30

# Reporting currency that all revenue is converted to.
REPORTING_CURRENCY = "ZAR"

# Booking currency spellings (lower-cased, trimmed) and the code each maps to.
CURRENCY_SYNONYMS = {
    "usd": "USD", "us$": "USD", "$": "USD",
    "eur": "EUR", "euro": "EUR", "€": "EUR",
    "gbp": "GBP", "£": "GBP",
    "zar": "ZAR", "r": "ZAR",
}
KNOWN_CURRENCIES = ("USD", "EUR", "GBP", "ZAR")

# Booking channel spellings (lower-cased, trimmed) and the label each maps to.
CHANNEL_SYNONYMS = {
    "direct": "Direct",
    "website": "Website",
    "ota": "OTA",
    "o.t.a": "OTA",
    "travel agent": "Travel Agent",
    "travel  agent": "Travel Agent",
}
UNKNOWN_CHANNEL = "Unknown"
KNOWN_CHANNELS = ("Direct", "Website", "OTA", "Travel Agent", UNKNOWN_CHANNEL)

# Whole-cell texts that the workbook reader treats as a missing value.
READER_MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Texts that the cleaning step turns into nulls after trimming (case counts).
CLEANING_SENTINELS = ("nan", "<NA>")

# Rejection reasons, in rule priority order.
REASON_DUPLICATE = "Duplicate booking_id – second occurrence removed"
REASON_CHECK_IN = "check_in could not be parsed"
REASON_CHECK_OUT = "check_out could not be parsed"
REASON_DATE_ORDER = "check_out on or before check_in"
REASON_REVENUE_NULL = "Revenue is missing"
REASON_REVENUE_NONPOSITIVE = "Revenue is zero or negative"
REASON_GUESTS_NULL = "num_guests is missing"
REASON_ORPHAN = "property_id not found in properties table"
REASON_CURRENCY = "Currency unknown or unmappable"


def reason_max_nights(limit) -> str:
    return f"Stay length > {limit} nights (implausible outlier)"


def reason_max_guests(limit) -> str:
    return f"num_guests > {limit} (implausible)"


# Data-quality summary labels.
SUMMARY_RAW = ("Total raw rows ingested", "—")
SUMMARY_KEPT = ("Rows in clean dataset", "Kept")
SUMMARY_QUARANTINED = ("Rows quarantined (total)", "Quarantined")
RESOLUTION_QUARANTINED = "Quarantined"

# Audit check names.
AUDIT_DUPLICATES = "Duplicate booking_id"
AUDIT_DATE_ORDER = "check_out on or before check_in"
AUDIT_ORPHANS = "Orphaned property_id (no match in properties)"
AUDIT_REVENUE = "Missing or non-positive revenue"
AUDIT_GUESTS_NULL = "Missing num_guests"
AUDIT_CURRENCY = "Unknown/unmappable currency"


def audit_guests_max_name(limit) -> str:
    return f"num_guests > {limit} (implausible)"


# Raw workbook columns.
BUSINESS_COLUMNS = (
    "booking_id", "property_id", "check_in", "check_out", "num_guests",
    "room_rate", "currency", "revenue", "booking_channel", "created_at",
    "updated_at",
)
LANDING_COLUMNS = ("source_file", "sheet_row", "landed_at")
DATE_COLUMNS = ("check_in", "check_out", "created_at")
AMOUNT_COLUMNS = ("num_guests", "room_rate", "revenue")

BOOKING_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
)
PROPERTY_SHEET_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("property_id", "property_name", "country", "region", "room_count")]
)
FX_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("sheet_row", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("exchange_rate", T.StringType()),
        T.StructField("rate_date", T.StringType()),
    ]
)
STAY_LIMITS_SCHEMA = T.StructType(
    [
        T.StructField("property_id", T.StringType()),
        T.StructField("max_nights", T.IntegerType()),
        T.StructField("max_guests", T.IntegerType()),
        T.StructField("set_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)

# Cleaned booking columns in their output order.
CLEAN_BOOKING_COLUMNS = (
    "source_file", "sheet_row", "booking_id", "property_id", "check_in",
    "check_out", "num_guests", "room_rate", "currency", "revenue",
    "booking_channel", "created_at", "updated_at",
)

# Modelled booking layout.
MODELLED_SCHEMA = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("property_id", T.StringType()),
        T.StructField("property_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("check_in", T.TimestampNTZType()),
        T.StructField("check_out", T.TimestampNTZType()),
        T.StructField("num_nights", T.LongType()),
        T.StructField("num_guests", T.DoubleType()),
        T.StructField("booking_channel", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("room_rate", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("fx_rate_to_zar", T.DoubleType()),
        T.StructField("revenue_zar", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
MODELLED_COLUMNS = tuple(f.name for f in MODELLED_SCHEMA.fields)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("booking_id", T.StringType()),
        T.StructField("property_id", T.StringType()),
        T.StructField("check_in", T.TimestampNTZType()),
        T.StructField("check_out", T.TimestampNTZType()),
        T.StructField("num_guests", T.DoubleType()),
        T.StructField("room_rate", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("booking_channel", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("rejection_reason", T.StringType()),
    ]
)
QUARANTINE_COLUMNS = tuple(f.name for f in QUARANTINE_SCHEMA.fields)

DQ_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("issue", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("resolution", T.StringType()),
    ]
)

# Largest dimension that is shipped to every executor in a broadcast join, in
# rows and in bytes; anything larger is joined with a shuffle.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024
