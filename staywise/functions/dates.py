"""Date parsing and durations on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/four-digit-year, one- or two-digit day and month.
SLASH_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
# Four-digit year, month and day, optionally a space and h:mm[:ss[.fraction]].
ISO_TIMESTAMP = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def parse_mixed_timestamp(col: Column) -> Column:
    """Parse day-first slash dates and ISO timestamps into TIMESTAMP_NTZ.

    A value containing '/' must be a real d/M/yyyy date (midnight); any other
    value must be an ISO date with an optional time. Everything else, including
    spreadsheet serials and free text, is null. No session time zone is used.
    """
    slash_date = F.when(
        col.rlike(SLASH_DATE), F.call_function("try_to_date", col, F.lit("d/M/yyyy"))
    )
    iso = F.when(col.rlike(ISO_TIMESTAMP), col.try_cast("timestamp_ntz"))
    return (
        F.when(col.contains("/"), slash_date.cast("timestamp_ntz"))
        .otherwise(iso)
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed 24-hour periods from ``start`` to ``end``, floored, as bigint.

    Both inputs are zone-less timestamps, so their difference is exact and
    does not depend on the session time zone or daylight-saving changes. The
    difference is read as exact seconds (microsecond precision) and floored,
    so 14:00 to 10:00 next day is 0 and half a day backwards is -1.
    """
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return F.floor(seconds / 86400).cast("long")
