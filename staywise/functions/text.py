"""Text cleaning: white-space stripping and missing-value markers."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.config import CLEANING_SENTINELS, READER_MISSING_MARKERS

# Every character that counts as white space when stripping a cell: all
# Unicode white space plus the information separators U+001C to U+001F.
WHITESPACE_CHARS = "".join(
    ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace()
)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware); null stays null."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def null_if_in(col: Column, values) -> Column:
    """Null where the whole value equals one of ``values`` exactly."""
    return F.when(col.isin(*values), F.lit(None)).otherwise(col)


def reader_missing_to_null(col: Column) -> Column:
    """Apply the workbook reader's missing-value markers (exact, case and padding count)."""
    return null_if_in(col, READER_MISSING_MARKERS)


def trim_and_nullify(col: Column) -> Column:
    """Strip surrounding white space, then turn the text sentinels into null."""
    return null_if_in(strip_whitespace(col), CLEANING_SENTINELS)
