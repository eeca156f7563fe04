"""Join helpers that only broadcast a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.config import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Measuring runs one small job over ``df`` (which must be cheap to compute,
    such as a dimension). Beyond the limits the planner's shuffle join is used.
    """
    row_bytes = F.lit(16 * len(df.columns))
    for field in df.schema:
        if field.dataType.typeName() in ("string", "binary"):
            row_bytes = row_bytes + F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df
