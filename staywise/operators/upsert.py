"""Current-state table of bookings: the latest valid version of each booking id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise import config
from staywise.functions.dates import parse_mixed_timestamp
from staywise.operators import enrich
from staywise.operators.validation import REASON
from staywise.sources.sheets import ORDER

STATE_COLUMNS = (
    "booking_id", "property_id", "check_in", "check_out", "num_nights", "num_guests",
    "booking_channel", "currency", "room_rate", "revenue", "fx_rate_to_zar", "revenue_zar",
    "created_at", "updated_at",
)


def upsert_candidates(flagged_without_duplicates: DataFrame, clean_fx: DataFrame) -> DataFrame:
    """Valid rows with a booking id, shaped as current-state rows plus their extract order.

    ``flagged_without_duplicates`` is validated without the duplicate rule, so
    a re-sent booking competes on its update time instead of being rejected.
    """
    valid = flagged_without_duplicates.where(
        F.col(REASON).isNull() & F.col("booking_id").isNotNull()
    ).withColumns(
        {
            "booking_channel": F.coalesce(F.col("booking_channel"), F.lit(config.UNKNOWN_CHANNEL)),
            "updated_at": parse_mixed_timestamp(F.col("updated_at")),
        }
    )
    shaped = enrich.with_revenue_zar(enrich.with_fx_rate(enrich.with_num_nights(valid), clean_fx))
    return shaped.select(*STATE_COLUMNS, ORDER)


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``current`` keeping, per booking id, the newest version.

    Newest means the latest updated_at (null counts as earliest), ties going
    to the later row in extract order. The choice is a max over a total
    order, so merging files one at a time gives the same table as merging all
    at once, and an older version never replaces a newer one. The aggregation
    is pre-combined on the map side, so a hot id is reduced before the
    shuffle.
    """
    rows = updates if current is None else current.unionByName(updates)
    rank = F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col(ORDER))
    payload = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "booking_id"], F.col(ORDER))
    latest = rows.groupBy("booking_id").agg(F.max_by(payload, rank).alias("_latest"))
    return latest.select("booking_id", "_latest.*")
