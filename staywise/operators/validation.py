"""Validation rules, first-reason assignment and the accepted/quarantine split.

Rules are (name, reason, predicate) triples in priority order; callers can
pass their own list. A row's reason is that of the first rule flagging it. A
null comparison never flags a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise import config
from staywise.functions.dates import whole_days_between
from staywise.operators.cleaning import CLEANED_BOOKINGS_SQL, CLEANED_PROPERTIES_SQL
from staywise.operators.joins import broadcast_if_small
from staywise.sources.sheets import ORDER, extract_order
from staywise.sources.storage import pin

REASON = "rejection_reason"
HIT_PREFIX = "_hit_"


@dataclass(frozen=True)
class Rule:
    """One validation rule: a stable name, its reason text and a row predicate."""

    name: str
    reason: Column | str
    predicate: Column

    def reason_col(self) -> Column:
        return self.reason if isinstance(self.reason, Column) else F.lit(self.reason)


def with_duplicate_flag(cleaned: DataFrame, id_col: str = "booking_id", known_ids: DataFrame | None = None,
                        repeated_ids: DataFrame | None = None) -> DataFrame:
    """Add ``_is_duplicate``: an earlier row in extract order, or among ``known_ids``, has the same id.

    Null ids are equal to each other. The first row of each id that occurs
    more than once comes from a grouped minimum, which Spark pre-aggregates on
    the map side. These few ids are stored and joined back: as a broadcast while
    their counted number is small, so that the bookings need no shuffle, and
    otherwise by a shuffle of two plain tables, where adaptive execution can
    split an id that very many rows share.

    A caller that has counted the rows of each id passes the ids with several
    as ``repeated_ids``; only their rows are then searched for the first.
    """
    if ORDER not in cleaned.columns:
        cleaned = cleaned.withColumn(ORDER, extract_order())
    keyed = cleaned.withColumns(
        {"_id_key": F.coalesce(F.col(id_col), F.lit("")), "_id_null": F.col(id_col).isNull()}
    )
    candidates = keyed
    if repeated_ids is not None:
        repeated_keys = repeated_ids.select(
            F.coalesce(F.col(id_col), F.lit("")).alias("_id_key"), F.col(id_col).isNull().alias("_id_null"))
        candidates = keyed.join(broadcast_if_small(repeated_keys), ["_id_key", "_id_null"], "left_semi")
    repeated = (
        candidates.groupBy("_id_key", "_id_null")
        .agg(F.min(ORDER).alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .where("_rows > 1").drop("_rows")
    )
    duplicate = F.coalesce(F.col(ORDER) > F.col("_first"), F.lit(False))
    if known_ids is not None:
        known = known_ids.select(
            F.coalesce(F.col(id_col), F.lit("")).alias("_id_key"), F.col(id_col).isNull().alias("_id_null"),
            F.lit(True).alias("_known"),
        )
        repeated = repeated.unionByName(known, allowMissingColumns=True).groupBy("_id_key", "_id_null").agg(
            F.min("_first").alias("_first"), F.max("_known").alias("_known"))
        duplicate = duplicate | F.coalesce(F.col("_known"), F.lit(False))
    return (
        keyed.join(broadcast_if_small(pin(repeated)), ["_id_key", "_id_null"], "left")
        .withColumn("_is_duplicate", duplicate)
        .drop("_id_key", "_id_null", "_first", "_known")
    )


def with_listed_flag(cleaned: DataFrame, property_ids: DataFrame) -> DataFrame:
    """Add ``_listed``: the booking's property id is among ``property_ids``.

    A left join on the distinct ids with a marker column; a null id never
    matches. The id set grows with the property sheet, so the join strategy is
    left to the planner: adaptive execution broadcasts it when its measured
    size is small and shuffles otherwise.
    """
    marker = property_ids.select(
        F.col("property_id").alias("_listed_id"), F.lit(True).alias("_listed")
    )
    return (
        cleaned.join(marker, F.col("property_id") == F.col("_listed_id"), "left")
        .withColumn("_listed", F.coalesce(F.col("_listed"), F.lit(False)))
        .drop("_listed_id")
    )


def latest_stay_limits(limits: DataFrame) -> DataFrame:
    """Per property, the limits of its latest setting (smaller limit on equal set_at)."""
    latest = limits.groupBy("property_id").agg(F.max("set_at").alias("_latest"))
    return (
        limits.join(latest, ["property_id"])
        .where(F.col("set_at") == F.col("_latest"))
        .groupBy("property_id")
        .agg(
            F.min("max_nights").alias("_limit_nights"),
            F.min("max_guests").alias("_limit_guests"),
        )
    )


def with_property_limits(cleaned: DataFrame, limits: DataFrame,
                         max_nights: int = config.MAX_NIGHTS,
                         max_guests: int = config.MAX_GUESTS) -> DataFrame:
    """Add ``_limit_nights`` and ``_limit_guests`` per row, falling back to the defaults."""
    per_property = latest_stay_limits(limits).withColumnRenamed("property_id", "_limits_id")
    return (
        cleaned.join(per_property, F.col("property_id") == F.col("_limits_id"), "left")
        .withColumns(
            {
                "_limit_nights": F.coalesce(F.col("_limit_nights"), F.lit(max_nights)),
                "_limit_guests": F.coalesce(F.col("_limit_guests"), F.lit(max_guests)),
            }
        )
        .drop("_limits_id")
    )


def booking_rules(max_nights: int | Column = config.MAX_NIGHTS,
                  max_guests: int | Column = config.MAX_GUESTS,
                  check_duplicates: bool = True) -> list[Rule]:
    """The booking rules in priority order.

    Expects ``_is_duplicate`` (when ``check_duplicates``) and ``_listed``.
    Limits may be numbers or per-row columns; their values appear in the
    reason texts.
    """
    check_in, check_out = F.col("check_in"), F.col("check_out")
    revenue, guests = F.col("revenue"), F.col("num_guests")
    if isinstance(max_nights, Column):
        nights_reason = F.concat(
            F.lit("Stay length > "), max_nights.cast("string"), F.lit(" nights (implausible outlier)")
        )
    else:
        nights_reason = config.reason_max_nights(max_nights)
    if isinstance(max_guests, Column):
        guests_reason = F.concat(
            F.lit("num_guests > "), max_guests.cast("string"), F.lit(" (implausible)")
        )
    else:
        guests_reason = config.reason_max_guests(max_guests)
    nights_limit = max_nights if isinstance(max_nights, Column) else F.lit(max_nights)
    guests_limit = max_guests if isinstance(max_guests, Column) else F.lit(max_guests)

    rules = []
    if check_duplicates:
        rules.append(Rule("duplicate_id", config.REASON_DUPLICATE, F.col("_is_duplicate")))
    rules += [
        Rule("check_in_null", config.REASON_CHECK_IN, check_in.isNull()),
        Rule("check_out_null", config.REASON_CHECK_OUT, check_out.isNull()),
        Rule("date_order", config.REASON_DATE_ORDER, check_out <= check_in),
        Rule("max_nights", nights_reason,
             whole_days_between(check_in, check_out) > nights_limit),
        Rule("revenue_null", config.REASON_REVENUE_NULL, revenue.isNull()),
        Rule("revenue_nonpositive", config.REASON_REVENUE_NONPOSITIVE,
             revenue <= 0),
        Rule("guests_null", config.REASON_GUESTS_NULL, guests.isNull()),
        Rule("max_guests", guests_reason, guests > guests_limit),
        Rule("orphan_property", config.REASON_ORPHAN, ~F.col("_listed")),
        Rule("unknown_currency", config.REASON_CURRENCY, F.col("currency").isNull()),
    ]
    return rules


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add one ``_hit_<rule>`` flag per rule and ``rejection_reason`` (first hit wins)."""
    hits = {HIT_PREFIX + r.name: F.coalesce(r.predicate, F.lit(False)) for r in rules}
    flagged = df.withColumns(hits)
    reason = None
    for r in rules:
        hit = F.col(HIT_PREFIX + r.name)
        reason = F.when(hit, r.reason_col()) if reason is None else reason.when(hit, r.reason_col())
    return flagged.withColumn(REASON, reason if reason is not None else F.lit(None).cast("string"))


def validate(cleaned: DataFrame, property_ids: DataFrame,
             max_nights: int = config.MAX_NIGHTS, max_guests: int = config.MAX_GUESTS,
             limits: DataFrame | None = None, check_duplicates: bool = True) -> DataFrame:
    """Cleaned booking rows with rule flags and their winning rejection reason.

    Every row is kept. Duplicates are judged over all rows in extract order,
    before any other rule, so a first occurrence that fails another rule still
    makes its later copies duplicates. With ``limits`` (a stay_limits table),
    nights and guests are checked against each property's latest limits.
    """
    df = with_duplicate_flag(cleaned) if check_duplicates else cleaned
    df = with_listed_flag(df, property_ids)
    if limits is not None:
        df = with_property_limits(df, limits, max_nights, max_guests)
        rules = booking_rules(F.col("_limit_nights"), F.col("_limit_guests"), check_duplicates)
    else:
        rules = booking_rules(max_nights, max_guests, check_duplicates)
    return apply_rules(df, rules)


def accepted_rows(flagged: DataFrame) -> DataFrame:
    """Rows without a reason, channel defaulted to 'Unknown', without the reason column."""
    return (
        flagged.where(F.col(REASON).isNull())
        .withColumn("booking_channel",
                    F.coalesce(F.col("booking_channel"), F.lit(config.UNKNOWN_CHANNEL)))
        .drop(REASON)
    )


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Rejected rows with their cleaned values and reason (channel left as cleaned)."""
    return flagged.where(F.col(REASON).isNotNull()).select(*config.QUARANTINE_COLUMNS)


def rule_hits(flagged: DataFrame, rules: list[Rule]) -> DataFrame:
    """All rows each rule flags, overlaps included; rules with no hits are omitted.

    One pass: a single conditional aggregate over the flag columns, then an
    unpivot of the one-row result.
    """
    counts = flagged.agg(
        *[F.count_if(F.col(HIT_PREFIX + r.name)).alias(r.name) for r in rules]
    )
    stacked = counts.unpivot([], [r.name for r in rules], "rule", "hits")
    reasons = flagged.sparkSession.createDataFrame(
        [(r.name, r.reason) for r in rules if isinstance(r.reason, str)], "rule string, reason string"
    )
    return (
        stacked.join(F.broadcast(reasons), "rule")
        .where(F.col("hits") > 0)
        .select("reason", F.col("hits").cast("long").alias("hits"))
    )


# --------------------------------------------------------------------------
# DuckDB SQL: every cleaned row with its rule hits and reason.

NIGHTS_SQL = "CAST(floor((epoch_us(check_out) - epoch_us(check_in)) / 86400000000.0) AS BIGINT)"

_HITS_SQL = f"""
SELECT cb.*,
  ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY landed_at, source_file, sheet_row) > 1 AS h_duplicate_id,
  check_in IS NULL AS h_check_in_null,
  check_out IS NULL AS h_check_out_null,
  COALESCE(check_out <= check_in, false) AS h_date_order,
  COALESCE({NIGHTS_SQL} > 90, false) AS h_max_nights,
  revenue IS NULL AS h_revenue_null,
  COALESCE(revenue <= 0, false) AS h_revenue_nonpositive,
  num_guests IS NULL AS h_guests_null,
  COALESCE(num_guests > 30, false) AS h_max_guests,
  NOT COALESCE(property_id IN (SELECT property_id FROM cp WHERE property_id IS NOT NULL), false) AS h_orphan_property,
  currency IS NULL AS h_unknown_currency
FROM cb
"""

VALIDATED_BOOKINGS_SQL = f"""
SELECT h.*, CASE
  WHEN h_duplicate_id THEN 'Duplicate booking_id – second occurrence removed'
  WHEN h_check_in_null THEN 'check_in could not be parsed'
  WHEN h_check_out_null THEN 'check_out could not be parsed'
  WHEN h_date_order THEN 'check_out on or before check_in'
  WHEN h_max_nights THEN 'Stay length > 90 nights (implausible outlier)'
  WHEN h_revenue_null THEN 'Revenue is missing'
  WHEN h_revenue_nonpositive THEN 'Revenue is zero or negative'
  WHEN h_guests_null THEN 'num_guests is missing'
  WHEN h_max_guests THEN 'num_guests > 30 (implausible)'
  WHEN h_orphan_property THEN 'property_id not found in properties table'
  WHEN h_unknown_currency THEN 'Currency unknown or unmappable'
END AS rejection_reason
FROM ({_HITS_SQL}) h
"""

# CTEs cb (cleaned bookings), cp (cleaned properties) and vb (validated rows).
VALIDATED_CTES_SQL = (
    f"cb AS ({CLEANED_BOOKINGS_SQL}), cp AS ({CLEANED_PROPERTIES_SQL}), "
    f"vb AS ({VALIDATED_BOOKINGS_SQL})"
)
