"""CSV folders as tables whose column types come from their whole content.

Each value has a set of types that it fits, kept as bits of a number. A column
keeps the types that all its values fit, so one aggregate over the files, which
Spark combines on the map side, finds the types of all columns. Values count as
they stand: a padded number is text. Empty fields are null and fit every type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.sources.csv_files import named, read_csv_text
from staywise.sources.storage import pin

DATE = r"^\d{4}-\d{2}-\d{2}\z"
TIMESTAMP = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
# A column gets the first of these types that all its values fit, and else string.
TYPES = {
    "boolean": lambda text: F.lower(text).isin("true", "false"),
    "bigint": lambda text: text.rlike(r"^[+-]?\d+\z") & text.try_cast("bigint").isNotNull(),
    "double": lambda text: text.rlike(r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"),
    "date": lambda text: text.rlike(DATE) & text.try_cast("date").isNotNull(),
    "timestamp_ntz": lambda text: text.rlike(TIMESTAMP) & text.try_cast("timestamp_ntz").isNotNull(),
}


def _fitting(text: Column) -> Column:
    """The types that a value fits, as bits; null for a null."""
    bits = [F.when(fits(text), F.lit(1 << i)).otherwise(0) for i, fits in enumerate(TYPES.values())]
    return F.when(text.isNotNull(), reduce(lambda a, b: a.bitwiseOR(b), bits))


def column_types(text: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``text`` (all strings): table_name, column_name, position, column_type and non-null values."""
    found = text.agg(*[
        F.struct(F.bit_and(_fitting(named(c))).alias("types"), F.count(named(c)).alias("filled")).alias(f"c{i}")
        for i, c in enumerate(text.columns)
    ])
    entries = []
    for i, name in enumerate(text.columns):
        types = F.col(f"c{i}.types")
        chosen = F.coalesce(*[F.when(types.bitwiseAND(1 << bit) > 0, F.lit(kind)) for bit, kind in enumerate(TYPES)],
                            F.lit("string"))
        entries.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"),
            chosen.alias("column_type"), F.col(f"c{i}.filled").alias("filled")))
    return found.select(F.inline(F.array(*entries)))


def load_inferred_tables(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Register each CSV folder as a temp view of its name, with typed columns; returns the types found.

    The files of a folder have the same header. The types are stored once; the
    views read the files anew and convert only the columns that a query uses.
    """
    texts = {name: read_csv_text(spark, folder) for name, folder in folders.items()}
    found = pin(reduce(DataFrame.unionByName, [column_types(text, name) for name, text in texts.items()]))
    # One row per column of the tables.
    kinds = {(row["table_name"], row["column_name"]): row["column_type"] for row in found.collect()}
    for name, text in texts.items():
        text.select(*[named(c).cast(kinds[name, c]).alias(c) for c in text.columns]).createOrReplaceTempView(name)
    return found
