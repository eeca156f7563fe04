"""Shared run folders and replace-by-new-version writes.

Outputs are written under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder. Replacing
an output commits a new version folder and records it in an append-only log;
readers resolve the latest committed version. Nothing is ever deleted, so a
failed or concurrent writer can never leave a reader with a half-written or
missing output.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS_LOG = "_versions"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder that all executors can reach"
        )
    return folder.rstrip("/")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path doesn't exist, rather than for any other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared root, unique to this call."""
    return f"{shared_root(spark)}/staywise/{label}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used where one intermediate feeds several outputs or where a result must
    not be recomputed differently after an executor is lost. The written
    table cuts the lineage like a checkpoint, and being columnar, later reads
    only load the columns they use.
    """
    path = new_run_folder(df.sparkSession, "pinned")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, target: str, version: str) -> None:
    """Record ``version`` as the newest committed content of ``target``."""
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode(
        "append"
    ).text(f"{target}/{VERSIONS_LOG}")


def write_uncommitted(df: DataFrame, target: str, write) -> str:
    """Write ``df`` as a new version of ``target`` without publishing it; returns the version."""
    version = _new_version()
    write(df.write, f"{target}/v-{version}")
    return version


def write_new_version(df: DataFrame, target: str, write) -> str:
    """Write ``df`` as a new version of ``target`` with ``write(writer, path)``.

    The version only becomes visible to ``current_version`` once the write has
    fully succeeded. Returns the version folder.
    """
    version = write_uncommitted(df, target, write)
    commit_version(df.sparkSession, target, version)
    return f"{target}/v-{version}"


def current_version(spark: SparkSession, target: str) -> str:
    """Folder of the newest committed version of ``target``."""
    latest = (
        spark.read.text(f"{target}/{VERSIONS_LOG}")
        .agg(F.max("value").alias("v"))
        .first()
    )
    if latest is None or latest["v"] is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return f"{target}/v-{latest['v']}"


def stored_table(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest committed version of a Parquet table, or nothing if it was never written."""
    try:
        folder = current_version(spark, target)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    return spark.read.parquet(folder)
