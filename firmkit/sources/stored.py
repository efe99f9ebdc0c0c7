"""Tables that jobs keep between runs.

An update reads the newest version and writes the next one into a folder beside it, so
a failed update leaves the table as it was, and readers see a whole version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, int]:
    """All versions, and the number of the newest (0: none yet)."""
    full = f"{schema}, version bigint"
    try:
        table = spark.read.schema(full).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full), 0
    return table, table.agg(F.max("version")).first()[0] or 0


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest version; an empty table if nothing was stored yet."""
    table, newest = _versions(spark, path, schema)
    return table.where(F.col("version") == newest).drop("version")


def update_stored(spark: SparkSession, path: str, schema: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Write what ``change`` makes of the newest version as the next one."""
    table, newest = _versions(spark, path, schema)
    changed = change(table.where(F.col("version") == newest).drop("version"))
    changed.write.mode("overwrite").parquet(f"{path}/version={newest + 1}")
