"""One best record per company, each field with its newest known value.

A company's state holds, per field, the newest value and its age. States combine by
taking minima, in any order and any number of times. So rows that come late or twice
give the same table as one run over everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmkit.operators.results import VALUE_COLUMNS

MASTER_FIELDS = tuple(c for c in VALUE_COLUMNS if c != "pib")
STATES = "pib string, " + ", ".join(f"{c} struct<age: bigint, value: string>" for c in MASTER_FIELDS) + ", updated_at timestamp"


def _dated(column: str) -> Column:
    """The value with its negated time, so that the minimum is the newest, then the smallest; NULL if it says nothing."""
    known = F.col(column).isNotNull() & (F.col(column) != "")
    return F.when(known, F.struct((-F.unix_micros("updated_at")).alias("age"), F.col(column).alias("value")))


def merge_companies(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored states (:data:`STATES`) with new rows merged in.

    ``rows`` holds normalised values and their time ``updated_at``. Companies that
    ``stored`` lacks are added; those without new rows stay as they are. Rows without
    a tax ID are left out.
    """
    known = rows.where(F.col("pib").isNotNull() & (F.col("pib") != ""))
    new = known.select("pib", *[_dated(c).alias(c) for c in MASTER_FIELDS], "updated_at")
    return stored.unionByName(new).groupBy("pib").agg(*[F.min(c).alias(c) for c in MASTER_FIELDS], F.max("updated_at").alias("updated_at"))


def company_records(states: DataFrame) -> DataFrame:
    """The values of the states: one record per company."""
    return states.select("pib", *[F.col(f"{c}.value").alias(c) for c in MASTER_FIELDS], "updated_at")
