"""The three input tables, read from a folder of Parquet files.

``key_lines``      one row per physical line of an uploaded key file,
``captured_pages`` one row per capture of a directory URL,
``result_rows``    one row per data row of an earlier result CSV file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def key_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "key_lines")


def captured_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "captured_pages")


def result_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "result_rows")


def spread(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Deal rows by ``keys`` (``page_id`` if none are given) for work that takes much time or memory per row.

    Takes ``partitions``, or the session's ``spark.sql.shuffle.partitions``,
    for inputs of every size; adaptive execution does not merge them.
    """
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *(keys or ("page_id",)))
