"""Result CSV files: a folder of part files, each with a header, all strings.

Written with quotes doubled inside quoted values, no white-space trimming and
NULL and '' both as an empty field; read back with a declared all-string
schema (no type inference, so leading zeros and '.0' endings survive) and
multi-line parsing, so values may hold commas, quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESULT_COLUMNS = ("pib", "naziv", "email", "telefon", "kd", "prihod", "broj_zaposlenih", "grad")

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def _same_path(a: str, b: str) -> bool:
    return a.rstrip("/") == b.rstrip("/")


def append_csv(df: DataFrame, path: str) -> None:
    """Append part files with a header to ``path``; earlier files stay as they are."""
    df.write.mode("append").options(**WRITE_OPTIONS).csv(path)


def write_csv_new(df: DataFrame, path: str, input_paths=()) -> None:
    """Write a new CSV folder; refuses to write over one of the inputs."""
    for p in input_paths:
        if _same_path(p, path):
            raise ValueError(f"refusing to overwrite the input folder {path}")
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns=RESULT_COLUMNS, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header as strings (or ``schema`` when given)."""
    return spark.read.options(**_READ_OPTIONS).schema(schema or string_schema(columns)).csv(path)
