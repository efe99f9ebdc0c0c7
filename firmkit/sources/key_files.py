"""Key files as UTF-8 text, one key per line, into key_lines-shaped rows.

Line numbers are rebuilt without reading a file in one task: the text reader
splits files; within a split, rows keep file order (monotonically increasing
ids grow with it), so a line's number is the count of lines in earlier
splits of its file plus its place in its own split. Split sizes and id
bases come from small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmkit.session import materialize


def read_key_files(spark: SparkSession, path: str) -> DataFrame:
    """Columns: line_id, batch_name, line_no, value, submitted_at (file modification time).

    ``line_id`` is made from the file's path and the line number, so it stays the
    same however the file is split.
    """
    raw = spark.read.option("encoding", "UTF-8").text(path).select(
        F.col("value"),
        F.col("_metadata.file_name").alias("batch_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("submitted_at"),
        F.monotonically_increasing_id().alias("rid"),
    )
    # Pin the ids in the shared checkpoint folder: both uses below must see
    # the same ids, even if a task is retried on another executor.
    raw = materialize(raw, "key_file_lines")
    splits = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("rid").alias("base")
    )
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_path", "block_start", "base", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    line_no = (F.col("offset") + F.col("rid") - F.col("base") + 1).cast("int")
    return raw.join(splits, ["file_path", "block_start"]).select(
        F.xxhash64("file_path", line_no).alias("line_id"),
        "batch_name",
        line_no.alias("line_no"),
        "value",
        "submitted_at",
    )
