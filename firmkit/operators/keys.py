"""Key files: cleaning, numbering and reports over submitted tax IDs.

Lines are ordered by (submitted_at, batch_name, line_no). Numbering them
without gaps is a global prefix sum; it is done without a single-task window
over the lines: lines are cut into (file, line range) groups, a small
aggregate gives each group's size, windows over those sizes (first over days,
then over the groups of each day) give each group's offset, and rows are
numbered only within their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmkit.functions import rules as R
from firmkit.sources.tables import spread

# Lines per numbering group; bounds the rows one task sorts for seq.
SEQ_GROUP_LINES = 1 << 16
FILE_ORDER = ("submitted_at", "batch_name")


def cleaned_lines(key_lines: DataFrame) -> DataFrame:
    """Every line with its cleaned key (BOM and surrounding white space removed)."""
    return key_lines.select(
        "line_id", "batch_name", "line_no", "submitted_at", R.clean_key("value").alias("pib")
    )


def submitted_keys(key_lines: DataFrame) -> DataFrame:
    """Cleaned lines without the blank ones, not numbered."""
    return cleaned_lines(key_lines).where(F.col("pib") != "")


def read_keys(key_lines: DataFrame, group_lines: int = SEQ_GROUP_LINES) -> DataFrame:
    """Numbered keys: seq, line_id, batch_name, line_no, pib, submitted_at.

    Blank lines are dropped; repeated keys each keep their own row; seq runs
    from 1 in line order without gaps.
    """
    lines = submitted_keys(key_lines).withColumn("grp", F.floor(F.col("line_no") / group_lines))
    group_keys = [*FILE_ORDER, "grp"]
    sizes = lines.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("day", F.floor(F.unix_micros("submitted_at") / 86_400_000_000))
    # Only days, of which there are few, are ordered in one task.
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = sizes.groupBy("day").agg(F.sum("n").alias("n")).select(
        "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("day_offset")
    )
    before = Window.partitionBy("day").orderBy(*group_keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sizes.withColumn("in_day", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(days, "day")
        .select(*group_keys, (F.col("day_offset") + F.col("in_day")).alias("offset"))
    )
    inside = Window.partitionBy(*group_keys).orderBy("line_no", "line_id")
    return (
        spread(lines, *group_keys).join(offsets, group_keys)
        .withColumn("seq", (F.col("offset") + F.row_number().over(inside)).cast("long"))
        .select("seq", "line_id", "batch_name", "line_no", "pib", "submitted_at")
    )


def invalid_keys(keys: DataFrame) -> DataFrame:
    """Keys that are not eight ASCII digits, with the reason and a suggested fix."""
    digits_only = F.col("pib").rlike(r"^[0-9]+\z")
    fixed = R.pad_tax_id("pib")
    return keys.where(~R.is_tax_id("pib")).select(
        "seq",
        "line_id",
        "pib",
        F.when(digits_only, F.lit("length")).otherwise(F.lit("characters")).alias("reason"),
        F.when(R.is_tax_id(fixed), fixed).alias("suggested"),
    )


def repeated_keys(keys: DataFrame) -> DataFrame:
    """Keys submitted more than once: how often, in how many files, first seq.

    Counted per file first, so that a key on very many lines does not gather in one task.
    """
    per_file = spread(keys, "pib", "batch_name").groupBy("pib", "batch_name").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("seq"))
    return (
        spread(per_file, "pib")
        .groupBy("pib")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count("batch_name").alias("n_batches"),
            F.min("seq").alias("first_seq"),
        )
        .where(F.col("n_lines") >= 2)
    )


def search_urls(keys: DataFrame, root: str = R.DIRECTORY_ROOT) -> DataFrame:
    """The directory search URL of every distinct key."""
    return keys.select("pib").distinct().select("pib", R.search_url("pib", root).alias("search_url"))


def keys_submitted_daily(keys: DataFrame) -> DataFrame:
    """Per UTC day: files, keys, distinct keys and keys never submitted before."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("submitted_at") / 86_400_000_000).cast("int"))
    k = keys.select("pib", "batch_name", "submitted_at", day.alias("day"))
    first = k.groupBy("pib").agg(F.min("submitted_at").alias("first_at")).select(
        "pib", F.date_from_unix_date(F.floor(F.unix_micros("first_at") / 86_400_000_000).cast("int")).alias("day")
    )
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("n_new"))
    per_day = k.groupBy("day").agg(
        F.count_distinct("batch_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_distinct("pib").alias("n_distinct"),
    )
    return per_day.join(new, "day", "left").select(
        "day", "n_files", "n_keys", "n_distinct", F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new")
    )


def new_keys_to_lookup(keys: DataFrame, result_rows: DataFrame) -> DataFrame:
    """First submission of each key that earlier results do not already hold."""
    first = keys.groupBy("pib").agg(F.min(F.struct("seq", "batch_name")).alias("f"))
    known = result_rows.select(R.pad_tax_id("pib").alias("pib")).where(F.col("pib").isNotNull()).distinct()
    return first.join(known, "pib", "left_anti").select("f.seq", "f.batch_name", "pib")


def distinct_keys_approx(keys: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct keys per file and overall, from mergeable HLL sketches.

    Each file's sketch is built with partial aggregation; the overall estimate
    merges the file sketches, so the lines are read once. With 2^16 buckets
    the relative standard error is about 0.4%, and small counts are exact.
    """
    per_file = keys.groupBy("batch_name").agg(F.hll_sketch_agg("pib", lg_config_k).alias("sk"))
    total = per_file.agg(F.hll_union_agg("sk").alias("sk")).select(F.lit(None).cast("string").alias("batch_name"), "sk")
    return per_file.unionByName(total).select(
        "batch_name", F.hll_sketch_estimate("sk").cast("long").alias("approx_distinct")
    )


def heavy_keys_approx(keys: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys that fill at least ``share`` of all key rows, with their counts.

    Counts are exact: a count per key with map-side partial aggregation, so
    a key on a third of all rows costs one partial count per input partition
    and the shuffle carries one row per (partition, key). The row total is
    one scalar taken first. Exact counts meet any error bound a heavy-hitter
    sketch would be held to.
    """
    n = keys.count()
    counts = keys.groupBy("pib").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(share * n))
