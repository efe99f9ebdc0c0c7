"""Profile history: versions of each profile's fields across captures.

Every capture of a profile URL is parsed once and reduced to a narrow record
(url, page_id, fetched_at and the seven fields); versions, changes and fill
rates are then window and aggregate work on those narrow records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmkit.functions import rules as R
from firmkit.operators import extract as X
from firmkit.operators import pages as P
from firmkit.operators.extract import FIELDS

HISTORY_COLUMNS = ("url", "version", "page_id", "valid_from", "valid_to", *FIELDS)


def capture_records(pages: DataFrame) -> DataFrame:
    """One narrow record per distinct profile capture with html."""
    profiles = pages.where(F.col("url").contains(R.PROFILE_MARKER) & F.col("html").isNotNull())
    return (
        P.with_parsed(profiles)
        .select("url", "page_id", "fetched_at", *X.profile_fields("parsed"))
        .dropDuplicates(["page_id"])
    )


def _fields_struct():
    return F.struct(*[F.col(f) for f in FIELDS])


# Captures are cut into (url, hour) groups; only one group's records are
# sorted together, so a URL captured very often does not land in one task.
HISTORY_BUCKET_MICROS = 3_600_000_000


def history_from_records(records: DataFrame, bucket_micros: int = HISTORY_BUCKET_MICROS) -> DataFrame:
    """Versions per URL: a capture opens one when any field differs from the previous.

    Order is (fetched_at, page_id) within a URL. Each capture is compared with
    the one before it: inside its (url, hour) group by a window, and for the
    first capture of a group with the last capture of the URL's previous
    group, taken from a small per-group aggregate. Version numbers and
    ``valid_to`` cross groups the same way: per-group counts and first
    opening times, with windows over that small table only.
    """
    fields = _fields_struct()
    r = records.withColumn("b", F.floor(F.unix_micros("fetched_at") / bucket_micros))
    inside = Window.partitionBy("url", "b").orderBy("fetched_at", "page_id")
    r = r.withColumn("prev_in", F.lag(fields).over(inside)).withColumn("rn_in", F.row_number().over(inside))
    last = r.groupBy("url", "b").agg(F.max(F.struct("fetched_at", "page_id", fields.alias("f"))).alias("last"))
    by_bucket = Window.partitionBy("url").orderBy("b")
    last = last.select("url", "b", F.lag("last").over(by_bucket)["f"].alias("prev_group"))
    r = r.join(last, ["url", "b"])
    starts_group = F.col("rn_in") == 1
    prev = F.when(starts_group, F.col("prev_group")).otherwise(F.col("prev_in"))
    first_of_url = starts_group & F.col("prev_group").isNull()
    opened = r.where(first_of_url | ~prev.eqNullSafe(fields)).select("url", "b", "page_id", "fetched_at", *FIELDS)
    groups = opened.groupBy("url", "b").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first_open")
    )
    before = Window.partitionBy("url").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(
        "url", "b",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.lead("first_open").over(by_bucket).alias("next_group_open"),
    )
    return opened.join(groups, ["url", "b"]).select(
        "url",
        (F.col("offset") + F.row_number().over(inside)).cast("int").alias("version"),
        "page_id",
        F.col("fetched_at").alias("valid_from"),
        F.coalesce(F.lead("fetched_at").over(inside), F.col("next_group_open")).alias("valid_to"),
        *FIELDS,
    )


def merge_history(history: DataFrame, records: DataFrame, new_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of new capture records into a history table.

    ``records`` holds every capture record merged so far. URLs touched by the
    batch have their versions rebuilt from all their records, which closes
    the version a new one follows and places late captures correctly; other
    URLs keep their rows. Returns (new history, new records).
    """
    all_records = records.unionByName(new_records).dropDuplicates(["page_id"])
    touched = new_records.select("url").distinct()
    rebuilt = history_from_records(all_records.join(touched, "url", "left_semi"))
    kept = history.join(touched, "url", "left_anti")
    return kept.unionByName(rebuilt.select(*HISTORY_COLUMNS)), all_records


def profile_changes(records: DataFrame) -> DataFrame:
    """Fields that differ between the two newest captures of each profile URL.

    The two newest are a row_number <= 2 filter, which Spark limits per input
    partition before the shuffle.
    """
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    top = records.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    new = top.where("rn = 1").select("url", F.col("page_id").alias("new_page_id"), *[F.col(f).alias(f"n_{f}") for f in FIELDS])
    old = top.where("rn = 2").select("url", F.col("page_id").alias("old_page_id"), *[F.col(f).alias(f"o_{f}") for f in FIELDS])
    pair = new.join(old, "url")
    diffs = F.array(*[
        F.when(~F.col(f"o_{f}").eqNullSafe(F.col(f"n_{f}")),
               F.struct(F.lit(f).alias("field"), F.col(f"o_{f}").alias("old_value"), F.col(f"n_{f}").alias("new_value")))
        for f in FIELDS
    ])
    return pair.select("url", "old_page_id", "new_page_id", F.explode(F.array_compact(diffs)).alias("d")).select(
        "url", "d.field", "d.old_value", "d.new_value", "old_page_id", "new_page_id"
    )


def extraction_fill_rates(facts: DataFrame) -> DataFrame:
    """Per field: current profile pages, pages where it was found, and the share."""
    current = facts.where(F.col("url").contains(R.PROFILE_MARKER) & ~F.col("html_missing"))
    wide = current.agg(F.count(F.lit(1)).alias("n"), *[F.count(f).alias(f) for f in FIELDS])
    stack = ", ".join(f"'{f}', `{f}`" for f in FIELDS)
    return wide.selectExpr("n as n_pages", f"stack({len(FIELDS)}, {stack}) as (field, n_found)").select(
        "field", "n_pages", "n_found",
        F.when(F.col("n_pages") > 0, F.col("n_found") / F.col("n_pages")).cast("double").alias("found_share"),
    )


CONTACT_FIELDS = ("email", "telefon")


def contact_changes(history: DataFrame, fields=CONTACT_FIELDS) -> DataFrame:
    """Versions whose email or phone differs from the version before.

    Consecutive versions are paired with an equi-join on (url, version - 1),
    so no task orders all versions of a URL. One row per changed field: url,
    version, changed_at (the new version's valid_from), field, old and new
    value.
    """
    new = history.select("url", "version", F.col("valid_from").alias("changed_at"),
                         *[F.col(f).alias(f"n_{f}") for f in fields])
    old = history.select("url", (F.col("version") + 1).alias("version"), *[F.col(f).alias(f"o_{f}") for f in fields])
    pair = new.join(old, ["url", "version"])
    diffs = F.array(*[
        F.when(~F.col(f"o_{f}").eqNullSafe(F.col(f"n_{f}")),
               F.struct(F.lit(f).alias("field"), F.col(f"o_{f}").alias("old_value"), F.col(f"n_{f}").alias("new_value")))
        for f in fields
    ])
    return pair.select("url", "version", "changed_at", F.explode(F.array_compact(diffs)).alias("d")).select(
        "url", "version", "changed_at", "d.field", "d.old_value", "d.new_value"
    )
