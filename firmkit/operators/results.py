"""Result rows: audit, normalisation, merging and per-file reports.

All operators are native projections and aggregations; none needs Python.
Audits are single aggregates (partial, then final), never one pass per issue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmkit.functions import rules as R

VALUE_COLUMNS = ("pib", "naziv", "email", "telefon", "kd", "prihod", "broj_zaposlenih", "grad", "web")
COMPARED_FIELDS = ("naziv", "email", "telefon", "kd", "prihod", "broj_zaposlenih", "grad")
FOLDED_COLUMNS = ("naziv", "grad", "email", "web")


def normalise(df: DataFrame) -> DataFrame:
    """Repairs pib, telefon and kd and folds diacritics of the text columns present.

    Columns other than those are carried unchanged; NULL stays NULL and ''
    stays ''.
    """
    changes = {"pib": R.pad_tax_id("pib"), "telefon": R.repair_phone("telefon"), "kd": R.repair_code("kd")}
    for name in FOLDED_COLUMNS:
        if name in df.columns:
            changes[name] = R.fold_diacritics(name)
    return df.withColumns({k: v for k, v in changes.items() if k in df.columns})


def issue_flags(df: DataFrame) -> dict:
    return {
        "pib_issue": R.pib_issue("pib"),
        "phone_issue": R.phone_issue("telefon"),
        "kd_issue": R.kd_issue("kd"),
        "diacritic_issue": R.diacritic_issue("naziv"),
    }


def audit_counts() -> list:
    """Aggregate expressions of the row count and the four issue counts."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(R.pib_issue("pib")).alias("pib_issues"),
        F.count_if(R.phone_issue("telefon")).alias("phone_issues"),
        F.count_if(R.kd_issue("kd")).alias("kd_issues"),
        F.count_if(R.diacritic_issue("naziv")).alias("diacritic_issues"),
    ]


def quality_audit(rows: DataFrame) -> DataFrame:
    """One row: rows and the four formatting-issue counts, before normalising."""
    return rows.agg(*audit_counts())


def result_row_issues(rows: DataFrame) -> DataFrame:
    """Every row with its four issue flags and whether it has any."""
    flags = issue_flags(rows)
    any_issue = flags["pib_issue"] | flags["phone_issue"] | flags["kd_issue"] | flags["diacritic_issue"]
    return rows.select(
        "source_file", "written_at", "pib", "naziv", "telefon", "kd",
        *[v.alias(k) for k, v in flags.items()], any_issue.alias("any_issue"),
    )


def result_file_audit(rows: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows and the four issue counts."""
    counts = rows.groupBy("source_file").agg(
        F.min("written_at").alias("written_at"), *audit_counts()
    )
    # NULL equals NULL in distinct; '' stays apart from NULL.
    distinct_rows = (
        rows.select("source_file", *VALUE_COLUMNS).distinct().groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    )
    return counts.join(distinct_rows, "source_file").select(
        "source_file", "written_at", "n_rows", "n_distinct_rows",
        "pib_issues", "phone_issues", "kd_issues", "diacritic_issues",
    )


def field_coverage(rows: DataFrame) -> DataFrame:
    """Per column: filled, empty ('') and NULL counts over all rows."""
    aggs = []
    for c in VALUE_COLUMNS:
        aggs += [
            F.count_if(F.col(c).isNotNull() & (F.col(c) != "")).alias(f"{c}__filled"),
            F.count_if(F.col(c) == "").alias(f"{c}__empty"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
        ]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__filled`, `{c}__empty`, `{c}__null`" for c in VALUE_COLUMNS)
    return wide.selectExpr(f"stack({len(VALUE_COLUMNS)}, {stack}) as (field, n_filled, n_empty, n_null)")


def clean_results(rows: DataFrame) -> DataFrame:
    """Every row normalised; source_file and written_at carried."""
    return normalise(rows).select("source_file", "written_at", *VALUE_COLUMNS)


def preview_clean(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned rows by written_at then source_file (a top-n report)."""
    return cleaned.orderBy("written_at", "source_file").limit(n).select("naziv", "pib", "telefon", "kd")


def typed_results(cleaned: DataFrame) -> DataFrame:
    """Typed revenue and employee count next to the cleaned strings."""
    return cleaned.select(
        "source_file", "pib", "prihod", "broj_zaposlenih",
        R.revenue_number("prihod").alias("prihod_num"),
        R.employee_number("broj_zaposlenih").alias("employees_num"),
    )


def distinct_fixes(rows: DataFrame, column: str, rule, name: str = "fixed") -> DataFrame:
    """Each distinct non-null value of a column with its repaired form."""
    return rows.select(column).where(F.col(column).isNotNull()).distinct().select(
        column, rule(column).alias(name)
    )


def fold_values(rows: DataFrame) -> DataFrame:
    """Each distinct value of naziv, grad, email or web with its folded form."""
    values = None
    for c in FOLDED_COLUMNS:
        part = rows.select(F.col(c).alias("value"))
        values = part if values is None else values.unionByName(part)
    return values.where(F.col("value").isNotNull()).distinct().select(
        "value", R.fold_diacritics("value").alias("folded")
    )


def conflicting_field_values(cleaned: DataFrame) -> DataFrame:
    """(pib, field) pairs whose cleaned rows hold two or more distinct values."""
    stack = ", ".join(f"'{c}', `{c}`" for c in COMPARED_FIELDS)
    long = cleaned.where(F.col("pib").isNotNull() & (F.col("pib") != "")).selectExpr(
        "pib", f"stack({len(COMPARED_FIELDS)}, {stack}) as (field, value)"
    )
    pairs = long.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    return (
        pairs.groupBy("pib", "field")
        .agg(F.count(F.lit(1)).alias("n_values"), F.array_sort(F.collect_list("value")).alias("values"))
        .where(F.col("n_values") >= 2)
    )


#: Stored form of merged results: the newest row of each company in each file.
BY_SOURCE = "pib string, source_file string, newest struct<written_at: timestamp, " + ", ".join(
    f"{c}: string" for c in VALUE_COLUMNS if c != "pib"
) + ">"


def merge_by_source(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored results (:data:`BY_SOURCE`) with result rows merged in, normalised; rows without a pib are left out.

    A maximum per company and file, so rows may come in any order and repeatedly.
    """
    cleaned = clean_results(rows).where(F.col("pib").isNotNull() & (F.col("pib") != ""))
    new = cleaned.select(
        "pib", "source_file", F.struct("written_at", *[c for c in VALUE_COLUMNS if c != "pib"]).alias("newest")
    )
    return stored.unionByName(new).groupBy("pib", "source_file").agg(F.max("newest").alias("newest"))


def companies_by_pib(by_source: DataFrame) -> DataFrame:
    """One row per company: its newest written row, and the number of files that hold it."""
    newest = by_source.groupBy("pib").agg(F.max("newest").alias("r"), F.count(F.lit(1)).alias("sources_seen"))
    return newest.select(
        "pib", *[F.col(f"r.{c}").alias(c) for c in VALUE_COLUMNS if c != "pib"],
        F.col("r.written_at").alias("written_at"), "sources_seen",
    )


def merge_results_by_pib(rows: DataFrame) -> DataFrame:
    """One row per normalised pib: the newest written row, and files seen."""
    return companies_by_pib(merge_by_source(rows.sparkSession.createDataFrame([], BY_SOURCE), rows))


def accumulate(old_rows: DataFrame, new_records: DataFrame) -> DataFrame:
    """Bag union of earlier result rows and a new run's records, tagged by origin."""
    old = old_rows.select(F.lit("old").alias("origin"), *VALUE_COLUMNS)
    new = new_records.select(
        F.lit("new").alias("origin"), *[c for c in VALUE_COLUMNS if c != "web"],
        F.lit(None).cast("string").alias("web"),
    )
    return old.unionByName(new)


def stale_results(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """pibs whose newest stored result predates the newest capture of their profile.

    ``lookups`` holds one row per distinct key, with the time of that capture.
    """
    written = rows.select(R.pad_tax_id("pib").alias("pib"), "written_at").where(
        F.col("pib").isNotNull()
    ).groupBy("pib").agg(F.max("written_at").alias("last_written"))
    fetched = lookups.where(F.col("status") == "ok").select("pib", F.col("profile_fetched_at").alias("last_fetched"))
    return written.join(fetched, "pib").where(F.col("last_fetched") > F.col("last_written")).select(
        "pib", "last_written", "last_fetched"
    )


def reconcile(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Fields whose fresh value differs from the stored merged value."""
    def val(side, c):
        return F.nullif(F.col(f"{side}.{c}"), F.lit(""))

    joined = fresh.alias("f").join(stored.alias("s"), F.col("f.pib") == F.col("s.pib"))
    diffs = F.array(*[
        F.when(~val("s", c).eqNullSafe(val("f", c)),
               F.struct(F.lit(c).alias("field"), val("s", c).alias("stored_value"), val("f", c).alias("fresh_value")))
        for c in COMPARED_FIELDS
    ])
    return joined.select(F.col("f.pib").alias("pib"), F.explode(F.array_compact(diffs)).alias("d")).select(
        "pib", "d.field", "d.stored_value", "d.fresh_value"
    )
