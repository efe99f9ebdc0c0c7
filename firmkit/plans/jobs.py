"""The composed jobs: enrich keys into records, clean result rows, and both on files.

They write their outputs and return where they went and the counts they
report. Each expensive intermediate is written once to the run folder (a
shared location) and re-read, so the outputs that share it do not recompute
the page parse, and a lost executor only costs the tasks it held.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmkit.functions import rules as R
from firmkit.operators import enrich as E
from firmkit.operators import keys as K
from firmkit.operators import results as Q
from firmkit.session import materialize
from firmkit.sources import key_files as KF
from firmkit.sources import result_csv as C

RECORD_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())] + [T.StructField(c, T.StringType()) for c in C.RESULT_COLUMNS]
)


@dataclass
class EnrichRun:
    records_path: str
    unresolved_path: str
    outcomes_path: str
    ok: int
    total: int


def run_enrichment(
    spark: SparkSession,
    key_lines: DataFrame,
    pages: DataFrame,
    out_dir: str,
    root: str = R.DIRECTORY_ROOT,
    in_key_order: bool = False,
) -> EnrichRun:
    """Keys and pages to records (CSV, appended), unresolved keys and counts.

    Records carry ``seq`` first so that input order can be restored; with
    ``in_key_order`` the part files themselves follow key order (a range-
    partitioned sort, so no single task orders everything). Missing fields
    are empty CSV fields. A failed write raises and fails the job.
    """
    outcomes_path = f"{out_dir}/outcomes"
    E.key_outcomes(K.read_keys(key_lines), pages, root).write.mode("errorifexists").parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    records_path = f"{out_dir}/records"
    records = E.enriched_records(outcomes)
    C.append_csv(records.orderBy("seq") if in_key_order else records, records_path)
    unresolved_path = f"{out_dir}/unresolved"
    E.unresolved_keys(outcomes).write.mode("errorifexists").parquet(unresolved_path)
    counts = outcomes.agg(F.count_if(F.col("status") == "ok").alias("ok"), F.count(F.lit(1)).alias("total")).first()
    return EnrichRun(records_path, unresolved_path, outcomes_path, int(counts["ok"]), int(counts["total"]))


def read_records(spark: SparkSession, records_path: str) -> DataFrame:
    return C.read_csv(spark, records_path, schema=RECORD_SCHEMA)


def clean_records(records: DataFrame) -> DataFrame:
    """Extracted records normalised as result rows are (pib, phone, code, folds)."""
    return Q.normalise(records).select("seq", *C.RESULT_COLUMNS)


@dataclass
class CleanRun:
    output_path: str
    audit: dict
    preview: list


def run_cleaning(rows: DataFrame, out_dir: str, input_paths=(), preview_rows: int = 5) -> CleanRun:
    """Audit before normalising, normalise, write a new CSV folder, preview.

    The preview is a top-n report of ``preview_rows`` rows; it is the only
    data brought to the driver.
    """
    audit = Q.quality_audit(rows).first().asDict()
    cleaned = Q.clean_results(rows)
    C.write_csv_new(cleaned.select(*C.RESULT_COLUMNS, "web", "source_file"), out_dir, input_paths)
    preview = [r.asDict() for r in Q.preview_clean(cleaned, preview_rows).collect()]
    return CleanRun(out_dir, audit, preview)


@dataclass
class UpdateRun:
    results_path: str
    ok: int
    total: int
    audit: dict


def update_result_files(spark: SparkSession, key_files: str, result_files: str, pages: DataFrame, out_dir: str,
                        root: str = R.DIRECTORY_ROOT) -> UpdateRun:
    """Text files of keys and earlier result CSV files to one new folder of normalised results.

    Every line of ``key_files`` is a key; blank ones are dropped. Records of the keys that
    resolve join the rows of ``result_files``; all are audited, normalised and written as
    CSV. The input files stay as they are.
    """
    keys = K.submitted_keys(KF.read_key_files(spark, key_files)).select("pib")
    outcomes = materialize(E.key_outcomes(keys, pages, root).select("status", *E.RECORD_COLUMNS), "file_key_outcomes")
    counts = outcomes.agg(F.count_if(F.col("status") == "ok").alias("ok"), F.count(F.lit(1)).alias("total")).first()
    new = outcomes.where("status = 'ok'").select(*C.RESULT_COLUMNS, F.lit(None).cast("string").alias("web"))
    old = C.read_csv(spark, result_files, columns=Q.VALUE_COLUMNS).select(*Q.VALUE_COLUMNS)
    rows = old.unionByName(new)
    audit = Q.quality_audit(rows).first().asDict()
    results_path = f"{out_dir}/results"
    C.write_csv_new(Q.normalise(rows), results_path, (key_files, result_files))
    return UpdateRun(results_path, int(counts["ok"]), int(counts["total"]), audit)
