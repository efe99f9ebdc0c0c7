"""Named queries over a folder of input tables.

Every function takes ``(spark, tables_dir)``, reads ``key_lines``,
``captured_pages`` and ``result_rows`` from ``tables_dir`` and returns a
DataFrame. Queries whose job writes outputs (CSV results, quarantine folders,
streaming sinks) write them under a fresh folder of the session's checkpoint
root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmkit.functions import rules as R
from firmkit.operators import companies as CO
from firmkit.operators import discover as D
from firmkit.operators import enrich as E
from firmkit.operators import financials as FI
from firmkit.operators import history as H
from firmkit.operators import keys as K
from firmkit.operators import master as M
from firmkit.operators import names as N
from firmkit.operators import pages as P
from firmkit.operators import results as Q
from firmkit.operators import verify as V
from firmkit.plans import jobs as J
from firmkit.session import materialize, new_run_dir
from firmkit.sources import result_csv as C
from firmkit.sources import stored as ST
from firmkit.sources import tables as S


def _pages(spark, base) -> DataFrame:
    return S.spread(S.captured_pages(spark, base))


def _keys(spark, base) -> DataFrame:
    return K.read_keys(S.key_lines(spark, base))


def _outcomes(spark, base) -> DataFrame:
    return E.key_outcomes(_keys(spark, base), S.captured_pages(spark, base))


def _write_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = new_run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _submitted(spark, base) -> DataFrame:
    return K.submitted_keys(S.key_lines(spark, base))


def _lookups(spark, base) -> DataFrame:
    return E.lookups(_submitted(spark, base), S.captured_pages(spark, base))


def _cleaned_records(spark, base) -> DataFrame:
    """Normalised records of the distinct keys that resolve."""
    found = _lookups(spark, base).where(F.col("status") == "ok").select(*E.RECORD_COLUMNS)
    return Q.normalise(found).select(*C.RESULT_COLUMNS)


def _companies(spark, base) -> DataFrame:
    return CO.companies(_cleaned_records(spark, base))


# --- keys -------------------------------------------------------------------------

def read_keys(spark, base):
    """Key lines cleaned (BOM and surrounding white space removed), blank lines dropped, numbered in submission order."""
    return _keys(spark, base).select("seq", "line_id", "batch_name", "line_no", "pib")


def invalid_keys(spark, base):
    """Quarantine report of keys that are not eight-digit tax IDs (written out)."""
    return _write_read(spark, K.invalid_keys(_keys(spark, base)), "invalid_keys")


def repeated_keys(spark, base):
    """Keys submitted more than once: line count, file count and first seq."""
    return K.repeated_keys(_keys(spark, base))


def search_urls(spark, base):
    """The directory search URL of every distinct submitted key."""
    return K.search_urls(_submitted(spark, base))


def keys_submitted_daily(spark, base):
    """Per UTC submission day: files, keys, distinct keys and keys never seen before."""
    return K.keys_submitted_daily(_submitted(spark, base))


def new_keys_to_lookup(spark, base):
    """First submission of each key that neither an earlier line nor an earlier result holds."""
    return K.new_keys_to_lookup(_keys(spark, base), S.result_rows(spark, base))


def distinct_keys_approx(spark, base):
    """Estimated distinct keys per key file and overall (HLL sketches)."""
    return K.distinct_keys_approx(_submitted(spark, base))


def heavy_keys_approx(spark, base):
    """Keys on at least one percent of key lines, with their counts."""
    return K.heavy_keys_approx(_submitted(spark, base))


def key_file_summary(spark, base):
    """Per key file: lines, blank lines, keys, distinct and invalid keys, blocked searches, resolved keys."""
    kl = S.key_lines(spark, base)
    keys = K.read_keys(kl)
    return E.key_file_summary(kl, keys, E.key_outcomes(keys, S.captured_pages(spark, base)))


# --- pages ------------------------------------------------------------------------

def latest_pages(spark, base):
    """The newest capture of every URL, with the number of captures."""
    return P.latest_pages(S.captured_pages(spark, base))


def page_facts(spark, base):
    """Newest capture of every URL with its first profile link, block flag and seven fields."""
    pages = S.captured_pages(spark, base)
    return P.latest_page_facts(pages, P.parse_partitions(pages))


def blocked_pages(spark, base):
    """Captures redirected to the registration page."""
    return P.blocked_pages(S.captured_pages(spark, base))


def capture_health_daily(spark, base):
    """Per fetch day and URL kind: captures, blocked, failed and blocked share."""
    return P.capture_health_daily(S.captured_pages(spark, base))


def page_captures_per_url(spark, base):
    """Per URL: captures, first and last fetch, failures, blocks and late arrivals."""
    return P.page_captures_per_url(S.captured_pages(spark, base))


def page_text(spark, base):
    """Each page flattened to the text the text rules search."""
    return P.page_text(_pages(spark, base))


def page_headings(spark, base):
    """h1/h2/h3 headings of each page in document order."""
    return P.page_headings(_pages(spark, base))


def page_blocks(spark, base):
    """Question-and-answer blocks of each page with their first bold value."""
    return P.page_blocks(_pages(spark, base))


def keyword_blocks(spark, base):
    """Which blocks mention revenue, employees or an address."""
    return P.keyword_blocks(P.page_blocks(_pages(spark, base)))


def local_amount(spark, base):
    """Revenue block values turned from local notation into plain decimals."""
    return P.block_amounts(P.page_blocks(_pages(spark, base)))


def page_links(spark, base):
    """Every link of each page, raw and resolved to an absolute URL."""
    return P.page_links(_pages(spark, base))


def first_profile_link(spark, base):
    """The first profile link on each page."""
    return P.first_profile_links(_pages(spark, base))


def search_result_counts(spark, base):
    """Profile links per current search page, first link and redirect flag."""
    return P.search_result_counts(S.captured_pages(spark, base))


def company_name(spark, base):
    """Company name of each page: the first suitable heading."""
    return P.company_names(_pages(spark, base))


def email_candidates(spark, base):
    """Every email-like string of each page, in order."""
    return P.email_candidate_lists(_pages(spark, base))


def first_email(spark, base):
    """Each page's email: the first candidate that is neither the directory's nor a placeholder."""
    return P.first_emails(_pages(spark, base))


def phone_candidates(spark, base):
    """Phone-like strings of each page: international, then national, then any nine digits."""
    return P.phone_candidate_lists(_pages(spark, base))


def first_phone(spark, base):
    """Each page's phone: the first candidate that is a full number, as printed."""
    return P.first_phones(_pages(spark, base))


def activity_code(spark, base):
    """Each page's four-digit activity code, labelled codes first."""
    return P.activity_codes(_pages(spark, base))


def revenue(spark, base):
    """Each page's revenue from its first revenue block with a number."""
    return P.revenues(_pages(spark, base))


def employee_count(spark, base):
    """Each page's employee count from its first employee block with a short digit run."""
    return P.employee_counts(_pages(spark, base))


def city(spark, base):
    """Each page's city from its first address block naming a listed city."""
    return P.cities(_pages(spark, base))


def extract_profiles(spark, base):
    """The seven company fields of every captured page."""
    return P.profile_records(_pages(spark, base))


def rendered_page_text(spark, base):
    """The seven company fields of every page as a browser showed it after running its scripts."""
    pages = S.spread(S.read_table(spark, base, "rendered_pages"))
    no_url = F.lit(None).cast("string")
    return P.profile_records(pages.withColumns({"url": no_url, "final_url": no_url}))


def company_financials(spark, base):
    """Amounts per company, metric and year from the statement tables of all profile captures."""
    return FI.company_financials(_pages(spark, base))


# --- enrichment -------------------------------------------------------------------

def key_status(spark, base):
    """Status of every key; keys that did not resolve are written out."""
    status = _write_read(spark, E.key_status(_outcomes(spark, base)), "key_status")
    status.where(F.col("status") != "ok").write.parquet(new_run_dir(spark, "unresolved_keys"))
    return status


def enrich_companies(spark, base):
    """The enrichment job: records appended as CSV, unresolved keys, counts."""
    run = J.run_enrichment(
        spark, S.key_lines(spark, base), S.captured_pages(spark, base), new_run_dir(spark, "enrich_companies")
    )
    return J.read_records(spark, run.records_path)


def enrich_and_clean(spark, base):
    """Enrich, audit the extracted records, normalise and write the results."""
    out = new_run_dir(spark, "enrich_and_clean")
    run = J.run_enrichment(spark, S.key_lines(spark, base), S.captured_pages(spark, base), f"{out}/enrich")
    records = J.read_records(spark, run.records_path)
    Q.quality_audit(records).write.parquet(f"{out}/audit")
    C.append_csv(J.clean_records(records), f"{out}/results")
    return J.read_records(spark, f"{out}/results")


def run_yield(spark, base):
    """ok and per-status key counts per key file and in total."""
    kl = S.key_lines(spark, base)
    return E.run_yield(E.key_outcomes(K.read_keys(kl), S.captured_pages(spark, base)), kl)


def running_yield(spark, base):
    """ok keys so far at each ok key, in submission order."""
    return E.running_yield(_outcomes(spark, base))


def record_capture_lag(spark, base):
    """Per ok key: submission time, profile fetch time and the lag in hours."""
    return E.record_capture_lag(_outcomes(spark, base))


def missing_page_urls(spark, base):
    """URLs to capture next so that unresolved keys can resolve."""
    return E.missing_page_urls(_outcomes(spark, base))


def shared_profile_links(spark, base):
    """Profile URLs that two or more distinct keys resolve to."""
    return E.shared_profile_links(_lookups(spark, base))


def verified_companies(spark, base):
    """Per submitted tax ID, the search result whose profile shows that ID, and its record."""
    return V.verified_companies(_submitted(spark, base), S.captured_pages(spark, base))


def discover_companies(spark, base):
    """Companies within reach of the submitted keys over links between profiles.

    Tax IDs found but not submitted yet are written as a key file, and profiles
    without a capture as a list of URLs to fetch.
    """
    found = _write_read(spark, D.discover_companies(_submitted(spark, base), S.captured_pages(spark, base)), "discover_companies")
    found.where("not submitted").select("pib").distinct().write.text(new_run_dir(spark, "discovered_keys"))
    found.where("not captured").select("url").write.text(new_run_dir(spark, "urls_to_capture"))
    return found


def tax_ids_by_name(spark, base):
    """For each company name in the results, the tax IDs of the profiles with the most similar name."""
    return N.tax_ids_by_name(S.result_rows(spark, base), S.captured_pages(spark, base))


def profile_key_mismatch(spark, base):
    """ok keys whose profile never shows the key; written to a review folder."""
    pages = S.captured_pages(spark, base)
    found = E.profile_key_mismatch(E.key_outcomes(_keys(spark, base), pages), pages)
    return _write_read(spark, found, "profile_key_mismatch")


# --- result rows ------------------------------------------------------------------

def quality_audit(spark, base):
    """Rows and the four formatting-issue counts of result rows, before normalising."""
    return Q.quality_audit(S.result_rows(spark, base))


def result_row_issues(spark, base):
    """Row flags; rows with any issue are written to a quarantine folder."""
    flagged = Q.result_row_issues(S.result_rows(spark, base))
    flagged.where("any_issue").write.parquet(new_run_dir(spark, "result_row_quarantine"))
    return flagged


def result_file_audit(spark, base):
    """Per result file: rows, distinct rows and the four issue counts."""
    return Q.result_file_audit(S.result_rows(spark, base))


def field_coverage(spark, base):
    """Per result column: filled, empty and missing counts."""
    return Q.field_coverage(S.result_rows(spark, base))


def clean_results(spark, base):
    """The cleaning job: audit, normalise, write a new CSV folder, preview."""
    rows = S.result_rows(spark, base)
    J.run_cleaning(rows, new_run_dir(spark, "clean_results"), input_paths=(base,))
    return Q.clean_results(rows)


def preview_clean(spark, base):
    """The first five cleaned result rows by write time."""
    return Q.preview_clean(Q.clean_results(S.result_rows(spark, base)))


def typed_results(spark, base):
    """Typed revenue and employee count next to the cleaned strings."""
    return Q.typed_results(Q.clean_results(S.result_rows(spark, base)))


def pad_tax_id(spark, base):
    """Each distinct stored tax ID with its repaired eight-character form."""
    return Q.distinct_fixes(S.result_rows(spark, base), "pib", R.pad_tax_id)


def repair_phone(spark, base):
    """Each distinct stored phone with its repaired form."""
    return Q.distinct_fixes(S.result_rows(spark, base), "telefon", R.repair_phone)


def repair_code(spark, base):
    """Each distinct stored activity code with its repaired form."""
    return Q.distinct_fixes(S.result_rows(spark, base), "kd", R.repair_code)


def fold_diacritics(spark, base):
    """Each distinct name, city, email or web value with its ASCII folding."""
    return Q.fold_values(S.result_rows(spark, base))


def conflicting_field_values(spark, base):
    """Companies whose cleaned result rows disagree on a field."""
    return Q.conflicting_field_values(Q.clean_results(S.result_rows(spark, base)))


def merge_results_by_pib(spark, base):
    """Company table keyed by pib, kept between merges: first one half of the result files, then the other."""
    path, rows = new_run_dir(spark, "merge_results_by_pib"), S.result_rows(spark, base)
    for half in (0, 1):
        batch = rows.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == half)
        ST.update_stored(spark, path, Q.BY_SOURCE, lambda stored, batch=batch: Q.merge_by_source(stored, batch))
    return Q.companies_by_pib(ST.read_stored(spark, path, Q.BY_SOURCE))


def company_master(spark, base):
    """One best record per company: earlier results, then the records of fresh pages merged into them."""
    path = new_run_dir(spark, "company_master")
    earlier = Q.clean_results(S.result_rows(spark, base)).withColumnRenamed("written_at", "updated_at")
    fresh = Q.normalise(_lookups(spark, base).where("status = 'ok'")).withColumn("web", F.lit(None).cast("string"))
    for batch in (earlier, fresh.withColumnRenamed("profile_fetched_at", "updated_at")):
        ST.update_stored(spark, path, M.STATES, lambda stored, batch=batch: M.merge_companies(stored, batch))
    return M.company_records(ST.read_stored(spark, path, M.STATES))


def result_csv_roundtrip(spark, base):
    """Result rows written as CSV part files and read back as strings."""
    path = new_run_dir(spark, "result_csv_roundtrip")
    rows = S.result_rows(spark, base).select(*C.RESULT_COLUMNS, "web")
    C.append_csv(rows, path)
    return C.read_csv(spark, path, columns=(*C.RESULT_COLUMNS, "web"))


def accumulate_runs(spark, base):
    """Old result rows plus a new run's records; the new run is appended as CSV."""
    out = new_run_dir(spark, "accumulate_runs")
    old = S.result_rows(spark, base)
    C.append_csv(old.select(*C.RESULT_COLUMNS, "web"), f"{out}/results")
    run = J.run_enrichment(spark, S.key_lines(spark, base), S.captured_pages(spark, base), f"{out}/run")
    new = J.read_records(spark, run.records_path).drop("seq").withColumn("web", F.lit(None).cast("string"))
    C.append_csv(new.select(*C.RESULT_COLUMNS, "web"), f"{out}/results")
    return Q.accumulate(old, J.read_records(spark, run.records_path))


def stale_results(spark, base):
    """Companies whose stored result predates the newest capture of their profile."""
    return Q.stale_results(S.result_rows(spark, base), _lookups(spark, base))


def reconcile_results(spark, base):
    """Fields where a fresh cleaned record differs from the stored merged one."""
    fresh = _cleaned_records(spark, base).distinct()
    stored = Q.merge_results_by_pib(S.result_rows(spark, base))
    return Q.reconcile(fresh, stored)


# --- companies --------------------------------------------------------------------

def companies_per_city(spark, base):
    """Resolved companies per city."""
    return CO.companies_per_city(_companies(spark, base))


def companies_per_activity_code(spark, base):
    """Per activity code: companies, companies with revenue, total revenue, mean staff."""
    return CO.companies_per_activity_code(_companies(spark, base))


def revenue_by_city(spark, base):
    """Per city: companies with revenue, total and mean revenue."""
    return CO.revenue_by_city(_companies(spark, base))


def top_companies_by_revenue(spark, base):
    """The ten highest-revenue companies of each city."""
    return CO.top_companies_by_revenue(_companies(spark, base))


def revenue_per_employee_by_code(spark, base):
    """Revenue per employee for each activity code."""
    return CO.revenue_per_employee_by_code(_companies(spark, base))


def code_division_city_rollup(spark, base):
    """Companies per activity division and city, with division subtotals and a total."""
    return CO.code_division_city_rollup(_companies(spark, base))


def email_domains(spark, base):
    """Resolved companies per email domain."""
    return CO.email_domains(_companies(spark, base))


def revenue_quantiles_approx(spark, base):
    """Approximate revenue quartiles and 90th percentile per city."""
    return CO.revenue_quantiles_approx(_companies(spark, base))


def same_name_companies(spark, base):
    """Names (folded) held by several tax IDs."""
    return CO.same_name_companies(_companies(spark, base))


def shared_contact_groups(spark, base):
    """Groups of companies linked through shared emails or phones."""
    return CO.shared_contact_groups(_companies(spark, base))


# --- history ----------------------------------------------------------------------

def _records(spark, base) -> DataFrame:
    """Narrow capture records, parsed once and checkpointed: the history operators read them several times."""
    return materialize(H.capture_records(_pages(spark, base)), "capture_records")


def company_history(spark, base):
    """Profile version history, merged into a history table in the run folder."""
    out = new_run_dir(spark, "company_history")
    records = _records(spark, base)
    empty_history = H.history_from_records(records.limit(0))
    history, merged = H.merge_history(empty_history, records.limit(0), records)
    history.write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def profile_contact_changes(spark, base):
    """Profile versions whose email or phone changed from the version before."""
    return H.contact_changes(H.history_from_records(_records(spark, base)))


def profile_changes(spark, base):
    """Fields that changed between the two newest captures of each profile."""
    return H.profile_changes(_records(spark, base))


def extraction_fill_rates(spark, base):
    """How often each field is found on the current profile pages."""
    pages = S.captured_pages(spark, base).where(F.col("url").contains(R.PROFILE_MARKER))
    return H.extraction_fill_rates(P.latest_page_facts(pages, P.parse_partitions(pages)))


# --- streaming --------------------------------------------------------------------

def _stream_args(spark, base, name):
    return S.table_path(base, name), S.read_table(spark, base, name).schema
