"""Enrichment: submitted keys joined to captured search and profile pages.

The lookup a browser would do per key (search page -> first profile link ->
profile page -> fields) is two equi-joins here:

    distinct keys --search_url--> newest search capture (its first profile link)
                  --profile_url-> newest profile capture (its seven fields)

Resolution runs once per distinct key, then the per-key result is joined back
to every key row, so a key submitted millions of times costs one lookup.
Reports on companies rather than on submissions stop at the per-key result.
Only the pages a lookup needs are parsed, each once: the wanted search URLs
cut the captures before the newest capture is chosen and parsed, and the
profile URLs named by those search pages cut them again for the second
lookup; both fact tables are narrow and written once to the checkpoint
folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmkit.functions import rules as R
from firmkit.operators import pages as P
from firmkit.operators.extract import FIELDS
from firmkit.session import materialize

STATUSES = ("ok", "no_search_page", "no_link", "no_profile_page", "parse_error")
RECORD_COLUMNS = ("pib", *FIELDS)
#: What the two lookups read of a page.
SEARCH_FACTS = ("url", "html_missing", "blocked", "profile_link")
PROFILE_FACTS = ("url", "page_id", "html_missing", "fetched_at", *FIELDS)


def page_facts(pages: DataFrame, urls: DataFrame, columns: tuple[str, ...], job: str) -> DataFrame:
    """Newest-capture facts of the given URLs, written once to the checkpoint folder.

    Captures are cut to the wanted URLs before the newest capture is chosen
    and parsed, so the work follows the keys being looked up rather than the
    size of the page archive. The semi-join is planned at run time: a small
    URL list is broadcast, a large one is joined by shuffle. Writing the
    narrow facts once (a reliable copy, not an executor-local one) means each
    page is parsed once per job. Rules of facts outside ``columns`` do not run.
    """
    return materialize(P.latest_page_facts(pages, P.parse_partitions(pages), urls).select(*columns), job)


def resolve(wanted: DataFrame, search_facts: DataFrame, profile_facts: DataFrame) -> DataFrame:
    """Status, profile link, block flag and fields per distinct key (pib, search_url)."""
    search = search_facts.select(
        F.col("url").alias("search_url"),
        F.lit(True).alias("search_found"),
        F.col("html_missing").alias("search_missing"),
        F.col("blocked"),
        F.col("profile_link"),
    )
    profile = profile_facts.select(
        F.col("url").alias("joined_link"),
        F.lit(True).alias("profile_found"),
        F.col("page_id").alias("profile_page_id"),
        F.col("html_missing").alias("profile_missing"),
        F.col("fetched_at").alias("profile_fetched_at"),
        *[F.col(f) for f in FIELDS],
    )
    step = wanted.join(search, "search_url", "left")
    step = step.withColumn(
        "profile_link", F.when(~F.col("search_missing"), F.col("profile_link"))
    )
    # Keys without a link match no page; a link of their own keeps them from sharing one partition.
    own = F.concat(F.lit("no link: "), "pib")
    both = step.withColumn("joined_link", F.coalesce("profile_link", own)).join(profile, "joined_link", "left")
    status = (
        F.when(F.col("search_found").isNull(), F.lit("no_search_page"))
        .when(F.col("search_missing"), F.lit("parse_error"))
        .when(F.col("profile_link").isNull(), F.lit("no_link"))
        .when(F.col("profile_found").isNull(), F.lit("no_profile_page"))
        .when(F.col("profile_missing"), F.lit("parse_error"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return both.select(
        "pib",
        "search_url",
        status.alias("status"),
        F.col("profile_link").alias("profile_url"),
        F.coalesce("blocked", F.lit(False)).alias("blocked"),
        F.when(ok, F.col("profile_fetched_at")).alias("profile_fetched_at"),
        F.when(ok, F.col("profile_page_id")).alias("profile_page_id"),
        *[F.when(ok, F.col(f)).alias(f) for f in FIELDS],
    )


def look_up(wanted: DataFrame, facts_of: Callable[[DataFrame, tuple[str, ...], str], DataFrame]) -> DataFrame:
    """The lookup outcome of every wanted key (``pib``, ``search_url``).

    ``facts_of`` takes a table of URLs, the columns to read of their newest
    captures and a name for the copy that it writes: first for the search
    pages, then for the profile pages that their first links name.
    """
    searches = wanted.select(F.col("search_url").alias("url")).distinct()
    search_facts = facts_of(searches, SEARCH_FACTS, "search_facts")
    links = search_facts.where(~F.col("html_missing") & F.col("profile_link").isNotNull()).select(
        F.col("profile_link").alias("url")
    ).distinct()
    return resolve(wanted, search_facts, facts_of(links, PROFILE_FACTS, "profile_facts"))


def lookups(keys: DataFrame, pages: DataFrame, root: str = R.DIRECTORY_ROOT) -> DataFrame:
    """The lookup outcome of every distinct key and, when ok, its fields.

    Three narrow tables are written once: the distinct keys with their search
    URLs, the facts of those search pages, and the facts of the profile pages
    their first links name.
    """
    wanted = materialize(
        keys.select("pib").distinct().withColumn("search_url", R.search_url("pib", root)), "wanted_keys"
    )
    return look_up(wanted, lambda urls, columns, job: page_facts(pages, urls, columns, job))


def key_outcomes(keys: DataFrame, pages: DataFrame, root: str = R.DIRECTORY_ROOT) -> DataFrame:
    """Every key row with its lookup outcome and, when ok, its fields."""
    return keys.join(lookups(keys, pages, root), "pib", "left")


def key_status(outcomes: DataFrame) -> DataFrame:
    """Per key: status, resolved profile URL and whether the search was blocked."""
    return outcomes.select("seq", "pib", "status", "profile_url", "blocked")


def enriched_records(outcomes: DataFrame) -> DataFrame:
    """One record per ok key: seq, pib and the seven fields, unnormalised."""
    return outcomes.where(F.col("status") == "ok").select("seq", *RECORD_COLUMNS)


def unresolved_keys(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("status") != "ok").select(
        "seq", "line_id", "batch_name", "pib", "status", "profile_url", "blocked"
    )


def run_yield(outcomes: DataFrame, key_lines: DataFrame | None = None) -> DataFrame:
    """ok and per-status counts per key file and in total (batch_name NULL).

    With ``key_lines`` given, files of blank lines only get a row of zeros.
    """
    counts = [F.count(F.lit(1)).alias("keys")] + [
        F.count_if(F.col("status") == s).alias(s) for s in STATUSES
    ]
    per_file = outcomes.groupBy("batch_name").agg(*counts)
    if key_lines is not None:
        files = key_lines.select("batch_name").distinct()
        per_file = files.join(per_file, "batch_name", "left").na.fill(0, ["keys", *STATUSES])
    total = per_file.agg(*[F.sum(c).alias(c) for c in ["keys", *STATUSES]]).select(
        F.lit(None).cast("string").alias("batch_name"), "*"
    )
    cols = ["batch_name", "keys", "ok", "no_search_page", "no_link", "no_profile_page", "parse_error"]
    return per_file.select(*cols).unionByName(total.select(*cols)).select(
        "batch_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols[1:]]
    )


def running_yield(outcomes: DataFrame, group_keys: int = 1 << 16) -> DataFrame:
    """ok keys so far at each ok key, in seq order.

    A prefix count over seq: ok keys are cut into seq ranges, each range's
    offset comes from a small aggregate, and rows are numbered within ranges.
    """
    ok = outcomes.where(F.col("status") == "ok").select("seq").withColumn(
        "grp", F.floor(F.col("seq") / group_keys)
    )
    sizes = ok.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("grp", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("grp").orderBy("seq")
    return ok.join(offsets, "grp").select(
        "seq", (F.col("offset") + F.row_number().over(inside)).cast("long").alias("ok_so_far")
    )


def missing_page_urls(outcomes: DataFrame) -> DataFrame:
    """URLs to capture next so that unresolved keys can resolve."""
    # A search parse error is one whose profile link is NULL only because the
    # search html was missing; a profile parse error has a profile link.
    reason = (
        F.when(F.col("status") == "no_search_page", F.lit("missing_search"))
        .when((F.col("status") == "no_link") & F.col("blocked"), F.lit("blocked_search"))
        .when((F.col("status") == "parse_error") & F.col("profile_url").isNull(), F.lit("failed_search"))
        .when(F.col("status") == "no_profile_page", F.lit("missing_profile"))
        .when((F.col("status") == "parse_error") & F.col("profile_url").isNotNull(), F.lit("failed_profile"))
    )
    url = F.when(F.col("reason").endswith("_search"), F.col("search_url")).otherwise(F.col("profile_url"))
    need = outcomes.select("seq", "search_url", "profile_url", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return need.select(url.alias("url"), "reason", "seq").groupBy("url").agg(
        F.min("reason").alias("reason"),
        F.count(F.lit(1)).alias("n_keys"),
        F.min("seq").alias("first_seq"),
    )


def shared_profile_links(outcomes: DataFrame) -> DataFrame:
    """Profile URLs that two or more distinct keys resolve to."""
    pairs = outcomes.where(F.col("profile_url").isNotNull()).select("profile_url", "pib").distinct()
    return (
        pairs.groupBy("profile_url")
        .agg(F.count(F.lit(1)).alias("n_pibs"), F.array_sort(F.collect_list("pib")).alias("pibs"))
        .where(F.col("n_pibs") >= 2)
    )


# Eight digits with no digit on either side, after 'PIB', optional ':' and spaces.
SHOWN_PIB = r"PIB:?\s*(?<![0-9])([0-9]{8})(?![0-9])"


def profile_key_mismatch(outcomes: DataFrame, pages: DataFrame) -> DataFrame:
    """ok keys whose profile page text never shows the key.

    Texts are searched once per distinct key and profile, not per key row.
    """
    ok = outcomes.where(F.col("status") == "ok").select("seq", "pib", "profile_url")
    pairs = ok.select("pib", "profile_url").distinct()
    newest = P.current_captures(pages, pairs.select(F.col("profile_url").alias("url")).distinct())
    texts = (
        P.with_parsed(newest.repartition(P.parse_partitions(pages), "page_id"))
        .select("page_id", F.col("url").alias("profile_url"), F.col("parsed.text").alias("text"))
        .dropDuplicates(["page_id"])
    )
    missing = pairs.join(texts, "profile_url").where(
        ~F.coalesce(F.col("text").contains(F.col("pib")), F.lit(False))
    ).select("pib", "profile_url", F.nullif(F.regexp_extract("text", SHOWN_PIB, 1), F.lit("")).alias("shown_pib"))
    return ok.join(missing, ["pib", "profile_url"]).select("seq", "pib", "profile_url", "shown_pib")


def key_file_summary(key_lines: DataFrame, keys: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per key file: lines, blank lines, keys, distinct keys, invalid, blocked, ok."""
    lines = key_lines.groupBy("batch_name").agg(
        F.min("submitted_at").alias("submitted_at"), F.count(F.lit(1)).alias("n_lines")
    )
    per_key = outcomes.groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_distinct("pib").alias("n_distinct"),
        F.count_if(~R.is_tax_id("pib")).alias("n_invalid"),
        F.count_if("blocked").alias("n_blocked"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
    )
    out = lines.join(per_key, "batch_name", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "batch_name",
        "submitted_at",
        "n_lines",
        (F.col("n_lines") - F.coalesce("n_keys", zero)).alias("n_blank"),
        *[F.coalesce(c, zero).alias(c) for c in ["n_keys", "n_distinct", "n_invalid", "n_blocked", "n_ok"]],
    )


def record_capture_lag(outcomes: DataFrame) -> DataFrame:
    """Per ok key: when it was submitted, when its profile capture was fetched,
    and the lag in hours (negative when the page was captured before the key
    arrived), to see how fresh the records handed back are.
    """
    lag = (F.unix_micros("profile_fetched_at") - F.unix_micros("submitted_at")) / 3_600_000_000
    return outcomes.where(F.col("status") == "ok").select(
        "seq", "pib", "submitted_at", "profile_fetched_at", lag.cast("double").alias("lag_hours")
    )
