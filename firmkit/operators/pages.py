"""Captured pages: newest capture per URL, capture statistics and page views.

Pages are the heavy input (whole HTML documents). Every operator here either
works on narrow columns only, or parses each page exactly once and reduces it
to narrow columns right after the parse. Html crosses a shuffle only where
that shrinks the work (newest capture per URL, partially aggregated first) or
spreads the parse over more cores: shipping a ~3 KB page costs far less than
parsing it (~1 ms of Python).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmkit.functions import rules as R
from firmkit.functions.markup import parse_html
from firmkit.operators import extract as X


def with_parsed(pages: DataFrame) -> DataFrame:
    """Adds ``parsed``; links resolve against final_url, else url."""
    return pages.withColumn("parsed", parse_html("html", F.coalesce("final_url", "url")))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The newest capture of each URL (greatest fetched_at, then page_id).

    The max is computed map-side first (partial aggregation), so a URL captured
    many times ships one capture per input partition, not all of them. Copies
    with the same page_id are identical and count once in ``n_captures``.
    """
    newest = pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "final_url", "http_status", "html")).alias("c")
    )
    counts = (
        pages.select("url", "page_id").distinct().groupBy("url").agg(F.count(F.lit(1)).alias("n_captures"))
    )
    return newest.join(counts, "url").select(
        "url", "c.page_id", "c.final_url", "c.fetched_at", "c.http_status", "c.html", "n_captures"
    )


def parse_partitions(pages: DataFrame) -> int:
    """Partitions for a parse after a shuffle: the session's shuffle partitions, whatever the input."""
    return int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def current_captures(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """All columns of the newest capture of each URL, or of the given ``urls`` only.

    The newest capture is chosen on narrow columns; html then follows by
    page_id, so a URL captured very often does not gather its pages in one
    task. A capture delivered twice stays twice.
    """
    captures = pages.select("url", "page_id", "fetched_at")
    if urls is not None:
        captures = captures.join(urls, "url", "left_semi")
    newest = captures.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("c"))
    return pages.join(newest.select("c.page_id"), "page_id", "left_semi")


def latest_page_facts(pages: DataFrame, partitions: int | None = None, urls: DataFrame | None = None) -> DataFrame:
    """Newest capture of each URL reduced to narrow facts after one parse.

    Columns: url, page_id, final_url, fetched_at, http_status, html_missing,
    blocked, profile_link and the seven profile fields. With ``partitions``
    the newest captures are hash-spread into that many partitions before
    the parse (see :func:`parse_partitions`). ``urls`` limits the work to the
    URLs it lists.
    """
    newest = current_captures(pages, urls)
    if partitions:
        # An explicit exchange, which adaptive execution does not merge.
        newest = newest.repartition(partitions, "page_id")
    parsed = with_parsed(newest)
    return parsed.select(
        "url",
        "page_id",
        "final_url",
        "fetched_at",
        "http_status",
        F.col("html").isNull().alias("html_missing"),
        R.is_blocked("final_url").alias("blocked"),
        X.first_profile_link("parsed.links").alias("profile_link"),
        *X.profile_fields("parsed"),
    ).dropDuplicates(["page_id"])


def blocked_pages(pages: DataFrame) -> DataFrame:
    """Captures redirected to the registration page instead of the requested page."""
    return (
        pages.where(F.col("final_url").contains(R.BLOCKED_MARKER))
        .select("page_id", "url", "final_url", "fetched_at")
        .dropDuplicates(["page_id"])
    )


def page_captures_per_url(pages: DataFrame, bucket_ids: int = 1 << 16) -> DataFrame:
    """Captures, time span, failures, blocks and late arrivals per URL.

    A capture is late when another capture of the same URL has a smaller
    page_id but a later fetched_at. Copies are removed on narrow columns
    first. The late test is a running max of fetched_at in page_id order; to
    keep a URL captured very often from landing in one task, captures are cut
    into page_id ranges: a range's max comes from a small aggregate, and only
    rows of one (url, range) are sorted together.
    """
    from pyspark.sql import Window

    caps = pages.select(
        "url",
        "page_id",
        "fetched_at",
        F.col("html").isNull().alias("failed"),
        R.is_blocked("final_url").alias("blocked"),
    ).dropDuplicates(["page_id"]).withColumn("rng", F.floor(F.col("page_id") / bucket_ids))
    ranges = caps.groupBy("url", "rng").agg(F.max("fetched_at").alias("rng_max"))
    before = Window.partitionBy("url").orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("url", "rng", F.max("rng_max").over(before).alias("prior_max"))
    inside = Window.partitionBy("url", "rng").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    caps = caps.withColumn("inner_max", F.max("fetched_at").over(inside)).join(ranges, ["url", "rng"])
    seen = F.greatest("prior_max", "inner_max")
    caps = caps.withColumn("late", F.coalesce(seen > F.col("fetched_at"), F.lit(False)))
    return caps.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.count_if("failed").alias("n_failed"),
        F.count_if("blocked").alias("n_blocked"),
        F.count_if("late").alias("n_late"),
    )


def page_text(pages: DataFrame) -> DataFrame:
    """The plain text every text rule searches, one row per page_id."""
    return with_parsed(pages).select("page_id", F.col("parsed.text").alias("text")).dropDuplicates(["page_id"])


def page_headings(pages: DataFrame) -> DataFrame:
    """h1/h2/h3 headings per page, in start-tag order, text stripped."""
    return (
        with_parsed(pages.where(F.col("html").isNotNull()))
        .select("page_id", F.posexplode("parsed.headings").alias("p0", "h"))
        .dropDuplicates(["page_id", "p0"])
        .select(
            "page_id",
            (F.col("p0") + 1).cast("int").alias("pos"),
            F.col("h.level").alias("level"),
            R.strip_ws("h.text").alias("text"),
        )
    )


def page_blocks(pages: DataFrame) -> DataFrame:
    """Question-and-answer blocks per page with the text of their first bold span."""
    return (
        with_parsed(pages.where(F.col("html").isNotNull()))
        .select("page_id", F.posexplode("parsed.blocks").alias("p0", "b"))
        .dropDuplicates(["page_id", "p0"])
        .select(
            "page_id",
            (F.col("p0") + 1).cast("int").alias("pos"),
            F.col("b.text").alias("text"),
            F.col("b.bold").alias("bold"),
        )
    )


def keyword_blocks(blocks: DataFrame) -> DataFrame:
    """Routing flags of each block: revenue, employees, address."""
    return blocks.select(
        "page_id",
        "pos",
        X.has_keyword("text", R.REVENUE_KEYWORD).alias("has_prihod"),
        X.has_keyword("text", R.EMPLOYEES_KEYWORD).alias("has_zaposlenih"),
        X.has_keyword("text", R.ADDRESS_KEYWORD).alias("has_adresa"),
    )


def block_amounts(blocks: DataFrame) -> DataFrame:
    """Revenue blocks with a bold value, and that value in plain decimal notation."""
    return blocks.where(X.has_keyword("text", R.REVENUE_KEYWORD) & F.col("bold").isNotNull()).select(
        "page_id", "pos", "bold", R.local_amount("bold").alias("amount")
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Every link with an href, raw and resolved, in document order."""
    return (
        with_parsed(pages.where(F.col("html").isNotNull()))
        .select("page_id", F.posexplode("parsed.links").alias("p0", "l"))
        .dropDuplicates(["page_id", "p0"])
        .select(
            "page_id",
            (F.col("p0") + 1).cast("int").alias("pos"),
            F.col("l.href").alias("href"),
            F.col("l.url").alias("url"),
        )
    )


def first_profile_links(pages: DataFrame) -> DataFrame:
    """The first profile link of every page, the link a lookup trusts."""
    return (
        with_parsed(pages)
        .select("page_id", X.first_profile_link("parsed.links").alias("profile_url"))
        .dropDuplicates(["page_id"])
    )


def search_result_counts(pages: DataFrame) -> DataFrame:
    """Profile links per current search page, to spot ambiguous searches."""
    newest = latest_pages(pages).where(
        F.col("url").contains(R.SEARCH_PATH) & F.col("html").isNotNull()
    )
    parsed = with_parsed(newest)
    hits = F.filter("parsed.links", lambda l: l["href"].contains(R.PROFILE_MARKER))
    return parsed.select(
        "url",
        F.size(F.array_distinct(F.transform(hits, lambda l: l["url"]))).cast("long").alias("n_links"),
        X.first_profile_link("parsed.links").alias("first_link"),
        F.coalesce(F.col("final_url").contains(R.PROFILE_MARKER), F.lit(False)).alias("redirected"),
    )


def profile_records(pages: DataFrame) -> DataFrame:
    """The seven fields of every capture with html, one row per page_id."""
    return (
        with_parsed(pages.where(F.col("html").isNotNull()))
        .select("page_id", *X.profile_fields("parsed"))
        .dropDuplicates(["page_id"])
    )


def _per_page(pages: DataFrame, *cols) -> DataFrame:
    return (
        with_parsed(pages.where(F.col("html").isNotNull()))
        .select("page_id", *cols)
        .dropDuplicates(["page_id"])
    )


def company_names(pages: DataFrame) -> DataFrame:
    return (
        with_parsed(pages)
        .select("page_id", X.company_name("parsed.headings").alias("naziv"))
        .dropDuplicates(["page_id"])
    )


def email_candidate_lists(pages: DataFrame) -> DataFrame:
    return _per_page(pages, X.email_candidates("parsed.text").alias("emails"))


def first_emails(pages: DataFrame) -> DataFrame:
    return _per_page(pages, X.first_email(X.email_candidates("parsed.text")).alias("email"))


def phone_candidate_lists(pages: DataFrame) -> DataFrame:
    return _per_page(pages, X.phone_candidates("parsed.text").alias("phones"))


def first_phones(pages: DataFrame) -> DataFrame:
    return _per_page(pages, X.first_phone(X.phone_candidates("parsed.text")).alias("telefon"))


def activity_codes(pages: DataFrame) -> DataFrame:
    return _per_page(pages, X.activity_code("parsed.text").alias("kd"))


def revenues(pages: DataFrame) -> DataFrame:
    return _per_page(pages, X.revenue("parsed.blocks").alias("prihod"))


def employee_counts(pages: DataFrame) -> DataFrame:
    return _per_page(pages, X.employee_count("parsed.blocks").alias("broj_zaposlenih"))


def cities(pages: DataFrame) -> DataFrame:
    return _per_page(pages, X.city("parsed.blocks").alias("grad"))


def capture_health_daily(pages: DataFrame) -> DataFrame:
    """Per UTC fetch day and URL kind (search, profile, other): captures, blocked,
    failed and the blocked share, to watch how often the directory refuses us.

    Copies of a page_id count once (a narrow distinct before the aggregate).
    """
    kind = (
        F.when(F.col("url").contains(R.SEARCH_PATH), F.lit("search"))
        .when(F.col("url").contains(R.PROFILE_MARKER), F.lit("profile"))
        .otherwise(F.lit("other"))
    )
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
    caps = pages.select(
        "page_id", day.alias("day"), kind.alias("kind"),
        R.is_blocked("final_url").alias("blocked"), F.col("html").isNull().alias("failed"),
    ).dropDuplicates(["page_id"])
    return caps.groupBy("day", "kind").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count_if("blocked").alias("n_blocked"),
        F.count_if("failed").alias("n_failed"),
    ).withColumn("blocked_share", (F.col("n_blocked") / F.col("n_captures")).cast("double"))
