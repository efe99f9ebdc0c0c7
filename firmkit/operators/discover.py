"""Companies within reach of the submitted keys over the links between profiles.

Every page is parsed once, into the tax ID it shows and its profile links. The
search for reachable profiles then works on these narrow rows, one hop at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmkit.functions import rules as R
from firmkit.operators import extract as X
from firmkit.operators import pages as P
from firmkit.operators.verify import shown_tax_id
from firmkit.session import materialize, new_run_dir


def profile_links(pages: DataFrame) -> DataFrame:
    """``url``, ``pib`` (the tax ID shown), ``first_link`` and ``links`` of each URL's newest capture.

    ``links`` holds each profile URL once. A capture without html has neither.
    """
    newest = P.current_captures(pages).repartition(P.parse_partitions(pages), "page_id")
    links = F.filter("parsed.links", lambda link: link["href"].contains(R.PROFILE_MARKER))
    return P.with_parsed(newest).select(
        "page_id",
        "url",
        shown_tax_id("parsed.text").alias("pib"),
        X.first_profile_link("parsed.links").alias("first_link"),
        F.array_distinct(F.transform(links, lambda link: link["url"])).alias("links"),
    ).dropDuplicates(["page_id"]).drop("page_id")


def reachable(starts: DataFrame, links: DataFrame) -> DataFrame:
    """``url`` and ``hops``: the fewest links that lead from any of ``starts`` (``url``) to it.

    ``links`` holds ``url`` and ``to``. Each hop is written as a part of one table
    and follows only the URLs found in the hop before, so circles end and every
    URL is followed once.
    """
    spark = starts.sparkSession
    path, schema = new_run_dir(spark, "reachable_urls"), "url string, hops int"
    hops, found = 0, starts.select("url").where("url is not null").distinct()
    while True:
        found.write.parquet(f"{path}/hops={hops}")
        known = spark.read.schema(schema).parquet(path)
        latest = known.where(F.col("hops") == hops)
        if latest.isEmpty():
            return known
        further = links.join(latest, "url").select(F.col("to").alias("url")).where("url is not null").distinct()
        hops, found = hops + 1, further.join(known, "url", "left_anti")


def discover_companies(keys: DataFrame, pages: DataFrame, root: str = R.DIRECTORY_ROOT) -> DataFrame:
    """Every profile URL within reach of the first search results of ``keys``.

    Columns: url, hops, captured (whether there is a capture of it), pib (the tax
    ID its newest capture shows) and submitted (whether that is among the keys,
    padded; NULL without a tax ID).
    """
    facts = materialize(profile_links(pages), "profile_links")
    searches = keys.select(R.search_url("pib", root).alias("url")).distinct()
    starts = facts.join(searches, "url", "left_semi").select(F.col("first_link").alias("url"))
    found = reachable(starts, facts.select("url", F.explode("links").alias("to")))
    known = keys.select(R.pad_tax_id("pib").alias("pib")).distinct().withColumn("known", F.lit(True))
    shown = found.join(facts.select("url", "pib", F.lit(True).alias("captured")), "url", "left").join(known, "pib", "left")
    return shown.select(
        "url",
        "hops",
        F.coalesce("captured", F.lit(False)).alias("captured"),
        "pib",
        F.when(F.col("pib").isNotNull(), F.coalesce("known", F.lit(False))).alias("submitted"),
    )
