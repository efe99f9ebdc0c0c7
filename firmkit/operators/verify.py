"""Companies found by the tax ID that their profile shows, not by the first search result.

A search page may list other companies first, or redirect to one profile. Every
profile it leads to is a candidate; the first whose text shows the searched tax ID is
the company's. Candidates are matched to profiles on URL and tax ID together, so a
profile that very many searches list does not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmkit.functions import rules as R
from firmkit.operators import extract as X
from firmkit.operators import pages as P
from firmkit.operators.enrich import SHOWN_PIB
from firmkit.operators.extract import FIELDS
from firmkit.session import materialize


def shown_tax_id(text: str) -> Column:
    """The first tax ID that a page's text shows after ``PIB``; NULL if none."""
    return F.nullif(F.regexp_extract(text, SHOWN_PIB, 1), F.lit(""))


def _shown(pages: DataFrame, urls: DataFrame, *more: Column) -> DataFrame:
    """Newest captures of the given URLs with html: the tax ID they show and the seven fields."""
    newest = P.current_captures(pages, urls).where(F.col("html").isNotNull())
    parsed = P.with_parsed(newest.repartition(P.parse_partitions(pages), "page_id"))
    shown = shown_tax_id("parsed.text").alias("shown_pib")
    return parsed.select("page_id", "url", shown, *X.profile_fields("parsed"), *more).dropDuplicates(["page_id"])


def verified_companies(keys: DataFrame, pages: DataFrame, root: str = R.DIRECTORY_ROOT) -> DataFrame:
    """One row per distinct padded tax ID: the profile that shows it, and its fields.

    ``corrected`` tells that the search page's first profile link is missing or
    leads elsewhere. Without a matching profile every column but ``pib`` is NULL.
    """
    wanted = keys.select(R.pad_tax_id("pib").alias("pib")).distinct().withColumn("url", R.search_url("pib", root))
    wanted = materialize(wanted, "wanted_tax_ids")
    links = F.transform(F.filter("parsed.links", lambda l: l["href"].contains(R.PROFILE_MARKER)), lambda l: l["url"])
    searches = _shown(pages, wanted.select("url"), F.col("final_url"), links.alias("links"))
    searches = materialize(searches.join(wanted, "url"), "search_candidates")

    first_link = F.get("links", 0).alias("first_link")
    itself = searches.where(F.col("final_url").contains(R.PROFILE_MARKER) & (F.col("shown_pib") == F.col("pib")))
    itself = itself.select("pib", F.lit(-1).alias("pos"), F.col("final_url").alias("profile_url"), first_link, *FIELDS)
    linked = searches.select("pib", first_link, F.posexplode("links").alias("pos", "profile_url"))
    linked = linked.where(F.col("profile_url").isNotNull())
    profiles = _shown(pages, linked.select(F.col("profile_url").alias("url")).distinct())
    profiles = profiles.select(F.col("url").alias("profile_url"), F.col("shown_pib").alias("pib"), *FIELDS)
    found = itself.unionByName(linked.join(profiles, ["profile_url", "pib"]).select(itself.columns))

    corrected = F.coalesce(F.col("first_link") != F.col("profile_url"), F.lit(True)).alias("corrected")
    first = found.groupBy("pib").agg(F.min(F.struct("pos", "profile_url", corrected, *FIELDS)).alias("c"))
    return wanted.select("pib").join(first, "pib", "left").select("pib", "c.profile_url", "c.corrected", *[f"c.{f}" for f in FIELDS])
