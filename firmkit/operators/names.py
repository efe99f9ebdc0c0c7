"""Tax IDs of companies known by name, also when the name is spelled a little differently.

Names are compared by their sets of three-character pieces. Two sets that are alike
enough share one of each other's rarest pieces, so names meet only on these: no two
names are compared that share but common words. Each distinct name is compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmkit.functions import rules as R
from firmkit.operators import extract as X
from firmkit.operators import pages as P
from firmkit.operators.companies import name_key
from firmkit.operators.verify import shown_tax_id
from firmkit.session import materialize

#: The least similarity, as a fraction of whole numbers, so that limits are met exactly.
LEAST = (3, 5)


def profile_names(pages: DataFrame) -> DataFrame:
    """``name`` (folded) and ``pib`` of the profiles that show both, each pair once."""
    profiles = P.current_captures(pages.where(F.col("url").contains(R.PROFILE_MARKER))).where("html is not null")
    parsed = P.with_parsed(profiles.repartition(P.parse_partitions(pages), "page_id"))
    shown = parsed.select(name_key(X.company_name("parsed.headings")).alias("name"), shown_tax_id("parsed.text").alias("pib"))
    return shown.where("name is not null and pib is not null").distinct()


def pieces(name: str) -> Column:
    """Distinct substrings of three characters, with a space at both ends of the name."""
    ends = F.concat(F.lit(" "), F.col(name), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name)), lambda at: F.substring(ends, at, F.lit(3))))


def _rarest(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name``, ``pieces`` and one row for each ``piece`` of which a similar name must share one."""
    over, under = LEAST
    each = names.select("name", F.explode("pieces").alias("piece")).join(counts, "piece")
    ranked = each.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("ranked"))
    size = F.size("ranked")
    enough = (size - F.ceil(size * over / F.lit(under)) + 1).cast("int")
    return ranked.select("name", F.transform("ranked", lambda r: r["piece"]).alias("pieces"), F.explode(F.slice("ranked", F.lit(1), enough)).alias("r")).select("name", "pieces", "r.piece")


def similar_names(sought: DataFrame, known: DataFrame) -> DataFrame:
    """``name`` (sought), ``found`` (known) and ``similarity`` for the known names most like each one sought.

    Both tables hold distinct, non-empty names in ``name``. Names without a known
    one that is alike enough have no row; ties give several.
    """
    same = sought.join(known, "name", "left_semi").select("name", F.col("name").alias("found"), F.lit(1.0).alias("similarity"))
    sought, known = (names.select("name", pieces("name").alias("pieces")) for names in (sought.join(known, "name", "left_anti"), known))
    counts = sought.unionByName(known).select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "name_pieces")
    others = _rarest(known, counts).select(F.col("name").alias("found"), F.col("pieces").alias("others"), "piece")
    over, under = LEAST
    near = _rarest(sought, counts).join(others, "piece").where(
        (under * F.size("pieces") >= over * F.size("others")) & (under * F.size("others") >= over * F.size("pieces"))
    )
    common = F.size(F.array_intersect("pieces", "others"))
    near = near.select("name", "found", common.alias("common"), (F.size("pieces") + F.size("others")).alias("both"))
    near = near.where(under * F.col("common") >= over * (F.col("both") - F.col("common")))
    near = materialize(near.select("name", "found", (F.col("common") / (F.col("both") - F.col("common"))).alias("similarity")).distinct(), "similar_names")
    best = near.groupBy("name").agg(F.max("similarity").alias("similarity"))
    return near.join(best, ["name", "similarity"]).select("name", "found", "similarity").unionByName(same)


def tax_ids_by_name(names: DataFrame, pages: DataFrame) -> DataFrame:
    """``name``, ``pib`` and ``similarity`` of the companies most like each name in ``naziv``.

    Names are folded; null and empty ones are left out. A name without a company
    that is alike enough has one row with neither.
    """
    sought = materialize(names.select(name_key("naziv").alias("name")).where("name <> ''").distinct(), "sought_names")
    companies = materialize(profile_names(pages).where("name <> ''"), "profile_names")
    similar = similar_names(sought, companies.select("name").distinct())
    found = similar.join(companies.withColumnRenamed("name", "found"), "found").select("name", "pib", "similarity").distinct()
    return sought.join(found, "name", "left").select("name", "pib", "similarity")
