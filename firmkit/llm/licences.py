"""Licence notices in documents, by likeness to licence templates.

Windows of a document and templates are reduced to sets of word bigrams and
compared by the Dice coefficient. A window as long as its template can only reach a
coefficient if it holds some of the template's bigrams, however they are chosen: the
size of both sets bounds how many may be missing. So each template is looked up by
that many of its rarest-looking bigrams, and only the windows around them are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmkit.llm.licence_notices import NOTICES
from firmkit.session import materialize

#: Windows are put in cells of this many words to find those that overlap.
CELL = 256


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _bigrams(words: Column) -> Column:
    """Pairs of neighbouring words, hashed, in order; none for fewer than two words."""

    def pairs(known: Column) -> Column:
        first = F.slice(known, 1, F.greatest(F.size(known) - 1, F.lit(0)))
        return F.transform(first, lambda word, i: F.xxhash64(word, F.get(known, i + 1)))

    # The outer transform binds the words, which would be split anew for each pair otherwise.
    return F.get(F.transform(F.array(words), pairs), 0)


def _best_of_overlapping(windows: DataFrame, same: list[str]) -> DataFrame:
    """Windows without those that overlap a better one with equal ``same`` columns."""
    cells = F.explode(F.sequence(F.floor(F.col("start") / CELL), F.floor((F.col("end") - 1) / CELL))).alias("cell")
    rank = F.struct("dice", "template_id", "start").alias("rank")
    better = windows.select(*same, F.col("start").alias("from"), F.col("end").alias("to"), rank, cells)
    own = windows.select("*", rank.alias("own_rank"), cells)
    beaten = own.join(better, [*same, "cell"]).where("from < end and start < to and rank > own_rank")
    return windows.join(beaten.select("doc_id", "template_id", "start").distinct(), ["doc_id", "template_id", "start"], "left_anti")


def scan_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = NOTICES, min_dice: float = 0.75) -> DataFrame:
    """Licences that documents mention: ``doc_id``, ``licence``, ``dice``, ``passages``.

    One row per document and licence with a window that reaches ``min_dice`` with
    one of its templates: the highest coefficient and the number of places. A
    place counts for the template that it is most like. Null and empty texts and
    texts of one word match nothing; repeated rows count once. ``templates`` is
    a short list that is sent to every task.
    """
    spark = docs.sparkSession
    numbered = [(number, *template) for number, template in enumerate(templates)]
    known = spark.createDataFrame(numbered, "template_id int, licence string, notice string")
    known = known.select("template_id", "licence", _words(F.col("notice")).alias("words")).where(F.size("words") > 1)
    known = known.select("template_id", "licence", "words", _bigrams(F.col("words")).alias("template"))
    # Long words are rarer: pairs of these are looked up first.
    placed = F.transform("template", lambda pair, i: F.struct((-F.length(F.get("words", i)) - F.length(F.get("words", i + 1))).alias("length"), pair.alias("pair"), i.alias("offset")))
    size = F.size(F.array_distinct("template"))
    # With i common pairs of sets of sizes n and m, i <= m: 2i / (n + m) >= d needs i >= dn / (2 - d).
    # Of all places but those that may be missing, one is left in any window.
    enough = F.size("template") - F.ceil(size * min_dice / (2 - min_dice)).cast("int") + 1
    seeds = known.select("template_id", "licence", "template", F.explode(F.slice(F.array_sort(placed), 1, enough)).alias("seed"))
    seeds = seeds.select("template_id", "licence", "template", size.alias("distinct"), "seed.pair", "seed.offset")

    hashed = docs.select("doc_id", _bigrams(_words(F.col("text"))).alias("bigrams"))
    # The outer form keeps Spark from making the bigrams once more, to filter texts without any.
    pairs = hashed.select("doc_id", "bigrams", F.posexplode_outer("bigrams").alias("at", "pair"))
    # No lambda functions here: Spark would copy the whole text's bigrams for each hit before it calls them.
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    window = F.array_distinct(F.slice("bigrams", start + 1, F.size("template")))
    dice = 2 * F.size(F.array_intersect(window, "template")) / (F.size(window) + F.col("distinct"))
    hits = pairs.join(F.broadcast(seeds), "pair").select("doc_id", "template_id", "licence", start.alias("start"), (start + F.size("template") + 1).alias("end"), dice.alias("dice"))
    windows = materialize(hits.where(F.col("dice") >= min_dice).distinct(), "licence-windows")

    # A notice also matches a few words further on, and notices of one family differ in a word or two.
    places = _best_of_overlapping(_best_of_overlapping(windows, ["doc_id", "template_id"]), ["doc_id"])
    return places.groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"), F.count(F.lit(1)).alias("passages"))
