"""Finding benchmark items in documents with spaced seeds.

A seed hashes the words at the marked places of a fixed mask, at every word
position; the other places may hold anything. A hit of equal seeds fixes how an
item would lie in a document. The two are then compared there word by word, and
the hit grows to the longest passage in which few words are substituted. Passages
of one item add up, so an item with inserted or missing words is found as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places that count (1) and places that may differ (0). The last mask is for items of few words.
MASKS = ("11101011", "1101100111", "110111")
#: Benchmark seeds up to this number are broadcast; beyond it both sides are shuffled by seed.
BROADCAST_SEEDS = 2_000_000
#: Equal words that a substituted one must be weighed against within a passage.
EQUAL_PER_SUBSTITUTED = 3
#: Shorter passages are chance: they don't add to an item.
MIN_PASSAGE = 7


def _word_hashes(text: Column) -> Column:
    """Hashes of the runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seeds(hashed: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``at`` and ``seed`` for each mask and word position of the array ``hashes``."""
    least = min(map(len, MASKS))
    placed = hashed.where(F.size("hashes") >= least).select(*keep, "hashes", F.explode(F.sequence(F.lit(0), F.size("hashes") - least)).alias("at"))
    # A mask that reaches beyond the last word has no seed.
    seeds = [
        F.when(
            F.col("at") + len(mask) <= F.size("hashes"),
            F.xxhash64(F.lit(mask), *(F.get("hashes", F.col("at") + i) for i, place in enumerate(mask) if place == "1")),
        )
        for mask in MASKS
    ]
    return placed.select(*dict.fromkeys([*keep, "at"]), F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def _stretch(shift: Column) -> Column:
    """The part of ``hashes`` where an item of ``words`` words would lie, begun at its word ``shift``.

    A hit keeps this instead of the whole document: Spark holds all hits of a document at once.
    """
    return F.slice("hashes", F.greatest(shift, F.lit(0)) + 1, F.col("words"))


def _passage(stretch: Column, item: Column, shift: Column, min_share: float) -> Column:
    """Places of the item's words that the document has where the item would lie.

    All of them if they make ``min_share`` of the item, else those of the best
    passage: an equal word adds one to a passage, another takes away
    ``EQUAL_PER_SUBSTITUTED``, and the highest sum wins.
    """
    equal = F.filter(F.transform(item, lambda word, i: F.when(F.get(stretch, i + F.least(shift, F.lit(0))) == word, i)), lambda i: i.isNotNull())
    zero = F.lit(0)
    start = F.struct(F.lit(-1).alias("last"), zero.alias("first"), zero.alias("sum"), zero.alias("best"), zero.alias("low"), F.lit(-1).alias("high"))

    def step(state: Column, place: Column) -> Column:
        left = state["sum"] - EQUAL_PER_SUBSTITUTED * (place - state["last"] - 1)
        first = F.when(left > 0, state["first"]).otherwise(place)
        total = F.greatest(left, zero) + 1
        better = total > state["best"]
        return F.struct(
            place.alias("last"),
            first.alias("first"),
            total.alias("sum"),
            F.when(better, total).otherwise(state["best"]).alias("best"),
            F.when(better, first).otherwise(state["low"]).alias("low"),
            F.when(better, place).otherwise(state["high"]).alias("high"),
        )

    def best_places(known: Column) -> Column:
        inside = F.transform(F.array(F.aggregate(known, start, step)), lambda best: F.filter(known, lambda place: place.between(best["low"], best["high"])))
        return F.when(F.size(known) >= min_share * F.size(item), known).when(F.size(known) >= MIN_PASSAGE, F.get(inside, 0))

    # The outer transform binds the comparison, which would be made anew for each use otherwise.
    return F.get(F.transform(F.array(equal), best_places), 0)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.75, min_words: int = 25) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``share``, ``longest``.

    ``share`` is the part of the item's words that lie in passages common to
    both, ``longest`` the number of equal words in the longest of them. An item
    counts from ``min_share`` of its words or from ``min_words`` in one passage
    on. Case, punctuation and white space are ignored. Null and empty texts, and
    items of fewer words than the shortest passage, match nothing; repeated rows
    give one result.
    """
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("item"))
    sized = items.select("item_id", F.col("item").alias("hashes"), F.size("item").alias("words"))
    wanted = _seeds(sized, ["item_id", "words"]).select("seed", "item_id", "words", F.col("at").alias("item_at"))
    shift = F.col("at") - F.col("item_at")
    hashed = docs.select("doc_id", _word_hashes(F.col("text")).alias("hashes"))
    if wanted.count() <= BROADCAST_SEEDS:
        # The documents stay where they are; each hit is checked on the spot.
        hits = _seeds(hashed, ["doc_id", "hashes"]).join(F.broadcast(wanted), "seed")
        hits = hits.select("doc_id", "item_id", shift.alias("shift"), _stretch(shift).alias("stretch")).join(F.broadcast(items), "item_id")
    else:
        narrow = _seeds(hashed, ["doc_id"]).join(wanted, "seed").select("doc_id", "item_id", "words", shift.alias("shift")).distinct()
        hits = narrow.join(hashed, "doc_id").select("doc_id", "item_id", "shift", _stretch(F.col("shift")).alias("stretch")).join(items, "item_id")
    passage = _passage(F.col("stretch"), F.col("item"), F.col("shift"), min_share)
    passages = hits.select("doc_id", "item_id", F.size("item").alias("words"), passage.alias("places")).where(F.size("places") >= MIN_PASSAGE)
    places = passages.select("doc_id", "item_id", "words", F.size("places").alias("longest"), F.explode("places").alias("place"))
    places = places.groupBy("doc_id", "item_id", "place").agg(F.max("words").alias("words"), F.max("longest").alias("longest"))
    found = places.groupBy("doc_id", "item_id").agg((F.count(F.lit(1)) / F.max("words")).alias("share"), F.max("longest").alias("longest"))
    return found.where((F.col("share") >= min_share) | (F.col("longest") >= min_words))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.75, min_words: int = 25) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    return docs.join(find_benchmark_items(docs, benchmark, min_share, min_words).select("doc_id").distinct(), "doc_id", "left_anti")
