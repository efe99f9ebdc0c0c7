"""SimHash fingerprints of texts, and search within a Hamming radius.

Each term of a text (a word with the one after it) votes with its weight on
each bit of its hash; the fingerprint has the bits that win. Fingerprints
within a radius are found in block tables: cut into ``radius + 2`` blocks, two
fingerprints within the radius agree on at least two of them.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 128
#: Two counters fit into one 64-bit sum, so each sum takes bits k and k + 32 of a hash.
_PAIR = (1 << 32) | 1


def _fingerprint(sums: list[Column], weight: Column) -> Column:
    """Hexadecimal digits of the bits whose votes exceed half of the total weight."""
    bits = []
    for low in (0, 32):
        half = sums[low : low + 32]
        bits += [total.bitwiseAND(F.lit(0xFFFFFFFF)) for total in half]
        bits += [F.shiftrightunsigned(total, 32) for total in half]
    digits = []
    for at in range(0, BITS, 32):
        value = sum((F.when(2 * bit > weight, F.lit(1 << i)).otherwise(F.lit(0)) for i, bit in enumerate(bits[at : at + 32])), F.lit(0).cast("long"))
        digits.append(F.lpad(F.lower(F.hex(value)), 8, "0"))
    return F.concat(*digits)


def fingerprints(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """``keys`` and the ``fingerprint`` of the column ``text``, for rows that ``keys`` tell apart.

    A term's weight is its length in characters. Texts are split at white space
    and lower-cased; texts without words have the fingerprint of zeros.
    """
    words = F.split(F.trim(F.lower(F.coalesce(F.col(text), F.lit("")))), r"\s+")
    placed = texts.select(*keys, words.alias("words")).select(*keys, "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
    first, second = F.get("words", F.col("at")), F.get("words", F.col("at") + 1)
    weight = F.when(first == "", 0).otherwise(F.length(first) + F.coalesce(F.length(second), F.lit(0))).cast("long")
    terms = placed.select(*keys, F.xxhash64(first, second).alias("h0"), F.xxhash64(second, first, F.lit(1)).alias("h1"), weight.alias("weight"))
    votes = [
        F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_PAIR)) * F.col("weight")).alias(f"{h}_{k}")
        for h in ("h0", "h1")
        for k in range(32)
    ]
    sums = terms.groupBy(*keys).agg(F.sum("weight").alias("weight"), *votes)
    columns = [F.col(f"{h}_{k}") for h in ("h0", "h1") for k in range(32)]
    return sums.select(*keys, _fingerprint(columns, F.col("weight")).alias("fingerprint"))


def _distance(a: Column, b: Column) -> Column:
    """Differing bits of two fingerprints."""
    return sum(
        F.bit_count(F.conv(F.substring(a, at, 8), 16, 10).cast("long").bitwiseXOR(F.conv(F.substring(b, at, 8), 16, 10).cast("long")))
        for at in range(1, BITS // 4, 8)
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - _distance(a, b) / BITS


def count_within_radius(marked: DataFrame, queries: DataFrame, radius: int = 6) -> DataFrame:
    """For each distinct fingerprint of ``queries``, the number of rows of ``marked`` within ``radius`` bits.

    Exact: every pair within the radius shares one of the block tables. Equal
    fingerprints are counted once and travel as one row.
    """
    digits = BITS // 4 // (radius + 2)
    blocks = [(1 + i * digits, digits) for i in range(radius + 2)]

    def tables(column: str) -> Column:
        return F.array(*(
            F.xxhash64(F.lit(i), F.substring(column, *blocks[a]), F.substring(column, *blocks[b]))
            for i, (a, b) in enumerate(combinations(range(len(blocks)), 2))
        ))

    held = marked.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("rows"))
    wanted = queries.select(F.col("fingerprint").alias("query")).distinct()
    pairs = held.select("fingerprint", "rows", F.explode(tables("fingerprint")).alias("table")).join(wanted.select("query", F.explode(tables("query")).alias("table")), "table")
    close = pairs.where(_distance(F.col("query"), F.col("fingerprint")) <= radius).groupBy("query", "fingerprint").agg(F.max("rows").alias("rows"))
    return close.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("rows").alias("within_radius"))


def _ranges(docs: DataFrame, parts: int) -> list[int]:
    """Ids that cut the documents into ``parts`` runs of about equal size."""
    found = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 20 * parts).alias("cuts")).head()
    return sorted(set(found.cuts or []))


def _cuts_below(place: Column, cuts: list[int]) -> Column:
    """Number of the sorted ``cuts`` that are smaller than ``place``, by binary search."""
    if not cuts:
        return F.lit(0)
    known = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(F.get(known, found + step - 1) < place, found + step).otherwise(found))


def fingerprint_with_neighbours(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of every text, of an edited version, and their likeness.

    The edited text has its last third (rounded down) replaced by as many
    characters from the start of the next document in descending order of ids
    (all, if it is shorter; after the last document comes the first). Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``.

    A null text counts as empty; equal ids follow each other in the order of
    their texts; null ids come last.
    """
    parts = parts or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = -(2**63)
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(last)).cast("long").alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = _ranges(texts.select(F.col("place").alias("doc_id")), max(2, parts))
    # Part 0 holds the largest ids. The ids are cut into ranges, so neighbours meet without a sort of everything.
    dealt = texts.withColumn("part", len(cuts) - _cuts_below(F.col("place"), cuts))
    # Each part ends with a guest, the first document of the next part that has any.
    firsts = dealt.groupBy("part").agg(F.max("place").alias("place"))
    before, last_part = F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.partitionBy())
    hosts = firsts.select("place", F.coalesce(before, last_part).alias("host"))
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))
    copies = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))))
    hosted = dealt.join(F.broadcast(hosts), "place", "left")
    placed = hosted.select("doc_id", "place", "text", F.explode(copies).alias("copy")).select("doc_id", "place", "text", "copy.part", "copy.guest")
    order = Window.partitionBy("part").orderBy("guest", F.desc("place"), "text")
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.left("text", F.length("text") - third), F.left(F.coalesce(F.lead("text").over(order), F.lit("")), third))
    rows = placed.select("part", F.row_number().over(order).alias("row"), "guest", "doc_id", "text", edited.alias("edited"))
    versions = F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("text")), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))
    keys = ["part", "row", "guest", "doc_id", "n_chars", "edited_sha256"]
    both = rows.select("part", "row", "guest", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), F.inline(versions))
    marked = fingerprints(both, "text", [*keys, "version"]).groupBy(*keys).agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    following = F.lead("fingerprint").over(Window.partitionBy("part").orderBy("row"))
    marked = marked.select("*", F.coalesce(following, F.col("fingerprint")).alias("following")).where(~F.col("guest"))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
    )
