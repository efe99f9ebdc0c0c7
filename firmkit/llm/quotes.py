"""Conversations from messages that quote what they answer.

Lines that begin with ``>`` are quotations, once more quoted for each further
``>``. The passage a message quotes at the first level is what it answers: its
normalised text is hashed and joined to the messages whose own text, or whose
text with the quotations in it, has the same hash. Mail programs often quote only
the last few levels, so quotations are compared as deep as the answer quotes them.
Following these links gives each message its conversation and its place in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmkit.session import materialize

_QUOTED = r"^((?:\s?>)+)\s?(.*)$"
_ATTRIBUTION = r"^.{0,200}\b(wrote|schrieb|a écrit|escribió)\s?:\s*$"


def _levels(text: Column) -> Column:
    """Lines as (quote level, text), without empty lines and the lines that announce a quotation."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _QUOTED, 1), r"\s", "")).alias("level"),
            F.when(line.rlike(_QUOTED), F.regexp_extract(line, _QUOTED, 2)).otherwise(line).alias("text"),
        ),
    )
    return F.filter(lines, lambda line: (F.trim(line["text"]) != "") & ~line["text"].rlike(_ATTRIBUTION))


def _passage(lines: Column, keep) -> Column:
    """The kept lines as one normalised string: lower case, single spaces."""
    kept = F.transform(F.filter(lines, keep), lambda line: line["text"])
    return F.trim(F.regexp_replace(F.lower(F.array_join(kept, " ")), r"\s+", " "))


def _thread(lines: Column, below: int, deepest: Column | None = None) -> Column:
    """Hash of all lines quoted ``below`` to ``deepest`` times, with their levels counted from ``below``."""
    kept = F.filter(lines, lambda line: (line["level"] >= below) & (F.lit(True) if deepest is None else line["level"] <= deepest))
    texts = F.transform(kept, lambda line: F.concat((line["level"] - below).cast("string"), F.lit(" "), F.trim(F.regexp_replace(F.lower(line["text"]), r"\s+", " "))))
    return F.xxhash64(F.array_join(texts, "\n"))


def _latest_before(offered: DataFrame, asked: DataFrame, blocks: int) -> DataFrame:
    """For each row asked, ``latest``: the largest smaller id offered with the same ``kind`` and ``passage``.

    Ids are cut into ranges of about equal size. Only messages of one range are
    sorted together; from earlier ranges comes their largest id. So a text that
    very many messages share does not gather in one task.
    """
    events = offered.select("kind", "passage", "message_id", F.lit(True).alias("offer")).unionByName(asked.select("kind", "passage", "message_id", F.lit(False).alias("offer")))
    events = events.where("passage is not null and message_id is not null").repartitionByRange(blocks, "message_id")
    events = materialize(events.withColumn("block", F.spark_partition_id()), "quoted-passages").distinct()
    offer = F.when(F.col("offer"), F.col("message_id"))
    earlier = Window.partitionBy("kind", "passage").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    tops = events.groupBy("kind", "passage", "block").agg(F.max(offer).alias("top")).withColumn("top", F.max("top").over(earlier))
    # What is asked comes before what the same message offers.
    inside = Window.partitionBy("kind", "passage", "block").orderBy("message_id", "offer").rowsBetween(Window.unboundedPreceding, -1)
    near = events.withColumn("near", F.max(offer).over(inside)).where("not offer")
    return near.join(tops, ["kind", "passage", "block"]).select("kind", "message_id", F.coalesce("near", "top").alias("latest"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """``message_id``, ``parent_id`` and the ``text`` without quotations.

    The parent is the message quoted at the first level. A message whose whole
    text, quotations included, is quoted goes before one that is quoted without
    its deepest levels, and that before one of which only the own words are. Of
    several equal ones the latest before the answer counts, by id. Null and empty
    texts quote nothing and are never quoted; messages without a parent have null.
    A message without an id has no parent and is none. Repeated rows repeat.
    """
    parsed = messages.select("message_id", _levels(F.col("text")).alias("lines"))
    speaks, answers = (F.array_contains(F.transform("lines", lambda line: line["level"]), level) for level in (0, 1))
    levels = F.array_sort(F.array_distinct(F.transform("lines", lambda line: line["level"])))
    marked = parsed.select(
        "message_id",
        F.array_join(F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["text"]), "\n").alias("text"),
        F.when(speaks, F.xxhash64(_passage(F.col("lines"), lambda line: line["level"] == 0))).alias("own"),
        F.when(speaks, _thread(F.col("lines"), 0)).alias("whole"),
        F.when(speaks, F.transform(levels, lambda level: _thread(F.col("lines"), 0, level))).alias("threads"),
        F.when(answers, F.xxhash64(_passage(F.col("lines"), lambda line: line["level"] == 1))).alias("quoted"),
        F.when(answers, _thread(F.col("lines"), 1)).alias("quoted_whole"),
    )
    marked = materialize(marked, "quotations")
    # Kinds of likeness, the surest first: all of the text, its upper levels, its own words.
    passages = lambda found: F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(passage).alias("passage")) for kind, passage in found.items()))).alias("p")
    threads = marked.select("message_id", F.lit(1).alias("kind"), F.explode("threads").alias("passage"))
    offered = marked.select("message_id", passages({0: "whole", 2: "own"})).select("message_id", "p.*").unionByName(threads)
    asked = marked.select("message_id", passages({0: "quoted_whole", 1: "quoted_whole", 2: "quoted"})).select("message_id", "p.*")
    blocks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    latest = _latest_before(offered, asked, blocks).where("latest is not null")
    parents = latest.groupBy("message_id").agg(F.min_by("latest", "kind").alias("parent_id"))
    return marked.select("message_id", "text").join(parents, "message_id", "left").select("message_id", "parent_id", "text")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Messages with ``conversation_id`` (the first message) and ``depth`` (answers up to it).

    Adds these columns to :func:`link_quotations`; ordered by ``depth``, then
    ``message_id``, the rows of a conversation follow the order of answers. Each
    round doubles the distance that a link spans, so a chain of n answers takes
    about log2(n) rounds.
    """
    linked = materialize(link_quotations(messages), "linked-messages")
    spans = linked.groupBy("message_id").agg(F.min("parent_id").alias("up")).select("message_id", F.coalesce("up", "message_id").alias("up"), F.when(F.col("up").isNull(), 0).otherwise(1).alias("depth"))
    while True:
        above = spans.select(F.col("message_id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"))
        spans = materialize(spans.join(above, "up").select("message_id", F.col("further").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("moved")), "message-spans")
        if spans.where("moved").isEmpty():
            break
        spans = spans.drop("moved")
    return linked.join(spans.select("message_id", F.col("up").alias("conversation_id"), "depth"), "message_id", "left")
