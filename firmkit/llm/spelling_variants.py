"""Spelling variants of words: one-edit neighbours, found by walking a trie held as a table.

All words lie in a trie whose edges are rows: a node, the letters to the next node
where words part, and that node, or the word itself once no other shares the rest. A
frontier of states (word, position, node, edits) descends level by level through
joins with this table. A state without edits lies on its word's own path; at a node
where another word parts from it, one letter is replaced or dropped, and from there on
the letters must agree. States that reach the end of another word make a pair.

Words one edit apart share at least half of their letters at one end. So words are
also entered backwards, and edits are tried in the second half only, where
few words are left below a node. A node has no more edges than the alphabet has
letters, so the frontier grows with the words, not with their pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmkit.session import materialize

#: Letters of words, as Latin-1 bytes after lower-casing A-Z.
LETTERS = rb"a-z\xc0-\xff"
#: Names of nodes up to this length are the letters themselves, others their SHA-256.
PLAIN_NAME = 40
#: Different words counted in a task before they are passed on.
COUNTED = 200_000


def count_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts.

    Words are the longest runs of A-Z, a-z and the Latin-1 letters from U+00C0 on;
    only A-Z are lower-cased. Shorter words than ``min_length`` are left out. Null
    and empty texts have no words; repeated rows count again.
    """
    run = re.compile(rb"[%s]{%d,}" % (LETTERS, min_length))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in found], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # One byte for each character; those outside Latin-1 part words like any sign.
                found.update(run.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(found) > COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _joined(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """A join by shuffle. All tables here grow with the words.

    Their size is judged by that of compressed files, far below what a broadcast copy
    takes in the driver and every executor.
    """
    return left.join(right.hint("merge"), list(keys), how)


def _node(path: Column, depth: Column) -> Column:
    """Name of the node that the first letters of a path lead to."""
    letters = F.substring(path, F.lit(1), depth)
    return F.when(depth <= PLAIN_NAME, letters).otherwise(F.sha2(letters, 256))


def _trie(words: DataFrame, min_length: int) -> tuple[DataFrame, DataFrame]:
    """Edges of the trie, and the nodes on the path of each word where other words part from it.

    A path is a word after ``>``, or reversed after ``<``. Nodes above half of the shortest
    word are left out.
    """
    paths = words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("path"))
    path, depth = F.col("path"), F.col("depth")
    steps = paths.select("path", F.explode(F.sequence(F.lit(min_length // 2 + 1), F.length(path))).alias("depth"))
    steps = steps.select("path", "depth", _node(path, depth).alias("node"), F.substring(path, depth + 1, F.lit(1)).alias("letter"))
    parting = steps.groupBy("node").agg(F.min("letter").alias("a"), F.max("letter").alias("b")).where("a < b").select("node")
    next_depth = F.lead("depth").over(Window.partitionBy("path").orderBy("depth"))
    nodes = materialize(_joined(steps, parting, "node").withColumn("next_depth", next_depth), "trie-nodes")
    size = F.coalesce(F.col("next_depth"), F.length(path)) - depth
    last = F.col("next_depth").isNull()
    edges = nodes.select("node", "letter", F.substring(path, depth + 1, size).alias("letters"), F.when(~last, _node(path, F.col("next_depth"))).alias("child"), F.when(last, path).alias("end"))
    # All words that go along an edge describe it alike.
    edges = edges.groupBy("node", "letter").agg(*(F.min(c).alias(c) for c in ("letters", "child", "end")))
    return materialize(edges, "trie-edges"), nodes.select("path", "depth", "node", "letter")


def _descend(states: DataFrame) -> DataFrame:
    """States at the end of their edge, or ``end`` where it ends a word; without those whose letters differ.

    ``position`` letters of the path are used up, and ``letters`` of the edge are left.
    """
    path, position, letters = F.col("path"), F.col("position"), F.col("letters")
    agree = F.substring(path, position + 1, F.length(letters)) == letters
    used = position + F.length(letters)
    complete = F.col("end").isNull() | (used == F.length(path))
    return states.where(agree & complete).select("path", used.alias("position"), F.col("child").alias("node"), "end")


def one_edit_neighbours(words: DataFrame, min_length: int = 6) -> DataFrame:
    """``word`` and ``near``: all ordered pairs of different words one inserted, dropped or replaced letter apart.

    ``word`` must hold distinct words of at least ``min_length`` letters.
    """
    edges, nodes = _trie(words, min_length)
    path, depth, letter = F.col("path"), F.col("depth"), F.col("letter")
    own = nodes.where(depth > F.floor((F.length(path) - 1) / 2)).withColumnRenamed("letter", "own_letter")
    after = F.substring(path, depth + 2, F.lit(1))
    # The other word holds a later letter here, or lacks this one; the reverse cases are the same pairs from the other word.
    replaced, dropped = (F.col("own_letter") != "") & (letter > F.col("own_letter")), (F.col("own_letter") != "") & (letter == after) & (letter != F.col("own_letter"))
    parted = _joined(own, edges, "node").where(replaced | dropped)
    edits = F.array_compact(F.array(F.when(replaced, F.substring("letters", F.lit(2), F.length("letters"))), F.when(dropped, F.col("letters"))))
    states = parted.select("path", (depth + 1).alias("position"), "child", "end", F.explode(edits).alias("letters"))
    ended = []
    while True:
        level = materialize(_descend(states), "trie-level")
        ended.append(level.where("end is not null").select("path", "end"))
        frontier = level.where("end is null").drop("end")
        if frontier.isEmpty():
            break
        frontier = frontier.withColumn("letter", F.substring(path, F.col("position") + 1, F.lit(1)))
        states = _joined(frontier, edges, "node", "letter")
    pairs = ended[0]
    for more in ended[1:]:
        pairs = pairs.unionByName(more)

    def word(name: str) -> Column:
        letters = F.substring(F.col(name), F.lit(2), F.length(name))
        return F.when(F.col(name).startswith("<"), F.reverse(letters)).otherwise(letters)

    found = pairs.select(word("path").alias("a"), word("end").alias("b"))
    return found.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last form reached from every word that has one."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = materialize(_joined(roots, further, "root", how="left"), "word-roots")
        roots = step.select("word", F.coalesce("further", "root").alias("root"))
        if step.where("further is not null").isEmpty():
            return roots


def group_variants(counts: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Every word with its neighbours' number and the form that it is a variant of.

    ``counts`` holds ``word`` and ``n``, one row per word; rows with fewer than
    ``min_count`` occurrences or ``min_length`` letters are left out. A word's
    ``form`` is its most frequent one-edit neighbour (ties: the smallest in
    code-point order) if that occurs at least ``times`` as often, else null; ``root``
    is the last form reached from it. Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near``, ``form_n``. An empty table gives an empty result.
    """
    words = materialize(counts.where((F.col("n") >= min_count) & (F.length("word") >= min_length)).select("word", "n"), "counted-words")
    near = _joined(one_edit_neighbours(words, min_length), words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = _joined(words, best, "word", how="left")
    is_form = -F.col("best.less") >= times * F.col("n")
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null"))
    return _joined(found, roots, "word", how="left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
