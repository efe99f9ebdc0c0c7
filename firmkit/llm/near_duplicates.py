"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles. Each of several independent
trees orders a few minwise hash functions; documents go down a tree along their
minimal hashes, so that similar ones tend to take the same path. Nodes with
many documents branch again, small nodes are compared exhaustively on short
sketches. Candidates are confirmed on the full shingle sets and joined into
components. Nodes that stay large after ``CROWDED`` branches hold documents with
much text in common, which more branches would part at random: those documents
are compared exhaustively on their full sets, unless links join them already.
Two documents at the threshold share ``CROWDED`` branches in at least one of the
``TREES`` trees with a probability of 99.8 %.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmkit.llm.exchange import bucket_count
from firmkit.llm.textbytes import document_slices, joined, mix, prefix_sums, string_hash, words
from firmkit.operators.components import connected_components
from firmkit.session import materialize

SHINGLE = 5
TREES = 12
#: Minwise hashes of a document; a tree branches on ``DEPTH`` of them.
HASHES, DEPTH = 96, 6
#: Nodes up to this size are compared exhaustively.
SMALL = 64
#: Branches after which the documents of a larger node are compared on their full sets.
CROWDED = 3
#: Documents of a crowd are compared in tiles of about this number.
TILE = 1000
#: Estimated similarity from which a pair is a candidate: over three standard errors below the threshold.
CANDIDATE = 0.6
#: Documents with a candidate up to this number are broadcast to the texts; beyond it both sides are shuffled.
BROADCAST_IDS = 2_000_000

_FACTORS = np.random.default_rng(77).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PATHS = np.stack([np.random.default_rng(100 + tree).permutation(HASHES)[:DEPTH] for tree in range(TREES)])


def _shingle_sets(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin (one more at the end)."""
    data, offsets = joined(texts)
    sets, counts = [np.empty(0, np.uint64)], np.zeros(len(offsets), np.int64)
    for first, last in document_slices(offsets):
        _, _, hashes, begins = words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], lower=True)
        sizes = np.diff(begins)
        shingles = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
        text = np.repeat(np.arange(first, last), shingles)
        start = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + np.repeat(begins[:-1], shingles)
        end = np.minimum(start + SHINGLE, begins[1:][text - first])
        found = string_hash(prefix_sums(hashes), start, end)
        order = np.lexsort((found, text))
        found, text = found[order], text[order]
        new = np.r_[True, (found[1:] != found[:-1]) | (text[1:] != text[:-1])][: len(found)]
        sets.append(found[new])
        counts += np.bincount(text[new] + 1, minlength=len(counts))
    return np.concatenate(sets), np.cumsum(counts)


def _signatures(docs: DataFrame) -> DataFrame:
    """``n_shingles``, a hash of the whole set (``set_a``, ``set_b``) and the minwise ``minima`` of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, offsets = _shingle_sets(batch["text"])
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            minima = np.full((len(sizes), HASHES), 2**32 - 1, np.uint32)
            sums = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                for i, factor in enumerate(_FACTORS):
                    minima[full, i] = np.minimum.reduceat((sets * factor) >> np.uint64(32), offsets[full])
                for i in range(2):
                    sums[i, full] = np.add.reduceat(mix(sets + np.uint64(i + 1)), offsets[full])
            packed = pa.array([row.tobytes() for row in minima], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), packed], names=["doc_id", "n_shingles", "set_a", "set_b", "minima"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, minima binary")


def _compare(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, joined_in: np.ndarray | None) -> np.ndarray:
    """Candidate pairs (larger id, smaller id, estimate in thousandths) of one small node.

    Gives each document its closest one with a smaller id, or else its closest one at
    all. Once components are known, gives all candidates of different components.
    """
    equal = (sketches[:, None] == sketches[None]).mean(2)
    estimate = (equal - 1 / 256) / (1 - 1 / 256)
    estimate[np.minimum(sizes[:, None], sizes) < 0.75 * np.maximum(sizes[:, None], sizes)] = 0
    np.fill_diagonal(estimate, 0)
    if joined_in is None:
        x, smaller = np.arange(len(ids)), np.where(ids < ids[:, None], estimate, 0)
        y = np.where(smaller.max(1) >= CANDIDATE, smaller.argmax(1), estimate.argmax(1))
        x, y = x[found := estimate[x, y] >= CANDIDATE], y[found]
    else:
        x, y = np.nonzero(np.triu(estimate >= CANDIDATE, 1) & (joined_in[:, None] != joined_in))
    return np.stack([np.maximum(ids[x], ids[y]), np.minimum(ids[x], ids[y]), (estimate[x, y] * 1000).astype(np.int64)], 1)


def _candidates(classes: DataFrame, parts: int) -> DataFrame:
    """Pairs ``a`` > ``b`` with their estimated similarity ``likeness``.

    Rows with a negative ``likeness`` name the documents ``a`` of a crowded node ``b``.
    With a column ``component``, only pairs across components are given.
    """
    more = ["component"] if "component" in classes.columns else []

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minima = np.frombuffer(b"".join(batch["minima"].to_pylist()), np.uint32).reshape(-1, HASHES)
            sketch = pa.array([row.tobytes() for row in (minima & 0xFF).astype(np.uint8)], pa.binary())
            for tree, path in enumerate(_PATHS):
                steps = pa.array([row.tobytes() for row in minima[:, path].astype(">u4")], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(minima), tree, np.int32)), steps, batch["doc_id"], batch["n_shingles"], sketch, *(batch[c] for c in more)], names=["tree", "path", "doc_id", "n_shingles", "sketch", *more])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        ids, sizes, tree = (table[c].to_numpy() for c in ("doc_id", "n_shingles", "tree"))
        path = np.frombuffer(b"".join(table["path"].to_pylist()), ">u4").reshape(-1, DEPTH)
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES)
        joined_in = table["component"].to_numpy() if more else None
        found = [np.empty((0, 3), np.int64)]
        parts, changed = np.array([[0, len(ids)]]), tree[1:] != tree[:-1]
        for depth in range(DEPTH + 1):
            if depth < DEPTH:
                changed = changed | (path[1:, depth] != path[:-1, depth])
                cuts = np.r_[0, np.flatnonzero(changed) + 1, len(ids)]
                nodes = np.stack([cuts[:-1], cuts[1:]], 1)
                inside = np.searchsorted(parts[:, 0], nodes[:, 0], "right") - 1
                nodes = nodes[(inside >= 0) & (nodes[:, 0] < parts[np.maximum(inside, 0), 1])]
            else:  # documents with equal paths: overlapping runs of neighbours from the first one on
                nodes = np.array([(x, min(x + SMALL, end)) for start, end in parts for x in range(start, end - SMALL // 2, SMALL // 2)])
            large = nodes[:, 1] - nodes[:, 0] > SMALL
            for x, y in nodes[~large & (nodes[:, 1] - nodes[:, 0] > 1)]:
                found.append(_compare(ids[x:y], sizes[x:y], sketches[x:y], joined_in[x:y] if more else None))
            parts = nodes[large]
            if depth == CROWDED - 1 and not more:
                for x, y in parts:
                    node = int.from_bytes(hashlib.blake2b(tree[x].tobytes() + path[x, :CROWDED].tobytes(), digest_size=8).digest(), "big", signed=True)
                    found.append(np.stack([ids[x:y], np.full(y - x, node), np.full(y - x, -1)], 1))
            if not len(parts):
                break
        pairs = np.concatenate(found)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in np.ascontiguousarray(pairs.T)], names=["a", "b", "likeness"])

    paths = classes.mapInArrow(descend, "tree int, path binary, doc_id long, n_shingles long, sketch binary" + ", component long" * len(more))
    # A range never ends within a path unless very many documents share all of it.
    sorted_paths = paths.repartitionByRange(parts, "tree", "path", "doc_id").sortWithinPartitions("tree", "path", "doc_id")
    return sorted_paths.mapInArrow(compare, "a long, b long, likeness long").where("a != b").distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.select("a", "b").join(two, "b").join(one, "a").select("a", "b", "set_a", "set_b").mapInArrow(confirm, "a long, b long")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of the sets share."""
    n = len(sets)
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    column = np.cumsum(np.r_[False, shingles[1:] != shingles[:-1]])
    held = np.bincount(column)
    both = np.zeros((n, n), np.float32)
    # Shingles of few documents are counted pair by pair, the others by matrix products.
    rare = held[column] <= 16
    few, whose = column[rare], owner[rare]
    for step in range(1, 16):
        at = np.flatnonzero(few[step:] == few[:-step])
        if not len(at):
            break
        both += np.bincount(whose[at] * n + whose[at + step], minlength=n * n).reshape(n, n)
    both += both.T
    many, whose = np.unique(column[~rare], return_inverse=True)[1], owner[~rare]
    for first in range(0, int(many.max(initial=-1)) + 1, 4096):
        x, y = np.searchsorted(many, [first, first + 4096])
        holds = np.zeros((n, 4096), np.float32)
        holds[whose[x:y], many[x:y] - first] = 1
        both += holds @ holds.T
    return both


def _stars(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Links (id, smallest id) that join the documents as the matrix ``linked`` does."""
    found, left = [np.empty((0, 2), np.int64)], linked.any(1)
    while left.any():
        group = np.zeros(len(ids), bool)
        edge = np.flatnonzero(left)[:1]
        while len(edge):
            group[edge] = True
            edge = np.flatnonzero(linked[edge].any(0) & ~group)
        left &= ~group
        found.append(np.stack([ids[group], np.full(group.sum(), ids[group].min())], 1))
    return np.concatenate(found)


def _crowd_links(crowds: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of crowded nodes that ``components`` does not join yet.

    Nodes that share documents make one crowd, so that each two documents are
    compared once. Each two tiles of a crowd meet in a group of their own, except
    those of one component.
    """
    firsts = crowds.groupBy("b").agg(F.min("a").alias("low"))
    crowd = connected_components(crowds.join(firsts, "b").select("a", F.col("low").alias("b"))).select(F.col("node").alias("doc_id"), F.col("component").alias("crowd"))
    members = crowd.join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    members = materialize(members.select("doc_id", "crowd", F.coalesce("component", "doc_id").alias("component")), "crowds")
    sizes = materialize(members.groupBy("crowd", "component").count(), "crowd-components")
    large = sizes.where(F.col("count") > TILE).select("crowd", "component", F.ceil(F.col("count") / TILE).alias("own_tiles"))
    others = sizes.groupBy("crowd").agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("count") <= TILE, F.col("count")).otherwise(0)).alias("rest"))
    others = others.where("n > 1").select("crowd", F.greatest(F.ceil(F.col("rest") / TILE), F.lit(1)).alias("tiles"))
    tiled = members.join(F.broadcast(others), "crowd").join(F.broadcast(large), ["crowd", "component"], "left")
    alone = F.when(F.col("own_tiles").isNotNull(), F.col("component"))
    number = F.pmod(F.xxhash64("doc_id"), F.coalesce("own_tiles", "tiles"))
    tiled = materialize(tiled.select("doc_id", "component", "crowd", alone.alias("alone"), F.xxhash64("crowd", F.col("own_tiles").isNotNull(), F.coalesce(alone, F.lit(0)), number).alias("tile")), "crowd-tiles")

    tiles = tiled.select("crowd", "alone", "tile").distinct()
    one, two = (tiles.select("crowd", F.col("alone").alias(f"alone_{x}"), F.col("tile").alias(f"tile_{x}")) for x in "ab")
    meet = one.join(two, "crowd").where("tile_a <= tile_b and (alone_a is null or alone_b is null or alone_a != alone_b)")
    meet = meet.select(F.explode(F.array_distinct(F.array("tile_a", "tile_b"))).alias("tile"), "tile_a", "tile_b")

    def link(table: pa.Table) -> pa.Table:
        ids, component = table["doc_id"].to_numpy(), table["component"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        both, size = _common(sets), np.array([len(s) for s in sets])
        linked = (100 * both >= percent * (size[:, None] + size - both)) & (component[:, None] != component)
        found = _stars(ids, linked)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return tiled.join(F.broadcast(meet), "tile").join(sets, "doc_id").select("tile_a", "tile_b", "doc_id", "component", "shingles").groupBy("tile_a", "tile_b").applyInArrow(link, "a long, b long")


def _sets_of(docs: DataFrame, pairs: DataFrame, crowds: DataFrame) -> DataFrame:
    """Full shingle sets of the documents in any pair or crowd, written once."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, offsets = _shingle_sets(batch["text"])
            packed = pa.array([sets[x:y].tobytes() for x, y in zip(offsets, offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], packed], names=["doc_id", "shingles"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(crowds.select(F.col("a").alias("doc_id")))
    ids = materialize(ids.distinct(), "paired-ids")
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")
    return materialize(texts.mapInArrow(shingle, "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "shingle-sets")


def near_duplicate_components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Components of documents whose shingle sets are at least ``percent`` % alike (Jaccard).

    Words are runs without ASCII white space, A-Z lower-cased; a text of fewer
    than five words is one shingle. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the row's own id). Null texts and texts without
    words are linked with nothing. Rows with a null id are kept, with a null
    component, and link nothing. Other columns are dropped.
    """
    signed = materialize(_signatures(docs), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    # Documents with equal sets are one class: only its first document is compared.
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.max("minima").alias("minima"))
    classes = materialize(classes, "shingle-classes")
    found = materialize(_candidates(classes.select("doc_id", "n_shingles", "minima"), 2 * bucket_count(docs)), "candidates")
    pairs, crowds = found.where("likeness >= 0"), found.where("likeness < 0").select("a", "b")
    sets = _sets_of(docs, pairs, crowds)
    # The closest partner of each document joins most of a group; then only pairs across components are left.
    best = pairs.groupBy("a").agg(F.max(F.struct("likeness", (-F.col("b")).alias("b"))).alias("best")).select("a", (-F.col("best.b")).alias("b"))
    links = materialize(_confirm(best, sets, percent), "links")
    joined_so_far = materialize(connected_components(links), "components")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(joined_so_far.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    paired = classes.join(paired, "doc_id").select("doc_id", "n_shingles", "minima", F.coalesce("component", "doc_id").alias("component"))
    rest = materialize(_candidates(paired, 2 * bucket_count(docs)), "candidates-across")
    links = links.unionByName(_confirm(rest, sets, percent))
    if not crowds.isEmpty():
        links = links.unionByName(_crowd_links(crowds, joined_so_far, sets, percent))
    components = connected_components(links).select(F.col("node").alias("class_id"), F.col("component").alias("component_id"))

    members = signed.drop("minima").join(classes.select(*same, F.col("doc_id").alias("class_id")), same, "left").join(components, "class_id", "left")
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component_id", "class_id", "doc_id"))
    return members.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
