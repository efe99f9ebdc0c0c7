"""Hard negatives among embeddings, with scores bounded by angles before they are computed.

The angle between two vectors lies between the difference and the sum of their angles
to any third direction. So the angles to a few reference directions give an interval for
the cosine of two vectors and, times their norms, for their score. Rows are dealt
into cells by their nearest reference. An anchor is sent only to cells whose interval
reaches a window of scores that it looks for, and scored only against tiles of rows
where that still holds. Margins cover the rounding of angles; the scores themselves are
sums of integers and exact.

Reference directions come from a sample of the rows. The best scores of an anchor in that
sample also raise the lower end of its windows, as all rows together hold no worse ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose vectors travel to every task, and reference directions chosen among them.
SAMPLE, REFERENCES = 1024, 16
#: Rows of a tile, and anchors that meet a copy of it; both bound what a task holds.
TILE_ROWS, TILE_ANCHORS = 16_384, 65_536
#: Anchors scored at a time.
AT_ONCE = 128
#: Allowance for rounded angles, as a share of the product of the norms.
MARGIN = 1e-6

_MEASURED = "vec_id long, label int, anchor boolean, cell int, vector binary"


def _integers(embeddings: pa.Array, size: int) -> np.ndarray:
    """Components times 256, rounded down; one row per vector."""
    return np.floor(256.0 * embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, size)


@dataclass
class _Space:
    """Sampled rows, reference directions, and the angles and norms that occur in each cell."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    references: np.ndarray
    kind: str
    tiles: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    shortest: np.ndarray | None = None
    longest: np.ndarray | None = None
    copies: int = 1

    def angles(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1)
        return np.arccos(np.clip(vectors @ self.references.T / np.where(norms, norms, 1)[:, None], -1, 1))

    def unpack(self, column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), self.kind).reshape(-1, self.vectors.shape[1]).astype(np.float64)


def _bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each vector can have with rows whose angles to the references lie between ``low`` and ``high``."""
    nearest = np.maximum(0, np.maximum(low - angles, angles - high)).max(1)
    farthest = np.maximum(nearest, np.minimum(np.minimum(angles + high, 2 * np.pi - angles - low), np.pi).min(1))
    most, least = np.cos(nearest), np.cos(farthest)
    allowance = MARGIN * norms * longest + 1
    return norms * least * np.where(least < 0, longest, shortest) - allowance, norms * most * np.where(most < 0, shortest, longest) + allowance


def _first(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of the ``count`` highest scores of each row, earlier columns first among equals; changes ``scores``."""
    rows, columns, values = np.arange(len(scores)), [], []
    for _ in range(min(count, scores.shape[1])):
        columns.append(scores.argmax(1))
        values.append(scores[rows, columns[-1]].copy())
        scores[rows, columns[-1]] = -np.inf
    return np.stack(columns, 1), np.stack(values, 1)


def _sampled(vectors: DataFrame) -> _Space | None:
    """Rows with the smallest hashes of their ids, and directions far from each other among them."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not rows.num_rows:
        return None
    sizes = pc.list_value_length(rows["embedding"]).to_numpy()
    size = int(np.bincount(sizes).argmax())
    once = np.isin(np.arange(len(sizes)), np.unique(rows["vec_id"].to_numpy(), return_index=True)[1])
    rows = rows.filter(pa.array(once & (sizes == size))).combine_chunks()
    kind = "<f4" if rows.schema.field("embedding").type.value_type == pa.float32() else "<f8"
    integers = _integers(rows["embedding"].combine_chunks(), size)
    units = integers / np.maximum(np.linalg.norm(integers, axis=1), 1)[:, None]
    chosen, closest = [0], units @ units[0]
    for _ in range(min(REFERENCES, len(units)) - 1):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return _Space(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), integers, units[chosen], kind)


def _measure(vectors: DataFrame, space: _Space) -> DataFrame:
    """Integer vectors of the usable rows, each in the cell of its nearest reference."""
    size = space.vectors.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch["embedding"]), size))
            integers = _integers(batch["embedding"], size)
            cells = pa.array(space.angles(integers).argmin(1).astype(np.int32)) if len(integers) else pa.array([], pa.int32())
            packed = pa.array([row.tobytes() for row in integers.astype(space.kind)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["anchor"], cells, packed], names=["vec_id", "label", "anchor", "cell", "vector"])

    return vectors.mapInArrow(measure, _MEASURED)


def _survey(rows: DataFrame, space: _Space) -> None:
    """Note which angles and norms occur in each cell, and how many tiles it needs."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            integers, cells = space.unpack(batch["vector"]), batch["cell"].to_numpy()
            values = np.c_[space.angles(integers), np.linalg.norm(integers, axis=1)]
            anchors = batch["anchor"].to_numpy(zero_copy_only=False)
            found = [(int(cell), i, int((own := cells == cell).sum()), int(anchors[own].sum()), float(values[own, i].min()), float(values[own, i].max())) for cell in np.unique(cells) for i in range(values.shape[1])]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))] if found else [pa.array([], kind) for kind in (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64())], names=["cell", "i", "n", "anchors", "low", "high"])

    count = len(space.references)
    found = rows.mapInArrow(ranges, "cell int, i int, n long, anchors long, low double, high double").groupBy("cell", "i").agg(F.sum("n"), F.sum("anchors"), F.min("low"), F.max("high")).collect()
    low, high, space.tiles, anchors = np.zeros((count, count + 1)), np.zeros((count, count + 1)), np.zeros(count, np.int64), 0
    for cell, i, n, own_anchors, least, most in found:
        low[cell, i], high[cell, i], space.tiles[cell] = least, most, -(-n // TILE_ROWS)
        anchors += own_anchors if i == 0 else 0
    space.low, space.high, space.shortest, space.longest = low[:, :-1], high[:, :-1], low[:, -1], high[:, -1]
    space.copies = max(1, -(-anchors // TILE_ANCHORS))


#: Takes scores of some anchors with some rows, and which of them have the same label or the same id, and
#: gives for each thing looked for a matrix with minus infinity where a row is no answer.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, pa.Table], list[np.ndarray]]


def _best(anchors: DataFrame, rows: DataFrame, space: _Space, search: Search, ends: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], count: int) -> DataFrame:
    """The first ``count`` answers of each tile for each anchor: ``anchor_id``, ``i`` (thing looked for), ``other_id``, ``score``.

    ``ends`` gives the lowest and highest scores looked for. Anchors hold ``vec_id``, ``label``, ``vector`` and what the two functions read.
    """
    schema = pa.schema([("anchor_id", pa.int64()), ("i", pa.int32()), ("other_id", pa.int64()), ("score", pa.int64())])

    def answers(table: pa.Table, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[pa.Table, list[tuple[np.ndarray, np.ndarray]]]]:
        for first in range(0, table.num_rows, AT_ONCE):
            part = table.slice(first, AT_ONCE)
            scores = space.unpack(part["vector"]) @ vectors.T
            found = search(scores, part["label"].to_numpy()[:, None] == labels, part["vec_id"].to_numpy()[:, None] == ids, part)
            yield part, [_first(matrix, count) for matrix in found]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor with the cells that may hold an answer as good as those of the sample."""
        order = np.argsort(space.ids, kind="stable")
        for batch in batches:
            table = pa.Table.from_batches([batch])
            floor = [np.empty(0)]
            for _, found in answers(table, space.ids[order], space.labels[order], space.vectors[order]):
                floor.append(np.min([values[:, -1] if values.shape[1] == count else np.full(len(values), -np.inf) for _, values in found], 0))
            vectors = space.unpack(batch["vector"])
            angles, norms = space.angles(vectors), np.linalg.norm(vectors, axis=1)
            lowest, highest = ends(table)
            lowest = np.maximum(lowest, np.concatenate(floor))
            near = np.zeros((len(vectors), len(space.tiles)), bool)
            for cell in np.flatnonzero(space.tiles):
                least, most = _bounds(angles, norms, space.low[cell], space.high[cell], space.shortest[cell], space.longest[cell])
                near[:, cell] = (most >= lowest) & (least <= highest)
            cells = pa.array([np.flatnonzero(own).astype(np.int32) for own in near], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells, pa.array(lowest), pa.array(highest)], names=[*batch.schema.names, "cells", "lowest", "highest"])

    def score(sent: pa.Table, held: pa.Table) -> pa.Table:
        if not (sent.num_rows and held.num_rows):
            return schema.empty_table()
        held = held.take(np.argsort(held["vec_id"].to_numpy(), kind="stable"))
        ids, labels, vectors = held["vec_id"].to_numpy(), held["label"].to_numpy(), space.unpack(held["vector"])
        # A row that was delivered twice counts once.
        new = np.r_[True, (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]) | (vectors[1:] != vectors[:-1]).any(1)]
        ids, labels, vectors = ids[new], labels[new], vectors[new]
        asked = space.unpack(sent["vector"])
        angles, norms, own = space.angles(vectors), np.linalg.norm(vectors, axis=1), np.linalg.norm(asked, axis=1)
        least, most = _bounds(space.angles(asked), own, angles.min(0), angles.max(0), norms.min(), norms.max())
        lowest = sent["lowest"].to_numpy()
        sent = sent.filter(pa.array((most >= lowest) & (least <= sent["highest"].to_numpy())))
        tables = [schema.empty_table()]
        for part, found in answers(sent, ids, labels, vectors):
            for i, (columns, values) in enumerate(found):
                at, place = np.nonzero(values >= np.maximum(part["lowest"].to_numpy(), np.finfo(np.float64).min)[:, None])
                scores = np.clip(values[at, place], -(2.0**63), 2.0**63 - 1024).astype(np.int64)
                tables.append(pa.Table.from_arrays([pa.array(part["vec_id"].to_numpy()[at]), pa.array(np.full(len(at), i, np.int32)), pa.array(ids[columns[at, place]]), pa.array(scores)], schema=schema))
        return pa.concat_tables(tables)

    # A copy of a tile meets a bounded number of anchors; a cell has a bounded number of rows per tile.
    tiles = F.element_at(F.lit(space.tiles.tolist()), F.col("cell") + 1)
    columns = ["vec_id", "label", "vector", *(c for c in anchors.columns if c not in ("vec_id", "label", "vector"))]
    kinds = ", ".join(f"{c} {anchors.schema[c].dataType.simpleString()}" for c in columns)
    asked = anchors.select(*columns).mapInArrow(send, f"{kinds}, cells array<int>, lowest double, highest double")
    asked = asked.withColumn("cell", F.explode("cells")).drop("cells")
    asked = asked.withColumn("tile", F.explode(F.sequence(F.lit(0), (tiles - 1).cast("int")))).withColumn("copy", F.pmod(F.xxhash64("vec_id"), F.lit(space.copies)).cast("int"))
    held = rows.select("vec_id", "label", "vector", "cell", F.pmod(F.xxhash64("vec_id"), tiles).cast("int").alias("tile"), F.explode(F.sequence(F.lit(0), F.lit(space.copies - 1))).alias("copy"))
    key = ["cell", "tile", "copy"]
    return asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(score, "anchor_id long, i int, other_id long, score long")


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The best-scored rows of other labels that stay clearly below each positive of an anchor.

    ``vectors`` has ``vec_id``, ``embedding`` (array of float or double) and ``label``; ``anchor``
    marks the rows to search for. Components count as 256 times their value, rounded down,
    and a score is the inner product of these integers; ties go to the smaller id. The
    positives of an anchor are its first ``positives`` other rows with its label; the
    negatives of a positive are the first ``negatives`` rows with other labels whose score is
    from ``low`` to ``high`` per cent of the positive's. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, with null or non-finite components, or of another
    length than most rows take no part; exact repeats of a row count once, and other columns
    are ignored. An empty table gives an empty result. Scores from 2^53 on are rounded.
    """
    numbers = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & numbers)
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), "embedding", F.coalesce(anchor, F.lit(False)).alias("anchor"))
    space = _sampled(usable.drop("anchor"))
    if space is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = _measure(usable, space)
    _survey(rows, space)
    anchors = rows.where("anchor").select("vec_id", "label", "vector").distinct()

    def same_label(scores: np.ndarray, alike: np.ndarray, itself: np.ndarray, _: pa.Table) -> list[np.ndarray]:
        return [np.where(alike & ~itself, scores, -np.inf)]

    def any_score(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.full(table.num_rows, -np.inf), np.full(table.num_rows, np.inf)

    def between(scores: np.ndarray, alike: np.ndarray, _: np.ndarray, table: pa.Table) -> list[np.ndarray]:
        scores[alike] = -np.inf
        above = _padded(table)
        return [np.where((low * above[:, i, None] <= 100 * scores) & (100 * scores <= high * above[:, i, None]), scores, -np.inf) for i in range(positives)]

    def windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        above = _padded(table)
        return np.nanmin(above, 1) * low / 100, np.nanmax(above, 1) * high / 100

    def _padded(table: pa.Table) -> np.ndarray:
        """Scores of the positives; not a number where there are fewer."""
        return np.array([[*own, *[np.nan] * (positives - len(own))] for own in table["scores"].to_pylist()], np.float64).reshape(-1, positives)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    first = _best(anchors, rows, space, same_label, any_score, positives).withColumn("i", F.row_number().over(order) - 1).where(F.col("i") < positives)
    first = first.select("anchor_id", "i", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # A negative score has no window below it.
    lists = first.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "positive_score"))), lambda x: x["positive_score"]).alias("scores"))
    asked = anchors.join(lists.withColumnRenamed("anchor_id", "vec_id"), "vec_id").where(F.col("scores")[0] >= 0)
    order = Window.partitionBy("anchor_id", "i").orderBy(F.desc("score"), "other_id")
    found = _best(asked, rows, space, between, windows, negatives).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.join(first, ["anchor_id", "i"]).select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
