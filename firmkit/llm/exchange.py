"""Finding strings that repeat across a corpus by exchanging packed hashes.

Documents are dealt into blocks by id. Each block sends the distinct hashes of
its strings, packed into one binary value per bucket of the hash range; each
bucket finds those that other blocks hold too and answers every block. However
often a string occurs, a block sends it at most twice, so no bucket and no task
grows with the most frequent string. Blocks and buckets should grow in number
with the corpus (``spark.sql.shuffle.partitions`` sets both by default).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmkit.llm.textbytes import release_memory

MESSAGE = "block int, kind int, bucket int, data binary"
_SCHEMA = pa.schema([("block", pa.int32()), ("kind", pa.int32()), ("bucket", pa.int32()), ("data", pa.binary())])
_HALF = np.uint64(32)


def bucket_count(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(docs: DataFrame, blocks: int, *more: str) -> DataFrame:
    """``doc_id``, ``text``, ``more`` and the block of each document."""
    return docs.select("doc_id", "text", *more, F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the upper half of a hash, so that the lower half tells hashes of one bucket apart."""
    return ((hashes >> _HALF) * np.uint64(buckets)) >> _HALF


def short_key(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and lower half of a hash: enough for a filter, as a bucket holds a bounded share of the corpus."""
    return (bucket_of(hashes, buckets) << _HALF) | (hashes & np.uint64(0xFFFFFFFF))


def messages(rows: list[tuple[int, int, int, bytes]]) -> pa.Table:
    release_memory()
    return pa.Table.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*rows), _SCHEMA)] if rows else [pa.array([], f.type) for f in _SCHEMA], schema=_SCHEMA)


def questions(block: int, hashes: np.ndarray, buckets: int, short: bool) -> pa.Table:
    """Messages that ask which hashes repeat; a hash that stands in ``hashes`` more than once is sent twice."""
    keys = np.sort(short_key(hashes, buckets) if short else hashes)
    keys = keys[np.r_[True, keys[1:] != keys[:-1]] | np.r_[False, True, keys[2:] != keys[:-2]][: len(keys)]] if len(keys) else keys
    to = (keys >> _HALF) if short else bucket_of(keys, buckets)
    cuts = np.searchsorted(to, np.arange(buckets + 1, dtype=np.uint64))
    return messages([(block, 0, b, keys[x:y].astype("<u4" if short else "<u8").tobytes()) for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x])


def repeated(asked: DataFrame, short: bool) -> DataFrame:
    """Answers to :func:`questions`: the keys that were sent more than once."""
    size = "<u4" if short else "<u8"

    def find(table: pa.Table) -> pa.Table:
        rows, bucket = [], table["bucket"][0].as_py()
        asked = [(block, np.frombuffer(data, size)) for block, data in zip(table["block"].to_pylist(), table["data"].to_pylist())]
        keys, counts = np.unique(np.concatenate([own for _, own in asked]), return_counts=True)
        found = keys[counts >= 2]
        for block, own in asked:
            if len(hits := own[among(own, found)]):
                rows.append((block, 0, bucket, np.unique(hits).tobytes()))
        return messages(rows)

    return asked.groupBy("bucket").applyInArrow(find, MESSAGE)


def answers(table: pa.Table, short: bool) -> np.ndarray:
    """All keys of the answers that a block got, sorted."""
    parts = [np.empty(0, np.uint64)]
    for bucket, data in zip(table["bucket"].to_pylist(), table["data"].to_pylist()):
        keys = np.frombuffer(data, "<u4" if short else "<u8").astype(np.uint64)
        parts.append(keys | (np.uint64(bucket) << _HALF) if short else keys)
    return np.sort(np.concatenate(parts))


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each key is among the sorted known ones."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def cover(starts: np.ndarray, length: int | np.ndarray, size: int) -> np.ndarray:
    """Mask of the positions below ``size`` that a stretch of ``length`` from any start covers."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1], dtype=np.int32) > 0
