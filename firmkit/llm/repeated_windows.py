"""Removing word passages that occur more than once, found by difference-cover anchors.

Short windows are hashed only at the word positions whose number modulo
``PERIOD`` lies in ``COVER``. The differences of these numbers give every
remainder, so two equal passages, wherever they begin, have a covered position
at the same distance from their starts: they share an anchor there. Around
anchors that repeat, the full windows are then compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmkit.llm import exchange as ex
from firmkit.llm.textbytes import joined, prefix_sums, string_hash, words

#: A perfect difference set: every remainder but 0 is the difference of exactly one pair.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)


def _windows(table: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """Words of a block: bytes, starts, ends, hash sums, first word of each text, position in its text, words left in it."""
    data, offsets = joined(table["text"])
    starts, ends, hashes, firsts = words(data, offsets)
    counts = np.diff(firsts)
    position = np.arange(len(starts)) - np.repeat(firsts[:-1], counts)
    return data, starts, ends, prefix_sums(hashes), firsts, position, np.repeat(counts, counts) - position


def _anchors(sums: np.ndarray, position: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """Words at which an anchor of ``size`` words begins."""
    return np.flatnonzero(np.isin(position % PERIOD, COVER) & (left >= size))


def remove_repeated_windows(docs: DataFrame, window: int = 35, blocks: int | None = None) -> DataFrame:
    """Texts without the words of any window that occurs more than once.

    A window is ``window`` consecutive words (runs without ASCII white space)
    of one document. Every word that lies in a window whose words also start
    anywhere else, the same document included, is removed; repetition is judged
    on the input. Returns one row per input row: ``doc_id``, ``text`` (the kept
    words, joined by one space), ``n_words``, ``n_removed``. A null text has no
    words and gives an empty text; repeated rows repeat each other and lose
    their windows; other columns are dropped.

    Windows must be longer than the period of the anchors.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words")
    anchor, buckets = window - PERIOD + 1, ex.bucket_count(docs)
    split = ex.in_blocks(docs, blocks or 2 * buckets).groupBy("block")

    def ask_anchors(table: pa.Table) -> pa.Table:
        _, _, _, sums, _, position, left = _windows(table, window)
        at = _anchors(sums, position, left, anchor)
        return ex.questions(table["block"][0].as_py(), string_hash(sums, at, at + anchor), buckets, short=True)

    def candidates(table: pa.Table, found: pa.Table) -> tuple:
        parts = _windows(table, window)
        _, _, _, sums, _, position, left = parts
        at = _anchors(sums, position, left, anchor)
        keys = ex.short_key(string_hash(sums, at, at + anchor), buckets)
        shared = np.zeros(len(position) + PERIOD + 1, np.int32)
        shared[at[ex.among(keys, ex.answers(found, short=True))] + 1] = 1
        shared = np.cumsum(shared)
        starts = np.flatnonzero((left >= window) & (shared[PERIOD : PERIOD + len(position)] > shared[: len(position)]))
        return parts, starts, string_hash(sums, starts, starts + window)

    def ask_windows(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return ex.messages([])
        _, _, hashes = candidates(table, found)
        return ex.questions(table["block"][0].as_py(), hashes, buckets, short=False)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return result.empty_table()
        data, starts, ends, sums, firsts, position, left = _windows(table, window)
        long_enough = np.flatnonzero(left >= window)
        hashes = string_hash(sums, long_enough, long_enough + window)
        gone = ex.cover(long_enough[ex.among(hashes, ex.answers(found, short=False))], window, len(starts))
        removed = np.r_[0, np.cumsum(gone)][firsts]
        # The byte after each word is white space: it becomes the space that joins the kept ones.
        text = data.copy()
        text[ends] = 32
        steps = np.zeros(len(data) + 1, np.int8)
        steps[starts[~gone]] += 1
        steps[ends[~gone] + 1] -= 1
        text = text[np.cumsum(steps[:-1], dtype=np.int8) > 0].tobytes()
        cuts = np.r_[0, np.cumsum(np.where(gone, 0, ends - starts + 1))][firsts]
        kept = [text[x : max(x, y - 1)].decode("utf-8", "surrogatepass") for x, y in zip(cuts, cuts[1:])]
        return pa.Table.from_arrays([table["doc_id"], pa.array(kept, pa.string()), pa.array(np.diff(firsts)), pa.array(np.diff(removed))], schema=result)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    result = pa.schema([("doc_id", pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    anchors = ex.repeated(split.applyInArrow(ask_anchors, ex.MESSAGE), short=True)
    windows = ex.repeated(split.cogroup(anchors.groupBy("block")).applyInArrow(ask_windows, ex.MESSAGE), short=False)
    return split.cogroup(windows.groupBy("block")).applyInArrow(remove, f"doc_id {id_type}, text string, n_words long, n_removed long")
