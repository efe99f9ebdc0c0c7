"""Removing later copies of byte strings by sorting the suffixes of a corpus.

Texts are cut into segments: runs of neighbouring strings of ``length`` bytes with
the same smallest hash of a seed, a shorter string in them. Equal strings have equal
seeds. Blocks of documents first name the content of each segment by a hash. Where an
earlier document holds the same content, the whole segment is covered and its text
stays where it is. Text travels only for the first document of each content, and only
if its seed stands in other contents too, as at the ends of a common passage.

These segments meet in a bucket by their seed, which sorts their suffixes by their
first ``length`` bytes. The longest match of a suffix with an earlier document is
with the previous or the next one of a smaller document in this order; where it
reaches ``length`` bytes, the document drops what the match covers. Segments of a seed
with very many contents are cut into single strings, dealt by their whole content,
so that they do not gather in one bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmkit.llm import exchange as ex
from firmkit.llm.textbytes import byte_hashes, document_slices, joined, mix, prefix_sums, release_memory, string_hash

#: Shortest seed. Seeds take half of a string, as shorter ones repeat by chance in a large corpus.
SEED = 20
#: Longest run of string starts in one segment.
RUN = 64
#: Contents of a seed from which its segments are cut into single strings. It is high,
#: as single strings carry their text each.
OFTEN = 2000
#: Contents of a seed in one block from which it is cut so, too; a block names no more of them.
CROWDED = 16
#: Suffixes that are sorted at a time.
AT_ONCE = 250_000
_LAST_ID = np.iinfo(np.int64).max
_LOW = np.uint64(0xFFFFFFFF)
#: What becomes of a segment: it stays, an earlier document covers it, its text is compared whole or cut.
_STAYS, _COVERED, _WHOLE, _CUT = range(4)


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return new


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, each in as few bytes as the range of its numbers needs."""
    parts = [np.int64(len(columns[0])).tobytes()]
    for numbers in columns:
        above = numbers - numbers.min()
        width = (int(above.max()).bit_length() + 7) // 8
        parts += [np.array([numbers.min(), width], np.uint64).tobytes(), above.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()]
    return b"".join(parts)


def _unpacked(data: bytes) -> list[np.ndarray]:
    count, at, columns = int(np.frombuffer(data, np.int64, 1)[0]), 8, []
    while at < len(data):
        least, width = np.frombuffer(data, np.uint64, 2, at)
        above = np.zeros((count, 8), np.uint8)
        above[:, : int(width)] = np.frombuffer(data, np.uint8, count * int(width), at + 16).reshape(count, -1) if width else 0
        columns.append(above.view(np.uint64).ravel() + least)
        at += 16 + count * int(width)
    return columns


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class _Block:
    """Documents of a block, in order of their ids, cut into segments, in order of their bucket, seed, content and document."""

    def __init__(self, table: pa.Table, length: int, buckets: int = 1):
        self.order = np.argsort(table["doc_id"].fill_null(_LAST_ID).to_numpy(), kind="stable")
        self.table = table.take(self.order)
        self.ids = self.table["doc_id"].fill_null(_LAST_ID).to_numpy()
        self.data, self.offsets = joined(self.table["text"])
        self.length, self.buckets, seed = length, buckets, max(SEED, length // 2)
        at, size, least, full, owner = [], [], [], [], []
        for first, last in document_slices(self.offsets):
            begin, end = self.offsets[first], self.offsets[last]
            sums = prefix_sums(byte_hashes(self.data[begin:end]))
            total = end - begin - length + 1
            if total <= 0:
                continue
            smallest = _sliding_min(string_hash(sums, slice(0, end - begin - seed + 1), slice(seed, end - begin + 1)), length - seed + 1)
            text = np.repeat(np.arange(first, last), np.diff(self.offsets[first : last + 1]))[:total]
            valid = np.arange(begin, begin + total) + length < self.offsets[text + 1]
            heads = np.flatnonzero(np.r_[True, (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])])
            runs = np.diff(np.r_[heads, total])
            heads, runs = heads[valid[heads]], runs[valid[heads]]
            # Runs of periodic text can be long; they are cut into pieces of RUN starts.
            pieces = -(-runs // RUN)
            step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            heads = np.repeat(heads, pieces) + RUN * step
            runs = np.minimum(np.repeat(runs, pieces) - RUN * step, RUN)
            at.append(heads + begin)
            size.append(runs)
            # The smallest of many hashes are small numbers; mixed again, they spread over all buckets.
            least.append(mix(smallest[heads]))
            full.append(string_hash(sums, heads, heads + runs + length - 1))
            owner.append(text[heads])
        none = np.empty(0, np.int64)
        at, size, owner = (np.concatenate([none, *x]) for x in (at, size, owner))
        least, full = (np.concatenate([none.astype(np.uint64), *x]) for x in (least, full))
        keys = ex.short_key(least, buckets)
        order = np.lexsort((self.ids[owner], full, keys))
        self.at, self.size, self.owner, self.least, self.full, keys = (x[order] for x in (at, size, owner, least, full, keys))
        new = _heads(keys, self.full)
        #: First segment of each content, and the number of each segment's content.
        self.heads, self.content = np.flatnonzero(new), np.cumsum(new) - 1
        self.keys = keys[self.heads]
        self.named = np.arange(len(self.keys)) - np.searchsorted(self.keys, self.keys) < CROWDED

    def contents(self) -> list[tuple[int, bytes]]:
        """Per bucket: the steps from seed to seed, the hashes and the first documents of the contents.

        48 bits of a hash are enough, as it tells only contents of one seed apart.
        """
        heads, keys = self.heads[self.named], self.keys[self.named]
        cuts = np.searchsorted(keys >> np.uint64(32), np.arange(self.buckets + 1, dtype=np.uint64))
        return [
            (b, _packed(np.diff(keys[x:y], prepend=keys[x] & ~_LOW), self.full[heads[x:y]] >> np.uint64(16), self.ids[self.owner[heads[x:y]]].view(np.uint64)))
            for b, (x, y) in enumerate(zip(cuts, cuts[1:]))
            if y > x
        ]

    def segments(self, judged: dict[int, bytes]) -> tuple[np.ndarray, ...]:
        """String starts that earlier documents cover for certain, and the segments to compare.

        These have a start, a number of strings, a document, a bucket, and the first row
        with the same content. Rows are in an order that content and ids alone decide.
        """
        # Contents that were not named belong to seeds that are cut.
        fate = np.full(len(self.heads), _CUT, np.uint8)
        fate[self.named] = np.frombuffer(b"".join(judged[b] for b in sorted(judged)), np.uint8)
        fate = fate[self.content]
        ids = self.ids[self.owner]
        covered = (fate == _COVERED) | (ids > ids[self.heads[self.content]])
        sure = _stretches(self.at[covered], self.size[covered])
        whole, cut = ~covered & (fate == _WHOLE), ~covered & (fate == _CUT)
        at, size, owner, full = (x[whole] for x in (self.at, self.size, self.owner, self.full))
        to = ex.bucket_of(self.least[whole], self.buckets)
        if cut.any():
            single = _stretches(self.at[cut], self.size[cut])
            owners = np.repeat(self.owner[cut], self.size[cut])
            strings = np.empty(len(single), np.uint64)
            for first, last in document_slices(self.offsets):
                inside = (owners >= first) & (owners < last)
                if inside.any():
                    sums = prefix_sums(byte_hashes(self.data[self.offsets[first] : self.offsets[last]]))
                    begin = single[inside] - self.offsets[first]
                    strings[inside] = string_hash(sums, begin, begin + self.length)
            at, owner, full = np.concatenate([at, single]), np.concatenate([owner, owners]), np.concatenate([full, strings])
            size = np.concatenate([size, np.ones(len(single), np.int64)])
            to = np.concatenate([to, ex.bucket_of(strings, self.buckets)])
        order = np.lexsort((self.ids[owner], full, to))
        at, size, owner, full, to = (x[order] for x in (at, size, owner, full, to))
        new = _heads(full, to)
        return sure, at, size, owner, to, np.flatnonzero(new)[np.cumsum(new) - 1]


def _judge(named: list[bytes]) -> list[bytes]:
    """What becomes of the contents that blocks name to a bucket (:meth:`_Block.contents`), one byte for each."""
    parts = [_unpacked(data) for data in named]
    counts = [len(steps) for steps, _, _ in parts]
    seeds = np.concatenate([np.cumsum(steps) for steps, _, _ in parts]).astype(np.uint32)
    full = np.concatenate([part for _, part, _ in parts])
    ids = np.concatenate([part for _, _, part in parts]).view(np.int64)
    runs = np.flatnonzero(_heads(seeds, np.repeat(np.arange(len(counts)), counts)))
    runs = np.diff(np.r_[runs, len(seeds)])
    del parts
    order = np.lexsort((ids, full, seeds))
    crowded = np.repeat(runs >= CROWDED, runs)[order]
    seeds, full, ids = seeds[order], full[order], ids[order]
    new_seed, new = _heads(seeds), _heads(seeds, full)
    first = ids[new]
    # Contents of each seed, and whether they begin in different documents.
    heads, seed = np.flatnonzero(new_seed[new]), np.cumsum(new_seed) - 1
    several = np.minimum.reduceat(first, heads) < np.maximum.reduceat(first, heads)
    cut = (np.diff(np.r_[heads, len(first)]) >= OFTEN) | np.logical_or.reduceat(crowded, np.flatnonzero(new_seed))
    fate = np.empty(len(order), np.uint8)
    fate[order] = np.select([ids > first[np.cumsum(new) - 1], cut[seed], several[seed]], [_COVERED, _CUT, _WHOLE], _STAYS)
    return [part.tobytes() for part in np.split(fate, np.cumsum(counts)[:-1])]


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the stretches, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _suffix_order(eights: np.ndarray, suffixes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by their first ``length`` bytes, and whether each equals the one before it so far."""
    steps = [*range(0, length - 7, 8), *[length - 8] * bool(length % 8)]

    def key(step: int) -> np.ndarray:
        return eights[suffixes[order] + step].view(">u8").ravel().astype(np.uint64)

    # From the last eight bytes to the first, stable: one key is held at a time.
    order = np.arange(len(suffixes), dtype=np.int32)
    for step in reversed(steps):
        order = order[np.argsort(key(step), kind="stable")]
    same = np.ones(len(order), bool)
    same[:1] = False
    for step in steps:
        found = key(step)
        same[1:] &= found[1:] == found[:-1]
    return order, same


def _previous_smaller(owners: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Place of the closest earlier entry with a smaller owner that is joined to each one by equal neighbours; -1 without any.

    An entry points at its neighbour first. While that has no smaller owner, it goes on
    to where the neighbour points, so that steps grow.
    """
    to = np.where(same, np.arange(len(owners)) - 1, -1)
    larger = np.flatnonzero(same)
    while len(larger := larger[(to[larger] >= 0) & (owners[to[larger]] >= owners[larger])]):
        to[larger] = to[to[larger]]
    return to


def has_previous_factor(data: np.ndarray, suffixes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Whether the longest match of each suffix with one of a smaller owner reaches ``length`` bytes.

    In the order of the suffixes, the longest such match is with the previous or the
    next one of a smaller owner.
    """
    eights = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    order, same = _suffix_order(eights, suffixes, length)
    owned = owners[order]
    previous = _previous_smaller(owned, same)
    # The next smaller one is the previous one of the reversed order.
    following = _previous_smaller(owned[::-1], np.r_[False, same[:0:-1]][: len(same)])[::-1]
    earlier = np.empty(len(order), bool)
    earlier[order] = (previous >= 0) | (following >= 0)
    return earlier


class _Bucket:
    """Segments that a bucket got, numbered as they came; the strings in them are numbered on."""

    def __init__(self, packed: pa.ChunkedArray, length: int):
        self.length, views = length, [np.frombuffer(data.as_buffer(), np.uint8) for data in packed]
        counts = [int(view[:8].view(np.int64)[0]) for view in views]
        self.owner = np.concatenate([view[8 : 8 + 8 * n].view(np.int64) for view, n in zip(views, counts)])
        size = np.concatenate([view[8 + 8 * n : 8 + 9 * n] for view, n in zip(views, counts)]).astype(np.int64)
        self.text = np.concatenate([view[8 + 9 * n :] for view, n in zip(views, counts)])
        self.begin = np.cumsum(size + length - 1) - size - length + 1
        self.first = np.r_[0, np.cumsum(size)]
        self.ends = self.first[np.cumsum(counts)]

    def hashes(self) -> np.ndarray:
        """Half of a hash of every string; equal strings have equal ones."""
        found = np.empty(self.first[-1], np.uint32)
        for x in range(0, len(self.begin), AT_ONCE // RUN):
            y = min(x + AT_ONCE // RUN, len(self.begin))
            base = self.begin[x]
            sums = prefix_sums(byte_hashes(self.text[base : self.begin[y] if y < len(self.begin) else None]))
            at = _stretches(self.begin[x:y] - base, np.diff(self.first[x : y + 1]))
            found[self.first[x] : self.first[y]] = string_hash(sums, at, at + self.length) >> np.uint64(32)
        return found

    def earlier(self) -> np.ndarray:
        """Whether an earlier document holds each string; only some strings are sorted at a time."""
        hashes, earlier = self.hashes(), np.zeros(self.first[-1], bool)
        parts = len(hashes) // AT_ONCE + 1
        part = (hashes % np.uint32(parts)).astype(np.uint16)
        for i in range(parts):
            own = np.flatnonzero(part == i).astype(np.int32)
            own = own[np.argsort(hashes[own])]
            twice = hashes[own[1:]] == hashes[own[:-1]]
            own = own[np.r_[False, twice] | np.r_[twice, False]] if len(own) else own
            segment = np.searchsorted(self.first, own, "right") - 1
            earlier[own] = has_previous_factor(self.text, self.begin[segment] + own - self.first[segment], self.owner[segment], self.length)
        return earlier


def covered_by_earlier_documents(docs: DataFrame, length: int = 50, blocks: int | None = None, keep_columns: bool = False) -> DataFrame:
    """Texts without the bytes that earlier documents hold already.

    A byte goes if it lies in a string of ``length`` UTF-8 bytes that also
    starts in a document with a smaller ``doc_id``; the first document that holds
    a string keeps it, and matches are judged on the input. Returns one row per
    input row: ``doc_id``, ``kept`` (the remaining bytes, binary), ``text`` (the
    same, but characters of which only some bytes would go stay whole),
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs).

    A null text counts as empty. Rows with equal ids are no copies of each other
    (none is smaller); a null id counts as the largest. Other columns are dropped
    or, with ``keep_columns``, go along in a struct ``others``.
    """
    if length < SEED + 8:
        raise ValueError(f"length must be at least {SEED + 8} bytes")
    buckets = ex.bucket_count(docs)
    columns = ["doc_id", "text", *["others"] * keep_columns]
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text")) or [F.lit(0).alias("none")]).alias("others")
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", others).select(*columns)
    split = ex.in_blocks(narrow, blocks or 2 * buckets, *columns[2:]).groupBy("block")

    def name_contents(table: pa.Table) -> pa.Table:
        number = table["block"][0].as_py()
        return ex.messages([(number, 0, bucket, data) for bucket, data in _Block(table, length, buckets).contents()])

    def judge(table: pa.Table) -> pa.Table:
        return ex.messages([(block, 1, to, data) for block, to, data in zip(table["block"].to_pylist(), table["bucket"].to_pylist(), _judge(table["data"].to_pylist()))])

    def answers(found: pa.Table, wanted: int) -> dict[int, bytes]:
        return {b: d for k, b, d in zip(*(found[c].to_pylist() for c in ("kind", "bucket", "data"))) if k == wanted}

    def send_segments(table: pa.Table, found: pa.Table) -> pa.Table:
        """Per bucket: the number of segments, their documents, their sizes, their text."""
        if not (table.num_rows and found.num_rows):
            return ex.messages([])
        block = _Block(table, length, buckets)
        _, at, size, owner, to, first = block.segments(answers(found, 1))
        rows, new = [], np.flatnonzero(first == np.arange(len(at)))
        for part in np.split(new, np.flatnonzero(np.diff(to[new])) + 1) if len(new) else []:
            text = block.data[_stretches(at[part], size[part] + length - 1)]
            data = np.int64(len(part)).tobytes() + block.ids[owner[part]].tobytes() + size[part].astype(np.uint8).tobytes() + text.tobytes()
            rows.append((table["block"][0].as_py(), 0, int(to[part[0]]), data))
        return ex.messages(rows)

    def match(table: pa.Table) -> pa.Table:
        """Per message: one bit for each string, set if an earlier document holds it."""
        bucket = _Bucket(table["data"], length)
        earlier = bucket.earlier()
        return ex.messages([(block, 2, to, np.packbits(bits).tobytes()) for block, to, bits in zip(table["block"].to_pylist(), table["bucket"].to_pylist(), np.split(earlier, bucket.ends[:-1]))])

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.Table.from_arrays([pa.array([], kind) for kind in kinds_of(table)], names=names)
        block = _Block(table, length, buckets)
        sure, at, size, owner, to, first = block.segments(answers(found, 1))
        masks = {b: np.unpackbits(np.frombuffer(d, np.uint8)) for b, d in answers(found, 2).items()}
        new = np.flatnonzero(first == np.arange(len(at)))
        starts = [sure]
        for part in np.split(new, np.flatnonzero(np.diff(to[new])) + 1) if len(new) else []:
            strings = _stretches(at[part], size[part])
            bits = masks[int(to[part[0]])][: len(strings)].astype(bool)
            starts.append(strings[bits])
            # Rows of the same document and content share the answer.
            before = np.cumsum(size[part]) - size[part]
            twins = np.flatnonzero((first >= part[0]) & (first <= part[-1]) & (first != np.arange(len(at))))
            twins = twins[block.ids[owner[twins]] == block.ids[owner[first[twins]]]]
            taken = bits[_stretches(before[np.searchsorted(part, first[twins])], size[twins])]
            starts.append(_stretches(at[twins], size[twins])[taken])
        later = np.flatnonzero(block.ids[owner] > block.ids[owner[first]])
        starts.append(_stretches(at[later], size[later]))
        gone = ex.cover(np.concatenate(starts), length, len(block.data))
        kept, text, removed, spans = [], [], [], []
        release_memory()
        follows = (block.data & 0xC0) == 0x80
        for x, y in zip(block.offsets, block.offsets[1:] - 1):
            own, mask = block.data[x:y], gone[x:y]
            removed.append(int(mask.sum()))
            spans.append(int(np.count_nonzero(mask[1:] & ~mask[:-1]) + (len(mask) > 0 and mask[0])))
            kept.append(own[~mask].tobytes())
            if removed[-1] in (0, len(own)):
                text.append(kept[-1])
                continue
            character = np.cumsum(~follows[x:y]) - 1
            stays = np.bincount(character[~mask], minlength=character[-1] + 1) > 0
            text.append(own[stays[character]].tobytes())
        made = [block.table["doc_id"], pa.array(kept, pa.binary()), pa.array(text, pa.binary()).cast(pa.string()), pa.array(np.diff(block.offsets) - 1), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        return pa.Table.from_arrays([*made, *(block.table[c] for c in columns[2:])], names=names)

    def kinds_of(table: pa.Table) -> list[pa.DataType]:
        return [pa.int64(), pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64(), *(table.schema.field(c).type for c in columns[2:])]

    result = StructType().add("doc_id", "long").add("kept", "binary").add("text", "string").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    result = StructType([*result, *(narrow.schema[c] for c in columns[2:])])
    names = result.names
    judged = split.applyInArrow(name_contents, ex.MESSAGE).groupBy("bucket").applyInArrow(judge, ex.MESSAGE)
    sent = split.cogroup(judged.groupBy("block")).applyInArrow(send_segments, ex.MESSAGE)
    matched = sent.groupBy("bucket").applyInArrow(match, ex.MESSAGE)
    # What was judged goes along, so that the last step finds the same segments.
    found = matched.unionByName(judged).groupBy("block")
    return split.cogroup(found).applyInArrow(remove, result)
