"""Byte-level BPE as a deterministic automaton over tokens.

A BPE vocabulary allows exactly one sequence of tokens for every string: the one
in which no two neighbours would have merged earlier. An automaton accepts just
these sequences. It starts as a single state with a loop for every byte. Then one
gadget per merge ``x y``, in order: the states reached by ``x``, and by the tokens
that end in ``x`` until a later merge, lose their arcs for ``y`` and for the tokens
that begin with it; an arc for ``xy`` is added. Numbering the tokens along their last and
along their first parts makes both sides of a gadget plain ranges, so a state is a
short list of ranges without arcs, and equal lists are one state.

Encoding follows the arcs through a word from its first byte on; a single path
reaches each position, and its arc labels are the tokens. Decoding joins the labels.
"""

from __future__ import annotations

import functools
import hashlib
import json
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words kept per worker with their tokens; a full memo is emptied.
MEMO_ENTRIES = 300_000
#: Characters of text whose words are looked up together.
AT_ONCE = 1_000_000


@dataclass(frozen=True, eq=False)
class TokenAutomaton:
    """Arc labels and transition table of a vocabulary.

    ``labels`` holds the bytes of every token (None: an unused id). The arcs
    that a state lacks are ranges of ``column``; ``edges`` holds the ends of all ranges
    of all states, each shifted by the ``state`` that a token leads to.
    """

    name: str
    labels: list[bytes | None]
    reachable: bytes
    special: dict[str, int]
    state: array
    column: array
    edges: array

    def __hash__(self) -> int:
        return hash(self.name)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, TokenAutomaton) and self.name == other.name


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Chains:
    """Tokens numbered so that those which contain a token at one end lie before it, the latest merged last."""

    def __init__(self, parts: dict[int, int], tokens: list[int]):
        self.made_of: dict[int, list[int]] = defaultdict(list)
        for token, part in parts.items():  # in the order of the merges
            self.made_of[part].append(token)
        self.number, self.first = {}, {}
        todo = [(token, False) for token in tokens if token not in parts]
        while todo:
            token, done = todo.pop()
            if done:
                self.number[token] = len(self.number)
            else:
                self.first[token] = len(self.number)
                todo.append((token, True))
                todo += [(longer, False) for longer in reversed(self.made_of[token])]

    def since(self, token: int, merged: dict[int, int], age: int) -> tuple[int, int]:
        """Range of the numbers of ``token`` and of those that contain it through a merge of at least this ``age``."""
        longer = self.made_of[token]
        at = bisect_left(longer, age, key=merged.__getitem__)
        return (self.first[longer[at]] if at < len(longer) else self.number[token]), self.number[token] + 1


def compile_merges(tokenizer_json: bytes) -> TokenAutomaton:
    """The automaton of a byte-level BPE tokenizer file (``tokenizer.json`` as of the tokenizers library)."""
    described = json.loads(tokenizer_json)
    model, added = described["model"], described["added_tokens"]
    if described["pre_tokenizer"]["type"] != "ByteLevel" or described["pre_tokenizer"]["add_prefix_space"] or described["normalizer"]:
        raise ValueError("only byte-level tokenizers without normalizer and prefix space are supported")
    if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
        raise ValueError("special tokens that take in their surroundings are not supported")
    special, vocabulary, letters = {token["content"]: token["id"] for token in added}, model["vocab"], _byte_letters()
    merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
    merges = [(vocabulary[x], vocabulary[y], vocabulary[x + y]) for x, y in merges]
    merged = {token: age for age, (_, _, token) in enumerate(merges)}
    if len(merged) < len(merges):
        raise ValueError("two merges make the same token")
    tokens = [token for text, token in vocabulary.items() if text not in special]
    after, before = _Chains({t: y for _, y, t in merges}, tokens), _Chains({t: x for x, _, t in merges}, tokens)

    # One gadget per merge. Of overlapping equal pairs the first merges, so ``xx`` before ``x`` stays and ``x`` before ``xx`` goes.
    gadgets = np.array([(*after.since(x, merged, age + 1), *before.since(y, merged, age)) for age, (x, y, _) in enumerate(merges)], np.int64).reshape(-1, 4)
    rows = gadgets[:, 1] - gadgets[:, 0]
    width = np.int64(len(tokens) + 1)
    row = np.repeat(gadgets[:, 0] - np.cumsum(rows) + rows, rows) + np.arange(rows.sum())
    begin, end = np.sort(row * width + np.repeat(gadgets[:, 2], rows)), np.sort(row * width + np.repeat(gadgets[:, 3], rows))

    # A merge whose parts an earlier gadget keeps apart never happens: its token has no arc.
    at = np.array([after.number[x] * width + before.number[y] for x, y, _ in merges], np.int64)
    apart = np.searchsorted(begin, at, "right") - np.searchsorted(end, at, "right") > 1
    labels: list[bytes | None] = [None] * (max([*vocabulary.values(), *special.values()]) + 1)
    for text, token in vocabulary.items():
        labels[token] = text.encode() if text in special else bytes(letters[c] for c in text)
    for text, token in special.items():
        labels[token] = text.encode()
    reachable = bytearray(len(labels))
    for token in tokens:
        reachable[token] = token not in merged
    for (x, y, token), never in zip(merges, apart):
        reachable[token] = reachable[x] and reachable[y] and not never

    # Ranges that overlap are joined, and tokens with equal ranges after them lead to one state.
    new = np.r_[True, begin[1:] > end[:-1]][: len(begin)]
    begin, end = begin[new], end[np.r_[np.flatnonzero(new)[1:], len(end)] - 1] if len(end) else end
    cuts = np.searchsorted(begin, np.arange(len(tokens) + 1) * width)
    states: dict[bytes, int] = {}
    state, column, edges = array("q", [0]) * len(labels), array("q", [0]) * len(labels), []
    for token, i in after.number.items():
        ranges = np.stack([begin[cuts[i] : cuts[i + 1]], end[cuts[i] : cuts[i + 1]]], 1).ravel() - i * width
        key = ranges.tobytes()
        if key not in states:
            states[key] = len(states) * int(width)
            edges.append(ranges + states[key])
        state[token], column[token] = states[key], before.number[token]
    return TokenAutomaton(hashlib.sha256(tokenizer_json).hexdigest(), labels, bytes(reachable), special, state, column, array("q", np.concatenate(edges).tobytes()))


class TokenCoder:
    """Encodes texts with an automaton and decodes ids, both as decimal ids joined by commas."""

    def __init__(self, automaton: TokenAutomaton):
        self._special = automaton.special
        self._label = {str(token): label for token, label in enumerate(automaton.labels) if label is not None}
        self._size = np.array([len(label or b"") for label in automaton.labels])
        self._state, self._column, self._edges = (np.frombuffer(x, np.int64) for x in (automaton.state, automaton.column, automaton.edges))
        self._split = regex.compile(WORD_PATTERN)
        self._between = regex.compile(r"(?<=\S)(?= \S)")
        texts = sorted(automaton.special, key=len, reverse=True)
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, texts)) + ")") if texts else None
        self._known: dict[str, str] = {}
        # The labels read from their last byte: which node a byte leads to, and the token that a node completes.
        nodes: dict[bytes, int] = {b"": 0}
        for label in compress(automaton.labels, automaton.reachable):
            for at in range(len(label) - 1, -1, -1):
                nodes.setdefault(label[at:], len(nodes))
        steps = np.array(sorted((nodes[end[1:]] << 8 | end[0], node) for end, node in nodes.items() if end), np.int64).reshape(-1, 2)
        self._step, self._node = np.ascontiguousarray(steps[:, 0]), np.ascontiguousarray(steps[:, 1])
        self._complete = np.full(len(nodes), -1)
        for token in np.flatnonzero(np.frombuffer(automaton.reachable, np.uint8)).tolist():
            self._complete[nodes[automaton.labels[token]]] = token

    def _labels_before(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``data`` and the tokens that end there, begun at most ``room`` bytes earlier."""
        places, tokens = [], []
        place, node, size = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(place):
            key = node << 8 | data[place - size]
            at = np.minimum(np.searchsorted(self._step, key), len(self._step) - 1)
            place, node, size = place[found := self._step[at] == key], self._node[at[found]], size + 1
            token = self._complete[node]
            places.append(place[token >= 0])
            tokens.append(token[token >= 0])
            longer = room[place] > size
            place, node = place[longer], node[longer]
        return np.concatenate(places), np.concatenate(tokens)

    def follow(self, words: list[str]) -> list[str]:
        """Labels of the one path through the automaton that spells each word; all words advance together."""
        texts = [word.encode() for word in words]
        sizes = np.array([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        room = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        place, token = self._labels_before(data, room)
        order = np.argsort(room[place], kind="stable")
        place, token = place[order], token[order]
        before = place - self._size[token]
        first = self._size[token] == room[place]
        reached = np.zeros(len(data), np.int64)
        cuts = np.flatnonzero(np.diff(room[place], prepend=0, append=0))
        for x, y in zip(cuts[:-1], cuts[1:]):
            # An odd number of range ends up to a column: it lies in a range without arcs.
            column = self._state[reached[before[x:y]]] + self._column[token[x:y]]
            arc = first[x:y] | (np.searchsorted(self._edges, column, "right") & 1 == 0)
            reached[place[x:y][arc]] = token[x:y][arc]
        taken = np.zeros(len(data), bool)
        at = np.cumsum(sizes) - 1
        while len(at):
            taken[at] = True
            size = self._size[reached[at]]
            at = (at - size)[size < room[at]]
        path = list(map(str, reached[taken].tolist()))
        ends = np.cumsum(taken)[np.cumsum(sizes) - 1].tolist()
        return [",".join(path[x:y]) for x, y in zip([0, *ends], ends)]

    def _ids(self, parts: list[list[str]]) -> list[str]:
        """Ids of runs of words, with every new word looked up once."""
        words = set().union(*parts)
        if len(self._known) > MEMO_ENTRIES:
            self._known.clear()
        new = [word for word in words if word not in self._known]
        if new:
            self._known.update(zip(new, self.follow(new)))
        return [",".join(map(self._known.__getitem__, part)) for part in parts]

    def _pieces(self, text: str) -> Iterator[str]:
        """Stretches of a text of about ``AT_ONCE`` characters, cut where no word goes across."""
        begin = 0
        while len(text) - begin > AT_ONCE and (cut := self._between.search(text, begin + AT_ONCE)):
            yield text[begin : cut.start()]
            begin = cut.start()
        yield text[begin:]

    def encode(self, texts: Iterable[str]) -> list[str]:
        """Ids of each text; special tokens in the texts are recognised."""
        found: list[list[str]] = []
        waiting, size = [], 0

        def finish() -> None:
            for (number, place, _), ids in zip(waiting, self._ids([words for *_, words in waiting])):
                found[number][place] = ids
            waiting.clear()

        for number, text in enumerate(texts):
            found.append([])
            for i, part in enumerate(self._special_split.split(text) if self._special_split else [text]):
                if i % 2:
                    found[number].append(str(self._special[part]))
                    continue
                for piece in self._pieces(part):
                    waiting.append((number, len(found[number]), self._split.findall(piece)))
                    found[number].append("")
                    size += len(piece)
                    if size > AT_ONCE:
                        finish()
                        size = 0
        finish()
        return [",".join(filter(None, ids)) for ids in found]

    def decode(self, ids: str) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._label.__getitem__, ids.split(",") if ids else [])).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def shared_coder(automaton: TokenAutomaton) -> TokenCoder:
    """One coder per vocabulary and worker process, so that known words outlive a task."""
    return TokenCoder(automaton)


def encode_documents(docs: DataFrame, automaton: TokenAutomaton, digests: bool = False) -> DataFrame:
    """Token ids of every whole text.

    Returns one row per input row: ``doc_id``, ``n_tokens`` and ``ids`` (array of
    int); with ``digests``, ``ids_sha256`` (of the decimal ids joined by commas)
    and ``decoded_sha256`` (of the decoded text) in place of ``ids``. A null text
    counts as empty and has no tokens; repeated rows and null ids are kept; other
    columns are dropped. The automaton (some megabytes) travels with the function.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_coder(automaton)
        for batch in batches:
            counts, first, second = [], [], []
            for ids in coder.encode(text or "" for text in batch["text"].to_pylist()):
                counts.append(ids.count(",") + 1 if ids else 0)
                if digests:
                    first.append(hashlib.sha256(ids.encode()).hexdigest())
                    second.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
                else:
                    first.append(np.array(ids.split(",") if ids else [], np.int32))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), *([pa.array(first, pa.string()), pa.array(second, pa.string())] if digests else [pa.array(first, pa.list_(pa.int32()))])]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids"])]
    result = f"doc_id {kind}, n_tokens long, " + ("ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>")
    return docs.select("doc_id", F.col("text")).mapInArrow(encode, result)
