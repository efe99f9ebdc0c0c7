"""Byte-level BPE encoding and decoding by backtracking over longest matches.

A token sequence is the one that merging by rank would give exactly when every
pair of neighbours is stable, that is, merging the bytes of the two tokens
gives the two tokens back. So a piece is encoded by taking the longest token at
each position, stepping back to a shorter one where neighbours are not stable;
no position is left more than once, which keeps the work linear in the length.
Bytes are mapped to the 256 Latin-1 characters, so that the pyahocorasick trie
of tokens works on one character per byte.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmkit.llm.textbytes import release_memory

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries kept per worker in each memo; a full memo is emptied, never wrong.
MEMO_ENTRIES = 200_000
#: Documents whose ids are held at a time.
AT_ONCE = 500


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of ``base64-token rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._split = regex.compile(pattern)
        self._rank = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._none = max(ranks.values()) + 1
        self._tokens = np.full(self._none, b"", dtype=object)
        self._text = [""] * self._none
        self._trie = ahocorasick.Automaton()
        for text, rank in self._rank.items():
            self._tokens[rank] = text.encode("latin-1")
            self._text[rank] = text
            self._trie.add_word(text, rank)
        self._trie.make_automaton()
        self._longest = max(map(len, self._rank))
        self._size = [len(text) for text in self._text]
        self._first: dict[str, int] = {"": -1}
        self._halves: dict[int, tuple[int, int]] = {}
        self._stable: dict[tuple[int, int], bool] = {}
        self._chunks: dict[str, bytes] = {}

    def _last_merge(self, token: int) -> tuple[int, int]:
        """The two tokens that merge into this one last; twice the token itself if it is never merged."""
        halves = self._halves.get(token)
        if halves is None:
            parts = list(self._text[token])
            while len(parts) > 2:
                ranks = [self._rank.get(a + b, self._none) for a, b in zip(parts, parts[1:])]
                lowest = min(ranks)
                if lowest == self._none:
                    break
                i = ranks.index(lowest)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            halves = (self._rank[parts[0]], self._rank[parts[1]]) if len(parts) == 2 else (token, token)
            self._halves[token] = halves
        return halves

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two neighbours gives the two tokens back.

        Undoes the merges of both sides, latest first. Were the parts that
        touch at some point to merge across the border before the merge that
        was undone last, the two tokens would never have come about.
        """
        known = self._stable.get((left, right))
        if known is None:
            a, b, undone, known = left, right, (self._none, 0), True
            while True:
                across = self._rank.get(self._text[a] + self._text[b], self._none)
                # Among equal ranks the leftmost pair merges first: the border comes after the left side, before the right.
                if across < self._none and (across, 1) < undone:
                    known = False
                    break
                from_left, from_right = self._last_merge(a)[1], self._last_merge(b)[0]
                left_age = (a, 0) if len(self._text[a]) > 1 and from_left != a else (-1, 0)
                right_age = (b, 2) if len(self._text[b]) > 1 and from_right != b else (-1, 0)
                if left_age == right_age:
                    break
                if left_age > right_age:
                    a, undone = from_left, left_age
                else:
                    b, undone = from_right, right_age
            if len(self._stable) >= MEMO_ENTRIES:
                self._stable.clear()
            self._stable[left, right] = known
        return known

    def _longest_token(self, path: str) -> int:
        """The longest token that starts a path of the trie; -1 if there is none."""
        token = -1
        for size in range(len(path), 0, -1):
            rank = self._rank.get(path[:size])
            if rank is not None and (size == 1 or self._last_merge(rank)[0] != rank):
                token = rank
                break
        self._first[path] = token
        return token

    def _backtrack(self, text: str) -> list[int]:
        taken: list[int] = []
        left_behind: set[int] = set()  # positions from which no token fits
        sizes, firsts, stable, prefix, most = self._size, self._first, self._stable, self._trie.longest_prefix, self._longest
        at, end, before, retry = 0, len(text), -1, None
        while at < end:
            path = text[at : at + most] if retry is None else retry
            path = path[: prefix(path)]
            token = firsts.get(path)
            if token is None:
                token = self._longest_token(path)
            while token >= 0:
                after = at + sizes[token]
                if after not in left_behind:
                    if before < 0:
                        break
                    fits = stable.get((before, token))
                    if self._fits(before, token) if fits is None else fits:
                        break
                path = self._text[token][:-1]
                token = firsts.get(path)
                if token is None:
                    token = self._longest_token(path)
            if token >= 0:
                taken.append(token)
                at, before, retry = after, token, None
            elif taken:
                left_behind.add(at)
                retry = self._text[taken.pop()]
                at, retry = at - len(retry), retry[:-1]
                before = taken[-1] if taken else -1
            else:
                raise ValueError("the vocabulary lacks single bytes of the text")
        return taken

    def _piece_ids(self, piece: str) -> bytes:
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        whole = self._rank.get(text)
        return np.array(self._backtrack(text) if whole is None else [whole], "<u4").tobytes()

    def _split_ids(self, text: str) -> bytes:
        return b"".join(map(self._piece_ids, self._split.findall(text)))

    def _chunk_ids(self, chunk: str) -> bytes | None:
        """Ids of a space and the chunk after it; None if white space at its ends may join its neighbours'."""
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            return None
        if chunk.isalpha():
            ids = self._piece_ids(" " + chunk)
        elif chunk[-1] in ",." and chunk[:-1].isalpha():
            ids = (self._chunks.get(chunk[:-1]) or self._chunk_ids(chunk[:-1])) + self._piece_ids(chunk[-1])
        else:
            ids = self._split_ids(" " + chunk)
        if len(chunk) < 64:
            if len(self._chunks) >= MEMO_ENTRIES:
                self._chunks.clear()
            self._chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens are ordinary text.

        No match of the split pattern holds a space after its first character
        unless it is white space alone, so a text is cut before single spaces
        and the ids of each chunk are remembered.
        """
        first, *rest = text.split(" ")
        found = [self._split_ids(first)]
        if rest and (not first or first[-1].isspace()):
            return np.frombuffer(self._split_ids(text), "<u4")
        for chunk, ids in zip(rest, map(self._chunks.get, rest)):
            if ids is None:
                ids = self._chunk_ids(chunk)
                if ids is None:
                    return np.frombuffer(self._split_ids(text), "<u4")
            found.append(ids)
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a sequence of token ids."""
        return b"".join(self._tokens[ids].tolist())


@functools.lru_cache(maxsize=2)
def shared_coder(rank_file: bytes) -> ByteBpe:
    """One coder per worker process, so that its memos outlive a task."""
    return ByteBpe(parse_ranks(rank_file))


def encode_documents(docs: DataFrame, rank_file: bytes, digests: bool = False) -> DataFrame:
    """Token ids of every whole text.

    Adds ``n_tokens`` and ``ids`` (array of int) to ``doc_id``; with
    ``digests``, ``ids_sha256`` (of little-endian 32-bit ids) and
    ``decoded_sha256`` (of the bytes that the ids decode to) stand in for
    ``ids``. A null text counts as empty and has no tokens; repeated rows give
    repeated results; other columns are ignored. The vocabulary file (under a
    megabyte) travels with the function.
    """
    result = "n_tokens long, " + ("ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = shared_coder(rank_file)
        for batch in (whole.iloc[x : x + AT_ONCE] for whole in batches for x in range(0, len(whole), AT_ONCE)):
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text)
                if digests:
                    rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
                else:
                    rows.append((len(ids), ids.astype(np.int32)))
            columns = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["n_tokens", "ids"]
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=columns, index=batch.index)], axis=1)
        release_memory()

    narrow = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return narrow.mapInPandas(encode, f"doc_id {id_type}, {result}")
