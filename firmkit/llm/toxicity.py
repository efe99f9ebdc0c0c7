"""Toxicity by compression distance between two zstandard dictionaries.

Every text is cut into windows of a few words, and each window is compressed
with a dictionary of ordinary text and with one of toxic text. What the toxic
dictionary saves marks the window; thresholds and weights for a document's
windows are calibrated on labelled documents that neither dictionary has seen.

The ordinary dictionary is trained on windows of ordinary documents. The toxic
one adds to the same content the words that recur in toxic documents, in
ever new surroundings, and that ordinary documents lack. Both sides thus
compress ordinary language equally well, and short windows can be compared.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lengths of the word beginnings that are counted beside whole words, as endings vary.
STEMS = (4, 5, 6)
#: Ends both dictionaries and begins every window. Without it zstandard would store
#: many windows as they are, whatever the dictionary saves on them.
MARK = bytes(range(1, 33))
#: A level that searches dictionaries closely for short inputs, at moderate cost.
LEVEL = 6


def text_windows(text: str, size: int) -> list[bytes]:
    """Consecutive windows of ``size`` words, in spaces; the last reaches back to be as long."""
    words = text.encode("utf-8", "replace").split()
    starts = [min(i, max(0, len(words) - size)) for i in range(0, len(words), size)]
    return [MARK + b" " + b" ".join(words[i : i + size]) + b" " for i in starts]


def _stems(word: str) -> list[str]:
    return [word[:size] for size in STEMS if len(word) > size] + [word + " "]


def _surroundings(texts: list[str]) -> Counter:
    """How many different pairs of neighbours each word and word beginning has; copies of a passage count once."""
    seen = set()
    for text in texts:
        words = text.split()
        seen.update(zip(["", *words], words, [*words[1:], ""]))
    return Counter(stem for _, word, _ in seen for stem in _stems(word))


@functools.lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=64, dict_size=len(content), write_checksum=False, write_content_size=False, write_dict_id=False
    )
    dictionary.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(compression_params=how, dict_data=dictionary)


@dataclass
class CompressionDistance:
    """Two dictionaries, the window threshold and the document weights (the last is the intercept)."""

    ordinary: bytes
    toxic: bytes
    window: int
    threshold: float = 3.0
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None

    def saved(self, text: str) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each window."""
        ordinary, toxic = _compressor(self.ordinary).compress, _compressor(self.toxic).compress
        return np.array([len(ordinary(window)) - len(toxic(window)) for window in text_windows(text, self.window)] or [0], float)

    def summary(self, saved: np.ndarray) -> np.ndarray:
        high = saved >= self.threshold
        return np.array([saved.max(), np.sort(saved)[-3:].mean(), saved.mean(), np.sqrt(high.mean()), np.log1p(high.sum()), np.log(len(saved))])

    def score(self, text: str) -> float:
        if self.weights is None:
            return 0.0
        x = (self.summary(self.saved(text)) - self.centre) / self.scale
        return float(1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -40, 40))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights = weights + np.clip(step, -4, 4)
    return weights


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_documents: int = 3000, max_characters: int = 20_000, window: int = 6) -> CompressionDistance:
    """Train on labelled documents (1: toxic, 0: ordinary).

    The sample is bounded: of each class the ``max_documents`` documents first
    in the order of a hash of their ids, of each document ``max_characters``
    characters. Two thirds make the dictionaries, the rest calibrates. Without documents of
    both classes every text scores 0.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    texts = docs.where("text is not null").select("doc_id", F.substring("text", 1, max_characters).alias("text"))
    sample: dict[int, list[str]] = {}
    for value in (0, 1):
        chosen = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
        sample[value] = [row.text for row in texts.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "text").toLocalIterator()]
    parts = {value: (rows[: -(-2 * len(rows) // 3)], rows[-(-2 * len(rows) // 3) :]) for value, rows in sample.items()}
    if not (parts[0][1] and parts[1][1]):
        return CompressionDistance(b"", b"", window)

    common, marked = _surroundings(parts[0][0]), _surroundings(parts[1][0])
    sizes = sum(common.values()) + 1, sum(marked.values()) + 1
    # Twenty times likelier in toxic text, and in more than a few surroundings.
    stems = {stem for stem, n in marked.items() if n >= max(4, 0.01 * len(parts[1][0])) and n / sizes[1] > 20 * (common[stem] + 0.5) / sizes[0]}
    toxic_words = Counter(word for text in parts[1][0] for word in text.split() if not stems.isdisjoint(_stems(word)))
    windows = [text for rows in parts[0][0] for text in text_windows(rows, 4 * window)[:8]]
    try:
        ordinary = zstandard.train_dictionary(8192, windows).as_bytes()[-7800:]
    except zstandard.ZstdError:  # too few samples to train on: their text itself is the dictionary
        ordinary = b"".join(windows)[:7800]
    toxic = b"".join(b" " + word.encode("utf-8", "replace") + b" " for word, _ in reversed(toxic_words.most_common(1000)))
    model = CompressionDistance(ordinary + MARK, ordinary + toxic + MARK, window)

    saved = {value: [model.saved(text) for text in rest] for value, (_, rest) in parts.items()}
    model.threshold = max(3.0, float(np.quantile(np.concatenate(saved[0]), 0.95)) + 1)
    x = np.array([model.summary(s) for value in (0, 1) for s in saved[value]])
    y = np.repeat([0.0, 1.0], [len(saved[0]), len(saved[1])])
    model.centre, model.scale = x.mean(0), x.std(0) + 1e-6
    model.weights = _logistic((x - model.centre) / model.scale, y)
    return model


def score_toxicity(docs: DataFrame, model: CompressionDistance) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every whole text.

    A null text counts as empty and gets the score of a text without toxic
    windows. Repeated rows get equal scores; other columns are dropped.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(text) for text in batch["text"]]})

    narrow = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return narrow.mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
