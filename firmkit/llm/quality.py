"""Document quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics. Each class gets a
mean and a covariance matrix, shrunk towards the pooled one and its diagonal;
a document's score comes from the difference of its two log densities, whose
Mahalanobis terms use the Cholesky factors kept in the model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-"]] = True
_BYTE_CLASSES = np.stack([
    _SYMBOL,
    np.isin(np.arange(256), range(ord("A"), ord("Z") + 1)),
    np.isin(np.arange(256), range(ord("0"), ord("9") + 1)),
    np.isin(np.arange(256), [ord("."), ord(",")]),
    np.isin(np.arange(256), [ord("\n")]),
]).astype(float)
STATISTICS = (
    "log_words", "mean_word_bytes", "symbols", "capitals", "digits", "stops", "line_feeds",
    "top_word_share", "distinct_words", "adjacent_repeats", "repeated_lines", "marked_words",
)


def text_statistics(text: str) -> list[float]:
    """The statistics of one text, transformed so that heavy tails come close to normal."""
    words, lines = text.split(), [line for line in text.split("\n") if line]
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shares = np.sqrt(_BYTE_CLASSES @ np.bincount(data, minlength=256) / max(1, len(data)))
    count = max(1, len(words))
    often = Counter(words)
    top = max(often.values(), default=0)
    adjacent = sum(a == b for a, b in zip(words, words[1:]))
    marked = sum(not word[-1].isalnum() for word in words)
    return [
        np.log1p(len(words)), np.log1p(len(data) / count), *shares,
        np.sqrt(top / count), np.log1p(len(often)) / np.log1p(count), np.sqrt(adjacent / count),
        np.sqrt(1 - len(set(lines)) / max(1, len(lines))), np.sqrt(marked / count),
    ]


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the vector ``statistics`` of every whole text (null: empty)."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": [text_statistics(text) for text in batch["text"]]})

    narrow = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return narrow.mapInPandas(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, statistics array<double>")


@dataclass
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log determinants of the classes 0 and 1, and the log odds of class 1."""

    means: list[np.ndarray]
    inverse_factors: list[np.ndarray]
    log_determinants: list[float]
    log_odds: float
    temperature: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability-like score of class 1 for each row."""
        logs = [
            -0.5 * (((x - mean) @ factor.T) ** 2).sum(1) - 0.5 * determinant
            for mean, factor, determinant in zip(self.means, self.inverse_factors, self.log_determinants)
        ]
        return 1 / (1 + np.exp(-np.clip((logs[1] - logs[0] + self.log_odds) / self.temperature, -40, 40)))


def fit(measured: DataFrame, labels: DataFrame, label: str, shrinkage: float = 0.1, temperature: float = 4.0) -> QuadraticDiscriminant:
    """Fit both classes on all labelled rows; only sums over them reach the driver.

    ``temperature`` divides the log odds, as correlated statistics make raw
    densities overconfident. A class without rows takes the pooled moments.
    """

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, rows in batch.groupby("label"):
                x = np.column_stack([np.ones(len(rows)), np.stack(rows["statistics"])])
                sums = x.T @ x
                yield pd.DataFrame({"label": int(value), "cell": np.arange(sums.size), "value": sums.ravel()})

    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    cells = measured.join(known, "doc_id").select("label", "statistics").mapInPandas(moments, "label int, cell int, value double")
    size = len(STATISTICS) + 1
    sums = np.zeros((2, size, size))
    for row in cells.groupBy("label", "cell").agg(F.sum("value").alias("value")).collect():
        sums[row.label].flat[row.cell] = row.value
    counts = sums[:, 0, 0]
    if not counts.sum():
        sums += np.eye(size)
        counts = sums[:, 0, 0]
    pooled_mean = sums.sum(0)[0, 1:] / counts.sum()
    means = [sums[c, 0, 1:] / counts[c] if counts[c] else pooled_mean for c in (0, 1)]
    own = [sums[c, 1:, 1:] / counts[c] - np.outer(means[c], means[c]) if counts[c] else None for c in (0, 1)]
    pooled = sum(counts[c] * own[c] for c in (0, 1) if own[c] is not None) / counts.sum()
    ridge = np.diag(np.diag(pooled) + 1e-4)
    factors, determinants = [], []
    for covariance in own:
        covariance = pooled if covariance is None else covariance
        factor = np.linalg.cholesky((1 - 2 * shrinkage) * covariance + shrinkage * pooled + shrinkage * ridge)
        factors.append(np.linalg.inv(factor))
        determinants.append(2 * float(np.log(np.diag(factor)).sum()))
    return QuadraticDiscriminant(means, factors, determinants, float(np.log((counts[1] + 1) / (counts[0] + 1))), temperature)


def score_quality(measured: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) from the statistics of every document."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(np.stack(batch["statistics"]))})

    return measured.mapInPandas(score, f"doc_id {measured.schema['doc_id'].dataType.simpleString()}, score double")
