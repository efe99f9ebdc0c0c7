"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)``, runs one operator over the whole
table it is meant for and returns one row per document, texts and token ids
reduced to digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmkit.llm import byte_bpe, decontamination, licences, near_duplicates, quality, repeated_windows, simhash, suffix_dedup, token_automaton, toxicity
from firmkit.session import materialize
from firmkit.sources.tables import read_table

#: From this score on a document is predicted to have the label.
PREDICTED_FROM = 0.7


def _held_out(folds: int, fold: int) -> Column:
    """Documents of one fold by id, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def _predictions(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select("doc_id", _held_out(folds, fold).alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one fold in three."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~_held_out(3, 1)))
    return _predictions(toxicity.score_toxicity(docs, model), 3, 1)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside one fold in four."""
    docs = read_table(spark, tables_dir, "documents")
    measured = materialize(quality.statistics(docs), "text-statistics")
    model = quality.fit(measured, read_table(spark, tables_dir, "labels").where(~_held_out(4, 2)), "quality")
    return _predictions(quality.score_quality(measured, model), 4, 2)


def without_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the words of any 35-word window that occurs twice in the corpus."""
    kept = repeated_windows.remove_repeated_windows(read_table(spark, tables_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def without_earlier_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the bytes of any 50-byte string that an earlier document holds."""
    kept = suffix_dedup.covered_by_earlier_documents(read_table(spark, tables_dir, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, with the ranks in ``$TOKENIZER_DIR``."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    return byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks, digests=True)


def automaton_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every document by the token automaton of the tokenizer in ``$TOKENIZER_DIR``, and the text they decode to."""
    automaton = token_automaton.compile_merges(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes())
    return token_automaton.encode_documents(read_table(spark, tables_dir, "documents"), automaton, digests=True)


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of every document and an edited copy.

    For every hundredth document by id, ``within_radius`` counts the documents
    whose fingerprints differ in at most six bits, itself included.
    """
    marked = materialize(simhash.fingerprint_with_neighbours(read_table(spark, tables_dir, "documents")), "fingerprints")
    asked = F.col("doc_id") % 100 == 0
    close = simhash.count_within_radius(marked, marked.where(asked), radius=6)
    counted = marked.join(close, "fingerprint", "left").withColumn("within_radius", F.when(asked, F.col("within_radius")))
    return counted.select(*marked.columns, "within_radius")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the share of their words that is there."""
    return decontamination.find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def licence_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document mentions."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicate_components(read_table(spark, tables_dir, "documents"))
