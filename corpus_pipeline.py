"""A training corpus from raw documents: filter, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that its
predecessor kept. All but the last return the columns of the documents; the last
returns token ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmkit.llm import byte_bpe, decontamination, near_duplicates, quality, suffix_dedup
from firmkit.session import materialize
from firmkit.sources.tables import read_table

#: Documents below this quality go. Far under one half: a doubtful document stays.
REJECTED_BELOW = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality model, learned from the labelled ones, does not reject."""
    measured = materialize(quality.statistics(docs), "text-statistics")
    model = quality.fit(measured, read_table(spark, tables_dir, "labels"), "quality")
    rejected = quality.score_quality(measured, model).where(F.col("score") < REJECTED_BELOW).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = near_duplicates.near_duplicate_components(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds already; a document may be left with an empty text."""
    kept = suffix_dedup.covered_by_earlier_documents(docs, keep_columns=True).select("doc_id", "text", "others.*")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontamination.without_benchmark_items(docs, read_table(spark, tables_dir, "benchmark")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the vocabulary in ``$TOKENIZER_DIR``."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    return byte_bpe.encode_documents(docs, ranks)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
