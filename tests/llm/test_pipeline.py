"""What each stage of the corpus pipeline returns."""

import os
from pathlib import Path

import numpy as np

import corpus_pipeline
from firmkit.llm import byte_bpe
from firmkit.session import materialize


def test_stages(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    copy = docs.where("length(text) > 500").orderBy("doc_id").limit(1).selectExpr("doc_id + 1000000 as doc_id", "text || ' end' as text", "lang", "source", "n_chars")
    docs = docs.unionByName(copy.select(docs.columns)).unionByName(copy.selectExpr("doc_id + 1 as doc_id", "cast(null as string) as text", "lang", "source", "n_chars"))
    near = copy.head().doc_id
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, base), "stage")
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count() and kept.join(docs, "doc_id", "left_anti").isEmpty(), name
        if name == "near_duplicates":
            assert not docs.where(docs.doc_id == near).isEmpty() and kept.where(kept.doc_id == near).isEmpty()
        docs = kept
    coder = byte_bpe.shared_coder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes())
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    ids = {row.doc_id: row.ids for row in corpus_pipeline.STAGES[-1][1](spark, docs, base).collect()}
    assert {i: coder.decode(np.array(own, int)).decode() for i, own in ids.items()} == texts
