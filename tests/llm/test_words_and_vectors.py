"""Token automaton, spelling variants and hard negatives against other ways to the same results."""

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from firmkit.llm import hard_negatives, spelling_variants, token_automaton

TOKENIZER = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    """Texts made up of token labels, signs of many scripts, special tokens and long runs."""
    rng = random.Random(11)
    labels = [label.decode("utf-8", "ignore") for label in token_automaton.compile_merges(TOKENIZER.read_bytes()).labels]
    texts = ["".join(rng.choices(labels, k=rng.randint(1, 8))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randint(9, 126), rng.randint(160, 0x2FFF), rng.randint(0xE000, 0x1FFFF)])) for _ in range(12)) for _ in range(2000)]
    texts += ["", " ", "a" * 5000, "=-" * 3000, "x <|endoftext|>  y<|endoftext|><|endoftext|>", "it's  <|endoftext", "two words " * 20_000]
    return texts


def test_token_automaton(spark, monkeypatch):
    monkeypatch.setattr(token_automaton, "AT_ONCE", 10_000)
    monkeypatch.setattr(token_automaton, "MEMO_ENTRIES", 500)
    library, texts = Tokenizer.from_file(str(TOKENIZER)), odd_texts()
    want = [encoding.ids for encoding in library.encode_batch(texts, add_special_tokens=False)]
    automaton = token_automaton.compile_merges(TOKENIZER.read_bytes())
    coder = token_automaton.TokenCoder(automaton)
    found = coder.encode(texts)
    assert found == [",".join(map(str, ids)) for ids in want]
    assert [coder.decode(ids) for ids in found] == library.decode_batch(want, skip_special_tokens=False)
    assert coder.decode("140") == library.decode([140]) == "�"

    rows = [(i, text, "x") for i, text in enumerate(texts[-7:])] + [(None, None, "y"), (7, "same", "z"), (7, "same", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    ids = {(r.doc_id, r.n_tokens, tuple(r.ids)) for r in token_automaton.encode_documents(docs, automaton).collect()}
    assert ids == {(i, len(own), tuple(own)) for i, text, _ in rows for own in [library.encode(text or "", add_special_tokens=False).ids]}
    digests = token_automaton.encode_documents(docs, automaton, digests=True).where("doc_id = 7").collect()
    assert len(digests) == 2 and digests[0].decoded_sha256 == hashlib.sha256(b"same").hexdigest()
    assert token_automaton.encode_documents(docs.limit(0), automaton).isEmpty()


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abç") for _ in range(rng.randint(6, 9))): rng.choice([4, 5, 9, 26, 130, 130, 700]) for _ in range(400)}
    words |= {"q" * 300 + "ab": 50, "q" * 300 + "b": 9, "q" * 299 + "ab": 9, "x" + "q" * 300 + "b": 300, "short": 90}
    kept = {word: n for word, n in words.items() if n >= 5 and len(word) >= 6}
    form = {}
    neighbours = {a: [b for b in kept if near(a, b)] for a in kept}
    for a, others in neighbours.items():
        best = min(others, key=lambda b: (-kept[b], b), default=None)
        if best and kept[best] >= 5 * kept[a]:
            form[a] = best

    def root(word):
        return root(form[word]) if word in form else word

    want = {(a, form.get(a), root(a), n, len(neighbours[a]), kept.get(form.get(a))) for a, n in kept.items()}
    found = spelling_variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {tuple(row) for row in found} == want and len(found) == len(want)
    assert sum(root(a) != form[a] for a in form) > 3


def test_word_counts(spark):
    texts = ["Été Šipak abcdef ABCDEF, ÀBCDEF×x", "abcdef-abcdef", None, "", "z" * 100_000, "abcdef-abcdef"]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    want = Counter()
    for text in texts:
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall(r"[A-Za-zÀ-ÿ]{6,}", text or ""))
    found = spelling_variants.count_words(docs)
    assert {row.word: row.n for row in found.collect()} == want
    assert spelling_variants.group_variants(found.limit(0)).isEmpty()


@pytest.mark.parametrize("rows_of_a_tile", [16_384, 50])
def test_hard_negatives(spark, monkeypatch, rows_of_a_tile):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", rows_of_a_tile)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", rows_of_a_tile)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 200)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] * rng.choice([0.5, 1, 3]) + rng.normal(size=8) * 0.2).tolist() for i in range(900)]
    vectors[10:300] = [vectors[9]] * 290  # one vector on a third of the rows
    rows = [(i, vector, i % 4 if i % 5 else 1) for i, vector in enumerate(vectors)]
    whole = np.array([np.floor(256 * np.array(vector, np.float32).astype(float)) for vector in vectors]).astype(int)
    labels, ids = np.array([row[2] for row in rows]), np.arange(len(rows))
    want = set()
    for a in range(0, 900, 50):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fit[:3], 1)}
    # Rows that take no part, and one delivered twice.
    odd = [(1000, None, 1), (1050, [1.0] * 7 + [None], 1), (1100, [float("nan")] * 8, 1), (1150, [9.0] * 8, None), (None, [9.0] * 8, 1), (1200, [9.0], 1), rows[0], rows[50]]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<float>, label int, score string")
    found = hard_negatives.mine_hard_negatives(table, table.vec_id % 50 == 0).collect()
    assert {tuple(row) for row in found} == want and len(found) == len(want)
    assert hard_negatives.mine_hard_negatives(table.limit(0), table.vec_id % 50 == 0).isEmpty()


def test_spelling_variants_send_no_table_of_words_to_every_executor(spark):
    counts = spark.createDataFrame([("example", 90), ("exampel", 5), ("exmple", 6), ("another", 7)], "word string, n long")
    found = spelling_variants.group_variants(counts)
    assert {r.word: r.form for r in found.collect()} == {"example": None, "exampel": None, "exmple": "example", "another": None}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
