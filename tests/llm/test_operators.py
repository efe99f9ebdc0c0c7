"""Operators on small made-up documents, against plain Python statements of their rules."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from firmkit.llm import byte_bpe, decontamination, exchange, licence_notices, licences, near_duplicates, quality, quotes, repeated_windows, simhash, suffix_dedup, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    """Texts with shared passages, copies, edits, nulls, repeated rows and one very long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = text(60)
    rows = [(i, text(rng.randint(1, 120))) for i in range(20)]
    rows += [(20 + i, f"{text(20)}\n{shared}\t{text(20)}") for i in range(6)]
    rows += [(30, rows[19][1]), (31, rows[19][1] + " more"), (32, None), (33, ""), (34, " \n "), (35, "same " * 3000), (36, "same " * 90)]
    base = text(200).split()
    for i in range(8):  # near copies of one text
        words = list(base)
        words[20 * i] = "edit"
        rows.append((40 + i, " ".join(words).title()))
    return [*rows, rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those that the operators make.
    rows = [(i, text, i or 0, "x") for i, text in made_up_rows()]
    return spark.createDataFrame(rows, "doc_id long, text string, block int, kind string")


def key(row):
    return tuple((x is not None, str(x)) for x in row)


def test_repeated_windows(docs):
    rows = made_up_rows()
    words = [WORD.findall(text or "") for _, text in rows]
    counts = Counter(tuple(w[a : a + 35]) for w in words for a in range(len(w) - 34))
    want = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        for a in range(len(w) - 34):
            if counts[tuple(w[a : a + 35])] > 1:
                gone.update(range(a, a + 35))
        want.append((doc_id, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    got = [tuple(row) for row in repeated_windows.remove_repeated_windows(docs, 35).collect()]
    assert sorted(got, key=key) == sorted(want, key=key)


@pytest.mark.parametrize("crowded", [16, 2])
def test_earlier_copies(docs, crowded, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    if crowded == 2:
        monkeypatch.setattr(suffix_dedup, "AT_ONCE", 2000)
    rows = [(doc_id, (text or "").encode()) for doc_id, text in made_up_rows()]
    first = {}
    for doc_id, data in rows:
        for a in range(len(data) - 49):
            first[data[a : a + 50]] = min(first.get(data[a : a + 50], doc_id), doc_id)
    want = []
    for doc_id, data in rows:
        gone = bytearray(len(data))
        for a in range(len(data) - 49):
            if first[data[a : a + 50]] < doc_id:
                gone[a : a + 50] = b"\1" * 50
        want.append((doc_id, bytes(x for x, y in zip(data, gone) if not y), len(data), sum(gone), len(re.findall(b"\1+", bytes(gone)))))
    found = suffix_dedup.covered_by_earlier_documents(docs, 50, keep_columns=True).collect()
    assert sorted(((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found), key=key) == sorted(want, key=key)
    assert all(r.others.block == r.doc_id for r in found)


def test_previous_factors():
    rng = np.random.default_rng(3)
    data = rng.choice(np.frombuffer(b"aab", np.uint8), 3000)
    starts, owners = np.arange(2900), rng.integers(0, 40, 2900)
    strings = [data[at : at + 28].tobytes() for at in starts]
    first = {}
    for string, owner in zip(strings, owners):
        first[string] = min(first.get(string, owner), owner)
    periodic = np.frombuffer(b"abcdefgh" * 400, np.uint8)
    assert suffix_dedup.has_previous_factor(data, starts, owners, 28).tolist() == [first[s] < o for s, o in zip(strings, owners)]
    least = [min(owners[at % 8 : 2900 : 8]) for at in starts]
    assert suffix_dedup.has_previous_factor(periodic, starts, owners, 50).tolist() == [x < o for x, o in zip(least, owners)]


def test_near_duplicates(docs):
    rows = dict(made_up_rows())
    sets = {}
    for doc_id, text in rows.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(d, len(sets[d]), group[d], group[d] == d) for d in sets}


def test_every_document_of_a_large_node_is_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PATHS", near_duplicates._PATHS[:1])
    alike = lambda value: bytes([0, 0, 0, value]) * near_duplicates.HASHES
    rows = [(1000 + i, 100, alike(i)) for i in range(10)] + [(i, 100, alike(99)) for i in range(300)]
    classes = spark.createDataFrame(rows, "doc_id long, n_shingles long, minima binary")
    found = near_duplicates._candidates(classes, 1).where("likeness >= 0").collect()
    group = {i: i for i in range(300)}
    for a, b in sorted((r.a, r.b) for r in found if r.a < 1000):
        group[a] = min(group[a], group[b])
    assert set(group.values()) == {0}


@pytest.mark.parametrize("tile", [1000, 90])
def test_near_duplicates_among_documents_of_one_template(spark, tile, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randint(0, 99999)}" for _ in range(n)]
    template, rows = text(504), {}
    for i in range(300):  # any two share 500 shingles of about 700: 0.72
        rows[i] = template + text(97)
    for i in range(60):  # and these pairs about 0.77
        rows[299 - i] = rows[i][:522] + text(79)
    sets = {i: {tuple(words[a : a + 5]) for a in range(len(words) - 4)} for i, words in rows.items()}
    group = {i: i for i in rows}
    for a in rows:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = min(group[a], b)
    assert sum(group[i] != i for i in rows) == 60
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows.items()], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs).collect()} == group


def test_segments_are_dealt_evenly():
    rng = random.Random(3)
    table = pa.table({"doc_id": range(50), "text": ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(50)]})
    counts = np.bincount(exchange.bucket_of(suffix_dedup._Block(table, 50).least, 16).astype(int), minlength=16)
    assert counts.max() < 2 * counts.mean()


def test_copied_segments_send_no_text():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefgh ", k=900)) for _ in range(20)]
    blocks = [suffix_dedup._Block(pa.table({"doc_id": range(i, i + 20), "text": texts}), 50) for i in (0, 100)]
    judged = suffix_dedup._judge([block.contents()[0][1] for block in blocks])
    for block, fate, covered in zip(blocks, judged, (0, 20 * 851)):
        sure, at, *_ = block.segments({0: fate})
        assert (len(sure), len(at)) == (covered, 0)


def test_simhash(docs):
    rows = sorted(((i, text or "") for i, text in made_up_rows()), reverse=True)
    found = simhash.fingerprint_with_neighbours(docs, parts=4)
    marks = {(r.doc_id, r.n_chars): r for r in found.collect()}
    assert found.count() == len(rows)
    close = {r.fingerprint: r.within_radius for r in simhash.count_within_radius(found, found, 6).collect()}
    prints = [r.fingerprint for r in found.collect()]
    for mark in close:
        assert close[mark] == sum((int(mark, 16) ^ int(other, 16)).bit_count() <= 6 for other in prints)
    assert marks[19, len(dict(rows)[19])].fingerprint == marks[30, len(dict(rows)[30])].fingerprint
    assert marks[33, 0].fingerprint == "0" * 32


def test_simhash_deals_documents_into_very_many_ranges(spark):
    docs = spark.createDataFrame([(7 * i, f"text {i} of {i % 10}") for i in range(1500)], "doc_id long, text string")
    few, many = (sorted(map(tuple, simhash.fingerprint_with_neighbours(docs, parts=n).collect())) for n in (2, 1500))
    assert len(many) == 1500 and many == few


def test_byte_bpe_round_trip(spark, docs):
    import tiktoken

    raw = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    coder = byte_bpe.ByteBpe(byte_bpe.parse_ranks(raw))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(raw), special_tokens={})
    odd = ["a   b\n  c", "a \n b", "\x85 a\xa0 b​", "", " ", "aaaa" * 900, "<|endoftext|>", "日本語🙂 it's 12345", "!?" * 500]
    for text in [*odd, *(text or "" for _, text in made_up_rows())]:
        assert coder.encode(text).tolist() == known.encode_ordinary(text)
        assert coder.decode(coder.encode(text)) == text.encode()
    assert byte_bpe.encode_documents(docs, raw).where("doc_id = 32").head().n_tokens == 0


def test_benchmark_items_with_substitutions(spark):
    rng = random.Random(2)
    item = [f"w{rng.randint(0, 999)}" for _ in range(30)]
    edited = ["other" if i in (9, 20) else word for i, word in enumerate(item)]
    rows = [(1, "Before " + " ".join(item).upper() + "!"), (2, " ".join(edited)), (3, " ".join(item[:12])), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    for limit in (decontamination.BROADCAST_SEEDS, 0):
        decontamination.BROADCAST_SEEDS, before = limit, decontamination.BROADCAST_SEEDS
        found = {(r.doc_id, r.item_id, round(r.share, 2)) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
        decontamination.BROADCAST_SEEDS = before
        assert found == {(1, 7, 1.0), (2, 7, 0.93)}


def test_parts_of_benchmark_items(spark):
    # Made-up words; odd rows and columns named like the operator's own.
    rng = random.Random(1)
    item, short = [f"w{rng.randint(0, 99999)}" for _ in range(59)], [f"v{i}" for i in range(15)]
    rows = [
        (1, " ".join(["x", "y", *item[5:45], "z"])), (2, " ".join([*item[:30], "new", *item[30:]])),
        (3, " ".join("o" if i in (4, 9, 13) else word for i, word in enumerate(short))), (4, " ".join(item[:20])),
        (5, None), (6, "word " * 20000 + " ".join(item)), (6, "word " * 20000 + " ".join(item)),
    ]
    docs = spark.createDataFrame([(*row, 0, 0) for row in rows], "doc_id long, text string, item_id long, seed long")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short))], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, round(r.share, 2), r.longest) for r in decontamination.find_benchmark_items(docs, benchmark).collect())
    assert found == [(1, 7, 0.68, 40), (2, 7, 1.0, 30), (3, 8, 0.8, 12), (6, 7, 1.0, 59)]
    assert {r.doc_id for r in decontamination.without_benchmark_items(docs, benchmark).collect()} == {4, 5}
    assert decontamination.find_benchmark_items(docs.limit(0), benchmark).isEmpty()
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).isEmpty()


def test_benchmark_items_repeated_in_a_very_long_document(spark):
    """Hits must not carry the document: 200,000 words for each of some 14,000 hits would fill any heap."""
    rng = random.Random(12)
    item = " ".join(f"w{rng.randrange(10**6)}" for _ in range(50))
    other = [" ".join(f"v{rng.randrange(10**6)}" for _ in range(1950)) for _ in range(100)]
    docs = spark.createDataFrame([(1, " ".join(f"{item} {text}" for text in other)), (2, " ".join(other))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_benchmark_items(docs, benchmark).collect()] == [(1, 7, 1.0, 50)]


def test_licences(spark):
    notice = dict(reversed(licence_notices.NOTICES))
    gpl3 = next(text for name, text in licence_notices.NOTICES if name == "GPL-3.0" and "redistribute" in text)
    mit = next(text for name, text in licence_notices.NOTICES if name == "MIT" and "sublicense" in text)
    filler = "some words about code and poems that nobody licenses " * 400
    rows = [
        (1, "Code.\nReleased under the MIT License.\nMore."), (2, "This work is licensed under the GNU General Public License, version 3"),
        (3, "The licence of poets"), (4, None), (5, ""), (6, "licence"),
        (7, f"{filler} {mit.lower()} {filler}\n{gpl3.replace('This program', 'Foo')}"),
        (8, "Released under the MIT License. Licensed under CC BY 4.0. Released under the MIT License."),
        (9, f"All of it is, as we said before, {notice['ISC']}"), (9, f"All of it is, as we said before, {notice['ISC']}"),
    ]
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, start int, licence string")
    found = {(r.doc_id, r.licence): (r.dice > 0.9, r.passages) for r in licences.scan_licences(docs).collect()}
    assert found == {
        (1, "MIT"): (True, 1), (2, "GPL-3.0"): (True, 1), (7, "MIT"): (True, 1), (7, "GPL-3.0"): (True, 1),
        (8, "MIT"): (True, 2), (8, "CC-BY-4.0"): (True, 1), (9, "ISC"): (True, 1),
    }


def test_licences_equal_a_search_of_all_windows(spark):
    rng = random.Random(7)
    words = [w for _, text in licence_notices.NOTICES for w in re.findall(r"[a-z0-9]+", text.lower())]
    rows = []
    for i in range(60):  # notices with words lost or replaced, among words of notices
        text = re.findall(r"[a-z0-9]+", rng.choice(licence_notices.NOTICES)[1].lower())
        text = [rng.choice(words) if rng.random() < 0.08 else w for w in text if rng.random() > 0.03]
        rows.append((i, " ".join(rng.choices(words, k=9) + text + rng.choices(words, k=9))))
    best = {}
    for i, text in rows:
        own = text.split()
        for name, notice in licence_notices.NOTICES:
            parts = re.findall(r"[a-z0-9]+", notice.lower())
            template = set(zip(parts, parts[1:]))
            for a in range(len(own) - 1):
                window = own[a : a + len(parts)]
                pairs = set(zip(window, window[1:]))
                best[i] = max(best.get(i, 0), 2 * len(pairs & template) / (len(pairs) + len(template)))
    found = {}
    for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r.doc_id] = max(found.get(r.doc_id, 0), r.dice)
    # The windows compared are those at which a looked-up pair has its place: few others are better.
    assert set(found) <= {i for i in best if best[i] >= 0.75}
    assert len(found) >= 0.9 * sum(value >= 0.75 for value in best.values())


def test_conversations(spark):
    # Invented messages.
    rows = [
        (1, "Shall we meet?"), (2, "Yes.\nAnn wrote:\n> Shall we meet?"), (3, "Where?\n> Yes.\n>> Shall we  meet?"),
        (4, "Shall we meet?"), (5, "No.\n> shall we meet?"), (6, None), (7, ""), (8, "> lost text\nHm."),
    ]
    found = {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.text) for r in quotes.build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found[2] == (1, 1, 1, "Yes.") and found[3] == (2, 1, 2, "Where?") and found[5][:3] == (4, 4, 1)
    assert found[4][:3] == found[4][:0] + (None, 4, 0) and found[8] == (None, 8, 0, "Hm.") and found[6][0] is None


def test_equal_replies_are_told_apart_by_what_they_quote(spark):
    # Invented messages, each with the two before it quoted.
    rows = []
    for first, turns in ((10, ["Tea?", "Yes.", "Green?", "Yes.", "Now?"]), (20, ["Cake?", "Yes.", "Plum?", "Yes.", "Today?"])):
        for i, text in enumerate(turns):
            quoted = [f"{'>' * back} {turns[i - back]}" for back in (1, 2) if back <= i]
            rows.append((first + i, "\n".join([text, *quoted])))
    found = quotes.build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.depth) for r in found} == {i: (i // 10 * 10, i % 10) for i, _ in rows}


def test_answers_go_to_the_latest_earlier_message(spark):
    # Invented messages: conversations that open alike, a text that many share, odd rows.
    rows = []
    for first in range(0, 400, 10):
        rows += [(first + 1, "Hello"), (first + 2, "Hi.\n> Hello"), (first + 3, "So?\n> Hi.\n>> Hello")]
    rows += [rows[5], (None, "Hello"), (None, "Who?\n> Hello"), (500, "> " + "long " * 30000 + "\nYes."), (499, "long " * 30000)]
    messages = spark.createDataFrame([(*row, 0, "x") for row in rows], "message_id long, text string, block int, key string")
    found = quotes.build_conversations(messages).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.message_id is None:
            assert r.parent_id is None
        elif r.message_id < 400:
            assert (r.conversation_id, r.depth) == (r.message_id // 10 * 10 + 1, r.message_id % 10 - 1)
        else:
            assert r.conversation_id == 499


def test_classifiers_on_held_out_labels(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    known, held = labels.where("doc_id % 3 != 0"), labels.where("doc_id % 3 = 0")
    measured = quality.statistics(docs)
    good = quality.score_quality(measured, quality.fit(measured, known, "quality")).join(held, "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in good) >= 0.95 * len(good)
    toxic = toxicity.score_toxicity(docs, toxicity.fit(docs, known)).join(held, "doc_id").collect()
    mean = lambda label: sum(r.score for r in toxic if r.toxic == label) / sum(r.toxic == label for r in toxic)
    assert mean(1) > 3 * mean(0)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_windows.remove_repeated_windows(docs).isEmpty()
    assert suffix_dedup.covered_by_earlier_documents(docs).isEmpty()
    assert near_duplicates.near_duplicate_components(docs).isEmpty()
    assert simhash.fingerprint_with_neighbours(docs).isEmpty()
    assert licences.scan_licences(docs).isEmpty()
    assert quotes.build_conversations(docs.withColumnRenamed("doc_id", "message_id")).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(quality.statistics(docs), quality.fit(quality.statistics(docs), labels, "quality")).isEmpty()
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).isEmpty()
