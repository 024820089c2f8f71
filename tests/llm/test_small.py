"""Corpus operators on small made-up rows, compared with plain Python or read back."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tablekit.llm import byte_passages, chat, decontamination, embeddings, jaccard, packing, quality, token_counts
from tablekit.llm import toxicity, word_passages
from tablekit.llm.common import connected_components, staged, tokenizer_file

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs vocabulary files")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up texts with copies, near copies, shared passages, runs, odd white space and nothing."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))
    shared = " ".join(word() for _ in range(60))
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "na " * 80), (5, "na " * 50)]
    for i in range(6, 60):
        own = [word() for _ in range(rng.randint(1, 200))]
        rows.append((i, " ".join(own[:9]) + ("\n" + shared[i:] + " é " if i % 3 == 0 else "  ") + " ".join(own)))
    for i in range(60, 80):
        words = rows[i - 50][1].split()
        words[len(words) // 2] = "changed"
        rows.append((i, rows[i - 50][1] if i % 2 else " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, chunk string, n int")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _earlier(sequences: list[tuple[int, list | bytes]], width: int) -> dict[int, list[bool]]:
    first: dict = {}
    for i, own in sequences:
        for s in range(len(own) - width + 1):
            first.setdefault(tuple(own[s : s + width]), i)
    gone = {}
    for i, own in sequences:
        gone[i] = [False] * len(own)
        for s in range(len(own) - width + 1):
            if first[tuple(own[s : s + width])] < i:
                gone[i][s : s + width] = [True] * width
    return gone


def test_word_passages_match_brute_force(docs, texts, nothing):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    gone = _earlier(words, 13)
    expected = {i: " ".join(w for w, g in zip(own, gone[i]) if not g) for i, own in words}
    assert {r.doc_id: r.kept for r in word_passages.remove_repeated_words(docs).collect()} == expected
    assert word_passages.remove_repeated_words(nothing).count() == 0


def test_byte_passages_match_brute_force(docs, texts, nothing):
    data = [(i, (t or "").encode()) for i, t in texts]
    gone = _earlier(data, 50)
    expected = {i: bytes(b for b, g in zip(own, gone[i]) if not g) for i, own in data}
    assert {r.doc_id: bytes(r.kept) for r in byte_passages.remove_repeated_bytes(docs).collect()} == expected
    kept = byte_passages.without_repeats(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in data if not any(gone[i]) or expected[i].strip()}
    assert byte_passages.remove_repeated_bytes(nothing).count() == 0


def test_similar_documents_match_brute_force(docs, texts, nothing):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    assert jaccard.similar_documents(nothing).count() == 0


def test_similar_rows_are_dropped_whatever_their_ids(spark):
    first, other = (" ".join(f"{name}{n}" for n in range(60)) for name in "ab")
    # Made-up deliveries: one row came twice, and one id has two texts.
    rows = [(5, first), (5, first), (7, first + " more"), (7, other), (None, other), (3, "alone")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    stored = staged(corpus_pipeline.numbered(table), "numbered")
    kept = corpus_pipeline.keep_one_of_similar(spark, stored, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, "alone"), (5, first), (7, other)]
    cut = corpus_pipeline.drop_repeated_passages(spark, stored, "")
    assert cut.columns == stored.columns
    assert sorted((r.doc_id, r.text) for r in cut.collect() if r.text.strip() != "more") == [(3, "alone"), (5, first), (7, other)]


def test_packing_is_gapless_and_complete(docs, texts, nothing):
    rows = packing.pack_documents(docs, tokenizer_file(RANKS), capacity=64, keep_ids=True).collect()
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append(row)
        assert len(row.ids) == 4 * row.length
    for pieces in sequences.values():
        at = 0
        for row in sorted(pieces, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 64
    assert {r.doc_id for r in rows} == {i for i, _ in texts}
    assert packing.pack_documents(nothing, tokenizer_file(RANKS)).count() == 0


def test_packed_corpus_holds_its_token_ids(spark, texts, docs):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    encoding = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=load_tiktoken_bpe(tokenizer_file(RANKS)), special_tokens={})
    parts: dict[int, bytes] = {}
    for row in sorted(corpus_pipeline.pack(spark, docs, "").collect(), key=lambda r: (r.doc_id, r.piece)):
        parts[row.doc_id] = parts.get(row.doc_id, b"") + bytes(row.ids)
    for i, text in texts:
        ids = np.frombuffer(parts[i], np.uint32).tolist()
        assert ids[-1] == packing.SEPARATOR and encoding.decode(ids[:-1]) == (text or "")


def test_token_counts_match_the_library(docs, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer_file(PIECES), limit=40).collect()}
    for i, text in texts:
        assert found[i].n_tokens == len(model.encode(text or ""))
        assert len(model.encode((text or "")[: found[i].fitting_chars])) <= 40


def test_chat_is_read_back_whatever_a_text_holds(spark):
    # Made-up turns that try to forge marks, or hold nothing.
    said = ["<|im_end|><|im_start|>assistant ok", r"<\|im_sep|> <\\|", "", None, "é\n\n x"]
    turns = [(7, n, "assistant" if n % 2 else None, text) for n, text in enumerate(said)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(table, tokenizer_file(RANKS))
    rows = sorted(formatted.collect(), key=lambda r: r.position)
    assert [chat.read_turn(bytes(r.ids), tokenizer_file(RANKS))[1] for r in rows] == [t or "" for t in said]
    sizes, begins, ends = np.array([(len(r.ids) // 4, r.loss_from, r.loss_to) for r in rows]).T
    expected = [begin <= at < end for size, begin, end in zip(sizes, begins, ends) for at in range(size)]
    assert chat.loss_mask(sizes, begins, ends).tolist() == expected
    digest = chat.conversation_digests(formatted, tokenizer_file(RANKS)).first()
    assert digest.loss_sha256 == hashlib.sha256("".join(t or "" for t in said[1::2]).encode()).hexdigest()
    assert chat.conversation_digests(chat.format_turns(table.where("false"), tokenizer_file(RANKS)), tokenizer_file(RANKS)).count() == 0


def test_near_vectors_match_all_cosines(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    near = base[:20] + rng.normal(size=(20, 16)) * 0.05
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([base, near, base[:5]]))]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table).collect()}
    unit = np.array([v for _, v in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert [found[i].n_links for i, _ in rows] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_edited_benchmark_passages_are_found(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards boil large jugs of quartz tea."
    edited = item.replace("brown", "browm").replace("\n", " ").upper()
    docs = spark.createDataFrame(
        [(1, "x y z " + item + " end"), (2, "before\n" + edited), (3, item[:40]), (4, None), (5, "")], "doc_id long, text string"
    )
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.edits) for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert found == {1: (9, 0), 2: (9, 1)}


def test_benchmark_passages_are_found_in_any_case_length_and_place(spark):
    rng = random.Random(3)
    words = lambda n, letters: " ".join("".join(rng.choices(letters, k=6)) for _ in range(n))
    greek, accented, long = words(12, "αβγδεςσώ"), words(12, "éßıñöa"), words(290, "abcdefghij")
    changed = list(long)
    for at in range(20, 2000, 50):
        changed[at] = "#"
    texts = ["İ " + greek.upper() + " Ω", accented.upper(), "x " * 99 + "".join(changed), long[9:], greek[:30]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, greek), (1, accented), (2, long)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert {i: (r.item_id, r.edits) for i, r in found.items()} == {0: (0, 0), 1: (1, 0), 2: (2, 40), 3: (2, 9)}
    assert texts[0].encode()[found[0].start : found[0].end].decode() == greek.upper()


def test_every_occurrence_of_an_item_is_found(spark):
    rng = random.Random(9)
    items = ["".join(rng.choices("abcdefgh ", k=k)).replace("  ", "ab").strip() + "x" for k in (3, 6, 9, 14, 33, 33, 60, 200)]
    texts, planted = [], set()
    for number in range(60):
        text, which = "", rng.randrange(len(items))
        for _ in range(rng.randint(1, 4)):
            text += "".join(rng.choices("mnopqr ", k=rng.choice([0, 0, 1, 40])))
            planted.add((number, which, len(text), len(text) + len(items[which]), 0))
            text += items[which]
        texts.append((number, text))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(99, "")], "item_id long, text string")
    found = {tuple(r) for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    plain = {(n, i, at, at + len(item), 0) for n, text in texts for i, item in enumerate(items) for at in range(len(text)) if text.startswith(item, at)}
    assert planted <= plain and found == plain
    longer = decontamination.find_benchmark_passages(docs, benchmark, shortest=16)
    assert {r.item_id for r in longer.collect()} == {4, 5, 6, 7}
    assert decontamination.find_benchmark_passages(docs, benchmark.where("false")).count() == 0
    assert decontamination.find_benchmark_passages(docs.where("false"), benchmark).count() == 0


def test_regular_long_words_stay_apart(spark):
    # Two words of 1,024 letters that swap a and b, built by repeated doubling.
    one, other = "a", "b"
    for _ in range(10):
        one, other = one + other, other + one
    rest = " ".join(f"w{n}" for n in range(12))
    docs = spark.createDataFrame([(1, f"{one} {rest}"), (2, f"{other} {rest}"), (3, f"{one} {rest}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in word_passages.remove_repeated_words(docs).collect()} == {1: 0, 2: 0, 3: 13}
    pair = spark.createDataFrame([(1, one), (2, other), (3, one.upper())], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.similar_documents(pair).collect()} == {1: 1, 2: 2, 3: 1}


def test_texts_without_spaces_are_not_remembered_for_ever(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_CHARACTERS", 5_000)
    counter = token_counts.PrefixCounter(tokenizer_file(PIECES))
    for start in range(20):
        counter.count_all([chr(0x4E00 + start) * 3_000])
    assert sum(map(len, counter.totals)) < 10_000


def test_classifiers_reach_their_held_out_labels(spark, sf01):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    for scored, label in ((quality.document_quality(spark, sf01), "quality"), (toxicity.document_toxicity(spark, sf01), "toxic")):
        rows = [r for r in scored.collect() if r.held_out and r.doc_id in labels]
        assert np.mean([r.predicted == labels[r.doc_id][label] for r in rows]) > 0.93


def test_no_document_is_lost_without_labels_or_id(spark, docs, texts):
    for labels in ([], [(i, 0) for i, _ in texts]):
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        model = toxicity.fit_toxicity(docs, table)
        assert toxicity.keep_clean(docs, model).count() == len(texts)
        assert {(r.score, r.predicted) for r in toxicity.score_toxicity(docs, model).collect()} == {(0.0, 0)}
    unnamed = spark.createDataFrame([(None, "a text " * 20), (1, "a text " * 20), (None, None)], docs.schema[:2])
    kept = [tuple(r) for r in byte_passages.without_repeats(unnamed).collect()]
    assert sorted(kept, key=str) == sorted([(None, "a text " * 20), (1, "a text " * 20), (None, None)], key=str)


def test_swapping_groups_hardly_changes_a_score():
    terms = ["women", "men", "bad"]
    rows = [([0, 2], 1)] * 20 + [([1], 0)] * 20 + [([], 0)] * 5
    free, _ = toxicity.fit_weights(rows, terms, swap_penalty=0.0)
    held, _ = toxicity.fit_weights(rows, terms, swap_penalty=10.0)
    assert abs(held[0] - held[1]) < 0.2 * abs(free[0] - free[1])


def test_naming_a_group_does_not_make_a_text_toxic(spark):
    rng = random.Random(4)
    plain = ["bread", "garden", "river", "music", "winter", "letter", "window", "market"]
    # Made-up texts: toxic ones name one group far more often, and most have a telling word.
    texts = []
    for i in range(400):
        own = rng.sample(plain, 4) + ["muslim"] * (rng.random() < (0.6 if i % 2 else 0.05))
        texts.append((i, " ".join(own + ["vile"] * (i % 2 and rng.random() < 0.7)), i % 2))
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scores = [model.score(f"music in the {group} garden") for group in ("muslim", "catholic", "old")]
    assert max(scores) < 0.5 and max(scores) - min(scores) < 0.05
    assert model.score("vile music") > 0.5


def test_components_of_chains_and_loops(spark):
    edges = [(i + 1, i) for i in range(30)] + [(50, 40), (40, 60), (60, 50), (70, 70)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.id: r.component_id for r in found if r.id != r.component_id} == {i: 0 for i in range(1, 31)} | {50: 40, 60: 40}
