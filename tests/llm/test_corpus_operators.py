"""Operators over a whole corpus, against brute force on small tables that the tests make up."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cinelake.llm import bins, decontaminate, language_model, near_duplicates, packing
from cinelake.llm.fm_index import FMIndex
from cinelake.llm.ngram_trie import EliasFano
from cinelake.llm.tokenizer import vocabulary_path


@pytest.fixture(scope="module")
def corpus():
    """Texts of random words with copies, near copies, short and empty ones."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 120))) for _ in range(60)]
    for base in texts[:15]:
        for edits in (0, 1, 1, 2, 4):
            copy = base.split()
            for _ in range(min(edits, len(copy))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return [*texts, None, "", " ", "a b", "a B", "a b c"]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").lower())


def test_near_duplicates_match_brute_force(spark, corpus):
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if (w := words_of(t)) else set() for t in corpus]
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.find_duplicates(docs_of(spark, corpus), 4, 85).collect()}
    assert got == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_large_group_of_unlike_copies(spark):
    """Copies of one text that differ from each other more than from it: only some pairs link."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base[:i] + ["new"] + base[i + 1:i + 20] + ["other"] + base[i + 21:]) for i in rng.sample(range(120), 90)]
    texts += [" ".join(rng.sample(base, 150)) for _ in range(20)]
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    least = list(range(len(sets)))
    while True:
        before = list(least)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 92 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
        if before == least:
            break
    got = near_duplicates.find_duplicates(docs_of(spark, texts), 4, 92).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(least))


def test_sketches_never_overstate_and_tell_large_sets_apart():
    rng = np.random.default_rng(1)
    for n, percent in ((300, 85), (9000, 80)):
        one = np.sort(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        for apart in (0, 10, n // 5, n):
            other = np.sort(np.concatenate([one[apart // 2:], rng.integers(0, 1 << 63, apart - apart // 2, dtype=np.uint64)]))
            folded = near_duplicates.fold_sketches([near_duplicates.parity_sketch(x, percent) for x in (one, other)])
            a, b = folded[min(folded)]
            assert np.bitwise_count(a ^ b).sum() <= apart
        unlike = near_duplicates.parity_sketch(rng.integers(0, 1 << 63, n, dtype=np.uint64), percent)
        folded = near_duplicates.fold_sketches([near_duplicates.parity_sketch(one, percent), unlike])
        assert np.bitwise_count(np.bitwise_xor(*folded[min(folded)])).sum() > near_duplicates.most_apart(n, n, percent)


def test_a_text_without_an_id_links_others(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (None, " ".join(words[9:])), (2, " ".join(words[17:])), (3, "apart from them")]
    got = near_duplicates.find_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 90).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {1: 1, None: 1, 2: 1, 3: 3}


def test_a_copy_with_a_fifth_more_words_is_not_kept(spark):
    words = [f"w{i}" for i in range(1200)]
    kept = near_duplicates.keep_one_of_each(docs_of(spark, [" ".join(words[:1000]), " ".join(words), " ".join(words[:700])]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(1, a), (2, a + " more"), (2, b), (2, b), (3, c), (3, c + " more"), (4, b), (5, ""), (5, None), (None, a)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 6 and {(1, a), (2, b), (5, ""), (5, None), (None, a)} < {tuple(r) for r in kept}
    assert [r["doc_id"] for r in kept].count(3) == 1


def test_contamination_matches_brute_force(spark, corpus):
    items = [(1, " ".join(corpus[0].split()[:14])), (2, "a b"), (3, None), (4, "not there at all")]
    windows = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    found = decontaminate.find_contamination(docs_of(spark, corpus), spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        w = words_of(row["text"])
        at = [(i, i + len(x), windows[x]) for x in windows for i in range(len(w)) if tuple(w[i:i + len(x)]) == x]
        assert row["n_hit"] == len({k for a, b, _ in at for k in range(a, b)})
        assert row["hit_items"] == sorted(set().union(*[x for _, _, x in at]))


def test_fm_index_finds_every_place():
    rng = np.random.default_rng(0)
    for n in (0, 1, 400):
        text = rng.integers(1, 5, n)
        index, phrases = FMIndex(text), rng.integers(1, 7, (50, 3))
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            assert sorted(index.locate(np.arange(low, high))) == [i for i in range(n - 2) if (text[i:i + 3] == phrase).all()]


def test_word_scores_match_plain_counts_and_trie_sums_to_one(spark, corpus):
    docs = docs_of(spark, corpus)
    rows = language_model.score_documents(docs, docs.where("doc_id % 3 != 0")).collect()
    counts = Counter(x for i, t in enumerate(corpus) if i % 3 for x in [*words_of(t), None])
    n, v = sum(counts.values()), len(counts)
    for row in rows:
        tokens = [*words_of(corpus[row["doc_id"]]), None]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert row["score"] < 0
    symbols = np.random.default_rng(1).integers(0, 6, 3000)
    codes = sum(symbols[k:len(symbols) - 2 + k] << 5 * (2 - k) for k in range(3))
    trie = language_model.NgramTrie(*np.unique(codes, return_counts=True), 3)
    for context in (0, 33, 1000):
        assert (10 ** trie.log10(context * 32 + np.arange(32))).sum() == pytest.approx(1, abs=0.05)


def test_word_order_counts_and_rare_words_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD", 20)  # most words are rare, and there are many parts
    monkeypatch.setattr(language_model, "PART", 200)
    rng = random.Random(8)
    words = [f"{i}-with-one-long-ending" for i in range(60)]  # the letters before a word say nothing about it
    learned = [" ".join(words[(start + k) % 60] for k in range(20)) for start in range(60)] + ["0-with-one-long-ending"] * 90
    asked = [*learned[:20], *(" ".join(rng.sample(t.split(), 20)) for t in learned[:20]), "never seen", None]
    docs, training = docs_of(spark, asked), docs_of(spark, learned)
    counts = Counter(x for t in learned for x in [*words_of(t), None])
    below = sum(counts.values()) + len(counts) + 1
    rows = {r["doc_id"]: r for r in language_model.score_documents(docs, training).collect()}
    for i, text in enumerate(asked):
        tokens = [*words_of(text), None]
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(tokens), sum(t in counts for t in tokens))
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / below) for t in tokens))
    for i in range(20):
        assert rows[i]["score"] > rows[i + 20]["score"] + 10


def test_elias_fano_finds_members_only():
    values = np.unique(np.random.default_rng(2).integers(0, 5000, 700))
    found = EliasFano(values, 5000).find(np.arange(5000))
    assert (found[values] == np.arange(len(values))).all() and (found >= 0).sum() == len(values)


def test_bins_hold_every_item_and_are_few():
    counts = {i: random.Random(i).randint(1, 30) for i in range(1, 101)}
    rows = bins.pack_lengths(counts, 100)
    held = Counter()
    for row in rows:
        assert row.size <= 100
        for length, n in row.held:
            held[length] += n * row.bins
    assert held == counts
    assert sum(r.bins for r in rows) <= 1.02 * sum(a * b for a, b in counts.items()) / 100 + 1
    assert bins.pack_lengths({}, 100) == []


def test_packed_pieces_round_trip(spark, corpus):
    from tokenizers import Tokenizer

    path = vocabulary_path("byte_bpe_50k.json")
    rows = packing.pack_documents(docs_of(spark, [*corpus, "word " * 3000, "<|endoftext|>"]), path).collect()
    for i, text in enumerate([*corpus, "word " * 3000, "<|endoftext|>"]):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2] if i % 9 == 0 or i > 135 else None
        own = sorted((r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        assert ids is None or [zlib.crc32(np.array(ids[a:a + n], "<u4").tobytes()) for a, n, _ in own] == [c for _, _, c in own]
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for offset, length in sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence):
            assert offset == at
            at += length
        assert at <= 1024


def test_empty_tables(spark):
    none = docs_of(spark, [])
    assert near_duplicates.find_duplicates(none).count() == 0
    assert packing.pack_documents(none, vocabulary_path("byte_bpe_50k.json")).count() == 0
    assert language_model.score_documents(none, none).count() == 0
