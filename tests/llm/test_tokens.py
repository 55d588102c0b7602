"""Token counts, packing and mixing against the tokenizers library and brute force."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from reelrank.llm import mixing
from reelrank.llm.bpe import PrefixCounts, Vocabulary
from reelrank.llm.mixing import fit_words, mix_sources
from reelrank.llm.packing import best_fit, pack_documents
from reelrank.llm.token_counts import longest_prefix, prefix_token_counts, tokens_in_prefix

PARTS = [*"ab eZ\n\t!é", "the", "ing", "  ", "\n\n", " \n", "'re", "'v", "'s", "ll", "...", "12", "你好", "\x1c", "\xa0", "<|endoftext|>", "<|end", "🙂"]
TEXTS = ["", None, " ", "word", "many words " * 300, "x" * 5000, "The end.\n\nAnd <|endoftext|> more", "word"]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def encode(tokenizer):
    library = pytest.importorskip("tokenizers").Tokenizer.from_str(tokenizer)
    return lambda text: library.encode(text, add_special_tokens=False).ids


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_every_prefix_has_the_count_of_its_own_encoding(tokenizer, encode):
    vocabulary, pick = Vocabulary(tokenizer), random.Random(1)
    counts = PrefixCounts(vocabulary)
    for _ in range(1500):
        text = "".join(pick.choices(PARTS, k=pick.randint(0, 12)))
        assert vocabulary.ids(text).tolist() == encode(text)
        found = np.frombuffer(counts.steps(text), "i1").cumsum().tolist()
        assert found == [len(encode(text[: n + 1])) for n in range(len(text))]


def test_counts_and_questions_about_prefixes(spark, tokenizer, encode):
    counted = prefix_token_counts(_documents(spark, TEXTS), tokenizer, 100, keep_steps=True)
    asked = counted.selectExpr("*", "50L as fifty").select("*", tokens_in_prefix("steps", "fifty").alias("first"), longest_prefix("steps", 10).alias("ten"))
    for r in asked.collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens, r.first) == (len(text.encode()), len(encode(text)), len(encode(text[:50])))
        for limit, chars in ((100, r.fitting_chars), (10, r.ten)):
            assert len(encode(text[:chars])) <= limit
            assert all(len(encode(text[:n])) > limit for n in range(chars + 1, min(chars + 20, len(text)) + 1))


def test_packing_restores_every_document(spark, tokenizer, encode):
    pieces = pack_documents(_documents(spark, TEXTS), tokenizer, 64, 2).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in enumerate(TEXTS):
        ids, at = np.array([*encode(text or ""), 2], "<u4"), 0
        for p in sorted(by_document[doc_id], key=lambda p: p.piece):
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            assert p.length == 64 or p.piece == 0
            at += p.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64


def test_best_fit_opens_as_many_sequences_as_piece_by_piece():
    pick = random.Random(3)
    for _ in range(100):
        capacity = pick.choice([5, 16, 100])
        counts = {n: pick.randint(1, 12) for n in pick.sample(range(1, capacity + 1), pick.randint(1, 5))}
        left: list[int] = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [(room, i) for i, room in enumerate(left) if room >= length]
                if fits:
                    left[min(fits)[1]] -= length
                else:
                    left.append(capacity - length)
        runs = best_fit(counts, capacity)
        used = {s + k for n, r in runs.items() for (a, s, _), b in zip(r, [*r[1:, 0], counts[n]]) for k in range(b - a)}
        assert len(used) == len(left)


def test_budget_is_met_by_whole_documents():
    pick = np.random.default_rng(1)
    for _ in range(100):
        size, n = pick.choice(200, 12, replace=False), pick.integers(1, 50, 12)
        budget = int(pick.integers(0, (size * n).sum() + 1))
        taken = fit_words(size, n, budget)
        assert (0 <= taken).all() and (taken <= n).all()
        assert 0 <= budget - (size * taken).sum() <= size.max()


def test_budget_is_fitted_as_well_as_all_choices_allow():
    assert (fit_words(np.array([33_000, 34_000, 35_000]), np.array([3, 3, 3]), 102_000) @ [33_000, 34_000, 35_000]) == 102_000
    pick = np.random.default_rng(9)
    for longest in (50, 60_000, 700_000):
        for _ in range(40):
            size = pick.choice(longest, 5, replace=False) + longest // 3
            n = pick.integers(1, 4, 5)
            budget = int(pick.integers(0, (size * n).sum() + 1))
            sums = (np.array(list(itertools.product(*(range(k + 1) for k in n)))) * size).sum(1)
            taken = fit_words(size, n, budget)
            assert (0 <= taken).all() and (taken <= n).all()
            assert (size * taken).sum() == sums[sums <= budget].max()


def test_documents_longer_than_the_table_of_sums(monkeypatch):
    monkeypatch.setattr(mixing, "LARGEST_TABLE", 1000)
    size, n = np.array([3, 40, 50_000, 61_000, 70_000]), np.array([20, 9, 4, 4, 4])
    for budget in (181_000, 200_000, 333_333):
        taken = fit_words(size, n, budget)
        assert (taken <= n).all() and 0 <= budget - size @ taken < 12_000


def test_the_order_of_lengths_makes_no_difference():
    pick = np.random.default_rng(4)
    for budget in (500, 3000, 90_000):
        size, n = np.arange(1, 101), pick.integers(1, 50, 100)
        taken, shuffled = fit_words(size, n, budget), pick.permutation(100)
        assert (fit_words(size[shuffled], n[shuffled], budget) == taken[shuffled]).all()


def test_sources_get_their_targets(spark):
    pick = random.Random(2)
    sources = ["a", "b", "c", "d", None]
    rows = [(i, " word" * pick.randint(0, 40), pick.choice(sources), 1.0) for i in range(600)] + [(600, None, "a", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    got = {r.doc_id: r for r in mix_sources(docs, (5, 2, 1), 1.5).collect()}
    assert len(got) == len(rows)
    total, full = 0, set()
    for source, weight in zip(sources, (5, 2, 1, 5, 2)):
        own = [got[i] for i, _, s, _ in rows if s == source]
        size, target = sum(r["size"] for r in own), own[0].target
        assert own[0].source_size == size and target <= 2 * size
        assert abs(sum(r.taken for r in own) - target) <= 1
        assert all(r.taken <= 2 * r["size"] for r in own)
        total += target
        if target < 2 * size:
            full.add(round(target / weight, 6))
    assert len(full) == 1  # all sources that aren't full get the same for their weight
    assert total == pytest.approx(1.5 * sum(len(re.findall("word", t or "")) for _, t, _, _ in rows))
    assert mix_sources(docs.limit(0), (5, 2, 1), 1.5).count() == 0
