"""Duplicates and components against brute force, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
import xxhash

from reelrank.llm import exact_dedup, simhash
from reelrank.llm.components import components

SCHEMA = "doc_id long, text string, keep_id string, bits int"  # with columns whose names clash


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)


def _rows():
    pick = random.Random(5)
    words = [pick.choice("red green blue old new tree house sea".split()) for _ in range(400)]
    base = " ".join(words)
    near = [base.replace("tree", "Tree", n) + " end" * (n % 3) for n in range(20)]
    texts = ["", None, " ", "a", "a\t", "a b", "a  b", "A b", "é" * 3000, *near, *["copy of one text"] * 40]
    texts += [" ".join(pick.choices(words, k=pick.randint(1, 30))) for _ in range(60)]
    return list(enumerate(texts, start=3))


def test_exact_duplicates(spark, monkeypatch):
    rows = _rows()
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    assert {tuple(r) for r in exact_dedup.exact_duplicates(_documents(spark, rows)).collect()} == expected


def test_trie_gives_the_same_owners_when_subtrees_leave_it():
    texts = sorted(f"{'common start ' * (i % 4)}{i % 37}".encode() for i in range(500))
    for held in (1 << 30, 50):
        trie, found = exact_dedup.OwnerTrie(), []
        for n, text in enumerate(texts):
            trie.insert(text, "hash", len(text), n, 1)
            if trie.held > held:
                found += trie.spill(keep=text)
        found += trie.spill()
        assert len(found) == len(set(texts))
        assert {(t.encode(), first, copies) for t, _, _, first, copies in found} == {
            (t, texts.index(t), texts.count(t)) for t in texts
        }


def _fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    rows = _rows()
    prints = {i: _fingerprint(t, 3) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            low = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 2)
            changed |= low < group[i]
            group[i] = min(low, group[i])
    got = {tuple(r) for r in simhash.near_duplicates(_documents(spark, rows), 3, 2).collect()}
    assert got == {(i, f"{prints[i]:016x}", group[i]) for i in prints}


def test_large_buckets_lose_no_link(monkeypatch):
    monkeypatch.setattr(simhash, "SCANNED", 5)
    pick = np.random.default_rng(2)
    for varying, distance in ((8, 2), (20, 2), (26, 1), (3, 3)):
        at = pick.choice(64, varying, replace=False)
        bits = np.unique((pick.integers(0, 2, (300, varying)) << at).sum(1).astype(np.uint64))
        found = components_of(len(bits), simhash._links(bits, np.arange(len(bits)), distance))
        close = [(a, b) for a in range(len(bits)) for b in range(a) if int(bits[a] ^ bits[b]).bit_count() <= distance]
        assert found == components_of(len(bits), close)


def components_of(n, pairs):
    """Each node's smallest reachable node."""
    low = list(range(n))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        low[b] = a
    return [root(i) for i in range(n)]


def test_buckets_that_span_batches():
    rows = pd.DataFrame({"blocks": [0, 0, 0, 1, 1, 2, 3, 3], "shared": [5, 5, 6, 6, 6, 6, 6, 6], "bits": range(8), "first": range(8)})
    for size in (1, 2, 3, 8):
        batches = [rows.iloc[i : i + size] for i in range(0, 8, size)]
        assert [b["first"].tolist() for b in simhash._whole_buckets(batches)] == [[0, 1], [3, 4], [6, 7]]


def test_a_node_with_most_links(spark):
    links = [(5, i) for i in range(10, 4000)] + [(i, i + 4000) for i in range(10, 500)]
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert got.where("component <> 5").count() == 0 and got.select("node").distinct().count() == got.count() >= 4480


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (100, 102), (7, 7), (300, 200)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {(n, c) for n, c in got if n != c} == {(i, 0) for i in range(1, 41)} | {(101, 100), (102, 100), (300, 200)}


def test_empty_tables(spark):
    none = _documents(spark, [])
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none, 3, 2).count() == 0
