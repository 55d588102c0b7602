"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from reelrank.llm.merkle import fold, prove, record_digest, siblings


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _record(*values):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(digests):
    """The root and each leaf's siblings, level by level."""
    proofs, nodes, below = [""] * len(digests), digests, [[i] for i in range(len(digests))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != i)
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [_digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "de": 8, "en": 9}, {None: 5, "": 1, "a": 1100, "é": 64, **{f"l{i}": 2 for i in range(9)}}])
def test_roots_and_proofs(spark, sizes):
    rows, doc_id = [], 0
    for lang, n in sizes.items():
        for i in range(n):
            doc_id += 1
            rows.append((doc_id * 7 % 10007, lang, None if i % 5 == 0 else f"Text {doc_id} é"))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, root string")
    leaf = record_digest("doc_id", "lang", "text")
    leaves = docs.repartition(5).select("doc_id", docs.lang.alias("tree"), leaf.alias("leaf"), leaf.alias("claimed"))
    found = prove(leaves).select("*", fold("claimed").alias("folded"), siblings().alias("siblings")).collect()

    expected, subroots = {}, []
    names = sorted(sizes, key=lambda n: (n is not None, (n or "").encode()))
    for lang in names:
        own = sorted(r for r in rows if r[1] == lang)
        root, proofs = _tree([_record(*r) for r in own])
        subroots.append(root)
        expected |= {r[0]: [_record(*r), root, p, lang] for r, p in zip(own, proofs)}
    root, above = _tree(subroots)
    assert len(found) == len(expected)
    for r in found:
        own_leaf, subroot, proof, lang = expected[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.folded) == (own_leaf, subroot, root, root)
        assert r.siblings == proof + above[names.index(lang)]


def test_a_changed_row_fails_to_verify(spark):
    rows = [(i if i % 50 else None, "en", f"text {i // 2 * 2}") for i in range(200)]  # with NULL ids
    docs = spark.createDataFrame([*rows, *rows[:9]], "doc_id long, tree string, text string")  # and repeated rows
    leaves = docs.select("*", record_digest("text").alias("leaf")).selectExpr(
        "*", "CASE WHEN doc_id % 7 = 0 THEN sha2('other', 256) ELSE leaf END AS claimed"
    )
    found = prove(leaves).select("*", fold("claimed").alias("folded")).collect()
    assert len(found) == 209
    assert all((r.folded == r.root) == (r.doc_id is None or r.doc_id % 7 > 0) for r in found)


def test_empty_table(spark):
    assert prove(spark.createDataFrame([], "doc_id long, tree string, leaf string, claimed string")).count() == 0
