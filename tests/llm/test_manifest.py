"""Merkle proofs against a tree built level by level in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from landfall.llm import manifest
from landfall.llm.manifest import dataset_manifest, folded, row_digest

ROWS = "doc_id long, lang string, text string, leaf string"
COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes):
    """The root and for each node the siblings on its way there."""
    held, proofs = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for k in range(0, len(nodes) - 1, 2):
            for a, b in ((k, k + 1), (k + 1, k)):
                for i in held[a]:
                    proofs[i].append(nodes[b])
        held = [sum(held[k : k + 2], []) for k in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted(((r[0] is not None, r[0] or 0), leaf_of(r), r[0]) for r in rows if r[1] == lang) for lang in langs]
    trees = [tree([leaf for _, leaf, _ in g]) for g in groups]
    root, outer = tree([subroot for subroot, _ in trees])
    return sorted(((i, leaf, subroot, root, digest(*own, *above)) for g, (subroot, proofs), above in zip(groups, trees, outer)
                   for (_, leaf, i), own in zip(g, proofs)), key=str)


@pytest.mark.parametrize("levels", [12, 1, 2])
def test_equals_tree_in_memory(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(k * 7 % 101, ["en", "en", "en", "é", None, "z"][k % 6 if k < 60 else 0], f"text {k}", "own") for k in range(75)]
    rows += [(5, "en", None, "own"), (5, "en", None, "own"), (5, "en", "", "own"), (None, "en", "no id", "own"), (300, "fr", "alone", "own")]
    got = dataset_manifest(spark.createDataFrame(rows, ROWS).repartition(7), COLUMNS).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == expected(rows)
    for r in got:
        assert r.verified and r.folded_root == r.root == folded(r.leaf, r.steps)


def test_changed_rows_fail(spark):
    rows = spark.createDataFrame([(k, "en", f"text {k}", "own") for k in range(50)], ROWS)
    now = row_digest("doc_id", "lang", F.when(F.col("doc_id") % 10 == 3, "other").otherwise(F.col("text")))
    got = dataset_manifest(rows, COLUMNS, claimed=now).collect()
    assert {r.doc_id for r in got if not r.verified} == {3, 13, 23, 33, 43}


def test_empty_table(spark):
    assert dataset_manifest(spark.createDataFrame([], ROWS), COLUMNS).count() == 0
