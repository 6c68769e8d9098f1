"""Near duplicates against all pairs of small texts."""

import random

import pytest

from landfall.llm import near_duplicates as near_duplicates_module
from landfall.llm.near_duplicates import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, component_id string, id int"


def _sets(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute(rows, percent):
    group = {i: i for i, *_ in rows}
    sets = [(i, _sets(t)) for i, t, *_ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n ", "one two", "One TWO", "one two three", "a b c d e", "x " * 3000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([8, 60, 400]))]
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    out = [(i * 3 + 7, t, "other", None) for i, t in enumerate(texts)]
    return out + [out[10], out[1]]  # repeated rows


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_all_pairs(spark, rows, percent):
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=percent).collect()
    want = _brute(rows, percent)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(i, c, i == c) for i, c in want.items()}
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(_sets(t)) for i, t, *_ in rows}


def test_many_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 3)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == _brute(rows, 80)


def test_every_group_of_a_bucket_meets_the_others(spark, monkeypatch):
    """Seven sketches in one bucket, all alike: pairs of different groups are found, in blocks of two."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 2)
    sketch = bytearray(range(256)) * 2
    groups = {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7}
    members = spark.createDataFrame([(9, 0, i, g, 300, sketch) for i, g in groups.items()],
                                    "key long, band int, id long, component long, n_shingles long, sketch binary")
    got = sorted(map(tuple, near_duplicates_module._between_groups(members, 0.73).collect()))
    assert got == [(a, b) for a in groups for b in groups if a < b and groups[a] != groups[b]]


def test_one_document_of_each_group_stays(spark, rows):
    got = without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "component_id", "id"]
    assert sorted(r.doc_id for r in got.collect()) == sorted({*_brute(rows, 80).values()})


def test_only_near_copies_go(spark):
    texts = [(None, "a text of its own"), (None, "another text"), (None, "another text"), (None, None), (None, None), (4, "a copy"), (4, "unique"), (3, "a copy"), (None, "unique")]
    got = without_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [texts[0], texts[1], texts[3], texts[4], texts[6], texts[7]]))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
