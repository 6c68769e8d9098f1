"""Benchmark passages against a search of every window in every text."""

import random
import re

import pyarrow as pa
import pytest

from landfall.llm import decontamination
from landfall.llm.decontamination import with_benchmark_overlap, without_benchmark_passages

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string, overlap string"


def words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(text, items, window=10):
    own, hit, found, longest = words(text), set(), set(), 0
    for name, item in items:
        its = words(item)
        size = min(window, len(its))
        for k in range(len(its) - size + 1 if size else 0):
            for p in range(len(own) - size + 1):
                if own[p : p + size] == its[k : k + size]:
                    n = size
                    while p + n < len(own) and k + n < len(its) and own[p + n] == its[k + n]:
                        n += 1
                    hit.update(range(p, p + size))
                    found.add(str(name))
                    longest = max(longest, n)
    return len(own), hit, sorted(found), longest


@pytest.fixture(scope="module")
def built():
    draw = random.Random(5)
    some = lambda n: " ".join(draw.choice(["ab", "Ba", "c", "é1", "dd", "7"]) for _ in range(n))
    items = [(k, some(draw.choice([12, 15, 30]))) for k in range(12)]
    items += [(20, items[0][1]), (21, "one,two"), (22, "ab"), (23, None), (24, " - "), (25, items[1][1] + " more words here")]
    texts = [some(draw.randrange(40)) for _ in range(60)]
    for k in range(40):
        item = words(items[k % 12][1])
        a = draw.randrange(3)
        texts.append(f"{some(5)} x. {' -- '.join(item[a:a + draw.randrange(8, 20)])}! {some(3)} ONE two")
    texts += [None, "", "  ", items[2][1], items[2][1], " ".join(["ab"] * 60), some(3000)]
    return items, [(i % 90, t, "own") for i, t in enumerate(texts)]


def check(text, found, items):
    n, hit, names, longest = expected(text, items)
    assert (found["n_words"], found["items"], found["longest"]) == (n, names, longest)
    assert {p for s in found["spans"] for p in range(s["start"], s["end"])} == hit


@pytest.mark.parametrize("size", [1 << 20, 200])
def test_equals_search_of_all_windows(spark, built, monkeypatch, size):
    monkeypatch.setattr(decontamination, "PASS_BYTES", size)
    items, docs = built
    got = with_benchmark_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), into="found").collect()
    assert sorted(str(tuple(r)[:3]) for r in got) == sorted(map(str, docs))
    for row in got:
        check(row.text, row.found.asDict(), items)


@pytest.mark.parametrize("words_, bits", [(50, 21), (1 << 20, 64)])
def test_any_size_of_shard(built, monkeypatch, words_, bits):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", words_)
    order = decontamination._order
    monkeypatch.setattr(decontamination, "_order", lambda keys, own: order(keys, max(own, bits)))
    items, docs = built
    passages = decontamination.Passages.of([t for _, t in items], [str(i) for i, _ in items])
    texts = [t for _, t, _ in docs]
    for text, found in zip(texts, decontamination._search_texts(pa.array(texts), passages, 10, None).to_pylist()):
        check(text, found, items)


def test_only_clean_documents_stay(spark, built):
    items, docs = built
    got = without_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert got.columns == ["doc_id", "text", "overlap"]
    want = [d for d in docs if not expected(d[1], items)[1]]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_empty_tables(spark, built):
    items, docs = built
    none, rows = spark.createDataFrame([], ITEMS), spark.createDataFrame(docs, DOCS)
    assert without_benchmark_passages(rows, none).count() == len(docs)
    assert with_benchmark_overlap(rows.limit(0), spark.createDataFrame(items, ITEMS), into="found").count() == 0
