"""Mixing, sharding, pseudonyms and the two classifiers on built rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.llm.mixing import mixed, mixture
from landfall.llm.pseudonyms import pseudonymised, session_key
from landfall.llm.quality import fit_quality, quality_scores
from landfall.llm.sharding import interleaved_shards
from landfall.llm.toxicity import toxicity_scores

SCHEMA = "doc_id long, text string, source string, mix int, _own string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, "word " * rng.randint(1, 40), rng.choice(["a", "a", "a", "b", "é", None]), 1, "x") for i in range(600)]
    return spark.createDataFrame([*rows, rows[0], (700, None, "b", 1, "x"), (701, "", None, 1, "x")], SCHEMA)


def test_sources_reach_their_targets(docs):
    rows = mixed(docs, into="m").select("doc_id", "source", "m.*").collect()
    assert len(rows) == docs.count()
    total, sources = sum(r.size for r in rows), {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * total)
    # The weights 5, 2, 1, 5 go to a, b, é and null; what is above twice a source's words is reshared.
    free = {s: w for s, w in zip(["a", "b", "é", None], [5, 2, 1, 5]) if sources[s].target < 2 * sources[s].source_size - 1e-6}
    assert len({round(sources[s].target / w, 3) for s, w in free.items()}) <= 1
    for s, r in sources.items():
        own = [x for x in rows if x.source == s]
        assert r.source_size == sum(x.size for x in own)
        assert abs(sum(x.size * x.copies for x in own) - r.target) <= 40
        assert max(x.copies for x in own) - min(x.copies for x in own) <= 1 and max(x.copies for x in own) <= 2
    assert all(x.copies <= 1 for x in rows if x.size == 0 and sources[x.source].target < 2 * sources[x.source].source_size)
    assert mixed(docs).columns == ["doc_id", "text", "source", "_own", "mix"]
    again = mixture(docs)
    assert again.columns == docs.columns and again.count() == sum(r.copies for r in rows)


def test_shards_hold_the_same_mixture(docs):
    rows = interleaved_shards(docs, 7).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source in ("a", "b", "é", None):
        counts = Counter(r.shard for r in rows if r.source == source)
        assert max(counts.values()) - min(counts[k] for k in range(7)) <= 3


def test_pseudonyms_keep_formats_and_links(spark):
    # All values are made up for the test.
    texts = ["card 4111 1111 1111 1111 or 4111111111111111", "born 1992-02-29 and 12.05.1987 or 1987-05-12", "call +1 (162) 555-6820, mail a.b@example.com",
             "from 226.203.165.104.", "version 1.2.3 of 2024 has 12345 items", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pseudonymised(rows, "k").orderBy("doc_id").collect()]
    assert got[4:] == texts[4:]
    card = got[0].split(" or ")[1]
    assert got[0] == f"card {card[:4]} {card[4:8]} {card[8:12]} {card[12:]} or {card}" and card != "4" + "1" * 15
    doubled = [2 * int(d) for d in card[::2]]
    assert (sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, card[1::2]))) % 10 == 0
    local, iso = got[1].split(" and ")[1].split(" or ")
    assert "-".join(reversed(local.split("."))) == iso != "1987-05-12" and got[1][9:15] == "-02-29"
    assert got[2].startswith("call +1 (") and "555-6820" not in got[2] and "a.b@" not in got[2]
    assert all(0 <= int(x) < 256 for x in got[3].removeprefix("from ").rstrip(".").split("."))


def test_cards_beside_other_numbers_are_replaced(spark):
    # All values are made up for the test.
    card, other, address = "4111 1111 1111 1111", "5500 0000 0000 0004", "226.203.165.104"
    texts = [card, other, address, f"{card} {other}", f"{card} {address}", f"paid.{card}", "paid.4111111111111111", f"{card} 123", f"2027 {card}",
             f"7 {card}", f"{card} 12/27", f"{card} 162-555-6820", f"123 456 {card}", "162-555-6820", "3.4111111111111111",
             "pi is 3.1415926535897932"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b, ip, *got = [r.text for r in pseudonymised(rows, "k").orderBy("doc_id").collect()]
    assert a != card and b != other and ip != address
    assert got[:4] == [f"{a} {b}", f"{a} {ip}", f"paid.{a}", "paid." + a.replace(" ", "")]
    assert got[4].startswith(f"{a} ") and got[5].endswith(f" {a}") and got[6:8] == [f"7 {a}", f"{a} 12/27"]
    assert got[8] == f"{a} {got[10]}" and got[9] == f"123 456 {a}" and got[11] == "3." + a.replace(" ", "")
    assert got[12] == texts[15]


def test_formats_of_other_countries(spark):
    # All values are made up for the test.
    texts = ["+49 30 12345678", "+44 20 7946 0958", "06 12 34 56 78", "020 7946 0958", "12/31/2024", "2024/12/31", "DE89370400440532013000",
             "GB29 NWBK 6016 1331 9268 19", "2001:db8::1", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"]
    plain = ["at 12:30:45", "std::vector", "0.123.456", "pages 10 20 30", "ISO 9001 2015", "order 0001234567"]
    rows = spark.createDataFrame([(i, f"see {t}, then") for i, t in enumerate(texts + plain)], "doc_id long, text string")
    got = [r.text.removeprefix("see ").removesuffix(", then") for r in pseudonymised(rows, "k").orderBy("doc_id").collect()]
    assert got[len(texts) :] == plain
    for old, new in zip(texts, got):
        assert new != old and re.sub(r"[\da-f]", "0", new) == re.sub(r"[\da-f]", "0", old)
    assert got[0][:3] == "+49" and got[1][:3] == "+44" and got[2][0] == got[3][0] == "0"
    assert got[4].split("/")[2] + "/" + "/".join(got[4].split("/")[:2]) == got[5]
    for account in got[6:8]:
        account = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_key_is_drawn_once_for_a_session(spark):
    session = spark.newSession()
    assert session_key(session) == session_key(session) != session_key(spark.newSession())


def test_permutation_is_one_to_one(spark):
    rows = spark.range(3000).select((F.lit(10**12) + F.col("id")).cast("string").alias("text"))
    assert pseudonymised(rows, "k").distinct().count() == 3000


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose; a third has made-up insults, another third is cluttered with signs."""
    rng = random.Random(6)
    words = ["".join(rng.choices(["ta", "no", "ri", "se", "lu", "mo"], k=rng.randint(1, 4))) for _ in range(900)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(40, 200))
        if i % 3 == 1:
            for _ in range(len(text) // 15):
                text[rng.randrange(len(text))] = rng.choice(["zwackel", "grumphead", "blivvet"])
        rows.append((i, " ".join(w + "###" * (i % 3 == 2) for w in text), int(i % 3 == 1), int(i % 3 != 2)))
    return spark.createDataFrame([*rows, (901, None, 0, 1), (902, "", 0, 1)], "doc_id long, text string, toxic int, quality int")


@pytest.mark.parametrize("scores, label, cut", [(toxicity_scores, "toxic", 0.3), (quality_scores, "quality", 0.5)])
def test_held_out_documents_are_told_apart(labelled, scores, label, cut):
    held_out = F.col("doc_id") % 4 == 1
    rows = scores(labelled.select("doc_id", "text"), labelled.where(~held_out), into="s").join(labelled.select("doc_id", label), "doc_id").where(held_out & (F.length("text") > 0)).collect()
    right = sum((r.s >= cut) == (r[label] == 1) for r in rows)
    assert right >= 0.95 * len(rows) and all(0 <= r.s <= 1 for r in rows)
    none = labelled.limit(0)
    assert scores(labelled.select("doc_id", "text"), none).count() == 902
    assert scores(none.select("doc_id", "text"), none).count() == 0


def test_quality_learns_from_words():
    """Both kinds of text, made up here, have words of the same lengths and signs."""
    rng = random.Random(2)
    kinds = [["".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(60)] for _ in range(2)]
    texts = [" ".join(rng.choice(kinds[i % 2]) for _ in range(40)) for i in range(200)]
    scores = fit_quality(texts[:100], [i % 2 for i in range(100)]).scores(texts[100:])
    assert [int(s >= 0.5) for s in scores] == [i % 2 for i in range(100)]


def test_quality_of_empty_texts_is_the_usual_one(labelled):
    sample = labelled.where("doc_id < 300 and (quality = 1 or doc_id % 2 = 0)")
    share = sample.selectExpr("avg(quality)").first()[0]
    got = quality_scores(labelled.select("doc_id", "text"), sample, into="s").where("doc_id > 900").collect()
    assert [r.s for r in got] == [pytest.approx(share)] * 2


def test_empty_table(docs):
    none = docs.limit(0)
    assert mixture(none).count() == 0 and interleaved_shards(none, 4).count() == 0 and pseudonymised(none, "k").count() == 0
