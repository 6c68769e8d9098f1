"""Token ids, packing and token files: exact round trips and brute-force counts."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from landfall.llm.packing import packed, packing_plan, token_pieces
from landfall.llm.range_coder import decode_block, encode_block
from landfall.llm.token_files import read_token_files, write_token_files
from landfall.llm.tokens import Encoder, vocabulary

TEXTS = [None, "", " ", "it's 'sx ''s a  b\n\n c \n", "Über die Brücke, 12 Häuser.", "tab\there\x1cand 漢字 🙂 <|endoftext|>", "word " * 5000, "word " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(9 - i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")


@pytest.mark.parametrize("name, kind", [("byte_bpe_50k.json", "byte"), ("word_bpe_49k.json", "word")])
def test_remembered_words_give_the_same_ids(name, kind):
    encoder = Encoder(vocabulary(name), kind)
    rng = random.Random(1)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(" \n'.,_-aZéÀ×ßst019", k=30)) for _ in range(300)]
    assert [encoder.encode(t) for t in texts] == [encoder.whole(t) for t in texts]


@pytest.mark.parametrize("name, kind", [("byte_bpe_50k.json", "byte"), ("word_bpe_49k.json", "word")])
def test_repeated_words_are_encoded_once(name, kind, monkeypatch):
    monkeypatch.setattr("landfall.llm.tokens.REMEMBERED", 0)
    encoder, calls = Encoder(vocabulary(name), kind), []
    piece = encoder.pieces.make
    encoder.pieces.make = lambda text: calls.append(text) or piece(text)
    text = "some words, " * 500
    assert encoder.encode(text) == encoder.whole(text)
    assert len(calls) < 10


@pytest.mark.parametrize("name, kind", [("byte_bpe_50k.json", "byte"), ("word_bpe_49k.json", "word")])
def test_texts_encoded_together_keep_their_ids(name, kind):
    encoder = Encoder(vocabulary(name), kind)
    rng = random.Random(4)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(" \n.s'1é", k=rng.randint(0, 12))) for _ in range(3000)]
    assert encoder.encode_all(texts) == [encoder.whole(t) for t in texts]
    assert encoder.encode_all([]) == []


@pytest.mark.parametrize("n", [0, 1, 300, 5000, 70_000])
def test_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    for size in (1, 2, 49_408):
        for ids in (rng.integers(0, size, n), np.minimum(rng.zipf(1.3, n) - 1, size - 1)):
            block = encode_block(ids, size)
            assert (decode_block(block) == ids).all()
    with pytest.raises(ValueError):
        decode_block(block[:-6] + b"\x00\x01" + block[-4:])


def test_files_hold_every_document_in_order(spark, docs, tmp_path):
    path = vocabulary("word_bpe_49k.json")
    write_token_files(docs, str(tmp_path / "files"), path)
    got = sorted(read_token_files(spark, str(tmp_path / "files"), with_ids=True).collect(), key=lambda r: r.doc_id)
    whole, start = Encoder(path, "word").whole, 0
    for row, text in zip(got, reversed(TEXTS), strict=True):
        ids = whole(text or "") + b"\x01\0\0\0"
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        assert np.array(row.ids, "<u4").tobytes() == ids
        start += row.n_tokens


def test_plan_places_every_piece_once():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 64): rng.randint(1, 9) for _ in range(rng.randint(0, 9))}
        filled, placed = Counter(), Counter()
        for length, first, end, sequence, offset in packing_plan(counts, 64):
            placed[length] += end - first
            for k in range(sequence, sequence + end - first):
                assert filled[k] == offset
                filled[k] += length
        assert placed == Counter(counts) and max(filled.values(), default=0) <= 64
        assert len(filled) <= 1 + 1.3 * sum(k * v for k, v in counts.items()) / 64 + len([k for k in counts if k > 32]) * 9


def fewest(pieces, room):
    """The least number of sequences that hold the pieces, by trying all ways."""
    best = len(pieces)

    def place(k, left):
        nonlocal best
        if len(left) >= best:
            return
        if k == len(pieces):
            best = len(left)
            return
        for i in {left[j]: j for j in range(len(left)) if left[j] >= pieces[k]}.values():
            place(k + 1, [*left[:i], left[i] - pieces[k], *left[i + 1 :]])
        place(k + 1, [*left, room - pieces[k]])

    place(0, [])
    return best


def test_plan_needs_hardly_more_sequences_than_possible():
    rng, more = random.Random(6), 0
    for _ in range(300):
        pieces = sorted((rng.randint(3, 40) for _ in range(rng.randint(1, 9))), reverse=True)
        used = max(sequence + end - first for _, first, end, sequence, _ in packing_plan(Counter(pieces), 40))
        assert fewest(pieces, 40) <= used <= fewest(pieces, 40) + 1
        more += used > fewest(pieces, 40)
    assert more <= 6


def test_plan_does_not_grow_with_the_number_of_pieces():
    assert len(packing_plan({700: 1_000_000, 600: 3}, 1024)) == 2
    for counts in ({700: 10, 300: 10, 10: 77}, {k: 10 for k in range(500, 560)}, {k: 7 for k in range(3, 1024)}):
        for more in (100, 100_000):
            assert len(packing_plan({k: v * more for k, v in counts.items()}, 1024)) < 3000


def test_pieces_fill_sequences_without_gaps(spark, docs):
    rows = packed(token_pieces(docs.union(docs), vocabulary("byte_bpe_50k.json"))).collect()
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 1024
    whole = Encoder(vocabulary("byte_bpe_50k.json"), "byte").whole
    total = sum(len(whole(t or "")) // 4 + 1 for t in TEXTS)
    assert sum(r.length for r in rows) == 2 * total
    assert all(r.length == 1024 for r in rows if r.piece > 0)


def test_no_documents(spark, docs, tmp_path):
    assert packed(token_pieces(docs.limit(0), vocabulary("byte_bpe_50k.json"))).count() == 0
    write_token_files(docs.limit(0), str(tmp_path / "none"), vocabulary("word_bpe_49k.json"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
