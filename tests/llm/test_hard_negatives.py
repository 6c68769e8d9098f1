"""Hard negatives against all products, and the curve that orders their blocks."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import hard_negatives as mining

ROWS = "id long, label int, vector array<long>"


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 2), (5, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    places = mining.hilbert_place(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def expected(rows, every, positives=5, negatives=3):
    out = []
    for a, label, v in rows:
        if a % every == 0:
            scores = sorted((-int(np.dot(v, w)), i, k) for i, k, w in rows if i != a and len(w) == len(v))
            for p, i, _ in [x for x in scores if x[2] == label][:positives]:
                fits = [x for x in scores if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p]
                out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("bits, zones", [(10, 4096), (3, 5)])
def test_equals_all_products(spark, monkeypatch, bits, zones):
    monkeypatch.setattr(mining, "BLOCK_BITS", bits)
    monkeypatch.setattr(mining, "ZONES", zones)
    rng = np.random.default_rng(4)
    centres = rng.integers(-9, 10, (6, 6))
    rows = [(int(i), int(i % 4), (centres[i % 6] + rng.integers(-3, 4, 6)).tolist()) for i in range(240)]
    rows += [(300 + i, i % 2, rows[6][2]) for i in range(40)]  # many ties
    rows += [(400, 1, [5, 5]), (401, 1, [4, 5]), (402, 2, [3, 4]), (405, 9, [1, 2, 3])]
    odd = [(500, None, [1] * 6), (505, 1, None), (510, 1, [1, None, 3, 4, 5, 6]), (515, 1, []), (None, 1, [1] * 6), rows[3]]
    got = mining.hard_negatives(spark.createDataFrame(rows + odd, ROWS), F.col("id") % 5 == 0).collect()
    want = expected(rows, 5)
    assert len(want) > 200 and sorted(map(tuple, got)) == want


def test_blocks_out_of_reach_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_BITS", 3)
    rows = spark.createDataFrame([(i, i % 2, [1000 if i < 16 else 1, i]) for i in range(64)], ROWS)
    path = mining.scratch_path(spark, "blocks")
    mining.write_blocks(rows.coalesce(1), path)
    zones = {tuple(r.least) + tuple(r.most) for r in mining.zone_maps(spark.read.parquet(path)).collect()}
    assert all(low == high for low, _, high, _ in zones)


def test_rare_anchors_share_a_part(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS", 8)
    blocks = spark.range(640).select("id", F.lit(2).alias("length"), F.expr("id div 4").alias("block"))  # ten times sixteen blocks

    def parts(anchors):
        return sorted(r["count"] for r in mining.anchor_parts(anchors).groupBy("part").count().collect())

    assert parts(blocks) == [64] * 10
    assert parts(blocks.where("id % 16 = 0")) == [8] * 5
    assert parts(blocks.where("id % 128 = 0")) == [5]
    assert parts(blocks.where("id < 0")) == []


def test_smallest_of_rows_with_one_id_counts(spark):
    rows = [(0, 1, [4, 4]), (1, 1, [5, 5]), (2, 2, [4, 3]), (3, 2, [3, 3])]
    again = [(2, 2, [9, 9]), (2, 3, [1, 1]), (0, 1, [4, 4])]
    got = mining.hard_negatives(spark.createDataFrame(again + rows, ROWS), F.col("id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == expected(rows, 5) != []


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], ROWS), F.col("id") % 5 == 0).count() == 0
