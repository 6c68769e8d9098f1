"""Vector groups and top-k search against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import vectors as vectors_module
from landfall.llm.top_k import top_k_inner_product
from landfall.llm.vectors import near_duplicate_vectors

ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0, None] * 4, 1), (903, [float("nan")] * 8, 1), (904, [], 1), (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1), (907, [1.0] * 8, None)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 8))
    near = base[rng.integers(0, 6, 200)] + rng.normal(size=(200, 8)) * 0.12
    return [(i, v.tolist(), i % 2) for i, v in enumerate(np.vstack([base, near]))]


@pytest.mark.parametrize("block, cell", [(2048, 2000), (7, 20)])
def test_links_equal_all_pairs(spark, vectors, monkeypatch, block, cell):
    monkeypatch.setattr(vectors_module, "BLOCK", block)
    monkeypatch.setattr(vectors_module, "CELL_VECTORS", cell)
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(vectors + ODD, "vec_id long, embedding array<double>, label int")).collect()}
    x, label = np.array([v for _, v, _ in vectors]), np.array([k for *_, k in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.minimum(group, np.where(near, group, len(x)).min(axis=1))
    assert near.sum() > 100
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum(), group[i], group[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 904, 907))
    assert (got[905].n_links, got[906].component_id) == (1, 905)


def test_evenly_spread_vectors_are_kept_once(spark, monkeypatch):
    kept, settled = [], vectors_module.settled
    monkeypatch.setattr(vectors_module, "settled", lambda df: kept.append(settled(df)) or kept[-1])
    monkeypatch.setattr(vectors_module, "CELL_VECTORS", 20)
    spread = np.random.default_rng(5).normal(size=(600, 64))
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(spread)], "vec_id long, embedding array<double>, label int")
    assert near_duplicate_vectors(rows).where("n_links = 0").count() == 600
    assert max(df.count() for df in kept) <= 600


def test_a_large_group_in_parts(spark, monkeypatch):
    monkeypatch.setattr(vectors_module, "PRODUCTS", 50)
    monkeypatch.setattr(vectors_module, "BLOCK", 25)
    # A chain of small turns, so that only neighbours are linked, in mixed order.
    order = np.random.default_rng(6).permutation(50)
    rows = [(int(i), [float(np.cos(k * 0.15)), float(np.sin(k * 0.15)), k * 0.1], 1) for k, i in enumerate(order)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    x = np.array([v for _, v, _ in sorted(rows)])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & ~np.eye(50, dtype=bool)
    group = np.arange(50)
    for _ in range(50):
        group = np.minimum(group, np.where(near, group, 50).min(axis=1))
    assert [(r.n_links, r.component_id) for r in sorted(got)] == [*zip(near.sum(axis=1), group)]


def test_top_k_equals_all_products(spark, vectors):
    whole = [(i, np.floor(np.array(v) * 16).astype(int).tolist()) for i, v, _ in vectors]
    rows = spark.createDataFrame(whole + [(500, None)], "id long, vector array<long>")
    got = top_k_inner_product(rows, rows.where("id % 7 = 0"), 5).collect()
    for q, v in whole[::7]:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in whole if i != q)[:5]
        assert [(-r.score, r.id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == scores


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(none).count() == 0
    rows = none.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<long>").alias("vector"))
    assert top_k_inner_product(rows, rows).count() == 0
