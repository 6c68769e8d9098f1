"""Profiles, split bounds and hash buckets checked against brute force."""

import hashlib

from landfall.functions.hashing import md5_bucket
from landfall.operators import profile
from landfall.sources.files import read_table


def test_md5_bucket_matches_python(spark):
    keys = ["T0001", "ü-ß-測試", "", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.b for r in df.select("k", md5_bucket(100, df.k).alias("b")).collect()}
    for k in keys:
        want = None if k is None else int(hashlib.md5(k.encode()).hexdigest()[:15], 16) % 100
        assert got[k] == want


def test_heavy_hitters_brute_force(spark):
    rows = [(1,)] * 40 + [(2,)] * 5 + [(None,)] * 30 + [(i,) for i in range(10, 35)]
    df = spark.createDataFrame(rows, "k bigint")
    out = {r.k: r.share for r in profile.heavy_hitters(df, "k", 0.05).collect()}
    assert out == {1: 0.4, 2: 0.05}


def test_split_bounds_cover_every_row(spark, sf_dir):
    trades = read_table(spark, sf_dir, "src_trade")
    ids = sorted(r.trade_id for r in trades.select("trade_id").collect())
    n = len(ids)
    parts = profile.approx_split_bounds(trades, "trade_id").orderBy("part").collect()
    assert len(parts) == 100 and parts[0].lower == ids[0] and parts[-1].upper == ids[-1]
    for k in range(1, 100):
        bound = parts[k].lower
        assert parts[k - 1].upper == bound
        rank = sum(1 for x in ids if x < bound) + 1
        assert abs(rank - k * n / 100) <= 0.005 * n


def test_column_profile_counts_each_column_by_itself(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a "), (2, None), (2, None)], "k int, v string")
    found = profile.column_profile(rows)
    assert sorted(map(tuple, found.collect())) == [("k", 5, 1, 2), ("v", 5, 2, 3)]
    assert sorted(map(tuple, profile.column_profile(rows.limit(0)).collect())) == [("k", 0, 0, 0), ("v", 0, 0, 0)]
    # One pass over copies of every row, one for each column, would hold all columns' values in each task.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_approx_cardinality_within_tolerance(spark, sf_dir):
    trades = read_table(spark, sf_dir, "src_trade")
    est = {r.column_name: r.estimate for r in profile.approx_cardinality(trades).collect()}
    for c in trades.columns:
        exact = trades.select(c).dropna().distinct().count()
        assert abs(est[c] - exact) <= 0.05 * exact
