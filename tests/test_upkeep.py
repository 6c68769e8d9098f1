"""Merging small files and landing a source whose columns change."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landfall.operators import landing
from landfall.operators.landing import LandingError
from landfall.plans import compaction
from landfall.session import scratch_database


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def small_files(spark):
    table = f"`{scratch_database(spark, 'upkeep')}`.`landed`"
    rows = spark.createDataFrame([(i % 7, None if i % 5 else "x", f"2024-01-0{1 + i % 3}") for i in range(60)], "k bigint, v string, ods_date string")
    landing.land_create_empty(spark, rows.schema, table)
    for _ in range(3):
        rows.repartition(2, "k").write.insertInto(table)
    return table


def test_merged_days_keep_their_rows(spark, small_files):
    before, files = _rows(spark.table(small_files)), len(spark.table(small_files).inputFiles())
    opened = spark.table(small_files)
    assert compaction.compact_landing(spark, small_files) == ["2024-01-01", "2024-01-02", "2024-01-03"]
    assert _rows(opened) == _rows(spark.table(small_files)) == before
    assert len(spark.table(small_files).inputFiles()) == 3 < files
    assert dict(spark.table(small_files).dtypes)["ods_date"] == "string"
    assert compaction.compact_landing(spark, small_files) == []

    # A merged day can be landed again, and added to.
    landing.overwrite_day(spark.createDataFrame([(9, "new")], "k bigint, v string"), small_files, "2024-01-03")
    spark.createDataFrame([(8, "more", "2024-01-01")], "k bigint, v string, ods_date string").write.insertInto(small_files)
    assert compaction.compact_landing(spark, small_files) == ["2024-01-01"]
    want = [r for r in before if r[2] != "2024-01-03"] + [(9, "new", "2024-01-03"), (8, "more", "2024-01-01")]
    assert _rows(spark.table(small_files)) == sorted(want, key=repr)


def test_failed_merge_changes_nothing(spark, small_files, monkeypatch):
    before, files = _rows(spark.table(small_files)), sorted(spark.table(small_files).inputFiles())
    counted = compaction.day_files
    monkeypatch.setattr(compaction, "day_files", lambda df: counted(df).withColumn("rows", F.rand()))
    with pytest.raises(LandingError):
        compaction.compact_landing(spark, small_files)
    assert (_rows(spark.table(small_files)), sorted(spark.table(small_files).inputFiles())) == (before, files)


def test_mart_equals_one_over_all_trades_in_any_order(spark):
    from landfall.plans.mart import apply_load, read_mart

    schema = "create_time timestamp_ntz, area_code string, member_id bigint, amount decimal(12,2)"
    at = lambda day: None if day is None else dt.datetime(2024, 1, day, 3)
    loads = [[(at(1), "a", 1, 5), (at(1), "a", 1, -2), (at(2), None, None, 1)], [(at(3), "a", 2, 1)], [(at(1), "a", 3, 1), (None, "b", 1, 4)]]
    db = scratch_database(spark, "mart")
    for nth in (0, 1, 2, 0, 1):
        rows = spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in loads[nth]], schema)
        apply_load(rows, nth, f"`{db}`.`trades`", f"`{db}`.`mart`")
    day = lambda n: dt.date(2024, 1, n)
    got = {tuple(r)[:4]: int(r.amount) for r in read_mart(spark, f"`{db}`.`mart`").collect()}
    assert got == {(day(1), "a", 3, 2): 4, (day(2), None, 1, 0): 1, (day(3), "a", 1, 1): 1, (None, "b", 1, 1): 4}
