"""Registered tasks run side by side: failures, hanging tasks, deletes that come back."""

import time

import pytest
from landfall.plans.deletes import record_deletes, view_without_deleted
from landfall.session import scratch_database


def test_deleted_keys_return(spark):
    ledger = f"`{scratch_database(spark, 'deletes')}`.`deleted`"
    landed = spark.createDataFrame([(1, 10, "a", "d1"), (1, 11, "b", "d2"), (2, 10, "c", "d1"), (3, 9, "d", "d1"), (None, 9, "e", "d1")],
                                   "k long, t int, v string, ods_date string")
    for day, there, shown in (("2026-01-01", [1, 2], {1, 2}), ("2026-01-01", [1, 2], {1, 2}), ("2026-01-02", [1], {1}),
                              ("2026-01-03", [1, 3, 4], {1, 3}), ("2026-01-04", [1, 3, 4], {1, 3})):
        record_deletes(spark, spark.createDataFrame([(k,) for k in there], "k long"), landed, ["k"], ledger, day)
        assert {r.k for r in view_without_deleted(landed, spark.table(ledger), ["k"], "t").collect()} == shown
    entries = {(r.k, r.ods_date, r.deleted) for r in spark.table(ledger).collect()}
    assert entries == {(3, "2026-01-01", True), (2, "2026-01-02", True), (3, "2026-01-03", False)}
