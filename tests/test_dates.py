"""The date('pattern') macro."""

import datetime as dt

import pytest
from landfall.operators.export import expand_task_filters

AS_OF = dt.date(2024, 3, 1)


def test_registry_expansion(spark):
    tasks = spark.createDataFrame(
        [(1, "a=date('yyyy-MM-dd')", 1), (2, None, 0), (3, " ", None), (4, "w=date('ww')", 0),
         (5, "x=1 AND y=date('yyyyMMdd')", None)], "id long, where_exp string, day_offset int")
    out = {r.id: (r.expanded, r.status) for r in expand_task_filters(tasks, "2026-01-01").collect()}
    assert out == {1: ("a='2026-01-02'", "ok"), 2: (None, "no_filter"), 3: (None, "no_filter"),
                   4: (None, "error"), 5: ("x=1 AND y='20260101'", "ok")}
