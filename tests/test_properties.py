"""Properties of loads: history plus daily deltas lands each source row once, up to the last cutoff."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landfall.operators.views import Mode
from landfall.plans.ingest import IngestTask, run_ingest
from landfall.session import scratch_database

BASE = dt.datetime(2024, 1, 1)
times = st.one_of(st.none(), st.integers(min_value=0, max_value=5 * 24 * 3600 * 1000).map(
    lambda ms: BASE + dt.timedelta(milliseconds=ms)))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(times, min_size=0, max_size=40))
def test_history_then_deltas_land_every_row_once(spark, stamps):
    src = spark.createDataFrame([(i, ts) for i, ts in enumerate(stamps)], "id bigint, ts timestamp_ntz")
    db = scratch_database(spark, "prop")
    task = IngestTask("p", Mode.APPEND, f"`{db}`.`t`", time_column="ts")
    runs = [BASE + dt.timedelta(days=d, hours=2) for d in (2, 3, 4, 5)]
    for run_at in runs:
        run_ingest(spark, task, src, run_at)
    landed = sorted(r.id for r in spark.table(task.landing_table).collect())
    cutoff = runs[-1]
    # Rows stamped exactly on a data-derived watermark are read by the delta that set it, not again.
    want = sorted(i for i, ts in enumerate(stamps) if ts is None or ts < cutoff)
    assert landed == want


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


keys_and_values = st.lists(st.tuples(st.integers(min_value=0, max_value=6), st.integers(min_value=0, max_value=3),
                                     st.sampled_from(["a", "b", None])), min_size=0, max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys_and_values, keys_and_values)
def test_rerunning_an_upsert_changes_nothing(spark, target_rows, batch_rows):
    from landfall.operators.export import one_per_key, upsert_result

    target = spark.createDataFrame([(k, v, "keep") for k, _, v in target_rows], "K int, V string, NOTE string")
    batch = one_per_key(spark.createDataFrame(batch_rows, "K int, T int, V string"), ["K"], "T").drop("T")
    once = upsert_result(target, batch, ["K"])
    twice = upsert_result(once, batch, ["K"])
    assert _rows(twice) == _rows(once)
    assert once.count() == target.count() + batch.join(target.select("K").distinct(), "K", "left_anti").count()
