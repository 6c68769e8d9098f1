"""The command line lists the ready-made jobs and runs one over a table folder."""

import os

from landfall.__main__ import available_jobs, main
from landfall.session import scratch_path


def test_lists_jobs():
    jobs = available_jobs()
    assert {"current_view_update", "ingest_delta", "export_table", "schema_drift"} <= set(jobs)


def test_runs_a_job_to_parquet(spark, small_dir):
    out = scratch_path(spark, "cli_out")
    main(["current_view_update", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["member_id", "update_time"]
    assert written.count() > 0
    assert os.path.isdir(out.replace("file:", ""))
