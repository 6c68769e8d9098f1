"""Shared folders come from the session's checkpoint setting."""

from landfall.session import ensure_checkpoint_dir, scratch_database, scratch_path, shared_root


def test_scratch_lives_under_the_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    root = shared_root(spark)
    assert configured.rstrip("/").split(":")[-1] in root
    path = scratch_path(spark, "a b/c")
    assert path.startswith(root) and " " not in path
    assert scratch_path(spark, "x") != scratch_path(spark, "x")
    assert ensure_checkpoint_dir(spark).startswith(root.rsplit("/", 1)[0])


def test_scratch_database_is_fresh(spark):
    a, b = scratch_database(spark, "same"), scratch_database(spark, "same")
    assert a != b and spark.catalog.databaseExists(a) and spark.catalog.databaseExists(b)
