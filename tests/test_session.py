"""Shared folders come from the session's checkpoint setting."""

from __future__ import annotations

from donorlens.session import checkpoint_root, fresh_folder


def test_checkpoint_root_is_the_sessions(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()


def test_fresh_folders_are_new_and_under_the_checkpoint_root(spark):
    a = fresh_folder(spark, "report")
    b = fresh_folder(spark, "report")
    root = spark.sparkContext.getCheckpointDir().rstrip("/")
    assert a != b
    assert a.startswith(root + "/report-") and b.startswith(root + "/report-")
