"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from orbweave.session import new_work_dir, shared_root


def test_work_dirs_live_under_the_checkpoint_root_and_are_fresh(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == root.rstrip("/")
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/orbweave/x-")
