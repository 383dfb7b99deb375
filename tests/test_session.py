"""Work folders come from the session's shared checkpoint folder."""

from __future__ import annotations

from skytally.session import checkpoint_root, work_dir


def test_checkpoint_root_is_the_configured_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")


def test_each_work_dir_is_new_and_under_the_root(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark) + "/job-")
