"""Where stateful jobs keep their state."""

import os

import pytest

from cxlens.session import checkpoint_root, state_folder


def test_state_lives_under_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured
    assert state_folder(spark, "streams", "feed") == os.path.join(configured, "streams", "feed")


def test_lineage_checkpoints_go_below_the_configured_folder(spark):
    checkpoint_root(spark)
    context_dir = spark.sparkContext.getCheckpointDir()
    assert context_dir is not None
    assert context_dir.replace("file:", "").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_a_missing_folder_is_an_error():
    class Conf:
        def get(self, key, default):
            return default

    class Session:
        conf = Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
