"""Session helpers."""

from __future__ import annotations

from restock.session import checkpoint_dir


def test_checkpoint_dir_is_registered(spark):
    folder = checkpoint_dir(spark)
    assert folder
    assert spark.sparkContext.getCheckpointDir() is not None
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()
