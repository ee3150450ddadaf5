"""Where jobs keep tables: the checkpoint folder when named, else the warehouse."""

from __future__ import annotations

import pytest

from tabfit.session import RECOMMENDED_CONF, checkpoint_root, table_root


def test_tables_follow_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root and not root.endswith("/")
    assert table_root(spark) == root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def getCheckpointDir(self):
        return None


class _Session:
    """A stand-in exposing only what the folder lookup reads."""

    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_without_a_checkpoint_folder():
    bare = _Session({"spark.sql.warehouse.dir": "file:/data/warehouse/"})
    with pytest.raises(RuntimeError):
        checkpoint_root(bare)
    assert table_root(bare) == "file:/data/warehouse"
    named = _Session({"spark.checkpoint.dir": "hdfs://cluster/checkpoints/", "spark.sql.warehouse.dir": "x"})
    assert checkpoint_root(named) == table_root(named) == "hdfs://cluster/checkpoints"


def test_recommended_settings_enable_adaptive_execution():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
