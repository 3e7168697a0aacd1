"""Where checkpoints and intermediate tables go."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from txrisk.session import LARGEST_COMPILED_METHOD, METHOD_LIMIT_SETTING, checkpoint_folder
from txrisk.sources.tables import read_input


class Context:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def session(master, named=None):
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: named), sparkContext=Context(master))


def test_a_named_folder_is_used():
    assert checkpoint_folder(session("spark://host:7077", "hdfs:///shared")) == "hdfs:///shared"


def test_one_machine_gets_a_temporary_folder_once():
    local = session("local[2]")
    folder = checkpoint_folder(local)
    assert os.path.isdir(folder) and checkpoint_folder(local) == folder


def test_a_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_folder(session("spark://host:7077"))


def test_jobs_keep_generated_methods_small_enough_to_be_compiled(spark, sf_small):
    spark.conf.set(METHOD_LIMIT_SETTING, "65535")
    read_input(spark, sf_small, "txn_raw")
    assert int(spark.conf.get(METHOD_LIMIT_SETTING)) == LARGEST_COMPILED_METHOD
