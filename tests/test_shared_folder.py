"""The shared output folder: taken from the session, never machine-local on a cluster."""

from __future__ import annotations

import pytest
from pyspark import SparkConf

from equitas.sources import sinks


class _Context:
    def __init__(self, master: str, configured: str | None = None):
        self.master = master
        self._conf = SparkConf(loadDefaults=False)
        if configured:
            self._conf.set("spark.checkpoint.dir", configured)
        self._dir = None

    def getCheckpointDir(self):
        return self._dir

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self._dir = path


class _Conf:
    def __init__(self):
        self.values = {}

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Session:
    def __init__(self, context):
        self.sparkContext = context
        self.conf = _Conf()


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        sinks.output_root(_Session(_Context("spark://cluster:7077")))


def test_cluster_session_uses_the_configured_shared_folder():
    session = _Session(_Context("yarn", configured="hdfs:///shared/checkpoints"))
    assert sinks.output_root(session) == "hdfs:///shared/checkpoints/equitas-tables"


def test_explicit_output_folder_wins():
    session = _Session(_Context("yarn", configured="hdfs:///shared/checkpoints"))
    session.conf.set("spark.equitas.output.dir", "hdfs:///tables")
    assert sinks.output_root(session) == "hdfs:///tables"
