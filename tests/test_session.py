"""Where jobs write: the shared checkpoint root, or a private one on a local session only."""

from __future__ import annotations

import pytest

from tablekit import session


# A stand-in session with made-up settings, so the rules can be checked without a cluster.
class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, values):
        self.applicationId = f"app-{id(self)}"
        self._values = values
        self.checkpoint = None

    def getConf(self):
        return _Conf(self._values)

    def setCheckpointDir(self, path):
        self.checkpoint = path

    def getCheckpointDir(self):
        return self.checkpoint


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context(values)


def test_the_cluster_setting_is_used_as_it_is():
    fake = _Session({"spark.checkpoint.dir": "hdfs:///shared/ck/", "spark.master": "yarn"})
    assert session.shared_root(fake) == "hdfs:///shared/ck"
    assert session.new_folder(fake, "x").startswith("hdfs:///shared/ck/tablekit/x-")


def test_a_checkpoint_folder_set_on_the_context_counts():
    fake = _Session({"spark.master": "yarn"})
    fake.sparkContext.setCheckpointDir("hdfs:///own/ck/")
    assert session.shared_root(fake) == "hdfs:///own/ck"


def test_a_cluster_without_the_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_root(_Session({"spark.master": "yarn"}))


def test_a_local_session_without_the_setting_gets_a_private_root():
    fake = _Session({"spark.master": "local[2]"})
    root = session.shared_root(fake)
    assert root.startswith("/") and fake.sparkContext.checkpoint == root
    assert session.shared_root(fake) == root
    assert session.new_folder(fake, "a") != session.new_folder(fake, "a")
