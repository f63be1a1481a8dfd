"""The shared working folder: a cluster session must name one; a local session gets a temporary one."""

import pytest

from tagloom.session import shared_dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master

    def getCheckpointDir(self):
        return None


class _Session:
    """Just enough of a session on a cluster master without spark.checkpoint.dir."""

    def __init__(self, master):
        self.sparkContext = _Context(master)
        self.conf = _Conf()


def test_cluster_without_checkpoint_dir_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn"))


def test_local_session_gets_a_folder(spark):
    assert shared_dir(spark)
