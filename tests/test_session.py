import os

import pytest

from kinora.session import checkpoint_root, work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, ckpt=None):
        self.master = master
        self.ckpt = ckpt

    def getCheckpointDir(self):
        return self.ckpt

    def setCheckpointDir(self, path):
        self.ckpt = path


class _Session:
    """A stand-in exposing only what the work-folder helpers read from a session."""

    def __init__(self, master, conf=None, ckpt=None):
        self.conf = _Conf(dict(conf or {}))
        self.sparkContext = _Context(master, ckpt)


def test_uses_the_configured_folder(tmp_dir):
    s = _Session("yarn", {"spark.checkpoint.dir": tmp_dir})
    assert checkpoint_root(s) == tmp_dir
    assert s.sparkContext.getCheckpointDir() == tmp_dir
    path = work_dir(s, "job")
    assert path.startswith(tmp_dir + "/job-") and os.path.isdir(path)


def test_local_session_without_setting_gets_its_own_folder():
    s = _Session("local[2]")
    root = checkpoint_root(s)
    assert os.path.isdir(root)
    assert s.sparkContext.getCheckpointDir() == root
    assert checkpoint_root(s) == root


def test_file_uri_becomes_a_plain_path(tmp_dir):
    s = _Session("local[2]", ckpt="file:" + tmp_dir + "/abc")
    assert checkpoint_root(s) == tmp_dir + "/abc"


def test_cluster_session_without_setting_refuses():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_real_session_reads_its_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
