"""Where jobs may write: the named shared folder, or a local one in local sessions only."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from rxspark.session import checkpoint_root


class Settings(dict):
    set = dict.__setitem__


def session(master: str, **conf) -> SimpleNamespace:
    """Stands in for a session, since tests have no cluster."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=Settings(conf), sparkContext=context)


def test_clusters_need_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session("spark://host:7077"))
    assert checkpoint_root(session("yarn", **{"spark.checkpoint.dir": "hdfs://jobs/checkpoints"})) == "hdfs://jobs/checkpoints"


def test_local_sessions_get_a_folder_once():
    local = session("local[2]")
    first = checkpoint_root(local)
    assert first and checkpoint_root(local) == first
