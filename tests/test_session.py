from types import SimpleNamespace

import pytest

from marketops.session import checkpoint_root


def session(master, settings):
    """A stand-in for a session with these settings, since the tests have no cluster to connect to."""
    chosen = []
    context = SimpleNamespace(master=master, setCheckpointDir=chosen.append,
                              getCheckpointDir=lambda: chosen[-1] if chosen else None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))


def test_cluster_needs_a_shared_checkpoint_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session("spark://host:7077", {"spark.sql.warehouse.dir": "/warehouse"}))
    assert checkpoint_root(session("spark://host:7077", {"spark.checkpoint.dir": "hdfs:///shared/"})) == "hdfs:///shared"


def test_local_session_falls_back_to_the_warehouse():
    assert checkpoint_root(session("local[2]", {"spark.sql.warehouse.dir": "/warehouse"})) == "/warehouse/_checkpoints"
