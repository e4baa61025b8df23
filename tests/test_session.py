"""Where jobs write their tables."""

from types import SimpleNamespace

import pytest

from rentalmart.session import shared_root


def _session(master, **settings):
    """Stands in for a session on a cluster, which the tests don't have."""
    conf = {name.replace("_", "."): value for name, value in settings.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: conf.get(name, default)),
                           sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))


def test_shared_folder():
    local, remote = {"spark_sql_warehouse_dir": "file:/w/"}, {"spark_sql_warehouse_dir": "hdfs://n/w"}
    assert shared_root(_session("spark://m:7077", spark_checkpoint_dir="file:/shared/", **local)) == "file:/shared"
    assert shared_root(_session("spark://m:7077", **remote)) == "hdfs://n/w"
    assert shared_root(_session("local[4]", **local)) == "file:/w"
    with pytest.raises(ValueError):
        shared_root(_session("spark://m:7077", **local))
