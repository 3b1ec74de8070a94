from types import SimpleNamespace

import pytest

from tests.support import settings
from wardlens import storage


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {storage.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            df = storage.materialize(spark.range(10))
            assert storage.get_shared_dir(spark) == storage.get_shared_dir(spark)
    assert df.count() == 10
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cache_dir_is_stable_and_under_application_checkpoint_dir(spark, small_dir):
    cache_dir = storage.get_cache_dir(spark, small_dir, "model")
    assert cache_dir == storage.get_cache_dir(spark, small_dir, "model")
    assert cache_dir.startswith(spark.sparkContext.getCheckpointDir() + "/")


def test_local_session_falls_back_to_warehouse_dir(monkeypatch):
    monkeypatch.delenv(storage.LOCAL_CHECKPOINT_DIR_ENV_VAR, raising=False)
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/house"}
    )
    assert storage.get_shared_dir(session) == "file:/house/checkpoints"


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
