from types import SimpleNamespace

import pytest

from dayfold.concurrency import map_parallel
from dayfold.session import scratch_tables, session_settings, get_shared_dir
from dayfold.sources.filesystem import list_matching_paths


def make_stub_session(master: str, settings: dict):
    """Return a minimal SparkSession stub for testing checkpoint directory selection."""
    dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=dirs.append,
        getCheckpointDir=lambda: dirs[-1] if dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_scratch_tables_cleans_up_only_its_own_paths(spark):
    paths_before = list_matching_paths(spark, get_shared_dir(spark), "scratch_*")
    with scratch_tables(spark) as materialize:
        materialized_df, metrics = materialize(spark.range(5))
        assert materialized_df.count() == metrics["rows"] == 5
    assert (
        list_matching_paths(spark, get_shared_dir(spark), "scratch_*") == paths_before
    )


def test_map_parallel_completes_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_parallel(spark, lambda x: results.append(1 / x), range(20))
    assert len(results) == 19


def test_session_settings_are_restored_or_unset_on_error(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up", None),
    ) == ("8", None)
