import threading
from pathlib import Path
from unittest import mock

import pytest

from morrowatt import session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert session.materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert session.new_scratch_path(spark, "work").startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(mock_spark)


def test_runtime_settings_preserve_session_overrides(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.openCostInBytes", "8m")
    assert (
        session.apply_runtime_settings(isolated_spark).conf.get(
            "spark.sql.files.openCostInBytes"
        )
        == "8m"
    )
    assert (
        isolated_spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, [spark.range(5).count, spark.range(2).count]
    ) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, [spark.range(5).count, lambda: 1 / 0])


def test_runtime_settings_limit_partition_size(spark):
    isolated_spark = session.apply_runtime_settings(spark.newSession())
    for conf_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        assert isolated_spark.conf.get(conf_key) == "16m"


def test_shuffle_partitions_scale_with_largest_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", 10)
    isolated_spark = spark.newSession()
    for name, size, expected_partitions in (
        ("small", 30, 8),
        ("large", 500, 50),
        ("medium", 200, 50),
    ):
        (tmp_path / name).write_bytes(bytes(size))
        session.scale_shuffle_partitions(isolated_spark, str(tmp_path / name))
        assert session.shuffle_width(isolated_spark) == expected_partitions
    session.scale_shuffle_partitions(isolated_spark, str(tmp_path / "missing"))
    assert session.shuffle_width(isolated_spark) == 50


def test_concurrent_scaling_for_small_table_does_not_reduce_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    isolated_spark = spark.newSession()
    original_shuffle_width = session.shuffle_width
    small_read_done = threading.Event()
    large_scaling_done = threading.Event()

    def delayed_shuffle_width(spark_session):
        num_partitions = original_shuffle_width(spark_session)
        if not small_read_done.is_set():
            small_read_done.set()
            large_scaling_done.wait(2)
        return num_partitions

    def scale_for_large_table():
        small_read_done.wait(30)
        session.scale_shuffle_partitions(isolated_spark, str(tmp_path / "large"))
        large_scaling_done.set()

    for name, size in (("small", 200), ("large", 500)):
        (tmp_path / name).write_bytes(bytes(size))
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", 10)
    monkeypatch.setattr(session, "shuffle_width", delayed_shuffle_width)
    session.run_concurrently(
        isolated_spark,
        [
            lambda: session.scale_shuffle_partitions(
                isolated_spark, str(tmp_path / "small")
            ),
            scale_for_large_table,
        ],
    )
    assert original_shuffle_width(isolated_spark) == 50
