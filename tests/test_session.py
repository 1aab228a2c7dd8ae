"""Session helpers: sizing for large runs and the shared folders jobs use."""

from __future__ import annotations

from cinelake.session import checkpoint_dir, run_folder, scale_conf, warehouse_dir


def test_scale_conf_sizes_partitions_from_input():
    big = scale_conf(100 * 2**40)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert int(scale_conf(1 << 20)["spark.sql.shuffle.partitions"]) == 200
    assert big["spark.sql.files.maxPartitionBytes"] == big["spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    assert "RocksDB" in big["spark.sql.streaming.stateStore.providerClass"]


def test_folders_come_from_the_session(spark):
    assert checkpoint_dir(spark)
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(warehouse_dir(spark))
