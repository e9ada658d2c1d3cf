"""Tests that intermediate results are materialized with a capped partition size."""

import pytest

from paytally import task_sizes
from paytally.scratch import materialize, write_and_read

PARTITION_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@pytest.mark.parametrize("own, cap", [("1g", 50_000), ("50KB", 16 << 20)])
def test_partition_size_is_minimum_of_cap_and_session_config(
    spark, tmp_path, configure, monkeypatch, own, cap
):
    monkeypatch.setattr(task_sizes, "BYTES_PER_TASK", cap)
    configure("parquet.block.size", "10000")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    for config_key in PARTITION_SIZE_CONFIG_KEYS:
        configure(config_key, own)
    keys_df = spark.range(50_000, numPartitions=1).selectExpr("xxhash64(id) AS key")
    scanned_df = write_and_read(keys_df, str(tmp_path / "keys"))
    distinct_df = scanned_df.selectExpr(
        "key", "spark_partition_id() AS scan"
    ).distinct()
    staged_df = materialize(
        distinct_df.selectExpr("*", "spark_partition_id() AS merge")
    )
    row_count, *task_counts = staged_df.selectExpr(
        "count(*)", "count(DISTINCT scan)", "count(DISTINCT merge)"
    ).first()
    assert row_count == 50_000 and min(task_counts) > 4
    assert [
        spark.conf.get(config_key) for config_key in PARTITION_SIZE_CONFIG_KEYS
    ] == [own, own]
