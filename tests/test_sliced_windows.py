"""Check that slicing does not route all rows of a hot key through a single task."""

import pytest
from pyspark.sql import functions as F

from pollhouse.operators import ordered
from tests.support import settings

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.mark.parametrize("broadcast_cuts", [0, ordered.BROADCAST_CUTS])
def test_slice_boundary_join_distributes_hot_key_across_partitions(
    spark, monkeypatch, broadcast_cuts
):
    monkeypatch.setattr(ordered, "BROADCAST_CUTS", broadcast_cuts)
    # The first 4,000 rows have a null key; every other key has ten rows.
    key = F.when(F.col("id") >= 4_000, F.floor(F.col("id") / 10))
    skewed_df = spark.range(0, 4_100, numPartitions=8).withColumn("key", key)
    with settings(spark, LARGE_TABLE_SETTINGS):
        groups = ordered.ordered_groups(skewed_df, ["key"], ["id"], slice_rows=20)
        partition_stats_df = groups.sliced.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("_slice")
        )
        max_partition_rows = max(count for _, count, _ in partition_stats_df.collect())
        actual = (
            groups.with_previous("previous", F.col("id")).rows().orderBy("id").collect()
        )

    assert max_partition_rows < 1_000
    assert actual[0].asDict().keys() == {"id", "key", "previous"}
    group_start_ids = {0, *range(4_000, 4_100, 10)}
    assert [row.previous for row in actual] == [
        None if n in group_start_ids else n - 1 for n in range(4_100)
    ]
