from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, md5, spark_partition_id

from emberline.plans.concurrency import run_concurrently
from emberline.plans.layout import evaluate_once, spread, checkpoint_in_stable_order
from emberline.plans.lineage import checkpoint, get_checkpoint_dir
from tests.support import get_executed_plan


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", None))


def test_checkpoint_writes_files_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.iterdir())
    checkpointed_df = checkpoint(spark.range(5))
    assert (
        set(checkpoint_dir.iterdir()) - existing_paths and checkpointed_df.count() == 5
    )


def test_expensive_expression_is_not_inlined_into_filters(spark):
    hashed_df = evaluate_once(spark.range(9), digest=md5(col("id").cast("string")))
    assert (
        get_executed_plan(hashed_df.filter("digest > 'a' AND digest < 'c'")).count(
            "md5"
        )
        == 1
    )


def test_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, numPartitions=parallelism + 1)
    assert (
        spread(df) is df
        and spread(df.coalesce(1)).rdd.getNumPartitions() == parallelism
    )


def test_stable_checkpoint_is_independent_of_input_order(spark):
    input_dfs = spark.range(9000).repartition(7), spark.range(8999, -1, -1)
    first, second = (
        checkpoint_in_stable_order(df, ["id"])
        .withColumn("task", spark_partition_id())
        .collect()
        for df in input_dfs
    )
    assert first == second


def test_concurrent_actions_preserve_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        actions = [
            spark.range(3).count,
            lambda: sc.getLocalProperty("spark.jobGroup.id"),
        ]
        assert run_concurrently(spark, actions) == [3, "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
