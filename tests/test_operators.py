import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, ntile, row_number, spark_partition_id, when
from pyspark.sql.types import StructType

from emberline.operators import aggregates, joins, ranking, rows
from tests.support import assert_rows, get_executed_plan


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs shuffle like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def make_skewed_df(spark, num_rows):
    """Build a skewed DataFrame where ``value`` is 1 in half of the rows and null in a seventh of the rest."""
    value = when(col("id") % 2 == 0, 1).when(col("id") % 7 != 0, col("id") * 37 % 11)
    return spark.range(num_rows).withColumn("value", value).repartition(5)


@pytest.mark.usefixtures("many_partitions")
class TestDistributedRanks:
    def test_row_index_and_running_total_match_global_window(self, spark):
        df = make_skewed_df(spark, 1000)
        order_by = [desc("value"), "id"]
        window = Window.orderBy(*order_by)
        indexed_df = ranking.with_row_index(df, order_by)
        assert_rows(
            indexed_df,
            df.withColumn("position", row_number().over(window) - 1).collect(),
        )
        assert (
            max(Counter(indexed_df.select(spark_partition_id()).collect()).values())
            < 250
        )
        totals = ranking.with_exclusive_running_total(df, order_by, "id", "before")
        assert_rows(
            totals,
            df.withColumn("before", F.sum("id").over(window) - col("id")).collect(),
        )

    @pytest.mark.parametrize(
        ("commonest_first", "expected"), [(False, "abc"), (True, "cab")]
    )
    def test_index_distinct_values(self, spark, commonest_first, expected):
        letters = spark.createDataFrame([(letter,) for letter in "cbac"], ["letter"])
        assert_rows(
            ranking.index_distinct_values(letters, "letter", "code", commonest_first),
            zip(expected, range(3)),
        )

    @pytest.mark.parametrize("size", [0, 1, 3, 4, 103])
    def test_global_ntiles_match_builtin_ntile(self, spark, size):
        df = make_skewed_df(spark, size)
        sort_keys = {"up": col("value"), "down": -col("id") / 2}
        expected = df.withColumns(
            {
                name: ntile(4).over(Window.orderBy(sort_key, "id"))
                for name, sort_key in sort_keys.items()
            }
        )
        assert_rows(ranking.global_ntiles(df, "id", sort_keys), expected.collect())

    @pytest.mark.parametrize("size", [1, 2, 100, 101])
    def test_exact_medians(self, spark, size):
        df = make_skewed_df(spark, size)
        expected = [(name, float(df.toPandas()[name].median())) for name in df.columns]
        assert_rows(
            aggregates.exact_medians(df, {name: name for name in df.columns}), expected
        )


@pytest.mark.usefixtures("many_partitions")
class TestJoins:
    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_salting_preserves_result_and_distributes_hot_key(self, spark, how):
        left = make_skewed_df(spark, 2000)
        right = spark.createDataFrame(
            [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")],
            "key bigint, name string",
        )
        joined_df = joins.salted_join(
            left, right, "value", "key", how, rows_per_slice=20
        )
        assert_rows(joined_df, left.join(right, left.value == right.key, how).collect())
        rows_per_partition = Counter(
            row.task
            for row in joined_df.withColumn("task", spark_partition_id()).collect()
            if row.value == 1
        )
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 3

    @pytest.mark.parametrize("how", ["inner", "left"])
    @pytest.mark.parametrize("right_spread_by", ["number", "key"])
    def test_salting_both_sides_preserves_result_with_empty_salt_buckets(
        self, spark, how, right_spread_by
    ):
        left = make_skewed_df(spark, 60)
        right = (
            make_skewed_df(spark, 300)
            .toDF("number", "key")
            .where("key IS NULL OR key < 9")
        )
        joined_df = joins.salted_join(
            left,
            right,
            "value",
            "key",
            how,
            ["id"],
            [right_spread_by],
            rows_per_slice=7,
        )
        assert_rows(joined_df, left.join(right, left.value == right.key, how).collect())

    def test_left_join_distributes_right_side_hot_key(self, spark):
        left = spark.range(3).toDF("key")
        right = make_skewed_df(spark, 2000)
        joined_df = joins.salted_join(
            left,
            right,
            "key",
            "value",
            "left",
            right_spread_by=["id"],
            rows_per_slice=20,
        )
        rows_per_partition = Counter(joined_df.select(spark_partition_id()).collect())
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 3

    @pytest.mark.parametrize("max_broadcast_rows", [1, 2])
    def test_lookup_fills_in_defaults(self, spark, max_broadcast_rows):
        lookup_df = spark.createDataFrame(
            [(0, "zero"), (1, None)], "id bigint, name string"
        )
        joined_df = joins.join_lookup(
            spark.range(3),
            lookup_df,
            "id",
            {"name": "?"},
            max_broadcast_rows=max_broadcast_rows,
        )
        assert_rows(joined_df, [(0, "zero"), (1, "?"), (2, "?")])

    @pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
    def test_broadcasts_only_within_row_limit(self, spark, size, is_broadcast):
        joined_df = spark.range(100).join(
            joins.broadcast_if_small(spark.range(size), max_rows=10), "id"
        )
        assert (
            "BroadcastHashJoin" in get_executed_plan(joined_df)
        ) == is_broadcast and joined_df.count() == size

    @pytest.mark.parametrize(
        "shape", ["{}", "binary({})", "array(struct({}), NULL)", "map('key', {})"]
    )
    def test_wide_rows_are_broadcastable_only_within_byte_limit(self, spark, shape):
        wide_df = spark.range(5).selectExpr(
            f"if(id > 0, {shape}, NULL) AS value".format("repeat('x', 1000)")
        )
        assert joins.is_broadcastable(
            wide_df, max_bytes=5000
        ) and not joins.is_broadcastable(wide_df, max_bytes=4000)

    def test_join_scalar_adds_no_join_to_plan(self, spark):
        with_totals = joins.join_scalar(
            spark.range(2),
            spark.range(5).agg(F.max("id").alias("top"), F.count("*").alias("n")),
        )
        assert "Join" not in get_executed_plan(with_totals)
        assert_rows(with_totals, [(0, 4, 5), (1, 4, 5)])


def test_dedup_applies_partial_group_limit_before_shuffle(spark):
    latest_df = rows.dedup_by_key(make_skewed_df(spark, 100), ["value"], [desc("id")])
    assert "row_number(), 1, Partial" in get_executed_plan(latest_df)
    assert_rows(
        latest_df,
        make_skewed_df(spark, 100)
        .groupBy("value")
        .max("id")
        .select("max(id)", "value")
        .collect(),
    )


def test_sampling_is_independent_of_partitioning_and_respects_cap(spark):
    sample = rows.sample_rows(spark.range(10_000), ["id"], 0.1).collect()
    assert 900 < len(sample) < 1100
    assert_rows(
        rows.sample_rows(spark.range(10_000).repartition(3), ["id"], 0.1), sample
    )
    capped = rows.sample_rows(spark.range(10_000), ["id"], 0.1, cap=50).collect()
    assert len(capped) == 50 and set(capped) < set(sample)
    assert set(
        rows.sample_rows(spark.range(10_000), ["id"], 0.1, seed=1).collect()
    ) != set(sample)


def test_type_coercion_and_schema_conformance(spark):
    raw_df = spark.createDataFrame(
        [("-2.9", "NaN", "yes", ["a"]), ("x", "0.5", None, None)],
        ["n", "share", "flag", "tags"],
    )
    coerced_df = rows.coerce_defaults(
        raw_df.drop("tags"), {"n": 7, "share": 0.0, "flag": False, "absent": -1}
    )
    assert_rows(coerced_df, [(-2, 0.0, True, -1), (7, 0.5, False, -1)])
    schema = StructType.fromDDL("tags string, absent int, flag boolean")
    assert_rows(
        raw_df.select(rows.conformed_columns(raw_df, schema)),
        [('["a"]', None, True), ("[]", None, None)],
    )


def test_aggregates_handle_constant_columns_and_nulls(spark):
    df = spark.createDataFrame(
        [(1.0, 3.0, None), (2.0, 3.0, "a"), (None, 3.0, None)],
        "x double, constant double, s string",
    )
    agg_exprs = [
        aggregates.correlation("x", "constant"),
        aggregates.correlation("x", "x"),
        aggregates.count_distinct_with_null("s"),
    ]
    assert_rows(df.agg(*agg_exprs), [(None, 1.0, 2)])
    assert_rows(aggregates.histogram(df, "constant", 5), [(0, 3.0, 3.0, 3)])


def test_histogram_matches_numpy(spark):
    values = np.random.default_rng(0).normal(size=500)
    counts, edges = np.histogram(values, 20)
    expected = [
        (i, edges[i], edges[i + 1], int(count))
        for i, count in enumerate(counts)
        if count
    ]
    assert_rows(
        aggregates.histogram(spark.createDataFrame(values, ["x"]), "x", 20), expected
    )
