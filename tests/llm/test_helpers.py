import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, lit, unhex

from emberline.llm.blocks import sizes_to_offsets, map_texts, slices, rebatch_by_group
from emberline.llm.components import find_component_roots
from emberline.llm.tiles import split_into_tiles
from emberline.llm.training import labelled_sample
from emberline.llm.words import tokenize_words
from emberline.sources.constants import create_dataframe
from tests.llm.support import (
    documents,
    labels,
    many_partitions,
    find_connected_components,
)
from tests.support import assert_rows


def test_slices_cover_input_without_splitting_oversized_items():
    assert list(slices(np.array([2, 2, 9, 0, 3, 1, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9), max_size=40).map(sorted),
    st.integers(1, 7),
    st.integers(1, 7),
)
def test_rebatching_never_splits_groups(keys, input_batch_size, target_batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(input_batch_size)
    batch_keys = [
        batch["key"].to_pylist()
        for batch, _ in rebatch_by_group(iter(batches), ["key"], target_batch_size)
    ]
    assert sum(batch_keys, []) == keys and all(
        previous[-1] != current[0] for previous, current in pairwise(batch_keys)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aB3 \n.é\u0301—日_\u00a0", max_size=12), min_size=1, max_size=6)
)
def test_tokenize_words_extracts_alphanumeric_runs(texts):
    words = tokenize_words(pa.array(["skipped", *texts])[1:])
    flat_tokens = words.distinct.take(words.codes).to_pylist()
    tokens_per_text = [
        flat_tokens[start:stop]
        for start, stop in pairwise(sizes_to_offsets(words.counts))
    ]
    assert tokens_per_text == [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts
    ]


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(map_texts("text", lambda texts: texts, "string")).first()[0]
        == "a\ufffdb"
    )


@pytest.mark.parametrize("last_links", [0, 150, 10_000])
def test_connected_components_of_long_chains_and_star_graph(spark, last_links):
    random_nodes = random.Random(1).sample(range(-(2**62), 2**62, 2**40), 300)
    edges = [
        *pairwise(range(1, 200)),
        *pairwise(random_nodes),
        *((5000, leaf) for leaf in range(3000, 3900)),
        (9000, 9000),
    ]
    expected_roots = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with many_partitions(spark):
        roots_df = find_component_roots(
            create_dataframe(edges, "node long, parent long"), last_links
        )
    assert_rows(
        roots_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )


def test_skewed_bucket_splits_into_small_tiles_covering_all_pairs(spark):
    bucket_df = (
        spark.range(200)
        .toDF("node")
        .withColumns({"bucket": lit(1), "bucket_size": lit(200)})
    )
    tiles_df = (
        split_into_tiles(bucket_df, 20)
        .groupBy("low_slice", "high_slice")
        .agg(collect_list("node"))
    )
    tiles = [sorted(row[-1]) for row in tiles_df.collect()]
    assert max(map(len, tiles)) < 70
    assert {pair for tile in tiles for pair in combinations(tile, 2)} == set(
        combinations(range(200), 2)
    )


def test_training_sample_is_bounded_and_ignores_row_order(spark):
    rows = [(n, "x" * 10) for n in range(500)]
    labels_df = labels("toxic", [(n, n % 2) for n in range(900)])
    sample_df, reversed_sample_df = (
        labelled_sample(documents(input_rows), labels_df, "toxic", 40)
        for input_rows in (rows, rows[::-1])
    )
    assert sample_df.count() == 40
    assert_rows(sample_df, reversed_sample_df.collect())
    assert (
        labelled_sample(documents(rows), labels_df, "toxic", 40, max_bytes=255).count()
        == 25
    )


def test_training_sample_deduplicates_labelled_ids(spark):
    docs_df = documents(
        [(1, "a"), (1, "b"), (2, None), (3, "unlabelled"), (None, "no id")]
    )
    labels_df = labels("toxic", [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1)])
    assert_rows(labelled_sample(docs_df, labels_df, "toxic"), [(1, "b", 1), (2, "", 0)])
