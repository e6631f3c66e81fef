import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import queries
from emberline.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from emberline.llm.packing_plan import plan_sequences
from emberline.llm.tokenizing import TokenizerFile
from emberline.sources.constants import create_dataframe
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    serialize_token_ids,
    reference_token_ids,
    many_partitions,
    with_clashing_columns,
)
from tests.support import assert_rows, read_table_rows


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(queries.ID_TOKENIZER, text), 2]
        stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, chunk_index, start, stop - start, serialize_token_ids(
                ids[start:stop]
            )


def assert_contiguous(layout: pd.DataFrame, capacity: int) -> None:
    layout = layout.sort_values(["sequence_id", "offset"])
    end_offsets = layout.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == layout.offset + layout["length"]
    ).all() and end_offsets.max() <= capacity


def get_packed_sequences(chunk_counts, capacity):
    plan = plan_sequences(chunk_counts, capacity)
    return sorted(
        sorted(chunks.elements())
        for chunks, num_sequences in plan
        for _ in range(num_sequences)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_once_within_capacity(chunk_counts):
    assigned_counts = Counter()
    for chunks, num_sequences in plan_sequences(chunk_counts, 30):
        assert num_sequences > 0 and sum(chunks.elements()) <= 30
        assigned_counts.update(
            {length: count * num_sequences for length, count in chunks.items()}
        )
    assert assigned_counts == chunk_counts


def test_plan_prefers_exact_fills_of_up_to_three_chunks_over_best_fit():
    lengths = [90, 10, 70, 16, 14, 60, 21, 12, 7, 29, 38]
    assert get_packed_sequences(Counter(lengths), 100) == [
        [7, 12, 21, 60],
        [10, 90],
        [14, 16, 70],
        [29, 38],
    ]


def test_combination_requires_enough_remaining_chunks():
    assert get_packed_sequences({6: 2, 2: 3}, 10) == [[2, 2, 6], [2, 6]]


def test_exact_fills_outperform_plain_best_fit():
    assert get_packed_sequences({4: 2, 3: 4}, 10) == [[3, 3, 4], [3, 3, 4]]


def test_plan_size_stays_bounded_for_large_corpus():
    lengths = np.random.default_rng(0).lognormal(6, 1, 200_000).astype(int) % 1024 + 1
    chunk_counts = {
        length: count * 10**6 for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_sequences(chunk_counts, 1024)
    assert (
        len(plan) < 3000
        and sum(pattern.sequences for pattern in plan)
        < 1.001 * lengths.sum() * 10**6 / 1024
    )


def test_query_packs_all_chunks_with_little_padding(spark, data_dir):
    layout = queries.packed_pieces(spark, data_dir).toPandas()
    chunks = reference_chunks(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        ],
        1024,
    )
    assert_rows(
        layout.iloc[:, :5].values.tolist(),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert_contiguous(layout, 1024)
    assert (
        layout.sequence_id.nunique()
        <= 1.01 * math.ceil(layout["length"].sum() / 1024) + 2
    )


def test_assembled_sequences_preserve_edge_case_rows(spark):
    chunks_df = tokenize_and_chunk(
        documents(make_edge_case_rows()),
        TokenizerFile.read(queries.ID_TOKENIZER),
        64,
        2,
    )
    with many_partitions(spark):
        packed_df = pack_chunks(
            with_clashing_columns(
                chunks_df, ["rank", "row", "first", "offset", "_slice"]
            ),
            64,
        )
        packed_rows = packed_df.collect()
        sequences = dict(
            assemble_sequences(packed_df).select("sequence_id", "ids").collect()
        )
    actual = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_rows
    ]
    assert_rows(actual, reference_chunks(make_edge_case_rows(), 64))
    assert_contiguous(pd.DataFrame(packed_rows, columns=packed_df.columns), 64)
    assert sorted(sequences) == list(range(len(sequences)))


@pytest.mark.parametrize("length", [None, 0, 65])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 64"):
        pack_chunks(
            create_dataframe([(1, 0, length)], "doc_id long, piece int, length long"),
            64,
        )


def test_empty_table(spark):
    assert queries.packing_layout(documents([])).isEmpty()
