import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import queries
from emberline.llm.token_counts import count_tokens
from emberline.llm.token_files import TokenShard, read_token_files, write_token_files
from emberline.llm.tokenizing import TokenizerFile, encode_documents
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    serialize_token_ids,
    reference_token_ids,
    many_partitions,
    generate_text,
)
from tests.support import assert_rows, read_table_rows

BYTES = queries.ID_TOKENIZER
PIECES = queries.COUNT_TOKENIZER
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\r\t.,'!a1é\u00a0\u2003\u0085▁\x1c日🙂",
    "  ",
    " the",
    "'s",
    "'re",
    "Word",
    "<|endoftext|>",
    "<s>",
]


@cache
def load_tokenizer(name):
    return TokenizerFile.read(name).load()


@pytest.mark.parametrize("name", [BYTES, PIECES, WORDS])
@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_pre_token_encoding_matches_full_text_encoding(name, texts):
    batch = pa.record_batch(
        {"id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    ((_, ids, counts),) = encode_documents(iter([batch]), load_tokenizer(name), 7)
    expected = [[*reference_token_ids(name, text), 7] for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def reference_token_counts(name, rows):
    return [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in rows
    ]


def test_token_counts_query_matches_reference_tokenizer(spark, data_dir):
    expected = reference_token_counts(
        PIECES,
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        ],
    )
    assert_rows(
        queries.token_counts(spark, data_dir),
        [(*row, row[-1] > 4096) for row in expected],
    )


@pytest.mark.parametrize(
    ("name", "common_pre_tokens"), [(PIECES, 0), (PIECES, 300), (BYTES, 10**6)]
)
def test_edge_case_token_counts_are_independent_of_join_split(
    spark, name, common_pre_tokens
):
    with many_partitions(spark):
        counts_df = count_tokens(
            documents(make_edge_case_rows()),
            TokenizerFile.read(name),
            common_pre_tokens,
        )
        assert_rows(counts_df, reference_token_counts(name, make_edge_case_rows()))


def test_token_files_query_matches_reference_tokenizer(spark, data_dir):
    rows = sorted(
        (row["doc_id"], [*reference_token_ids(BYTES, row["text"]), 0])
        for row in read_table_rows(data_dir, "documents")
    )
    start_offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for (doc_id, ids), start in zip(rows, start_offsets)
    ]
    with many_partitions(spark):
        assert_rows(queries.token_files(spark, data_dir), expected)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_through_token_files(spark, tmp_path, end_id):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "with space")
    manifest_df = write_token_files(
        documents(rows),
        TokenizerFile.read(BYTES),
        output_dir,
        end_id,
        16,
        shard_tokens=1000,
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, serialize_token_ids([*reference_token_ids(BYTES, text), end_id]))
        for doc_id, text in rows
    ]
    assert manifest_df.count() > 1
    assert_rows([(row.doc_id, bytes(row.ids)) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_shard_supports_zero_copy_random_access(spark, tmp_path):
    text = generate_text(1, 600_000)
    manifest_entry = write_token_files(
        documents([(1, text)]), TokenizerFile.read(BYTES), str(tmp_path), 0, 100
    ).first()
    ids = [*reference_token_ids(BYTES, text), 0]
    allocated_before = pa.total_allocated_bytes()
    shard = TokenShard(tmp_path.as_uri(), manifest_entry.shard)
    for index in (len(shard) - 1, 0, 10_500):
        sequence, mask = shard[index]
        assert sequence.shape == (100,) and sequence.dtype == np.uint16
        assert (
            sequence[mask.to_pylist()].tolist() == ids[100 * index : 100 * index + 100]
        )
    assert (
        len(shard) == manifest_entry.sequences
        and pa.total_allocated_bytes() - allocated_before < 1000
    )
    stream = pa.ipc.open_stream(tmp_path / f"{manifest_entry.shard}.tokens.arrows")
    assert (
        stream.schema.types == [pa.list_(pa.uint16(), 100), pa.list_(pa.bool_(), 100)]
        and len(list(stream)) == 2
    )


def test_ignores_failed_task_files_and_does_not_overwrite_completed_output(
    spark, tmp_path
):
    # Simulate the partial file a task leaves behind when its executor is lost.
    (tmp_path / "shard-00000000-000000-lost.tokens.arrows").write_bytes(b"cut off")
    write_token_files(
        documents([(1, "a")]), TokenizerFile.read(BYTES), str(tmp_path), 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents([(2, "b")]), TokenizerFile.read(BYTES), str(tmp_path), 0
        )
    assert_rows(read_token_files(spark, str(tmp_path)).drop("ids"), [(1, 0, 2)])


def test_empty_table(spark, tmp_path):
    assert count_tokens(documents([]), TokenizerFile.read(PIECES)).isEmpty()
    assert write_token_files(
        documents([]), TokenizerFile.read(BYTES), str(tmp_path), 0
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
