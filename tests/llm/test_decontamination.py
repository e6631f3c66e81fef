import pytest

from emberline.llm import queries, sql
from emberline.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_contamination,
)
from emberline.sources.constants import create_dataframe
from tests.llm.support import (
    assert_rows_preserved,
    make_edge_case_rows,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows


def items(rows):
    return with_clashing_columns(
        create_dataframe(rows, "item_id long, text string"), ["size", "before", "batch"]
    )


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_query_matches_exact_all_pairs_containment(spark, data_dir):
    matches_df = queries.contamination(spark, data_dir)
    assert not matches_df.isEmpty()
    assert_matches_sql(matches_df, sql.CONTAMINATION, data_dir)


@pytest.mark.parametrize(
    "search",
    [ContainmentSearch(), ContainmentSearch(batch_bytes=40_000)],
    ids=["one", "batches"],
)
def test_detects_items_of_every_size_at_containment_threshold(spark, search):
    sizes = range(5, 300, 5)
    filler = generate_text(1, 3000)
    rows = [
        (
            size * sign,
            f"{filler} {make_numbered_words(f'i{size}w', 0, size * 4 // 5 + 4 - (sign < 0))} {filler}",
        )
        for size in sizes
        for sign in (1, -1)
    ]
    benchmark_df = items(
        (size, make_numbered_words(f"i{size}w", 0, size + 4)) for size in sizes
    )
    expected = [(size, size, size * 4 // 5, size, 0.8) for size in sizes]
    assert_rows(find_contamination(documents(rows), benchmark_df, search), expected)


def test_detects_item_when_reformatted_split_or_at_end_of_document(spark):
    item = make_numbered_words("w", 0, 44)
    filler = generate_text(2, 200_000)
    rows = [
        (1, item.upper().replace(" ", ",\n— ")),
        (
            2,
            f"{make_numbered_words('w', 22, 44)} {filler} {make_numbered_words('w', 0, 22)}",
        ),
        (3, f"{filler} {item}"),
        (4, " ".join(reversed(item.split()))),
    ]
    matches_df = find_contamination(documents(rows), items([(9, item)]))
    assert_rows(
        matches_df.select("doc_id", "containment"), [(1, 1.0), (2, 0.9), (3, 1.0)]
    )


def test_shared_item_prefix_causes_no_false_positives(spark):
    prefix = "which of the following statements is true of"
    benchmark_df = items(
        (n, f"{prefix} {make_numbered_words(f'q{n}w', 0, 9)}") for n in range(1500)
    )
    rows = [
        *((n, f"{prefix} {generate_text(n, 20)}") for n in range(500)),
        (-1, f"{prefix} {make_numbered_words('q7w', 0, 9)}"),
    ]
    assert_rows(
        find_contamination(documents(rows), benchmark_df).select("doc_id", "item_id"),
        [(-1, 7)],
    )


def test_edge_case_documents_and_items(spark):
    docs_df = documents(make_edge_case_rows())
    benchmark_df = items(
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            *[(4, "Said twice.")] * 2,
            (None, "without id"),
            (5, "sam"),
        ]
    )
    assert_rows(
        find_contamination(docs_df, benchmark_df),
        [(60, 4, 1, 1, 1.0)] * 2 + [(None, None, 1, 1, 1.0)],
    )
    expected = [
        row
        for row in make_edge_case_rows()
        if row[1] not in ("said twice", "without id")
    ]
    assert_rows_preserved(drop_contaminated(docs_df, benchmark_df), docs_df, expected)


def test_empty_tables(spark):
    assert find_contamination(documents([]), items([(1, "a b c d e")])).isEmpty()
    assert drop_contaminated(documents([(1, "a b c d e")]), items([])).count() == 1
