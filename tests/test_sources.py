import csv
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from emberline.sources import blobs, exports, files, sinks
from emberline.sources.csv_records import read_multiline_records
from emberline.sources.lake import Dataset, get_partition_folder
from tests.odd_rows import DST_GAP_TIMESTAMP, MAY_TIMESTAMP
from tests.support import assert_rows, get_executed_plan


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("quoted", "expected"),
    [
        (False, [('"a', "c"), ("", None), ("x", "z")]),
        (True, [("a|b", None), (None, None), ("x", "z")]),
    ],
)
def test_split_fields_handles_variable_field_counts(spark, quoted, expected):
    lines_df = spark.createDataFrame(
        [(line,) for line in ("h|h", '"a|b"|c', "", "h|h", "x||z|extra")], "line string"
    )
    assert_rows(
        files.split_fields(
            lines_df, "|", {"first": 0, "third": 2}, quoted, header="h|h"
        ).drop("line"),
        expected,
    )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"{i}\n" for i in range(300)))
    (tmp_path / "b.txt").write_text("".join(f"{i}\n" for i in range(300, 2000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        numbered_df = files.scan_numbered_text(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(numbered_df, [(i, str(i)) for i in range(2000)])


def test_scan_csv_supports_custom_encoding(spark, tmp_path):
    (tmp_path / "in.csv").write_text("name,n\nNîmes,5\n", "ISO-8859-1")
    scan_result = exports.scan_csv(
        spark, str(tmp_path), "name string, n int", encoding="ISO-8859-1"
    )
    assert_rows(scan_result.rows, [("Nîmes", 5, None)])


def test_unicode_noncharacter_does_not_corrupt_next_record(spark, tmp_path):
    (tmp_path / "in.csv").write_text("text,n\na\uffffb,1\nc,2\n")
    scan_result = exports.scan_csv(spark, str(tmp_path), "text string, n int")
    assert_rows(scan_result.rows, [("a\uffffb", 1, None), ("c", 2, None)])


def test_single_line_csv_stays_splittable_when_read_with_multiline_csv(spark, tmp_path):
    (tmp_path / "flat.csv").write_text(
        "n,text\n" + "".join(f'{i},"a, ""b"""\n' for i in range(1000))
    )
    (tmp_path / "tall.csv").write_text("text,n\n" + '"two\nlines",-1\n' * 1000)
    expected = [(i, 'a, "b"') for i in range(1000)] + [(-1, "two\nlines")] * 1000
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        explicit_schema_df = exports.scan_csv(
            spark, str(tmp_path), "n int, text string"
        ).rows
        for df in (explicit_schema_df, exports.scan_csv_inferred(spark, str(tmp_path))):
            assert_rows(df.select("n", "text"), expected)
            assert (
                df.filter("n >= 0")
                .selectExpr("spark_partition_id()")
                .distinct()
                .count()
                > 10
            )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_multiline_records_are_reassembled_across_splits(
    spark, tmp_path, tiny_splits, line_end
):
    rng = random.Random(1)
    tokens = ["a", "1", ",", '"', "\n", "\n", "\r\n", "\r", " ", "\ufffe", "\uffff"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 15))) for _ in range(120)]
    rows = list(enumerate([*texts, "7,looks like a record\nn,text\n" * 40, "last"]))
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([("n", "text"), *rows])
    assert_rows(
        exports.scan_csv(spark, str(tmp_path), "n int, text string").rows,
        [(*row, None) for row in rows],
    )
    strings_df = exports.scan_csv_inferred(spark, str(tmp_path), infer_types=False)
    assert_rows(strings_df, [(str(i), text) for i, text in rows])
    assert "FileScan csv" not in get_executed_plan(strings_df)


def test_record_boundaries_match_sequential_reader_with_unescaped_quotes(
    spark, tmp_path, tiny_splits
):
    def parse_csv(text):
        return [row for row in csv.reader(io.StringIO(text, newline="")) if row]

    # Random CSV input. The suffix ensures that each file ends outside a quoted field.
    contents = [
        "".join(random.Random(seed).choices('aa,,""\n\n\r', k=2000)) + '\nend"\n'
        for seed in range(3)
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    actual = [
        parse_csv(record.line)
        for record in read_multiline_records(spark, [str(tmp_path)]).collect()
    ]
    assert sorted(actual) == sorted(
        [row] for content in contents for row in parse_csv(content)
    )


def test_corrupt_records_keep_raw_text_and_unclosed_quote_does_not_consume_next_record(
    spark, tmp_path
):
    # Deliberately malformed: a non-numeric value in an int column and an unclosed quote.
    (tmp_path / "in.csv").write_text(
        'text,n\n"two\nlines","many"\n"cut off,1\nsound,2\n'
    )
    expected = [
        ("two\nlines", None, '"two\nlines","many"'),
        ("cut off,1", None, '"cut off,1'),
        ("sound", 2, None),
    ]
    assert_rows(
        exports.scan_csv(spark, str(tmp_path), "text string, n int").rows, expected
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = list(
        enumerate(
            [
                " padded ",
                'a "b", c',
                "back\\",
                '\\"',
                "two\nlines",
                "two\r\nlines",
                "#hash",
                '\0"',
                '"',
                '""',
                "é🙂",
                None,
            ]
        )
    )
    sinks.write_csv(
        spark.createDataFrame(rows, "id int, text string"), str(tmp_path / "out")
    )
    assert_rows(exports.scan_csv_inferred(spark, str(tmp_path / "out")), rows)
    scan_result = exports.scan_csv(spark, str(tmp_path / "out"), "id int, text string")
    assert_rows(scan_result.rows, [(*row, None) for row in rows])


def test_parquet_file_count_can_be_set(spark, tmp_path):
    assert (
        sinks.write_parquet(spark.range(100), str(tmp_path / "out"), files=3).count()
        == 100
    )
    assert len(list((tmp_path / "out").glob("*.parquet"))) == 3


def test_binary_files_round_trip_in_nested_directories(spark, tmp_path):
    root = tmp_path / "with space"
    binary_files = [
        ("top.gz", b"\0"),
        ("a=1/b/c/é 50%.img", b"abc"),
        ("a=1/empty", b""),
    ]
    blobs.write_files(
        spark.createDataFrame(binary_files, "path string, body binary"),
        "path",
        "body",
        str(root),
    )
    (root / "no files").mkdir()
    (root / "_SUCCESS").write_text("bookkeeping")
    catalog_df = blobs.scan_file_catalog(spark, str(root), with_content=True)
    assert_rows(
        catalog_df,
        [
            (path, path.rpartition("/")[2], len(content), content)
            for path, content in binary_files
        ],
    )
    with pytest.raises(PythonException, match="leads out"):
        blobs.write_files(
            spark.createDataFrame([("a/../../x", b"x")], ["path", "body"]),
            "path",
            "body",
            str(root),
        )


def test_append_partitions_by_date_and_supports_partition_pruning(spark, tmp_path):
    dataset = Dataset("things", StructType.fromDDL("id bigint, note string"))
    root = str(tmp_path)
    assert dataset.read(spark, root).isEmpty()
    dataset.append(
        spark.createDataFrame(
            [(1, DST_GAP_TIMESTAMP), (2, MAY_TIMESTAMP)], "id int, at timestamp_ntz"
        ),
        root,
        "at",
    )
    dataset.append(spark.range(3, 4), root)
    partition_by_id = dict(
        dataset.read(spark, root).select("id", get_partition_folder()).collect()
    )
    assert (partition_by_id[1], partition_by_id[2]) == (
        "year=2024/month=03/day=10",
        "year=2024/month=05/day=01",
    )
    assert (
        datetime.now(UTC)
        - datetime.strptime(partition_by_id[3], "year=%Y/month=%m/day=%d").replace(
            tzinfo=UTC
        )
    ).days in (0, 1)
    assert "PartitionFilters: [isnotnull(month" in get_executed_plan(
        dataset.read(spark, root).filter("month = 3")
    )
