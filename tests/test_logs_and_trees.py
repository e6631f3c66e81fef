import pytest

from emberline.logs import counts, jobs
from emberline.logs.parsing import (
    parse_dated,
    parse_lenient,
    parse_search,
    parse_strict,
)
from emberline.sources.files import scan_text
from emberline.trees.jobs import report_mean_heights
from tests.support import assert_rows, get_executed_plan, read_output_lines


@pytest.fixture
def log_folder(tmp_path):
    (tmp_path / "logs" / "phone").mkdir(parents=True)
    (tmp_path / "logs" / "a.log").write_text(
        "03-09 09:00:00.000 1 1 I A: x\r\n02-29 09:00:01.000 1 1 I A: y\nthen i left\n"
    )
    (tmp_path / "logs" / "phone" / "b.log").write_bytes(
        b"03-09 08:15:02.120 41 42 W Radio: \xff\n\n03-09 09:00:02.000 1 1 E B: z"
    )
    return str(tmp_path / "logs")


def test_summary_counts_all_lines_in_one_scan(spark, log_folder):
    summary_df = counts.summarise_logs(scan_text(spark, log_folder))
    assert get_executed_plan(summary_df).count("FileScan") == 1
    assert_rows(summary_df, [(6, 4, 2, 2, 3, 2.0)])


def test_strict_parser_rejects_unknown_level_and_leading_whitespace(spark):
    line = "03-09 08:15:02.120 41 42 W Radio : weak"
    lines = spark.createDataFrame(
        [(line,), (line.replace("W", "F"),), (" " + line,)], "line string"
    )
    assert_rows(parse_strict(lines).drop("line"), [("08:15", "08", "W", "41", "Radio")])


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (parse_strict, [(0, "08:15", "08", "W", "41", "Radio set")]),
        (
            parse_search,
            [
                (0, "08:15", "08:15", "W"),
                (1, "09:00", None, None),
                (2, "10:30", "10:30", "E"),
                (3, *[None] * 3),
            ],
        ),
        (
            parse_dated,
            [
                (0, "03-09", "08:15", "W"),
                (1, "03-09", "09:00", "F"),
                (2, *[None] * 3),
                (3, *[None] * 3),
            ],
        ),
        (
            parse_lenient,
            [
                (0, "08:15", "W"),
                (1, "09:00", "UNKNOWN"),
                (2, "10:30", "E"),
                (3, "11:45", "WARN"),
            ],
        ),
    ],
)
def test_each_parser_handles_its_log_format(spark, parse, expected):
    lines = [
        "03-09 08:15:02.120 41 42 W Radio set : weak: $1",
        "03-09 09:00:00.000 1 1 F Kernel: fatal",
        "> 03-09 10:30:00.5 1 1 E no tag",
        "2024-03-09T11:45:00 [warn] late",
    ]
    assert_rows(
        parse(spark.createDataFrame(enumerate(lines), ["line_id", "line"])).drop(
            "line"
        ),
        expected,
    )


def test_activity_report_sorts_minutes_chronologically(spark, log_folder, tmp_path):
    jobs.report_activity(spark, log_folder, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out" / "by_minute") == [
        "('08:15', 1)",
        "('09:00', 3)",
    ]


def test_lenient_counts_include_every_line(spark, log_folder, tmp_path):
    jobs.count_every_line(spark, log_folder, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out" / "by_level") == [
        "I: 3",
        "E: 1",
        "UNKNOWN: 1",
        "W: 1",
    ]
    assert read_output_lines(tmp_path / "out" / "by_hour") == [
        "08:00: 1",
        "09:00: 3",
        "UNKNOWN: 2",
    ]
    assert read_output_lines(tmp_path / "out" / "by_minute") == [
        "09:00: 3",
        "UNKNOWN: 2",
        "08:15: 1",
    ]


@pytest.mark.parametrize(
    ("year", "leap_day"), [(2023, []), (2024, ["('2024-02-29 09', 1)"])]
)
def test_calendar_counts_include_leap_day_only_in_leap_years(
    spark, log_folder, tmp_path, year, leap_day
):
    jobs.count_by_calendar(spark, log_folder, str(tmp_path / "out"), year=year)
    assert read_output_lines(tmp_path / "out" / "by_hour") == [
        *leap_day,
        f"('{year}-03-09 08', 1)",
        f"('{year}-03-09 09', 2)",
    ]


def test_tree_inventory_is_read_recursively(spark, tmp_path):
    header = "point;district;genus;species;family;planted;height"
    (tmp_path / "in" / "north").mkdir(parents=True)
    (tmp_path / "in" / "south.csv").write_text(f"{header}\np;1;Acer;s;f;1900;10\n")
    (tmp_path / "in" / "north" / "trees.csv").write_text(
        f"{header}\np;1;Acer;s;f;1900;\np;1\n"
    )
    genus_stats = report_mean_heights(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), header=header
    )
    assert_rows(genus_stats, [("Acer", 2, 5.0, 10.0), ("Autres", 1, 0.0, None)])
    assert sorted(read_output_lines(tmp_path / "out")) == ["Acer\t5.0", "Autres\t0.0"]
