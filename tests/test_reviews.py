import csv
import json
import math
import time

from emberline.reviews import queries, sql
from emberline.reviews.jobs import import_exports
from tests.support import (
    assert_rows,
    create_data_dir,
    read_report,
    sql_to_pandas,
    read_output_lines,
)


def test_import_maps_columns_by_each_file_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "wide.csv").write_text(
        "\ufeffId,ProductId,UserId,Nickname,Votes,Voters,Score,Time,Summary,Text\n"
        '1,P1,U1,nick,0,0,+5,17, s ,"a, ""b"" \\"\n'
        "2,P1,U1,nick,0,0,٥,17,s,t\n"
    )
    (tmp_path / "in" / "swapped [1].csv").write_text(
        "review_id,user_id,product_id,score,review_time,summary,text\n3,U2,P2,4,18,s,t\n4,U2\n"
    )
    (tmp_path / "in" / "short.csv").write_text("Id,Text\n5,t\n")
    assert_rows(
        import_exports(spark, str(tmp_path / "in"), str(tmp_path)),
        [
            (1, "P1", "U1", 5, 17, " s ", 'a, "b" \\', False),
            (2, "P1", "U1", None, 17, "s", "t", True),
            (3, "P2", "U2", 4, 18, "s", "t", False),
            (4, None, "U2", None, None, None, None, True),
            (5, None, None, None, None, None, "t", True),
        ],
    )
    assert read_report(tmp_path, "record_counts") == [{"records": 5, "corrupt": 3}]
    ((file_path, missing_columns),) = (
        row.values() for row in read_report(tmp_path, "incomplete_files")
    )
    assert file_path.endswith("short.csv") and missing_columns == [
        "product_id",
        "user_id",
        "score",
        "review_time",
        "summary",
    ]
    corrupt_df = (
        spark.read.parquet(str(tmp_path / "records")).select("_corrupt_record").dropna()
    )
    assert_rows(corrupt_df, [("2,P1,U1,nick,0,0,٥,17,s,t",), ("4,U2",), ("5,t",)])


def test_report_exports_summary_rankings_and_suspicious_reviews(
    spark, data_dir, tmp_path
):
    summary = queries.whole_text_report(spark, data_dir, str(tmp_path)).first()

    def read_exported_csv(name):
        (part_file,) = (tmp_path / name).glob("*.csv")
        with part_file.open(newline="") as file:
            return list(csv.DictReader(file))

    assert [
        json.loads(line)["review_count"]
        for line in read_output_lines(tmp_path / "summary")
    ] == [summary.review_count]
    assert [row["product_id"] for row in read_exported_csv("top_products")] == list(
        sql_to_pandas(sql.TOP_PRODUCTS, data_dir).sort_values("place").product_id
    )
    assert [row["user_id"] for row in read_exported_csv("top_authors")] == list(
        sql_to_pandas(sql.TOP_AUTHORS, data_dir).sort_values("place").user_id
    )
    assert [bool(row["reason"]) for row in read_exported_csv("suspicious")] == [
        True
    ] * summary.suspicious


def test_rerun_with_overwrite_exports_all_suspicious_reviews(spark, tmp_path):
    reviews = [(n, "P", f"U{n}", "5", "1", "s", "best ever, buy") for n in range(450)]
    input_dir = create_data_dir(tmp_path, food_reviews=reviews, word_lexicon=[])
    for _ in range(2):
        assert (
            queries.whole_text_report(
                spark, input_dir, f"{input_dir}/out", overwrite=True
            )
            .first()
            .suspicious
            == 450
        )
    exported_df = spark.read.csv(f"{input_dir}/out/suspicious", header=True).select(
        "review_id", "clean_text"
    )
    assert_rows(exported_df, [(str(n), "best ever, buy") for n in range(450)])
