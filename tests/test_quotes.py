import csv
import html
import json
import re
from datetime import timedelta
from pathlib import Path

from emberline.quotes import queries, stages
from emberline.quotes.extraction import extract_records
from emberline.streaming.brokers import FolderBroker
from emberline.streaming.running import await_all
from tests.odd_rows import MAY_TIMESTAMP, make_message
from tests.support import assert_rows, read_table_rows, write_table, read_output_lines


def deliver(base_dir: Path, batch_name: str, offsets) -> None:
    """Write synthetic quote messages to the input directory, with arrival times that increase with offset."""
    messages = [
        make_message(
            "quotes",
            n,
            {"title": f"Quote by A{n}", "summary": 'love, "so"'},
            MAY_TIMESTAMP + timedelta(seconds=n),
        )
        for n in offsets
    ]
    write_table(base_dir / "in" / f"{batch_name}.parquet", "broker_messages", messages)


def test_extraction_handles_edge_case_pages(spark, odd_dir):
    expected = [
        (0, 1, "A", "a"),
        (1, 1, "B&b", "xy"),
        (2, 2, "C", ""),
        (3, 1, "D", "kept"),
        (3, 2, "G", "after"),
    ]
    quotes = queries.extract_publish(spark, odd_dir).drop("url")
    assert_rows(
        quotes,
        [
            (page, block, f"Citation de {author}", text)
            for page, block, author, text in expected
        ],
    )


def test_extraction_matches_regex_reference_on_generated_pages(spark, data_dir):
    def extract_first_text(block, tag, css_class):
        match = re.search(
            rf"(?is)<{tag} class=['\"]?{css_class}\b[^>]*>(.*?)</{tag}>", block
        )
        return match and html.unescape(re.sub("<[^>]*>", "", match[1])).strip()

    expected = []
    for page in read_table_rows(data_dir, "quote_pages"):
        visible_html = (
            re.sub(r"(?s)<script>.*?</script>|<!--.*?-->", "", page["html"] or "")
            if page["status"] == 200
            else ""
        )
        for block_index, block in enumerate(
            re.split(r"(?i)<div [^>]*quote['\" ]", visible_html)[1:], 1
        ):
            text = extract_first_text(block, "span", "text")
            author = extract_first_text(block, "small", "author")
            if text is not None and author is not None:
                expected.append(
                    (
                        page["page_id"],
                        block_index,
                        f"Citation de {author}",
                        text,
                        page["url"],
                    )
                )
    assert_rows(queries.extract_publish(spark, data_dir), expected)


def test_nested_containers_share_their_descendants(spark):
    pages = spark.createDataFrame(
        [
            ("<article><article><h1>in<style>p{}</style></h1></article><h1>out</h1>",),
            (None,),
        ],
        "html string",
    )
    assert_rows(
        extract_records(pages, "article", {"heading": "h1"}), [(1, "in"), (2, "in")]
    )


def test_archive_appends_small_files_and_preserves_existing_files(spark, tmp_path):
    def run_archive():
        await_all(
            [
                stages.start_archive(
                    spark,
                    FolderBroker(str(tmp_path / "in")),
                    str(tmp_path),
                    interval=None,
                )
            ]
        )
        return {
            file.name: file.read_text().splitlines()
            for file in (tmp_path / "lines").glob("part-*")
        }

    deliver(tmp_path, "first", range(12))
    before = run_archive()
    deliver(tmp_path, "second", [12])
    after = run_archive()
    assert sorted(map(len, after.values())) == [1, 2, 5, 5] and all(
        after[name] == lines for name, lines in before.items()
    )
    titles = [json.loads(line)["title"] for lines in after.values() for line in lines]
    assert sorted(titles) == sorted(f"Quote by A{n}" for n in range(13))


def test_window_evicts_older_rows_and_handles_batch_replay(spark, tmp_path):
    def process_available_messages():
        recent_quotes = stages.RecentQuotes(
            spark, str(tmp_path / "state"), size=3, keywords=["", "a9"]
        )
        await_all(
            [
                recent_quotes.start(
                    FolderBroker(str(tmp_path / "in"), files_per_batch=1), interval=None
                )
            ]
        )
        return recent_quotes

    deliver(tmp_path, "first", [2, 3, 4, 5])
    assert_rows(
        process_available_messages().figures().select("keyword", "total"),
        [("", 3), ("a9", 0)],
    )
    for commit_file in list((tmp_path / "state" / "checkpoint" / "commits").iterdir()):
        commit_file.unlink()
    deliver(tmp_path, "newer", [9])
    deliver(tmp_path, "late", [1])
    recent_quotes = process_available_messages()
    assert_rows(
        recent_quotes.window().select("recency_rank", "offset_no"),
        [(1, 9), (2, 5), (3, 4)],
    )
    assert_rows(
        recent_quotes.figures().select("keyword", "top_authors"),
        [("", "A4=1|A5=1|A9=1"), ("a9", "A9=1")],
    )
    exported = list(
        csv.DictReader(read_output_lines(Path(recent_quotes.folder()) / "export"))
    )
    assert [(row["author"], row["export_text"]) for row in exported] == [
        (f"A{n}", "love; 'so'") for n in (9, 5, 4)
    ]
