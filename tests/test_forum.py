import json
import re
import time
from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest
from emberline.forum import joins, queries, sql
from emberline.forum.archive import read_archived_records
from emberline.forum.records import COMMENT, POST, UPDATE, clean_markup
from emberline.sources.tables import read_table
from tests import forum_by_hand
from tests.odd_rows import comment, make_message, post, update
from tests.support import assert_rows, create_data_dir, get_executed_plan, write_table


@pytest.mark.parametrize(
    ("query", "kind"), [(queries.posts_clean, POST), (queries.comments_clean, COMMENT)]
)
def test_batch_and_streaming_cleaning_match_reference(spark, any_dir, query, kind):
    streamed_df = query(spark, any_dir)
    expected = forum_by_hand.as_rows(
        forum_by_hand.records(any_dir, kind.content_type), streamed_df.columns
    )
    assert_rows(streamed_df, expected)
    assert_rows(
        read_archived_records(spark, any_dir, kind).select(streamed_df.columns),
        expected,
    )


def test_payload_is_parsed_once_and_topic_filter_is_pushed_down(spark, data_dir):
    plan = get_executed_plan(read_archived_records(spark, data_dir, UPDATE))
    assert (
        plan.count("from_json") == 1
        and "PushedFilters: [In(topic" in plan
        and "Exchange" not in plan
    )


def test_comments_with_posts(spark, any_dir):
    comments = forum_by_hand.records(any_dir, "comment")[["id", "post_id", "score"]]
    posts = (
        forum_by_hand.records(any_dir, "post")
        .query("id.notna() and id != ''")
        .astype({"score": "Int64"})
    )
    expected = comments.merge(
        posts[list(joins.POST_CONTEXT)].rename(columns=joins.POST_CONTEXT),
        "left",
        left_on="post_id",
        right_on="p_id",
    )
    assert_rows(
        queries.comments_with_posts(spark, any_dir),
        forum_by_hand.as_rows(expected, list(expected.columns)),
    )


def create_messages_dir(tmp_path, payloads):
    return create_data_dir(
        tmp_path,
        broker_messages=[
            make_message("posts", *entry) for entry in enumerate(payloads)
        ],
    )


def test_latest_update_is_selected_by_event_time_then_arrival_order(spark, tmp_path):
    timestamps = [
        "2024-05-01T09:00:00+00:00",
        "2024-05-01T10:00:00+01:00",
        "2024-05-01T12:00:00+05:00",
        "n/a",
    ]
    updates = [
        update("a", updated_at=timestamp, updated_score=-i)
        for i, timestamp in enumerate(timestamps)
    ]
    latest_df = queries.posts_with_latest_update(
        spark, create_messages_dir(tmp_path, [post("a"), *updates])
    )
    assert_rows(latest_df.select("id", "updated_score"), [("a", -1)])


def test_markdown_links_are_stripped_in_linear_time(spark):
    # The adversarial inputs are synthetic test data.
    short_texts = ["".join(characters) for characters in product("[]()a", repeat=7)]
    adversarial = ["[" * 1_000_000, "[a](" * 250_000, "[](" * 300_000 + ")"]
    expected = [
        re.sub(r"\[([^\]]+)\]\([^)]+\)", r"\1", text) for text in short_texts
    ] + adversarial
    df = spark.createDataFrame(
        [(text,) for text in short_texts + adversarial], "text string"
    )
    start_time = time.monotonic()
    assert [row[0] for row in df.select(clean_markup("text")).collect()] == expected
    assert time.monotonic() - start_time < 30


def test_reply_chains_handle_deep_orphaned_and_cyclic_threads(spark, tmp_path):
    def make_reply(comment_id, parent_id, author="al"):
        return comment(comment_id, "p", parent_id=parent_id, author=author)

    deep = [
        make_reply("d0", "t3_p"),
        *(make_reply(f"d{depth}", f"t1_d{depth - 1}") for depth in range(1, 20)),
    ]
    orphaned = [
        make_reply("b", "t1_gone", "bo"),
        make_reply("b1", "t1_b", None),
        make_reply("b2", "t1_b"),
        make_reply("b2", "t1_d0"),
    ]
    cyclic = [
        make_reply("x", "t1_y"),
        make_reply("y", "t1_x"),
        make_reply("z", "t1_x"),
        make_reply("", "t1_x"),
    ]
    chains = queries.reply_chains(
        spark, create_messages_dir(tmp_path, deep + orphaned + cyclic), str(tmp_path)
    )
    expected = [
        *(
            (f"d{n}", "al", "al" if n else None, int(n < 19), "d0", n, 20, 1, False)
            for n in range(20)
        ),
        ("b", "bo", None, 2, "b", 0, 3, 2, True),
        ("b1", "[deleted]", "bo", 0, "b", 1, 3, 2, True),
        ("b2", "al", "bo", 0, "b", 1, 3, 2, True),
        *(
            (comment_id, "al", "al", count, *[None] * 5)
            for comment_id, count in {"x": 2, "y": 1, "z": 0}.items()
        ),
    ]
    assert_rows(chains.drop("post_id"), expected)
    assert_rows(
        spark.read.parquet(str(tmp_path / "tables" / "answers")),
        [("al", "al", 22), ("al", "bo", 1)],
    )


def test_keyword_trends(spark, tmp_path):
    payloads = [
        post(
            "a",
            title="Tea, TEA & a",
            selftext="cake",
            community="Food",
            created_utc="2024-05-01T01:00:00+02:00",
        ),
        post("a", title="sent again"),
        comment("a", "a", body="tea", community="food", created_utc="soon"),
        comment("b", "a", body="[removed]"),
        comment("c", "a", body="cake", created_utc="2024-05-02T00:00:00Z"),
    ]
    day1 = date(2024, 4, 30)
    day2 = date(2024, 5, 1)
    day3 = date(2024, 5, 2)
    expected = [
        ("keyword", "tea", day1, 1, 0, 1.0, None),
        ("keyword", "cake", day1, 1, 0, 1.0, None),
        ("community", "food", day1, 1, 0, 1.0, None),
        ("keyword", "tea", day2, 0, 1, 0.5, -0.5),
        ("community", "food", day2, 0, 1, 0.5, -0.5),
        ("community", "", day2, 0, 1, 0.5, 0.5),
        ("keyword", "cake", day3, 0, 1, 1.0, 1.0),
        ("community", "", day3, 0, 1, 1.0, 0.5),
    ]
    assert_rows(
        queries.keyword_trends(spark, create_messages_dir(tmp_path, payloads)), expected
    )
