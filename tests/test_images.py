import json
import struct
import time
import tracemalloc
import zlib

import numpy as np
import pytest
from emberline.forum.records import POST, clean_records
from emberline.images import jobs, queries
from emberline.images.storage import POSTS_WITH_IMAGES, store_images
from emberline.sources.blobs import scan_file_catalog
from emberline.sources.tables import SCHEMAS, read_table
from tests.made_images import png, png_chunk
from tests.odd_rows import IMAGE_RESPONSES, make_message, post
from tests.support import assert_rows, write_table


def make_uniform_png(height: int, width: int, scanline: bytes) -> bytes:
    """Build an RGB PNG that repeats ``scanline`` for every row. Its first byte is the PNG filter type."""
    compressor = zlib.compressobj(1)
    header = png_chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
    data = (
        b"".join(compressor.compress(scanline) for _ in range(height))
        + compressor.flush()
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + header
        + png_chunk(b"IDAT", data)
        + png_chunk(b"IEND", b"")
    )


def test_stored_files_contain_latest_download(spark, odd_dir, tmp_path):
    partition_dir = tmp_path / "images" / "year=2024" / "month=05" / "day=01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a_3.jpg").write_bytes(b"an earlier file")
    queries.store(spark, odd_dir, str(tmp_path))
    post_files = {
        "a_2.png": IMAGE_RESPONSES[2][4],
        "a_3.jpg": IMAGE_RESPONSES[4][4],
        "a_4.jpeg": b"",
    }
    expected_files = {**post_files, "d_0.jpg": IMAGE_RESPONSES[4][4]}
    assert {
        file.name: file.read_bytes() for file in partition_dir.iterdir()
    } == expected_files
    posts = POSTS_WITH_IMAGES.read(spark, str(tmp_path / "lake"))
    paths_json = posts.filter("id = 'a' AND month = 5").first().image_paths
    assert [tmp_path / path for path in json.loads(paths_json)] == [
        partition_dir / name for name in post_files
    ]
    catalog = scan_file_catalog(spark, str(tmp_path / "images"), with_content=True)
    assert {
        row.file_name: bytes(row.content) for row in catalog.collect()
    } == expected_files
    assert jobs.list_store(spark, str(partition_dir)).count() == len(expected_files)
    widths = jobs.measure_store(spark, str(partition_dir)).select("file_path", "width")
    assert_rows(
        widths,
        [("a_2.png", 26), ("a_3.jpg", 280), ("a_4.jpeg", None), ("d_0.jpg", 280)],
    )


def test_incremental_run_stores_only_new_posts(spark, tmp_path):
    response = {
        "response_id": 1,
        "url": "u",
        "status": 200,
        "content_type": "image/png",
        "body": b"1",
    }
    write_table(tmp_path / "image_responses.parquet", "image_responses", [response])
    post_ids, mtimes = ["first", "x" * 240], []
    for run in range(3):
        if run < len(post_ids):
            messages = [
                make_message("posts", run, post(post_ids[run], image_urls=["u"]))
            ]
            write_table(
                tmp_path / "broker_messages.parquet" / f"{run}.parquet",
                "broker_messages",
                messages,
            )
        stored_df = queries.store(spark, str(tmp_path), str(tmp_path))
        mtimes.append(next(tmp_path.rglob("first_0.png")).stat().st_mtime_ns)
    expected = [
        (post_id, f"images/year=2024/month=05/day=01/{post_id}_0.png")
        for post_id in post_ids
    ]
    assert_rows(stored_df.select("post_id", "image_paths"), expected)
    assert len(set(mtimes)) == 1


def test_post_id_cannot_cause_path_traversal(spark, odd_dir, tmp_path):
    # The malicious post ID is synthetic test data.
    messages = spark.createDataFrame(
        [make_message("posts", 0, post("../../../../../x", image_urls=["u2"]))],
        SCHEMAS["broker_messages"],
    )
    stored_df = store_images(
        clean_records(messages, POST),
        read_table(spark, odd_dir, "image_responses"),
        str(tmp_path / "store"),
    )
    assert [file for file in tmp_path.rglob("*") if file.is_file()] == [
        tmp_path / "store" / stored_df.first().image_paths[0]
    ]
