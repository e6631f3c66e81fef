"""Executor-side writing and listing of blobs, such as images, stored as one file per row.

Spark has no file-per-row sink, and its ``binaryFile`` source collects the full listing on the driver, which
does not scale to a billion files. These tasks use pyarrow filesystems and therefore pyarrow's credentials.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.functions.columns import ColumnOrName, as_column
from emberline.plans.lineage import checkpoint
from emberline.sources.constants import create_dataframe
from emberline.sources.folders import Folder

_STORES_WITH_ATOMIC_PUT = ("s3", "gcs")
_LISTING_BATCH_SIZE = 10_000
_ENTRY_SCHEMA = pa.schema(
    {"file_path": pa.string(), "file_name": pa.string(), "size_bytes": pa.int64()}
)
_ENTRY_DDL = "file_path string, file_name string, size_bytes bigint"


def write_files(
    df: DataFrame, path: ColumnOrName, content: ColumnOrName, root: str
) -> None:
    """Write each row's binary ``content`` to its relative ``path`` under ``root``.

    Each write is atomic and overwrites any existing file, so task retries and speculative execution are
    safe. Paths must be unique. A path with a ``..`` segment fails the job to prevent path traversal.
    """
    folder = Folder(df.sparkSession, root)
    folder.create()
    root_uri = folder.arrow_uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for relative_path, payload in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                if ".." in relative_path.split("/"):
                    raise ValueError(
                        f"{relative_path!r} leads out of the output folder"
                    )
                _write_file_atomically(
                    filesystem, f"{base_path}/{relative_path}", payload.as_py()
                )
            yield batch.select(["path"])

    files = df.select(
        as_column(path).alias("path"), as_column(content).alias("content")
    )
    files.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()


def _write_file_atomically(
    filesystem: fs.FileSystem, target_path: str, payload: bytes
) -> None:
    write_path = target_path
    if filesystem.type_name not in _STORES_WITH_ATOMIC_PUT:
        filesystem.create_dir(posixpath.dirname(target_path))
        write_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.write(payload)
    if write_path != target_path:
        filesystem.move(write_path, target_path)


def _list_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield entry names and sizes (``None`` for folders). Local listings are streamed; remote ones load in one call."""
    if filesystem.type_name == "local":
        with os.scandir(folder) as listing:
            yield from (
                (entry.name, None if entry.is_dir() else entry.stat().st_size)
                for entry in listing
            )
    else:
        yield from (
            (entry.base_name, entry.size)
            for entry in filesystem.get_file_info(fs.FileSelector(folder))
        )


def scan_file_catalog(
    spark: SparkSession, root: str, with_content: bool = False
) -> DataFrame:
    """List files under ``root`` with relative ``file_path``, ``file_name``, ``size_bytes`` and optional ``content``.

    The traversal is breadth-first, with one job per level and that level's folders distributed across tasks. Names
    that start with a dot or an underscore are treated as metadata and skipped.
    """
    root_uri = Folder(spark, root).arrow_uri
    num_partitions = spark.sparkContext.defaultParallelism

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        for folder in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            visible = (
                entry
                for entry in _list_entries(
                    filesystem, posixpath.join(base_path, folder)
                )
                if entry[0][0] not in "._"
            )
            for page in batched(visible, _LISTING_BATCH_SIZE):
                names, sizes = zip(*page)
                yield pa.record_batch(
                    [[posixpath.join(folder, name) for name in names], names, sizes],
                    _ENTRY_SCHEMA,
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            with filesystem.open_input_file(
                posixpath.join(base_path, row["file_path"][0].as_py())
            ) as file:
                yield row.append_column("content", pa.array([file.read()], pa.binary()))

    is_folder = col("size_bytes").isNull()
    folders = create_dataframe([("",)], "file_path string")
    files_by_level = []
    while not folders.isEmpty():
        entries = checkpoint(
            folders.repartition(num_partitions).mapInArrow(list_folders, _ENTRY_DDL)
        )
        folders = entries.filter(is_folder)
        files_by_level.append(entries.filter(~is_folder))
    files = reduce(DataFrame.union, files_by_level)
    return (
        files.repartition(num_partitions).mapInArrow(
            read_files, f"{_ENTRY_DDL}, content binary"
        )
        if with_content
        else files
    )
