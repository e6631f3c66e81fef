"""Size-bounded Arrow batching and array helpers for processing batches within a task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from emberline.functions.columns import ColumnOrName, as_column

# Bytes of text a task processes at a time. A larger document gets its own block and is never split.
BLOCK_BYTES = 4 << 20


def sanitize_text(text: ColumnOrName) -> Column:
    """Normalise text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text)), lit(""))


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into consecutive slices totalling at most ``max_size`` each. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with at most ``max_bytes`` of ``text``. An oversized row gets its own block."""
    for batch in batches:
        for chunk in slices(byte_lengths(batch["text"]), max_bytes):
            yield batch[chunk]


def map_texts(
    text: ColumnOrName, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``function`` to blocks of complete texts as an Arrow UDF. It must return one result per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slices(byte_lengths(texts), BLOCK_BYTES):
                yield function(texts[chunk])

    return arrow_udf(apply, return_type)(sanitize_text(text))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer ``keys`` into about ``target_rows`` rows per batch, without splitting a group.

    Yields each batch with the group index of its rows. The caller must ensure that groups are small.
    """
    buffered = []
    for batch in chain(batches, [None]):
        is_last = batch is None
        buffered += [] if is_last else [batch]
        if sum(map(len, buffered)) <= (0 if is_last else target_rows):
            continue
        merged = pa.concat_batches(buffered)
        is_group_start = np.any(
            [np.diff(merged[key].to_numpy()) != 0 for key in keys], axis=0
        )
        offsets = np.flatnonzero(np.concatenate([[True], is_group_start, [is_last]]))
        sizes = np.diff(offsets)
        for chunk in slices(sizes, target_rows):
            yield merged[offsets[chunk.start] : offsets[chunk.stop]], segment_ids(
                sizes[chunk]
            )
        buffered = [merged[offsets[-1] :]]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets into that view."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from ``data`` and ``offsets``, which are measured in elements of ``data``."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )
