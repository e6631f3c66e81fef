"""Read and write token ids as Arrow stream files of fixed-length sequences that a data loader can memory-map.

Folder layout:

- ``NAME.tokens.arrows``: record batches of ``input_ids`` and ``attention_mask``, both fixed-size lists. Documents are
  concatenated across sequence boundaries. Only a shard's last sequence is padded, and the mask is false for padding.
- ``NAME.index.arrows``: the ``id`` and ``n_tokens`` of each document in that shard, in order.
- ``manifest``: a Parquet table of the shards, with each shard's global token offset as ``start``.

Every task attempt writes to unique file names, and a shard is committed only once it is listed in the manifest.
Orphaned files from a lost executor are therefore never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from emberline.llm.blocks import sizes_to_offsets, from_bytes, slices, sanitize_text
from emberline.llm.tokenizing import ID_TYPE, TokenizerFile, encode_documents
from emberline.operators.ranking import with_exclusive_running_total
from emberline.plans.lineage import materialise_as_parquet
from emberline.sources.folders import Folder
from emberline.sources.sinks import write_parquet

_TOKENS_PER_BATCH = 1 << 20
_INDEX_SCHEMA = pa.schema({"id": pa.int64(), "n_tokens": pa.int64()})
_SHARD_SCHEMA = "shard string, documents long, tokens long, sequences long"


@dataclass(frozen=True)
class _ShardLayout:
    sequence_length: int
    id_type: np.dtype
    pad_id: int

    def schema(self) -> pa.Schema:
        value_types = {
            "input_ids": pa.from_numpy_dtype(self.id_type),
            "attention_mask": pa.bool_(),
        }
        return pa.schema(
            {
                name: pa.list_(value_type, self.sequence_length)
                for name, value_type in value_types.items()
            }
        )

    def batch(self, token_ids: np.ndarray) -> pa.RecordBatch:
        padded = np.pad(
            token_ids.astype(self.id_type),
            (0, -len(token_ids) % self.sequence_length),
            constant_values=self.pad_id,
        )
        mask = np.pad(np.ones(len(token_ids), bool), (0, len(padded) - len(token_ids)))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self.sequence_length)
            for values in (padded, mask)
        ]
        return pa.record_batch(columns, schema=self.schema())


def _write_shard(
    filesystem: fs.FileSystem,
    path: str,
    encoded_blocks: Iterator[tuple],
    layout: _ShardLayout,
    shard_tokens: int,
) -> dict:
    """Write blocks of encoded documents until the shard reaches ``shard_tokens`` tokens or the input is exhausted."""
    batch_tokens = (
        max(_TOKENS_PER_BATCH // layout.sequence_length, 1) * layout.sequence_length
    )
    buffer = np.zeros(0, ID_TYPE)
    n_docs = 0
    n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}.tokens.arrows") as token_file,
        filesystem.open_output_stream(f"{path}.index.arrows") as index_file,
        pa.ipc.new_stream(token_file, layout.schema()) as token_writer,
        pa.ipc.new_stream(index_file, _INDEX_SCHEMA) as index_writer,
    ):
        for doc_ids, token_ids, token_counts in encoded_blocks:
            index_writer.write_batch(
                pa.record_batch([doc_ids, token_counts], schema=_INDEX_SCHEMA)
            )
            buffer, n_docs, n_tokens = (
                np.concatenate([buffer, token_ids]),
                n_docs + len(token_counts),
                n_tokens + len(token_ids),
            )
            while len(buffer) >= batch_tokens:
                token_writer.write_batch(layout.batch(buffer[:batch_tokens]))
                buffer = buffer[batch_tokens:]
            if n_tokens >= shard_tokens:
                break
        if len(buffer):
            token_writer.write_batch(layout.batch(buffer))
    return {
        "documents": n_docs,
        "tokens": n_tokens,
        "sequences": -(-n_tokens // layout.sequence_length),
    }


def write_token_files(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    folder: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_tokens: int = 1 << 26,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, write shards in ascending document id order and return the manifest.

    Token ids use 16 bits if the vocabulary fits, otherwise 32. A null or empty text is written as just the end id.
    Null document ids sort first, and rows with duplicate ids are all written in a deterministic order. Other columns
    are ignored. Empty input produces an empty manifest. Raises ``FileExistsError`` if the folder already has one.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if Folder(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    target.create()
    uri = target.arrow_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, base_path), loaded_tokenizer = (
            fs.FileSystem.from_uri(uri),
            tokenizer.load(),
        )
        id_type = (
            np.dtype("<u2")
            if max(loaded_tokenizer.id_count - 1, end_id) < 1 << 16
            else ID_TYPE
        )
        layout = _ShardLayout(sequence_length, id_type, end_id)
        encoded_blocks = encode_documents(batches, loaded_tokenizer, end_id)
        for shard_idx, first_block in enumerate(encoded_blocks):
            name = f"shard-{TaskContext.get().partitionId():08d}-{shard_idx:06d}-{uuid.uuid4().hex[:12]}"
            stats = _write_shard(
                filesystem,
                f"{base_path}/{name}",
                chain([first_block], encoded_blocks),
                layout,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist([{"shard": name, **stats}])

    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    # The text hash lets range partitioning split a heavily duplicated id while keeping the sampled keys small.
    sort_keys = ["id", xxhash64("text")]
    shards = materialise_as_parquet(
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    return write_parquet(
        with_exclusive_running_total(shards, ["shard"], "tokens", "start"),
        f"{folder}/manifest",
    )


class TokenShard:
    """Random-access reader for one shard. Local files are memory-mapped, and sequences are views into the mapping."""

    def __init__(self, folder_uri: str, name: str):
        filesystem, base_path = fs.FileSystem.from_uri(folder_uri)
        open_file = (
            pa.memory_map
            if filesystem.type_name == "local"
            else filesystem.open_input_file
        )
        with (
            open_file(f"{base_path}/{name}.tokens.arrows") as token_file,
            open_file(f"{base_path}/{name}.index.arrows") as index_file,
        ):
            self._sequences = pa.ipc.open_stream(token_file).read_all()
            self.index = pa.ipc.open_stream(index_file).read_all()
        self._ids = pa.chunked_array(
            [chunk.flatten() for chunk in self._sequences["input_ids"].chunks]
        )

    def __len__(self) -> int:
        return len(self._sequences)

    def __getitem__(self, idx: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of one sequence's token ids and attention mask."""
        return (
            self._sequences["input_ids"][idx].values.to_numpy(),
            self._sequences["attention_mask"][idx].values,
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return a range of the shard's token ids, which may span sequence boundaries."""
        return self._ids[start:stop].to_numpy()


def _read_documents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(uri, entry["shard"])
        doc_ids = shard.index["id"].combine_chunks()
        token_counts = shard.index["n_tokens"].to_numpy()
        offsets = sizes_to_offsets(token_counts)
        for doc_slice in slices(token_counts, _TOKENS_PER_BATCH):
            token_ids = shard.tokens(
                offsets[doc_slice.start], offsets[doc_slice.stop]
            ).astype(ID_TYPE)
            columns = {
                "id": doc_ids[doc_slice],
                "start": entry["start"] + offsets[doc_slice],
                "n_tokens": token_counts[doc_slice],
            }
            yield pa.record_batch(
                {
                    **columns,
                    "ids": from_bytes(
                        token_ids,
                        sizes_to_offsets(token_counts[doc_slice]),
                        pa.binary(),
                    ),
                }
            )


def read_token_files(
    spark: SparkSession, folder: str, id_column: str = "doc_id"
) -> DataFrame:
    """Read each document's id, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "shard")
    read_partition = partial(_read_documents, Folder(spark, folder).arrow_uri)
    return shards.mapInArrow(
        read_partition, "id long, start long, n_tokens long, ids binary"
    ).withColumnRenamed("id", id_column)
