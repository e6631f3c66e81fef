"""Synthetic documents and reference implementations of shared steps for the corpus tests."""

import os
import random
import zlib
from collections.abc import Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from emberline.sources.constants import create_dataframe

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "id",
        "row",
        "row_key",
        "node",
        "root",
        "bucket",
        "label",
        "size",
        "count",
        "language",
        "score",
        "found",
    ),
    *(
        "fingerprint",
        "component_id",
        "n_bytes",
        "n_tokens",
        "start",
        "length",
        "item_id",
        "_key",
        "_place",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c  ",
    "one",
    "Two words",
    "  leading and  double   spaces, trailing. ",
    "it's they'RE 'll don't., a.b,c 12,345.6 x..y",
    "line\n\n break \n\ttab\r\nend\n",
    "café \u00a0 naïve\u2003 \u3000x \u0085 straße İstanbul e\u0301",
    "日本語 のテキスト 🙂🙂 \u200b \ufeff\x00\x1c ",
    "▁ marked▁ ▁▁words ▁",
    "a <|endoftext|> b<|endoftext|>. <s> </s> <unk>",
    "z" * 20_000,
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, and null, duplicate and extreme IDs."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, generate_text(50, 300_000))]
    return [
        *rows,
        (60, "said twice"),
        (60, "said twice"),
        (60, "same id"),
        (None, "without id"),
        (2**63 - 1, "one"),
    ]


def with_clashing_columns(
    df: DataFrame, names: Sequence[str] = CLASHING_NAMES
) -> DataFrame:
    return df.select(
        "*", *(create_map(lit("kept"), lit(name)).alias(name) for name in names)
    )


def documents(rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition (``doc_id``, ``text``) DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_dataframe(rows, "doc_id long, text string").repartition(3)
    )


def labels(name: str, rows: Iterable[Sequence]) -> DataFrame:
    return with_clashing_columns(create_dataframe(rows, f"doc_id long, {name} int"))


def assert_rows_preserved(
    result_df: DataFrame, source_df: DataFrame, expected_rows: Iterable[Sequence]
) -> None:
    """Assert that exactly the expected (``doc_id``, ``text``) rows remain, with schema and extra columns unchanged."""
    actual_rows = result_df.collect()
    assert result_df.dtypes == source_df.dtypes
    assert sorted((row[:2] for row in actual_rows), key=repr) == sorted(
        map(tuple, expected_rows), key=repr
    )
    assert all(
        row[name] == {"kept": name} for row in actual_rows for name in CLASHING_NAMES
    )


@contextmanager
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def _load_reference_encoder(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the full text directly with the tokenizer's library."""
    return _load_reference_encoder(name)(text or "")


def serialize_token_ids(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1
