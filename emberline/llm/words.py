"""Word tokenization for blocks of texts, dictionary-encoded so expensive operations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from emberline.llm.blocks import (
    sizes_to_offsets,
    byte_lengths,
    from_bytes,
    segment_ids,
    concat_ranges,
    to_bytes,
)

# 2**64 divided by the golden ratio, the usual multiplier for mixing bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: ``codes`` indexes ``distinct`` in text order; ``counts`` holds tokens per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def frequencies(
        self, groups: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text, code, occurrences) for each distinct word per text, or per group if ``groups`` is given."""
        group_ids = (
            segment_ids(self.counts)
            if groups is None
            else np.repeat(groups.astype(np.int64), self.counts)
        )
        pairs, occurrences = np.unique(group_ids << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, occurrences


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = byte_lengths(tokens) > 0
    counts = np.diff(sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def tokenize_words(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters, combining marks and, if ``digits`` is set, digits."""
    non_ascii_separator = r"[^\x00-\x7f\pL\pM\pN]" if digits else r"[^\x00-\x7f\pL\pM]"
    data, offsets = to_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), non_ascii_separator, " ")
    )
    is_word_char = str.isalnum if digits else str.isalpha
    byte_map = bytes(
        byte if byte > 127 or is_word_char(chr(byte)) else ord(" ")
        for byte in range(256)
    )
    return split_on_whitespace(
        from_bytes(
            np.frombuffer(data.tobytes().translate(byte_map), np.uint8),
            offsets,
            pa.string(),
        )
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string, matching Spark's ``xxhash64``."""
    digests = [
        xxhash.xxh64_intdigest(value, 42)
        for value in strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]
    return np.array(digests, np.uint64).view(np.int64)


def hash_windows(
    values: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each segment's sliding windows of ``width`` values, and the window count per segment."""
    values = values.astype(np.uint64)
    hashes = np.full(max(len(values) - width + 1, 0), GOLDEN_RATIO_64)
    for shift in range(width):
        hashes ^= values[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
    counts = np.maximum(sizes - width + 1, 0)
    return (
        hashes.view(np.int64)[concat_ranges(sizes_to_offsets(sizes)[:-1], counts)],
        counts,
    )
