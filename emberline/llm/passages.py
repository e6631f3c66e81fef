"""Split texts into passages and extract language-agnostic numeric features from each passage."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm.blocks import sizes_to_offsets, segment_ids, concat_ranges, to_bytes
from emberline.llm.words import (
    TokenizedTexts,
    hash_strings,
    hash_windows,
    split_on_whitespace,
)

_SENTENCE_MARKS = ".,"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS),
)
_PHRASE_WORDS = 3
SURFACE_FEATURES = 15
WORD_BUCKETS = 32
FEATURES = SURFACE_FEATURES + WORD_BUCKETS


def _word_shape_features(words: pa.Array) -> list[np.ndarray]:
    """Return per-word character class ratios, log length, and flags for length, casing and containing a letter."""
    data, offsets = to_bytes(words)
    class_counts = [
        np.diff(sizes_to_offsets(np.isin(data, list(chars.encode())))[offsets])
        for chars in _CHARACTER_CLASSES
    ]
    lengths = pc.utf8_length(words).to_numpy()
    letter_flags = (
        pc.utf8_is_upper(words),
        pc.utf8_is_title(words),
        pc.match_substring_regex(words, r"\pL"),
    )
    return [
        *(counts / np.diff(offsets) for counts in class_counts),
        np.log(lengths),
        lengths <= 3,
        lengths > 20,
        *(flag.to_numpy(zero_copy_only=False) for flag in letter_flags),
    ]


def _starts_repeated_phrase(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the word positions that start an n-gram already seen in the same text."""
    ngram_hashes, ngram_counts = hash_windows(
        segment_ids(words.counts) << 32 | words.codes, words.counts, _PHRASE_WORDS
    )
    starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], ngram_counts)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[np.delete(starts, np.unique(ngram_hashes, return_index=True)[1])] = True
    return is_repeated


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per passage and ``FEATURES`` columns, and the passage count of each text.

    Each text is split evenly into passages of up to ``passage_words`` words; a text without words has none. The first
    ``SURFACE_FEATURES`` columns measure word shapes and repetition, and the rest are a hashed bag of words.
    """
    words = split_on_whitespace(texts)
    passage_counts = -(-words.counts // passage_words)
    if not len(words.codes):
        return np.zeros((0, FEATURES), np.float32), passage_counts
    text_idx = segment_ids(passage_counts)
    position_in_text = concat_ranges(0, passage_counts)
    starts = (
        sizes_to_offsets(words.counts)[text_idx]
        + position_in_text * words.counts[text_idx] // passage_counts[text_idx]
    )
    sizes = np.diff(starts, append=len(words.codes))

    def mean_per_passage(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts, dtype=np.float64) / sizes

    repeats_previous_word = np.diff(words.codes, prepend=-1) == 0
    repeats_previous_word[starts] = False
    passage_idx, codes, frequencies = TokenizedTexts(
        words.distinct, words.codes, sizes
    ).frequencies()
    bucket_idx = (
        passage_idx * WORD_BUCKETS
        + (hash_strings(words.distinct) % WORD_BUCKETS)[codes]
    )
    columns = [
        *(
            mean_per_passage(feature[words.codes])
            for feature in _word_shape_features(words.distinct)
        ),
        mean_per_passage(repeats_previous_word),
        mean_per_passage(_starts_repeated_phrase(words)),
        1 - np.bincount(passage_idx) / sizes,
        np.bincount(passage_idx, frequencies * (frequencies - 1)) / sizes**2,
        sizes / passage_words,
        np.bincount(bucket_idx, frequencies, len(sizes) * WORD_BUCKETS).reshape(
            -1, WORD_BUCKETS
        )
        / sizes[:, None],
    ]
    return np.column_stack(columns).astype(np.float32), passage_counts
