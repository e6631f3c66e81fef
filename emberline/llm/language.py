"""Language identification by word frequency, backing off to progressively shorter character n-grams for unseen words.

Implements the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, log, xxhash64

from emberline.functions.columns import ColumnOrName
from emberline.llm.blocks import (
    lookup_indices,
    map_texts,
    segment_ids,
    iter_text_blocks,
    sanitize_text,
)
from emberline.llm.words import hash_strings, hash_windows, tokenize_words
from emberline.plans.layout import spread
from emberline.plans.lineage import materialise_as_parquet

UNDETERMINED = "und"
# Feature level for whole words. Character n-grams use their length as the level.
_WORD_LEVEL = 0
# A feature missing from a language is scored as this many times rarer than the rarest retained feature of its level.
_UNSEEN_PENALTY = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``languages`` is ordered by descending frequency, and ``keys`` holds the sorted hashes of all known features. Each
    language has a profile: its feature indices and their gains (log frequency minus the unseen-feature penalty).
    """

    languages: list[str]
    keys: np.ndarray
    profiles: list[tuple[np.ndarray, np.ndarray]]
    longest_gram: int

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct with the most likely ``language`` of the full text and a confidence ``score`` from 0 to 1.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no languages. Ties (e.g. for an
        unknown script) resolve to the most frequent language. The result is independent of other rows and columns.
        """
        return map_texts(
            text, self._identify_block, "struct<language: string, score: double>"
        )

    def _identify_block(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            logits = self._evidence(texts)[has_letter]
            labels[has_letter] = np.array(self.languages, object)[logits.argmax(axis=1)]
            scores[has_letter] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["language", "score"]
        )

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        """Sum word scores per text and language, dividing by sqrt(word count) because words are not independent."""
        words = tokenize_words(texts, digits=False)
        word_idx, feature_idx = self._back_off(words.distinct)
        weights = 1 / np.bincount(word_idx)[word_idx]
        text_idx, word_codes, occurrences = words.frequencies()
        language_scores = []
        for features, gains in self.profiles:
            feature_gain = np.bincount(features, gains, len(self.keys))
            word_gain = np.bincount(
                word_idx, feature_gain[feature_idx] * weights, len(words.distinct)
            )
            language_scores.append(
                np.bincount(text_idx, word_gain[word_codes] * occurrences, len(texts))
            )
        return (
            np.column_stack(language_scores)
            / np.sqrt(np.maximum(words.counts, 1))[:, None]
        )

    def _back_off(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (word, feature) index pairs from each word's first level with a feature known to any language."""
        unseen, pairs = np.arange(len(words)), []
        for level in (_WORD_LEVEL, *range(self.longest_gram, 0, -1)):
            word_idx, keys = _features(words.take(unseen), level)
            feature_idx = lookup_indices(self.keys, keys)
            is_known = feature_idx >= 0
            pairs.append((unseen[word_idx[is_known]], feature_idx[is_known]))
            unseen = np.delete(unseen, word_idx[is_known])
        return tuple(map(np.concatenate, zip(*pairs)))


def _features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, feature hash) pairs. For n-grams with n > 1, words are padded with a space on each side."""
    if level == _WORD_LEVEL:
        return np.arange(len(words)), hash_strings(words)
    padded = words.cast(pa.string())
    if level > 1:
        padded = pc.binary_join_element_wise(" ", padded, " ", "")
    code_points = np.frombuffer(
        "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    keys, counts = hash_windows(code_points, pc.utf8_length(padded).to_numpy(), level)
    return segment_ids(counts), keys


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = tokenize_words(block["text"], digits=False)
        languages = block["language"].dictionary_encode()
        language_idx, word_codes, counts = words.frequencies(
            languages.indices.to_numpy()
        )
        yield pa.record_batch(
            {
                "language": languages.dictionary.take(language_idx),
                "text": words.distinct.take(word_codes),
                "count": counts,
            }
        )


def _count_ngrams(
    longest_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        for level in range(1, longest_gram + 1):
            word_idx, keys = _features(block["text"], level)
            ngrams = pa.table(
                block.select(["language", "count"]).take(word_idx)
            ).append_column("key", pa.array(keys))
            sums = ngrams.group_by(["language", "key"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            columns = {
                "language": sums["language"],
                "level": np.full(len(sums), level),
                "key": sums["key"],
            }
            yield from pa.table({**columns, "count": sums["count_sum"]}).to_batches()


def _select_top_features(features: DataFrame, max_features: int) -> DataFrame:
    """Select up to ``max_features`` most frequent features per language and level, adding the group's ``total`` count.

    Features with equal counts are kept or dropped together. The threshold comes from a histogram of the counts, which
    avoids sorting a dominant language's features in a single task.
    """
    window = Window.partitionBy("language", "level")
    histogram = features.groupBy("language", "level", "count").agg(
        count("*").alias("features")
    )
    ranked = histogram.withColumns(
        {
            "rank": F.sum("features").over(window.orderBy(desc("count"))),
            "total": F.sum(col("features") * col("count")).over(window),
        }
    )
    thresholds = (
        ranked.where(col("rank") <= max_features)
        .groupBy("language", "level", "total")
        .agg(F.min("count").alias("least"))
    )
    return features.join(broadcast(thresholds), ["language", "level"]).where(
        col("count") >= col("least")
    )


def fit_languages(
    docs: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    longest_gram: int = 5,
    model_entries: int = 1_000_000,
) -> LanguageModel:
    """Fit a model from the word and character n-gram counts of documents labelled with a language.

    The model keeps at most ``model_entries`` of the most frequent features, split evenly across languages and levels.
    This bounds the data sent to tasks; rarer words are scored by their n-grams. Rows with a null language or no words
    are ignored, duplicate rows are counted each time, and empty input returns a model with no languages.
    """
    labelled = docs.select(
        col(language_column).alias("language"), sanitize_text(text_column).alias("text")
    ).dropna()
    words = spread(labelled).mapInArrow(
        _count_words, "language string, text string, count long"
    )
    words = materialise_as_parquet(
        words.groupBy("language", "text").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    ngrams = words.mapInArrow(
        partial(_count_ngrams, longest_gram),
        "language string, level long, key long, count long",
    )
    ngrams = materialise_as_parquet(
        ngrams.groupBy("language", "level", "key").agg(F.sum("count").alias("count")),
        "gram-counts",
    )
    features = ngrams.union(
        words.select("language", lit(_WORD_LEVEL), xxhash64("text"), "count")
    )

    language_sizes = words.groupBy("language").agg(F.sum("count").alias("size"))
    max_features = model_entries // (
        max(language_sizes.count(), 1) * (longest_gram + 1)
    )
    if not max_features:
        raise ValueError(
            f"{model_entries} model entries are too few for the languages in {language_column}"
        )
    languages = [
        row.language
        for row in language_sizes.orderBy(desc("size"), "language").collect()
    ]
    log_frequency = log(col("count") / col("total")).alias("log_frequency")
    top_features = (
        _select_top_features(features, max_features)
        .select("language", "level", "key", log_frequency)
        .toArrow()
        .to_pandas()
    )

    keys, feature_idx = np.unique(top_features["key"].to_numpy(), return_inverse=True)
    penalty = top_features.groupby("level")["log_frequency"].transform("min") - np.log(
        _UNSEEN_PENALTY
    )
    gains = (top_features["log_frequency"] - penalty).to_numpy(np.float32)
    rows_by_language = top_features.groupby("language").indices
    profiles = [
        (feature_idx[rows].astype(np.int32), gains[rows])
        for rows in (rows_by_language.get(name, []) for name in languages)
    ]
    return LanguageModel(languages, keys, profiles, longest_gram)
