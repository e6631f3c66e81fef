"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

A sparse weight vector maps a text to a latent score, and P(grade >= k) = sigmoid(score - threshold k) for increasing
thresholds. Terms are words and their stems. Weights are non-negative, so benign words cannot offset toxic ones. Only
text length lowers the score, to correct for the chance matches expected in non-toxic text of the same length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

from emberline.functions.columns import ColumnOrName
from emberline.llm.blocks import (
    sizes_to_offsets,
    lookup_indices,
    map_texts,
    segment_ids,
    iter_text_blocks,
)
from emberline.llm.training import (
    MAX_SAMPLE_BYTES,
    MAX_SAMPLE_DOCUMENTS,
    Parameters,
    labelled_sample,
    minimise,
    sigmoid,
)
from emberline.llm.words import TokenizedTexts, hash_strings, tokenize_words

MAX_PROBABILITY = 0.5
_STEM_LENGTHS = (4, 5, 6)
# Minimum ratio of a term's frequency in toxic texts to its frequency in non-toxic texts. Keeps the matrix sparse.
_MIN_LIFT = 2
_TRAINING_STEPS = 800
_L2_PENALTY = 0.01
_PREDICTION_SCHEMA = "struct<severity: double, grade: int, probability: double>"


class TermCounts(NamedTuple):
    """A document-term matrix in sparse COO format (``text``, ``term``, ``count``), plus ``words`` per text."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    words: np.ndarray


def _hash_terms(words: pa.Array) -> np.ndarray:
    """Return one row of hashes for the full words and one row per stem length."""
    stem_hashes = [
        hash_strings(pc.utf8_slice_codeunits(words, 0, length)) ^ length
        for length in _STEM_LENGTHS
    ]
    return np.stack([hash_strings(words), *stem_hashes])


def _count_terms(words: TokenizedTexts, term_ids: np.ndarray) -> TermCounts:
    """Count terms per text. ``term_ids`` holds an index for each hash from ``_hash_terms``, or -1 to ignore it."""
    has_term = (term_ids >= 0).any(axis=0)[words.codes]
    matches = term_ids[:, words.codes[has_term]]
    pairs, count = np.unique(
        (segment_ids(words.counts)[has_term] << 32 | matches)[matches >= 0],
        return_counts=True,
    )
    return TermCounts(pairs >> 32, pairs & 0xFFFFFFFF, count, words.counts)


def _count_known_terms(texts: pa.Array, keys: np.ndarray) -> TermCounts:
    words = tokenize_words(texts)
    return _count_terms(
        words,
        np.stack([lookup_indices(keys, row) for row in _hash_terms(words.distinct)]),
    )


def _compute_latent_scores(
    counts: TermCounts, weights: np.ndarray, length_penalty: float
) -> np.ndarray:
    raw_scores = np.bincount(
        counts.text, np.log1p(counts.count) * weights[counts.term], len(counts.words)
    )
    return raw_scores - length_penalty * np.log1p(counts.words)


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with ``weights`` aligned to the sorted term hashes ``keys`` and thresholds between ``grades``.

    ``chance_rates`` holds each term's baseline frequency per word of non-toxic text.
    """

    keys: np.ndarray
    weights: np.ndarray
    chance_rates: np.ndarray
    dilution: float
    grades: np.ndarray
    thresholds: np.ndarray

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct of expected ``severity``, median ``grade`` and ``probability`` of a grade above 0.

        Each text is scored in full, independently of other rows and columns. All three fields are 0 if the text is
        null or has no words.
        """
        return map_texts(text, self._assess_block, _PREDICTION_SCHEMA)

    def _assess_block(self, texts: pa.Array) -> pa.Array:
        counts = _count_known_terms(texts, self.keys)
        term_params = zip(self.weights, self.chance_rates)
        baseline = sum(
            weight * np.log1p(rate * counts.words)
            for weight, rate in term_params
            if rate
        )
        scores = _compute_latent_scores(counts, self.weights, self.dilution) - baseline
        tail_probs = (
            sigmoid(scores[:, None] - np.concatenate([[-np.inf], self.thresholds]))
            * (counts.words > 0)[:, None]
        )
        increments = np.diff(self.grades, prepend=0)
        grade = ((tail_probs >= 0.5) @ increments).astype(np.int32)
        probability = tail_probs[:, self.grades > 0].max(axis=1, initial=0)
        return pa.StructArray.from_arrays(
            [tail_probs @ increments, grade, probability],
            ["severity", "grade", "probability"],
        )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = tokenize_words(block["text"])
        keys, term_ids = np.unique(_hash_terms(words.distinct), return_inverse=True)
        counts = _count_terms(words, term_ids)
        toxic_term_ids = counts.term[block["label"].to_numpy()[counts.text] > 0]
        frequencies = {
            "texts": np.bincount(counts.term),
            "toxic": np.bincount(toxic_term_ids, minlength=len(keys)),
        }
        yield pa.record_batch({"key": keys, **frequencies})


def _select_candidate_terms(sample_df: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the terms most significantly over-represented in toxic texts."""
    toxic_rate = sample_df.agg(avg((col("label") > 0).cast("double"))).first()[0] or 0.0
    freq_df = sample_df.mapInArrow(
        _document_frequencies, "key long, texts long, toxic long"
    )
    freq_df = freq_df.groupBy("key").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    significance = (col("toxic") - toxic_rate * col("texts")) / sqrt("texts")
    has_min_lift = col("toxic") * (1 - toxic_rate) > _MIN_LIFT * toxic_rate * (
        col("texts") - col("toxic")
    )
    top_df = (
        freq_df.filter((col("toxic") > 1) & has_min_lift)
        .orderBy(significance.desc(), "key")
        .limit(max_terms)
    )
    return np.sort(top_df.select("key").toArrow()["key"].to_numpy())


def fit_ordinal(
    keys: np.ndarray, counts: TermCounts, labels: np.ndarray, l1_penalty: float
) -> ToxicityModel:
    """Fit a cumulative-logit model by maximum likelihood with elastic net regularisation."""
    grades, rank = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        empty = np.zeros(0)
        return ToxicityModel(
            keys[:0],
            empty,
            empty,
            0.0,
            grades if len(grades) else np.zeros(1, int),
            empty,
        )
    log_counts = np.log1p(counts.count)
    log_lengths = np.log1p(counts.words)

    def compute_thresholds(params: Parameters) -> np.ndarray:
        return np.cumsum(np.concatenate([params["first"], np.exp(params["log_gaps"])]))

    def compute_gradients(params: Parameters) -> Parameters:
        weights = params["weights"]
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        scores = _compute_latent_scores(counts, weights, params["dilution"])
        p_below = sigmoid(cutpoints[rank] - scores)
        p_above = sigmoid(scores - cutpoints[rank + 1])
        gap_term = (np.exp(-np.diff(cutpoints)) / -np.expm1(-np.diff(cutpoints)))[rank]
        grad_thresholds = (
            np.bincount(rank, p_below + gap_term)[1:]
            - np.bincount(rank, p_above + gap_term)[:-1]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1]
        grad_scores = p_above - p_below
        grad_weights = np.bincount(
            counts.term, grad_scores[counts.text] * log_counts, len(keys)
        )
        return {
            "weights": grad_weights + l1_penalty + _L2_PENALTY * weights,
            "dilution": l1_penalty - (grad_scores * log_lengths).sum(keepdims=True),
            "first": grad_increments[:1],
            "log_gaps": grad_increments[1:] * np.exp(params["log_gaps"]),
        }

    sizes = {
        "weights": len(keys),
        "dilution": 1,
        "first": 1,
        "log_gaps": len(grades) - 2,
    }
    initial_params = {name: np.zeros(size) for name, size in sizes.items()}
    fitted = minimise(
        initial_params,
        compute_gradients,
        _TRAINING_STEPS,
        rate=0.2,
        non_negative=("weights", "dilution"),
    )
    weights = fitted["weights"]
    is_non_toxic = labels == 0
    hits = np.bincount(counts.term, counts.count * is_non_toxic[counts.text], len(keys))
    # Rates estimated from few hits are noisy, so add one standard error to err towards non-toxic.
    chance_rates = (hits + np.sqrt(hits)) / max(counts.words[is_non_toxic].sum(), 1)
    term_arrays = (values[weights > 0] for values in (keys, weights, chance_rates))
    return ToxicityModel(
        *term_arrays, fitted["dilution"].item(), grades, compute_thresholds(fitted)
    )


def _flags_to_grades(
    model: ToxicityModel,
    keys: np.ndarray,
    counts: TermCounts,
    flags: np.ndarray,
    num_grades: int,
) -> tuple[TermCounts, np.ndarray]:
    """Return toxic term counts and grades, bucketing flagged texts by quantiles of their weighted term counts."""
    term = lookup_indices(model.keys, keys)[counts.term]
    toxic_counts = TermCounts(
        counts.text[term >= 0], term[term >= 0], counts.count[term >= 0], counts.words
    )
    scores = np.bincount(
        toxic_counts.text,
        np.log1p(toxic_counts.count) * model.weights[toxic_counts.term],
        len(flags),
    )
    quantiles = np.quantile(scores[flags], np.arange(1, num_grades) / num_grades)
    return toxic_counts, np.where(flags, 1 + np.searchsorted(quantiles, scores), 0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    flag_grades: int = 1,
    max_terms: int = 5_000,
    l1_penalty: float = 0.2,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train on grades 0 (non-toxic), 1, 2 and so on, using a sample capped at ``max_documents`` and ``max_bytes``.

    For binary labels, set ``flag_grades`` above 1 to derive that many toxic grades: an initial fit identifies the
    toxic terms, then flagged texts are bucketed into quantiles by their weighted counts of those terms.

    Null labels are ignored; see ``labelled_sample`` for duplicate ids. If only one grade is present the model predicts
    it for every text, and with no labels it predicts non-toxic.
    """
    sample_df = labelled_sample(
        docs, labels, label_column, max_documents, max_bytes, id_column, text_column
    )
    keys = _select_candidate_terms(sample_df, max_terms)

    def extract_features(texts: pa.Array) -> pa.Array:
        text_ids, term_ids, term_counts, word_counts = _count_known_terms(texts, keys)
        offsets = sizes_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        lists = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (term_ids, term_counts)
        ]
        return pa.StructArray.from_arrays(
            [*lists, word_counts], ["terms", "counts", "words"]
        )

    features = map_texts(
        "text",
        extract_features,
        "struct<terms: array<int>, counts: array<int>, words: long>",
    )
    table = (
        sample_df.select("id", "label", features.alias("row"))
        .select("id", "label", "row.*")
        .toArrow()
        .sort_by("id")
    )
    terms = table["terms"].combine_chunks()
    occurrences = table["counts"].combine_chunks()
    text_ids = segment_ids(terms.value_lengths().to_numpy())
    grades = table["label"].to_numpy()
    counts = TermCounts(
        text_ids,
        terms.flatten().to_numpy(),
        occurrences.flatten().to_numpy(),
        table["words"].to_numpy(),
    )

    model = fit_ordinal(keys, counts, grades, l1_penalty)
    if flag_grades > 1 and len(model.keys):
        model = fit_ordinal(
            model.keys,
            *_flags_to_grades(model, keys, counts, grades > 0, flag_grades),
            l1_penalty,
        )
    return model


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    max_probability: float = MAX_PROBABILITY,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows with toxicity probability below ``max_probability``, preserving duplicates, null texts and columns."""
    return docs.filter(model.assess(text_column)["probability"] < max_probability)
