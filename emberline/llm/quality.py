"""Document quality scoring by multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages. Each passage is encoded, the encodings are pooled with gated attention, and the pooled
vector is scored. Labels are per document; the attention weight of each passage is learned.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from emberline.functions.columns import ColumnOrName
from emberline.llm.blocks import sizes_to_offsets, map_texts, segment_ids, concat_ranges
from emberline.llm.passages import FEATURES, SURFACE_FEATURES, extract_passage_features
from emberline.llm.training import (
    MAX_SAMPLE_BYTES,
    MAX_SAMPLE_DOCUMENTS,
    Parameters,
    labelled_sample,
    minimise,
    sigmoid,
)

MIN_SCORE = 0.5
_ENCODING_SIZE = 16
_ATTENTION_SIZE = 8
_BAGS_PER_STEP = 256
_WEIGHT_DECAY = 1e-3
# Lower bound on the scale, so that standardisation does not amplify features with near-zero variance in the sample.
_MIN_SCALE = 0.05


class AttentionPass:
    """A forward pass of the network over bags of consecutive passages. Every bag must be non-empty."""

    def __init__(
        self, weights: Parameters, features: np.ndarray, bag_sizes: np.ndarray
    ):
        self._weights, self._passages = weights, features
        self._bag = segment_ids(bag_sizes)
        starts = sizes_to_offsets(bag_sizes)[:-1]
        self._encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        attention_logits = (self._content * self._gate) @ weights["salience"]
        exp_logits = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, starts)[self._bag]
        )
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradient(self, labels: np.ndarray) -> Parameters:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        error = (self.scores - labels) / len(labels)
        weighted_error = error[self._bag] * self.attention
        grad_logits = weighted_error * (
            (encoded - self._pooled[self._bag]) @ weights["output"]
        )
        grad_gated = np.outer(grad_logits, weights["salience"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_via_attention = (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_preactivation = (
            np.outer(weighted_error, weights["output"]) + grad_via_attention
        ) * (1 - encoded**2)
        return {
            "encoder": self._passages.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "salience": grad_logits @ (content * gate),
            "output": error @ self._pooled,
            "output_bias": error.sum(keepdims=True),
        }


def initial_weights(rng: np.random.Generator, prior: float) -> Parameters:
    """Initialise the hidden layers randomly, and the output layer so that every document scores ``prior``."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    return {
        "encoder": init_layer(FEATURES, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "content": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "salience": init_layer(_ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.log([prior / (1 - prior)]),
    }


@dataclass(frozen=True)
class QualityModel:
    weights: Parameters
    centre: np.ndarray
    scale: np.ndarray
    passage_words: int

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct of the full text's ``score`` from 0 to 1 and its per-passage ``attention`` weights.

        A null or blank text has no passages and scores 0. The result does not depend on other rows or columns.
        """
        return map_texts(
            text, self._assess_block, "struct<score: double, attention: array<double>>"
        )

    def _assess_block(self, texts: pa.Array) -> pa.Array:
        features, bag_sizes = extract_passage_features(texts, self.passage_words)
        result = AttentionPass(
            self.weights,
            (features - self.centre) / self.scale,
            bag_sizes[bag_sizes > 0],
        )
        scores = np.zeros(len(texts))
        scores[bag_sizes > 0] = result.scores
        attention = pa.ListArray.from_arrays(
            sizes_to_offsets(bag_sizes), result.attention
        )
        return pa.StructArray.from_arrays([scores, attention], ["score", "attention"])


def _train(
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> Parameters:
    rng = np.random.default_rng(seed)
    starts = sizes_to_offsets(bag_sizes)[:-1]

    def compute_gradient(weights: Parameters) -> Parameters:
        batch = rng.choice(
            len(bag_sizes), min(_BAGS_PER_STEP, len(bag_sizes)), replace=False
        )
        grads = AttentionPass(
            weights,
            features[concat_ranges(starts[batch], bag_sizes[batch])],
            bag_sizes[batch],
        ).gradient(labels[batch])
        return {
            name: grad + _WEIGHT_DECAY * weights[name] for name, grad in grads.items()
        }

    weights = initial_weights(rng, (labels.sum() + 1) / (len(labels) + 2))
    return (
        minimise(weights, compute_gradient, steps, rate=0.02)
        if 0 < labels.sum() < len(labels)
        else weights
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    passage_words: int = 64,
    steps: int = 500,
    seed: int = 42,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model on documents labelled 1 (good) or 0, using a sample capped at ``max_documents`` and ``max_bytes``.

    Null labels and texts without words are ignored; see ``labelled_sample`` for duplicate ids. With only one class,
    the model predicts the smoothed class prior, and with no labels it predicts 0.5.
    """

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        features, bag_sizes = extract_passage_features(texts, passage_words)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(bag_sizes) * FEATURES, features.ravel()
        )

    sample = labelled_sample(
        docs, labels, label_column, max_documents, max_bytes, id_column, text_column
    )
    features_df = sample.select(
        "id",
        "label",
        map_texts("text", extract_flat_features, "array<float>").alias("bag"),
    )
    table = features_df.toArrow().sort_by("id")
    bags = table["bag"].combine_chunks()
    features = bags.flatten().to_numpy().reshape(-1, FEATURES)
    bag_sizes = bags.value_lengths().to_numpy() // FEATURES

    centre = np.zeros(FEATURES, np.float32)
    scale = np.ones(FEATURES, np.float32)
    if len(features):
        centre = features.mean(axis=0)
        scale[:SURFACE_FEATURES] = np.maximum(
            features[:, :SURFACE_FEATURES].std(axis=0), _MIN_SCALE
        )
    is_positive = table["label"].to_numpy() > 0
    weights = _train(
        (features - centre) / scale,
        bag_sizes[bag_sizes > 0],
        is_positive[bag_sizes > 0],
        steps,
        seed,
    )
    return QualityModel(weights, centre, scale, passage_words)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, preserving duplicates and all columns. Null and blank texts score 0."""
    return docs.filter(model.assess(text_column)["score"] >= min_score)
