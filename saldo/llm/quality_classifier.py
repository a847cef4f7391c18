"""Quality classifier: a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a weight and a latent vector, and each pairwise interaction is the dot product of two vectors.
The sum over all pairs equals (square of the sum - sum of the squares) / 2, so scoring is linear in the number
of features in a document. The model has a fixed size of under 1 MB and is serialised into the task closure.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.batches import (
    TokenizedTexts,
    to_list_array,
    split_into_blocks,
    map_texts,
    concat_ranges,
    runs,
)
from saldo.llm.corpus import unpack_row
from saldo.llm.expressions import empty_if_null
from saldo.llm.text_statistics import compute_text_counts

# Ratios of text statistics. Each is one-hot encoded into _BINS bins on a log2 scale starting at 2**-8.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_letterless_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_lines", "n_words"),
)
_BINS = 28
_BINS_PER_DOUBLING = 2
_LEAST_RATIO = 2.0**-8

# Feature index layout: hashed words, then binned ratios, then hashed metadata. All indices fit in 16 bits.
_WORD_BUCKETS, _METADATA_BUCKETS = 2**13, 2**10
_METADATA_OFFSET = _WORD_BUCKETS + len(_RATIOS) * _BINS
FEATURE_COUNT = _METADATA_OFFSET + _METADATA_BUCKETS


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the labelled rows collected to the driver (up to 17 KB each)."""

    max_examples: int = 16_000
    rank: int = 8
    steps: int = 500
    batch_size: int = 64
    learning_rate: float = 0.2
    penalty: float = 1e-3
    seed: int = 0


class SparseFeatures:
    """Concatenated feature indices for a batch of documents, with per-document ``counts`` of at least 1.

    Word features are L2-normalised per document, so that they do not dominate the structure features in long texts.
    """

    def __init__(self, indices: np.ndarray, counts: np.ndarray) -> None:
        self.numbers, self.counts = indices, counts
        self.starts = np.cumsum(counts) - counts

    def values(self) -> np.ndarray:
        is_word = self.numbers < _WORD_BUCKETS
        n_words = np.maximum(self.sum(is_word.astype(np.float64)), 1)
        return np.where(is_word, np.repeat(n_words**-0.5, self.counts), 1.0)

    def sum(self, feature_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(feature_values, self.starts)

    def take(self, doc_indices: np.ndarray) -> SparseFeatures:
        return SparseFeatures(
            self.numbers[
                concat_ranges(self.starts[doc_indices], self.counts[doc_indices])
            ],
            self.counts[doc_indices],
        )


@dataclass
class FactorisationMachine:
    """A fitted model. ``metadata`` holds SQL expressions over the corpus, each treated as a categorical feature."""

    weights: np.ndarray
    vectors: np.ndarray
    metadata: Sequence[str] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with ``text`` replaced by a ``score`` from 0 to 1. Empty texts are also scored."""

        def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [self.predict(_extract_features(batch))[0]]

        input_df = docs.select(
            F.struct("*").dropFields("text").alias("row"),
            *_input_columns(self.metadata),
        )
        return unpack_row(
            map_texts(input_df, score_batch, "score double", keep=["row"]),
            score=F.col("score"),
        )

    def predict(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's probability and, per feature, the sum of the document's other scaled vectors."""
        values = features.values()
        scaled_vectors = self.vectors[features.numbers] * values[:, None]
        vector_sums = features.sum(scaled_vectors)
        interactions = (
            np.square(vector_sums).sum(axis=1)
            - features.sum(np.einsum("ij,ij->i", scaled_vectors, scaled_vectors))
        ) / 2
        logits = features.sum(self.weights[features.numbers] * values) + interactions
        return (1 + np.tanh(logits / 2)) / 2, np.repeat(
            vector_sums, features.counts, axis=0
        ) - scaled_vectors


def fit(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train a model to predict ``quality`` (0 or 1) from a seeded sample of ``labels`` joined to ``docs`` on ``doc_id``.

    Null labels are ignored and conflicting labels are averaged. With no labels, every score is 0.5.
    """
    metadata = tuple(metadata)
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id")
    targets = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    sample = (
        targets.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sort_key)
        .limit(config.max_examples)
    )
    labelled_docs = docs.select("doc_id", *_input_columns(metadata)).join(
        F.broadcast(sample), "doc_id"
    )
    features_df = labelled_docs.mapInArrow(
        _featurize_batches, "doc_id long, target double, features array<short>"
    ).distinct()
    examples = (
        features_df.orderBy(sort_key, "features").limit(config.max_examples).toArrow()
    )

    model = FactorisationMachine(
        np.zeros(FEATURE_COUNT), np.zeros((FEATURE_COUNT, config.rank)), metadata
    )
    if examples.num_rows:
        feature_lists = examples["features"].combine_chunks()
        features = SparseFeatures(
            feature_lists.flatten().to_numpy(),
            pc.list_value_length(feature_lists).to_numpy(),
        )
        _fit_adagrad(model, features, examples["target"].to_numpy(), config)
    return model


def _fit_adagrad(
    model: FactorisationMachine,
    features: SparseFeatures,
    targets: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Minimise the L2-regularised logistic loss with mini-batch AdaGrad, updating ``model`` in place."""
    rng = np.random.default_rng(config.seed)
    model.vectors += rng.normal(0, 0.01, model.vectors.shape)
    # Columns: the weight, then the latent vector. A positive initial value prevents a huge first update for rare words.
    squared_grad_sums = np.full((FEATURE_COUNT, 1 + config.rank), 0.01)
    for _ in range(config.steps):
        batch_indices = rng.integers(len(targets), size=config.batch_size)
        batch = features.take(batch_indices)
        probabilities, other_vector_sums = model.predict(batch)
        feature_grads = (
            np.repeat(probabilities - targets[batch_indices], batch.counts)
            * batch.values()
            / config.batch_size
        )
        loss_grads = [
            np.bincount(batch.numbers, feature_grads * factor, FEATURE_COUNT)
            for factor in (1, *other_vector_sums.T)
        ]
        gradient = np.column_stack(loss_grads) + config.penalty * np.column_stack(
            [model.weights, model.vectors]
        )
        squared_grad_sums += np.square(gradient)
        update = config.learning_rate * gradient / np.sqrt(squared_grad_sums)
        model.weights -= update[:, 0]
        model.vectors -= update[:, 1:]


def _input_columns(metadata: Sequence[str]) -> list[Column]:
    hashes = [
        F.xxhash64(F.lit(expression), F.expr(expression).cast("string"))
        for expression in metadata
    ]
    feature_indices = [
        F.pmod(value, F.lit(_METADATA_BUCKETS)) + _METADATA_OFFSET for value in hashes
    ]
    return [
        empty_if_null("text").alias("text"),
        F.array(*feature_indices).cast("array<long>").alias("metadata"),
    ]


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_into_blocks(batches):
        features = _extract_features(batch)
        feature_lists = to_list_array(
            features.numbers.astype(np.int16), features.counts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast("int64"),
                "target": batch["target"],
                "features": feature_lists,
            }
        )


def _extract_features(batch: pa.RecordBatch) -> SparseFeatures:
    words = TokenizedTexts(batch["text"])
    counts = compute_text_counts(batch["text"], words)
    ratios = np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in _RATIOS
        ]
    )
    bins = np.minimum(
        _BINS_PER_DOUBLING * np.log2(np.maximum(ratios / _LEAST_RATIO, 1)), _BINS - 1
    ).astype(np.int64)
    ratio_features = _WORD_BUCKETS + _BINS * np.arange(len(_RATIOS)) + bins
    non_word_features = np.hstack(
        [
            ratio_features,
            batch["metadata"].flatten().to_numpy().reshape(batch.num_rows, -1),
        ]
    )

    flat_word_indices = words.text_of * FEATURE_COUNT + (
        words.hashes() % np.uint64(_WORD_BUCKETS)
    ).astype(np.int64)
    flat_indices = np.sort(
        np.append(
            flat_word_indices,
            np.arange(batch.num_rows)[:, None] * FEATURE_COUNT + non_word_features,
        )
    )
    doc_indices, feature_indices = np.divmod(
        flat_indices[runs(flat_indices)[0]], FEATURE_COUNT
    )
    return SparseFeatures(feature_indices, np.bincount(doc_indices))
