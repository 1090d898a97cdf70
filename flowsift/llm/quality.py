"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Each word contributes its lowercase form and its word shape, which encodes case, digits, symbols
and whether it repeats earlier text. Shape features generalize to words and languages that are
missing from the labeled data.

Training runs Follow-the-Regularized-Leader (McMahan et al., 2013) in parallel on shards of the
labeled documents. The loss is convex, so the final model averages the shard weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from flowsift.errors import SettingsError
from flowsift.llm import ragged
from flowsift.llm.documents import (
    deduplicate_by_doc_id,
    prepare_text_tasks,
    slice_batches,
    apply_text_udf,
    texts,
)
from flowsift.llm.units import hashes, words
from flowsift.runtime.frames import broadcast_if_small, broadcast_model, stash

_EXAMPLE_SCHEMA = "doc_id bigint, label double, indices array<int>, values array<float>"
# Word shapes collapse each run of these characters to one placeholder and keep all others.
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)


@dataclass(frozen=True)
class QualitySettings:
    """Feature settings, training sample size and FTRL-Proximal hyperparameters."""

    hash_bits: int = 20
    longest_ngram: int = 2
    # Maximum number of labeled documents to train on, sampled by a hash of their ids.
    max_training_rows: int = 32_768
    # Approximate row and feature value limits per shard, since one task loads a whole shard.
    shard_rows: int = 2048
    shard_values: int = 2**22
    epochs: int = 8
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.longest_ngram,
            self.max_training_rows,
            self.shard_rows,
            self.shard_values,
        )
        if (
            min(*sizes, self.epochs, self.alpha, self.beta) <= 0
            or min(self.l1, self.l2) < 0
        ):
            raise SettingsError(
                "Sizes and rates must be positive, and penalties at least 0."
            )
        if not 1 <= self.hash_bits <= 24:
            raise SettingsError("hash_bits must lie between 1 and 24.")


class SparseRows(NamedTuple):
    """CSR matrix. Row `i` spans `offsets[i]:offsets[i + 1]` and has no duplicate `indices`."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hash bucket."""

    settings: QualitySettings
    weights: np.ndarray

    def scores(self, text_array: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        features = hashed_ngrams(text_array, self.settings)
        logits = ragged.segment_sums(
            self.weights[features.indices] * features.values, features.offsets
        )
        return pa.array(_sigmoid(logits))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit the model on documents labeled 0 or 1 in `labels` (columns `doc_id` and `label`).

    Other labels, including null, are ignored. Multiple labels for a document are averaged. With no
    labeled documents, every text scores 0.5. The model is independent of cluster configuration.
    """
    prepare_text_tasks(docs.sparkSession)
    corpus = texts(deduplicate_by_doc_id(docs))
    doc_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    hash_ordered = doc_labels.join(corpus, "doc_id", "semi").orderBy(
        xxhash64("doc_id", lit(settings.seed))
    )
    sample = stash(hash_ordered.limit(settings.max_training_rows))

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            indices, values, offsets = hashed_ngrams(batch["text"], settings)
            batch = batch.drop_columns("text")
            batch = batch.append_column("indices", ragged.list_array(indices, offsets))
            yield batch.append_column("values", ragged.list_array(values, offsets))

    labeled_docs = corpus.join(broadcast_if_small(sample), "doc_id")
    training_df = stash(labeled_docs.mapInArrow(extract_features, _EXAMPLE_SCHEMA))
    n_rows, n_values = training_df.selectExpr(
        "count(*)", "coalesce(sum(size(indices)), 1)"
    ).first()
    n_shards = math.ceil(
        max(n_rows / settings.shard_rows, n_values / settings.shard_values)
    )

    def train_shard(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("doc_id")
        indices, values = (
            examples[name].combine_chunks() for name in ("indices", "values")
        )
        offsets = ragged.lengths_to_offsets(indices.value_lengths().to_numpy())
        features = SparseRows(
            indices.flatten().to_numpy(), values.flatten().to_numpy(), offsets
        )
        weights = train_ftrl(features, examples["label"].to_numpy(), settings)
        nonzero = np.flatnonzero(weights)
        return pa.table(
            {"index": nonzero, "weight": weights[nonzero] * len(examples) / n_rows}
        )

    mean_weights = (
        training_df.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "index bigint, weight double")
        .groupBy("index")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(2**settings.hash_bits)
    weights[mean_weights["index"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(settings, weights)


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return a column with the probability that `text` is high quality."""
    model_bc = broadcast_model(spark, model)
    return apply_text_udf(
        spark, lambda text_array: model_bc.value.scores(text_array), "double"
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if score >= threshold) per row, with no shuffle.

    Null, empty and blank texts are all scored as having no words. Null and duplicate ids are
    allowed, and other columns are ignored. Texts are never truncated, and empty input returns
    no rows.
    """
    scored = docs.select(
        "doc_id", quality_score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def hashed_ngrams(text_array: pa.Array, settings: QualitySettings) -> SparseRows:
    """Extract features: a bias term, a length bucket, and hashed word and word shape n-grams.

    Each n-gram's value is the square root of its count divided by the word count, so each n-gram
    type has unit L2 norm regardless of text length.
    """
    units = words(text_array)
    vocabulary = units.vocabulary.cast(pa.string())
    offsets = units.offsets
    row_ids = np.arange(len(text_array), dtype=np.uint64)
    word_row_ids = np.repeat(row_ids, units.lengths)
    word_hashes = hashes(pc.utf8_lower(vocabulary).cast(pa.binary()))[units.codes]
    for pattern, replacement in _WORD_SHAPE_RULES:
        vocabulary = pc.replace_substring_regex(vocabulary, pattern, replacement)
    is_repeated_word = word_hashes == ragged.segment_lag(word_hashes, offsets, 1, 0)
    is_repeated_trigram = pd.Index(
        _ngram_hashes(word_hashes, offsets, 3)[-1] + word_row_ids
    ).duplicated()
    shape_hashes = (
        ~hashes(vocabulary.cast(pa.binary()))[units.codes]
        + is_repeated_word
        + np.uint64(2) * is_repeated_trigram
    )

    bits = np.uint64(settings.hash_bits)
    keys = [
        word_row_ids << bits | ngrams >> (64 - bits)
        for sequence in (word_hashes, shape_hashes)
        for ngrams in _ngram_hashes(sequence, offsets, settings.longest_ngram)
    ]
    # Index 0 is the bias term, followed by the length buckets.
    length_buckets = (np.frexp(units.lengths)[1] + 1).astype(np.uint64) % (1 << bits)
    indicator_keys = np.concatenate([row_ids << bits, row_ids << bits | length_buckets])
    keys, counts = np.unique(
        np.concatenate([*keys, indicator_keys]), return_counts=True
    )
    feature_row_ids = (keys >> bits).astype(np.int64)
    frequencies = counts / np.maximum(units.lengths, 1)[feature_row_ids]
    frequencies[np.searchsorted(keys, indicator_keys)] = 1
    return SparseRows(
        (keys % (1 << bits)).astype(np.int32),
        np.sqrt(frequencies, dtype=np.float32),
        ragged.lengths_to_offsets(np.bincount(feature_row_ids)),
    )


def train_ftrl(
    features: SparseRows, labels: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Train weights with FTRL-Proximal, visiting each row once per epoch in seeded random order."""
    linear, grad_sq_sum = np.zeros((2, 2**settings.hash_bits))

    def compute_weights(linear: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = linear - np.clip(linear, -settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for row in rng.permutation(len(labels)):
            span = slice(features.offsets[row], features.offsets[row + 1])
            indices = features.indices[span].astype(np.intp)
            values = features.values[span]
            old_linear = linear[indices]
            old_grad_sq_sum = grad_sq_sum[indices]
            grad_norm = np.sqrt(old_grad_sq_sum)
            weights = compute_weights(old_linear, grad_norm)
            gradient = (_sigmoid(weights @ values) - labels[row]) * values
            grad_sq_sum[indices] = new_grad_sq_sum = (
                old_grad_sq_sum + gradient * gradient
            )
            sigma = (np.sqrt(new_grad_sq_sum) - grad_norm) / settings.alpha
            linear[indices] = old_linear + gradient - sigma * weights
    return compute_weights(linear, np.sqrt(grad_sq_sum))


def _ngram_hashes(
    sequence: np.ndarray, offsets: np.ndarray, max_n: int
) -> list[np.ndarray]:
    """Hash the n-gram ending at each position, for each n from 1 to `max_n`."""
    ngrams = [ragged.mix64(sequence)]
    for _ in range(max_n - 1):
        ngrams.append(
            ragged.mix64(
                ragged.segment_lag(ngrams[-1], offsets, 1, ragged.GOLDEN_GAMMA)
                + sequence
            )
        )
    return ngrams


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
