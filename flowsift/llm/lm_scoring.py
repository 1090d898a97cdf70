"""Document scoring with a class-based neural language model over an unbounded vocabulary.

A word's probability is P(class | preceding classes), from a log-bilinear network, times
P(word | class), from counts over the whole training corpus. The most frequent words each get their
own class, and all other words are assigned a class by suffix. The network therefore has a fixed
size, while the counts stay in a table that grows with the corpus.

Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from flowsift.errors import SettingsError
from flowsift.llm import ragged
from flowsift.llm.documents import deduplicate_by_doc_id, slice_batches, texts
from flowsift.llm.log_bilinear import LogBilinear
from flowsift.llm.units import Units, split_lowercase_words
from flowsift.llm.vocabulary import HEAD_BYTES, count_units, sum_over_units
from flowsift.runtime.frames import stash

_SUFFIX_BYTES = 3
_MAX_FREQUENT_WORD_LENGTH = 256


@dataclass(frozen=True)
class LanguageModelSettings:
    """Network size and training hyperparameters."""

    frequent_words: int = 256
    ending_classes: int = 256
    context: int = 3
    dimensions: int = 16
    noise_samples: int = 16
    learning_rate: float = 0.005
    # Training documents are partitioned into shards of about this many tokens, one task per shard.
    shard_tokens: int = 2**20
    warm_up_passes: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if min(value for name, value in vars(self).items() if name != "seed") <= 0:
            raise SettingsError("All sizes and the learning rate must be positive.")


@dataclass(frozen=True)
class WordClasses:
    """One class per `frequent` word, in order, then `endings` suffix classes for other words."""

    frequent: pa.Array
    endings: int

    def __len__(self) -> int:
        return len(self.frequent) + self.endings

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class ID of each word."""
        frequent_ids = (
            pc.index_in(words, value_set=self.frequent).fill_null(-1).to_numpy()
        )
        suffixes = pc.binary_slice(words, -_SUFFIX_BYTES).dictionary_encode()
        suffix_hashes = np.fromiter(
            map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64
        )
        suffix_ids = (
            len(self.frequent)
            + suffix_hashes[suffixes.indices.to_numpy()] % self.endings
        )
        return np.where(frequent_ids >= 0, frequent_ids, suffix_ids).astype(
            np.min_scalar_type(len(self))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `vocabulary` is a materialized table of each `unit` and its `occurrences`."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    classes: WordClasses
    # Per class, the sum of count + 1 over its words. Suffix classes also include one unknown word.
    class_totals: np.ndarray
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Build the vocabulary and train the network on all tokens in the documents.

    Sharding depends only on the data and the settings, so the cluster does not affect the model.
    A null or empty text contributes only the end-of-text token, and empty input gives a uniform
    model. Rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`.
    """
    corpus = texts(deduplicate_by_doc_id(docs))
    vocabulary = stash(count_units(corpus, _tokens))
    short_words = vocabulary.filter(length("unit") <= _MAX_FREQUENT_WORD_LENGTH)
    top_words = short_words.orderBy(desc("occurrences"), "unit").limit(
        settings.frequent_words
    )
    classes = WordClasses(
        top_words.toArrow()["unit"].combine_chunks(), settings.ending_classes
    )

    class_id_udf = arrow_udf(
        lambda words: pa.array(classes.of(words), pa.int32()), "int"
    )
    class_stats = vocabulary.groupBy(class_id_udf("unit")).agg(
        F.sum("occurrences"), count("*")
    )
    token_counts, distinct_counts = np.zeros((2, len(classes)), np.int64)
    for class_id, n_tokens, n_distinct in class_stats.collect():
        token_counts[class_id], distinct_counts[class_id] = n_tokens, n_distinct
    totals = (
        token_counts
        + distinct_counts
        + (np.arange(len(classes)) >= len(classes.frequent))
    )

    train_tokens = int(token_counts.sum())
    n_shards = -(-train_tokens // settings.shard_tokens)
    network = _train(corpus, classes, totals / totals.sum(), n_shards, settings)
    return LanguageModel(
        vocabulary, train_tokens, int(distinct_counts.sum()), classes, totals, network
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Score each document with the language model.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score`, `score` and
    `perplexity`. `score` is the text's log10 probability under the model, and `base_score` is its
    log10 probability under an add-one smoothed unigram model with the same counts. `head_bytes`
    limits the size of the broadcast part of the vocabulary.

    A null or empty text has only the end-of-text token. Rows with a null `doc_id` are dropped and
    the rest are deduplicated by `doc_id`; other columns are ignored. Texts are never truncated, and
    empty input returns no rows.
    """
    classes = model.classes
    network = model.network
    log_totals = np.log(model.class_totals)

    def score_batch(_: pa.RecordBatch, tokens: Units) -> dict[str, np.ndarray]:
        symbols = classes.of(tokens.vocabulary)[tokens.codes]
        log_probs = network.log_probabilities(
            network.contexts(symbols, tokens.offsets), symbols
        )
        class_scores = ragged.segment_sums(
            log_probs - log_totals[symbols], tokens.offsets
        ) / math.log(10)
        return {"n_tokens": tokens.lengths, "class_part": class_scores}

    values = model.vocabulary.selectExpr(
        "*", "1L AS n_known", "log10(occurrences + 1) AS counted"
    )
    score_schema = "n_tokens bigint, class_part double"
    doc_sums = sum_over_units(
        texts(deduplicate_by_doc_id(docs)),
        _tokens,
        values,
        score_batch,
        score_schema,
        head_bytes,
    )
    log_base_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    score = col("counted") + col("class_part")
    return doc_sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("counted") - col("n_tokens") * log_base_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _tokens(values: pa.Array) -> Units:
    return split_lowercase_words(values).ended()


def _train(
    corpus: DataFrame,
    classes: WordClasses,
    prior: np.ndarray,
    n_shards: int,
    settings: LanguageModelSettings,
) -> LogBilinear:
    """Train in up to three rounds: the first shard, then up to an eighth of them, then the rest.

    Within a round, shards train in parallel and their weights are averaged. The early rounds align
    the embedding dimensions across shards; otherwise the embeddings would cancel out when averaged.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = _tokens(batch["text"])
            symbols = classes.of(tokens.vocabulary)[tokens.codes]
            packed = ragged.binary_array(symbols, tokens.offsets)
            yield batch.drop_columns("text").append_column("symbols", packed)

    network = LogBilinear.initial(
        prior, settings.context, settings.dimensions, settings.seed
    )
    shard_id = pmod(xxhash64("doc_id", lit(settings.seed)), lit(max(n_shards, 1)))
    for start, end in pairwise(sorted({0, min(1, n_shards), n_shards // 8, n_shards})):
        round_docs = corpus.withColumn("shard", shard_id).filter(
            col("shard").between(start, end - 1)
        )
        encoded = round_docs.mapInArrow(
            encode_batches, "doc_id bigint, shard bigint, symbols binary"
        )
        epochs = 1 if start else settings.warm_up_passes
        network = _train_leg(encoded, network, prior, epochs, settings)
    return network


def _train_leg(
    encoded: DataFrame,
    network: LogBilinear,
    prior: np.ndarray,
    epochs: int,
    settings: LanguageModelSettings,
) -> LogBilinear:
    def train_shard(shard: pa.Table) -> pa.Table:
        data, offsets = ragged.flatten_bytes(
            shard.sort_by("doc_id")["symbols"].combine_chunks()
        )
        symbols = data.view(np.min_scalar_type(network.symbols))
        contexts = network.contexts(symbols, offsets // symbols.itemsize)
        seed = settings.seed + shard["shard"][0].as_py()
        weights = network.trained(
            contexts,
            symbols,
            prior,
            settings.noise_samples,
            settings.learning_rate,
            epochs,
            seed,
        ).weights
        return pa.table({"tokens": [len(symbols)], "weights": [weights]})

    # An explicit partition count stops adaptive query execution from coalescing small shards.
    n_partitions = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = encoded.repartition(n_partitions, "shard").groupBy("shard")
    avg_weights = (
        shards.applyInArrow(train_shard, "tokens bigint, weights array<float>")
        .select("tokens", posexplode("weights").alias("no", "weight"))
        .groupBy("no")
        .agg(expr("sum(double(weight) * tokens) / sum(tokens) AS weight"))
        .toArrow()
    )
    if not avg_weights.num_rows:
        return network
    return replace(
        network,
        weights=avg_weights.sort_by("no")["weight"].to_numpy().astype(np.float32),
    )
