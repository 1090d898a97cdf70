import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from flowsift.llm import queries
from flowsift.llm.lm_scoring import (
    LanguageModelSettings,
    fit_language_model,
    score_texts,
)
from flowsift.llm.log_bilinear import LogBilinear
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    column,
    documents,
    lower_words,
    generate_text,
    read_sample_texts,
)

SMALL_LM_SETTINGS = LanguageModelSettings(
    frequent_words=8, ending_classes=4, shard_tokens=20_000
)


def tokens(text):
    return [*lower_words(text), b""]


def test_query_has_exact_counts_and_beats_baseline_on_held_out_texts(spark, data_dir):
    texts = read_sample_texts(data_dir)
    result = collect_by_doc_id(queries.language_model_scores(spark, data_dir))
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for token in tokens(text)
    )
    total = counts.total()
    assert len(result) == len(texts)
    for doc_id, row in result.items():
        token_counts = [counts[token] for token in tokens(texts[doc_id])]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert (row["held_out"], row["train_tokens"]) == (held_out[doc_id], total)
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (
            row["base_score"] == pytest.approx(base_score, rel=1e-10)
            and row["score"] < 0
        )
    gains = [
        row["score"] - row["base_score"] for row in result.values() if row["held_out"]
    ]
    assert np.mean(np.array(gains) > 0) > 0.9


def test_scores_match_reference_for_any_broadcast_size(spark):
    train_texts = [
        *EDGE_CASE_TEXTS[:8],
        *(generate_text(seed, 300, 60) for seed in range(20)),
    ]
    model = fit_language_model(documents(spark, train_texts), SMALL_LM_SETTINGS)
    counts = Counter(token for text in train_texts for token in tokens(text))
    frequent_words = sorted(counts, key=lambda word: (-counts[word], word))[:8]

    def get_word_class(word):
        return (
            frequent_words.index(word)
            if word in frequent_words
            else 8 + zlib.crc32(word[-3:]) % 4
        )

    class_totals = Counter(range(8, 12))
    for word, count in counts.items():
        class_totals[get_word_class(word)] += count + 1

    def reference_score(text):
        classes = [12, 12, 12, *map(get_word_class, tokens(text))]
        contexts = np.array([classes[2:-1], classes[1:-2], classes[:-3]]).T
        log_probs = model.network.log_probabilities(contexts, np.array(classes[3:]))
        in_class_probs = [
            (counts[word] + 1) / class_totals[get_word_class(word)]
            for word in tokens(text)
        ]
        return (log_probs.sum() + np.log(in_class_probs).sum()) / math.log(10)

    texts = [*EDGE_CASE_TEXTS, generate_text(99, 100_000, 80)]
    for broadcast_bytes in (0, 1000, 10**6):
        scored_df = score_texts(documents(spark, texts), model, broadcast_bytes)
        assert column(scored_df, "score") == pytest.approx(
            list(map(reference_score, texts)), rel=1e-5
        )


def test_training_learns_word_order_and_is_independent_of_partitioning(spark):
    texts = ["one two three four five six " * 300] * 200
    settings = replace(SMALL_LM_SETTINGS, learning_rate=0.05)
    model, repartitioned_model = (
        fit_language_model(documents(spark, texts, n), settings) for n in (1, 7)
    )
    np.testing.assert_allclose(
        model.network.weights, repartitioned_model.network.weights, atol=1e-4
    )
    eval_texts = [
        "one two three four five six " * 9,
        "six one five two four three " * 9,
    ]
    ordered_perplexity, shuffled_perplexity = column(
        score_texts(documents(spark, eval_texts), model), "perplexity"
    )
    assert ordered_perplexity < 2 < 6 < shuffled_perplexity


def test_empty_training_set_yields_no_known_tokens(spark):
    model = fit_language_model(documents(spark, []), SMALL_LM_SETTINGS)
    (row,) = score_texts(documents(spark, ["a b"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.perplexity == pytest.approx(SMALL_LM_SETTINGS.ending_classes)


@pytest.fixture
def network():
    initial = LogBilinear.initial(np.full(5, 0.2), context=2, dimensions=3, seed=0)
    return replace(
        initial, weights=np.random.default_rng(1).normal(0, 0.7, len(initial.weights))
    )


@pytest.mark.parametrize("shift", [0, 2000, -2000])
def test_probabilities_sum_to_one(network, shift):
    network.weights[-5:] += shift
    log_probs = network.log_probabilities(np.tile([5, 2], (5, 1)), np.arange(5))
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences_of_noise_contrastive_loss(network):
    contexts = np.array([[5, 5], [0, 5], [3, 0], [3, 3]])
    targets = np.array([0, 3, 3, 1])
    noise_samples = np.array([[1, 4, 4], [0, 2, 3]])
    log_noise = np.log(3 * np.linspace(0.1, 0.3, 5))

    def loss(weights):
        input_embeddings, context_weights, output_embeddings = np.split(
            weights[:-5].reshape(-1, 3), [6, 12]
        )
        logits = (
            input_embeddings[contexts].reshape(4, 6)
            @ context_weights
            @ output_embeddings.T
            + weights[-5:]
            - log_noise
        )
        noise_logits = np.take_along_axis(
            logits, np.repeat(noise_samples, 2, axis=0), axis=1
        )
        return (
            np.logaddexp(0, -logits[np.arange(4), targets]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    base_weights = network.weights
    perturbations = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (loss(base_weights + delta) - loss(base_weights - delta)) / 2e-6
        for delta in perturbations
    ]
    gradient = network.gradient(contexts, targets, noise_samples, log_noise)
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-4)
