import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from flowsift.llm import kneser_ney, queries
from flowsift.llm.documents import assign_fold
from flowsift.llm.kneser_ney import ALPHABET, KneserNey, ngrams
from flowsift.llm.language_id import (
    LanguageIdSettings,
    fit_language_identifier,
    identify_languages,
)
from flowsift.runtime.frames import create_local_dataframe
from tests.llm.support import collect_by_doc_id, column, documents, read_sample_texts
from tests.support import assert_same_rows, physical_plan, to_pandas


@pytest.fixture(scope="module")
def identifier(spark, data_dir):
    return queries.train_language_identifier(queries.read_corpus(spark, data_dir))


def test_query_is_accurate_on_held_out_texts(spark, data_dir):
    labels_df = queries.read_corpus(spark, data_dir).select("doc_id", "lang")
    result = to_pandas(
        queries.document_languages(spark, data_dir).join(labels_df, "doc_id")
    )
    assert len(result) == labels_df.count() and result.score.between(0, 1).all()
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.rejected.mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    masked_lang = when(assign_fold(4) == 2, "xx").otherwise(col("lang"))
    docs = queries.read_corpus(spark, tiny_dir).withColumn("lang", masked_lang)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(queries.document_languages(spark, str(path)) for path in (tmp_path, tiny_dir))
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    non_alphabetic_texts = [None, "", " \n", "123 456 ?!", "́́ 😀"]
    unknown_language_texts = [
        "Совсем другой язык с другими буквами",
        "这是另一种语言的文本",
        "xkcd qwfp zxcv jyjy " * 5,
    ]
    result = collect_by_doc_id(
        identify_languages(
            documents(spark, [*non_alphabetic_texts, *unknown_language_texts]),
            identifier,
        )
    )
    for doc_id, row in result.items():
        assert row["rejected"]
        if doc_id < len(non_alphabetic_texts):
            assert (row["lang_pred"], row["score"], row["cross_entropy"]) == (
                "und",
                0,
                None,
            )
        else:
            assert row["lang_pred"] in identifier.languages


def test_long_text_is_scored_without_truncation(spark, data_dir, identifier):
    docs = queries.read_corpus(spark, data_dir)
    text_by_lang = dict(
        docs.groupBy("lang").agg(expr("array_join(collect_list(text), ' ')")).collect()
    )
    mixed_df = documents(spark, [text_by_lang["en"] + text_by_lang["de"] * 12])
    assert column(identify_languages(mixed_df, identifier), "lang_pred") == ["de"]
    plan = physical_plan(identify_languages(docs, identifier))
    assert "Exchange" not in plan and plan.count("apply(") == 1


def test_handles_ties_nulls_and_empty_training_set(spark):
    rows = [("abc abd", "b"), ("abc abd", "a"), ("xyz", None), (None, "c"), ("12", "d")]
    train_df = create_local_dataframe(spark, rows, "text string, lang string")
    tied_identifier = fit_language_identifier(train_df)
    (tied,) = identify_languages(documents(spark, ["abc"]), tied_identifier).collect()
    assert (tied.lang_pred, tied.score) == ("a", 0.5)
    empty_identifier = fit_language_identifier(train_df.limit(0))
    (unknown,) = identify_languages(
        documents(spark, ["abc"]), empty_identifier
    ).collect()
    assert (unknown.lang_pred, unknown.score, unknown.rejected) == ("und", 0, False)


def test_pruned_model_respects_max_ngrams_and_stays_accurate(spark, tiny_dir):
    docs = queries.read_corpus(spark, tiny_dir)
    pruned = fit_language_identifier(docs, LanguageIdSettings(max_ngrams=2000))
    assert 1000 < sum(len(model.orders[-1][0].keys) for model in pruned.models) <= 2000
    predictions_df = identify_languages(docs, pruned).join(docs, "doc_id")
    assert predictions_df.where("lang_pred = lang").count() > 0.97 * docs.count()


def test_bits_are_independent_of_window_size(identifier, tiny_dir, monkeypatch):
    texts = pa.array(["", *read_sample_texts(tiny_dir)[:5], "!", "a"])
    baseline = identifier.bits(texts)
    monkeypatch.setattr(kneser_ney, "_WINDOW", 97)
    for actual, expected in zip(identifier.bits(texts), baseline):
        np.testing.assert_allclose(actual, expected)


def test_model_matches_reference_interpolated_kneser_ney():
    ((unique_ngrams, codes, _),) = ngrams(
        pa.array(["The cat, the hat; THAT tattered theatre"]), 3
    )
    model = KneserNey.estimate(unique_ngrams, np.bincount(codes))
    text = "  the cat the hat that tattered theatre "
    counts = {3: Counter(text[i : i + 3] for i in range(len(text) - 2))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def reference_probability(ngram):
        if not ngram:
            return 1 / ALPHABET
        order_counts = counts[len(ngram)]
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return reference_probability(ngram[1:])
        n1, n2 = (list(order_counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        backoff_term = discount * len(context_counts) * reference_probability(ngram[1:])
        return (max(order_counts[ngram] - discount, 0) + backoff_term) / sum(
            context_counts
        )

    for ngram in ("the", "tha", "thx", "xat", "xyz", "  t"):
        bits = model.bits(np.array([list(map(ord, ngram))], np.uint32))
        assert bits == pytest.approx(-math.log2(reference_probability(ngram)))
    th_trigrams = np.array(
        [(ord("t"), ord("h"), code_point) for code_point in range(ALPHABET)], np.uint32
    )
    assert np.exp2(-model.bits(th_trigrams)).sum() == pytest.approx(1)
