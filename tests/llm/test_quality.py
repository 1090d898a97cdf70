import math
import random
import zlib

import numpy as np
from pyspark.sql.functions import col, when

from flowsift.llm import queries
from flowsift.llm.documents import assign_fold
from flowsift.llm.quality import (
    QualitySettings,
    SparseRows,
    fit_quality_model,
    train_ftrl,
    score_quality,
)
from flowsift.runtime.frames import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, column, documents, generate_text
from tests.support import physical_plan, to_pandas

LABELS_SCHEMA = "doc_id bigint, label int"


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    labels_df = queries.read_corpus(spark, data_dir, "labels")
    result = to_pandas(
        queries.quality_scores(spark, data_dir).join(labels_df, "doc_id", "left")
    )
    assert len(result) == queries.read_corpus(spark, data_dir).count()
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    positive_rate = result[result.held_out].groupby("quality").predicted.mean()
    assert positive_rate[1] > 0.98 and positive_rate[0] < 0.2


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped_label = when(assign_fold(5) == 0, 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = queries.read_corpus(spark, tiny_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_corpus(spark, tiny_dir)
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_model, baseline_model = (
        queries.train_quality_model(spark, str(path)) for path in (tmp_path, tiny_dir)
    )
    np.testing.assert_allclose(flipped_model.weights, baseline_model.weights)


def test_detects_repetition_of_unseen_words(spark):
    # Synthetic low-quality text: repeat each of the first 20 words ten times.
    def repeat_words(text):
        return " ".join(word for word in text.split()[:20] for _ in range(10))

    texts = [
        (
            repeat_words(generate_text(doc_id, 200))
            if doc_id % 3 == 0
            else generate_text(doc_id, 200)
        )
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)]
    edge_case_labels = [(None, 0), (1, None), (2, 7), (999, 0), *labels[:9]]
    settings = QualitySettings(shard_rows=50, max_training_rows=200)
    labels_df = create_local_dataframe(
        spark, [*labels, *edge_case_labels], LABELS_SCHEMA
    )
    model = fit_quality_model(documents(spark, texts), labels_df, settings)

    unseen_text = generate_text(999, 200).replace("w", "v")
    eval_texts = [
        unseen_text,
        repeat_words(unseen_text),
        f"{unseen_text} {repeat_words(unseen_text) * 3000}",
        *EDGE_CASE_TEXTS,
    ]
    scores = column(score_quality(documents(spark, eval_texts), model), "score")
    assert scores[0] > 0.9 and max(scores[1:3]) < 0.3
    assert len(set(scores[3:7])) == 1 and all(0 <= score <= 1 for score in scores)


def test_every_text_scores_one_half_without_labels(spark, tiny_dir):
    docs = queries.read_corpus(spark, tiny_dir)
    scored_df = score_quality(
        docs, fit_quality_model(docs, create_local_dataframe(spark, [], LABELS_SCHEMA))
    )
    assert scored_df.drop("doc_id").distinct().collect() == [(0.5, 1)]
    assert (
        "Exchange" not in physical_plan(scored_df)
        and physical_plan(scored_df).count("apply(") == 1
    )


def test_updates_match_reference_ftrl_proximal():
    settings = QualitySettings(hash_bits=3, epochs=1, l1=0.4)
    rng = random.Random(0)
    rows = [{j: rng.random() for j in rng.sample(range(8), 3)} for _ in range(40)]
    labels = [float(0 in row) for row in rows]
    z, n = [0.0] * 8, [0.0] * 8

    def compute_weight(j):
        denominator = (settings.beta + math.sqrt(n[j])) / settings.alpha + settings.l2
        return -math.copysign(max(abs(z[j]) - settings.l1, 0), z[j]) / denominator

    for i in np.random.default_rng(settings.seed).permutation(40):
        error = (
            1 / (1 + math.exp(-sum(compute_weight(j) * x for j, x in rows[i].items())))
            - labels[i]
        )
        for j, x in rows[i].items():
            sigma = (
                math.sqrt(n[j] + (error * x) ** 2) - math.sqrt(n[j])
            ) / settings.alpha
            z[j], n[j] = (
                z[j] + error * x - sigma * compute_weight(j),
                n[j] + (error * x) ** 2,
            )

    indices, values = zip(*(item for row in rows for item in row.items()))
    features = SparseRows(np.array(indices), np.array(values), np.arange(41) * 3)
    learned_weights = train_ftrl(features, np.array(labels), settings)
    np.testing.assert_allclose(learned_weights, [compute_weight(j) for j in range(8)])
