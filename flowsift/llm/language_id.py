"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy (bits per character). A trial fit
holds out 10% of the training texts to calibrate the confidence score and the threshold for
rejecting texts in unknown languages. The final fit uses all texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, pmod, xxhash64

from flowsift.errors import SettingsError
from flowsift.llm import ragged
from flowsift.llm.documents import (
    prepare_text_tasks,
    slice_batches,
    apply_text_udf,
    sanitize_text,
)
from flowsift.llm.groups import select_top_within_budget
from flowsift.llm.kneser_ney import KneserNey, ngrams
from flowsift.llm.vocabulary import pre_aggregate
from flowsift.runtime.frames import broadcast_model, collect_bounded, stash

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_MAX_LANGUAGES = 1024
_TEMPERATURES = 2.0 ** np.arange(0, 6.5, 0.5)
_STEPS_PER_BIT = 32
_MAX_CALIBRATION_CELLS = 1_000_000
# Length in characters at which sampling noise and topic add equally to cross-entropy variance.
_NOISY_LENGTH = 64


@dataclass(frozen=True)
class LanguageIdSettings:
    """Model size and rejection threshold settings."""

    order: int = 4
    # Model size limit. Above it, n-grams with the lowest frequency in their language are pruned.
    max_ngrams: int = 1_000_000
    # Acceptable false rejection rate for texts in known languages.
    false_rejections: float = 0.001
    # Minimum rejection margin in bits above the baseline, even if calibration variance is low.
    least_margin: float = 1.0

    def __post_init__(self) -> None:
        if min(self.order, self.max_ngrams) < 1 or not 0 <= self.false_rejections < 1:
            raise SettingsError(
                "Sizes must be at least 1, and false_rejections from 0 to below 1."
            )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and baseline cross-entropies, sorted alphabetically by language."""

    order: int
    languages: tuple[str, ...]
    models: tuple[KneserNey, ...]
    usual_bits: np.ndarray
    margin: float = np.inf
    temperature: float = 1.0

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total bits under each model, and its length in characters."""
        totals = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts))
        for distinct, codes, offsets in ngrams(texts, self.order):
            lengths += np.diff(offsets)
            for i, model in enumerate(self.models):
                totals[:, i] += ragged.segment_sums(
                    model.bits(distinct)[codes], offsets
                )
        return totals, np.maximum(lengths, 1)

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text. See `identify_languages` for the output fields."""
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        entropies = np.full(len(texts), np.nan)
        rejected = ~has_letter
        if self.languages and has_letter.any():
            total_bits, lengths = self.bits(texts.filter(has_letter))
            best = total_bits.argmin(axis=1)
            entropy = total_bits.min(axis=1) / lengths
            labels[has_letter], entropies[has_letter] = (
                np.array(self.languages, object)[best],
                entropy,
            )
            scores[has_letter] = _posteriors(total_bits, self.temperature).max(axis=1)
            rejected[has_letter] = (
                _excess_entropy(entropy, self.usual_bits[best], lengths) > self.margin
            )
        columns = [
            pa.array(labels, pa.string()),
            scores,
            pa.array(entropies, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            [*columns, rejected], ["lang_pred", "score", "cross_entropy", "rejected"]
        )


def fit_language_identifier(
    docs: DataFrame, settings: LanguageIdSettings = LanguageIdSettings()
) -> LanguageIdentifier:
    """Train on the full `text` of every row with a non-null `lang` and at least one letter.

    Rows are not deduplicated. If no rows qualify, the identifier has no languages. If the holdout
    set is empty, it never rejects a text that contains a letter.
    """
    spark = docs.sparkSession
    prepare_text_tasks(spark)
    examples = (
        docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
        .where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("held_back", pmod(xxhash64("text"), lit(10)) == 0)
    )
    counts = stash(_count_ngrams(examples, settings.order))
    lang_sizes = counts.groupBy("lang").agg(F.sum("everywhere").alias("size"))
    lang_sizes = collect_bounded(lang_sizes, _MAX_LANGUAGES, "languages")
    languages = tuple(sorted(lang_sizes["lang"].to_pylist()))
    if not languages:
        return LanguageIdentifier(settings.order, (), (), np.zeros(0))
    with_sizes = counts.join(broadcast(spark.createDataFrame(lang_sizes)), "lang")
    top_ngrams = select_top_within_budget(
        with_sizes, expr("everywhere / size"), lit(1), settings.max_ngrams
    ).toArrow()

    def fit_from_counts(count_col: str) -> LanguageIdentifier:
        models = []
        for language in languages:
            lang_ngrams = top_ngrams.filter(pc.field("lang") == language)
            grams = ragged.flatten_bytes(lang_ngrams["gram"].combine_chunks())[0].view(
                "<u4"
            )
            grams = grams.reshape(-1, settings.order)
            models.append(KneserNey.estimate(grams, lang_ngrams[count_col].to_numpy()))
        return LanguageIdentifier(
            settings.order, languages, tuple(models), np.zeros(len(models))
        )

    calibrated = _calibrate(
        fit_from_counts("in_trial"), examples.where("held_back"), settings
    )
    return replace(calibrated, models=fit_from_counts("everywhere").models)


def predict_language(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    """Return the `identify_languages` prediction as a struct column, for any table with `text`."""
    model_bc = broadcast_model(spark, identifier)
    return apply_text_udf(
        spark, lambda texts: model_bc.value.verdicts(texts), _PREDICTION_SCHEMA
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict the language of each row without a shuffle.

    Returns `doc_id`, `lang_pred`, `score`, `cross_entropy` and `rejected`. `lang_pred` is the most
    likely known language, with ties broken alphabetically, and `score` is its posterior probability
    among the known languages. `rejected` is true if even that language fits too poorly.

    Null texts and texts without letters are labelled `und` with score 0 and rejected. If the
    identifier has no languages, all other texts are also `und` but not rejected. Null and duplicate
    ids are allowed; other columns are ignored. Texts are never truncated, and empty input returns
    no rows.
    """
    prediction = predict_language(docs.sparkSession, identifier).alias("verdict")
    return docs.select("doc_id", prediction).select("doc_id", "verdict.*")


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count each `gram` per `lang`, in total (`everywhere`) and excluding holdout (`in_trial`)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches):
            for language in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                in_trial = ~lang_batch["held_back"].to_numpy(zero_copy_only=False)
                for distinct, codes, offsets in ngrams(lang_batch["text"], order):
                    trial_codes = codes[np.repeat(in_trial, np.diff(offsets))]
                    gram_offsets = np.arange(len(distinct) + 1) * order
                    yield pa.table(
                        {
                            "lang": pa.repeat(language, len(distinct)),
                            "gram": ragged.binary_array(
                                distinct.reshape(-1), gram_offsets
                            ),
                            "everywhere": np.bincount(codes),
                            "in_trial": np.bincount(
                                trial_codes, minlength=len(distinct)
                            ),
                        }
                    )

    counts = examples.mapInArrow(
        lambda batches: pre_aggregate(count_partition(batches), ["lang", "gram"]),
        "lang string, gram binary, everywhere bigint, in_trial bigint",
    )
    return counts.groupBy("lang", "gram").agg(
        F.sum("everywhere").alias("everywhere"), F.sum("in_trial").alias("in_trial")
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, settings: LanguageIdSettings
) -> LanguageIdentifier:
    """Calibrate baseline cross-entropy, margin and temperature from a holdout set histogram."""
    model_bc = broadcast_model(holdout.sparkSession, identifier)
    keys = ["language", "log_length", "step"]
    loss_cols = [f"loss_{i}" for i in range(len(_TEMPERATURES))]

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bits, lengths = model_bc.value.bits(batch["text"])
            labels = pc.index_in(
                batch["lang"], pa.array(model_bc.value.languages)
            ).to_numpy()
            steps = np.ceil(bits.min(axis=1) / lengths * _STEPS_PER_BIT)
            cells = np.array(
                [bits.argmin(axis=1), np.rint(np.log2(lengths)), steps], np.int64
            )
            # Use squared error so a few mislabelled texts cannot lower every confidence score.
            rows = np.arange(len(batch))
            errors = [
                (1 - _posteriors(bits, temp)[rows, labels]) ** 2
                for temp in _TEMPERATURES
            ]
            yield pa.record_batch([*cells, *errors], [*keys, *loss_cols])

    schema = ", ".join(
        [f"{key} bigint" for key in keys] + [f"{name} double" for name in loss_cols]
    )
    aggs = [count("*").alias("texts"), *(F.sum(name).alias(name) for name in loss_cols)]
    histogram = holdout.mapInArrow(score_partition, schema).groupBy(*keys).agg(*aggs)
    cells = collect_bounded(
        histogram, _MAX_CALIBRATION_CELLS, "calibration cells"
    ).to_pandas()
    if cells.empty:
        return identifier
    cells["bits"] = cells.step / _STEPS_PER_BIT
    # Languages without calibration texts keep an infinite baseline, so they are never rejected.
    baseline = np.full(len(identifier.languages), np.inf)
    for language, lang_cells in cells.groupby("language"):
        baseline[language] = _weighted_quantile(lang_cells.bits, lang_cells.texts, 0.5)
    excess = _excess_entropy(
        cells.bits, baseline[cells.language], 2.0**cells.log_length
    )
    threshold = _weighted_quantile(excess, cells.texts, 1 - settings.false_rejections)
    margin = max(threshold, settings.least_margin)
    temperature = _TEMPERATURES[cells[loss_cols].sum().round(9).argmin()]
    return replace(
        identifier, usual_bits=baseline, margin=margin, temperature=temperature
    )


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    return float(np.quantile(values, quantile, weights=weights, method="inverted_cdf"))


def _excess_entropy(
    entropy: np.ndarray, baseline: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return cross-entropy above the baseline, scaled down for short, higher-variance texts."""
    return (entropy - baseline) / np.sqrt(1 + _NOISY_LENGTH / lengths)


def _posteriors(total_bits: np.ndarray, temperature: float) -> np.ndarray:
    odds = np.exp2((total_bits.min(axis=1, keepdims=True) - total_bits) / temperature)
    return odds / odds.sum(axis=1, keepdims=True)
