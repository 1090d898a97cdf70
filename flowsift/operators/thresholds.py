"""Ensemble strategy and threshold selection across multiple detector runs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.config import EnsembleSettings, validate_selection
from flowsift.functions.literals import array, double, string, strings
from flowsift.functions.scores import RATES, normalized_error, strategies
from flowsift.operators.error_profiles import compute_benign_range
from flowsift.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    percentile_levels,
)
from flowsift.runtime.frames import broadcast_if_small, materialize_summary

CANDIDATE_COLUMNS = ("strategy", "percentile", "threshold")
METRIC_COLUMNS = ("tp", "fp", "fn", "tn", "tpr", "fpr", "prec", "f1")

_SELECTION_INDEX_EXPRS = {"max": "passing - 1", "median": "passing div 2"}


class ThresholdSearch:
    """Grid search over ensemble strategies and candidate thresholds.

    Candidates are high percentiles of each strategy's benign scores. A flow is flagged when its
    score is strictly above the threshold. Each step is computed lazily. Steps that scan the scores
    materialize small per-run summaries, so the scores are only filtered, joined to lookup tables
    and aggregated. Runs without benign rows are excluded.
    """

    def __init__(
        self,
        scores: DataFrame,
        settings: EnsembleSettings = EnsembleSettings(),
        profile: DataFrame | None = None,
        rank_error: float | None = None,
    ):
        """Reuse the benign `profile` if given; set `rank_error` for approximate thresholds."""
        self.scores = scores
        self.settings = settings
        self.strategies = strategies(settings)
        self.profile = materialize_summary(
            compute_benign_range(scores) if profile is None else profile
        )
        self._rank_error = rank_error
        self._all_scores = array(strategy.score() for strategy in self.strategies)
        self._strategy_name = (
            f"{strings(s.name for s in self.strategies)}[strategy_no] AS strategy"
        )
        self._levels = percentile_levels(settings.percentiles)
        self._cuts = dict(zip(self._levels, settings.percentiles))

    @cached_property
    def normalized(self) -> DataFrame:
        """The scores with `ae_score`, the reconstruction error normalized to [0, 1] per run."""
        bounds_df = broadcast_if_small(
            self.profile.select("run_id", "mse_min", "mse_p99")
        )
        return (
            self.scores.join(bounds_df, "run_id")
            .selectExpr(
                "*", f"{normalized_error('ae_mse', 'mse_min', 'mse_p99')} AS ae_score"
            )
            .drop("mse_min", "mse_p99")
        )

    @cached_property
    def strategy_scores(self) -> DataFrame:
        """One row per flow and strategy, with its `score`."""
        return self.normalized.selectExpr(
            "*", f"posexplode({self._all_scores}) AS (strategy_no, score)"
        ).selectExpr("*", self._strategy_name)

    @cached_property
    def all_scores(self) -> DataFrame:
        """One row per flow and `scorer` (a strategy or an individual model), with its `score`."""
        score_exprs = {strategy.name: strategy.score() for strategy in self.strategies}
        score_exprs |= {column: column for column in ("ae_mse", "rf_proba")}
        scorers = array(
            f"struct({string(name)} AS scorer, {expr} AS score)"
            for name, expr in score_exprs.items()
        )
        return self.normalized.selectExpr("*", f"inline({scorers})")

    @cached_property
    def thresholds(self) -> DataFrame:
        """One candidate threshold per run, strategy and percentile."""
        candidates = array(
            f"struct({double(percentile)} AS percentile, {threshold_col} AS threshold)"
            for threshold_col, percentile in self._cuts.items()
        )
        return self._cuts_by_strategy.selectExpr(
            "run_id", self._strategy_name, f"inline({candidates})"
        )

    @cached_property
    def sweep(self) -> DataFrame:
        """Confusion counts and rates for every candidate, computed in one pass over the scores."""
        agg_exprs = [
            "count_if(NOT is_attack) AS benign_rows",
            "count_if(is_attack) AS attack_rows",
        ]
        candidates = []
        for threshold_col, percentile in self._cuts.items():
            agg_exprs.append(f"max({threshold_col}) AS {threshold_col}")
            agg_exprs.append(
                f"count_if(score > {threshold_col} AND is_attack) AS tp_{threshold_col}"
            )
            agg_exprs.append(
                f"count_if(score > {threshold_col} AND NOT is_attack) AS fp_{threshold_col}"
            )
            candidates.append(
                f"struct({double(percentile)} AS percentile, {threshold_col} AS threshold, "
                f"tp_{threshold_col} AS tp, fp_{threshold_col} AS fp)"
            )
        keys = ["run_id", "strategy_no"]
        return materialize_summary(
            self.strategy_scores.join(
                broadcast_if_small(materialize_summary(self._cuts_by_strategy)), keys
            )
            .groupBy(*keys)
            .agg(*map(F.expr, agg_exprs))
            .selectExpr(
                *keys, "benign_rows", "attack_rows", f"inline({array(candidates)})"
            )
            .selectExpr("*", "attack_rows - tp AS fn", "benign_rows - fp AS tn")
            .selectExpr("*", self._strategy_name, *RATES)
        )

    @cached_property
    def best_thresholds(self) -> DataFrame:
        """Each strategy's highest-F1 candidate that passes the quality gates, ranked by F1."""
        quality_filter = (
            f"prec > {double(self.settings.min_precision)} "
            f"AND tpr > {double(self.settings.min_tpr)} "
            f"AND fpr < {double(self.settings.fpr_allowance)} * (100 - percentile) / 100"
        )
        strategy_window = (
            "PARTITION BY run_id, strategy_no ORDER BY f1 DESC, percentile"
        )
        run_window = "PARTITION BY run_id ORDER BY f1 DESC, strategy_no"
        return (
            self.sweep.filter(quality_filter)
            .repartition("run_id")
            .selectExpr("*", f"row_number() OVER ({strategy_window}) AS place")
            .filter("place = 1")
            .drop("place")
            .selectExpr("*", f"row_number() OVER ({run_window}) AS f1_rank")
        )

    def choices(self, *selections: str) -> DataFrame:
        """Return the candidate to deploy for each run and selection method.

        With passing strategies sorted by ascending F1, 'max' selects the last and 'median' the
        middle one. Runs with no passing strategy are omitted.
        """
        for selection in selections:
            validate_selection(selection)
        selection_indices = array(
            f"struct({string(name)} AS selection, {_SELECTION_INDEX_EXPRS[name]} AS wanted)"
            for name in selections
        )
        return (
            self.best_thresholds.selectExpr(
                "*",
                "row_number() OVER (PARTITION BY run_id ORDER BY f1, strategy_no) - 1 AS place",
                "count(*) OVER (PARTITION BY run_id) AS passing",
            )
            .selectExpr("*", f"inline({selection_indices})")
            .filter("place = wanted")
            .select(
                "run_id",
                "selection",
                "strategy_no",
                *CANDIDATE_COLUMNS,
                *METRIC_COLUMNS,
            )
        )

    @cached_property
    def choice(self) -> DataFrame:
        """The candidate to deploy for each run, using the configured selection method."""
        return materialize_summary(self.choices(self.settings.selection))

    @cached_property
    def runs_without_choice(self) -> DataFrame:
        """Runs with no passing strategy, including runs without benign rows."""
        selected_df = broadcast_if_small(self.choice.select("run_id"))
        return (
            self.scores.select("run_id")
            .distinct()
            .join(selected_df, "run_id", "left_anti")
        )

    @cached_property
    def precision_levels(self) -> DataFrame:
        """Precision at every threshold of each run's selected strategy, ignoring quality gates."""
        selected_df = broadcast_if_small(self.choice.select("run_id", "strategy_no"))
        return self.sweep.join(selected_df, ["run_id", "strategy_no"]).selectExpr(
            "run_id",
            "format_string('p%.1f', percentile) AS level_name",
            *CANDIDATE_COLUMNS,
            "prec",
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """Scores plus `ensemble_score`, `is_anomaly` and `outcome`, for calibrated runs only."""
        selected_df = self.choice.select(
            "run_id", "strategy_no", "strategy", "threshold"
        )
        outcome_expr = (
            "if(is_attack, if(is_anomaly, 'tp', 'fn'), if(is_anomaly, 'fp', 'tn'))"
        )
        return (
            self.normalized.join(broadcast_if_small(selected_df), "run_id")
            .selectExpr("*", f"{self._all_scores}[strategy_no] AS ensemble_score")
            .selectExpr("*", "ensemble_score > threshold AS is_anomaly")
            .selectExpr("*", f"{outcome_expr} AS outcome")
            .drop("strategy_no")
        )

    @cached_property
    def _cuts_by_strategy(self) -> DataFrame:
        """Thresholds in wide format, one row per run and strategy, to avoid join fan-out."""
        benign_df = self.strategy_scores.filter("NOT is_attack")
        keys = ["run_id", "strategy_no"]
        if self._rank_error is None:
            return exact_quantiles(benign_df, "score", keys, self._levels).drop("n")
        approx_df = approximate_quantiles(
            benign_df, "score", keys, self._levels, self._rank_error
        )
        return approx_df.drop("n")
