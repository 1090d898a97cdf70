"""Data-parallel epochs: every task trains on its own shard and the weights are averaged.

This is local SGD with periodic averaging (Stich, 2019). The training rows are shuffled once into a
table of shards, each of about `sync_steps` batches. An epoch processes that table in *rounds* (the
`leg` column) of one shard per worker. Each round is one Spark job that loads the stored weights,
trains, and stores the average. A task depends only on its shard and those weights, so failed tasks
can safely be retried.

Each shard is serialised as a single row, ready for training. A *worker group* (the `team` column)
shares a file and a task, so rounds never shuffle or decode individual training rows.

Shards and worker groups are determined only by the data and the settings, and each shard gets its
own learner. A larger cluster therefore trains the same model, only faster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from flowsift.config import NetworkSettings
from flowsift.functions.draws import random_index, random_long
from flowsift.models.learner import LayerShape, Learner, LearnerState, view_layers
from flowsift.models.network import Network
from flowsift.models.objectives import Objective, Totals
from flowsift.models.stored_state import (
    MOMENT_ARRAYS,
    PIECE,
    PROGRESS,
    WEIGHT_ARRAYS,
    StoredState,
    store_part,
    to_pieces,
    weighted_mean,
)
from flowsift.operators.vectors import to_matrix
from flowsift.runtime import files
from flowsift.runtime.frames import read_or_empty, stash
from flowsift.runtime.scratch import new_scratch_path
from flowsift.runtime.session import run_concurrently, clone_session, ship_package

# At most this many copies of the weights are averaged at once; more use tree aggregation.
FAN_IN = 8
ROUNDS_PER_FILE = 32

_MAX_WORKERS = 4096
_MIN_BATCHES_PER_SHARD = 2
_MODEL_INPUT = ("CAST(vector AS array<float>) AS vector", "class_no")
_SHARD_SCHEMA = (
    "team int, leg int, worker int, key bigint, inputs binary, classes binary"
)

# Workers share tasks only above this count; each group shuffles a single pre-aggregated mean.
_MIN_WORKER_GROUPS = 24

# Give each large shard its own row group, so that reading one round skips the others.
_SHARD_WRITE_OPTIONS = {
    "parquet.block.size": str(2**18),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#inputs": "false",
    "parquet.column.statistics.enabled#classes": "false",
}

# Read each file in exactly one task, a few shards at a time. AQE has nothing to optimise here.
_ROUND_SPARK_CONF = {
    "spark.sql.files.maxPartitionBytes": str(2**40),
    "spark.sql.files.openCostInBytes": str(2**40),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.adaptive.enabled": "false",
}

# One task averages about this many values, counted over all copies.
_VALUES_PER_PART = 2**21
_WORKERS_PER_MOMENTS = 8


@dataclass(frozen=True)
class TrainingSpec:
    """The layer shapes, objective and hyperparameters for a training run."""

    shapes: Sequence[LayerShape]
    objective: Objective
    settings: NetworkSettings


def worker_count(num_train_rows: int, settings: NetworkSettings) -> int:
    """Return the number of workers that train in parallel.

    Adding workers leaves fewer steps for each. By default the count grows with the square root of
    the batch count, so more data yields both more workers and more steps per worker.
    """
    num_batches = num_train_rows // settings.batch_size
    target_workers = settings.workers or min(math.isqrt(num_batches) // 2, _MAX_WORKERS)
    return max(1, min(target_workers, num_batches // _MIN_BATCHES_PER_SHARD))


class EpochRunner:
    """Runs epochs on DataFrames of `flow_id`, `vector` and `class_no`, and tracks model state."""

    def __init__(
        self,
        course: TrainingSpec,
        state: LearnerState,
        train_df: DataFrame,
        num_train_rows: int,
        validation_df: DataFrame,
    ):
        self._course = course
        self._spark = train_df.sparkSession
        settings = course.settings
        self._workers = worker_count(num_train_rows, settings)
        self._teams = min(
            self._workers, max(_MIN_WORKER_GROUPS, math.ceil(self._workers / FAN_IN))
        )
        rows_per_round = self._workers * settings.sync_steps * settings.batch_size
        self._legs = math.ceil(num_train_rows / rows_per_round)
        self._shard_folder = new_scratch_path(self._spark, "shards")
        self._leg_session = clone_session(self._spark, _ROUND_SPARK_CONF)

        num_parts = math.ceil(self._teams * len(state.parameters) / _VALUES_PER_PART)
        state_dir = new_scratch_path(self._spark, "state")
        self._current = StoredState(state_dir, min(num_parts, self._teams), state.steps)
        self._current.save(state)
        self._epoch_start = self._current

        ship_package(self._spark)
        jobs = [
            partial(self._store_shards, train_df),
            partial(self._store_validation, validation_df),
        ]
        _, self._validation = run_concurrently(self._spark, jobs)
        self._block = cache(self._read_block)

    @property
    def state(self) -> LearnerState:
        """A copy of the current state, read from scratch space."""
        return self._current.load()

    @property
    def weights(self) -> tuple[ArrayLike, ...]:
        """The current parameters and statistics, loaded lazily and valid through the next epoch."""
        return tuple(map(self._current.array, WEIGHT_ARRAYS))

    def train(self, epoch: int, learning_rate: float) -> Totals:
        """Train for one epoch over all training rows."""
        stale_state, self._epoch_start = self._epoch_start, self._current
        self._release(stale_state)
        rng = np.random.default_rng([self._course.settings.seed, epoch])
        rounds = rng.permutation(self._legs)
        return Totals(
            *sum(
                self._train_leg(round_no, epoch, learning_rate) for round_no in rounds
            ).tolist()
        )

    def validate(self, parameters: ArrayLike, statistics: ArrayLike) -> Totals:
        """Evaluate the given weights on the validation set; can run concurrently with training."""
        schema = ", ".join(f"{name} double" for name in Totals._fields)
        evaluate = partial(_evaluate_batches, self._course, (parameters, statistics))
        task_totals = self._validation.mapInArrow(evaluate, schema).collect()
        return Totals(*np.sum(task_totals, axis=0).tolist())

    def _release(self, checkpoint: StoredState) -> None:
        """Delete a checkpoint written by this run, unless it is still in use."""
        if checkpoint not in (self._current, self._epoch_start):
            fs, path = files.get_fs_and_path(self._spark, checkpoint.folder)
            fs.delete(path, True)

    def _store_shards(self, df: DataFrame) -> None:
        """Randomly assign rows to rounds and workers, and write the resulting shards.

        To avoid small files, each file holds one worker group's sorted shards for a block of rounds.
        """
        hash_inputs = (str(self._course.settings.seed), "flow_id", "vector")
        assigned_df = df.selectExpr(
            *_MODEL_INPUT,
            f"{random_long('order', *hash_inputs)} AS key",
            f"int({random_index(str(self._workers), 'worker', *hash_inputs)}) AS worker",
            f"int({random_index(str(self._legs), 'leg', *hash_inputs)}) AS leg",
        ).selectExpr(
            "*",
            f"worker % {self._teams} AS team",
            f"int(leg div {ROUNDS_PER_FILE}) * {self._teams} + worker % {self._teams} AS file_no",
        )
        num_files = self._teams * math.ceil(self._legs / ROUNDS_PER_FILE)
        shards = (
            assigned_df.repartitionById(num_files, "file_no")
            .groupBy("file_no", "leg", "worker")
            .applyInArrow(lambda shard: _pack_shard(shard), _SHARD_SCHEMA)
            .selectExpr("*", f"int(leg div {ROUNDS_PER_FILE}) AS block")
        )
        sorted_df = shards.sortWithinPartitions("block", "leg", "worker")
        sorted_df.write.options(**_SHARD_WRITE_OPTIONS).partitionBy("block").parquet(
            self._shard_folder
        )

    def _store_validation(self, df: DataFrame) -> DataFrame:
        """Materialise the validation set.

        Datasets that train in one round are too small to be split automatically, so they are
        repartitioned.
        """
        df = df.selectExpr(*_MODEL_INPUT)
        return stash(df.repartition(self._workers) if self._legs == 1 else df)

    def _read_block(self, block: int) -> DataFrame:
        block_dir = files.join(self._shard_folder, f"block={block}")
        return read_or_empty(self._leg_session, block_dir, _SHARD_SCHEMA)

    def _train_leg(self, round_no: int, epoch: int, learning_rate: float) -> np.ndarray:
        """Train one round, set the current state to the workers' average and return the totals."""
        shards = self._block(round_no // ROUNDS_PER_FILE).where(f"leg = {round_no}")
        old_state = self._current
        new_state = replace(old_state, folder=new_scratch_path(self._spark, "state"))
        train = partial(
            _train_worker_group, self._course, old_state, learning_rate, epoch
        )
        store = partial(store_part, old_state, new_state, FAN_IN)
        schema = from_arrow_schema(PIECE)
        if self._teams == 1:
            progress_df = shards.mapInArrow(
                lambda batches: store(train(batches)), schema
            )
        else:
            pieces = shards.mapInArrow(train, schema).repartitionById(
                new_state.parts, "part"
            )
            progress_df = pieces.mapInArrow(store, schema)

        totals = np.zeros(len(Totals._fields))
        for progress in progress_df.collect():
            mean = np.frombuffer(progress["mean"])
            self._current = replace(
                new_state, steps=old_state.steps + int(np.rint(mean[0]))
            )
            totals = mean[1:] * progress["rows"]
        self._release(old_state)
        return totals


def _pack_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard by `key` and serialise it into a single row that keeps the minimum key."""
    shard = shard.sort_by("key")
    packed = shard.select(["team", "leg", "worker", "key"]).slice(0, 1)
    arrays = {
        "inputs": to_matrix(shard["vector"]),
        "classes": np.int32(shard["class_no"].to_numpy()),
    }
    for name, values in arrays.items():
        packed = packed.append_column(name, pa.array([values.tobytes()]))
    return packed


def _train_worker_group(
    course: TrainingSpec,
    start: StoredState,
    learning_rate: float,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on each of a group's shards from the same initial state and yield the weighted mean."""
    results: dict[str, list[tuple[np.ndarray, int]]] = {}
    for shard in (row for batch in batches for row in batch.to_pylist()):
        arrays, num_rows = _train_shard(
            course, start.load(), learning_rate, epoch, shard
        )
        for name, values in arrays.items():
            results.setdefault(name, []).append((values, num_rows))
    if results:
        means = {name: weighted_mean(replicas) for name, replicas in results.items()}
        yield from to_pieces(shard["team"], means, start.parts)


def _train_shard(
    course: TrainingSpec,
    state: LearnerState,
    learning_rate: float,
    epoch: int,
    shard: dict,
) -> tuple[dict[str, np.ndarray], int]:
    """Train on one shard, reshuffled every epoch, and return the result arrays and row count."""
    labels = np.frombuffer(shard["classes"], np.int32)
    inputs = np.frombuffer(shard["inputs"], np.float32).reshape(len(labels), -1)
    rng = np.random.default_rng([epoch, abs(shard["key"])])
    learner = Learner(course.shapes, state, course.settings, rng)

    totals = np.zeros(len(Totals._fields))
    mini_batches = _mini_batches(
        rng.permutation(len(inputs)), course.settings.batch_size
    )
    for indices in mini_batches:
        batch = inputs[indices]
        batch_totals, error = course.objective.assess(
            learner.forward(batch), batch, labels[indices]
        )
        learner.step(error, learning_rate)
        totals += batch_totals

    # The optimiser's moments are twice the size of the weights and similar across shards, which
    # are random samples, so only one in every `_WORKERS_PER_MOMENTS` workers emits them.
    names = WEIGHT_ARRAYS + (
        MOMENT_ARRAYS if shard["worker"] % _WORKERS_PER_MOMENTS == 0 else ()
    )
    arrays = {name: getattr(learner.state, name) for name in names}
    arrays[PROGRESS] = np.array([len(mini_batches), *totals / len(inputs)])
    return arrays, len(inputs)


def _mini_batches(indices: np.ndarray, size: int) -> list[np.ndarray]:
    """Split into mini-batches, merging a final one too small for batch norm into the previous."""
    return np.split(indices, range(size, len(indices) - max(size // 8, 1), size))


def _evaluate_batches(
    course: TrainingSpec,
    weights: Sequence[ArrayLike],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network = Network(tuple(view_layers(course.shapes, *map(np.asarray, weights))))
    buffers = network.make_room(
        course.settings.batch_size, network.layers[0].weights.dtype
    )
    totals = np.zeros(len(Totals._fields))
    for batch in batches:
        for start in range(0, batch.num_rows, course.settings.batch_size):
            mini_batch = batch.slice(start, course.settings.batch_size)
            inputs = to_matrix(mini_batch["vector"])
            outputs = network.forward(inputs, buffers)
            totals += course.objective.assess(
                outputs, inputs, mini_batch["class_no"].to_numpy()
            )[0]
    yield pa.record_batch([[total] for total in totals], names=Totals._fields)
