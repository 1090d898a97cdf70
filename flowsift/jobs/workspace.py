"""Directory layout for job outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from flowsift.catalog import validate_year
from flowsift.runtime import files
from flowsift.runtime.scratch import new_scratch_path
from flowsift.sources.model_folder import ModelFolder


@dataclass(frozen=True)
class Workspace:
    """A root directory with subdirectories for tables, models, statistics and exports."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> Workspace:
        """Return a workspace at `out_dir`, or in an application-scoped scratch directory."""
        return cls(
            spark, str(out_dir) if out_dir else new_scratch_path(spark, "workspace")
        )

    def for_year(self, year: int) -> Workspace:
        """Return the nested workspace for a dataset year."""
        return Workspace(self.spark, files.join(self.root, validate_year(year)))

    @property
    def models(self) -> ModelFolder:
        """The directory for fitted parameters, trained models and training checkpoints."""
        return ModelFolder(self.spark, files.join(self.root, "models"))

    def output(self, *parts: object) -> str:
        """Return the path of an output table."""
        return files.join(self.root, "outputs", *parts)

    def statistics(self, *parts: object) -> str:
        """Return the path of a report."""
        return files.join(self.root, "statistics", *parts)

    def export(self, model_id: int) -> str:
        """Return the directory of an exported bundle."""
        return files.join(self.root, "exports", f"bundle-{model_id}")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return files.join(self.root, "streams", name)
