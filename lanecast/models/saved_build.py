"""Persisted build artifacts, used to refresh outputs from newer orders without retraining."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanecast.models import versions
from lanecast.models.delivery import LateDeliveryClassifier
from lanecast.models.demand import DemandRegressor
from lanecast.operators.kpis import BuildLabels
from lanecast.sources import filesystem
from lanecast.workspace import run_in_parallel

_METADATA_FILE = "build.json"
_TABLES = ("metrics", "importance", "exposure")


@dataclass(frozen=True)
class SavedBuild:
    """Both models with their metrics, feature importance, initial exposure and build options.

    Artifacts are versioned together, so a refresh never mixes two builds. The classifier is stored
    at the root of the version directory, where the open-order scoring jobs expect it.
    """

    delivery: LateDeliveryClassifier
    demand: DemandRegressor
    metrics: DataFrame
    importance: DataFrame
    exposure: DataFrame
    series: int | None
    labels: BuildLabels

    def save(self, model_dir: str) -> None:
        """Save a new version in `model_dir`. The previous one stays active until this completes."""
        spark = self.metrics.sparkSession
        version = versions.new_version_path(model_dir)
        artifact_path = partial(filesystem.join, version)
        run_in_parallel(
            spark,
            partial(self.demand.write, artifact_path("demand")),
            *(
                partial(getattr(self, name).write.parquet, artifact_path(name))
                for name in _TABLES
            ),
        )
        self.delivery.write(version)
        options = {"series": self.series, "labels": asdict(self.labels)}
        filesystem.create_text(
            spark, artifact_path(_METADATA_FILE), json.dumps(options)
        )

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return (
            versions.find_latest_version(spark, model_dir, _METADATA_FILE) is not None
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SavedBuild:
        """Load the latest build from `model_dir`."""
        version = versions.find_latest_version(spark, model_dir, _METADATA_FILE)
        if version is None:
            raise FileNotFoundError(f"No build has saved its models in {model_dir}")
        artifact_path = partial(filesystem.join, version)
        artifacts = run_in_parallel(
            spark,
            partial(LateDeliveryClassifier.read, spark, version),
            partial(DemandRegressor.read, spark, artifact_path("demand")),
            *(partial(spark.read.parquet, artifact_path(name)) for name in _TABLES),
        )
        options = json.loads(filesystem.read_text(spark, artifact_path(_METADATA_FILE)))
        return cls(*artifacts, options["series"], BuildLabels(**options["labels"]))
