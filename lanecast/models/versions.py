"""Model persistence. Each save creates a new version, committed by writing its metadata file."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lanecast.models.boosting import GBTModel
from lanecast.sources import filesystem
from lanecast.workspace import run_in_parallel

MODEL_METADATA_FILE = "model.json"


def new_version_path(base_dir: str) -> str:
    return filesystem.join(base_dir, f"{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}")


def find_latest_version(
    spark: SparkSession, base_dir: str, metadata_file: str = MODEL_METADATA_FILE
) -> str | None:
    """Return the path of the latest version with `metadata_file`, skipping incomplete saves."""
    for version in reversed(filesystem.list_names(spark, base_dir)):
        if filesystem.exists(spark, filesystem.join(base_dir, version, metadata_file)):
            return filesystem.join(base_dir, version)
    return None


def write_model(
    path: str, gbt_model: GBTModel, dictionary: DataFrame, **metadata: Any
) -> None:
    """Write the model and its encoding dictionary to a new directory, then write the metadata."""
    spark = dictionary.sparkSession
    run_in_parallel(
        spark,
        lambda: gbt_model.save(filesystem.join(path, "trees")),
        lambda: dictionary.write.parquet(filesystem.join(path, "codes")),
    )
    filesystem.create_text(
        spark, filesystem.join(path, MODEL_METADATA_FILE), json.dumps(metadata)
    )


def read_model(
    spark: SparkSession, path: str, model_class: type[GBTModel], features: Sequence[str]
) -> tuple[GBTModel, DataFrame, Mapping[str, Any]]:
    """Load the output of `write_model`, checking that the model was trained on `features`."""
    metadata = json.loads(
        filesystem.read_text(spark, filesystem.join(path, MODEL_METADATA_FILE))
    )
    if metadata["features"] != list(features):
        raise ValueError(f"The model in {path} was trained on other features")
    gbt_model = model_class.load(filesystem.join(path, "trees"))
    return gbt_model, spark.read.parquet(filesystem.join(path, "codes")), metadata
