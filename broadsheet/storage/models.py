"""Versioned storage for fitted Spark ML models, so that saving a new model never affects one in use."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from broadsheet.storage import files


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save ``model`` as the latest version in ``folder``."""
    with files.StagingFolder(spark, folder) as staging:
        model.write().session(spark).save(staging.path)
        staging.publish(
            f"{folder}/model-{len(files.list_visible_names(spark, folder)):06d}"
        )


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version from ``folder``."""
    names = files.list_visible_names(spark, folder)
    if not names:
        raise FileNotFoundError(f"no model has been saved in {folder}")
    return PipelineModel.read().session(spark).load(f"{folder}/{names[-1]}")
