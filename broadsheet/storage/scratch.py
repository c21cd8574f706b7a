"""Checkpointing and scratch storage that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from broadsheet.session import is_local
from broadsheet.storage.files import StagingFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it if needed. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if folder is None:
            if not is_local(spark):
                raise ValueError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="broadsheet-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared checkpoint folder."""
    return f"{_get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table, for loops that join a DataFrame to one derived from it.

    A checkpoint inherits the size estimate of its plan. Joins multiply these estimates, so in a loop they
    grow until planning takes longer than execution. A written table reports its actual size.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints loop state like ``materialize_as_table``, deleting each table once the next is written."""

    def __init__(self):
        self._held: StagingFolder | None = None

    def pass_on(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back. This invalidates the DataFrame returned by the previous call."""
        spark = df.sparkSession
        staging = StagingFolder(spark, _get_checkpoint_folder(spark))
        df.write.parquet(staging.path)
        if self._held is not None:
            self._held.discard()
        self._held = staging
        return spark.read.schema(df.schema).parquet(staging.path)
