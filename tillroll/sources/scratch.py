"""Scratch storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import set_default_configs
from tillroll.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed after materialization, but by default Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, or for a trial run a temporary folder that is deleted on application exit."""
    return str(output) if output else _create_scratch_folder(spark, "output").location


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, so it is computed only once.

    The result survives executor loss, has a truncated lineage, supports column pruning downstream, and
    gives the planner accurate size statistics for broadcast decisions.
    """
    spark = frame.sparkSession
    return _materialize(spark, frame, _create_scratch_folder(spark, "step"))


class Workspace:
    """Context manager that tracks a computation's materialized intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, files.TemporaryFolder] = {}

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` for the lifetime of the workspace."""
        folder = _create_scratch_folder(self._spark, "step")
        materialized_df = _materialize(self._spark, frame, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, materialized_df: DataFrame) -> None:
        """Delete an intermediate result early, such as the output of a previous loop iteration."""
        self._folders.pop(materialized_df).remove()

    def hand_over(self, materialized_df: DataFrame) -> DataFrame:
        """Exclude a final result from cleanup so it outlives the workspace."""
        del self._folders[materialized_df]
        return materialized_df

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        for materialized_df in list(self._folders):
            self.release(materialized_df)


@contextmanager
def materialized_briefly(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` for ``spark`` to read, and delete it on exit. Intended for jobs that run indefinitely."""
    folder = _create_scratch_folder(spark, "step")
    try:
        yield _materialize(spark, frame, folder)
    finally:
        folder.remove()


def _materialize(
    spark: SparkSession, frame: DataFrame, folder: files.TemporaryFolder
) -> DataFrame:
    path = files.child(folder.location, "rows")
    applied_configs = set_default_configs(frame.sparkSession, SHUFFLE_CLEANUP_SETTINGS)
    try:
        frame.write.parquet(path)
    finally:
        for name in applied_configs:
            frame.sparkSession.conf.unset(name)
    return spark.read.schema(frame.schema).parquet(files.escape_glob(path))


def _create_scratch_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    return files.TemporaryFolder(
        spark, _get_checkpoint_root(spark), f"tillroll-{label}"
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()
