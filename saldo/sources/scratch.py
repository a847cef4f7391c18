"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

Writing to storage truncates the lineage, survives executor loss and gives Spark accurate size statistics.
"""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from saldo.session import runs_in_one_process
from saldo.sources.files import ManagedFolder, to_local_path

# Scratch tables are only read by the process that wrote them, so they need no _SUCCESS marker.
_WITHOUT_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


@functools.cache
def _create_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="saldo-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if runs_in_one_process(spark):
        return _create_local_folder()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a folder accessible to all executors. It is deleted when the application exits."""
    folder = ManagedFolder(spark, _shared_folder(spark), f"saldo-{label}")
    folder.remove_at_exit()
    return folder


def create_local_scratch_path(spark: SparkSession, label: str) -> str:
    """Create a local folder and return its OS path. It is deleted when the application exits.

    The folder is created under the checkpoint directory if that is local, otherwise under the system temp directory.
    """
    parent = to_local_path(spark, _shared_folder(spark)) or _create_local_folder()
    folder = ManagedFolder(spark, f"file:{parent}", f"saldo-{label}")
    folder.remove_at_exit()
    return to_local_path(spark, folder.path)


class Staged:
    """A DataFrame materialized as Parquet in a scratch folder.

    Keyword arguments are aggregate expressions to observe during the write; ``metrics`` holds their values.
    """

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        options: Mapping[str, object] | None = None,
        /,
        **metrics: Column,
    ) -> None:
        spark = rows.sparkSession
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        self._folder = create_scratch_folder(spark, label)
        self._schema = rows.schema
        rows.write.options(**_WITHOUT_MARKER, **options or {}).mode("append").parquet(
            self._folder.path
        )
        self.metrics = observation.get if metrics else {}
        self.rows = self.read(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete the staged files early to free space. ``rows`` must not be read afterwards."""
        self._folder.remove()


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. ``options`` are passed to the Parquet writer."""
    return Staged(rows, label, options).rows
