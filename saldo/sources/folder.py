"""Read-only access to tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.dates import is_in_dates
from saldo.sources import files
from saldo.tables import Table


class TableSource(Protocol):
    """A source of input tables for a job, such as a warehouse or a folder of Parquet tables."""

    spark: SparkSession

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``days`` if it is partitioned by date."""


class TableFolder:
    """A folder that stores each table as ``NAME.parquet``, either a single file or a folder of files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        return df if days is None else df.where(is_in_dates(table.partition, days))

    def stream(self, table: Table, max_files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        path = self.path(table)
        if files.is_file(self.spark, path):
            # The streaming file source only accepts a single file if its path is a glob pattern.
            path = f"{self.root}/{{{table.name}}}.parquet"
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        return reader.parquet(path)
