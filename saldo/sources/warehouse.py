"""Warehouse tables, stored as plain Parquet folders under ``ROOT/LAYER/table=NAME``.

Every replacement uses dynamic partition overwrite. Spark stages the new files and commits them
only after all tasks succeed, so a failed write preserves the existing data and a job can read
the table it is overwriting. The ``table=NAME`` level extends this to tables without a date
partition. The commit itself is not atomic, so run only one job at a time per warehouse.

Streaming jobs upsert a few rows at a time. These are stored alongside the table as
``TableRevisions`` and merged on ``read``.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saldo.functions.dates import is_in_dates
from saldo.operators.schema import conform_to_schema, empty_table
from saldo.session import run_concurrently
from saldo.sources import files
from saldo.sources.amendments import TableRevisions
from saldo.sources.audit import AuditLog
from saldo.tables import RUNS, TABLES_WITH_LINEAGE, Table

_REVISIONS_BEFORE_COMPACTION = 32


class Warehouse:
    """The detail layer, data marts and audit log under one root path. Writes return their row count."""

    def __init__(
        self, spark: SparkSession, root: str, audit: AuditLog | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.export_folder = f"{self.root}/exports"
        self.audit = audit or AuditLog(spark, self.path(RUNS))

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def path(self, table: Table) -> str:
        return f"{self.layer_path(table.layer)}/table={table.name}"

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        files.make_folder(self.spark, self.path(table))

    def stored_days(self, table: Table) -> set[date]:
        """Return the days that have a partition, even an empty one, or pending revisions."""
        revisions = TableRevisions(self.spark, self.root, table).revisions
        return files.list_partition_dates(
            self.spark, self.path(table), table.partition
        ).union(revisions)

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read a table with its revisions applied. With ``days``, other partitions are pruned before file listing."""
        return TableRevisions(self.spark, self.root, table, days).apply_to(
            self._read_files(table, days)
        )

    def _read_files(self, table: Table, days: Collection[date] | None) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        if days is None:
            return reader.parquet(self.path(table)).selectExpr(table.columns)
        if not self.exists(table):
            raise FileNotFoundError(f"{table.name} does not exist in {self.root}")
        existing_days = files.list_partition_dates(
            self.spark, self.path(table), table.partition
        )
        paths = [
            self._day_path(table, day)
            for day in sorted(existing_days.intersection(days))
        ]
        if not paths:
            return empty_table(self.spark, table)
        return (
            reader.option("basePath", self.path(table))
            .parquet(*paths)
            .selectExpr(table.columns)
        )

    def append(self, table: Table, rows: DataFrame) -> int:
        return self._write(table, conform_to_schema(rows, table), "append")["rows"]

    def amend(self, table: Table, rows: DataFrame) -> None:
        """Upsert ``rows`` by key as a new revision, without rewriting existing files. This is idempotent.

        A date partition, or an unpartitioned table, is compacted once it has accumulated enough revisions.
        """
        self.create(table)
        TableRevisions(self.spark, self.root, table).add(conform_to_schema(rows, table))
        self.compact(table, _REVISIONS_BEFORE_COMPACTION)

    def compact(self, table: Table, min_revisions: int = 1) -> None:
        """Merge a table's revisions into its base files, which are the only files external readers see."""
        revisions = TableRevisions(self.spark, self.root, table).revisions
        if days_to_compact := [
            day
            for day, revision_ids in revisions.items()
            if len(revision_ids) >= min_revisions
        ]:
            table, days = TABLES_WITH_LINEAGE.get(table, table), (
                days_to_compact if table.partition else None
            )
            self.overwrite(table, self.read(table, days), days)

    def replace(self, table: Table, rows: DataFrame, gather_days: bool = True) -> int:
        """Overwrite the entire table, creating it if it does not exist."""
        return self.overwrite(
            table, conform_to_schema(rows, table), gather_days=gather_days
        )["rows"]

    def replace_days(
        self,
        table: Table,
        rows: DataFrame,
        days: Collection[date],
        gather_days: bool = True,
    ) -> int:
        """Overwrite the partitions for ``days`` with the matching ``rows``, leaving other partitions unchanged."""
        return self.overwrite(
            table, conform_to_schema(rows, table), days, gather_days=gather_days
        )["rows"]

    def overwrite(
        self,
        table: Table,
        rows: DataFrame,
        days: Collection[date] | None = None,
        gather_days: bool = True,
        **metrics: Column,
    ) -> dict[str, Any]:
        """Overwrite ``days`` or the whole table. Return the observed ``metrics`` and the row count under ``"rows"``.

        ``rows`` must match the table's schema, but may have extra columns for the metrics. Partitions with
        no input rows are cleared, which dynamic partition overwrite alone would not do.

        With ``gather_days=False`` the shuffle is skipped and each task writes one file per day in its input.
        Use this when the data is already evenly distributed.
        """
        existing_days = self.stored_days(table) if table.partition else set()
        if days is not None:
            rows = rows.where(is_in_dates(table.partition, days))
            existing_days = existing_days.intersection(days)
        write_metrics = self._write(
            table,
            rows,
            "overwrite",
            metrics,
            gather_days and (days is None or len(days) > 1),
        )
        self._clear(
            table,
            existing_days.difference(
                map(date.fromisoformat, write_metrics.get("days", ()))
            ),
        )
        TableRevisions(self.spark, self.root, table, days).clear()
        return write_metrics

    def _day_path(self, table: Table, day: date) -> str:
        return f"{self.path(table)}/{table.partition}={day.isoformat()}"

    def _clear(self, table: Table, days: Iterable[date]) -> None:
        def clear_partition(day: date) -> None:
            empty_df = empty_table(self.spark, table).drop(table.partition)
            empty_df.write.mode("overwrite").parquet(self._day_path(table, day))

        run_concurrently(self.spark, *(partial(clear_partition, day) for day in days))

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        mode: str,
        metrics: Mapping[str, Column] | None = None,
        gather_days: bool = True,
    ) -> dict[str, Any]:
        metrics = {"rows": F.count("*"), **(metrics or {})}
        if table.partition:
            metrics["days"] = F.collect_set(table.partition).cast("array<string>")
            if gather_days:
                # Rebalance to avoid small files while still splitting skewed days across tasks.
                rows = rows.hint("rebalance", table.partition)
        # Observe in the write stage, because an upstream stage would double-count if it were retried.
        observation = Observation()
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
        if table.partition:
            writer = rows.selectExpr(table.columns).write.partitionBy(table.partition)
            output_path = self.path(table)
        else:
            output_df = rows.selectExpr(*table.columns, f"'{table.name}' AS `table`")
            writer = output_df.write.partitionBy("table")
            output_path = self.layer_path(table.layer)
        # With the default attempt ID, an append would also commit task output left behind by a killed application.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        writer.mode(mode).options(
            partitionOverwriteMode="dynamic", compression="zstd"
        ).parquet(output_path)
        write_metrics = observation.get
        if not table.partition and not write_metrics["rows"]:
            empty_table(self.spark, table).write.mode(mode).parquet(self.path(table))
        return write_metrics
