"""Merge-on-read upserts for a keyed table, stored separately until they are compacted into it.

Each batch of changes is written to a ``revision=N`` directory, nested under the date partition if the table has one.
A write stores only the changed rows, and a read returns the highest revision of each key.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators.keyed import keep_latest_by_key, upsert
from saldo.operators.schema import empty_table
from saldo.session import run_concurrently
from saldo.sources import files
from saldo.tables import BIGINT, Field, Table

_REVISION_FIELD = Field("revision", BIGINT)


class TableRevisions:
    """A table's current revisions for ``days`` (default: all). An unpartitioned table uses None as its only day."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        days: Collection[date] | None = None,
    ) -> None:
        self._spark = spark
        self._table = table
        self._path = f"{root}/amendments/{table.name}"
        stored_days = (
            files.list_partition_dates(spark, self._path, table.partition)
            if table.partition
            else {None}
        )
        revisions_by_day = {
            day: self._revisions_of(day)
            for day in (stored_days if days is None else stored_days.intersection(days))
        }
        self.revisions = {
            day: revisions for day, revisions in revisions_by_day.items() if revisions
        }

    def apply_to(self, base_df: DataFrame) -> DataFrame:
        """Upsert the latest revision of each key into ``base_df``, which holds the table's rows for the same days."""
        if not self.revisions:
            return base_df
        reader = self._spark.read.schema(
            self._table.extended(_REVISION_FIELD).schema
        ).option("basePath", self._path)
        changes_df = reader.parquet(*map(self._folder, self.revisions))
        latest_df = keep_latest_by_key(
            changes_df, self._table.key, [_REVISION_FIELD.name]
        ).select(base_df.columns)
        return upsert(base_df, latest_df, self._table.key, replaced=changes_df)

    def add(self, df: DataFrame) -> None:
        """Write ``df`` as the next revision."""
        next_revision = 1 + max(map(max, self.revisions.values()), default=0)
        partition_columns = [self._table.partition] if self._table.partition else []
        writer = (
            df.withColumn(_REVISION_FIELD.name, F.lit(next_revision))
            .hint("rebalance", *partition_columns)
            .write
        )
        writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        writer.partitionBy(*partition_columns, _REVISION_FIELD.name).mode(
            "append"
        ).parquet(self._path)

    def clear(self) -> None:
        """Delete these revisions. Call this after they are compacted into the table or the table is overwritten."""

        def clear_partition(day: date | None) -> None:
            writer = empty_table(
                self._spark, self._table.extended(_REVISION_FIELD)
            ).write.partitionBy(_REVISION_FIELD.name)
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                self._folder(day)
            )

        run_concurrently(
            self._spark, *(partial(clear_partition, day) for day in self.revisions)
        )

    def _folder(self, day: date | None) -> str:
        return f"{self._path}/{self._table.partition}={day}" if day else self._path

    def _revisions_of(self, day: date | None) -> list[int]:
        return list(
            map(
                int,
                files.list_partition_values(
                    self._spark, self._folder(day), _REVISION_FIELD.name
                ),
            )
        )
