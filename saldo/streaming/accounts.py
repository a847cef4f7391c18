"""Streaming ingestion of new and corrected account versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saldo.jobs.loading import quarantine_invalid_rows
from saldo.operators.keyed import keep_latest_by_key
from saldo.plans.account_feed import DateFormats, clean_feed, get_invalid_rows
from saldo.sources.scratch import Staged
from saldo.sources.warehouse import Warehouse
from saldo.streaming import runner
from saldo.tables import TRACKED_ACCOUNTS

# Date formats are declared explicitly because a stream cannot scan all values to infer them.
FEED_DATE_FORMATS = {"data_actual_date": "D.M.Y", "data_actual_end_date": "Y-M-D"}


def stream_accounts(
    feed_df: DataFrame,
    warehouse: Warehouse,
    formats: DateFormats = FEED_DATE_FORMATS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming feed into the account table and quarantine invalid rows.

    Each version is stored with its ``source_line_no``, so the highest line number is kept regardless of arrival order.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        quarantine_invalid_rows(warehouse, get_invalid_rows(batch_df, formats))
        valid_df = (
            clean_feed(batch_df, formats)
            .where("is_valid")
            .withColumnRenamed("line_no", "source_line_no")
        )
        key = list(TRACKED_ACCOUNTS.key)
        columns = TRACKED_ACCOUNTS.columns
        staged = Staged(
            keep_latest_by_key(valid_df.select(columns), key, ["source_line_no"]),
            "versions",
        )
        existing_df = (
            warehouse.read(TRACKED_ACCOUNTS)
            .selectExpr(*key, "source_line_no AS stored_line_no")
            .dropna()
        )
        updates_df = staged.read(warehouse.spark)
        stale_keys_df = (
            updates_df.join(existing_df, key)
            .where("stored_line_no >= source_line_no")
            .select(key)
        )
        warehouse.amend(
            TRACKED_ACCOUNTS, updates_df.join(stale_keys_df, key, "left_anti")
        )
        staged.discard()

    warehouse.create(TRACKED_ACCOUNTS)
    return runner.start("accounts", feed_df, warehouse, upsert_batch, interval)
