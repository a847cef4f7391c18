"""Consolidation of branch reports into a bank-wide trial balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import zero_if_null, to_total
from saldo.operators.keyed import keep_latest_by_key
from saldo.tables import REPORT, REPORT_SECTIONS


def consolidate(records: DataFrame) -> DataFrame:
    """Aggregate report records by month and ledger account. Each ``delivery_id`` identifies a branch.

    Records with a null month or ledger account are dropped. The rest are deduplicated by branch, month and ledger
    account, keeping the last record. Totals are recomputed because manual edits leave them stale.
    """

    def sum_section(section: str) -> list[Column]:
        rouble = zero_if_null(f"{section}_rub")
        foreign = zero_if_null(f"{section}_val")
        amounts = {"rub": rouble, "val": foreign, "total": rouble + foreign}
        return [
            to_total(F.sum(value)).alias(f"{section}_{suffix}")
            for suffix, value in amounts.items()
        ]

    deduplicated = keep_latest_by_key(
        records.dropna(subset=REPORT.key),
        ["delivery_id", *REPORT.key],
        ["file_name", "line_no"],
    )
    return deduplicated.groupBy(*REPORT.key).agg(
        F.max("to_date").alias("to_date"),
        F.min("chapter").alias("chapter"),
        F.min("characteristic").alias("characteristic"),
        *(measure for section in REPORT_SECTIONS for measure in sum_section(section)),
        F.count("*").alias("branches"),
    )
