"""Validation of the not-null, length and unique key constraints that Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.parsing import CODE_LENGTH
from saldo.tables import Table


class ConstraintError(ValueError):
    """Raised when rows violate a table's declared constraints."""


def count_constraint_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Count the violations in ``rows`` in a single scan, returning one row per table constraint.

    For ``duplicate_key``, every row whose key occurs more than once counts as a violation.
    """
    rules = {}
    for field in table.fields:
        if field.required:
            rules[field.name, "not_null"] = F.col(field.name).isNull()
        if max_length := (
            CODE_LENGTH if field.is_code else field.max_length or field.cut_to
        ):
            rules[field.name, "too_long"] = F.length(field.name) > max_length

    count_exprs = [
        F.count_if(is_violated).alias(f"rule_{index}")
        for index, is_violated in enumerate(rules.values())
    ]
    counts_by_key = rows.groupBy(*table.key).agg(
        F.count("*").alias("copies"), *count_exprs
    )
    totals = {rule: F.sum(f"rule_{index}") for index, rule in enumerate(rules)}
    if table.key:
        totals[", ".join(table.key), "duplicate_key"] = F.sum(
            F.when(F.col("copies") > 1, F.col("copies"))
        )
    results = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule_name"),
            F.coalesce(total, F.lit(0)).alias("violations"),
        )
        for (column, rule), total in totals.items()
    ]
    return counts_by_key.agg(F.array(*results).alias("findings")).select(
        F.lit(table.name).alias("table_name"), F.inline("findings")
    )


def require_constraints(rows: DataFrame, table: Table) -> None:
    """Raise ``ConstraintError`` if ``rows`` violate any of the table's constraints."""
    violations = (
        count_constraint_violations(rows, table)
        .where(F.col("violations") > 0)
        .collect()
    )
    if violations:
        details = ", ".join(
            f"{row.rule_name} of {row.column_name} in {row.violations} rows"
            for row in violations
        )
        raise ConstraintError(f"{table.name} breaks {details}")
