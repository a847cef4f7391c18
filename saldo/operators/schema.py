"""Helpers for building DataFrames and conforming them to declared table schemas."""

from __future__ import annotations

import functools
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saldo.session import get_parent_session
from saldo.tables import Field, Table


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Project ``df`` onto a table's schema, matching column names case-insensitively and casting types.

    Missing optional columns are filled with null. Unknown or missing required columns raise ``ValueError``.
    """
    input_cols = {name.lower() for name in df.columns}
    unknown = sorted(input_cols - set(table.columns))
    missing = [
        field.name
        for field in table.fields
        if field.required and field.name not in input_cols
    ]
    if unknown or missing:
        raise ValueError(
            f"rows do not fit {table.name}: unknown columns {unknown}, absent columns {missing}"
        )
    if [(column.name, column.dataType) for column in df.schema] == [
        (field.name, field.type) for field in table.fields
    ]:
        return df
    return df.selectExpr(
        [
            _cast_to_field(field.name if field.name in input_cols else "NULL", field)
            for field in table.fields
        ]
    )


def _cast_to_field(expr: str, field: Field) -> str:
    return f"CAST({expr} AS {field.type.simpleString()}) AS {field.name}"


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    return (
        spark.range(1)
        .selectExpr([_cast_to_field("NULL", field) for field in table.fields])
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, rows: list[dict[str, object]], schema: StructType | None = None
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that no Python worker is needed."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(schema) if schema else None)
    # Use the parent session: createDataFrame activates its session, and a child session must never be active.
    return get_parent_session(spark).createDataFrame(table)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
