"""Initialize a warehouse and validate its tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.constraints import count_constraint_violations, require_constraints
from saldo.operators.schema import union_all
from saldo.session import run_concurrently
from saldo.sources.catalog import register_tables
from saldo.sources.folder import TableSource
from saldo.sources.warehouse import Warehouse
from saldo.tables import WAREHOUSE_TABLES, Table


def create_layers(
    warehouse: Warehouse,
    table_dfs: Mapping[Table, DataFrame] | None = None,
    catalog_prefix: str | None = None,
    validate: bool = False,
) -> None:
    """Create missing tables, then overwrite those listed in ``table_dfs``.

    If ``validate`` is set, no table is overwritten unless every DataFrame satisfies its table's constraints. If
    ``catalog_prefix`` is given, even as an empty string, the layers are also registered as SQL namespaces.
    """
    table_dfs = table_dfs or {}
    for table in WAREHOUSE_TABLES:
        warehouse.create(table)
    if validate:
        run_concurrently(
            warehouse.spark,
            *(
                partial(require_constraints, df, table)
                for table, df in table_dfs.items()
            ),
        )
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.replace, table, df) for table, df in table_dfs.items()),
    )
    if catalog_prefix is not None:
        register_tables(warehouse, catalog_prefix)


def get_table_sizes(
    source: TableSource, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the column count and row count of each table."""

    def get_table_size(table: Table) -> DataFrame:
        df = source.read(table)
        return df.agg(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return union_all(map(get_table_size, tables))


def check_constraints(
    source: TableSource, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Count the rows that violate each table's not-null, length and key constraints."""
    return union_all(
        count_constraint_violations(source.read(table), table) for table in tables
    )
