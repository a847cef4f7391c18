"""Register warehouse tables in the Spark catalog so that they can be queried with SQL."""

from __future__ import annotations

import re
from collections.abc import Sequence

from saldo.functions.parsing import literal
from saldo.sources.files import qualify_path
from saldo.sources.warehouse import Warehouse
from saldo.tables import WAREHOUSE_TABLES, Table


def get_catalog_name(table: Table, prefix: str = "") -> str:
    return f"{prefix}{table.layer}.{table.name}"


def register_tables(
    warehouse: Warehouse, prefix: str = "", tables: Sequence[Table] = WAREHOUSE_TABLES
) -> None:
    """Register each layer as a namespace and each table as an external table, such as ``ds.md_account_d``.

    ``prefix`` is prepended to the layer names to avoid collisions between warehouses. Existing entries are kept
    and refreshed, so call this again after jobs add partitions or streams upsert rows.
    """
    if not re.fullmatch(r"\w*", prefix, re.ASCII):
        raise ValueError(
            f"a catalog prefix has only letters, digits and underscores, unlike {prefix!r}"
        )
    spark = warehouse.spark
    # Qualify the path because the catalog would resolve a relative location against its own directory.
    warehouse = Warehouse(spark, qualify_path(spark, warehouse.root))
    for layer in sorted({table.layer for table in tables}):
        # Use a separate location so that dropping the namespace does not delete the layer's data directory.
        location = literal(f"{warehouse.root}/catalog/{layer}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION {location}")
    for table in tables:
        name = get_catalog_name(table, prefix)
        location = literal(warehouse.path(table))
        columns = ", ".join(
            f"{field.name} {field.type.simpleString()}" for field in table.fields
        )
        partitioning = f"PARTITIONED BY ({table.partition})" if table.partition else ""
        warehouse.create(table)
        warehouse.compact(table)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partitioning} LOCATION {location}"
        )
        if table.partition and warehouse.stored_days(table):
            spark.catalog.recoverPartitions(name)
        else:
            spark.catalog.refreshTable(name)
