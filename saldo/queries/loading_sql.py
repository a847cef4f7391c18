"""DuckDB reference SQL for the table-level loading queries.

Queries over CSV files have no reference SQL. The tests compare them with a line-by-line reader instead.
"""

from saldo import tables


def _table_size_sql(table: tables.Table, source_table: str | None) -> str:
    row_count_expr = (
        f"(SELECT count(*) FROM {source_table})" if source_table else "0::BIGINT"
    )
    return (
        f"SELECT '{table.layer}' AS layer, '{table.name}' AS table_name,"
        f" {len(table.fields)} AS column_count, {row_count_expr} AS row_count"
    )


def _constraint_checks_sql(table: tables.Table) -> list[str]:
    key_columns = ", ".join(table.key)
    max_lengths = {
        field.name: 3 if field.is_code else field.max_length or field.cut_to
        for field in table.fields
    }
    rules = [
        (field.name, "not_null", f"WHERE {field.name} IS NULL")
        for field in table.fields
        if field.required
    ]
    rules += [
        (name, "too_long", f"WHERE length({name}) > {limit}")
        for name, limit in max_lengths.items()
        if limit
    ]
    rules += (
        [
            (
                key_columns,
                "duplicate_key",
                f"QUALIFY count(*) OVER (PARTITION BY {key_columns}) > 1",
            )
        ]
        if key_columns
        else []
    )
    return [
        f"SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,"
        f" count(*) AS violations FROM (FROM {table.name} {clause})"
        for column, rule, clause in rules
    ]


ROW_COUNTS = " UNION ALL ".join(
    _table_size_sql(table, table.name) for table in tables.DETAIL_TABLES
)

CREATE_LAYERS = " UNION ALL ".join(
    [
        ROW_COUNTS,
        _table_size_sql(tables.RUNS, "etl_logs"),
        _table_size_sql(tables.REPORT, "f101_archive"),
        *(
            _table_size_sql(table, None)
            for table in (tables.TURNOVER, tables.BALANCES, tables.REPORT_COPY)
        ),
    ]
)

CHECK_CONSTRAINTS = " UNION ALL ".join(
    query for table in tables.DETAIL_TABLES for query in _constraint_checks_sql(table)
)
