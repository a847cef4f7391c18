"""Validation of delivered files against table schemas, and parsing into typed rows."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions import parsing
from saldo.functions.parsing import DEFAULT_DATE, array_literal, empty_to_null, literal
from saldo.operators.keyed import keep_latest_by_key
from saldo.operators.schema import union_all
from saldo.sources.deliveries import FILE_KEY, FileSet
from saldo.tables import BIGINT, DATE, DETAIL_TABLES, KEYED_DETAIL_TABLES, Field, Table

# Record-level validation error types.
ERROR_TYPES = SURPLUS, MISSING, TOO_LONG, BAD_NUMBER = (
    "surplus_fields",
    "missing_values",
    "too_long",
    "bad_numbers",
)

_RULE_SCHEMA = "struct<name: string, kind: string, required: boolean, needs_value: boolean, max_length: int>"

# Wildcard that matches every file name. Use it as the only key in a mapping of file names to tables.
ANY_FILE_NAME = "*"

# All keyed detail tables share these key column types.
_KEY_FIELDS = (Field("entity_id", BIGINT), Field("since", DATE))


def file_name(table: Table) -> str:
    return f"{table.name}.csv"


def index_tables_by_file_name(tables: Sequence[Table]) -> dict[str, Table]:
    return {file_name(table): table for table in tables}


def _get_field_kind(field: Field) -> str:
    return "code" if field.is_code else field.type.simpleString()


def _build_validation_rule(field: Field) -> dict[str, object]:
    return {
        "name": field.name,
        "kind": _get_field_kind(field),
        "required": field.required,
        "needs_value": parsing.needs_value(field),
        "max_length": field.max_length,
    }


def _with_validation_rules(files: FileSet, tables: Mapping[str, Table]) -> FileSet:
    """Select the files listed in ``tables`` and add ``rules``, in each file's column order, and ``bad_header``."""
    files, lookup_key = (
        (files, literal(ANY_FILE_NAME))
        if ANY_FILE_NAME in tables
        else (files.named(*tables), "file_name")
    )
    rules_json = json.dumps(
        {
            file: {field.name: _build_validation_rule(field) for field in table.fields}
            for file, table in tables.items()
        }
    )
    declared_rules = f"from_json({literal(rules_json)}, 'map<string, map<string, {_RULE_SCHEMA}>>')[{lookup_key}]"
    has_unknown_or_duplicate = (
        "size(array_intersect(columns, map_keys(declared))) < size(columns)"
    )
    is_missing_required = "exists(map_values(declared), rule -> rule.required AND NOT array_contains(columns, rule.name))"
    return files.with_files(
        files.files.selectExpr("*", f"{declared_rules} AS declared").selectExpr(
            "* EXCEPT (declared)",
            "transform(columns, name -> declared[name]) AS rules",
            f"{has_unknown_or_duplicate} OR {is_missing_required} AS bad_header",
        )
    )


def _validate_cells(
    files: FileSet, tables: Mapping[str, Table], predicate: str
) -> DataFrame:
    """Validate the cells of files with a valid header and return those matching ``predicate``.

    Each cell has its ``rule``, ``text`` and ``fault``, which is null if the cell is valid. Rows are filtered with
    ``explode`` because Spark would inline every check into a ``where``, which doubles the work and makes the
    generated method too large for the JVM to compile.
    """
    numeric_fields = {
        _get_field_kind(field): field
        for table in tables.values()
        for field in table.fields
        if parsing.is_numeric(field)
    }
    numeric_checks = "".join(
        f"WHEN rule.kind = '{kind}' THEN if({parsing.parse_value('text', field)} IS NULL, '{BAD_NUMBER}', NULL) "
        for kind, field in numeric_fields.items()
    )
    error_expr = f"""CASE WHEN rule IS NULL THEN '{SURPLUS}'
                     WHEN text IS NULL THEN if(rule.needs_value, '{MISSING}', NULL)
                     {numeric_checks}
                     WHEN rule.max_length < length(text) THEN '{TOO_LONG}' END"""
    return (
        files.where("NOT bad_header")
        .records(rules="rules")
        .selectExpr(
            *FILE_KEY,
            "line_no",
            "inline_outer(arrays_zip(rules, fields)) AS (rule, field)",
        )
        .selectExpr("*", f"{empty_to_null('field')} AS text")
        .selectExpr("*", f"{error_expr} AS fault")
        .selectExpr("*", f"explode(if({predicate}, array(true), NULL)) AS is_wanted")
    )


def find_invalid_cells(files: FileSet, tables: Mapping[str, Table]) -> DataFrame:
    """Return the validation errors of each rejected file, one row per line, column and error type."""
    files = _with_validation_rules(files, tables)
    header_errors = files.files.where("bad_header").selectExpr(
        *FILE_KEY,
        "header_line AS line_no",
        "'bad_header' AS fault",
        "array_join(columns, ';') AS cell_value",
    )
    cell_errors = _validate_cells(files, tables, "fault IS NOT NULL").selectExpr(
        *FILE_KEY,
        "line_no",
        "rule.name AS column_name",
        "fault",
        "if(rule IS NULL, NULL, text) AS cell_value",
    )
    return union_all([cell_errors.distinct(), header_errors])


def validate_files(files: FileSet, tables: Mapping[str, Table]) -> DataFrame:
    """Validate each file listed in ``tables`` in a single pass over its lines.

    Returns the file metadata plus ``bad_header``, a record count for each of the ``ERROR_TYPES``,
    ``accepted``, and ``date_formats``, which maps each date column to its inferred format.
    """
    files = _with_validation_rules(files, tables)
    # Only errors keep their line number, so a file's valid records deduplicate to its distinct dates.
    errors_and_dates = (
        _validate_cells(files, tables, "rule.kind = 'date' OR fault IS NOT NULL")
        .selectExpr(
            *FILE_KEY,
            "fault",
            "if(fault IS NULL, NULL, line_no) AS faulty_line",
            "if(fault IS NULL, rule.name, NULL) AS date_column",
            "if(fault IS NULL, text, NULL) AS date_text",
        )
        .distinct()
        .selectExpr("*", f"{parsing.date_format_rank('date_text')} AS format_rank")
    )
    date_columns = sorted(
        {name for table in tables.values() for name in table.date_columns}
    )
    format_ranks = {
        name: f"min(if(date_column = '{name}', format_rank, NULL))"
        for name in date_columns
    }
    format_entries = ", ".join(
        f"'{name}', {parsing.date_format_name(rank)}"
        for name, rank in format_ranks.items()
    )
    per_file = errors_and_dates.groupBy(*FILE_KEY).agg(
        F.expr(f"map({format_entries}) AS date_formats"),
        *(F.expr(f"count_if(fault = '{name}') AS {name}") for name in ERROR_TYPES),
    )
    return files.files.join(per_file, FILE_KEY, "left").selectExpr(
        f"* EXCEPT (rules, {', '.join(ERROR_TYPES)})",
        *(
            f"if(bad_header, NULL, coalesce({name}, 0)) AS {name}"
            for name in ERROR_TYPES
        ),
        f"NOT bad_header AND greatest(0, {', '.join(ERROR_TYPES)}) = 0 AS accepted",
    )


def parse_records(
    files: FileSet,
    fields: Sequence[Field],
    date_format: str | None = None,
    default_date: date | None = DEFAULT_DATE,
    header_names: str | None = None,
    file_facts: Sequence[str] = (),
) -> DataFrame:
    """Parse the records of validated files into typed ``fields``, preceded by the file key and ``line_no``.

    Dates are parsed with ``date_format`` if given, otherwise with the format inferred by ``validate_files``. A column
    missing from a file is null and gets no default. If header names differ from field names, pass ``header_names``
    as a SQL array expression, evaluated per file. ``file_facts`` lists file metadata columns to pass through.
    """
    headers = header_names or array_literal(field.name for field in fields)
    file_exprs = {name: name for name in file_facts}
    text_exprs = []
    value_exprs = list(file_facts)
    for index, field in enumerate(fields):
        position_col, format_col, text_col = (
            f"{field.name}_{suffix}" for suffix in ("position", "format", "text")
        )
        file_exprs[position_col] = (
            f"int(array_position(columns, {headers}[{index}])) - 1"
        )
        text_exprs.append(
            f"{empty_to_null(f'get(fields, {position_col})')} AS {text_col}"
        )
        if field.type == DATE:
            file_exprs[format_col] = (
                literal(date_format)
                if date_format
                else f"date_formats[{headers}[{index}]]"
            )
            value_expr = parsing.parse_date(text_col, format_col, default_date)
        else:
            value_expr = parsing.parse_value(text_col, field)
        if field.type == DATE or field.is_code:
            value_expr = f"if({position_col} < 0, NULL, {value_expr})"
        value_exprs.append(f"{value_expr} AS {field.name}")
    return (
        files.records(**file_exprs)
        .selectExpr("*", *text_exprs)
        .selectExpr(*FILE_KEY, "line_no", *value_exprs)
    )


def build_table_rows(
    files: FileSet, table: Table, default_date: date | None = DEFAULT_DATE
) -> DataFrame:
    """Build a detail table's rows from validated files. If it has a key, keep the last delivered record per key."""
    records = parse_records(
        files.named(file_name(table)), table.fields, default_date=default_date
    ).drop("file_name")
    if table.key:
        records = keep_latest_by_key(records, table.key, ["delivery_id", "line_no"])
    return records.selectExpr(table.columns)


def mark_loaded(validation_results: DataFrame) -> DataFrame:
    """Add a ``loaded`` flag, true if the file and all earlier files in its delivery's load order are accepted."""
    load_order = f"array_position({array_literal(index_tables_by_file_name(DETAIL_TABLES))}, file_name)"
    running_accepted_count = (
        f"count_if(accepted) OVER (PARTITION BY delivery_id ORDER BY {load_order})"
    )
    return validation_results.selectExpr(
        "*", f"{running_accepted_count} = {load_order} AS loaded"
    )


def summarize_load(
    deliveries: DataFrame,
    loaded_files: FileSet,
    default_date: date | None = DEFAULT_DATE,
) -> DataFrame:
    """Return the status (LOADED, FAILED or SKIPPED), rows read and rows loaded per delivery and detail table."""
    keyed_tables = index_tables_by_file_name(KEYED_DETAIL_TABLES)
    key_cases = " ".join(
        f"WHEN '{name}' THEN {array_literal(table.key)}"
        for name, table in keyed_tables.items()
    )
    keys = parse_records(
        loaded_files.named(*keyed_tables),
        _KEY_FIELDS,
        default_date=default_date,
        header_names=f"(CASE file_name {key_cases} END)",
    )
    steps_expr = f"posexplode({array_literal(index_tables_by_file_name(DETAIL_TABLES))}) AS (step, file_name)"
    summary_inputs = [
        deliveries.selectExpr("delivery_id", steps_expr),
        loaded_files.files.selectExpr(*FILE_KEY, "record_count"),
        keys.drop("line_no").distinct(),
    ]
    aggregates = (
        "max(step) AS step",
        "max(record_count) AS records",
        "count(entity_id) AS distinct_keys",
    )
    per_file = (
        union_all(summary_inputs).groupBy(*FILE_KEY).agg(*map(F.expr, aggregates))
    )
    return per_file.selectExpr(
        "*", "count(records) OVER (PARTITION BY delivery_id) AS steps_done"
    ).selectExpr(
        "delivery_id",
        f"{array_literal(table.name for table in DETAIL_TABLES)}[step] AS table_name",
        "CASE WHEN step < steps_done THEN 'LOADED' WHEN step = steps_done THEN 'FAILED' ELSE 'SKIPPED' END AS status",
        "coalesce(records, 0) AS rows_read",
        f"if(array_contains({array_literal(keyed_tables)}, file_name), distinct_keys, coalesce(records, 0)) AS rows_loaded",
    )


def profile_columns(cells: DataFrame) -> DataFrame:
    """Compute the record count, null count, maximum length and first non-null value for each column of each file."""
    value = F.col("cell_value")
    return cells.groupBy(*FILE_KEY, "column_no", "column_name").agg(
        F.count("*").alias("records"),
        F.count_if(value.isNull()).alias("missing_values"),
        F.max(F.length(value)).alias("max_length"),
        F.min_by(value, F.when(value.isNotNull(), F.col("line_no"))).alias(
            "first_value"
        ),
    )


def profile_date_formats(
    cells: DataFrame, default_date: date = DEFAULT_DATE
) -> DataFrame:
    """Return the inferred format, parsed and defaulted counts, and loaded date range per file and date column."""
    group_cols = [*FILE_KEY, "column_name"]
    # Dates have low cardinality, so parse each distinct string only once.
    value_counts = (
        cells.where(F.col("column_name").endswith("_date"))
        .groupBy(*group_cols, "cell_value")
        .count()
    )
    parsed_date = F.expr(parsing.parse_any_date("cell_value"))
    per_format = value_counts.groupBy(
        *group_cols, F.expr(parsing.date_format_rank("cell_value")).alias("format_rank")
    ).agg(
        F.sum("count").alias("cells"),
        F.sum(F.when(F.col("cell_value").isNull(), F.col("count")).otherwise(0)).alias(
            "null_values"
        ),
        F.min(parsed_date).alias("earliest"),
        F.max(parsed_date).alias("latest"),
    )
    parsed_count = F.coalesce(F.min_by("cells", "format_rank"), F.lit(0))
    defaulted_count = F.sum("cells") - parsed_count
    default_if_used = F.when(defaulted_count > 0, default_date)
    return per_format.groupBy(*group_cols).agg(
        F.expr(parsing.date_format_name("min(format_rank)")).alias("date_format"),
        F.sum("null_values").alias("null_values"),
        parsed_count.alias("parsed"),
        defaulted_count.alias("defaulted"),
        F.least(F.min_by("earliest", "format_rank"), default_if_used).alias("min_date"),
        F.greatest(F.min_by("latest", "format_rank"), default_if_used).alias(
            "max_date"
        ),
    )
