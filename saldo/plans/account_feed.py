"""Cleaning, validation and profiling of an account extract that has been split into string columns."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions import parsing
from saldo.operators.keyed import keep_latest_by_key
from saldo.operators.schema import union_all
from saldo.operators.skew import SALT, deterministic_salt
from saldo.tables import ACCOUNTS, DATE, Field

DateFormats = Mapping[str, str | None]


def detect_date_formats(feed: DataFrame) -> DateFormats:
    """Return, for each date column, the first known format that matches any of its values."""
    raw_values = feed.unpivot(
        [], ACCOUNTS.date_columns, "column_name", "text"
    ).distinct()
    first_match = parsing.date_format_name(f"min({parsing.date_format_rank('text')})")
    return dict.fromkeys(ACCOUNTS.date_columns) | dict(
        raw_values.groupBy("column_name").agg(F.expr(first_match)).collect()
    )


def _clean_field(
    field: Field, formats: DateFormats, default_date: date | None = parsing.DEFAULT_DATE
) -> str:
    if field.type == DATE:
        return parsing.parse_date(
            field.name, parsing.literal(formats[field.name]), default_date
        )
    return parsing.parse_value(parsing.empty_to_null(field.name), field)


def _is_valid(column_exprs: Mapping[str, str]) -> str:
    """Build a SQL predicate that checks cleaned values for nulls and length limits. It never evaluates to null."""
    not_null_checks = [f"{expr} IS NOT NULL" for expr in column_exprs.values()]
    length_checks = [
        f"length({column_exprs[field.name]}) <= {field.max_length}"
        for field in ACCOUNTS.fields
        if field.max_length
    ]
    return f"({' AND '.join(not_null_checks + length_checks)})"


def clean_feed(
    feed: DataFrame,
    formats: DateFormats,
    default_date: date | None = parsing.DEFAULT_DATE,
) -> DataFrame:
    """Parse each row into the typed columns of the account table, keeping ``line_no`` and adding ``is_valid``."""
    column_exprs = (
        f"{_clean_field(field, formats, default_date)} AS {field.name}"
        for field in ACCOUNTS.fields
    )
    is_valid = _is_valid({name: name for name in ACCOUNTS.columns})
    return feed.selectExpr("line_no", *column_exprs).selectExpr(
        "*", f"{is_valid} AS is_valid"
    )


def get_invalid_rows(feed: DataFrame, formats: DateFormats) -> DataFrame:
    """Return the rows that fail validation, with their raw values."""
    return feed.where(
        "NOT "
        + _is_valid(
            {field.name: _clean_field(field, formats) for field in ACCOUNTS.fields}
        )
    )


def get_latest_versions(feed: DataFrame, formats: DateFormats) -> DataFrame:
    """Return the last valid row per cleaned key, with its ``line_no`` and the key's valid row count as ``copies``."""
    valid = (
        clean_feed(feed, formats).where("is_valid").select(*ACCOUNTS.columns, "line_no")
    )
    return keep_latest_by_key(valid, ACCOUNTS.key, ["line_no"], copies=F.count("*"))


def violations(feed: DataFrame, formats: DateFormats) -> DataFrame:
    """Return one row per input row, column and violated rule, with the column's raw value."""
    rules = {}
    for field in ACCOUNTS.fields:
        if parsing.needs_value(field):
            rules[field.name, "not_null"] = (
                f"{parsing.empty_to_null(field.name)} IS NULL"
            )
        if parsing.is_numeric(field):
            rules[field.name, "not_a_number"] = (
                f"{field.name} <> '' AND {_clean_field(field, formats)} IS NULL"
            )
        if field.max_length:
            rules[field.name, "too_long"] = f"length({field.name}) > {field.max_length}"
    checks = ", ".join(
        f"if({is_violated}, {_violation_struct(*rule)}, NULL)"
        for rule, is_violated in rules.items()
    )
    field_violations = feed.selectExpr("line_no", f"inline(array({checks}))").where(
        "rule_name IS NOT NULL"
    )
    key_violations = _find_duplicate_key_rows(feed, formats).selectExpr(
        "line_no", f"inline(array({_violation_struct('account_rk', 'duplicate_key')}))"
    )
    return union_all([field_violations, key_violations])


def _violation_struct(column: str, rule: str) -> str:
    return f"struct('{column}' AS column_name, '{rule}' AS rule_name, {column} AS raw_value)"


def _find_duplicate_key_rows(feed: DataFrame, formats: DateFormats) -> DataFrame:
    """Return the rows whose cleaned key is duplicated. The count and join are salted in case one key dominates."""
    key_cols = {
        f"clean_{name}": F.expr(_clean_field(ACCOUNTS.field(name), formats))
        for name in ACCOUNTS.key
    }
    salted = feed.withColumns({**key_cols, SALT: deterministic_salt(feed, "line_no")})
    key_counts = (
        salted.groupBy(*key_cols, SALT)
        .count()
        .withColumn("copies", F.sum("count").over(Window.partitionBy(*key_cols)))
    )
    return salted.join(
        key_counts.where(F.col("copies") > 1), [*key_cols, SALT], "left_semi"
    )


def profile_feed(feed: DataFrame) -> DataFrame:
    """Profile each raw column: total, missing, distinct and unparseable counts, maximum length and first value."""
    # An uncounted placeholder row keeps every column in the result when the feed is empty.
    placeholder = feed.sparkSession.range(1, numPartitions=1).selectExpr(
        "bigint(NULL) AS line_no"
    )
    unpivoted = union_all([feed, placeholder]).unpivot(
        "line_no", ACCOUNTS.columns, "column_name", "text"
    )
    value_counts = unpivoted.groupBy(
        "column_name", F.expr(parsing.empty_to_null("text")).alias("text")
    ).agg(F.count("line_no").alias("copies"), F.min("line_no").alias("first_line"))

    # Only values with the column's lowest format rank count as parseable. Only dates have more than one rank.
    def build_rank_expr(field: Field) -> str:
        if field.type == DATE:
            return parsing.date_format_rank("text")
        return f"if({parsing.parse_value('text', field)} IS NULL, NULL, 1)"

    rank_cases = " ".join(
        f"WHEN '{field.name}' THEN {build_rank_expr(field)}"
        for field in ACCOUNTS.fields
    )
    parseable_counts = (
        f"sum(copies) FILTER (WHERE text_rank = {rank})"
        for rank, _ in enumerate(parsing.DATE_FORMATS, 1)
    )
    aggregates = (
        "sum(copies) AS total_rows",
        "sum(if(text IS NULL, copies, 0)) AS missing_values",
        "count(text) AS distinct_values",
        "max(length(text)) AS max_length",
        "min_by(text, first_line) FILTER (WHERE text IS NOT NULL) AS first_value",
        f"sum(if(text IS NULL, 0, copies)) - coalesce({', '.join(parseable_counts)}, 0) AS unreadable_values",
    )
    ranked = value_counts.selectExpr(
        "*", f"if(text IS NULL, NULL, CASE column_name {rank_cases} END) AS text_rank"
    )
    return ranked.groupBy("column_name").agg(*map(F.expr, aggregates))
