"""Parse strings into typed values. Unparseable input returns null instead of raising an error.

Arguments and results are Spark SQL expressions, such as a column name.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql.types import DataType, DecimalType

from saldo.tables import BIGINT, DATE, INT, Field

# Date formats used in extracts, in priority order. Y has four digits; D and M have one or two.
DATE_FORMATS = ("D.M.Y", "Y-M-D", "D-M-Y", "D/M/Y")
ISO_FORMAT = "Y-M-D"

# Default for missing or unparseable dates on load.
DEFAULT_DATE = date(2018, 1, 1)

# Default for missing currency codes on load, and the number of digits that codes are truncated to.
DEFAULT_CODE = "0"
CODE_LENGTH = 3

_INTEGER_PATTERN = r"r'\A *-?\d+ *\z'"
_DECIMAL_PATTERN = r"r'\A *-?\d+(?:[.,]\d+)? *\z'"
_CODE_PATTERN = rf"r'\A *(?>0*(?=\d))(\d{{1,{CODE_LENGTH}}})\d*(?:[.,]\d+)? *\z'"
_ANY_DATE_PATTERN = (
    r"r'\A(?:\d\d?([./-])\d\d?\1(?!0000)\d{4}|(?!0000)\d{4}-\d\d?-\d\d?)\z'"
)
_DAY_FIRST_DATE_PATTERN = r"r'\A(\d\d?)\D(\d\d?)\D(\d{4})'"


def literal(value: str | date | None) -> str:
    """Render a constant defined in code, such as a column or format name, as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_literal(values: Iterable[str]) -> str:
    return f"array({', '.join(map(literal, values))})"


def empty_to_null(text: str) -> str:
    return f"nullif({text}, '')"


def parse_integer(text: str, data_type: DataType = BIGINT) -> str:
    """Parse ASCII digits with an optional minus sign and surrounding spaces. Out-of-range values return null."""
    return f"if({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS {data_type.simpleString()}), NULL)"


def parse_decimal(text: str, data_type: DataType) -> str:
    """Parse a number with a decimal comma or point, rounding half away from zero to the scale of ``data_type``."""
    return f"if({text} RLIKE {_DECIMAL_PATTERN}, try_cast(replace({text}, ',', '.') AS {data_type.simpleString()}), NULL)"


def parse_code(text: str) -> str:
    """Normalize a numeric currency code by dropping leading zeros and any fraction: ``036`` and ``36.0`` become ``36``."""
    return empty_to_null(
        f"regexp_extract(coalesce({text}, {literal(DEFAULT_CODE)}), {_CODE_PATTERN}, 1)"
    )


def _detect_date_format(text: str) -> str:
    """Return the entry in ``DATE_FORMATS`` that matches the text, without checking that the date is valid."""
    return f"""CASE WHEN {text} IS NULL OR {text} NOT RLIKE {_ANY_DATE_PATTERN} THEN NULL
                    WHEN contains({text}, '.') THEN 'D.M.Y'
                    WHEN contains({text}, '/') THEN 'D/M/Y'
                    WHEN instr({text}, '-') = 5 THEN 'Y-M-D'
                    ELSE 'D-M-Y' END"""


def _try_cast_date(text: str) -> str:
    return f"try_cast(regexp_replace({text}, {_DAY_FIRST_DATE_PATTERN}, '$3-$2-$1') AS date)"


def parse_date(text: str, date_format: str, default: date | None = None) -> str:
    """Parse a date in the format named by the ``date_format`` expression, returning ``default`` if it is invalid."""
    return f"coalesce(if({_detect_date_format(text)} = {date_format}, {_try_cast_date(text)}, NULL), {literal(default)})"


def parse_iso_date(text: str) -> str:
    return parse_date(text, literal(ISO_FORMAT))


def parse_any_date(text: str) -> str:
    """Parse a date in any of ``DATE_FORMATS``. The formats are mutually exclusive."""
    return f"if({text} RLIKE {_ANY_DATE_PATTERN}, {_try_cast_date(text)}, NULL)"


def date_format_rank(text: str) -> str:
    """Return the 1-based index in ``DATE_FORMATS`` of the format that parses the text, or null.

    A column is parsed with the lowest-numbered format among its values, even if most values match another.
    """
    return f"if({_try_cast_date(text)} IS NULL, NULL, array_position({array_literal(DATE_FORMATS)}, {_detect_date_format(text)}))"


def date_format_name(rank: str) -> str:
    return f"get({array_literal(DATE_FORMATS)}, int({rank}) - 1)"


def is_numeric(field: Field) -> bool:
    return (
        field.is_code
        or field.type in (BIGINT, INT)
        or isinstance(field.type, DecimalType)
    )


def needs_value(field: Field) -> bool:
    """Return whether a missing value is a validation error. Dates and codes are exempt because they have defaults."""
    return field.required and field.type != DATE and not field.is_code


def parse_value(text: str, field: Field) -> str:
    """Parse the text of a non-date field into the value stored on load."""
    if field.is_code:
        return parse_code(text)
    if field.type in (BIGINT, INT):
        return parse_integer(text, field.type)
    if isinstance(field.type, DecimalType):
        return parse_decimal(text, field.type)
    return f"left({text}, {field.cut_to})" if field.cut_to else text
