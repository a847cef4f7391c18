"""Decode and split CSV lines whose encoding and delimiter vary by row.

Spark's CSV reader supports one dialect per scan. These expressions let a single scan read files from
all branches, regardless of dialect. Arguments and results are Spark SQL expressions, and ``line``
arguments must be binary.
"""

from __future__ import annotations

import string

from saldo.functions.parsing import literal

# Delimiters in priority order, and the fallback for a header that contains none of them.
DELIMITERS = {"semicolon": ";", "comma": ",", "tab": "\t"}
FALLBACK_DELIMITER = "comma"

# Encodings in priority order. cp1251 has one undefined byte and KOI8-R accepts every byte, so cp1252 is never
# auto-detected and must be set explicitly.
ENCODINGS = UTF8, CP1251, KOI8R, CP1252 = ("utf-8", "cp1251", "koi8-r", "cp1252")
_CP1251_UNDEFINED_BYTE = "X'98'"

_BYTE_ORDER_MARK = "X'EFBBBF'"
_CARRIAGE_RETURN = "X'0D'"
_QUOTE = literal('"')
_ESCAPED_QUOTE = literal('""')


def detect_encoding(line: str) -> str:
    """Build an aggregate expression that returns the first of ``ENCODINGS`` able to decode every line."""
    return f"""CASE WHEN bool_and(is_valid_utf8(string({line}))) THEN '{UTF8}'
                    WHEN NOT bool_or(contains({line}, {_CP1251_UNDEFINED_BYTE})) THEN '{CP1251}'
                    ELSE '{KOI8R}' END"""


def is_blank(line: str) -> str:
    return f"({line} IN (X'', {_CARRIAGE_RETURN}))"


def strip_bom(line: str) -> str:
    return f"if(startswith({line}, {_BYTE_ORDER_MARK}), substring({line}, length({_BYTE_ORDER_MARK}) + 1), {line})"


def strip_carriage_return(line: str) -> str:
    return f"if(endswith({line}, {_CARRIAGE_RETURN}), substring({line}, 1, length({line}) - 1), {line})"


def _non_ascii_chars(code_page: str) -> str:
    return literal(bytes(range(128, 256)).decode(code_page, "replace"))


def decode(line: str, encoding: str) -> str:
    """Decode a binary line to a string. Spark lacks Cyrillic code pages, so they are mapped from Latin-1."""
    latin1 = f"decode({line}, 'ISO-8859-1')"
    is_ascii = f"octet_length({latin1}) = length({line})"
    charset_cases = " ".join(
        f"WHEN '{name}' THEN {_non_ascii_chars(name)}"
        for name in ENCODINGS
        if name != UTF8
    )
    transcoded = f"translate({latin1}, {_non_ascii_chars('latin-1')}, CASE {encoding} {charset_cases} END)"
    return f"if({encoding} = '{UTF8}' OR {is_ascii}, string({line}), {transcoded})"


def detect_delimiter(header: str) -> str:
    """Return the name of the first of ``DELIMITERS`` that appears in the header outside double quotes."""
    unquoted = f"""regexp_replace({header}, '"[^"]*"', '')"""
    cases = " ".join(
        f"WHEN contains({unquoted}, {literal(sep)}) THEN '{name}'"
        for name, sep in DELIMITERS.items()
    )
    return f"CASE {cases} ELSE '{FALLBACK_DELIMITER}' END"


def delimiter_char(delimiter_name: str) -> str:
    """Map a delimiter name to its character."""
    cases = " ".join(
        f"WHEN '{name}' THEN {literal(sep)}" for name, sep in DELIMITERS.items()
    )
    return f"CASE {delimiter_name} {cases} END"


def split_fields(text: str, sep: str) -> str:
    """Split a line into unquoted fields. The slower quote-aware regex runs only on lines that contain a quote."""
    pattern = f"""concat('("(?:[^"]++|"")*+"|[^', {sep}, ']*+)', {sep})"""
    unescaped = (
        f"replace(substring(field, 2, length(field) - 2), {_ESCAPED_QUOTE}, {_QUOTE})"
    )
    unquote = f"""field -> if(field LIKE '"%"', {unescaped}, field)"""
    quoted_fields = (
        f"transform(regexp_extract_all({text} || {sep}, {pattern}), {unquote})"
    )
    return f"if(contains({text}, {_QUOTE}), {quoted_fields}, split({text}, {sep}))"


def lower_case(text: str) -> str:
    """Lowercase text with an ASCII fast path, since ``lower`` takes seconds to load its Unicode tables in each JVM."""
    ascii_lower = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(octet_length({text}) = length({text}), {ascii_lower}, lower({text}))"


def quote_field(text: str, sep: str) -> str:
    """Format text as a CSV field, quoting it only if it contains the delimiter, a quote or a line break."""
    quoted = f"concat({_QUOTE}, replace({text}, {_QUOTE}, {_ESCAPED_QUOTE}), {_QUOTE})"
    return rf"""if(contains({text}, {sep}) OR {text} RLIKE r'["\r\n]', {quoted}, coalesce({text}, ''))"""
