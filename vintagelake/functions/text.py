"""SQL expressions that validate and cast space-padded strings.

They are returned as SQL strings so that datasets can declare their rules without an active Spark session.
Malformed input yields null or false, never an error, with ANSI mode on or off.
"""

import re
from collections.abc import Iterable

NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INTEGER_PATTERN = r"[+-]?[0-9]+"
_PLAIN_DECIMAL = rf"{INTEGER_PATTERN}(?:\.[0-9]*)?"
_NUMBER_PARTS = r"\A *([+-]?)([0-9]*)\.?([0-9]*)[eE]?([+-]?[0-9]*)"


def quoted(name: str) -> str:
    """Quote an identifier so that it is safe in SQL and ``col``, whatever characters it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return the text as a SQL string literal. Braces are escaped too, since Spark would substitute ``${name}``."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def matches(text: str, pattern: str) -> str:
    """Check that the trimmed text fully matches ``pattern``."""
    return rf"trim({text}) RLIKE r'\A(?:{pattern})\z'"


def is_one_of(text: str, values: Iterable[str]) -> str:
    """Check that the trimmed text equals one of ``values``."""
    return f"trim({text}) IN ({to_sql_literals(values)})"


def is_number(text: str) -> str:
    """Check for a finite decimal number. A plain cast would also accept ``NaN``, ``1d`` and ``0x1p3``."""
    return f"({matches(text, NUMBER_PATTERN)} AND abs(try_cast({text} AS DOUBLE)) < double('inf'))"


def as_integer(text: str) -> str:
    """Cast the text to a 32-bit integer, or null if it is invalid."""
    return (
        f"CASE WHEN {matches(text, INTEGER_PATTERN)} THEN try_cast({text} AS INT) END"
    )


def truncate_to_bigint(text: str) -> str:
    """Truncate a number such as ``5120.7`` or ``5.12E+03`` to a BIGINT, or null on overflow.

    The digits are truncated as a string, since a numeric cast would round ``0.99999999999999999`` up first.
    """
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    sign, integer, fraction, exponent = (
        f"regexp_extract({text}, r'{_NUMBER_PARTS}', {group})" for group in (1, 2, 3, 4)
    )
    digits = f"rpad(concat({integer}, {fraction}), length({integer}) + coalesce(try_cast({exponent} AS INT), 0), '0')"
    return f"""CASE WHEN {matches(text, _PLAIN_DECIMAL)} THEN try_cast(substring_index({text}, '.', 1) AS BIGINT)
    WHEN {matches(text, NUMBER_PATTERN)} THEN CASE
        WHEN {magnitude} < 1 THEN 0L
        WHEN {magnitude} < 1e19 THEN try_cast(concat({sign}, '0', {digits}) AS BIGINT)
    END END"""


def nullify_placeholder(text: str, placeholder: str = "-") -> str:
    """Trim the text and replace the publisher's missing-value placeholder with null."""
    return f"nullif(trim({text}), {literal(placeholder)})"
