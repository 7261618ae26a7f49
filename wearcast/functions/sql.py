"""Helpers for building SQL expression strings.

Expressions over hundreds of columns are built as SQL because Spark parses one string much faster
than Python can build the same expression tree through individual Column API calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def double(value: float) -> str:
    """Format a finite number as a DOUBLE literal without losing precision."""
    return f"({float(value)!r}D)"


def array(items: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from named SQL expressions."""
    return f"struct({', '.join(f'{value} AS {quoted(name)}' for name, value in fields.items())})"


def known(name: str) -> str:
    """Cast a column to DOUBLE, replacing NaN and infinite values with null."""
    value = f"double({quoted(name)})"
    # Spark orders NaN above infinity, so one comparison rejects both.
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def bucket_index(name: str, boundaries: Sequence[float], offset: int = 0) -> str:
    """Build a binary search that counts the ascending ``boundaries`` <= the column's value."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    upper_expr = bucket_index(name, boundaries[mid + 1 :], offset + mid + 1)
    lower_expr = bucket_index(name, boundaries[:mid], offset)
    return (
        f"if({quoted(name)} >= {double(boundaries[mid])}, {upper_expr}, {lower_expr})"
    )
