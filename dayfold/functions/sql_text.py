"""Quoting and escaping of Spark SQL identifiers and literals to prevent SQL injection."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, localtimestamp

# The dollar sign is escaped because Spark expands ${...} before it parses a statement.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", '"': '\\"', "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column or table name with backticks. Names from file headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def escape_sql_string(text: str) -> str:
    """Escape ``text`` for use inside a SQL string literal."""
    return text.translate(_ESCAPES)


def literal(value: object) -> str:
    """Render a value as a typed SQL literal. A list becomes comma-separated literals, for use in ``IN (...)``."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, (int, float, Decimal)):
        digits = format(Decimal(str(value)), "f")
        return f" {digits}" if digits.startswith("-") else digits
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{escape_sql_string(value)}'"
    if isinstance(value, (list, tuple)):
        return ", ".join(map(literal, value)) or "NULL"
    raise TypeError(f"A {type(value).__name__} cannot be written as a SQL literal.")


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains special characters."""
    return col(quoted(name))


def timestamp_or_now(now: datetime | None = None) -> Column:
    """Return ``now`` as a ``TIMESTAMP_NTZ`` column, defaulting to the current time."""
    return localtimestamp() if now is None else expr(literal(now))
