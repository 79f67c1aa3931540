"""Substitute ``{{ name }}`` placeholders without allowing SQL injection."""

from __future__ import annotations

import re
from collections.abc import Mapping

from dayfold.functions.sql_text import escape_sql_string, literal
from dayfold.plans.mappings.errors import VariableError

Variables = Mapping[str, object]

RUN_DATE = "V_CALC_DT"

_PLACEHOLDER = re.compile(r"\{\{\s*(?P<name>\w+)\s*\}\}")
_SQL_PARTS = re.compile(
    rf"""
      (?P<comment> --[^\n]* | /\*.*?\*/ )
    | (?P<unescapable> \b[rR]'[^']*' | \b[rR]"[^"]*" | `[^`]*` )
    | (?P<string> '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" )
    | {_PLACEHOLDER.pattern}
    """,
    re.VERBOSE | re.DOTALL,
)


def render_sql(template: str, variables: Variables) -> str:
    """Render a SQL fragment. A placeholder becomes escaped text inside quotes and a typed literal elsewhere."""

    def render_token(token: re.Match) -> str:
        if token["comment"]:
            return token[0]
        if token["unescapable"]:
            return render_identifier(token[0], variables)
        if token["string"]:
            return _PLACEHOLDER.sub(
                lambda match: escape_sql_string(_as_text(_value(match, variables))),
                token[0],
            )
        try:
            return literal(_value(token, variables))
        except TypeError as error:
            raise VariableError(
                f"Variable {token['name']} cannot be used in SQL. {error}"
            ) from error

    return _SQL_PARTS.sub(render_token, template)


def render_identifier(template: str, variables: Variables) -> str:
    """Render a table or column name. Substituted values may contain only letters, digits and underscores."""

    def render_placeholder(match: re.Match) -> str:
        value = _as_text(_value(match, variables))
        if not re.fullmatch(r"\w+", value):
            raise VariableError(
                f"Variable {match['name']} is used in a name but is not a plain word."
            )
        return value

    return _PLACEHOLDER.sub(render_placeholder, template)


def _value(placeholder: re.Match, variables: Variables) -> object:
    value = variables.get(placeholder["name"])
    if value is None:
        raise VariableError(f"Variable {placeholder['name']} is undefined.")
    return value


def _as_text(value: object) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)
