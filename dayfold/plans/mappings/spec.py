"""Parse and validate a mapping's JSON and substitute its placeholders."""

from __future__ import annotations

import json
from dataclasses import dataclass

from dayfold.functions.column_types import ColumnType, ColumnTypes
from dayfold.plans.mappings.errors import MappingError
from dayfold.plans.mappings.placeholders import Variables, render_identifier, render_sql
from dayfold.plans.mappings.store import StoredMapping

INSERT = "INSERT"
DELETE = "DELETE"
INSERT_DELETE = "INSERT_DELETE"

EXPOSED = "exposed"
NEST = "nest"

# The keys allowed in a mapping, in each of its columns and in each of its joins.
_MAPPING_KEYS = {
    "source_table",
    "source_alias",
    "target_table",
    "columns",
    "joins",
    "load_filter",
    "delete_filter",
    "group_by",
    "partition_by",
    "level_variables",
}
_COLUMN_KEYS = {
    "source",
    "transformation",
    "prefixes",
    "target",
    "target_type",
    "data_type",
    "ordinal_position",
}
_JOIN_KEYS = {"type", "table", "alias", "on", "keys", "page_size"}

# Accepted aliases for those keys.
_KEY_ALIASES = {"join_type": "type", "condition": "on", "filter_clause": "load_filter"}


@dataclass(frozen=True)
class MappedColumn:
    """One output value: a top-level target column if exposed, otherwise a field of the variant column ``group``.

    Its source is either a SQL ``expression`` or all columns of the joined tables listed by alias in ``prefixes``.
    """

    target: str
    group: str
    expression: str | None
    prefixes: dict[str, str]
    data_type: ColumnType | None
    ordinal: int | None


@dataclass(frozen=True)
class MappedJoin:
    """A join to a table or parenthesized subquery, with ``on`` as the join condition.

    A ``NEST`` join instead attaches the matching rows as an array, and ``keys`` maps each join key of the table
    to the expression it must equal. Parent rows are repeated only when ``page_size`` enables pagination.
    """

    how: str
    table: str
    alias: str
    on: str | None
    keys: dict[str, str]
    page_size: int | None


@dataclass(frozen=True)
class MappingSpec:
    """The specification of a select-join-group load into a target table."""

    load_type: str
    target_table: str
    source_table: str | None
    source_alias: str | None
    columns: list[MappedColumn]
    joins: list[MappedJoin]
    load_filter: str | None
    delete_filter: str | None
    group_by: str | None
    partition_by: list[str]
    level_variables: ColumnTypes

    @property
    def visible_aliases(self) -> list[str]:
        """The table aliases that expressions can reference. Excludes semi and anti joins, which only filter."""
        return [
            self.source_alias,
            *(
                join.alias
                for join in self.joins
                if not join.how.endswith(("semi", "anti"))
            ),
        ]


class _Entry:
    """A JSON object in a mapping. Unknown keys are rejected so that a misspelled filter is not silently ignored."""

    def __init__(self, content: object, allowed_keys: set[str], variables: Variables):
        if not isinstance(content, dict):
            raise MappingError(f"Expected a JSON object, not {content!r}.")
        self.values = {
            _KEY_ALIASES.get(key, key): value for key, value in content.items()
        }
        self.variables = variables
        if unknown_keys := sorted(self.values.keys() - allowed_keys):
            raise MappingError(f"Unknown mapping keys: {', '.join(unknown_keys)}.")
        if len(self.values) < len(content):
            raise MappingError(
                f"A key is given in two spellings among {', '.join(content)}."
            )

    def sql(self, key: str, required: bool = False) -> str | None:
        text = self._text(key, required)
        return text and render_sql(text, self.variables)

    def name(self, key: str, required: bool = False) -> str | None:
        text = self._text(key, required)
        return text and render_identifier(text, self.variables)

    def table(self, key: str, required: bool) -> str | None:
        return (
            self.sql(key)
            if (self._text(key, required) or "").startswith("(")
            else self.name(key)
        )

    def entries(self, key: str, allowed_keys: set[str]) -> list[_Entry]:
        return [
            _Entry(item, allowed_keys, self.variables)
            for item in self.get(key, list) or []
        ]

    def get(self, key: str, expected_type: type):
        value = self.values.get(key)
        if value is not None and not isinstance(value, expected_type):
            raise MappingError(
                f"Mapping key {key} must be of type {expected_type.__name__}."
            )
        return value

    def _text(self, key: str, required: bool) -> str | None:
        text = (self.get(key, str) or "").strip()
        if required and not text:
            raise MappingError(f"Mapping key {key} is missing.")
        return text or None


def parse_mapping(mapping: StoredMapping, variables: Variables) -> MappingSpec:
    """Parse and validate a stored mapping, substituting its placeholders."""
    load_type = (mapping.load_type or "").upper()
    if load_type not in (INSERT, DELETE, INSERT_DELETE):
        raise MappingError(
            f"Mapping {mapping.name} has the unknown load type {mapping.load_type}."
        )
    try:
        config = _Entry(json.loads(mapping.config_json or ""), _MAPPING_KEYS, variables)
    except json.JSONDecodeError as error:
        raise MappingError(
            f"Mapping {mapping.name} is not valid JSON: {error}"
        ) from error
    source_table = config.table("source_table", required=load_type != DELETE)
    spec = MappingSpec(
        load_type=load_type,
        target_table=config.name("target_table", required=True),
        source_table=source_table,
        source_alias=source_table
        and _resolve_alias(config, "source_alias", source_table),
        columns=[
            _parse_column(entry) for entry in config.entries("columns", _COLUMN_KEYS)
        ],
        joins=[_parse_join(entry) for entry in config.entries("joins", _JOIN_KEYS)],
        load_filter=config.sql("load_filter"),
        delete_filter=config.sql("delete_filter"),
        group_by=config.sql("group_by"),
        partition_by=[name.lower() for name in config.get("partition_by", list) or []],
        level_variables={
            name: ColumnType.declared(dtype)
            for name, dtype in (config.get("level_variables", dict) or {}).items()
        },
    )
    if load_type == INSERT_DELETE and not spec.delete_filter:
        raise MappingError(
            "INSERT_DELETE needs a delete_filter; write true to replace all rows."
        )
    if load_type != DELETE and not spec.columns:
        raise MappingError(f"Mapping {mapping.name} has no columns.")
    return spec


def _parse_column(entry: _Entry) -> MappedColumn:
    prefixes = entry.get("prefixes", dict) or {}
    data_type = entry.name("data_type")
    return MappedColumn(
        target=entry.name("target", required=True),
        group=(entry.name("target_type") or EXPOSED).lower(),
        expression=entry.sql("transformation")
        or entry.sql("source", required=not prefixes),
        prefixes=prefixes,
        data_type=data_type and ColumnType.declared(data_type),
        ordinal=entry.get("ordinal_position", int),
    )


def _parse_join(entry: _Entry) -> MappedJoin:
    table = entry.table("table", required=True)
    how = "_".join((entry.name("type") or "inner").lower().split())
    join_keys = {
        name: render_sql(expr, entry.variables)
        for name, expr in (entry.get("keys", dict) or {}).items()
    }
    on = entry.sql("on")
    if (bool(join_keys), bool(on)) != (how == NEST, how != NEST):
        raise MappingError(
            f"The join with {table} needs keys if it is a NEST join, and otherwise a condition."
        )
    page_size = entry.get("page_size", int)
    if page_size is not None and (how != NEST or page_size < 1):
        raise MappingError(
            "Only a NEST join can have a page_size, which must be at least 1."
        )
    return MappedJoin(
        how, table, _resolve_alias(entry, "alias", table), on, join_keys, page_size
    )


def _resolve_alias(entry: _Entry, key: str, table: str) -> str:
    """Return the configured alias, defaulting to the unqualified table name. A subquery requires an alias."""
    return entry.name(key, required=table.startswith("(")) or table.rpartition(".")[2]
