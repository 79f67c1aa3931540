"""Read and write the configuration tables for mappings and their run variable bindings."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql.functions import col

from dayfold.plans.mappings.errors import MappingError, VariableError
from dayfold.plans.table_changes import replace_where
from dayfold.session import create_local_df
from dayfold.sources.warehouse import Warehouse

MAPPINGS = "load_config"
BINDINGS = "load_config_variables"

_COLUMNS = {
    MAPPINGS: "config_name string, load_type string, config_json string, load_level string, level_value string",
    BINDINGS: "config_name string, variable_table string, variable_column string, variable_name string",
}


class VariableBinding(NamedTuple):
    """The location of a mapping's variables: the JSON ``column`` of ``table`` where ``variable_name`` is ``name``."""

    table: str
    column: str
    name: str


@dataclass(frozen=True)
class StoredMapping:
    """A mapping as stored, before placeholder substitution.

    ``load_level`` names a column of the variable table. If ``level_value`` is set, the mapping runs for that
    level only; otherwise it runs for all levels.
    """

    name: str
    load_type: str
    config_json: str
    load_level: str | None = None
    level_value: str | None = None
    binding: VariableBinding | None = None

    @classmethod
    def from_file_text(cls, name: str, text: str) -> StoredMapping:
        """Parse a mapping file containing ``load_type``, ``config`` and optionally the level and ``variables``."""
        content = json.loads(text)
        binding = (
            VariableBinding(**content.pop("variables"))
            if "variables" in content
            else None
        )
        return cls(
            name,
            config_json=json.dumps(content.pop("config")),
            binding=binding,
            **content,
        )

    @property
    def runs_for_all_levels(self) -> bool:
        return bool(self.load_level) and self.level_value is None


def store_mapping(warehouse: Warehouse, mapping: StoredMapping) -> None:
    """Store a mapping and its binding, replacing any existing ones with the same name."""
    settings = (
        mapping.load_type,
        mapping.config_json,
        mapping.load_level,
        mapping.level_value,
    )
    for table, values in ((MAPPINGS, settings), (BINDINGS, mapping.binding)):
        df = (
            create_local_df(warehouse.spark, [(mapping.name, *values)], _COLUMNS[table])
            if values
            else None
        )
        if warehouse.exists(table):
            replace_where(warehouse, table, col("config_name") == mapping.name, df)
        elif values:
            warehouse.append(table, df)


def fetch_mapping(warehouse: Warehouse, name: str) -> StoredMapping:
    """Fetch a stored mapping by name. There must be exactly one, with at most one binding."""
    mappings, bindings = (
        _fetch_config_rows(warehouse, table, name) for table in (MAPPINGS, BINDINGS)
    )
    if len(mappings) != 1:
        raise MappingError(
            f"There {'are several mappings' if mappings else 'is no mapping'} named {name}."
        )
    if len(bindings) > 1:
        raise VariableError(f"Mapping {name} has several variable bindings.")
    row = mappings[0]
    binding = next(
        (
            VariableBinding(b.variable_table, b.variable_column, b.variable_name)
            for b in bindings
        ),
        None,
    )
    return StoredMapping(
        name, row.load_type, row.config_json, row.load_level, row.level_value, binding
    )


def _fetch_config_rows(warehouse: Warehouse, table: str, name: str) -> list[Row]:
    return (
        warehouse.read(table).where(col("config_name") == name).take(2)
        if warehouse.exists(table)
        else []
    )
