"""Managed Parquet tables in the session catalog, with idempotent overwrites.

Columns are always resolved by name. Large tables are partitioned by business date and updated with
dynamic partition overwrite, which keeps the old rows until the new ones are fully written.
Plain Parquet has no transactions, so a table must have only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from fnmatch import fnmatchcase
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from dayfold.functions.column_types import ColumnTypes, to_column_ddl, get_column_types
from dayfold.functions.sql_text import column, literal, quoted
from dayfold.operators.conform import conform_to_schema
from dayfold.session import observed, generate_unique_name
from dayfold.sources.filesystem import qualify_path

DATE_PARTITION_COLUMNS = ("calc_dt",)

_TABLE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Documents are written and consumed whole. Variant shredding would cut storage by a third, but make
    # writes about four times slower and reads about nine times slower.
    "spark.sql.variant.inferShreddingSchema": "false",
}

_INVALID_CHARACTER_PATTERN = r"[^a-z0-9_]"

_CURRENT_DATABASE_LOCK = RLock()


def catalog_name(table: Column) -> Column:
    """Escape table names as :meth:`Warehouse.identifier` does. Return null for database-qualified names."""

    def escape_char(char: Column) -> Column:
        escaped = format_string("_x%x_", F.ascii(char))
        return when(char.rlike(_INVALID_CHARACTER_PATTERN), escaped).otherwise(char)

    chars = regexp_extract_all(lower(table), lit("(?s)."), 0)
    return when(~table.contains("."), array_join(transform(chars, escape_char), ""))


@dataclass(frozen=True)
class Warehouse:
    """Manages the tables of one database. Names are case-insensitive; a dotted name refers to another database."""

    spark: SparkSession
    database: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> Warehouse:
        """Use a database, creating it at ``location`` if it does not exist yet."""
        location_clause = (
            f" LOCATION {literal(qualify_path(spark, location))}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_clause}")
        return cls(spark, database)

    def identifier(self, table: str) -> str:
        """Return the qualified SQL name, escaping characters that are valid in file names but not in catalogs."""
        if "." in table:
            return table
        name = re.sub(
            _INVALID_CHARACTER_PATTERN,
            lambda match: f"_x{ord(match[0]):x}_",
            table.lower(),
        )
        return f"{quoted(self.database)}.{quoted(name)}"

    @contextmanager
    def as_current(self) -> Iterator[None]:
        """Temporarily make this the current database, so SQL can use unqualified table names."""
        with _CURRENT_DATABASE_LOCK:
            previous_database = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(self.database)
            try:
                yield
            finally:
                self.spark.catalog.setCurrentDatabase(previous_database)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.identifier(table))

    def tables(self, pattern: str = "*") -> list[str]:
        """Return the sorted table names that match a case-insensitive glob pattern."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        names = (row.tableName for row in table_rows if not row.isTemporary)
        return sorted(name for name in names if fnmatchcase(name, pattern.lower()))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.identifier(table))

    def types(self, table: str) -> ColumnTypes:
        return get_column_types(self.read(table).schema)

    def partition_columns(self, table: str) -> list[str]:
        return self._description(table).get("partition_columns", [])

    def days(self, table: str) -> list[date]:
        """Return a table's partition dates from catalog metadata, or an empty list if it does not exist."""
        if not self.exists(table):
            return []
        return sorted(
            date.fromisoformat(value)
            for value in self.partitions(table, "calc_dt")
            if value[0].isdigit()
        )

    def partitions(self, table: str, column_name: str) -> set[str]:
        """Return the values of one partition column, as formatted by the catalog."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.identifier(table)}"
        ).collect()
        parts = (
            part.partition("=")
            for row in partition_rows
            for part in row.partition.split("/")
        )
        return {value for key, _, value in parts if key == column_name}

    def refresh(self, table: str) -> None:
        """Invalidate a table's cached file listing after another session has written to it."""
        self.spark.catalog.refreshTable(self.identifier(table))

    def create(
        self, table: str, types: ColumnTypes, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist. Spark puts partition columns last."""
        partition_clause = (
            f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        options = ", ".join(
            f"{quoted(name)} {literal(value)}" for name, value in _TABLE_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier(table)} ({to_column_ddl(types)}) "
            f"USING parquet OPTIONS ({options}){partition_clause}"
        )

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(table)}")

    def add_columns(self, table: str, types: ColumnTypes) -> None:
        """Add columns without rewriting data files. Existing rows return the column default, or null."""
        if types:
            self.spark.sql(
                f"ALTER TABLE {self.identifier(table)} ADD COLUMNS ({to_column_ddl(types)})"
            )

    def drop_columns(self, table: str, column_names: Collection[str]) -> None:
        """Drop columns, rewriting the table only if a data file contains any of them.

        Spark SQL cannot drop a column from a Parquet table, so the catalog schema is updated directly.
        """
        remaining_types = {
            name: dtype
            for name, dtype in self.types(table).items()
            if name not in column_names
        }
        metadata = self._description(table)
        if not self.read(table).isEmpty():
            file_columns = (
                self.spark.read.option("mergeSchema", True)
                .parquet(metadata["location"])
                .columns
            )
            if any(name.lower() in column_names for name in file_columns):
                self.replace(
                    table,
                    conform_to_schema(self.read(table), remaining_types),
                    self.partition_columns(table),
                    remaining_types,
                )
                return
        catalog = self.spark._jsparkSession.sharedState().externalCatalog()
        table_id = (metadata["schema_name"], metadata["table_name"])
        schema = json.loads(catalog.getTable(*table_id).dataSchema().json())
        schema["fields"] = [
            field
            for field in schema["fields"]
            if field["name"].lower() in remaining_types
        ]
        parse_schema = self.spark._jvm.org.apache.spark.sql.types.DataType.fromJson
        catalog.alterTableDataSchema(*table_id, parse_schema(json.dumps(schema)))
        self.refresh(table)

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Append rows, creating the table from their schema if needed, and return the number written."""
        self.create(table, get_column_types(rows.schema), partition_by)
        return self._insert(table, self.shaped(table, rows))["rows"]

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        types: ColumnTypes | None = None,
    ) -> int:
        """Create or replace a table, including its schema.

        An existing table is dropped only after its replacement is written. A new table is dropped if the write fails.
        """
        types = types or get_column_types(rows.schema)
        if not self.exists(table):
            self.create(table, types, partition_by)
            try:
                return self._insert(table, self.shaped(table, rows))["rows"]
            except Exception:
                self.drop(table)
                raise
        staging_table, row_count = self._write_beside(table, rows, types, partition_by)
        self.drop(table)
        self.spark.sql(
            f"ALTER TABLE {self.identifier(staging_table)} RENAME TO {self.identifier(table)}"
        )
        if partition_by:
            self.spark.sql(f"REPAIR TABLE {self.identifier(table)} SYNC PARTITIONS")
        return row_count

    def replace_days(self, table: str, rows: DataFrame, dates: Collection[date]) -> int:
        """Overwrite the date partitions in ``rows`` and drop any other ``dates``, creating the table if needed."""
        self.create(table, get_column_types(rows.schema), DATE_PARTITION_COLUMNS)
        return self.overwrite(
            table, rows, DATE_PARTITION_COLUMNS, [(day,) for day in dates]
        )

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        partitions: Collection[tuple] = (),
    ) -> int:
        """Overwrite the partitions present in ``rows``, and drop any listed ``partitions`` that receive no rows.

        An unpartitioned table is fully overwritten. ``rows`` may be derived from the target table.
        """
        self._require_layout(table, partition_by, rows.sparkSession)
        conformed_df = self.shaped(table, rows)
        if not partition_by:
            staging_table, row_count = self._write_beside(
                table, conformed_df, self.types(table)
            )
            self._insert(table, self.read(staging_table), overwrite=True)
            self.drop(staging_table)
            return row_count
        written_partitions = collect_set(struct(*map(column, partition_by)))
        metrics = self._insert(
            table, conformed_df, overwrite=True, partitions=written_partitions
        )
        self.drop_partitions(
            table,
            partition_by,
            set(partitions) - set(map(tuple, metrics["partitions"])),
        )
        return metrics["rows"]

    def drop_partitions(
        self, table: str, partition_by: Sequence[str], partitions: Collection[tuple]
    ) -> None:
        specs = [
            ", ".join(
                f"{quoted(name)} = {literal(value)}"
                for name, value in zip(partition_by, values)
            )
            for values in partitions
        ]
        if specs:
            partition_clauses = ", ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(
                f"ALTER TABLE {self.identifier(table)} DROP IF EXISTS {partition_clauses}"
            )

    def shaped(self, table: str, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema. Raise ``ValueError`` for columns that are not in the table."""
        types = self.types(table)
        unknown_columns = [name for name in rows.columns if name.lower() not in types]
        if unknown_columns:
            raise ValueError(
                f"Table {table} has no column named {', '.join(unknown_columns)}."
            )
        return conform_to_schema(rows, types)

    def _write_beside(
        self,
        table: str,
        rows: DataFrame,
        types: ColumnTypes,
        partition_by: Sequence[str] = (),
    ) -> tuple[str, int]:
        """Write ``rows`` to a staging table, so they can be recovered if replacing the target fails."""
        staging_table = generate_unique_name(f"{table}_pending")
        return staging_table, self.replace(staging_table, rows, partition_by, types)

    def _insert(
        self, table: str, conformed_df: DataFrame, overwrite: bool = False, **metrics
    ) -> dict:
        observed_df, observation = observed(conformed_df, **metrics)
        observed_df.write.insertInto(self.identifier(table), overwrite)
        if conformed_df.sparkSession is not self.spark:
            self.refresh(table)
        return observation.get

    def _description(self, table: str) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.identifier(table)} AS JSON"
            ).collect()[0][0]
        )

    def _require_layout(
        self, table: str, partition_by: Sequence[str], write_session: SparkSession
    ) -> None:
        """Validate the partition columns and overwrite mode to prevent accidental data loss."""
        metadata = self._description(table)
        if [name.lower() for name in metadata.get("partition_columns", [])] != [
            *map(str.lower, partition_by)
        ]:
            raise ValueError(
                f"Table {table} is not partitioned by exactly ({', '.join(partition_by)})."
            )
        options = {
            name.lower(): value
            for name, value in metadata.get("storage_properties", {}).items()
        }
        mode = options.get("partitionoverwritemode") or write_session.conf.get(
            "spark.sql.sources.partitionOverwriteMode"
        )
        if partition_by and mode.lower() != "dynamic":
            raise ValueError(
                f"Overwriting part of {table} would empty all of it. "
                "Set spark.sql.sources.partitionOverwriteMode to dynamic."
            )
