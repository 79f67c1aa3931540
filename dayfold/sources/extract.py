"""Read tables from an extract: a read-only folder that stores each table as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from dayfold.sources.filesystem import list_matching_paths

_SUFFIX = ".parquet"


class TableSource(Protocol):
    """Interface for sources that list and read tables by name, such as an extract or a warehouse."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame: ...

    def tables(self, pattern: str = "*") -> list[str]: ...


@dataclass(frozen=True)
class Extract:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}{_SUFFIX}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def tables(self, pattern: str = "*") -> list[str]:
        """Return the sorted table names that match a case-insensitive glob pattern."""
        names = (
            path.removesuffix(_SUFFIX)
            for path in list_matching_paths(self.spark, str(self.folder), f"*{_SUFFIX}")
        )
        return [name for name in names if fnmatchcase(name.lower(), pattern.lower())]
