"""Shared test helpers. All names, files and values in the tests are synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dayfold.sources.stage import Stage, day_folder

MON, TUE, WED, THU, FRI = (date(2025, 6, day) for day in range(2, 7))


def comparable(value):
    """Normalize a value to a hashable form that compares equal across Spark, DuckDB and Python."""
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return comparable(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return value


def row_multiset(rows: DataFrame | list, *columns: str) -> Counter:
    """Return rows as a multiset, so comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.selectExpr(*columns or "*").collect()
    return Counter(map(comparable, rows))


def write_stage_file(stage: Stage, day: date, name: str, *lines: str) -> None:
    """Write a file to the stage. The file is empty if no lines are given."""
    path = Path(stage.folder, day_folder(day), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def dtypes(schema_ddl: str) -> list[tuple[str, str]]:
    """Parse a DDL schema string into the format of ``DataFrame.dtypes``."""
    return [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema_ddl)
    ]


def type_names(types: dict) -> dict[str, str]:
    return {name: dtype.name for name, dtype in types.items()}


def connect_duckdb(data_dir: Path):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
