"""An isolated warehouse and stage populated from an extract, so jobs can run without modifying the extract."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from dayfold.concurrency import run_parallel
from dayfold.functions.column_types import parse_columns
from dayfold.functions.sql_text import quoted
from dayfold.operators.conform import conform_to_schema
from dayfold.operators.partitioning import cluster_by_day
from dayfold.session import (
    create_local_df,
    session_settings,
    get_shared_dir,
    generate_unique_name,
)
from dayfold.sources.archive import restore_stage
from dayfold.sources.extract import Extract
from dayfold.sources.filesystem import TempFolder, make_folder, qualify_path
from dayfold.sources.stage import Stage, day_folder, parse_feed
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS, Warehouse

# Default query dates: the latest date in an extract's history tables, and the next date to load.
CLOSED_DATE = date(2025, 4, 29)
LOAD_DATE = date(2025, 4, 30)

STAGE_ARCHIVE = "stage_lines"
STAGE_NAME = "@landing"
VEHICLE_CHANGES = "vehicle_raw"

# Each task writes up to this many date partitions concurrently and only falls back to sorting beyond that.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def build_staged_file_filter(
    calc_dt: date | None = None, feeds: Iterable[str] | None = None
) -> Column:
    """Build a predicate that filters archived files by date and feed. ``None`` matches all dates or feeds."""
    path = col("file_path")
    date_filter = (
        lit(True) if calc_dt is None else path.startswith(f"{day_folder(calc_dt)}/")
    )
    return date_filter if feeds is None else date_filter & parse_feed(path).isin(*feeds)


class Sandbox:
    """A temporary database and stage folder inside the session's shared directory.

    Tables in ``copy`` are writable copies in the warehouse, optionally limited to ``days``;
    those in ``link`` are read-only views of the extract. The archived files that match ``stage`` are restored
    to the stage folder.

    Query results read lazily from their sandbox, so sandboxes are retained until :meth:`discard_all` is called.
    """

    _opened: ClassVar[list[Sandbox]] = []

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        copy: Iterable[str] = (),
        link: Iterable[str] = (),
        stage: Column | None = None,
        days: Collection[date] | None = None,
    ):
        self._own_folder = TempFolder(spark, get_shared_dir(spark))
        self.spark = spark
        self.extract = Extract(spark, data_dir)
        self.folder = self._own_folder.location
        self.warehouse = Warehouse.open(
            spark, generate_unique_name("sandbox"), f"{self.folder}/warehouse"
        )
        self.stage = Stage(
            spark, make_folder(spark, f"{self.folder}/stage"), STAGE_NAME
        )
        self._opened.append(self)
        setup_tasks = [] if stage is None else [partial(self.restore, stage)]
        setup_tasks += [partial(self.copy, table, days) for table in copy] + [
            partial(self.link, table) for table in link
        ]
        with session_settings(spark, _WRITE_UNSORTED):
            run_parallel(spark, *setup_tasks)

    @classmethod
    def discard_all(cls) -> None:
        """Remove the databases and folders of all sandboxes created by this process."""
        while cls._opened:
            sandbox = cls._opened.pop()
            sandbox.spark.sql(f"DROP DATABASE {sandbox.warehouse.database} CASCADE")
            sandbox._own_folder.close()

    def restore(self, file_filter: Column) -> None:
        restore_stage(
            self.extract.read(STAGE_ARCHIVE).where(file_filter), self.stage.folder
        )

    def link(self, table: str, view: str | None = None, where: str = "true") -> None:
        """Create a warehouse view over an extract table, optionally filtered by ``where``."""
        source = f"parquet.{quoted(qualify_path(self.spark, self.extract.path(table)))}"
        view_identifier = self.warehouse.identifier(view or table)
        self.spark.sql(
            f"CREATE VIEW {view_identifier} AS SELECT * FROM {source} WHERE {where}"
        )

    def read_back(self, table: str, schema: str) -> DataFrame:
        """Read a table conformed to ``schema``. Return an empty DataFrame if a rejected load never created it."""
        if not self.warehouse.exists(table):
            return create_local_df(self.spark, [], schema)
        return conform_to_schema(self.warehouse.read(table), parse_columns(schema))

    def replay(
        self,
        table: str,
        order_column: str,
        job: Callable[[DataFrame, str], DataFrame],
        num_batches: int = 3,
    ) -> DataFrame:
        """Run a streaming ``job(stream, checkpoint)`` over an extract table and return its result.

        Rows are appended to an input directory in ``num_batches`` consecutive ranges of ``order_column``. The job
        starts after each append and stops once it has caught up, so every later run resumes from its checkpoint.
        """
        df = self.extract.read(table)
        input_dir = f"{self.folder}/inbox"
        quantiles = [i / num_batches for i in range(1, num_batches)]
        bounds = (
            df.agg(
                percentile_approx(order_column, quantiles).cast("array<string>")
            ).first()[0]
            or []
        )
        exceeds_bounds = (
            col(order_column) > lit(bound).cast(df.schema[order_column].dataType)
            for bound in bounds
        )
        batch_index = sum(
            (condition.eqNullSafe(True).cast("int") for condition in exceeds_bounds),
            lit(0),
        )
        for batch in range(num_batches):
            df.where(batch_index == batch).write.mode("append").parquet(input_dir)
            result = job(
                self.spark.readStream.schema(df.schema).parquet(input_dir),
                f"{self.folder}/checkpoint",
            )
        return result

    def copy(self, table: str, days: Collection[date] | None = None) -> None:
        """Copy an extract table into the warehouse, replacing any view of the same name."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.warehouse.identifier(table)}")
        df = self.extract.read(table)
        if "calc_dt" in df.columns:
            df = df if days is None else df.where(col("calc_dt").isin(*days))
            self.warehouse.replace(table, cluster_by_day(df), DATE_PARTITION_COLUMNS)
        else:
            self.warehouse.replace(table, df)
