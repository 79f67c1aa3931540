"""List and read the stage folder, where upstream systems land daily files as ``YYYY_MM/YYYY_MM_DD/<name>``.

A file's business date comes from its day folder and its feed from its name. A delivery is all files for one feed
and date. Every file in a day folder is picked up, so producers should upload elsewhere and then move files into place.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    translate,
    upper,
)

from dayfold.errors import StageNotFoundError
from dayfold.session import create_local_df
from dayfold.sources.delimited import header_columns, with_positions
from dayfold.sources.filesystem import is_folder, list_matching_paths
from dayfold.sources.text_files import SPLIT_BYTES, list_files, read_blocks

DELIVERY_COLUMNS = "feed string, calc_dt date"

_BLOCK_COLUMNS = ("lines_before", "line_count", "first_line", "text")

# Stage naming conventions: the day folder glob, the file path regex and the file name's date suffix.
DAY_FOLDERS = "????_??/????_??_??"
_DAY_FOLDER_FILE_PATTERN = r"^([0-9]{4}_[0-9]{2})/(\1_[0-9]{2})/[^/]+\z"
_DATE_SUFFIX = r"_(?:[0-9]{8})*\z"


class Delivery(NamedTuple):
    """A delivery, identified by feed and business date."""

    feed: str
    calc_dt: date

    @property
    def raw_table(self) -> str:
        return f"{self.feed}_{self.calc_dt:%Y%m%d}_RAW"

    @property
    def hist_table(self) -> str:
        return history_table(self.feed)


def history_table(feed: str) -> str:
    return f"{feed}_HIST"


def day_folder(calc_dt: date) -> str:
    return f"{calc_dt:%Y_%m/%Y_%m_%d}"


def file_name(file_path: Column) -> Column:
    return substring_index(file_path, "/", -1)


def parse_feed(file_path: Column) -> Column:
    """Extract the feed: the uppercased file name up to the first dot, without any date suffix."""
    return upper(
        regexp_replace(substring_index(file_name(file_path), ".", 1), _DATE_SUFFIX, "")
    )


def parse_business_date(file_path: Column) -> Column:
    """Extract the business date from a file's path, or null if the file is not directly inside a day folder."""
    folder = regexp_extract(file_path, _DAY_FOLDER_FILE_PATTERN, 2)
    return translate(folder, "_", "-").try_cast("date")


def with_delivery(files: DataFrame) -> DataFrame:
    """Add ``feed`` and ``calc_dt`` to rows that have a ``file_path`` relative to the stage folder."""
    path = col("file_path")
    return files.withColumns(
        {"feed": parse_feed(path), "calc_dt": parse_business_date(path)}
    )


class StagedFile(NamedTuple):
    """A file's path relative to the stage folder, and its size."""

    file_path: str
    file_size: int

    @property
    def name(self) -> str:
        return self.file_path.rpartition("/")[2]


@dataclass(frozen=True)
class StagedFiles:
    """A selection of staged files. ``listing`` has one row per file, and ``tasks`` sets the read parallelism."""

    stage: Stage
    listing: DataFrame
    tasks: int

    def where(self, condition: Column) -> StagedFiles:
        """Filter on ``file_path``, ``file_size``, ``feed`` or ``calc_dt``. Excluded files are never opened."""
        return replace(self, listing=self.listing.where(condition))

    def without(self, deliveries: DataFrame) -> StagedFiles:
        """Exclude the given deliveries, matched on ``feed`` and ``calc_dt``."""
        return replace(
            self,
            listing=self.listing.join(deliveries, ["feed", "calc_dt"], "left_anti"),
        )

    def manifest(self) -> DataFrame:
        """Return one row per file: ``file_path, file_name, file_size, calc_dt, feed, raw_table``."""
        return self.listing.select(
            "file_path",
            file_name(col("file_path")).alias("file_name"),
            "file_size",
            "calc_dt",
            "feed",
            concat_ws(
                "_", "feed", date_format("calc_dt", "yyyyMMdd"), lit("RAW")
            ).alias("raw_table"),
        )

    def deliveries(self) -> dict[Delivery, list[StagedFile]]:
        """Return a sorted snapshot of each delivery's files. Loads of this snapshot exclude files that arrive later."""
        files = {}
        for feed, calc_dt, *file in sorted(
            self.listing.select("feed", "calc_dt", *StagedFile._fields).collect()
        ):
            files.setdefault(Delivery(feed, calc_dt), []).append(StagedFile(*file))
        return files

    def lines(self, column_names: Collection[str] = ()) -> DataFrame:
        """Read the files as lines (see :mod:`.delimited`), adding the ``positions`` of any ``column_names``.

        Lines are terminated by LF or CRLF. Header-derived values are computed once per block of lines,
        and the lines are never shuffled.
        """
        blocks = with_delivery(
            read_blocks(
                self.listing, self.stage.folder, self.stage.split_bytes, self.tasks
            )
        )
        header = regexp_replace(col("first_line").cast("string"), r"\r?\n\z", "")
        enriched_blocks = blocks.withColumn("columns", header_columns(header))
        enriched_blocks = (
            with_positions(enriched_blocks, column_names)
            if column_names
            else enriched_blocks
        )
        text = F.replace(col("text").cast("string"), lit("\r\n"), lit("\n"))
        lines = enriched_blocks.select(
            "*", posexplode(split(text, "\n")).alias("index", "line_text")
        )
        numbered_lines = lines.withColumn(
            "line_no", col("lines_before") + col("index") + 1
        )
        return numbered_lines.where(col("index") < col("line_count")).drop(
            *_BLOCK_COLUMNS, "index"
        )


@dataclass(frozen=True)
class Stage:
    """A stage folder. ``name`` identifies it in the ledger and defaults to the folder path."""

    spark: SparkSession
    folder: str
    name: str | None = None
    split_bytes: int = SPLIT_BYTES

    def ledger_path(self, calc_dt: date) -> str:
        return f"{self.name or self.folder}/{day_folder(calc_dt)}"

    def dates(self, first: date = date.min, last: date = date.max) -> list[date]:
        """Return the business dates from ``first`` to ``last`` (inclusive) that have a folder, in ascending order."""
        if not is_folder(self.spark, self.folder):
            raise StageNotFoundError(f"The stage {self.folder} does not exist.")
        folder_dates = map(
            _parse_folder_date,
            list_matching_paths(self.spark, self.folder, DAY_FOLDERS),
        )
        return [day for day in folder_dates if day is not None and first <= day <= last]

    def files(
        self,
        first: date = date.min,
        last: date = date.max,
        feeds: Collection[str] | None = None,
    ) -> StagedFiles:
        """Select files from ``first`` to ``last``, optionally by feed. Executors re-list the files on every action."""
        listing = list_files(
            self.spark,
            self.folder,
            [day_folder(day) for day in self.dates(first, last)],
        )
        files = StagedFiles(
            self, with_delivery(listing), self.spark.sparkContext.defaultParallelism
        )
        return files if feeds is None else files.where(col("feed").isin(*feeds))

    def holding(self, files: Sequence[StagedFile]) -> StagedFiles:
        """Select a fixed set of previously listed files."""
        listing = with_delivery(
            create_local_df(self.spark, files, "file_path string, file_size bigint")
        )
        num_splits = math.ceil(sum(file.file_size for file in files) / self.split_bytes)
        return StagedFiles(
            self,
            listing,
            max(
                num_splits, min(len(files), self.spark.sparkContext.defaultParallelism)
            ),
        )


def _parse_folder_date(folder: str) -> date | None:
    try:
        day = datetime.strptime(folder[-10:], "%Y_%m_%d").date()
    except ValueError:
        return None
    return day if folder == day_folder(day) else None
