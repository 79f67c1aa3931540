"""Ingest staged files as they arrive, producing the same history as a day-by-day backfill.

The stream carries only the paths of new files. Each batch loads the affected deliveries in full, so a
late-arriving file is loaded with those that arrived on time. Data derived from the incomplete delivery is
then repaired. A file overwritten under the same name is not detected and needs an explicit reload.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, url_decode

from dayfold.plans import ledger
from dayfold.plans.feeds import FeedSettings
from dayfold.plans.ingest import Loader
from dayfold.plans.late_files import load_and_repair
from dayfold.sources.filesystem import list_matching_paths, escape_glob
from dayfold.sources.stage import DAY_FOLDERS, Delivery, with_delivery
from dayfold.sources.warehouse import Warehouse
from dayfold.streaming.runner import run_available

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"
_DELIVERY_KEY = ["feed", "calc_dt"]

# By default, Spark ignores a new file whose modification time is more than a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


def ingest_available(loader: Loader, checkpoint_dir: str) -> None:
    """Load every delivery with files not yet recorded in the checkpoint. Do nothing if there are none.

    Deliveries completed before the stream first ran are skipped, as in a load without reload. Spark's
    file source ignores empty files and names that start with a dot or an underscore, so those are
    detected afterwards by comparing the stage with the ledger.
    """
    warehouse = loader.warehouse
    manifest_df = loader.stage.files().manifest()
    loader = replace(
        loader, settings=loader.settings or FeedSettings.stored_in(warehouse)
    )
    excluded_df = _get_initial_finished_deliveries(
        warehouse, f"{checkpoint_dir}/finished"
    )

    reader = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(_FILE_COLUMNS)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    uri = F.replace(
        substring_index("_metadata.file_path", "/", -3), lit("+"), lit("%2B")
    )
    new_files_df = reader.load(f"{escape_glob(loader.stage.folder)}/{DAY_FOLDERS}")
    new_files_df = with_delivery(
        new_files_df.select(url_decode(uri).alias("file_path"))
    ).dropna()
    run_available(
        new_files_df,
        f"{checkpoint_dir}/stream",
        lambda df, _: _load_new_deliveries(loader, excluded_df, df),
    )

    ignored_df = manifest_df.where(
        (col("file_size") == 0) | col("file_name").rlike("^[._]")
    )
    _load_new_deliveries(
        loader,
        excluded_df,
        ledger.find_unrecorded_files(ignored_df, ledger.open_ledger(warehouse)),
    )


def _get_initial_finished_deliveries(
    warehouse: Warehouse, snapshot_dir: str
) -> DataFrame:
    finished_df = ledger.get_finished_deliveries(ledger.open_ledger(warehouse))
    if not list_matching_paths(warehouse.spark, snapshot_dir, "_SUCCESS"):
        finished_df.write.mode("append").parquet(snapshot_dir)
    return warehouse.spark.read.schema(finished_df.schema).parquet(snapshot_dir)


def _load_new_deliveries(
    loader: Loader, excluded_df: DataFrame, files_df: DataFrame
) -> None:
    pending_df = files_df.select(_DELIVERY_KEY).join(
        excluded_df, _DELIVERY_KEY, "left_anti"
    )
    if deliveries := {Delivery(*row) for row in pending_df.distinct().collect()}:
        start_date = min(delivery.calc_dt for delivery in deliveries)
        feeds = {delivery.feed for delivery in deliveries}
        staged_deliveries = (
            loader.stage.files(start_date, feeds=feeds)
            .without(excluded_df)
            .deliveries()
        )
        load_and_repair(
            loader, staged_deliveries, deliveries & staged_deliveries.keys()
        )
