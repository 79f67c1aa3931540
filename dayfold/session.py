"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dayfold.sources.filesystem import TempFolder

RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local mode: use the throughput-oriented garbage collector and skip checksum files on the local file system.
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    local = LOCAL_SETTINGS if master and _is_local(master) else {}
    builder = SparkSession.builder.appName("dayfold").config(
        map={**RECOMMENDED_SETTINGS, **local, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``. On exit, restore each previous value, or unset the key if it had none."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return sc.getCheckpointDir()


def _get_temp_dir() -> str:
    folder = tempfile.mkdtemp(prefix="dayfold-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def generate_unique_name(prefix: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss.

    The columns are re-aliased first to get new expression IDs. Otherwise, joining the result to its source
    DataFrame can fail because Spark cannot tell their columns apart.
    """
    get_shared_dir(rows.sparkSession)
    return rows.toDF(*rows.columns).checkpoint()


def observed(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count (as ``rows``) and ``metrics`` during the next action."""
    observation = Observation()
    metric_exprs = (
        value.alias(name) for name, value in {"rows": count("*"), **metrics}.items()
    )
    return rows.observe(observation, *metric_exprs), observation


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` with :func:`checkpoint_df` and count them in the same pass."""
    observed_df, observation = observed(rows)
    return checkpoint_df(observed_df), observation.get["rows"]


Store = Callable[..., tuple[DataFrame, dict]]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Provide temporary tables for an iterative job, written to the shared directory and deleted on exit.

    The yielded ``store(rows, **metrics)`` returns the written table and its :func:`observed` metrics. A
    written table gives the optimizer accurate size statistics, whereas a checkpoint would inherit an estimate
    that is squared by every self-join. Each iteration's shuffle files are freed as soon as its table is written.
    """
    with closing(TempFolder(spark, get_shared_dir(spark))) as folder:

        def store(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
            path = f"{folder.location}/{generate_unique_name('pass')}"
            observed_df, observation = observed(rows, **metrics)
            with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
                observed_df.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path), observation.get

        yield store


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Using Arrow avoids a Python worker on every evaluation."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
