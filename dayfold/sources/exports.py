"""Export history tables as quoted CSV files for downstream consumers and lossless restores.

Nulls are written as empty fields and empty strings as ``""``. Fields containing commas, quotes or line breaks
are quoted, with embedded quotes doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from dayfold.functions.sql_text import column

# Multiline CSV files are not splittable, so cap the file size to limit the work per restore task.
RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}


def export_history(history: DataFrame, folder: str) -> None:
    """Write a history table as CSV with uppercase headers and ``CALC_DT`` first. ``folder`` must not exist yet."""
    df = history.select(
        *(
            column(field.name).alias(field.name.upper())
            for field in _date_first_schema(history.schema)
        )
    )
    df.write.options(maxRecordsPerFile=RECORDS_PER_FILE, **_CSV_OPTIONS).csv(folder)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read exported files with the history table's schema. A header mismatch or malformed record fails the job.

    Spark reads an unquoted empty field as ``nullValue`` and then converts every field equal to that value
    to null. Using a sentinel that appears in no file prevents quoted empty strings from also becoming null.
    """
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    reader = spark.read.schema(_date_first_schema(schema)).options(
        multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.options(**strict_options, **_CSV_OPTIONS).csv(folder)


def _date_first_schema(schema: StructType) -> StructType:
    sorted_fields = sorted(schema, key=lambda field: field.name.lower() != "calc_dt")
    return StructType(
        [StructField(field.name, field.dataType) for field in sorted_fields]
    )
