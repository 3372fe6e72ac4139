"""Lossless reading and writing of raw quotes as CSV and JSON Lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# CSV uses standard quoting and no trimming. Nulls are empty fields; empty strings are quoted.
_FORMAT_OPTIONS = {
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": _TIMESTAMP_OPTIONS,
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)


def write_files(df: DataFrame, folder: str, file_format: str) -> None:
    """Write a DataFrame with a flat schema to a new folder."""
    df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format]).save(folder)


def read_files(
    spark: SparkSession, folder: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read a folder with an explicit schema, failing on malformed records to avoid data loss."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_FORMAT_OPTIONS[file_format])
    )
    if file_format == "csv":
        # Spark reads an empty field as nullValue, then converts any matching value to null. A
        # sentinel that appears in no file keeps quoted empty strings distinct from nulls.
        reader = reader.options(
            multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
        )
    return reader.option("mode", "FAILFAST").load(folder)
