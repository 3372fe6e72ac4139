"""Conversion of snapshots with any schema to the flat column types of the bronze layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_NESTED_TYPES = (ArrayType, MapType, StructType)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def nested_to_json(snapshots: DataFrame) -> DataFrame:
    """Encode every array, map and struct column as JSON text, keeping nulls at every depth."""
    return snapshots.select(
        *(_encoded(field).alias(field.name) for field in snapshots.schema)
    )


def conform_types(snapshots: DataFrame) -> DataFrame:
    """Cast every column to nullable string, double, bigint, boolean or timestamp."""
    flat_df = nested_to_json(snapshots)
    return flat_df.select(
        *(_conform_field(field).alias(field.name) for field in flat_df.schema)
    )


def _encoded(field: StructField) -> Column:
    column = F.col(quote_identifier(field.name))
    return (
        F.to_json(column, _JSON_OPTIONS)
        if isinstance(field.dataType, _NESTED_TYPES)
        else column
    )


def _conform_field(field: StructField) -> Column:
    column = F.col(quote_identifier(field.name))
    match field.dataType:
        case IntegralType():
            value = column.cast("bigint")
        case FloatType() | DoubleType():
            value = column.cast("double")
        case BooleanType() | TimestampType():
            value = column
        case TimestampNTZType():
            # Interpret naive timestamps as UTC, regardless of the session time zone.
            epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
            value = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, column))
        case BinaryType():
            value = F.base64(column)
        case _:
            value = column.try_cast("string")
    return value if field.nullable else F.when(column.isNotNull(), value)
