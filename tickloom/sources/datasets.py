"""Loaders for the built-in queries' input tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.schema import PAYLOAD_SCHEMA, RAW_SCHEMA, RAW_TEXT_SCHEMA, SILVER_SCHEMA

_TEXT_FIELDS_SCHEMA = "shortname string, description string"

# Snapshots have no fixed columns, so their schema is inferred from the files.
SCHEMAS = {
    "quote_payloads": PAYLOAD_SCHEMA,
    "quote_snapshots": None,
    "bronze_quotes": f"{RAW_SCHEMA}, {_TEXT_FIELDS_SCHEMA}, tags string, tradeable boolean, loaded_at timestamp",
    "bronze_text_quotes": f"{RAW_TEXT_SCHEMA}, {_TEXT_FIELDS_SCHEMA}, loaded_at timestamp",
    "quote_history": SILVER_SCHEMA,
    "quote_updates": f"{RAW_SCHEMA}, loaded_at timestamp",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed quote history, the input to most analyses."""
    return load(spark, data_dir, "quote_history")


def load_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the append-only bronze table of raw quotes."""
    return load(spark, data_dir, "bronze_quotes")


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quote service's response payloads."""
    return load(spark, data_dir, "quote_payloads")
