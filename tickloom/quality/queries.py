"""Query entry points that run the data quality audits against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.gold import gold_features
from tickloom.plans.silver import (
    with_storage_columns,
    resolve_upserts,
    get_timestamped_quotes,
)
from tickloom.quality import polls, raw, storage, stored
from tickloom.scratch import materialize
from tickloom.sources.datasets import (
    load_quote_history,
    load,
    payloads,
    load_raw_quotes,
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts for each symbol."""
    return raw.reconcile_layers(load_raw_quotes(spark, data_dir))


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the string values that safe casting silently converts to null."""
    return raw.profile_cast_failures(load(spark, data_dir, "bronze_text_quotes"))


def duplicate_quote_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate quotes with conflicting values."""
    return raw.find_version_conflicts(load_raw_quotes(spark, data_dir))


def quote_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's silver version as of each load time, for auditing past decisions."""
    return raw.build_version_history(load_raw_quotes(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order quote arrivals in bronze."""
    return raw.measure_feed_lateness(load_raw_quotes(spark, data_dir))


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and quotes ingested into bronze."""
    return raw.estimate_distinct_quotes(load_raw_quotes(spark, data_dir))


def quote_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored quotes that fail range or cross-field consistency checks."""
    return stored.find_range_violations(load_quote_history(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages, which indicators with row-based windows silently ignore."""
    return stored.find_feed_gaps(load_quote_history(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged prices, where signals reflect a stale feed rather than the market."""
    return stored.find_frozen_prices(load_quote_history(spark, data_dir))


def symbol_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol spelling variants that split one asset's history into several series."""
    return stored.find_spelling_variants(load_quote_history(spark, data_dir))


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's polls by outcome, including how many returned a new quote."""
    return polls.poll_outcomes(payloads(spark, data_dir))


def stale_gold_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which gold built from the quote history is stale after the silver upsert."""
    quotes = load_quote_history(spark, data_dir)
    updates = get_timestamped_quotes(load(spark, data_dir, "quote_updates"))
    silver = materialize(
        resolve_upserts(with_storage_columns(quotes), with_storage_columns(updates)),
        "merged",
    )
    return storage.find_stale_gold_days(silver, gold_features(quotes))
