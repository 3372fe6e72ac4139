"""SparkSession creation with recommended settings, and temporary config overrides."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Results never depend on these settings, so any existing session works too.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip pages.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so Spark should split the generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One run of the jobs generates more classes than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Stack of previous values for each overridden (session, config key), oldest first.
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], list[str]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def holding_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark setting, restoring the original when the last overlapping block exits."""
    with _OVERRIDES_LOCK:
        previous_values = _ACTIVE_OVERRIDES.setdefault((spark, key), [])
        previous_values.append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            spark.conf.set(key, previous_values.pop())
            if not previous_values:
                del _ACTIVE_OVERRIDES[spark, key]
