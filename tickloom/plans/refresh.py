"""Scheduled jobs that propagate new data through the bronze, silver and gold layers."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.bronze import ingest_payloads
from tickloom.plans.gold import rebuild_gold, refresh_gold
from tickloom.plans.silver import merge_quotes, rebuild_silver
from tickloom.settings import DEFAULT_SETTINGS, IndicatorSettings

log = logging.getLogger(__name__)

Result = TypeVar("Result")

RETRY_DELAY_SECONDS = 60.0


@dataclass(frozen=True)
class RefreshReport:
    """Row counts for a refresh: appended to bronze, final silver and gold totals, and rejected."""

    rows_loaded: int
    silver_rows: int
    gold_rows: int
    rows_rejected: int = 0


def rebuild_layers(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> tuple[int, int]:
    """Rebuild silver from bronze, then gold from the silver table; return their row counts."""
    silver_rows = _retry_once(
        lambda: rebuild_silver(spark, bronze, silver), silver, retry_delay
    )
    gold_rows = _retry_once(
        lambda: rebuild_gold(spark, silver, gold, settings), gold, retry_delay
    )
    return silver_rows, gold_rows


def full_refresh(
    payloads: DataFrame,
    bronze: str,
    silver: str,
    gold: str,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
    retry_delay: float = RETRY_DELAY_SECONDS,
    quarantine: str | None = None,
) -> RefreshReport:
    """Append payloads to bronze, then rebuild silver and gold, even if nothing was appended.

    A failed stage is retried once before the run fails. Reruns are always safe, because silver
    deduplicates payloads ingested into bronze twice. Rejected payloads are counted, and written
    to the ``quarantine`` table if one is given.
    """
    ingest = partial(ingest_payloads, payloads, bronze, quarantine=quarantine)
    ingest_report = _retry_once(ingest, bronze, retry_delay)
    row_counts = rebuild_layers(
        payloads.sparkSession, bronze, silver, gold, settings, retry_delay
    )
    return RefreshReport(
        ingest_report.rows_written, *row_counts, ingest_report.rows_rejected
    )


def incremental_refresh(
    quotes: DataFrame,
    silver: str,
    gold: str,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> None:
    """Upsert valid quotes into silver and recompute the affected gold rows."""
    merge_quotes(
        quotes, silver, lambda changes: refresh_gold(changes, silver, gold, settings)
    )


def _retry_once(stage: Callable[[], Result], table: str, delay: float) -> Result:
    try:
        return stage()
    except Exception:
        log.warning(
            "writing %s failed; trying again in %g s", table, delay, exc_info=True
        )
    time.sleep(delay)
    return stage()
