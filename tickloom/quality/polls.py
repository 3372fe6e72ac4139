"""Poll outcome metrics for finding symbols that are failing or polled too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.plans.silver import is_valid, to_typed_quotes
from tickloom.scratch import materialize
from tickloom.sources.payloads import screened_payloads, extract_vendor_fields


def poll_outcomes(payloads: DataFrame) -> DataFrame:
    """Count ``polls`` per polled symbol and day, classifying each by its first matching outcome.

    ``rejected`` responses are not ingested into bronze, and ``unusable`` ones lack a symbol, a
    valid timestamp or a positive price. ``other_symbol`` responses are for a symbol that was not
    requested. The rest are split into ``quotes`` (distinct quote times) and ``repeats`` (duplicates).
    """
    with screened_payloads(
        payloads.withColumn("ingest_date", utc_date("polled_at"))
    ) as screened:
        return materialize(_count_poll_outcomes(screened), "poll-outcomes")


def _count_poll_outcomes(screened: DataFrame) -> DataFrame:
    group_keys = ["polled_symbol", "ingest_date"]
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("event_time").isNull() | ~is_valid().eqNullSafe(True), "unusable")
        .when(F.col("symbol") != F.col("polled_symbol"), "other_symbol")
        .otherwise("answered")
    )
    quote_time = F.when(F.col("outcome") == "answered", F.col("event_time"))

    def count_polls(outcome_name: str) -> Column:
        return F.sum(
            F.when(F.col("outcome") == outcome_name, F.col("count")).otherwise(0)
        )

    passthrough_cols = [*group_keys, "reason"]
    return (
        to_typed_quotes(
            extract_vendor_fields(screened, passthrough_cols), passthrough_cols
        )
        .withColumn("outcome", outcome)
        .groupBy(*group_keys, "outcome", quote_time.alias("quote_time"))
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("polls"),
            *(
                count_polls(name).alias(name)
                for name in ("rejected", "unusable", "other_symbol")
            ),
            F.count("quote_time").alias("quotes"),
            (count_polls("answered") - F.count("quote_time")).alias("repeats"),
        )
    )
