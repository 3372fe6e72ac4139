"""Data quality checks on bronze: rows dropped before silver, quote revisions and feed latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.casts import parse_bigint, parse_double
from tickloom.functions.clock import (
    SECONDS_PER_DAY,
    time_bucket,
    seconds_between,
    utc_date,
)
from tickloom.functions.numbers import is_finite
from tickloom.functions.rolling import before
from tickloom.operators.joins import join_lookup
from tickloom.operators.ranks import summarise_lower_tail
from tickloom.operators.reach import SYMBOL_DAY_KEYS
from tickloom.operators.series import to_dated_quotes
from tickloom.plans.silver import (
    is_valid,
    get_timestamped_quotes,
    to_typed_quotes,
    get_valid_quotes,
)
from tickloom.schema import VENDOR_FIELDS, VERSION_RANKING
from tickloom.scratch import truncate_lineage, materialize

# A quote is late if it is loaded more than one polling interval after its event time.
LATE_THRESHOLD_SECONDS = 60

_VERSION_SALT_BUCKETS = 64
# A symbol has at most one quote per second, so only revisions can exceed this daily threshold.
_MOST_DAY_VERSIONS = SECONDS_PER_DAY * 3 // 2
_SAMPLES_PER_DAY = 128
# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Reconcile row counts per symbol across bronze, silver and gold, counting drops by reason."""
    row_status = (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("raw_time").isNull(), "no_time")
        .when(
            is_valid(),
            F.when(F.col("event_time").isNull(), "bad_time").otherwise("timed"),
        )
        .otherwise("bad_price")
    )
    quote_time = F.col("quote")

    def count_rows(*statuses: str) -> Column:
        return F.sum(F.when(F.col("fate").isin(*statuses), F.col("count")).otherwise(0))

    return (
        to_typed_quotes(bronze)
        .groupBy(
            "symbol",
            row_status.alias("fate"),
            F.when(is_valid(), F.col("raw_time")).alias("quote"),
        )
        .count()
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("bronze_rows"),
            *(
                count_rows(reason).alias(reason)
                for reason in ("no_symbol", "no_time", "bad_price")
            ),
            (count_rows("bad_time", "timed") - F.count(quote_time)).alias("duplicates"),
            F.count(quote_time).alias("silver_rows"),
            F.count_if(F.col("fate") == "bad_time").alias("bad_time"),
            F.count_if(F.col("fate") == "timed").alias("timed_rows"),
        )
    )


def profile_cast_failures(text_bronze: DataFrame) -> DataFrame:
    """Count the outcomes of casting raw strings to silver types, per ingest date and numeric field."""

    def cast_field(name: str, field_type: str) -> Column:
        parse = parse_bigint if field_type == "bigint" else parse_double
        parsed_value = parse(F.col(name)).cast("double").alias("number")
        return F.struct(
            F.lit(name).alias("field_name"), F.col(name).alias("text"), parsed_value
        )

    fields = F.array(
        *(cast_field(field.raw_name, field.type) for field in VENDOR_FIELDS[1:])
    )
    raw_value = F.col("text")
    parsed_value = F.col("number")
    cast_status = (
        F.when(raw_value.isNull(), "null_values")
        .when(parsed_value.isNull(), "failed")
        .when(is_finite(parsed_value), "converted")
        .otherwise("non_finite")
    )
    failure = F.col("failure")
    most_common = F.min(F.when(failure.isNotNull(), F.struct(-F.col("count"), failure)))
    return (
        text_bronze.select(utc_date("loaded_at").alias("ingest_date"), F.inline(fields))
        .groupBy(
            "ingest_date",
            "field_name",
            cast_status.alias("kind"),
            F.when(parsed_value.isNull(), raw_value).alias("failure"),
        )
        .count()
        .groupBy("ingest_date", "field_name")
        .agg(
            *(
                F.sum(F.when(F.col("kind") == name, F.col("count")).otherwise(0)).alias(
                    name
                )
                for name in ("null_values", "failed", "non_finite", "converted")
            ),
            most_common["failure"].alias("commonest_failure"),
        )
    )


def find_version_conflicts(bronze: DataFrame) -> DataFrame:
    """Find quotes with conflicting duplicates; ``volume_tie`` flags a tie on the highest volume."""
    quote_keys = ["symbol", "raw_time"]
    # The top volume is tied if the highest and lowest version IDs with that volume differ.
    max_version_id = F.max(F.struct("volume", "number"))["number"]
    min_version_id = -F.max(F.struct("volume", (-F.col("number")).alias("number")))[
        "number"
    ]
    return (
        get_valid_quotes(bronze)
        .groupBy(*quote_keys, *VERSION_RANKING)
        .count()
        .withColumn("number", F.monotonically_increasing_id())
        .groupBy(*quote_keys)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.min("close").alias("min_price"),
            F.max("close").alias("max_price"),
            F.max("volume").alias("top_volume"),
            (max_version_id != min_version_id).alias("volume_tie"),
        )
        .filter(F.col("versions") > 1)
        .withColumnRenamed("raw_time", "regularmarkettime")
    )


def build_version_history(
    bronze: DataFrame,
    ranking: Sequence[str] = ("volume", "close"),
    **aggregates: Column,
) -> DataFrame:
    """Build an SCD Type 2 history of each quote's values in silver.

    ``ranking`` lists the leading fields of the version ranking, whose values are tracked.
    ``aggregates`` are computed over a quote's whole history and added to each of its rows.
    Eagerly scans bronze once to find skewed symbol-days with too many versions for one task.
    """
    quote_keys = ["symbol", "event_time"]
    version = F.struct(*ranking)

    def keep_superseding_versions(
        df: DataFrame, partition_key: Column | str
    ) -> DataFrame:
        sort_order = [F.col("known_from"), *map(F.desc_nulls_last, ranking)]
        previous_best = F.max(version).over(
            before(Window.partitionBy(*quote_keys, partition_key).orderBy(*sort_order))
        )
        supersedes = F.col("best").isNull() | (version > F.col("best"))
        return df.withColumn("best", previous_best).filter(supersedes).drop("best")

    def deduplicate_versions(df: DataFrame) -> DataFrame:
        return df.groupBy(*quote_keys, *ranking).agg(
            F.min("loaded_at").alias("known_from")
        )

    def with_period(df: DataFrame, seconds: int) -> DataFrame:
        return df.withColumn("period", time_bucket("event_time", seconds))

    # Keep each symbol-day in one partition so its rows compress well and aggregate in one task.
    quotes = to_dated_quotes(get_timestamped_quotes(bronze, keep=["loaded_at"]))
    skewed_days = truncate_lineage(_find_skewed_days(quotes, ranking))
    if skewed_day_count := skewed_days.count():
        skewed = join_lookup(
            quotes,
            skewed_days,
            SYMBOL_DAY_KEYS,
            "semi",
            spread_by=version,
            at_most=skewed_day_count,
        )
        unskewed = join_lookup(
            quotes,
            skewed_days,
            SYMBOL_DAY_KEYS,
            "anti",
            spread_by=version,
            at_most=skewed_day_count,
        )
        # A version outranked within a salt bucket is also outranked overall, so heavily revised
        # quotes can be pruned in parallel before their remaining versions are shuffled together.
        pruned = keep_superseding_versions(
            deduplicate_versions(skewed),
            F.pmod(F.hash(version), F.lit(_VERSION_SALT_BUCKETS)),
        )
        candidates = with_period(
            deduplicate_versions(unskewed), SECONDS_PER_DAY
        ).unionByName(with_period(pruned, 1))
    else:
        candidates = with_period(deduplicate_versions(quotes), SECONDS_PER_DAY)

    quote_window = Window.partitionBy(*quote_keys, "period")
    history_window = quote_window.orderBy("known_from")
    return keep_superseding_versions(
        candidates.repartition("symbol", "period"), "period"
    ).select(
        *quote_keys,
        F.row_number().over(history_window).cast("bigint").alias("version"),
        *sorted(ranking),
        "known_from",
        F.lead("known_from").over(history_window).alias("known_until"),
        *(
            aggregate.over(quote_window).alias(name)
            for name, aggregate in aggregates.items()
        ),
    )


def _find_skewed_days(quotes: DataFrame, ranking: Sequence[str]) -> DataFrame:
    """Estimate which symbol-days exceed ``_MOST_DAY_VERSIONS``; this only affects partitioning."""
    version_hash = F.xxhash64("symbol", "event_time", *ranking)
    sample_interval = max(_MOST_DAY_VERSIONS // _SAMPLES_PER_DAY, 1)
    return (
        quotes.filter(F.pmod(version_hash, F.lit(sample_interval)) == 0)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(F.count_distinct(version_hash).alias("sampled"))
        .filter(F.col("sampled") * sample_interval > _MOST_DAY_VERSIONS)
        .select(*SYMBOL_DAY_KEYS)
    )


def measure_feed_lateness(bronze: DataFrame) -> DataFrame:
    """Measure first-arrival latency and count out-of-order quotes per symbol and ingest date."""
    arrivals = materialize(
        get_timestamped_quotes(bronze, keep=["loaded_at"])
        .groupBy("symbol", "event_time")
        .agg(F.min("loaded_at").alias("arrival")),
        "arrivals",
    ).withColumns(
        {
            "event_date": utc_date("event_time"),
            "ingest_date": utc_date("arrival"),
            "delay": seconds_between("event_time", "arrival"),
        }
    )

    # Find the earliest arrival of any later quote, separately for the same day and for later days.
    same_day_window = before(
        Window.partitionBy(*SYMBOL_DAY_KEYS).orderBy(F.desc("event_time"))
    )
    later_days_window = before(
        Window.partitionBy("symbol").orderBy(F.desc("event_date"))
    )
    later_day_arrivals = (
        arrivals.groupBy(*SYMBOL_DAY_KEYS)
        .agg(F.min("arrival").alias("arrival"))
        .select(
            *SYMBOL_DAY_KEYS,
            F.min("arrival").over(later_days_window).alias("of_later_days"),
        )
    )
    is_out_of_order = F.least("of_later_today", "of_later_days") < F.col("arrival")

    keys = ["symbol", "ingest_date"]
    return (
        arrivals.withColumn("of_later_today", F.min("arrival").over(same_day_window))
        .join(later_day_arrivals, SYMBOL_DAY_KEYS)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(F.col("delay") > LATE_THRESHOLD_SECONDS).alias("late_quotes"),
            F.count_if(is_out_of_order).alias("out_of_order"),
            F.max("delay").alias("max_delay"),
        )
        .join(summarise_lower_tail(arrivals, keys, "delay", one_in=2), keys)
        .select(
            *keys,
            "quotes",
            "late_quotes",
            "out_of_order",
            F.col("highest").alias("median_delay"),
            "max_delay",
        )
    )


def estimate_distinct_quotes(bronze: DataFrame) -> DataFrame:
    """Estimate distinct symbol and quote counts per ingest date, per week and overall.

    Bronze is scanned once to build two HyperLogLog sketches per day, merged for longer periods.
    """
    day = F.col("day")
    periods = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        F.trunc(day, "week"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        to_typed_quotes(bronze, keep=["loaded_at"])
        .dropna(subset=["symbol", "raw_time"])
        .groupBy(utc_date("loaded_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64("symbol", "raw_time"), _SKETCH_BITS).alias(
                "quotes"
            ),
        )
        .select("*", F.explode(periods).alias("grain", "start"))
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min(day)).alias("period_start"),
            F.sum("rows").alias("loaded_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(x)).alias(x)
                for x in ("symbols", "quotes")
            ),
        )
        .drop("start")
    )
