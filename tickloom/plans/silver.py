"""Silver layer: typed quotes, deduplicated to the top-ranked version of each in bronze."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.casts import safe_cast
from tickloom.functions.clock import epoch_to_timestamp, date_partition_filter, utc_date
from tickloom.functions.numbers import is_positive
from tickloom.operators.dedup import deduplicate_by_rank
from tickloom.operators.joins import fits_broadcast
from tickloom.schema import SILVER_COLUMNS, VALUE_FIELDS, VERSION_RANKING
from tickloom.sources.tables import TableLayout, Table, null_safe_join, read_table

# A quote with an invalid timestamp has a null event_time. Its raw time is stored as
# `unparsed_time`, which distinguishes such quotes when later versions of them are merged in.
_MERGE_KEY = ("event_time", "symbol", "unparsed_time", "event_date")

SILVER = TableLayout(
    "Valid, typed quotes: the highest-volume version of each symbol and quote time. "
    "Prices, volumes and market cap are in USD, and change_pct is in percent.",
    cluster_by=("symbol", "event_time"),
    key=_MERGE_KEY,
    hour_from="event_time",
    compression="zstd",
)


def to_typed_quotes(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and rename the vendor fields of every bronze row, and add its ``raw_time``.

    Bronze columns may have any type or be missing; values that cannot be cast become null.
    """
    source_types = {field.name.lower(): field.dataType for field in bronze.schema}

    def cast_column(name: str, target_type: str) -> Column:
        if name not in source_types:
            return F.lit(None).cast(target_type)
        return safe_cast(F.col(name), source_types[name], target_type)

    time_col = "regularmarkettime"
    return bronze.select(
        cast_column("symbol", "string").alias("symbol"),
        *(cast_column(f.raw_name, f.type).alias(f.typed_name) for f in VALUE_FIELDS),
        epoch_to_timestamp(cast_column(time_col, "bigint")).alias("event_time"),
        (
            F.col(time_col)
            if time_col in source_types
            else cast_column(time_col, "bigint")
        ).alias("raw_time"),
        *keep,
    )


def is_valid() -> Column:
    """Check that a ``to_typed_quotes`` row has a symbol, a raw time and a positive price."""
    has_key = F.col("symbol").isNotNull() & F.col("raw_time").isNotNull()
    return has_key & is_positive(F.col("close"))


def get_valid_quotes(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid rows of ``to_typed_quotes`` without deduplicating them."""
    return to_typed_quotes(bronze, keep).filter(is_valid())


def get_timestamped_quotes(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the rows of ``get_valid_quotes`` that have a non-null ``event_time``."""
    return get_valid_quotes(bronze, keep).filter(F.col("event_time").isNotNull())


def with_storage_columns(quotes: DataFrame) -> DataFrame:
    """Select the silver columns of typed quotes and add ``unparsed_time`` and ``event_date``."""
    columns = [name for name in SILVER_COLUMNS if name in quotes.columns]
    # Imported quotes have no raw time, so those without a timestamp are keyed by a row hash.
    surrogate_key = F.concat(F.lit("unknown "), F.hex(F.xxhash64(*columns)))
    raw_time = F.col("raw_time") if "raw_time" in quotes.columns else surrogate_key
    return quotes.select(
        *columns,
        F.when(F.col("event_time").isNull(), raw_time.cast("string")).alias(
            "unparsed_time"
        ),
        utc_date("event_time").alias("event_date"),
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate valid quotes by symbol and raw time, and add the silver storage columns.

    If ``quotes`` has only a subset of the value columns, versions are ranked by that subset.
    """
    keys = ["raw_time", "symbol"]
    rank_cols = _get_ranking_columns(quotes)
    return with_storage_columns(
        deduplicate_by_rank(quotes, keys, rank_cols)
        if rank_cols
        else quotes.dropDuplicates(keys)
    )


def to_silver_quotes(bronze: DataFrame) -> DataFrame:
    """Transform bronze to silver. Invalid rows are dropped first so they never outrank valid ones."""
    return deduplicate_quotes(get_valid_quotes(bronze))


def rebuild_silver(spark: SparkSession, source: str, target: str) -> int:
    """Overwrite the ``target`` table with silver quotes built from the bronze table ``source``."""
    return Table(spark, target, SILVER).replace(
        to_silver_quotes(read_table(spark, source))
    )


def import_silver(quotes: DataFrame, target: str) -> int:
    """Overwrite the ``target`` table with quotes that are already typed and deduplicated."""
    return Table(quotes.sparkSession, target, SILVER).replace(
        with_storage_columns(quotes)
    )


def merge_quotes(
    quotes: DataFrame,
    target: str,
    on_change: Callable[[DataFrame], object] | None = None,
) -> None:
    """Upsert valid quotes into a silver table, rewriting only where one outranks an existing row.

    New quotes are appended. Duplicates and lower-ranked versions cause no writes.

    ``on_change`` is a callback for refreshing downstream tables. It receives the changed rows after
    they are written, with an ``outcome`` of 'inserted' or 'updated'. If the run is interrupted
    before the callback returns, the next merge into the table calls it again with those rows.
    """
    updates = with_storage_columns(quotes)
    silver = Table(quotes.sparkSession, target, SILVER)
    silver.create_if_absent(updates.schema)
    silver.recover(then=on_change)
    changes = resolve_upserts(_get_matched_quotes(silver, updates), updates).filter(
        is_changed()
    )
    silver.apply(changes, then=on_change)


def resolve_upserts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the top-ranked version of each quote across two ``with_storage_columns`` DataFrames.

    Each row has an ``outcome`` of 'inserted', 'updated' or 'unchanged'. With partial aggregation,
    each task shuffles only its top version of a quote, so heavy duplication does not cause skew.
    """
    rank_cols = _get_ranking_columns(updates)
    versions = existing.withColumn("is_stored", F.lit(True)).unionByName(
        updates.withColumn("is_stored", F.lit(False))
    )
    top_version = F.max(F.struct(*rank_cols, "is_stored"))
    outcome = "if(best.is_stored, 'unchanged', if(known, 'updated', 'inserted'))"
    return (
        versions.groupBy(*_MERGE_KEY)
        .agg(top_version.alias("best"), F.max("is_stored").alias("known"))
        .selectExpr(
            *(
                f"best.{name}" if name in rank_cols else name
                for name in updates.columns
            ),
            f"{outcome} AS outcome",
        )
    )


def is_changed() -> Column:
    """Check whether a ``resolve_upserts`` row is an insert or an update."""
    return F.col("outcome") != "unchanged"


def _get_matched_quotes(silver: Table, updates: DataFrame) -> DataFrame:
    """Return existing quotes that match an update. The update count only picks the join strategy."""
    epoch_seconds = F.unix_seconds("event_time")
    daily_stats = updates.groupBy("event_date").agg(
        F.count("*"), F.min(epoch_seconds), F.max(epoch_seconds)
    )
    existing_days = silver.days()
    matched_stats = (
        [row for row in daily_stats.collect() if row[0] in existing_days]
        if existing_days
        else []
    )
    if not matched_stats:
        return updates.limit(0)

    days, counts, min_epochs, max_epochs = zip(*matched_stats)
    existing = silver.read_days(days)
    update_keys = updates.filter(date_partition_filter("event_date", days))
    # A range predicate lets the scan skip files appended by the day's earlier batches. Spark would
    # rebase a bound from before the Gregorian calendar reform, so it is omitted for old quotes.
    if None not in days and min(min_epochs) >= 0:
        min_time, max_time = (
            F.timestamp_seconds(F.lit(x)) for x in (min(min_epochs), max(max_epochs))
        )
        existing = existing.filter(F.col("event_time").between(min_time, max_time))
    if fits_broadcast(silver.spark, sum(counts)):
        return null_safe_join(existing, F.broadcast(update_keys), _MERGE_KEY, "semi")
    return null_safe_join(
        existing,
        update_keys.select(*_MERGE_KEY).distinct().hint("merge"),
        _MERGE_KEY,
        "semi",
    )


def _get_ranking_columns(quotes: DataFrame) -> list[str]:
    return [name for name in VERSION_RANKING if name in quotes.columns]
