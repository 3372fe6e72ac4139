"""Join a large table to a lookup table that is usually, but not always, small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.scratch import truncate_lineage

BROADCAST_ROWS_SETTING = "spark.tickloom.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000
_SALT_BUCKETS = 64


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows are within the broadcast threshold."""
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: Column | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Join a narrow ``lookup_df`` to ``df``, broadcasting it only if it is small enough.

    The lookup is eagerly materialized and counted unless ``at_most`` bounds its row count. Above
    the broadcast threshold, both sides are shuffled. For skewed keys, pass a ``spread_by``
    expression that varies within a key to salt the join. Each lookup row is replicated only to
    the salts that occur for its key, which requires a second pass over the join keys of ``df``.
    """
    if at_most is None:
        lookup_df = truncate_lineage(lookup_df)
        at_most = lookup_df.count()
    if fits_broadcast(df.sparkSession, at_most):
        joined_df = df.join(F.broadcast(lookup_df), list(join_keys), how)
    elif spread_by is None:
        joined_df = df.join(lookup_df.hint("merge"), list(join_keys), how)
    else:
        salted_df = df.withColumn(
            "salt", F.pmod(F.hash(spread_by), F.lit(_SALT_BUCKETS))
        )
        salted_lookup_df = (
            salted_df.select(*join_keys, "salt")
            .distinct()
            .join(lookup_df.hint("merge"), list(join_keys))
        )
        joined_df = salted_df.join(
            salted_lookup_df.hint("merge"), [*join_keys, "salt"], how
        ).drop("salt")
    return joined_df.selectExpr(*dict.fromkeys(df.columns + joined_df.columns))
