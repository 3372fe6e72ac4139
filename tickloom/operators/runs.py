"""Find runs of consecutive rows with the same label (gaps and islands) across segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.rolling import expanding_window
from tickloom.operators.series import segment_window

_BOUNDARY_MARKER = -1


def runs(
    df: DataFrame,
    label_column: str,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
    lowest: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of a non-null label, given segments without context rows.

    Each run has ``start_time``, ``end_time`` and ``quotes``; ``start_x``, ``end_x`` and ``min_x``
    for each column x in ``first``, ``last`` and ``lowest`` respectively; the ``previous`` run's
    label; and the ``following`` run's label, start time and start values as a struct.

    Runs are first detected within each segment. Only a segment's first and last runs can continue
    into an adjacent segment, so only those are grouped by symbol and merged.
    """
    start_columns = [f"start_{name}" for name in first]
    end_columns = [f"end_{name}" for name in last]
    min_columns = [f"min_{name}" for name in lowest]

    row_window = segment_window()
    partial_runs_df = (
        df.withColumn("previous", F.lag(label_column).over(row_window))
        .withColumn("run", _run_number(label_column, row_window))
        .groupBy("symbol", "segment", "run", label_column)
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count("*").alias("quotes"),
            *(
                F.min_by(column, "event_time").alias(name)
                for column, name in zip(first, start_columns)
            ),
            *(
                F.max_by(column, "event_time").alias(name)
                for column, name in zip(last, end_columns)
            ),
            *(F.min(column).alias(name) for column, name in zip(lowest, min_columns)),
        )
    )

    run_start = F.struct(label_column, "start_time", *start_columns)
    run_window = Window.partitionBy("symbol", "segment").orderBy("start_time")
    merge_window = Window.partitionBy("symbol", "scope").orderBy("start_time")
    is_boundary_run = F.col("previous").isNull() | F.col("following").isNull()
    return (
        partial_runs_df.withColumns(
            {
                "previous": F.lag(label_column).over(run_window),
                "following": F.lead(run_start).over(run_window),
            }
        )
        .withColumn(
            "scope",
            F.when(is_boundary_run, _BOUNDARY_MARKER).otherwise(F.col("segment")),
        )
        .withColumns(
            {
                "previous": F.coalesce(
                    "previous", F.lag(label_column).over(merge_window)
                ),
                "following": F.coalesce(
                    "following", F.lead(run_start).over(merge_window)
                ),
            }
        )
        .withColumn("run", _run_number(label_column, merge_window))
        .groupBy("symbol", "scope", "run", label_column)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("quotes").alias("quotes"),
            *(
                F.min_by(name, "start_time").alias(name)
                for name in [*start_columns, "previous"]
            ),
            *(
                F.max_by(name, "start_time").alias(name)
                for name in [*end_columns, "following"]
            ),
            *(F.min(name).alias(name) for name in min_columns),
        )
        .drop("scope", "run")
    )


def _run_number(label_column: str, window: WindowSpec) -> Column:
    return F.count_if(~F.col(label_column).eqNullSafe(F.col("previous"))).over(
        expanding_window(window)
    )
