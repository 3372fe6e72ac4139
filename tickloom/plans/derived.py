"""Incremental refresh of tables derived from stored quotes.

A derived table is defined by a transform, ``derive_fn``, over quotes. Each output row has a
``symbol``, an ``event_time`` and an ``event_date``. It may depend only on that symbol's quotes for
that day up to that time, plus the preceding ``lookback`` quotes in its price series. The transform
also receives hourly quote counts as the ``per_hour`` keyword argument, so it can partition its
work without an extra scan.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import date_partition_filter
from tickloom.operators.joins import join_lookup
from tickloom.operators.reach import (
    RecomputeScope,
    get_scope_for_changes,
    get_scope_for_days,
)
from tickloom.operators.series import to_dated_quotes
from tickloom.scratch import truncate_lineage
from tickloom.sources.tables import Table

DeriveFn = Callable[..., DataFrame]


def derive_days(
    quotes: DataFrame,
    days: Collection[date],
    derive_fn: DeriveFn,
    lookback: int,
    known_scope: RecomputeScope | None = None,
) -> DataFrame:
    """Compute the rows of ``derive_fn(quotes)`` for ``days`` from only the required quotes."""
    quotes = to_dated_quotes(quotes)
    date_filter = date_partition_filter("event_date", days)
    scope = get_scope_for_days(quotes, days, lookback, known_scope)
    return derive_fn(scope.inputs(quotes), per_hour=scope.per_hour()).filter(
        date_filter
    )


def refresh_derived(
    target: Table,
    source: Table,
    changes: DataFrame,
    derive_fn: DeriveFn,
    lookback: int,
    derive_new_days_fn: DeriveFn | None = None,
    row_per_quote: bool = False,
) -> None:
    """Incrementally refresh ``target`` after ``changes`` have been applied to ``source``.

    Only the affected (symbol, day) pairs are recomputed with ``derive_fn``, and only changed rows
    are written. Days that an interrupted run was modifying are recomputed in full. Days missing
    from the target need no diff and are appended whole; ``derive_new_days_fn`` can optionally
    produce the same rows as ``derive_fn`` for them, already partitioned by day.
    With ``row_per_quote``, the quote counts are reused to avoid counting the target before a
    rewrite.
    """
    quotes = source.read()
    if incomplete_days := target.damaged_days():
        with target.at_risk(incomplete_days):
            target.replace_days(
                derive_days(quotes, incomplete_days, derive_fn, lookback),
                incomplete_days,
            )

    scope = get_scope_for_changes(quotes, changes, lookback, source.days())
    if target.exists() and not scope.stale_days:
        return
    existing_days = (
        target.days().intersection(scope.stale_days) if target.exists() else set()
    )
    new_days = set(scope.stale_days) - existing_days
    if new_days or not existing_days:
        new_rows = derive_days(
            quotes, new_days, derive_new_days_fn or derive_fn, lookback, scope
        )
        target.create_if_absent(new_rows.schema)
    with target.at_risk(scope.stale_days):
        if existing_days:
            update_scope = scope.within(existing_days) if new_days else scope
            diff = _diff_stale_rows(
                target, quotes, scope.first_changes(), derive_fn, update_scope
            )
            target.apply(
                diff, census=scope.census(existing_days) if row_per_quote else None
            )
        if new_days:
            target.append(new_rows)


def _diff_stale_rows(
    target: Table,
    quotes: DataFrame,
    first_changes: DataFrame,
    derive_fn: DeriveFn,
    scope: RecomputeScope,
) -> DataFrame:
    """Diff the stale rows of ``target`` against their recomputed values."""
    first_changes = truncate_lineage(first_changes)
    symbol_count = first_changes.count()

    def filter_from_first_change(df: DataFrame) -> DataFrame:
        joined = join_lookup(
            df,
            first_changes,
            ["symbol"],
            spread_by=F.col("event_time"),
            at_most=symbol_count,
        )
        return joined.filter("event_time >= first_change").drop("first_change")

    recomputed = filter_from_first_change(
        scope.stale(derive_fn(scope.inputs(quotes), per_hour=scope.per_hour()))
    )
    existing = filter_from_first_change(
        scope.affected(target.read_days(scope.stale_days))
    )
    return target.differences(existing, recomputed)
