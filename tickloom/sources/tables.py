"""Parquet tables in Spark's catalog, partitioned by day and sorted within their files.

Each table supports one writer at a time. Spark stages every write and commits it at the end, so a
failed job or a lost executor leaves the table unchanged. The commit is not atomic across
partitions, so a rewrite first saves its inputs to a journal that a later run can recover from.

Rows with a ``SHARD_COLUMN`` are already distributed across tasks by day, and are written without
another shuffle unless the table has hourly partitions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.clock import (
    SECONDS_PER_HOUR,
    date_partition_filter,
    time_bucket,
)
from tickloom.operators.flatten import quote_identifier
from tickloom.operators.shards import SHARD_COLUMN, in_shards
from tickloom.scratch import truncate_lineage, scratch_folder, get_shared_folder, stage

Day = date | None
# A partition is identified by its start time in hours since the epoch, or None for null dates.
Partition = int | None
Step = Callable[[DataFrame], Any]

HOURLY_PARTITIONS_CONF = "spark.tickloom.hourlyPartitions"

# Internal partition columns. A table without a day column has one constant partition, because
# Spark would truncate an unpartitioned table before overwriting it.
_HOUR, _WHOLE = "partition_hour", "partition_all"
_EPOCH = date(1970, 1, 1)
_REWRITE_KEY = "tickloom.rewrite"
_APPEND_KEY = "tickloom.append"
_APPLIED_KEY = "tickloom.applied"
_AT_RISK_KEY = "tickloom.atRisk"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Number of hash buckets for changed rows, which bounds the size of the bucket ID broadcast.
_CHANGE_MARKS = 2**22

# The types that each type can be widened to without loss.
_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


class SchemaConflictError(ValueError):
    """Raised when incoming rows are incompatible with the existing table's schema."""


@dataclass(frozen=True)
class TableLayout:
    """Storage configuration for a table.

    ``key`` uniquely identifies a row. A table with an ``hour_from`` timestamp column is also
    partitioned by hour if ``HOURLY_PARTITIONS_CONF`` is true when it is created, so updating a row
    rewrites an hour instead of a day. ``compression`` overrides the session's compression codec
    for a new table.
    """

    description: str
    day_column: str | None = "event_date"
    cluster_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ("symbol", "event_time")
    hour_from: str | None = None
    compression: str | None = None


def sql_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaped to prevent Spark's variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, so that writes from a stream's separate session are visible."""
    return _refresh_and_read(spark, name).drop(_HOUR, _WHOLE)


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a 'semi' or 'anti' join of ``rows`` with ``other`` using null-safe key equality."""
    other = other.selectExpr(*(f"{key} AS other_{key}" for key in keys))
    return rows.join(
        other, F.expr(" AND ".join(f"{key} <=> other_{key}" for key in keys)), how
    )


def distinct_days(rows: DataFrame, day_column: str) -> list[Day]:
    """Return the distinct days in ``rows``. Dates have low cardinality, so collecting is safe."""
    return [row[0] for row in rows.select(day_column).distinct().collect()]


class Table:
    """A catalog table and its storage layout."""

    def __init__(self, spark: SparkSession, name: str, layout: TableLayout):
        self.spark = spark
        self.name = name
        self.layout = layout

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return read_table(self.spark, self.name)

    def read_days(self, days: Collection[Day]) -> DataFrame:
        return self.read().filter(date_partition_filter(self.layout.day_column, days))

    def days(self) -> set[Day]:
        """Return the days that have a partition registered in the catalog."""
        return set(map(_partition_to_day, self._partitions()))

    def create_if_absent(self, schema: StructType) -> None:
        day_column, schema = self.layout.day_column, StructType(
            [f for f in schema if f.name != SHARD_COLUMN]
        )
        hourly = (
            self.layout.hour_from
            and self.spark.conf.get(HOURLY_PARTITIONS_CONF, "false") == "true"
        )
        hidden_columns = [_HOUR] if hourly else [] if day_column else [_WHOLE]
        codec = self.layout.compression
        self._sql(
            "CREATE TABLE IF NOT EXISTS {}",
            f"({', '.join([schema.toNullable().toDDL(), *(f'{name} int' for name in hidden_columns)])})",
            (
                f"USING parquet OPTIONS (compression {sql_text(codec)})"
                if codec
                else "USING parquet"
            ),
            f"PARTITIONED BY ({', '.join(filter(None, [day_column, *hidden_columns]))})",
            f"COMMENT {sql_text(self.layout.description)}",
        )

    def append(self, rows: DataFrame) -> int:
        """Append rows and return the row count. New columns are added; missing ones are null."""
        self.create_if_absent(rows.schema)
        self.recover()
        self._grow_to(rows.drop(SHARD_COLUMN).schema)
        return self._add(rows)

    def append_new(self, rows: DataFrame) -> int:
        """Append only the rows whose key is not already in the table."""
        return self.append(self._unstored(rows) if self.exists() else rows)

    def append_once(self, rows: DataFrame, batch_id: int) -> int:
        """Append a micro-batch idempotently, skipping existing keys if the batch is retried."""
        self.create_if_absent(rows.schema)
        if self._property(_APPEND_KEY) == batch_id:
            return self.append_new(rows)
        self._set_properties({_APPEND_KEY: batch_id})
        return self.append(rows)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the row count.

        Fails if the schema or partitioning differs, so a wrong name cannot destroy unrelated data.
        """
        if self.exists() and not self._has_shape_of(rows.drop(SHARD_COLUMN)):
            raise SchemaConflictError(
                f"{self.name} has other columns or partitions than its new rows"
            )
        self.create_if_absent(rows.schema)
        self._sql("COMMENT ON TABLE {} IS", sql_text(self.layout.description))
        row_count = self._publish(self._clustered(rows), self._partitions())
        self._unset_properties(_REWRITE_KEY, _AT_RISK_KEY)
        return row_count

    def replace_days(self, rows: DataFrame, days: Collection[Day]) -> int:
        """Overwrite the partitions for ``days`` with ``rows`` derived from other tables."""
        self.create_if_absent(rows.schema)
        self.recover()
        days = set(days)
        target_partitions = [
            p for p in self._partitions() if _partition_to_day(p) in days
        ]
        return self._publish(self._clustered(rows), target_partitions)

    def rewrite_days(self, rows: DataFrame, repartition: Step | None = None) -> None:
        """Overwrite whole days with ``rows`` derived from them, using a journal for recovery.

        ``repartition`` optionally overrides how rows are distributed across files.
        """
        with scratch_folder(self.spark, "journal") as folder:
            staged, partitions, _ = self._saved(rows, f"{folder}/rows", F.lit(True))
            self._set_properties(
                {_REWRITE_KEY: _build_journal_entry(folder, partitions)}
            )
            if partitions:
                self._publish((repartition or self._clustered)(staged), partitions)
            self._unset_properties(_REWRITE_KEY)

    def differences(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Diff the existing rows ``old`` against ``new`` and return the change set for ``apply``."""
        key = F.struct(*self.layout.key).alias("key")
        row = F.struct(*new.columns)
        before = old.select(key, row.alias("old"))
        after = new.select(key, row.alias("new"))
        joined = before.join(after, "key", "full")
        outcome = "if(old IS NULL, 'inserted', if(new IS NULL, 'deleted', 'updated')) AS outcome"
        changes = joined.filter("NOT old <=> new").selectExpr(
            "coalesce(new, old) AS row", outcome
        )
        return changes.select("row.*", "outcome")

    def upsert(self, rows: DataFrame, days: Collection[Day]) -> None:
        """Insert or update ``rows`` by key. All rows must fall within ``days``."""
        self.create_if_absent(rows.schema)
        self.recover()
        if self.days().isdisjoint(days):
            self._add(rows)
        else:
            self.apply(
                self.differences(self.read_days(days), rows).filter(
                    "outcome != 'deleted'"
                )
            )

    def apply(
        self,
        changes: DataFrame,
        then: Step | None = None,
        token: str | None = None,
        census: DataFrame | None = None,
    ) -> None:
        """Merge a change set in which each ``outcome`` is 'inserted', 'updated' or 'deleted'.

        Insert-only partitions are appended to, and unchanged partitions are not read.
        The ``then`` callback receives the changes after they are written. The merge stays pending
        until it returns, and ``recover`` completes a pending merge. ``token`` is an idempotency
        key: a call that repeats the most recent token is a no-op.

        ``census`` provides row count estimates, avoiding a scan to size the rewrite tasks. Each row
        gives the approximate ``count`` of existing rows for a day, hour and leading key column.
        """
        if token and self._property(_APPLIED_KEY) == token:
            return
        with scratch_folder(self.spark, "journal") as folder:
            needs_rewrite = F.col("outcome") != "inserted"
            changes, revised, extended = self._saved(
                changes, f"{folder}/changes", needs_rewrite
            )
            existing = _refresh_and_read(self.spark, self.name).filter(
                self._within(revised)
            )
            # Days marked ``at_risk`` are recomputed after a failure, so they need no journal.
            if not self._property(_AT_RISK_KEY):
                existing = stage(existing, f"{folder}/rows") if revised else existing
                entry = _build_journal_entry(
                    folder, revised, extended, dependents=bool(then)
                )
                self._set_properties(
                    {_REWRITE_KEY: entry | {"unmerged": True}, _APPLIED_KEY: token}
                )
            if revised:
                self._publish(
                    self._revised(existing, changes, revised, census), revised
                )
            if extended:
                self._add(changes.filter(self._within(extended)))
            if then:
                then(changes.drop(_HOUR))
            self._unset_properties(_REWRITE_KEY)

    def recover(self, then: Step | None = None) -> None:
        """Replay the journal to complete an interrupted ``apply`` or ``rewrite_days``, if any."""
        if not (entry := self._property(_REWRITE_KEY)):
            return
        if entry["dependents"] and not then:
            raise RuntimeError(
                f"{self.name} has an unfinished merge; run that merge again first"
            )

        def read_staged(name: str) -> DataFrame:
            return self.spark.read.parquet(
                f"{get_shared_folder(self.spark)}/{entry['folder']}/{name}"
            )

        if entry["revised"] and entry.get("unmerged"):
            merged = self._revised(
                read_staged("rows"), read_staged("changes"), entry["revised"]
            )
            self._publish(merged, entry["revised"])
        elif entry["revised"]:
            self._publish(self._clustered(read_staged("rows")), entry["revised"])
        if entry["extended"]:
            self._add(
                self._unstored(
                    read_staged("changes").filter(self._within(entry["extended"]))
                )
            )
        if entry["dependents"]:
            then(read_staged("changes").drop(_HOUR))
        self._unset_properties(_REWRITE_KEY)

    @contextmanager
    def at_risk(self, days: Collection[Day]) -> Iterator[None]:
        """Mark ``days`` as dirty, so ``damaged_days`` reports them unless the block succeeds.

        For a table that can be recomputed, this is cheaper than a journal.
        """
        self._set_properties({_AT_RISK_KEY: list(days)})
        yield
        self._unset_properties(_AT_RISK_KEY)

    def damaged_days(self) -> list[Day]:
        """Return the days left dirty by an ``at_risk`` block that did not complete."""
        iso_dates = self.exists() and self._property(_AT_RISK_KEY) or []
        return [iso_date and date.fromisoformat(iso_date) for iso_date in iso_dates]

    @cached_property
    def _hourly(self) -> bool:
        return (
            bool(self.layout.hour_from) and _HOUR in self.spark.table(self.name).columns
        )

    @property
    def _partition_columns(self) -> list[str]:
        return [self.layout.day_column or _WHOLE, *[_HOUR] * self._hourly]

    def _with_partition_columns(self, rows: DataFrame) -> DataFrame:
        if self._hourly:
            hour = F.pmod(
                time_bucket(self.layout.hour_from, SECONDS_PER_HOUR), F.lit(24)
            )
            return rows.withColumn(_HOUR, F.zeroifnull(hour).cast("int"))
        return rows if self.layout.day_column else rows.withColumn(_WHOLE, F.lit(0))

    def _partition(self) -> str:
        """Return the SQL expression for a row's ``Partition`` ID."""
        day_column = self.layout.day_column
        return (
            f"unix_date({day_column}) * 24 + {_HOUR if self._hourly else 0}"
            if day_column
            else _WHOLE
        )

    def _within(self, partitions: Collection[Partition]) -> Column:
        day_filter = date_partition_filter(
            self.layout.day_column, map(_partition_to_day, partitions)
        )
        partition_ids = ", ".join(str(p) for p in partitions if p is not None)
        if not (self._hourly and partition_ids):
            return day_filter
        return day_filter & F.expr(
            f"({self._partition()} IN ({partition_ids})) IS NOT FALSE"
        )

    def _partitions(self) -> set[Partition]:
        def parse_spec(spec: str) -> Partition:
            day, *hour = (part.partition("=")[2] for part in spec.split("/"))
            if day == _NULL_PARTITION:
                return None
            return (date.fromisoformat(day) - _EPOCH).days * 24 + sum(map(int, hour))

        specs = self._sql("SHOW PARTITIONS {}").collect()
        return {parse_spec(row[0]) if self.layout.day_column else 0 for row in specs}

    def _partitions_seen(self, name: str, condition: Column | None = None) -> Column:
        """Build a metric that collects partition IDs, each wrapped in an array to preserve nulls."""
        wrapped = F.expr(f"array({self._partition()})")
        return F.collect_set(
            wrapped if condition is None else F.when(condition, wrapped)
        ).alias(name)

    def _saved(
        self, rows: DataFrame, folder: str, needs_rewrite: Column
    ) -> tuple[DataFrame, set[Partition], set[Partition]]:
        """Stage ``rows`` and return (staged rows, partitions to rewrite, append-only partitions).

        A partition must be rewritten if any of its rows matches ``needs_rewrite``.
        """
        observation = Observation()
        metrics = self._partitions_seen("all"), self._partitions_seen(
            "revised", needs_rewrite
        )
        staged = stage(
            self._with_partition_columns(rows).observe(observation, *metrics), folder
        )
        revised = _get_observed_partitions(observation, "revised")
        return staged, revised, _get_observed_partitions(observation, "all") - revised

    def _revised(
        self,
        existing: DataFrame,
        changes: DataFrame,
        partitions: Collection[Partition],
        census: DataFrame | None = None,
    ) -> DataFrame:
        """Merge ``changes`` into the ``existing`` rows of ``partitions``, ready to write.

        Only rows that may share their partition and leading key column with a change are shuffled.
        All other rows are written by the tasks that read them.
        """
        key = self.layout.key
        sort_keys = [*(name for name in self.layout.cluster_by if name in key), *key]
        changes = changes.filter(self._within(partitions)).select(
            *existing.columns, "outcome"
        )
        bucket = F.pmod(
            F.hash(*self._partition_columns, sort_keys[0]), F.lit(_CHANGE_MARKS)
        )
        partition = F.expr(self._partition())
        change_counts = truncate_lineage(
            changes.groupBy(partition.alias("_at"), bucket.alias("_mark")).count()
        )
        changed_buckets = F.broadcast(change_counts.select("_mark").distinct())
        same_bucket = bucket == F.col("_mark")

        census = existing.withColumn("count", F.lit(1)) if census is None else census
        census = self._with_partition_columns(census).filter(self._within(partitions))
        candidate_counts = census.join(changed_buckets, same_bucket, "semi").select(
            partition.alias("_at"), "count"
        )
        counts = change_counts.drop("_mark").unionByName(candidate_counts)
        shuffle_sizes = dict(counts.groupBy("_at").sum("count").collect())

        candidates, unaffected = (
            existing.join(changed_buckets, same_bucket, how) for how in ("semi", "anti")
        )
        combined = candidates.unionByName(changes, allowMissingColumns=True)
        key_window = Window.partitionBy(
            *dict.fromkeys(self._partition_columns + sort_keys), SHARD_COLUMN
        )
        return (
            in_shards(combined, partition, key, shuffle_sizes)
            .withColumn("_changes", F.count("outcome").over(key_window))
            .filter("_changes = 0 OR outcome != 'deleted'")
            .select(existing.columns)
            .unionByName(unaffected)
        )

    def _unstored(self, rows: DataFrame) -> DataFrame:
        days = distinct_days(rows, self.layout.day_column)
        if not self.days().issuperset(days) or self._hourly:
            # An interrupted append may have committed files without registering their partition.
            self.spark.catalog.recoverPartitions(self.name)
        return null_safe_join(rows, self.read_days(days), self.layout.key, "anti")

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition; Spark splits large partitions and coalesces small ones."""
        rows = self._with_partition_columns(rows)
        if SHARD_COLUMN in rows.columns and not self._hourly:
            return rows
        return rows.hint(
            "rebalance", *self._partition_columns if self.layout.day_column else ()
        )

    def _add(self, rows: DataFrame) -> int:
        return self._write(self._clustered(rows), overwrite=False)[0]

    def _publish(self, rows: DataFrame, partitions: Collection[Partition]) -> int:
        row_count, written_partitions = self._write(rows, overwrite=True)
        self._drop_partitions(set(partitions) - written_partitions)
        return row_count

    def _write(self, rows: DataFrame, overwrite: bool) -> tuple[int, set[Partition]]:
        """Insert rows by column name and return the row count and the partitions written."""
        if overwrite:
            # Tables created elsewhere lack this option; without it Spark truncates every partition.
            self._sql(
                "ALTER TABLE {} SET SERDEPROPERTIES (partitionOverwriteMode = 'dynamic')"
            )
        input_columns = {name.lower() for name in rows.columns}
        select_exprs = [
            f"CAST({quote_identifier(f.name) if f.name.lower() in input_columns else 'NULL'}"
            f" AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
            for f in _refresh_and_read(self.spark, self.name).schema
        ]
        observation = Observation()
        row_count = F.count("*").alias("rows")
        rows = rows.selectExpr(*select_exprs).observe(
            observation, row_count, self._partitions_seen("all")
        )
        rows = rows.sortWithinPartitions(
            *self._partition_columns, *self.layout.cluster_by
        )
        rows.write.insertInto(self.name, overwrite)
        return observation.get["rows"], _get_observed_partitions(observation, "all")

    def _grow_to(self, schema: StructType) -> None:
        existing_types = {
            field.name.lower(): field.dataType for field in self.read().schema
        }
        for field in schema:
            target_type = existing_types.get(
                field.name.lower(), field.dataType
            ).simpleString()
            source_type = field.dataType.simpleString()
            if source_type not in (
                target_type,
                "void",
            ) and target_type not in _WIDER_TYPES.get(source_type, ()):
                raise SchemaConflictError(
                    f"{self.name}.{field.name} is {target_type} and cannot hold {source_type}"
                )
        if new_fields := [
            field for field in schema if field.name.lower() not in existing_types
        ]:
            self._sql(
                "ALTER TABLE {} ADD COLUMNS",
                f"({StructType(new_fields).toNullable().toDDL()})",
            )

    def _has_shape_of(self, rows: DataFrame) -> bool:
        """Return whether the table's schema matches ``rows`` and its partitioning matches the layout."""
        if set(self.read().dtypes) != set(rows.dtypes):
            return False
        partition_columns = [
            c.name for c in self.spark.catalog.listColumns(self.name) if c.isPartition
        ]
        return partition_columns == self._partition_columns

    def _drop_partitions(self, partitions: Collection[Partition]) -> None:
        def format_spec(partition: Partition) -> str:
            day = "NULL" if partition is None else f"'{_partition_to_day(partition)}'"
            values = [day, (partition or 0) % 24] if self.layout.day_column else [0]
            return ", ".join(
                f"{name} = {x}" for name, x in zip(self._partition_columns, values)
            )

        if specs := ", ".join(f"PARTITION ({format_spec(p)})" for p in partitions):
            self._sql("ALTER TABLE {} DROP IF EXISTS", specs)

    def _property(self, key: str) -> Any:
        serialized = dict(self._sql("SHOW TBLPROPERTIES {}").collect()).get(key)
        return None if serialized is None else json.loads(serialized)

    def _set_properties(self, properties: dict[str, Any]) -> None:
        serialized = {
            key: json.dumps(value, default=date.isoformat)
            for key, value in properties.items()
        }
        assignments = ", ".join(
            f"'{key}' = {sql_text(text)}" for key, text in serialized.items()
        )
        self._sql("ALTER TABLE {} SET TBLPROPERTIES", f"({assignments})")

    def _unset_properties(self, *keys: str) -> None:
        quoted_keys = ", ".join(map(sql_text, keys))
        self._sql("ALTER TABLE {} UNSET TBLPROPERTIES IF EXISTS", f"({quoted_keys})")

    def _sql(self, command: str, *clauses: str) -> DataFrame:
        statement = command.format(f"IDENTIFIER({sql_text(self.name)})")
        return self.spark.sql(" ".join([statement, *clauses]))


def _refresh_and_read(spark: SparkSession, name: str) -> DataFrame:
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _partition_to_day(partition: Partition) -> Day:
    return None if partition is None else _EPOCH + timedelta(partition // 24)


def _get_observed_partitions(observation: Observation, name: str) -> set[Partition]:
    return {wrapped[0] for wrapped in observation.get[name]}


def _build_journal_entry(
    folder: str,
    revised: Collection[Partition],
    extended: Collection[Partition] = (),
    dependents: bool = False,
) -> dict[str, Any]:
    partitions = {"revised": list(revised), "extended": list(extended)}
    return {"folder": folder.rpartition("/")[2], "dependents": dependents, **partitions}
