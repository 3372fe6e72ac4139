"""Flatten the dynamic keys of accepted payloads into columns without data loss."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.schema import VENDOR_FIELDS
from tickloom.sources.payloads import (
    JSON_KINDS_BY_TYPE,
    NULL,
    TEXT,
    fields_as_json,
    infer_column_type,
    extract_typed_values,
    extract_unrounded_values,
)

# Ingestion metadata columns. `unfit_values` is a JSON object of the values that do not fit their
# column's type, such as text under a key that was numeric when its column was added.
METADATA_COLUMNS = (
    "poll_id",
    "polled_symbol",
    "polled_at",
    "unfit_values",
    "ingest_date",
)

# Keys whose type is known in advance. Only an exact, case-sensitive match populates their columns.
DECLARED_TYPES = {
    **{field.key: field.type for field in VENDOR_FIELDS},
    "tradeable": "boolean",
    "tags": "string",
    "meta": "string",
}
_DECLARED_KEYS = {key.lower(): key for key in DECLARED_TYPES}


@dataclass
class BatchProfile:
    """The JSON value kinds in a batch's accepted payloads, by lowercase key and case variant."""

    fields: Mapping[str, dict[str, set[str]]]
    rejected: int = 0


class _KeyMapping(NamedTuple):
    """Routing of a key's values to its column or to ``unfit_values``, by JSON kind."""

    key: str
    seen: set[str]
    in_column: set[str]
    in_unfit_values: set[str]


def to_column_name(field: str) -> str:
    """Return the column name for a lowercase key, sanitized if reserved or not catalog-safe."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", field)
    if (
        sanitized == field
        and field
        and not field.startswith("_")
        and field not in METADATA_COLUMNS
    ):
        return field
    return f"key_{sanitized[:64]}_{zlib.crc32(field.encode()):08x}"


def profile_batches(
    payloads: DataFrame, batch_col: Column
) -> dict[Hashable, BatchProfile]:
    """Profile the payloads for each value of ``batch_col``.

    Only keys, kinds and counts are collected to the driver.
    """
    accepted_kinds = F.when(F.col("reason").isNull(), F.col("kinds"))
    key_kinds = payloads.select(
        F.explode_outer(accepted_kinds), batch_col.alias("batch")
    )
    counts = key_kinds.groupBy("key", "value", "batch").count().collect()
    profiles = defaultdict(lambda: BatchProfile(defaultdict(lambda: defaultdict(set))))
    for key, kind, batch_id, count in sorted(counts, key=lambda row: row.key or ""):
        if key is None:
            profiles[batch_id].rejected = count
        else:
            profiles[batch_id].fields[key.lower()][key] |= {kind} - {NULL}
    return profiles


def to_bronze_columns(
    accepted: DataFrame, profile: BatchProfile, stored_types: Mapping[str, str]
) -> DataFrame:
    """Select ``METADATA_COLUMNS`` and one column per field, using its stored type if it has one.

    Keys are untrusted, so they enter the plan only as literals and never as SQL text.
    """
    columns = []
    read_types = {}
    json_keys = []
    unfit_kinds_by_key = {}
    for field, kinds_by_key in profile.fields.items():
        name = to_column_name(field)
        column_type = stored_types.get(name) or _infer_column_type(field, kinds_by_key)
        candidates = []
        for key, kinds, column_kinds, unfit_kinds in _spellings(
            field, kinds_by_key, column_type
        ):
            unfit_kinds_by_key[key] = unfit_kinds
            value_alias = f"value_{len(read_types)}"
            if column_type == "string" and column_kinds - {TEXT}:
                candidates.append(f"json_{len(json_keys)}")
                json_keys.append(key)
            if column_kinds and column_kinds == kinds:
                read_types[key] = column_type
                candidates.append(value_alias)
            elif column_kinds:
                read_types[key] = "string"
                is_compatible = F.element_at("kinds", F.lit(key)).isin(
                    sorted(column_kinds)
                )
                candidates.append(
                    F.when(is_compatible, F.col(value_alias).try_cast(column_type))
                )
        columns.append(
            F.coalesce(*candidates or [F.lit(None).cast(column_type)]).alias(name)
        )

    if read_types:
        aliases = [f"value_{i}" for i in range(len(read_types))]
        accepted = accepted.select(
            "*",
            extract_typed_values(list(read_types), list(read_types.values()), aliases),
        )
    if json_keys:
        aliases = [f"json_{i}" for i in range(len(json_keys))]
        accepted = accepted.select("*", extract_unrounded_values(json_keys, aliases))
    return accepted.select(
        "poll_id",
        "polled_symbol",
        "polled_at",
        _fields_to_json(unfit_kinds_by_key).alias("unfit_values"),
        *columns,
        utc_date("polled_at").alias("ingest_date"),
    )


def _infer_column_type(field: str, kinds_by_key: Mapping[str, set[str]]) -> str:
    if field in _DECLARED_KEYS:
        return DECLARED_TYPES[_DECLARED_KEYS[field]]
    return infer_column_type(set().union(*kinds_by_key.values()))


def _spellings(
    field: str, kinds_by_key: Mapping[str, set[str]], column_type: str
) -> list[_KeyMapping]:
    declared_key = _DECLARED_KEYS.get(field)
    mappings = []
    for key, kinds in kinds_by_key.items():
        column_kinds = (
            _get_compatible_kinds(kinds, column_type)
            if declared_key in (None, key)
            else set()
        )
        # When case variants share a column, `unfit_values` also keeps each value by original key.
        shares_column = key != declared_key and len(kinds_by_key) > 1
        unfit_kinds = kinds if shares_column else kinds - column_kinds
        mappings.append(_KeyMapping(key, kinds, column_kinds, unfit_kinds))
    return mappings


def _get_compatible_kinds(kinds: set[str], column_type: str) -> set[str]:
    return (
        kinds
        if column_type == "string"
        else kinds & set(JSON_KINDS_BY_TYPE.get(column_type, ()))
    )


def _fields_to_json(kinds_by_key: Mapping[str, set[str]]) -> Column:
    """Return a JSON object of the fields whose value is of a listed kind, or null if none match."""
    kind_keys = sorted(
        kind + key for key, kinds in kinds_by_key.items() for kind in kinds
    )
    if not kind_keys:
        return F.lit(None).cast("string")
    keys = F.map_keys(
        F.map_filter("kinds", lambda key, kind: F.concat(kind, key).isin(kind_keys))
    )
    return F.when(F.size(keys) > 0, fields_as_json(keys))
