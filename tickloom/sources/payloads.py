"""Parse the quote service's JSON payloads, which may contain arbitrary keys.

Parsing runs entirely in the JVM, in two passes. The first infers each value's JSON kind using
Spark's variant type, which distinguishes ``12``, ``12.0`` and ``"12"``, to check it against its
column type. The second extracts values with an explicit schema, which is far cheaper than casting
variants.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schema import RAW_COLUMNS, VENDOR_FIELDS
from tickloom.scratch import truncate_lineage
from tickloom.session import holding_setting

# JSON value kinds, encoded as the first three letters of their variant type. An integer literal
# that fits in 64 bits is a BIGINT; every other number is a DECIMAL or a DOUBLE.
NULL, BOOLEAN, INTEGER, DECIMAL, DOUBLE, TEXT, OBJECT, ARRAY = (
    name[:3]
    for name in (
        "VOID",
        "BOOLEAN",
        "BIGINT",
        "DECIMAL",
        "DOUBLE",
        "STRING",
        "OBJECT",
        "ARRAY",
    )
)

# The JSON kinds that each column type natively accepts, narrowest type first.
JSON_KINDS_BY_TYPE = {
    "boolean": (BOOLEAN,),
    "bigint": (INTEGER,),
    "double": (INTEGER, DECIMAL, DOUBLE),
    "string": (TEXT,),
}

_BLANK_PATTERN = r"\A[ \t\r\n]*\z"

# Spark parses JSON numbers as doubles. To preserve precision, parse them as marker-prefixed strings.
_MARKER = uuid.uuid4().hex
_PRECISION_LOSS_PATTERN = r"[0-9.]{17}|[0-9][eE][+-]?[0-9]{3}"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9.eE+-]++)'
_MARKED_NUMBER_PATTERN = f'"?{_MARKER}([^"]*)"?'


def infer_column_type(kinds: Collection[str]) -> str:
    """Return the narrowest column type for the given JSON kinds, falling back to string."""
    non_null = set(kinds) - {NULL}
    candidates = (
        dtype
        for dtype, allowed in JSON_KINDS_BY_TYPE.items()
        if non_null and non_null <= set(allowed)
    )
    return next(candidates, "string")


@contextmanager
def parsed_payloads(payloads: DataFrame) -> Iterator[DataFrame]:
    """Yield the payloads with a ``kinds`` column mapping each top-level key to its JSON kind.

    ``kinds`` is null unless ``payload`` is exactly one JSON object. Duplicate keys resolve to the
    last value. This relies on a session config, so results must be materialized inside the block.
    """
    with holding_setting(
        payloads.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        yield _ensure_parallelism(payloads).select(
            "*", _infer_json_kinds().alias("kinds")
        )


def extract_typed_values(
    keys: Sequence[str], types: Sequence[str], aliases: Sequence[str]
) -> Column:
    """Extract ``keys`` into columns named ``aliases``. Values must be compatible with ``types``.

    The 'string' type accepts any value; non-string values are returned as JSON.
    """
    return F.inline(F.array(_parse_json(F.col("payload"), keys, types))).alias(*aliases)


def extract_unrounded_values(keys: Sequence[str], aliases: Sequence[str]) -> Column:
    """Like ``extract_typed_values``, but return strings that preserve numeric literals exactly.

    If a payload's numbers all fit in a double, the extra parse is skipped and all columns are null.
    """
    marked = F.when(F.col("payload").rlike(_PRECISION_LOSS_PATTERN), _mark_numbers())
    fields = ", ".join(f"{name}: string" for name in aliases)
    values = _parse_json(marked, keys, ["string"] * len(keys)).cast(f"struct<{fields}>")

    def unmark_fields(row: Column) -> Column:
        return F.struct(*(_unmark_numbers(row[name]).alias(name) for name in aliases))

    return F.inline(F.transform(F.array(values), unmark_fields))


def fields_as_json(keys: Column) -> Column:
    """Serialize the fields of a valid payload listed in the ``keys`` array as a JSON object."""
    fields = F.parse_json(_mark_numbers()).cast("map<string, variant>")
    return _unmark_numbers(
        F.to_json(F.map_filter(fields, lambda key, _: F.array_contains(keys, key)))
    )


@contextmanager
def screened_payloads(payloads: DataFrame) -> Iterator[DataFrame]:
    """Yield ``parsed_payloads`` with a rejection ``reason``, which is null if valid for bronze.

    The reasons are 'empty', 'malformed' and 'mistyped'. For 'mistyped', ``bad_field`` is the first
    vendor key, in code point order, with a type mismatch. Objects that exceed Spark's parser limits
    (1,000 nesting levels or 1,000 digits in a number) are treated as malformed.
    """
    bad_field, reason = _build_validation_columns()
    with parsed_payloads(payloads) as parsed:
        yield parsed.withColumn("bad_field", bad_field).withColumn("reason", reason)


def filter_accepted_payloads(validated: DataFrame) -> DataFrame:
    """Return the payloads that passed bronze validation."""
    return validated.filter(F.col("reason").isNull()).drop("reason", "bad_field")


def extract_vendor_fields(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract vendor fields as bronze columns. Values are only reliable for accepted payloads."""
    keys, types, _ = zip(*VENDOR_FIELDS)
    return payloads.select(*keep, extract_typed_values(keys, types, RAW_COLUMNS))


def infer_fields(payloads: DataFrame) -> DataFrame:
    """Profile each top-level key in the JSON object payloads and infer its column type."""
    kind = F.col("kind")
    with parsed_payloads(payloads) as parsed:
        kind_stats = truncate_lineage(
            parsed.select("polled_at", F.explode("kinds").alias("field_name", "kind"))
            .groupBy("field_name", "kind")
            .agg(F.count("*").alias("payloads"), F.min("polled_at").alias("first_seen"))
        )
    non_null = F.when(kind != NULL, kind)
    candidates = (
        F.when(F.every(non_null.isin(*allowed)), dtype)
        for dtype, allowed in JSON_KINDS_BY_TYPE.items()
    )
    return kind_stats.groupBy("field_name").agg(
        F.coalesce(*candidates, F.lit("string")).alias("field_type"),
        F.some(kind.isin(OBJECT, ARRAY)).alias("nested"),
        F.sum("payloads").alias("payloads"),
        F.sum(F.when(kind == NULL, F.col("payloads")).otherwise(0)).alias(
            "null_values"
        ),
        F.min("first_seen").alias("first_seen"),
    )


def _parse_json(text: Column, keys: Sequence[str], types: Sequence[str]) -> Column:
    fields = [
        {
            "name": key,
            "type": dtype.replace("bigint", "long"),
            "nullable": True,
            "metadata": {},
        }
        for key, dtype in zip(keys, types)
    ]
    # Give Spark's corrupt record column a unique name so that no payload key collides with it.
    schema = json.dumps({"type": "struct", "fields": fields})
    return F.from_json(text, schema, {"columnNameOfCorruptRecord": _MARKER})


def _mark_numbers() -> Column:
    return F.regexp_replace("payload", _NEXT_NUMBER_PATTERN, f'$1"{_MARKER}$2"')


def _unmark_numbers(text: Column) -> Column:
    return F.regexp_replace(text, _MARKED_NUMBER_PATTERN, "$1")


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition input with few partitions, since parsing costs much more than a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


@cache
def _infer_json_kinds() -> Column:
    """Map each top-level payload key to its JSON kind.

    Uses ``explode`` because the optimizer would inline a plain expression into every later filter.
    """
    # The parser ignores trailing content. To detect it, wrap the payload in an array followed by a
    # sentinel it cannot contain. The payload is a single value only if the sentinel comes second.
    checksum = F.xxhash64("payload").cast("string")
    wrapped = F.concat(F.lit("["), "payload", F.lit(',{"'), checksum, F.lit('":null}]'))
    parsed = F.try_parse_json(wrapped).try_cast("array<map<string, variant>>")

    def infer_value_kind(_: Column, value: Column) -> Column:
        return F.coalesce(F.schema_of_variant(value).substr(1, 3), F.lit(NULL))

    def infer_field_kinds(elements: Column) -> Column:
        is_single_object = F.map_contains_key(F.get(elements, 1), checksum)
        return F.when(
            is_single_object, F.transform_values(F.get(elements, 0), infer_value_kind)
        )

    return F.explode(F.transform(F.array(parsed), infer_field_kinds))


@cache
def _build_validation_columns() -> tuple[Column, Column]:
    payload, kinds = F.col("payload"), F.col("kinds")
    allowed = F.map_from_arrays(
        F.lit([field.key for field in VENDOR_FIELDS]),
        F.lit([[NULL, *JSON_KINDS_BY_TYPE[field.type]] for field in VENDOR_FIELDS]),
    )
    mistyped = F.map_filter(
        kinds, lambda key, kind: ~F.array_contains(allowed[key], kind)
    )
    parse_error = F.when(
        payload.isNull() | payload.rlike(_BLANK_PATTERN), "empty"
    ).otherwise("malformed")
    reason = (
        F.when(kinds.isNull(), parse_error)
        .when(F.size(kinds) == 0, "empty")
        .when(F.col("bad_field").isNotNull(), "mistyped")
    )
    return F.array_min(F.map_keys(mistyped)), reason
