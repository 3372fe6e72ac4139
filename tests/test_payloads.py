"""Test JSON payload ingestion against Python's standard JSON parser."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    list_data_files,
    to_records,
    run_sql,
)
from tickloom.functions.clock import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from tickloom.plans import bronze, queries, refresh
from tickloom.plans.definitions import GOLD_FROM_BRONZE
from tickloom.quality.queries import poll_outcomes
from tickloom.schema import PAYLOAD_SCHEMA, VENDOR_FIELDS
from tickloom.sources.columns import to_column_name
from tickloom.sources.tables import read_table
from tickloom.streaming import layers
from tickloom.streaming.queries import stream_bronze_ingest, stream_full_refresh
from tickloom.streaming.runner import replay


def polls(data_dir):
    return to_records(pq.read_table(f"{data_dir}/quote_payloads.parquet"))


def parse(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def infer_type(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int) and -(2**63) <= value < 2**63:
        return "bigint"
    return "double" if isinstance(value, int | float) else "string"


def classify_payload(payload):
    snapshot = parse(payload)
    if snapshot == {} or not (payload or "").strip(" \t\r\n"):
        return "empty", None
    if snapshot is None:
        return "malformed", None
    for key, field_type, _ in sorted(VENDOR_FIELDS):
        value = snapshot.get(key)
        is_compatible = infer_type(value) == field_type or (
            infer_type(value),
            field_type,
        ) == ("bigint", "double")
        if value is not None and (not is_compatible or isinstance(value, dict | list)):
            return "mistyped", key
    return None, None


def accepted_polls(data_dir):
    return [
        poll for poll in polls(data_dir) if classify_payload(poll["payload"])[0] is None
    ]


def expected_bronze(data_dir):
    for poll in accepted_polls(data_dir):
        snapshot = parse(poll["payload"])
        row = {"poll_id": poll["poll_id"], "ingest_date": poll["polled_at"].date()}
        for field in VENDOR_FIELDS:
            value = snapshot.get(field.key)
            is_double = field.type == "double" and value is not None
            row[field.raw_name] = float(value) if is_double else value
        tradeable = snapshot.get("tradeable")
        row["tradeable"] = tradeable if isinstance(tradeable, bool) else None
        yield {**row, "tags": snapshot.get("tags"), "meta": snapshot.get("meta")}


def assert_bronze(bronze_df, data_dir):
    def parse_nested(text):
        return json.loads(text) if text and text[0] in "[{" else text

    rows = [
        {**r, "tags": parse_nested(r["tags"]), "meta": parse_nested(r["meta"])}
        for r in to_records(bronze_df)
    ]
    assert sorted(rows, key=lambda row: row["poll_id"]) == sorted(
        expected_bronze(data_dir), key=lambda row: row["poll_id"]
    )


def batch(spark, *snapshots, day=0):
    polled_at = MIDNIGHT + timedelta(days=day)
    payloads = (x if isinstance(x, str) else json.dumps(x) for x in snapshots)
    rows = [
        (day * 100 + n, "A", polled_at, payload) for n, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_bronze_contains_all_accepted_payloads(spark, data_dir):
    assert_bronze(queries.bronze_ingest(spark, data_dir), data_dir)


def test_streaming_bronze_contains_all_accepted_payloads(spark, odd_dir):
    assert_bronze(stream_bronze_ingest(spark, odd_dir), odd_dir)


def test_quarantine_contains_rejected_payloads_with_reason(spark, data_dir):
    classified = [
        (poll, *classify_payload(poll["payload"])) for poll in polls(data_dir)
    ]
    expected = [
        {**poll, "reason": reason, "bad_field": key}
        for poll, reason, key in classified
        if reason
    ]
    assert {row["reason"] for row in expected} == {"empty", "malformed", "mistyped"}
    assert_same_rows(queries.payload_quarantine(spark, data_dir), expected)


def test_schema_inference(spark, data_dir):
    occurrences_by_field = defaultdict(list)
    for poll in polls(data_dir):
        for key, value in (parse(poll["payload"]) or {}).items():
            occurrences_by_field[key].append((value, poll["polled_at"]))

    def profile_field(key, occurrences):
        types = {infer_type(value) for value, _ in occurrences if value is not None}
        types = {"double"} if types == {"bigint", "double"} else types
        return {
            "field_name": key,
            "field_type": types.pop() if len(types) == 1 else "string",
            "nested": any(isinstance(value, dict | list) for value, _ in occurrences),
            "payloads": len(occurrences),
            "null_values": sum(value is None for value, _ in occurrences),
            "first_seen": min(polled_at for _, polled_at in occurrences),
        }

    expected = [
        profile_field(key, occurrences)
        for key, occurrences in occurrences_by_field.items()
    ]
    assert_same_rows(queries.snapshot_schema_inference(spark, data_dir), expected)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_every_poll_has_one_outcome(spark, data_dir):
    counts, seen = defaultdict(Counter), set()
    for poll in polls(data_dir):
        key = poll["polled_symbol"], poll["polled_at"].date()
        snapshot = parse(poll["payload"]) or {}
        symbol, price, time = map(
            snapshot.get, ("symbol", "regularMarketPrice", "regularMarketTime")
        )
        if classify_payload(poll["payload"])[0]:
            outcome = "rejected"
        elif (
            None in (symbol, price, time)
            or price <= 0
            or not MIN_EPOCH_SECONDS <= time <= MAX_EPOCH_SECONDS
        ):
            outcome = "unusable"
        elif symbol != poll["polled_symbol"]:
            outcome = "other_symbol"
        else:
            outcome = "repeats" if (key, time) in seen else "quotes"
            seen.add((key, time))
        counts[key].update(["polls", outcome])
    columns = ("polls", "rejected", "unusable", "other_symbol", "quotes", "repeats")
    expected = [
        (*key, *(count[name] for name in columns)) for key, count in counts.items()
    ]
    assert sorted(poll_outcomes(spark, data_dir).collect()) == sorted(expected)


def test_each_load_reports_row_counts_and_new_fields(spark, odd_dir):
    known_fields, total_rows, expected = set(), 0, []
    for day in sorted({poll["polled_at"].date() for poll in polls(odd_dir)}):
        snapshots = [
            parse(p["payload"])
            for p in accepted_polls(odd_dir)
            if p["polled_at"].date() == day
        ]
        new_fields = {
            key.lower() for snapshot in snapshots for key in snapshot
        } - known_fields
        known_fields = known_fields | new_fields
        total_rows = total_rows + len(snapshots)
        expected.append(
            (
                day,
                len(snapshots),
                total_rows,
                ",".join(sorted(new_fields)),
                len(known_fields),
            )
        )
    assert expected[1][1] == 0
    assert sorted(queries.bronze_schema_growth(spark, odd_dir).collect()) == expected


@pytest.mark.parametrize("query", [queries.full_refresh, stream_full_refresh])
def test_full_refresh_builds_gold_from_accepted_payloads(
    spark, odd_dir, tmp_path, query
):
    rows = [{**row, "loaded_at": MIDNIGHT} for row in expected_bronze(odd_dir)]
    schema = pq.read_schema(f"{odd_dir}/quote_updates.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows, schema), tmp_path / "bronze_quotes.parquet"
    )
    assert_same_rows(query(spark, odd_dir), run_sql(GOLD_FROM_BRONZE, tmp_path))


def test_schema_evolution_adds_columns_without_rewrites_or_type_changes(
    spark, workspace
):
    table = workspace.table("bronze")
    assert bronze.ingest_payloads(batch(spark), table) == bronze.LoadReport(0, (), 0)
    assert read_table(spark, table).isEmpty()

    bronze.ingest_payloads(batch(spark, {"symbol": "A", "tier": 1}), table)
    initial_files = list_data_files(workspace, "bronze")["2024-01-01"]
    next_batch_df = batch(
        spark, {"tier": "top", "maxSupply": 5}, {"tier": 2, "Symbol": "x"}, day=1
    )
    assert bronze.ingest_payloads(next_batch_df, table) == bronze.LoadReport(
        2, ("maxsupply",), 3
    )

    bronze_df = read_table(spark, table).orderBy("poll_id")
    assert bronze_df.select(
        "symbol", "tier", "maxsupply", "unfit_values"
    ).collect() == [
        ("A", 1, None, None),
        (None, None, 5, '{"tier":"top"}'),
        (None, 2, None, '{"Symbol":"x"}'),
    ]
    assert list_data_files(workspace, "bronze")["2024-01-01"] == initial_files


def test_replayed_micro_batch_writes_only_missing_rows(spark, workspace):
    table = workspace.table("bronze")
    payloads_df = batch(spark, {"symbol": "A"}, {"symbol": "A"}, {"symbol": "B"})
    bronze.ingest_payloads(payloads_df.filter("poll_id = 0"), table, batch_id=0)
    assert bronze.ingest_payloads(payloads_df, table, batch_id=0).rows_written == 2
    assert bronze.ingest_payloads(payloads_df, table, batch_id=0).rows_written == 0
    assert read_table(spark, table).count() == 3


@pytest.mark.parametrize(
    "query", [queries.bronze_ingest, stream_bronze_ingest, queries.full_refresh]
)
def test_ingests_payload_with_ten_thousand_keys(spark, tmp_path, query):
    quote = {"symbol": "A", "regularMarketPrice": 2, "regularMarketTime": 60}
    wide_quote = {
        **quote,
        "symbol": "B",
        **{f"id{index}": index for index in range(10_001)},
    }
    batch(spark, quote, wide_quote).coalesce(1).write.parquet(
        f"{tmp_path}/quote_payloads.parquet"
    )
    assert sorted(row.symbol for row in query(spark, str(tmp_path)).collect()) == [
        "A",
        "B",
    ]


def test_payload_keys_are_not_interpreted_as_sql(spark, workspace):
    keys = ["${env:HOME}", "${spark.master}", "a'b\\", "`x`.y", "plain"]
    table = workspace.table("bronze")
    for day, values in enumerate([[1], [2, "v"]]):
        snapshots = (dict.fromkeys(keys, value) for value in values)
        bronze.ingest_payloads(batch(spark, *snapshots, day=day), table)
    rows = sorted(read_table(spark, table).collect())
    for key in keys:
        assert [row[to_column_name(key.lower())] for row in rows] == [1, 2, None]
    assert json.loads(rows[2].unfit_values) == dict.fromkeys(keys, "v")


def test_nested_json_preserves_numeric_precision(spark, workspace):
    nested_json = r'{"a": [0.1234567890123456789012, -1e999, 1E-999], "b\"1": "2 \\", "c": [true, null]}'
    table = workspace.table("bronze")
    bronze.ingest_payloads(
        batch(spark, f'{{"meta": {nested_json}, "tradeable": {nested_json}}}'), table
    )
    row = read_table(spark, table).first()
    expected = json.loads(nested_json, parse_float=Decimal)
    assert json.loads(row.meta, parse_float=Decimal) == expected
    assert json.loads(row.unfit_values, parse_float=Decimal) == {"tradeable": expected}


def test_payloads_exceeding_parser_limits_are_quarantined_unchanged(spark, workspace):
    def make_payloads(size):
        return f'{{"a": {"[" * size}{"]" * size}}}', f'{{"a": {"1" * size}}}'

    table = workspace.table("quarantine")
    bronze.quarantine_payloads(
        batch(spark, *make_payloads(300), *make_payloads(1100)), table
    )
    rejected = sorted(read_table(spark, table).collect())
    assert tuple(row.payload for row in rejected) == make_payloads(1100)
    assert {row.reason for row in rejected} == {"malformed"}


def test_loads_count_rejected_rows_and_quarantine_without_duplicates(spark, workspace):
    *tables, quarantine_table = map(
        workspace.table, ["bronze", "silver", "gold", "rejects"]
    )
    payloads_df = batch(spark, {"symbol": "A"}, "", "oops", {"symbol": 1})
    report = refresh.full_refresh(
        payloads_df.filter("poll_id < 3"), *tables, quarantine=quarantine_table
    )
    assert (report.rows_loaded, report.rows_rejected) == (1, 2)

    def start_query(stream, checkpoint):
        return layers.start_ingest(
            stream, tables[0], checkpoint, None, quarantine=quarantine_table
        )

    replay(payloads_df, "polled_at", workspace.path("stream"), start_query, batches=1)
    assert bronze.quarantine_payloads(payloads_df, quarantine_table) == 0
    actual = read_table(spark, quarantine_table).select("poll_id", "reason").collect()
    assert sorted(actual) == [(1, "empty"), (2, "malformed"), (3, "mistyped")]
