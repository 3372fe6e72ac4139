"""Generate small synthetic test tables that cover edge cases."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tickloom.schema import VENDOR_FIELDS

NAN, INF = math.nan, math.inf
SECONDS_PER_DAY = 86400
END = int(datetime(2025, 3, 1, tzinfo=UTC).timestamp())

_ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

EDGE_CASE_NUMERIC_STRINGS = [
    *(
        "",
        " ",
        "n/a",
        "NaN",
        "nan",
        "Infinity",
        "-inf",
        "+INF",
        "1d",
        "2f",
        "0x1p3",
        "7\n",
        "\t7",
    ),
    *(" 12 ", "+5", "007", "1e3", "1E-2", ".5", "5.", ".", "1,000", "1,5"),
    *("$3", "4%", "12.7", "-0"),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "١٢",
        "1_000",
        "--1",
        "1e",
        "e5",
        None,
    ),
]

EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " \n\t",
        "{}",
        " { } ",
        "[]",
        "null",
        "12",
        '"text"',
        "Try again later",
        "\u00a0",
    ),
    '[{"symbol": "A"}]',
    '{"symbol": "A"} trailing',
    '{"symbol": "A"}{"symbol": "B"}',
    '{"symbol": "A"}, {"symbol": "B"}',
    '{"symbol": "A"}]',
    '{"symbol": "A",}',
    "{'symbol': 'A'}",
    '{"symbol": "A", "regularMarketPrice": NaN}',
    '{"symbol": "line\nbreak"}',
    '{"symbol": "cut off',
    '{"symbol": 5, "marketCap": "big", "circulatingSupply": []}',
    '{"regularMarketVolume": 1.0}',
    '{"regularMarketVolume": 1e3}',
    '{"regularMarketVolume": 9223372036854775808}',
    '{"regularMarketVolume": -9223372036854775808, "regularMarketPrice": 100000000000000000000}',
    '{"regularMarketPrice": "12.5"}',
    '{"regularMarketPrice": true}',
    '{"regularMarketPrice": "first", "regularMarketPrice": 2, "meta": {"a": 1, "a": null}}',
    '{"regularMarketPrice": 2, "regularMarketPrice": "last"}',
    '{"marketCap": {"a": [1]}, "symbol": "A", "marketCap": 3, "symbol": null, "tags": []}',
    '{"marketCap": 1e30, "marketCap": 99999999999999999999, "marketCap": 4, "symbol": "B"}',
    '{"tradeable": true, "tradeable": "no", "tier": 1, "tier": 2}',
    '{"symbol": "A"}, {"0": null}] {',
    '{"symbol": "A", "tags": [1',
    '{"Symbol": "other", "regularmarketprice": "other", "TAGS": [1], "symbol": null}',
    '{"\\u0073ymbol": "\\u00e9\\"\\\\", "tags": ["币", null, {"k": [1.5, null]}], "meta": "plain"}',
    '{"tradeable": "yes", "poll_id": 7, "ingest_date": "x", "": 1, "a.b": 2, "it\'s `odd`": 3}',
    '{"tradeable": 1, "select": 1, "24h": 0.5, "_metadata": 1, "Größe": null, "fields": 1}',
    '\n{\n"symbol"\t:\r"A" }\n',
]


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    quotes = _quotes(rng)
    raw_quotes = _make_raw_quotes(rng, quotes)
    history = [
        quote for quote in quotes if quote["event_time"] < END and rng.random() < 0.97
    ]
    history_keys = {(quote["symbol"], quote["event_time"]) for quote in history}
    updates = [
        row
        for row in raw_quotes
        if (row["symbol"], row["event_time"]) not in history_keys or rng.random() < 0.03
    ]
    history += [
        {**history[0], "event_time": None, "close": close} for close in (1.0, 2.0)
    ]

    typed_fields = [
        (f.typed_name, _ARROW_TYPES[f.type]) for f in VENDOR_FIELDS[:-1]
    ] + [("event_time", _TIMESTAMP_TYPE)]
    history_rows = [
        {**quote, "event_time": _to_datetime(quote["event_time"])} for quote in history
    ]
    _write(output_dir / "quote_history.parquet", history_rows, typed_fields)

    free_text_fields = [("shortname", pa.string()), ("description", pa.string())]
    extra_fields = [
        *free_text_fields,
        ("tags", pa.string()),
        ("tradeable", pa.bool_()),
        ("loaded_at", _TIMESTAMP_TYPE),
    ]
    raw_fields = [(f.raw_name, _ARROW_TYPES[f.type]) for f in VENDOR_FIELDS]
    _write(
        output_dir / "bronze_quotes.parquet",
        map(_to_raw_row, raw_quotes),
        raw_fields + extra_fields,
    )
    _write(
        output_dir / "quote_updates.parquet",
        map(_to_raw_row, updates),
        raw_fields + extra_fields[-1:],
    )
    string_quote_fields = (
        [(name, pa.string()) for name, _ in raw_fields]
        + free_text_fields
        + extra_fields[-1:]
    )
    _write(
        output_dir / "bronze_text_quotes.parquet",
        _make_string_quotes(rng, raw_quotes),
        string_quote_fields,
    )

    poll_fields = [
        ("poll_id", pa.int64()),
        ("polled_symbol", pa.string()),
        ("polled_at", _TIMESTAMP_TYPE),
    ]
    _write(
        output_dir / "quote_payloads.parquet",
        _make_polls(rng, raw_quotes),
        [*poll_fields, ("payload", pa.string())],
    )


def _quotes(rng):
    """Generate quotes with gaps, flat periods, repeated highs, tiny prices and invalid fields."""
    market_returns = [rng.gauss(0, 0.02) for _ in range(24 * 9)]

    def generate_random_walk(start_price, times, volatility, beta=0.0):
        price, closes = start_price, []
        for time in times:
            log_return = (
                rng.gauss(0, volatility)
                + beta * market_returns[(time // 3600) % len(market_returns)]
            )
            price *= math.exp(log_return) if (time // 20000) % 7 else 1
            closes.append(float(f"{price:.4g}"))
        return list(zip(times, closes))

    hourly_times = list(range(END - 7 * SECONDS_PER_DAY, END + SECONDS_PER_DAY, 3600))
    dense_times = sorted(
        rng.sample(
            range(END - 8 * SECONDS_PER_DAY, END + SECONDS_PER_DAY // 2, 60), 900
        )
    )
    old_times = range(END - 201 * SECONDS_PER_DAY, END - 199 * SECONDS_PER_DAY, 7200)
    sparse_times = [0, 59, *old_times, *range(END - 2 * SECONDS_PER_DAY, END, 7200)]
    shared_series = generate_random_walk(3.0, hourly_times, 0.01, 1.0)
    series = {
        "BUSY": generate_random_walk(100.0, dense_times, 0.02),
        "BUSY ": generate_random_walk(5e-5, dense_times[100:400:2], 0.004),
        "busy": generate_random_walk(20.0, hourly_times, 0.012, 1.0),
        "TWIN-1": shared_series,
        "TWIN–2": shared_series,
        "": generate_random_walk(7.0, hourly_times[::-1][:120][::-1], 0.03, -1.0),
        "PEGGED": [(time, 1.1) for time in hourly_times],
        "DOUBLING": [
            (time, 2.0**i / 2**20) for i, time in enumerate(hourly_times[:34])
        ],
        "SAW": [(time, 10.0 + (i % 9)) for i, time in enumerate(hourly_times)],
        "SPARSE": generate_random_walk(50.0, sparse_times, 0.05),
        "LONE": [(END - SECONDS_PER_DAY, 4.0)],
        "ENDLESS": [
            (END - SECONDS_PER_DAY, 4.0),
            (END - SECONDS_PER_DAY + 7200, INF),
            (END - SECONDS_PER_DAY + 14401, 5.0),
        ],
    }

    def maybe_corrupt(value, *edge_values):
        return rng.choice(edge_values) if rng.random() < 0.03 else value

    return [
        {
            "symbol": symbol,
            "close": close,
            "open": maybe_corrupt(close, None, NAN),
            "high": maybe_corrupt(
                close * 1.02, None, close * 0.9, *([NAN] if time % 7 == 0 else [])
            ),
            "low": maybe_corrupt(close * 0.985, None, 0.0),
            "change_pct": maybe_corrupt(float(rng.randint(-3, 3)), None, NAN, INF),
            "high_52w": maybe_corrupt(
                close * rng.choice([1, 1.5]), None, NAN, INF, close / 3
            ),
            "low_52w": maybe_corrupt(close * rng.choice([1, 0.5]), None, 0.0, NAN),
            "avg_50d": maybe_corrupt(float(time // 50000 % 3), None, NAN),
            "avg_200d": maybe_corrupt(1.0, None, INF),
            "volume": maybe_corrupt(rng.randint(1, 6) * 50, None, 0, -300),
            "avg_volume_10d": maybe_corrupt(125, None, 0),
            "market_cap": maybe_corrupt(round(min(close, 1e6) * 1000), None, 0, 2**62),
            "circulating_supply": maybe_corrupt(1000.0, None, NAN, 0.0),
            "event_time": time,
        }
        for symbol, points in series.items()
        for time, close in points
    ]


def _make_raw_quotes(rng, quotes):
    """Return the quotes with late arrivals, duplicates, conflicting versions and invalid rows."""
    rows = []
    for quote in quotes:
        loaded_at = max(quote["event_time"], END - 8 * SECONDS_PER_DAY) + rng.choice(
            [-2, 5, 30, 60, 60.5, 61]
        )
        rows.append(
            {
                **quote,
                "loaded_at": loaded_at
                + (3 * SECONDS_PER_DAY if rng.random() < 0.03 else 0),
            }
        )
        while rng.random() < 0.15:
            overrides = rng.choice(
                [
                    {},
                    {"volume": None},
                    {"volume": 999, "close": quote["close"] * 1.25},
                    {"close": quote["close"] * 0.5},
                    {"open": NAN},
                    {"volume": 10**6, "close": rng.choice([None, 0.0, -1.0, NAN])},
                    {"symbol": None},
                    {
                        "event_time": rng.choice(
                            [None, 0, quote["event_time"] * 1000, -(2**63)]
                        )
                    },
                ]
            )
            rows.append(
                {
                    **quote,
                    **overrides,
                    "loaded_at": loaded_at + rng.choice([0, 90, 2 * SECONDS_PER_DAY]),
                }
            )
    rng.shuffle(rows)
    return rows


def _make_string_quotes(rng, raw_quotes):
    text_samples = [None, "", " padded ", 'a "quoted", text', "two\nlines\r\n"]
    text_samples += ["\r", "#", "\\", '\\"', "币", '"']
    for row in map(_to_raw_row, raw_quotes[:600]):
        string_row = {name: x if x is None else str(x) for name, x in row.items()}
        for name in [field.raw_name for field in VENDOR_FIELDS[1:]]:
            if rng.random() < 0.1:
                string_row[name] = rng.choice(EDGE_CASE_NUMERIC_STRINGS)
        free_text_values = {
            "shortname": rng.choice(text_samples),
            "description": rng.choice(text_samples),
        }
        yield {
            **string_row,
            **free_text_values,
            "loaded_at": row["loaded_at"] + timedelta(microseconds=7),
        }


def _make_polls(rng, raw_quotes):
    """Yield three days of polls: day two has only empty payloads, and day three adds new keys."""
    responses = [(0, payload) for payload in EDGE_CASE_PAYLOADS[::2]] + [(1, "{}")] * 3
    responses += [(2, payload) for payload in EDGE_CASE_PAYLOADS]
    for row in raw_quotes[:500]:
        day = rng.choice([0, 2])
        snapshot = {field.key: row[field.typed_name] for field in VENDOR_FIELDS}
        snapshot |= {
            "tier": "top" if day else 1,
            "hint": rng.choice([2, 2.5]),
            "unset": None,
        }
        snapshot |= {"tradeable": True, "venues": [{"name": None}]} if day else {}
        responses.append((day, json.dumps(snapshot)))
    for poll_id, (day, payload) in enumerate(responses):
        yield {
            "poll_id": poll_id,
            "polled_symbol": rng.choice(["A", "a", "A ", "", "币"]),
            "polled_at": _to_datetime(
                END + day * SECONDS_PER_DAY + rng.choice([0, 500, SECONDS_PER_DAY - 1])
            ),
            "payload": payload,
        }


def _to_raw_row(row):
    fields = {field.raw_name: row[field.typed_name] for field in VENDOR_FIELDS}
    return {**fields, "loaded_at": _to_datetime(row["loaded_at"])}


def _to_datetime(epoch_seconds):
    return None if epoch_seconds is None else datetime.fromtimestamp(epoch_seconds, UTC)


def _write(path, rows, fields):
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)
