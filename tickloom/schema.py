"""Vendor quote fields, with their column names and schemas in each layer."""

from __future__ import annotations

from typing import NamedTuple


class VendorField(NamedTuple):
    key: str
    type: str
    typed_name: str

    @property
    def raw_name(self) -> str:
        """The field's column name in bronze."""
        return self.key.lower()


# Each entry holds the vendor's JSON key, its data type and its column name in silver.
VENDOR_FIELDS = (
    VendorField("symbol", "string", "symbol"),
    VendorField("regularMarketPrice", "double", "close"),
    VendorField("regularMarketOpen", "double", "open"),
    VendorField("regularMarketDayHigh", "double", "high"),
    VendorField("regularMarketDayLow", "double", "low"),
    VendorField("regularMarketChangePercent", "double", "change_pct"),
    VendorField("fiftyTwoWeekHigh", "double", "high_52w"),
    VendorField("fiftyTwoWeekLow", "double", "low_52w"),
    VendorField("fiftyDayAverage", "double", "avg_50d"),
    VendorField("twoHundredDayAverage", "double", "avg_200d"),
    VendorField("regularMarketVolume", "bigint", "volume"),
    VendorField("averageDailyVolume10Day", "bigint", "avg_volume_10d"),
    VendorField("marketCap", "bigint", "market_cap"),
    VendorField("circulatingSupply", "double", "circulating_supply"),
    VendorField("regularMarketTime", "bigint", "event_time"),
)
VALUE_FIELDS = VENDOR_FIELDS[1:-1]

RAW_COLUMNS = tuple(field.raw_name for field in VENDOR_FIELDS)
SILVER_COLUMNS = tuple(field.typed_name for field in VENDOR_FIELDS)

# Deduplication keeps the quote version with the highest volume; the other fields break ties.
VERSION_RANKING = (
    "volume",
    *(f.typed_name for f in VALUE_FIELDS if f.typed_name != "volume"),
)

PAYLOAD_SCHEMA = (
    "poll_id bigint, polled_symbol string, polled_at timestamp, payload string"
)
RAW_SCHEMA = ", ".join(f"{field.raw_name} {field.type}" for field in VENDOR_FIELDS)
RAW_TEXT_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
SILVER_SCHEMA = ", ".join(
    [
        "symbol string",
        *(f"{f.typed_name} {f.type}" for f in VALUE_FIELDS),
        "event_time timestamp",
    ]
)
