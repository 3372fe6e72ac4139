"""Tests for joining the leader's prices without replicating them beyond the number of quotes."""

from datetime import timedelta

from pyspark.sql import functions as F

from tests.support import MIDNIGHT, assert_same_rows, make_typed_df, make_typed_rows
from tickloom.market.leader import join_prices_as_of
from tickloom.operators.joins import join_lookup
from tickloom.operators.series import price_series


def test_as_of_join_returns_latest_price_on_days_with_many_quotes(
    spark, short_segments, no_broadcast
):
    leader_quotes = make_typed_rows(
        range(1, 9), "LEAD", MIDNIGHT + timedelta(hours=5), step=7200
    )
    leader_quotes += make_typed_rows(
        [20, 21], "LEAD", MIDNIGHT + timedelta(days=3, hours=1)
    )
    quotes = leader_quotes + [
        row for symbol in "ABC" for row in make_typed_rows([1] * 110, symbol, step=3600)
    ]

    def get_price_as_of(time):
        return next(
            (row["close"] for row in leader_quotes[::-1] if row["event_time"] <= time),
            None,
        )

    expected = [
        {
            "symbol": x["symbol"],
            "event_time": x["event_time"],
            "price": get_price_as_of(x["event_time"]),
        }
        for x in quotes
    ]
    joined_df = join_prices_as_of(price_series(make_typed_df(spark, quotes)), "LEAD")
    assert_same_rows(joined_df.select("symbol", "event_time", "price"), expected, 0, 0)


def test_salted_join_does_not_replicate_lookup_rows_to_every_salt(
    spark, no_broadcast, capsys
):
    skewed_df = spark.range(400).selectExpr(
        "id", "if(id < 300, 0, nullif(id, 399)) AS key"
    )
    lookup_df = spark.range(350).selectExpr("id AS key", "id + 1 AS fact")
    joined_df = join_lookup(
        skewed_df, lookup_df, ["key"], "left", spread_by=F.col("id")
    )
    joined_df.explain()
    assert "explode" not in capsys.readouterr().out
    actual = [row.fact for row in joined_df.orderBy("id").collect()]
    assert actual == [1] * 300 + [*range(301, 351)] + [None] * 50
