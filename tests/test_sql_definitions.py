"""Tests that every query expressible in plain SQL matches its reference SQL definition."""

import pytest

from tests.support import assert_matches_sql
from tickloom.indicators import definitions as indicator_sql
from tickloom.indicators import queries as indicators
from tickloom.market import definitions as market_sql
from tickloom.market import queries as market
from tickloom.plans import definitions as layer_sql
from tickloom.plans import queries as layers
from tickloom.quality import definitions as quality_sql
from tickloom.quality import queries as quality
from tickloom.signals import definitions as signal_sql
from tickloom.signals import queries as signals
from tickloom.streaming import definitions as stream_sql
from tickloom.streaming import queries as streams

BATCH_QUERIES = {
    layers.quote_poll: layer_sql.LATEST_PAYLOADS,
    layers.typed_projection: layer_sql.TYPED_TEXT_QUOTES,
    layers.valid_quote_filter: layer_sql.VALID_QUOTES,
    layers.dedup_best_row: layer_sql.SILVER,
    layers.series_projection: layer_sql.PRICE_SERIES,
    layers.silver_rebuild: layer_sql.SILVER,
    layers.silver_rebuild_text: layer_sql.SILVER_FROM_TEXT,
    layers.silver_upsert: layer_sql.SILVER_UPSERT,
    layers.gold_features: layer_sql.GOLD,
    layers.gold_rebuild: layer_sql.GOLD,
    layers.gold_date_backfill: layer_sql.GOLD_BACKFILL,
    layers.gold_incremental_refresh: layer_sql.GOLD_AFTER_MERGE,
    layers.bronze_to_gold: layer_sql.GOLD_FROM_BRONZE,
    indicators.moving_averages: indicator_sql.MOVING_AVERAGES,
    indicators.daily_vwap: indicator_sql.DAILY_VWAP,
    indicators.rsi: indicator_sql.RSI,
    indicators.macd: indicator_sql.MACD,
    indicators.bollinger_bands: indicator_sql.BOLLINGER_BANDS,
    indicators.price_z_score: indicator_sql.PRICE_Z_SCORE,
    indicators.atr_stops: indicator_sql.ATR_STOPS,
    indicators.trend_regression: indicator_sql.TREND_REGRESSION,
    indicators.log_returns: indicator_sql.LOG_RETURNS,
    indicators.relative_volume: indicator_sql.RELATIVE_VOLUME,
    indicators.decision_signal: indicator_sql.DECISION_SIGNAL,
    indicators.trend_regime: indicator_sql.TREND_REGIME,
    indicators.market_summary: indicator_sql.MARKET_SUMMARY,
    indicators.time_window_averages: indicator_sql.TIME_WINDOW_AVERAGES,
    indicators.price_volume_correlation: indicator_sql.PRICE_VOLUME_CORRELATION,
    signals.latest_signal_board: signal_sql.LATEST_SIGNAL_BOARD,
    signals.signal_episodes: signal_sql.SIGNAL_EPISODES,
    signals.signal_transitions: signal_sql.SIGNAL_TRANSITIONS,
    signals.macd_crossovers: signal_sql.MACD_CROSSOVERS,
    signals.squeeze_breakouts: signal_sql.SQUEEZE_BREAKOUTS,
    signals.golden_death_crosses: signal_sql.GOLDEN_DEATH_CROSSES,
    signals.signal_revisions: signal_sql.SIGNAL_REVISIONS,
    signals.signal_forward_returns: signal_sql.SIGNAL_FORWARD_RETURNS,
    signals.signal_backtest: signal_sql.SIGNAL_BACKTEST,
    signals.projection_accuracy: signal_sql.PROJECTION_ACCURACY,
    signals.average_length_sweep: signal_sql.AVERAGE_LENGTH_SWEEP,
    signals.stop_loss_hits: signal_sql.STOP_LOSS_HITS,
    signals.cross_sectional_alpha: signal_sql.CROSS_SECTIONAL_ALPHA,
    signals.portfolio_value_at_risk: signal_sql.PORTFOLIO_VALUE_AT_RISK,
    market.price_bars: market_sql.PRICE_BARS,
    market.hourly_filled_prices: market_sql.HOURLY_FILLED_PRICES,
    market.volume_spikes: market_sql.VOLUME_SPIKES,
    market.yearly_range_position: market_sql.YEARLY_RANGE_POSITION,
    market.daily_top_movers: market_sql.DAILY_TOP_MOVERS,
    market.market_breadth: market_sql.MARKET_BREADTH,
    market.symbol_risk_profile: market_sql.SYMBOL_RISK_PROFILE,
    market.beta_to_leader: market_sql.BETA_TO_LEADER,
    market.correlated_peers: market_sql.CORRELATED_PEERS,
    market.correlated_symbol_groups: market_sql.CORRELATED_SYMBOL_GROUPS,
    quality.layer_reconciliation: quality_sql.LAYER_RECONCILIATION,
    quality.cast_failure_profile: quality_sql.CAST_FAILURE_PROFILE,
    quality.duplicate_quote_conflicts: quality_sql.DUPLICATE_QUOTE_CONFLICTS,
    quality.quote_version_history: quality_sql.QUOTE_VERSION_HISTORY,
    quality.feed_lateness: quality_sql.FEED_LATENESS,
    quality.quote_range_checks: quality_sql.QUOTE_RANGE_CHECKS,
    quality.feed_gaps: quality_sql.FEED_GAPS,
    quality.frozen_price_runs: quality_sql.FROZEN_PRICE_RUNS,
    quality.symbol_spelling_variants: quality_sql.SYMBOL_SPELLING_VARIANTS,
    quality.stale_gold_days: quality_sql.STALE_GOLD_DAYS,
}

STREAMS = {
    streams.stream_silver_upsert: layer_sql.MERGED_SILVER,
    streams.stream_refresh: layer_sql.GOLD_FROM_BRONZE,
    streams.stream_live_indicators: stream_sql.LIVE_INDICATORS,
    streams.stream_latest_quote: stream_sql.LATEST_QUOTES,
    streams.stream_hourly_bars: stream_sql.HOURLY_BARS,
    streams.stream_signal_alerts: stream_sql.SIGNAL_ALERTS,
    streams.stream_feed_health: stream_sql.FEED_HEALTH,
    streams.stream_feed_sessions: stream_sql.FEED_SESSIONS,
}


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_batch_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(spark, data_dir, query, BATCH_QUERIES[query])


@pytest.mark.parametrize("query", STREAMS)
@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_final_stream_output_matches_batch_sql(spark, request, tables, query):
    assert_matches_sql(spark, request.getfixturevalue(tables), query, STREAMS[query])


@pytest.mark.parametrize(
    "query",
    [
        layers.gold_date_backfill,
        layers.gold_incremental_refresh,
        layers.gold_rebuild,
        layers.silver_upsert,
        market.beta_to_leader,
        quality.feed_gaps,
        signals.signal_revisions,
        signals.stop_loss_hits,
    ],
)
def test_batch_query_matches_sql_without_broadcast(
    spark, odd_dir, short_segments, no_broadcast, query
):
    assert_matches_sql(spark, odd_dir, query, BATCH_QUERIES[query])
