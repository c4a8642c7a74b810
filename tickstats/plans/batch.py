"""Batch queries over the tick archive and the message tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import messages as M
from tickstats.operators.candles import price_candles
from tickstats.operators.episodes import unusual_episodes
from tickstats.operators.matching import carry_stats, match_ticks, score_matches
from tickstats.operators.peers import price_peers
from tickstats.operators.robust import robust_scores
from tickstats.operators.scores import nest_tick_scores, score_ticks, select_windows
from tickstats.operators.sessions import trading_sessions
from tickstats.operators.shifts import level_shifts
from tickstats.operators.sliding import sliding_stats
from tickstats.operators.stats import (
    multi_window_stats,
    nest_published_stats,
    nest_stats,
    window_stats,
)
from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec
from tickstats.sources.tables import MESSAGE_COLUMNS, read_catalogue, read_table, read_ticks

# ------------------------------------------------------------ quotes → ticks


def admitted_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quote responses whose body is a JSON object with a symbol and a price key."""
    quotes = read_table(spark, folder, "quote_responses", ("response_id", "received_at", "body"))
    return M.admit_quotes(quotes).select("response_id", "received_at", "body")


def stamped_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted quotes as wire ticks stamped with their arrival time."""
    return M.stamp_quotes(admitted_quotes(spark, folder))


def encoded_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted, stamped quotes as ``{symbol, price, timestamp}`` tick payloads."""
    return M.encode_ticks(stamped_quotes(spark, folder))


def quote_tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted quotes re-emitted with every key kept and the arrival time stamped."""
    return M.restamp_quotes(admitted_quotes(spark, folder))


# ------------------------------------------------------------ tick topic


def decoded_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Tick messages decoded to wire ticks (text fields)."""
    return M.decode_ticks(read_table(spark, folder, "tick_messages", MESSAGE_COLUMNS))


def typed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Tick messages decoded and typed."""
    return M.cast_ticks(decoded_ticks(spark, folder))


def topic_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue statistics from every tick message, as a backfill of the stream."""
    ticks = M.decode_typed_ticks(read_table(spark, folder, "tick_messages", MESSAGE_COLUMNS), keep=())
    return multi_window_stats(ticks, read_catalogue(spark, folder))


def topic_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Price bars of every catalogue label from the tick topic, however late its ticks."""
    ticks = M.decode_typed_ticks(read_table(spark, folder, "tick_messages", MESSAGE_COLUMNS))
    return price_candles(ticks, read_catalogue(spark, folder))


# ------------------------------------------------------------ archive statistics


def hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics for one-hour windows."""
    return window_stats(read_ticks(spark, folder), WindowSpec("1h", 3600))


def archive_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the tick archive for every catalogue label."""
    return multi_window_stats(read_ticks(spark, folder), read_catalogue(spark, folder))


def archive_nested_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Archive statistics nested per window end and symbol."""
    catalogue = read_catalogue(spark, folder)
    return nest_stats(multi_window_stats(read_ticks(spark, folder), catalogue), catalogue)


def archive_stats_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive statistics as flat JSON messages."""
    return M.encode_stats(archive_stats(spark, folder))


def archive_nested_stats_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive statistics as nested JSON messages."""
    return M.encode_nested_stats(archive_nested_stats(spark, folder))


def archive_sliding_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Archive statistics of windows that end every five minutes, for the labels of whole five minutes."""
    catalogue = [w for w in read_catalogue(spark, folder) if w.seconds % 300 == 0]
    return sliding_stats(read_ticks(spark, folder), catalogue, slide=300)


def archive_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """When each archived symbol was traded without a break of half an hour."""
    return trading_sessions(read_ticks(spark, folder), gap=1800)


# ------------------------------------------------------------ matching and scores


def _archive_matches(spark: SparkSession, folder: str, align: str) -> DataFrame:
    catalogue = read_catalogue(spark, folder)
    ticks = read_ticks(spark, folder)
    return match_ticks(ticks, multi_window_stats(ticks, catalogue, keep_end_us=True), catalogue, align)


def previous_window_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ticks with their previous-window statistics, per label."""
    return _archive_matches(spark, folder, "previous")


def exact_window_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ticks with the statistics of windows ending exactly at their time."""
    return _archive_matches(spark, folder, "exact")


def archive_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived tick scored against each label's previous window."""
    return score_ticks(read_ticks(spark, folder), read_catalogue(spark, folder), "previous")


def archive_carried_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived tick scored against the last window of each label, before its own, that has ticks."""
    catalogue, ticks = read_catalogue(spark, folder), read_ticks(spark, folder)
    stats = carry_stats(multi_window_stats(ticks, catalogue, keep_end_us=True), catalogue)
    return score_matches(match_ticks(ticks, stats, catalogue))


def archive_robust_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived tick scored against the median and median deviation of each label's previous window."""
    return robust_scores(read_ticks(spark, folder), read_catalogue(spark, folder))


def archive_exact_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Only ticks on a window end, scored against the window ending there."""
    return score_ticks(read_ticks(spark, folder), read_catalogue(spark, folder), "exact")


def archive_nested_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Archive scores nested per tick time and symbol."""
    return nest_tick_scores(read_ticks(spark, folder), read_catalogue(spark, folder))


def archive_zscore_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive scores as nested JSON messages."""
    return M.encode_zscores(archive_nested_scores(spark, folder))


def archive_unusual_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When each symbol's archived price was unusual, per label: three deviations or more."""
    return unusual_episodes(archive_scores(spark, folder))


def archive_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each archived symbol's price moved to another level and stayed there."""
    return level_shifts(read_ticks(spark, folder))


def archive_peers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten symbols whose archived price moves most like each symbol's own, hour by hour."""
    return price_peers(read_ticks(spark, folder))


# ------------------------------------------------------------ published statistics


def published_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics messages of either form as flat rows."""
    return M.decode_stats(read_table(spark, folder, "stats_messages", MESSAGE_COLUMNS))


def published_nested_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Nested statistics messages expanded to one row per list element."""
    return M.explode_stats(read_table(spark, folder, "stats_messages", MESSAGE_COLUMNS))


def regrouped_published_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Published statistics of either form regrouped per window end and symbol."""
    entries = M.stats_entries(read_table(spark, folder, "stats_messages", MESSAGE_COLUMNS), keep=())
    return nest_published_stats(entries, DEFAULT_CATALOGUE)


def scores_from_published_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Archived ticks scored against published statistics instead of recomputed ones.

    Published statistics use the default window catalogue; labels outside it
    never match.
    """
    entries = M.stats_entries(read_table(spark, folder, "stats_messages", MESSAGE_COLUMNS), keep=())
    matched = match_ticks(read_ticks(spark, folder), entries, DEFAULT_CATALOGUE, "previous")
    return score_matches(matched)


# ------------------------------------------------------------ z-score topic


def decoded_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score messages as nested records with a typed time."""
    return M.decode_zscores(read_table(spark, folder, "zscore_messages", MESSAGE_COLUMNS))


def flat_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score messages flattened to one row per list element."""
    nested = M.decode_zscores(read_table(spark, folder, "zscore_messages", MESSAGE_COLUMNS), keep=())
    return M.explode_zscores(nested)


def catalogue_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened z-scores whose label is in the window catalogue."""
    return select_windows(flat_zscores(spark, folder), read_catalogue(spark, folder))
