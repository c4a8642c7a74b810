"""Structured Streaming forms of the statistics, matching and nesting operators."""

from tickstats.streaming.join import stream_match, stream_nest_zscores, stream_score, stream_score_ticks
from tickstats.streaming.stats import label_stats, stream_nest_stats, stream_window_stats, with_lateness

__all__ = [
    "label_stats",
    "stream_match",
    "stream_nest_stats",
    "stream_nest_zscores",
    "stream_score",
    "stream_score_ticks",
    "stream_window_stats",
    "with_lateness",
]
