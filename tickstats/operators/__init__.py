"""DataFrame operators: message codecs, window statistics, matching and scoring."""

from tickstats.operators.messages import (
    admit_quotes,
    cast_ticks,
    decode_stats,
    decode_ticks,
    decode_zscores,
    encode_nested_stats,
    encode_stats,
    encode_ticks,
    encode_zscores,
    explode_stats,
    explode_zscores,
    restamp_quotes,
    stamp_quotes,
    stats_entries,
)
from tickstats.operators.stats import (
    multi_window_stats,
    nest_published_stats,
    nest_stats,
    window_stats,
)

__all__ = [
    "admit_quotes",
    "cast_ticks",
    "decode_stats",
    "decode_ticks",
    "decode_zscores",
    "encode_nested_stats",
    "encode_stats",
    "encode_ticks",
    "encode_zscores",
    "explode_stats",
    "explode_zscores",
    "multi_window_stats",
    "nest_published_stats",
    "nest_stats",
    "restamp_quotes",
    "stamp_quotes",
    "stats_entries",
    "window_stats",
]
