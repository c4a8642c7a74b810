"""Tables, message topics and sinks."""

from tickstats.sources.tables import read_catalogue, read_table, read_ticks

__all__ = ["read_catalogue", "read_table", "read_ticks"]
