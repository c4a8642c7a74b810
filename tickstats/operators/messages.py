"""Message codecs: quotes to ticks, and JSON payloads to and from typed rows.

Decoders never fail on bad input.  Unparseable text, missing keys and
unreadable values become nulls, so one malformed record cannot stop a
long-running stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats import schemas
from tickstats.functions.encoding import iso_micros, json_bytes
from tickstats.functions.text import is_json_object, json_object, json_text, once, only_object, parse_instant, parse_price

_ENTRY_FIELDS = ("window", "avg_price", "std_price")


# ---------------------------------------------------------------- quotes


def admit_quotes(quotes: DataFrame, body: str = "body") -> DataFrame:
    """Keep responses whose body is a JSON object with a ``symbol`` and a ``price`` key.

    Presence decides: a null price or an odd symbol passes; the HTTP status is
    not consulted.  Empty, HTML, truncated and error bodies are dropped.
    """
    text = json_text(body)
    keys = F.json_object_keys(text)
    admitted = (
        is_json_object(text)
        & F.array_contains(keys, "symbol")
        & F.array_contains(keys, "price")
    )
    return quotes.where(F.coalesce(admitted, F.lit(False)))


def stamp_quotes(
    admitted: DataFrame, clock: str = "received_at", body: str = "body", keep: tuple[str, ...] = ("response_id",)
) -> DataFrame:
    """Typed wire ticks from admitted quotes, stamped with their arrival time.

    ``symbol`` and ``price`` keep the text of their JSON values (a number
    becomes its text, a null stays null).  Any ``timestamp`` the body carries
    is replaced by the arrival time in ``clock``.
    """
    quote = F.from_json(F.col(body), "symbol string, price string")
    return admitted.select(
        *keep,
        quote["symbol"].alias("symbol"),
        quote["price"].alias("price"),
        F.col(clock).cast("timestamp").alias("timestamp"),
    )


def encode_ticks(ticks: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """Ticks as topic payloads: ``{"symbol", "price", "timestamp"}`` UTF-8 JSON.

    The price travels as a JSON string and the time as microsecond UTC
    ISO-8601 text; null fields are left out.
    """
    payload = F.struct(
        F.col("symbol").cast("string").alias("symbol"),
        F.col("price").cast("string").alias("price"),
        F.col("timestamp").alias("timestamp"),
    )
    return ticks.select(*keep, json_bytes(payload, numeric=()).alias("value"))


def restamp_quotes(
    admitted: DataFrame, clock: str = "received_at", body: str = "body", keep: tuple[str, ...] = ("response_id",)
) -> DataFrame:
    """Admitted quote bodies re-emitted as tick payloads, every key preserved.

    Each top-level member keeps its JSON value and type (a string price stays
    a string, a number stays a number, nested lists pass through); a
    ``timestamp`` member is replaced by the arrival time as microsecond UTC
    ISO-8601 text.
    """
    members = F.from_json(F.col(body), "map<string,variant>")
    rest = F.to_json(F.map_filter(members, lambda k, v: k != F.lit("timestamp")))
    opened = F.expr("substring(rest_json, 1, length(rest_json) - 1)")
    separator = F.when(F.col("rest_json") == "{}", F.lit("")).otherwise(F.lit(","))
    stamped = F.concat(
        opened, separator, F.lit('"timestamp":"'), iso_micros(F.col(clock)), F.lit('"}')
    )
    return (
        admitted.select(*keep, clock, rest.alias("rest_json"))
        .select(*keep, F.encode(stamped, "UTF-8").alias("value"))
    )


# ---------------------------------------------------------------- ticks


def decode_ticks(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Wire ticks from message bytes: symbol, price and timestamp still as text.

    Invalid UTF-8 bytes become U+FFFD; a JSON number gives its text; a
    missing key, a JSON null or a payload that is not a JSON object gives
    null.  One row per message, repeats included.
    """
    tick = F.from_json(only_object("_text"), schemas.WIRE_TICK)
    texts = messages.select(*keep, once(_text=json_text("value")))
    return texts.select(*keep, once(_tick=tick)).select(*keep, "_tick.symbol", "_tick.price", "_tick.timestamp")


def cast_ticks(wire: DataFrame) -> DataFrame:
    """Typed ticks: price text to double and time text to a UTC instant.

    Unreadable text becomes null (see :func:`parse_price` and
    :func:`parse_instant`); the symbol is kept exactly as written.
    """
    others = [c for c in wire.columns if c not in ("symbol", "price", "timestamp")]
    return wire.select(*others, once(symbol=F.col("symbol"), price=parse_price("price"), timestamp=parse_instant("timestamp")))


def decode_typed_ticks(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Message bytes straight to typed ticks (decode, then cast)."""
    return cast_ticks(decode_ticks(messages, keep))


def check_ticks(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset", "broker_time", "value")) -> DataFrame:
    """Typed ticks with ``problems``: which of symbol, price and timestamp can't be read.

    A symbol is readable as text, even empty, or as a number; price and time
    by the rules of :func:`cast_ticks`.  Missing and null fields can't be
    read, nor can any field of a payload that is not one JSON object.
    """
    named = F.from_json(only_object("_text"), "symbol variant")["symbol"]
    texts = messages.select("*", once(_text=json_text("value")))
    ticks = decode_typed_ticks(texts.select("*", once(_kind=F.schema_of_variant(named))), (*keep, "_kind"))
    readable = {
        "symbol": F.col("_kind").rlike("^(STRING|BIGINT|DECIMAL|DOUBLE)"),
        "price": F.col("price").isNotNull(),
        "timestamp": F.col("timestamp").isNotNull(),
    }
    problems = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in readable.items()]
    return ticks.withColumn("problems", F.array_compact(F.array(*problems))).drop("_kind")


# ---------------------------------------------------------------- statistics


def _parsed_stats(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    texts = messages.select(*keep, once(_text=json_text("value")))
    return texts.select(*keep, once(_members=json_object("_text"), _stats=F.from_json("_text", schemas.STATS_WIRE)))


def stats_entries(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",), with_position: bool = False) -> DataFrame:
    """Flat statistics entries from messages of either form.

    A message with a ``windows`` member is nested and gives one entry per list
    element (none for an empty or null list); any other JSON object is flat
    and gives one entry; unparseable messages give none.  Values are passed
    as written: unknown labels, NaN and negative deviations are kept.  With
    ``with_position`` the entry's 0-based place in its message is kept as ``position``.
    """
    parsed = _parsed_stats(messages, keep)
    s = F.col("_stats")
    flat = F.array(F.struct(*[s[f].alias(f) for f in _ENTRY_FIELDS]))
    nested = F.map_contains_key(F.col("_members"), "windows")
    entries = F.when(nested, s["windows"]).otherwise(flat)
    columns = (*keep, "timestamp", "symbol")
    known = parsed.where(F.col("_members").isNotNull()).select(
        *keep, once(timestamp=parse_instant(s["timestamp"]), symbol=s["symbol"], _entries=entries)
    )
    if with_position:
        return known.select(*columns, F.posexplode("_entries").alias("position", "_e")).select("*", "_e.*").drop("_e")
    return known.select(*columns, F.inline("_entries"))


def decode_stats(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Statistics messages to flat rows, keeping a trace of unparseable ones.

    Like :func:`stats_entries`, but an unparseable message still gives one row
    in which only the kept columns are set.
    """
    parsed = _parsed_stats(messages, keep)
    s = F.col("_stats")
    ok = F.col("_members").isNotNull()
    flat = F.array(F.struct(*[s[f].alias(f) for f in _ENTRY_FIELDS]))
    blank = F.array(F.struct(*[F.lit(None).cast(schemas.STATS_ENTRY[f].dataType).alias(f) for f in _ENTRY_FIELDS]))
    nested = F.map_contains_key(F.col("_members"), "windows")
    entries = F.when(~ok, blank).when(nested, s["windows"]).otherwise(flat)
    return parsed.select(
        *keep,
        F.when(ok, parse_instant(s["timestamp"])).alias("timestamp"),
        F.when(ok, s["symbol"]).alias("symbol"),
        F.inline(entries),
    )


def explode_stats(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nested statistics messages expanded to one row per list element.

    Flat and unparseable messages give nothing; an empty or null list gives
    nothing.
    """
    parsed = _parsed_stats(messages, keep)
    s = F.col("_stats")
    nested = F.map_contains_key(F.col("_members"), "windows")
    return parsed.where(F.coalesce(nested, F.lit(False))).select(
        *keep,
        parse_instant(s["timestamp"]).alias("timestamp"),
        s["symbol"].alias("symbol"),
        F.inline(s["windows"]),
    )


def encode_stats(flat: DataFrame) -> DataFrame:
    """Flat statistics as JSON payloads, one per symbol, label and window end."""
    payload = F.struct("timestamp", "symbol", "window", "avg_price", "std_price")
    return flat.select("timestamp", "symbol", "window", json_bytes(payload).alias("value"))


def encode_nested_stats(nested: DataFrame) -> DataFrame:
    """Nested statistics as JSON payloads, one per window end and symbol."""
    payload = F.struct("timestamp", "symbol", "windows")
    return nested.select("timestamp", "symbol", json_bytes(payload).alias("value"))


# ---------------------------------------------------------------- z-scores


def decode_zscores(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Z-score messages to nested records with a typed event time.

    ``windows`` is kept as written (unknown or repeated labels, null scores);
    a missing or null list is null.  An unparseable message keeps only the
    ``keep`` columns.
    """
    texts = messages.select(*keep, once(_text=json_text("value")))
    parsed = texts.select(*keep, once(_members=json_object("_text"), _z=F.from_json("_text", schemas.ZSCORE_WIRE)))
    ok = F.col("_members").isNotNull()
    z = F.col("_z")
    return parsed.select(
        *keep,
        F.when(ok, parse_instant(z["timestamp"])).alias("timestamp"),
        F.when(ok, z["symbol"]).alias("symbol"),
        F.when(ok, z["windows"]).alias("windows"),
    )


def explode_zscores(nested: DataFrame, keep: tuple[str, ...] = (), with_position: bool = False) -> DataFrame:
    """Nested z-scores flattened to one row per list element.

    Null and empty lists give no rows.  With ``with_position`` the element's
    0-based index in its list is kept as ``position``.
    """
    if with_position:
        return nested.select(
            *keep, "timestamp", "symbol", F.posexplode("windows").alias("position", "_e")
        ).select(
            *keep,
            F.col("position").cast("int").alias("position"),
            "timestamp",
            "symbol",
            F.col("_e.window").alias("window"),
            F.col("_e.zscore_price").alias("zscore_price"),
        )
    return nested.select(*keep, "timestamp", "symbol", F.inline("windows"))


def encode_zscores(nested: DataFrame) -> DataFrame:
    """Nested z-scores as JSON payloads, one per tick time and symbol.

    A null score is written without its ``zscore_price`` member.
    """
    payload = F.struct("timestamp", "symbol", "windows")
    return nested.select("timestamp", "symbol", json_bytes(payload).alias("value"))
