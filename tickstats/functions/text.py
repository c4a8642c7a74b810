"""Decoding of wire text: bytes to UTF-8, price text to double, time text to instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, or the IEEE
# special values (NaN, Inf, Infinity, any case, optional sign).
_PRICE_TEXT = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$"

# ISO-8601 date-time: T or one space between date and time, up to six fraction
# digits, and an optional Z or +hh:mm / -hh:mm offset.
_INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

# White space that JSON allows between its parts.
_JSON_SPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Binary payload as a string; every invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def json_text(value: Column | str) -> Column:
    """A binary or text payload as a string without the white space that may stand around JSON."""
    return F.btrim(utf8_text(value), F.lit(_JSON_SPACE))


def parse_price(text: Column | str) -> Column:
    """Price text to double.

    Surrounding blanks are ignored; NaN and Infinity (either sign) are
    accepted; anything else (empty, words, thousands separators, type
    suffixes such as ``1d``) becomes null instead of failing the job.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(_PRICE_TEXT), t.try_cast("double"))


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 time text to a UTC instant.

    A text without an offset is read as UTC whatever the session time zone is;
    impossible dates, bare numbers and other text give null.
    """
    t = _col(text)
    # In text of that form, the sixth character from the end is a sign only where an offset starts.
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(_INSTANT_TEXT), zoned.try_cast("timestamp"))


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` is exactly one standard JSON object, else false or null.

    ``text`` comes from :func:`json_text`, which trims it.  A lenient parse
    reads the first object and ignores what follows it.  Text with a single pair
    of braces around it has nothing to follow.  Any other is parsed again as the
    one element of a list and the one member of an object, where a second value
    shows.  Likewise only text with a single quote is parsed again to see whether
    it quotes a value.
    """
    t = _col(text)
    one_value = (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1) & (
        F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}"))) == F.array(F.lit("v"))
    )
    framed = t.startswith("{") & t.endswith("}")
    double_quoted = F.from_json(t, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    return (
        framed
        & F.json_object_keys(t).isNotNull()
        & (t.rlike(r"^\{[^{}]*\}$") | one_value)
        & (~t.contains("'") | double_quoted)
    )


# A number that standard JSON lacks, where a value may stand.
_BARE_SPECIAL = r"([:\[,]\s*)(?:NaN|[+-]?Infinity|[+-]?INF)(?=\s*[,}\]])"


def only_object(text: Column | str) -> Column:
    """``text`` where it is one JSON object, in which numbers may be a bare NaN or Infinity; otherwise null."""
    t = _col(text)
    replaced = F.regexp_replace(t, _BARE_SPECIAL, "$10")
    return F.when(is_json_object(t), t).when((replaced != t) & is_json_object(replaced), t)


def json_object(text: Column | str) -> Column:
    """The top-level members of a JSON object as a string map, or null.

    Null when the text is not one JSON object (empty, HTML, truncated, an
    array or a scalar).  Used to test which keys are present, because a
    typed parse cannot tell a missing key from a null value.
    """
    return F.from_json(only_object(text), "map<string,string>")


def once(**columns: Column) -> Column:
    """The columns named, to be selected as they are, each computed once for a row.

    Spark copies a column's expression to every filter and column that uses
    it.  That is dear where the expression parses JSON.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
