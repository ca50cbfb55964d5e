"""Variable values: picking the slot a type names, and typing the text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventwide import schema as S
from eventwide.functions.columns import as_long, col, is_long, try_cast


def decoded_value(var_type=S.VAR_TYPE, long_="long_", double_="double_", text_="text_",
                  text2_="text2_") -> Column:
    """The text of the slot that an update's own ``var_type_`` names.

    ``string``/``null`` live in ``text_``; boolean, integer, long and date in
    ``long_``; double in ``double_``; anything else, including a NULL type, in
    ``text2_``.  Every branch is cast to text first, so typed and all-text
    logs decode alike.
    """
    t = col(var_type)
    return (F.when(t.isin(*S.TEXT_SLOT_TYPES), col(text_).cast("string"))
            .when(t.isin(*S.LONG_SLOT_TYPES), col(long_).cast("string"))
            .when(t.isin(*S.DOUBLE_SLOT_TYPES), col(double_).cast("string"))
            .otherwise(col(text2_).cast("string")))


TRUE_WORDS = ("1", "t", "true", "y", "yes")
FALSE_WORDS = ("0", "f", "false", "n", "no")


def to_boolean(value) -> Column:
    """The words of :data:`TRUE_WORDS` and :data:`FALSE_WORDS`, in any case; anything else is NULL."""
    v = F.lower(col(value).cast("string"))
    return F.when(v.isin(*TRUE_WORDS), F.lit(True)).when(v.isin(*FALSE_WORDS), F.lit(False))


def to_long(value) -> Column:
    return as_long(value)


def to_integer(value) -> Column:
    return try_cast(as_long(value), "int")


def to_double(value) -> Column:
    text = col(value).cast("string")
    # Spark also reads the type suffixes of Java literals, as in 12d; here they are no number.
    return F.when(~text.rlike(r"(?i)[0-9.][df]\s*\z"), try_cast(text, "double"))


def is_epoch(text: Column) -> Column:
    """True for an optionally signed integer that fits 64 bits; unlike :func:`is_long`, the sign may be ``+``."""
    return is_long(F.regexp_replace(text, r"^\+(?=[0-9])", ""))


# Largest epoch second a timestamp can hold (microseconds within a signed 64-bit integer).
MAX_EPOCH_SECONDS = 9_223_372_036_854

_FORMAT_TOKEN = re.compile(r"'[^']*'|([A-Za-z])\1*|.", re.S)


def format_prefix_regex(fmt: str) -> str:
    """A regular expression matching text laid out by a date pattern.

    Pattern letters y, M, d, H, h, k, K, m, s and S are digit fields; quoted
    text and other characters are literals.
    """
    out = []
    for m in _FORMAT_TOKEN.finditer(fmt):
        tok = m.group(0)
        if tok.startswith("'"):
            out.append(re.escape(tok[1:-1] or "'"))
        elif tok[0].isalpha():
            n = len(tok)
            letter = tok[0]
            if letter == "y":
                out.append(r"\d{2}" if n == 2 else r"\d{4}")
            elif letter in "MdHhkKms":
                out.append(r"\d{2}" if n == 2 else (r"\d{1,2}" if n == 1 else r"[A-Za-z]+"))
            elif letter == "S":
                out.append(r"\d{%d}" % n)
            elif letter == "a":
                out.append(r"[AaPp][Mm]")
            else:
                out.append(r"\S+")
        else:
            out.append(re.escape(tok))
    return "^(" + "".join(out) + ")"


def _prefix(value: Column, fmt: str) -> Column:
    return F.regexp_extract(value, format_prefix_regex(fmt), 1)


def to_date_value(value, fmt: str | None = None) -> Column:
    """A calendar date from variable text.

    Integer text is epoch milliseconds, read as a UTC date whatever the
    format.  Other text is read by the longest leading part matching
    ``fmt``; without a format, a ``yyyy-MM-dd`` prefix.  Anything else is NULL.
    """
    v = col(value).cast("string")
    millis = try_cast(v, "bigint")
    # Floor division by a day gives the UTC date independent of the session time zone.
    epoch_day = F.floor(millis.cast("decimal(20,0)") / F.lit(86400000)).try_cast("int")
    from_epoch = F.date_from_unix_date(epoch_day)
    if fmt:
        parsed = F.try_to_timestamp(F.nullif(_prefix(v, fmt), F.lit("")), F.lit(fmt))
        from_text = F.to_date(parsed)
    else:
        text = F.regexp_extract(v, r"^(\d{4}-\d{2}-\d{2})", 1)
        from_text = F.to_date(F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit("yyyy-MM-dd")))
    return F.when(is_epoch(v), from_epoch).otherwise(from_text)


def to_timestamp_value(value, fmt: str | None = None) -> Column:
    """A timestamp from variable text.

    Integer text is epoch milliseconds divided by 1000 toward zero (the
    milliseconds are dropped).  Other text is read, in UTC, by the longest
    leading part matching ``fmt``, fields absent from the format at their
    lowest value.  Anything else is NULL.
    """
    v = col(value).cast("string")
    seconds = (try_cast(v, "decimal(20,0)") / F.lit(1000)).try_cast("bigint")
    # Beyond about nine trillion seconds the microseconds of a timestamp would overflow.
    from_epoch = F.when(F.abs(seconds) < F.lit(MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))
    if fmt:
        text = F.nullif(_prefix(v, fmt), F.lit(""))
        wall = F.try_to_timestamp(text, F.lit(fmt))
    else:
        wall = F.try_to_timestamp(v)
    # Parsed wall-clock times mean UTC, whatever the session time zone is.
    utc = F.from_utc_timestamp(wall, F.current_timezone())
    return F.when(is_epoch(v), from_epoch).otherwise(utc)


def typed_value(value, type_name: str, fmt: str | None = None) -> Column:
    """Variable text cast to the Spark type of a normalized type name; failures give NULL."""
    if type_name == "boolean":
        return to_boolean(value)
    if type_name == "integer":
        return to_integer(value)
    if type_name == "long":
        return to_long(value)
    if type_name == "double":
        return to_double(value)
    if type_name == "date":
        return to_date_value(value, fmt)
    if type_name == "timestamp":
        return to_timestamp_value(value, fmt)
    return col(value).cast("string")


SPARK_TYPES = {
    "boolean": "boolean", "integer": "int", "long": "bigint", "double": "double",
    "date": "date", "timestamp": "timestamp", "string": "string",
}
