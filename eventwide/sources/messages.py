"""Decoding raw broker messages (one JSON object per message) into event rows.

Each topic has a fixed field list; values are parsed once against the union
of the subscribed topics' fields, all read as text, and each column is kept
only for the topics that define it.  Streams need that fixed schema, and
batches use the same one so both paths agree.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventwide import schema as S
from eventwide.functions.columns import blank_instance, is_long, try_cast
from eventwide.functions.jsonfields import END_MARK, STRICT, in_array, quote_decimals
from eventwide.operators.events import normalized_name

RAW = "_raw"
AS_WRITTEN = "_as_written"
#: The event kind of unusable messages in a stored log, and what is kept of them.
UNUSABLE = "unusable"
ABOUT_UNUSABLE = ("unusable_topic", "unusable_offset", "unusable_reason")


def message_schema(topics: Iterable[str] = S.TOPICS) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in S.all_topic_fields(tuple(topics))])


def decode_messages(messages: DataFrame, topics: Iterable[str] = S.TOPICS,
                    topic_col: str = "topic", value_col: str = "value", own_fields: bool = True) -> DataFrame:
    """Messages as rows of text fields (original camelCase names) plus ``_valid``.

    Strings and numbers are kept as written.  With ``own_fields``, a field
    outside the message's own topic is NULL even if the message carries it.
    ``_valid`` is true when the whole text is one JSON object.
    """
    topics = tuple(topics)
    value, fields = F.col(value_col), message_schema(topics)
    # Only messages with decimal numbers are parsed a second time, to keep those as written.
    parsed = messages.withColumns({
        RAW: F.from_json(in_array(value, json.dumps({"id": END_MARK})), T.ArrayType(fields), STRICT),
        AS_WRITTEN: F.from_json(F.nullif(quote_decimals(value), value), fields, STRICT)})
    out = [F.col(n) for n in messages.columns]
    for field in S.all_topic_fields(topics):
        text, written = F.get(F.col(RAW), F.lit(0))[field], F.col(AS_WRITTEN)[field]
        # Objects and arrays come from the unquoted parse.
        text = F.when(written.isNull() | text.rlike(r"^[\[{]"), text).otherwise(written)
        owners = [t for t in topics if field in S.TOPIC_FIELDS[t]]
        out.append((F.when(F.col(topic_col).isin(*owners), text) if own_fields else text).alias(field))
    valid = (F.size(RAW) == 2) & (F.get(F.col(RAW), F.lit(1))["id"] == END_MARK) & value.rlike(r"^\s*\{")
    out.append(F.coalesce(valid, F.lit(False)).alias("_valid"))
    return parsed.select(*out)


def decode_topic_messages(messages: DataFrame) -> DataFrame:
    """Valid messages as typed rows with the engine's field names, tagged with topic and offset.

    Integers may arrive as numbers or numeric strings; anything else there is NULL.
    Each field is as in the message, whatever its topic.
    """
    d = decode_messages(messages, own_fields=False).where("_valid")

    def integer(name: str, t: str) -> Column:
        return F.when(is_long(F.col(name)), try_cast(F.col(name), t)).alias(name)

    return d.select(
        "topic", "msg_offset", "processInstanceId", "variableName", "serializerName",
        integer("revision", "int"), integer("sequenceCounter", "bigint"),
        integer("timestamp", "bigint"), integer("startTime", "bigint"), integer("endTime", "bigint"),
        "state", "activityInstanceId", "eventType")


def _reason() -> Column:
    """Why a decoded message is of no use: ``invalid_json`` for text that is not a JSON object; ``blank_instance``
    when ``processInstanceId`` is missing, JSON null, empty or ``null``; else NULL."""
    return (F.when(~F.col("_valid"), F.lit("invalid_json"))
            .when(blank_instance("processInstanceId"), F.lit("blank_instance")))


def undecodable_messages(messages: DataFrame, topics: Iterable[str] = S.TOPICS) -> DataFrame:
    """Quarantine report: messages the ingest leaves out, with the reason."""
    d = decode_messages(messages, topics).select("topic", "msg_offset", _reason().alias("reason"))
    return d.where(F.col("reason").isNotNull())


def sorted_messages(messages: DataFrame, topics: Iterable[str] = S.TOPICS) -> DataFrame:
    """Event-log rows and unusable messages as one table, so that a single write stores both.

    Unusable ones are of the kind :data:`UNUSABLE`, with their topic, offset and reason in columns of
    their own (:data:`ABOUT_UNUSABLE`) and nothing else.  :func:`log_rows` and :func:`unusable_rows` tell them apart.
    """
    topics = tuple(topics)
    bad = F.col("_reason").isNotNull()
    d = decode_messages(messages, topics).withColumn("_reason", _reason()).where(F.col("topic").isin(*topics) | bad)
    about = [F.when(bad, F.col(n)).alias(out) for n, out in zip(("topic", "msg_offset", "_reason"), ABOUT_UNUSABLE, strict=True)]
    return d.select(*[F.when(~bad, F.col(f)).alias(n) for n, f in _log_fields(topics).items()], *about,
                    F.when(bad, F.lit(UNUSABLE)).otherwise(F.col("topic")).alias(S.SOURCE))


def log_rows(stored: DataFrame) -> DataFrame:
    """The event-log rows of a stored log, without its unusable messages."""
    usable = stored.where(F.col(S.SOURCE).isNull() | (F.col(S.SOURCE) != UNUSABLE)) if ABOUT_UNUSABLE[0] in stored.columns else stored
    return usable.drop(*ABOUT_UNUSABLE)


def unusable_rows(stored: DataFrame) -> DataFrame:
    """The quarantine of a stored log: topic, offset and reason of each unusable message."""
    return stored.where(F.col(S.SOURCE) == UNUSABLE).select(*[F.col(n).alias(out) for n, out in zip(ABOUT_UNUSABLE, ("topic", "msg_offset", "reason"), strict=True)])


def _log_fields(topics: Iterable[str]) -> dict[str, str]:
    """The message field of each normalized event-log column, in order."""
    names: dict[str, str] = {}
    for f in S.all_topic_fields(tuple(topics)):
        names.setdefault(normalized_name(f), f)
    return names


def event_log_columns(topics: Iterable[str] = S.TOPICS) -> list[str]:
    """Normalized event-log column names for the given topics, in order, ending with ``source_``."""
    return [*_log_fields(topics), S.SOURCE]


def messages_to_event_log(messages: DataFrame, topics: Iterable[str] = S.TOPICS) -> DataFrame:
    """Normalized all-text event log rows from decodable messages.

    Field names become snake_case with the fixed aliases, ``source_`` is the
    topic, and rows without a usable instance id are dropped.  Redelivered
    copies stay separate rows; deduplication is the reader's choice.
    """
    return log_rows(sorted_messages(messages, topics))
