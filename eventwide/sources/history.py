"""The flat history export: process history beside variable history.

A workflow engine's history lives in two tables, process instances and
variable instances.  The flat export joins them on the instance id, so
every variable row carries its process row; names present on both sides
keep the process side.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide import schema as S
from eventwide.functions.columns import has_instance, try_cast
from eventwide.operators.events import c, dedupe_columns, tag_source
from eventwide.sources.records import parsed_records, text_records


# What the CSV parser reports for an unquoted empty field once "" no longer means NULL.
NULL_MARK = "\u0000"


def join_history(processes: DataFrame, variables: DataFrame) -> DataFrame:
    """Process rows inner-joined to variable rows on the instance id, as the export holds them.

    Shared names appear once with the process value; the variable side's
    ``id_`` and ``state_`` are not kept.  Blank instance ids are dropped on
    both sides before the join, so they never meet.
    """
    p = processes.where(has_instance())
    v = variables.where(has_instance())
    var_only = [n for n in variables.columns if n not in S.HISTORY_SHARED]
    v = v.select(F.col(S.INSTANCE).alias("_v_inst"), *[c(n) for n in var_only])
    joined = p.join(v, p[S.INSTANCE] == v["_v_inst"], "inner")
    return joined.select(*[p[n] for n in processes.columns], *[v[n] for n in var_only])


def read_history_csv(spark: SparkSession, path: str, delimiter: str = ";",
                     types: dict[str, str] | None = None, multi_line: bool = False,
                     timestamp_format: str | None = None) -> DataFrame:
    """Read a flat history export and make it an event log of variable updates.

    The header is required and may repeat names; the leftmost copy of each
    is kept.  Leading and trailing spaces are kept.  Every column is read
    as text (no inference pass over the data); only the known typed columns
    of the export (times, duration, revision and the numeric slots) are
    cast, with failures giving NULL.  Rows with a blank instance id are
    dropped and every row is tagged as a variable update.

    With ``multi_line``, quoted values may hold newlines.  Many tasks read one large file in either case.
    """
    # An unquoted empty field is NULL; a quoted empty one ("") stays empty text.
    options = {"sep": delimiter, "escape": '"', "nullValue": NULL_MARK, "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    raw = spark.read.options(header=True, **options).csv(path)
    if multi_line:
        raw = parsed_records(text_records(spark, path), raw.columns, options)
    header = _header(spark, path, delimiter)
    df = dedupe_columns(raw, header)
    types = S.HISTORY_EXPORT_TYPES if types is None else types
    cols = []
    for n in df.columns:
        t = types.get(n)
        if t == "timestamp" and timestamp_format:
            cols.append(F.try_to_timestamp(c(n), F.lit(timestamp_format)).alias(n))
        elif t:
            cols.append(try_cast(c(n), t).alias(n))
        else:
            cols.append(c(n))
    df = df.select(*cols).where(has_instance())
    return tag_source(df, S.VARIABLE_UPDATE)


def _header(spark: SparkSession, path: str, delimiter: str) -> list[str]:
    """The raw header names of the export (the first line of one of its files)."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return []
    line = first[0][0].lstrip("\ufeff").rstrip("\r")
    if len(delimiter) != 1:
        return [name.strip('"') for name in line.split(delimiter)]
    return next(csv.reader([line], delimiter=delimiter))
