"""Turning wide text tables into model features: JSON fields, hashing and typing."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide import schema as S
from eventwide.functions.columns import non_empty
from eventwide.functions.jsonfields import json_fields
from eventwide.functions.values import SPARK_TYPES, typed_value
from eventwide.operators.events import c

log = logging.getLogger(__name__)


def json_keys_long(df: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Distinct (name, json_key) pairs whose key holds a scalar or JSON null in some value."""
    f = df.select(F.col(name_col).alias(S.NAME), F.explode(json_fields(F.col(value_col))).alias("f"))
    return (f.where(F.col("f.scalar")).select(S.NAME, F.col("f.key").alias("json_key")).distinct())


def discover_json_keys(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, str]]:
    """Top-level scalar keys of JSON objects in wide ``columns``, as sorted (column, key) pairs.

    The columns are unpivoted into one (name, value) stream, parsed once and
    reduced to distinct pairs on the cluster.  Only that list reaches the
    driver; it is as long as the columns it will give.
    """
    columns = [n for n in columns if n in df.columns]
    if not columns:
        return []
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), c(n).cast("string").alias("v")) for n in columns])).alias("e"))
    pairs = json_keys_long(long.select("e.n", "e.v"), "n", "v")
    return sorted((r[0], r[1]) for r in pairs.collect())


def flatten_json(df: DataFrame, keys: Iterable[tuple[str, str]]) -> DataFrame:
    """Add text column ``<var>_<key>`` per (variable, key); the original column stays.

    A value that is not a JSON object, or where the key is absent, nested
    or JSON null, gives NULL.  Each source column is parsed once per row.
    Keys that differ in case alone share a column, since Spark resolves names
    without regard to case.  It holds the value of the first one that is not
    NULL, lower case first, so a column's name and meaning do not depend on
    which other spellings the data holds.
    """
    by_var: dict[str, list[str]] = {}
    for var, key in keys:
        if var in df.columns:
            by_var.setdefault(var, []).append(key)
    if not by_var:
        return df
    parsed = {var: f"_json_{i}" for i, var in enumerate(by_var)}
    staged = df.withColumns({
        parsed[var]: F.map_from_entries(F.transform(json_fields(c(var)), lambda x: F.struct(x["key"], x["text"])))
        for var in by_var})
    taken = {n.lower() for n in df.columns}
    fields = {}
    for var, ks in by_var.items():
        spellings: dict[str, list[str]] = {}
        for k in sorted(set(ks), key=lambda k: (k != k.lower(), k)):
            spellings.setdefault(k.lower(), []).append(k)
        for same in spellings.values():
            values = [F.element_at(F.col(parsed[var]), F.lit(k)) for k in same]
            fields[unique_name(f"{var}_{same[0]}", taken)] = F.coalesce(*values)
    return staged.withColumns(fields).drop(*parsed.values())


def unique_name(name: str, taken: set[str]) -> str:
    """``name``, or ``name_2``, ``name_3``... when it would clash (ignoring case) with a taken name."""
    candidate, i = name, 1
    while candidate.lower() in taken:
        i += 1
        candidate = f"{name}_{i}"
    if candidate != name:
        log.warning("column %s clashes with an existing name and is written as %s", name, candidate)
    taken.add(candidate.lower())
    return candidate


def flatten_json_long(latest: DataFrame, name_col: str = S.NAME, value_col: str = "value",
                      keys: Sequence[str] = (S.INSTANCE,)) -> DataFrame:
    """Long form of :func:`flatten_json`: one row per key and top-level field of a JSON object."""
    f = latest.select(*[c(k) for k in keys], c(name_col).alias(S.NAME),
                      F.explode(json_fields(c(value_col))).alias("f"))
    return f.select(*[c(k) for k in keys], S.NAME,
                    F.concat(F.col(S.NAME), F.lit("_"), F.col("f.key")).alias("column_name"),
                    F.col("f.text").alias("value"))


def hash_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace each named column by the lower-case hex SHA-1 of its text; NULL stays NULL.

    Unsalted: this is pseudonymisation, and guessable values can be recovered.
    """
    names = list(dict.fromkeys(names))
    present = set(df.columns)
    for n in names:
        if n not in present:
            log.warning("column %s is configured for hashing but is not a column", n)
    wanted = [n for n in df.columns if n in set(names)]
    return df.withColumns({n: F.sha1(c(n).cast("string")) for n in wanted}) if wanted else df


def cast_columns(df: DataFrame, types: Mapping[str, tuple[str, str | None]],
                 keep_text: Iterable[str] = ()) -> DataFrame:
    """Cast columns to their configured type in one projection; failures give NULL.

    ``types`` maps a column to (normalized type, optional parse format).
    Columns in ``keep_text`` (hashed ones) stay text; unlisted columns keep
    their type.
    """
    keep_text = set(keep_text)
    typed = {n: typed_value(c(n), types[n][0], types[n][1]).cast(SPARK_TYPES[types[n][0]])
             for n in df.columns if n in types and n not in keep_text}
    return df.withColumns(typed) if typed else df


def audit_casts(df: DataFrame, types: Mapping[str, tuple[str, str | None]]) -> DataFrame:
    """Cast, but keep columns with failures raw beside ``<c>_casted`` and ``<c>_castresult``.

    One aggregate counts the failures of every configured column at once;
    clean columns are simply cast.
    """
    cols = [n for n in df.columns if n in types and types[n][0] != "string"]
    if not cols:
        return df
    fails = df.agg(*[F.count_if(non_empty(c(n).cast("string")) &
                                typed_value(c(n), types[n][0], types[n][1]).isNull()).alias(n)
                     for n in cols]).collect()[0].asDict()
    out = []
    for n in df.columns:
        if n not in cols:
            out.append(c(n))
            continue
        typed = typed_value(c(n), types[n][0], types[n][1]).cast(SPARK_TYPES[types[n][0]])
        if fails[n]:
            failed = non_empty(c(n).cast("string")) & typed.isNull()
            out += [c(n), typed.alias(f"{n}_casted"),
                    F.when(failed, F.lit("CAST_ERROR?")).otherwise(F.lit("")).alias(f"{n}_castresult")]
        else:
            out.append(typed.alias(n))
    return df.select(*out)


def label_column(df: DataFrame, column: str, equals: Sequence[str] = ("1", "true"),
                 output: str | None = None, yes: str = "OK", no: str = "NOT OK") -> DataFrame:
    """A user step: ``yes`` where ``column`` is one of ``equals``, else ``no`` (also for NULL)."""
    output = output or f"{column}2"
    return df.withColumn(output, F.when(c(column).isin(*equals), F.lit(yes)).otherwise(F.lit(no)))
