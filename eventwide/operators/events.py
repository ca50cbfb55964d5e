"""Row and column clean-up of event logs: filters, renames and projections.

All functions take and return DataFrames and are meant to be chained with
``DataFrame.transform``.  None of them shuffles, except where noted.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwide import schema as S
from eventwide.functions.columns import has_instance

log = logging.getLogger(__name__)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces survive ``col``."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    return F.col(quote(name))


def sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def snake_name(name: str) -> str:
    """``processInstanceId`` → ``process_instance_id_``: ``_`` before capitals, lower case, ``_`` appended."""
    return (re.sub(r"([A-Z])", r"_\1", name) + "_").lower()


def normalized_name(name: str, keep: Iterable[str] = ()) -> str:
    """Name an engine field the way the event log does, honouring the fixed aliases.

    Names listed in ``keep`` are left as they are; when the snake-case form
    without its trailing ``_`` is in ``keep``, that form is used, so scoring
    columns meet the variables they were trained on.
    """
    keep = set(keep)
    if name in keep:
        return name
    snake = snake_name(name)
    if snake[:-1] in keep:
        return snake[:-1]
    return S.FIELD_ALIASES.get(snake, snake)


def normalize_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Rename camelCase engine fields to the event log's snake_case names in one projection."""
    keep = tuple(keep)
    return df.toDF(*[normalized_name(n, keep) for n in df.columns])


def stringify_columns(df: DataFrame) -> DataFrame:
    """Cast every column to text (nested values become JSON text)."""
    out = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("struct", "array", "map"):
            out.append(F.to_json(c(f.name)).alias(f.name))
        else:
            out.append(c(f.name).cast("string").alias(f.name))
    return df.select(*out)


def dedupe_columns(df: DataFrame, header: list[str] | None = None) -> DataFrame:
    """Keep only the leftmost of repeated CSV header names and restore the name.

    Spark's CSV reader numbers repeated headers by position (``id_0``,
    ``id_17``).  Given the original ``header``, each repeated name keeps its
    first occurrence; other columns are kept in input order.
    """
    if header is None:
        return df
    counts: dict[str, int] = {}
    for h in header:
        counts[h] = counts.get(h, 0) + 1
    out, seen = [], set()
    for i, (name, original) in enumerate(zip(df.columns, header)):
        if counts[original] > 1:
            if original in seen:
                continue
            seen.add(original)
        out.append(c(name).alias(original))
    return df.select(*out)


def drop_blank_instances(df: DataFrame, key: str = S.INSTANCE) -> DataFrame:
    """Drop rows whose instance id is NULL, empty or exactly ``null``."""
    return df.where(has_instance(c(key)))


def tag_source(df: DataFrame, kind: str) -> DataFrame:
    """Add the event kind as ``source_``."""
    return df.withColumn(S.SOURCE, F.lit(kind))


def filter_definition(df: DataFrame, definition_id: str | None) -> DataFrame:
    """Keep events of one process definition (rows with a NULL definition id go too)."""
    if not definition_id:
        return df
    return df.where(F.col(S.DEFINITION_ID) == F.lit(definition_id))


class EmptyResultError(RuntimeError):
    """Raised when a required filter leaves no rows."""


def filter_rows(df: DataFrame, query: str | None, require_rows: bool = True) -> DataFrame:
    """Apply a Spark SQL predicate; NULL counts as false.

    An empty predicate changes nothing.  With ``require_rows`` an empty
    result raises :class:`EmptyResultError`; the check is a ``LIMIT 1``
    probe, which stops at the first passing row.
    """
    if not query or not query.strip():
        return df
    out = df.where(F.expr(query))
    if require_rows and out.isEmpty():
        raise EmptyResultError(f"no rows satisfy the filter: {query}")
    return out


def remove_columns(df: DataFrame, names: Iterable[str],
                   protected: Iterable[str] = S.PROCESS_REQUIRED) -> DataFrame:
    """Drop the named columns, keeping and warning about required and unknown ones."""
    protected = set(protected)
    present = set(df.columns)
    drop = []
    for n in names:
        if n in protected:
            log.warning("column %s is required and stays although marked unused", n)
        elif n not in present:
            log.warning("column %s is configured but not in the data", n)
        else:
            drop.append(n)
    return df.select(*[c(n) for n in df.columns if n not in drop])


def reduce_columns(df: DataFrame, level: str = "process") -> DataFrame:
    """Narrow to the columns processing needs at ``level`` and drop blank instances.

    The ordering columns ``timestamp_`` and ``sequence_counter_`` are kept
    when present; attributes are re-attached later from the full log.
    """
    wanted = list(S.PROCESS_REQUIRED) + list(S.ORDERING)
    if level == "activity":
        wanted += list(S.ACTIVITY_REQUIRED)
    keep = [n for n in wanted if n in df.columns]
    return drop_blank_instances(df.select(*[c(n) for n in keep]))


def filter_variables(df: DataFrame, excluded: Iterable[str]) -> DataFrame:
    """Drop updates of disabled variables and correlation keys; lifecycle rows (NULL name) stay."""
    excluded = [n for n in excluded if n is not None]
    name = F.col(S.NAME)
    drop = name.startswith(S.CORRELATION_PREFIX)
    if excluded:
        drop = drop | name.isin(*excluded)
    return df.where(name.isNull() | ~drop)


def warn_unused_exclusions(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Log and return excluded names that occur nowhere in the data.

    Runs one semi-join of the (small) exclusion list against the names.
    """
    excluded = sorted({n for n in excluded if n})
    if not excluded:
        return []
    spark = df.sparkSession
    wanted = spark.createDataFrame([(n,) for n in excluded], f"{S.NAME} string")
    found = {r[0] for r in wanted.join(df.select(S.NAME).distinct(), S.NAME, "left_semi").collect()}
    missing = [n for n in excluded if n not in found]
    for n in missing:
        log.warning("excluded variable %s occurs nowhere in the data", n)
    return missing


def usable_renames(mapping: Iterable[tuple[str | None, str | None]]) -> dict[str, str]:
    """Pairs with both sides non-empty; the others are warned about and ignored."""
    out = {}
    for old, new in mapping:
        if not old or not new:
            log.warning("ignoring rename with an empty side: %r -> %r", old, new)
            continue
        out[old] = new
    return out


def rename_variables(df: DataFrame, mapping: Mapping[str, str] | Iterable[tuple]) -> DataFrame:
    """Rename variables in one simultaneous substitution, merging into existing names."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    renames = usable_renames(pairs)
    if not renames:
        return df
    name = F.col(S.NAME)
    expr = None
    for old, new in renames.items():
        expr = (F.when(name == old, F.lit(new)) if expr is None
                else expr.when(name == old, F.lit(new)))
    expr = expr.otherwise(name)
    return df.select(*[expr.alias(S.NAME) if n == S.NAME else c(n) for n in df.columns])


def tidy_text_values(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """A user step: the named variables' text without spaces around it, and with A-Z as a-z."""
    tidy = F.translate(F.trim("text_"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return df.withColumn("text_", F.when(F.col(S.NAME).isin(*names), tidy).otherwise(F.col("text_")))


def drop_variable_columns(df: DataFrame, excluded: Iterable[str]) -> DataFrame:
    """Drop the columns of disabled variables: exactly ``<var>`` and ``<var>_rev``, whatever else begins alike."""
    names = {x for n in excluded if n for x in (n, f"{n}_rev")}
    gone = [n for n in df.columns if n in names]
    return df.drop(*gone) if gone else df


class ColumnCollisionError(ValueError):
    """Raised when two output columns would share a name, ignoring case."""


def check_unique_names(names: Iterable[str]) -> None:
    seen: dict[str, str] = {}
    for n in names:
        k = n.lower()
        if k in seen:
            raise ColumnCollisionError(
                f"columns {seen[k]!r} and {n!r} collide; rename one of the variables")
        seen[k] = n


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with ``_``; raise if two names then collide."""
    names = [n.replace(" ", "_") for n in df.columns]
    check_unique_names(names)
    return df.toDF(*names)


def select_prediction_columns(df: DataFrame, names: Iterable[str] | None) -> DataFrame:
    """Project to the configured prediction columns (all when none are given); a missing one raises."""
    names = list(names or [])
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"prediction columns missing from the rows: {', '.join(missing)}")
    return df.select(*[c(n) for n in names]) if names else df


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn empty strings into NULL in the given text columns (all text columns by default)."""
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    wanted = set(columns) & text if columns is not None else text
    return df.select(*[F.nullif(c(n), F.lit("")).alias(n) if n in wanted else c(n) for n in df.columns])


def apply_transforms(df: DataFrame, steps: Iterable) -> DataFrame:
    """Run table-to-table steps in order; each is a function or a (function, keyword arguments) pair.

    This is how user-defined steps join the built-in ones: leave a step out
    of the list to switch it off.  A step that is not callable raises.
    """
    for step in steps:
        fn, params = (step if isinstance(step, tuple) else (step, {}))
        if not callable(fn):
            raise TypeError(f"not a table step: {fn!r}")
        df = df.transform(fn, **dict(params))
    return df
