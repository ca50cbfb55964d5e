"""Column expressions shared by the operators.

Everything here returns a native Spark ``Column``, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventwide import schema as S


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c, to: str) -> Column:
    """Cast that yields NULL instead of failing."""
    return col(c).try_cast(to)


def blank_instance(c=S.INSTANCE) -> Column:
    """True where an instance id is NULL, empty or the word ``null``."""
    c = col(c)
    return c.isNull() | c.isin("", "null")


def has_instance(c=S.INSTANCE) -> Column:
    """True where a row belongs to some process instance."""
    c = col(c)
    return c.isNotNull() & ~c.isin("", "null")


def non_empty(c) -> Column:
    """True for a value that is neither NULL nor the empty string (spaces count)."""
    c = col(c)
    return c.isNotNull() & (c != "")


def as_number(c) -> Column:
    """Text compared as a number: NULL for non-numeric text, NaN and infinities.

    Epoch milliseconds, sequence counters and revisions are stored as text,
    where ``"9" > "10"``; ordering must use this instead.
    """
    d = try_cast(col(c).cast("string"), "double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def as_long(c) -> Column:
    """Integer text as a long; decimal text truncated toward zero; else NULL."""
    # A decimal cast rounds, so what is beyond its nine places goes before.
    text = F.regexp_replace(col(c).cast("string"), r"(\.[0-9]{9})[0-9]+\s*\z", "$1")
    return try_cast(try_cast(text, "decimal(38,9)"), "bigint")


def is_long(c) -> Column:
    """True for an optional ``-`` followed by digits that fits a signed 64-bit integer.

    False, never NULL, for anything else (spaces, decimals, empty text, NULL).
    """
    t = col(c).cast("string")
    return F.coalesce(t.rlike(r"^-?[0-9]+\z") & try_cast(t, "bigint").isNotNull(), F.lit(False))


def epoch_seconds(c) -> Column:
    """Millisecond text divided by 1000 toward zero; NULL unless :func:`is_long`."""
    t = col(c).cast("string")
    # Exact decimal division, then a cast that truncates toward zero.
    seconds = (try_cast(t, "decimal(20,0)") / F.lit(1000)).cast("bigint")
    return F.when(is_long(t), seconds)


def process_state(c=S.STATE) -> Column:
    """Aggregate: ``COMPLETED`` if any input is exactly that, else ``ACTIVE``."""
    completed = F.max(F.when(col(c) == "COMPLETED", F.lit(1)).otherwise(F.lit(0)))
    return F.when(completed == 1, F.lit("COMPLETED")).otherwise(F.lit("ACTIVE"))


def nulls_last(c) -> list[Column]:
    """Sort key fields that put NULLs after every value when ascending."""
    c = col(c)
    return [c.isNull(), c]


def first_non_empty(value, *order) -> Column:
    """Aggregate: the first non-NULL, non-empty value in ``order`` (ties broken by the value).

    ``order`` lists columns ascending with NULLs last.  Built on ``min`` of a
    struct, so it is an ordinary partial/final aggregate that combines map-side.
    """
    value = col(value)
    fields = []
    for i, o in enumerate(order):
        k = nulls_last(o)
        fields += [k[0].alias(f"n{i}"), k[1].alias(f"k{i}")]
    key = F.struct(*fields, value.alias("v"))
    return F.min(F.when(non_empty(value), key))["v"]


def register_sql_functions(spark) -> None:
    """Make ``is_long`` and ``epoch_seconds`` callable inside SQL predicates (temporary functions)."""
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION is_long(x STRING) RETURNS BOOLEAN
                 RETURN coalesce(x RLIKE '^-?[0-9]+\\\\z' AND try_cast(x AS BIGINT) IS NOT NULL, false)""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION epoch_seconds(x STRING) RETURNS BIGINT
                 RETURN CASE WHEN is_long(x) THEN CAST(try_cast(x AS DECIMAL(20, 0)) / 1000 AS BIGINT) END""")
