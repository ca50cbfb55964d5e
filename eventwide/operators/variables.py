"""Variable discovery, latest values and pivoting.

Variable updates arrive as entity-attribute-value rows.  "Latest" is decided
by a total order (timestamp, sequence counter and revision compared as
numbers, then the value text), so results never depend on row order or
partitioning.  Every aggregate here is an ordinary partial/final aggregate:
a hot instance is pre-aggregated map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide import schema as S
from eventwide.functions.columns import as_long, as_number, has_instance, non_empty
from eventwide.functions.values import decoded_value
from eventwide.operators.events import c

VALUE = "value"


def variable_updates(events: DataFrame) -> DataFrame:
    """Variable-update rows that belong to an instance and carry a name."""
    cond = has_instance() & F.col(S.NAME).isNotNull()
    if S.SOURCE in events.columns:
        cond = cond & (F.col(S.SOURCE) == S.VARIABLE_UPDATE)
    return events.where(cond)


def decode_values(events: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Each variable update with its value taken from the slot its type names.

    Repeated rows stay repeated.  ``keep`` selects the columns carried along
    (all when omitted).
    """
    upd = events.where(F.col(S.SOURCE) == S.VARIABLE_UPDATE) if S.SOURCE in events.columns else events
    cols = [c(n) for n in (keep if keep is not None else upd.columns)]
    return upd.select(*cols, decoded_value().alias(VALUE))


def variable_names(events: DataFrame) -> DataFrame:
    """Distinct variable names (case-sensitive, kept exactly)."""
    return variable_updates(events).select(S.NAME).distinct()


def _named(events: DataFrame) -> DataFrame:
    return variable_updates(events).where(F.col(S.NAME) != "null")


def variable_type_census(events: DataFrame) -> DataFrame:
    """Per (name, stored type) the highest numeric revision; a NULL type is its own group."""
    return (_named(events)
            .groupBy(S.NAME, S.VAR_TYPE)
            .agg(F.max(as_number(S.REV)).try_cast("bigint").alias("max_rev")))


def _resolved_type(types) -> F.Column:
    """One type from a set of stored types: none → string, one → itself,
    only integer/long/double → the widest, any other mix → string."""
    numeric = F.array(*[F.lit(t) for t in S.WIDENING_ORDER])
    widest = (F.when(F.array_contains(types, "double"), F.lit("double"))
              .when(F.array_contains(types, "long"), F.lit("long"))
              .otherwise(F.lit("integer")))
    return (F.when(F.size(types) == 0, F.lit("string"))
            .when(F.size(types) == 1, types[0])
            .when(F.size(F.array_except(types, numeric)) == 0, widest)
            .otherwise(F.lit("string")))


def _stored_types(events: DataFrame) -> DataFrame:
    t = F.col(S.VAR_TYPE)
    usable = F.when(t.isNotNull() & ~t.isin("", "null"), t)
    return (_named(events)
            .groupBy(S.NAME)
            .agg(F.array_sort(F.collect_set(usable)).alias("types"),
                 F.count(F.lit(1)).alias("n_updates")))


def resolve_variable_types(events: DataFrame) -> DataFrame:
    """One type per variable from the types it was stored with."""
    return _stored_types(events).select(S.NAME, _resolved_type(F.col("types")).alias("variable_type"))


def variable_type_conflicts(events: DataFrame) -> DataFrame:
    """Variables stored with two or more types, the types and the resolved type."""
    return (_stored_types(events)
            .where(F.size("types") >= 2)
            .select(S.NAME, "types", _resolved_type(F.col("types")).alias("resolved"), "n_updates"))


def _latest(events: DataFrame, keys: Sequence[str], with_meta: bool) -> DataFrame:
    upd = variable_updates(events)
    value = decoded_value()
    order = [as_number(S.TIMESTAMP).alias("ts") if S.TIMESTAMP in upd.columns else F.lit(None).cast("double").alias("ts"),
             as_number(S.SEQUENCE).alias("seq") if S.SEQUENCE in upd.columns else F.lit(None).cast("double").alias("seq"),
             as_number(S.REV).alias("rev")]
    aggs = [F.max(F.when(non_empty(value), F.struct(*order, value.alias("v"))))["v"].alias(VALUE)]
    if with_meta:
        newest = F.max(F.struct(*order, value.alias("v"), as_long(S.REV).alias("r"),
                                F.col(S.VAR_TYPE).alias("t")))
        aggs += [newest["r"].alias("rev"), newest["t"].alias(S.VAR_TYPE)]
    return upd.groupBy(*keys, S.NAME).agg(*aggs)


def latest_process_variables(events: DataFrame) -> DataFrame:
    """Per (instance, variable): newest non-empty value, and the newest update's revision and type.

    A later NULL or empty value never erases an earlier one.
    """
    return _latest(events, [S.INSTANCE], with_meta=True)


def latest_activity_variables(events: DataFrame) -> DataFrame:
    """Per (instance, activity instance, variable): the newest non-empty value.

    A NULL activity instance id forms its own group within its instance.
    """
    return _latest(events, [S.INSTANCE, S.ACTIVITY], with_meta=False)


def latest_unattached_variables(events: DataFrame) -> DataFrame:
    """Per (instance, time, variable): the newest non-empty value that belongs to no activity instance.

    The time of the updates is the start time of the result.
    """
    at = as_number(S.TIMESTAMP).try_cast("bigint") if S.TIMESTAMP in events.columns else F.lit(None).cast("bigint")
    upd = events.where(F.col(S.ACTIVITY).isNull()).withColumn(S.START, at)
    return _latest(upd, [S.INSTANCE, S.START], with_meta=False).where(F.col(VALUE).isNotNull())


def compact_event_log(events: DataFrame) -> DataFrame:
    """Lifecycle rows plus one latest row per (instance, variable).

    This is what per-instance aggregation actually needs: the log shrinks
    to one row per instance event and variable before the wide step.
    """
    life = (events.where(has_instance() & (F.col(S.SOURCE) == S.PROCESS_INSTANCE))
            .select(S.INSTANCE, S.SOURCE, S.STATE,
                    F.lit(None).cast("string").alias(S.NAME),
                    F.lit(None).cast("string").alias(VALUE),
                    F.lit(None).cast("bigint").alias("rev")))
    latest = (latest_process_variables(events)
              .select(S.INSTANCE, F.lit(S.VARIABLE_UPDATE).alias(S.SOURCE),
                      F.lit(None).cast("string").alias(S.STATE), S.NAME, VALUE, "rev"))
    return life.unionByName(latest)


def pivot_variables(latest: DataFrame, keys: Sequence[str], names: Iterable[str],
                    revisions: bool = True) -> DataFrame:
    """One row per key with a column per listed variable (and ``<var>_rev``, 0 when absent).

    Built as one map per key from the already-reduced latest rows, then one
    projection of map lookups, so a thousand variables cost one aggregate,
    not a thousand.  Keys with updates of unlisted variables still get a row.
    """
    names = list(names)
    entry = F.struct(F.col(VALUE).alias("v"), F.col("rev").alias("r")) if revisions else F.struct(F.col(VALUE).alias("v"))
    listed = F.col(S.NAME).isin(*names) if names else F.lit(False)
    grouped = latest.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(listed, F.struct(F.col(S.NAME), entry)))).alias("_vars"))
    out = [F.col(k) for k in keys]
    for n in names:
        item = F.element_at(F.col("_vars"), F.lit(n))
        out.append(item["v"].alias(n))
        if revisions:
            out.append(F.coalesce(item["r"], F.lit(0)).cast("bigint").alias(f"{n}_rev"))
    return grouped.select(*out)


def approx_distinct_values(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per variable, an estimate of its distinct non-NULL values and the exact update count.

    HyperLogLog++ sketches merge map-side, so a variable with billions of
    updates never meets in one place.
    """
    upd = variable_updates(events)
    return (upd.select(S.NAME, decoded_value().alias(VALUE))
            .groupBy(S.NAME)
            .agg(F.approx_count_distinct(VALUE, rsd).alias("n_distinct"),
                 F.count(F.lit(1)).alias("n_updates")))
