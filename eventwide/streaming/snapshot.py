"""Incremental upkeep of the per-instance variable snapshot.

Instead of recomputing the snapshot over the whole log, newly arrived (and
late) rows are reduced to per-key partial aggregates and merged into the
stored one.  To make that exact, the stored snapshot keeps each key's order
keys (of its newest update and of its newest non-empty value), and a small
table of instance states.  Merging takes the maximum of both sides, so it
is associative and idempotent: re-merging the same rows changes nothing,
and arrival order does not matter.

A snapshot is stored as a base plus deltas.  An upsert appends the partial
aggregates of the new rows as a delta (work proportional to the new rows;
untouched keys are never rewritten); readers reduce base and deltas by key;
compaction folds them into a new base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide import schema as S
from eventwide.functions.columns import as_long, as_number, has_instance, non_empty
from eventwide.functions.values import decoded_value
from eventwide.operators.variables import variable_updates
from eventwide.session import path_exists


def _order():
    return [as_number(S.TIMESTAMP).alias("ts"), as_number(S.SEQUENCE).alias("seq"),
            as_number(S.REV).alias("rev")]


def partial_snapshot(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mergeable aggregates of some log rows: (values per instance and name, states per instance)."""
    upd = variable_updates(events)
    value = decoded_value()
    values = upd.groupBy(S.INSTANCE, S.NAME).agg(
        F.max(F.when(non_empty(value), F.struct(*_order(), value.alias("v")))).alias("best_value"),
        F.max(F.struct(*_order(), value.alias("v"), as_long(S.REV).alias("r"))).alias("newest"))
    states = (events.where(has_instance()).groupBy(S.INSTANCE)
              .agg(F.max(F.coalesce(F.col(S.STATE) == "COMPLETED", F.lit(False))).alias("completed")))
    return values, states


def merge_partials(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Key-wise maximum of two partial snapshots (full outer joins on the keys)."""
    ov, os_ = old
    nv, ns = new
    keys = [S.INSTANCE, S.NAME]
    v = (ov.alias("o").join(nv.alias("n"), keys, "full_outer")
         .select(*keys,
                 F.greatest(F.col("o.best_value"), F.col("n.best_value")).alias("best_value"),
                 F.greatest(F.col("o.newest"), F.col("n.newest")).alias("newest")))
    s = (os_.alias("o").join(ns.alias("n"), S.INSTANCE, "full_outer")
         .select(S.INSTANCE, F.greatest(F.col("o.completed"), F.col("n.completed")).alias("completed")))
    return v, s


def reduce_partials(values: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Key-wise maximum of any number of stacked partial snapshots (one aggregate each).

    The same merge as :func:`merge_partials`, for a snapshot stored as a
    base plus appended deltas; it reduces map-side, so a hot instance never
    meets in one task.
    """
    v = values.groupBy(S.INSTANCE, S.NAME).agg(F.max("best_value").alias("best_value"),
                                               F.max("newest").alias("newest"))
    s = states.groupBy(S.INSTANCE).agg(F.max("completed").alias("completed"))
    return v, s


def snapshot_view(values: DataFrame, states: DataFrame) -> DataFrame:
    """The snapshot as users read it: instance, name, state, value, revision."""
    st = F.when(F.col("completed"), F.lit("COMPLETED")).otherwise(F.lit("ACTIVE"))
    return (values.join(states, S.INSTANCE, "left")
            .select(S.INSTANCE, S.NAME, st.alias(S.STATE), F.col("best_value.v").alias("value"),
                    F.col("newest.r").alias("rev")))


def write_snapshot(values: DataFrame, states: DataFrame, folder: str) -> None:
    """Store a (base) snapshot, replacing what is at ``folder``."""
    values.write.mode("overwrite").parquet(f"{folder}/values")
    states.write.mode("overwrite").parquet(f"{folder}/states")


def append_delta(new_events: DataFrame, folder: str, delta: str) -> None:
    """Upsert: store the partial snapshot of new or late rows as delta ``delta`` beside the base.

    Only keys the rows touch are written; everything else stays as it was.
    Writing the same delta name again replaces that delta, so a retried
    upsert does not double-count, and merging by maximum makes re-merging
    the same rows harmless anyway.
    """
    values, states = partial_snapshot(new_events)
    values.write.mode("overwrite").parquet(f"{folder}/deltas/{delta}/values")
    states.write.mode("overwrite").parquet(f"{folder}/deltas/{delta}/states")


def read_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The merged snapshot: base and all deltas, reduced by key."""
    values = spark.read.parquet(f"{folder}/values")
    states = spark.read.parquet(f"{folder}/states")
    deltas = f"{folder}/deltas"
    if path_exists(spark, deltas):
        values = values.unionByName(spark.read.option("recursiveFileLookup", True)
                                    .parquet(f"{deltas}/*/values"))
        states = states.unionByName(spark.read.option("recursiveFileLookup", True)
                                    .parquet(f"{deltas}/*/states"))
        return reduce_partials(values, states)
    return values, states


def compact_snapshot(spark: SparkSession, folder: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Fold the base and its deltas into a new base at ``target``."""
    write_snapshot(*read_snapshot(spark, folder), target)
    return read_snapshot(spark, target)


def upsert_snapshot(spark: SparkSession, stored: str, new_events: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Merge new log rows into the snapshot stored at ``stored``; write the result to ``target``.

    The full rewrite; prefer :func:`append_delta` plus occasional
    :func:`compact_snapshot` when increments are small.
    """
    merged = merge_partials(read_snapshot(spark, stored), partial_snapshot(new_events))
    write_snapshot(*merged, target)
    return read_snapshot(spark, target)
