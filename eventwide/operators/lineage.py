"""Call hierarchies of process instances (sub-processes started by a super-process)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide import schema as S
from eventwide.functions.columns import has_instance, non_empty
from eventwide.session import cut_lineage

PARENT = "super_process_instance_id_"


def _jump(state: DataFrame) -> DataFrame:
    """One pointer-doubling step: every node whose target still has a target skips ahead."""
    b = state.select(F.col("id").alias("b_id"), F.col("ptr").alias("b_ptr"),
                     F.col("dist").alias("b_dist"), F.col("pmin").alias("b_pmin"))
    j = state.join(b, state["ptr"] == b["b_id"], "left")
    step = F.col("ptr").isNotNull() & F.col("b_ptr").isNotNull()
    return j.select(
        "id",
        F.when(step, F.col("b_ptr")).otherwise(F.col("ptr")).alias("ptr"),
        F.when(step, F.col("dist") + F.col("b_dist")).otherwise(F.col("dist")).alias("dist"),
        F.when(step, F.least("pmin", "b_pmin")).otherwise(F.col("pmin")).alias("pmin"),
        step.alias("stepped"),
    )


def root_process_instances(history: DataFrame) -> DataFrame:
    """Resolve each instance to the top of its chain of calling super-processes.

    ``root_id`` is the first ancestor with no parent, or a parent id that is
    not itself an instance of the table; ``depth`` counts the links followed.
    An instance with several parents follows the smallest.  Where a cycle is
    met, ``root_id`` is the smallest id on the cycle and ``depth`` is NULL.

    Pointer doubling: each round joins the node table to itself, so a chain
    of length L resolves in about log2(L) rounds.  Each round is cut from its
    lineage by a checkpoint.  Rounds stop when the number of moving nodes no
    longer falls; the nodes still moving then are exactly those bound for a
    cycle, and only that (small) set keeps doubling until it has walked
    around its cycle.
    """
    rows = history.where(has_instance()).select(S.INSTANCE, PARENT)
    ids = rows.select(F.col(S.INSTANCE).alias("id")).distinct()
    parents = (rows.where(non_empty(PARENT)).groupBy(S.INSTANCE)
               .agg(F.min(PARENT).alias("ptr")).withColumnRenamed(S.INSTANCE, "id"))
    nodes = ids.join(parents, "id", "left")
    outside = (parents.select(F.col("ptr").alias("id")).distinct()
               .join(ids, "id", "left_anti").withColumn("ptr", F.lit(None).cast("string")))
    state = nodes.unionByName(outside).select(
        "id", "ptr",
        F.when(F.col("ptr").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.col("id").alias("pmin"))
    state = cut_lineage(state)

    rounds, moving_before = 0, None
    while True:
        state = cut_lineage(_jump(state))
        rounds += 1
        moving = state.where("stepped").count()
        if moving == 0 or (moving_before is not None and moving >= moving_before):
            break
        moving_before = moving
        state = state.drop("stepped")

    resolved = state.where(~F.col("stepped")).select(
        "id", F.coalesce("ptr", "id").alias("root_id"), F.col("dist").cast("int").alias("depth"))
    out = resolved
    if moving:
        cyc = state.where("stepped").drop("stepped")
        # After 2**rounds >= |cycle set| steps every node sits on its cycle and
        # its path minimum covers that whole cycle.
        while 2 ** rounds < max(moving, 2):
            cyc = cut_lineage(_jump(cyc).drop("stepped"))
            rounds += 1
        on_cycle = cyc.select(F.col("id").alias("c_id"), F.col("pmin").alias("root_id"))
        bound = (cyc.join(on_cycle, cyc["ptr"] == on_cycle["c_id"], "left")
                 .select("id", "root_id", F.lit(None).cast("int").alias("depth")))
        out = out.unionByName(bound)
    return (out.join(ids, "id", "left_semi")
            .select(F.col("id").alias(S.INSTANCE), "root_id", "depth"))

