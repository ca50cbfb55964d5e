"""Jobs over a folder of tables, one function per job.

Each function takes a session and the folder holding the Parquet tables
(``event_log``, ``proc_hist``, ``var_hist``, ``messages``, ``scoring_rows``
and the settings tables ``var_settings``, ``name_map``, ``column_settings``)
and returns a DataFrame.  Jobs that write put their output under a fresh
folder below the session's checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide import schema as S
from eventwide.functions.columns import epoch_seconds, is_long, non_empty
from eventwide.functions.values import decoded_value, to_date_value, to_timestamp_value, typed_value
from eventwide.operators import events as E
from eventwide.operators import features as X
from eventwide.operators import instances as I
from eventwide.operators import variables as V
from eventwide.operators.history import cut_at_activity, fill_activity_history
from eventwide.operators.lineage import root_process_instances as resolve_roots
from eventwide.plans import jobs as J
from eventwide.plans.model import train_and_score
from eventwide.plans.spec import Spec, VariableSetting
from eventwide.session import work_folder
from eventwide.sources import messages as M
from eventwide.sources import sinks as K
from eventwide.sources.history import join_history
from eventwide.streaming import archive as A
from eventwide.streaming import ingest as G
from eventwide.streaming import state as T

# Parameters of the standard runs over the workflow tables.
RECONCILIATION_KEY = "nightly_reconciliation"
CLAIM_FILTER = "proc_def_key_ = 'claim_intake' OR source_ = 'processInstance'"
APPROVAL_MARKER = "approve%"
PIVOTED = ("claim_amount", "approved", "amount", "item_count", "batch_total")
FILLED = ("claim_amount", "approved", "risk_score")
PREVIEW_ROWS = 100
#: Fields of the JSON variables that become columns of the process table.
PROFILE_KEYS = ("name", "age", "score", "vip", "comment")


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stream_path(tables: str, name: str) -> str:
    """A table's path for streams, which open a single file only by a pattern; this one matches nothing else, file or folder."""
    return f"{tables}/{{{name}}}.parquet"


def event_log(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "event_log")


def settings(spark: SparkSession, tables: str, **kw) -> Spec:
    return Spec.from_tables(table(spark, tables, "var_settings"), table(spark, tables, "name_map"),
                            table(spark, tables, "column_settings"), **kw)


def definition_id(events: DataFrame, key: str, version: int) -> str | None:
    """The definition id of version ``version`` of process ``key`` (``key:version:uuid``)."""
    prefix = f"{key}:{version}:"
    rows = (events.where(F.col(S.DEFINITION_ID).startswith(prefix)).select(S.DEFINITION_ID)
            .distinct().limit(2).collect())
    if len(rows) > 1:
        raise ValueError(f"several definitions start with {prefix}")
    return rows[0][0] if rows else None


# Row and column steps ---------------------------------------------------------------

def drop_blank_instances(spark, tables):
    return E.drop_blank_instances(event_log(spark, tables))


def _of_definition(ev: DataFrame, key: str, version: int) -> DataFrame:
    """Events of one definition version; no rows when the data has no such version."""
    found = definition_id(ev, key, version)
    return E.filter_definition(ev, found) if found else ev.where(F.lit(False))


def filter_definition(spark, tables):
    return _of_definition(event_log(spark, tables), RECONCILIATION_KEY, 1)


def filter_rows_required(spark, tables):
    return E.filter_rows(event_log(spark, tables), CLAIM_FILTER, require_rows=True)


def remove_configured_columns(spark, tables):
    return E.remove_columns(event_log(spark, tables), settings(spark, tables).removed_columns)


def reduce_process_columns(spark, tables):
    return E.reduce_columns(event_log(spark, tables), "process")


def reduce_activity_columns(spark, tables):
    return E.reduce_columns(event_log(spark, tables), "activity")


def filter_configured_variables(spark, tables):
    ev = event_log(spark, tables)
    excluded = settings(spark, tables).excluded_variables
    E.warn_unused_exclusions(ev, excluded)
    return E.filter_variables(ev, excluded)


def rename_variables(spark, tables):
    return E.rename_variables(event_log(spark, tables), settings(spark, tables).renames)


def sanitize_column_names(spark, tables):
    return E.sanitize_columns(table(spark, tables, "scoring_rows"))


def hash_columns(spark, tables):
    ev = event_log(spark, tables)
    names = settings(spark, tables).hashed_columns
    return X.hash_columns(ev, names).select("id_", *[E.c(n) for n in names if n in ev.columns])


# Variables ----------------------------------------------------------------------------

def decode_update_values(spark, tables):
    return V.decode_values(event_log(spark, tables), keep=["id_", S.INSTANCE, S.NAME, S.VAR_TYPE])


def variable_names(spark, tables):
    return V.variable_names(event_log(spark, tables))


def variable_type_census(spark, tables):
    return V.variable_type_census(event_log(spark, tables))


def resolve_variable_types(spark, tables):
    return V.resolve_variable_types(event_log(spark, tables))


def variable_type_conflicts(spark, tables):
    return V.variable_type_conflicts(event_log(spark, tables))


def latest_process_variables(spark, tables):
    return V.latest_process_variables(event_log(spark, tables)).select(
        S.INSTANCE, S.NAME, "value", "rev", S.VAR_TYPE)


def latest_activity_variables(spark, tables):
    return V.latest_activity_variables(event_log(spark, tables)).select(
        S.INSTANCE, S.ACTIVITY, S.NAME, "value")


def pivot_process_variables(spark, tables):
    latest = V.latest_process_variables(event_log(spark, tables))
    return V.pivot_variables(latest, [S.INSTANCE], PIVOTED)


def compact_event_log(spark, tables):
    return V.compact_event_log(event_log(spark, tables))


def approx_distinct_values(spark, tables):
    return V.approx_distinct_values(event_log(spark, tables))


def instance_variable_snapshot(spark, tables):
    return I.instance_variable_snapshot(event_log(spark, tables))


def discover_json_keys(spark, tables):
    upd = V.variable_updates(event_log(spark, tables)).select(S.NAME, decoded_value().alias("value"))
    keys = X.json_keys_long(upd, S.NAME, "value")
    return keys.select(S.NAME, "json_key", F.concat(F.col(S.NAME), F.lit("_"), F.col("json_key")).alias("column_name"))


def flatten_json_variables(spark, tables):
    latest = V.latest_process_variables(event_log(spark, tables))
    excluded = settings(spark, tables).excluded_variables
    if excluded:
        latest = latest.where(~F.col(S.NAME).isin(*excluded))
    return X.flatten_json_long(latest)


def _configured_latest(spark, tables, types=None):
    spec = settings(spark, tables)
    latest = V.latest_process_variables(event_log(spark, tables))
    configured = {v.name: (spec.variable_type(v.name), v) for v in spec.variables}
    if types is not None:
        configured = {n: t for n, t in configured.items() if t[0][0] in types}
    return latest.where(F.col(S.NAME).isin(*configured) if configured else F.lit(False)), configured


def _by_name(configured, make):
    """One expression choosing, by variable name, that variable's own typed expression."""
    expr = None
    for name, ((t, fmt), _) in configured.items():
        e = make(t, fmt)
        if e is None:
            continue
        cond = F.col(S.NAME) == F.lit(name)
        expr = F.when(cond, e) if expr is None else expr.when(cond, e)
    return expr


def cast_latest_values(spark, tables):
    return _cast_latest(spark, tables).drop("value")


def _cast_latest(spark, tables):
    latest, configured = _configured_latest(spark, tables)
    v = F.col("value")
    type_col = _by_name(configured, lambda t, f: F.lit(t))
    targets = {"as_boolean": ("boolean", "boolean"), "as_long": (("integer", "long"), "bigint"),
               "as_double": ("double", "double"), "as_date": ("date", "date"),
               "as_timestamp": ("timestamp", "timestamp"), "as_text": ("string", "string")}
    cols = [S.INSTANCE, S.NAME, "value", type_col.alias("type")]
    for out, (accepted, spark_type) in targets.items():
        accepted = accepted if isinstance(accepted, tuple) else (accepted,)
        e = _by_name(configured, lambda t, f: typed_value(v, "long" if t == "integer" else t, f)
                     .cast(spark_type) if t in accepted else None)
        cols.append((e if e is not None else F.lit(None)).cast(spark_type).alias(out))
    return latest.select(*cols)


def parse_date_variables(spark, tables):
    latest, configured = _configured_latest(spark, tables, types=("date",))
    e = _by_name(configured, lambda t, f: to_date_value(F.col("value"), f))
    return latest.select(S.INSTANCE, S.NAME, "value",
                         (e if e is not None else F.lit(None)).cast("date").alias("value_date"))


def parse_timestamp_variables(spark, tables):
    latest, configured = _configured_latest(spark, tables, types=("timestamp",))
    e = _by_name(configured, lambda t, f: to_timestamp_value(F.col("value"), f))
    return latest.select(S.INSTANCE, S.NAME, "value",
                         (e if e is not None else F.lit(None)).cast("timestamp").alias("value_ts"))


def audit_casts(spark, tables):
    cast = _cast_latest(spark, tables)
    typed = F.coalesce(*[F.col(n).cast("string") for n in
                         ("as_boolean", "as_long", "as_double", "as_date", "as_timestamp", "as_text")])
    filled = non_empty("value")
    return (cast.groupBy(S.NAME).agg(
        F.first("type").alias("type"),
        F.count_if(filled).alias("n_values"),
        F.count_if(filled & typed.isNull()).alias("n_failed"))
        .withColumn("cast_error", F.col("n_failed") > 0))


def epoch_text_values(spark, tables):
    ts = event_log(spark, tables).where(F.col(S.TIMESTAMP).isNotNull()).select(S.TIMESTAMP).distinct()
    return ts.select(S.TIMESTAMP, is_long(S.TIMESTAMP).alias("is_long"),
                     epoch_seconds(S.TIMESTAMP).alias("epoch_seconds"))


def approval_label(spark, tables):
    latest = V.latest_process_variables(event_log(spark, tables))
    wide = V.pivot_variables(latest, [S.INSTANCE], ["approved"], revisions=False)
    return X.label_column(wide, "approved", equals=("1", "true"), output="approved2")


# Instances ----------------------------------------------------------------------------

def aggregate_process_instances(spark, tables):
    return I.aggregate_process_instances(event_log(spark, tables))


def aggregate_activity_instances(spark, tables):
    return I.aggregate_activity_instances(event_log(spark, tables))


def process_attributes(spark, tables):
    return I.process_attributes(event_log(spark, tables))


def activity_attributes(spark, tables):
    return I.activity_attributes(event_log(spark, tables))


def stateless_process_instances(spark, tables):
    return I.stateless_process_instances(event_log(spark, tables).drop(S.STATE))


def process_instances_with_attributes(spark, tables):
    ev = event_log(spark, tables)
    agg = I.aggregate_process_instances(ev, attributes=())
    amount = V.pivot_variables(V.latest_process_variables(ev), [S.INSTANCE], ["amount"])
    attrs = I.process_attributes(ev, ("business_key_", "proc_def_key_", "proc_def_id_", S.START, S.END))
    wide = agg.join(amount, S.INSTANCE, "left")
    out = I.attach_process_attributes(wide, attrs)
    return out.select(S.INSTANCE, S.STATE, S.DURATION, "business_key_", "proc_def_key_", "proc_def_id_",
                      S.START, S.END, "amount", F.coalesce("amount_rev", F.lit(0)).cast("bigint").alias("amount_rev"))


def cut_history_at_marker(spark, tables):
    return cut_at_activity(event_log(spark, tables), APPROVAL_MARKER)


def fill_activity_history_job(spark, tables):
    ev = event_log(spark, tables)
    acts = I.aggregate_activity_instances(ev).select(S.INSTANCE, S.ACTIVITY, S.START)
    latest = V.latest_activity_variables(ev.where(F.col(S.NAME).isin(*FILLED) & F.col(S.ACTIVITY).isNotNull()))
    wide = V.pivot_variables(latest, [S.INSTANCE, S.ACTIVITY], FILLED, revisions=False)
    joined = acts.join(wide, [S.INSTANCE, S.ACTIVITY], "left")
    return fill_activity_history(joined, FILLED).select(S.INSTANCE, S.ACTIVITY, S.START, *FILLED)


def table_counts(spark, tables):
    return I.table_counts(event_log(spark, tables))


def approx_table_counts(spark, tables):
    return I.approx_table_counts(event_log(spark, tables))


def root_process_instances(spark, tables):
    return resolve_roots(table(spark, tables, "proc_hist"))


def unmatched_configuration_names(spark, tables):
    ev = event_log(spark, tables)
    names = ev.where(F.col(S.NAME).isNotNull()).select(F.col(S.NAME).alias("name")).distinct()
    vs = (table(spark, tables, "var_settings").select(F.lit("var_settings").alias("source"),
                                                      F.col("variable_name").alias("name")))
    nm = (table(spark, tables, "name_map").select(F.lit("name_map").alias("source"),
                                                  F.col("old_name").alias("name")))
    unmatched = vs.unionByName(nm).where(non_empty("name")).join(names, "name", "left_anti")
    present = set(ev.columns)
    cs = (table(spark, tables, "column_settings")
          .select(F.lit("column_settings").alias("source"), F.col("column_name").alias("name"))
          .where(non_empty("name") & ~F.col("name").isin(*present)))
    return unmatched.select("source", "name").unionByName(cs).distinct()


def profile_event_log(spark, tables):
    return J.profile_events(event_log(spark, tables))


def export_variable_snapshot(spark, tables):
    rows = join_history(table(spark, tables, "proc_hist"), table(spark, tables, "var_hist"))
    value = decoded_value()
    is_double = F.col(S.VAR_TYPE) == "double"
    # Highest revision first; on equal revisions doubles come first, smallest number first,
    # then the other values by their text.
    number = F.when(is_double, F.col("double_"))
    key = F.struct((-F.col(S.REV).cast("bigint")).alias("r"), number.isNull().alias("n"),
                   number.alias("d"), value.alias("v"))
    return (rows.where(F.col(S.NAME).isNotNull()).groupBy(S.INSTANCE, S.NAME).agg(
        F.when(F.max(F.coalesce(F.col(S.STATE) == "COMPLETED", F.lit(False))), F.lit("COMPLETED"))
        .otherwise(F.lit("ACTIVE")).alias(S.STATE),
        F.min(F.when(non_empty(value), key))["v"].alias("value"),
        F.max(S.REV).cast("int").alias("rev")))


# Sinks ----------------------------------------------------------------------------------

def result_preview(spark, tables):
    agg = I.aggregate_process_instances(event_log(spark, tables))
    return K.preview(agg, PREVIEW_ROWS, "resultpreview", path=work_folder(spark, "preview"))


def write_result_json(spark, tables):
    agg = I.aggregate_process_instances(event_log(spark, tables))
    target = work_folder(spark, "result-json")
    path = K.write_json(agg, target, "process_instances", mode="overwrite")
    return spark.read.schema(agg.schema).json(path)


def write_result_csv(spark, tables):
    agg = I.aggregate_process_instances(event_log(spark, tables))
    target = work_folder(spark, "result-csv")
    K.write_csv(agg, target, "|", mode="overwrite")
    return K.read_csv_result(spark, target, "|", schema=agg.schema)


def stage_snapshots(spark, tables):
    """Process-table stages saved as numbered CSV folders; returns each stage's row count as read back."""
    spec = settings(spark, tables)
    target = work_folder(spark, "stages")
    ev = event_log(spark, tables)
    stages = [("filtered", J.prepare_events(ev, spec))]
    stages.append(("reduced", E.reduce_columns(stages[-1][1], "process")))
    stages.append(("latest", V.latest_process_variables(stages[-1][1])))
    stages.append(("process_table", J.process_table(ev, spec)))
    out = None
    for i, (name, df) in enumerate(stages, start=1):
        K.write_snapshot(df, target, i, name)
        back = (K.read_snapshot(spark, target, i, name).agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(i).alias("stage"), F.lit(name).alias("name"), "n_rows"))
        out = back if out is None else out.unionByName(back)
    return out


# End-to-end jobs --------------------------------------------------------------------------

def _written(spark, df: DataFrame, name: str) -> DataFrame:
    """Write a result table as Parquet under a fresh work folder and read it back."""
    target = work_folder(spark, name)
    path = J.write_result(df, target, mode="overwrite", csv=False)
    return spark.read.parquet(path)


def log_process_table(spark, tables):
    """The process table under the settings tables.  Its columns don't depend on which keys the JSON values hold."""
    spec = settings(spark, tables)
    spec = spec.with_(json_keys=tuple((v.name, key) for v in spec.variables if v.type == "json" for key in PROFILE_KEYS))
    return _written(spark, J.process_table(event_log(spark, tables), spec), "process-table")


def log_activity_table(spark, tables):
    spec = settings(spark, tables, level="activity")
    return _written(spark, J.activity_table(event_log(spark, tables), spec), "activity-table")


def definition_process_table(spark, tables):
    return J.process_table(_of_definition(event_log(spark, tables), RECONCILIATION_KEY, 1), settings(spark, tables))


def filtered_process_table(spark, tables):
    return J.process_table(event_log(spark, tables), settings(spark, tables, query=CLAIM_FILTER))


def activity_table_until_marker(spark, tables):
    spec = settings(spark, tables, level="activity", marker=APPROVAL_MARKER)
    return J.activity_table(event_log(spark, tables), spec)


def process_table_user_steps(spark, tables):
    """The process table with the user's own steps: claim types tidied before, an approval label after."""
    spec = Spec(variables=(VariableSetting("approved", "boolean"),), variable_names=("claim_type", "approved"), json_keys=(),
                event_steps=((E.tidy_text_values, {"names": ["claim_type"]}),),
                table_steps=((X.label_column, {"column": "approved", "equals": [True]}),))
    out = J.process_table(event_log(spark, tables), spec)
    return out.select(S.INSTANCE, S.STATE, "claim_type", F.col("claim_type_rev").cast("int"), "approved",
                      F.col("approved_rev").cast("int"), "approved2")


def outcome_model_training(spark, tables):
    """Completion model on the typed process table; the state is the label, so it is not hashed."""
    spec = settings(spark, tables)
    spec = spec.with_(columns=tuple(replace(c, hash=False) if c.name == S.STATE else c for c in spec.columns))
    return train_and_score(J.process_table(event_log(spark, tables), spec))


def prepare_scoring_rows(spark, tables):
    spec = settings(spark, tables)
    return J.prediction_table(table(spark, tables, "scoring_rows"), spec)


def stream_scoring_rows(spark, tables):
    """Scoring rows read as a stream, prepared with the JSON keys fixed from the table."""
    spec = settings(spark, tables)
    rows = table(spark, tables, "scoring_rows")
    keys = J.prediction_json_keys(rows, spec)
    stream = spark.readStream.schema(rows.schema).parquet(stream_path(tables, "scoring_rows"))
    prepared = J.prediction_table(stream, spec, json_keys=keys)
    target = work_folder(spark, "scoring-stream")
    q = (prepared.writeStream.format("parquet").option("checkpointLocation", f"{target}/_checkpoint")
         .trigger(availableNow=True).start(f"{target}/rows"))
    q.awaitTermination()
    return spark.read.schema(prepared.schema).parquet(f"{target}/rows")


# Messages -----------------------------------------------------------------------------------

def decode_topic_messages(spark, tables):
    return M.decode_topic_messages(table(spark, tables, "messages"))


def undecodable_messages(spark, tables):
    return M.undecodable_messages(table(spark, tables, "messages"))


def ingest_messages_batch(spark, tables):
    """Decode all messages, append them to a new event log partitioned by kind, and read it back."""
    msgs = table(spark, tables, "messages")
    target = work_folder(spark, "ingest-batch")
    J.ingest_events(msgs, f"{target}/event_log")
    return K.read_event_log(spark, f"{target}/event_log").select(*M.event_log_columns())


def merge_event_logs(spark, tables):
    """Append the ingested messages to a log with other columns, and read both back as one log."""
    logs = [table(spark, tables, "event_log"), ingest_messages_batch(spark, tables)]
    target = work_folder(spark, "merged-log")
    for log in logs:
        K.write_event_log(E.stringify_columns(log), target)
    columns = dict.fromkeys(n for log in logs for n in log.columns)
    return K.read_event_log(spark, target).select(*columns)


def _message_stream(spark, tables):
    return G.read_message_files(spark, stream_path(tables, "messages"), "*")


def ingest_messages_available_now(spark, tables):
    target = work_folder(spark, "ingest-now")
    G.drain_stream(_message_stream(spark, tables), f"{target}/event_log", f"{target}/_checkpoint")
    return G.read_ingested_log(spark, f"{target}/event_log", M.event_log_columns())


def ingest_messages_continuous(spark, tables):
    target = work_folder(spark, "ingest-continuous")
    q = G.ingest_continuously(_message_stream(spark, tables), f"{target}/event_log", f"{target}/_checkpoint")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return G.read_ingested_log(spark, f"{target}/event_log", M.event_log_columns())


def replay_topic_archive(spark, tables):
    """Archive all messages, replay them as a stream, and report how far each partition was read."""
    target = work_folder(spark, "replay")
    A.archive_messages(table(spark, tables, "messages"), f"{target}/archive")
    progress = A.partition_progress(A.read_archive_stream(spark, f"{target}/archive"))
    T.start_state_stream(progress, f"{target}/progress", f"{target}/_checkpoint").awaitTermination()
    return T.current_rows(spark, f"{target}/progress", A.PARTITION)


def _log_stream(spark, tables):
    return T.read_log_stream(spark, stream_path(tables, "event_log"), event_log(spark, tables).schema, "*")


def stream_instance_states(spark, tables):
    target = work_folder(spark, "instance-states")
    return T.stream_instance_states(spark, _log_stream(spark, tables), f"{target}/state", f"{target}/_checkpoint")


def stream_latest_variables(spark, tables):
    target = work_folder(spark, "latest-variables")
    out = T.stream_latest_variables(spark, _log_stream(spark, tables), f"{target}/state", f"{target}/_checkpoint")
    return out.select(S.INSTANCE, S.NAME, "value", "rev", S.VAR_TYPE)
