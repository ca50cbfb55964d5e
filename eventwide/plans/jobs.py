"""End-to-end jobs: event log or history export → one wide, typed row per instance or activity.

Shape of the process-level plan (two wide shuffles in total):

1. Filter and narrow the log; drop disabled variables; rename.
2. Latest value per (instance, variable): one partial/final aggregate,
   reduced map-side, so a hot instance never meets in one task.
3. One ``groupBy(instance)`` over lifecycle rows plus those latest rows
   computes state, duration, attributes and a map of variables at once.
4. One projection turns the map into columns, flattens JSON fields, hashes
   and casts.

Only schema-sized facts reach the driver: the variable names, their types
and the JSON keys found, each capped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide import schema as S
from eventwide.functions.columns import as_number, first_non_empty, has_instance, process_state
from eventwide.operators import events as E
from eventwide.operators import features as X
from eventwide.operators import variables as V
from eventwide.operators.events import c
from eventwide.functions.jsonfields import json_fields
from eventwide.operators.history import cut_at_activity, fill_activity_history
from eventwide.plans.spec import Spec
from eventwide.session import cut_lineage
from eventwide.sources.history import read_history_csv
from eventwide.sources import messages as M
from eventwide.sources.sinks import write_csv, write_event_log, write_parquet

VARS = "_vars"


def selected_events(events: DataFrame, spec: Spec) -> DataFrame:
    """The rows a job is about, before its variables are chosen and renamed."""
    ev = E.filter_definition(events, spec.definition_id)
    if spec.marker:
        ev = cut_at_activity(ev, spec.marker)
    ev = E.filter_rows(ev, spec.query)
    return E.remove_columns(ev, spec.removed_columns)


def chosen_variables(events: DataFrame, spec: Spec) -> DataFrame:
    """The events without updates of disabled variables, with renamed ones, after the user's own steps."""
    renamed = E.rename_variables(E.filter_variables(events, spec.excluded_variables), spec.renames)
    return E.apply_transforms(renamed, spec.event_steps)


def prepare_events(events: DataFrame, spec: Spec) -> DataFrame:
    """The row and column steps every processing job starts with."""
    return chosen_variables(selected_events(events, spec), spec)


def with_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add any of the named columns the log lacks, as NULL text (for example an export without durations)."""
    missing = [n for n in names if n not in df.columns]
    return df.select("*", *[F.lit(None).cast("string").alias(n) for n in missing]) if missing else df


def attribute_columns(events: DataFrame, level: str = "process") -> list[str]:
    """Pass-through columns: everything that is not a key, slot or ordering column."""
    skip = set(S.NOT_ATTRIBUTES) | {S.STATE, S.DURATION}
    if level == "activity":
        skip |= {S.ACTIVITY, S.START, S.END, S.ACTIVITY_ID, "activity_type_"}
    return [n for n in events.columns if n not in skip]


def discover_variables(latest: DataFrame, json_keys: bool = True) -> tuple[list[str], list[tuple[str, str]]]:
    """Sorted variable names, and their JSON keys, from the reduced latest rows in one pass.

    Only this result reaches the driver.  It is as long as the table gets
    columns; data with endless JSON keys is served by giving ``json_keys``.
    """
    if json_keys:
        fields = F.explode_outer(F.filter(json_fields(F.col("value")), lambda f: f["scalar"]))
        pairs = latest.select(S.NAME, fields.alias("f")).select(S.NAME, F.col("f.key").alias("k"))
    else:
        pairs = latest.select(S.NAME, F.lit(None).cast("string").alias("k"))
    rows = pairs.distinct().collect()
    return sorted({r[0] for r in rows}), sorted((r[0], r[1]) for r in rows if r[1] is not None)


def _order(df: DataFrame) -> list[Column]:
    out = [as_number(S.START)] if S.START in df.columns else []
    if S.SEQUENCE in df.columns:
        out.append(as_number(S.SEQUENCE))
    return out


def attributes_of(rows: DataFrame, keys: Sequence[str], attrs: Sequence[str],
                  fallback: Column | None = None) -> DataFrame:
    """Per key, the first non-empty value of each attribute (start time, sequence, value order).

    With ``fallback`` (a condition marking lifecycle rows), keys that have
    lifecycle rows take attributes from those only, and others from all
    their rows.
    """
    order = _order(rows)
    if fallback is None:
        return rows.groupBy(*keys).agg(*[first_non_empty(c(a), *order).alias(a) for a in attrs])
    aggs = [F.max(F.when(fallback, F.lit(1)).otherwise(F.lit(0))).alias("_has_life")]
    for a in attrs:
        aggs.append(first_non_empty(F.when(fallback, c(a)), *order).alias(f"_l_{a}"))
        aggs.append(first_non_empty(c(a), *order).alias(f"_a_{a}"))
    g = rows.groupBy(*keys).agg(*aggs)
    return g.select(*keys, *[F.when(F.col("_has_life") == 1, F.col(f"_l_{a}"))
                             .otherwise(F.col(f"_a_{a}")).alias(a) for a in attrs])


def _variable_entries(with_rev: bool) -> Column:
    entry = F.struct(F.col("value").alias("v"), F.col("rev").alias("r")) if with_rev else \
        F.struct(F.col("value").alias("v"))
    return F.map_from_entries(F.collect_list(F.when(F.col(S.NAME).isNotNull(), F.struct(F.col(S.NAME), entry))))


def _finish(wide: DataFrame, spec: Spec, variables: Sequence[str], keys: Sequence[tuple[str, str]]) -> DataFrame:
    """JSON fields, disabled-variable columns, hashing, casting and safe names."""
    disabled = set(spec.excluded_variables)
    wide = X.flatten_json(wide, [k for k in keys if k[0] not in disabled])
    wide = E.drop_variable_columns(wide, spec.excluded_variables)
    hashed = [n for n in spec.hashed_columns if n in wide.columns]
    wide = X.hash_columns(wide, spec.hashed_columns)
    types: dict[str, tuple[str, str | None]] = {}
    for n in wide.columns:
        if n in variables:
            t = spec.variable_type(n)
        else:
            t = spec.column_type(n) or spec.variable_type(n)
        if t is not None:
            types[n] = t
    wide = X.cast_columns(wide, types, keep_text=hashed)
    return E.apply_transforms(E.sanitize_columns(wide), spec.table_steps)


def _names_and_keys(latest: DataFrame, spec: Spec) -> tuple[DataFrame, list[str], list[tuple[str, str]]]:
    """Variable names and JSON keys from the spec, discovering only what it leaves open.

    When discovery is needed, the reduced latest rows are checkpointed first,
    so discovery and the table itself read them instead of aggregating the
    log twice.
    """
    if spec.variable_names is not None and spec.json_keys is not None:
        return latest, sorted(spec.variable_names), list(spec.json_keys)
    latest = cut_lineage(latest)
    names, keys = discover_variables(latest, json_keys=spec.json_keys is None)
    if spec.json_keys is not None:
        keys = list(spec.json_keys)
    if spec.variable_names is not None:
        names = sorted(spec.variable_names)
    return latest, names, keys


def process_table(events: DataFrame, spec: Spec = Spec(), every_row_has_attributes: bool = False) -> DataFrame:
    """Event log → one row per process instance: state, duration, attributes and variables.

    Each variable gives a column with its latest non-empty value and, with
    ``spec.revisions``, ``<var>_rev`` holding the revision of its newest
    update (0 when absent).  JSON variables add ``<var>_<key>`` columns.
    Hashing and typing follow the spec; names are made safe for writing.

    ``every_row_has_attributes`` is for logs such as a history export,
    where each variable row also carries its process columns and there are
    no lifecycle rows to take attributes from.

    Plan: the latest values (one partial/final aggregate) and the lifecycle
    rows meet in one ``groupBy`` per instance for state, duration and the
    variable map; attributes are aggregated separately over lifecycle rows
    only (few per instance) and joined back on the instance.
    """
    needed = (S.STATE, S.DURATION, S.SOURCE, S.START)
    selected = with_columns(selected_events(events, spec), needed)
    ev = chosen_variables(selected, spec)
    # Attributes belong to the instance, so a row filter that keeps only some of its rows leaves them alone.
    described = with_columns(selected_events(events, spec.with_(query=None)), needed) if spec.query else selected
    attrs = attribute_columns(selected)
    if spec.variable_names is not None:  # no other variable gets a column
        ev = ev.where(F.col(S.NAME).isin(*spec.variable_names))
    latest, names, keys = _names_and_keys(V.latest_process_variables(ev), spec)
    E.check_unique_names(list(attrs) + [S.INSTANCE, S.STATE, S.DURATION] + names
                         + ([f"{n}_rev" for n in names] if spec.revisions else []))

    inst = has_instance()
    process_row = F.col(S.SOURCE) == S.PROCESS_INSTANCE
    # Lifecycle and activity rows take part (variables come reduced through the latest values); a variable
    # row counts for the state only if it says COMPLETED, and for the duration only if every row has it.
    # Updates of disabled variables count too: they are the only rows that some instances have.
    rows = selected.where(inst & (F.lit(every_row_has_attributes) | (F.col(S.SOURCE) != S.VARIABLE_UPDATE) | F.col(S.SOURCE).isNull()
                                  | F.col(S.NAME).isNull() | (F.col(S.STATE) == "COMPLETED"))).select(
        S.INSTANCE, S.STATE,
        F.when(process_row | F.lit(every_row_has_attributes), c(S.DURATION)).alias(S.DURATION),
        F.lit(None).cast("string").alias(S.NAME), F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("bigint").alias("rev"))
    compact = rows.unionByName(latest.select(S.INSTANCE, S.NAME, "value", "rev"), allowMissingColumns=True)
    # An instance has a row even if all that it has are such updates, without a state.
    compact = compact.unionByName(selected.where(inst).select(S.INSTANCE).distinct(), allowMissingColumns=True)
    state = F.lit("ACTIVE") if spec.stateless else process_state()
    grouped = compact.groupBy(S.INSTANCE).agg(
        state.alias(S.STATE),
        F.max(as_number(S.DURATION)).try_cast("bigint").alias(S.DURATION),
        _variable_entries(spec.revisions).alias(VARS))

    if every_row_has_attributes:
        attributes = attributes_of(described.where(inst), [S.INSTANCE], attrs)
    elif spec.stateless:
        attributes = attributes_of(described.where(inst), [S.INSTANCE], attrs, fallback=F.col(S.NAME).isNull())
    else:
        attributes = attributes_of(described.where(inst & process_row & F.col(S.STATE).isNotNull()),
                                   [S.INSTANCE], attrs)
    joined = grouped.join(attributes, S.INSTANCE, "left")

    # One projection written as SQL text: a single call however many variables there are.
    cols = [E.quote(n) for n in (S.INSTANCE, S.STATE, S.DURATION, *attrs)]
    for n in names:
        item = f"element_at({VARS}, {E.sql_text(n)})"
        cols.append(f"{item}.v AS {E.quote(n)}")
        if spec.revisions:
            cols.append(f"try_cast(coalesce({item}.r, 0) AS INT) AS {E.quote(n + '_rev')}")
    return _finish(joined.selectExpr(*cols), spec, names, keys)


def activity_table(events: DataFrame, spec: Spec = Spec()) -> DataFrame:
    """Event log → one row per activity instance with every variable value known by then.

    Variables are reduced to their latest value per activity instance and
    pivoted in the aggregate that computes the activity's times and state;
    activity attributes come from activity rows and are joined back.  Values
    are then carried forward through the instance's activities in time
    order (before JSON flattening, so derived columns agree with their
    parent).  A value that belongs to no activity joins that order at its own
    time, without a row in the result.  No revision columns.

    Every activity with a row that passes the filters is in the result, even if that row
    is an update of a disabled variable.  Its times and attributes come from all its rows.
    """
    needed = (S.STATE, S.DURATION, S.SOURCE, S.START, S.END, S.ACTIVITY_ID, "activity_type_")
    selected = with_columns(selected_events(events, spec), needed)
    ev = chosen_variables(selected, spec)
    attrs = attribute_columns(selected, "activity")
    latest, names, keys = _names_and_keys(V.latest_activity_variables(ev), spec)
    latest = latest.where(F.col(S.ACTIVITY).isNotNull())
    E.check_unique_names(list(attrs) + [S.INSTANCE, S.ACTIVITY, S.STATE, S.START, S.END, S.DURATION,
                                         S.ACTIVITY_ID, "activity_type_"] + names)

    act = has_instance() & F.col(S.ACTIVITY).isNotNull() & (F.col(S.SOURCE) != S.PROCESS_INSTANCE)
    acts = selected.where(act)
    if spec.query:
        passed = acts.select(S.INSTANCE, S.ACTIVITY).distinct()
        described = with_columns(selected_events(events, spec.with_(query=None)), needed)
        acts = described.where(act).join(passed, [S.INSTANCE, S.ACTIVITY], "left_semi")
    base = [n for n in (S.STATE, S.START, S.END, S.DURATION, S.ACTIVITY_ID, "activity_type_", S.SEQUENCE)
            if n in acts.columns]
    rows = acts.select(S.INSTANCE, S.ACTIVITY, *[c(n) for n in base],
                       F.lit(None).cast("string").alias(S.NAME), F.lit(None).cast("string").alias("value"))
    compact = rows.unionByName(latest.select(S.INSTANCE, S.ACTIVITY, S.NAME, "value"), allowMissingColumns=True)
    # Numbers, state and the variable map only: a hash aggregate.  The order-dependent
    # "first value" columns go to a second aggregate over the activity rows alone.
    grouped = compact.groupBy(S.INSTANCE, S.ACTIVITY).agg(
        process_state().alias(S.STATE),
        F.min(as_number(S.START)).try_cast("bigint").alias(S.START),
        F.max(as_number(S.END)).try_cast("bigint").alias(S.END),
        F.max(as_number(S.DURATION)).try_cast("bigint").alias(S.DURATION),
        _variable_entries(with_rev=False).alias(VARS))
    seq = [as_number(S.SEQUENCE)] if S.SEQUENCE in acts.columns else []
    with_id = F.col(S.ACTIVITY_ID).isNotNull()
    order = _order(acts)
    attributes = acts.groupBy(S.INSTANCE, S.ACTIVITY).agg(
        first_non_empty(S.ACTIVITY_ID, *seq).alias(S.ACTIVITY_ID),
        first_non_empty("activity_type_", *seq).alias("activity_type_"),
        *[first_non_empty(F.when(with_id, c(a)), *order).alias(a) for a in attrs])
    joined = grouped.join(attributes, [S.INSTANCE, S.ACTIVITY], "left")
    unattached = V.latest_unattached_variables(ev).groupBy(S.INSTANCE, S.START).agg(_variable_entries(with_rev=False).alias(VARS))
    joined = joined.unionByName(unattached, allowMissingColumns=True)
    cols = [E.quote(n) for n in (S.INSTANCE, S.ACTIVITY, S.STATE, S.START, S.END, S.DURATION,
                                 S.ACTIVITY_ID, "activity_type_", *attrs)]
    cols += [f"element_at({VARS}, {E.sql_text(n)}).v AS {E.quote(n)}" for n in names]
    wide = fill_activity_history(joined.selectExpr(*cols), names).where(F.col(S.ACTIVITY).isNotNull())
    return _finish(wide, spec.with_(revisions=False), names, keys)


def csv_process_table(spark: SparkSession, path: str, delimiter: str = ";", spec: Spec = Spec(),
                      multi_line: bool = False) -> DataFrame:
    """A flat history export (CSV) → one row per process instance.

    Every export row is a variable update carrying its process columns, so
    the state is ``COMPLETED`` when the process row says so, and attributes
    come from the rows of each instance.  Activity level is not available
    from an export.
    """
    if spec.level != "process":
        raise ValueError("a history export supports the process level only")
    log = read_history_csv(spark, path, delimiter, multi_line=multi_line)
    log = E.stringify_columns(log)
    return process_table(log, spec, every_row_has_attributes=True)


def write_result(df: DataFrame, target: str, mode: str = "overwrite", csv: bool = True,
                 delimiter: str = "|") -> str:
    """Write the Parquet result and, on request, the CSV export of it; returns the Parquet folder."""
    path = write_parquet(df, target, mode)
    if csv:
        written = df.sparkSession.read.parquet(path)
        write_csv(written, target, delimiter, mode)
    return path


def _scoring_columns(rows: DataFrame, spec: Spec) -> DataFrame:
    """The prediction columns as text, under the names that training gives them."""
    renames = E.usable_renames(spec.renames)
    df = E.select_prediction_columns(rows, spec.prediction_variables)
    df = E.normalize_columns(df, keep=[v.name for v in spec.variables] + list(renames))
    return E.stringify_columns(df.toDF(*[renames.get(n, n) for n in df.columns]))


def prediction_table(rows: DataFrame, spec: Spec = Spec(), json_keys=None) -> DataFrame:
    """Already-wide scoring rows prepared exactly like training data, without applying a model.

    Columns are narrowed to the prediction variables, renamed to the event
    log's names (configured variables keep theirs, renamed ones get the new
    one), turned to text, JSON
    fields lifted, disabled variables dropped, hashed and typed.  With
    ``json_keys`` fixed the step is stateless, so it also runs on a stream.
    """
    df = _scoring_columns(rows, spec)
    variables = [n for n in df.columns if spec.variable_type(n) is not None]
    keys = list(json_keys) if json_keys is not None else X.discover_json_keys(df, df.columns)
    return _finish(df, spec, variables, keys)


def prediction_json_keys(rows: DataFrame, spec: Spec = Spec()) -> list[tuple[str, str]]:
    """The JSON keys :func:`prediction_table` would find, to fix them for a stream."""
    df = _scoring_columns(rows, spec)
    return X.discover_json_keys(df, df.columns)


def ingest_events(messages: DataFrame, path: str, topics: Sequence[str] = S.TOPICS) -> None:
    """Broker messages → normalized event log appended at ``path``, with unusable ones in a partition of their own.

    The messages are parsed and written once.
    """
    write_event_log(M.sorted_messages(messages, topics), path)


def profile_events(events: DataFrame) -> DataFrame:
    """First-run discovery as a table of (kind, name, type) that seeds a :class:`Spec`.

    ``column`` rows are the pass-through columns; ``variable`` rows each
    variable with its resolved type; ``json_key`` rows each top-level scalar
    key found in JSON values of ``text2_``, named ``<variable>_<key>``.
    """
    spark = events.sparkSession
    cols = [n for n in events.columns if n not in S.NOT_ATTRIBUTES]
    # One row per column of the log's schema.
    columns = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in cols])).alias("name")).select(
        F.lit("column").alias("kind"), "name", F.lit("string").alias("type"))
    upd = V.variable_updates(events).where((F.col(S.NAME) != "null")
                                           & ~F.col(S.NAME).startswith(S.CORRELATION_PREFIX))
    variables = V.resolve_variable_types(upd).select(
        F.lit("variable").alias("kind"), F.col(S.NAME).alias("name"), F.col("variable_type").alias("type"))
    keys = X.json_keys_long(upd.select(S.NAME, "text2_"), S.NAME, "text2_").select(
        F.lit("json_key").alias("kind"), F.concat(F.col(S.NAME), F.lit("_"), F.col("json_key")).alias("name"),
        F.lit("string").alias("type"))
    return columns.unionByName(variables).unionByName(keys)
