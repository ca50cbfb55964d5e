"""Plain SQL statements of what jobs return, over the tables as views by their names.

They restate each result in the simplest relational form (window functions
and ordered aggregates instead of the jobs' map-side reductions), in the
DuckDB dialect, and serve as an independent cross-check of the Spark plans.
"""

from __future__ import annotations

from eventwide import schema as S
from eventwide.operators.events import normalized_name

# Shared fragments ---------------------------------------------------------------------

NON_BLANK = "(proc_inst_id_ IS NOT NULL AND proc_inst_id_ NOT IN ('', 'null'))"


def num(c: str) -> str:
    """Text as a number; NULL for non-numeric text, NaN and infinities."""
    return f"(CASE WHEN isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END)"


DECODED = ("(CASE WHEN var_type_ IN ('string', 'null') THEN text_ "
           "WHEN var_type_ IN ('boolean', 'integer', 'long', 'date') THEN long_ "
           "WHEN var_type_ = 'double' THEN double_ ELSE text2_ END)")

UPDATES = f"""
updates AS (
  SELECT *, {DECODED} AS value, {num('timestamp_')} AS o_ts, {num('sequence_counter_')} AS o_seq,
         {num('rev_')} AS o_rev
  FROM event_log
  WHERE source_ = 'variableUpdate' AND name_ IS NOT NULL AND {NON_BLANK}
)"""

NEWEST_ORDER = "o_ts DESC NULLS LAST, o_seq DESC NULLS LAST, o_rev DESC NULLS LAST, value DESC NULLS LAST"


def latest(keys: str) -> str:
    return f"""
{UPDATES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys}, name_ ORDER BY {NEWEST_ORDER}, var_type_ DESC NULLS LAST) AS rn_all,
         CASE WHEN value IS NOT NULL AND value <> '' THEN
           row_number() OVER (PARTITION BY {keys}, name_, (value IS NOT NULL AND value <> '') ORDER BY {NEWEST_ORDER})
         END AS rn_val
  FROM updates
),
latest AS (
  SELECT {keys}, name_,
         max(CASE WHEN rn_val = 1 THEN value END) AS value,
         max(CASE WHEN rn_all = 1 THEN CAST(trunc(o_rev) AS BIGINT) END) AS rev,
         max(CASE WHEN rn_all = 1 THEN var_type_ END) AS var_type_
  FROM ranked GROUP BY {keys}, name_
)"""


FIRST_ORDER = f"{num('start_time_')} NULLS LAST, {num('sequence_counter_')} NULLS LAST"


def first_value(c: str, where: str = "TRUE") -> str:
    return (f"first({c} ORDER BY {FIRST_ORDER}, {c}) "
            f"FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND {where})")


LOG_COLUMNS = ("id_, proc_inst_id_, execution_id_, proc_def_id_, proc_def_key_, source_, event_type_, "
               "sequence_counter_, timestamp_, start_time_, end_time_, duration_, business_key_, "
               "start_user_id_, start_act_id_, end_act_id_, super_process_instance_id_, delete_reason_, "
               "tenant_id_, state_, act_inst_id_, parent_act_inst_id_, activity_id_, activity_name_, "
               "activity_type_, task_assignee_, task_id_, name_, var_type_, rev_, long_, double_, text_, "
               "text2_, variable_instance_id_")

# Statements ---------------------------------------------------------------------------

DROP_BLANK_INSTANCES = f"SELECT * FROM event_log WHERE {NON_BLANK}"

FILTER_DEFINITION = """
SELECT * FROM event_log
WHERE proc_def_id_ = (SELECT min(proc_def_id_) FROM event_log
                      WHERE starts_with(proc_def_id_, 'nightly_reconciliation:1:'))"""

FILTER_ROWS_REQUIRED = """
SELECT * FROM event_log WHERE coalesce(proc_def_key_ = 'claim_intake' OR source_ = 'processInstance', FALSE)"""

REDUCE_PROCESS_COLUMNS = f"""
SELECT proc_inst_id_, name_, var_type_, rev_, state_, long_, double_, text_, text2_, source_,
       timestamp_, sequence_counter_
FROM event_log WHERE {NON_BLANK}"""

REDUCE_ACTIVITY_COLUMNS = f"""
SELECT proc_inst_id_, name_, var_type_, rev_, state_, long_, double_, text_, text2_, source_,
       timestamp_, sequence_counter_, act_inst_id_, start_time_, end_time_, duration_, activity_id_
FROM event_log WHERE {NON_BLANK}"""

FILTER_CONFIGURED_VARIABLES = """
SELECT * FROM event_log
WHERE name_ IS NULL
   OR (name_ NOT IN (SELECT variable_name FROM var_settings WHERE use_variable = FALSE)
       AND NOT starts_with(name_, '_CORRELATION_ID_'))"""

RENAME_VARIABLES = f"""
WITH m AS (SELECT old_name, new_name FROM name_map
           WHERE old_name IS NOT NULL AND old_name <> '' AND new_name IS NOT NULL AND new_name <> '')
SELECT e.* REPLACE (coalesce(m.new_name, e.name_) AS name_)
FROM event_log e LEFT JOIN m ON e.name_ = m.old_name"""

DECODE_UPDATE_VALUES = f"""
SELECT id_, proc_inst_id_, name_, var_type_, {DECODED} AS value
FROM event_log WHERE source_ = 'variableUpdate'"""

VARIABLE_NAMES = f"""
SELECT DISTINCT name_ FROM event_log
WHERE source_ = 'variableUpdate' AND name_ IS NOT NULL AND {NON_BLANK}"""

VARIABLE_TYPE_CENSUS = f"""
SELECT name_, var_type_, CAST(max({num('rev_')}) AS BIGINT) AS max_rev
FROM event_log
WHERE source_ = 'variableUpdate' AND {NON_BLANK} AND name_ IS NOT NULL AND name_ <> 'null'
GROUP BY name_, var_type_"""

_TYPES = f"""
WITH t AS (
  SELECT name_, count(*) AS n_updates,
         list_sort(list_distinct(list(var_type_) FILTER (WHERE var_type_ IS NOT NULL
                                                        AND var_type_ NOT IN ('', 'null')))) AS types
  FROM event_log
  WHERE source_ = 'variableUpdate' AND {NON_BLANK} AND name_ IS NOT NULL AND name_ <> 'null'
  GROUP BY name_
),
r AS (
  SELECT *, CASE
    WHEN len(types) = 0 THEN 'string'
    WHEN len(types) = 1 THEN types[1]
    WHEN len(list_filter(types, lambda x: x NOT IN ('integer', 'long', 'double'))) = 0 THEN
      CASE WHEN list_contains(types, 'double') THEN 'double'
           WHEN list_contains(types, 'long') THEN 'long' ELSE 'integer' END
    ELSE 'string' END AS resolved
  FROM t
)"""

RESOLVE_VARIABLE_TYPES = _TYPES + "\nSELECT name_, resolved AS variable_type FROM r"

VARIABLE_TYPE_CONFLICTS = _TYPES + "\nSELECT name_, types, resolved, n_updates FROM r WHERE len(types) >= 2"

LATEST_PROCESS_VARIABLES = "WITH " + latest("proc_inst_id_") + """
SELECT proc_inst_id_, name_, value, rev, var_type_ FROM latest"""

LATEST_ACTIVITY_VARIABLES = "WITH " + latest("proc_inst_id_, act_inst_id_") + """
SELECT proc_inst_id_, act_inst_id_, name_, value FROM latest"""

PIVOT_PROCESS_VARIABLES = "WITH " + latest("proc_inst_id_") + """
SELECT proc_inst_id_,
  max(value) FILTER (WHERE name_ = 'claim_amount') AS claim_amount,
  coalesce(max(rev) FILTER (WHERE name_ = 'claim_amount'), 0) AS claim_amount_rev,
  max(value) FILTER (WHERE name_ = 'approved') AS approved,
  coalesce(max(rev) FILTER (WHERE name_ = 'approved'), 0) AS approved_rev,
  max(value) FILTER (WHERE name_ = 'amount') AS amount,
  coalesce(max(rev) FILTER (WHERE name_ = 'amount'), 0) AS amount_rev,
  max(value) FILTER (WHERE name_ = 'item_count') AS item_count,
  coalesce(max(rev) FILTER (WHERE name_ = 'item_count'), 0) AS item_count_rev,
  max(value) FILTER (WHERE name_ = 'batch_total') AS batch_total,
  coalesce(max(rev) FILTER (WHERE name_ = 'batch_total'), 0) AS batch_total_rev
FROM latest GROUP BY proc_inst_id_"""

COMPACT_EVENT_LOG = "WITH " + latest("proc_inst_id_") + f"""
SELECT proc_inst_id_, source_, state_, CAST(NULL AS VARCHAR) AS name_, CAST(NULL AS VARCHAR) AS value,
       CAST(NULL AS BIGINT) AS rev
FROM event_log WHERE source_ = 'processInstance' AND {NON_BLANK}
UNION ALL
SELECT proc_inst_id_, 'variableUpdate', NULL, name_, value, rev FROM latest"""

INSTANCE_VARIABLE_SNAPSHOT = "WITH " + latest("proc_inst_id_") + f""",
states AS (
  SELECT proc_inst_id_, CASE WHEN bool_or(coalesce(state_ = 'COMPLETED', FALSE)) THEN 'COMPLETED'
                             ELSE 'ACTIVE' END AS state_
  FROM event_log WHERE {NON_BLANK} GROUP BY proc_inst_id_
)
SELECT l.proc_inst_id_, l.name_, s.state_, l.value, l.rev
FROM latest l LEFT JOIN states s USING (proc_inst_id_)"""

APPROVAL_LABEL = "WITH " + latest("proc_inst_id_") + """
SELECT proc_inst_id_, max(value) FILTER (WHERE name_ = 'approved') AS approved,
       CASE WHEN max(value) FILTER (WHERE name_ = 'approved') IN ('1', 'true') THEN 'OK'
            ELSE 'NOT OK' END AS approved2
FROM latest GROUP BY proc_inst_id_"""

AGGREGATE_PROCESS_INSTANCES = f"""
SELECT proc_inst_id_,
  CASE WHEN bool_or(coalesce(state_ = 'COMPLETED', FALSE)) THEN 'COMPLETED' ELSE 'ACTIVE' END AS state_,
  CAST(max({num('duration_')}) FILTER (WHERE source_ = 'processInstance') AS BIGINT) AS duration_,
  {first_value('business_key_', "source_ = 'processInstance'")} AS business_key_,
  {first_value('start_user_id_', "source_ = 'processInstance'")} AS start_user_id_,
  {first_value('tenant_id_', "source_ = 'processInstance'")} AS tenant_id_
FROM event_log WHERE {NON_BLANK} GROUP BY proc_inst_id_"""

AGGREGATE_ACTIVITY_INSTANCES = f"""
SELECT proc_inst_id_, act_inst_id_,
  CAST(min({num('start_time_')}) AS BIGINT) AS start_time_,
  CAST(max({num('end_time_')}) AS BIGINT) AS end_time_,
  CAST(max({num('duration_')}) AS BIGINT) AS duration_,
  first(activity_id_ ORDER BY {num('sequence_counter_')} NULLS LAST, activity_id_)
    FILTER (WHERE activity_id_ IS NOT NULL AND activity_id_ <> '') AS activity_id_,
  first(activity_type_ ORDER BY {num('sequence_counter_')} NULLS LAST, activity_type_)
    FILTER (WHERE activity_type_ IS NOT NULL AND activity_type_ <> '') AS activity_type_,
  CASE WHEN bool_or(coalesce(state_ = 'COMPLETED', FALSE)) THEN 'COMPLETED' ELSE 'ACTIVE' END AS state_
FROM event_log
WHERE source_ <> 'processInstance' AND {NON_BLANK} AND act_inst_id_ IS NOT NULL
GROUP BY proc_inst_id_, act_inst_id_"""

_PROCESS_ATTRS = ("business_key_", "proc_def_key_", "proc_def_id_", "start_user_id_", "start_act_id_",
                  "end_act_id_", "super_process_instance_id_", "delete_reason_", "tenant_id_",
                  "start_time_", "end_time_")

PROCESS_ATTRIBUTES = ("SELECT proc_inst_id_, "
                      + ", ".join(f"{first_value(a)} AS {a}" for a in _PROCESS_ATTRS)
                      + f"\nFROM event_log WHERE {NON_BLANK} AND source_ = 'processInstance' "
                        "AND state_ IS NOT NULL GROUP BY proc_inst_id_")

_ACTIVITY_ATTRS = ("activity_id_", "activity_name_", "activity_type_", "task_assignee_",
                   "parent_act_inst_id_", "start_time_", "end_time_")

ACTIVITY_ATTRIBUTES = ("SELECT proc_inst_id_, act_inst_id_, "
                       + ", ".join(f"{first_value(a)} AS {a}" for a in _ACTIVITY_ATTRS)
                       + f"\nFROM event_log WHERE {NON_BLANK} AND activity_id_ IS NOT NULL "
                         "AND act_inst_id_ IS NOT NULL GROUP BY proc_inst_id_, act_inst_id_")

STATELESS_PROCESS_INSTANCES = f"""
SELECT proc_inst_id_, 'ACTIVE' AS state_,
  CASE WHEN bool_or(name_ IS NULL) THEN {first_value('business_key_', 'name_ IS NULL')}
       ELSE {first_value('business_key_')} END AS business_key_,
  CASE WHEN bool_or(name_ IS NULL) THEN {first_value('start_user_id_', 'name_ IS NULL')}
       ELSE {first_value('start_user_id_')} END AS start_user_id_,
  count(DISTINCT name_) FILTER (WHERE source_ = 'variableUpdate') AS n_variables
FROM event_log WHERE {NON_BLANK} GROUP BY proc_inst_id_"""

PROCESS_INSTANCES_WITH_ATTRIBUTES = "WITH " + latest("proc_inst_id_") + f""",
agg AS (
  SELECT proc_inst_id_,
    CASE WHEN bool_or(coalesce(state_ = 'COMPLETED', FALSE)) THEN 'COMPLETED' ELSE 'ACTIVE' END AS state_,
    CAST(max({num('duration_')}) FILTER (WHERE source_ = 'processInstance') AS BIGINT) AS duration_
  FROM event_log WHERE {NON_BLANK} GROUP BY proc_inst_id_
),
attrs AS ({PROCESS_ATTRIBUTES})
SELECT a.proc_inst_id_, a.state_, a.duration_, t.business_key_, t.proc_def_key_, t.proc_def_id_,
       t.start_time_, t.end_time_, l.value AS amount, coalesce(l.rev, 0) AS amount_rev
FROM agg a
LEFT JOIN attrs t USING (proc_inst_id_)
LEFT JOIN (SELECT * FROM latest WHERE name_ = 'amount') l USING (proc_inst_id_)"""

CUT_HISTORY_AT_MARKER = f"""
WITH ev AS (SELECT *, {num('start_time_')} AS st FROM event_log WHERE {NON_BLANK}),
cut AS (SELECT proc_inst_id_, min(st) AS cutoff FROM ev
        WHERE activity_id_ LIKE 'approve%' AND end_time_ IS NULL AND st IS NOT NULL
        GROUP BY proc_inst_id_),
a AS (SELECT ev.*, (ev.activity_id_ IS NOT NULL AND coalesce(ev.st <= c.cutoff, FALSE)) AS in_a
      FROM ev JOIN cut c USING (proc_inst_id_)),
acts AS (SELECT DISTINCT proc_inst_id_, act_inst_id_ FROM a WHERE in_a AND act_inst_id_ IS NOT NULL)
SELECT {LOG_COLUMNS} FROM a
WHERE in_a OR (var_type_ IS NOT NULL AND EXISTS (
  SELECT 1 FROM acts k WHERE k.proc_inst_id_ = a.proc_inst_id_ AND k.act_inst_id_ = a.act_inst_id_))"""

FILL_ACTIVITY_HISTORY = "WITH " + latest("proc_inst_id_, act_inst_id_") + f""",
acts AS (
  SELECT proc_inst_id_, act_inst_id_, CAST(min({num('start_time_')}) AS BIGINT) AS start_time_
  FROM event_log WHERE source_ <> 'processInstance' AND {NON_BLANK} AND act_inst_id_ IS NOT NULL
  GROUP BY proc_inst_id_, act_inst_id_
),
vals AS (
  SELECT a.*,
    (SELECT value FROM latest l WHERE l.proc_inst_id_ = a.proc_inst_id_ AND l.act_inst_id_ = a.act_inst_id_
       AND l.name_ = 'claim_amount') AS claim_amount,
    (SELECT value FROM latest l WHERE l.proc_inst_id_ = a.proc_inst_id_ AND l.act_inst_id_ = a.act_inst_id_
       AND l.name_ = 'approved') AS approved,
    (SELECT value FROM latest l WHERE l.proc_inst_id_ = a.proc_inst_id_ AND l.act_inst_id_ = a.act_inst_id_
       AND l.name_ = 'risk_score') AS risk_score
  FROM acts a
)
SELECT proc_inst_id_, act_inst_id_, start_time_,
  last_value(claim_amount IGNORE NULLS) OVER w AS claim_amount,
  last_value(approved IGNORE NULLS) OVER w AS approved,
  last_value(risk_score IGNORE NULLS) OVER w AS risk_score
FROM vals
WINDOW w AS (PARTITION BY proc_inst_id_ ORDER BY start_time_ ASC NULLS FIRST, act_inst_id_
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TABLE_COUNTS = f"""
SELECT count(*) AS n_rows,
  count(DISTINCT proc_inst_id_) FILTER (WHERE {NON_BLANK}) AS n_process_instances,
  count(DISTINCT (proc_inst_id_, act_inst_id_)) FILTER (WHERE {NON_BLANK} AND act_inst_id_ IS NOT NULL)
    AS n_activity_instances,
  count(DISTINCT name_) FILTER (WHERE {NON_BLANK} AND source_ = 'variableUpdate') AS n_variables
FROM event_log"""

HASH_COLUMNS = """
SELECT id_, sha1(start_user_id_) AS start_user_id_, sha1(state_) AS state_,
       sha1(task_assignee_) AS task_assignee_
FROM event_log"""

EPOCH_TEXT_VALUES = """
SELECT timestamp_,
  coalesce(regexp_full_match(timestamp_, '-?[0-9]+') AND TRY_CAST(timestamp_ AS BIGINT) IS NOT NULL, FALSE) AS is_long,
  CASE WHEN regexp_full_match(timestamp_, '-?[0-9]+') AND TRY_CAST(timestamp_ AS BIGINT) IS NOT NULL
       THEN CAST(trunc(TRY_CAST(timestamp_ AS HUGEINT) / 1000) AS BIGINT) END AS epoch_seconds
FROM (SELECT DISTINCT timestamp_ FROM event_log WHERE timestamp_ IS NOT NULL)"""

UNMATCHED_CONFIGURATION_NAMES = """
WITH names AS (SELECT DISTINCT name_ FROM event_log WHERE name_ IS NOT NULL)
SELECT 'var_settings' AS source, variable_name AS name FROM var_settings
WHERE variable_name IS NOT NULL AND variable_name <> '' AND variable_name NOT IN (SELECT name_ FROM names)
UNION
SELECT 'name_map', old_name FROM name_map
WHERE old_name IS NOT NULL AND old_name <> '' AND old_name NOT IN (SELECT name_ FROM names)
UNION
SELECT 'column_settings', column_name FROM column_settings
WHERE column_name IS NOT NULL AND column_name <> ''
  AND column_name NOT IN (SELECT column_name FROM (DESCRIBE event_log))"""

HISTORY_EXPORT_ROWS = f"""
SELECT p.*, v.execution_id_, v.act_inst_id_, v.case_def_key_, v.case_def_id_, v.case_execution_id_,
       v.task_id_, v.name_, v.var_type_, v.rev_, v.bytearray_id_, v.double_, v.long_, v.text_, v.text2_,
       'variableUpdate' AS source_
FROM proc_hist p JOIN var_hist v ON p.proc_inst_id_ = v.proc_inst_id_
WHERE p.proc_inst_id_ NOT IN ('', 'null')"""

EXPORT_VARIABLE_SNAPSHOT = f"""
WITH x AS (
  SELECT v.proc_inst_id_, v.name_, p.state_ AS p_state, v.rev_, v.var_type_, v.double_,
    CASE WHEN v.var_type_ IN ('string', 'null') THEN v.text_
         WHEN v.var_type_ IN ('boolean', 'integer', 'long', 'date') THEN CAST(v.long_ AS VARCHAR)
         WHEN v.var_type_ = 'double' THEN CAST(v.double_ AS VARCHAR) ELSE v.text2_ END AS value
  FROM proc_hist p JOIN var_hist v ON p.proc_inst_id_ = v.proc_inst_id_
  WHERE p.proc_inst_id_ NOT IN ('', 'null') AND v.name_ IS NOT NULL
)
SELECT proc_inst_id_, name_,
  CASE WHEN bool_or(coalesce(p_state = 'COMPLETED', FALSE)) THEN 'COMPLETED' ELSE 'ACTIVE' END AS state_,
  first(value ORDER BY rev_ DESC, CASE WHEN var_type_ = 'double' THEN double_ END, value)
    FILTER (WHERE value IS NOT NULL AND value <> '') AS value,
  max(rev_) AS rev
FROM x GROUP BY proc_inst_id_, name_"""

REMOVE_CONFIGURED_COLUMNS = f"""
SELECT * EXCLUDE (tenant_id_, delete_reason_) FROM event_log"""

SANITIZE_COLUMN_NAMES = "SELECT * FROM scoring_rows"

_MESSAGE_OBJECTS = """
WITH p AS (
  SELECT topic, msg_offset, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM messages
),
m AS (SELECT topic, msg_offset, j, coalesce(json_type(j) = 'OBJECT', FALSE) AS valid FROM p)"""


def _json_int(field: str, sql_type: str) -> str:
    text = f"(j ->> '{field}')"
    return (f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END "
            f"AS \"{field}\"")


UNDECODABLE_MESSAGES = _MESSAGE_OBJECTS + """
SELECT topic, msg_offset,
       CASE WHEN NOT valid THEN 'invalid_json' ELSE 'blank_instance' END AS reason
FROM m
WHERE NOT valid OR coalesce(j ->> 'processInstanceId', '') IN ('', 'null')"""

DECODE_TOPIC_MESSAGES = _MESSAGE_OBJECTS + f"""
SELECT topic, msg_offset,
       j ->> 'processInstanceId' AS "processInstanceId",
       j ->> 'variableName' AS "variableName",
       j ->> 'serializerName' AS "serializerName",
       {_json_int('revision', 'INTEGER')}, {_json_int('sequenceCounter', 'BIGINT')},
       {_json_int('timestamp', 'BIGINT')}, {_json_int('startTime', 'BIGINT')},
       {_json_int('endTime', 'BIGINT')},
       j ->> 'state' AS state,
       j ->> 'activityInstanceId' AS "activityInstanceId",
       j ->> 'eventType' AS "eventType"
FROM m WHERE valid"""

def _ingest_columns() -> str:
    seen, cols = set(), []
    for field in S.all_topic_fields():
        name = normalized_name(field)
        if name in seen:
            continue
        seen.add(name)
        owners = ", ".join(f"'{t}'" for t in S.TOPICS if field in S.TOPIC_FIELDS[t])
        cols.append(f"CASE WHEN topic IN ({owners}) THEN j ->> '{field}' END AS {name}")
    return ",\n       ".join(cols)


INGEST_MESSAGES_BATCH = _MESSAGE_OBJECTS + f"""
SELECT {_ingest_columns()},
       topic AS source_
FROM m
WHERE valid AND coalesce(j ->> 'processInstanceId', '') NOT IN ('', 'null')"""

def _json_fields(value_sql: str) -> str:
    """(key, scalar, text) rows of a JSON object without repeated keys, as a lateral unnest."""
    return f"""
  SELECT *, unnest(json_keys(j)) AS json_key
  FROM (SELECT *, CASE WHEN json_valid({value_sql}) THEN ({value_sql})::JSON END AS j FROM src)
  WHERE json_type(j) = 'OBJECT' AND len(json_keys(j)) = len(list_distinct(json_keys(j)))"""


DISCOVER_JSON_KEYS = f"""
WITH {UPDATES.strip()},
src AS (SELECT name_, value FROM updates),
fields AS ({_json_fields('value')})
SELECT DISTINCT name_, json_key, name_ || '_' || json_key AS column_name
FROM fields
WHERE json_type(j -> ('$."' || json_key || '"')) NOT IN ('OBJECT', 'ARRAY')"""

FLATTEN_JSON_VARIABLES = "WITH " + latest("proc_inst_id_") + f""",
src AS (SELECT * FROM latest
        WHERE name_ NOT IN (SELECT variable_name FROM var_settings WHERE use_variable = FALSE)),
fields AS ({_json_fields('value')})
SELECT proc_inst_id_, name_, name_ || '_' || json_key AS column_name,
       CASE WHEN json_type(j -> ('$."' || json_key || '"')) NOT IN ('OBJECT', 'ARRAY')
            THEN j ->> ('$."' || json_key || '"') END AS value
FROM fields"""

PROFILE_EVENT_LOG = f"""
WITH {UPDATES.strip()},
named AS (SELECT * FROM updates WHERE name_ <> 'null' AND NOT starts_with(name_, '_CORRELATION_ID_')),
t AS (
  SELECT name_, list_sort(list_distinct(list(var_type_) FILTER (WHERE var_type_ IS NOT NULL
                                                               AND var_type_ NOT IN ('', 'null')))) AS types
  FROM named GROUP BY name_
),
src AS (SELECT name_, text2_ FROM named),
fields AS ({_json_fields('text2_')})
SELECT 'column' AS kind, column_name AS name, 'string' AS type FROM (DESCRIBE event_log)
WHERE column_name NOT IN ('name_', 'var_type_', 'rev_', 'long_', 'double_', 'text_', 'text2_', 'timestamp_',
                          'sequence_counter_', 'variable_instance_id_', 'source_', 'proc_inst_id_')
UNION ALL
SELECT 'variable', name_, CASE
    WHEN len(types) = 0 THEN 'string'
    WHEN len(types) = 1 THEN types[1]
    WHEN len(list_filter(types, lambda x: x NOT IN ('integer', 'long', 'double'))) = 0 THEN
      CASE WHEN list_contains(types, 'double') THEN 'double'
           WHEN list_contains(types, 'long') THEN 'long' ELSE 'integer' END
    ELSE 'string' END
FROM t
UNION ALL
SELECT DISTINCT 'json_key', name_ || '_' || json_key, 'string' FROM fields
WHERE json_type(j -> ('$."' || json_key || '"')) NOT IN ('OBJECT', 'ARRAY')"""

# Date patterns the statements below can read, with a regular expression for the leading text
# they match and the strptime equivalent.
DATE_FORMATS = {
    "yyyy-MM": (r"[0-9]{4}-[0-9]{2}", "%Y-%m"),
    "yyyy-MM-dd": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    "yyyy-MM-dd HH:mm": (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M"),
    "yyyy-MM-dd HH:mm:ss": (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    "dd.MM.yyyy": (r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", "%d.%m.%Y"),
    "dd.MM.yyyy HH:mm": (r"[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}", "%d.%m.%Y %H:%M"),
    "yyyyMMdd": (r"[0-9]{8}", "%Y%m%d"),
}


def parsed_text(value: str, fmt: str) -> str:
    """Timestamp of the longest leading part of ``value`` matching the row's ``fmt`` (a known pattern)."""
    cases = " ".join(
        f"WHEN {fmt} = '{name}' THEN try_strptime(nullif(regexp_extract({value}, '^({rx})', 1), ''), '{py}')"
        for name, (rx, py) in DATE_FORMATS.items())
    plain = f"try_strptime(nullif(regexp_extract({value}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), ''), '%Y-%m-%d')"
    return f"(CASE WHEN {fmt} IS NULL THEN {plain} {cases} END)"


_TYPED_LATEST = "WITH " + latest("proc_inst_id_") + """,
typed AS (
  SELECT l.*, s.variable_type, s.parse_format,
         regexp_full_match(l.value, '-?[0-9]+') AND TRY_CAST(l.value AS BIGINT) IS NOT NULL AS is_epoch
  FROM latest l JOIN var_settings s ON l.name_ = s.variable_name
)"""

PARSE_DATE_VARIABLES = _TYPED_LATEST + f"""
SELECT proc_inst_id_, name_, value,
  CASE WHEN is_epoch THEN DATE '1970-01-01' + TRY_CAST(floor(TRY_CAST(value AS BIGINT) / 86400000.0) AS INTEGER)
       ELSE CAST({parsed_text('value', 'parse_format')} AS DATE) END AS value_date
FROM typed WHERE variable_type = 'date'"""

PARSE_TIMESTAMP_VARIABLES = _TYPED_LATEST + f"""
SELECT proc_inst_id_, name_, value,
  CASE WHEN is_epoch THEN TIMESTAMP '1970-01-01' + to_seconds(CAST(trunc(TRY_CAST(value AS HUGEINT) / 1000) AS BIGINT))
       WHEN parse_format IS NULL THEN NULL
       ELSE {parsed_text('value', 'parse_format')} END AS value_ts
FROM typed WHERE variable_type = 'timestamp'"""

_CAST = _TYPED_LATEST.replace("s.variable_type,", """CASE WHEN s.variable_type = 'float' THEN 'double'
              WHEN s.variable_type IN ('boolean', 'integer', 'long', 'double', 'date', 'timestamp')
              THEN s.variable_type ELSE 'string' END AS variable_type,""")

CAST_LATEST_VALUES = _CAST + f""",
casted AS (
  SELECT proc_inst_id_, name_, value, variable_type AS type,
    CASE WHEN variable_type = 'boolean' THEN
      CASE WHEN lower(value) IN ('1', 't', 'true', 'y', 'yes') THEN TRUE WHEN lower(value) IN ('0', 'f', 'false', 'n', 'no') THEN FALSE END END AS as_boolean,
    CASE WHEN variable_type IN ('integer', 'long') THEN
      TRY_CAST(trunc(TRY_CAST(value AS DECIMAL(38, 9))) AS BIGINT) END AS as_long,
    CASE WHEN variable_type = 'double' THEN TRY_CAST(value AS DOUBLE) END AS as_double,
    CASE WHEN variable_type = 'date' THEN
      CASE WHEN is_epoch THEN DATE '1970-01-01' + TRY_CAST(floor(TRY_CAST(value AS BIGINT) / 86400000.0) AS INTEGER)
           ELSE CAST({parsed_text('value', 'parse_format')} AS DATE) END END AS as_date,
    CASE WHEN variable_type = 'timestamp' THEN
      CASE WHEN is_epoch THEN TIMESTAMP '1970-01-01' + to_seconds(CAST(trunc(TRY_CAST(value AS HUGEINT) / 1000) AS BIGINT))
           WHEN parse_format IS NULL THEN NULL
           ELSE {parsed_text('value', 'parse_format')} END END AS as_timestamp,
    CASE WHEN variable_type = 'string' THEN value END AS as_text
  FROM typed
)"""

CAST_LATEST_VALUES_ROWS = CAST_LATEST_VALUES + """
SELECT proc_inst_id_, name_, type, as_boolean, as_long, as_double, as_date, as_timestamp, as_text FROM casted"""

AUDIT_CASTS = CAST_LATEST_VALUES + """
SELECT name_, min(type) AS type,
  count(*) FILTER (WHERE value IS NOT NULL AND value <> '') AS n_values,
  count(*) FILTER (WHERE value IS NOT NULL AND value <> '' AND as_boolean IS NULL AND as_long IS NULL
                   AND (as_double IS NULL) AND as_date IS NULL AND as_timestamp IS NULL
                   AND as_text IS NULL) AS n_failed,
  count(*) FILTER (WHERE value IS NOT NULL AND value <> '' AND as_boolean IS NULL AND as_long IS NULL
                   AND (as_double IS NULL) AND as_date IS NULL AND as_timestamp IS NULL
                   AND as_text IS NULL) > 0 AS cast_error
FROM casted GROUP BY name_"""

ROOT_PROCESS_INSTANCES = f"""
WITH RECURSIVE
ids AS (SELECT DISTINCT proc_inst_id_ AS id FROM proc_hist WHERE {NON_BLANK}),
parents AS (
  SELECT proc_inst_id_ AS id, min(super_process_instance_id_) AS parent FROM proc_hist
  WHERE {NON_BLANK} AND super_process_instance_id_ IS NOT NULL AND super_process_instance_id_ <> ''
  GROUP BY proc_inst_id_
),
walk(id, cur, depth, path, state) AS (
  SELECT id, id, 0, [id], 'go' FROM ids
  UNION ALL
  SELECT w.id, p.parent, w.depth + 1, list_append(w.path, p.parent),
         CASE WHEN list_contains(w.path, p.parent) THEN 'cycle'
              WHEN i.id IS NULL THEN 'outside' ELSE 'go' END
  FROM walk w JOIN parents p ON p.id = w.cur LEFT JOIN ids i ON i.id = p.parent
  WHERE w.state = 'go'
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC) = 1)
SELECT id AS proc_inst_id_,
  CASE WHEN state = 'cycle' THEN list_min(list_slice(path, list_position(path, cur), len(path))) ELSE cur END AS root_id,
  CASE WHEN state = 'cycle' THEN NULL ELSE CAST(depth AS INTEGER) END AS depth
FROM last"""

RESULT_PREVIEW = f"SELECT * FROM ({AGGREGATE_PROCESS_INSTANCES}) ORDER BY proc_inst_id_ LIMIT 100"

STREAM_INSTANCE_STATES = f"""
SELECT proc_inst_id_,
  CASE WHEN bool_or(coalesce(state_ = 'COMPLETED', FALSE)) THEN 'COMPLETED' ELSE 'ACTIVE' END AS state_,
  count(*) AS n_events,
  CAST(max(greatest({num('timestamp_')}, {num('start_time_')}, {num('end_time_')})) AS BIGINT) AS last_event_ms
FROM event_log WHERE {NON_BLANK} GROUP BY proc_inst_id_"""

LOG_PROCESS_TABLE_SCHEMA = """
WITH attributes AS (
  SELECT column_name AS name, CASE WHEN c.hash_column THEN 'string' ELSE coalesce(c.column_type, 'string') END AS kind
  FROM (DESCRIBE event_log) LEFT JOIN column_settings c USING (column_name)
  WHERE column_name NOT IN ('name_', 'var_type_', 'rev_', 'long_', 'double_', 'text_', 'text2_', 'timestamp_', 'sequence_counter_', 'variable_instance_id_', 'source_')
    AND (column_name IN ('proc_inst_id_', 'state_') OR coalesce(c.use_column, TRUE))
),
names AS (
  SELECT DISTINCT coalesce(m.new_name, e.name_) AS name
  FROM event_log e LEFT JOIN name_map m ON e.name_ = m.old_name AND m.old_name <> '' AND m.new_name <> ''
  WHERE source_ = 'variableUpdate' AND name_ <> 'null' AND NOT starts_with(name_, '_CORRELATION_ID_')
    AND proc_inst_id_ IS NOT NULL AND proc_inst_id_ NOT IN ('', 'null')
    AND name_ NOT IN (SELECT variable_name FROM var_settings WHERE NOT use_variable)
),
variables AS (
  SELECT n.name, coalesce(s.variable_type, 'string') AS kind FROM names n LEFT JOIN var_settings s ON s.variable_name = n.name
),
fields AS (
  SELECT v.name || '_' || k AS name FROM variables v, unnest(['name', 'age', 'score', 'vip', 'comment']) AS t(k) WHERE v.kind = 'json'
),
typed AS (
  SELECT * FROM attributes
  UNION ALL SELECT * FROM variables
  UNION ALL SELECT name || '_rev', 'integer' FROM variables
  UNION ALL SELECT f.name, coalesce(s.variable_type, 'string') FROM fields f LEFT JOIN var_settings s ON s.variable_name = f.name
)
SELECT replace(name, ' ', '_') AS column_name,
  CASE kind WHEN 'integer' THEN 'int' WHEN 'long' THEN 'bigint' WHEN 'double' THEN 'double' WHEN 'float' THEN 'double'
            WHEN 'boolean' THEN 'boolean' WHEN 'date' THEN 'date' WHEN 'timestamp' THEN 'timestamp' ELSE 'string' END AS type
FROM typed WHERE name NOT IN (SELECT variable_name FROM var_settings WHERE NOT use_variable)"""

ORDERED_ACTIVITY_INSTANCES = f"""
SELECT row_number() OVER (ORDER BY start_time_ NULLS FIRST, proc_inst_id_, act_inst_id_) AS position, *
FROM ({AGGREGATE_ACTIVITY_INSTANCES})"""

REPLAY_TOPIC_ARCHIVE = """
SELECT topic, partition_no, count(*) AS n_messages, CAST(sum(strlen(value)) AS BIGINT) AS value_bytes, max(msg_offset) + 1 AS next_offset
FROM (SELECT DISTINCT topic, partition_no, msg_offset, value FROM messages) GROUP BY topic, partition_no"""

ORACLE_SQL: dict[str, str] = {
    "drop_blank_instances": DROP_BLANK_INSTANCES,
    "remove_configured_columns": REMOVE_CONFIGURED_COLUMNS,
    "sanitize_column_names": SANITIZE_COLUMN_NAMES,
    "filter_definition": FILTER_DEFINITION,
    "filter_rows_required": FILTER_ROWS_REQUIRED,
    "reduce_process_columns": REDUCE_PROCESS_COLUMNS,
    "reduce_activity_columns": REDUCE_ACTIVITY_COLUMNS,
    "filter_configured_variables": FILTER_CONFIGURED_VARIABLES,
    "rename_variables": RENAME_VARIABLES,
    "decode_update_values": DECODE_UPDATE_VALUES,
    "variable_names": VARIABLE_NAMES,
    "variable_type_census": VARIABLE_TYPE_CENSUS,
    "resolve_variable_types": RESOLVE_VARIABLE_TYPES,
    "variable_type_conflicts": VARIABLE_TYPE_CONFLICTS,
    "latest_process_variables": LATEST_PROCESS_VARIABLES,
    "latest_activity_variables": LATEST_ACTIVITY_VARIABLES,
    "pivot_process_variables": PIVOT_PROCESS_VARIABLES,
    "compact_event_log": COMPACT_EVENT_LOG,
    "instance_variable_snapshot": INSTANCE_VARIABLE_SNAPSHOT,
    "approval_label": APPROVAL_LABEL,
    "aggregate_process_instances": AGGREGATE_PROCESS_INSTANCES,
    "aggregate_activity_instances": AGGREGATE_ACTIVITY_INSTANCES,
    "process_attributes": PROCESS_ATTRIBUTES,
    "activity_attributes": ACTIVITY_ATTRIBUTES,
    "stateless_process_instances": STATELESS_PROCESS_INSTANCES,
    "process_instances_with_attributes": PROCESS_INSTANCES_WITH_ATTRIBUTES,
    "cut_history_at_marker": CUT_HISTORY_AT_MARKER,
    "fill_activity_history": FILL_ACTIVITY_HISTORY,
    "table_counts": TABLE_COUNTS,
    "hash_columns": HASH_COLUMNS,
    "epoch_text_values": EPOCH_TEXT_VALUES,
    "unmatched_configuration_names": UNMATCHED_CONFIGURATION_NAMES,
    "history_export_rows": HISTORY_EXPORT_ROWS,
    "export_variable_snapshot": EXPORT_VARIABLE_SNAPSHOT,
    "write_result_json": AGGREGATE_PROCESS_INSTANCES,
    "write_result_csv": AGGREGATE_PROCESS_INSTANCES,
    "replay_topic_archive": REPLAY_TOPIC_ARCHIVE,
    "undecodable_messages": UNDECODABLE_MESSAGES,
    "decode_topic_messages": DECODE_TOPIC_MESSAGES,
    "ingest_messages_batch": INGEST_MESSAGES_BATCH,
    "discover_json_keys": DISCOVER_JSON_KEYS,
    "profile_event_log": PROFILE_EVENT_LOG,
    "root_process_instances": ROOT_PROCESS_INSTANCES,
    "parse_date_variables": PARSE_DATE_VARIABLES,
    "cast_latest_values": CAST_LATEST_VALUES_ROWS,
    "audit_casts": AUDIT_CASTS,
    "parse_timestamp_variables": PARSE_TIMESTAMP_VARIABLES,
    "flatten_json_variables": FLATTEN_JSON_VARIABLES,
    "ingest_messages_available_now": INGEST_MESSAGES_BATCH,
    "ingest_messages_continuous": INGEST_MESSAGES_BATCH,
    "result_preview": RESULT_PREVIEW,
    "upsert_process_snapshot": INSTANCE_VARIABLE_SNAPSHOT,
    "stream_instance_states": STREAM_INSTANCE_STATES,
    "stream_latest_variables": LATEST_PROCESS_VARIABLES,
}
