"""Column names and field lists of the workflow-history data model.

The event log is a sparse union of three event kinds (process lifecycle,
activity lifecycle and variable updates) told apart by ``source_``.  While
processing, every column is text; types come back in the last step.
"""

from __future__ import annotations

# Event kinds, which are also the topic names of the message broker.
PROCESS_INSTANCE = "processInstance"
ACTIVITY_INSTANCE = "activityInstance"
VARIABLE_UPDATE = "variableUpdate"
TOPICS = (PROCESS_INSTANCE, ACTIVITY_INSTANCE, VARIABLE_UPDATE)

INSTANCE = "proc_inst_id_"
ACTIVITY = "act_inst_id_"
SOURCE = "source_"
NAME = "name_"
VAR_TYPE = "var_type_"
REV = "rev_"
STATE = "state_"
TIMESTAMP = "timestamp_"
SEQUENCE = "sequence_counter_"
START = "start_time_"
END = "end_time_"
DURATION = "duration_"
ACTIVITY_ID = "activity_id_"
DEFINITION_ID = "proc_def_id_"

# Value slots of a variable update.
VALUE_SLOTS = ("long_", "double_", "text_", "text2_")

# Columns that process-level processing needs (the rest are pass-through attributes).
PROCESS_REQUIRED = (INSTANCE, NAME, VAR_TYPE, REV, STATE, "long_", "double_", "text_", "text2_", SOURCE)
# Ordering columns, present in logs ingested from a stream.
ORDERING = (TIMESTAMP, SEQUENCE)
# Extra columns that activity-level processing needs.
ACTIVITY_REQUIRED = (ACTIVITY, START, END, DURATION, ACTIVITY_ID)

# Columns that never count as pass-through attributes of an instance.
NOT_ATTRIBUTES = (NAME, VAR_TYPE, REV, "long_", "double_", "text_", "text2_",
                  TIMESTAMP, SEQUENCE, "variable_instance_id_", SOURCE, INSTANCE)

# Type names and the value slot each one is stored in; anything else (and NULL) lives in text2_.
TEXT_SLOT_TYPES = ("string", "null")
LONG_SLOT_TYPES = ("boolean", "integer", "long", "date")
DOUBLE_SLOT_TYPES = ("double",)

# Numeric types that widen into one another, narrowest first.
WIDENING_ORDER = ("integer", "long", "double")

# Variables whose names start with this prefix are engine-internal correlation keys.
CORRELATION_PREFIX = "_CORRELATION_ID_"

# Aliases applied after camelCase names are turned into snake_case_ names.
FIELD_ALIASES = {
    "process_instance_id_": "proc_inst_id_",
    "duration_in_millis_": "duration_",
    "variable_name_": "name_",
    "long_value_": "long_",
    "double_value_": "double_",
    "text_value_": "text_",
    "complex_value_": "text2_",
    "serializer_name_": "var_type_",
    "revision_": "rev_",
    "process_definition_key_": "proc_def_key_",
    "process_definition_id_": "proc_def_id_",
    "activity_instance_id_": "act_inst_id_",
}

# Message fields per topic, as the workflow engine publishes them.
SHARED_FIELDS = (
    "id", "processInstanceId", "executionId", "processDefinitionId", "processDefinitionKey",
    "processDefinitionName", "processDefinitionVersion", "caseInstanceId", "caseExecutionId",
    "caseDefinitionId", "caseDefinitionKey", "caseDefinitionName", "eventType", "sequenceCounter",
)
PROCESS_FIELDS = SHARED_FIELDS + (
    "durationInMillis", "startTime", "endTime", "businessKey", "startUserId",
    "superProcessInstanceId", "superCaseInstanceId", "deleteReason", "endActivityId",
    "startActivityId", "tenantId", "state",
)
VARIABLE_FIELDS = SHARED_FIELDS + (
    "activityInstanceId", "taskId", "timestamp", "tenantId", "userOperationId", "revision",
    "variableName", "variableInstanceId", "scopeActivityInstanceId", "serializerName",
    "longValue", "doubleValue", "textValue", "complexValue",
)
ACTIVITY_FIELDS = (
    "activityInstanceId", "id", "parentActivityInstanceId", "processDefinitionKey",
    "processDefinitionId", "processInstanceId", "executionId", "activityId", "taskId",
    "callProcessinstanceId", "callCaseInstanceId", "activityName", "activityType", "taskAssignee",
    "startTime", "endTime", "durationInMillis", "activityInstanceState", "eventType",
    "sequenceCounter",
)
TOPIC_FIELDS = {
    PROCESS_INSTANCE: PROCESS_FIELDS,
    VARIABLE_UPDATE: VARIABLE_FIELDS,
    ACTIVITY_INSTANCE: ACTIVITY_FIELDS,
}


def all_topic_fields(topics=TOPICS) -> list[str]:
    """Union of the fields of the given topics, in first-seen order."""
    seen: dict[str, None] = {}
    for topic in (PROCESS_INSTANCE, VARIABLE_UPDATE, ACTIVITY_INSTANCE):
        if topic in topics:
            for field in TOPIC_FIELDS[topic]:
                seen.setdefault(field, None)
    return list(seen)


# Typed columns of the flat history export (process history joined to variable history).
HISTORY_EXPORT_TYPES = {
    "start_time_": "timestamp",
    "end_time_": "timestamp",
    "duration_": "bigint",
    "rev_": "int",
    "double_": "double",
    "long_": "bigint",
}

# Columns both halves of the history export carry; the process side wins.
HISTORY_SHARED = ("id_", "proc_inst_id_", "proc_def_key_", "proc_def_id_", "case_inst_id_",
                  "tenant_id_", "state_")
