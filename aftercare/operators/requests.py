"""JSON parsing of scoring requests and serialization of their responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from aftercare.functions.parsing import normalize_keyword, as_label, as_number
from aftercare.operators.frames import with_columns_no_pushdown
from aftercare.tasks import TASKS, Task

# Request body fields. Those in TEXT_FIELDS are strings and the rest are numeric.
FIELDS = (
    "patient_id hadm_id age gender admission_type duration_days discharge_location "
    "sbp_mean spo2_mean hr_mean creatinine_mean wbc_mean icd_chapter_09 icd_chapter_10"
).split()
TEXT_FIELDS = frozenset(
    {"patient_id", "hadm_id", "gender", "admission_type", "discharge_location"}
)

# Maps request fields to Gold column names where they differ.
FEATURE_NAMES = {
    "duration_days": "length_of_stay_days",
    "icd_chapter_09": "icd10_chap_09",
    "icd_chapter_10": "icd10_chap_10",
}

REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, task string, body string"
)

# Composite key of the response to a request for one discharge option.
OPTION_KEY = ["request_id", "task", "discharge_option"]

# Parse every field as a string, so a type mismatch invalidates only that field rather than the whole body.
_BODY_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: string' for name in [*FIELDS, '_seal'])}>>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_requests(raw_requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, parse their bodies into typed fields and add a ``status``.

    The status is ``bad_json`` if the body is not exactly one JSON object, else ``bad_task`` if the task
    is unknown, else ``ok``. Also supports streaming DataFrames.
    """
    # ``from_json`` ignores anything after the first value. To detect trailing text, wrap the body in an array
    # followed by a sentinel: the second element matches the sentinel only if nothing trails the first value.
    sentinel = xxhash64("body").cast("string")
    wrapped_body = concat(lit("["), "body", lit(',{"_seal":"'), sentinel, lit('"}]'))
    requests = with_columns_no_pushdown(
        raw_requests.dropDuplicates(["request_id"]),
        elements=from_json(wrapped_body, _BODY_SCHEMA, _STRICT_JSON),
    )
    is_valid = get("elements", 1)["_seal"] == sentinel
    requests = requests.withColumns(
        {
            "fields": when(is_valid, get("elements", 0)),
            "task": normalize_keyword("task"),
        }
    )
    status = (
        when(col("fields").isNull(), "bad_json")
        .when(col("task").isin([task.name for task in TASKS]), "ok")
        .otherwise("bad_task")
    )
    flattened = requests.select(
        "request_id", "requested_at", "body", "task", status.alias("status"), "fields.*"
    )
    return flattened.drop("_seal").withColumns(
        {name: as_number(name) for name in FIELDS if name not in TEXT_FIELDS}
    )


def get_accepted_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the valid requests, with feature names and category values normalized to match Gold."""
    categories = {
        name: as_label(name) for name in ("admission_type", "discharge_location")
    }
    return (
        parsed_df.filter("status = 'ok'")
        .drop("body")
        .withColumns(categories)
        .withColumnsRenamed(FEATURE_NAMES)
    )


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid requests, with their body and rejection reason."""
    return parsed_df.filter("status <> 'ok'").selectExpr(
        "request_id", "requested_at", "task", "body", "status AS reason"
    )


def serialize_responses(
    responses: DataFrame, tasks: Sequence[Task] = TASKS
) -> DataFrame:
    """Serialize each response to client-facing JSON, with field names based on the task's horizon and time unit.

    A readmission response has ``risk_30d``, ``rmst_30d`` and curves by ``day``; a mortality response has
    ``risk_12m``, ``rmst_12m`` and curves by ``month``, unless ``tasks`` specifies a different grid.
    """
    return responses.select(
        _build_response_json(responses.columns, tasks).alias("document")
    )


def serialize_what_if_responses(
    responses: DataFrame, tasks: Sequence[Task] = TASKS
) -> DataFrame:
    """Build one JSON document per request, with its responses as ``options`` in :func:`serialize_responses` format.

    Input already partitioned by request and sorted by :data:`OPTION_KEY` is not shuffled or sorted again.
    """
    *request_keys, order_column = OPTION_KEY
    window = Window.partitionBy(*request_keys).orderBy(order_column)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    option_json = _build_response_json(
        [name for name in responses.columns if name not in request_keys], tasks
    )
    with_options = responses.select(
        *OPTION_KEY, option_json.alias("option")
    ).withColumns(
        {
            "options": collect_list("option").over(unbounded_window),
            "place": row_number().over(window),
        }
    )
    per_request = with_options.filter("place = 1").withColumn(
        "options", array_join(sort_array("options"), ",")
    )
    template = '{"request_id":%d,"task":"%s","options":[%s]}'
    return per_request.select(
        format_string(template, *request_keys, "options").alias("document")
    )


def _build_response_json(columns: Sequence[str], tasks: Sequence[Task]) -> Column:
    def build_task_json(task: Task) -> Column:
        fields = {name: col(name) for name in columns}
        for name in ("risk", "rmst"):
            fields[name] = fields[name].alias(f"{name}_{task.horizon_name}")
        for name, value_field in (
            ("survival_function", "s_t"),
            ("hazard_function", "h_t"),
        ):
            fields[name] = (
                fields[name]
                .cast(f"array<struct<{task.grid_unit}: int, {value_field}: double>>")
                .alias(name)
            )
        return when(col("task") == task.name, to_json(struct(*fields.values())))

    return coalesce(*map(build_task_json, tasks), lit(None).cast("string"))
