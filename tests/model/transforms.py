"""Record-level reference model for the filter, drop-field and reshaping jobs."""

import operator

from tests.model import values
from tests.model.enrichment import enrich_logs_asof
from tests.model.inactivity import build_inactivity_reports
from tests.model.tables import group_by_user, to_date, deduplicate

_COMPARISONS = {
    ">": operator.gt,
    "<": operator.lt,
    ">=": operator.ge,
    "<=": operator.le,
}


def dropped(value, field_names):
    kind, content = values.parse(value)
    if kind == "object":
        return values.compact(
            {name: v for name, v in content.items() if name not in field_names}
        )
    if kind == "not_object":
        return values.compact(content)
    return "null" if kind == "blank" else value


def matches_filter(record, field, comparison, operand):
    field_text = record.text(field)
    if field_text is None or operand is None:
        return False
    if comparison == "=":
        return field_text == operand
    operands = values.number(field_text), values.number(operand)
    return (
        comparison in _COMPARISONS
        and None not in operands
        and _COMPARISONS[comparison](*operands)
    )


def drop_field_job(t):
    return [r.with_value(dropped(r.record_value, ["ip"])).message for r in t.logs]


def drop_fields_backfill(t):
    field_names = [req.field_name for req in t.requests if req.route == "delete_column"]
    return [r.with_value(dropped(r.record_value, field_names)).message for r in t.logs]


def filter_text_job(t):
    return [r.message for r in t.logs if matches_filter(r, "action", "=", "purchase")]


def filter_number_job(t):
    return [r.message for r in t.logs if matches_filter(r, "amount", ">", "100")]


def filter_field_present(t):
    return [r.message for r in t.logs if "coupon" in r.fields]


def filter_rules_fanout(t):
    return [
        (req.request_id, *r.message)
        for req in t.requests
        for r in t.logs
        if req.route == "filter"
        and matches_filter(r, req.field_name, req.comparison, req.operand)
    ]


def job_parameters(req):
    return {
        "add_column": (req.field_name,),
        "delete_column": (req.field_name,),
        "filter": (req.field_name, req.comparison, req.operand),
        "inactivity": (req.idle_seconds,),
    }.get(req.route)


def run_requested_jobs(t):
    jobs = {}
    for req in t.requests:
        parameters = job_parameters(req)
        if parameters and None not in parameters:
            jobs.setdefault((req.route, parameters), req)
    for (route, parameters), req in jobs.items():
        if route == "add_column":
            output_topic = f"add_stream_{req.field_name}"
            output = [r.record_value for r in enrich_logs_asof(t, parameters)]
        elif route == "delete_column":
            output_topic = f"delete_stream_{req.field_name}"
            output = [dropped(r.record_value, parameters) for r in t.logs]
        elif route == "filter":
            output_topic = f"filter_stream_{req.operand}"
            output = [r.record_value for r in t.logs if matches_filter(r, *parameters)]
        else:
            output_topic = f"breakaway_stream_{req.idle_seconds}sec"
            output = [
                value for _, _, value in build_inactivity_reports(t, req.idle_seconds)
            ]
        yield req.request_id, route, output_topic, len(output), sum(
            len(value or "") for value in output
        )


def archive_and_replay_topic(t):
    return [
        (to_date(r.second), *r.id, r.record_time, r.record_key, r.record_value)
        for r in t.logs
    ]


def rekey_by_user(t):
    for user, records in group_by_user(deduplicate(t.logs)).items():
        for position, r in enumerate(records, 1):
            yield *r.id, user, position, r.record_value


def flatten_fields(t):
    for r in deduplicate(t.services):
        for position, (name, content) in enumerate(r.fields.items(), 1):
            yield r.topic, *r.id, position, name, values.json_type(
                content
            ), values.text(content)


def typed_activity_table(t):
    for r in deduplicate(t.logs):
        if r.is_object:
            texts = r.text("action"), r.text("page")
            numbers = values.finite(r.text("amount")), values.finite(
                r.text("duration_ms")
            )
            yield *r.id, to_date(r.second), r.user, r.activity, *texts, *numbers
