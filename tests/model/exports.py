"""Reference model for the export and envelope jobs, with table rows represented as dicts."""

from collections import Counter

from tests.model import values
from tests.model.enrichment import enrich_logs_asof, latest, profile_text
from tests.model.inactivity import build_inactivity_reports
from tests.model.tables import WEEK
from tests.model.transforms import dropped, matches_filter


def is_loadable(record):
    return record.is_object and values.has_valid_column_names(record.fields)


def cells(record):
    return {values.to_column_name(name): record.text(name) for name in record.fields}


def row_json(row):
    return values.compact(
        {name: row[name] for name in sorted(row) if row[name] is not None}
    )


def to_export_rows(records):
    return [(row_json(cells(r)),) for r in records if is_loadable(r)]


def wrap_in_envelope(record):
    if not record.is_object:
        return record.record_value
    fields = [{"type": "string", "field": name} for name in record.fields]
    schema = {"type": "struct", "fields": fields, "optional": False}
    payload = {name: record.text(name) for name in record.fields}
    return values.compact({"schema": schema, "payload": payload})


def unwrapped(record):
    """Return an envelope's payload keyed by column name, or the rejection reason if invalid."""
    if not record.is_object:
        return "not_object"
    if set(record.fields) != {"schema", "payload"}:
        return "no_envelope"
    schema = record.fields["schema"]
    payload = record.fields["payload"]
    if not isinstance(schema, dict) or schema.get("type") != "struct":
        return "bad_schema"
    fields = schema.get("fields")
    if not isinstance(fields, list) or not all(
        isinstance(f, dict)
        and f.get("type") == "string"
        and isinstance(f.get("field"), str)
        for f in fields
    ):
        return "bad_schema"
    names = [field["field"] for field in fields]
    if not values.has_valid_column_names(names):
        return "bad_name"
    if not isinstance(payload, dict) or not all(
        isinstance(payload.get(n), str) for n in names
    ):
        return "bad_payload"
    return {values.to_column_name(name): payload[name] for name in names}


def _get_payments(t):
    return [r for r in t.services if r.topic == "payments"]


def export_table_job(t):
    return to_export_rows(t.logs)


def export_all_topics(t):
    return [
        (f"{r.topic}_processed", row_json(cells(r)))
        for r in t.services
        if is_loadable(r)
    ]


def export_sink_lifecycle(t):
    running_sinks = {}
    start_counts = Counter()
    stopped_at = {}
    for req in sorted(t.requests, key=lambda req: (req.requested_at, req.request_id)):
        if req.route == "create_sink" and None not in (req.sink_name, req.topic):
            if req.sink_name not in running_sinks:
                running_sinks[req.sink_name] = req.topic
                start_counts[req.sink_name, req.topic] += 1
        elif req.route == "delete_sink" and req.sink_name in running_sinks:
            stopped_at[req.sink_name, running_sinks.pop(req.sink_name)] = (
                req.requested_at
            )
    for (name, topic), count in start_counts.items():
        is_running = running_sinks.get(name) == topic
        loadable_flags = [
            is_loadable(r)
            for r in t.services
            if r.topic == topic
            and (is_running or r.record_time < stopped_at[name, topic])
        ]
        yield name, topic, count, is_running, loadable_flags.count(
            True
        ), loadable_flags.count(False)


def export_evolve_existing_table(t):
    return [(row_json(row),) for row in t.payments] + to_export_rows(_get_payments(t))


def export_upsert_by_key(t):
    rows = [cells(r) for r in _get_payments(t) if is_loadable(r)]
    latest_by_key = {row["payment_id"]: row for row in rows if "payment_id" in row}
    unmatched_rows = {
        (row_json(row),) for row in t.payments if row["payment_id"] not in latest_by_key
    }
    return [*unmatched_rows, *((row_json(row),) for row in latest_by_key.values())]


def wrap_envelopes_job(t):
    return [
        (f"{r.topic}_processed", *r.with_value(wrap_in_envelope(r)).message)
        for r in t.services
    ]


def load_envelopes_job(t):
    return [
        (row_json(row),) for row in map(unwrapped, t.envelopes) if isinstance(row, dict)
    ]


def export_through_envelopes(t):
    return to_export_rows(_get_payments(t))


def stringify_records(t):
    for r in t.services:
        stringified = values.compact({name: r.text(name) for name in r.fields})
        yield r.topic, *(r.with_value(stringified) if r.is_object else r).message


def envelope_rejects(t):
    for r in t.envelopes:
        if isinstance(reason := unwrapped(r), str):
            yield *r.id, r.record_value, reason


def enrich_filter_drop_export(t):
    return to_export_rows(
        r.with_value(dropped(r.record_value, ["ip"]))
        for r in enrich_logs_asof(t, ["tier"])
        if matches_filter(r, "tier", "=", "gold")
        and matches_filter(r, "amount", ">=", "50")
    )


def inactive_users_enrich_export(t):
    profiles = latest(t)
    for user, last_active, _ in build_inactivity_reports(t, WEEK):
        profile = profiles.get(user)
        if profile_text(profile, "opt_in") == "true":
            yield user, str(last_active), profile_text(profile, "email"), profile_text(
                profile, "tier"
            )
