"""Reference model for the data quality and topic profiling jobs."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise

from tests.model import values
from tests.model.tables import group_by, deduplicate, to_week_start
from tests.model.transforms import job_parameters


def get_quarantine_reason(record):
    if not record.is_object:
        return record.kind
    if "user" not in record.fields:
        return "no_user"
    if record.fields["user"] is None or record.user == "":
        return "bad_user"
    if "timestamp" not in record.fields:
        return "no_timestamp"
    if values.number(record.text("timestamp")) is None or record.activity <= 0:
        return "bad_timestamp"
    return "future_timestamp" if record.activity > record.second + 300 else None


def quarantine_bad_records(t):
    return [
        (*r.message, get_quarantine_reason(r))
        for r in t.logs
        if get_quarantine_reason(r)
    ]


def drop_resent_records(t):
    for duplicates in group_by(
        deduplicate(t.logs), lambda r: (r.record_key, r.record_value)
    ).values():
        yield duplicates[0].message
        for previous, current in pairwise(duplicates):
            if current.record_time - previous.record_time > timedelta(hours=1):
                yield current.message


def hourly_stream_health(t):
    rows_by_hour = group_by(
        t.logs, lambda r: r.record_time.replace(minute=0, second=0, microsecond=0)
    )
    for hour, rows in rows_by_hour.items():
        yield (
            hour,
            len(rows),
            sum(not r.is_object for r in rows),
            sum(r.is_object and "user" not in r.fields for r in rows),
            sum(0 < r.activity < r.second - 3600 for r in rows),
            sum(r.activity > r.second + 300 for r in rows),
        )


def topic_delivery_audit(t):
    sources = {
        "activity_logs": t.logs,
        "profile_updates": t.profiles,
        "service_records": t.services,
        "sink_envelopes": t.envelopes,
    }
    for source, table in sources.items():
        for (topic, partition), rows in group_by(
            table, lambda r: (r.topic, r.record_partition)
        ).items():
            records = sorted(deduplicate(rows), key=lambda r: r.record_offset)
            yield (
                source,
                source if topic is None else topic,
                partition,
                len(rows),
                len(records),
                records[0].record_offset,
                records[-1].record_offset,
                sum(
                    b.record_offset > a.record_offset + 1 for a, b in pairwise(records)
                ),
                sum(b.record_time < a.record_time for a, b in pairwise(records)),
            )


def review_job_requests(t):
    seen = set()
    for req in t.requests:
        parameters = job_parameters(req)
        if not parameters:
            continue
        records = t.profiles if req.route == "add_column" else t.logs
        row_count = (
            None
            if req.route == "inactivity"
            else sum(req.field_name in r.fields for r in records)
        )
        is_filter = req.route == "filter"
        if None in parameters:
            status = "incomplete"
        elif (req.route, parameters) in seen:
            status = "repeated"
        elif is_filter and req.comparison not in ("=", ">", "<", ">=", "<="):
            status = "unknown_comparison"
        elif is_filter and req.comparison != "=" and values.number(req.operand) is None:
            status = "bound_is_no_number"
        else:
            status = "field_never_sent" if row_count == 0 else "ok"
        seen.add((req.route, parameters))
        yield req.request_id, req.route, status, row_count


def discover_export_columns(t):
    record_fields = [(r, name) for r in deduplicate(t.services) for name in r.fields]
    columns = group_by(
        record_fields, lambda pair: (pair[0].topic, values.to_column_name(pair[1]))
    )
    for (topic, column), occurrences in columns.items():
        counts_by_record = Counter(r for r, _ in occurrences)
        yield (
            topic,
            column,
            len({name for _, name in occurrences}),
            len(counts_by_record),
            sum(count > 1 for count in counts_by_record.values()),
            max(len(r.text(name)) for r, name in occurrences),
            min(r.record_time for r in counts_by_record),
            0 < len(column) <= 64,
        )


def record_schema_versions(t):
    objects = [r for r in deduplicate(t.logs) if r.is_object]
    for field_names, records in group_by(
        objects, lambda r: values.compact(list(r.fields))
    ).items():
        yield field_names, len(records), records[0].record_time, records[-1].record_time


def _get_dominant_types(records):
    counts = Counter(
        (name, values.json_type(v)) for r in records for name, v in r.fields.items()
    )
    dominant_types = {}
    for name, field_type in sorted(counts, key=lambda pair: (-counts[pair], pair[1])):
        dominant_types.setdefault(name, field_type)
    return dominant_types


def field_type_drift(t):
    objects = [r for r in deduplicate(t.services) if r.is_object]
    for topic, records in group_by(objects, lambda r: r.topic).items():
        by_week = group_by(records, lambda r: to_week_start(r.second))
        for prev_week, week in pairwise(sorted(by_week)):
            old_types = _get_dominant_types(by_week[prev_week])
            new_types = _get_dominant_types(by_week[week])
            for name in {*old_types, *new_types}:
                if old_types.get(name) != new_types.get(name):
                    existing_field_change = (
                        "retyped" if name in new_types else "vanished"
                    )
                    change_type = (
                        existing_field_change if name in old_types else "appeared"
                    )
                    yield topic, week, name, change_type, old_types.get(
                        name
                    ), new_types.get(name)
