"""Reference model for the jobs that read typed tables."""

from tests.model.tables import group_by, to_epoch_seconds


def _segments(t):
    return {c.c_custkey: c.c_mktsegment for c in t.customers}


def typed_inactive_users_by_segment(t):
    segments = _segments(t)
    timestamps = [to_epoch_seconds(e.ts) for e in t.events if e.ts]
    as_of = max(timestamps, default=None)
    for user, events in group_by(t.events, lambda e: e.user_id).items():
        last_active = max([0, *(to_epoch_seconds(e.ts) for e in events if e.ts)])
        if as_of is not None and as_of - last_active > 43200:
            yield "unknown" if user is None else str(user), last_active, segments.get(
                user
            )


def typed_enrich_asof(t):
    signups = group_by(
        (e for e in t.events if e.event_type == "signup" and e.ts), lambda e: e.user_id
    )
    for e in t.events:
        if e.event_type != "signup":
            user_signups = signups.get(e.user_id, [])
            candidates = [
                (s.ts, s.event_id) for s in user_signups if e.ts and s.ts <= e.ts
            ]
            yield e.event_id, e.user_id, max(candidates)[1] if candidates else None


def typed_filter_drop_export(t):
    segments = _segments(t)
    for e in t.events:
        if e.value is not None and e.value > 50:
            yield e.event_id, e.ts, e.user_id, e.event_type, e.value, segments.get(
                e.user_id
            )
