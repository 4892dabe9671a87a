"""Reference model for the last-activity and inactivity jobs, computed by scanning the log."""

from collections import Counter
from itertools import zip_longest

from tests.model import values
from tests.model.enrichment import latest, profile_text
from tests.model.tables import DAY, NOW, WEEK, group_by_user, to_date, group_by


def last_activity(records):
    return {
        user: max(0, *(r.activity for r in group))
        for user, group in group_by_user(records).items()
    }


def build_inactivity_reports(t, idle_seconds):
    return [
        (user, last_active, values.compact({"user": user, "timestamp": last_active}))
        for user, last_active in last_activity(t.logs).items()
        if NOW - last_active > idle_seconds
    ]


def _get_state_transitions(t):
    """Yield each record with its user's last-activity timestamp before and after processing it."""
    for records in group_by_user(t.logs).values():
        before = None
        for r in records:
            after = max(before or 0, r.activity)
            yield r, before, after
            before = after


def inactive_users_job(t):
    return build_inactivity_reports(t, WEEK)


def last_activity_by_user(t):
    return last_activity(t.logs).items()


def last_activity_changelog(t):
    return [
        (*r.id, r.user, before, after)
        for r, before, after in _get_state_transitions(t)
        if before != after
    ]


def last_activity_merge(t):
    snapshot = last_activity(r for r in t.logs if r.second < NOW - 2 * WEEK)
    for user, after in last_activity(t.logs).items():
        before = snapshot.get(user)
        change_type = (
            "inserted"
            if before is None
            else "updated" if after > before else "unchanged"
        )
        yield user, before, after, change_type


def idle_spell_alerts(t):
    for user, records in group_by_user(r for r in t.logs if r.is_timely).items():
        timestamps = sorted({r.activity for r in records})
        for ts, next_ts in zip_longest(timestamps, timestamps[1:]):
            if (NOW if next_ts is None else next_ts) - ts > 3 * DAY:
                yield user, ts, next_ts


def inactive_users_by_threshold(t):
    thresholds = {
        req.idle_seconds for req in t.requests if req.route == "inactivity"
    } - {None}
    return [
        (threshold, user, ts)
        for threshold in thresholds
        for user, ts, _ in build_inactivity_reports(t, threshold)
    ]


def stale_arrival_reports(t):
    return [
        (*r.id, r.user, r.second, after)
        for r, _, after in _get_state_transitions(t)
        if r.second - after > 3600
    ]


def inactivity_rate_by_segment(t):
    profiles = latest(t)
    segment_flags = [
        (field, profile_text(profiles.get(user), field), NOW - last_active > WEEK)
        for user, last_active in last_activity(t.logs).items()
        for field in ("tier", "region", "opt_in")
    ]
    for key, rows in group_by(segment_flags, lambda row: row[:2]).items():
        inactive_count = sum(row[2] for row in rows)
        yield *key, len(rows), inactive_count, inactive_count / len(rows)


def lapsed_buyers(t):
    last_active = last_activity(t.logs)
    for user, last_purchase in last_activity(
        r for r in t.logs if r.text("action") == "purchase"
    ).items():
        if NOW - last_purchase > 2 * WEEK and NOW - last_active[user] <= WEEK:
            yield user, last_purchase, last_active[user]


def daily_inactivity_backtest(t):
    def compute_snapshot(as_of):
        last_active = last_activity(r for r in t.logs if r.second < as_of)
        return len(last_active), {
            user for user, ts in last_active.items() if as_of - ts > WEEK
        }

    _, prev_inactive = compute_snapshot(NOW - 56 * DAY)
    for as_of in range(NOW - 55 * DAY, NOW + 1, DAY):
        user_count, inactive = compute_snapshot(as_of)
        yield to_date(as_of), user_count, len(inactive), len(
            inactive - prev_inactive
        ), len(prev_inactive - inactive)
        prev_inactive = inactive


def last_actions_before_leaving(t):
    latest_records = [
        max(group, key=lambda r: (r.activity, r.order))
        for group in group_by_user(t.logs).values()
    ]
    counts = Counter(
        (r.text("action", "null"), r.text("page", "null"))
        for r in latest_records
        if r.activity > 0 and NOW - r.activity > WEEK
    )
    return [(*key, count, count / counts.total()) for key, count in counts.items()]


def users_misjudged_by_bad_clocks(t):
    last_event_time = last_activity(t.logs)
    for user, records in group_by_user(t.logs).items():
        last_arrival_time = records[-1].second
        if (NOW - last_event_time[user] > WEEK) != (NOW - last_arrival_time > WEEK):
            mismatch_type = (
                "hidden" if NOW - last_arrival_time > WEEK else "reported_but_seen"
            )
            yield user, last_event_time[user], last_arrival_time, mismatch_type


def linked_accounts_inactivity(t):
    identified_logs = [r for r in t.logs if r.user not in ("unknown", "null", "")]
    last_active = last_activity(identified_logs)
    component_by_user = {user: {user} for user in last_active}
    device_logs = [
        r
        for r in identified_logs
        if isinstance(r.fields.get("device"), str) and r.text("device")
    ]
    for records in group_by(device_logs, lambda r: r.text("device")).values():
        merged = set().union(
            *(component_by_user[user] for user in {r.user for r in records})
        )
        component_by_user.update(dict.fromkeys(merged, merged))
    for user, members in component_by_user.items():
        component_last_active = max(last_active[member] for member in members)
        yield user, min(members), len(
            members
        ), component_last_active, NOW - component_last_active > WEEK
