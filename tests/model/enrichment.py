"""Reference models for the profile and enrichment jobs, scanning each user's profile history."""

from dataclasses import replace
from datetime import timedelta
from itertools import groupby, zip_longest

from tests.model import values
from tests.model.tables import (
    group_by_user,
    to_date,
    group_by,
    deduplicate,
    to_week_start,
)


def latest(t):
    return {user: records[-1] for user, records in group_by_user(t.profiles).items()}


def profile_text(profile, field):
    return profile.text(field, "null") if profile else "null"


def join_profiles_asof(t, logs):
    history = group_by_user(t.profiles)
    for log in logs:
        candidates = [
            p for p in history.get(log.user, []) if p.record_time <= log.record_time
        ]
        yield log, candidates[-1] if candidates else None


def enriched(log, profile, field_names):
    keyed_log = replace(log, record_key=log.user)
    if not log.is_object or (profile and profile.kind == "malformed"):
        return keyed_log
    profile_fields = {
        name: profile.fields.get(name) if profile else None for name in field_names
    }
    return keyed_log.with_value(values.compact(log.fields | profile_fields))


def enrich_logs_asof(t, field_names):
    logs = [r for r in t.logs if r.record_value is not None]
    return [
        enriched(log, profile, field_names)
        for log, profile in join_profiles_asof(t, logs)
    ]


def _enrich_from_latest_profile(t, name):
    profiles = latest(t)
    logs = [r for r in t.logs if r.record_value is not None]
    return [enriched(r, profiles.get(r.user), [name]).message for r in logs]


def enrich_logs_job(t):
    return [r.message for r in enrich_logs_asof(t, ["tier"])]


def enrich_stream_static_profiles(t):
    return _enrich_from_latest_profile(t, "prefs")


def enrich_snapshot(t):
    return _enrich_from_latest_profile(t, "region")


def enrich_asof_backfill(t):
    requested_fields = [q.field_name for q in t.requests if q.route == "add_column"]
    return [
        r.message
        for r in enrich_logs_asof(
            t, [name for name in requested_fields if name is not None]
        )
    ]


def late_profile_repair(t):
    history = group_by_user(t.profiles)
    for r in deduplicate(t.logs):
        if r.user != "unknown" and r.user in history:
            first_profile = history[r.user][0]
            within_window = (
                timedelta(0)
                < first_profile.record_time - r.record_time
                <= timedelta(hours=1)
            )
            if within_window and first_profile.fields.get("tier") is not None:
                yield enriched(r, first_profile, ["tier"]).message


def enrichment_coverage(t):
    def get_day_and_outcome(pair):
        log, profile = pair
        if log.record_value is None:
            outcome = "dropped"
        elif not log.is_object:
            outcome = "log_not_object"
        elif profile is None:
            outcome = "no_profile"
        elif profile.kind == "malformed":
            outcome = "profile_malformed"
        else:
            outcome = "no_value" if profile.fields.get("tier") is None else "enriched"
        return to_date(log.second), outcome

    for key, pairs in group_by(
        join_profiles_asof(t, t.logs), get_day_and_outcome
    ).items():
        yield *key, len(pairs), len({log.user for log, _ in pairs})


def purchases_by_tier(t):
    purchases = [
        (
            to_week_start(r.second),
            profile_text(profile, "tier"),
            r.user,
            values.finite(r.text("amount")),
        )
        for r, profile in join_profiles_asof(t, deduplicate(t.logs))
        if r.text("action") == "purchase" and (values.finite(r.text("amount")) or 0) > 0
    ]
    for key, rows in group_by(purchases, lambda row: row[:2]).items():
        yield *key, len(rows), len({row[2] for row in rows}), sum(
            row[3] for row in rows
        )


def unmatched_users(t):
    logs = group_by_user(deduplicate(t.logs))
    profiles = group_by_user(deduplicate(t.profiles))
    for left, right, missing_side in (
        (logs, profiles, "profile"),
        (profiles, logs, "activity"),
    ):
        for user, records in left.items():
            if user not in right:
                yield user, missing_side, len(records), records[0].record_time, records[
                    -1
                ].record_time


def latest_profiles(t):
    return [(user, *r.id, r.record_value) for user, r in latest(t).items()]


def profile_table_upsert(t):
    for user, r in latest(t).items():
        yield user, r.record_time, r.text("tier"), r.text("region"), r.text("email")


def profile_field_history(t):
    for user, records in group_by_user(deduplicate(t.profiles)).items():
        runs = groupby(records, lambda r: values.compact(r.fields.get("tier")))
        tiers, start_times = zip(*[(tier, next(run).record_time) for tier, run in runs])
        for version, interval in enumerate(
            zip_longest(tiers, start_times, start_times[1:]), 1
        ):
            yield user, version, *interval


def profile_field_changes(t):
    for user, records in group_by_user(
        r for r in deduplicate(t.profiles) if r.is_object
    ).items():
        old = {}
        for r in records:
            new = {name: values.compact(value) for name, value in r.fields.items()}
            for name in {*old, *new} - {"user", "timestamp"}:
                if old.get(name) != new.get(name):
                    change = (
                        "added"
                        if name not in old
                        else "changed" if name in new else "removed"
                    )
                    yield *r.id, name, user, change, old.get(name), new.get(name)
            old = new
