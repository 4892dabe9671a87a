"""Reference models for sessions, retention cohorts and return curves, from per-user activity."""

from collections import Counter
from itertools import pairwise

from tests.model.tables import NOW, group_by_user, to_date, deduplicate, to_week_start


def group_timely_by_user(t):
    return group_by_user(r for r in deduplicate(t.logs) if r.is_timely)


def activity_sessions(t):
    for user, records in group_timely_by_user(t).items():
        sessions = []
        for r in sorted(records, key=lambda r: r.activity):
            if not sessions or r.activity - sessions[-1][-1].activity > 1800:
                sessions.append([])
            sessions[-1].append(r)
        for session in sessions:
            purchases = sum(r.text("action") == "purchase" for r in session)
            yield user, session[0].activity, session[-1].activity, len(
                session
            ), purchases


def retention_cohorts(t):
    active_users = Counter()
    for records in group_timely_by_user(t).values():
        weeks = {to_week_start(r.activity) for r in records}
        active_users.update(
            (min(weeks), (week - min(weeks)).days // 7) for week in weeks
        )
    for (cohort, week_offset), count in active_users.items():
        yield cohort, week_offset, count, active_users[cohort, 0], count / active_users[
            cohort, 0
        ]


def return_curve(t):
    last_day, return_gaps, censored_gaps = to_date(NOW - 1), [], []
    for records in group_timely_by_user(t).values():
        days = sorted({to_date(r.activity) for r in records if r.activity < NOW})
        return_gaps += [(later - earlier).days for earlier, later in pairwise(days)]
        censored_gaps += [(last_day - day).days for day in days[-1:]]
    survival = 1.0
    for gap_days, return_count in sorted(Counter(return_gaps).items()):
        at_risk = sum(gap >= gap_days for gap in return_gaps + censored_gaps)
        survival *= 1 - return_count / at_risk
        yield gap_days, at_risk, return_count, survival
