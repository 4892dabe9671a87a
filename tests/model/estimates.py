"""Validation checks for approximate, ML and record recovery results with no exact expected output."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from tests.model import values
from tests.model.engagement import group_timely_by_user
from tests.model.enrichment import latest, profile_text
from tests.model.tables import NOW, WEEK, group_by_user, to_date


def _index_by_key(rows, expected_keys):
    assert sorted(row[0] for row in rows) == sorted(expected_keys)
    return rows


def _assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def _assert_quantiles(quantiles, probabilities, population):
    sorted_values = sorted(population)
    tolerance = 0.01 * len(population) + 1
    assert list(quantiles) == sorted(quantiles)
    for quantile, probability in zip(quantiles, probabilities, strict=True):
        low = bisect_left(sorted_values, quantile) + 1
        high = bisect_right(sorted_values, quantile)
        assert (
            low <= high
            and low - tolerance <= probability * len(sorted_values) <= high + tolerance
        )


def _texts_by_field(t):
    texts = defaultdict(list)
    for r in t.logs:
        for name in r.fields:
            texts[name].append(r.text(name))
    return texts


def check_active_users(t, rows):
    user_days = {(r.user, to_date(r.activity)) for r in t.logs if r.is_timely}
    for day, *counts in _index_by_key(rows, {day for _, day in user_days}):
        for count, window_days in zip(counts, (1, 7, 28), strict=True):
            users = {
                user
                for user, active_day in user_days
                if 0 <= (day - active_day).days < window_days
            }
            _assert_close_count(count, len(users))


def check_field_cardinality(t, rows):
    texts = _texts_by_field(t)
    for name, row_count, distinct_count in _index_by_key(rows, texts):
        assert row_count == len(texts[name])
        _assert_close_count(distinct_count, len(set(texts[name])))


def check_filter_bounds(t, rows):
    numbers_by_field = {
        name: finite_values
        for name, texts in _texts_by_field(t).items()
        if (finite_values := [n for n in map(values.finite, texts) if n is not None])
    }
    for name, count, min_value, max_value, *quantiles in _index_by_key(
        rows, numbers_by_field
    ):
        numbers = numbers_by_field[name]
        assert (count, min_value, max_value) == (
            len(numbers),
            min(numbers),
            max(numbers),
        )
        _assert_quantiles(quantiles, (0.05, 0.5, 0.95), numbers)


def check_idle_gaps(t, rows):
    profiles, gaps = latest(t), defaultdict(list)
    for user, records in group_timely_by_user(t).items():
        for previous, current in pairwise(sorted(r.activity for r in records)):
            if current - previous > 1800:
                gaps[profile_text(profiles.get(user), "tier")].append(
                    current - previous
                )
    for tier, count, *quantiles in _index_by_key(rows, gaps):
        assert count == len(gaps[tier])
        _assert_quantiles(quantiles, (0.5, 0.9, 0.99), gaps[tier])


def check_hot_users(t, rows):
    counts = Counter(
        {user: len(records) for user, records in group_by_user(t.logs).items()}
    )
    total, estimates = counts.total(), dict(rows)
    assert len(estimates) == len(rows)
    assert {user for user, count in counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    for user, estimate in rows:
        assert counts[user] >= 0.005 * total >= abs(estimate - counts[user])


def area_under_roc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def check_churn_risk(t, rows):
    cutoff = NOW - 2 * WEEK
    arrival_times = {
        user: [r.second for r in records]
        for user, records in group_timely_by_user(t).items()
    }
    recency = {
        user: cutoff - max(ts for ts in timestamps if ts < cutoff)
        for user, timestamps in arrival_times.items()
        if timestamps[0] < cutoff
    }
    for user, churned, risk in _index_by_key(rows, recency):
        assert churned == (not any(cutoff <= ts < NOW for ts in arrival_times[user]))
        assert 0 <= risk <= 1
    labels = [churned for _, churned, _ in rows]
    if min(labels.count(True), labels.count(False)) >= 200:
        risks = [risk for _, _, risk in rows]
        baseline_auc = area_under_roc([recency[user] for user, _, _ in rows], labels)
        assert area_under_roc(risks, labels) >= baseline_auc
        assert abs(np.mean(risks) - np.mean(labels)) <= 0.1


def _squared_centroid_distances(points, labels):
    """Return the squared distance from each point to each cluster centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def min_clustering_cost(points, num_restarts=40):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        initial_centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(40):
            distances = _squared_centroid_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def check_clusters(t, rows):
    features = {
        user: [
            len(records),
            len({to_date(r.activity) for r in records}),
            max(NOW - max(r.activity for r in records), 0),
        ]
        for user, records in group_timely_by_user(t).items()
    }
    label_by_point = {}
    for user, *point, label in _index_by_key(rows, features):
        assert point == features[user] and label in range(4)
        assert label_by_point.setdefault(tuple(point), label) == label
    if len(label_by_point) >= 100:
        log_features = np.log1p([row[1:4] for row in rows])
        labels = np.array([row[4] for row in rows])
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        assert set(labels) == {0, 1, 2, 3}
        distances = _squared_centroid_distances(points, labels)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert distances[range(len(rows)), labels].sum() <= 1.25 * min_clustering_cost(
            points
        )


def check_salvage(t, rows):
    intact = Counter(row[:4] for row in rows if row[5] == "intact")
    assert intact == Counter(r.message for r in t.logs if r.is_object)
    invalid_ids = {r.id for r in t.logs if not r.is_object}
    recovered = [row for row in rows if row[5] != "intact"]
    assert recovered or not invalid_ids
    for row in recovered:
        assert row[:2] in invalid_ids and values.parse(row[3])[0] == "object"


CHECKS = {
    "active_users_approx": check_active_users,
    "churn_risk_model": check_churn_risk,
    "field_cardinality_approx": check_field_cardinality,
    "filter_bounds_approx": check_filter_bounds,
    "hot_users_approx": check_hot_users,
    "idle_gap_quantiles_approx": check_idle_gaps,
    "salvage_rejected_records": check_salvage,
    "user_activity_clusters": check_clusters,
}
