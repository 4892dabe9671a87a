"""Predict user churn using only data that arrived before a cutoff."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from logweir.functions.calendar import ARRIVAL_SECONDS, DAY, WEEK, period_index
from logweir.functions.fields import text
from logweir.operators.records import timely_activity, with_user
from logweir.sources.tables import ARRIVAL_ORDER

HORIZON = 2 * WEEK
PAID_TIERS = ("silver", "gold", "platinum")

# A fixed lookback window keeps count features consistent between training and scoring.
_LOOKBACK_DAYS = 28
_FEATURES = (
    "log1p(days_idle)",
    f"log1p(least(days_known, {_LOOKBACK_DAYS}))",
    "log1p(days_idle * active_days / (days_known - days_idle + 1))",
    "log1p(days_in_last_week)",
    "log1p(recent_days)",
    "log1p(recent_records)",
    "log1p(recent_purchases)",
    "double(profile IS NOT NULL)",
    "double(profile.pays <=> true)",
    "double(profile.opts_in <=> true)",
)


def user_snapshots(
    logs: DataFrame, profiles: DataFrame, cutoff: int, horizon: int = HORIZON
) -> DataFrame:
    """Build each known user's ``features`` and label (``went_idle``) at two ``as_of`` times.

    One snapshot is taken at ``cutoff``. The other is one ``horizon`` earlier, the latest time whose
    label is already known at the cutoff. ``horizon`` must span a whole number of days.
    """
    if horizon <= 0 or horizon % DAY:
        raise ValueError("the horizon must be a positive number of whole days")
    snapshot_times = expr(f"explode(array({cutoff - horizon}L, {cutoff}L)) AS as_of")
    activity = _activity_as_of(
        _daily_activity(logs, cutoff).select("*", snapshot_times), horizon
    )

    profile = struct(
        col("tier").isin(*PAID_TIERS).alias("pays"), expr("opt_in = 'true' AS opts_in")
    )
    profile_as_of = (
        with_user(profiles, tier=text("tier"), opt_in=text("opt_in"))
        .select("*", snapshot_times)
        .filter(f"{ARRIVAL_SECONDS} < as_of")
        .groupBy("user_key", "as_of")
        .agg(max_by(profile, struct(*ARRIVAL_ORDER)).alias("profile"))
    )
    return activity.join(profile_as_of, ["user_key", "as_of"], "left").selectExpr(
        "user_key", "as_of", "went_idle", f"array({', '.join(_FEATURES)}) AS features"
    )


def score_users(snapshots: DataFrame, cutoff: int) -> DataFrame:
    """Fit a logistic regression to the snapshots before ``cutoff`` and score those taken at it.

    ``snapshots`` is read several times, so it should be materialized. If the training set is empty
    or has only one class, every user is assigned the smoothed churn rate.
    """
    df = snapshots.withColumn("features", array_to_vector(col("features")))
    train_df = df.filter(f"as_of < {cutoff}").selectExpr(
        "features", "double(went_idle) AS label"
    )
    scoring_df = df.filter(f"as_of = {cutoff}")

    user_count, churned_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if churned_count in (0, user_count):
        churn_rate = (churned_count + 1) / (user_count + 2)
        return scoring_df.select("user_key", "went_idle", lit(churn_rate).alias("risk"))
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(train_df)
    risk = vector_to_array(col("probability"))[1]
    return model.transform(scoring_df).select(
        "user_key", "went_idle", risk.alias("risk")
    )


def _daily_activity(logs: DataFrame, cutoff: int) -> DataFrame:
    """Aggregate activity by user and arrival day, with days aligned to the cutoff."""
    return (
        timely_activity(logs, action=text("action"))
        .groupBy("user_key", period_index(f"{ARRIVAL_SECONDS} - {cutoff}", DAY))
        .agg(
            expr(f"max({ARRIVAL_SECONDS}) AS seen_at"),
            expr("count(*) AS records"),
            expr("count_if(action = 'purchase') AS purchases"),
        )
    )


def _activity_as_of(daily_activity: DataFrame, horizon: int) -> DataFrame:
    with_age = daily_activity.selectExpr("*", f"(as_of - seen_at) / {DAY} AS age")
    is_past = "age > 0"
    is_recent = f"age > 0 AND age <= {_LOOKBACK_DAYS}"
    metrics = (
        f"min(age) FILTER (WHERE {is_past}) AS days_idle",
        "max(age) AS days_known",
        f"count_if({is_past}) AS active_days",
        f"count_if({is_past} AND age <= 7) AS days_in_last_week",
        f"count_if({is_recent}) AS recent_days",
        f"sum(IF({is_recent}, records, 0)) AS recent_records",
        f"sum(IF({is_recent}, purchases, 0)) AS recent_purchases",
        f"NOT bool_or(seen_at >= as_of AND seen_at < as_of + {horizon}) AS went_idle",
    )
    return (
        with_age.groupBy("user_key", "as_of")
        .agg(*map(expr, metrics))
        .filter("active_days > 0")
    )
