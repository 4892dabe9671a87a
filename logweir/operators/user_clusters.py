"""Cluster users by activity volume, frequency and recency instead of a fixed threshold."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, expr, lit, log1p

from logweir.execution import cached, run_concurrently
from logweir.functions.calendar import utc_day
from logweir.operators.records import timely_activity, deduplicate_records

FEATURE_COLUMNS = ("record_count", "active_days", "idle_seconds")


def compute_activity_features(logs: DataFrame, now: int) -> DataFrame:
    """Compute :data:`FEATURE_COLUMNS` per user from deduplicated, on-time records."""
    records = deduplicate_records(timely_activity(logs), "user_key", "activity_time")
    return records.groupBy("user_key").agg(
        count("*").alias("record_count"),
        count_distinct(utc_day("activity_time")).alias("active_days"),
        expr(f"greatest({now} - max(activity_time), 0) AS idle_seconds"),
    )


def cluster_users(users: DataFrame, k: int = 4, restarts: int = 3) -> DataFrame:
    """Add ``cluster`` using k-means on log-transformed, standardised :data:`FEATURE_COLUMNS`.

    ``users`` is scanned three times, so it should be materialised. Training runs on distinct
    feature vectors, weighted by user count. K-means can converge to a poor local optimum, so it
    is run ``restarts`` times and the lowest-cost model is used.
    """
    stats = users.selectExpr(
        *(
            f"array(avg(log1p({name})), stddev_pop(log1p({name})))"
            for name in FEATURE_COLUMNS
        )
    ).first()
    scaled_columns = [
        (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
    ]
    if not any(stddev for _, stddev in stats):
        return users.withColumn("cluster", lit(0))

    features = array_to_vector(array(*scaled_columns))
    weighted = users.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("users"))
    model = _fit_best_model(
        weighted.select(features.alias("features"), "users"), k, restarts
    )
    return model.transform(users.withColumn("features", features)).drop("features")


def _fit_best_model(training_data: DataFrame, k: int, restarts: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct points than clusters.
        params = {"k": k, "seed": seed, "maxIter": 50, "tol": 0.01, "solver": "row"}
        return KMeans(weightCol="users", predictionCol="cluster", **params).fit(
            training_data
        )

    with cached(training_data):
        models = run_concurrently(training_data.sparkSession, fit, range(restarts))
    return min(models, key=lambda model: model.summary.trainingCost)
