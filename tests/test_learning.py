"""Tests for the ML models, using enough users to evaluate model quality."""

import pytest

from logweir.operators import churn_risk
from logweir.operators.user_clusters import FEATURE_COLUMNS, cluster_users
from logweir.plans.catalog import all_plans
from logweir.sources.tables import read_table
from tests.model.checks import assert_matches_model
from tests.model.tables import NOW, WEEK
from tests.support import assert_df_rows_equal, collect_rows


@pytest.mark.parametrize("name", ["churn_risk_model", "user_activity_clusters"])
def test_model_quality(spark, data_dirs, name):
    assert_matches_model(
        name,
        data_dirs["sf0.1"],
        collect_rows(all_plans()[name](spark, data_dirs["sf0.1"])),
    )


def test_post_cutoff_data_does_not_leak_into_features_or_training_labels(
    spark, data_dirs
):
    cutoff = NOW - 2 * WEEK
    table_names = "activity_logs", "profile_updates"
    full_dfs = [read_table(spark, data_dirs["awkward"], name) for name in table_names]
    pre_cutoff_dfs = [
        df.filter(f"unix_seconds(record_time) < {cutoff}") for df in full_dfs
    ]

    def build_model_input(logs_df, profiles_df):
        snapshots_df = churn_risk.user_snapshots(logs_df, profiles_df, cutoff)
        label_expr = f"IF(as_of < {cutoff}, went_idle, NULL)"
        return snapshots_df.selectExpr(
            "user_key", "as_of", label_expr, "string(features)"
        )

    assert_df_rows_equal(
        build_model_input(*full_dfs), collect_rows(build_model_input(*pre_cutoff_dfs))
    )


@pytest.mark.parametrize("points", [[(1, 1, 0)] * 3, [(1, 1, 0), (1, 1, 0), (9, 1, 0)]])
def test_fewer_distinct_points_than_clusters(spark, points):
    clustered_df = cluster_users(spark.createDataFrame(points, FEATURE_COLUMNS))
    assert clustered_df.count() == 3
    assert clustered_df.select("cluster").distinct().count() == len(set(points))
