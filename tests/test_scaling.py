"""Scalability tests for physical plans, key skew and bounded-size summaries."""

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    spark_partition_id,
)

from logweir.execution import empty_frame
from logweir.operators import audience, ordering, typed
from logweir.operators.components import connected_components
from logweir.operators.delivery import drop_resent
from logweir.operators.envelopes import wrap_envelopes
from logweir.operators.records import repeat_rows, timely_activity
from logweir.plans.catalog import all_plans
from logweir.sinks.topics import ROUTE_COLUMN
from logweir.sources.tables import ARRIVAL_ORDER, SCHEMAS, read_table, stream_files
from logweir.streaming.archive import read_archive, start_archive
from logweir.streaming.export import (
    export_incremental,
    parquet_target,
    start_export,
    start_export_all,
)
from logweir.workspace import await_queries
from tests.support import (
    FileStreamSource,
    assert_df_rows_equal,
    create_records_df,
    collect_in_offset_order,
    record,
    task_metrics,
)

SLOW_OPERATORS = r"EvalPython|InPandas|InArrow|CartesianProduct|BroadcastNestedLoopJoin"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def logs(spark, data_dirs):
    return read_table(spark, data_dirs["sf0.001"], "activity_logs")


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "active_users_approx",
        "daily_inactivity_backtest",
        "enrichment_coverage",
        "field_type_drift",
        "inactive_users_by_threshold",
        "last_actions_before_leaving",
        "typed_enrich_asof",
        "typed_inactive_users_by_segment",
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, data_dirs, plan_of, name):
    assert not re.search(
        SLOW_OPERATORS, plan_of(all_plans()[name](spark, data_dirs["sf0.001"]))
    )


def test_filters_on_parsed_fields_do_not_reparse_json(logs, plan_of):
    assert plan_of(timely_activity(logs)).count("from_json(StructField") == 1


def test_typed_query_uses_predicate_pushdown_and_column_pruning(
    spark, data_dirs, plan_of
):
    events_df = read_table(spark, data_dirs["sf0.001"], "events")
    plan = plan_of(typed.filter_column(events_df, "value", ">", 50).drop("props"))
    assert "GreaterThan(value,50.0)" in plan and "props" not in plan


@pytest.fixture
def uncoalesced(spark):
    """Return a session with shuffle partition coalescing and auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("seconds", [200_000, 2])
def test_row_numbering_distributes_hot_key_across_tasks(
    uncoalesced, monkeypatch, seconds
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 1000)
    records_df = uncoalesced.range(60_000).selectExpr(
        "IF(id % 10 = 0, string(id % 7), 'hot') AS user_key",
        f"timestamp_millis(pmod(hash(id), {seconds * 1000}) - 1000) AS record_time",
        "int(id % 3) AS record_partition",
        "id AS record_offset",
    )
    numbered_df = ordering.with_row_number(records_df, "position")
    numbered_df = numbered_df.withColumn("task", spark_partition_id())
    expected_position = row_number().over(
        Window.partitionBy("user_key").orderBy(*ARRIVAL_ORDER)
    )
    by_task = numbered_df.withColumn(
        "wrong", col("position") != expected_position
    ).groupBy("task")
    row_counts, mismatch_counts = zip(
        *(row[1:] for row in by_task.agg(count("*"), count_if("wrong")).collect())
    )
    assert (
        sum(row_counts) == 60_000
        and max(row_counts) < 15_000
        and not any(mismatch_counts)
    )


@pytest.mark.parametrize("operator", [ordering.rekey_by_user, drop_resent])
def test_record_values_are_shuffled_once(logs, plan_of, operator):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", plan_of(operator(logs)), re.MULTILINE
    )
    assert sum("record_value" in columns for columns in shuffle_inputs) == 1


def test_archive_writes_one_file_per_day_regardless_of_input_partitions(
    logs, workspace, tmp_path
):
    logs.repartition(8).write.parquet(str(tmp_path / "logs"))
    await_queries(
        start_archive(
            workspace, stream_files(workspace.spark, str(tmp_path / "logs")), "raw"
        )
    )
    archive_df = read_archive(workspace, "raw")
    assert (
        len(archive_df.inputFiles())
        == archive_df.select("arrival_day").distinct().count()
    )


def test_repeat_rows_produces_requested_number_of_copies(spark):
    counts = [(1, 1), (2, 100_000), (3, 250_001)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "id int, copies bigint"), "copies"
    )
    assert sorted(repeated_df.groupBy("id").count().collect()) == counts


@pytest.fixture
def skewed(spark):
    """Return logs skewed toward one user, in a session that plans small data as if it were large."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session.range(0, 20_000, numPartitions=8).selectExpr(
        "0 AS record_partition",
        "id AS record_offset",
        "timestamp_seconds(id) AS record_time",
        "'' AS record_key",
        "to_json(named_struct('user', IF(id % 10 = 0, id, -1))) AS record_value",
    )


def test_multi_topic_routing_avoids_sort_and_compresses_files(
    spark, workspace, tmp_path
):
    topic_names = ["a", "b", "c"]
    values = [f'{{"n":{n}}}' for n in range(100)]
    routed_df = create_records_df(spark, values).withColumn(
        ROUTE_COLUMN, explode(lit([0, 1, 2]))
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        workspace.topics.route(routed_df, topic_names, batch_id=0)
    assert {task["Peak Execution Memory"] for task in tasks} == {0}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    for topic_df in map(workspace.topics.read, topic_names):
        assert collect_in_offset_order(topic_df) == values
        assert (
            pq.read_metadata(topic_df.inputFiles()[0])
            .row_group(0)
            .column(0)
            .compression
            == "ZSTD"
        )


def test_routing_preserves_rows_when_topics_exceed_concurrent_writer_limit(
    spark, workspace, tmp_path
):
    topic_names = [f"topic{n}" for n in range(70)]
    values = list(map(str, range(210)))
    routed_df = create_records_df(spark, values).withColumn(
        ROUTE_COLUMN, col("record_offset") % 70
    )
    workspace.topics.route(routed_df.coalesce(1), topic_names, batch_id=0)
    for index, name in enumerate(topic_names):
        files = list((tmp_path / "workspace" / "topics" / name).rglob("*.parquet"))
        arrow_table = pq.read_table(files, partitioning=None).sort_by("record_offset")
        assert arrow_table["record_value"].to_pylist() == values[index::70]


@pytest.mark.parametrize("way", ["stream", "all topics", "stored"])
def test_export_task_read_amplification_is_bounded(workspace, tmp_path, way):
    spark = workspace.spark
    field_names = [f"field_number_{n:02}" for n in range(20)]
    rows = [(str(n), *["same"] * 19) for n in range(5000)]
    values = (json.dumps(dict(zip(field_names, row))) for row in rows)
    source = FileStreamSource(spark, tmp_path / "topic", SCHEMAS["service_records"])
    source.send(
        [
            record(timestamp, value, topic="logs")
            for timestamp, value in enumerate(values)
        ]
    )
    (input_file,) = (tmp_path / "topic").iterdir()
    target = parquet_target(workspace, "logs")
    with task_metrics(spark, tmp_path / "events") as tasks:
        if way == "stream":
            await_queries(start_export(workspace, "logs", source.stream(), target))
        elif way == "all topics":
            await_queries(
                start_export_all(workspace, source.stream(), lambda name: target)
            )
        else:
            export_incremental(
                workspace, "logs", spark.read.parquet(str(input_file)), target
            )
    assert (
        max(task["Input Metrics"]["Bytes Read"] for task in tasks)
        < 2 * input_file.stat().st_size
    )
    assert_df_rows_equal(target.read(), rows)
    assert not list((tmp_path / "workspace").rglob("_staging-*"))


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, workspace
):
    chain_edges_df = spark.range(2000).selectExpr("10000 + id AS a", "10001 + id AS b")
    star_edges_df = spark.range(1, 3000).selectExpr("20000 + id AS a", "20000L AS b")
    save_calls = []

    def save_spy(df, name):
        save_calls.append(name)
        return workspace.save(df, name)

    by_component = connected_components(
        chain_edges_df.union(star_edges_df), save_spy
    ).groupBy("component")
    component_stats = (
        by_component.agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
        .collect()
    )
    assert sorted(component_stats) == [(10000, 12000, 2001), (20000, 22999, 3000)]
    assert len(save_calls) < 40


def test_frequent_users_summary_respects_capacity_and_error_bound(spark, workspace):
    capacity = 50
    summary_df = empty_frame(spark, audience.USER_COUNTS_SCHEMA)
    users_df = spark.range(30_000).selectExpr(
        "id",
        """CASE WHEN id % 3 = 0 THEN 'steady' WHEN id < 3000 THEN 'early'
                WHEN id >= 27000 THEN 'late' ELSE string(id % 4000) END AS user_key""",
    )
    for batch_id in range(3):
        counts_df = audience.to_user_counts(
            users_df.where(f"id DIV 10000 = {batch_id}")
        ).unionByName(summary_df)
        summary_df = workspace.save(
            audience.frequent_users(counts_df, capacity), "summary"
        )
        assert summary_df.count() <= capacity + 1
    estimated_counts = dict(
        audience.heavy_hitters(summary_df, 0.05, capacity).collect()
    )
    exact_counts = {"steady": 10_000, "early": 2000, "late": 2000}
    assert estimated_counts.keys() == exact_counts.keys()
    assert all(
        0 <= exact_counts[user] - estimated_counts[user] <= 30_000 / capacity
        for user in exact_counts
    )
