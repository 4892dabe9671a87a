"""Tests for exports to Parquet, the catalog and Spark's embedded Derby database via JDBC.

The malformed values are synthetic test data.
"""

import json
import uuid
from contextlib import closing

import pytest
from pyspark.sql import DataFrameWriter

from logweir.operators.envelopes import unwrap_envelopes, wrap_envelopes
from logweir.operators.table_rows import table_rows
from logweir.sinks.export_table import OVERFLOW_COLUMN, to_row_json
from logweir.sinks.jdbc_table import JdbcTable
from logweir.streaming.export import (
    create_export_loader,
    export_incremental,
    get_export_reject_table,
    parquet_target,
    sql_target,
    start_export,
)
from logweir.streaming.named_sinks import NamedSinks
from logweir.workspace import Workspace, await_queries
from tests.support import (
    FileStreamSource,
    assert_df_rows_equal,
    frame,
    create_records_df,
    collect_in_offset_order,
    record,
)


def create_derby_table(spark):
    return JdbcTable(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", "logs_processed"
    )


@pytest.fixture(params=["parquet", "catalog", "jdbc"])
def target(request, spark, workspace):
    if request.param == "jdbc":
        return create_derby_table(spark)
    return {"parquet": parquet_target, "catalog": sql_target}[request.param](
        workspace, "t"
    )


def create_table_rows(spark, payloads, key=None):
    return table_rows(create_records_df(spark, map(json.dumps, payloads)), key)


def assert_table_contents(target, expected):
    actual = [json.loads(row.row_json) for row in to_row_json(target.read()).collect()]
    assert sorted(map(json.dumps, actual)) == sorted(
        json.dumps(obj, sort_keys=True) for obj in expected
    )


def test_export_creates_table_and_evolves_schema(spark, workspace, target, tmp_path):
    source = FileStreamSource(spark, tmp_path / "topic")
    source.send(
        [record(1, '{"User":"a"}'), record(1, '{"User":"a"}'), record(2, "oops")]
    )
    await_queries(start_export(workspace, "sink", source.stream(), target))
    assert target.columns() == ["user"]

    source.send(
        [
            record(3, '{"user":"b","n":1.50}'),
            record(4, "{}"),
            record(5, '{"x":1,"X":2}'),
        ]
    )
    await_queries(start_export(workspace, "sink", source.stream(), target))
    assert target.columns() == target.read().columns == ["user", "n"]
    expected = [("a", None), ("a", None), ("b", "1.5"), (None, None)]
    assert_df_rows_equal(target.read().select("user", "n"), expected)
    rejects_df = (
        get_export_reject_table(workspace, "sink")
        .read()
        .select("record_value", "reason")
    )
    assert_df_rows_equal(
        rejects_df, [("oops", "not_object"), ('{"x":1,"X":2}', "bad_name")]
    )


def test_insert_is_idempotent_per_sink(spark, workspace, target):
    for sink_name in ("first", "first", "second"):
        create_export_loader(workspace, sink_name, target).insert(
            create_table_rows(spark, [{"by": sink_name}]), 0
        )
    assert_table_contents(target, [{"by": "first"}, {"by": "second"}])


def test_preserves_special_field_names_and_long_strings(spark, workspace, target):
    names = [
        "a.b",
        "a b",
        "a`b",
        'x"); drop table t; --',
        "group",
        "메모",
        "É",
        "é",
        "😀",
        "end ",
    ]
    payloads = [
        {name: name for name in names},
        {"other_fields": "", "${x}": "é" * 100_000},
    ]
    loader = create_export_loader(workspace, "sink", target)
    loader.insert(create_table_rows(spark, []), 0)
    loader.insert(create_table_rows(spark, payloads), 1)
    assert {*names[:6], OVERFLOW_COLUMN} <= set(target.columns())
    assert_table_contents(target, payloads)


def test_wide_schema_gets_one_column_per_field(spark, workspace):
    target = parquet_target(workspace, "t")
    payloads = [{f"id{n}": "x"} for n in range(1100)] + [{"amount": "5"}]
    loader = create_export_loader(workspace, "sink", target)
    loader.insert(create_table_rows(spark, payloads[:-1]), 0)
    loader.insert(create_table_rows(spark, payloads[-1:]), 1)
    assert sorted(target.read().columns) == sorted(
        name for payload in payloads for name in payload
    )
    assert target.read().filter("amount = '5'").count() == 1


def test_load_fails_when_database_column_limit_is_exceeded(spark, workspace):
    wide_df = create_table_rows(spark, [{f"id{n}": "x" for n in range(1100)}])
    with pytest.raises(Exception, match="Too many columns"):
        create_export_loader(workspace, "sink", create_derby_table(spark)).insert(
            wide_df, 0
        )


def test_incremental_export_recovers_from_failed_load(spark, workspace, monkeypatch):
    target = parquet_target(workspace, "t")
    records = [record(n, f'{{"n":{n}}}') for n in (1, 1, 2)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(target, "insert", lambda df, load_id: 1 / 0)
        export_incremental(workspace, "sink", frame(spark, records[:1]), target)
    export_incremental(workspace, "sink", frame(spark, records), target)
    assert_table_contents(target, [{"n": "1"}, {"n": "1"}, {"n": "2"}])


def test_batch_of_empty_objects_inserts_rows(spark, workspace, target):
    create_export_loader(workspace, "sink", target).insert(
        create_table_rows(spark, [{}, {}]), 0
    )
    assert_table_contents(target, [{}, {}])


def test_rows_staged_twice_by_task_retry_are_loaded_once(spark, workspace, monkeypatch):
    original_jdbc, calls = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, *args):
        calls.append(args)
        for _ in range(2 if len(calls) == 1 else 1):
            original_jdbc(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    target = create_derby_table(spark)
    create_export_loader(workspace, "sink", target).insert(
        create_table_rows(spark, [{"a": "1"}]), 0
    )
    assert len(calls) == 2
    assert_table_contents(target, [{"a": "1"}])


@pytest.mark.parametrize("target", ["parquet", "catalog"], indirect=True)
def test_upsert_replaces_entire_rows_and_is_idempotent(spark, workspace, target):
    existing_rows = [
        ("1", "x"),
        ("1", "y"),
        ("2", "x"),
        ("2", "x"),
        (None, "z"),
        (None, "z"),
    ]
    target.copy_from(spark.createDataFrame(existing_rows, "id string, old string"))
    loader = create_export_loader(workspace, "sink", target)
    updates = [{"id": 1, "new": "a"}, {"ID": "1", "new": "b"}, {"id": 3}, {"new": "c"}]
    for batch_id in (0, 0, 1):
        loader.merge(create_table_rows(spark, updates, key="id"), "id", batch_id)
        expected = [
            {"id": "1", "new": "b"},
            {"id": "2", "old": "x"},
            {"id": "3"},
            {"old": "z"},
        ]
        assert_table_contents(target, expected)
    rejects_df = loader.rejects.read().select("record_value", "reason")
    assert_df_rows_equal(rejects_df, [('{"new": "c"}', "no_key")])


def test_envelope_serializes_to_exact_json_and_unwraps_to_strings(spark):
    wrapped_df = wrap_envelopes(
        create_records_df(spark, ['{"N": 1.50, "o": [1]}', "[1, 2]", None])
    )
    assert collect_in_offset_order(wrapped_df) == [
        '{"schema":{"type":"struct","fields":[{"type":"string","field":"N"},'
        '{"type":"string","field":"o"}],"optional":false},"payload":{"N":"1.5","o":""}}',
        "[1, 2]",
        None,
    ]
    cells = collect_in_offset_order(unwrap_envelopes(wrapped_df), "cells")
    assert cells == [{"n": "1.5", "o": ""}, None, None]


def test_named_sinks_stop_and_resume_independently(spark, tmp_path):
    workspace = Workspace(
        spark, str(tmp_path / "workspace"), interval="100 milliseconds"
    )
    source = FileStreamSource(spark, tmp_path / "topic")
    source.send([record(1, '{"n":1}'), record(2, None)])
    with closing(NamedSinks(workspace, lambda topic: source.stream())) as sinks:
        assert [sinks.start(name, "t") for name in "aba"] == [True, True, False]
        assert sinks.stop("a", drain=True) and not sinks.stop("ghost")
        source.send([record(3, '{"n":3}')])
        sinks.drain()
        assert sinks.names() == ["b"]
        assert_df_rows_equal(
            sinks.status(), [("a", "t", 1, False, 1, 1), ("b", "t", 1, True, 2, 1)]
        )

        sinks.start("a", "t")
        sinks.drain()
        assert_df_rows_equal(
            sinks.status(), [("a", "t", 2, True, 2, 1), ("b", "t", 1, True, 2, 1)]
        )
    assert spark.streams.active == []


def test_another_application_can_list_stop_and_resume_sinks(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "topic")

    def open_sinks(session):
        workspace = Workspace(
            session, str(tmp_path / "workspace"), interval="100 milliseconds"
        )
        return closing(NamedSinks(workspace, lambda topic: source.stream()))

    source.send([record(1, '{"n":1}')])
    with open_sinks(spark) as first_app:
        assert first_app.start("a", "t") and first_app.start("b", "t")
        first_app.drain()
    source.send([record(2, '{"n":2}')])
    with open_sinks(spark) as second_app, open_sinks(
        spark.newSession()
    ) as external_app:
        assert second_app.names() == ["a", "b"] and external_app.stop("a")
        second_app.resume()
        second_app.drain()
        assert_df_rows_equal(
            external_app.status(),
            [("a", "t", 1, False, 1, 0), ("b", "t", 1, True, 2, 0)],
        )
        assert external_app.stop("b")
        second_app.supervise()
        assert second_app.names() == [] and spark.streams.active == []
