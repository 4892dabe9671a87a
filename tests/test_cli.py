"""In-process tests for the command-line interface."""

import pytest

from logweir.cli import main
from logweir.plans.catalog import all_plans
from logweir.sinks.export_table import to_row_json
from logweir.sinks.jdbc_table import JdbcTable
from logweir.streaming.export import parquet_target
from tests.model import enrichment, inactivity, transforms
from tests.model.checks import assert_matches_model
from tests.model.tables import NOW, load
from tests.support import collect_rows


@pytest.fixture
def run_job(workspace, data_dirs):
    path_args = ["--data-dir", data_dirs["sf0.001"], "--workspace", workspace.root.path]
    return lambda command: main([*command.split(), *path_args])


@pytest.mark.parametrize(
    "command, output, model",
    [
        ("add-field tier", "add_stream_tier", enrichment.enrich_logs_job),
        ("drop-field ip", "delete_stream_ip", transforms.drop_field_job),
        ("filter amount > 100 --output large", "large", transforms.filter_number_job),
        (
            f"inactive-users 604800 --now {NOW}",
            "breakaway_stream_604800sec",
            inactivity.inactive_users_job,
        ),
    ],
)
def test_job_output_matches_model(
    run_job, workspace, data_dirs, command, output, model
):
    run_job(command)
    actual = [row.record_value for row in workspace.topics.read(output).collect()]
    expected = [row[-1] for row in model(load(data_dirs["sf0.001"]))]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_export_loads_selected_service_topic(run_job, workspace, data_dirs):
    run_job("export pay payments")
    rows = collect_rows(
        to_row_json(parquet_target(workspace, "payments_processed").read())
    )
    assert_matches_model("export_through_envelopes", data_dirs["sf0.001"], rows)


def test_jdbc_export_reads_options_from_file(spark, run_job, data_dirs, tmp_path):
    url = "jdbc:derby:memory:command_line"
    options_path = tmp_path / "options.json"
    options_path.write_text('{"create": "true"}')
    run_job(f"export pay payments --jdbc-url {url} --jdbc-options {options_path}")
    rows = collect_rows(to_row_json(JdbcTable(spark, url, "payments_processed").read()))
    assert_matches_model("export_through_envelopes", data_dirs["sf0.001"], rows)


def test_sinks_are_listed_stopped_and_resumed(run_job, workspace, capsys):
    workspace_args = ["--workspace", workspace.root.path]
    for command in (
        "export pay payments",
        "export push push_receipts",
        "export pay payments",
    ):
        run_job(command)
    with pytest.raises(SystemExit, match="another topic"):
        run_job("export pay push_receipts")
    main(["stop-sink", "push", *workspace_args])
    with pytest.raises(SystemExit, match="no sink"):
        main(["stop-sink", "push", *workspace_args])
    run_job("resume-sinks")
    main(["sinks", *workspace_args])
    assert (
        capsys.readouterr().out
        == "pay\tpayments\trunning\npush\tpush_receipts\tstopped\n"
    )


def test_envelopes_are_published_and_loaded(run_job, workspace, data_dirs):
    run_job("wrap-envelopes payments")
    run_job("load-envelopes pay payments_processed --published --table payments")
    rows = collect_rows(to_row_json(parquet_target(workspace, "payments").read()))
    assert_matches_model("export_through_envelopes", data_dirs["sf0.001"], rows)


def test_plans_are_listed_and_run_by_name(spark, data_dirs, tmp_path, capsys):
    main(["plans"])
    listing = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in listing] == list(all_plans())
    main(
        [
            "run",
            "lapsed_buyers",
            data_dirs["sf0.001"],
            "--output",
            str(tmp_path / "out"),
        ]
    )
    rows = collect_rows(spark.read.parquet(str(tmp_path / "out")))
    assert_matches_model("lapsed_buyers", data_dirs["sf0.001"], rows)
