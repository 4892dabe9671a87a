"""The command line: start a streaming job, manage exports, or run a plan over stored tables."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from contextlib import closing
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logweir.operators.envelopes import processed_name
from logweir.plans.catalog import all_plans
from logweir.session import build_session
from logweir.sinks.export_table import ExportTable
from logweir.sinks.jdbc_table import JdbcTable
from logweir.sinks.topics import KafkaTopics
from logweir.sources.kafka import stream_kafka
from logweir.sources.tables import stream_topic
from logweir.streaming.enrich import start_enrich
from logweir.streaming.export import parquet_target, start_envelope_load
from logweir.streaming.inactivity import start_inactive_users
from logweir.streaming.named_sinks import NamedSinks
from logweir.streaming.requested_jobs import follow_requests
from logweir.streaming.state import wall_clock
from logweir.streaming.transforms import (
    start_drop_field,
    start_filter,
    start_wrap_envelopes,
)
from logweir.workspace import Workspace, await_queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name}: {plan.__doc__.splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "run":
        _run_plan(args, spark)
    elif args.command == "sinks":
        for sink in NamedSinks(Workspace(spark, args.workspace)).sinks():
            print(
                sink.name,
                sink.topic,
                "running" if sink.running else "stopped",
                sep="\t",
            )
    elif args.command == "stop-sink":
        if not NamedSinks(Workspace(spark, args.workspace)).stop(args.name):
            raise SystemExit(f"no sink called {args.name} is running")
    else:
        topics = (
            KafkaTopics(spark, args.kafka, **args.kafka_options) if args.kafka else None
        )
        _run_streaming_job(
            args, Workspace(spark, args.workspace, topics, args.interval)
        )


def _run_plan(args: argparse.Namespace, spark: SparkSession) -> None:
    plan = all_plans()[args.plan]
    accepts_root = "root" in inspect.signature(plan).parameters
    result = (
        plan(spark, args.data_dir, args.workspace)
        if accepts_root
        else plan(spark, args.data_dir)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


def _run_streaming_job(args: argparse.Namespace, workspace: Workspace) -> None:
    read_stream = partial(_read_topic_stream, args, workspace.spark)
    clock = wall_clock if args.now is None else lambda: args.now
    match args.command:
        case "add-field":
            await_queries(
                start_enrich(
                    workspace,
                    read_stream(args.logs),
                    read_stream(args.profiles),
                    args.field,
                )
            )
        case "drop-field":
            await_queries(
                start_drop_field(workspace, read_stream(args.logs), args.field)
            )
        case "filter":
            rule = args.field, args.comparison, args.operand
            await_queries(
                start_filter(
                    workspace, read_stream(args.logs), *rule, args.output, strict=True
                )
            )
        case "inactive-users":
            await_queries(
                start_inactive_users(
                    workspace, read_stream(args.logs), args.idle_seconds, clock
                )
            )
        case "requests":
            read_requests = partial(workspace.spark.read.parquet, args.table)
            follow_requests(
                workspace,
                read_requests,
                read_stream(args.logs),
                read_stream(args.profiles),
                clock,
            )
        case "wrap-envelopes":
            records = read_stream(args.topic).withColumn("topic", lit(args.topic))
            await_queries(
                start_wrap_envelopes(
                    workspace, records, [args.topic], f"wrap_{args.topic}"
                )
            )
        case "load-envelopes":
            envelopes = (workspace.topics.stream if args.published else read_stream)(
                args.topic
            )
            target = _create_export_table(args, workspace, args.table or args.topic)
            await_queries(start_envelope_load(workspace, args.name, envelopes, target))
        case "export" | "resume-sinks":
            _run_sinks(args, workspace)


def _run_sinks(args: argparse.Namespace, workspace: Workspace) -> None:
    def create_target(sink_name: str, topic: str) -> ExportTable:
        return _create_export_table(args, workspace, processed_name(topic))

    read_stream = partial(_read_topic_stream, args, workspace.spark)
    with closing(NamedSinks(workspace, read_stream, create_target)) as sinks:
        if args.command == "resume-sinks":
            sinks.resume()
        elif not sinks.start(args.name, args.topic):
            running_sinks = {
                (sink.name, sink.topic) for sink in sinks.sinks() if sink.running
            }
            if (args.name, args.topic) not in running_sinks:
                raise SystemExit(
                    f"{args.name} is running on another topic; stop it first"
                )
            sinks.resume(args.name)
        sinks.supervise()


def _read_topic_stream(
    args: argparse.Namespace, spark: SparkSession, topic: str
) -> DataFrame:
    if args.kafka:
        return stream_kafka(spark, args.kafka, topic, **args.kafka_options)
    return stream_topic(spark, args.data_dir, topic, any_order=True)


def _create_export_table(
    args: argparse.Namespace, workspace: Workspace, table: str
) -> ExportTable:
    if not args.jdbc_url:
        return parquet_target(workspace, table)
    return JdbcTable(workspace.spark, args.jdbc_url, table, **args.jdbc_options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logweir", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    add_job = _make_job_command_adder(subparsers.add_parser)

    add_job(
        "add-field", "add a field from each user's current profile to the log", "field"
    )
    add_job("drop-field", "remove a field from the log", "field")
    filter_parser = add_job(
        "filter",
        "keep the log records that pass a test",
        "field",
        "comparison",
        "operand",
    )
    filter_parser.add_argument(
        "--output", help="the output's name, if not filter_stream_<operand>"
    )
    add_job("inactive-users", "report idle users").add_argument(
        "idle_seconds", type=int
    )
    add_job("requests", "run every job in a Parquet table of requests", "table")
    add_job(
        "wrap-envelopes", "publish a topic with schemas as <topic>_processed", "topic"
    )
    load_parser = add_job(
        "load-envelopes", "load a topic of envelopes into a table", "name", "topic"
    )
    load_parser.add_argument("--table", help="the table's name, if not the topic's")
    load_parser.add_argument(
        "--published", action="store_true", help="the topic is in the workspace"
    )
    export_parser = add_job(
        "export", "load a topic into the table <topic>_processed", "name", "topic"
    )
    resume_parser = add_job(
        "resume-sinks", "run all exports that were started and not stopped"
    )
    for subparser in (load_parser, export_parser, resume_parser):
        subparser.add_argument(
            "--jdbc-url", help="load into this database instead of the workspace"
        )
        _add_options_file(subparser, "--jdbc-options")

    sinks_parser = subparsers.add_parser(
        "sinks", help="list the exports of a workspace"
    )
    stop_parser = subparsers.add_parser(
        "stop-sink", help="stop an export, wherever it runs; its rows stay"
    )
    stop_parser.add_argument("name")
    for subparser in (sinks_parser, stop_parser):
        subparser.add_argument("--workspace", required=True)

    subparsers.add_parser("plans", help="list the plans")
    run_parser = subparsers.add_parser("run", help="run a plan over a folder of tables")
    run_parser.add_argument("plan", choices=all_plans(), metavar="plan")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--workspace", help="keep the plan's state and tables here, to run it again"
    )
    run_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser


def _make_job_command_adder(
    add_parser: Callable,
) -> Callable[..., argparse.ArgumentParser]:
    """Return a function that adds a subcommand with the options common to all streaming jobs."""
    common_parser = argparse.ArgumentParser(add_help=False)
    source_group = common_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="read topics from the Parquet tables in this folder"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="read and write topics on this cluster"
    )
    _add_options_file(common_parser, "--kafka-options")
    common_parser.add_argument(
        "--workspace", required=True, help="the shared folder for state and output"
    )
    common_parser.add_argument(
        "--interval", help='keep running, with a batch every "30 seconds", say'
    )
    common_parser.add_argument("--logs", default="activity_logs", help="the log topic")
    common_parser.add_argument(
        "--profiles", default="profile_updates", help="the profile topic"
    )
    common_parser.add_argument(
        "--now", type=int, help="a fixed clock, in epoch seconds"
    )

    def add_job(
        name: str, description: str, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = add_parser(
            name, help=description, description=description, parents=[common_parser]
        )
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    return add_job


def _add_options_file(parser: argparse.ArgumentParser, flag: str) -> None:
    """Add a flag for a JSON file of connector options, to keep passwords out of the process list."""
    parser.add_argument(
        flag,
        type=lambda path: json.loads(Path(path).read_text()),
        default={},
        metavar="FILE",
        help="a JSON object of options for Spark's connector, such as credentials",
    )
