"""Start, stop, resume and list table exports by name."""

import json
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass, field
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from logweir.execution import run_concurrently, union_all
from logweir.folders import digest
from logweir.sinks.export_table import ExportTable
from logweir.sources.requests import SinkRequest
from logweir.streaming.export import (
    export_incremental,
    get_export_reject_table,
    parquet_target,
    start_export,
)
from logweir.workspace import Workspace

_STATUS_SCHEMA = (
    "sink_name string, topic string, starts bigint, running boolean, rows_loaded bigint, "
    "rows_rejected bigint"
)

TargetFactory = Callable[[str, str], ExportTable]


@dataclass
class Sink:
    """A named sink for a topic, with the stop time of each run (None while it is running)."""

    name: str
    topic: str
    stops: list[int | None] = field(default_factory=list)

    @property
    def running(self) -> bool:
        return self.stops[-1] is None

    @property
    def export_name(self) -> str:
        return f"{self.name}.{self.topic}-{digest(repr((self.name, self.topic)))}"


def build_sinks_from_requests(requests: Iterable[SinkRequest]) -> list[Sink]:
    """Return every sink started by the requests. A sink name runs on one topic at a time."""
    sinks, running = {}, {}
    for at_micros, name, topic in map(astuple, requests):
        if topic is None and name in running:
            running.pop(name).stops[-1] = at_micros
        elif topic is not None and name not in running:
            running[name] = sinks.setdefault((name, topic), Sink(name, topic))
            running[name].stops.append(None)
    return list(sinks.values())


class NamedSinks:
    """Manage a workspace's exports, persisting start and stop requests for all applications.

    Each (name, topic) pair has its own checkpoint, so it reads the topic from the beginning on the
    first run and resumes on later runs. ``open_topic`` returns a topic's streaming DataFrame and is
    only required to run sinks. ``target_factory`` returns the target table for a sink name and
    topic, and defaults to a table in the workspace.
    """

    def __init__(
        self,
        workspace: Workspace,
        open_topic: Callable[[str], DataFrame] | None = None,
        target_factory: TargetFactory | None = None,
    ):
        self._workspace = workspace
        self._open_topic = open_topic
        self._target_for = target_factory or partial(_get_default_target, workspace)
        self._requests = workspace.root / "sink_requests"
        self._streams: dict[str, StreamingQuery] = {}

    def sinks(self) -> list[Sink]:
        """Return every sink ever started in the workspace."""
        files = (
            self._requests / f"request={n}"
            for n in self._requests.partitions("request")
        )
        return build_sinks_from_requests(
            SinkRequest(*json.loads(file.read_text())) for file in files
        )

    def names(self) -> list[str]:
        """Return the sorted names of the sinks marked as running."""
        return sorted(self._running())

    def start(self, sink_name: str, topic: str) -> bool:
        """Start the sink. Return False if one with that name is already running."""
        if sink_name in self._running():
            return False
        self._run(Sink(sink_name, topic))
        self._record(sink_name, topic)
        return True

    def resume(self, *sink_names: str) -> None:
        """Resume the given sinks (all by default) if they are still marked as running."""
        for name, sink in self._running().items():
            if name in sink_names or not sink_names:
                self._run(sink)

    def stop(self, sink_name: str, drain: bool = False) -> bool:
        """Stop a sink without deleting its rows. Return False if it was not running.

        With ``drain``, a sink in this application first processes all available records. A sink in
        another application stops once that application sees the request in :meth:`supervise`.
        """
        sink = self._running().get(sink_name)
        if sink is None:
            return False
        self._record(sink_name, None)
        if query := self._streams.pop(sink.export_name, None) or self._active(sink):
            try:
                if drain:
                    query.processAllAvailable()
            finally:
                query.stop()
            query.awaitTermination()
        return True

    def supervise(self) -> None:
        """Apply stop requests until this instance's queries terminate; raise if one fails."""
        while self._streams:
            running_exports = {sink.export_name for sink in self._running().values()}
            for export_name, query in list(self._streams.items()):
                if export_name not in running_exports:
                    query.stop()
                if query.awaitTermination(timeout=1):
                    del self._streams[export_name]

    def drain(self) -> None:
        """Block until this instance's queries have processed all available records."""
        for query in self._streams.values():
            query.processAllAvailable()

    def close(self) -> None:
        """Stop this instance's queries. Their sinks stay marked as running and can be resumed."""
        while self._streams:
            self._streams.popitem()[1].stop()

    def status(self) -> DataFrame:
        """Return the start count, running state and row counts for each sink and topic."""
        return _get_sink_status(self._workspace, self.sinks(), self._target_for)

    def _running(self) -> dict[str, Sink]:
        return {sink.name: sink for sink in self.sinks() if sink.running}

    def _active(self, sink: Sink) -> StreamingQuery | None:
        return self._workspace.active(f"export_{sink.export_name}")

    def _run(self, sink: Sink) -> None:
        self._streams[sink.export_name] = self._active(sink) or start_export(
            self._workspace,
            sink.export_name,
            self._open_topic(sink.topic),
            self._target_for(sink.name, sink.topic),
        )

    def _record(self, sink_name: str, topic: str | None) -> None:
        request = json.dumps(
            astuple(SinkRequest(time.time_ns() // 1000, sink_name, topic))
        )
        request_id = len(self._requests.partitions("request"))
        while self._requests.write_once(f"request={request_id}", request) != request:
            request_id += 1


def replay_sink_requests(
    workspace: Workspace, requests: Sequence[SinkRequest], records_df: DataFrame
) -> DataFrame:
    """Replay historical requests against stored topics and return each sink's final status.

    Each run of a sink loads the records that arrived between the previous stop and its own,
    directly from ``records_df``. Rerunning in the same workspace adds only records not yet loaded.
    """

    def load_runs(sink: Sink) -> None:
        target = _get_default_target(workspace, sink.name, sink.topic)
        for start_micros, end_micros in pairwise([None, *sink.stops]):
            run_df = records_df.filter(col("topic") == sink.topic)
            if start_micros is not None:
                run_df = run_df.filter(
                    f"record_time >= timestamp_micros({start_micros})"
                )
            if end_micros is not None:
                run_df = run_df.filter(f"record_time < timestamp_micros({end_micros})")
            export_incremental(workspace, sink.export_name, run_df, target)

    sinks = build_sinks_from_requests(requests)
    run_concurrently(workspace.spark, load_runs, sinks)
    return _get_sink_status(workspace, sinks, partial(_get_default_target, workspace))


def _get_sink_status(
    workspace: Workspace, sinks: Sequence[Sink], target_factory: TargetFactory
) -> DataFrame:
    def build_status(sink: Sink) -> DataFrame:
        loaded_df = (
            target_factory(sink.name, sink.topic).read().selectExpr("true AS loaded")
        )
        rejected_df = get_export_reject_table(workspace, sink.export_name).read()
        return loaded_df.union(rejected_df.selectExpr("false")).select(
            *map(lit, (sink.name, sink.topic, len(sink.stops), sink.running)),
            expr("count_if(loaded)"),
            expr("count_if(NOT loaded)"),
        )

    return union_all(workspace.spark, list(map(build_status, sinks)), _STATUS_SCHEMA)


def _get_default_target(
    workspace: Workspace, sink_name: str, topic: str
) -> ExportTable:
    return parquet_target(workspace, Sink(sink_name, topic).export_name)
