"""Load the input tables as lists of Python objects for the reference model."""

from collections import defaultdict
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import values
from tests.model.values import ABSENT

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOW = 1745798400
DAY = 86400
WEEK = 604800


def to_epoch_seconds(timestamp: datetime) -> int:
    return (timestamp.replace(tzinfo=UTC) - EPOCH) // timedelta(seconds=1)


def to_date(seconds: int) -> date:
    return (EPOCH + timedelta(seconds=seconds)).date()


def to_week_start(seconds: int) -> date:
    return to_date(seconds) - timedelta(days=to_date(seconds).weekday())


@dataclass(frozen=True)
class Record:
    record_partition: int
    record_offset: int
    record_time: datetime
    record_key: str | None
    record_value: str | None
    topic: str | None = None

    @cached_property
    def parsed(self):
        return values.parse(self.record_value)

    @property
    def kind(self):
        return self.parsed[0]

    @property
    def is_object(self):
        return self.kind == "object"

    @property
    def fields(self):
        return self.parsed[1] if self.is_object else {}

    def text(self, field, default=None):
        return values.text(self.fields[field]) if field in self.fields else default

    @cached_property
    def user(self):
        return self.text("user", "unknown")

    @cached_property
    def activity(self):
        return values.epoch_seconds(self.fields.get("timestamp", ABSENT))

    @cached_property
    def second(self):
        return to_epoch_seconds(self.record_time)

    @property
    def is_timely(self):
        return self.user != "unknown" and -WEEK <= self.activity - self.second <= 300

    @property
    def id(self):
        return self.record_partition, self.record_offset

    @property
    def order(self):
        return self.record_time, *self.id

    @property
    def message(self):
        return *self.id, self.record_key, self.record_value

    def with_value(self, value):
        return replace(self, record_value=value)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def group_by_user(records):
    """Group records with a non-null value by user, preserving input order."""
    return group_by(
        (r for r in records if r.record_value is not None), lambda r: r.user
    )


def deduplicate(records):
    return list(dict.fromkeys(records))


def sort_by_arrival(records):
    return sorted(records, key=lambda r: r.order)


@cache
def load(data_dir):
    """Load all tables from a directory, with topic records sorted in arrival order."""

    def read_rows(name):
        return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

    def read_topic(name):
        return sort_by_arrival(Record(**row) for row in read_rows(name))

    def read_objects(name):
        return [SimpleNamespace(**row) for row in read_rows(name)]

    return SimpleNamespace(
        logs=read_topic("activity_logs"),
        profiles=read_topic("profile_updates"),
        services=read_topic("service_records"),
        envelopes=read_topic("sink_envelopes"),
        payments=read_rows("stored_payments"),
        requests=sorted(read_objects("job_requests"), key=lambda req: req.request_id),
        events=read_objects("events"),
        customers=read_objects("customer"),
    )
