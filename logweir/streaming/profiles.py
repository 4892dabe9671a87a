"""Maintain a table of current profiles from the profile stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.fields import text
from logweir.operators.records import get_latest_per_user, with_user
from logweir.sinks.keyed_table import KeyedTable
from logweir.sources.tables import ARRIVAL_ORDER
from logweir.workspace import Workspace

_SCHEMA = (
    "user_key string, record_time timestamp, record_partition int, record_offset bigint, "
    "texts array<string>"
)


def start_profile_table(
    workspace: Workspace,
    profiles_df: DataFrame,
    fields: Sequence[str],
    name: str = "profiles",
) -> StreamingQuery:
    """Start a query that upserts ``fields``, as strings, from each user's latest profile.

    The arrival order columns are stored with each row, so out-of-order delivery is safe: an older
    record never overwrites a newer one.
    """
    table = _table(workspace, name)
    columns = {f"text{index}": text(field) for index, field in enumerate(fields)}
    updates_df = with_user(profiles_df, **columns).selectExpr(
        "user_key", *ARRIVAL_ORDER, f"array({', '.join(columns)}) AS texts"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(get_latest_per_user(batch_df, *ARRIVAL_ORDER, "texts"), batch_id)

    return workspace.start(
        name, updates_df.writeStream.foreachBatch(upsert_batch), *fields
    )


def read_current_profiles(
    workspace: Workspace, fields: Sequence[str], name: str = "profiles"
) -> DataFrame:
    """Return ``user_key``, ``updated_at`` and the job's ``fields``. Missing fields are null."""
    field_exprs = (f"texts[{index}]" for index in range(len(fields)))
    profiles_df = (
        _table(workspace, name)
        .read()
        .selectExpr("user_key", "record_time", *field_exprs)
    )
    return profiles_df.toDF("user_key", "updated_at", *fields)


def _table(workspace: Workspace, name: str) -> KeyedTable:
    return KeyedTable(
        workspace.table_folder(name), _SCHEMA, ["user_key"], newest=ARRIVAL_ORDER
    )
