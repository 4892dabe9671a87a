"""Values with unspecified parsing behavior must not fail any job. All test data is synthetic."""

import pytest
from pyspark.sql.functions import count, lit, struct, to_json

from logweir.operators import envelopes, profiles, projection, quality, schemas
from logweir.operators.salvage import salvage
from logweir.operators.table_rows import table_rows
from tests.support import create_records_df

LONE_SURROGATE = '"\\ud83d"'
CONTENTS = [
    LONE_SURROGATE,
    f'{{{LONE_SURROGATE}: {LONE_SURROGATE}, "\\ud83e": [{LONE_SURROGATE}]}}',
    "1e400",
    '{"a": -1e400, "a": [1e-400]}',
    "9" * 5000,
    '"' + "9" * 5000 + '"',
    '"0x1p3"',
    "-9223372036854775808",
    "[" * 999 + "]" * 999,
    "[" * 50_000,
    '"\x00"',
]
VALUES = [
    *CONTENTS,
    *(
        f'{{"user": {content}, "timestamp": {content}, "tier": {content}, "ip": 1}}'
        for content in CONTENTS
    ),
    *(f'{{"schema": {content}, "payload": {content}}}' for content in CONTENTS),
    *(f"{{'user': {content}, " for content in CONTENTS),
    '\N{ZERO WIDTH NO-BREAK SPACE}{"user": "a"}',
    '{"' + "n" * 60_000 + '": 1}',
]


@pytest.fixture(scope="module")
def records(spark):
    invalid_utf8 = lit(b'{"user": "\xff\xe2", "\xc3": ["\xf0\x9f"], "ip": {}}').cast(
        "string"
    )
    df = create_records_df(spark, VALUES)
    return df.union(df.limit(1).withColumn("record_value", invalid_utf8)).repartition(2)


def evaluate_and_count(df):
    return df.select(count(to_json(struct("*")))).first()[0]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: projection.drop_fields(df, "ip"),
        envelopes.wrap_envelopes,
        envelopes.unwrap_envelopes,
        quality.with_fault,
        table_rows,
        salvage,
    ],
)
def test_operator_preserves_row_count(records, operator):
    assert evaluate_and_count(operator(records)) == len(VALUES) + 1


@pytest.mark.parametrize(
    "operator",
    [
        profiles.field_changes,
        quality.hourly_health,
        schemas.numeric_bounds,
    ],
)
def test_report_is_not_empty(records, operator):
    assert evaluate_and_count(operator(records)) > 0
