"""Check that salvage recovers exactly the data that remains in deliberately corrupted JSON."""

import json

import pytest

from logweir.operators.salvage import salvage
from tests.support import create_records_df

ORIGINAL = {
    "user": 'it\'s "me", 한😀',
    "timestamp": 1741038834,
    "flags": [True, None, {"note": "NaN, 007 }"}],
    "amount": -0.05,
}


def run_salvage(spark, values):
    rows = (
        salvage(create_records_df(spark, values))
        .orderBy("record_offset", "piece")
        .collect()
    )
    parsers = {"unrecoverable": lambda value: value}
    return [
        (row.recovery, parsers.get(row.recovery, json.loads)(row.record_value))
        for row in rows
    ]


@pytest.mark.parametrize(
    "recovery, damaged",
    [
        ("intact", json.dumps(ORIGINAL)),
        ("double_encoded", json.dumps(json.dumps(ORIGINAL))),
        ("array_wrapped", json.dumps([ORIGINAL])),
        ("single_quoted", repr(ORIGINAL)),
        ("loose_syntax", json.dumps(ORIGINAL)[:-1] + ", }"),
        (
            "loose_syntax",
            json.dumps(ORIGINAL).replace("1741", "001741").replace("true", "True"),
        ),
    ],
)
def test_round_trip_restores_original_object(spark, recovery, damaged):
    assert run_salvage(spark, [damaged]) == [(recovery, ORIGINAL)]


def test_truncation_at_any_position_recovers_exactly_the_complete_fields(spark):
    text = json.dumps(ORIGINAL)
    items = list(ORIGINAL.items())
    results = run_salvage(spark, [text[:length] for length in range(len(text))])
    for length, result in enumerate(results):
        # A number is only known to be complete if the character after it is also present.
        complete_fields = {
            name: value
            for count, (name, value) in enumerate(items, 1)
            if len(json.dumps(dict(items[:count]))) - isinstance(value, (str, list))
            <= length
        }
        assert result == (
            ("cut_off", complete_fields)
            if complete_fields
            else ("unrecoverable", text[:length])
        )


def test_recovers_deeply_nested_complete_fields(spark):
    complete_fields = {
        "deep": json.loads('[{"a]": ' * 50 + '"}"' + ', "b": [1, 2]}]' * 50),
        "user": "a",
    }
    truncated_json = json.dumps(complete_fields)[:-1] + ', "rest": [{"x": 1, "y": "[{'
    assert run_salvage(spark, [truncated_json]) == [("cut_off", complete_fields)]


def test_explodes_array_into_one_record_per_object(spark):
    results = run_salvage(spark, ['[{"n": 1}, 2, null, {"n": 3}]'])
    assert results == [("array_wrapped", {"n": 1}), ("array_wrapped", {"n": 3})]


def test_nan_and_infinity_are_not_parsed_as_numbers(spark):
    results = run_salvage(spark, ['{"a": NaN, "b": -Infinity}'])
    assert results == [("loose_syntax", {"a": None, "b": "-Infinity"})]


def test_unrecoverable_values_pass_through_unchanged(spark):
    unrecoverable_values = [
        None,
        "",
        "level=info msg=heartbeat",
        "[1, 2]",
        '"text"',
        "42",
        "{",
        "{oops}",
    ]
    assert run_salvage(spark, unrecoverable_values) == [
        ("unrecoverable", value) for value in unrecoverable_values
    ]
