"""Small test tables in which nearly every row is an edge case.

All values are synthetic, and many are intentionally malformed.
"""

import json
import random
from dataclasses import asdict, replace
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.model.tables import DAY, EPOCH, NOW, WEEK, Record
from tests.support import RECORD_ARROW_SCHEMA, TOPIC_RECORD_ARROW_SCHEMA

START = NOW - 56 * DAY

# Each entry is a field value as raw JSON text.
EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "false",
        '"null"',
        '"true"',
        '""',
        '" "',
        '"[1]"',
        '"{}"',
        "[]",
        "{}",
    ),
    *(
        "0",
        "-0",
        "-0.0",
        "7",
        '"7"',
        "7.0",
        "12.90",
        '"12.90"',
        "1e3",
        "1E-4",
        "2e23",
        "8.41e21",
    ),
    *("12500000.0", "9007199254740993", "123456789012345678901234567890123456789012"),
    *(
        '"NaN"',
        '"inf"',
        '"Infinity"',
        '"-Infinity"',
        '" 125 "',
        '"+150.5"',
        '"1,200.00"',
        '"5.f"',
    ),
    *(
        r'"q\" uote\\"',
        r'"\\\" "',
        r'"a\/b\n\t"',
        '"한글 é 😀"',
        json.dumps('한😀"\x1b\x7f'),
    ),
    '{"ip": "1", "tier": [1.50, {"a": 1, "b": 2, "a": {"c": 1, "c": null}}]}',
    r'["😀", "x\" y", 2e23, {"😀": "\\uD", "user": "inner"}]',
    '[[[[[[{"ip": ":", "a:": "}"}]]]]]]',
]
EDGE_CASE_NAMES = [
    *(
        "",
        " ",
        "IP",
        "User",
        "TIER",
        "a.b",
        "a b",
        "a`b",
        'a"b',
        "a\\",
        "a,b=(c);",
        "x\ny",
        "\x1b",
    ),
    *(
        "É",
        "é",
        "İ",
        "ı",
        "i",
        "메모",
        "😀",
        "n" * 64,
        "n" * 65,
        "_batch",
        "other_fields",
        "${x}",
    ),
]
NON_OBJECTS = [
    *(
        None,
        None,
        "",
        " \t\r\n",
        "\f",
        "null",
        "12.50",
        "true",
        "[]",
        '[ {"ip": 1, "ip": 2} ]',
    ),
    *(
        '"text"',
        json.dumps('{"user":"a"}'),
        "{'user':'a'}",
        '{"user":"a",',
        '{"user":"a",}',
    ),
    *('{"n":01}', '{"n":NaN}', '{"s":"a\tb"}', r'{"s":"\q}', "oops", "404 not found"),
    *("1] x", "1} x", "1,2"),
]
USERS = [
    *['"hot"'] * 12,
    *(f'"u{index}"' for index in range(10)),
    *(
        "7",
        '"7"',
        "7.0",
        "null",
        '""',
        "{}",
        '"unknown"',
        '"HOT"',
        '" hot"',
        '"😀"',
        '"ｚ"',
        None,
    ),
]
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_PAYMENT_COLUMNS = ("payment_id", "payer", "changed_at", "amount", "terminal_code")
SCHEMAS = {
    "activity_logs": RECORD_ARROW_SCHEMA,
    "profile_updates": RECORD_ARROW_SCHEMA,
    "sink_envelopes": RECORD_ARROW_SCHEMA,
    "service_records": TOPIC_RECORD_ARROW_SCHEMA,
    "stored_payments": pa.schema(dict.fromkeys(_PAYMENT_COLUMNS, _TEXT)),
    "job_requests": pa.schema(
        {"request_id": pa.int64(), "requested_at": _INSTANT, "idle_seconds": pa.int32()}
        | dict.fromkeys(("route", "field_name", "comparison", "operand"), _TEXT)
        | dict.fromkeys(("sink_name", "topic"), _TEXT)
    ),
    "events": pa.schema(
        {"event_id": pa.int64(), "ts": pa.timestamp("us"), "user_id": pa.int64()}
        | {"event_type": _TEXT, "value": pa.float64(), "props": _TEXT}
    ),
    "customer": pa.schema({"c_custkey": pa.int64(), "c_mktsegment": _TEXT}),
}


def write_empty_tables(folder):
    for name, schema in SCHEMAS.items():
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder, seed=7):
    """Write each table as a folder of two Parquet files, with rows in random order."""
    rng = random.Random(seed)
    service_records = [
        replace(record, topic=topic)
        for topic in ("payments", "payments ", "_odd/topic:*", "")
        for record in _generate_topic_records(
            rng, 120 if topic == "payments" else 15, _generate_payment_fields
        )
    ]
    topics = {
        "activity_logs": _generate_topic_records(rng, 1500, _generate_log_fields),
        "profile_updates": _generate_topic_records(rng, 300, _generate_profile_fields),
        "sink_envelopes": _generate_topic_records(rng, 400, _generate_envelope_fields),
        "service_records": service_records,
    }
    _add_late_profiles(topics)
    tables = {
        name: [asdict(record) for record in records] for name, records in topics.items()
    } | {
        "stored_payments": [_generate_stored_payment(rng) for _ in range(60)],
        "job_requests": _requests(),
        "events": [_generate_event(rng) for _ in range(300)],
        "customer": [
            {"c_custkey": n, "c_mktsegment": [None, "A", " b"][n % 3]}
            for n in range(20)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        (folder / f"{name}.parquet").mkdir()
        for part in (0, 1):
            table = pa.Table.from_pylist(rows[part::2], SCHEMAS[name])
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def _generate_topic_records(rng, size, make_fields):
    """Generate records with tied and boundary timestamps, exact duplicates and producer retries."""
    records = []
    for index in range(size):
        second = (
            START
            + rng.randint(-1, 56) * DAY
            + rng.choice([-1, 0, 1, 600, 1800, 3600, 3601])
        )
        record_time = EPOCH + timedelta(
            seconds=second, microseconds=rng.choice([0, 0, 1, 999_999])
        )
        value = _generate_json_object(rng, make_fields(rng, second))
        if rng.random() < 0.1:
            value = rng.choice(NON_OBJECTS)
        offset = 2**18 - size + index * 2
        record = Record(
            rng.randrange(2), offset, record_time, rng.choice([None, "", "k"]), value
        )
        records += [record] * rng.choice([1] * 8 + [2, 3])
        if rng.random() < 0.15:
            delay = timedelta(seconds=rng.choice([0, 60, 3600, 3600.000001]))
            records.append(
                replace(
                    record, record_offset=offset + 1, record_time=record_time + delay
                )
            )
    return records


def _generate_json_object(rng, fields):
    pairs = [(name, value) for name, value in fields if value is not None]
    if pairs and rng.random() < 0.1:
        pairs.insert(0, (rng.choice(pairs)[0], rng.choice(EDGE_CASE_VALUES)))
    if rng.random() < 0.3:
        rng.shuffle(pairs)
    if rng.random() < 0.02:
        pairs = []
    space = rng.choice(["", "", " ", "\n\t"])
    ensure_ascii = rng.random() < 0.5
    members = [
        f"{json.dumps(k, ensure_ascii=ensure_ascii)}{space}:{space}{v}"
        for k, v in pairs
    ]
    text = (
        space
        + "{"
        + f",{space}".join(members)
        + "}"
        + rng.choice([""] * 9 + [' junk"'])
    )
    return text.replace("p", "\\u0070") if rng.random() < 0.05 else text


def _sample_value(rng, *typical_values):
    """Return one of ``typical_values``, or occasionally an edge case value or None."""
    return rng.choice(
        [*[rng.choice(typical_values)] * 6, rng.choice(EDGE_CASE_VALUES), None]
    )


def _generate_edge_case_fields(rng):
    count = rng.choice([0, 0, 1, 2])
    return [
        (rng.choice(EDGE_CASE_NAMES), rng.choice(EDGE_CASE_VALUES))
        for _ in range(count)
    ]


def _sample_user(rng, second):
    """Sample a user, often one active for only a few weeks, so that some users become inactive."""
    return rng.choice(
        [rng.choice(USERS), f'"v{(second - START) // DAY + rng.randrange(25)}"']
    )


def _generate_log_fields(rng, second):
    user = _sample_user(rng, second)
    ts = second + rng.choice(
        [0] * 6 + [300, 301, -1800, -1801, -3600, -3601, -WEEK, -WEEK - 1]
    )
    ts_variants = [str(ts)] * 30 + [
        f'"{ts}"',
        f"{ts}.9",
        f'" {ts}.5 "',
        f"{ts}000",
        "-5",
    ]
    return [
        ("user", user),
        ("timestamp", _sample_value(rng, *ts_variants)),
        (
            "action",
            _sample_value(
                rng, '"view"', '"view"', '"purchase"', '"Purchase"', '["purchase"]'
            ),
        ),
        ("page", _sample_value(rng, '"/"', '"/cart"')),
        (
            "device",
            (
                _sample_value(rng, f'"d{rng.randrange(60)}"')
                if rng.random() < 0.06
                else None
            ),
        ),
        ("ip", _sample_value(rng, '"10.0.0.1"')),
        (
            "amount",
            rng.choice([*EDGE_CASE_VALUES, "50", "100", "100.0", "100.01", None]),
        ),
        ("coupon", rng.choice([rng.choice(EDGE_CASE_VALUES), None, None])),
        ("tier", rng.choice(['"gold"', "{}", None, None, None])),
        *_generate_edge_case_fields(rng),
    ]


def _generate_profile_fields(rng, second):
    return [
        ("user", _sample_user(rng, second)),
        ("tier", _sample_value(rng, '"gold"', '"gold"', '"free"', "1.5", "1.50")),
        ("region", _sample_value(rng, '"north"', '"남쪽"')),
        ("email", _sample_value(rng, '"someone@shop.example"')),
        ("opt_in", _sample_value(rng, "true", '"true"', "false")),
        ("prefs", rng.choice([*EDGE_CASE_VALUES, None])),
        *_generate_edge_case_fields(rng),
    ]


def _add_late_profiles(topics):
    """Add users whose first profile arrives with, just after or too long after their only log."""
    for index, delay in enumerate([0, 0.000001, 3600, 3600.000001]):
        record_time = EPOCH + timedelta(seconds=START)
        user = f'"user": "late{index}"'
        topics["activity_logs"] += [
            Record(5, index, record_time, None, f'{{"tier":0,{user}}}')
        ] * 2
        record_time += timedelta(seconds=delay)
        topics["profile_updates"].append(
            Record(5, index, record_time, None, f'{{{user},"tier":"null"}}')
        )


def _generate_payment_fields(rng, second):
    return [
        (
            rng.choice(["payment_id"] * 5 + ["Payment_ID"]),
            _sample_value(rng, f'"p{rng.randrange(30)}"'),
        ),
        ("amount", _sample_value(rng, "1.50", '"1.50"')),
        ("fee", _sample_value(rng, "2") if second > START + 20 * DAY else None),
        (
            rng.choice(["Amount", "promo code", "promo code"]),
            rng.choice([None, None, '"x"']),
        ),
        *_generate_edge_case_fields(rng),
    ]


def _generate_envelope_fields(rng, second):
    def maybe_corrupt(valid_value):
        return (
            valid_value
            if rng.random() < 0.95
            else rng.choice([*EDGE_CASE_VALUES, None])
        )

    names = rng.sample(["a", "sentAt", "link.clicked", "sentat"], rng.randrange(3))
    names += [name for name, _ in _generate_edge_case_fields(rng)]
    schema_fields = [
        maybe_corrupt(
            _format_nested_object(
                type=maybe_corrupt('"string"'), field=maybe_corrupt(json.dumps(name))
            )
        )
        or "null"
        for name in names
    ]
    schema = _format_nested_object(
        type=maybe_corrupt('"struct"'),
        fields=maybe_corrupt(f"[{', '.join(schema_fields)}]"),
    )
    strings = [value for value in EDGE_CASE_VALUES if value.startswith('"')]
    payload = _format_nested_object(
        **{name: maybe_corrupt(rng.choice(strings)) for name in [*names, "undeclared"]}
    )
    return [
        ("schema", maybe_corrupt(schema)),
        ("payload", maybe_corrupt(payload)),
        ("third", maybe_corrupt(None)),
    ]


def _format_nested_object(**fields):
    members = [
        f"{json.dumps(name)}: {value}" for name, value in fields.items() if value
    ]
    return "{" + ", ".join(members) + "}"


def _generate_stored_payment(rng):
    payment_id = rng.choice([None, "", "null", f"p{rng.randrange(20, 45)}", "p99"])
    return {"payment_id": payment_id, "terminal_code": rng.choice([None, "", "null"])}


def _generate_event(rng):
    ts = datetime(2024, 3, 8) + timedelta(
        hours=rng.randrange(80), microseconds=rng.randrange(2)
    )
    return {
        "event_id": rng.randrange(200),
        "ts": rng.choice([ts] * 8 + [None, datetime(1969, 12, 31, 23, 59, 59, 5)]),
        "user_id": rng.choice([None, 1, rng.randrange(40), rng.randrange(40)]),
        "event_type": rng.choice(["signup", "signup", "Signup", "view", None]),
        "value": rng.choice(
            [None, float("nan"), float("inf"), -float("inf"), 50.0, 50.5]
        ),
        "props": "{}",
    }


def _requests():
    filters = [
        *(
            ("amount", comparison, "100")
            for comparison in ("=", ">", ">", "<=", "!=", "==", None)
        ),
        *(
            ("amount", ">=", bound)
            for bound in ("1e3", " 7d", "abc", "NaN", "Infinity", None)
        ),
        *(
            ("coupon", "=", operand)
            for operand in ("null", "", "1000.0", "2.0E23", "한글 é 😀")
        ),
        *((name, "<", "8") for name in ("a.b", 'a"b', "", "${x}", "IP", "ip", None)),
    ]
    sink_requests = [
        *(
            (5, "create_sink", "a", topic)
            for topic in (None, "payments", "_odd/topic:*")
        ),
        (6, "create_sink", "b/c", "_odd/topic:*"),
        (6, "create_sink", None, "payments"),
        (7, "delete_sink", "ghost", None),
        (20, "delete_sink", "a", "ignored"),
        (20, "create_sink", "a", "absent"),
        (30, "delete_sink", "a", None),
        (31, "create_sink", "a", "payments"),
        (40, "delete_sink", "a", None),
    ]
    rows = [
        *(
            dict(route="filter", field_name=f, comparison=c, operand=o)
            for f, c, o in filters
        ),
        *(
            dict(route="add_column", field_name=f)
            for f in ("prefs", "\x1b", None, "tier", "prefs")
        ),
        *(
            dict(route="delete_column", field_name=f)
            for f in ("user", 'a"b', "tier", None)
        ),
        dict(route="delete_column", field_name="user", operand="unused"),
        *(
            dict(route="inactivity", idle_seconds=s)
            for s in (0, -DAY, WEEK, WEEK, None, 2**31 - 1)
        ),
        *(
            dict(day=day, route=route, sink_name=n, topic=t)
            for day, route, n, t in sink_requests
        ),
    ]
    for request_id, row in enumerate(rows):
        requested_at = EPOCH + timedelta(seconds=START + row.pop("day", 0) * DAY)
        row.update(request_id=request_id, requested_at=requested_at)
    return rows
