"""Tests for sensor and power parsing against Python's JSON parser. Invalid lines are synthetic."""

import json
import math
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from rotorlake.sources.inference import (
    CORRUPT_RECORD,
    describe_columns,
    parse_with_schema,
)
from rotorlake.sources.payloads import (
    SENSOR_KEYS,
    bronze_rows,
    power_rows,
    rejected_lines,
    find_unknown_keys,
)
from tests.odd_tables import POWER_PAYLOADS, SENSOR_PAYLOADS
from tests.support import (
    assert_same_rows,
    at,
    landing_lines,
    get_physical_plan,
    collect_records,
    make_source_df,
)

KEYS = [
    "ID",
    "ID",
    "TIMESTAMP",
    "AN3",
    "SPEED",
    "id",
    "an3",
    "I\\u0044",
    "ıd",
    "end",
    'a\\"b',
    "",
]
VALUES = [
    *[
        "1",
        "-7",
        "77",
        "2.5",
        "1e3",
        "1e999",
        "9223372036854775807",
        "9223372036854775808",
    ],
    *[
        '"2020-07-01T01:02:03.5Z"',
        '"2020-07-01"',
        '"2020-07-01 01:02-03:30"',
        '"2021-02-29"',
    ],
    *[
        "null",
        "true",
        '"1"',
        '""',
        '"}"',
        '"\\u0022 x"',
        "[12,-3,-4]",
        '{"ID":1}',
        "NaN",
        "01",
    ],
]


class JsonObjectPairs(list):
    """Key-value pairs of a JSON object, including duplicate keys."""


def members_of(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload, object_pairs_hook=JsonObjectPairs, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if isinstance(parsed, JsonObjectPairs):
        return [(key.encode().upper().decode(), value) for key, value in parsed]
    return None


def coerce_value(key, value):
    if key == "ID":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if key != "TIMESTAMP":
        return float(value) if type(value) in (int, float) else None
    ts_pattern = (
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
    )
    try:
        ts = datetime.fromisoformat(re.fullmatch(ts_pattern, value)[0])
    except (TypeError, ValueError):
        return None
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def reference_parse_payload(payload):
    """Return a sensor payload's values by key and its first rejection reason, if any."""
    members = members_of(payload)
    if members is None:
        return {}, "malformed"
    known_members = [
        (key, value) for key, value in members if key in SENSOR_KEYS.values()
    ]
    key_counts = Counter(key for key, _ in known_members)
    values = {
        key: coerce_value(key, value)
        for key, value in known_members
        if key_counts[key] == 1
    }
    if len(key_counts) < len(known_members):
        return values, "repeated_key"
    if any(value is not None and values[key] is None for key, value in known_members):
        return values, "wrong_type"
    return values, "unknown_key" if len(known_members) < len(members) else None


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(3)
    lines = list(SENSOR_PAYLOADS)
    for _ in range(6000):
        pairs = [
            f'"{rng.choice(KEYS[: rng.choice([5, 5, 12])])}":{rng.choice(VALUES)}'
            for _ in range(rng.randrange(4))
        ]
        line = "{" + ",".join(pairs) + "}"
        if rng.random() < 0.3:
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos] + rng.choice(' \t"{}[],:x') + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    return [line for line in lines if line.strip(" ")]


@pytest.fixture(scope="module")
def lines(spark, payloads):
    return make_source_df(
        spark, "sensor_landing", landing_lines([*payloads, "", "  "])
    ).repartition(2)


def test_bronze_parses_valid_fields_and_rescues_invalid_payloads(lines, payloads):
    expected = []
    for line_number, payload in enumerate(payloads, start=1):
        values, reason = reference_parse_payload(payload)
        rescue_fields = (True, payload) if reason else (False, None)
        expected.append(
            (line_number, *map(values.get, SENSOR_KEYS.values()), *rescue_fields)
        )
    assert_same_rows(bronze_rows(lines).drop("file_name", "landed_at"), expected)


def test_rejected_lines_report_first_matching_reason(lines, payloads):
    expected = []
    for payload in payloads:
        values, reason = reference_parse_payload(payload)
        if reason or values.get("ID") is None:
            expected.append((reason or "missing_id", payload))
    assert_same_rows(rejected_lines(lines).select("reason", "payload"), expected)


def test_unknown_keys_include_only_top_level_keys_of_valid_objects(lines, payloads):
    keys = {key for payload in payloads for key, _ in members_of(payload) or ()}
    for known_keys in ([], list(SENSOR_KEYS.values())):
        assert_same_rows(
            find_unknown_keys(lines, known_keys),
            [(key,) for key in keys - set(known_keys)],
        )


def test_non_null_counts_include_duplicate_keys_once_per_line(lines, payloads):
    non_null_counts = Counter()
    for members in filter(None, map(members_of, payloads)):
        for key in dict(members):
            non_null_counts[key] += any(
                value is not None for name, value in members if name == key
            )
    assert_same_rows(
        describe_columns(lines).select("column_name", "filled_rows"),
        non_null_counts.items(),
    )


def test_parses_power_lines_with_fixed_schema(spark):
    parsed_df = power_rows(
        make_source_df(spark, "power_landing", landing_lines(POWER_PAYLOADS[1:]))
    )
    assert_same_rows(
        parsed_df,
        [
            (1, at(), math.nan, None, None, -math.inf),
            (None, at(), None, None, 7.0, None),
            (None, None, 2.0, None, None, None),
            *[(None,) * 6] * 3,
        ],
    )


def test_parses_lines_with_inferred_schema(spark):
    payloads = [
        '{"n":1,"x":1,"b":true,"o":{"k":"v"},"a":[1],"s":"1"}',
        '{"X":2.5,"s":2}',
        "{cut",
    ]
    lines_df = make_source_df(spark, "sensor_landing", landing_lines(payloads))
    column_types = dict(
        describe_columns(lines_df).select("column_name", "inferred_type").collect()
    )
    null_record = dict.fromkeys([*"NXBOAS", CORRUPT_RECORD])
    assert collect_records(parse_with_schema(lines_df, column_types)) == [
        null_record
        | {"N": 1, "X": 1.0, "B": True, "O": [("k", "v")], "A": ["1"], "S": "1"},
        null_record | {"X": 2.5, "S": "2"},
        null_record | {CORRUPT_RECORD: "{cut"},
    ]


@pytest.mark.parametrize(
    ("job", "parses"), [(bronze_rows, 2), (rejected_lines, 2), (describe_columns, 1)]
)
def test_plan_has_no_redundant_json_parsing_or_python_udfs(lines, job, parses):
    plan = get_physical_plan(job(lines))
    assert plan.count("from_json(") == parses
    assert "Python" not in plan
