"""Tests for sensor line parsing. All lines, including the corrupted ones, are synthetic."""

import random
import re
from datetime import datetime

from passerby.operators.lines import parse_lines, get_rejected_lines, get_valid_lines
from tests.support import assert_same_rows, parse_test_time, create_df

REJECTED_LINE_CASES = [
    (None, "empty"),
    ("", "empty"),
    (" ", "few_fields"),
    ("s,2025-04-01 10:00:00,d,-60", "few_fields"),
    ("s\t2025-04-01 10:00:00", "few_fields"),
    ("\t\t", "no_sensor"),
    ("s\tnoon\t", "no_device"),
    ("s\t2025-02-29 10:00:00\td", "bad_time"),
    ("s\t2025-04-01 23:59:60\td", "bad_time"),
    ("s\t2025-4-1 10:00:00\td", "bad_time"),
    ("s\t1743501600\td", "bad_time"),
]


def create_lines_df(spark, lines):
    return create_df(spark, "line STRING", [(text,) for text in lines])


def parse_directly(text):
    sensor, timestamp, device = [*text.split("\t"), "", ""][:3]
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)",
        f"{timestamp[:10]} {timestamp[11:19]}",
        re.A,
    )
    try:
        return (
            (sensor, datetime(*map(int, match.groups())), device)
            if sensor and device and match
            else None
        )
    except ValueError:
        return None


def test_invalid_lines_get_first_matching_rejection_reason(spark):
    assert_same_rows(
        get_rejected_lines(create_lines_df(spark, dict(REJECTED_LINE_CASES))),
        REJECTED_LINE_CASES,
    )


def test_nonstandard_lines_are_accepted_without_normalizing_identifiers(spark):
    lines = [
        ' S\t2024-02-29T10:00:00.5+08:00\t"d" ',
        "s\t2025-03-09 02:30:00\td\tloud\tmore\tfields",
    ]
    assert_same_rows(
        get_valid_lines(create_lines_df(spark, lines)).select(
            "sensor_mac", "seen_at", "device_mac", "visit_hour"
        ),
        [
            (" S", parse_test_time("2024-02-29 10:00:00"), '"d" ', "10"),
            ("s", parse_test_time("2025-03-09 02:30:00"), "d", "02"),
        ],
    )


def test_rssi_parses_as_small_integer_or_null(spark):
    rssi_cases = {
        "-84": -84,
        "007": 7,
        "-0": 0,
        "+5": None,
        "1000": None,
        "-6 ": None,
        "": None,
        "٥": None,
    }
    parsed = parse_lines(
        create_lines_df(
            spark, [f"s\t2025-04-01 10:00:00\td\t{raw_rssi}" for raw_rssi in rssi_cases]
        )
    )
    assert {row.line.split("\t")[3]: row.rssi for row in parsed.collect()} == rssi_cases


def test_parser_matches_python_reference_on_fuzzed_lines(spark):
    rng, lines = random.Random(1), []
    for _ in range(5000):
        characters = list("s\t2024-02-29 23:50:09\td\t-60")
        for _ in range(rng.randint(1, 3)):
            characters[rng.randrange(len(characters))] = rng.choice(
                [*"012369\t\n -:+Tz٣📶", ""]
            )
        lines.append("".join(characters))
    expected = list(filter(None, map(parse_directly, lines)))
    assert 500 < len(expected) < 4500
    parsed = get_valid_lines(create_lines_df(spark, lines))
    assert_same_rows(parsed.select("sensor_mac", "seen_at", "device_mac"), expected)
