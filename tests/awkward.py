"""Small synthetic test tables with a high density of edge cases that are rare in real data.

They cover nulls, duplicates, ties, fractional seconds, gaps on either side of every threshold, timestamps around
midnight and in a daylight-saving gap, extreme dates, inconsistent formatting and deliberately corrupted lines.
"""

import random
from datetime import date, datetime, timedelta

SENSORS = [
    ("aa:00:00:00:00:01", 1, "entrance", 0.0, 0.0),
    ("aa:00:00:00:00:02", 1, "checkout", 20.0, -5.0),
    ("aa:00:00:00:00:03", 1, "aisle", 10.0, 15.0),
    ("aa:00:00:00:00:04", 1, "aisle", float("nan"), 3.0),
    ("AA:00:00:00:00:01", 1, None, -7.5, 2.5),
    ("aa:00:00:00:00:05", 2, "entrance", 5.0, 5.0),
    ("aa:00:00:00:00:06", 2, "checkout", float("inf"), None),
    ("", 2, "café", 12.0, 1.0),
    ("\uff41", 3, "hall", 1.0, 1.0),
    ("\U0001f4f6", 3, "food", 9.0, 9.0),
    ("aa:00:00:00:00:07", 99, "hall", None, None),
    ("aa:00:00:00:00:08", None, None, None, None),
]
SITES = [
    (1, "Mall", "Åby", "mall", 10, 22),
    (2, "Bar", "Åby", "", 17, 3),
    (3, "Cafe", None, None, None, None),
]
PREFIXES = [
    ("00:11:22", "Maker, One"),
    ("00:11:22:3", "Inner block"),
    ("0C:AB:00", "Upper"),
    ("0c:ab:00", "Lower"),
    ("10", None),
    ("02:00:00", "Never used"),
    ("00:11:22:33:44:55:66", "Too long"),
]
DEVICES = [
    *[f"00:11:22:{n}0:00:0{n}" for n in range(10)],
    *[
        f"{octet}:ab:00:00:00:0{n}"
        for octet in ("0c", "10", "0a", "fc")
        for n in range(3)
    ],
    "0C:AB:00:00:00:01",
    "0c-ab-00-00-00-01",
    "0c:ab:00:00:00:01 ",
    "0c:ab:00:00:00:01\u0085",
    "00:00:00:00:00:00",
    "ÄB:\u212a",
    "x" * 3000,
    ":",
    "",
]
START_TIMES = [
    datetime(2025, 3, 3, 9),
    datetime(2025, 3, 4, 9),
    datetime(2025, 3, 5, 23, 40),
    datetime(2025, 3, 7, 9),
    datetime(2025, 3, 9, 1, 50),
    datetime(2025, 3, 9, 23, 55),
    datetime(2025, 3, 12, 9),
    datetime(2025, 3, 16, 9),
    datetime(2025, 3, 24, 0),
    datetime(2025, 3, 30, 23, 30),
]
EXTREME_START_TIMES = [
    datetime(1969, 12, 31, 23, 59, 30),
    datetime(1582, 10, 10),
    datetime(2036, 2, 7, 6, 28),
]
STEP_SECONDS = [
    0,
    0,
    1,
    29,
    30,
    31,
    59,
    60,
    61,
    300,
    599,
    600,
    1799,
    1800,
    1801,
    3600,
    7200,
    14400,
]
RSSI_VALUES = [-120, -80, -70, -60, -60, -50, -1, 0, 127, -(2**31), None]
DELAY_SECONDS = [
    0,
    0,
    0,
    1,
    29,
    60,
    61,
    300,
    301,
    3600,
    3601,
    7200,
    86400,
    86401,
    200000,
    -90,
]
CORRUPTED_LINES = [
    None,
    "",
    "\t\t",
    "sensor\ttime\tdevice\tsignal",
    "#alive s1 up=5",
    "s1\t2025-03-09 02:30:00",
    "\t2025-03-09 02:30:00\td1",
    "s1\t2025-03-09 02:30:00\t\t-60",
    "s1\t2025-02-30 10:00:00\td1",
    "s1\t2025-03-09 24:00:00\td1",
    "s1\t0000-01-01 10:00:00\td1",
    "s1\t\uff12025-03-09 10:00:00\td1",
    "s1\t 2025-03-09 10:00:00\td1",
    "s1\t2025-03-09 10:00\td1",
    "s1,2025/03/09 10:00:00,d 1,-60",
    "s1 2025-03-09 10:00:00 d1 -60 x",
    "s1  2025-03-09 10:00:00 d1",
    "s1 1741487400 d1 -60",
    "s1\t1741487400\td,1",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tags = [
        "visitor",
        "visitor",
        "visitor",
        "staff",
        "fixture",
        "opt_out",
        "OPT_OUT",
        None,
    ]
    return {
        "sensors": SENSORS,
        "sites": SITES,
        "mac_prefixes": PREFIXES,
        "sightings": _generate_sightings(rng),
        "feed_lines": _feed(rng),
        "device_history": _generate_history(rng),
        "stored_day_visits": _generate_stored_metrics(rng, 2),
        "stored_hour_visits": _generate_stored_metrics(
            rng, 2, hours=("02", "09", "23")
        ),
        "stored_dwell": _generate_stored_metrics(rng, 3),
        "stored_new_old": _generate_stored_metrics(rng, 2),
        "device_tags": [
            *[(rng.choice(DEVICES), rng.choice(tags), None) for _ in range(16)],
            *[
                (device, "opt_out", None)
                for device in ("0C AB-00:00:00:01", "äb:\u212a", ":", "never heard")
            ],
        ],
        "door_counts": [
            (
                rng.randint(1, 4),
                rng.choice(START_TIMES).date(),
                rng.choice([None, 0, 5, 12, 30]),
            )
            for _ in range(40)
        ],
    }


def _generate_walks(
    rng: random.Random, count: int, start_times: list[datetime]
) -> list[tuple[str, datetime, str]]:
    """Generate short single-site walks, often with co-moving devices and simultaneous detections across sensors."""
    detections = []
    for _ in range(count):
        site = rng.choice([1, 1, 1, 1, 2, 2, 3, 99, None])
        sensors = [sensor[0] for sensor in SENSORS if sensor[1] == site] + [
            "unlisted"
        ] * (site is None)
        devices = rng.sample(DEVICES, rng.choice([1, 1, 1, 1, 2]))
        time = rng.choice(start_times if rng.random() < 0.93 else EXTREME_START_TIMES)
        time += timedelta(seconds=rng.choice([0, 30, rng.randrange(3000)]))
        for _ in range(rng.randint(1, 7)):
            sensors_in_range = rng.choices(
                sensors, k=rng.choice([1, 1, 1, 1, 4] if site == 1 else [1])
            )
            detections += [
                (sensor, time, device)
                for sensor in sensors_in_range
                for device in devices
            ]
            time += timedelta(seconds=rng.choice(STEP_SECONDS))
    return detections


def _generate_sightings(rng: random.Random) -> list[tuple]:
    rows = []
    for sensor, time, device in _generate_walks(rng, 400, START_TIMES):
        time += timedelta(microseconds=rng.choice([0] * 8 + [1, 999_999]))
        row = [sensor, time, device, rng.choice(RSSI_VALUES)]
        if rng.random() < 0.06:
            row[rng.randrange(3)] = None
        rows += [tuple(row)] * rng.choice([1, 1, 1, 3])
    rows += [(SENSORS[1][0], datetime(2025, 3, 9, 2, 30), DEVICES[0], -55)] * (
        len(rows) // 2
    )
    rng.shuffle(rows)
    return rows


def _feed(rng: random.Random) -> list[tuple]:
    arrivals = []
    for sensor, time, device in _generate_walks(rng, 220, START_TIMES[4:6]):
        timestamp = time.isoformat(rng.choice("   T\U0001f4f6"))
        timestamp += rng.choice(["", "", "", ".494", "+08:00"])
        signal = rng.choice(
            ["\t-60"] * 5 + ["", "\t", "\t-82dBm", "\t-7\textra", "\t1234"]
        )
        clock_skew = timedelta(hours=-8 if sensor == SENSORS[5][0] else 0)
        received_at = (time if time.year == 2025 else START_TIMES[5]) + clock_skew
        received_at += timedelta(seconds=rng.choice(DELAY_SECONDS))
        received_at += timedelta(microseconds=rng.choice([0, 0, 0, 1, 500_000]))
        text = f"{sensor}\t{timestamp}\t{device}{signal}"
        arrivals.append((received_at, text))
        if rng.random() < 0.1:
            arrivals.append(
                (received_at + timedelta(seconds=rng.choice(DELAY_SECONDS)), text)
            )
    arrivals += [(rng.choice(arrivals)[0], text) for text in CORRUPTED_LINES * 2]
    duplicate_line = f"{SENSORS[1][0]}\t2025-03-09 02:30:00\t{DEVICES[0]}\t-55"
    arrivals += [(datetime(2025, 3, 9, 3, 59, 59), duplicate_line)] * (
        len(arrivals) // 2
    )
    arrivals.append(
        (max(received_at for received_at, _ in arrivals) + timedelta(hours=2), "#alive")
    )
    line_ids = rng.sample(range(-(10**12), 10**12), len(arrivals))
    rows = [(line_id, *arrival) for line_id, arrival in zip(line_ids, arrivals)]
    rng.shuffle(rows)
    return rows


def _generate_history(rng: random.Random) -> list[tuple]:
    pairs = [(sensor[0], device) for sensor in SENSORS for device in DEVICES]
    invalid_dates = [
        None,
        "0000-00-00",
        "2025/03/03",
        "2025-02-30",
        "2025-03-03 ",
        "2025-3-3",
        "2025-03-03\n",
    ]
    dates = [start.date().isoformat() for start in START_TIMES] + [
        "2024-10-01",
        "2024-10-02",
        "1970-01-01",
    ]
    times = [
        "09:00:00",
        "09:00:01",
        "02:30:00",
        "23:59:59",
        "24:00:00",
        "9:00:00",
        None,
    ]
    sampled_pairs = rng.sample(pairs, 150)
    return [
        (*pair, rng.choice(dates + invalid_dates), rng.choice(times))
        for pair in sampled_pairs
    ]


def _generate_stored_metrics(
    rng: random.Random, n_metrics: int, hours: tuple[str, ...] = ()
) -> list[tuple]:
    days = [
        (sensor[0], date(2025, 3, day).isoformat())
        for sensor in SENSORS
        for day in (8, 9, 10)
    ]
    keys = [(*day, hour) for day in days for hour in hours] or days
    sampled_keys = rng.sample(keys, len(keys) * 4 // 5)
    return [
        (*key, *rng.choices([0, 1, 2, 3, 20, 500], k=n_metrics)) for key in sampled_keys
    ]
