"""A small dataset of edge cases: nulls, ties, boundaries, extreme IDs and clock skew.

All data is synthetic, including the deliberately malformed export lines.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import (
    GREATEST_ID,
    LEAST_ID,
    MINUTE,
    make_action,
    parse_time,
    make_message,
    write_source,
)

TICK = timedelta(microseconds=1)

USERS = [None, LEAST_ID, GREATEST_ID, -1, 0, 7, 7, 7, 7, 7, 8, 9, 10, 11, 12]
ACTIONS = ["view"] * 8 + ["like"] * 5 + [None, "", "View", "like ", "share"]
EDGE_CASE_OS_VALUES = [
    None,
    "",
    "unknown",
    "ios",
    "iOS ",
    "\uff5e",
    "\U0001f4f1",
    "x" * 1500,
]
OS_VALUES = ["iOS"] * 8 + ["Android"] * 6 + EDGE_CASE_OS_VALUES
DELAYS = (
    [timedelta(0)] * 4
    + [MINUTE] * 8
    + [-TICK, 30 * MINUTE, 30 * MINUTE + TICK, timedelta(days=2)]
)
CHATS = [None, None, "", "default", "Team", "team", "смена"]

BUSY_HOURS = [
    "2024-01-22 23:00",
    "2024-01-28 23:00",
    "2024-01-29 23:00",
    "2024-01-30 14:00",
]
BOUNDARIES = [
    "2023-12-25",
    "2024-01-23",
    "2024-01-29",
    "2024-01-29 16:20",
    "2024-01-30",
    "2024-01-30 16:15",
]
# Includes a date in the Julian-Gregorian cutover gap and daylight-saving transitions in New York.
OUT_OF_RANGE_TIMES = [
    "0001-01-08",
    "1582-10-10 12:00",
    "1969-12-31 23:59:59.5",
    "1970-01-01",
    "1999-12-31 23:59:59",
    "2023-11-05 01:30",
    "2024-03-10 02:30",
    "2036-02-07",
    "9999-01-01",
]

FEED_LINES = [
    "1\t2024-01-31 07:40:36\tview\tiOS\t1\t20\t5",
    "\\N\t0001-01-01 00:00:00\t\\N\t\t\\N\t\\N\t\\N",
    "-9223372036854775808\t2024-02-29 23:59:59\t view\tАндроид\t-0\t-2147483648\t00000000000000000000007",
    "1\t2024-03-10 02:30:00\tview\t\\\\N\t1\t20\t5",
    "1\t1582-10-10 00:00:00\tview\tiOS\t1\t20\t5",
    "9223372036854775808\t2024-01-31 07:40:36\tview\tiOS\t1\t20\t5",
    "1\t2024-01-31 07:40:36\tview\tiOS\t2147483648\t20\t5",
    "1\t2024-01-31 07:40:36\tview\tiOS\t1\t20\t5\r",
    "1\t2024-01-31 07:40:36\tview\tiOS\t1\t20\t5\n",
    "1\t2024-01-31 07:40:36\tview\tiOS\t1\t20\t5\t",
    "user_id\ttime\taction\tos\tgender\tage\tpost_id",
    "",
    None,
]
BAD_NUMBERS = ["", "+1", " 1", "1.0", "1e3", "-", "７"]
BAD_TIMES = [
    "\\N",
    "0000-01-01 00:00:00",
    "2023-02-29 10:00:00",
    "2024-01-31 24:00:00",
    "2024-01-31 23:59:60",
    "2024-01-31T07:40:36",
    "2024-1-31 07:40:36",
    "2024-01-31 07:40:36.5",
    "2024-01-31 07:40:36\n",
]


def write_edge_case_source(folder: Path, seed: int = 0) -> str:
    """Write all input tables and return the folder."""
    rng = random.Random(seed)
    return write_source(
        folder,
        feed_actions=_with_duplicates(rng, _generate_feed_rows(rng)),
        message_actions=_with_duplicates(rng, _generate_message_rows(rng)),
        export_lines=_generate_export_lines(),
        summarized_metrics=_generate_mart_rows(rng),
        job_runs=_generate_job_runs(rng),
        alert_rules=_generate_alert_rules(rng),
        incidents=_generate_incidents(rng),
    )


def _random_busy_time(rng: random.Random) -> datetime:
    aligned_time = parse_time(rng.choice(BUSY_HOURS)) + 5 * MINUTE * rng.randrange(36)
    return aligned_time + TICK * rng.choice([0, 0, 0, 1, -1])


def _generate_timestamps(
    rng: random.Random, num_peak_events: int
) -> list[tuple[datetime, datetime]]:
    times = [_random_busy_time(rng) for _ in range(num_peak_events)]
    times += [
        parse_time("2023-12-23 12:00") + timedelta(days=rng.randrange(40))
        for _ in range(num_peak_events // 8)
    ]
    times += [
        parse_time(boundary) + TICK * offset
        for boundary in BOUNDARIES
        for offset in (-1, 0, 1)
    ]
    timestamp_pairs = [
        (event_time, event_time + rng.choice(DELAYS)) for event_time in times
    ]
    return timestamp_pairs + [
        (parse_time(event_time), _random_busy_time(rng))
        for event_time in OUT_OF_RANGE_TIMES * 2
    ]


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    choice, rows = rng.choice, []
    for event_time, ingested_at in _generate_timestamps(rng, 900):
        attributes = (
            choice(OS_VALUES),
            choice([0, 1, None]),
            choice([20, 20, 30, -1, 111, None]),
        )
        post = choice([None, 1, 1, 1, 1, 2, GREATEST_ID, rng.randrange(30)])
        rows.append(
            (choice(USERS), event_time, choice(ACTIONS), *attributes, post, ingested_at)
        )
    spike_rows = [make_action(7, "2024-01-30 16:05")] * 100
    return rows + spike_rows


def _generate_message_rows(rng: random.Random) -> list[tuple]:
    burst_rows = [
        make_message(8, receiver_id, "2024-01-29 23:50") for receiver_id in USERS
    ]
    return [
        (rng.choice(USERS), rng.choice(USERS), *times)
        for times in _generate_timestamps(rng, 600)
    ] + burst_rows


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + [
        (*row[:-1], row[-1] + rng.choice(DELAYS))
        for row in rng.sample(rows, len(rows) // 10)
    ]


def _generate_export_lines() -> list[tuple]:
    lines = [("feed_actions", payload) for payload in FEED_LINES * 2]
    lines += [
        ("message_actions", f"1\t{n}\t2024-01-30 07:40:36")
        for n in [*BAD_NUMBERS, "2", "\\N"]
    ]
    lines += [("message_actions", f"x\t2\t{time}") for time in BAD_TIMES]
    lines += [
        ("message_actions", FEED_LINES[0]),
        ("FEED_ACTIONS", FEED_LINES[0]),
        ("", None),
    ]
    return [
        (n - 5, table, parse_time("2024-01-31") + 7 * MINUTE * n, text)
        for n, (table, text) in enumerate(lines)
    ]


def _generate_mart_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for offset in range(44):
        day, metrics = date(2023, 12, 20) + timedelta(days=offset), rng.choices(
            [0, 3, 7, 2**40], k=6
        )
        valid = [
            (day, *segment, *metrics)
            for segment in (("os", "iOS"), ("gender", ""), ("age", "20"))
        ]
        conflicting_row = (day, "os", "iOS", 1, 1, 1, 1, 1, 1)
        invalid_row = (day, "os ", "Андроид", *metrics)
        rows += rng.choice(
            [
                [],
                valid,
                valid,
                valid * 2,
                valid[1:],
                [*valid, conflicting_row],
                [*valid, invalid_row],
            ]
        )
    return rows


def _generate_job_runs(rng: random.Random) -> list[tuple]:
    starts = [
        None,
        parse_time("2020-01-01"),
        parse_time("2024-02-03"),
        *(_random_busy_time(rng) for _ in range(150)),
    ]
    jobs = ["alerts"] * 5 + ["report", "report", "mart", "Alerts"]
    return [
        (
            run_id,
            rng.choice(jobs),
            parse_time("2024-01-01"),
            1,
            start,
            rng.choice(CHATS),
        )
        for run_id, start in zip(rng.sample(range(-500, 500), len(starts)), starts)
    ]


def _generate_alert_rules(rng: random.Random) -> list[tuple]:
    metrics = ["users_feed", "views", "likes", "ctr"] * 3 + ["messages", "Views", None]
    segments = [
        ("os", "iOS"),
        ("os", "unknown"),
        ("gender", "1"),
        ("age", "20"),
        ("city", "1"),
        ("os", None),
    ]
    factors = [None, None, 0.0, 0.5, 1.5, -1.0, float("nan"), float("inf")]
    lengths = [None, None, 1, 2, 4, 0, -3, 100_000]
    choice = rng.choice
    return [
        (
            n,
            choice(metrics),
            *choice(segments),
            choice(factors),
            choice(lengths),
            choice(CHATS),
        )
        for n in range(80)
    ]


def _generate_incidents(rng: random.Random) -> list[tuple]:
    durations = [
        None,
        timedelta(0),
        -MINUTE,
        -timedelta(days=3),
        15 * MINUTE,
        40 * MINUTE,
        timedelta(hours=20),
    ]
    intervals = [(_random_busy_time(rng), duration) for duration in durations]
    return [
        (
            n,
            start,
            None if duration is None else start + duration,
            rng.choice(["spam_wave", None]),
            None,
            None,
        )
        for n, (start, duration) in enumerate(intervals)
    ]
