"""Generate a small, dense dataset with many ties, duplicates and invalid values.

All data is synthetic, and the malformed text is intentional.
"""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

from tests.support import make_raw_line, write_dataset

_AIRPORTS = (
    ["QXH"] * 6 + ["ZBV", "QFL", "DQM", "VQJ"] * 2 + [f"A{c}Z" for c in "ABCDEFGH"]
)
_CARRIERS = ["XD"] * 8 + ["2X", "ZB"] * 3 + [f"Y{c}" for c in "ABCDEFGHIJ"]
_EDGE_CASE_CODES = [
    "all",
    "qxh",
    "QXH ",
    " XD",
    "Z7 (1)",
    "QÖH",
    "Ａ",
    "𝔸",
    "a:b",
    "O'X",
    "#",
    "a\\",
]
_DATES = [
    start_date + dt.timedelta(days=offset)
    for start_date, num_days in (
        (dt.date(2007, 3, 1), 1),
        (dt.date(2007, 12, 30), 4),
        (dt.date(2008, 2, 24), 12),
        (dt.date(2008, 12, 28), 7),
    )
    for offset in range(num_days)
]
_TIMES = [
    0,
    15,
    700,
    744,
    745,
    830,
    1100,
    1159,
    1200,
    1201,
    1245,
    1500,
    1900,
    2330,
    2359,
    2400,
]
_INVALID_TIMES = [-5, 1175, 2401, 9999, 2**31 - 1]
_DELAYS = [
    -20.0,
    -3.0,
    -3.0,
    -0.0,
    0.0,
    0.5,
    1 / 256,
    14.75,
    15.0,
    30.0,
    31.0,
    45.0,
    45.0,
    300.0,
]
_EDGE_CASE_DELAYS = [float("nan"), float("inf"), float("-inf"), -1440.0]
_EDGE_CASE_FIELDS = [
    "",
    "false",
    "FALSE",
    "falsetto",
    " ",
    "NaN",
    "1e3",
    "7.",
    ".5",
    "+7",
    "12:30",
]
_EDGE_CASE_FIELDS += [
    "1234567890",
    "٣",
    " 7 ",
    "\t7",
    "2008-02-30",
    "2008-2-3",
    "0000-01-01",
    '"XD"',
]


def write_messy_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    flights = [_generate_flight(rng) for _ in range(2500)]
    flights += [(*flights[0][:4], "", "", *flights[0][6:]), (None,) * 10]
    return write_dataset(
        output_dir,
        flights=flights + rng.choices(flights[:100], k=500),
        ontime_raw=_generate_raw_files(rng),
        flight_lines=_add_line_numbers(
            {f"flights_{n}": _generate_lines(rng, 300) for n in (1, 2, 8, "x y")}
        ),
        flight_messages=_generate_messages(rng),
        carrier_rank_dumps=_generate_dumps(rng, _CARRIERS),
        destination_rank_dumps=_generate_dumps(rng, _AIRPORTS),
        stored_carrier_ranks=[
            ("QXH", ["OLD"]),
            ("OLD", ["XD"]),
            ("NUL", None),
            ("ZBV", None),
        ],
        stored_destination_ranks=[("QXH", []), ("OLD", ["QXH", "QXH"]), ("NUL", None)],
        stored_route_delays=[
            ("QXH", "ZBV", Decimal("30.0000")),
            ("QXH", "QFL", None),
            ("OLD", "QXH", Decimal("-1.2345")),
            ("OLD", "NUL", None),
        ],
        trip_requests=[
            (
                2**32 + n,
                rng.choice([*_DATES, None]),
                *rng.choices([*_AIRPORTS, None], k=3),
            )
            for n in range(600)
        ],
    )


def _generate_flight(rng: random.Random) -> tuple:
    def sample_value(typical: list, edge_cases: list) -> object:
        return (
            rng.choice(typical)
            if rng.random() < 0.94
            else rng.choice([*edge_cases, None, None])
        )

    date = sample_value(_DATES, [])
    return (
        sample_value([date.isoweekday() if date else 1], [3, 0]),
        date,
        sample_value(_CARRIERS, _EDGE_CASE_CODES),
        sample_value([1], [2, 999999]),
        sample_value(_AIRPORTS, _EDGE_CASE_CODES),
        sample_value(_AIRPORTS, _EDGE_CASE_CODES),
        sample_value(_TIMES, _INVALID_TIMES),
        sample_value(_DELAYS, _EDGE_CASE_DELAYS),
        sample_value(_TIMES, _INVALID_TIMES),
        sample_value(_DELAYS, _EDGE_CASE_DELAYS),
    )


def _generate_fields(rng: random.Random) -> list[str]:
    fields = [
        "false" if value is None else str(value) for value in _generate_flight(rng)
    ]
    return [
        rng.choice(_EDGE_CASE_FIELDS) if rng.random() < 0.02 else field
        for field in fields
    ]


def _corrupt_line(rng: random.Random, line: str) -> str:
    if rng.random() < 0.9:
        return line
    prefix = line[: rng.randrange(len(line))]
    return rng.choice(
        [prefix, prefix, prefix, f"{line},", f"{line},resent=false", "", "   ", ","]
    )


def _generate_lines(rng: random.Random, count: int) -> list[str]:
    lines = [_corrupt_line(rng, ",".join(_generate_fields(rng))) for _ in range(count)]
    return rng.sample(lines + lines[: count // 5], k=count)


def _add_line_numbers(groups: dict) -> list[tuple]:
    return [
        (key, n, line)
        for key, lines in groups.items()
        for n, line in enumerate(lines, 1)
    ]


def _generate_raw_files(rng: random.Random) -> list[tuple]:
    def generate_data_lines(num_columns: int) -> list[str]:
        records = [_generate_fields(rng) for _ in range(250)]
        records[0][2], records[1][4], records[2][2] = "X,D", "Q,H\\", 'X"D'
        lines = [
            _corrupt_line(rng, make_raw_line(fields, num_columns)) for fields in records
        ]
        return lines + lines[:30]

    header = ",".join(f'"Column{index}"' for index in range(44))
    return _add_line_numbers(
        {
            "ontime_1.csv": [header, *generate_data_lines(44), header],
            "ontime_2.csv": ["", *generate_data_lines(46)],
            "ontime_3.csv": generate_data_lines(37),
            "header_only.csv": [header],
            "upper.CSV": [header, *generate_data_lines(44)],
            "notes.txt": [header, *generate_data_lines(44)],
        }
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    offsets = {0: 2**32 - 200, 1: 0, 7: 65_000}
    messages = []
    for line in _generate_lines(rng, 1500):
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1, 1, 1, 2, 900])
        sent_at = dt.datetime.combine(
            rng.choice(_DATES), dt.time(), dt.UTC
        ) + dt.timedelta(
            hours=rng.choice([-2, -1, 0, 1, 2, 3.5]),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        value = None if rng.random() < 0.01 else line.encode()
        messages.append(
            (offsets[partition], partition, sent_at, rng.choice([None, b"\xff"]), value)
        )
    return rng.sample(messages, k=len(messages))


def _generate_dumps(rng: random.Random, codes: list[str]) -> list[tuple]:
    rankings = [
        [],
        codes[:1],
        codes[:1],
        codes[:1],
        codes[-12:],
        [*_EDGE_CASE_CODES, "false", "", "ABCDE"],
    ]

    def generate_line() -> str:
        items = ",".join(f"({code})" for code in rng.choice(rankings))
        record = f"({rng.choice([*_AIRPORTS, 'KQXH', 'A1B', 'qxh'])},{{{items}}})"
        return _corrupt_line(
            rng, rng.choice([record] * 9 + ["INFO, 2 of 30 DONE", "run finished"])
        )

    run_ids = (1, 2, 3, 5, 4095, 4096, 4097, 9000, 2**40)
    return _add_line_numbers(
        {run_id: [generate_line() for _ in range(20)] for run_id in run_ids}
    )
