"""Test reports on small synthetic datasets against hand-calculated results."""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pyarrow as pa
import pytest

from aerotally.reports import REPORTS
from aerotally.schema import FLIGHT_COLUMNS
from tests.support import (
    FLIGHT_LINES,
    BASE_TIMESTAMP,
    assert_same_rows,
    make_raw_line,
    write_dataset,
)

NAN = float("nan")
JAN, FEB, MAR, APR, MAY = (dt.date(2008, month, 1) for month in range(1, 6))


def day(offset: int) -> dt.date:
    return JAN + dt.timedelta(days=offset)


def make_flight(
    date=JAN,
    carrier="AA",
    route="XY",
    dep=0.0,
    arr=0.0,
    leaves=900,
    lands=1000,
    number=1,
):
    return (1, date, carrier, number, *route, leaves, dep, lands, arr)


def make_message(offset, seconds=0, value=b"x", partition=0):
    return (
        offset,
        partition,
        BASE_TIMESTAMP + dt.timedelta(seconds=seconds),
        None,
        value,
    )


def make_wide_line(**overrides):
    fields = (
        dict(zip(FLIGHT_COLUMNS, FLIGHT_LINES[0].split(","), strict=True)) | overrides
    )
    return make_raw_line(list(fields.values()))


def make_connecting_flights(carrier, leaves, arr=0.0, dep=0.0):
    """Return a flight arriving at Y at 10:00 and a connecting flight departing at ``leaves``."""
    return [
        make_flight(carrier=carrier, arr=arr),
        make_flight(carrier=carrier, route="YZ", leaves=leaves, lands=2300, dep=dep),
    ]


def make_monthly_flights(date, late_count, on_time_count):
    return [
        make_flight(date, arr=delay)
        for delay in [None] + [31.0] * (late_count - 1) + [30.0] * on_time_count
    ]


RAW_LINES = [
    "header",
    make_wide_line(),
    make_wide_line(),
    make_wide_line(arr_delay=""),
    "a,b",
    "  ",
]
RAW_LINES += [make_wide_line(dep_date="2008-03-02", dep_delay="NaN")]
DUMPS = [(1, 1, "AA"), (2, 1, "UA"), (2, 2, "AA"), (4, 1, "UA"), (7, 1, "AA")]
HUB = ("ORD", "LAX")

# Maps each report name to its input tables and expected output rows.
EXAMPLES = {
    "raw_file_quality": (
        {
            "ontime_raw": [("a.csv", *entry) for entry in enumerate(RAW_LINES, 1)]
            + [("b.csv", 1, "header"), ("c.CSV", 2, make_wide_line())]
        },
        [
            ("a.csv", 5, 1, 2, 1, 1, dt.date(2008, 2, 28), dt.date(2008, 3, 2)),
            ("b.csv", 0, 0, 0, 0, 0, None, None),
        ],
    ),
    "repeated_flights": (
        {
            "flights": [make_flight(arr=NAN)] * 2
            + [make_flight(number=2, arr=delay) for delay in (1.0, 1.0, 5.0)]
            + [
                make_flight(number=3),
                make_flight(number=None),
                make_flight(number=None),
            ]
        },
        [(JAN, "AA", 1, "X", 2, 1, None, None), (JAN, "AA", 2, "X", 3, 2, 1.0, 5.0)],
    ),
    "message_feed_audit": (
        {
            "flight_messages": [
                *(
                    make_message(9, 50),
                    make_message(5, 100),
                    make_message(6, 100, None),
                    make_message(8, 9.5, b""),
                ),
                make_message(0, partition=1),
            ]
        },
        [(0, 4, 5, 9, 1, 1, 2, 90), (1, 1, 0, 0, 0, 0, 0, 0)],
    ),
    "report_lag_profile": (
        {
            "flight_messages": [
                make_message(n, 0, FLIGHT_LINES[n].encode()) for n in (0, 3, 4, 9)
            ]
        },
        [("AA", 0, 1, 0.25), ("AA", 1, 1, 0.5), ("AA", 2, 2, 1.0)],
    ),
    "route_delay_store_audit": (
        {
            "flights": [make_flight(route=f"X{dest}", arr=2.0) for dest in "ABCD"],
            "stored_route_delays": [
                *(("X", "A", Decimal(3)), ("X", "B", Decimal("3.0001"))),
                *(("X", "C", None), ("X", "E", Decimal(0))),
            ],
        },
        [
            ("X", "A", Decimal(3), Decimal(2), "close"),
            ("X", "B", Decimal("3.0001"), Decimal(2), "drifted"),
            ("X", "C", None, Decimal(2), "drifted"),
            ("X", "D", None, Decimal(2), "missing"),
            ("X", "E", Decimal(0), None, "orphaned"),
        ],
    ),
    "rank_store_audit": (
        {
            "flights": [
                make_flight(),
                make_flight(carrier="UA", dep=1.0),
                make_flight(route="YX"),
            ],
            "stored_carrier_ranks": [("X", ["UA", "AA"]), ("Y", ["AA"]), ("Z", [])],
            "stored_destination_ranks": [("X", None)],
        },
        [
            ("carrier", "X", ["UA", "AA"], ["AA", "UA"], "reordered"),
            ("carrier", "Y", ["AA"], ["AA"], "current"),
            ("carrier", "Z", [], None, "orphaned"),
            ("destination", "X", None, ["Y"], "drifted"),
            ("destination", "Y", None, ["X"], "missing"),
        ],
    ),
    "rank_text_losses": (
        {"flights": [make_flight(carrier="Z7 (1)", route=HUB)]},
        [
            ("carrier", "ORD", ["Z7 (1)"], "lost"),
            ("carrier", "ORD", ["Z7"], "invented"),
        ],
    ),
    "rank_dump_history": (
        {
            "carrier_rank_dumps": [
                (run_id, line_no, f"(ORD,{{({code})}})")
                for run_id, line_no, code in DUMPS
            ]
        },
        [
            ("ORD", 1, 4, ["AA"], 2),
            ("ORD", 4, 7, ["UA"], 1),
            ("ORD", 7, None, ["AA"], 1),
        ],
    ),
    "missing_policy_comparison": (
        {
            "flights": [
                *(make_flight(dep=4.0), make_flight(dep=-2.0, arr=None)),
                *(
                    make_flight(carrier="UA", dep=2.0),
                    make_flight(carrier="WN", dep=NAN),
                ),
            ]
        },
        [
            ("X", "AA", 1.0, 4.0, 1, 2, 2),
            ("X", "UA", 2.0, 2.0, 2, 1, 3),
            ("X", "WN", None, None, None, None, 1),
        ],
    ),
    "carriers_by_route": (
        {
            "flights": [make_flight(carrier=c) for c in "ABCDEFGHIJ"]
            + [make_flight(carrier="K", arr=11.0)]
        },
        [
            ("X", "Y", rank, code, 1, 0.0, 1.0)
            for rank, code in enumerate("ABCDEFGHIJ", 1)
        ],
    ),
    "best_times_by_airport": (
        {
            "flights": [
                *(make_flight(leaves=2400, dep=1.0), make_flight(leaves=2300, dep=3.0)),
                *(
                    make_flight(day(6), leaves=59, dep=2.0),
                    make_flight(leaves=1160, dep=-9.0),
                ),
            ]
        },
        [("X", 1, 1, 0, 1, 2.0), ("X", 2, 2, 23, 2, 2.0)],
    ),
    "monthly_carrier_rank": (
        {
            "flights": [
                *(
                    make_flight(arr=14.0),
                    make_flight(arr=15.0),
                    make_flight(carrier="UA"),
                ),
                *(make_flight(FEB), make_flight(MAR, "UA")),
            ]
        },
        [
            (JAN, "AA", 2, 14.5, 0.5, 2, None),
            (JAN, "UA", 1, 0.0, 1.0, 1, None),
            (FEB, "AA", 1, 0.0, 1.0, 1, 2),
            (MAR, "UA", 1, 0.0, 1.0, 1, None),
        ],
    ),
    "route_rolling_delay": (
        {
            "flights": [make_flight(arr=9.0)] * 2
            + [make_flight(day(27), arr=3.0), make_flight(day(28), arr=1.0)]
        },
        [
            ("X", "Y", JAN, 2, 2, 9.0, 9.0),
            ("X", "Y", day(27), 1, 3, 7.0, 7.0),
            ("X", "Y", day(28), 1, 2, 2.0, 5.5),
        ],
    ),
    "carrier_head_to_head": (
        {
            "flights": [make_flight(arr=delay) for delay in (0.1, 0.2, 0.3)]
            + [make_flight(carrier="UA", arr=0.2), make_flight(FEB, "UA")]
            + [make_flight(route="YX"), make_flight(carrier="UA", route="YX", arr=1.0)]
        },
        [("AA", "UA", 2, 2, 1, 0, 1)],
    ),
    "chronically_late_flights": (
        {
            "flights": [
                *(
                    *make_monthly_flights(JAN, 6, 4),
                    *make_monthly_flights(FEB, 10, 0),
                    *make_monthly_flights(MAR, 9, 0),
                ),
                *(*make_monthly_flights(APR, 6, 4), *make_monthly_flights(MAY, 5, 5)),
            ]
        },
        [
            ("AA", 1, "X", "Y", JAN, 10, 6, True, 1),
            ("AA", 1, "X", "Y", FEB, 10, 10, True, 2),
            ("AA", 1, "X", "Y", APR, 10, 6, True, 1),
            ("AA", 1, "X", "Y", MAY, 10, 5, False, 0),
        ],
    ),
    "airport_traffic_growth": (
        {
            "flights": [
                make_flight(day(-365)),
                make_flight(route="XX"),
                make_flight(route=("Z", None)),
            ]
        },
        [
            (day(-365), "X", 1, 0.5, None, None, 1),
            (day(-365), "Y", 1, 0.5, None, None, 1),
            (JAN, "X", 2, 2 / 3, 1, 2.0, 3),
            (JAN, "Z", 1, 1 / 3, None, None, 1),
        ],
    ),
    "airport_profile": (
        {
            "flights": [
                *(
                    make_flight(carrier="UA", dep=2.0, arr=6.0),
                    make_flight(dep=2.0, arr=NAN),
                ),
                make_flight(carrier=None, route="XZ", dep=-1.0, arr=None),
            ]
        },
        [
            ("X", 3, 0, 2, 2, 1.0, None, "AA", "Z"),
            ("Y", 0, 2, 0, 0, None, 6.0, None, None),
            ("Z", 0, 1, 0, 0, None, None, None, None),
        ],
    ),
    "delay_subtotals": (
        {
            "flights": [make_flight(arr=delay) for delay in (1.0, 15.0, None)]
            + [make_flight(carrier="UA", arr=14.0)]
        },
        [
            (level.format(carrier_key), month, carrier, origin, *metrics)
            for level, month, origin in [
                ("month{},origin", "2008-01", "X"),
                ("month{}", "2008-01", "all"),
            ]
            for carrier_key, carrier, metrics in [
                (",carrier", "AA", (3, 2, 1, 8.0, 8.0)),
                (",carrier", "UA", (1, 1, 0, 14.0, 14.0)),
                ("", "all", (4, 3, 1, 10.0, 14.0)),
            ]
        ]
        + [
            ("carrier,origin", "all", "AA", "X", 3, 2, 1, 8.0, 8.0),
            ("carrier,origin", "all", "UA", "X", 1, 1, 0, 14.0, 14.0),
            ("carrier", "all", "AA", "all", 3, 2, 1, 8.0, 8.0),
            ("carrier", "all", "UA", "all", 1, 1, 0, 14.0, 14.0),
            ("origin", "all", "all", "X", 4, 3, 1, 10.0, 14.0),
            ("total", "all", "all", "all", 4, 3, 1, 10.0, 14.0),
        ],
    ),
    "airport_disruption_spells": (
        {
            "flights": [
                *(make_flight(dep=15.0), make_flight(day(1), dep=None)),
                *(make_flight(day(2), dep=99.0), make_flight(day(2), dep=14.0)),
                *(make_flight(day(3), dep=NAN), make_flight(day(5), dep=20.0)),
            ]
        },
        [
            ("X", JAN, day(1), 2, 2, 2, 15.0),
            ("X", day(3), day(3), 1, 1, 1, None),
            ("X", day(5), day(5), 1, 1, 1, 20.0),
        ],
    ),
    "airport_popularity_fit": (
        {
            "flights": [make_flight(route=(code, None)) for code in "XXXXXXYYYZZ"]
            + [make_flight(day(-1))]
        },
        [(2008, 3, -1.0, math.log(6), 1.0, 1.0)],
    ),
    "best_stopover": (
        {
            "flights": [
                *(
                    make_flight(arr=0.1),
                    make_flight(arr=0.1),
                    make_flight(arr=9.0),
                    make_flight(route="XZ", arr=0.3),
                ),
                make_flight(day(2), route="YW", leaves=1201, arr=0.2),
                make_flight(day(2), route="ZW", leaves=1201),
                make_flight(day(2), route="ZV", leaves=1200),
            ]
        },
        [("X", "W", "Y", 1, 0.3, 2)],
    ),
    "itinerary_counts_by_stay": (
        {
            "flights": [
                make_flight(arr=1.0),
                make_flight(arr=1.0),
                make_flight(route="WY", arr=4.0),
            ]
            + [
                make_flight(day(stay_days), route="YZ", leaves=1300, arr=10.0)
                for stay_days in (0, 1, 7, 8)
            ]
        },
        [("Y", 1, 3, 1, 12.0), ("Y", 7, 3, 1, 12.0)],
    ),
    "missed_connections": (
        {
            "flights": [
                *(
                    *make_connecting_flights("44", 1044),
                    *make_connecting_flights("45", 1045, arr=15.0),
                ),
                *(
                    *make_connecting_flights("46", 1046, arr=17.0),
                    *make_connecting_flights("240", 1400, arr=300.0),
                ),
                *make_connecting_flights("241", 1401),
                make_flight(
                    carrier="240", route="YW", leaves=1400, lands=2300, dep=90.0
                ),
            ]
        },
        [("Y", "45", 1, 0, 45.0), ("Y", "46", 1, 1, 46.0), ("Y", "240", 1, 0, 240.0)],
    ),
    "cancelled_flight_waits": (
        {
            "flights": [make_flight(dep=None, leaves=2400)] * 2
            + [make_flight(day(1), leaves=0), make_flight(day(3), dep=NAN)]
            + [
                make_flight(day(2), "UA", leaves=30),
                make_flight(day(2), "DL", leaves=30, number=7),
            ]
        },
        [
            *[(JAN, "AA", 1, "X", "Y", 2400, "DL", 7, 1470)] * 2,
            (day(3), "AA", 1, "X", "Y", 900, None, None, None),
        ],
    ),
    "multi_leg_tours": (
        {
            "flights": [make_flight(arr=1.0), make_flight(day(4), route="ZX", arr=-5.0)]
            + [
                make_flight(day(2), route=f"Y{dest}", leaves=1300, arr=2.0)
                for dest in "ZW"
            ]
        },
        [(JAN, "X", 2, 3.0, "W"), (JAN, "X", 3, -2.0, "X")],
    ),
    "earliest_arrival_from_hub": (
        {
            "flights": [
                *(
                    make_flight(),
                    make_flight(route="XZ", lands=100),
                    make_flight(route="XW", lands=100),
                ),
                make_flight(route="YZ", leaves=1045, lands=1200),
                make_flight(route="YW", leaves=1044, lands=1200),
            ]
        },
        [(JAN, "Y", 600, 1), (JAN, "Z", 720, 2), (JAN, "W", 1500, 1)],
    ),
    "answer_trip_requests": (
        {
            "flights": [make_flight(dep=NAN, arr=1.0)] * 2
            + [
                make_flight(arr=2.0),
                make_flight(day(2), "UA", "YZ", arr=4.0, leaves=1201),
            ],
            "trip_requests": [(1, JAN, "X", "Y", "Z"), (2, JAN, "X", "Y", None)],
        },
        [
            *[
                (1, JAN, "X", "Y", "Z", True)
                + ("AA", 1, 900, None, 1000, 1.0, "UA", 1, 1201, 0.0, 1000, 4.0, 5.0)
            ]
            * 2,
            (2, JAN, "X", "Y", None, False, *[None] * 13),
        ],
    ),
    "rebuild_timetable": (
        {
            "flights": [make_flight(day(offset)) for offset in (0, 0, 1, 8, 16)]
            + [make_flight(leaves=960)]
        },
        [
            ("AA", 1, "X", "Y", 900, 1000, JAN, day(8), 3, [2, 3], 1),
            ("AA", 1, "X", "Y", 900, 1000, day(16), day(16), 1, [4], 0),
        ],
    ),
    "backtest_rankings": (
        {
            "flights": [
                make_flight(date, carrier, ("X", None), dep_delay)
                for date, carrier, dep_delay in [
                    *((JAN, "AA", 1.0), (JAN, "UA", 2.0), (JAN, "WN", 3.0)),
                    *((MAR, "AA", 5.0), (MAR, "UA", 4.0)),
                ]
            ]
        },
        [
            ("carrier", MAR, 1, 1, 1, 5.0, 1, 0),
            ("carrier", MAR, 2, 1, 1, 4.0, 1, 1),
            ("carrier", MAR, 3, 1, 0, None, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Yield a future per selected report, run concurrently as one alone leaves most cores idle."""

    def run_report(name, data_dir):
        return REPORTS[name](
            spark, write_dataset(data_dir, **EXAMPLES[name][0])
        ).toArrow()

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(results, name):
    actual = results[name].result()
    expected = [
        dict(zip(actual.schema.names, row, strict=True)) for row in EXAMPLES[name][1]
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected))
