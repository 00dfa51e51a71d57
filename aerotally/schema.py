"""Schemas and constants for flight records, input formats and serving tables."""

from dataclasses import dataclass

# The ten fields of a flight record, in line order, with their Spark types.
FLIGHT_TYPES = {
    "day_of_week": "int",
    "dep_date": "date",
    "carrier": "string",
    "flight_num": "int",
    "origin": "string",
    "dest": "string",
    "dep_time": "int",
    "dep_delay": "double",
    "arr_time": "int",
    "arr_delay": "double",
}
FLIGHT_COLUMNS = tuple(FLIGHT_TYPES)
FLIGHT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FLIGHT_TYPES.items()
)

# Zero-based column positions of those ten fields in the wide on-time CSV files.
RAW_POSITIONS = (4, 5, 6, 10, 11, 17, 23, 25, 34, 36)
RAW_WIDTH = max(RAW_POSITIONS) + 1

# Sentinel for a missing value in a flight line.
MISSING_MARKER = "false"

DELAY_COLUMNS = ("dep_delay", "arr_delay")
ROUTE = ("origin", "dest")
FLIGHT_KEY = ("dep_date", "carrier", "flight_num", "origin")

# A flight is late if it is delayed by at least this many minutes.
LATE_MINUTES = 15

# Default number of entries in leaderboards and per-airport rankings.
LIST_LENGTH = 10

LINE_TABLE_SCHEMA = "file_name string, line_no bigint, line string"
MESSAGE_SCHEMA = "msg_offset bigint, msg_partition bigint, msg_time timestamp, msg_key binary, msg_value binary"


@dataclass(frozen=True)
class AirportRanking:
    """Configuration for a per-airport ranking: the ranked column and its serving table."""

    name: str
    item: str
    code_width: int

    @property
    def column(self) -> str:
        """The name of the serving table's ranking array column."""
        return f"{self.name}_rank"

    @property
    def table(self) -> str:
        """The serving table's name."""
        return f"{self.name}_rank_by_airport"


CARRIERS = AirportRanking("carrier", item="carrier", code_width=2)
DESTINATIONS = AirportRanking("destination", item="dest", code_width=3)
AIRPORT_RANKINGS = (CARRIERS, DESTINATIONS)

ROUTE_DELAY_TABLE = "source_destination_mean_delay"

# Primary key columns of each serving table.
SERVING_KEYS = {
    CARRIERS.table: ("airport",),
    DESTINATIONS.table: ("airport",),
    ROUTE_DELAY_TABLE: ("source", "destination"),
}
