"""A sink that stores and displays a top-k ranking."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aerotally.sinks.table import Table

# Leaderboard output format: a banner, then one line per row.
BANNER = "======"
AIRPORT_LINE = "{airport}: {flights:d}"
CARRIER_LINE = "{carrier}: {mean_arr_delay:.6f}"


@dataclass(frozen=True)
class Leaderboard:
    """Stores the latest top-k ranking in ``table`` and passes each formatted line to ``emit``."""

    table: Table
    emit: Callable[[str], None] = print
    banner: bool = True

    def publish(self, ranked_df: DataFrame, line_template: str) -> None:
        """Store and emit the output of ``top_k``, formatting each row with ``line_template``."""
        self.table.overwrite(ranked_df)
        if self.banner:
            self.emit(BANNER)
        for row in sorted(self.table.read().collect(), key=lambda row: row.rank):
            self.emit(line_template.format(**row.asDict()))
