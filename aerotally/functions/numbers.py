"""Numeric expressions with no exact built-in equivalent in Spark."""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, rint, signum, when

# Multiplying by this splits a double into two halves of 26 bits (Dekker, 1971).
_SPLITTER = 2.0**27 + 1

# Fixed-point scale: delays with up to four decimals, or in 256ths of a minute, are whole ticks.
_TICKS_PER_MINUTE = 160_000.0
# Doubles this large have no fractional part, and scaling them to ticks could overflow.
_MAX_TICKED_VALUE = 2.0**53


def is_finite(col_name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(col_name) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def sum_minutes(
    minutes: Column | str, over: WindowSpec | None = None, times: Column | None = None
) -> Column:
    """Sum delays or partial sums independently of row order, optionally in the window ``over``.

    Floating-point addition is not associative: the sum of 0.1, 0.2 and 0.3 depends on their order.
    Whole ticks add exactly, so ticks and sub-tick remainders are summed separately. If given,
    ``times`` is the frequency weight of each row.
    """
    sums = (
        F.sum(part if times is None else part * times)
        for part in _split_ticks_and_remainder(minutes)
    )
    ticks, remainder = (total.over(over) if over else total for total in sums)
    return ticks / _TICKS_PER_MINUTE + remainder


def mean_per_flight(total: Column | str, flight_count: Column | str) -> Column:
    """Divide a :func:`sum_minutes` total by ``flight_count``; return null if the count is zero.

    The result is rounded only once, so mathematically equal means compare equal.
    """
    ticks, remainder = _split_ticks_and_remainder(total)
    flight_count = nullif(flight_count, lit(0))
    return ticks / (flight_count * _TICKS_PER_MINUTE) + remainder / flight_count


def mean_minutes(minutes: Column | str) -> Column:
    """Compute the mean of non-null delays independently of row order."""
    return mean_per_flight(sum_minutes(minutes), count(minutes))


def round_to_four_places(value: Column) -> Column:
    """Round a double to ``decimal(18,4)`` using its exact binary value, like ``printf('%.4f')``.

    ``round``, ``bround`` and decimal casts use the shortest decimal representation instead, so
    they treat 3/160 as an exact tie although the double is slightly smaller. Scaling by 10,000 can
    do the same, so the product's rounding error is computed exactly and used to resolve near ties.
    """
    scaled = value * 10_000
    high = value * _SPLITTER - (value * _SPLITTER - value)
    error = (high * 10_000 - scaled) + (value - high) * 10_000
    nearest = rint(scaled)
    is_past_midpoint = (scaled - nearest) * signum(error) == 0.5
    correction = when(is_past_midpoint, signum(error)).otherwise(rint(error))
    units = nearest.try_cast("bigint") + correction.try_cast("bigint")
    return (units * lit(Decimal("0.0001"))).try_cast("decimal(18,4)")


def _split_ticks_and_remainder(minutes: Column | str) -> tuple[Column, Column]:
    value = col(minutes) if isinstance(minutes, str) else minutes
    is_out_of_range = F.abs(value) >= _MAX_TICKED_VALUE
    ticks = when(is_out_of_range, 0.0).otherwise(rint(value * _TICKS_PER_MINUTE))
    return ticks, value - ticks / _TICKS_PER_MINUTE
