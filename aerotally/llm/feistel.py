"""A keyed permutation of mixed-radix numbers, as a Spark SQL expression."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    to_json,
    transform,
    when,
)

_ROUNDS = 10
# Fifteen hex digits fit in a signed long with headroom to add without overflow.
_HEX_DIGITS = 15


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def permute(
    symbols: Column, radices: Column, tweak: Column, secret: str, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of longs, keeping each element below its radix.

    This is an alternating Feistel network whose halves are the even and odd positions. Each round
    adds a keyed SHA-256 of one half to every symbol of the other, so the rounds can be inverted in
    reverse order. Different tweaks give independent permutations.
    """
    key = lit(hashlib.sha256(secret.encode()).hexdigest())
    rounds, sign = (range(_ROUNDS)[::-1], -1) if inverse else (range(_ROUNDS), 1)

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 1)
        message = concat_ws(
            "|", key, tweak, to_json(radices), round_num, to_json(fixed_half)
        )

        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            digest = sha2(concat_ws("|", seed, index), 256)
            shift = conv(substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")
            shifted = pmod(symbol + sign * shift, radices[index])
            return when((index + round_num) % 2 == 0, shifted).otherwise(symbol)

        return bind(
            message,
            lambda seed: transform(state, lambda s, i: shift_symbol(seed, s, i)),
        )

    return aggregate(lit(list(rounds)), symbols, apply_round)
