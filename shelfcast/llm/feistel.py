"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from shelfcast.llm.frames import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of digits, each less than its radix.

    This is an alternating Feistel network whose halves are the even and odd positions. Each round adds a SHA-256 hash
    of the key and one half to every digit of the other half, modulo its radix. The result therefore stays within the
    domain and needs no cycle walking. ``inverse`` runs the rounds in reverse to undo the permutation.
    """
    rounds, sign = (range(ROUNDS)[::-1], -1) if inverse else (range(ROUNDS), 1)

    def apply_rounds(radices: Column) -> Column:
        def apply_round(state: Column, round_idx: Column) -> Column:
            fixed_half = F.filter(state, lambda _, pos: (pos + round_idx) % 2 == 1)

            def shift_digit(digit: Column, pos: Column) -> Column:
                message = concat_ws(
                    "|",
                    key,
                    *[
                        col.cast("string")
                        for col in (round_idx, pos, radices, fixed_half)
                    ]
                )
                shift = conv(substring(sha2(message, 256), 1, 15), 16, 10).cast("long")
                return when(
                    (pos + round_idx) % 2 == 0, pmod(digit + sign * shift, radices[pos])
                ).otherwise(digit)

            return transform(state, shift_digit)

        return aggregate(lit(list(rounds)), digits.cast("array<long>"), apply_round)

    return let(radices, apply_rounds)
