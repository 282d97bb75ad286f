"""A keyed permutation of numerals in any mix of radices, as a built-in expression."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

from moodmill.llm.frames import let

NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network whose halves are the symbols at even and at odd places.

    Each step shifts the symbols of one half, within their radices, by amounts drawn from a keyed
    SHA-256 of the other half. Every result is therefore a valid numeral, and running the steps
    backwards undoes them. It is not the standardised FF1 cipher.
    """

    key: str = field(repr=False)
    backwards: bool = False

    def __post_init__(self):
        if not self.key:
            raise ValueError("the key must not be empty")

    def permute(self, symbols: Column, radices: Column, domain: str) -> Column:
        """Map an array of integers, each below its radix, to another. Each domain has a permutation of its own."""
        order, sign = (
            (range(NUM_ROUNDS - 1, -1, -1), -1)
            if self.backwards
            else (range(NUM_ROUNDS), 1)
        )

        def network(limits: Column) -> Column:
            def step(state: Column, number: Column) -> Column:
                def moves(place: Column) -> Column:
                    return (place + number) % 2 == 0

                def shifted(digest: Column) -> Column:
                    def shift(symbol: Column, place: Column) -> Column:
                        amount = sign * pmod(xxhash64(digest, place), limits[place])
                        return when(
                            moves(place), pmod(symbol + amount, limits[place])
                        ).otherwise(symbol)

                    return transform(state, shift)

                resting = F.filter(state, lambda _, place: ~moves(place)).cast("string")
                message = concat_ws(
                    "|",
                    lit(domain),
                    number,
                    limits.cast("string"),
                    resting,
                    lit(self.key),
                )
                return let(sha2(message, 256), shifted)

            return aggregate(lit(list(order)), symbols.cast("array<bigint>"), step)

        return let(radices, network).cast("array<int>")
