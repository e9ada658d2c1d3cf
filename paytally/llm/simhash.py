"""SimHash fingerprinting and Hamming radius search using DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate, combinations
from math import comb
from typing import NamedTuple

from pyspark.sql import DataFrame

MAX_BLOCKS = 4
# Creating and shuffling a row costs about as much as comparing this many pairs of fingerprints.
_ROW_COST = 20


class Block(NamedTuple):
    """A fingerprint slice of `bits` bits at `start`, indexed with up to `radius` bit flips."""

    start: int
    bits: int
    radius: int

    @property
    def variants(self) -> int:
        return sum(comb(self.bits, n_flips) for n_flips in range(self.radius + 1))

    def flips(self) -> list[int]:
        return [
            sum(1 << bit for bit in flipped_bits)
            for n_flips in range(self.radius + 1)
            for flipped_bits in combinations(range(self.bits), n_flips)
        ]


class MultiIndex:
    """Multi-index hashing for Hamming radius search (Norouzi et al., CVPR 2012).

    Any two fingerprints within `radius` bits share a key, since exceeding every block's radius
    means differing in more than `radius` bits. So any `n_blocks` from 2 to 4 finds the same
    neighbours. Fewer blocks give longer keys and fewer random collisions, but a larger index. At
    radius 7, four blocks store 68 keys per fingerprint, and a random probe collides with one
    fingerprint in 1,000. Two blocks of twice the width store 10,978 keys, for one in 390,000.
    """

    def __init__(self, radius: int, n_blocks: int = MAX_BLOCKS):
        if radius < 0 or not 2 <= n_blocks <= MAX_BLOCKS:
            raise ValueError(
                f"need a radius of 0 or more, and 2 to {MAX_BLOCKS} blocks"
            )
        widths = [
            (63 + n_blocks - i) // n_blocks for i in range(min(n_blocks, radius + 1))
        ]
        self.blocks = [
            Block(start, bits, (radius - i) // n_blocks)
            for i, (start, bits) in enumerate(
                zip(accumulate(widths, initial=0), widths)
            )
        ]

    @classmethod
    def cheapest(
        cls,
        radius: int,
        stored_counts: Sequence[int],
        count_probes: Callable[[], float],
    ) -> MultiIndex:
        """Return the lowest-cost index for the given fingerprint and probe counts per scope.

        `count_probes` is called only if random collisions would outnumber the probe keys.
        """
        candidates = [cls(radius, n_blocks) for n_blocks in range(MAX_BLOCKS, 1, -1)]
        if candidates[0].chance * max(stored_counts, default=0) <= MAX_BLOCKS:
            return candidates[0]
        n_probes = count_probes()
        return min(
            candidates,
            key=lambda index: sum(index._cost(n, n_probes) for n in stored_counts),
        )

    @property
    def chance(self) -> float:
        """Expected number of key collisions between a random probe and stored fingerprint."""
        return sum(block.variants / 2**block.bits for block in self.blocks)

    def probe_keys(self, df: DataFrame, scope: str) -> DataFrame:
        """Explode `fingerprint` into one row per `key`.

        Keys only match within the same `scope`, which must evaluate to a small integer.
        """
        return df.selectExpr("*", f"explode({self._keys(scope)}) AS key")

    def stored_keys(self, df: DataFrame, scope: str) -> DataFrame:
        """Like `probe_keys`, but emit every variant of each key within its block's radius."""
        flip_masks = ", ".join(
            f"array({', '.join(f'{mask}L' for mask in block.flips())})"
            for block in self.blocks
        )
        return (
            df.selectExpr("*", f"posexplode({self._keys(scope)}) AS (_block, _key)")
            .selectExpr("*", f"explode(array({flip_masks})[_block]) AS _flip")
            .selectExpr(*df.columns, "_key ^ _flip AS key")
        )

    def _keys(self, scope: str) -> str:
        keys = (
            f"""shiftleft({scope} * {MAX_BLOCKS}L + {i}, {self.blocks[0].bits})
                | (shiftright(fingerprint, {block.start}) & {2**block.bits - 1}L)"""
            for i, block in enumerate(self.blocks)
        )
        return f"array({', '.join(keys)})"

    def _cost(self, n_stored: int, n_probes: float) -> float:
        n_rows = n_stored * sum(
            block.variants for block in self.blocks
        ) + n_probes * len(self.blocks)
        return n_rows * _ROW_COST + n_stored * n_probes * self.chance


def with_simhash(df: DataFrame, features_col: str, max_features: int) -> DataFrame:
    """Replace `features_col`, an array of 64-bit hashes, with its `fingerprint` (Charikar, 2002).

    A bit is set if it is set in more than half of the hashes. All 64 bits are counted at once by
    a tree of full adders, one projection per layer, which Spark compiles to straight-line code.
    """
    # Spark gives a projection its own method only if it uses each of its inputs twice. Fused, the
    # layers would be too large for the JVM to compile, and run several times slower.
    passthrough = [
        f"greatest({col}, {col}) AS {col}" for col in df.columns if col != features_col
    ]
    n_digits = max(max_features, 1).bit_length()
    # Pad missing inputs with alternating all-zero and all-one values, so that the most significant
    # bit of the count gives the majority.
    inputs = [f"{-(k % 2)}L" for k in range(2**n_digits - 1)]
    for k in range(max_features):
        inputs[k] = f"coalesce(get({features_col}, {k}), {inputs[k]})"
    terms = [inputs, *([] for _ in range(n_digits - 1))]
    while not terms[-1]:
        aliases = [
            [f"_digit_{d}_{k}" for k in range(len(exprs))]
            for d, exprs in enumerate(terms)
        ]
        df = df.selectExpr(
            *passthrough,
            *(
                f"{term} AS {name}"
                for pair in zip(terms, aliases)
                for term, name in zip(*pair)
            ),
        )
        terms = [[] for _ in range(n_digits)]
        for digit, names in enumerate(aliases):
            while len(names) >= 3:
                a, b, c, *names = names
                terms[digit].append(f"{a} ^ {b} ^ {c}")
                terms[digit + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
            terms[digit] += names
    return df.selectExpr(*passthrough, f"{terms[-1][0]} AS fingerprint")
