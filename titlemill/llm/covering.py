"""Hamming-distance self-join of 64-bit fingerprints, using the anchor points algorithm.

The anchors are the codewords of a Hamming code, which has covering radius one: every word is within
one bit of exactly one anchor, stored as its ``home``. If two words differ in at most ``d`` bits,
each is within ``1 + d`` bits of the other's home anchor. Replicating each fingerprint to all
anchors within that radius and joining on the home anchor therefore finds every pair.

Fingerprints are first XOR-folded to the code length, which never increases their distance. For
``d = 2``, the replication factor is 156 with the 31-bit code and 652 with the 63-bit code.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, expr, shiftrightunsigned

from titlemill.runtime import create_small_dataframe

COVERING_RADIUS = 1
# Each extra bit of distance multiplies the replication factor by six or more.
MAX_DISTANCE = 3
# Largest possible bucket with the 63-bit code: 64 words, each folded from two fingerprints.
MAX_BUCKET_SIZE = 128


@dataclass(frozen=True)
class HammingCode:
    """A binary Hamming code: the words whose 1-based set-bit positions XOR to zero."""

    check_bits: int

    @property
    def length(self) -> int:
        """The codeword length in bits."""
        return 2**self.check_bits - 1

    def fold(self, fingerprint: Column) -> Column:
        """XOR-fold a fingerprint to the code length."""
        parts = (
            shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        )
        return reduce(lambda a, b: a.bitwiseXOR(b), parts).bitwiseAND(
            2**self.length - 1
        )

    def syndrome(self, word: Column) -> Column:
        """Return the 1-based position of the bit to flip to reach a codeword, or 0 if none."""
        masks = (
            sum(1 << bit for bit in range(self.length) if (bit + 1) >> check_bit & 1)
            for check_bit in range(self.check_bits)
        )
        parities = (bit_count(word.bitwiseAND(mask)) % 2 for mask in masks)
        return sum(parity * 2**check_bit for check_bit, parity in enumerate(parities))

    def flips(self, radius: int) -> list[tuple[int, int]]:
        """Return ``(syndrome, mask)`` for every bit-flip mask with at most ``radius`` bits set."""
        return [
            (
                reduce(operator.xor, (bit + 1 for bit in bits), 0),
                sum(1 << bit for bit in bits),
            )
            for weight in range(radius + 1)
            for bits in combinations(range(self.length), weight)
        ]

    def with_homes(self, fingerprints: DataFrame) -> DataFrame:
        """Return each ``fingerprint`` with its folded ``word``, ``syndrome`` and ``home`` anchor."""
        word = col("word")
        flip_mask = expr("if(syndrome = 0, 0L, shiftleft(1L, syndrome - 1))")
        return (
            fingerprints.select(
                "fingerprint", self.fold(col("fingerprint")).alias("word")
            )
            .withColumn("syndrome", self.syndrome(word))
            .withColumn("home", word.bitwiseXOR(flip_mask))
        )


SHORT_CODE = HammingCode(5)
LONG_CODE = HammingCode(6)


def choose_code(fingerprints: DataFrame) -> HammingCode:
    """Choose the code with less replication unless its buckets skew. Both find the same pairs."""
    bucket_sizes = SHORT_CODE.with_homes(fingerprints).groupBy("home").count()
    return (
        SHORT_CODE
        if bucket_sizes.filter(col("count") > MAX_BUCKET_SIZE).isEmpty()
        else LONG_CODE
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode | None = None
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits once."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}.")
    code = code or choose_code(fingerprints)
    bucketed = code.with_homes(fingerprints)
    flip_masks = code.flips(COVERING_RADIUS + max_distance)
    flip_masks = create_small_dataframe(
        fingerprints.sparkSession, flip_masks, "syndrome int, flip bigint"
    )
    anchor = col("anchor")
    home_anchor = col("home")
    build_side = bucketed.select(
        home_anchor.alias("anchor"), col("fingerprint").alias("resident")
    )
    probe_side = (
        bucketed.join(broadcast(flip_masks), "syndrome")
        .withColumn("anchor", col("word").bitwiseXOR(col("flip")))
        # A pair would match at both home anchors. Probing only the lower one halves the shuffle.
        .filter(anchor <= home_anchor)
        .select(
            anchor,
            col("fingerprint").alias("visitor"),
            (anchor == home_anchor).alias("at_home"),
        )
    )
    build_fingerprint = col("resident")
    probe_fingerprint = col("visitor")
    return (
        probe_side.join(build_side.hint("shuffle_hash"), "anchor")
        .filter(
            bit_count(build_fingerprint.bitwiseXOR(probe_fingerprint)) <= max_distance
        )
        .filter(~col("at_home") | (build_fingerprint < probe_fingerprint))
        .select(build_fingerprint, probe_fingerprint)
    )
