"""A keyed permutation of the integers in ``[0, size)``, for any domain size."""

from __future__ import annotations

import hashlib
from math import isqrt

FEISTEL_ROUNDS = 10


class FeistelCipher:
    """A balanced Feistel network over the smallest perfect square that covers the domain.

    Uses cycle walking: an out-of-range result is re-encrypted until it falls within the domain.
    Each combination of ``tweak`` and size selects its own permutation.
    """

    def __init__(self, key: str | bytes) -> None:
        if not key:
            raise ValueError("The key must not be empty.")
        self._secret = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()

    def _cipher(self, value: int, size: int, tweak: str, *, inverse: bool) -> int:
        modulus = isqrt(size - 1) + 1
        digest_size = modulus.bit_length() // 8 + 16

        def round_function(round_idx: int, half: int) -> int:
            message = f"{round_idx} {half} {size} {tweak}".encode()
            return int.from_bytes(
                hashlib.shake_256(self._secret + message).digest(digest_size)
            )

        while True:
            left, right = divmod(value, modulus)
            if inverse:
                for round_idx in reversed(range(FEISTEL_ROUNDS)):
                    left, right = (
                        right - round_function(round_idx, left)
                    ) % modulus, left
            else:
                for round_idx in range(FEISTEL_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value

    def shift(self, value: int, size: int, tweak: str, by: int = 1) -> int:
        """Return the value ``by`` positions after ``value`` in the keyed order; -1 steps back.

        The whole domain forms one cycle, so no value is its own pseudonym, and repeated shifts
        reach any subset of the domain.
        """
        position = self._cipher(value, size, tweak, inverse=False)
        return self._cipher((position + by) % size, size, tweak, inverse=True)
