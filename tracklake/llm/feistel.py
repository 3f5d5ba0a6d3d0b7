"""Keyed permutations over integer ranges of arbitrary size.

A Feistel network permutes the range rounded up to a perfect square. Cycle walking re-encrypts any
out-of-range result (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

_FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation for each ``domain`` name and size. Set ``backwards`` for the inverse."""

    key: bytes
    backwards: bool = False

    @classmethod
    def from_secret(cls, secret: str, backwards: bool = False) -> Permutation:
        if not secret:
            raise ValueError("pseudonyms need a secret")
        return cls(hashlib.blake2b(secret.encode()).digest(), backwards)

    def __call__(
        self,
        domain: str,
        value: int,
        size: int,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute an allowed ``value`` among the values below ``size`` that satisfy ``is_allowed``.

        The cipher orders all values in a single secret cycle, and each maps to the next allowed one.
        No value maps to itself, however small the domain, unless it is the only allowed value.
        """
        position = self._cipher(domain, value, size, decipher=False)
        while True:
            position = (position + (-1 if self.backwards else 1)) % size
            candidate = self._cipher(domain, position, size, decipher=True)
            if is_allowed(candidate):
                return candidate

    def _cipher(self, domain: str, value: int, size: int, decipher: bool) -> int:
        modulus = math.isqrt(size - 1) + 1

        def round_function(round_idx: int, half: int) -> int:
            message = f"{round_idx} {half} {size} {domain}".encode()
            return int.from_bytes(hashlib.blake2b(message, key=self.key).digest())

        while True:
            left, right = divmod(value, modulus)
            if decipher:
                for round_idx in reversed(range(_FEISTEL_ROUNDS)):
                    left, right = (
                        right - round_function(round_idx, left)
                    ) % modulus, left
            else:
                for round_idx in range(_FEISTEL_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value
