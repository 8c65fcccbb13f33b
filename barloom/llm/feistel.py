"""A keyed permutation of any integer range, implemented as a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). The round function is keyed BLAKE2b. This is
not a certified cipher mode, and a small domain can always be enumerated in a chosen-plaintext attack.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel cipher with a key of at most 64 bytes. Set ``inverse`` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute a value within ``range(size)``. Each combination of tweak and size defines its own permutation."""
        modulus = math.isqrt(size - 1) + 1

        def round_function(round_no: int, half: int) -> int:
            return int.from_bytes(
                hashlib.blake2b(
                    f"{tweak}|{size}|{round_no}|{half}".encode(), key=self.key
                ).digest()
            )

        while True:
            left, right = divmod(value, modulus)
            for round_no in range(_ROUNDS):
                if self.inverse:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_no, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_no, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value

    def permute_items(
        self, items: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute the items as one mixed-radix number, keeping each item within its own domain."""
        encoded = 0
        for item, domain in zip(items, domains):
            encoded = encoded * len(domain) + domain.index(item)
        encoded = self.permute(encoded, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            encoded, idx = divmod(encoded, len(domain))
            permuted.append(domain[idx])
        return permuted[::-1]
