"""Sets of hashed word shingles, computed over the bytes of a whole text."""

from __future__ import annotations

import numpy as np

_WORDS_AT_ONCE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown to the longest piece seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
                for base in (_BASE, pow(_BASE, -1, 1 << 64))
            )


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for a null text."""
    return text.lower().split() if text else []


def shingle_set(words: list[bytes], width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words.

    Fewer words make one shingle of them all; no words make none. Each run is the difference of two
    prefix sums of a polynomial hash, so a text costs a few array operations however many runs it has.
    """
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    found = []
    for first in range(0, len(words) - width + 1, _WORDS_AT_ONCE):
        line = np.frombuffer(b" ".join(words[first : first + _WORDS_AT_ONCE + width - 1]), np.uint8)
        _POWERS.reach(len(line) + 1)
        sums = np.zeros(len(line) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[line] * _POWERS.up[: len(line)], out=sums[1:])
        gaps = np.flatnonzero(line == 32)
        starts = np.concatenate([[0], gaps + 1])[: len(gaps) + 2 - width]
        ends = np.concatenate([gaps, [len(line)]])[width - 1 :]
        found.append(np.unique(mix((sums[ends] - sums[starts]) * _POWERS.down[starts])))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))
