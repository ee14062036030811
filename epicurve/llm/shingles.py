"""Vectorised hashing of words and word shingles.

Words are runs of anything but blanks and the ASCII controls 9 to 13; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

#: An odd base, so that its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the base and of its inverse, computed as far as they are needed."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[:1] = 1
                setattr(self, name, np.multiply.accumulate(steps))


def word_hashes(texts: list[str], powers: Powers, between: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and where the words of each text begin (one more at the end).

    ``between`` marks the bytes that part words; a blank must be one of them.
    """
    coded = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    letters = np.frombuffer(b" " + b" ".join(coded) + b" ", np.uint8)
    powers.reach(len(letters))
    blank = between[letters]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1  # words begin and end in turn
    begin, end = edges[::2], edges[1::2]
    sums = np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers.up[: len(letters)])
    hashes = scramble((sums[end - 1] - sums[begin - 1]) * powers.down[begin])
    starts = np.cumsum([1] + [len(c) + 1 for c in coded])
    return hashes, np.searchsorted(begin, starts)


def shingle_sets(texts: list[str], size: int, powers: Powers) -> list[np.ndarray]:
    """For each text its distinct shingles of ``size`` words, as sorted hashes.

    A text with fewer words has one shingle, the whole sequence; without words it has none.
    """
    words, starts = word_hashes(texts, powers)
    n = max(len(words) - size + 1, 0)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed + words[i : i + n]) * np.uint64(BASE)
    mixed = scramble(mixed)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(mixed[a : b - size + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for i in range(a, b):
                short = (short ^ words[i : i + 1]) * np.uint64(BASE)
            out.append(scramble(short))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
