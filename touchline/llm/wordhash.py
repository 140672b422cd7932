"""64-bit hashes of the words of a text, computed with numpy for the whole text at once.

Words are runs of anything but ASCII white space, with A-Z in lower case. A word's hash is the value
of its UTF-8 bytes as a polynomial at a fixed odd number, modulo 2^64, then mixed. It depends on the
word alone, so it is the same on every machine.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
PORTION = 1 << 20
"""Bytes of a text that are hashed at a time; texts are cut at white space, so this changes no hash."""


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of each hash over all 64."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word, in order; none for a null or blank text."""
    data, found, start = (text or "").encode("utf-8", "surrogatepass").lower(), [], 0
    while start < len(data):
        end = start + PORTION
        while end < len(data) and not SPACES[data[end]]:
            end += 1
        found.append(_portion(np.frombuffer(data, np.uint8, min(end, len(data)) - start, start)))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _portion(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(12, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `width` words; of the whole sequence if there are fewer words."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    runs = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        runs = mixed(runs * np.uint64(BASE) + words[k: len(words) - width + 1 + k])
    return np.unique(runs)
