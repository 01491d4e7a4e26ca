"""Sets of hashed word shingles, computed for many texts at once with numpy.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.  A text
of at least ``WORDS`` words has one shingle per run of that many words; a shorter one is
a single shingle.  Shingles are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
_random = np.random.default_rng(20240229)
_odd = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE, WEIGHTS = int(_odd[0]), _odd[1:1 + WORDS]
VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
VALUES[ord("A"):ord("Z") + 1] = VALUES[ord("a"):ord("z") + 1]
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
VALUES[BLANK] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2^64."""
    if len(_powers["up"]) < size:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:size], _powers["down"]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (with the end)."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    up, down = powers(len(data))
    word = ~BLANK[data]
    starts = np.flatnonzero(word[1:] & ~word[:-1]) + 1
    ends = np.flatnonzero(word[:-1] & ~word[1:])
    total = np.cumsum(VALUES[data] * up)
    hashes = mix((total[ends] - total[starts - 1]) * down[starts])
    edges = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, edges)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; none for a text without words."""
    words, edges = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        runs += words[k:k + len(runs)] * WEIGHTS[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a:b - WORDS + 1]))
        elif b > a:
            sets.append(mix(np.sum(words[a:b] * WEIGHTS[:b - a], keepdims=True)
                            + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def groups_of(texts: list[bytes], size: int = 2 << 20) -> list[tuple[int, int]]:
    """Ranges of consecutive texts with about ``size`` bytes together, at least one text each."""
    ranges, start, held = [], 0, 0
    for i, text in enumerate(texts):
        held += len(text) + 1
        if held >= size:
            ranges.append((start, i + 1))
            start, held = i + 1, 0
    return ranges + [(start, len(texts))] * (start < len(texts))
