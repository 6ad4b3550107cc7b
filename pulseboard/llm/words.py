"""64-bit hashes of words and word sequences, with each distinct word hashed once per Python worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

MOST_WORDS = 100_000
#: The tables that this worker uses now, and how to empty them.
HELD: dict[str, Callable[[], None]] = {}
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def hold(owner: str, empty: Callable[[], None]) -> None:
    """Empty the tables of all other owners. Spark's workers go from stage to stage and would keep them for good."""
    if owner not in HELD:
        for other in HELD.values():
            other()
        HELD.clear()
        HELD[owner] = empty


#: All tables of hashes; they are emptied together.
TABLES: list[dict] = []


def empty_tables() -> None:
    for table in TABLES:
        table.clear()


class WordHashes(dict):
    """From a word's bytes to a 64-bit hash."""

    def __init__(self):
        super().__init__()
        TABLES.append(self)

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        hold("hashes", empty_tables)
        if len(self) > MOST_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


#: Shared by all operators of one worker.
WORDS = WordHashes()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * ODD[0]
    h = (h ^ (h >> np.uint64(29))) * ODD[1]
    return h ^ (h >> np.uint64(32))


def windows(h: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values; of all of them together if there are fewer, none if there is none."""
    size = min(size, len(h))
    if not size:
        return h
    count = len(h) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = mixed(out + h[k : k + count])
    return out
