"""Vectorised word and shingle hashing of whole texts.

Words are maximal runs of bytes other than ASCII white space (U+0020,
U+0009 to U+000D), with A-Z lower-cased. UTF-8 never uses those bytes inside
a longer character, so working on bytes gives the same words as working on
characters. Hashes depend on the words alone, never on the process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_LONGEST = 1 << 12  # positions inside a word repeat their weight after this many bytes
_BLOCK = 1 << 16  # bytes of short texts that are hashed together


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random odd 64-bit multipliers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               + np.uint64(seed)) | np.uint64(1)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODE = np.where(_SPACE, np.uint64(0), odd_numbers(256, 1))
_WEIGHT = odd_numbers(_LONGEST, 2)
_PLACE = odd_numbers(64, 3)


def lowered_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of ``text`` with A-Z lower-cased (none for NULL)."""
    return np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)


def _words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of lowered bytes starts, and its hash."""
    space = _SPACE[raw]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    place = np.arange(len(raw))
    inside = place - np.maximum.accumulate(place * first)
    return starts, mix(np.add.reduceat(_CODE[raw] * _WEIGHT[inside & (_LONGEST - 1)], starts))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order."""
    return _words(lowered_bytes(text))[1]


def word_hash_blocks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word hashes of all texts in order, block by block, with the bounds of each text's words in its block.

    Array steps on one short text take longer to call than to run, so a block
    holds as many texts as fill it.
    """
    block, size = [], 0
    for text in texts:
        block.append((text or "").encode("utf-8", "replace"))
        size += len(block[-1]) + 1
        if size >= _BLOCK:
            yield _hash_block(block)
            block, size = [], 0
    if block:
        yield _hash_block(block)


def _hash_block(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts, words = _words(np.frombuffer(b"\n".join(block).lower(), dtype=np.uint8))
    return words, np.searchsorted(starts, np.cumsum([0, *(len(raw) + 1 for raw in block)]))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive words, in order; of the whole sequence, if it is shorter."""
    if not len(words):
        return words
    used = min(width, len(words))
    count = len(words) - used + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(used):
        total += words[k:k + count] * _PLACE[k]
    return mix(total)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    shingles = np.sort(shingle_hashes(words, width))  # faster here than np.unique, which hashes first
    return shingles[np.append(True, shingles[1:] != shingles[:-1])] if len(shingles) else shingles
