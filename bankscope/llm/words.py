"""Words of whole texts and their hashes, computed for many texts at once with numpy.

A word is a run of bytes other than the six ASCII white-space characters. Words are hashed with a
polynomial over all their bytes and a final mix, so equal words have equal hashes on every machine
and two different ones collide with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: The words of a text, for Spark's and Python's regular expressions alike.
WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_powers = np.ones((2, 1), np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2^64, grown as longer buffers come."""
    global _powers
    if _powers.shape[1] < n:
        grown = np.ones((2, max(n, 1 << 18)), np.uint64)
        grown[0, 1:], grown[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(grown, axis=1)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def in_blocks(texts: Iterable[str | None], size: int = 1 << 19, least: int = 0) -> Iterator[list[bytes]]:
    """Encoded texts in blocks of about ``size`` bytes; a longer text is a block of its own.

    Every text counts ``least`` bytes or more, which bounds the texts of a block too.
    """
    block, held = [], 0
    for text in texts:
        data = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if block and held + max(len(data), least) > size:
            yield block
            block, held = [], 0
        block.append(data)
        held += max(len(data), least) + 1
    if block:
        yield block


def word_edges(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a block with spaces between its texts, and where each word starts and ends in them."""
    data = np.frombuffer(b" ".join([b"", *block, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data])) + 1
    return data, edges[::2], edges[1::2]


def word_hashes(block: list[bytes], first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and the index of each text's first word.

    The second array has one entry more than there are texts, so that text ``i`` owns the words
    from ``first[i]`` to ``first[i + 1]``. A-Z hash as a-z; no other letter changes. With ``first_bytes``,
    only so many bytes of each word count.
    """
    data, start, end = word_edges(block)
    powers = _power_tables(len(data))
    total = np.cumsum(_LOWER[data] * powers[0, : len(data)], dtype=np.uint64)
    end = end if first_bytes is None else np.minimum(end, start + first_bytes)
    hashes = mix((total[end - 1] - total[start - 1]) * powers[1, start])
    texts_at = np.cumsum([0, *(len(b) + 1 for b in block)])
    return hashes, np.searchsorted(start, texts_at)


def shingle_sets(block: list[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, first = word_hashes(block)
    factor = _power_tables(width + 1)[0]
    padded = np.append(words, np.zeros(width, np.uint64))
    runs = sum(padded[j : j + len(words)] * factor[j + 1] for j in range(width)) if len(words) else words
    runs = mix(runs)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        else:
            yield mix((words[a:b] * factor[1 : b - a + 1]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)) if b > a else words[:0]
