"""CRC-32 of many overlapping spans of a byte string at once.

The checksum is linear: a byte adds the same pattern wherever it stands, as long as the number of
bytes after it is the same.  A table holds that pattern for every byte and distance from the end, so
the checksum of a span is the XOR of its bytes' patterns and of a constant for its length.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np

DEPTH = 128              # distances in the table; longer spans are folded in blocks of this size


@cache
def tables() -> tuple[np.ndarray, np.ndarray]:
    """Patterns by (distance from the end, byte), and constants by length up to ``DEPTH``."""
    lengths = np.array([zlib.crc32(bytes(n)) for n in range(DEPTH + 1)], "<u4")
    patterns = np.empty((DEPTH, 256), "<u4")
    patterns[0] = [zlib.crc32(bytes([b])) ^ int(lengths[1]) for b in range(256)]
    for d in range(1, DEPTH):
        p = patterns[d - 1]
        patterns[d] = patterns[0][p & 255] ^ (p >> 8)
    return patterns, lengths


@cache
def skip(level: int) -> np.ndarray:
    """Patterns by (byte of a checksum, value) after ``DEPTH * 2**level`` more bytes."""
    if level == 0:
        return tables()[0][DEPTH - 1:DEPTH - 5:-1]
    return moved(skip(level - 1), level - 1)


def moved(state: np.ndarray, level: int) -> np.ndarray:
    s = skip(level)
    return s[0][state & 255] ^ s[1][state >> 8 & 255] ^ s[2][state >> 16 & 255] ^ s[3][state >> 24]


def fold(span: np.ndarray) -> int:
    """The checksum of one span of any length from 4 bytes on: blocks first, then neighbours two by two."""
    blocks = -(-len(span) // DEPTH)
    padded = np.zeros(blocks * DEPTH, "u1")          # zeros in front add nothing
    padded[-len(span):] = span
    padded[len(padded) - len(span):][:4] ^= 255      # what the constant of the length stands for
    state = np.bitwise_xor.reduce(tables()[0][np.arange(DEPTH - 1, -1, -1), padded.reshape(blocks, DEPTH)], axis=1)
    level = 0
    while len(state) > 1:
        if len(state) % 2:
            state = np.concatenate([np.zeros(1, "<u4"), state])
        state = moved(state[::2], level) ^ state[1::2]
        level += 1
    return int(state[0]) ^ 0xFFFFFFFF


def word_checksums(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Checksums of all words, and of all pairs of neighbours joined by one space.

    ``words`` holds the bytes of the words without gaps, ``lengths`` (none zero) their sizes.
    """
    patterns, constants = tables()
    if not len(lengths):
        return np.empty(0, "<u4"), np.empty(0, "<u4")
    end = np.cumsum(lengths)
    start = end - lengths
    after = np.repeat(end, lengths) - np.arange(1, len(words) + 1)
    single = np.bitwise_xor.reduceat(patterns[np.minimum(after, DEPTH - 1), words], start)
    # The first word of a pair stands before a space and the second word.
    follow = np.append(lengths[1:], 0)
    after += np.repeat(follow + 1, lengths)
    first = np.bitwise_xor.reduceat(patterns[np.minimum(after, DEPTH - 1), words], start)[:-1]
    both = lengths[:-1] + 1 + follow[:-1]
    pair = first ^ patterns[np.minimum(follow[:-1], DEPTH - 1), 32] ^ single[1:] ^ constants[np.minimum(both, DEPTH)]
    single ^= constants[np.minimum(lengths, DEPTH)]
    for i in np.flatnonzero(lengths > DEPTH):
        single[i] = fold(words[start[i]:end[i]])
    for i in np.flatnonzero(both > DEPTH):
        pair[i] = fold(np.concatenate([words[start[i]:end[i]], np.array([32], "u1"), words[start[i + 1]:end[i + 1]]]))
    return single, pair
