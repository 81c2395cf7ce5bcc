"""Vectorised text helpers for Arrow batches: row slices, word hashes and word shingles.

The functions work on plain lists of strings inside a task; nothing here starts a Spark job.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

SHINGLE_WORDS = 5
CHARS_AT_ONCE = 1 << 20
_BASE = 0x9E3779B97F4A7C55
_JOIN = np.uint64(0xD6E8FEB86659FD93)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_slices(texts: Sequence[str | None], chars: int = CHARS_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Cut a batch into row ranges of about ``chars`` characters; a longer text gets a range of its own."""
    begin = held = 0
    for row, text in enumerate(texts):
        size = len(text or "")
        if held and held + size > chars:
            yield begin, row
            begin, held = row, 0
        held += size + 1
    if begin < len(texts):
        yield begin, len(texts)


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code and is-a-letter-or-digit flag of the characters below 65536."""
    lower, word = np.arange(1 << 16, dtype=np.uint32), np.zeros(1 << 16, bool)
    for code in range(1 << 16):
        char = chr(code)
        word[code] = char.isalnum()
        if len(small := char.lower()) == 1:
            lower[code] = ord(small)
    return lower, word


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    factors = np.empty((2, size), np.uint64)
    factors[0], factors[1] = np.uint64(_BASE), np.uint64(inverse)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


def code_points(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of ``texts`` as codes, a line break after each text, and where each text starts."""
    points = np.frombuffer("".join(f"{t or ''}\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts))
    return points, np.concatenate([[0], np.cumsum(sizes)])


def fold_case(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case codes and the letter-or-digit flag; characters above 65535 count as letters."""
    lower, word = _characters()
    if points.size and points.max() >= 1 << 16:
        low = np.minimum(points, 0xFFFF)
        high = points > 0xFFFF
        return np.where(high, points, lower[low]), word[low] | high
    return lower[points], word[points]


def span_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[begin:end]`` for each span; equal contents have equal hashes."""
    size = 1 << max(16, int(codes.size).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(codes.size + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[: codes.size], out=total[1:])
    return mix64((total[end] - total[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


class Words(NamedTuple):
    """Word hashes of several texts in a row; text i has words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def words(texts: Sequence[str | None]) -> Words:
    """Runs of letters and digits without regard to case; ``begin`` and ``end`` are character offsets in the own text."""
    points, starts = code_points(texts)
    codes, flag = fold_case(points)
    edge = np.flatnonzero(np.diff(np.concatenate([[False], flag])))
    begin, end = edge[0::2], edge[1::2]
    first = np.searchsorted(begin, starts)
    own = np.repeat(starts[:-1], np.diff(first))
    return Words(span_hashes(codes, begin, end), begin - own, end - own, first)


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's run starts.

    A text of fewer words (but at least one) has one shingle, of all its words.
    """
    hashes, counts = found.hashes, np.diff(found.first)
    first = found.first
    if np.any(short := (counts > 0) & (counts < size)):
        padded = np.where(short, size, counts)
        first = np.concatenate([[0], np.cumsum(padded)])
        hashes = np.full(first[-1], 1, np.uint64)
        hashes[np.arange(found.hashes.size) + np.repeat(first[:-1] - found.first[:-1], counts)] = found.hashes
        counts = padded
    n = hashes.size - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.zeros(counts.size + 1, np.int64)
    joined = hashes[:n].copy()
    for k in range(1, size):
        joined *= _JOIN
        joined += hashes[k : k + n]
    many = np.maximum(counts - size + 1, 0)
    start = np.concatenate([[0], np.cumsum(many)])
    keep = np.arange(start[-1]) + np.repeat(first[:-1] - start[:-1], many)
    return mix64(joined[keep]), start


def letters(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with every run of other characters as one space, and where each text starts.

    Each text ends in a space; a text without letters is that space alone.
    """
    points, starts = code_points(texts)
    codes, flag = fold_case(points)
    flag = flag & ~((points >= 48) & (points < 58))
    keep = flag.copy()
    keep[1:] |= flag[:-1]
    keep[starts[1:] - 1] = True
    codes = np.where(flag, codes, np.uint32(32))[keep]
    return codes, np.concatenate([[0], np.cumsum(keep)])[starts]


def grams(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` characters inside a text, and where each text's run starts."""
    n = codes.size - size + 1
    many = np.maximum(np.diff(starts) - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(many)])
    if n <= 0:
        return np.empty(0, np.uint64), np.zeros(starts.size, np.int64)
    joined = codes[:n].astype(np.uint64)
    for k in range(1, size):
        joined *= _JOIN
        joined += codes[k : k + n]
    inside = np.ones(n + size, bool)
    for k in range(1, size):
        inside[np.maximum(starts[1:] - k, 0)] = False
    return mix64(joined[inside[:n]]), first


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each i; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[first[1:]] - total[first[:-1]]
