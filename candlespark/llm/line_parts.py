"""Sets of words of text lines, described so that similar sets can be joined.

Two sets are similar if they have at least 0.8 of their union in common. Sets of
``s`` and ``t`` words then differ in (s + t) / 9 words at most, which is at most a
quarter of either. If words are dealt into more parts than that by their hash,
one part at least is the same in both sets. So lines are joined by equal parts,
which have several words each and are therefore shared by few other lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from candlespark.llm.words import WHITE_SPACE

#: Bytes and lines that are looked at together, which bounds the memory of a task.
PIECE_BYTES, PIECE_LINES = 1 << 18, 1 << 16
#: Sets of up to this number of words differ in one word at most if they are similar.
SMALL = 8
#: Sizes from which words are dealt into more parts.
SIZES = np.array([SMALL + 1, *(int(12 * 1.6**i) for i in range(60))], np.float64)

#: Longs of a line's bitmap.
BITMAP = 4

U = np.uint64
WHITE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 256, dtype=np.uint64) * U(2) + U(1)
BASE = 0x9E3779B97F4A7C15 | 3


class Lines(NamedTuple):
    """Lines of a piece of text: their numbers of distinct words, those words one line after the other, and where each line starts."""

    n: np.ndarray
    words: np.ndarray
    starts: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@lru_cache(maxsize=1)
def usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return powers(PIECE_BYTES + 1)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(n, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))


def pieces(lines: list[bytes]) -> Iterator[list[bytes]]:
    """``lines`` in stretches of limited size; a longer line is alone."""
    first = size = 0
    for i, line in enumerate(lines):
        if i > first and (size + len(line) >= PIECE_BYTES or i - first == PIECE_LINES):
            yield lines[first:i]
            first, size = i, 0
        size += len(line) + 1
    if lines:
        yield lines[first:]


def distinct_words(lines: list[bytes]) -> Lines:
    """The words of a piece: 44 bits of their hash, then their length up to 15; in order."""
    text = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
    white = WHITE[text]
    edges = np.flatnonzero(np.diff(white, prepend=True))
    first, end = edges[::2], edges[1::2]
    power, inverse = usual_powers() if len(text) <= PIECE_BYTES else powers(len(text))
    sums = np.cumsum(VALUES[text] * power[: len(text)])
    h = mixed((sums[end - 1] - np.where(first > 0, sums[first - 1], U(0))) * inverse[first])
    line_ends = np.cumsum([len(x) + 1 for x in lines])
    line = np.searchsorted(line_ends, first, side="right").astype(np.uint64)
    words = np.sort((line << U(48)) | (h >> U(20) << U(4)) | np.minimum(end - first, 15).astype(np.uint64))
    words = words[np.diff(words, prepend=~words[:1]) != 0]
    n = np.bincount((words >> U(48)).astype(np.int64), minlength=len(lines))
    return Lines(n, words & U((1 << 48) - 1), np.cumsum(n) - n)


def chosen(lines: Lines, which: np.ndarray) -> Lines:
    keep = np.repeat(which, lines.n)
    n = lines.n[which]
    return Lines(n, lines.words[keep], np.cumsum(n) - n)


def equal_parts(lines: Lines, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of as many parts as similar sets can differ in, and one more; parts with most letters first.

    ``size`` is a place in SIZES for each line. Both sets of a pair put their parts in
    the same order, so one of the first parts is common to both.
    """
    parts = np.floor((SIZES[size + 1] - 1) * 2 / 9).astype(np.int64) + 1
    parts += parts // 4
    line = np.repeat(np.arange(len(lines.n)), lines.n)
    part = ((lines.words >> U(16)) * parts[line].astype(np.uint64) >> U(32)).astype(np.int64)
    base = np.cumsum(parts) - parts
    place = base[line] + part
    new = np.flatnonzero(np.diff(place, prepend=-1))
    letters, sums = np.zeros(parts.sum(), np.int64), np.zeros(parts.sum(), np.uint64)
    if len(new):
        letters[place[new]] = np.add.reduceat((lines.words & U(15)).astype(np.int64), new)
        sums[place[new]] = np.add.reduceat(mixed(lines.words), new)
    owner = np.repeat(np.arange(len(parts)), parts)
    number = np.arange(len(owner)) - base[owner]
    h = mixed(sums + (number * 4096 + parts[owner]).astype(np.uint64) * U(BASE))
    order = np.sort((owner.astype(np.uint64) << U(48)) | ((255 - np.minimum(letters, 255)).astype(np.uint64) << U(40)) | (h >> U(24)))
    first = number <= lines.n[owner] // 4
    return owner[first], order[first] & U((1 << 48) - 1)


def small_sets(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of each whole set, and of each set of over four words without one of them."""
    line, h = np.repeat(np.arange(len(lines.n)), lines.n), mixed(lines.words)
    whole = np.add.reduceat(h, lines.starts) if len(h) else h
    less = lines.n[line] > 4
    both = np.concatenate([whole, whole[line[less]] - h[less]])
    return np.concatenate([np.arange(len(lines.n)), line[less]]), mixed(both) >> U(16) | U(1 << 48)


def join_keys(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Number of keys for each line, and the keys: similar lines have at least one in common."""
    found = []

    def add(which: np.ndarray, keys, *more) -> None:
        if which.any():
            line, key = keys(chosen(lines, which), *more)
            found.append((np.flatnonzero(which)[line], key))

    add((lines.n > 0) & (lines.n <= SMALL), small_sets)
    # A pair is dealt as the larger of its sets is, so some sets are dealt in two ways.
    own = np.searchsorted(SIZES, lines.n, side="right") - 1
    largest = np.searchsorted(SIZES, lines.n * 5 // 4, side="right") - 1
    add(own >= 0, equal_parts, own[own >= 0])
    add(largest > own, equal_parts, largest[largest > own])
    if not found:
        return np.zeros(len(lines.n), np.int64), np.zeros(0, np.int64)
    line, key = (np.concatenate(x) for x in zip(*found))
    return np.bincount(line, minlength=len(lines.n)), key[np.argsort(line, kind="stable")].astype(np.int64)


def bitmaps(lines: Lines) -> np.ndarray:
    """Some bits for each line, of which each word turns one: sets that differ in k words differ in k bits at most."""
    width = 64 * BITMAP
    bit = (mixed(lines.words) % U(width)).astype(np.int64)
    line = np.repeat(np.arange(len(lines.n)), lines.n)
    odd = np.bincount(line * width + bit, minlength=len(lines.n) * width).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(-1, BITMAP)


def text_lines(batches: Iterator[pa.RecordBatch], described: bool) -> Iterator[pa.RecordBatch]:
    """The lines of batches of (doc_id, text): a and b (128 bits that stand for the line), doc_id and line_no (from 0).

    If they are to be ``described``, also n (distinct words), bits0 and so on (the bitmap), and keys.
    Lines without a word are left out then.
    """
    for batch in batches:
        texts = [(t or b"").split(b"\n") for t in batch.column(1).cast(pa.binary()).to_pylist()]
        counts = np.array([len(t) for t in texts], np.int64)
        doc = np.repeat(np.arange(len(texts)), counts)
        number = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
        at = 0
        for piece in pieces([line for t in texts for line in t]):
            here = slice(at, at + len(piece))
            at += len(piece)
            key = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, piece)), np.int64).reshape(-1, 2)
            columns = {"a": key[:, 0], "b": key[:, 1], "doc_id": batch.column(0).take(pa.array(doc[here])), "line_no": number[here]}
            if not described:
                yield pa.RecordBatch.from_pydict(columns)
                continue
            lines = distinct_words(piece)
            size, keys = join_keys(lines)
            columns |= {"n": lines.n.astype(np.int32)} | {f"bits{i}": b for i, b in enumerate(bitmaps(lines).T)}
            ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            columns["keys"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys))
            yield pa.RecordBatch.from_pydict(columns).filter(pa.array(lines.n > 0))
