"""Vectorised word splitting and hashing over Arrow text columns.

Every function works on whole texts.  A batch is cut between documents into
blocks of about a million bytes, so that temporary arrays stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

SPACE, WORD, MARK = 0, 1, 2


def _byte_classes() -> np.ndarray:
    """Class of each byte: ASCII white space, letter or digit, other ASCII."""
    kinds = np.full(256, MARK, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = SPACE
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        kinds[low:high] = WORD
    return kinds


def _byte_codes() -> np.ndarray:
    """A random number per byte; a capital A-Z shares that of its small letter."""
    codes = np.random.default_rng(20_11).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    return codes


CLASSES = _byte_classes()
CODES = _byte_codes()
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES * 2)
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Block(NamedTuple):
    """Word hashes of consecutive documents; ``bounds[i]:bounds[i+1]`` are those of the i-th."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows (NULL is empty)."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), starts


def word_blocks(column: pa.Array, split_marks: bool = False) -> Iterator[Block]:
    """Case-folded (A-Z) 64-bit hashes of the words of each text.

    Words are separated by ASCII white space; with ``split_marks``, runs of
    punctuation are words of their own.
    """
    data, offsets = text_bytes(column)
    first, n = 0, len(column)
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, n)
        begin = offsets[first]
        part = data[begin:offsets[last]]
        edges = offsets[first:last + 1] - begin
        yield _block(first, part, edges, split_marks)
        first = last


def _block(first: int, part: np.ndarray, edges: np.ndarray, split_marks: bool) -> Block:
    if not len(part):
        return Block(first, np.zeros(0, np.uint64), np.zeros(len(edges), np.int64))
    kinds = CLASSES[part]
    if not split_marks:
        kinds = (kinds != SPACE).view(np.uint8)
    change = np.empty(len(part), bool)
    change[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:])
    change[edges[:-1][edges[:-1] < len(part)]] = True
    cuts = np.flatnonzero(change)
    ends = np.append(cuts[1:], len(part))
    kept = kinds[cuts] != SPACE
    starts, ends = cuts[kept], ends[kept]
    up, down = _power_table(len(part) + 1)
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(CODES[part] * up[:len(part)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Block(first, hashes, np.searchsorted(starts, edges))


def shingle_hashes(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the bounds of each document's.

    A document of fewer words has one shingle, the whole of it; one without
    words has none.
    """
    words, bounds = block.hashes, block.bounds
    sizes = np.diff(bounds)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    total = int(out_bounds[-1])
    if not total:
        return np.zeros(0, np.uint64), out_bounds
    at = np.arange(total) + np.repeat(bounds[:-1] - out_bounds[:-1], counts)
    stop = np.repeat(bounds[1:], counts)
    padded = np.append(words, np.zeros(width, np.uint64))
    out = np.zeros(total, np.uint64)
    for k in range(width):
        out = mix(out * BASE + np.where(at + k < stop, padded[at + k], np.uint64(k + 1)))
    return out, out_bounds
