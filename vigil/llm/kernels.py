"""Vectorised text helpers that run inside Spark tasks.

A block is a run of rows whose texts lie in one byte buffer; every function
works on the whole block with numpy, so no text is walked byte by byte.
Hashes are 64-bit polynomial hashes. Two different spans share a hash with a
chance of about one in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = np.uint64(28)


class Block(NamedTuple):
    """Some rows of a batch with their texts end to end; text i is data[offsets[i]:offsets[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of the words of a block; text i has the words first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about `size` text bytes (a longer text has its own block). Null is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield Block(batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


def words(block: Block) -> Words:
    """Maximal runs of bytes other than space, tab, newline, vertical tab, form feed and carriage return."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = (block.data != 32) & ((block.data < 9) | (block.data > 13))
    edge = np.zeros(len(block.data) + 1, bool)
    edge[block.offsets] = True
    start = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return Words(start, end, np.searchsorted(start, block.offsets))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(length, x, np.uint64)), dtype=np.uint64) for x in (_BASE, inverse))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all its bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class SpanHash:
    """Hashes of any spans of a sequence of codes (bytes or 64-bit), each in constant time after one running sum."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(20, len(codes).bit_length())
        self.power, self.inverse = _powers(size)
        self.total = np.zeros(len(codes) + 1, np.uint64)
        mixed = _BYTE_CODES[codes] if codes.dtype == np.uint8 else mix(codes + np.uint64(1))
        np.cumsum(mixed * self.power[: len(codes)], out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start])

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every `width` neighbouring codes."""
        many = max(0, len(self.total) - width)
        return mix((self.total[width:] - self.total[:many]) * self.inverse[:many])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours, from running minima of fixed pieces."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    pieces = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(pieces, axis=1).ravel()
    behind = np.minimum.accumulate(pieces[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


class Anchors(NamedTuple):
    """Runs of neighbouring windows with the same anchor: text row, first window, number of windows, anchor position and hash."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    position: np.ndarray
    digest: np.ndarray


def anchors(spans: SpanHash, first: np.ndarray, window: int, gram: int) -> Anchors:
    """The anchor of each window: the gram in it with the least hash, the leftmost if several.

    It depends on nothing outside the window, so equal windows have equal
    anchors at equal places. Text i is the codes first[i]:first[i + 1].
    """
    length = int(first[-1])
    if length < window:
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none, none, none.astype(np.uint64))
    digest = spans.rolling(gram)
    keyed = (digest >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(digest), dtype=np.uint64)
    least = _sliding_minimum(keyed, window - gram + 1)
    position = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(row[: len(position)] == row[window - 1 : window - 1 + len(position)])
    position = position[whole]
    begins = np.flatnonzero(np.concatenate(([True], (position[1:] != position[:-1]) | (np.diff(whole) != 1)))) if len(whole) else whole
    start = whole[begins]
    return Anchors(row[start], start, np.diff(np.append(begins, len(whole))), position[begins], digest[position[begins]])


def covered(start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Which of `length` places lie in at least one of the spans."""
    change = np.bincount(start, minlength=length + 1) - np.bincount(end, minlength=length + 1)
    return np.cumsum(change[:length]) > 0


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return values.view(np.int64)
