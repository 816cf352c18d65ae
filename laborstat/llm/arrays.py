"""Byte and word arithmetic on whole blocks of texts, in flat numpy arrays.

A block's texts lie end to end in one byte array, each followed by a line
feed, so word boundaries never run from one text into the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U64 = np.uint64
# The six white-space characters that part words: tab to carriage return, and space.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Odd 64-bit multipliers that spread bits: the golden ratio and two primes.
SPREAD = (U64(0x9E3779B97F4A7C15), U64(0xC2B2AE3D27D4EB4F), U64(0x165667B19E3779F9))
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def raw_texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, a line feed after each, and where each begins.

    ``starts`` has one more entry than there are texts.  Eight spare zero
    bytes follow, so eight bytes can be read at any position.
    """
    lengths = np.fromiter((len(text) + 1 for text in texts), np.int64, len(texts))
    starts = np.concatenate(([0], np.cumsum(lengths)))
    return np.frombuffer(b"\n".join([*texts, bytes(8)]), np.uint8), starts


def spread(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> U64(32))) * SPREAD[0]
    values = (values ^ (values >> U64(29))) * SPREAD[1]
    return values ^ (values >> U64(32))


def eight_bytes(data: np.ndarray, order: str = "<") -> np.ndarray:
    """A view whose entry i is the number in the eight bytes from i on."""
    return np.ndarray(max(0, len(data) - 7), f"{order}u8", data, strides=(1,))


def word_spans(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word in the first ``size`` bytes, which end in white space."""
    inside = ~SPACE[data[:size]]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, taken eight bytes at a time."""
    view = eight_bytes(data)
    left = end - begin
    hashes = left.astype(np.uint64) * SPREAD[2]
    rows, at = slice(None), begin
    while len(at):
        part = view[at] & _LOW_BYTES[np.minimum(left, 8)]
        hashes[rows] = spread(hashes[rows] ^ part)
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one span [start, end)."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.subtract.at(depth, ends, 1)
    return np.cumsum(depth, out=depth)[:size] > 0


def packed(ascending: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as their differences, first all lowest bytes, then the next.

    The high bytes of the differences are zero and vanish when Spark
    compresses its shuffle files.
    """
    steps = np.diff(ascending, prepend=U64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """Inverse of :func:`packed`."""
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64)
    return np.cumsum(steps.ravel(), dtype=np.uint64)


def bucket_cuts(ascending: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of the 64-bit numbers begins; one more at the end."""
    bounds = np.array([(b << 64) // buckets for b in range(buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(ascending, bounds), len(ascending))
