"""Vectorised word handling on Arrow text columns, for use inside Spark tasks.

Words are maximal runs of characters other than the six ASCII white-space characters. They
are handled as 64-bit hashes, so a task never builds a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20

_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[list(WHITE_SPACE)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (multiply and xor-shift, a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD1B54A32D192ED03)
    return x ^ (x >> np.uint64(32))


def chunks(batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` of about ``max_bytes`` of text, at least one row each."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    part = np.cumsum(sizes.astype(np.int64)) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def words(column: pa.Array, fold_case: bool = True) -> Words:
    """Hashes and byte positions of all words; A-Z count as a-z if ``fold_case``. Null texts have none."""
    data = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(data.buffers()[1], np.int64, len(data) + 1, data.offset * 8)
    size = int(offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    text = np.zeros(size + 8, np.uint8)
    if size:
        first = int(np.frombuffer(data.buffers()[1], np.int64, 1, data.offset * 8)[0])
        raw = np.frombuffer(data.buffers()[2], np.uint8, size, first)
        text[:size] = _LOWER[raw] if fold_case else raw
    solid = _NOT_SPACE[text[:size]]
    inner = offsets[offsets < size]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    opens[inner] = solid[inner]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    last = offsets[offsets > 0] - 1
    closes[last] = solid[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(_hashes(text, starts, ends), np.searchsorted(starts, offsets), starts, ends, text)


def _hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, eight bytes at a time."""
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64))
    rows = np.arange(len(starts))
    at = starts
    while len(rows):
        out[rows] = mix(out[rows] * np.uint64(31) + (eight[at] & LOW_BYTES[np.minimum(left, 8)]))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return out


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the index of its first word."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    owners = found.owners
    first = np.flatnonzero(owners[:n] == owners[size - 1:])
    out = np.full(len(first), size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(33) + found.hashes[first + k])
    return out, first


def shingle_sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of every text, ascending, and the bounds of each text's part.

    A text of fewer words has its whole word sequence as its only shingle; a text without
    words has none.
    """
    hashes, first = windows(found, size)
    counts = found.counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.full(len(short), 1, np.uint64)
    for k in range(size - 1):
        have = counts[short] > k
        whole[have] = mix(whole[have] * np.uint64(35) + found.hashes[found.bounds[short[have]] + k])
    owners = np.concatenate([found.owners[first], short])
    tokens = np.concatenate([hashes, whole])
    if len(short):
        order = np.argsort(owners, kind="stable")
        owners, tokens = owners[order], tokens[order]
    bounds = np.searchsorted(owners, np.arange(len(counts) + 1))
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        tokens[start:end].sort()
    fresh = np.ones(len(tokens), bool)
    fresh[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
    return tokens[fresh], np.searchsorted(owners[fresh], np.arange(len(counts) + 1))


def shingle_bytes(size: int):
    """For ``mapInArrow``: the shingle set of every text, as the bytes of its ascending 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                tokens, bounds = shingle_sets(words(part["text"]), size)
                sets = [tokens[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part["doc"], pa.array(sets, pa.binary())], ["doc", "shingles"])
    return run


def unpack_sets(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a column made by :func:`shingle_bytes`, and the bounds of each set."""
    sets = column.to_pylist()
    bounds = np.concatenate([[0], np.cumsum([len(s) // 8 for s in sets])]).astype(np.int64)
    return np.frombuffer(b"".join(sets), np.uint64), bounds
