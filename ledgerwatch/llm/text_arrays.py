"""NumPy views of Arrow text columns: words, word hashes and shingle hashes without a Python loop per word.

A whole slice of documents is handled as one byte array. Substring hashes come from running
sums of ``byte * BASE**position`` modulo 2**64: the difference of two running sums, divided by
``BASE**start`` (multiplied by its inverse), depends only on the bytes between them. One pass over
the bytes therefore gives the hash of every word or every fixed-length substring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SLICE_BYTES = 2_000_000

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """``base**0 .. base**(size-1)`` modulo 2**64, kept between calls and grown on demand."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def byte_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``slice_bytes`` (one row at least).

    Yields ``(first_row, end_row, data, offsets)``: the UTF-8 bytes of the rows and where each
    row starts in them (one more entry than rows). NULL counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def running_sums(data: np.ndarray) -> np.ndarray:
    """Running sums whose differences identify substrings (see ``substring_hashes``)."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(BASE, len(data)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[starts, ends)``; equal bytes give equal hashes."""
    return mix((sums[ends] - sums[starts]) * _power_table(BASE_INVERSE, len(sums))[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes, and where each row's words begin in those lists.

    ``is_word_byte`` is a table of 256 booleans. A run never continues into the next row.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word_byte[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    row_start = np.zeros(len(data) + 1, dtype=bool)
    row_start[offsets] = True
    starts = np.flatnonzero(inside & (~before | row_start))
    ends = np.flatnonzero(before & (~inside | row_start))
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each word on (rows are not kept apart here)."""
    count = len(word_hashes) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        out = out * BASE + word_hashes[i:i + count]
    return mix(out)


def byte_table(excluded: str | bytes) -> np.ndarray:
    """256 booleans: True for every byte that is not in ``excluded``."""
    table = np.ones(256, dtype=bool)
    table[list(excluded.encode() if isinstance(excluded, str) else excluded)] = False
    return table


#: Bytes of words that end at ASCII white space.
NOT_SPACE = byte_table(b" \t\n\x0b\x0c\r")
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
