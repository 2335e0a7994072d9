"""Vectorised scanning of text columns inside Arrow batches.

The corpus operators look at every byte of every text. These helpers view
a string column as one byte array and find words, hash words, word windows
and byte windows with numpy, a bounded chunk of texts at a time, so a task's
memory does not depend on its partition's size. A single text is never cut:
a chunk holds whole texts and is larger than ``CHUNK_BYTES`` only when one
text is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xD1342543DE82EF95)


def byte_class(outside: Iterable[int]) -> np.ndarray:
    """A 256-entry table that is true for every byte value not in ``outside``."""
    table = np.ones(256, dtype=bool)
    table[list(outside)] = False
    return table


# Words are runs of anything but space, tab, line feed, vertical tab, form feed, return.
SPACE_SEPARATED = byte_class([0x20, *range(0x09, 0x0E)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay as they are."""
    return _LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(max(n, 1), dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            self.up = _powers(int(_BASE), size)
            self.down = _powers(pow(int(_BASE), -1, 1 << 64), size)
        return self.up[:n], self.down[:n]


_TABLES: list[_PowerTable] = []


def _power_table() -> _PowerTable:
    if not _TABLES:
        _TABLES.append(_PowerTable())
    return _TABLES[0]


class SpanHasher:
    """Hashes any byte span of ``data`` in constant time from one prefix sum."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _power_table().upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:-1], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per span [start, end); equal bytes give equal hashes anywhere."""
        body = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(body + (ends - starts).astype(np.uint64) * _STEP)

    def windows(self, width: int) -> np.ndarray:
        """One hash per start of a window of ``width`` bytes."""
        if len(self._sums) <= width:
            return np.empty(0, dtype=np.uint64)
        body = (self._sums[width:] - self._sums[:-width]) * self._down[:len(self._sums) - width]
        return mix(body)


@dataclass
class Chunk:
    """Some whole texts of a batch: their rows, and their bytes laid end to end."""

    rows: pa.RecordBatch
    data: np.ndarray      # uint8
    offsets: np.ndarray   # start of each text, and the end of the last

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def chunks(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut batches into chunks of whole texts; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        texts = texts.fill_null(b"")
        _, offset_buffer, data_buffer = texts.buffers()
        ends = np.frombuffer(offset_buffer, dtype=np.int64)[
            texts.offset:texts.offset + len(texts) + 1]
        data = (np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer and data_buffer.size
                else np.empty(0, dtype=np.uint8))
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield Chunk(batch.slice(first, last - first), data[ends[first]:ends[last]],
                        ends[first:last + 1] - ends[first])
            first = last


@dataclass
class Words:
    """Word spans of a chunk; text ``i`` holds words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of bytes for which the table ``inside`` is true, within each text."""
    if not len(data):
        none = np.empty(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(offsets), dtype=np.int64))
    here = inside[data]
    before = np.empty_like(here)
    before[0], before[1:] = False, here[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(here)
    after[-1], after[:-1] = False, here[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(here & ~before)
    ends = np.flatnonzero(here & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive word hashes, by start."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * _BASE + hashes[i:i + n]
    return mix(total + np.uint64(width))


def windows_within(words: Words, width: int) -> np.ndarray:
    """True for each window start whose ``width`` words all belong to one text."""
    n = len(words.starts) - width + 1
    if n <= 0:
        return np.empty(0, dtype=bool)
    text = words.text_of
    return text[:n] == text[width - 1:]


def lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest hash in each window of ``width``, the first on ties.

    Hashes are compared by their leading 32 bits and then by position, so equal
    stretches of text choose the same relative position.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64)
    low = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cover(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each position of ``range(length)`` inside at least one span [start, end)."""
    depth = np.bincount(starts, minlength=length + 1).astype(np.int64)
    depth -= np.bincount(ends, minlength=length + 1)
    return np.cumsum(depth)[:length] > 0


def as_long(hashes: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit values that Spark holds."""
    return hashes.view(np.int64)


def with_columns(rows: pa.RecordBatch, values: dict[str, pa.Array]) -> pa.RecordBatch:
    """``rows`` with columns replaced where the name exists, and added at the end otherwise."""
    columns = {name: rows.column(i) for i, name in enumerate(rows.schema.names)}
    columns.update(values)
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def count_words(rows: pa.RecordBatch, inside: np.ndarray = SPACE_SEPARATED,
                lower: bool = False) -> pa.Array:
    """Words in each text of the column ``text``; 0 for null."""
    counts = [np.empty(0, dtype=np.int64)]
    for chunk in chunks([rows], "text"):
        data = ascii_lower(chunk.data) if lower else chunk.data
        counts.append(find_words(data, chunk.offsets, inside).counts)
    return pa.array(np.concatenate(counts))


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    def count(texts: pa.Array) -> pa.Array:
        return count_words(pa.RecordBatch.from_arrays([texts], names=["text"]))
    # Made per call: a used UDF holds a handle to the JVM and can't travel with this module.
    return arrow_udf(count, LongType())(text)
