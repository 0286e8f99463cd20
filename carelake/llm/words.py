"""Words, windows and their hashes for whole Arrow columns of text at once.

Words are runs of bytes other than the six ASCII white-space characters. Every
hash is a 64-bit value derived from the full content, the same in every run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
PLAIN = np.arange(1, 257, dtype=np.uint64)
LOWER = PLAIN.copy()
LOWER[ord("A"):ord("Z") + 1] += 32

# Regular expression of one white-space run, as the SQL functions take it.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of any stretches of a sequence, from one running sum of value * base**position."""

    def __init__(self, base: int):
        self.base, self.back = base | 1, pow(base | 1, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def stretches(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(values)
        if len(self.up) <= n:
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)], dtype=np.uint64)
                                  for b in (self.base, self.back))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.up[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * self.down[starts])


@dataclass
class Words:
    """The words of some documents: byte span, document index and hash of each."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    n_docs: int

    def per_doc(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n_docs)

    def windows(self, size: int) -> np.ndarray:
        """First word of each window of ``size`` words that lies in one document."""
        n = len(self.doc) - size + 1
        return np.flatnonzero(self.doc[:n] == self.doc[size - 1:]) if n > 0 else np.zeros(0, np.int64)


class Splitter:
    """Finds the words of documents that lie one after another in a byte array."""

    def __init__(self, letters: np.ndarray = PLAIN):
        self.letters, self.rolling = letters, Rolling(0x9E3779B97F4A7C15)

    def words(self, data: np.ndarray, offsets: np.ndarray, more_cuts: np.ndarray | None = None) -> Words:
        """``more_cuts``: bytes at which a new word starts although no white space precedes."""
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~SPACE[data]
        first, last = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
        cuts = offsets[1:-1] if more_cuts is None else np.r_[offsets[1:-1], more_cuts]
        inside = cuts[solid[cuts] & solid[cuts + 1]]  # two documents that touch without white space
        first[inside] = last[inside] = True
        start, end = np.flatnonzero(first), np.flatnonzero(last)
        doc = np.searchsorted(offsets, start, "right") - 1
        return Words(start, end, doc, self.rolling.stretches(self.letters[data], start, end), len(offsets) - 1)


def text_blocks(batch: pa.RecordBatch, column: str, size: int = 1 << 20,
                rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts a batch into slices of about ``size`` bytes of text, with the bytes and each row's offsets.

    A null text counts as empty. A text longer than ``size`` makes a slice of its own.
    """
    text = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
    text = text.fill_null("") if text.null_count else text
    if not len(text):
        return
    _, ends, data = text.buffers()
    offsets = np.frombuffer(ends, np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(text):
        to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        to = min(max(to, at + 1), at + rows, len(text))
        yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def text_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The string column whose rows are the given stretches of UTF-8 bytes."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())


def releasing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """The task, giving the memory it has freed back to the system when it ends.

    Spark keeps its Python processes for later tasks, which would hold that memory beside their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return run


def with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """The batch with columns set by name; numpy arrays become Arrow arrays."""
    found = dict(zip(batch.schema.names, batch.columns))
    found |= {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()}
    return pa.RecordBatch.from_arrays(list(found.values()), names=list(found))


def schema_with(docs: DataFrame, names: list[str], kind: DataType) -> StructType:
    """The frame's schema with more columns of one type."""
    return StructType([*docs.schema, *(StructField(n, kind) for n in names)])
