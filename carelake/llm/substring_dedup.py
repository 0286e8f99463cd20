"""Removal of long passages that occur more than once in a corpus.

Every window of consecutive words is judged, in three scans:

1. Each partition sketches its windows in a count-min sketch of fixed size, and the
   partition sketches are merged. A window is counted by its rarest-looking half (the
   part with the smallest hash), which equal windows share, so a sketch cell never
   counts less than the window occurs.
2. Windows that the sketch holds for repeated are grouped exactly, on 128-bit keys that
   each split of the documents sends once.
3. Each split gets back the keys that do repeat, and cuts the covered words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType

from carelake.llm.words import Rolling, Splitter, Words, releasing, schema_with, text_blocks, text_column, with_columns
from carelake.session import new_work_dir, ship_code

CELL_BITS, TILE_BITS, SKETCH_ROWS = 27, 20, 2
#: A split has 2**SPLIT_BITS rows at most, all from one partition.
SPLIT_BITS = 16
NO_PART = np.uint64(0xFFFFFFFFFFFFFFFF)


def slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) over each run of ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = pick(values[:-step], values[step:]), have + step
    return values


class Windows:
    """Hashes of all windows of ``size`` words, and of the half that stands for each in the sketch."""

    def __init__(self, size: int):
        self.size, self.part = size, (size + 1) // 2
        self.splitter = Splitter()
        self.rollings = [Rolling(b) for b in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]

    def parts(self, words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the parts that stand for some window, once per place; and that of each window."""
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        at = words.windows(self.part)
        hashes = np.full(len(words.doc) - self.part + 1, NO_PART)
        hashes[at] = self.rollings[2].stretches(words.hash, at, at + self.part)
        width = self.size - self.part + 1
        low = slide(hashes, width, np.minimum)
        own = np.zeros(len(low) + 2 * (width - 1), np.uint64)
        own[starts + width - 1] = low[starts]
        return hashes[slide(own, width, np.maximum) == hashes], low[starts]

    def keys(self, words: Words, starts: np.ndarray, n: int) -> list[np.ndarray]:
        return [r.stretches(words.hash, starts, starts + self.size) for r in self.rollings[:n]]


def cells(part: np.ndarray) -> Iterator[np.ndarray]:
    for row in range(SKETCH_ROWS):
        yield ((part >> np.uint64(row * 32)) & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted values with their counts."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.r_[first, len(keys)])


def repeated_cells(docs: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """One bit per sketch cell, set if it counts two or more; and the number of windows.

    The bits take SKETCH_ROWS * 2**CELL_BITS / 8 bytes (32 MB) whatever the input.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, held, n = Windows(size), [], 0

        def flush():
            for row, found in enumerate(zip(*held)):
                found, counts = runs(np.sort(np.concatenate(found)))
                tiles = found >> TILE_BITS
                cuts = np.r_[0, np.flatnonzero(np.diff(tiles)) + 1, len(found)] if len(found) else [0]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    inside = (found[a:b] & ((1 << TILE_BITS) - 1)).astype(np.uint32)
                    yield int(tiles[a]) + (row << (CELL_BITS - TILE_BITS)), inside, counts[a:b] > 1

        def rows(items, count):
            items = list(items)
            return pa.RecordBatch.from_pydict({
                "tile": pa.array([x[0] for x in items] + [-1], pa.int32()),
                "cells": pa.array([x[1].tobytes() for x in items] + [b""], pa.binary()),
                "again": pa.array([np.packbits(x[2]).tobytes() for x in items] + [b""], pa.binary()),
                "windows": pa.array([0] * len(items) + [count], pa.int64())})

        for batch in batches:
            for _, data, offsets in text_blocks(batch, "text"):
                words = windows.splitter.words(data, offsets)
                starts = words.windows(size)
                held.append([c.astype(np.uint32) for c in cells(windows.parts(words, starts)[0])])
                n += len(starts)
                if sum(len(x[0]) for x in held) > 4_000_000:
                    yield rows(flush(), n)
                    held, n = [], 0
        yield rows(flush() if held else [], n)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows come sorted by tile, so that one tile is held at a time."""
        tile, counts, n = None, np.zeros(1 << TILE_BITS, np.uint8), 0

        def out(tile, bits, n):
            return pa.RecordBatch.from_pydict({"tile": pa.array([tile], pa.int32()), "bits": pa.array([bits], pa.binary()),
                                               "windows": pa.array([n], pa.int64())})
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4))):
                at = row[0].as_py()
                n += row[3].as_py()
                if at != tile and tile is not None and tile >= 0:
                    yield out(tile, np.packbits(counts > 1).tobytes(), 0)
                    counts[:] = 0
                tile, inside = at, np.frombuffer(row[1].as_buffer(), np.uint32)
                again = np.unpackbits(np.frombuffer(row[2].as_buffer(), np.uint8), count=len(inside))
                counts[inside] = np.minimum(counts[inside] + 1 + again, 2)
        if tile is not None and tile >= 0:
            yield out(tile, np.packbits(counts > 1).tobytes(), 0)
        yield out(-1, b"", n)

    parts = docs.select("text").mapInArrow(releasing(sketch), "tile int, cells binary, again binary, windows long")
    merged = parts.repartition("tile").sortWithinPartitions("tile").mapInArrow(releasing(merge), "tile int, bits binary, windows long")
    bits, n = np.zeros((SKETCH_ROWS << (CELL_BITS - TILE_BITS), 1 << (TILE_BITS - 3)), np.uint8), 0
    for tile, packed, count in merged.toLocalIterator():
        n += count
        if tile >= 0:
            bits[tile] |= np.frombuffer(packed, np.uint8)
    return bits.reshape(SKETCH_ROWS, -1), n


def looks_repeated(bits: np.ndarray, part: np.ndarray) -> np.ndarray:
    out = np.ones(len(part), bool)
    for row, cell in zip(bits, cells(part)):
        out &= (row[cell >> 3] >> (7 - (cell & 7))) & 1 == 1
    return out


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """(split, keys): for each split, the 64-bit keys of its windows that start in two or more places.

    ``docs`` has the columns split and text.
    """
    bits, n = repeated_cells(docs, size)
    shared = docs.sparkSession.sparkContext.broadcast(bits)
    # Sixteen bytes per window, so that a group task holds 64 MB at most.
    groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n * 16 // (64 << 20) + 1)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, held, split = Windows(size), [], None

        def flush():
            keys = np.concatenate(held)
            keys = keys[np.lexsort((keys[:, 1], keys[:, 0]))]
            first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            again, keys = np.diff(np.r_[first, len(keys)]) > 1, keys[first]
            group = ((keys[:, 0] >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
            cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(keys)]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(group[cuts[:-1]].astype(np.int32)), "split": pa.array([split] * (len(cuts) - 1), pa.int64()),
                "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                "again": pa.array([np.packbits(again[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

        for batch in batches:
            column = batch.column(0)
            for part, data, offsets in text_blocks(batch, "text"):
                words = windows.splitter.words(data, offsets)
                starts = words.windows(size)
                starts = starts[looks_repeated(shared.value, windows.parts(words, starts)[1])]
                if not len(starts):
                    continue
                own = part.column(0).to_numpy(zero_copy_only=False)
                of = own[words.doc[starts]]
                keys = np.stack(windows.keys(words, starts, 2), axis=1)
                for value in np.unique(of):
                    if held and (value != split or sum(map(len, held)) > 2_000_000):
                        yield from flush()
                        held = []
                    split = int(value)
                    held.append(keys[of == value])
        if held:
            yield from flush()

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = [(s.as_py(), np.frombuffer(k.as_buffer(), np.uint64).reshape(-1, 2), a.as_buffer())
                for b in batches for s, k, a in zip(b.column(1), b.column(2), b.column(3))]
        if not sent:
            return
        keys = np.concatenate([k for _, k, _ in sent])
        counts = 1 + np.concatenate([np.unpackbits(np.frombuffer(a, np.uint8), count=len(k)) for _, k, a in sent])
        owner = np.repeat(np.arange(len(sent)), [len(k) for _, k, _ in sent])
        order = np.lexsort((keys[:, 1], keys[:, 0]))
        keys, counts, owner = keys[order], counts[order].astype(np.int64), owner[order]
        first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        total = np.repeat(np.add.reduceat(counts, first), np.diff(np.r_[first, len(keys)]))
        keys, owner = keys[total > 1, 0], owner[total > 1]
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(len(sent) + 1))
        for (split, _, _), a, b in zip(sent, cuts[:-1], cuts[1:]):
            if b > a:
                yield pa.RecordBatch.from_pydict({"split": pa.array([split], pa.int64()),
                                                  "keys": pa.array([keys[order[a:b]].tobytes()], pa.binary())})

    return (docs.select("split", "text")
            .mapInArrow(releasing(candidates), "part int, split long, keys binary, again binary")
            .repartition(groups, "part").mapInArrow(releasing(exact), "split long, keys binary"))


def without_words(data: np.ndarray, offsets: np.ndarray, words: Words, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without the given words; the white space behind a word goes with it."""
    until = np.r_[words.start[1:], len(data)]
    until = np.minimum(until, offsets[words.doc + 1])
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, words.start[gone], 1)
    np.add.at(edge, until[gone], -1)
    stays = np.cumsum(edge[:-1]) == 0
    return data[stays], np.r_[0, np.cumsum(stays)][offsets]


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """The documents without words that lie in a window of words found elsewhere too.

    Adds n_words and n_removed (an input column of such a name is replaced). A
    passage goes wherever it stands, the same document included; windows are judged
    on the input, not on what is left. A text that loses no word stays as it is, a null text stays null.
    The documents are written to the work folder first, with the number of the split that
    each belongs to, so that all scans agree on the splits however they are planned.
    """
    ship_code()
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    path = new_work_dir(spark, "documents")
    split = F.shiftright(F.monotonically_increasing_id(), SPLIT_BITS)
    docs.select(split.alias("split"), F.struct(*docs.columns).alias("doc")).write.parquet(path)
    stored = spark.read.parquet(path)
    repeated = repeated_windows(stored.select("split", "doc.text"), window_words)
    rows = stored.select("split", F.lit(None).cast("binary").alias("keys"), "doc")
    both = rows.unionByName(repeated, allowMissingColumns=True)
    schema = schema_with(docs, ["n_words", "n_removed"], LongType())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The keys of a split come before its documents."""
        windows, split, held, known = Windows(window_words), None, [], None
        for batch in batches:
            splits = batch.column(0).to_numpy(zero_copy_only=False)
            is_keys = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((splits[1:] != splits[:-1]) | (is_keys[1:] != is_keys[:-1])) + 1
            for a, b in zip(np.r_[0, edges], np.r_[edges, len(splits)]):
                if splits[a] != split:
                    split, held, known = splits[a], [], None
                if is_keys[a]:
                    held += [np.frombuffer(k.as_buffer(), np.uint64).copy() for k in batch.column(1).slice(a, b - a)]
                    continue
                if known is None:
                    known = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
                    held = []
                texts = pa.RecordBatch.from_struct_array(batch.column(2).slice(a, b - a))
                for part, data, offsets in text_blocks(texts, "text"):
                    words = windows.splitter.words(data, offsets)
                    starts = words.windows(window_words)
                    gone = np.zeros(0, np.int64)
                    if len(known) and len(starts):
                        keys = windows.keys(words, starts, 1)[0]
                        near = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                        starts = starts[known[near] == keys]
                        edge = np.zeros(len(words.doc) + 1, np.int64)
                        edge[starts] += 1
                        edge[starts + window_words] -= 1
                        gone = np.flatnonzero(np.cumsum(edge[:-1]))
                    extra = {"n_words": words.per_doc(), "n_removed": np.bincount(words.doc[gone], minlength=part.num_rows)}
                    if len(gone):
                        text = text_column(*without_words(data, offsets, words, gone))
                        old = part.column(part.schema.get_field_index("text"))
                        extra["text"] = pa.compute.if_else(old.is_valid(), text, old)
                    yield with_columns(part, **extra)

    return both.repartition("split").sortWithinPartitions("split", F.col("keys").isNull()).mapInArrow(releasing(cut), schema)
