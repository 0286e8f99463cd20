"""Packing of tokenised documents into training sequences of a fixed length.

Windows are filled by minimum bin slack: the longest waiting piece opens a window, and
a subset-sum search over the lengths of all other waiting pieces finds the ones that
fill it closest. Only documents longer than a window, and the last pieces of a task,
are cut.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from carelake.llm.words import LOWER, Splitter, releasing, text_blocks
from carelake.session import ship_code

#: Latin letters: words of these alone need no normalising or splitting.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
STOP = np.isin(np.arange(256), list(b".,"))
MOST_KNOWN = 500_000  # words whose ids a task remembers


class DocumentTokenizer:
    """Ids of whole documents, from the ids of their distinct words.

    For tokenizers that split at white space and fold case, like the byte-pair
    vocabularies whose tokens carry a word-end mark.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        self.splitter, self.plain = Splitter(LOWER), re.compile(f"[{LATIN}]+").fullmatch
        letters = [c for c in map(chr, range(256)) if self.plain(c)]
        self.as_bytes = {ord(c): self.full.pre_tokenizer.pre_tokenize_str(c.lower())[0][0] for c in letters}
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        # Ids of all known words, behind a place for the id that ends a document.
        self.flat, self.ends = array("I", [0]), array("q", [1])

    def learn(self, word: str) -> None:
        if self.plain(word):
            ids = [t.id for t in self.model.tokenize(word.translate(self.as_bytes))]
        else:
            ids = self.full.encode(word, add_special_tokens=False).ids
        self.flat.extend(ids)
        self.ends.append(len(self.flat))

    def ids(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one array, end_id behind each document, and the documents' bounds in it."""
        cuts = np.flatnonzero(LETTER[data[:-1]] & STOP[data[1:]]) + 1
        words = self.splitter.words(data, offsets, cuts)
        distinct, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.place) > MOST_KNOWN:
            self.forget()
        where = np.empty(len(distinct), np.int64)
        raw = data.tobytes()
        for i, (key, at) in enumerate(zip(distinct.tolist(), first.tolist())):
            found = self.place.get(key)
            if found is None:
                found = self.place[key] = len(self.ends) - 1
                self.learn(raw[words.start[at]:words.end[at]].decode())
            where[i] = found
        self.flat[0] = end_id
        ends, flat = np.frombuffer(self.ends, np.int64), np.frombuffer(self.flat, np.uint32)
        # Each document's words, then its end id, as stretches of the flat array.
        n = words.per_doc()
        order = np.insert(where[which], np.cumsum(n), -1)
        begin = np.where(order < 0, 0, ends[order])
        size = np.where(order < 0, 1, ends[order + 1] - ends[order])
        upto = np.cumsum(size)
        ids = flat[np.repeat(begin - (upto - size), size) + np.arange(upto[-1] if len(upto) else 0)]
        return ids, np.r_[0, upto[np.cumsum(n + 1) - 1]]


class Windows:
    """Pieces that wait for a window, by length."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.waiting: list[list[tuple]] = [[] for _ in range(capacity + 1)]
        self.count = np.zeros(capacity + 1, np.int64)
        self.n = 0

    def add(self, piece: tuple) -> None:
        """piece: (document, start, its ids, length of the document)."""
        self.waiting[len(piece[2])].append(piece)
        self.count[len(piece[2])] += 1
        self.n += 1

    def take(self, length: int) -> tuple:
        self.count[length] -= 1
        self.n -= 1
        return self.waiting[length].pop()

    def best_fill(self, room: int) -> list[int]:
        """Lengths of waiting pieces whose sum comes closest to room from below.

        Bit s of ``sums`` says that some pieces add up to s; what it was before each
        length lets the chosen pieces be read off backwards.
        """
        sums, mask, steps = 1, (2 << room) - 1, []
        for length in np.flatnonzero(self.count[:room + 1])[::-1].tolist():
            for _ in range(min(int(self.count[length]), room // length)):
                more = (sums | (sums << length)) & mask
                if more == sums:
                    break
                steps.append((length, sums))
                sums = more
            if sums >> room:
                break
        total, chosen = sums.bit_length() - 1, []
        for length, before in reversed(steps):
            if not (before >> total) & 1:
                chosen.append(length)
                total -= length
        return chosen

    def fill(self) -> Iterator[list[tuple]]:
        """The next window. At the very end, what is left is cut at powers of two."""
        window = [self.take(int(np.flatnonzero(self.count)[-1]))]
        room = self.capacity - len(window[0][2])
        if room:
            for length in self.best_fill(room):
                window.append(self.take(length))
                room -= length
        if room and self.n:
            doc, start, ids, total = self.take(int(np.flatnonzero(self.count)[0]))
            window.append((doc, start, ids[:room], total))
            self.add((doc, start + room, ids[room:], total))
            room = 0
        if not room:
            yield window
            return
        left = self.capacity - room
        while left:
            size = 1 << (left.bit_length() - 1)
            left, part = left - size, []
            while size:
                doc, start, ids, total = window.pop()
                part.append((doc, start, ids[:size], total))
                if len(ids) > size:
                    window.append((doc, start + size, ids[size:], total))
                size -= len(part[-1][2])
            yield part


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   most_waiting: int = 20_000) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ids are unsigned 32-bit little-endian integers, ``start`` the document's ids before
    the piece, ``offset`` the sequence's. Sequences hold ``capacity`` ids, but for the
    last few of a task, which hold a power of two. A null text is an empty document: its
    end id alone. Rows with the same doc_id are packed each on its own. Each task packs what it
    reads, with at most ``most_waiting`` pieces in memory, so that nothing is shuffled.
    """
    ship_code()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, windows = DocumentTokenizer(tokenizer_path), Windows(capacity)
        sequence = TaskContext.get().partitionId() << 33

        def packed(down_to: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            while windows.n > down_to:
                for window in windows.fill():
                    offset = 0
                    for doc, start, ids, total in window:
                        rows.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                        offset += len(ids)
                    sequence += 1
                if len(rows) >= 2000 or windows.n <= down_to:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64())
                                                      for n, c in zip(names, zip(*rows))], names=names)
                    rows = []

        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                ids, bounds = tokenizer.ids(data, offsets, end_id)
                for doc, a, b in zip(part.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    for at in range(a, b, capacity):
                        windows.add((doc, at - a, ids[at:min(at + capacity, b)].copy(), b - a))
                if windows.n > most_waiting:
                    yield from packed(most_waiting // 2)
        yield from packed(0)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(run), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
