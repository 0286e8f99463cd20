"""Quality rules whose thresholds follow each language and source.

Base measures are counted per document. For every language and source, mergeable
quantile summaries of the derived shares give the usual range, and a document far
outside the range of its own group is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelake.llm.words import Rolling, Splitter, mix, text_blocks
from carelake.session import new_work_dir, ship_code

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CONTINUES = (np.arange(256) & 0xC0) == 0x80  # bytes that continue a code point
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


@dataclass(frozen=True)
class Share:
    """A measured share, and the least width of its usual range (groups can be uniform)."""

    part: str
    whole: str
    least_width: float
    low_fails: bool = False


SHARES = {
    "symbol_share": Share("n_symbols", "word_chars", 0.01),
    "dup_line_share": Share("n_dup_lines", "n_lines", 0.05),
    "repeat_share": Share("n_repeat_words", "n_words", 0.05),
    "word_length": Share("word_chars", "n_words", 0.8, low_fails=True),
}
MIN_WORDS, MAX_REPEAT_PERCENT, FENCE = 50, 50, 3.0


def per_doc(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags)][offsets])


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every whole text; a null text counts nothing.

    n_repeat_words: words inside three-word windows that the text has twice or more.
    n_dup_lines: lines with a word that equal an earlier line.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, triples = Splitter(), Rolling(0xC2B2AE3D27D4EB4F)
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                n = part.num_rows
                words = splitter.words(data, offsets)
                in_word = np.zeros(len(data) + 1, np.int8)
                in_word[words.start] += 1
                in_word[words.end] -= 1
                in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0

                starts = words.windows(3)
                keys = triples.stretches(words.hash, starts, starts + 3) ^ mix(words.doc[starts].astype(np.uint64))
                order = np.argsort(keys)
                same = keys[order][1:] == keys[order][:-1]
                found = starts[order[np.r_[same, False] | np.r_[False, same]]] if len(keys) else starts
                covered = np.zeros(len(words.doc), bool)
                for k in range(3):
                    covered[found + k] = True

                breaks = np.flatnonzero(data == 10)
                doc = np.searchsorted(offsets, breaks, "right") - 1
                begin = np.sort(np.r_[offsets[:-1], breaks + 1])
                doc = np.sort(np.r_[np.arange(n), doc])
                end = np.minimum(np.r_[begin[1:] - 1, len(data)], offsets[doc + 1])
                end[np.r_[doc[1:] != doc[:-1], True]] = offsets[1:]
                some = np.r_[0, np.cumsum(in_word)]
                full = some[end] > some[begin]
                begin, end, doc = begin[full], end[full], doc[full]
                lines = splitter.rolling.stretches(splitter.letters[data], begin, end) ^ mix(doc.astype(np.uint64))
                _, first = np.unique(lines, return_index=True)
                n_lines = np.bincount(doc, minlength=n)

                counts = [words.per_doc(), per_doc(in_word & ~CONTINUES[data], offsets), per_doc(SYMBOLS[data], offsets),
                          n_lines - np.bincount(doc[first], minlength=n), np.bincount(words.doc[covered], minlength=n), n_lines]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *(pa.array(c.astype(np.int64)) for c in counts)],
                                                 names=["doc_id", "lang", "source", *COUNTS])

    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "lang", "source", "text").mapInArrow(run, schema)


def usual_ranges(measures: DataFrame) -> DataFrame:
    """Per language and source, the lowest and highest share that counts as usual."""
    aggs = [F.percentile_approx(F.try_divide(s.part, s.whole), [0.25, 0.75], 1000).alias(name) for name, s in SHARES.items()]
    quartiles = measures.where("n_words > 0").groupBy("lang", "source").agg(*aggs)
    out = []
    for name, s in SHARES.items():
        width = F.greatest(F.col(name)[1] - F.col(name)[0], F.lit(s.least_width)) * FENCE
        out += [(F.col(name)[0] - width).alias(f"{name}_low"), (F.col(name)[1] + width).alias(f"{name}_high")]
    return quartiles.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *out)


def judged_documents(docs: DataFrame) -> DataFrame:
    """The counts of every document with base_failed and kept.

    base_failed: fewer than 50 words, or more than half of the words repeat. Other
    documents are kept unless a share lies outside three widths of the middle half of
    their language and source (null language and source are groups of their own).
    """
    ship_code()
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "quality-rules")
    text_measures(docs).write.parquet(f"{work}/measures")
    measures = spark.read.parquet(f"{work}/measures")
    usual_ranges(measures).write.parquet(f"{work}/ranges")
    ranges = spark.read.parquet(f"{work}/ranges")
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    usual = F.lit(True)
    for name, s in SHARES.items():
        share = F.try_divide(s.part, s.whole)
        usual &= share <= F.col(f"{name}_high")
        if s.low_fails:
            usual &= share >= F.col(f"{name}_low")
    joined = measures.join(ranges, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.select("doc_id", "lang", "source", *COUNTS, base_failed.alias("base_failed"),
                         F.when(base_failed, False).otherwise(F.coalesce(usual, F.lit(False))).alias("kept"))
