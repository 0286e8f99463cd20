"""Toxicity scores from a weighted lexicon of word beginnings.

Texts are folded first: case, compatibility forms, look-alike letters and digits that
stand for letters. The lexicon and its exceptions are learned from labelled documents
and found in one pass over a text by an Aho-Corasick automaton.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelake.llm.labelled import labelled_sample
from carelake.session import ship_code

#: Cyrillic and Greek letters, digits and signs, and below each the Latin letter it passes for.
#: l counts as i, since 1 can stand for either.
FOLDED = str.maketrans("авекмнорстухіјѕԁαβεικνορτυχ01345789@$!l",
                       "abekmhopctyxijsdabeikvoptuxoieastbgasii")
WORD = re.compile(r"[^\W\d_]+")
SHORTEST, LONGEST = 3, 10


def fold(text: str) -> str:
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return text.lower().translate(FOLDED)


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases that excuse them, and the weights of the final score."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    # Constant, sum of weights, sum per length, length. Without labels every text counts as clean.
    model: tuple[float, ...] = (-3.0, 0.0, 0.0, 0.0)

    def matcher(self) -> Callable[[str], list[tuple[int, float]]]:
        """Finds (position, weight) of the terms in a folded text, one per word, without excused ones."""
        import ahocorasick

        automaton, excuses = ahocorasick.Automaton(), set(self.exceptions)
        for phrase in excuses | set(self.terms):
            automaton.add_word(phrase, (len(phrase), self.terms.get(phrase, 0.0), phrase in excuses))
        if not len(automaton):
            return lambda text: []
        automaton.make_automaton()

        def find(text: str) -> list[tuple[int, float]]:
            found, excused = {}, []
            for end, (length, weight, excuse) in automaton.iter(text):
                start = end + 1 - length
                if start and text[start - 1].isalpha():
                    continue
                if weight:
                    found[start] = max(weight, found.get(start, 0.0))
                if excuse and (end + 1 == len(text) or not text[end + 1].isalpha()):
                    excused.append((start, end))
            for start, end in excused:
                for at in [a for a in found if start <= a <= end]:
                    del found[at]
            return sorted(found.items())
        return find


def evidence(hits: list[tuple[int, float]], text: str) -> tuple[float, float, float]:
    total, words = sum(w for _, w in hits), 1 + len(text) / 6
    return math.log1p(total), math.log1p(300 * total / words), math.log(words)


def counted(sample: DataFrame, keys: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """(key, toxic, clean): in how many toxic and clean texts of the sample each key occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, counts = keys(), (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label > 0].update(of(fold(text or "")))
        found = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_pydict({"key": pa.array(found, pa.string()),
                                          "toxic": pa.array([counts[1][k] for k in found], pa.int64()),
                                          "clean": pa.array([counts[0][k] for k in found], pa.int64())})

    return (sample.select("text", "label").mapInArrow(run, "key string, toxic long, clean long")
            .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def beginnings(text: str) -> set[str]:
    return {w[:k] for w in set(WORD.findall(text)) for k in range(SHORTEST, min(len(w), LONGEST) + 1)}


def distinct_terms(odds: dict[str, tuple[float, int]]) -> dict[str, float]:
    """Drops beginnings that say no more than a shorter one, and prolongs those that always go on alike.

    ``odds``: logarithm of the odds, and number of toxic texts, by beginning.
    """
    longer: dict[str, list[str]] = {}
    for term in odds:
        longer.setdefault(term[:-1], []).append(term)
    covered, out = {}, {}
    for term in sorted(odds, key=len):
        if any(covered.get(term[:k], 0.0) > odds[term][0] - 1 for k in range(SHORTEST, len(term))):
            continue
        whole = term
        while most := max(longer.get(whole, []), key=lambda t: odds[t][1], default=None):
            if odds[most][1] < 0.95 * odds[whole][1]:
                break
            whole = most
        covered[term] = out[whole] = odds[whole][0]
    return out


def fit_lexicon(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, least_texts: int = 5,
                least_odds: float = 2.0) -> Lexicon:
    """Learns from at most ``most_labelled`` documents; ``labels``: doc_id, label (1: toxic)."""
    sample = labelled_sample(docs, labels, most_labelled)
    n = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return Lexicon()
    odds = lambda t, c: math.log((t + 0.5) / (toxic + 1) * (clean + 1) / (c + 0.5))

    # Toxic texts first: what is rare there needs no counting elsewhere.
    often = {r["key"] for r in counted(sample.where("label = 1"), lambda: beginnings)
             .where(F.col("toxic") >= least_texts).select("key").collect()}
    rows = counted(sample, lambda: lambda text: beginnings(text) & often).collect()
    found = {r["key"]: (odds(r["toxic"], r["clean"]), r["toxic"]) for r in rows}
    lexicon = Lexicon(distinct_terms({k: v for k, v in found.items() if v[0] > least_odds}))

    def phrases() -> Callable[[str], set[str]]:
        find = lexicon.matcher()

        def around(text: str) -> set[str]:
            out = set()
            for at, _ in find(text):
                word = WORD.match(text, at).group()
                before = re.search(r"[^\W\d_]+ $", text[max(0, at - 40):at])
                after = re.match(r" [^\W\d_]+", text[at + len(word):at + len(word) + 40])
                out |= {word, (before.group() if before else "") + word, word + (after.group() if after else "")}
            return out
        return around

    lexicon.exceptions = sorted(r["key"] for r in counted(sample, phrases).where("toxic = 0 and clean >= 3").collect())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = lexicon.matcher()
        for batch in batches:
            texts = [fold(t or "") for t in batch.column(0).to_pylist()]
            columns = zip(*(evidence(find(t), t) for t in texts))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column(1)], names=["a", "b", "c", "label"])

    rows = np.array(sample.select("text", F.col("label").cast("int")).where("label is not null")
                    .mapInArrow(measure, "a double, b double, c double, label int").collect(), float)
    lexicon.model = tuple(logistic(np.c_[np.ones(len(rows)), rows[:, :3]], rows[:, 3]))
    return lexicon


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score, n_terms): the probability that a text is toxic, and its terms. Null texts count as empty."""
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, weights = lexicon.matcher(), lexicon.model
        for batch in batches:
            scores, counts = [], []
            for text in batch.column(1):
                text = fold(text.as_py() or "")
                hits = find(text)
                x = weights[0] + sum(w * e for w, e in zip(weights[1:], evidence(hits, text)))
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, x)))))
                counts.append(len(hits))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(counts, pa.int64())],
                                             names=["doc_id", "score", "n_terms"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, n_terms long")
