"""Operators on words of texts, against brute-force versions on small rows."""

import os
import random
import re
from collections import Counter

import pytest

from carelake.llm import near_duplicates, quality_rules, substring_dedup, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def covered(texts, size):
    """For each text, whether each word lies in a window that starts in two or more places."""
    lists = [words_of(t) for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in lists for i in range(len(w) - size + 1))
    out = []
    for w in lists:
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i:i + size])] > 1:
                gone[i:i + size] = [True] * size
        out.append(gone)
    return out


def test_repeated_passages_match_brute_force(documents, prose, odd_rows):
    shared, looped = prose(50, 1), "tick tock " * 40
    rows = odd_rows + [(20, f"{prose(30, 2)}\n{shared} {prose(9, 3)}"), (21, f"{shared}  {prose(20, 4)}"), (22, looped),
                       (23, prose(34, 8)), (24, prose(34, 8)), (25, f"{prose(40, 9)} x {prose(40, 9)}")]
    got = {(r.doc_id, r.n_words, r.n_removed, tuple(words_of(r.text)))
           for r in substring_dedup.remove_repeated_passages(documents(rows)).collect()}
    want = set()
    for (doc, text, *_), gone in zip(rows, covered([r[1] for r in rows], 35)):
        kept = tuple(w for w, g in zip(words_of(text), gone) if not g)
        want.add((doc, len(gone), sum(gone), kept))
    assert got == want


def test_repeats_go_when_later_scans_are_planned_otherwise(spark, documents, prose, tmp_path, monkeypatch):
    documents([(i, f"{prose(40, 1)} {prose(40, 10 + i)}") for i in range(20)]).coalesce(1).write.parquet(f"{tmp_path}/docs")
    size, find = spark.conf.get("spark.sql.files.maxPartitionBytes"), substring_dedup.repeated_windows

    def found_before_the_change(*args):
        found = find(*args).checkpoint()
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
        return found

    monkeypatch.setattr(substring_dedup, "repeated_windows", found_before_the_change)
    try:
        out = substring_dedup.remove_repeated_passages(spark.read.parquet(f"{tmp_path}/docs")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [r.n_removed for r in out] == [40] * 20


def test_untouched_texts_and_other_columns_stay(documents, prose):
    docs = documents([(1, f" {prose(50, 1)}\n\n x "), (2, None)])
    out = substring_dedup.remove_repeated_passages(docs)
    assert sorted(out.select(docs.columns).collect()) == sorted(docs.collect())
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def shingles(text, size):
    w = words_of(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def components(rows, size, percent):
    sets = [(doc, shingles(text, size)) for doc, text, *_ in rows if doc is not None]
    parent = {doc: doc for doc, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, (a, left) in enumerate(sets):
        for b, right in sets[:i]:
            if left and right and 100 * len(left & right) >= percent * len(left | right):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc: root(doc) for doc in parent}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_match_brute_force(documents, prose, odd_rows, size):
    base = prose(200, 30).split()
    near = [(100 + i, " ".join(w if (7 * k + i) % 97 else f"{w}{i}" for k, w in enumerate(base))) for i in range(25)]
    rows = odd_rows + near + [(50, " ".join(base).upper()), (51, "Word"), (52, "other")]
    got = near_duplicates.near_duplicates(documents(rows), shingle_words=size).collect()
    want = components(rows, size, 80)
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert sorted(r.n_shingles for r in got) == sorted(len(shingles(r[1], size)) for r in rows)
    kept = [r.doc_id for r in near_duplicates.one_of_each(documents(rows), shingle_words=size).collect()]
    assert Counter(kept) == Counter({r[0] for r in rows if r[0] is None or want[r[0]] == r[0]})


def test_one_copy_of_repeated_rows_keeps_its_text(documents, prose):
    """Also where ids are equal or null, and where the copies differ a little."""
    rows = [(7, prose(80, 7)), (7, prose(80, 7)), (None, prose(90, 8)), (None, f"{prose(90, 8)} end"), (9, prose(70, 9)), (9, prose(60, 10))]
    kept = substring_dedup.remove_repeated_passages(near_duplicates.one_of_each(documents(rows))).collect()
    assert Counter((r.doc_id, r.n_words // 10 * 10, r.n_removed) for r in kept) == Counter(
        [(7, 80, 0), (None, 90, 0), (9, 70, 0), (9, 60, 0)])


def test_near_copies_among_similar_pages_are_linked(documents, prose):
    """Most pages from one template are too different to be linked, but each has one near copy."""
    template, rows, rng = prose(300, 40).split(), [], random.Random(1)
    for i in range(100):
        shared = rng.sample(range(300), 5)
        for doc in (2 * i, 2 * i + 1):
            changed = {k: f"x{doc}" for k in rng.sample(range(300), 7)} | {k: f"y{i}" for k in shared}
            rows.append((doc, " ".join(changed.get(k, w) for k, w in enumerate(template))))
    want = components(rows, 2, 80)
    assert len(set(want.values())) > 50
    got = near_duplicates.near_duplicates(documents(rows), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_thousands_of_short_pairs_in_a_partition_are_confirmed(spark):
    docs = spark.range(80_000).selectExpr("id AS doc_id", "concat('one two ', id div 2) AS text")
    pairs = spark.range(40_000).selectExpr("2 * id AS a", "2 * id + 1 AS b")
    assert near_duplicates.confirmed(docs, pairs, 2, True, 80).count() == 40_000


def test_near_duplicates_of_an_empty_table(documents):
    assert near_duplicates.near_duplicates(documents([])).count() == 0


def test_quality_counts_match_brute_force(documents, prose, odd_rows):
    rows = odd_rows + [(30, "a b c\na b c\n\n a b c\nx | y & z"), (31, f"{prose(60, 1)}\n" * 3)]
    got = Counter(tuple(r)[0:1] + tuple(r)[3:8] + (r.base_failed,) for r in quality_rules.judged_documents(documents(rows)).collect())
    want = Counter()
    for doc, text, *_ in rows:
        w, text = words_of(text), text or ""
        triples = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i in range(len(w) - 2) if triples[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        want[(doc, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
              len(w) < 50 or 100 * len(again) > 50 * len(w))] += 1
    assert got == want


def test_thresholds_follow_the_source(documents, prose):
    """Symbols are usual in one source and not in the other."""
    plain = [(i, prose(80, i), "books") for i in range(40)]
    marked = [(100 + i, prose(80, i).replace(" ", " # "), "code") for i in range(40)]
    stray = (999, prose(80, 77).replace(" ", " # "), "books")
    kept = {r.doc_id: r.kept for r in quality_rules.judged_documents(documents([*plain, *marked, stray])).collect()}
    assert [doc for doc, good in kept.items() if not good] == [999]


def test_an_ended_task_hands_its_memory_back():
    def used():
        return int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    kept = []

    def task(batches):
        pieces = [bytes(5000) for _ in range(60_000)]
        kept.append(pieces[-1])
        yield from batches

    before = used()
    assert list(words.releasing(task)(iter([1, 2]))) == [1, 2]
    assert used() < before + 100
