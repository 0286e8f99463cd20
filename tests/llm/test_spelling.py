"""Spelling variants, against a comparison of every two words."""

import random
from collections import Counter

from carelake.llm.spelling import document_words, spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, least_letters, least_count):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= least_letters and n >= least_count}
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [(-m, other) for other, m in counts.items() if other != word and one_edit(word, other)]
        best = min(near[word], default=(0, None))
        forms[word] = (best[1], -best[0]) if -best[0] >= 2 * n else (None, None)
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        out.add((word, forms[word][0], root, n, len(near[word]), forms[word][1]))
    return out


def rows(frame):
    return {tuple(r) for r in frame.select("word", "form", "root", "n", "n_near", "form_n").collect()}


def test_variants_match_brute_force(spark):
    rng = random.Random(4)
    # Few letters, so that most words have neighbours, runs of one letter and ties among them.
    words = ["".join(rng.choices("abé", k=rng.randint(3, 6))) for _ in range(4000)]
    words += ["aaaaa"] * 50 + ["aaaa"] * 200 + ["aaaaaa"] * 12 + ["straße", "\U0001f600bcde", "\U0001f600bcd"] * 3 + [None, "", "once"]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    for least_letters, least_count in ((4, 3), (1, 1)):
        got = spelling_variants(frame, least_letters=least_letters, least_count=least_count)
        assert rows(got) == expected(words, least_letters, least_count)


def test_forms_lead_to_one_root(spark):
    chain = ["wordaaaa", "wordaaab", "wordaabb", "wordabbb", "wordbbbb", "worbbbbb", "wobbbbbb"]
    words = [w for i, w in enumerate(chain) for _ in range(3 << i)]
    got = {r.word: r.root for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == dict.fromkeys(chain, chain[-1])


def test_words_of_documents(documents, odd_rows, spark):
    got = document_words(documents([(1, "L'Été À-PROPOS ÉTÉ x2y\nStraße"), *odd_rows[:3]])).collect()
    assert [(r.doc_id, r.word) for r in got] == [(1, w) for w in ["l", "Été", "À", "propos", "ÉtÉ", "x", "y", "straße"]]
    assert spelling_variants(document_words(documents([]))).collect() == []
