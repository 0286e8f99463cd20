"""Source mixing and packing on small rows."""

import os
from collections import defaultdict

import numpy as np
import pytest

from carelake.llm import mixing, packing


def test_mix_reaches_targets_with_complete_passes_first(documents, prose):
    rows = [(i, prose(20, i), source) for i, source in enumerate(["a"] * 50 + ["b"] * 200 + [None] * 100)]
    out = mixing.mix_sources(documents(rows), weights=(5, 2, 1), most_epochs=3).collect()
    taken, targets, times = defaultdict(int), {}, defaultdict(set)
    for r in out:
        assert r.size == 20
        taken[r.source] += r.size * r.times
        targets[r.source] = r.target
        times[r.source].add(r.times)
    # 7,000 words by 5 : 2 : 1; source a stops at three times its 1,000 words, and the rest goes 2 : 1.
    assert targets == pytest.approx({"a": 3000, "b": 8000 / 3, None: 4000 / 3})
    assert all(abs(taken[s] - targets[s]) <= 10 for s in targets)
    assert times == {"a": {3}, "b": {0, 1}, None: {0, 1}}


def test_mix_is_repeatable_and_prefers_clean_text(documents, prose):
    rows = [(i, prose(20, i) if i % 2 else prose(20, i).replace(" ", " ### "), "ab"[i % 4 > 1]) for i in range(800)]
    picked = [{r.doc_id for r in mixing.mix_sources(documents(rows), weights=(1, 3)).collect() if r.times > r.doc_id * 0} for _ in range(2)]
    assert picked[0] == picked[1]
    least = [r for r in mixing.mix_sources(documents(rows), weights=(1, 3)).collect() if r.source == "a"]
    clean, marked = ([r.times for r in least if r.doc_id % 2 == k] for k in (1, 0))
    assert np.mean(clean) > np.mean(marked)


def test_mix_of_odd_rows(documents, odd_rows):
    docs = documents(odd_rows)
    out = mixing.mix_sources(docs)
    assert out.count() == len(odd_rows) and mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(documents([(1, None), (2, "")])).where("target != 0 or times != 0").count() == 0


def test_mix_keeps_columns_named_like_those_of_its_plan(documents, prose):
    docs = documents([(i, prose(9, i)) for i in range(5)])
    for name in ("epochs", "of_source", "last_key"):
        docs = docs.withColumn(name, docs["doc_id"])
    out = mixing.mix_sources(docs).collect()
    assert len(out) == 5 and all(r.epochs == r.of_source == r.last_key == r.doc_id and r.times == 1 for r in out)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_ids_are_those_of_whole_texts(documents, prose, odd_rows, tokenizer_path):
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(tokenizer_path)
    rows = [(i, r[1]) for i, r in enumerate(odd_rows)] + [
        (100 + i, prose(30 * i, i).title() + ". It's 12.5%, e.g. don't!'s É́ Straße İ ǅ \x1c." * (i % 3)) for i in range(60)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents(rows), tokenizer_path).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in rows:
        want, got = full.encode(text or "", add_special_tokens=False).ids + [1], []
        for start, ids, total in sorted(pieces.pop(doc)):
            assert start == len(got) and total == len(want)
            got += ids
        assert got == want
    assert not pieces
    for parts in sequences.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled == 2048 or filled & (filled - 1) == 0


def test_the_best_fill_is_exact():
    windows = packing.Windows(20)
    for length in (7, 7, 7, 9, 4):
        windows.add((0, 0, np.zeros(length, np.uint32), length))
    assert sorted(windows.best_fill(18)) == [4, 7, 7]
    assert sorted(windows.best_fill(15)) == [7, 7]
    assert windows.best_fill(3) == []


def test_packing_an_empty_table(documents, tokenizer_path):
    assert packing.pack_documents(documents([]), tokenizer_path).count() == 0
