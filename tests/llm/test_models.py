"""Toxicity, quality grades and neighbours, by accuracy on rows that were not learned from."""

import numpy as np

from carelake.llm import neighbours, quality_classifier, toxicity


def rude(text, word):
    words = text.split()
    for at in range(5, len(words), 20):
        words[at] = word
    return " ".join(words)


def test_toxicity_learns_a_lexicon_and_sees_through_disguises(spark, documents, prose):
    # Made-up insults for the test.
    insults = ["blorgface", "snivelwort"]
    rows = [(i, rude(prose(60, i), insults[i // 4 % 2]) if i % 4 == 0 else prose(60, i)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, label int")
    lexicon = toxicity.fit_lexicon(documents(rows), labels)
    disguised = [(1000, rude(prose(60, 1), "Bl0rgf4ce")), (1001, rude(prose(60, 2), "snіvеlwоrt!!")), (1002, None), (1003, ""),
                 (None, prose(50, 3))]
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents(rows[300:] + disguised), lexicon).collect()}
    wrong = [i for i in range(300, 400) if (scores[i] >= 0.5) != (i % 4 == 0)]
    assert len(wrong) <= 1
    assert scores[1000] > 0.5 and scores[1001] > 0.5
    assert max(scores[1002], scores[1003], scores[None]) < 0.5


def test_words_that_only_look_rude_are_excused():
    lexicon = toxicity.Lexicon({"snive": 4.0}, ["snivelle", "old snivet"])
    find = lexicon.matcher()
    assert [at for at, _ in find("a snivelle, old snivet and snivelling besnive snivet")] == [27, 46]


def test_toxicity_without_labels(spark, documents):
    lexicon = toxicity.fit_lexicon(documents([(1, "a")]), spark.createDataFrame([], "doc_id long, label int"))
    assert toxicity.toxicity_scores(documents([(1, "a")]), lexicon).first().score < 0.5


def test_grades_of_unseen_documents(spark, documents, prose):
    def text(i):
        return [prose(60, i).replace(" ", "### "), prose(60, i).replace(" ", " | "), prose(60, i)][i % 3]
    ratings = spark.createDataFrame([(i, i % 3) for i in range(300)], "doc_id long, label int")
    docs = documents([(i, text(i)) for i in range(420)] + [(900, None), (901, "")])
    model = quality_classifier.train_grades(docs, ratings, n_grades=3)
    assert (np.diff(model.thresholds) > 0).all()
    out = {r.doc_id: r for r in quality_classifier.graded_documents(docs, model).collect()}
    assert np.mean([round(out[i].expected_grade) == i % 3 for i in range(300, 420)]) > 0.95
    assert np.mean([(out[i].p_good >= 0.5) == (i % 3 > 0) for i in range(300, 420)]) > 0.95
    assert out[900].p_good == out[901].p_good == 0
    one_grade = ratings.where("label = 1")
    assert quality_classifier.train_grades(docs, one_grade, n_grades=3) is None
    assert quality_classifier.graded_documents(docs, None).where("p_good is not null").count() == 0


def test_neighbours_find_most_of_the_nearest(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((3000, 16)).astype(np.float32)
    x[7], x[1000:1040] = x[20], x[40]  # ties, more of them than a result holds
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [None] * 16), (5060, [float("nan")] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    out = neighbours.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20, leaf_rows=200).collect()
    found = {}
    for r in sorted(out, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 3000, 20)) and all(len(v) == 20 for v in found.values())
    exact, recall = x.astype(float) @ x.astype(float).T, []
    for q, got in found.items():
        exact[q, q] = -np.inf
        best = np.lexsort((np.arange(3000), -exact[q]))[:20]
        recall.append(len(set(best.tolist()) & set(got)) / 20)
    assert np.mean(recall) >= 0.9
    assert found[40] == list(range(1000, 1020)) and found[1000] == [40, *range(1001, 1020)]


def test_neighbours_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest_neighbours(few, few).orderBy("query_id").collect()] == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    assert neighbours.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0
