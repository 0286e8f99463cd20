"""Main text of made-up pages, and the probabilities against a sum over all labellings."""

import itertools

import numpy as np
import pytest

from carelake.llm.html_text import GROUPS, Forest, Page, TextModel, default_model, fit_text_model, main_texts
from carelake.llm.labelled_pages import labelled_pages

PAGE = """<!DOCTYPE html><html><head><title>No text</title><style>p{margin:0}</style><script>var t="</p><p>";</script></head>
<body class=home><nav><ul><li><a href="/a?x=1>2">Home<li><a href=/b>Shop</a></ul></nav><!-- <p>old</p> --><div class='cookie-banner'>We use
cookies.</div><article><h1>Rain &amp; wind&#33;</h1><p><b>First  line<br>goes\n on.<p>a &lt;b&gt; caf&eacute; <a href="#">with a link</a>, and more.</p>
<p>Short</p><div class="ad">Buy now, only today.</div><svg><text>no</text></svg></article><section id="comments"><p>I liked the rain, and the wind too.</p>
</section><form><label>Name</label><select><option>One</select></form><footer>&copy; 2024</footer></body></html>"""


@pytest.fixture(scope="module")
def model():
    return default_model()


def test_main_text_of_pages(spark, model):
    deep = "<div>" * 5000 + "<nav><a>Home</a></nav><article><p>Deep down, there is a text.</p><p>It has two parts.</p></article>"
    rows = [(1, PAGE, "old", "x"), (2, None, None, None), (3, "", "", ""), (4, "<p", "", ""), (5, deep, "", ""), (5, deep, "", ""),
            (None, PAGE[:PAGE.index("Short")], "", ""), (7, "<article>" + "<p>An <i>odd</i> row.</p>" * 3000, "", "")]
    out = main_texts(spark.createDataFrame(rows, "page_id long, html string, text string, group string"), model).collect()
    lines = ["Rain & wind!", "First line goes on.", "a <b> café with a link, and more.", "Short"]
    below = "Deep down, there is a text.\nIt has two parts."
    assert [(r.page_id, r.text) for r in out] == [
        (1, "\n".join(lines)), (2, ""), (3, ""), (4, ""), (5, below), (5, below), (None, "\n".join(lines[:3])), (7, "\n".join(["An odd row."] * 3000))]
    assert all(r.n_chars == len(r.text) for r in out) and out[0].group == "x"


def test_probabilities_match_sum_over_all_labellings():
    page, rng = Page("<div class=ad><p>One.<p>Two</div><nav>Three</nav>"), np.random.default_rng(2)
    forest = Forest.of([Page("<p>Other"), page])
    model = TextModel(rng.normal(size=forest.features.shape[1]), rng.normal(size=(len(set(GROUPS.values())) + 1, 2, 2)))
    n, skip = len(page.parent), len(forest.parent) - len(page.parent)
    own = forest.features[skip:] @ model.own
    total, yes = 0.0, np.zeros(n)
    for labels in itertools.product([0, 1], repeat=n):
        score = np.exp(np.dot(own, labels) + sum(model.pair[page.group[i], labels[page.parent[i]], labels[i]] for i in range(1, n)))
        total, yes = total + score, yes + score * np.array(labels)
    assert np.allclose(model.messages(forest)[0][skip:, 1], yes / total)


def test_layouts_left_out_of_training_are_read_right():
    pages = labelled_pages()
    n, right, count = len(pages) // 4, 0, 0
    for fold in range(5):
        model = fit_text_model([Page(p, "main") for i, p in enumerate(pages) if i % n % 5 != fold])
        for held_out in (Page(p, "main") for i, p in enumerate(pages[:n]) if i % 5 == fold):
            found = model.messages(Forest.of([held_out]))[0][:, 1] >= 0.5
            hits = [f == label for f, label, text in zip(found, held_out.labels, held_out.text) if text]
            right, count = right + sum(hits) / len(hits), count + 1
    assert right / count > 0.8  # Some layouts have no second one like them.
