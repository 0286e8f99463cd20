"""Made-up web pages in common layouts, with their main text marked, to learn from.

``data-label="main"`` marks an element whose text is main text, ``data-label="side"`` a part
of it that is not. {12} stands for 12 words that end in a full stop, {=3} for 3 words without one.
What stands in square brackets comes many times.
"""

from __future__ import annotations

import random
import re

LAYOUTS = """
<header><a href="/">{=2}</a><nav><ul><li><a>{=1}</a></li><li><a>{=1}</a></li><li><a>{=2}</a></li></ul></nav></header>
<main data-label="main"><article><header><h1>{=7}</h1><p>{=4}</p></header><p>{40}</p><p>{70}</p><h2>{=3}</h2><p>{30}</p><ul><li>{8}</li><li>{=5}</li></ul></article></main>
<aside><h3>{=2}</h3><ul><li><a>{=6}</a></li><li><a>{=7}</a></li></ul></aside><footer><p>{=6}</p><a>{=1}</a></footer>

<nav><ul><li><a>{=1}</a></li><li><a>{=1}</a></li><li><a>{=1}</a></li></ul></nav><div class="ad">{9}</div>
<article data-label="main"><h1>{=8}</h1><p>{12}</p><p>{3}</p><p>{50}</p><p>{=1}</p></article><footer>{=9}</footer>

<div class="ad">{20}</div><nav><a>{=1}</a><a>{=2}</a></nav><article data-label="main"><h1>{=1}</h1><p>{=1}</p></article><footer>{14}</footer>

<div id="wrapper"><div id="header"><h1><a>{=2}</a></h1><p>{=5}</p></div><div class="menu"><ul><li><a>{=1}</a></li><li><a>{=2}</a></li></ul></div>
<div class="content" data-label="main"><h2>{=6}</h2><div><p>{60}</p><p>{25}</p><blockquote>{20}</blockquote><p>{45}</p></div></div>
<div class="sidebar"><h3>{=2}</h3><p>{18}</p><ul><li><a>{=4}</a></li></ul></div><div class="footer"><p>{=8}</p></div></div>

<table><tr><td><a>{=1}</a></td><td><a>{=1}</a></td><td><a>{=2}</a></td></tr></table>
<table data-label="main"><tr><td><p>{50}</p><p>{80}</p></td></tr></table><p><a>{=3}</a></p>

<div class="cookie-notice"><p>{22}</p><button>{=1}</button></div><div class="page"><div><a>{=2}</a><a>{=2}</a></div>
<div data-label="main"><h1>{=5}</h1><p>{35}</p><div class="advert" data-label="side"><p>{12}</p></div><p>{65}</p><p>{20}</p>
<form class="newsletter" data-label="side"><label>{=4}</label><p>{10}</p><button>{=1}</button></form><p>{40}</p></div>
<div class="related"><h3>{=2}</h3><div><a>{=7}</a></div><div><a>{=8}</a></div></div></div><footer><div>{=5}</div></footer>

<header><div class="logo">{=1}</div></header><article data-label="main"><h1>{=6}</h1><p>{45}</p><p>{55}</p><figure><figcaption>{9}</figcaption></figure><p>{15}</p>
<section class="comments" data-label="side"><h2>{=2}</h2><div><p>{=2}</p><p>{40}</p></div><div><p>{=2}</p><p>{25}</p></div></section></article><footer><p>{11}</p></footer>

<nav><ol><li><a>{=1}</a></li><li><a>{=2}</a></li></ol></nav><div class="post" data-label="main"><h1>{=4}</h1><p>{30}</p><p>{5}</p><pre>{=20}</pre><p>{28}</p></div>
<div id="comments"><h3>{=2}</h3><ul><li><div><p>{60}</p></div></li><li><div><p>{35}</p></div></li></ul><form><label>{=2}</label></form></div><div class="copyright">{=6}</div>

<body data-label="main"><h1>{=5}</h1><p>{40}</p><p>{70}</p><p>{12}</p><footer data-label="side">{=7}</footer></body>

<body><nav><a>{=1}</a><a>{=1}</a></nav><article data-label="main"><h1>{=2}</h1>[<p>{=2}</p>][<p>{3}</p>]</article><footer>{=9}</footer></body>

<body><div class="ad">{15}</div><article data-label="main"><h1>{=9}</h1>[<p>{=150}</p>]<p>{=1}</p></article><footer>{=9}</footer></body>

<body><div class="menu"><a>{=1}</a><a>{=1}</a></div><div data-label="main">[<p>{4}</p>]<p>{=30}</p></div><div class="footer">{=9}</div></body>

<div class="alert" role="alert">{15}</div><div class="story-body" data-label="main"><h1>{=9}</h1><p>{25}</p><aside data-label="side"><p>{14}</p></aside><p>{35}</p>
<table><tr><th>{=1}</th><th>{=2}</th></tr><tr><td>{=1}</td><td>{=3}</td></tr></table><p>{30}</p><nav data-label="side"><a>{=1}</a></nav></div><aside><p>{50}</p></aside>

<nav><ul><li><a>{=2}</a></li></ul></nav><main data-label="main"><h1>{=3}</h1><p><a>{=5}</a> {20}</p><p>{10} <a>{=12}</a></p><ul><li><a>{=4}</a></li><li>{14}</li></ul>
<dl><dt>{=1}</dt><dd>{16}</dd></dl></main><section class="promo"><h2>{=3}</h2><p>{30}</p></section><footer><ul><li><a>{=1}</a></li></ul></footer>

<header><h1>{=2}</h1><p>{=4}</p></header><article data-label="main"><h2>{=5}</h2><p>{30}</p><p>{20}</p></article><aside>{=3}</aside>

<body data-label="main"><p>{40}</p></body>

<header><p>{=3}</p><nav><a>{=1}</a></nav></header><div class="ads">{30}</div><footer><p>{20}</p></footer>
"""


def labelled_pages(copies: int = 4) -> list[str]:
    """Every layout a few times, filled with words of random length; the same in every run."""
    rng = random.Random(11)

    def words(found: re.Match) -> str:
        n = max(1, round(int(found[2]) * rng.uniform(0.5, 2)))
        text = " ".join("x" * rng.randint(2, 9) for _ in range(n))
        return text if found[1] else re.sub(r"((?:x+ ){9}x+) ", r"\1. ", text) + "."

    def times(found: re.Match) -> str:
        return found[1] * rng.choice([5, 50, 200])

    return [re.sub(r"\{(=?)(\d+)\}", words, re.sub(r"\[(.*?)\]", times, layout)) for _ in range(copies) for layout in LAYOUTS.strip().split("\n\n")]
