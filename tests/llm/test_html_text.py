import time

import pytest

from orbweave.llm import html_text

LONG = "A sentence of the article that goes on for a while, with some detail and no links at all."
# made up for the test: boilerplate of all kinds around and within an article, and broken markup
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav><!-- <p>no</p> -->
<div class="ad-banner">Buy now</div><aside>Related stories</aside><div class="cookie notice">We use cookies</div>
<article><h1>The &lt;title&gt;</h1><p><b>{LONG}
  Tom &amp; Ann &#233;&nbsp;x<br><p>Short.</p><form><p>Your mail</p></form><p>{LONG}</p>
<div class="ad">Advert in the text</div><p>The end</p></article>
<section id="comments"><p>{LONG} says a reader</p></section><footer><p>&copy; 2020 Someone</p></footer></body></html>"""


def test_article_without_boilerplate():
    assert html_text.main_text(PAGE).split("\n\n") == ["The <title>", f"{LONG} Tom & Ann é x", "Short.", LONG, "The end"]


@pytest.mark.parametrize(
    "before,after",
    [
        ('<body class="post has-sidebar">', "</body>"),
        ('<body class="single comments-open sidebar">', "</body>"),
        ('<body><form id="aspnetForm" action="/">', "</form></body>"),
        ('<body><div class="layout sidebar-right">', "</div></body>"),
    ],
)
@pytest.mark.parametrize("tag", ['article class="post comments-open"', 'article class="entry share"', "main", "div"])
def test_names_around_the_whole_page_do_not_hide_its_text(before, after, tag):
    # made up for the test: an article with more comments than text of its own, within a layout named after its sidebar
    text = "".join(f"<p>{LONG} {i}</p>" for i in range(6))
    comments = f'<div id="comments">{"".join(f"<article class=comment-body><p>{LONG} says reader {i}</p></article>" for i in range(9 if tag != "div" else 3))}</div>'
    page = f"<html>{before}<nav><a href=/>Home</a></nav><{tag}>{text}</{tag.split()[0]}>{comments}<div class=sidebar><p>{LONG} Advert</p></div>{after}</html>"
    assert html_text.main_text(page).split("\n\n") == [f"{LONG} {i}" for i in range(6)]


def test_formulas_and_embedded_objects_keep_their_text():
    page = f"<article><p>{LONG} Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><object data=a.svg><p>{LONG} As text.</p></object></article>"
    assert html_text.main_text(page).split("\n\n") == [f"{LONG} Here x=2 holds.", f"{LONG} As text."]


def test_names_from_titles_and_within_text_do_not_remove_it():
    # made up for the test: ids made from titles, a highlighted comment in code, a marked link and word within sentences
    page = f"""<article><h2 id="related-work">Related work</h2><p>{LONG}</p><h2 id=how-to-search>How to search</h2><p>{LONG}</p>
    <section id="notice-periods"><p>{LONG}</p></section><pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>
    <p><a class="share" href=/s>The share</a> of votes <span class="promoted">rose</span> again. {LONG}</p></article>
    <div id="comments"><p>{LONG}</p></div><div id="main-nav"><p>{LONG}</p></div><div><span class="ad">Buy this now</span></div>"""
    assert html_text.main_text(page).split("\n\n") == ["Related work", LONG, "How to search", LONG, LONG, "x = 1 # one", f"The share of votes rose again. {LONG}"]


@pytest.mark.parametrize("length", [1, 2, 5])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_short_article_in_a_form_around_the_page(length, tag):
    text = " ".join([LONG] * length)
    page = f"<body><form action=/><nav><a href=/>Home</a></nav><{tag}><h1>A title</h1><p>{text}</p></{tag}></form><div class=cookie>We use cookies</div></body>"
    assert html_text.main_text(page) == f"A title\n\n{text}"
    assert html_text.main_text("<body><div class=cookie>We use cookies</div></body>") == ""


def test_time_grows_with_the_page():
    page = "".join(f"<div><p>{LONG} {i}</p></div><nav><ul><li>Menu {i}</li></ul></nav>" for i in range(8000))
    started = time.process_time()
    assert html_text.main_text(page).count("\n\n") == 7999
    assert time.process_time() - started < 20


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, "u", ""), (3, None, "plain text without any markup that is long enough to count as content"), (4, "u", "<p>" * 3000 + "<'\"" * 500)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in html_text.extract(pages).collect()}
    assert len(got) == 4 and got[1].text == got[2].text == "" and got[3].text == rows[2][2]
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_minimum_cut_is_the_cheapest_labelling():
    import itertools
    import random

    rng = random.Random(5)
    for _ in range(40):
        scores = [rng.uniform(-3, 3) for _ in range(7)]
        edges = [(i, i + 1, rng.random()) for i in range(6)] + [(0, 4, rng.random()), (2, 6, 1.5)]

        def cost(kept):
            return sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k) + sum(w for a, b, w in edges if kept[a] != kept[b])

        best = min(map(cost, itertools.product([False, True], repeat=7)))
        assert abs(cost(html_text.minimum_cut(scores, edges)) - best) < 1e-6
