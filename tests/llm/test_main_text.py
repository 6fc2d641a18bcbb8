"""Main text of small pages made up for the tests."""

from __future__ import annotations

from coinframe.llm.main_text import extract_main_text, learn_tag_scores, main_text, tag_counts, tag_scores

LONG = "These are plenty of words that make up the long story of this page. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- ad --><div class="ad">Buy this now</div>
<article><header><h1>A &amp; B</h1></header><p><b>First</b>ly,\n a  line<br>goes on.<p>{LONG}</p><div class="cookie-notice"><div>We use cookies</div></div>
<ul><li>one</li><li>two &lt;3</li></ul><section id="comments"><p>A reader says</p></section></article>
<aside>Aside text</aside><footer>&copy; Footer words here</footer></body></html>"""
WANT = ["A & B", "Firstly, a line goes on.", LONG.strip(), "one", "two <3"]


def test_marked_article():
    assert main_text(PAGE, {}).split("\n\n") == WANT


def test_learned_scores_find_an_unmarked_article():
    scores = tag_scores({"p": (50, 2), "li": (2, 60), "div": (3, 90), "body": (0, 20)})
    page = f'<body><div>Some menu</div><div><li>x</li><li>y</li></div><p>{LONG}<p>{LONG}</p><div><li>last</li></div><div>end</div>'
    assert main_text(page, scores).split("\n\n") == [LONG.strip()] * 2
    assert all(score < 0 for score in scores.values())
    assert not tag_counts(page) and tag_counts(PAGE)[("li", False)] == 2


def test_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "just words"), (3, "u", "just words"), (None, "u", "<p"), (4, "u", "a < b"), (5, "u", "<div>" * 50_000 + "x" * 100_000), (6, "u", PAGE)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = [r.text for r in extract_main_text(pages, learn_tag_scores(pages)).collect()]
    assert got[:4] == ["", "", "just words", "just words"] and got[5] == "a < b"
    assert got[6] == "x" * 100_000 or got[6] == ""
    assert got[7].split("\n\n") == WANT
    assert extract_main_text(pages.limit(0), {}).count() == 0


def test_left_out_elements_without_end_tag():
    pages = {
        f'<article><p class="notice">Old news<p>{LONG}<p>{LONG}</article>': [LONG.strip()] * 2,
        f'<article><p class="notice">Old <b>news</b></p><p>{LONG}</article>': [LONG.strip()],
        f'<article><ul><li class="ad">Buy<ul><li>this<li>now</ul>today<li>one<li class="ad">Buy</ul><p>{LONG}</article>': ["one", LONG.strip()],
        f'<article><table><tr><td class="ad">Buy<table><tr><td>this</table><td>one<tr class="ad"><td>now</table>{LONG}</article>': ["one", LONG.strip()],
        f'<article><div><p class="ad">Buy</div>{LONG}</article>': [LONG.strip()],
        f'<article><p>An icon <svg class="x"/>here<p>{LONG}<svg><path/></svg></article>': ["An icon here", LONG.strip()],
    }
    for page, want in pages.items():
        assert main_text(page, {}).split("\n\n") == want, page
