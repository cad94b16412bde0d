import html
import re

import pytest

from callflow.llm import extraction, jobs
from support import table_dir

NONE = frozenset()


def test_articles_of_all_pages(spark):
    folder = table_dir("sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = jobs.page_articles(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        inner = re.search(r"<article>(.*?)</article>", pages[r.page_id], re.DOTALL)[1]
        want = " ".join(html.unescape(re.sub(r"<[^>]+>", "", re.sub(r"<(/?(p|h1|br))>", " ", inner))).split())
        assert (r.text, r.n_chars) == (want, len(want))


@pytest.mark.parametrize("page,text", [
    ("", ""), ("plain &lt;text&gt;", "plain <text>"), ("<p>a<b>b</b>c<p>d<br>e", "abc d e"),
    ("<body><header>Site</header><div>One</div><aside>no</aside><div class='cookie-notice'>no</div>two</body>", "One two"),
    ("<article><header><h1>T</h1></header>x<form>f</form><div id=comments><p>hi</div><p>y</article><p>after", "T x y"),
    ("<script>if (a<b) x='</p>';</script>a<!-- <p>no --> b<style>p{}</style>", "a b"),
    ("<div hidden>no</div><div style='display: none'>no</div><p title='a>b'>yes", "yes"),
    ("<main><ul><li>1<li>2</ul><table><tr><td>a<td>b</table></main>", "1 2 a b")])
def test_pages(page, text):
    assert extraction.article(page, NONE) == text


def test_repeated_branches_of_a_site_are_cut(spark):
    page = "<html><body><div class=top>Our shop since 1990</div><div class=story><p>Story {0} {0}</p></div></body></html>"
    rows = [(k, f"http://shop.example/{k}", page.format(k)) for k in range(30)]
    rows += [(99, "http://other.example/", page.format(99))]  # a single page gives no evidence
    got = {r.page_id: r.text for r in extraction.extract_articles(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {**{k: f"Story {k} {k}" for k in range(30)}, 99: "Our shop since 1990 Story 99 99"}


def test_copied_articles_are_not_furniture(spark):
    page = "<html><body><div class=top>Our shop</div><div class=story><h1>News</h1><p>Story {0} is told here at length</p></div>{1}"
    stories = [0] * 90 + list(range(1, 11))  # one story has 90 copies
    rows = [(k, f"http://shop.example/{k}", page.format(n, "")) for k, n in enumerate(stories)]
    rows += [(200 + k, "http://copies.example/", page.format(0, "")) for k in range(3)]
    rows += [(300 + k, "http://stamped.example/", page.format("again and again " * 9, f"<i>{k}</i>")) for k in range(3)]
    got = {r.page_id: r.text for r in extraction.extract_articles(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(f"Story {n} is told here at length" in got[k] for k, n in enumerate(stories))
    assert all("Story 0 is told" in got[200 + k] and "again and again" in got[300 + k] for k in range(3))
    assert "Our shop" not in got[95]


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "x", "<p>a"), (2, "http://", "<"), (3, "http://a/", "<p>" * 5000 + "end")]
    df = spark.createDataFrame([(*r, "host", 1) for r in rows], "page_id int, url string, html string, host string, salt int")
    got = extraction.extract_articles(df).collect()
    assert sorted(r.text for r in got) == ["", "", "<", "a", "end"]
    assert extraction.extract_articles(df.where("false")).count() == 0


def test_names_that_are_no_furniture():
    """Made-up pages whose classes and ids only sound like furniture, and a comment that is an article of its own."""
    for page, want in [
            ('<div class="layout has-sidebar"><article><p>Text.</p></article></div>', "Text."),
            ('<div class="no-comments"><article>Text.</article><div class="comments">Nice!</div></div>', "Text."),
            ('<article><h1 id="search">Search trees</h1><h2 id="related-work">Related work</h2><p>Text.</p></article>',
             "Search trees Related work Text."),
            ('<article>Text.</article><article class="comment">Nice!</article>', "Text."),
            ("<article><p title=it's>Text.</p><p title='a > b' class=\"x\">More.</p></article>", "Text. More.")]:
        assert extraction.article(page, frozenset()) == want
