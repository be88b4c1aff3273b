import time

import pytest

from marketlens.llm.main_text import blocks, extract


def test_keeps_articles_and_what_only_one_page_has(spark):
    notice = "this site is run by a made up company in a small town"
    page = "<html><title>t</title><nav><ul><li>menu</ul></nav><div class='ad'>buy <div>now</div></div>%s<p>{}</p><footer>end</footer>"
    rows = [
        (1, "http://a.example/1", page.format(notice) % "<article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>four</article>"),
        (2, "http://a.example/2", page.format(notice + " unique words") % "<article><p>A &lt; B</article><!-- x -->"),
        (3, None, None),
        (4, "http://b.example/", ""),
        (5, "http://c.example/", "<p>plain"),
    ]
    found = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\n\none two three\n\nfour", 2: "A < B\n\nunique words", 3: "", 4: "", 5: "plain"}


def test_finds_a_rare_notice_on_a_large_host(spark):
    notice = "<p>our made up office is closed on the last friday of may"
    rows = [(i, f"http://a.example/{i}", f"<article>text {i}</article>{notice if i in (7, 2900) else ''}") for i in range(3000)]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"text {i}" for i in range(3000)}


def test_skipped_elements_end_where_html_ends_them():
    def text(page):
        return [t for _, t in blocks(page)]

    assert text("<p class=notice>no <b>no</b><p>yes") == ["yes"]
    assert text("<p class=notice>no<div>yes</div>") == ["yes"]
    assert text("<div><p class=notice>no</div>yes") == ["yes"]
    assert text("<ul><li class=share>no<ul><li>no</ul>no<li>yes</ul>yes") == ["yes", "yes"]
    assert text("<ul><li class=share>no</ul><article>yes</article>") == ["yes"]
    assert text("<table><tr><td class=ad><p>no<td>yes</table>") == ["yes"]
    assert text("a<svg/>b<svg><path/><g>no</g></svg>c") == ["a", "b", "c"]
    assert text("<div class=ad><div/>no</div>no</div>yes") == ["yes"]
    assert text("<p>a <span class=ad>no <span>no</span></span>b") == ["a b"]


def test_copies_of_a_page_keep_their_text(spark):
    """All texts are made up for the test."""
    story = "once a small town had a long bridge over a slow river"
    other = "the baker next door sells bread and cakes every single day"
    notice = "this page is part of a made up site about small towns"
    texts = {1: f"{story} {notice}", 2: f"{story} {notice}", 3: f"{other} {notice}", 4: "one more sentence"}
    rows = [(i, "http://a.example/x", f"<p>{t}</p>") for i, t in texts.items()]
    rows += [(6, "http://b.example/", f"<p>{story}"), (7, "http://b.example/", f"<p>{story}"), (8, "http://b.example/", f"<p>{story}<p>and more")]
    found = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: story, 2: story, 3: other, 4: "one more sentence", 6: story, 7: story, 8: f"{story}\n\nand more"}


def test_only_whole_names_mark_side_elements():
    """The page is made up for the test."""

    def text(page):
        return [t for _, t in blocks(page)]

    assert text("<div class='site no-sidebar'><article>yes</article></div>") == ["yes"]
    assert text("<article><p class=with-ads>one<p class='share-price-news'>two</article>") == ["one", "two"]
    assert text("<div class='site-footer'>no</div><div id=cookie_notice>no</div>yes") == ["yes"]
    assert text("<div class=sidebar>no<article>yes<p>too</article>no</div>end") == ["yes", "too", "end"]
    assert text("<article>yes</article><div class=comments>no<article>no</article></div>") == ["yes"]
    assert text("<ul><li class=share>no<article>one<li>two<li class=share><article>no<li>three</ul>") == ["one", "two", "three"]
    assert text("<main>yes<article class=comment>no</article></main>") == ["yes"]
    assert text("<p title='a > b' data-id=ad>yes<a href=\"x\"\">too</a>") == ["yestoo"]


@pytest.mark.parametrize("part", ["<a ", "<!", "<a x='<a' ", "class=", "<a class='", "<b></i>", "<div><td></td>", "<p class=ad", "<li>", "</"])
def test_broken_markup_takes_time_in_proportion(part):
    start = time.process_time()
    blocks("<p>" + part * 100_000)
    assert time.process_time() - start < 5


def test_tables_without_rows_and_clashing_columns(spark):
    kind = "page_id long, url string, html string, host string, page string, text string"
    assert extract(spark.createDataFrame([], kind)).collect() == []
    rows = [(1, None, "<article>one", "h", "p", "t")] * 2 + [(2, None, "<p>" + "long text " * 300_000, None, None, None)]
    found = sorted((r.page_id, r.text) for r in extract(spark.createDataFrame(rows, kind)).collect())
    assert found == [(1, "one"), (1, "one"), (2, ("long text " * 300_000).strip())]
