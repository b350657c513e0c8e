"""URL verdicts and page texts."""

from __future__ import annotations

from lexpulse.llm.html import extract_text
from lexpulse.llm.urls import UrlRule, judge_urls

RULES = [UrlRule("allow", "org"), UrlRule("block", "shop.org", "/es/"), UrlRule("block", "com", "/de/")]


def test_rules_and_list(spark):
    urls = [
        "https://a.ORG/x?q=1", "http://shop.org/es/1", "http://shop.org", "http://xshop.org/es/1", "https://b.com/de/",
        "https://www.bad.net/p/?utm_source=f&b=2&a=1#top", "http://bad.net/p?a=1&b=2", "http://bad.net/p?a=1", "no host", "", None,
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, block string")
    listed = spark.createDataFrame([("http://bad.net/p/?b=2&a=1",), ("http://a.org/x?q=1",), (None,)], "url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, listed, RULES).collect()}
    assert got == {
        0: ("a.org", "/x", "org/", "allow"),
        1: ("shop.org", "/es/1", "shop.org/es/", "block"),
        2: ("shop.org", "", None, "allow"),
        3: ("xshop.org", "/es/1", "org/", "allow"),
        4: ("b.com", "/de/", "com/de/", "block"),
        5: ("www.bad.net", "/p/", None, "block"),
        6: ("bad.net", "/p", None, "block"),
        7: ("bad.net", "/p", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("", "", None, "allow"),
    }
    assert judge_urls(pages.limit(0), listed, RULES).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_page_texts(spark):
    article = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><li>menu</nav><article><h1>A &amp; b</h1>"
        "<p>One <b>bold\n  word<p>Two<br>lines<div class='ad-box'>buy</div><section id=comments><p>first!</section></article>"
        "<form>send</form><footer>f</footer></body></html>"
    )
    # Without marked elements, only the repetition over the host's pages tells its frame from its content.
    plain = [f"<div class=q>Our house</div><div class=c><p>Story {i}</p><p>More of {i}</p></div>" for i in range(8)]
    rows = [(0, "http://a.org/1", article), (1, "http://a.org/2", None), (2, None, ""), (3, None, "<p>x"), (3, None, "<p>x")]
    rows += [(10 + i, f"http://b.org/{i}", html) for i, html in enumerate(plain)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r["page_id"], r["text"]) for r in extract_text(pages).collect())
    assert got[:5] == [(0, "A & b\n\nOne bold word\n\nTwo lines"), (1, ""), (2, ""), (3, "x"), (3, "x")]
    assert got[5:] == [(10 + i, f"Story {i}\n\nMore of {i}") for i in range(8)]
    assert extract_text(pages.limit(0)).count() == 0


def test_names_of_wrappers_do_not_remove_content(spark):
    story = lambda i: f"<p>Story {i} goes on for a while and a while</p>"
    side = "<div class=sidebar>Our house</div>"
    rows = [
        (0, "http://a.org/1", f"<div class='content has-sidebar'>{side}<article>{story(0)}</article></div>"),
        (1, "http://b.org/1", f"<form id=page>{side}<main>{story(1)}</main></form>"),
        (2, "http://c.org/1", f"<div class='content has-sidebar'>{side}<div>{story(2)}</div></div>"),
        (3, "http://d.org/1", f"<article>{story(3)}</article><aside><article>Read this too</article></aside>"),
        (4, "http://e.org/1", f"<main>{story(4)}<div id=comments><article class=comment-body>First!</article></div></main>"),
    ]
    rows += [(i, f"http://f.org/{i}", f"<p>Top</p><div class=social-page>{side}{story(i)}</div>") for i in range(5, 13)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert got == {i: f"Story {i} goes on for a while and a while" for i in range(13)}
