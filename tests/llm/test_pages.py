"""Page texts and URL verdicts."""

from __future__ import annotations

from tidemark.llm.page_text import extract_text
from tidemark.llm.url_verdicts import judge_urls

PAGE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>{}"
        "<div class='comments'><p>First!</p></div><footer>&copy; x</footer></body></html>")


def test_article_text(spark):
    rows = [(1, "http://a.org/1", PAGE.format("<article><h1>Big &amp; small</h1><p>One <b>two</b>\n three<p>Four<br>five</article>")),
            (2, "http://a.org/2", PAGE.format("<article><header>By me</header><ul><li>x<li>y</ul></article>")),
            (3, "http://b.org/1", PAGE.format("<div id=c><h2>Plain</h2><p>Text in a plain element.</p><form>Mail</form></div>")),
            (4, None, None), (5, "x", ""), (6, "http://a.org/3", "<article><p>cut o")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Big & small\nOne two three\nFour five", 2: "By me\nx\ny", 3: "Plain\nText in a plain element.",
                   4: "", 5: "", 6: "cut o"}


def test_text_of_all_pages_is_left_out(spark):
    same = "A notice that every page of this host has, word for word and with more than eighty characters, version "
    page = "<body><div>Home News Contact</div><div><h2>{0}</h2><p>Story {0}.<p>" + same + "{0}</div><div>All rights</div></body>"
    rows = [(i, f"http://c.org/{i}", page.format(i)) for i in range(8)]
    rows += [(10 + i, f"http://d.org/{i}", "<body><div>Same text</div></body>") for i in range(4)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)).collect()}
    assert got == {i: f"{i}\nStory {i}.\n{same}{i}" for i in range(8)} | {10 + i: "Same text" for i in range(4)}


def test_articles_keep_what_they_share(spark):
    page = "<body><div>Home</div><article><h1>Weekly quiz</h1><p>Story {}</p><p>Free to share with a link.</p></article></body>"
    rows = [(i, f"http://g.org/{i}", page.format(i)) for i in range(6)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {i: f"Weekly quiz\nStory {i}\nFree to share with a link." for i in range(6)}


def test_plain_elements_keep_shared_paragraphs(spark):
    """Nothing but the differing text tells where the articles of this host are."""
    page = ("<body><div><div>Home</div><div>News</div></div><div><h1>Weekly quiz</h1><p>Story {0} is about {0}.</p>"
            "<div>Read more</div><p>Free to share with a link.</p></div><div><p>All rights</p></div></body>")
    rows = [(i, f"http://h.org/{i}", page.format(i)) for i in range(6)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {i: f"Weekly quiz\nStory {i} is about {i}.\nFree to share with a link." for i in range(6)}


def test_marking_words_do_not_drop_the_article(spark):
    pages = ["<body class='no-sidebar'><article><p>Story {}</article>", "<div class='content with-sidebar'><p>Story {}</div>",
             "<body><article class='post social'><p>Story {}</article>", "<div class='widget'><article>Story {}</article></div>",
             "<body><div class='menu'>Home</div><div class='widget'><p>Story {}</div>",
             "<div class='comments'><article>One</article><article>Two</article></div><div><p>Story {}</div>"]
    rows = [(10 * k + i, f"http://f{k}.org/{i}", page.format(i)) for k, page in enumerate(pages) for i in range(4)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {page: f"Story {page % 10}" for page, _, _ in rows}


def test_deeply_nested_page(spark):
    rows = [(i, f"http://e.org/{i}", "<div>" * 5000 + f"deep {i}") for i in range(2)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "deep 0", 1: "deep 1"}


def test_rules_and_templates(spark):
    urls = ["https://A.Example.org/es/1?x", "http://b.org", "http://b.org/en/", "https://example.org/en/12", "https://x.com/fr/2#t",
            "ftp://y.com/de/9", None, "no-url", "http://notexample.org/es/1"]
    urls += [f"http://z.com/de/{i}" for i in range(30)] + ["http://z.com/en/1"]
    got = [r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()]
    assert [(r["host"], r["path"], r["rule"]) for r in got[:9]] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("b.org", "", None), ("b.org", "/en/", "org/"),
        ("example.org", "/en/12", "example.org/en/1"), ("x.com", "/fr/2", "com/fr/"), ("y.com", "/de/9", "com/de/"),
        ("", "", None), ("", "", None), ("notexample.org", "/es/1", "org/")]
    assert got[0]["verdict"] == "block" and got[2]["verdict"] == "allow"
    assert got[-1]["verdict"] == "block"  # every labelled page of its host is blocked


def test_templates_of_one_host_differ(spark):
    """No rule fits the host; its branches are judged by those of other hosts."""
    urls = [f"http://h{i % 7}.com/{part}/{i}" for i in range(60) for part in ("de", "fr")]
    urls += ["http://u.net/de/5", "http://u.net/fr/5", "http://u.net/de/5"]
    pages = spark.createDataFrame([(i, url, "x", 1) for i, url in enumerate(urls)], "page_id long, url string, rule string, depth int")
    got = judge_urls(pages).orderBy("page_id").collect()
    assert len(got) == len(urls)
    assert [(r["rule"], r["verdict"], r["template"]) for r in got[-3:]] == [
        (None, "block", "/de/*"), (None, "allow", "/fr/*"), (None, "block", "/de/*")]
    assert judge_urls(pages.where("false")).count() == 0
