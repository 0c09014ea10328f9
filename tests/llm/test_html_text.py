"""Main text of pages in several layouts, and the vote among a host's pages. All pages are made up for the test."""

import random
import tracemalloc

from pyspark.sql import functions as F

from affinity.llm import html_text

PROSE = ["The river runs & bends, “slowly”.", "Nothing else was said that day in the valley below the hills.", "It rained."]
HEAD = ("<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t='</p><p>no</p>';</script></head><body>"
        "<header class='site-header'><h2>Site</h2></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>More</a></ul></nav>")
TAIL = "<aside>Side</aside><form><p>Your name</p></form><section id=comments><p>First! Great read, thanks for it all.</p></section><footer>&copy; x</footer>"
ARTICLE = ("<h1>A   title</h1><p><b>The river runs &amp; bends, &#8220;slowly&rdquo;.<br><p>Nothing else was said\n that day in the "
           "valley below the hills.</p><div class='ad-box'>Buy</div><p>It <i>rained</i>.")
WANT = "A title\n" + "\n".join(PROSE)


def test_layouts():
    for before, after in (("<article>", "</article>"), ("<main><div class='post post-17'>", "</div></main>"),
                          ("<div id=content><div class=cookie-notice>We use cookies here.</div>", "</div>"), ("<table><tr><td>", "</td></tr></table>")):
        page = html_text.Page(HEAD + before + ARTICLE + after + TAIL)
        assert page.text_in(page.path(page.best()[0])) == WANT
    for html in (None, "", "<", "<p", "<!-- -->", "<b></b></div></p>"):
        assert html_text.Page(html).text_in(None) in ("", "<", "<p")
    assert html_text.Page("plain text &amp more").text_in("/html") == "plain text & more"


def own_text(html):
    page = html_text.Page(html)
    return page.text_in(page.path(page.best()[0]))


def test_names_alone_drop_no_article():
    body = "<p>" + PROSE[1] + "</p><p>It <i>rained</i> on.</p>"
    want = PROSE[1] + "\nIt rained on."
    for start, end in (("<article class='post category-social'>", "</article>"), ("<article class='post tag-search'>", "</article>"),
                       ("<div class='post category-comments'>", "</div>"), ("<div class='elementor-widget-text-editor'>", "</div>"),
                       ("<div class=right-sidebar><h1>", "</h1></div>")):
        assert own_text(HEAD + start + body + end + TAIL).split("\n")[-2:] == want.split("\n")
    parts = "".join(f"<div class='elementor-widget elementor-widget-text'><p>{x}</p></div>" for x in PROSE)
    share = "<div class='elementor-widget elementor-widget-share'>Send it</div>"
    assert own_text(HEAD + parts + share + TAIL).split("\n") == [x.replace("&amp;", "&") for x in PROSE]
    # side matter that is longer than the article stays out, a short article on the host's path stays in
    long = "<p>" + "We all liked this one a lot. " * 40 + "</p>"
    assert own_text(f"<div class=post>{body}</div><div class=comments>{long}</div>") == want
    assert html_text.Page(f"<div class=share-box>Brief.</div><div class=x><p>{PROSE[1]}</p></div>").text_in("/div.share-box") == "Brief."
    assert own_text(f"<div><p>One <a class=popup href=x>two</a> {PROSE[1]}</p></div>").endswith(PROSE[1])


def test_titles_leads_and_ends_belong_to_the_article():
    long = " ".join([PROSE[1]] * 20)
    parts = f"<h1>Title</h1><p>Lead</p><div class=entry-content><p>{long}</p></div><p>End</p>"
    legal = "<div class=x1><p>All prices include tax.</p></div>"
    for before, after in (("<article>", "</article>"), ("<main>", "</main>"), ("<div id=content>", "</div>"),
                          ("<main><h1>Title</h1><article>", "</article></main>")):
        want = ["Title"] * (before + parts).count("<h1>") + ["Lead", long, "End"]
        page = HEAD + before + parts + after + legal + TAIL
        assert own_text(page).split("\n") == want
        # the host's path holds next to nothing here
        assert html_text.Page(page).text_in("/html/body/div.x1").split("\n") == want


def test_page_in_one_form():
    body = "<h1>Title</h1>" + "".join(f"<p>{x}</p>" for x in PROSE[1:])
    controls = "<label>Name <input></label><select><option>One</select><textarea>Old</textarea><button>Send</button>"
    for before, after in (("<form action=page.aspx>", "</form>"), ("<form><div class=content>", "</div></form>")):
        assert own_text(f"<body>{before}{controls}{body}{after}<form><p>Your e-mail</p></form></body>").split("\n") == ["Title", *PROSE[1:]]


def test_headers_and_discussions():
    body = "".join(f"<p>{x}</p>" for x in PROSE[1:])
    talk = "<ol class=discussion><li><p>First! Great read, thanks for it all, and for the pictures of the valley too.</p></li></ol>"
    assert own_text(f"{HEAD}<main><header><h1>Title</h1></header>{body}</main>{talk}").split("\n") == ["Title", *PROSE[1:]]
    assert own_text(f"{HEAD}<main><header><h1>Title</h1></header><article>{body}</article>{talk}</main>").split("\n") == ["Title", *PROSE[1:]]


def test_deep_nesting_takes_little_memory():
    html = "<div class=layer>" * 20_000 + f"<p>{PROSE[1]}</p>" + "</div>" * 20_000
    tracemalloc.start()
    assert own_text(html) == PROSE[1]
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()


def test_host_vote_finds_short_articles(spark):
    rng = random.Random(2)
    rows = []
    for i in range(60):
        own = " ".join(rng.choices(["stone", "water", "light", "field"], k=3 if i % 6 == 0 else 200))
        legal = "<div class=x1><p>All prices include tax and may change at any time without further word from us.</p></div>"
        rows.append((i, f"https://www.example.com/{i}", f"<body><div class=x{i % 2 + 2}><p>{own}</p></div>{legal}</body>".replace("x2", "x3"), own))
    rows += [(100, None, "<p>alone</p>", "alone"), (101, "odd url", None, ""), (102, "https://www.example.com/z", "", ""), (0, *rows[0][1:])]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string").withColumns({"host": F.lit(1), "path": F.lit(2)})
    got = html_text.extract_text(df.drop("text").withColumn("text", df["page_id"])).collect()
    assert sorted((r.page_id, r.text) for r in got) == sorted((i, t) for i, _, _, t in rows)
    assert html_text.extract_text(df.limit(0)).collect() == []
