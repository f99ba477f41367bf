import pytest

from corescope.llm.page_text import Page, extract_text

LONG = "one two three four five six seven eight nine ten eleven twelve"


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>a<p>b&nbsp; \n c<br>d<!-- no end", "a\nb c d"),
    ("<script>var t='</p>';</script><style>p{}</style>", ""),
    (f"<body class='has-sidebar'><header>Site</header><nav><a href=/>Home</a></nav><article><header><h1>Title</h1></header><p><b>{LONG}"
     f"<p>{LONG}</p><ul><li>x<li>y</ul><div class='ad'>Buy</div></article><aside>{LONG}</aside><div id=comments><p>{LONG}</p></div>"
     "<footer>&copy; me</footer>", f"Title\n{LONG}\n{LONG}\nx\ny"),
    (f"<div id=wrap><div class=content><h1>T</h1><section><p>{LONG}</p></section><section><p>{LONG}</p></section></div>"
     "<div class=links>" + "<a href=x>l</a> " * 9 + "</div></div>", f"T\n{LONG}\n{LONG}"),
    ("<article><h1>This.</h1><p>This.</p></article><div class=ad>" + LONG + "</div>", "This.\nThis."),
    (f"<article><h2 id=related-work>Related work</h2><p>{LONG}</p><section id='search-methods'><h3 id=search>Search</h3><p>{LONG}</p></section>"
     f"<section id=comments><p>{LONG}</p></section><div id=share-price><p>{LONG}</p></div><div id=share>Share</div>"
     "<section id=related-pages>" + "<a href=x>l</a> " * 9 + "</section></article>", f"Related work\n{LONG}\nSearch\n{LONG}\n{LONG}\n{LONG}"),
    (f"<div role=main><h2><span id=Related_work>Related work</span></h2><div class=section id=search-methods><p>{LONG}</p></div><p>{LONG}</p></div>",
     f"Related work\n{LONG}\n{LONG}"),
    (f"<div><h2 id=related-work>Related work</h2><section id='search-methods'><p>{LONG}</p></section><p>{LONG}</p></div>",
     f"Related work\n{LONG}\n{LONG}"),
])
def test_article(html, text):
    assert Page(html).text() == text


ARTICLE = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
MENU = "<nav><a href=/>Home</a></nav><div class=sidebar><p>About us</p></div>"
COMMENTS = "<div class=comments>" + f"<article class=comment><p>{LONG} {LONG}</p></article>" * 30 + "</div>"


@pytest.mark.parametrize("html", [
    f"<div class='content-sidebar-wrap'>{MENU}<main>{ARTICLE}</main></div>",
    f"<div class='layout layout--with-sidebar'><article>{ARTICLE}</article>{MENU}</div>",
    f"<div class='page menu-closed'><article>{ARTICLE}</article>{COMMENTS}</div>",
    f"<main><div class='content-sidebar-wrap'><article>{ARTICLE}</article>{COMMENTS}</div></main>",
    f"<form id=aspnetForm>{MENU}<article>{ARTICLE}</article></form>",
    f"<form id=aspnetForm>{MENU}<div>{ARTICLE}</div></form>",
    f"<div class=content>{ARTICLE}</div>" + COMMENTS.replace("article", "div"),
])
def test_wrappers_named_after_other_parts(html):
    assert Page(html).text() == f"Title\n{LONG}\n{LONG}"


def test_deep_and_long_pages():
    assert Page("<div>" * 5000 + LONG).text() == LONG
    assert Page("<article>" + f"<p>{LONG}</p>" * 20_000).text().count("\n") == 19_999


def test_all_rows(spark):
    rows = [(1, "u", "<p>ä</p>", "x"), (1, "u", "<p>ä</p>", "x"), (None, None, None, None), (3, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(str, map(tuple, extract_text(pages).collect())))
    assert got == sorted(map(str, [(1, "u", "ä", 1), (1, "u", "ä", 1), (None, None, "", 0), (3, "v", "", 0)]))
    assert extract_text(pages.limit(0)).count() == 0
