"""Article extraction from made-up pages."""

from __future__ import annotations

from routelake.llm.html_text import Page, extract_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="wrap-{n}"><div class="post-body p{n}"><h1>Title &amp; {n}</h1><p>First   <b>bold</b>&nbsp;text &lt;here&gt;<br>goes on
<p>Second<!-- no --> one, {body}<div class="ad">Buy</div><form>Mail <input></form></div>
<aside>More</aside><div id="comments-2"><p>{comments}</div></div><footer>&copy; me"""


def test_text_of_the_host_template(spark, prose):
    pages = [(i, "http://www.Site.example/a?x", PAGE.format(n=i, body=prose(i, 60), comments=prose(50 + i, 200))) for i in range(8)]
    short = PAGE.format(n=9, body="short", comments="") .replace("<aside>More", '<div class="extra"><p>' + prose(77, 90) + "</div><aside>More")
    rows = [*pages, (9, "http://site.example", None), (10, None, ""), (11, "x", "just text\n here"), (12, "http://www.site.example/b", short), (12, "http://www.site.example/b", short)]
    found = {}
    for row in extract_text(spark.createDataFrame([(*r, "p") for r in rows], "page_id long, url string, html string, path string")).collect():
        assert found.setdefault(row["page_id"], row["text"]) == row["text"]
    for i, _, _ in pages:
        assert found[i] == f"Title & {i}\nFirst bold text <here> goes on\nSecond one, {prose(i, 60)}"
    assert found[12] == "Title & 9\nFirst bold text <here> goes on\nSecond one, short"
    assert (found[9], found[10], found[11]) == ("", "", "just text here")


def test_broken_markup():
    read = {"<p>a</div>b": "a\nb", "a < b": "a < b", "<p": "", "x<!-- y": "x", "x<script>y": "x", "<li>a<li>b": "a\nb", "<a title='>'>c</a>": "c"}
    for source, text in read.items():
        page = Page(source)
        assert page.text(page.best()) == text
    assert Page("<b>" * 20_000 + "x").blocks == [(0, "x", 0)]
    assert Page("<div a=\"" * 20_000).blocks == []


def test_all_parts_of_an_article(prose):
    """The headline and further sections stand outside the longest container."""
    long, short = prose(1, 200), prose(2, 40)
    tags = "<p><a href=/t>tag</a> <a href=/u>other</a></p>"
    parts = {
        f'<article><h1><a href=/x>Title</a></h1><div class="entry-content"><p>{long}</div>{tags}</article>': f"Title\n{long}",
        f'<main><h1>Title</h1><div class="entry-content"><p>{long}</div></main>': f"Title\n{long}",
        f'<article><h1>Title</h1><div class="entry-content"><p>{long}</div><div class="more-content"><p>{short}</div></article>': f"Title\n{long}\n{short}",
        f'<div class="post"><p>{long}</div><div class="extra">x</div><div class="post"><p>{short}</div>': f"{long}\n{short}",
        f'<article><h1>One</h1><div class="text"><p>{long}</div></article><article><h1>Two</h1><div class="text"><p>{short}</div></article>': f"One\n{long}\nTwo\n{short}",
    }
    for source, text in parts.items():
        page = Page(f"<body><nav>Menu</nav>{source}<footer>me</footer></body>")
        assert page.text(page.best()) == text


def test_wrappers_around_the_article_are_read(prose):
    long, short = prose(1, 80), prose(2, 100)
    article = f"<article><h1>Title</h1><p>{long}</p></article>"
    plain = f"<div><h1>Title</h1><p>{long}</p></div>"
    extras = f'<div class="sidebar"><p>Side</p></div><div id="comments"><article><p>{short}</p></article></div>'
    for body in (article, plain):
        for start, end in (
            ('<div class="content no-sidebar">', "</div>"), ('<div class="has-sidebar">', "</div>"), ('<section id="page" class="sidebar-right">', "</section>"),
            ("<form action=/page.aspx><div>", "</div></form>"), ('<form><div class="sidebar-left">', "</div></form>"), ('<div aria-hidden="true">', "</div>"),
        ):
            for source in (f"{start}{body}{end}{extras}", f"{start}{body}{extras}{end}"):
                page = Page(f"<body><header>Site</header><nav>Menu</nav>{source}<footer>{short}</footer></body>")
                assert page.text(page.best()) == f"Title\n{long}", source[:60]


def test_extras_inside_an_article_stay_out(prose):
    """Adverts and forms, made up for the test, that are longer than the article."""
    for extra in ("<form>{}</form>", '<div class="ad">{}</div>', '<div class="site-footer">{}</div>', '<div class="post-comments">{}</div>', '<div class="widget-area">{}</div>'):
        assert Page(f"<p>Short text</p>{extra.format(f'<main>{prose(3, 50)}</main>')}").blocks[-1][1] == prose(3, 50)
        page = Page(f"<article><p>Short text</p>{extra.format(prose(3, 50))}</article>")
        assert page.text(page.best()) == "Short text"


def test_long_class_names_are_read_fast():
    for name in ("ad" + "-11111111" * 2000, "post-" * 9000, "ad-nav" * 5000):
        assert Page(f'<div class="{name}x">text</div>').blocks == [(1, "text", 0)]


def test_side_columns_stay_out_and_link_paragraphs_in(prose):
    """The side column has the same tags and classes as the article, digits aside."""
    long, side, linked = prose(1, 200), prose(2, 60), "See <a href=/r>the full report on the bridge</a>."
    for start, between, end in (
        ('<div class="row"><div class="col-md-8">', '</div><div class="col-md-4">', "</div></div>"),
        ("<div>", "</div><div>", "</div>"), ("<table><tr><td>", "</td><td>", "</td></tr></table>"),
    ):
        page = Page(f"<body><nav>Menu</nav>{start}<h1>Title</h1><p>{long}</p>{between}<p>About us {side}</p>{end}</body>")
        assert page.text(page.best()) == f"Title\n{long}"
    page = Page(f'<article><h1>Title</h1><div class="text"><p>{long}</div><section><p>{linked}</p><p><a href=/t>Tag</a></p></section></article>')
    assert page.text(page.best()) == f"Title\n{long}\nSee the full report on the bridge."


def test_text_that_a_host_repeats_is_not_the_article(spark, prose):
    about = prose(99, 150)
    rows = [(i, "http://a.example/", f"<body><div><p>{prose(i, 40)}</p></div><div><h2>About</h2><p>{about}</p></div>") for i in range(6)]
    rows += [(10 + i, "http://b.example/", f"<body><div><p>{about}</p></div>") for i in range(4)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: prose(i, 40) for i in range(6)} | {10 + i: about for i in range(4)}


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
