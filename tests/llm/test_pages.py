"""Main text of made-up pages: what stays, what goes, and what only a site's other pages give away."""

from hirelens.llm.pages import PageParser, extract_main_text

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north".split()


def line(i, n=9):
    return " ".join(WORDS[(i * (k + 3) + k * k) % len(WORDS)] + str(i) for k in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, url, html, "clash") for i, (url, html) in enumerate(rows)],
                                 "page_id long, url string, html string, text string")


def test_article_without_its_surroundings(spark):
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div>
    <article><h1>Caf&eacute;  &amp;amp; more</h1><p><b>First
    part.<br><p>Second <i>part</i> &lt;ok&gt; 1 < 2</p><div class="cookie-notice"><p>Cookies</p></div>
    <ul><li>one<li>two</ul><!-- <p>gone</p> --><form>Mail <input name=x> <p>Send</p></form>
    <section id="comments"><p>Nice!</p></section><p>Last.</article><aside>More</aside><footer>&copy; x</footer></body></html>"""
    rows = extract_main_text(table(spark, [("http://a.example/1", html)])).collect()
    assert rows[0].text.split("\n\n") == ["Caf\xe9 &amp; more", "First part.", "Second part <ok> 1 < 2", "one", "two", "Last."]


def test_articles_in_elements_with_misleading_classes(spark):
    article = "<article><header class='entry-header'><h1>Title</h1></header><p>First part.</p></article>"
    comments = "<div id=comments><article class=comment><p>A long answer to what the first part says</p></article></div>"
    pages = [f"<div class='content has-sidebar'>{article}</div>", f"<div class=no-sidebar>{article}{comments}</div>",
             f"<div class=sidebar>{article}</div><p>Imprint</p>", f"<form id=all><div>{article}</div></form>",
             f"<form><main><h1>Title</h1><p>First part.</p>{comments}</main></form>",
             "<div class=story-header><h1>Title</h1></div><p>First part.</p><div class=related><article>More</article></div>"]
    rows = extract_main_text(table(spark, [(f"http://{i}.example/", p) for i, p in enumerate(pages)])).collect()
    assert {r.page_id: r.text for r in rows} == dict.fromkeys(range(len(pages)), "Title\n\nFirst part.")


def test_repeated_branches_of_a_site_go(spark):
    page = lambda i: (f"http://b.example/{i}", f"<div class=x1><p>Read our daily letter</p></div><div class=x2><p>{line(i)}</p>"
                      f"<p>{line(i + 100)}</p></div><div class=x3>All rights reserved</div>")
    rows = extract_main_text(table(spark, [page(i) for i in range(20)])).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"{line(i)}\n\n{line(i + 100)}" for i in range(20)}


def test_copies_of_an_article_stay(spark):
    page = lambda i: ("http://c.example/", f"<article><h1>{line(i % 9)}</h1><p>{line(i % 9, 30)}</p></article>")
    rows = extract_main_text(table(spark, [page(i) for i in range(60)])).collect()
    assert all(r.text == f"{line(r.page_id % 9)}\n\n{line(r.page_id % 9, 30)}" for r in rows)


def test_a_page_stored_many_times_keeps_its_text(spark):
    page = lambda i: (f"http://d.example/{i}", f"<div><h1>{line(1)}</h1><p>{line(2, 30)}</p></div>")
    rows = extract_main_text(table(spark, [page(i) for i in range(40)])).collect()
    assert [r.text for r in rows] == [f"{line(1)}\n\n{line(2, 30)}"] * 40


def test_odd_pages(spark):
    pages = [None, "", "  ", "plain text", "<p", "<<<>>>", "<!-- open", "</p></div>x", "<p>" * 3000 + "deep", "<div>" * 500 + "a"]
    rows = {r.page_id: r.text for r in extract_main_text(table(spark, [(None, p) for p in pages])).collect()}
    assert [rows[i] for i in (0, 1, 2, 3, 7, 8, 9)] == ["", "", "", "plain text", "x", "deep", "a"]
    assert extract_main_text(table(spark, [(None, None)]).limit(0)).count() == 0
    assert PageParser().parse('<a title="x>y">z</a>')[0][3] == "z"


def test_headings_that_all_articles_share_stay(spark):
    page = lambda i: (f"http://e.example/{i}", f"<article><h1>{line(i)}</h1><h2>Ingredients</h2><p>{line(i + 50)}</p>"
                      f"<h2>Method</h2><p>{line(i + 100)}</p></article><div>All rights reserved</div>")
    rows = extract_main_text(table(spark, [page(i) for i in range(20)])).collect()
    assert {r.page_id: r.text for r in rows} == {i: "\n\n".join(
        [line(i), "Ingredients", line(i + 50), "Method", line(i + 100)]) for i in range(20)}


def test_marked_elements_end_where_they_end(spark):
    pages = ['<p>One <span class="share">Share <span>on</span> Facebook now</span>two</p>',
             '<p>One</p><div class="post-comments">Nice</div><div id="comment-1">Good</div><div class="advertisement-box">Buy</div><p>two</p>',
             '<article><p>One two</p></article><article><p>More</p></article>',
             '<main><p>One</p><article><p>two</p></article><article><a href=x>A</a></article></main>',
             '<p>One <b>two</p><p></b></p>']
    rows = extract_main_text(table(spark, [(f"http://{i}.example/", p) for i, p in enumerate(pages)])).collect()
    assert all(" ".join(r.text.split()) == "One two" for r in rows), rows
