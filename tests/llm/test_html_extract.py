"""Wrapper inference and main texts, on pages made up for the tests."""

import random

import pytest

from tallyspark.llm.html_extract import align, extract, fold, main_texts, parse


def _page(rng, i):
    """A page and its article's blocks."""
    words = lambda n: " ".join(rng.choice(["red", "blue", "é&amp;t", "x &lt; y", "long", "tail"]) for _ in range(n))
    blocks = [words(rng.randint(1, 30)) for _ in range(rng.randint(1, 6))]
    body = "".join(rng.choice(["<p>{}</p>", "<p><b>{}</b>", "<p class=x>{}\n</p>\n"]).format(b) for b in blocks[1:])
    notice = "<div class='cookie-notice'><p>We use cookies</p></div>" if i % 3 else ""
    comments = f"<section id=comments><h3>{i} comments</h3><p>{words(5)}</p></section>" if i % 2 else ""
    page = f"""<!DOCTYPE html><html><head><title>{words(3)}</title><style>p{{}}</style><script>var t="</p><p>no";</script></head>
        <body class="with-sidebar"><header><a href=/>Site</a></header><nav><ul><li><a href=/>{words(1)}</a></li><li><a>b</a></ul></nav>
        {notice}<!-- <p>no</p> --><div class="ad">{words(4)}</div><article><h1>{blocks[0]}</h1><div>Written by the staff</div>{body}
        <form><p>Your mail</p></form>{comments}</article><aside><p>{words(8)}</p></aside><footer>&copy; {words(2)}</footer></body></html>"""
    text = "\n".join(b.replace("&amp;", "&").replace("&lt;", "<") for b in [blocks[0], "Written by the staff", *blocks[1:]])
    return page, text


def test_articles_are_found_whole(spark):
    rng = random.Random(0)
    made = [(i, f"https://{'hot' if i % 3 else 'b'}.example/{i}", *_page(rng, i)) for i in range(90)]
    rows = [(i, url, page, "x") for i, url, page, _ in made]
    odd = [(100, None, None, "x"), (101, "https://hot.example/", "", "x"), (102, "no url", "<p>a<p>b &nbsp; c", "x"),
           (103, "https://hot.example/", "<div>" * 300 + "deep < text", "x"), (104, "https://c.example", "plain <b>te</b>xt", "x")]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string, html string, text string").repartition(7)
    found = {r.page_id: r for r in main_texts(pages).collect()}
    assert {i: found[i].text for i, *_ in made} == {i: text for i, _, _, text in made}
    assert [found[i].text for i in range(100, 105)] == ["", "", "a\nb c", "deep < text", "plain text"]
    assert all(r.n_chars == len(r.text) for r in found.values()) and len(found) == len(rows + odd)
    assert main_texts(pages.limit(0)).collect() == []


def test_copies_of_a_page_keep_their_text():
    shell = "<body><div>Standing line</div>{}</body>"
    copy = shell.format("<h2>Summary</h2><p>copied words</p>")
    pages = [copy] * 12 + [shell.format(f"<section>news {i}</section>") for i in range(12)]
    wrapper = fold(parse(pages[0]))
    for page in pages[1:]:
        wrapper = align(wrapper, fold(parse(page)))
    assert extract(copy, wrapper) == "Summary\ncopied words" and extract(pages[-1], wrapper) == "news 11"


@pytest.mark.parametrize("page", [
    "<form><article>{}</article></form>", "<dialog><main>{}</main></dialog>", "<body><form><nav>menu</nav>{}</form></body>",
    "<body class='has-sidebar'>{}</body>", "<body class=login>{}</body>", "<body><div class='has-sidebar'>{}</div></body>",
    "<article><div class='long-form'>{}</div></article>", "<article class='widget'>{}</article>", "<head><body>{}",
    "<body>{}<div class='cookie-notice'>Cookies</div><div id=sidebar>More</div></body>",
    "<article>{}<article class=comment>Me too</article></article><aside><article>Other news</article></aside>",
    "<div>{}</div><footer>" + "A long legal text. " * 9 + "</footer>"])
def test_elements_around_the_article_stay(page):
    page = page.format("<h1>Title</h1><p>Some longer text of the page.</p>")
    assert extract(page, fold(parse(page))) == "Title\nSome longer text of the page."


def test_wrapper_has_slots_repeats_and_options():
    a = fold(parse("<ul><li>1<li>2</ul><h2>x</h2><p>a</p><h2>y</h2><p>b</p><div>same</div>"))
    b = fold(parse("<ul><li>1</ul><h2>z</h2><p>c</p><hr><div>same</div>"))
    wrapper = align(a, b)
    assert [(p.name, p.many, p.maybe) for p in wrapper] == [
        ("ul", False, False), ("(h2 p)", True, False), ("hr", False, True), ("div", False, False)]
    assert wrapper[0].parts[0].many and wrapper[0].parts[0].parts[0].text is None
    assert wrapper[3].parts[0].text == "same" and wrapper[3].parts[0].pages == 2


@pytest.mark.parametrize("page", ["<", "<a", "</p></p>", "<!--", "<script>x", "<p a='>'>t</p", "<td>x<tr>y", "&#0;&#xffffff;"])
def test_broken_markup_is_read(page):
    assert isinstance(extract(page, fold(parse(page))), str)


@pytest.mark.parametrize("inner, text", [
    ("<svg-icon name=a></svg-icon>", ""), ("<svg/>", ""), ("<svg viewBox='0 0 1 1' />", ""), ("<script src='a.js'/>", ""),
    ("<title-bar>bar</title-bar>", "bar"), ("<object-view/>", ""), ("<svg><title>Icon</title><text>42 km</text></svg>", "42 km"),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding=tex>x=2</annotation></math>", "x=2"),
    ("<ul><li><a href=1>First source</a><li><a href=2>Second source</a></ul>", "First source\nSecond source")])
def test_all_text_of_an_article_stays(inner, text):
    page = f"<article><p>Before.</p><div>{inner}</div><p>After.</p></article>"
    assert extract(page, fold(parse(page))) == "\n".join(filter(None, ["Before.", text, "After."]))


@pytest.mark.parametrize("around", ["{}", "<article>{}</article>"])
def test_deep_pages_are_read_in_order(spark, around):
    levels = 5_000
    page = around.format("<div>in " * levels + "<nav><p>menu</p></nav><article><h1>Title</h1><p>core</article>" + "out</div>" * levels)
    rows = [(i, "https://deep.example/", page, None) for i in range(2)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, x string").repartition(2)).collect()
    expected = ["Title", "core"] if around == "{}" else ["in"] * levels + ["Title", "core"] + ["out"] * levels
    assert [row.text.split("\n") for row in found] == [expected] * 2


@pytest.mark.parametrize("neighbours", [3, 6, 9, 40])
def test_unchanging_text_goes_at_any_number_of_pages(neighbours):
    pages = [f"<div>All rights reserved</div><div><p>Story {i} begins</p><p>and ends at {i * i}</p></div>" for i in range(neighbours)]
    wrapper = fold(parse(pages[0]))
    for page in pages[1:]:
        wrapper = align(wrapper, fold(parse(page)))
    assert extract(pages[2], wrapper) == "Story 2 begins\nand ends at 4"
