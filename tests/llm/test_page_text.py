"""Main text of small pages, and repeated runs against a plain search."""

from __future__ import annotations

import random
import time

from orderlake.llm import page_text as pt


def text(page):
    return "\n\n".join(pt.page_blocks(page)[0])


def test_article_without_furniture():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>no";</script></head>
    <body><header><h1>Site</h1></header><nav><ul><li><a href="/x">menu</a></ul></nav><!-- <p>gone</p> --><div class="ad">buy</div>
    <article><h1>A &amp; B&nbsp; C</h1><p><b>First<br>line  here<p>Second &lt;i&gt; <i>one</i>
    <div class="share-buttons"><div>share</div>me</div><ul><li>x<li>y</ul>
    <section id="comments"><article>great post</article></section><form>mail <input></form></article>
    <aside>side</aside><footer>&copy; me</footer></body></html>"""
    assert text(page) == "A & B C\n\nFirst line here\n\nSecond <i> one\n\nx\n\ny"


def test_odd_markup():
    assert text("") == "" and text("plain") == "plain" and text("a < b <p>c") == "a < b\n\nc"
    assert text("<nav>menu<article>text") == "text"
    assert text("<article>cut off <b") == "cut off <b"
    assert text("<p class='download'>kept</p><p class='cookie-bar'>gone</p>") == "kept"


def test_classes_that_describe_a_text_do_not_drop_it():
    for tag in ("article class='post category-social'", "article class='tag-search'", "main class='search'",
                "body class='no-sidebar'", "html class='has-banner'", "div class='with-sidebar'"):
        assert text(f"<{tag}><p>kept</p></{tag.split()[0]}>") == "kept"
    assert text("<article>post<article class='comment'>reply</article> more</article>") == "post\n\nmore"


def test_furniture_without_end_tag_ends_where_html_ends_it():
    assert text("<article><p class='ad'>buy <b>now<p>one</p><p>two</article><p>out") == "one\n\ntwo"
    assert text("<div><p class='ad'>buy</div>one<p class='ad'>buy</p>two") == "one\n\ntwo"
    assert text("<ul><li class='share'>a<ul><li>b<li>c</ul>d<li>one<li class='share'>e</ul>two") == "one\n\ntwo"
    assert text("<table><tr><td class='ad'>a<table><tr><td>b</table>c<td>one<tr class='ad'><td>d<tr><td>two</table>") == "one\n\ntwo"
    assert text("<div class='ad'>a<div>b</div>c</div>one") == "one"


def test_drawings_and_formulas_do_not_end_the_text():
    assert text("<article><p>one<svg/><p>two<svg><text>no</text></svg><p>three<svg><p>four</article>") == "one\n\ntwo\n\nthree\n\nfour"
    assert text("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</article>") == "Let x=1."


def test_sections_named_after_their_subject_stay():
    for name in ("form-and-function", "search-history", "related-work", "social_contract", "ad-hoc", "notice-of-intent"):
        assert text(f"<article><div class='{name}'>kept</div></article>") == "kept"
    for name in ("share-buttons", "ad-slot-2", "cookie_bar", "related", "x newsletter-box"):
        assert text(f"<article><div class='{name}'>gone</div>kept</article>") == "kept"


def test_time_grows_with_the_length_of_the_page():
    for part in ("<b ", "<b \"", "<svg>", "<!x", "< ", "<a href='", "<p class='ad'>"):
        start = time.process_time()
        pt.page_blocks("<p>text " + part * 200_000)
        assert time.process_time() - start < 10, part


def test_repeated_runs_match_plain_search(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for host in range(30):
        pages = [[str(rng.randrange(3)) for _ in range(rng.randint(1, 40))] for _ in range(6)]
        template = [str(rng.randrange(3)) for _ in range(10)]
        for p in pages[:4]:
            p[2:2] = template
        homes = {}
        for i, p in enumerate(pages):
            n = min(pt.RUN_TOKENS, len(p))
            for a in range(len(p) - n + 1):
                homes.setdefault(tuple(p[a:a + n]), set()).add(i)
        for i, p in enumerate(pages):
            n = min(pt.RUN_TOKENS, len(p))
            hit = [False] * len(p)
            for a in range(len(p) - n + 1):
                if len(homes[tuple(p[a:a + n])]) >= pt.RUN_PAGES:
                    hit[a:a + n] = [True] * n
            rows.append((len(rows), f"http://h{host}.example/{i}", f"<div>{' '.join(p)}</div>"))
            expected[rows[-1][0]] = " ".join(w for w, gone in zip(p, hit) if not gone)
    got = pt.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == expected and len(got) == len(rows)


def test_template_counts_over_all_pages_of_a_large_host(spark):
    notice = lambda i: " ".join(f"notice{i}x{k}" for k in range(9))
    rows = [(i, f"http://h.example/{i}", f"<div>own{i} text{i}</div>" + (f"<div>{notice(i % 20)}</div>" if i < 60 else ""))
            for i in range(2000)]
    rows += [(5000, "http://h.example/again", f"<div>{notice(99)}</div>")] * 4
    got = pt.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(i, f"own{i} text{i}") for i in range(2000)] + [(5000, notice(99))] * 4


def test_host_template_goes_and_shared_articles_stay(spark):
    banner = "welcome to this site it has many fine pages for you"
    rows = [(i, f"http://h.example/{i}", f"<div>{banner}</div><p>Home</p><div>own words {i} stay</div>", "x") for i in range(5)]
    rows += [(10 + i, f"http://h.example/a{i}", f"<article>{banner}</article>", "x") for i in range(5)]
    rows += [(20, "http://other.example/", f"<div>{banner}</div>", "x"), (21, None, None, "x"), (None, "", "", "x")]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string")
    got = sorted(((str(r.page_id), r.text) for r in pt.main_text(pages).collect()))
    expected = [(str(i), f"own words {i} stay") for i in (0, 0, 1, 2, 3, 4)] + [(str(10 + i), banner) for i in range(5)]
    assert got == sorted([*expected, ("20", banner), ("21", ""), ("None", "")])
    assert pt.main_text(pages.where("false")).count() == 0
