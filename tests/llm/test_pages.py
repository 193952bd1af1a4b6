"""Address filter and main-text extraction on made-up pages."""

import itertools
import random
import time

from riskframe.llm.main_text import blocks_of, extract_main_text, main_text, minimum_cut
from riskframe.llm.url_filter import filter_urls


def verdicts(frame, urls, **options):
    rows = filter_urls(frame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, rule string"), **options)
    return {r["page_id"]: r for r in rows.collect()}


def test_hosts_paths_and_rules(frame):
    urls = ["http://A.Example.org/en/101/?q#f", "http://example.org/es/1", "http://notexample.org/es/", "https://x.com/de/1",
            "https://com/fr/", "ftp://x.com?de/", None, "no scheme/de/", "", "x://h/://i/", "http://É.Com/de/é"]
    found = verdicts(frame, urls)
    assert (found[0]["host"], found[0]["path"], found[0]["rule"], found[0]["verdict"]) == ("a.example.org", "/en/101/", "example.org/en/1", "block")
    assert (found[1]["rule"], found[1]["verdict"]) == ("example.org/es/", "block")
    assert (found[2]["rule"], found[2]["verdict"]) == ("org/", "allow")
    assert (found[3]["rule"], found[4]["rule"]) == ("com/de/", "com/fr/")
    for i in (5, 6, 7, 8):
        assert found[i]["rule"] is None and found[i]["verdict"] == "allow"
    assert (found[5]["host"], found[5]["path"], found[6]["host"], found[7]["path"]) == ("x.com", "", "", "")
    assert (found[9]["host"], found[9]["path"]) == ("h", "/://i/")
    assert found[10]["host"] == "É.com"  # only A-Z are lowered


def test_terms_need_boundaries_and_two_soft_ones(frame):
    urls = ["http://casino.example.net/", "http://casinos.example.net/", "http://free.example.net/free", "http://free-bets.example.net/",
            "http://a.net/?casino", "http://a.net/" + "x1" * 20000 + "/porn"]
    assert [verdicts(frame, urls)[i]["verdict"] for i in range(6)] == ["block", "allow", "allow", "block", "allow", "block"]
    assert verdicts(frame, urls, strict=(), soft=())[0]["verdict"] == "allow"
    assert verdicts(frame, []) == {}


def test_minimum_cut_is_cheapest_labelling():
    random.seed(3)
    for _ in range(200):
        n = random.randint(1, 7)
        costs = [random.choice([-3, -1.5, 0, 0.5, 2, 4]) for _ in range(n)]
        edges = [(random.randrange(n), random.randrange(n), random.choice([0.5, 1, 2])) for _ in range(n)]
        edges = [e for e in edges if e[0] != e[1]]

        def cost(labels):
            return (sum(max(c, 0) for c, keep in zip(costs, labels) if not keep) + sum(max(-c, 0) for c, keep in zip(costs, labels) if keep)
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        best = min(map(cost, itertools.product([True, False], repeat=n)))
        assert abs(cost(minimum_cut(costs, edges)) - best) < 1e-6


# a made-up page with every kind of boilerplate around a short article
PAGE = """<!DOCTYPE html><html><head><title>Head</title><style>p{}</style></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site to serve you better than before.</div>
<article class="post"><header><h1>A &amp; B</h1></header><p>First   paragraph with <b>bold</b>\n and <a href="x">link</a> text.<br>Second line.
<p>Yes.</p><div class="advert">Buy this now, it is the best thing you will ever own.</div><script>var a="</p>";</script>
<p>The last paragraph closes the article, as it should do.</p>
<section id="comments"><p>I was here first, and I liked all of it very much.</p></section></article>
<aside>Other stories that you may want to read at some later time.</aside>
<form><label>Name</label><input></form><footer>&copy; The site, all rights reserved for ever.</footer></body></html>"""


def test_main_text_leaves_boilerplate_out():
    assert main_text(PAGE) == ("A & B\n\nFirst paragraph with bold and link text. Second line.\n\nYes.\n\n"
                               "The last paragraph closes the article, as it should do.")


def test_wrappers_named_like_boilerplate_keep_the_article():
    expected = main_text(PAGE)
    body = PAGE[PAGE.index("<body>") + 6:PAGE.index("</body>")]
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="main has-sidebar"', 'div class="site header-fixed"',
                    'div class="comments-open"', 'form id="aspnetForm"', 'div id="privacy-page"'):
        assert main_text(f"<body><{wrapper}>{body}</{wrapper.split()[0]}></body>") == expected, wrapper


def test_wrappers_around_plain_paragraphs():
    # made-up pages without any <article>
    text = ["A first paragraph of the text, which is long enough to be told from a label.", "Short one.",
            "And a last paragraph, which says nothing new but ends the text."]
    inner = ('<div class="header">The name of the site.</div>' + "".join(f"<p>{t}</p>" for t in text)
             + '<div class="sidebar"><div class="text">Words about the authors.</div></div>'
             + '<div class="footer"><div class="content">All rights reserved.</div></div>')
    for wrapper in ('div class="layout-sidebar-right"', 'form action="/"', 'div class="site header-fixed"'):
        assert main_text(f"<{wrapper}>{inner}</{wrapper.split()[0]}>") == "\n\n".join(text), wrapper


def test_long_comments_and_notices_stay_out():
    # made-up comments and notice, longer than the text they stand beside
    long = "<p>" + "I have a lot to say about this, and so I say it here at length. " * 8 + "</p>"
    article = "<p>The text is short, but it is the text.</p>"
    for box in ('<div id="comments"><div class="content">%s</div></div>', '<div class="cookie-notice">%s</div>',
                '<aside><div class="text">%s</div></aside>'):
        for page in (f"<article>{article}</article>{box % long}", f"<div>{article}</div>{box % (long * 3)}"):
            assert main_text(page) == "The text is short, but it is the text.", page


def test_name_is_outweighed_by_text_and_neighbours():
    long = "This paragraph belongs to the article, whatever the name of its container may say. " * 3
    parts = ["<p>%s</p>" % long] * 2 + ['<div class="widget"><p>%s</p></div>' % long] + ["<p>%s</p>" % long] * 2
    assert main_text("<article>" + "".join(parts) + "</article>").count("\n\n") == 4


def test_elements_that_are_never_closed():
    expected = main_text(PAGE)
    assert main_text(PAGE.replace("</head>", "")) == expected
    assert main_text(PAGE.replace("</head><body>", "").replace("</title>", "")) == expected
    text = "<p>The text goes on after it.</p><p>And it ends here.</p>"
    for start in ("<select><option>One<option>Two", "<svg><path d='M0'><text>Label</text>", "<noscript>Turn scripts on.",
                  "<template>Row", "<iframe src='x'>Frame"):
        for page in (f"<body>{start}{text}</body>", f"<article><div>{start}</div>{text}<svg><g></svg></article>", start + text):
            assert main_text(page) == "The text goes on after it.\n\nAnd it ends here.", page
    assert main_text("<article>A <svg/>b <svg><title>No</title><svg>no</svg>no</svg>c.<script>no <p>no</p></article>") == "A b c."
    assert main_text("<article>A.<template><div>no<p>no</div><template>no</template>no</template></article>") == "A."


def test_quotes_that_begin_no_value():
    for tag in ('<img alt="5"" src="x">', "<img alt=it's src=x>", '<img alt="a > b">', "<a title='x' \"y>"):
        assert main_text(f"<article><p>Before it.</p>{tag}<p>After it, it's all there.</p></article>") == "Before it.\n\nAfter it, it's all there."


def test_sources_listed_in_an_article_stay():
    links = "".join(f'<li><a href="/{i}">A source, number {i}</a></li>' for i in range(4))
    article = "<p>The text of the article, which names its sources.</p>" * 3
    assert main_text(f"<article>{article}<ul>{links}</ul></article><nav><ul>{links}</ul></nav>").count("A source") == 4


def test_time_grows_with_the_size_of_the_page():
    parts = {"blocks": "<p>A sentence of the article.</p><p><a href='x'>link</a></p><div class='ad'>x</div>", "end tags": "<div></p></section></b>",
             "unended": "<a ", "quotes": "<a b=\"c' ", "unclosed": "<ul><li><select>"}
    for name, part in parts.items():
        times = []
        for size in (100_000, 400_000):
            page = "<article>" + part * (size // len(part))
            began = time.process_time()
            main_text(page)
            times.append(time.process_time() - began)
        assert times[1] < 10 * max(times[0], 0.05), (name, times)


def test_odd_pages(frame):
    long_page = "<article>" + "<p>A sentence of the article, one of many.</p>" * 3000
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", "</p></p>< b <!-- "), (5, "u", long_page), (5, "u", long_page), (None, "u", PAGE)]
    found = extract_main_text(frame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 7
    by_id = {r["page_id"]: r for r in found}
    assert by_id[1]["text"] == by_id[2]["text"] == "" and by_id[1]["n_chars"] == 0
    assert by_id[5]["text"].count("\n\n") == 2999
    assert extract_main_text(frame([], "page_id long, url string, html string")).count() == 0
    assert blocks_of("<a>x</a>")[0][0].linked == 1
