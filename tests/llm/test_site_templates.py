"""Tests for main content extraction on synthetic sites with known article text."""

import html
import random
import re
from collections import Counter
from xml.etree.ElementTree import fromstring, tostring

import pytest

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import create_df, load, collect_sorted, uses_jobs
from wearcast.llm import html_tree, queries
from wearcast.llm.site_templates import TemplateRemovalConfig, extract_host

PAGES_SCHEMA = "page_id bigint, url string, html string"

SEMANTIC_LAYOUT = """<html><head><title>{a}</title><style>p>a{{}}</style></head><body class="nav-open">
<header><h1>Site</h1></header><nav><a href=/>{a}</a></nav><div id="cookieBanner">{b}</div>
<div class="wrap sidebar-left"><main><article class="post tag-social">
<header><h1>{title}</h1></header>
{body}<div class="ad ad-7">{c}</div><form><input>{a}</form><footer>{b}</footer></article>
<section id=comments><article><p>{d}</article></section></main><aside><p>{c}</aside></div>
<footer>{a}"""

NAMED_CLASS_LAYOUT = """<div id="header">{a}</div><ul class="main-menu"><li>{a}<li>{b}</ul><div class=content>
<h1>{title}</h1><div class="entry-body">{body}</div></div><div class="comment"><p>{d}</div>
<div class="sidebar"><p>{c}</div><div class="site_footer">{b}</div>"""

OPAQUE_CLASS_LAYOUT = """<div class=x><a href=/a>{a}</a> <a href=/b>Home</a></div>
<div class=y>We use biscuits.</div>
<div class=q><div class=z><h2>{title}</h2>{body}<div>Pass this page on</div></div>
<div class=w><p>{c}</p></div></div><div class=v><div><b>{a}</b><p>{b}</div></div>"""

TABLE_LAYOUT = """<table><tr><td><a href=/>{a}</a><td><h2>{title}</h2>{body}<td><p>{c}
<tr><td>{b}</table>"""


def make_site(host, layout, n_pages, first_id=0):
    """Return page rows with varying boilerplate text, and the expected article for each."""
    rows, expected = [], []
    for page_id in range(first_id, first_id + n_pages):
        sizes = [4, *[40] * (2 + page_id % 3)]
        texts = (prose(f"{page_id} {n}", size) for n, size in enumerate(sizes))
        title, *paragraphs = (" ".join(text.split()) for text in texts)
        if page_id % 3 == 0:
            paragraphs.append("A line that a third of the articles quote.")
        boilerplate = {
            key: prose(f"{page_id}{key}", k) for key, k in zip("abcd", (2, 9, 15, 200))
        }
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        page = layout.format(title=title, body=body, **boilerplate)
        rows.append((page_id, f"https://{host}/{page_id}", page))
        expected.append((page_id, "\n\n".join([title, *paragraphs])))
    return rows, expected


def run_extraction(spark, rows, **settings):
    return TemplateRemovalConfig(**settings).extract(
        create_df(spark, PAGES_SCHEMA, rows).repartition(3)
    )


@pytest.mark.parametrize("markup_hints", [True, False])
def test_subtree_frequency_alone_detects_each_host_template(spark, markup_hints):
    sites = [
        make_site(f"{n}.example", x, 12, 100 * n)
        for n, x in enumerate([NAMED_CLASS_LAYOUT, OPAQUE_CLASS_LAYOUT, TABLE_LAYOUT])
    ]
    rows, expected = (sum(parts, []) for parts in zip(*sites))
    actual = run_extraction(spark, rows, markup_hints=markup_hints).collect()
    assert sorted((row.page_id, row.text) for row in actual) == expected
    assert min(row.n_template_subtrees for row in actual) >= 3


def test_falls_back_to_markup_hints_for_hosts_with_few_pages(spark):
    site_specs = [
        (SEMANTIC_LAYOUT, 1),
        (SEMANTIC_LAYOUT, 9),
        (NAMED_CLASS_LAYOUT, 1),
        (NAMED_CLASS_LAYOUT, 2),
    ]
    sites = [
        make_site(f"{n}.example", x, count, 100 * n)
        for n, (x, count) in enumerate(site_specs)
    ]
    rows, expected = (sum(parts, []) for parts in zip(*sites))
    assert collect_sorted(run_extraction(spark, rows), "page_id", "text") == expected


def test_templates_are_scoped_to_host_and_ignore_duplicate_pages(spark):
    rows, _ = make_site("large.example", OPAQUE_CLASS_LAYOUT, 12)
    single_page, _ = make_site("small.example", OPAQUE_CLASS_LAYOUT, 1, 50)
    (original,), ((_, article),) = make_site(
        "copies.example", NAMED_CLASS_LAYOUT, 1, 61
    )
    duplicates = [(n, *original[1:]) for n in range(100, 120)]
    versions = [
        (
            n,
            "//versions.example",
            original[2].replace("</p></div>", f"</p><p>Take {n}</div>"),
        )
        for n in range(200, 210)
    ]
    texts = dict(
        collect_sorted(
            run_extraction(spark, rows + single_page + duplicates + versions),
            "page_id",
            "text",
        )
    )
    assert "biscuits" in texts[50] and "biscuits" not in texts[0]
    assert (texts[100], texts[200]) == (article, f"{article}\n\nTake 200")


SECTIONED_LAYOUT = """<nav>{a}</nav><article class="search-result"><header><h1>{0}</h1></header>
<section id="discussion"><header><h2>{1}</h2></header><p>{2}</section>
<div id="ad-slot-3">{b}</div><div id="related-work"><p>{3}</div>
<div class="promo"><h3>{a}</h3></div>
<section id="binary-search"><h2 id="share">{4}</h2><p class="legal">{5}</section>
<div class="related"><a href=/>{b}</a></div><div class="comments"><p>{d}</div></article>"""
ARTICLE_BODY = "<h2>{0}</h2><p>{1}<p>{2}<p>{3}<p>{4}<p>{5}</p>"
WRAPPED_LAYOUTS = [
    SECTIONED_LAYOUT,
    f'<nav>{{a}}</nav><div class="content sidebar-right"><article>{ARTICLE_BODY}</article></div>'
    '<div class="sidebar"><p>{c}</div><div id=comments><article><p>{d}</article></div>',
    f"<form><div class=menu>{{a}}</div><article>{ARTICLE_BODY}</article><footer>{{b}}</footer></form>",
    f'<form><div class="page sidebar-left"><div class=menu>{{a}}</div><div>{ARTICLE_BODY}</div></div>',
    "<main><section id=intro><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</section>"
    "<section id=discussion>{5}</section></main>",
    f"<header><h1>{{a}}</h1></header><div class=text>{ARTICLE_BODY}</div>",
]


@pytest.mark.parametrize("count", [1, 20])
def test_class_and_id_hints_preserve_article_wrappers_and_sections(spark, count):
    rows, expected = [], []
    for page_id, (host, layout) in enumerate(list(enumerate(WRAPPED_LAYOUTS)) * count):
        blocks = [" ".join(prose(f"{page_id} {n}", 30).split()) for n in range(6)]
        boilerplate = {
            key: prose(f"{page_id}{key}", k) for key, k in zip("abcd", (2, 9, 15, 900))
        }
        rows.append(
            (page_id, f"//{host}.example", layout.format(*blocks, **boilerplate))
        )
        expected.append((page_id, "\n\n".join(blocks), count > 1))
    assert (
        collect_sorted(run_extraction(spark, rows), "page_id", "text", "has_template")
        == expected
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<main><div class=z><h1>{title}</h1>{body}</div>BOX<div class=w><p>{a}</div></main>",
        "<main><h1>{title}</h1>{body}BOX</main>",
    ],
)
def test_removes_frequent_boilerplate_inside_main_element(spark, layout):
    with_banner = make_site(
        "a.example", layout.replace("BOX", "<div class=k><p>Join our list</div>"), 70
    )
    without_banner = make_site("a.example", layout.replace("BOX", ""), 30, 70)
    result_df = run_extraction(
        spark, with_banner[0] + without_banner[0], markup_hints=False
    )
    assert (
        collect_sorted(result_df, "page_id", "text")
        == with_banner[1] + without_banner[1]
    )


def test_templates_match_reference_subtree_counts(spark):
    rng = random.Random(0)
    rows = []
    counts = Counter()
    widgets = [
        f"<div><p>Box {n}</p><ul><li>Item {n % 3}</li></ul></div>" for n in range(12)
    ]
    for page_id, host in enumerate(["large"] * 60 + ["small"] * 6 + ["tiny"] * 2):
        boilerplate = "".join(
            widget for n, widget in enumerate(widgets) if rng.random() < (n / 11) ** 2
        )
        page = (
            f"<body>{boilerplate}<article><h1>{prose(page_id, 9)}</h1></article></body>"
        )
        rows.append((page_id, f"//{host}", page))
        subtrees = {
            tostring(element, "unicode")
            for element in fromstring(page).iterfind(".//*")
        }
        counts.update((host, subtree) for subtree in subtrees)
        counts[host] += 1

    templates_df = TemplateRemovalConfig().templates(
        create_df(spark, PAGES_SCHEMA, rows)
    )
    by_host = {row.host: row for row in templates_df.collect()}
    assert set(by_host) == {"large", "small"}
    for host, subtree in (key for key in counts if key[0] in by_host):
        content, n = html_tree.parse(subtree)[1].content, counts[host, subtree]
        assert (content in by_host[host].recurring) == (n >= max(3, 0.1 * counts[host]))
        assert (content in by_host[host].constant) == (n >= max(4, 0.8 * counts[host]))


def test_extraction_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<html><script>never closed <p>x", ""),
        ("\ufeffbare  text\n< 3", "bare text < 3"),
        ("<p>a &amp;lt; b&#233;&#x1F600;&nbsp;&copy &bogus;", "a &lt; bé😀 © &bogus;"),
        ("&#" + "9" * 5_000, "\ufffd"),
        ("<P>un<B>bro</B>ken<BR>line<p>a</p>b</p>c", "unbroken line\n\na\n\nb\n\nc"),
        (
            "<a title='1>2'>link</a> and <!-- <p>no --><!-->text<!-- open",
            "link and text",
        ),
        ("<ul><li>one<ul><li>two</ul><li>three</ul>", "one\n\ntwo\n\nthree"),
        ("<b><p>one </b>block</p><svg/>more", "one block\n\nmore"),
        ('<p hidden>a<p style="display: none">b<p>c<button>d</button>', "c"),
        ("<nav>menu</nav><article></article><div>stray</div>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>word " * 30_000, "\n\n".join(["word"] * 30_000)),
        ("text" + "<a b='" * 30_000, "text"),
    ]
    rows = [
        (n, None if n % 2 else f"//{n}.example", page)
        for n, (page, _) in enumerate(cases)
    ]
    rows += [(None, "no url", "twice")] * 2
    pages = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows))
    texts = [text for _, text in cases] + ["twice"] * 2
    actual = [row[:4] for row in TemplateRemovalConfig().extract(pages).collect()]
    assert Counter(actual) == Counter(
        (*row[:2], x, len(x)) for row, x in zip(rows, texts)
    )
    assert TemplateRemovalConfig().extract(pages.limit(0)).count() == 0


def test_extracts_host_from_url(spark):
    urls = [
        "HTTP://me@A.Example:80/x@y",
        "//b.example?q",
        "http://[::1]/",
        "/path",
        None,
    ]
    hosts = (
        create_df(spark, "url string", zip(urls)).select(extract_host("url")).collect()
    )
    assert [host for (host,) in hosts] == [
        "a.example",
        "b.example",
        "[::1]",
        None,
        None,
    ]


@uses_jobs(queries.main_texts)
def test_extracts_articles_from_sample_pages(runs, data_dir):
    def extract_article(page):
        article_html = "".join(
            re.findall("<article>(.*)</article>", page or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = load(data_dir, "pages").merge(runs[queries.main_texts], "left", "page_id")
    assert list(pages.text) == list(map(extract_article, pages.html))
    assert (pages.n_template_subtrees > 0).mean() > 0.5
