"""Test main text extraction from web pages. All pages, including the malformed HTML, are synthetic."""

import html
import re

from grainwise.llm.queries import page_texts
from grainwise.llm.site_templates import extract_main_text
from grainwise.session import create_literal_df
from tests.llm.support import read_generated_rows, with_clashing_columns
from tests.support import assert_same_rows, get_generated_tables_dir

# (HTML, expected text) pairs that do not depend on other pages from the same site.
SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("Bare text & 1 < 2", "Bare text & 1 < 2"),
    (
        "<p> a\n\tb&nbsp;<b>c</b>d<br>e &amp;lt; &#x1F600;&eacute</p>",
        "a b cd e &lt; 😀é",
    ),
    (
        "<P><b>1<br><p>2</i></div><ul><li>3<li>4</ul>5<hr>6",
        "1\n\n2\n\n3\n\n4\n\n5\n\n6",
    ),
    (
        '<head><title>T</title><style>p{}</style><script>x="</p><p>no"</script></head>yes',
        "yes",
    ),
    ('<!-- <p>no --><p title="a>b">yes', "yes"),
    (
        "<nav>m</nav><header><h1>Site</h1></header><p>yes</p><aside>s</aside><form>f</form><footer>c</footer>",
        "yes",
    ),
    (
        '<div class="ad">a</div><div id=cookieBanner>b</div><p class="lead shadow">yes',
        "yes",
    ),
    ('<div role="navigation">a</div><div role="main">yes</div>b', "yes"),
    (
        '<p>out</p><article><p>in<div class="comment-list"><article>reader</article></div><p>too</article>',
        "in\n\ntoo",
    ),
    (
        "<article><header><h1>Title</h1><p>By us</header><p>Body<button>Share</button></article>",
        "Title\n\nBody",
    ),
    ('<p>a<span hidden>b<span>c</span>d</span>e<p style="display: none">f', "ae"),
    ("<p><svg><title>g</title><text>h</text></svg>i", "i"),
    (
        '<form><div class="has-sidebar"><h1>Title</h1><p>All in a form</div></form>',
        "Title\n\nAll in a form",
    ),
    (
        '<div><a href="/">Home</a> <a href="/a">About</a></div><p>Text with <a href="/b">a link</a>',
        "Text with a link",
    ),
    (
        "<table><tr><td>a<td>b<tr><td>c</table><p>cut off<a href=",
        "a\n\nb\n\nc\n\ncut off",
    ),
    ("<div>" * 5000 + "deep " * 50_000 + "<" * 5000, ("deep " * 50_000) + "<" * 5000),
]


def texts(spark, rows):
    pages_df = with_clashing_columns(
        create_literal_df(spark, rows, "page_id bigint, url string, html string")
    )
    return extract_main_text(pages_df)


def build_unlabelled_page(body, page_id=0):
    """Build a page with no semantic tags or class names that identify its boilerplate."""
    return f'<div class="x{page_id}"><p>Welcome to the site</div><div>{body}</div><div>All rights reserved</div>'


def test_extracts_text_from_standalone_pages(spark):
    result_df = texts(
        spark,
        [
            (page_id, None, markup)
            for page_id, (markup, _) in enumerate(SINGLE_PAGE_CASES)
        ],
    ).sort("page_id")
    assert [(row.text, row.n_chars) for row in result_df.collect()] == [
        (text, len(text)) for _, text in SINGLE_PAGE_CASES
    ]


def test_removes_repeated_subtrees_per_host(spark, as_if_large):
    urls = [
        "https://a.example/1",
        "HTTP://user@A.Example:80/2",
        "//a.example?3",
        "a.example/4",
    ]
    rows = [
        (page_id, url, build_unlabelled_page(f"<p>Story {page_id}", page_id))
        for page_id, url in enumerate(urls)
    ]
    rows += [
        (None, url, build_unlabelled_page("<p>Alone"))
        for url in ("https://b.example", None)
    ]
    expected = [(page_id, f"Story {page_id}", 2) for page_id in range(4)]
    expected += [(None, "Welcome to the site\n\nAlone\n\nAll rights reserved", 0)] * 2
    assert_same_rows(
        texts(spark, rows).select("page_id", "text", "template_blocks"), expected
    )


def test_keeps_duplicate_articles_and_quotes_but_removes_boilerplate(spark):
    bodies = [
        [f"Story {page_id}", "A much quoted line"][: 1 + page_id % 2]
        for page_id in range(12)
    ] + [["Copied"]] * 60
    rows = [
        (
            page_id,
            "https://a.example",
            f"<article><p>{'<p>'.join(body)}<div>Follow us</div></article>",
        )
        for page_id, body in enumerate(bodies)
    ]
    assert_same_rows(
        texts(spark, rows).select("page_id", "text"),
        enumerate(map("\n\n".join, bodies)),
    )


def extract_article_text(markup):
    blocks = re.split(
        "</?(?:p|h1)>", markup.partition("<article>")[2].partition("</article>")[0]
    )
    block_texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, block_texts))


def test_extracts_exact_article_text_from_generated_pages(spark):
    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_generated_rows("pages", "sf0.1")
    ]
    assert_same_rows(
        page_texts(spark, get_generated_tables_dir("sf0.1")).select(
            "page_id", "url", "text"
        ),
        expected,
    )


def test_extracts_articles_by_block_frequency_alone_on_large_host(spark):
    def strip_semantic_hints(markup):
        return re.sub(
            "<(/?)(?:nav|article|footer)>",
            r"<\1div>",
            re.sub(r' class="ad"|&copy; \S+', "", markup),
        )

    pages = read_generated_rows("pages", "sf0.1")
    result_df = texts(
        spark,
        [
            (row["page_id"], "https://a.example", strip_semantic_hints(row["html"]))
            for row in pages
        ],
    )
    assert_same_rows(
        result_df.select("page_id", "text"),
        [(row["page_id"], extract_article_text(row["html"])) for row in pages],
    )
