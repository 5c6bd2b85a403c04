"""Tests for main-text extraction on synthetic sites, using the style tree and markup heuristics."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storylink.llm.page_outline import Outline
from storylink.llm.style_tree import extract_main_text
from tests.llm.corpus import make_documents_df, random_text
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Maps the HTML of a single-page site to its expected main text.
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<p>a &amp; b&nbsp;&#x1F600; &lt;p&gt; &amp;lt; &am<p>c<br>d <b>e</b>f": (
        "a & b 😀 <p> &lt; &am\n\nc d ef"
    ),
    '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c -->1 < 2': "1 < 2",
    '<p title="a>b">one</p><nav>menu</nav><div class="top-ad">buy</div><footer>foot': "one",
    "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p><b>text"
    "</article><aside>side</aside>": "Title\n\ntext",
    '<main><p>story</p><section id="comments"><article><p>a much longer reply</p></article>'
    "</section><form>Name <button>Send</button></form></main>": "story",
    '<body class="has-sidebar"><form><div class="with-nav"><h1>Title</h1><p>body text</p>'
    '<div class="cookieNotice">accept</div></div></form>': "Title\n\nbody text",
    '<ul><li><a href="/">Home</a><li><a href="/x">News</a></ul><p>see <a href="/y">this</a> page'
    '<span hidden>no</span><p style="display: none">no': "see this page",
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><th>e</table>f</article>": (
        "a\n\nb\n\nc\n\nd\n\ne\n\nf"
    ),
    "<div>a long teaser for another page</div><article><h1>T</h1><p>x</article>tail": "T\n\nx",
    "<div><h1>Title</h1></div><main><p>the story itself</main><div>teaser</div>": (
        "Title\n\nthe story itself"
    ),
    "<b><p>x" + "<i>" * 50_000 + "</b>" * 50_000: "x",
    "<div>x" * 3_000: "\n\n".join("x" * 3_000),
    f"<p>{random_text('long', 100_000)}<a href='cut": random_text("long", 100_000),
}


def make_article_blocks(article_id: int) -> list[str]:
    return [
        random_text((article_id, block), 6 + 9 * block)
        for block in range(2 + article_id % 4)
    ]


def make_non_semantic_page(page_id: int, blocks: list[str]) -> str:
    """Build a page whose boilerplate can only be detected by repetition across pages."""
    return (
        f"<div><div>{random_text('masthead', 8)}</div><div>{random_text(page_id % 2, 12)}</div></div>"
        f"<div>{''.join(f'<p>{block}</p>' for block in blocks)}<div>{random_text('plea', 90)}</div></div>"
        f"<div><div>{random_text('about us', 80)}</div><div>visitor {page_id}</div></div>"
        f"<p>{random_text('small print', 30)}</p>"
    )


@pytest.mark.parametrize("large", [False, True])
def test_removes_site_boilerplate_and_keeps_duplicated_articles(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    articles = [make_article_blocks(n) for n in range(20)] + [
        make_article_blocks(0)
    ] * 10
    pages = [
        (n, f"HTTP://user@News.example:80/{n}", make_non_semantic_page(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    other_site_page = (
        99,
        "https://other.example/",
        f"<p>{random_text('small print', 30)}</p>",
    )
    result_df = extract_main_text(
        make_documents_df(spark, [*pages, other_site_page], PAGES_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        *enumerate(map("\n\n".join, articles)),
        (99, random_text("small print", 30)),
    ]


def test_handles_single_page_sites_and_null_keys(spark):
    pages = [
        (n, f"http://{n}.example/", html) for n, html in enumerate(SINGLE_PAGE_CASES)
    ]
    null_key_pages = [(None, None, "<h1>Same</h1><div><p>page</div>")] * 3
    result_df = extract_main_text(
        make_documents_df(spark, pages + null_key_pages, PAGES_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        *[(None, "Same\n\npage")] * 3,
        *enumerate(SINGLE_PAGE_CASES.values()),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            extract_main_text(make_documents_df(spark, [], PAGES_SCHEMA))
        )
        == []
    )


TAGS = "p div nav a li td h1 span button main script".split()
HTML_FRAGMENTS = [
    *"x <>&\"'",
    "<!--",
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_parses_to_valid_tree(fragments):
    outline = Outline("site", "".join(fragments))
    assert all(node.parent < index for index, node in enumerate(outline.nodes))
    assert all(
        block.text and 0 <= block.node < len(outline.nodes) for block in outline.blocks
    )
