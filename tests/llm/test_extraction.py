"""Tests for main-text extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.llm import queries
from feedlens.llm.extraction import extract_main_text, extract_page_text
from feedlens.operators.frames import create_local_df
from tests.llm.support import get_executed_plan
from tests.support import rows

FIRST_PARAGRAPH = "The river rose in the night, and by dawn, the lower fields, the mill and the road were under water."
SECOND_PARAGRAPH = "Nobody was hurt, the council said, but the bridge will stay closed until engineers have seen it."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS_HTML = (
    "<ul>"
    + '<li><a href="/other">Another story, with commas, of some length</a>' * 9
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>Well, I think, for what it is worth, that this, and much else, could have been foreseen.</p>"
    * 8
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Gazette</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENTS_HTML}</footer>",
        f"<main><article>{ARTICLE_HTML}<section id='comments'>{COMMENTS_HTML}</section></article><aside>{COMMENTS_HTML}</aside></main>",
        f"<div class='cookie-notice'>{COMMENTS_HTML}</div><div class='x1'>{ARTICLE_HTML}</div><div id='sideBar'>{COMMENTS_HTML}</div>",
        f"<div>{LINKS_HTML}</div><div><div><div>{ARTICLE_HTML}</div></div></div><div>All content is ours.</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}<tr><td>Printed on electrons</table>",
        f"<form id='page'><div class='has-sidebar'><div>{ARTICLE_HTML}</div><div class='sidebar'>{LINKS_HTML}</div></div></form>",
        f"<div class='content-sidebar-wrap'><main>{ARTICLE_HTML}</main><aside>{LINKS_HTML}</aside></div>",
        f"<article><header><h1>Flood</h1></header><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><footer>Share</footer></article>",
        f"<article>{ARTICLE_HTML}<div class='ad'>Buy</div><form><p>Join</p></form><div><h3>More</h3>{LINKS_HTML}</div></article>",
        f"<article>{ARTICLE_HTML}</article><div>{f'<div><div>reader</div>{COMMENTS_HTML}</div>' * 2}</div>",
        f"<div class='post'>{ARTICLE_HTML}</div><div class='comments'><article>{COMMENTS_HTML}</article></div>",
        f"<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div>Advertisement</div></div>",
        f"<div><div><h1>Flood</h1></div><div><div><p>{FIRST_PARAGRAPH}</p></div></div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<title>Gazette</title><script>if (a < b) write('<p>no</p>')</script><style>p {{}}</style>{ARTICLE_HTML}<!-- no -->",
        f"<div>{ARTICLE_HTML}<p hidden>no</p><p style='display:none'>no<button>no</button><svg><text>no</text></svg></div>",
        f"<div><p>We use cookies, as all do.</p></div><div>{ARTICLE_HTML}</div><div><p>About, us.</p><p>Since 1900.</p></div>",
        f"<main><header><h1 class='page-header'>Flood</h1></header><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></main>",
        f"<div>{LINKS_HTML}</div><div>Flood<br>{FIRST_PARAGRAPH}<br/><br>{SECOND_PARAGRAPH}</div>",
    ],
)
def test_extracts_article_from_varied_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


def test_includes_sibling_elements_that_continue_article():
    parts = f"<div class='part'>{ARTICLE_HTML}{ARTICLE_HTML}</div><div class='promo'>Buy</div><div class='part'><p>The end.</p></div>"
    page = f"<div>{parts}<div><p>{SECOND_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></div><div>{LINKS_HTML}</div></div>"
    assert (
        extract_page_text(page)
        == f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}\nThe end.\n{SECOND_PARAGRAPH}\n{FIRST_PARAGRAPH}"
    )


def test_preserves_all_article_content():
    page = f"""<article>{ARTICLE_HTML}<p>Ok.<p><a href="/x">A link alone</a></p><ul><li>one<li>two <ol><li>three</ol></ul>
        loose <b>te</b>xt<blockquote>said</blockquote><table><tr><th>a<td>b</table>
        <pre>x  =\n 1 <span class="comment"># one</span></pre>
        <p>caf&eacute; &amp;amp; &#x1F642; &lt;p&gt;</p></article>"""
    expected_tail = "Ok.|A link alone|one|two|three|loose text|said|a|b|x = 1 # one|café &amp; 🙂 <p>"
    assert extract_page_text(page) == "\n".join(
        [ARTICLE_TEXT, *expected_tail.split("|")]
    )


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        "<html></html>",
        f"<nav>{COMMENTS_HTML}</nav>",
        LINKS_HTML,
        "<script>never closed",
    ],
)
def test_returns_empty_text_for_page_without_article(page):
    assert extract_page_text(page) == ""


def test_extracts_deeply_nested_and_long_pages_without_truncation():
    assert (
        extract_page_text("<div>" * 20_000 + ARTICLE_HTML + "</span>" * 20_000)
        == ARTICLE_TEXT
    )
    assert extract_page_text(f"<article>{ARTICLE_HTML * 5_000}</article>") == "\n".join(
        [ARTICLE_TEXT] * 5_000
    )


@pytest.mark.parametrize("ending", ["<a ", "<!--", "<?", "</"])
def test_skips_unterminated_markup_in_one_pass(ending):
    assert extract_page_text(ARTICLE_HTML + ending * 50_000) == ARTICLE_TEXT


def test_parses_oversized_character_references_and_trailing_text():
    assert (
        extract_page_text(f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65; R&D <")
        == "\ufffd A R&D <"
    )


TAGS = "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <nav> <article> </article> <h1> <b> </b> <svg>".split()
FRAGMENTS = [
    *TAGS,
    "<div hidden>",
    "<i class=ad>",
    "<![x]>",
    "<!",
    "<?",
    "<",
    "&",
    "&#99999999999;",
    "x",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
@settings(deadline=None, max_examples=500)
def test_normalizes_whitespace_for_malformed_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_preserves_all_rows_and_overwrites_conflicting_columns(spark):
    pages = create_local_df(
        spark,
        [(1, ARTICLE_HTML), (1, ARTICLE_HTML), (2, None), (None, "🙂")],
        "page_id long, html string",
    )
    extracted = extract_main_text(
        pages.withColumns({"text": F.lit(1), "n_chars": F.lit("x")})
    )
    assert rows(extracted) == [(1, ARTICLE_TEXT, len(ARTICLE_TEXT))] * 2 + [
        (2, "", 0),
        (None, "🙂", 1),
    ]
    assert rows(extract_main_text(pages.limit(0))) == []


def test_standard_query_extracts_article_from_each_page(spark, realistic_tables):
    expected = []
    for page_id, url, page in rows(queries.table(spark, realistic_tables, "pages")):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    extracted = queries.main_texts(spark, realistic_tables)
    assert "Exchange" not in get_executed_plan(extracted)
    assert rows(extracted) == expected
