"""Tests for HTML block parsing and main text extraction on synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelcast.llm import queries
from parcelcast.llm.extraction import train_crf, train_crf_on_markup, with_main_text
from parcelcast.llm.page_blocks import page_blocks
from tests.llm.corpus import to_sorted_tuples, generate_text, with_conflicting_columns
from tests.support import table

PAGES_SCHEMA = "page_id long, html string"
BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>end = "</p>";</script></head>
<body class="single has-sidebar"><header><h1>Site name</h1></header>
<nav><ul><li><a href=/>Home<li><a href=/a>About</ul></nav>
<div id="cookieNotice"><p>We use cookies to make this site work for you.</div>
<div class="content-sidebar-wrap"><main><article><header><h1>Fish &amp; chips</h1></header>
<p>First   <b>bo</b>ld<br>line&nbsp;&#233;.<span class="share">Share this</span>
<div class="ad-slot"><p>Buy our wonderful product today.</p></div><!-- <p>Old text.</p> -->
<p>Ok<ul><li>One<li><a href=/two>Two</a></ul><p hidden>Unseen.</p>
<form><label>Your address, please.</label><button>Send</button></form>
<section id="comments"><article><p>A reader writes a long and thoughtful reply here.</p></article></section>
</article></main><aside><p>More stories that you may like to read.</p></aside></div><footer>&copy; Nobody</footer>"""


def make_paragraphs(page_id: int) -> list[str]:
    return [
        f"{generate_text((page_id, i), 8 + 9 * i).capitalize()}."
        for i in range(2 + page_id % 4)
    ]


def make_html_page(
    page_id: int,
    nav_tag: str = "nav",
    article_tag: str = "article",
    footer_tag: str = "footer",
) -> str:
    links = "".join(
        f"<li><a href=/>{word}</a></li>" for word in generate_text(page_id, 4).split()
    )
    body = "".join(f"<p>{text}</p>" for text in make_paragraphs(page_id))
    return f"<{nav_tag}><ul>{links}</ul></{nav_tag}><{article_tag}>{body}</{article_tag}><{footer_tag}>© {generate_text(page_id, 3)}</{footer_tag}>"


@pytest.fixture(scope="module")
def field(spark):
    return train_crf_on_markup(
        table(
            spark,
            PAGES_SCHEMA,
            (None, None),
            *((page_id, make_html_page(page_id)) for page_id in range(60)),
        )
    )


def test_splits_malformed_html_into_blocks():
    malformed_html = "a<p>b<i>c<p>d</div></i>e<table><tr><td>f<td>g<tr><td>h</table>1 < 2<svg><text>x</svg> &lt;i&gt;"
    blocks = page_blocks(malformed_html)
    assert [block.text for block in blocks] == [
        "a",
        "bc",
        "de",
        "f",
        "g",
        "h",
        "1 < 2 <i>",
    ]
    assert blocks[5].place.tags == ("td", "tr", "table")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<> ;"/[x',
                *"</ <![ <! <? <!-- &# &#x p li a script class= 99999999999".split(),
            ]
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in page_blocks("".join(fragments))
    )


def test_removes_boilerplate(field):
    assert field.main_texts([BOILERPLATE_HTML]) == [
        "Fish & chips\n\nFirst bold line é.\n\nOk\n\nOne\n\nTwo"
    ]


@pytest.mark.parametrize(
    "source",
    [
        "<p>A long sentence that stands before the article, unmarked.</p><article><p>Kept // too</article>",
        "<form><div id=menu>Menu</div><div id=content><b><p>Kept</b> // too</div></form>",
        "<div class=content-sidebar-wrap><div class=post><pre>Kept <span class=comment>// too</span></pre></div></div>",
    ],
)
def test_keeps_wrapped_content_and_drops_surrounding_text(field, source):
    assert field.main_texts([source]) == ["Kept // too"]


def test_extracts_unseen_pages_without_semantic_tags(field):
    unseen_ids = range(100, 140)
    actual = field.main_texts(
        [make_html_page(page_id, "div", "div", "div") for page_id in unseen_ids]
    )
    assert actual == ["\n\n".join(make_paragraphs(page_id)) for page_id in unseen_ids]


def test_training_on_labelled_pages_overrides_prior(spark):
    def make_labelled_page(page_id: int) -> tuple[str, str]:
        cells = [generate_text((page_id, i), 3) for i in range(3)]
        return (
            f"<p>{make_paragraphs(page_id)[1]}</p><table><tr><td>{'<td>'.join(cells)}</table>",
            "\n\n".join(cells),
        )

    schema, (unseen_html, expected) = (
        "html string, main_text string",
        make_labelled_page(99),
    )
    assert train_crf(table(spark, schema)).main_texts([unseen_html]) != [expected]
    assert train_crf(
        table(spark, schema, ("x", None), *map(make_labelled_page, range(30)))
    ).main_texts([unseen_html]) == [expected]


def test_extracts_edge_case_pages(spark, field):
    lines = [f"Line {i}." for i in range(20_000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<nav>Menu</nav>", ""),
        *[(None, make_html_page(1), "\n\n".join(make_paragraphs(1)))] * 2,
        (4, "<article><p>" + "<p>".join(lines), "\n\n".join(lines)),
        (5, "<article>" + "<div><b>" * 20_000 + "<p>Deep.", "Deep."),
        (6, f"<article><p>Odd &#{'9' * 5000};.", "Odd \ufffd."),
    ]
    pages_df = with_conflicting_columns(
        table(
            spark,
            f"{PAGES_SCHEMA}, text string",
            *((*case[:2], "old") for case in cases),
        )
    )
    actual_df = with_main_text(pages_df, field).select("page_id", "text")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(case[::2] for case in cases)
    assert with_main_text(
        pages_df.limit(0), train_crf_on_markup(pages_df.limit(0))
    ).isEmpty()


def test_job_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            page_html.partition("<article>")[2].partition("</article>")[0],
        )
        texts = (
            " ".join(
                html.unescape(block.replace("<b>", "").replace("<br>", " ")).split()
            )
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = queries.read_table(spark, sample_dir, "pages").collect()
    expected = [
        (row.page_id, row.url, text := extract_article(row.html), len(text))
        for row in pages
    ]
    assert to_sorted_tuples(
        queries.html_extraction(spark, sample_dir)
    ) == to_sorted_tuples(expected)
