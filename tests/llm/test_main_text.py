import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citytally.llm.main_text import LineBlocks, extract_main_text

# All pages are synthetic test data.
FIRST_PARAGRAPH = "The ferry left the harbour at dawn, and the town woke slowly behind it as it always did."
SECOND_PARAGRAPH = "By noon the wind had turned, so the captain chose the longer passage between the islands."
BODY = f"<h1>Ferry</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED = f"Ferry\n\n{FIRST_PARAGRAPH}\n\nShort.\n\n{SECOND_PARAGRAPH}\n\nEnd."
BOILERPLATE = (
    "Words that are no part of the article at all, though there are plenty of them. "
    * 8
)

main_text = LineBlocks().main_text


def test_finds_article_by_text_density_without_semantic_markup():
    header = "<div><div>Harbour Times</div><div>Tuesday</div></div><div>We use biscuits.</div>"
    footer = "<div><h3>Elsewhere</h3><p>Tides</p><p>Weather</p></div><div>All rights kept</div>"
    assert main_text(f"<body>{header}<div>{BODY}</div>{footer}") == EXPECTED
    assert (
        main_text(f"<table><tr><td>Home<p>News<td>{BODY}<td><p>Tides<p>Maps</table>")
        == EXPECTED
    )


def test_keeps_text_between_two_dense_regions():
    section = f"<div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>"
    page = f"<div>Top</div><div><h1>Ferry</h1>{section}<h2>Later</h2>{section}</div><div>Bottom</div>"
    assert main_text(page).split("\n\n") == [
        "Ferry",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Later",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize("wrapper", ["main", "div role=main", "div"])
@pytest.mark.parametrize("tag", ["section", "div"])
def test_keeps_shorter_sections_next_to_long_paragraphs(wrapper, tag):
    opening = "a" * 300
    middle = "b" * 900
    closing = "c" * 400
    sections = (
        f"<h1>Ferry</h1><p>{opening}",
        f"<p>{middle}" * 2,
        f"<h2>Later</h2><p>{closing}",
    )
    article = "".join(f"<{tag}>{section}</{tag}>" for section in sections)
    nav = "<div><p>Tides<p>Weather</div>"
    page = f"{nav}<{wrapper}>{article}</{wrapper.split()[0]}>{nav}<div>{FIRST_PARAGRAPH}</div>"
    assert main_text(page).split("\n\n") == [
        "Ferry",
        opening,
        middle,
        middle,
        "Later",
        closing,
    ]


def test_short_sections_do_not_truncate_article_in_main_element():
    long_text = "b" * 900
    page = (
        f"<main><header><h1>Ferry</h1><p>By Al</header><section><p>{long_text}<p>{long_text}</section>"
        f"<section><h2>Noon</h2><p>Calm.</section><section><h2>Later</h2><p>{FIRST_PARAGRAPH}</section>"
        f"<article><h3>Tides</h3><p>{SECOND_PARAGRAPH}</article></main>"
    )
    expected_blocks = [
        "Ferry",
        "By Al",
        long_text,
        long_text,
        "Noon",
        "Calm.",
        "Later",
        FIRST_PARAGRAPH,
    ]
    assert main_text(page).split("\n\n") == expected_blocks


def test_excludes_siblings_of_article_element():
    long_text = "b" * 900
    page = f"<main><article><h1>Ferry</h1><p>{long_text}</article><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</main>"
    assert main_text(page) == f"Ferry\n\n{long_text}"


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}>{BOILERPLATE}</{tag}>"
            for tag in "nav aside footer form style noscript".split()
        ),
        *(
            f'<div class="{name}"><p>{BOILERPLATE}</div>'
            for name in ("ad", "cookie-notice", "sideBar")
        ),
        *(
            f"<div id={name}><p>{BOILERPLATE}</div>"
            for name in ("commentlist", "leftsidebar", "topnav")
        ),
        f'<div itemprop="comment"><p>{BOILERPLATE}</div>',
        f"<section><h2><b>2</b> Comments</h2><article><h3>Al</h3><p>{BOILERPLATE}</article></section>",
        f"<div><h3>Related stories:</h3><p>{BOILERPLATE}<p>{BOILERPLATE}</div>",
        f'<section id="comments"><article><p>{BOILERPLATE}</p><p>{BOILERPLATE}</p></article></section>',
        f'<div role="complementary">{BOILERPLATE}</div><p hidden>{BOILERPLATE}</p><!-- <p>{BOILERPLATE}</p> -->',
        f'<script>var closing = "</p></div>"; // {BOILERPLATE}</script>',
        f'<ul><li><a href="/a">{BOILERPLATE}</a><li><a href="/b">{BOILERPLATE}</a></ul>',
    ],
)
@pytest.mark.parametrize("tag", ["div", "article", "main"])
def test_removes_boilerplate_inside_and_around_article(furniture, tag):
    body = BODY.replace("<p>End.", f"{furniture}<p>End.")
    assert (
        main_text(f"<header>{BOILERPLATE}</header><{tag}>{body}</{tag}>{furniture}")
        == EXPECTED
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form>",
        '<body class="sidebar">',
        '<div class="sidebar-left">',
        '<div id="no-ads">',
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(wrapper):
    assert (
        main_text(f"<script>{BOILERPLATE}</script>{wrapper}<div>{BODY}</div>")
        == EXPECTED
    )


@pytest.mark.parametrize("wrapper", ["<form>", '<div class="post comments-open">'])
def test_keeps_wrapped_article_with_lower_level_heading(wrapper):
    page = f"<header><h1>Harbour Times</h1></header>{wrapper}{BODY.replace('h1', 'h2')}"
    assert main_text(page) == EXPECTED


def test_sidebar_with_heading_is_still_boilerplate():
    assert (
        main_text(
            f'<div class="sidebar"><h2>Tides</h2><p>{BOILERPLATE}<p>{BOILERPLATE}</div>'
        )
        == ""
    )


def test_comment_section_ends_at_next_heading_of_same_level():
    comments = f"<h2>Comments (2)</h2><h3>Al</h3><p>{BOILERPLATE}</p><h3>Bo</h3><p>{BOILERPLATE}</p>"
    page = f"<article>{BODY}{comments}<h2>Comments on the route</h2><p>{FIRST_PARAGRAPH}</p></article>"
    assert (
        main_text(page) == f"{EXPECTED}\n\nComments on the route\n\n{FIRST_PARAGRAPH}"
    )
    opinion_page = (
        f'<article><h1>Comment</h1><p class="commentary">{FIRST_PARAGRAPH}</article>'
    )
    assert main_text(opinion_page) == f"Comment\n\n{FIRST_PARAGRAPH}"


def test_teasers_in_article_tags_do_not_replace_main_content():
    teasers = "<article><h3>Tides</h3><p>High at noon.</p></article>" * 2
    assert main_text(f"<div>{teasers}</div><div>{BODY}</div>") == EXPECTED
    site_header = f"<div><h1>Harbour Times</h1><p>{FIRST_PARAGRAPH}</p></div>"
    assert main_text(f"{site_header}<article><p>Short.</p></article>") == "Short."


def test_handles_html_entities_whitespace_line_breaks_and_unclosed_tags():
    page = (
        "<article><p title='a>b'><b>A &amp;amp; &lt;i&gt;\n\t&#233;&#x1F600;&nbsp; in<i>li</i>ne"
        "<br><p>one<br>two<br> <br>three</b> 1 < 2<ul><li>x<li>x</ul>"
        "<p><a href=/>link</a></article>"
    )
    expected_blocks = [
        "A &amp; <i> é😀 inline",
        "one two",
        "three 1 < 2",
        "x",
        "x",
        "link",
    ]
    assert main_text(page).split("\n\n") == expected_blocks


HTML_FRAGMENTS = '<p> </p> <div </div> <article> <b> </b> <a href> <!-- --> <![ ]]> <script> &# 9 x " > <br>'


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(), " ", "\n", "</html>", "<td>", "<nav>", "<h1>"]
        )
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "scrap", ["<div>x", "<b>x</i>", "<a ", "<!--", "<b><p>x</b>", "&#9", "9"]
)
def test_parses_malformed_markup_in_linear_time(scrap):
    start_time = time.process_time()
    main_text("&#" + scrap * 40_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_very_long_page(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{BOILERPLATE}</nav>": "",
        f"<article>😀</article><div>{BOILERPLATE}</div>": "😀",
        "no markup": "no markup",
        f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n\n".join([FIRST_PARAGRAPH] * 20_000),
    }
    pages = spark.createDataFrame(
        [(html,) for html in 2 * list(expected)], "html string"
    )
    rows = extract_main_text(pages.withColumn("text", F.lit(1))).collect()
    assert [(row.text, row.n_chars) for row in rows] == 2 * [
        (t, len(t)) for t in expected.values()
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
