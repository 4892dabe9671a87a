"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logweir.llm import plans
from logweir.llm.html_blocks import Page
from logweir.llm.html_extraction import extract_main_text, main_text
from tests.llm.support import get_physical_plan, generate_text

A, B, C = (generate_text(seed, 60) for seed in "abc")
BODY = f"<p>{A}</p><h2>Next</h2><p>{B}</p><ul><li>one</li><li>two</li></ul><p>{C}</p><p>End.</p>"
ARTICLE = f"Title {A} Next {B} one two {C} End."
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(12))
NOISE = generate_text("noise", 25)


def build_comments_html(wrapper_tag="<div>", comment_tag="<div>"):
    comments = (
        f"{comment_tag}<b>Reader {n}</b><p>{generate_text(n, 40)}</p></div>"
        for n in range(8)
    )
    return f"{wrapper_tag}<h3>8 replies</h3>{''.join(comments)}</div>"


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>Title</h1></header>{BODY}<footer>{NOISE}</footer>
        <article><p>{generate_text(1, 500)}</p></article></article>
        <aside><p>{generate_text(2, 500)}</p></aside></main><form><p>{NOISE}<input></form>""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice"><p>{NOISE}</p></div>
        <div class="wrap with-comments"><div class="post"><h1>Title</h1>
        <div class="ad">{NOISE}</div>
        <div class="post-body">{BODY}</div></div></div><div class="site-footer">{NOISE}</div>""",
    "named_comments": f"""<div><h1>Title</h1>{BODY}{build_comments_html('<div id="comments">')}</div>""",
    "opaque": f"""<div class="a1"><ul>{LINKS}</ul></div><div class="b">{NOISE}</div>
        <div class="c"><h1>Title</h1><div class="x">{NOISE}</div>{BODY}<ul>{LINKS}</ul></div>
        <div class="d"><h3>About</h3><p>{NOISE}</p></div>
        {build_comments_html('<div class="e">', '<div class="f">')}""",
    "anonymous": f"""<div><div><ul>{LINKS}</ul></div><div><p>{NOISE}</p></div>
        <div><h2>Title</h2>{BODY}</div>{build_comments_html()}<div>{NOISE}</div></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<td><p>{NOISE}
        <tr><td>{NOISE}</table>""",
    "sections": f"""<div>{NOISE}</div><article><h1><a href="/">Title</a></h1>
        <div class="lead"><p>{A}</div>
        <section><h2>Next</h2><p>{B}<ul><li>one<li>two</ul><p>{C}</section>
        <section><p>End.</section></article>""",
    "generated_names": f"""<div class="c1"><p>{NOISE}</div><div class="c2 3ad9f no-ads">
        <h2>Title</h2>{BODY}</div><div class="c3"><p>{NOISE}</div>""",
    "split_by_an_advert": f"""<div><h1>Title</h1><div class="t"><p>{A}<h2>Next</h2><p>{B}</div>
        <div class="u">{NOISE}</div><div class="t"><ul><li>one<li>two</ul><p>{C}<p>End.</div></div>
        {build_comments_html('<div class="v">', '<div class="w">') * 9}""",
    "teasers": f"""<main><article><h1>Title</h1><div>{BODY.removesuffix("<p>End.</p>")}</div>
        <p>End.</article>{f"<article><h2>More</h2><p>{NOISE}</article>" * 9}</main>""",
    "wrapped_paragraphs": f"""<div><p>{NOISE}<p>{NOISE}</div><div><h1>Title</h1>
        {BODY.replace("<p>", "<div><p>").replace("</p>", "</div>")}</div>""",
    "whole_page_form": f"<form><div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY}</div></form>",
    "line_breaks": f"""<div class="k">{NOISE}</div><div class="t"><b>Title</b><br>{A}
        <br/>Next<br>{B}<br>one<br>two<hr>{C}<BR>End.</div>""",
    "article_in_article": f"""<article><nav>{LINKS}</nav>
        <article><h2>Title</h2>{BODY}</article></article>""",
    "named_after_its_sidebar": f"""<div class="layout sidebar-right">
        <article><h2>Title</h2>{BODY}</article><div class="sidebar"><p>{NOISE}</div></div>""",
    "main_by_role": f'<div class="sidebar-left"><div role="main"><h2>Title</h2>{BODY}</div></div>',
    "post_in_a_widget": f"""<div class="widget"><div class="post"><h3>Title</h3>
        <div class="post-body">{BODY}</div></div></div><div class="widget"><p>{NOISE}</div>""",
    "article_with_flags": f'<article class="comments-open social"><h2>Title</h2>{BODY}</article>',
    "longer_sidebar": f"""<div><h1>Title</h1>{BODY}</div>
        <div class="sidebar"><div class="content"><h3>About</h3><p>{generate_text(1, 500)}</div></div>""",
    "longer_comment": f"""<div><h2>Title</h2>{BODY}</div>
        <div id="comments"><article><h4>Reader</h4><p>{generate_text(1, 500)}</article></div>""",
    "announced_comments": f"""<div class="a"><h1>Title</h1>{BODY}</div>
        <div class="b"><h3>Kommentare</h3><div><p>{generate_text(1, 400)}<p>{generate_text(2, 400)}</div></div>""",
    "listed_comments": f"<div><h1>Title</h1>{BODY}<h3>Comments (1)</h3><ol><li>{NOISE}</ol></div>",
    "inline_advert": "<h1>Title</h1>"
    + BODY.replace("<h2>", f"<span class=ad>{NOISE}</span><h2>"),
    "anchored_heading": "<h1>Title</h1>"
    + BODY.replace("<h2>", '<h2 id="social-side-effects">'),
    "boxed_quotation": f"""<article><h1>Title</h1>
        {BODY.replace("<p>End.</p>", "<div><blockquote>End.</blockquote></div>")}</article>""",
    "unclosed_link": f'<div><a href="/">Home</div><div><h1>Title</h1>{BODY}</div>',
    "trail": f"<p><a href=/>Home</a> &gt; <a href=/n>News</a></p><h1>Title</h1>{BODY}",
    "heading_of_links": f"<article><h1>Title</h1>{BODY}<h3>Also</h3><ul>{LINKS}</ul></article>",
    "heading_of_a_form": f"<div><h1>Title</h1>{BODY}<h3>Write</h3><form>{NOISE}</form></div>",
    "boxed_code": f"""<div class="x"><h1>Title</h1>
        {BODY.replace("<p>End.</p>", "<div class=y><pre>End.</pre></div>")}</div>""",
    "site_name": f"""<div class="t"><h1><a href="/">Site</a></h1><p>{NOISE}</div>
        <div class="x"><h2>Title</h2>{BODY}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><head><title>Site</title>{LAYOUTS[layout]}")
        == ARTICLE
    )


ARTICLE_WRAPPERS = [
    "<article>{}</article>",
    "<main>{}</main>",
    '<div class="post">{}</div>',
]


@pytest.mark.parametrize("story", [*ARTICLE_WRAPPERS, "<div>{}</div>"])
@pytest.mark.parametrize("count", [1, 10])
def test_keeps_all_sections_after_unwrapped_lead_paragraph(story, count):
    sections = f"<section><h2>Next</h2><p>{B}</p><p>{C}</p></section>" * count
    page = story.format(
        f"<h1>Title</h1><p>{A}</p>{sections}<section><p>End.</p></section>"
    )
    text = main_text(f"{page}<section><p>{NOISE}</p></section>")
    assert text == f"Title {A} {f'Next {B} {C} ' * count}End."


@pytest.mark.parametrize("story", [*ARTICLE_WRAPPERS, "<div>{}</div>"])
@pytest.mark.parametrize(
    "body", [f"<p>{B}</p><p>{C}</p>", f"{B}<br>{C}"], ids=["p", "br"]
)
def test_keeps_body_after_unwrapped_lead_paragraph(story, body):
    page = story.format(f'<h1>Title</h1><p>{A}</p><div class="x">{body}</div>')
    assert main_text(f"{page}<div><p>{NOISE}</p></div>") == f"Title {A} {B} {C}"


@pytest.mark.parametrize("story", ARTICLE_WRAPPERS)
def test_keeps_deeply_nested_short_final_paragraph(story):
    ending = f"{'<div>' * 6}<p>End.</p>{'</div>' * 6}"
    assert (
        main_text(story.format(f"<h1>Title</h1><p>{A}</p>{ending}"))
        == f"Title {A} End."
    )


@pytest.mark.parametrize("story", ARTICLE_WRAPPERS)
def test_excludes_boilerplate_teasers_and_comments_inside_article(story):
    boilerplate = f"""<div class="x">{NOISE}</div><section class="related"><p>{NOISE}</section>
        <article><h2>More</h2><p>{NOISE}</article>{build_comments_html().replace("<h3>8 replies</h3>", "")}"""
    assert main_text(story.format(f"<h1>Title</h1>{BODY}{boilerplate}")) == ARTICLE


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#x1F600;&eacute &amp;amp;", "a&b <p> é😀é &amp;"),
        ("<p>&#" + "9" * 5000, "\N{REPLACEMENT CHARACTER}"),
        ("<p> in<b>line</b>\n\t<i>text</i>&nbsp;<p>next", "inline text next"),
        (
            '<p title="a > b">x<!-- <p>no --> y<script>"</p>"</script><style>p{}</style>',
            "x y",
        ),
        (
            '<p>a <span hidden><span>no</span>no</span>b<p style="display: none">no<p>c',
            "a b c",
        ),
        ("<P>1 < 2 <3</b></div></P><p>cut <a href='", "1 < 2 <3 cut"),
        (f'<p>{A}<p><a href="/">A linked paragraph.</a>', f"{A} A linked paragraph."),
        (f"<article><p>Hi</p></article><div class=ad>{A}</div>", "Hi"),
        (f"<nav>{A}</nav><article></article><footer>{B}</footer>", ""),
        ("\N{BYTE ORDER MARK}just text", "just text"),
        (f"<p>{A}<h2>Comments</h2><p>{B}", f"{A} Comments {B}"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            f"<article><p>{A}<h2>The end</h2></article><footer>{B}</footer>",
            f"{A} The end",
        ),
        ("<p>a<script>never closed", "a"),
    ],
)
def test_handles_markup_character_references_and_whitespace(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<p><b>", "</x>", "<a b='", "<!--", "<", "&", "<h1>"]
)
def test_parses_repeated_markup_in_linear_time(piece):
    assert main_text(f"<p>Start.</p>{piece * 100_000}").startswith("Start.")


@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>|[^<]{1,9}", LAYOUTS["semantic"])),
        max_size=60,
    )
)
def test_malformed_html_yields_visible_text_in_document_order(fragments):
    page = "".join(fragments)
    visible_words = iter(" ".join(block.text for block in Page(page).blocks).split())
    assert all(word in visible_words for word in main_text(page).split())


def test_handles_edge_case_pages_column_collisions_and_empty_input(spark):
    long_html = "".join(f"<p>Line {n}." for n in range(150_000))
    rows = [
        (1, None, 0),
        (2, "", 0),
        (None, "<p>x", 0),
        (None, "<p>x", 0),
        (3, long_html, 0),
    ]
    pages_df = spark.createDataFrame(rows, "page_id int, html string, text int")
    texts = [row.text for row in extract_main_text(pages_df).collect()]
    assert texts == ["", "", "x", "x", long_html.replace("<p>", " ").strip()]
    assert "Exchange" not in get_physical_plan(extract_main_text(pages_df))
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_main_texts_plan_extracts_article_from_each_page(spark, data_dirs):
    expected = []
    for page in pq.read_table(f"{data_dirs['sf0.1']}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(plans.main_texts(spark, data_dirs["sf0.1"]).collect()) == sorted(
        expected
    )
