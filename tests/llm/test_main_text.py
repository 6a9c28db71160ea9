"""Test article extraction on synthetic HTML pages with known article text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightloom.llm.main_text import extract, main_text
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_text


def generate_line(seed, num_words):
    return " ".join(generate_text(seed, num_words).split())


TITLE = "The headline"
BLOCKS = [generate_line(1, 60), "Short.", generate_line(2, 90), generate_line(3, 40)]
HTML_PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "text": "".join(f"<p>{block}</p>\n" for block in BLOCKS),
    "first": f"<p>{BLOCKS[0]}<p>{BLOCKS[1]}",
    "rest": f"<p>{BLOCKS[2]}<p>{BLOCKS[3]}",
    "boxed": "".join(f"<div>{block}</div>" for block in BLOCKS),
    "replies": "".join(f"<p>{generate_line(n, 80)}</p>" for n in range(40, 44)),
    "broken": "<br><br>".join(BLOCKS),
    "links": "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_line(n, 3)}</a>" for n in range(9))
    + "</ul>",
    "blurb": generate_line(20, 25),
    "chatter": "".join(
        f"<div><a href=u>jo</a><p>{generate_line(n, 120)}</p></div>"
        for n in range(30, 36)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{blurb}</header><nav>{links}</nav><main><article>
        <header>{title}</header>{first}</p><aside>{blurb}</aside>{rest}<footer>{blurb}</footer>
        </article><section>{chatter}</section></main><form><label>{blurb}</label></form>""",
    "named": """<div id=cookieNotice>{blurb}</div><div class="page has-sidebar"><div>{links}</div>
        <div class=story>{title}{first}<div class="ad-slot">{blurb}</div>{rest}</div>
        <div class=sidebar>{blurb}</div></div><div id=comments><p>{blurb}</div>""",
    "nameless": """<div>{links}</div><div>{blurb}</div><div>{title}{text}<div>{links}</div></div>
        <div>{chatter}</div><div>{blurb}</div>""",
    "table": """<table><tr><td>{links}<td>{title}{broken}<td>{blurb}<tr><td>{blurb}</table>""",
    "split": """<div>{links}</div><div>{title}<div class=part>{first}</div><div>{links}</div>
        <div class=part>{rest}</div></div><div>{blurb}</div>""",
    "boxed": """<div>{links}</div><div>{title}<div>{boxed}</div></div><div>{blurb}</div>""",
    "longer replies": """<div>{links}</div><div>{title}{text}</div><div>{replies}</div>""",
    "in a form": """<form><div role=navigation>{blurb}</div><div>{title}{text}</div></form>""",
    "bare": """{links}{title}{text}<p hidden>{blurb}<div style="display: none">{blurb}</div>""",
}
HEAD = """<!DOCTYPE html><html><head><title>Tab</title><style>p>a{}</style></head>
    <body class=comments-open><script>if (a < b) write("</p><p>code")</script><!-- <p>note -->"""


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract(HEAD + LAYOUTS[layout].format(**HTML_PARTS)) == " ".join(
        [TITLE, *BLOCKS]
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>un<b>bro</b>ken <a href=x>link</a>, and\n\t more</p>",
            "unbroken link, and more",
        ),
        ("<p>&lt;b&gt; &amp;amp; &eacute;&#233;&#xE9; 1 < 2", "<b> &amp; ééé 1 < 2"),
        ("<div>a<ul><li>b<li>c</ul>d<br>e</p>f</div>", "a b c d e f"),
        ("<p title='a>b'>cut off<a href=\"/nev", "cut off"),
        ("<p>a<![unknown]>b<?php c ?></span></div>", "ab"),
        ("plain text", "plain text"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<nav>menu</nav><footer>imprint</footer>", ""),
        (HTML_PARTS["links"], ""),
        ("<script>never closed", ""),
    ],
    ids=range(11),
)
def test_strips_markup_even_when_malformed(html, text):
    assert extract(html) == text


def test_preserves_tables_lists_and_quotes_in_article():
    extra_html = "<table><tr><td>a</td><td>b</td></tr></table><ol><li>c</ol><blockquote>d</blockquote>"
    assert extract(f"<div>{HTML_PARTS['text']}{extra_html}</div>") == " ".join(
        [*BLOCKS, "a b c d"]
    )


TAGS = "a article b body div form h1 header li main nav p script table td".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *"<>&\"' x",
    "<a href=x>",
    "<!--",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_normalizes_whitespace_for_arbitrary_html(html):
    text = extract(html)
    assert text == " ".join(text.split())


def test_main_text_extracts_full_article_for_each_row(spark):
    paragraphs = [generate_line(seed, 50) for seed in range(3000)]
    rows = [(1, None, ""), (2, "", ""), (None, "<p>a", "a"), (None, "<p>a", "a")]
    rows.append((3, "<p>".join(paragraphs), " ".join(paragraphs)))
    pages = documents(spark, rows, "page_id html text")
    result_df = pages.select("page_id", "html", main_text("html"))
    assert_same_rows(result_df.collect(), rows)
    assert pages.limit(0).select(main_text("html")).collect() == []
