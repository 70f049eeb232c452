"""Tests for HTML main text extraction. All pages are synthetic."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargetally.llm.html_text import (
    TextRegion,
    extract_main_text,
    main_text,
    find_text_regions,
)
from tests.builders import to_multiset
from tests.llm.builders import generate_text, with_conflicting_columns

BLOCKS = [
    "A <short> title",
    generate_text(1, 40, 40),
    "Yes.",
    generate_text(2, 30, 30),
    "The end & more.",
]
TITLE, *PARAGRAPHS = map(html.escape, BLOCKS)
HEADLINE = f"<h1>{TITLE}</h1>"
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(8))
    + "</ul>"
)
NOISE = generate_text("noise", 25, 25)
COMMENTS = "".join(
    f"<div><p>{generate_text(n, 45, 45)}</p><p>Reader {n}</p></div>"
    for n in range(5, 11)
)

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1>{NOISE}</header><nav>{LINKS}</nav><main><article><header>{HEADLINE}
        <p>By someone</p></header>{BODY}<footer>{NOISE}</footer></article><aside>{NOISE}</aside>
        <section id=comments><article>{COMMENTS}</article></section></main><footer>{NOISE}</footer>""",
    "named boxes": f"""<div class="page has-sidebar"><div id=cookieNotice>{NOISE}</div><div class=post>{HEADLINE}
        {BODY.replace("<p>Yes", f"<div class=ad-slot>{NOISE}</div><form>{NOISE}<input></form><p>Yes")}
        <div class=comment-list>{COMMENTS}</div></div><div class=sidebar>{NOISE}</div></div>""",
    "nameless boxes": f"""<div><div>{LINKS}</div><div>{NOISE}</div><div>{HEADLINE}{BODY}{LINKS}</div>
        <div><h3>About</h3><p>{NOISE}</p></div><div>{COMMENTS}</div><div>{NOISE}</div></div>""",
    "headline beside the body": f"<div>{LINKS}</div><div>{HEADLINE}<div><div>{BODY}</div></div></div><p>{NOISE}",
    "headline in its own header": f"""<div>{LINKS}</div><div><div class=entry-header>{HEADLINE}</div>
        <div class=entry-content>{BODY}</div></div><p>{NOISE}""",
    "boxes as paragraphs": f"<div>{NOISE}</div><div>{HEADLINE}{BODY.replace('p>', 'div>')}</div><div>{LINKS}</div>",
    "sections": f"""<div>{NOISE}</div><div>{HEADLINE}<section>{BODY.replace("Yes.</p>", "Yes.</p></section><section>")}
        </section></div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h2>{TITLE}</h2>{"<br><br>".join(PARAGRAPHS)}<td>{NOISE}
        <tr><td>{NOISE}</table>""",
    "flat": f"<p>{NOISE}</p>{HEADLINE}{BODY}{LINKS}<p>Imprint</p>",
    "inside a form": f"<form><div class=menu>{LINKS}</div><div>{HEADLINE}{BODY}</div></form>",
    "unclosed tags": f"<nav>{LINKS}</nav><ARTICLE>{HEADLINE}{BODY.replace('</p>', '<b>')}</ARTICLE><footer>{NOISE}",
    "teasers": f"<div><article><p>Read this too</p></article></div><div>{HEADLINE}{BODY}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><head><title>Tab</title><style>p{}</style><script>let end = "</p><p>x";</script></head>'

    assert (
        main_text(
            f"{head}<body class=sidebar><!-- <p>note</p> -->{LAYOUTS[layout]}"
        ).split("\n")
        == BLOCKS
    )


def test_title_distinguishes_short_article_from_long_comments_and_site_name():
    comments = "".join(f"<p>{generate_text(n, 200)}</p>" for n in range(9))
    page = f"""<title>Brief news | Site</title><div><h1>Site</h1><p>{NOISE}</p></div>
        <div><h2>Brief news</h2><p>It rained.</p><section><p>And then?</p></section></div><div>{comments}</div>"""

    assert main_text(page) == "Brief news\nIt rained.\nAnd then?"


def test_header_with_byline_is_not_mistaken_for_full_article():
    page = f"<title>{TITLE}</title>{LINKS}<div><div>{HEADLINE}<p>By someone</p></div><div>{BODY}</div></div><p>{NOISE}"

    assert main_text(page).split("\n") == [BLOCKS[0], "By someone", *BLOCKS[1:]]


def test_decodes_entities_once_and_does_not_split_on_inline_markup():
    page = """<article><p title="a>b"> caf&eacute;\n\t&#8364;&#x1D11E; &amp;lt; un<em>broken</em>
        <a href=x>link</a><span hidden>unseen <span>too</span> this</span> 1 < 2</p><ul><li>one<li>|</ul></article>"""

    assert main_text(page) == "café €𝄞 &lt; unbroken link 1 < 2\none\n|"


def test_text_regions_end_where_window_sum_drops_to_zero():
    lengths = [0, 5, 0, 0, 0, 40, 50, 0, 0, 7, 0, 0, 0]

    assert list(find_text_regions(list(enumerate(lengths)), 3)) == [
        TextRegion(1, 2, 5, 5),
        TextRegion(5, 10, 90, 97),
    ]


TAGS = "p div article main section nav header h1 li td tr table body br button svg a".split()
TAG_SOUP_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<a href=x>",
    "<i hidden>",
    "<![x",
    "<!--",
    "<",
    "&#",
]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(TAG_SOUP_FRAGMENTS) | st.sampled_from(["text", NOISE]),
        max_size=25,
    )
)
def test_normalizes_whitespace_for_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_html = "<div>" * 20_000 + "<p>𝄞 x</p>" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        *[(4, "u", "bare")] * 2,
        (None, "u", long_html),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )

    result = extract_main_text(pages.selectExpr("*", "1 AS text"))

    empty_rows = [(1, None, "", 0), (2, "u", "", 0), (3, "u", "", 0)]
    assert to_multiset(result) == to_multiset(
        [
            *empty_rows,
            *[(4, "u", "bare", 4)] * 2,
            (None, "u", "\n".join(["𝄞 x"] * 20_000), 79_999),
        ]
    )
    assert extract_main_text(pages.limit(0)).isEmpty()
