"""Test main-text extraction on synthetic page layouts, and the maximum subarray search against brute force."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetgrid.llm.corpus import read_table
from fleetgrid.llm.html_extraction import (
    TokenWeights,
    max_subarray_range,
    extract_main_text,
    label_by_markup,
    main_text,
)
from fleetgrid.llm.jobs import page_texts
from tests.llm.support import to_multiset, generate_text, with_conflicting_columns

TITLE = generate_text(1, 5)
FIRST = generate_text(2, 60)
SECOND = generate_text(3, 40)
CHATTER = generate_text(4, 300)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"{TITLE}\n\n{FIRST}\n\n{SECOND}\n\nEnd."
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 2)}</a>" for n in range(8))
    + "</ul>"
)
HEAD_HTML = "<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>x = '<p>no</p>'</script>"

LAYOUTS = {
    "semantic": f"""{HEAD_HTML}<body class="has-sidebar"><header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>
        {ARTICLE_HTML}<footer>Posted today</footer></article><section id="comments"><article><p>{CHATTER}</article></section>
        </main><aside><p>{CHATTER}</aside><form><label>Mail</label><input></form>""",
    "named divs": f"""{HEAD_HTML}</head><div class="cookieNotice">{generate_text(5, 30)}</div><div class="layout sidebar-left">
        <div class=post>{ARTICLE_HTML}</div><div class="side_widget">{generate_text(6, 40)}</div></div>
        <div id=footer>Imprint</div>""",
    "nameless divs": f"""<div class=a>{MENU_HTML}</div><div class=b><p>{generate_text(5, 30)}</div><div class=c>
        <div class=d>{ARTICLE_HTML}</div><div class=e><div><b>Reader</b><p>{generate_text(6, 25)}</div></div></div>
        <div>{MENU_HTML} Imprint</div>""",
    "long nameless comments": f"""<div class=a><p>{generate_text(5, 30)}</div><div class=b><h1>{TITLE}</h1><div class=c>
        <p>{FIRST}<p>{SECOND}<p>End.</div><div class=d>{f"<div class=e><b>Reader</b><p>{generate_text(6, 30)}</div>" * 8}""",
    "split body": f"""<div class=a><h2>{TITLE}</h2></div><div><div class=b><div>{FIRST}</div><div class=ad>Buy</div>
        </div><div class=c><img src=x></div><div class=b><p>{SECOND}<p>End.</div></div><div>{generate_text(5, 30)}""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}<tr><td colspan=3><a href=/>Imprint</a></table>",
    "insets": f"""<article class="post comments-open"><header><h1>{TITLE}</h1><span>by somebody</span></header>
        <p>{FIRST}<div class="ad"><div><p>Buy</p>{MENU_HTML}</div></div><p>{SECOND}<span hidden>unseen</span>
        <!-- <p>old</p> --><aside>{MENU_HTML}</aside><p>End.""",
    "wrapping form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "flat": f"<div>{MENU_HTML}</div>{ARTICLE_HTML}<div>{MENU_HTML}</div>",
}


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


@pytest.fixture(scope="module", params=["first guesses", "learnt"])
def weights(request, spark, small_dir):
    if request.param == "learnt":
        return TokenWeights.fit(label_by_markup(read_table(spark, small_dir, "pages")))
    return TokenWeights()


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_prefers_earliest_then_shortest_range(scores):
    spans = [
        (start, end) for end in range(len(scores) + 1) for start in range(end, -1, -1)
    ]
    assert max_subarray_range(scores) == max(
        spans, key=lambda span: sum(scores[span[0] : span[1]])
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(weights, layout):
    assert main_text(LAYOUTS[layout], weights) == EXPECTED_TEXT


def test_handles_character_references_whitespace_inline_markup_and_blocks(weights):
    page = """<ARTICLE><h2> A &amp;amp; B&#33; </h2><p title="a > b">un<b>bro</b>ken\n\t1 < 2<br>&eacute;&#x1F600;
        <a href=/x/>link</a></P><ul><li>one<li>two</ul><table><tr><td>cell<td>other</table></ARTICLE>"""
    assert (
        main_text(page, weights)
        == "A &amp; B!\n\nunbroken 1 < 2 é😀 link\n\none\n\ntwo\n\ncell\n\nother"
    )


def test_handles_very_long_numeric_character_references(weights):
    page = f"<article><p>{FIRST} &#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000};</article>"
    assert main_text(page, weights) == f"{FIRST} A \ufffd \ufffd"


def test_trailing_slash_in_unquoted_url_does_not_close_script_tag(weights):
    page = f"<article><p>{FIRST}</p><script src=/code/>var a = 1</script><script src='a'/><p>{SECOND}</article>"
    assert main_text(page, weights) == f"{FIRST}\n\n{SECOND}"


def test_words_score_positive_and_tags_negative(weights):
    for zone, kind in [*weights.seen, ("page", "linked words"), ("inset", "<div>")]:
        assert (
            weights.of(zone, kind) < 0
            if kind.startswith("<")
            else weights.of(zone, kind) > 0
        )


def test_fit_learns_content_boundary_tags_from_labelled_pages(spark):
    def make_labelled_page(seed):
        boilerplate = f"<blockquote>{generate_text(seed, 3)}</blockquote>"
        content = f"<div>{generate_text((seed,), 30)}</div><div>Fin</div>"
        return (
            boilerplate + content + boilerplate,
            len(boilerplate),
            len(boilerplate + content),
        )

    rows = [
        *map(make_labelled_page, range(200)),
        (None, 0, 1),
        ("<p>unlabelled", None, None),
    ]
    fitted_weights = TokenWeights.fit(
        spark.createDataFrame(rows, "html string, content_start int, content_end int")
    )
    held_out_page = make_labelled_page("unseen")[0]
    expected = f"{generate_text(('unseen',), 30)}\n\nFin"
    assert (
        main_text(held_out_page, fitted_weights)
        == expected
        != main_text(held_out_page, TokenWeights())
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'= &!-",
                "p",
                "div",
                "<p>",
                "</p>",
                "<nav>",
                "<head>",
                "<script>",
                "<!--",
            ]
        )
    )
)
def test_normalises_whitespace_in_malformed_html(fragments):
    text = main_text("".join(fragments), TokenWeights())
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_edge_case_rows(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(10_000)]
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (None, "u", f"{HEAD_HTML}<nav>{MENU_HTML}</nav>", ""),
        *[(3, "u", LAYOUTS["semantic"], EXPECTED_TEXT)] * 2,
        (
            4,
            "u",
            "<article>" + "".join(f"<p><b>{block}" for block in paragraphs),
            "\n\n".join(paragraphs),
        ),
        (5, "u", "<div>" * 20_000 + "deep 😀", "deep 😀"),
        (6, "u", "tie one" + "<div></div>" * 500 + "tie two", "tie one"),
    ]
    df = pages(spark, [case[:3] for case in cases])
    actual = extract_main_text(df, TokenWeights.fit(label_by_markup(df))).collect()
    assert to_multiset(actual) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


def test_empty_table(spark):
    assert (
        extract_main_text(
            pages(spark, []), TokenWeights.fit(label_by_markup(pages(spark, [])))
        ).collect()
        == []
    )


def test_extracts_article_text_from_sample_pages(spark, small_dir):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.S)[1]
        )
        words = (
            html.unescape(block.replace("<b>", "").replace("<br>", " ")).split()
            for block in blocks
        )
        return "\n\n".join(" ".join(block) for block in words if block)

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_table(spark, small_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, small_dir).collect()
    } == expected
