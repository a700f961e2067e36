import html
import re

import pytest

from curbline.llm.extraction import extract_main_text, main_text
from curbline.llm.queries import page_main_texts
from curbline.sources.tables import create_local_dataframe
from tests.comparing import to_sorted_rows
from tests.llm.pages import generate_random_page
from tests.llm.samples import generate_text, read_stored_rows, with_conflicting_columns

ONE = generate_text(1, 60)
TWO = generate_text(2, 40)
OTHER = generate_text(3, 50)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>End.</p>"
TEXT = BODY.removeprefix("<h1>Title</h1>")
ARTICLE = f"Title {ONE} Short. {TWO} End."
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Part {n}</a>' for n in range(5)) + "</ul>"
READER_COMMENT = f'<div><div><a href="/u">Reader</a></div><p>{OTHER}</p></div>'

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1><p>{OTHER}</p></header><nav>{MENU}</nav><main><article>{BODY}"
        f"<footer>Filed under things</footer></article><aside>{OTHER}</aside></main>"
        f"<form><p>{OTHER}</p><input></form><footer>{OTHER}</footer>"
    ),
    "class names": (
        f'<div id="cookieNotice">{OTHER}</div><div class="top-menu">{MENU}</div>'
        f'<div class="post tag-cookies">{BODY}<div class="share">Share this</div></div>'
        f'<div id="comments">{READER_COMMENT * 20}</div>'
    ),
    "no hints": (
        f"<div>{MENU}</div><div>Buy things today</div><div><div>{BODY}</div>"
        f"<div><h3>More</h3><p>{OTHER}</p>{MENU}</div></div><div>{READER_COMMENT * 20}</div>"
        "<div>Legal</div>"
    ),
    "boxes beside bare paragraphs": (
        f"<div><p>We use cookies.</p></div>{BODY}<div>{OTHER}</div><div>Legal</div>"
    ),
    "a box for each paragraph": (
        f"<div>{MENU}</div><div>{BODY.replace('p>', 'div>')}</div><div>Legal</div>"
    ),
    "headline apart": (
        f"<div><h1>Title</h1></div><div>{BODY.removeprefix('<h1>Title</h1>')}</div>"
        f"<div>{f'<p>{OTHER}</p>' * 5}</div>"
    ),
    "table": (
        f"<table><tr><td>Site name<tr><td>{MENU}<td>{BODY}<td><b>Offer</b><br>{OTHER}"
        "<tr><td>Legal</table>"
    ),
    "line breaks": (
        f"Site name{MENU}Title<br>{ONE}<br><br>Short.<br><br>{TWO}<br>End.{MENU}Legal notice"
    ),
    "advert within": (
        f'<div><h1>Title</h1><p>{ONE}</p><div class="ad"><p>{OTHER}</p><p>Buy</p></div>'
        f"<p>Short.</p>{MENU}<p>{TWO}</p><p>End.</p></div><div>Legal</div>"
    ),
    "twin containers": (
        f'<div><h1>Title</h1><div class="text"><p>{ONE}</p><p>Short.</p></div><div class="text">'
        f'<p>{TWO}</p><p>End.</p></div><div class="box"><h3>More</h3><p>{OTHER}</p></div></div>'
    ),
    "sections and teasers": (
        f"<article><h2>Teaser</h2><p>{OTHER}</p></article><article><header><h1>Title</h1>"
        f"<p>By someone</p></header><section><p>{ONE}<p>Short.</section><section><p>{TWO}</p>"
        f"</section><p>End.</p><article><p>{OTHER}</p></article></article>"
    ),
    "frames around the page": (
        f'<form><div class="sidebar-left"><div>{BODY}</div><div class="sidebar">Offer</div></div>'
    ),
    "parts without a common class": (
        f'{MENU}<div><h1>Title</h1><p class="lead">{ONE}</p><div class="rest"><h2>Short.</h2>'
        f"<p>{TWO}</p><p>End.</p></div>{READER_COMMENT * 3}</div><div>Legal</div>"
    ),
    "header of the main part": f"<main><header><h1>Title</h1></header>{TEXT}</main>",
    "header of a post": (
        '<div class="site-header"><h1>Site</h1></div><div class="post">'
        f'<div class="entry-header"><h1>Title</h1></div><div>{TEXT}</div></div>'
    ),
    "headline before the article": f"<h1>Title</h1><article>{TEXT}</article>",
    "headline known by the title": (
        f"<title>Title | Site</title><div><h2>Title</h2>{TEXT}</div>"
        f"<div>{f'<p>{OTHER}</p>' * 9}</div>"
    ),
    "comments known by their heading": f"<article>{BODY}<h2>3 Comments</h2>{READER_COMMENT * 3}</article>",
    "names run together": (
        f'<article><div class="adslot">{OTHER}</div>{BODY}<ol class="commentlist"><li>{OTHER}'
    ),
    "box of links with a heading": f"<article>{BODY}<div><h3>More</h3>{MENU}</div></article>",
    "state in a class name": f'<div class="post comments-open"><h2>Title</h2>{TEXT}</div>',
    "frame without a headline": (
        f'<div class="content-sidebar"><div><h2>Title</h2>{TEXT}</div><div class="sidebar">Offer'
    ),
    "frame beside long comments": (
        f'<div class="sidebar-right"><article>{BODY}</article></div><div id="comments">{READER_COMMENT * 9}'
    ),
    "only teasers are articles": (
        f"<div>{BODY}</div><div>{f'<article><h3>Teaser</h3><p>{OTHER * 2}</p></article>' * 2}</div>"
    ),
    "frame that closes itself": f'<article><iframe src="/film"/>{BODY}</article>',
    "hidden text": (
        f'<title>{OTHER}</title><script>let a = "</p><p>{OTHER}"</script><style>p {{}}</style>'
        f'<div title="a > b"><!-- <p>{OTHER}</p> -->{BODY}<p hidden>{OTHER}</p>'
        f'<p style="display: none">{OTHER}</p><button>Print</button></div><!-- {OTHER}'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize("hints", ["tags", "names", "nothing"])
def test_extracts_article_from_random_layouts(hints):
    pages = [generate_random_page(seed, hints) for seed in range(300)]
    assert [
        seed for seed, (page, text) in enumerate(pages) if main_text(page) != text
    ] == []


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_prefers_main_content_over_teaser_in_semantic_tag(tag, heading):
    content = f"<div><{heading}>Title</{heading}><p>{ONE} {TWO}</p></div>"
    teaser = f"<{tag}><p>{OTHER}</p></{tag}>"
    assert (
        main_text(content + teaser)
        == main_text(teaser + content)
        == f"Title {ONE} {TWO}"
    )


def test_prefers_main_content_over_teaser_with_headline():
    assert (
        main_text(f"<div>{BODY}</div><article><h1>Teaser</h1><p>{OTHER}</p>") == ARTICLE
    )


@pytest.mark.parametrize("tag", ["article", "main"])
def test_keeps_lead_paragraph_before_semantic_tag(tag):
    page = f"<div><h1>Title</h1><p>{TWO}</p></div><{tag}><p>{ONE}</p><p>{OTHER}</p></{tag}>"
    assert main_text(page) == f"Title {TWO} {ONE} {OTHER}"


@pytest.mark.parametrize("tag", ["article", "main"])
def test_prefers_semantic_tag_when_text_lengths_are_similar(tag):
    assert main_text(f"<div><p>{ONE}</p></div><{tag}><p>{OTHER}</p></{tag}>") == OTHER


def test_prefers_main_content_over_teaser_in_nested_semantic_tags():
    page = f"<div><h1>Title</h1><p>{ONE} {TWO}</p></div><main><article><p>{OTHER}</p></article>"
    assert main_text(page) == f"Title {ONE} {TWO}"


def test_short_article_excludes_sibling_container():
    page = f"<div><article><h1>Title</h1><p>{ONE}</p></article><div><p>{TWO}</p><p>{OTHER}</p>"
    assert main_text(page) == f"Title {ONE}"


def test_extraction_continues_after_embedded_article():
    page = f"<div><h1>Title</h1><p>{ONE}</p><article>A quote</article><p>End.</p></div>"
    assert main_text(page) == f"Title {ONE} A quote End."


def test_keeps_links_in_list_with_plain_text():
    items = '<ul><li><a href="/">The report</a><li>A plain item</ul>'
    assert (
        main_text(f"<p>{ONE}</p>{items}<p>{TWO}</p>")
        == f"{ONE} The report A plain item {TWO}"
    )


def test_surge_and_window_control_content_boundary():
    page = f'{ONE}<br><a href="/">Link</a><br><a href="/">Link</a><br>A last remark'
    assert main_text(page, window=3) == f"{ONE} A last remark"
    assert main_text(page, window=2) == ONE
    assert main_text(page, window=2, surge=10) == f"{ONE} A last remark"


def test_decodes_html_entities_and_normalizes_whitespace():
    page = '<p> a &lt;b&gt;\n &amp;amp; caf&eacute;&#x1F642; un<b>broken</b> <a href="/">1</a> < 2'
    assert main_text(page) == "a <b> &amp; café🙂 unbroken 1 < 2"


@pytest.mark.parametrize(
    "junk",
    ["<div>", "</b>", "<b>", "<a href='", '<p a="', "<!--", "<script>", "&#1", "<"],
)
def test_repeated_malformed_markup_parses_in_linear_time(junk):
    assert main_text(f"<p>{ONE}</p>" + junk * 50_000 + "1" * 5000).startswith(ONE)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(4, 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", MENU),
        (None, "u", "é🙂"),
        (None, "u", "é🙂"),
    ]
    pages_df = create_local_dataframe(
        spark, [*rows, (4, "u", long_text)], "page_id long, url string, html string"
    )
    result = extract_main_text(
        with_conflicting_columns(pages_df, "text", "n_chars", "other")
    )
    assert to_sorted_rows(result, "page_id", "text", "n_chars") == [
        *[(None, "é🙂", 2)] * 2,
        *[(page_id, "", 0) for page_id in (1, 2, 3)],
        (4, long_text, len(long_text)),
    ]
    assert "other" in result.columns
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_article_elements_from_sample_pages(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_stored_rows(medium_dir, "pages")
    ]
    assert to_sorted_rows(
        page_main_texts(spark, medium_dir), "page_id", "text"
    ) == sorted(expected)
