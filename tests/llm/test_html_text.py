"""Tests for main text extraction from synthetic HTML layouts and the sample pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ledgerline.llm.html_text import composite_density, extract_main_text, main_text
from ledgerline.llm.queries import page_texts
from tests.llm.corpus import documents, generate_text, check_and_collect

LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>name</b><p>{generate_text(50 + n, 90)}</p></div>" for n in range(9)
)
BOILERPLATE_TEXT = generate_text(70, 18)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{BOILERPLATE_TEXT}</header><nav>{LINKS}</nav><main><article>"
    f"<header>{{title}}</header>{{first}}<aside>{BOILERPLATE_TEXT}</aside>{{rest}}</article>"
    f"<section id=comments>{COMMENTS_HTML}</section></main><footer>{BOILERPLATE_TEXT}</footer>",
    "named boxes": f"<div class='page has-sidebar'><div id=cookieBar>{BOILERPLATE_TEXT}</div>"
    f"<div class=post>{{title}}{{first}}<div class=ad-slot>{BOILERPLATE_TEXT}</div>{{rest}}</div>"
    f"<div class=comment-list>{COMMENTS_HTML}</div><div class=sidebar><p>{BOILERPLATE_TEXT}</p></div></div>",
    "nameless boxes": f"<div class=a>{LINKS}</div><div class=b>{BOILERPLATE_TEXT}</div><div class=c>{{title}}"
    f"{{first}}<div>{LINKS}</div>{{rest}}</div><div class=d><p>{BOILERPLATE_TEXT}</p>{LINKS}</div>",
    "comments under a heading": "<div>{title}{first}{rest}</div>"
    f"<div><h3>9 Comments</h3>{COMMENTS_HTML}</div>",
    "unmarked comments": "<div class=a>{title}{first}{rest}</div>"
    f"<div class=b><div><a href=u>name</a><p>{BOILERPLATE_TEXT}</div><div><a href=u>name</a><p>{BOILERPLATE_TEXT}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{{title}}{{first}}{{rest}}<td>{LINKS}"
    "<tr><td colspan=3>Imprint <a href=/>Home</a></table>",
    "sections": f"<div>{LINKS}</div><div>{{title}}<section>{{first}}</section>"
    "<section>{rest}</section></div>",
    "headline above the body": f"<div class=a>{LINKS}</div><div class=b>{{title}}"
    "<div class=c>{first}{rest}</div></div>",
    "inside a form": f"<form><div>{LINKS}</div><div>{{title}}{{first}}{{rest}}</div></form>",
    "bare": "{title}{first}{rest}",
}


@pytest.mark.parametrize("lengths", [(40, 2, 60, 80, 1), (12, 9), (3, 900, 5)], ids=str)
@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout, lengths):
    texts = [generate_text(20 + n, word_count) for n, word_count in enumerate(lengths)]
    first, *rest = (f"<p>{text}</p>" for text in texts)
    page = layout.format(title="<h1>The title</h1>", first=first, rest="\n".join(rest))
    assert main_text(f"<title>Tab</title><body>{page}") == " ".join(
        ["The title", *texts]
    )


def test_extracts_article_with_inline_links_and_emphasis():
    text = generate_text(1, 70)
    markup = text.replace(" the ", " <a href=x><em>the</em></a> ")
    assert (
        main_text(
            f"<div class=a><p>{BOILERPLATE_TEXT}</div><div class=b><p>{markup}</div>{LINKS}"
        )
        == text
    )


def test_merges_article_split_across_containers():
    first, second = (
        f"<div class=x><p>{generate_text(n, 50)}<p>{generate_text(n + 2, 40)}</div>"
        for n in (1, 2)
    )
    expected = " ".join(
        [
            generate_text(1, 50),
            generate_text(3, 40),
            generate_text(2, 50),
            generate_text(4, 40),
        ]
    )
    assert (
        main_text(f"{LINKS}{first}<div class=y>{BOILERPLATE_TEXT}</div>{second}")
        == expected
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a<b>b</b> \n c<br>d&amp;e &eacute;&#233;&#xe9; 1 < 2</p>",
            "ab c d&e ééé 1 < 2",
        ),
        ("<p>see <a href=x>this</a>, then</p>", "see this, then"),
        ("<script>x='</p><p>no'</script><style>p{}</style><p>yes<!-- no -->", "yes"),
        ("<p hidden>no<p style='display: none'>no<p>yes<button>no</button>", "yes"),
        ("<p><b>never closed<p>next</p><p>cut </", "never closed next cut"),
        ("<p>cut <a href='x", "cut"),
        ("</div></p><![odd]><p>stray</span> ends", "stray ends"),
        ("plain text", "plain text"),
        (f"<nav>{LINKS}</nav>", ""),
        pytest.param("<p>&#" + "9" * 5000 + ";", "�", id="huge reference"),
        ("<P TITLE='a > b' CLASS=ad>no<p title=\"it's\">yes<svg/> too", "yes too"),
        pytest.param("start" + "<a " * 500_000, "start", id="tags that never end"),
        pytest.param(
            "start" + "<!-- >" * 500_000, "start", id="comments that never end"
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
    ],
)
def test_handles_markup_edge_cases(markup, text):
    assert main_text(markup) == text


def test_links_and_tags_lower_text_density():
    baseline = composite_density(500, 2, 0, 0, 0.2)
    assert (
        baseline
        > composite_density(500, 20, 0, 0, 0.2)
        > composite_density(500, 20, 400, 10, 0.2)
    )
    assert composite_density(500, 20, 500, 10, 0.2) == 0


def test_handles_edge_case_rows(spark):
    long_page = f"<p>{generate_text(1, 300)}</p>" * 2000
    rows = [(None, None), (1, ""), (2, "<p>same"), (2, "<p>same"), (3, long_page)]
    pages_df = documents(spark, rows).withColumn("html", col("text"))
    expected = ["", "", "same", "same", " ".join([generate_text(1, 300)] * 2000)]
    assert check_and_collect(extract_main_text(pages_df), "text") == [
        (text,) for text in expected
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_matches_sample_article_elements(spark, sample_data):
    actual = {
        row["page_id"]: row[1:] for row in page_texts(spark, sample_data).collect()
    }
    for page in pq.read_table(f"{sample_data}/pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>?", " ", article)).split())
        assert actual[page["page_id"]] == (page["url"], text, len(text))
