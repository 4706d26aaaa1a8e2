"""Tests for boilerplate removal (style tree and markup only) and HTML text extraction."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.support import PAGES_SCHEMA, collect_by_id, make_df, random_text
from tillstone.llm.jobs import page_articles
from tillstone.llm.markup import parse_html
from tillstone.llm.style_tree import extract_main_text, extract_page_text

BODY = random_text(1, 40)


def extract_single_page(page):
    return extract_page_text(parse_html(page), None, {}, 0.4)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#x1F600;&eacute;\n\t c<b>d</b>e<br>f",
            "a&b <p> 😀é cde f",
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>no --><P title='a>b'>1 < 2<style>p{}",
            "1 < 2",
        ),
        (
            "<ul><li>one<li>two</ul><p>three<h2>four</h2>five</div>",
            "one\n\ntwo\n\nthree\n\nfour\n\nfive",
        ),
        (
            "<p>in<span hidden>no</span><span class='ad'><span>no</span>no</span>line"
            "<button>no</button>",
            "inline",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header>"
            f"<p>{BODY}<footer>no</footer>",
            f"Title\n\n{BODY}",
        ),
        (
            f"<form><div class='has-sidebar'><h1>Title</h1><p>{BODY}"
            "<div id=sideBar class=sidebar>no",
            f"Title\n\n{BODY}",
        ),
        (
            f"<article><p>short</article><section id='comments'><article><p>{BODY}"
            "</article></section>",
            "short",
        ),
        (
            f"<div><h1>Title</h1><div class=x><p>{BODY}<ul><li><a href=/>no</a></ul></div>"
            "<div class=y><p>no",
            f"Title\n\n{BODY}",
        ),
        (
            f"<article><p>{BODY}<table><tr><td>1<td>2<tr><td>3</table><p>end</article>",
            f"{BODY}\n\n1\n\n2\n\n3\n\nend",
        ),
        ("<nav>only a menu</nav><aside>and a box</aside>", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        (f"&#{'9' * 5000};", "\ufffd"),
    ],
    ids=range(12),
)
def test_extracts_single_page_text_from_markup(page, text):
    assert extract_single_page(page) == text


def test_style_tree_removes_boilerplate_missed_by_markup_rules(spark):
    def make_article(seed):
        body = [random_text(100 * seed + n, 12) for n in range(2 + seed % 3)]
        return [random_text(seed, 4), "Summary", *body] if seed else []

    def render_page(seed):
        title, heading, *body = make_article(seed) or ["", ""]
        blocks = [
            f"<h2>{heading}</h2>",
            *(f"<p>{block}" for block in body),
            "<h2>Read next</h2>",
        ]
        blocks.insert(2, "<div class=q>Get our letter, every day of the week</div>")
        banner = random_text(7, 90)
        footer = random_text(seed % 2, 70, "de")
        return f"""<header><h1>{title}</h1>Site</header><div><p>{banner}</div>
            <div>{"".join(blocks)}</div><div><p>{footer}</div>"""

    rows = [
        (n, f"https://Site.example/{n}", render_page(min(n, 12))) for n in range(60)
    ]
    rows.append((99, "https://other.example/", render_page(1)))
    actual = collect_by_id(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA)), "page_id"
    )
    assert [actual[n]["text"] for n in range(60)] == [
        "\n\n".join(make_article(min(n, 12))) for n in range(60)
    ]
    assert random_text(7, 90) in actual[99]["text"]


def test_extracts_complete_articles_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(page_articles(spark, sample_dir), "page_id")
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.pop("html"), re.S)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        assert actual[page["page_id"]] == page | {"text": text, "n_chars": len(text)}
