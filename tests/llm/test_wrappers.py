"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import json
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import LONG_TEXT, sorted_rows, random_text, read_table_rows
from tickloom.llm import queries
from tickloom.llm.html_tree import Slot, align_trees, parse_html
from tickloom.llm.wrappers import extract_main_text, induce_wrappers, extract_page_text

PAGE_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": "<header><h1>The Site</h1><nav>{menu}</nav></header>"
    "<div class=cookie-notice>{notice}</div><main><article><header><h1>{title}</h1></header>"
    "{paragraphs}<div class='ad'>{advert}</div>"
    "<footer>{advert}</footer></article><section id=comments>{comments}</section></main>"
    "<aside>{notice}</aside><form><p>{notice}</p><input></form>",
    "cryptic": "<div class=k1>{menu}</div><div class=k2><p>{notice}</p></div><div class=k3>"
    "<div class=k4><h1>{title}</h1><div class=k5>{paragraphs}<div class=k6>{advert}</div>"
    "<div class=k7>{menu}</div><p>Thanks for reading.</p></div></div><div class=k8>{comments}</div>"
    "</div><div class=k9>{notice} {advert}</div>",
    "unnamed": "<div>{menu}</div>{banner}<div><div><p>{notice}</p></div><div><h2>{title}</h2>"
    "{paragraphs}</div></div><div>{advert}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{paragraphs}<td>{notice}</table><p>{advert}",
    "rows": "<table><tr><td colspan=2>{notice}<tr><td><h1>{title}</h1>{paragraphs}<td>{menu}"
    "<tr><td>{advert}</table>",
    "form": "<form id=page><div class='with-sidebar'><div class=side>{menu}{notice}</div>"
    "<div class='post post-{number}000'><h1>{title}</h1>{divisions}</div></div></form>",
    "sections": "<div class=top>{notice}</div><div class=story><h1>{title}</h1>{sections}"
    "<div class=talk>{comments}</div></div>",
    "debate": "<div class=a><h1>{title}</h1><div class=b>{paragraphs}</div></div>"
    "<div class=c>{replies}</div>",
    "chapters": "<article><h1>{title}</h1>{chapters}<div class=z>{comments}</div></article>",
    "flat": "<div>{menu}</div><h1>{title}</h1>{paragraphs}<div>{notice}</div>",
}


def make_synthetic_page(layout, page_number):
    rng = random.Random(f"{layout}{page_number}")
    title, *blocks = [
        random_text(rng.randint(4, 70), rng.random()) for _ in range(rng.randint(2, 9))
    ]
    comment_template = "<div class=q1><div class=q2>{}</div><p>{}</p></div>"
    page = LAYOUTS[layout].format(
        number=page_number,
        title=title,
        paragraphs="\n".join(f"<p>{block}" for block in blocks),
        divisions="".join(f"<div>{block}</div>" for block in blocks),
        sections="".join(f"<section><p>{block}</p></section>" for block in blocks),
        chapters="".join(
            f"<div class=y><h2>{'</h2><p>'.join(blocks[n : n + 2])}</div>"
            for n in range(0, len(blocks), 2)
        ),
        replies="".join(
            f"<p>{random_text(40, f'{page_number} {n}')}" for n in range(9)
        ),
        menu="".join(
            f"<a href='/{n}'>{random_text(3, rng.random())}</a> " for n in range(9)
        ),
        notice=random_text(300, "notice"),
        advert=random_text(20, rng.randrange(3)),
        banner=f"<div>{random_text(9, 'banner')}</div>" * rng.randrange(2),
        comments="".join(
            comment_template.format(
                random_text(2, rng.random()), random_text(50, rng.random())
            )
            for _ in range(rng.randrange(12))
        ),
    )
    return f"<html><head><title>{title}</title></head><body>{page}", "\n".join(
        [title, *blocks]
    )


def test_page_texts_query_extracts_every_article(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted_rows(queries.page_texts(spark, sample_dir).collect()) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_learns_templates_without_semantic_markup(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    pages_by_url = {
        f"https://{x}.example/{n}": make_synthetic_page(x, n)
        for x in LAYOUTS
        for n in range(30)
    }
    pages_df = spark.createDataFrame(
        [(0, url, page) for url, (page, _) in pages_by_url.items()], PAGE_SCHEMA
    )
    actual = extract_main_text(pages_df.repartition(4)).collect()
    assert len(actual) == len(pages_by_url)
    assert (
        sorted(row.url for row in actual if row.text != pages_by_url[row.url][1]) == []
    )


def test_removes_boilerplate_repeated_inside_articles(spark):
    articles = [[random_text(20, f"{n} {k}") for k in range(40)] for n in range(12)]
    rows = [
        (
            n,
            "//one.example",
            "<p>".join(["<article>", *x[: n + 9], "Join us.", *x[n + 9 :]]),
        )
        for n, x in enumerate(articles)
    ]
    actual = sorted(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()
    )
    assert [row.text.splitlines() for row in actual] == articles


def test_extract_main_text_handles_edge_cases(spark):
    page, article = make_synthetic_page("semantic", 1)
    long_page = "<article><p>" + LONG_TEXT.replace("\n", "<p>")
    rows = [
        (1, None, None, ""),
        (2, "//a.example", "", ""),
        (None, "no address", page, article),
    ]
    rows += [(3, "http://copies.example/", page, article)] * 9
    rows += [(4, "//a.example", long_page, LONG_TEXT)]
    rows += [(5, "//b.example", "<div>" * 5000 + "x", "x")]
    pages_df = spark.createDataFrame(rows, f"{PAGE_SCHEMA}, text string")
    pages_df = pages_df.selectExpr("*", "1 host", "2 wrapper")
    expected = [(page_id, url, text) for page_id, url, _, text in rows]
    assert sorted_rows(extract_main_text(pages_df).collect()) == sorted_rows(expected)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_wrapper_counts_all_pages_and_limits_slots(spark):
    def make_page(n):
        return (
            "".join(f"<div class=x{n}y{k}></div>" for k in range(30))
            + f"<p>{random_text(9, n)}"
        )

    pages_df = spark.createDataFrame(
        [(n, "//one.example", make_page(n)) for n in range(100)], PAGE_SCHEMA
    )
    [row] = induce_wrappers(pages_df).collect()
    slots = list(Slot.from_lists(json.loads(row.wrapper)).walk())
    assert row.pages == max(slot.pages for slot in slots if slot.tag == "p") == 100
    assert len(slots) <= 2048


@pytest.mark.parametrize("partitions", [1, 5])
def test_learns_all_layouts_for_host_with_thousands_of_slots(spark, partitions):
    def make_page(n):
        empty_divs = "".join(f"<div class=x{k}></div>" for k in range(30))
        article = f"<article><p>{random_text(30, n)}<p>{random_text(9, f'notice {n % 100}')}</article>"
        return f"<div class=layout{n % 100}>{empty_divs}{article}</div><div></div>"

    pages_df = spark.createDataFrame(
        [(n, "//one.example", make_page(n)) for n in range(500)], PAGE_SCHEMA
    )
    actual = extract_main_text(pages_df.repartition(partitions)).collect()
    assert len(actual) == 500
    assert sum(row.text != random_text(30, row.page_id) for row in actual) == 0


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp; simple, 1 < 2", "plain & simple, 1 < 2"),
        ("<p>a<b>b</b> \n <i>c</i>&#x21;&lt;p&gt;<p>d<br>e", "ab c!<p>\nd\ne"),
        (
            "<script>var t='</p>';</script><!-- <p>no --><P title='a>b'>yes</P></span></div>",
            "yes",
        ),
        ("<p>one <span hidden>no</span>line <button>no</button>only", "one line only"),
        (
            "<article><p>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ("<nav><p>menu</p></nav><footer>small print</footer>", ""),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_page_text(page) == text


def test_tree_alignment_maximizes_ordered_slot_matches():
    first = parse_html("<div><ul></ul></div><div><h1></h1><p></div><div></div>")
    second = parse_html("<div><h1></h1><p></div><div><ul></ul></div>")
    match_count, pairs = align_trees(first, second)
    assert match_count == 5
    assert [
        (first.children.index(a), second.children.index(b)) for a, b, _ in pairs
    ] == [
        (1, 0),
        (2, 1),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" x&"]
            + [
                f"<{slash}{tag}>"
                for slash in ("", "/")
                for tag in "p div li a h1".split()
            ]
            + [
                "<article>",
                "<form>",
                "<td>",
                "<tr>",
                "<i hidden>",
                "</i>",
                "<script>",
                "<!--",
            ]
        )
    )
)
def test_arbitrary_markup_yields_nonempty_trimmed_lines(parts):
    text = extract_page_text("".join(parts))
    assert all(line and line == line.strip() for line in text.splitlines())
