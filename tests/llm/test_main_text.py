"""Tests for main text extraction using wrapper induction. All pages are synthetic."""

import html
import re
from collections import Counter

import pytest

from orderloom.llm.dom import parse
from orderloom.llm.main_text import extract_main_text
from orderloom.llm.queries import page_texts
from orderloom.llm.wrappers import extract_main_texts, match_children
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import generate_text, read_rows, table


def article(page_id: int) -> list[str]:
    return [
        generate_text(("title", page_id), 5),
        *(generate_text((page_id, index), 40) for index in range(1 + page_id % 4)),
    ]


def make_unmarked_page(page_id: int) -> str:
    """Build a page without semantic markup, so boilerplate can only be detected from other pages on the site."""
    title, *paragraphs = article(page_id)
    comments = "".join(
        f"<div><h5>{generate_text((page_id, n), 1)}</h5><p>{generate_text((n, -page_id), 30)}</p></div>"
        for n in (7, 8)
    )
    return (
        f'<div class="q"><a href="/">Home</a> <a href="/n">{generate_text(page_id, 3)}</a></div>'
        '<div class="w">The Daily Loom</div>'
        + (
            '<div class="e">We store small files on your computer.</div>'
            if page_id % 2
            else ""
        )
        + f'<div class="r"><div class="t"><h1>{title}</h1><p>{"<p>".join(paragraphs)}<p>Thanks for reading!</p>'
        f'<div class="y">Tell a friend</div></div><div class="u"><p>{generate_text(("teaser", page_id), 12)}</p></div>'
        f'<div class="i"><h3>{page_id} opinions</h3>{comments}</div></div><div class="o">Printed in 2024</div>'
    )


def test_tree_matching_preserves_sibling_order():
    left_tree = parse("<h2>a</h2><ul><li>b<li>c</ul><p>d")
    right_tree = parse("<p>d</p><ul><li>b</ul><h2>a</h2>")
    assert match_children(left_tree, right_tree).size == 3
    assert match_children(left_tree, left_tree).size == len(list(left_tree.walk())) - 1


def test_learns_template_without_semantic_markup():
    assert extract_main_texts([make_unmarked_page(n) for n in range(6)]) == [
        "\n\n".join(article(n)) for n in range(6)
    ]
    assert "Tell a friend" in extract_main_texts([make_unmarked_page(3)])[0]


def test_infers_template_slots_from_two_pages():
    pages = [
        f"<div>Welcome to our site</div><p>{generate_text(n, 30)}</p><address>1 Loom Lane</address>"
        for n in range(2)
    ]
    assert extract_main_texts(pages) == [generate_text(n, 30) for n in range(2)]


def test_preserves_article_text_in_duplicate_and_revised_pages():
    shared_paragraphs = [generate_text(n, 50) for n in range(5)]
    duplicates = [
        f"<nav>{generate_text(n, 3)}</nav><div><p>{'<p>'.join(shared_paragraphs)}</div>"
        for n in range(6)
    ]
    assert extract_main_texts(duplicates) == ["\n\n".join(shared_paragraphs)] * 6
    revisions = [
        f"<div><p>{'<p>'.join(shared_paragraphs)}<p>Update {n}</div>" for n in range(6)
    ]
    assert extract_main_texts(revisions) == [
        "\n\n".join([*shared_paragraphs, f"Update {n}"]) for n in range(6)
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; b&#33; &eacute;\n  c<b>d</b><br>e</p><p> </p><p>f<br><br>g",
            "a &lt; b! é cd e\n\nf\n\ng",
        ),
        (
            '<title>t</title><style>p{}</style><p>a<script>"</p>"</script> b<!-- c --><span hidden>d</span>',
            "a b",
        ),
        ("<nav>menu</nav><footer>imprint</footer>", ""),
        (
            '<div class="ad-slot">buy</div><p>text</p><div id="comments">first!</div><form>name</form>',
            "text",
        ),
        (
            '<form><div class="sidebar-left"><h1>Title</h1><p>text</p><aside>x</aside></div></form>',
            "Title\n\ntext",
        ),
        (
            "<article><header><h1>Title</h1></header><ul><li>one<li>two</ul></article>",
            "Title\n\none\n\ntwo",
        ),
        ("</div>plain <![odd]>text</p></b>", "plain text"),
    ],
)
def test_extracts_text_from_markup(markup, text):
    assert extract_main_texts([markup]) == [text]


def test_deeply_nested_and_long_pages_are_not_truncated():
    paragraphs = [f"paragraph {n}" for n in range(20_000)]
    assert extract_main_texts(["<div>" * 5_000 + "deep"]) == ["deep"]
    assert extract_main_texts(
        ["".join(f"<div><p>{text}</div>" for text in paragraphs)]
    ) == ["\n\n".join(paragraphs)]


def test_handles_large_host_and_edge_case_rows(spark):
    host_pages = [
        (
            n,
            f"https://{'Loom' if n % 2 else 'loom'}.example:80/{n}",
            make_unmarked_page(n),
        )
        for n in range(200)
    ]
    edge_case_pages = [
        (300, None, "<p>no address"),
        (301, "x", None),
        (None, "y", ""),
        *[(302, "z", "<p>twice")] * 2,
    ]
    expected = [(n, url, "\n\n".join(article(n))) for n, url, _ in host_pages]
    expected += [
        (300, None, "no address"),
        (301, "x", ""),
        (None, "y", ""),
        *[(302, "z", "twice")] * 2,
    ]
    assert_same_rows(
        extract_main_text(table(spark, "pages", host_pages + edge_case_pages)), expected
    )
    assert to_tuples(extract_main_text(table(spark, "pages", []))) == []


@pytest.mark.parametrize("paddings", [[2_200_000] * 6, [9_000_000, *[0] * 6]])
def test_extracted_text_is_independent_of_page_size(spark, paddings):
    pages = [
        (n, "loom.example", f"{make_unmarked_page(n)}<!--{'x' * size}-->")
        for n, size in enumerate(paddings)
    ]
    texts_df = extract_main_text(table(spark, "pages", pages)).select("page_id", "text")
    assert_same_rows(
        texts_df, [(n, "\n\n".join(article(n))) for n in range(len(pages))]
    )


def test_pages_with_null_id_and_url_are_distributed_across_partitions(spark):
    texts_df = extract_main_text(
        table(
            spark, "pages", [(None, None, make_unmarked_page(n)) for n in range(300)]
        ),
        16,
    )
    rows = to_tuples(texts_df.selectExpr("text", "spark_partition_id()"))
    assert sorted(text for text, _ in rows) == sorted(
        "\n\n".join(article(n)) for n in range(300)
    )
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 150


def test_extracted_text_matches_article_element_on_sample_data(spark, medium_tables):
    expected = []
    for page in read_rows(medium_tables, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, medium_tables), expected)
