"""Tests for main text extraction using semantic markup, or per-host template detection when it is absent."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackledger.llm import html_slices
from rackledger.llm.html_blocks import extract_visible_blocks
from rackledger.llm.html_text import (
    TemplateRules,
    _extract_host_texts,
    extract_main_text,
    count_repeating_pages,
    build_suffix_array,
)
from rackledger.llm.queries import page_texts
from tests.llm.support import (
    generate_random_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples

# All pages in this module are synthetic test data.
UNMARKED = """<div><div>Welcome to the Daily Example, est. 1901</div>
<div>Home</div><div>World</div><div>Sport</div></div>
<div><h1>{title}</h1><p>{first}</p><p>Sign up for our letter, it is free.</p><p>{second}</p></div>
<div>All rights reserved by the Daily Example and its many owners, page {number}</div>"""


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5), st.integers(1, 6)
)
def test_suffix_array_and_repeat_counts_match_brute_force(pages, length):
    tokens = [token for page in pages for token in page]
    page_indices = np.repeat(
        np.arange(len(pages)), np.array([len(page) for page in pages], int)
    )
    windows = [
        [page[i : i + length] for i in range(len(page) - length + 1)] for page in pages
    ]
    expected = [
        max(
            (
                sum(window in other for other in windows)
                for window in page_windows[max(0, i - length + 1) : i + 1]
            ),
            default=0,
        )
        for page, page_windows in zip(pages, windows)
        for i in range(len(page))
    ]

    suffixes, _ = build_suffix_array(np.array(tokens, np.uint64), length)
    assert suffixes.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + length]
    )
    assert (
        count_repeating_pages(
            np.array(tokens, np.uint64), page_indices, length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; &#233;&nbsp;\n b<b>c</b><br>d<p>1 < 2",
            "a &amp; é bc\nd\n1 < 2",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p hidden>h<p>seen',
            "seen",
        ),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        (
            '<div class="has-sidebar"><p class="ad">x<p>a <span class="promo">y</span>b<p id="cookie-notice">z',
            "a b",
        ),
        (
            "<p>outside<article><header><h1>T</h1></header><ul><li>a<li><a>b</a></ul></article>",
            "T\na\nb",
        ),
        (
            '<article>a<section id="comments"><article>c</article></section></span>b</article>',
            "a\nb",
        ),
        (
            '<div><p>A long enough text.</div><div class="x"><a>one</a> <a>two</a></div>',
            "A long enough text.",
        ),
    ],
)
def test_extracts_single_page_text_from_markup(page, text):
    assert _extract_host_texts([page.encode()], TemplateRules()) == [text.encode()]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![]-=\"' x1",
                "<p",
                "<a",
                "</div>",
                "<script>",
                " class",
                "&#xD800;",
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        block.text == block.text.strip() != b""
        for block in extract_visible_blocks("".join(fragments))
    )


def extract_article_text(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_extracts_article_text_from_every_page(spark, data_dir):
    expected = []
    for page in read_parquet_rows(data_dir, "pages"):
        text = extract_article_text(page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))

    assert to_sorted_tuples(page_texts(spark, data_dir)) == sorted(expected)


def test_template_detection_extracts_most_articles_without_semantic_markup(
    spark, large_dir
):
    pages = read_parquet_rows(large_dir, "pages")
    semantic_tag_re = re.compile(r'(</?)(?:nav|article|footer|div class="ad")>')
    unmarked_rows = [
        (page["page_id"], page["url"], semantic_tag_re.sub(r"\1div>", page["html"]))
        for page in pages
    ]

    actual = dict(
        to_sorted_tuples(
            extract_main_text(create_pages_df(spark, unmarked_rows)), "page_id", "text"
        )
    )

    assert sum(
        actual[page["page_id"]] == extract_article_text(page["html"]) for page in pages
    ) >= 0.95 * len(pages)


def test_removes_rare_ad_in_template_slot_but_keeps_duplicate_articles_and_other_layouts():
    rng = random.Random(1)
    ads = [generate_random_text(rng, 9) for _ in range(3)] * 5 + [
        generate_random_text(rng, 90)
    ]
    articles = [generate_random_text(rng, 40) for _ in range(8)] * 2
    pages = [
        f"<div>{ad}</div><div>{article}</div>" for ad, article in zip(ads, articles)
    ]

    actual = _extract_host_texts(
        [page.encode() for page in [*pages, "<div>A page of its own kind</div>"]],
        TemplateRules(),
    )

    assert [text.decode() for text in actual] == [*articles, "A page of its own kind"]


def test_removes_unmarked_template_in_every_slice_but_keeps_shared_passages(spark):
    rng = random.Random(0)
    quotation = generate_random_text(rng, 60)
    articles = [
        {
            "title": generate_random_text(rng, 4),
            "first": generate_random_text(rng, 40),
            "second": generate_random_text(rng, 30) if n % 4 else quotation,
        }
        for n in range(90)
    ]
    rows = [
        (n, f"https://News.example.org:80/{n}", UNMARKED.format(number=n, **article))
        for n, article in enumerate(articles)
    ]

    result_df = extract_main_text(create_pages_df(spark, rows), slice_pages=30)

    assert to_sorted_tuples(result_df, "page_id", "text") == [
        (n, "\n".join(article.values())) for n, article in enumerate(articles)
    ]


@pytest.mark.parametrize("sizes", [{}, {"slice_pages": 4}, {"slice_bytes": 2000}])
def test_removes_template_slot_of_rare_notices_regardless_of_slice_size(spark, sizes):
    rng = random.Random(2)
    notices = [generate_random_text(rng, 12) for _ in range(20)] * 2 + [
        generate_random_text(rng, 12) for _ in range(20)
    ]
    articles = [generate_random_text(rng, 40) for _ in notices]
    pages = [
        f"<div>{notice}</div><div>{article}</div>"
        for notice, article in zip(notices, articles)
    ]

    result_df = extract_main_text(
        create_pages_df(
            spark, [(n, "//a.example.org", page) for n, page in enumerate(pages)]
        ),
        **sizes,
    )

    assert to_sorted_tuples(result_df, "page_id", "text") == list(enumerate(articles))


def test_slices_count_duplicates_once_and_isolate_hosts_across_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(html_slices, "_BYTES_PER_PASS", 10_000)
    rng = random.Random(3)
    news_pages = [
        UNMARKED.format(
            number=n,
            title=generate_random_text(rng, 4),
            first=generate_random_text(rng, 40),
            second=generate_random_text(rng, 30),
        )
        for n in range(12)
    ]
    pages_by_host = {
        "a": [*news_pages, *(f"<p>Not found<!-- {n} -->" for n in range(9))],
        "b": [f"{news_pages[0]}<!-- {n} -->" for n in range(9)],
        "c": [None] * 7 + ["", "x"],
        "d": news_pages[:2],
    }
    pages = [
        (f"//{host}.example.org", page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ]
    unsliced_texts = [
        _extract_host_texts(
            [(page or "").encode() for page in host_pages], TemplateRules()
        )
        for host_pages in pages_by_host.values()
    ]

    result_df = extract_main_text(
        create_pages_df(spark, [(n, *page) for n, page in enumerate(pages)]),
        slice_pages=3,
    )

    assert to_sorted_tuples(result_df, "page_id", "text") == list(
        enumerate(text.decode() for host_texts in unsliced_texts for text in host_texts)
    )


def test_handles_nulls_duplicates_long_pages_and_conflicting_columns(spark):
    article = "the same story on many pages of the site"
    long_text = generate_random_text(random.Random(0), 60_000)
    duplicate_rows = [
        (n, "http://a.example.org", f"<nav>{n}</nav><article>{article}</article>")
        for n in range(6)
    ]
    edge_case_rows = [(7, None, f"<p>{article}")] * 6 + [
        (8, "no url", None),
        (9, "//b.example.org", long_text),
        (None, "", ""),
    ]

    result_df = extract_main_text(
        add_conflicting_columns(
            create_pages_df(spark, duplicate_rows + edge_case_rows),
            "host",
            "slice",
            "text",
        )
    )

    assert [text for _, text in to_sorted_tuples(result_df, "page_id", "text")] == [
        article
    ] * 12 + ["", long_text, ""]
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
