"""Tests for main-text extraction on pages with known article text. All pages and URLs are synthetic."""

from __future__ import annotations

import functools
import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import addresses, jobs
from offblock.llm.adjacent import partition_with_overlap
from offblock.llm.alignment import longest_common_subsequence
from offblock.llm.extraction import extract_main_text
from offblock.llm.html_lines import parse_page
from offblock.llm.tables import read_table
from offblock.sources.local import from_rows
from tests.llm.made_up import VERY_LONG_TEXT, with_clashing_columns
from tests.support import assert_same_rows

COLUMNS = "page_id long, url string, html string"


def make_non_semantic_page(number: int) -> str:
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    return (
        f"<title>Story {number}</title><div class=a><div>Home</div><div>About us</div></div>"
        f"<div class=b>{'We store small files on your device. ' * 9}</div>"
        f"<div class=c><h1>Story {number}</h1><p>It began on day {number}.<p>A well-known saying."
        f"<div class=d>Tell your friends</div><p>It ended {number} days later, and nobody was surprised.</div>"
        f"<div class=e><h3>What readers say</h3><div class=f>I was reader {number}!</div></div>"
        f"<div class=g><a href=x>Story {number + 1}</a></div><p>All rights reserved"
    )


def make_article_text(number: int) -> str:
    ending = f"It ended {number} days later, and nobody was surprised."
    return f"Story {number} It began on day {number}. A well-known saying. {ending}"


def run_extraction(spark, rows) -> dict:
    return {
        row.page_id: row
        for row in extract_main_text(from_rows(spark, rows, COLUMNS)).collect()
    }


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_longest_common_subsequence(first, second):
    @functools.cache
    def lcs_length(left: str, right: str) -> int:
        if not left or not right:
            return 0
        diagonal = lcs_length(left[1:], right[1:]) + (left[0] == right[0])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]), diagonal)

    indices = longest_common_subsequence(first, second)
    remaining = iter(second)
    assert indices == sorted(set(indices)) and all(
        first[index] in remaining for index in indices
    )
    assert len(indices) == lcs_length(first, second)


def test_page_diffing_alone_extracts_articles_from_large_host(spark):
    rows = [
        (number, f"https://news.example/{number:03}", make_non_semantic_page(number))
        for number in range(300)
    ]
    results = run_extraction(
        spark, [*rows, (999, "https://alone.example/", make_non_semantic_page(999))]
    )
    assert [results[number].text for number in range(300)] == [
        make_article_text(number) for number in range(300)
    ]
    assert all(
        results[number].partner_id == number + (-1 if number % 10 else 1)
        for number in range(300)
    )
    assert results[999].partner_id is None and "About us" in results[999].text


def test_duplicate_pages_are_not_diffed_against_each_other(spark):
    paths = {"1": 1, "1?again": 1, "2": 2}
    rows = [
        (page_id, f"http://news.example/{path}", make_non_semantic_page(paths[path]))
        for page_id, path in enumerate(paths)
    ]
    results = run_extraction(spark, rows)
    assert (results[1].text, results[1].partner_id) == (make_article_text(1), 2)
    assert (results[0].text, results[0].partner_id) == (make_article_text(1), 2)


def test_duplicates_pair_with_nearest_distinct_page_at_any_distance(spark):
    def make_recrawled_page(visit: int) -> str:
        return make_non_semantic_page(1).replace("reader 1!", f"reader {visit // 2}!")

    paths_by_host = {
        "first": ["z"],
        "last": ["a"],
        "tied": ["a", "z"],
        "nearer": ["a", "m2"],
        "only": [],
    }
    partner_offsets = {"first": 900, "last": 900, "tied": 900, "nearer": 901}
    rows, expected = [], []
    for start, (host, paths) in zip(range(0, 5000, 1000), paths_by_host.items()):
        duplicates = [
            (
                start + visit,
                f"http://{host}.example/m1?v={visit}",
                make_recrawled_page(visit),
            )
            for visit in range(150)
        ]
        duplicates += duplicates[:1] * 2
        rows += duplicates
        rows += [
            (page_id, f"http://{host}.example/{path}", make_non_semantic_page(page_id))
            for page_id, path in enumerate(paths, start + 900)
        ]
        expected += [
            (page_id, make_article_text(1), start + partner_offsets[host])
            for page_id, *_ in duplicates
            if paths
        ]
    result_df = extract_main_text(from_rows(spark, rows, COLUMNS)).select(
        "page_id", "text", "partner_id"
    )
    assert_same_rows(
        result_df.filter("page_id < 4000 AND page_id % 1000 < 900"), expected
    )
    unpaired_rows = result_df.filter("page_id >= 4000").collect()
    assert [
        row.partner_id is None and "It began on day 1." in row.text
        for row in unpaired_rows
    ] == [True] * 152
    assert result_df.count() == len(rows)


def test_pairing_skips_superset_pages(spark):
    supersets = [
        make_non_semantic_page(1).replace(
            "<p>It ended", f"<p>{f'Update {i}. ' * 99}<p>It ended"
        )
        for i in range(12)
    ]
    pages_by_host = {
        "a": [
            make_non_semantic_page(1),
            *supersets,
            make_non_semantic_page(2),
            make_non_semantic_page(3),
        ],
        "b": [make_non_semantic_page(1), *supersets],
    }
    rows = [
        (page_id, f"http://{host}.example/{page_id:03}", page)
        for start, host in ((0, "a"), (100, "b"))
        for page_id, page in enumerate(pages_by_host[host], start)
    ]
    results = run_extraction(spark, rows)
    assert (results[0].text, results[0].partner_id) == (make_article_text(1), 13)
    assert results[100].partner_id is None and "It began on day 1." in results[100].text


@pytest.mark.parametrize("url", [None, "http://a.example/"])
def test_preserves_duplicate_rows_with_null_ids(spark, url):
    rows = [(None, url, "<p>one"), (None, url, "<p>two"), (None, url, "")] * 3
    result_df = extract_main_text(from_rows(spark, rows, COLUMNS)).select("text")
    assert_same_rows(result_df, [("one",), ("two",), ("",)] * 3)


def test_removes_boilerplate_identified_by_markup(spark):
    page = """<html><head><style>p {}</style><script>var t = "</p>";</script></head><body class="has-sidebar">
        <header>Site</header><nav><a>Menu</a></nav><div id="cookieNotice">Cookies</div><!-- remark -->
        <main><article><header><h1>Fish &amp; chips</h1></header><p>One <b>bo</b>ld\n  word<br>and&#32;more
        <div class="ad">Buy</div><ul><li>first<li>second</ul><p hidden>unseen<p>Last <span class=share>Share</span>
        <section class="comments"><article><p>Nice</p></article></section><form>Name <input></form></article>
        <aside>More</aside></main><footer>End"""
    assert (
        run_extraction(spark, [(1, None, page)])[1].text
        == "Fish & chips One bold word and more first second Last"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a>{noise}</div><div class=b><h1>Title</h1><p>{one}<p>{two}</div><div><p>{noise}</div>{noise}",
        "<h1>Title</h1><div class=a>{noise}</div><div class=b>{one}<br>{two}</div><p>{noise}",
        "<table><tr><td><a href=x>Home</a> {noise}<td><h1>Title</h1><p>{one}<p>{two}<td>{noise}</table>",
        "<div><h1>Title</h1><p class=lead>{one}<p class=text>{two}</div><div class=a><a href=x>Home</a></div>",
    ],
)
def test_selects_main_container_over_unmarked_page_specific_noise(spark, layout):
    first = "The first paragraph tells what happened."
    second = "The second one tells why it matters."
    page = layout.format(one=first, two=second, noise="Words that change.")
    assert run_extraction(spark, [(1, None, page)])[1].text == f"Title {first} {second}"


def test_handles_nulls_duplicates_long_pages_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "not an address", "plain text"),
        *[(3, "http://a.example/", "<p>twice")] * 2,
        (
            4,
            "http://b.example/",
            "<div>" * 3000 + VERY_LONG_TEXT.replace(" and", "<p>and"),
        ),
    ]
    pages_df = with_clashing_columns(from_rows(spark, rows, COLUMNS))
    expected = [
        (1, ""),
        (2, ""),
        (None, "plain text"),
        (3, "twice"),
        (3, "twice"),
        (4, VERY_LONG_TEXT),
    ]
    assert_same_rows(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


MARKUP = [
    "<",
    ">",
    "</",
    "<p>",
    "</p>",
    "<li>",
    "<td>",
    "<tr>",
    "<a ",
    "<![",
    "<!--",
    "&#",
    "&#xd800;",
    "x",
    '"',
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*MARKUP, "<script>", "9" * 5000]), max_size=12).map(
        "".join
    )
)
def test_parses_arbitrary_markup(markup):
    assert all(line.text.encode() for line in parse_page(markup).lines)


def test_overlapping_partitions_are_balanced_and_include_adjacent_rows(spark):
    df = spark.range(2000).selectExpr("IF(id < 1900, 'hot', string(id)) AS host", "id")
    partitioned_rows = partition_with_overlap(df, ["host", "id"]).collect()
    partition_by_id = {row.id: row.run for row in partitioned_rows if not row.is_guest}
    assignments = {(row.run, row.id) for row in partitioned_rows}
    sorted_ids = [row.id for row in sorted(df.collect())]
    assert (
        sum(not row.is_guest for row in partitioned_rows)
        == len(partition_by_id)
        == 2000
    )
    assert all(
        (partition_by_id[left], right) in assignments
        and (partition_by_id[right], left) in assignments
        for left, right in zip(sorted_ids, sorted_ids[1:])
    )
    assert max(Counter(partition_by_id.values()).values()) < 100


@pytest.mark.parametrize(
    ("address", "parts"),
    [
        (
            "HTTPS://me@Shop.Example.co.uk:80/a/b?c#d",
            ("shop.example.co.uk", "/a/b", "example.co.uk", "uk"),
        ),
        ("m.example.de?q=/x", ("m.example.de", "", "example.de", "de")),
        ("wiki", ("wiki", "", "wiki", "")),
        ("/only/a/path", (None, "/only/a/path", None, None)),
    ],
)
def test_extracts_url_components(spark, address, parts):
    host = addresses.extract_host("url")
    columns = (
        host,
        addresses.extract_path("url"),
        addresses.extract_domain(host),
        addresses.extract_tld(host),
    )
    assert (
        tuple(from_rows(spark, [(address,)], "url string").select(*columns).first())
        == parts
    )


def test_job_extracts_exact_article_text_from_typical_pages(spark, medium):
    def extract_article(markup: str) -> str:
        article_html = re.search("(?s)<article>.*</article>", markup)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = read_table(spark, medium, "pages").collect()
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert_same_rows(
        jobs.main_texts(spark, medium).select("page_id", "url", "text", "n_chars"),
        expected,
    )
