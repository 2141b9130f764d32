"""Tests for HTML parsing, line alignment and boilerplate removal. All pages and URLs are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.llm.alignment import lcs_mask
from starwright.llm.html_lines import LineKind, visible_lines
from starwright.llm.page_differencing import remove_boilerplate
from starwright.session import configured
from starwright.sources.literals import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.texts import generate_prose


def make_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string, html string")


def wrap_in_divs(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(0, 4)), st.lists(st.integers(1, 5)))
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(prev_row[j + 1], row[-1])
            )
    matched = np.array(left, int)[lcs_mask(np.array(left, int), np.array(right, int))]
    right_iter = iter(right)
    assert len(matched) == row[-1] and all(element in right_iter for element in matched)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>T</title><p>A &amp;\n <b>B</b>&#233;<br>C<p>D<br> <br>E",
            ["A & Bé C", "D", "E"],
        ),
        (
            '<script>a = "</p>"</script><style>p {}</style><!-- c -->A<p hidden>B</p><![if x]>',
            ["A"],
        ),
        (
            '<nav><p>A</nav><div class="cookieBanner">B</div><form>C</form><ul><li><a href=x>D</a><li>E</ul>',
            ["E"],
        ),
        (
            "<p>A<article><header><h1>B</h1></header><p>C<aside>D</aside><footer>E</footer></article>F",
            ["B", "C"],
        ),
        (
            '<div class="has-sidebar"><article>A</article><div id="comments"><article>B</article></div></div>',
            ["A"],
        ),
        (
            "<form><main><table><tr><td>A<td>1 < 2<tr><td>C</table></main></form>",
            ["A", "1 < 2", "C"],
        ),
        (
            '<pre>x <span class="comment"># y</span></pre><p>z<span class="ad">Buy</span>',
            ["x # y", "z"],
        ),
        ('</div><p>Cut off<a href="x', ["Cut off"]),
        pytest.param("<div>" * 5000 + "deep", ["deep"], id="deeply nested"),
    ],
)
def test_visible_lines_parses_html_like_a_browser(html, expected):
    assert [
        line
        for line, kind in zip(*visible_lines(html), strict=True)
        if kind != LineKind.FURNITURE
    ] == expected


@pytest.mark.parametrize("check_markup", [False, True])
def test_removes_unmarked_boilerplate_per_site_section(spark, check_markup):
    rng, rows, expected = random.Random(1), [], []
    for page_id in range(400):
        host = rng.choice(["big", "big", "big", "small"])
        section = rng.choice(["news", "shop", "wiki"])
        article = (
            [generate_prose(rng, 9), "Home", generate_prose(rng, 9)]
            if page_id == 7
            else [generate_prose(rng, 9)]
        )
        html = wrap_in_divs(
            "Home",
            f"All about {section}",
            *article,
            f"More {section}",
            f"Kept by {host}",
        )
        rows.append(
            (
                page_id,
                f"https://{rng.choice([host, host.upper()])}.example:80/{section}/{page_id}#top",
                html,
            )
        )
        expected.append((page_id, "\n\n".join(article), 4))
    duplicates = [(1000 + i, f"{rows[0][1]}?copy", rows[0][2]) for i in range(50)]
    expected += [(page_id, *expected[0][1:]) for page_id, _, _ in duplicates]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        extracted_df = remove_boilerplate(
            make_pages_df(spark, rows + duplicates), check_markup=check_markup
        )
        assert_rows_equal(extracted_df.select("page_id", "text", "n_shared"), expected)


def test_markup_check_keeps_shared_paragraphs_and_removes_dynamic_ads(spark):
    template = '<div class="ad">Ad {0}</div><article><p>Own {0}</p><p>Quoted</p><div>Print this</div></article>'
    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"http://a.example/{page_id}", template.format(page_id))
            for page_id in range(3)
        ],
    )
    assert (
        remove_boilerplate(pages_df).where("page_id = 1").first().text
        == "Own 1\n\nQuoted"
    )
    assert (
        remove_boilerplate(pages_df, check_markup=False)
        .where("page_id = 1")
        .first()
        .text
        == "Ad 1\n\nOwn 1"
    )


def test_handles_nulls_single_page_hosts_duplicates_and_column_collisions(spark):
    rows = [
        (1, None, wrap_in_divs("A", "B")),
        (2, None, wrap_in_divs("A", "C")),
        (3, "http://lone.example", wrap_in_divs("A")),
        (4, "", None),
    ]
    rows += [(None, "a.example/x", wrap_in_divs("A", "D"))] * 2 + [
        (5, "a.example/y", wrap_in_divs("A", "E")),
        (6, "a.example/z", "A"),
    ]
    pages_df = make_pages_df(spark, rows).withColumns(
        dict.fromkeys(["text", "host", "id", "rank"], F.lit("x"))
    )
    expected = [
        (1, "A\n\nB"),
        (2, "A\n\nC"),
        (3, "A"),
        (4, ""),
        (None, "D"),
        (None, "D"),
        (5, "E"),
        (6, "A"),
    ]
    assert_rows_equal(remove_boilerplate(pages_df).select("page_id", "text"), expected)
