"""Test main text extraction on synthetic HTML pages with known article text."""

import random
from html import unescape
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.llm import jobs
from claimrisk.llm.extraction import (
    find_best_region,
    extract_main_text,
    fit_weights,
    extract_page_text,
    score_unit,
    weights_from_counts,
)
from claimrisk.llm.html_units import parse_units
from tests.llm.texts import collect_sorted_rows, generate_text, with_placeholder_columns

PRIOR_WEIGHTS = weights_from_counts({})
MENU_HTML = "<ul>" + '<li><a href="/x?a>b">Some link</a>' * 6 + "</ul>"
LAYOUTS = {
    "elements": "<header>{noise}</header><nav>{menu}</nav><main><article>{start}<aside>{noise}</aside>{end}"
    "<article><p>{noise}</article></article><form>{noise}</form></main><footer>{noise}</footer>",
    "classes": '<div class="cookie-notice">{noise}</div><div id=menu>{menu}</div><div class="post has-sidebar">{start}'
    '<div class="ad">{noise}</div>{end}</div><div class=comments><p>{noise} {noise} {noise}</p></div>',
    "article only": "<div><p>{noise}</p>{menu}</div><article>{start}{end}</article><div><p>{noise} {noise}</p></div>",
    "no hints": "<div>{menu}</div><div>{noise}</div><div>{start}{end}</div><div>{menu}</div><div>{noise}</div>",
    "camel case": '<div id="siteHeader"><p>{noise}</p></div><div class="postBody">{start}<div class="inlineAd">{noise}'
    '</div>{end}</div><div class="commentList"><p>{noise} {noise} {noise}</p></div>',
    "named wrappers": '<div class="page fixed-header"><nav>{menu}</nav><div class="content-sidebar-wrap"><div>{start}'
    '{end}</div><div class="sidebar"><p>{noise}</p></div></div></div><footer>{noise}</footer>',
    "page in a form": "<form><div>{menu}</div><div>{start}{end}</div><footer>{noise}</footer></form>",
    "teasers": "<div>{start}{end}</div><div><article><p>{noise}</p></article><article><p>{noise}</p></article></div>",
    "long reply": "<article>{start}{end}</article><article><p>"
    + "{noise} " * 30
    + "</p></article>",
    "tables": "<table><tr><td>{menu}<td>{start}{end}</table><div><div>{noise}</div></div>",
}


def generate_html_page(layout, seed):
    rng = random.Random(seed)
    blocks = [
        generate_text(rng.random(), size)
        for size in (6, rng.randint(20, 90), 2, rng.randint(20, 90), 3, 4)
    ]
    start = "<h1>{}</h1><p><b>{}<br><p>{}</p>".format(*blocks[:3])
    end = '<p>{} <a href="#">{}</a></p><p>{}</p>'.format(*blocks[3:])
    body = LAYOUTS[layout].format(
        start=start, end=end, menu=MENU_HTML, noise=generate_text(-1 - seed, 12)
    )
    return (
        f'<!DOCTYPE html><head><title>A <b></title><script>x="</p>"</script><body>{body}',
        " ".join(blocks),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_best_region_returns_maximum_subarray(scores):
    sums = [
        sum(scores[start:stop])
        for start, stop in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[find_best_region(scores)]) == max([0, *sums])


def test_find_best_region_returns_first_region_on_tie():
    assert find_best_region([2, -3, 1, 1]) == slice(0, 1)


@pytest.mark.parametrize("label_column", [None, "truth"])
def test_extracts_exact_article_from_held_out_pages_in_all_layouts(spark, label_column):
    rows = [
        (seed, *generate_html_page(layout, seed))
        for seed, layout in enumerate([*LAYOUTS] * 20)
    ]
    pages_df = create_small_dataframe(
        spark, rows, "page_id int, html string, truth string"
    )
    weights = fit_weights(pages_df.filter("page_id < 50"), label_column, max_pages=40)
    assert weights != PRIOR_WEIGHTS and all(
        (weight > 0) == ("word" in feature) for feature, weight in weights.items()
    )
    for row in extract_main_text(pages_df.filter("page_id >= 50"), weights).collect():
        assert (row.text, row.n_chars) == (row.truth, len(row.truth))


def test_supervised_weights_handle_layout_where_priors_fail(spark):
    def make_page(seed):
        lines = [generate_text(seed * 50 + line, 5) for line in range(30)]
        return (
            f"{MENU_HTML}<div>{'</div><div>'.join(lines)}</div>{MENU_HTML}",
            " ".join(lines),
        )

    weights = fit_weights(
        create_small_dataframe(
            spark, list(map(make_page, range(20))), "html string, truth string"
        ),
        "truth",
    )
    html, expected = make_page(99)
    assert (
        extract_page_text(html, PRIOR_WEIGHTS)
        != expected
        == extract_page_text(html, weights)
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;&nbsp;b\n\tc&#233;&#x41; &lt;i&gt; 1 < 2 </p>",
            "a & b céA <i> 1 < 2",
        ),
        (
            "<ARTICLE>un<em>bro</em>ken<BR>line<!-- <p>no --><li>item</ARTICLE>",
            "unbroken line item",
        ),
        (
            "<article><p class=ad>buy<p>text<span hidden>x</span><style>p{}</style>",
            "text",
        ),
        ("<form><article>in a form</article></form>", "in a form"),
        ("<b><article>one</b> two</article>three", "one two"),
        (
            "<article><header><h1>A <i>title</i></h1>By me</header><p>text</article>",
            "A title text",
        ),
        (
            "<header><h1>Site</h1></header><article><aside><header><h2>More</h2></header></aside>text",
            "text",
        ),
        ("<header><h1>Site</h1><p>A page with nothing but its motto</p></header>", ""),
        ("<div class=header><h1>The name of the site</h1></div><p>text", "text"),
        ("<p>text<script>never closed", "text"),
        ("<p>text<a href='never closed", "text"),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "A\N{REPLACEMENT CHARACTER}"),
        (f"<nav>only</nav><div>{MENU_HTML}</div>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_edge_case_markup(html, text):
    assert extract_page_text(html, PRIOR_WEIGHTS) == text


@pytest.fixture(scope="module")
def sample_weights(spark, sample_dir):
    return fit_weights(spark.read.parquet(f"{sample_dir}/pages.parquet"))


@pytest.mark.parametrize(
    "body",
    [
        "<main><h1>{}</h1><p>{}</p><p>{}</p><article><p>Six words that tease another story</p></article></main>",
        "<main><h1>{}</h1><p>{}</p><article><h3>Also</h3><p>A teaser</p></article><p>{}</p></main>",
        '<article class="post comments-open"><h2>{}</h2><p>{}</p><p>{}</p></article>',
        '<article><h1>{}</h1><p>{}</p><section id="social-impact"><p>{}</p></section></article>',
        '<article><h1>{}</h1><p>{}</p><table><tr class="header"><th>{}</th></tr></table></article>',
        '<article><h1>{}</h1><p>{}</p><pre><span class="hljs-comment">{}</span></pre></article>',
        "<article><header><h1><a href=#>{}</a></h1><p>{}</p></header><div>{}</div></article>",
        "<div><h1>{}</h1></div><div><p>{}</p></div><div><p>{}</p></div>",
        "<div><div>{}</div><div>{}</div><div>{}</div></div>",
        "<article><h1>{}</h1><p>{}</p><p>{}</p>" + MENU_HTML + "</article>",
        "<article><h1>{}</h1><p>{}</p><p>{}</p><p><a href=/>Home</a> | <a href=/a>About</a></p></article>",
        '<article><h1>{}</h1><p>{}</p><div class="social-share-box">Tell a friend</div><p>{}</p></article>',
        "<article><h1>{}</h1><p>{}</p><p>{}</p></article><div><p>"
        + generate_text(4, 200)
        + "</p></div>",
    ],
    ids=lambda body: body[:70],
)
def test_weights_generalize_to_unseen_layouts(sample_weights, body):
    blocks = generate_text(1, 4), generate_text(2, 60), generate_text(3, 3)
    page = f"<html><body><nav>{MENU_HTML}</nav>{body.format(*blocks)}<footer>About us</footer></body></html>"
    assert (
        extract_page_text(page, sample_weights)
        == extract_page_text(page, PRIOR_WEIGHTS)
        == " ".join(blocks)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_highest_scoring_region_for_random_weights(layout):
    rng, (page, _), texts = random.Random(layout), generate_html_page(layout, 1), set()
    units = parse_units(page)
    for _ in range(10):
        weights = {
            feature: weight * 100 ** rng.uniform(-1.5, 1.5)
            for feature, weight in PRIOR_WEIGHTS.items()
        }
        scores = [score_unit(unit, weights) for unit in units]
        start, stop = max(
            combinations(range(len(units) + 1), 2),
            key=lambda bounds: sum(scores[slice(*bounds)]),
        )
        assert extract_page_text(page, weights) == " ".join(
            unit.text for unit in units[start:stop] if unit.text
        )
        texts.add(extract_page_text(page, weights))
    assert len(texts) > 1


def test_handles_edge_case_and_long_pages_duplicates_column_collisions_and_empty_input(
    spark,
):
    long_page = "<article>" + "<div><b>word</i>" * 50_000
    rows = [
        (0, None),
        (1, ""),
        (2, "<p>é"),
        (2, "<p>é"),
        (3, long_page),
        (None, "<a " * 50_000),
    ]
    pages_df = with_placeholder_columns(
        create_small_dataframe(spark, rows, "page_id int, html string"), "TEXT", "label"
    )
    actual = collect_sorted_rows(extract_main_text(pages_df, fit_weights(pages_df)))
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        "é",
        "é",
        " ".join(["word"] * 50_000),
    ]
    assert (
        fit_weights(pages_df.limit(0)) == PRIOR_WEIGHTS
        and extract_main_text(pages_df.limit(0), PRIOR_WEIGHTS).collect() == []
    )


def test_job_extracts_text_of_each_article_element(spark, small_dir):
    article_text_expr = "regexp_replace(regexp_extract(html, '(?s)<article>(.*)</article>'), '<[^>]*>', ' ')"
    expected_df = spark.read.parquet(f"{small_dir}/pages.parquet").selectExpr(
        "page_id", f"{article_text_expr} AS text"
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(jobs.extract_articles(spark, small_dir)),
        collect_sorted_rows(expected_df),
        strict=True,
    ):
        assert actual_row.text == " ".join(unescape(expected_row.text).split())
