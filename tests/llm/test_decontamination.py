"""Test the FM-index and decontamination against brute-force reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.llm import jobs, statements
from claimrisk.llm.decontamination import decontaminate, find_contamination
from claimrisk.llm.fm_index import FmIndex, build_suffix_array
from claimrisk.llm.words import ALPHANUMERIC
from tests.helpers import get_executed_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    collect_sorted_rows,
    generate_text,
    with_placeholder_columns,
    tokenize_words,
)


def create_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def reference_contamination(text, items, ngram_size):
    words = tokenize_words(text, ALPHANUMERIC)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, ALPHANUMERIC)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1 if size else 0):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        bool(matched_positions),
        sorted(matched_item_ids),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=200), st.data())
def test_fm_index_matches_brute_force_search(symbols, data):
    terminated = [*symbols, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    _, positions = FmIndex(np.array(symbols)).find(np.array([[0, *pattern]]))
    assert sorted(positions) == [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


def test_suffix_array_handles_symbols_too_large_to_pack():
    assert build_suffix_array(np.array([2**62, 2**61, 2**62, 0])).tolist() == [
        3,
        1,
        2,
        0,
    ]


@pytest.mark.parametrize("block_bytes", [150, 2**20])
def test_contamination_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(1)

    def make_random_text(n_words):
        return "".join(
            rng.choice("abcDé") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [(item_id, make_random_text(rng.randint(3, 9))) for item_id in range(12)]
    items += [(20, None), (21, "?!"), (None, "Word"), (3, "la la"), items[0]]
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(size) for size in range(60))]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        4,
        block_bytes=block_bytes,
    )
    assert [row[2:6] for row in collect_sorted_rows(result_df)] == [
        reference_contamination(text, items, 4) for text in texts
    ]
    assert (
        not result_df.inputFiles()
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_merges_and_removes_spans_at_end_of_long_text(spark):
    item_text = generate_text(1, 25)
    long_text = generate_text(2, 300_000)
    first_words, next_words = (
        " ".join(words) for words in (item_text.split()[:9], item_text.split()[9:12])
    )
    # The last two texts would form a matching n-gram if matches could cross document boundaries.
    texts = [f"{long_text} é ({item_text.upper()}) end", first_words, next_words]
    actual = collect_sorted_rows(
        decontaminate(
            create_documents_df(spark, texts).coalesce(1),
            create_benchmark_df(spark, [(1, item_text)]),
        )
    )
    assert [row.clean_text for row in actual] == [
        f"{long_text} é () end",
        first_words,
        next_words,
    ]
    assert [span[:2] for span in actual[0].spans] == [(300_001, 300_026)]


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    docs_df = with_placeholder_columns(
        create_documents_df(spark, ["a b", "a b", None], [1, 1, None]),
        "Spans",
        "_findings",
        "_text",
        "n_hit",
    )
    benchmark_df = create_benchmark_df(spark, [(1, "b")])
    actual = collect_sorted_rows(decontaminate(docs_df, benchmark_df))
    assert [(row.n_hit, row.clean_text) for row in actual] == [
        (0, None),
        (1, "a "),
        (1, "a "),
    ]
    assert actual[0]["_findings"] == actual[0]["_text"] == "mine"
    assert [
        row.contaminated
        for row in find_contamination(docs_df, benchmark_df.limit(0)).collect()
    ] == [False] * 3
    assert decontaminate(docs_df.limit(0), benchmark_df).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    leaks_df = jobs.find_benchmark_leaks(spark, small_dir)
    assert_matches_sql(leaks_df, statements.BENCHMARK_LEAKS, small_dir)
    assert not leaks_df.filter("contaminated").isEmpty()
