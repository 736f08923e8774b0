"""Test the source divergence audit against brute-force sums over the full vocabulary. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.llm import divergence, jobs, statements
from claimrisk.llm.sparse_merge import Profile, intersection
from claimrisk.llm.words import LETTERS
from tests.helpers import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    with_placeholder_columns,
    tokenize_words,
)


def create_corpus_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "lang string, source string, text string"
    )


def reference_ranking(lang, source, items):
    ordered = sorted(items, key=lambda item: (-item[1], item[0].encode()))
    return [
        (lang, source, item, value, rank, *rest)
        for rank, (item, value, *rest) in enumerate(ordered, 1)
    ]


def reference_divergence_audit(rows, lang, min_documents, top_terms):
    counts_by_source = defaultdict(Counter)
    doc_frequencies = Counter()
    for _, source, text in (row for row in rows if (row[0] or "") == lang):
        counts_by_source[source or ""].update(tokenize_words(text, LETTERS))
        doc_frequencies.update(set(tokenize_words(text, LETTERS)))
    vocabulary = [
        term for term, n_docs in doc_frequencies.items() if n_docs >= min_documents
    ]

    def compute_smoothed_distribution(counts):
        total = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def compute_term_divergences(p, q):
        return {
            term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in vocabulary
        }

    def decompose_divergence(counts, other_counts):
        sums = Counter()
        for term, value in compute_term_divergences(
            compute_smoothed_distribution(counts),
            compute_smoothed_distribution(other_counts),
        ).items():
            sums[counts[term] > 0, other_counts[term] > 0] += value
        return (
            sums.total(),
            sums[True, True],
            sums[True, False],
            sums[False, True],
            sums[False, False],
        )

    pairs = []
    terms = []
    q = compute_smoothed_distribution(sum(counts_by_source.values(), Counter()))
    for source, counts in counts_by_source.items():
        pair_divergences = [
            (name, *decompose_divergence(counts, other_counts))
            for name, other_counts in counts_by_source.items()
            if name != source
        ]
        pairs += reference_ranking(lang, source, pair_divergences)
        p = compute_smoothed_distribution(counts)
        overrepresented = [
            (term, value, counts[term])
            for term, value in compute_term_divergences(p, q).items()
            if counts[term] and p[term] > q[term]
        ]
        terms += reference_ranking(lang, source, overrepresented)[:top_terms]
    return pairs, terms


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(0, 700), st.integers(0, 700))
def test_galloping_intersection_matches_numpy(seed, first_size, second_size):
    rng = np.random.default_rng(seed)
    first, second = (
        np.sort(rng.choice(900, size, replace=False))
        for size in (first_size, second_size)
    )
    assert np.array_equal(
        intersection(first, second),
        np.intersect1d(first, second, return_indices=True)[1:],
    )


def test_shares_are_exact_for_counts_in_the_trillions():
    profile = Profile.of(
        np.array([4]), np.array([3 * 10**13 - 3]), smoothing=2, smoothed_total=10**14
    )
    assert (profile.shares.tolist(), profile.absent_share) == ([3 * 10**8], 1)


@pytest.mark.parametrize(("block_terms", "tile_groups"), [(2**16, 50), (7, 2)])
def test_audit_matches_brute_force_regardless_of_block_and_tile_size(
    spark, monkeypatch, block_terms, tile_groups
):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(divergence, "TILE_GROUPS", tile_groups)
    rng = random.Random(3)
    words = [*generate_text(1, 60).split(), "Émile", "émile", "A1B", "\U0001f600", "～"]
    rows = [
        (
            rng.choice(["en", "", None]),
            source,
            " ".join(rng.choices(words[offset:], k=rng.randint(0, 12))),
        )
        for offset, source in enumerate([None, "", "hot", "hot", "hot", *"abcdef"] * 5)
        for _ in range(3)
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS * 3] + [
        ("en", "long", "la " * 200_000 + "the")
    ]
    # Tied sources and terms whose sort order differs between UTF-8 and UTF-16.
    rows += [
        ("en", "\U0001f600", None),
        ("en", "～", "42"),
        *[("en", "tied", "\U0001f601 ｟")] * 3,
    ]
    rows += [
        ("no terms", "a", "rare"),
        ("no terms", "b", None),
        *[("alone", "a", "one source")] * 3,
    ]
    docs_df = with_placeholder_columns(
        create_corpus_df(spark, rows), "term", "Value", "block"
    )

    audit = divergence.audit_sources(docs_df, min_documents=3, top_terms=4)
    pairs, terms = zip(
        *(
            reference_divergence_audit(rows, lang, 3, 4)
            for lang in ("en", "", "no terms", "alone")
        )
    )
    assert_same_rows(audit.pairs.collect(), sum(pairs, []))
    assert_same_rows(audit.terms.collect(), sum(terms, []))


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert [
        df.collect() for df in divergence.audit_sources(create_corpus_df(spark, []))
    ] == [[], []]
    with pytest.raises(ValueError, match="smoothing"):
        divergence.audit_sources(create_corpus_df(spark, []), smoothing=0)


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.compare_sources(spark, small_dir), statements.SOURCE_DIVERGENCES, small_dir
    )
