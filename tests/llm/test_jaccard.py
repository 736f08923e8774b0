"""Tests for the grouped prefix-filter similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from claimrisk.llm import jaccard, jobs
from claimrisk.llm.words import NON_SPACE
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_rows,
    generate_text,
    with_placeholder_columns,
    tokenize_words,
)


def reference_similarity_clusters(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = tokenize_words(text, NON_SPACE)
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    labels, n_links = list(range(len(texts))), Counter()
    for i, j in combinations(labels, 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            n_links.update([i, j])
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, labels.count(label), n_links[i])
        for i, label in enumerate(labels)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    ("width", "threshold", "counters"), [(3, 0.9, 2**16), (5, 0.8, 1), (1, 0.5, 64)]
)
def test_components_match_brute_force_on_dense_clusters_chains_and_edge_cases(
    spark, monkeypatch, width, threshold, counters
):
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 20)
    rng = random.Random(width)
    near_duplicates = [
        apply_random_edits(rng, generate_text(seed, 120), rng.randint(0, 6))
        for seed in [1] * 150 + [2] * 30 + [3, 4, 5] * 4
    ]
    chain = [
        " ".join(generate_text(6, 400).split()[start : start + 100])
        for start in range(0, 120, 4)
    ]
    prefixes = [
        " ".join(generate_text(7, 200).split()[:size]) for size in range(1, 200, 9)
    ]
    noise = [" ".join(rng.choices("abC", k=rng.randint(1, 12))) for _ in range(80)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *chain,
        *prefixes,
        *noise,
    ]
    rng.shuffle(texts)
    components_df = jaccard.find_similarity_components(
        create_documents_df(spark, texts), width, threshold, counters=counters
    )
    expected = reference_similarity_clusters(texts, width, threshold)
    assert collect_sorted_rows(components_df) == expected
    deduplicated_rows = collect_sorted_rows(
        jaccard.drop_near_duplicates(
            create_documents_df(spark, texts), width, threshold, counters=counters
        )
    )
    assert [row.doc_id for row in deduplicated_rows] == sorted(
        {label for _, _, label, _, _ in expected}
    )


def test_templated_pages_are_compared_with_bare_template_but_not_each_other(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 5)
    original_verify = jaccard._verified_links
    recorded_counts = []

    def verify_spy(blocks, pairs, threshold):
        recorded_counts.append((blocks.count(), pairs.count()))
        return original_verify(blocks, pairs, threshold)

    monkeypatch.setattr(jaccard, "_verified_links", verify_spy)
    template = generate_text(0, 300)
    texts = [
        template,
        *(
            f"{template} {generate_text(seed, 25 + seed % 15)}"
            for seed in range(1, 200)
        ),
    ]
    assert collect_sorted_rows(
        jaccard.find_similarity_components(create_documents_df(spark, texts), 3, 0.9)
    ) == reference_similarity_clusters(texts, 3, 0.9)
    ((n_blocks, n_pairs),) = recorded_counts
    assert 20 < n_pairs <= n_blocks


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = generate_text(1, 102).split()
    long_text = generate_text(2, 150_000)
    texts = [
        " ".join(words),
        " ".join(words[:92]),
        " ".join(words[11:]),
        long_text,
        f"{long_text} x",
        f"{long_text} {generate_text(3, 30_000)}",
    ]
    actual = collect_sorted_rows(
        jaccard.find_similarity_components(create_documents_df(spark, texts), 3, 0.9)
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 3, 5]


def test_keeps_one_row_per_component_with_null_ids_duplicate_ids_and_column_collisions(
    spark,
):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    docs_df = create_documents_df(
        spark,
        [text_a, f"{text_a} x", text_b, text_c, text_c, None, ""],
        [None, 1, 1, 2, 2, 3, 4],
    )
    deduplicated_rows = collect_sorted_rows(
        jaccard.drop_near_duplicates(
            with_placeholder_columns(docs_df, "_key", "size", "doc")
        )
    )
    assert deduplicated_rows == [
        (*row, "mine", "mine", "mine")
        for row in [(None, text_a), (1, text_b), (2, text_c), (3, None), (4, "")]
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        jaccard.find_similarity_components(create_documents_df(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError, match="threshold"):
        jaccard.find_similarity_components(create_documents_df(spark, []), threshold=0)


def test_job_matches_brute_force(spark, small_dir):
    texts = [
        row.text
        for row in collect_sorted_rows(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
    ]
    assert collect_sorted_rows(
        jobs.find_near_duplicates(spark, small_dir)
    ) == reference_similarity_clusters(texts, 3, 0.9)
