"""Tests for chunking and passage deduplication against brute-force bounds on what may and must be removed."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from claimrisk.llm.chunking import min_guaranteed_words, compute_chunk_runs, gear_hashes
from claimrisk.llm.substrings import deduplicate_passages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_rows,
    generate_text,
    with_placeholder_columns,
)

RUN_WORDS = min_guaranteed_words(50, 10)


def compute_digests_by_text(*texts):
    runs = compute_chunk_runs(pa.array(texts, pa.string()), RUN_WORDS, 10)
    return [
        set(map(tuple, runs.digests[runs.text_nos == text_index].tolist()))
        for text_index in range(len(texts))
    ]


def test_gear_hashes_match_rolling_hash_definition():
    data = generate_text(1, 20).encode()
    expected = [0]
    for byte in data:
        expected.append(
            ((expected[-1] << 4) + int(gear_hashes(bytes([byte]))[1])) % 2**32
        )
    assert gear_hashes(data).tolist() == expected


def runs_by_hand(words):
    """Return the shortest chunk runs of at least RUN_WORDS words starting at each boundary or ending the text, as word ranges."""
    hashes = [
        gear_hashes(f"{' '.join(words[:stop])} ".encode())[-1]
        for stop in range(1, len(words) + 1)
    ]
    boundaries = {
        0,
        len(words),
        *(
            min(range(start, start + 10), key=hashes.__getitem__) + 1
            for start in range(len(words) - 9)
        ),
    }
    candidate_spans = [
        (start, stop)
        for start, stop in combinations(sorted(boundaries), 2)
        if stop - start >= RUN_WORDS
    ]
    return sorted({*dict(reversed(candidate_spans)).items(), *candidate_spans[-1:]})


def test_deduplication_matches_brute_force_and_meets_removal_guarantees(spark):
    rng = random.Random(5)
    passages = [generate_text(seed, 120).split() for seed in range(4)]
    tokenized_texts = []
    for seed in range(40):
        fragments = [
            rng.choice(passages)[rng.randrange(60) :][: rng.randint(10, 90)]
            for _ in range(2)
        ]
        tokenized_texts.append(
            [
                *fragments[0],
                *generate_text(100 + seed, rng.randint(0, 30)).split(),
                *fragments[1],
            ]
        )
    actual = collect_sorted_rows(
        deduplicate_passages(
            create_documents_df(spark, [" ".join(words) for words in tokenized_texts])
        )
    )

    def find_duplicate_spans(span_fn):
        """For each text, yield the spans whose word sequence already occurred earlier in the corpus."""
        seen = {}
        for text_index, words in enumerate(tokenized_texts):
            first_occurrences = {
                span: seen.setdefault(tuple(words[slice(*span)]), (text_index, span))
                for span in span_fn(words)
            }
            yield [
                range(*span)
                for span, occurrence in first_occurrences.items()
                if occurrence != (text_index, span)
            ]

    def make_window_fn(size):
        return lambda words: [
            (start, start + size) for start in range(len(words) - size + 1)
        ]

    cases = zip(
        actual,
        tokenized_texts,
        *map(
            find_duplicate_spans,
            (runs_by_hand, make_window_fn(RUN_WORDS), make_window_fn(50)),
        ),
    )
    for row, words, runs, removable_spans, guaranteed_spans in cases:
        removed_positions = set().union(*runs)
        assert row.clean_text.split() == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert removed_positions <= set().union(*removable_spans) and all(
            len(removed_positions.intersection(span)) >= RUN_WORDS
            for span in guaranteed_spans
        )
    assert sum(row.n_removed_spans for row in actual) > 20


def test_chunks_are_independent_of_other_texts_in_batch():
    texts = [f"a {generate_text(seed, 60)}" for seed in range(50)]
    assert compute_digests_by_text(None, *texts, "")[1:-1] == [
        compute_digests_by_text(text)[0] for text in texts
    ]


def test_insertion_changes_only_nearby_runs():
    prefix = generate_text(1, 1000)
    suffix = generate_text(2, 1000)
    before, after = compute_digests_by_text(
        f"{prefix} {suffix}", f"{prefix} something new {suffix}"
    )
    assert len(before - after) <= 12 < 300 < len(before)


def test_detects_fifty_word_passages_in_any_context():
    rng = random.Random(1)
    for seed in range(600):
        passage = (
            generate_text(seed, 50)
            if seed % 2
            else " ".join(rng.choices("abcdefgh", k=50))
        )
        text_a, text_b = (
            f"{generate_text(rng.random(), rng.randint(0, 30))} {passage} {generate_text(rng.random(), 15)}"
            for _ in "12"
        )
        assert set.intersection(
            *compute_digests_by_text(text_a, text_b.upper().replace(" ", "\n "))
        )


def test_keeps_first_occurrence_and_removes_only_duplicate_words(spark):
    passage = generate_text(0, 90)
    short_passage = generate_text(1, RUN_WORDS - 1)
    contexts = [
        (
            f"é{generate_text(100 + seed, seed)} x{seed} {short_passage} y{seed} ",
            f" z{seed} {generate_text(200 + seed, 9)}",
        )
        for seed in range(40)
    ]
    texts = [prefix + passage + suffix for prefix, suffix in contexts]
    first_row, *later_rows = collect_sorted_rows(
        deduplicate_passages(create_documents_df(spark, texts))
    )
    assert (first_row.clean_text, first_row.has_repeat, first_row.n_removed_chars) == (
        texts[0],
        True,
        0,
    )
    for row, (prefix, suffix) in zip(later_rows, contexts[1:], strict=True):
        assert row.clean_text.startswith(prefix) and row.clean_text.endswith(suffix[1:])
        assert len(row.text.split()) - len(row.clean_text.split()) >= 60
        assert (row.n_removed_spans, row.n_removed_chars) == (
            1,
            len(row.text) - len(row.clean_text),
        )


def test_handles_edge_cases_exact_duplicates_and_repeats_within_long_text(spark):
    text = generate_text(1, 73)
    long_text = generate_text(2, 200_000)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        text,
        text,
        f"{long_text}\n{long_text}",
        "la " * 300,
    ]
    *unchanged_rows, duplicate_row, doubled_row, repetitive_row = collect_sorted_rows(
        deduplicate_passages(create_documents_df(spark, texts))
    )
    assert [row.clean_text for row in unchanged_rows] == texts[:-3]
    assert duplicate_row.clean_text == "" and 0 < len(repetitive_row.clean_text) < 100
    assert (
        doubled_row.clean_text.startswith(long_text)
        and len(doubled_row.clean_text) < len(long_text) + 300
    )


def test_handles_null_ids_duplicate_ids_column_collisions_and_empty_input(spark):
    text_a, text_b, text_c = (generate_text(seed, 60) for seed in range(3))
    docs_df = create_documents_df(
        spark, [text_a, text_a, text_b, text_c, text_c], [None, 1, 1, 2, 2]
    )
    docs_df = with_placeholder_columns(
        docs_df, "_key", "_spans", "start", "Clean_Text", "_clean"
    )
    actual = sorted(
        (row.doc_id or 0, row.clean_text, row["_key"])
        for row in deduplicate_passages(docs_df).collect()
    )
    assert actual == [
        (0, text_a, "mine"),
        (1, "", "mine"),
        (1, text_b, "mine"),
        (2, text_c, "mine"),
        (2, text_c, "mine"),
    ]
    assert deduplicate_passages(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="cannot reveal"):
        deduplicate_passages(docs_df, passage_words=20)
