"""Tests for quality rules against hand-computed and brute-force counts."""

import random
from collections import Counter

import pytest

from claimrisk.llm import jobs, statements
from claimrisk.llm.quality import Rule, evaluate_quality
from tests.helpers import get_executed_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    collect_sorted_rows,
    generate_text,
    with_placeholder_columns,
)


def counted_by_hand(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)


def test_counts_match_brute_force_on_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices(["a ", "a ", "A ", "|\n", "\n"], k=size))
        for size in range(5, 300, 7)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        "a " * 8,
        "a " * 9,
        generate_text(1, 100_000) + "\n" + generate_text(1, 100_000),
    ]
    actual = collect_sorted_rows(evaluate_quality(create_documents_df(spark, texts)))
    assert [row[2:8] for row in actual] == list(map(counted_by_hand, texts))


def test_each_rule_rejects_text_that_violates_it(spark):
    words = generate_text(2, 120).split()
    lines = [" ".join(words[start : start + 6]) for start in range(0, 120, 6)]
    failing_text_by_rule = {
        "words": generate_text(3, 19),
        "repeat_ratio": f"{generate_text(3, 30)} {generate_text(3, 30)}",
        "word_length": " ".join(word if len(word) < 4 else word * 5 for word in words),
        "symbol_ratio": " ".join(
            word if len(word) < 4 else f"#{word}" for word in words
        ),
        "letterless_ratio": " ".join(
            f"{word} {1000 + i}" for i, word in enumerate(words)
        ),
        "stop_word_ratio": " ".join(f"{word}q" for word in words),
        "stutter_ratio": " ".join(f"{word} {word}" for word in words),
        "words_per_line": "\n".join(words),
        "duplicate_line_ratio": "\nread more\n".join(lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    actual = collect_sorted_rows(
        evaluate_quality(
            create_documents_df(
                spark,
                [
                    *failing_text_by_rule.values(),
                    "\n".join(lines),
                    generate_text(4, 50_000),
                ],
            )
        )
    )
    assert [row.failed_rules for row in actual] == [
        *([name] for name in failing_text_by_rule),
        [],
        [],
    ]
    assert [row.kept for row in actual] == [False] * len(failing_text_by_rule) + [
        True,
        True,
    ]


def test_metric_bounds_are_inclusive(spark):
    texts = [
        generate_text(5, 20),
        *(
            f"{generate_text(6, 15)} x{generate_text(7, n_filler_words)} {generate_text(6, 15)}"
            for n_filler_words in (70, 69)
        ),
    ]
    assert [
        row.base_failed
        for row in collect_sorted_rows(
            evaluate_quality(create_documents_df(spark, texts))
        )
    ] == [False, False, True]


def test_accepts_custom_rules_and_rejects_unknown_metrics(spark):
    docs_df = create_documents_df(spark, [generate_text(1, 30), generate_text(2, 31)])
    assert [
        row.kept
        for row in collect_sorted_rows(
            evaluate_quality(docs_df, [Rule("words", most=30)])
        )
    ] == [True, False]
    with pytest.raises(ValueError, match="Unknown measures"):
        evaluate_quality(docs_df, [Rule("beauty", 1)])


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = with_placeholder_columns(
        create_documents_df(spark, [generate_text(1, 30)] * 2, [None, None]),
        "KEPT",
        "_words",
        "_text",
        "_counts",
    )
    first, second = evaluate_quality(docs_df).collect()
    assert first == second and first.kept is True and first["_words"] == "mine"
    assert evaluate_quality(docs_df.limit(0)).collect() == []


def test_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    plan = get_executed_plan(
        evaluate_quality(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Generate")
    )


def test_job_matches_reference_sql_and_labels(spark, small_dir, sample_dir):
    assert_matches_sql(
        jobs.judge_documents(spark, small_dir), statements.QUALITY_COUNTS, small_dir
    )
    evaluated_df = jobs.judge_documents(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        evaluated_df.filter("NOT base_failed")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        >= 0.99
    )
