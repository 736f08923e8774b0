"""Tests for the suffix automaton against brute force and for license scanning on synthetic documents."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.llm import jobs, statements
from claimrisk.llm.license_texts import TEMPLATES, LicenseTemplate
from claimrisk.llm.licenses import LicenseScanner
from claimrisk.llm.suffix_automaton import SuffixAutomaton
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    collect_sorted_rows,
    generate_text,
    with_placeholder_columns,
)

LICENSE_NOTICES = {
    template.label: template.text
    for template in TEMPLATES
    if len(template.text.split()) > 20
}


def scan_texts(spark, texts, templates=TEMPLATES):
    return collect_sorted_rows(
        LicenseScanner(templates).scan(create_documents_df(spark, texts).coalesce(1))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("abc", min_size=1), min_size=1, max_size=4), st.text("abcd"))
def test_matching_statistics_equal_brute_force(sequences, text):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    expected = [
        max(
            size
            for size in range(stop + 1)
            if any(text[stop - size : stop] in sequence for sequence in sequences)
        )
        for stop in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.matching_statistics(text.encode())
    ] == expected


def test_each_template_matches_only_its_own_label(spark):
    actual = scan_texts(
        spark,
        [
            f"{generate_text(1, 30)}\n{template.text}\n{generate_text(2, 30)}"
            for template in TEMPLATES
        ],
    )
    assert [(row.labels, row.score) for row in actual] == [
        (template.label, 1) for template in TEMPLATES
    ]


def test_chains_edited_notice_but_not_scattered_or_reordered_fragments(spark):
    words = LICENSE_NOTICES["mit"].split()
    fragments = [
        " ".join(words[start : start + 11]) for start in range(0, len(words), 12)
    ]
    texts = [
        " Example Corp ".join(fragments),
        f" {generate_text(1, 40)} ".join(fragments),
        " x ".join(reversed(fragments)),
    ]
    edited, scattered, reordered = scan_texts(spark, texts)
    assert (edited.labels, edited.base_labels, len(edited.spans)) == (
        "mit",
        "",
        1,
    ) and 0.85 < edited.score < 1
    assert scattered.labels == reordered.labels == ""


def test_distinguishes_gnu_licenses_that_differ_by_one_word(spark):
    variants = [
        LICENSE_NOTICES["gpl-3"].replace("GNU", f"GNU {word}")
        for word in ("Lesser", "Affero", "Other")
    ]
    older_notice = (
        variants[0].replace("version 3", "version 2.1").replace("program", "library")
    )
    actual = scan_texts(spark, [*variants, older_notice])
    assert [(row.labels, row.score == 1) for row in actual] == [
        ("lgpl", 1),
        ("agpl-3", 1),
        ("gpl-3", 0),
        ("lgpl", 0),
    ]
    templates_without_lgpl_notice = [
        template for template in TEMPLATES if template.text != LICENSE_NOTICES["lgpl"]
    ]
    assert (
        scan_texts(spark, variants[:1], templates_without_lgpl_notice)[0].labels
        == "gpl-3,lgpl"
    )


def test_chain_coverage_matches_brute_force_optimum(spark):
    rng = random.Random(1)
    words = [f"w{position}" for position in range(60)]
    cases = []
    for _ in range(200):
        starts = sorted(
            rng.sample(range(0, 60, 10), 5),
            key=lambda start: start + rng.uniform(0, 25),
        )
        doc_words, passages = [], []
        for start in starts:
            doc_words += ["gap"] * rng.choice([1, 5, 30, 31])
            passages.append((len(doc_words), start, rng.randint(4, 10)))
            doc_words += words[start : start + passages[-1][2]]
        chains = (
            subset
            for size in range(1, 6)
            for subset in combinations(passages, size)
            if is_valid_passage_chain(subset)
        )
        cases.append(
            (
                " ".join(doc_words),
                max(sum(size for _, _, size in chain) for chain in chains),
            )
        )
    for row, (_, max_covered) in zip(
        scan_texts(
            spark, [text for text, _ in cases], [LicenseTemplate("x", " ".join(words))]
        ),
        cases,
    ):
        covered_counts = [
            round(span.coverage * max(60, span.stop_word - span.first_word))
            for span in row.spans
        ]
        assert max(covered_counts, default=0) == (
            max_covered if max_covered >= 30 else 0
        )


def is_valid_passage_chain(passages):
    return all(
        0 <= current[axis] - previous[axis] - previous[2] <= 30
        for previous, current in pairwise(passages)
        for axis in (0, 1)
    )


def test_counts_base_phrases_at_any_position(spark):
    texts = [
        f"cc by nc {generate_text(1, 200_000)} CC-BY-NC, UNDER the MIT\nlicense",
        LICENSE_NOTICES["apache-2"],
        "cc by",
        "nc",
        "cc by ncé",
    ]
    assert [row[3:8] for row in scan_texts(spark, texts)] == [
        (3, 0, 200_006, "cc-by-nc,mit", "cc-by-nc,mit"),
        (1, 3, 3, "apache-2", "apache-2"),
        *[(0, None, None, "", "")] * 3,
    ]


def test_counts_overlapping_matches_and_breaks_ties_by_label_order(spark):
    templates = [
        LicenseTemplate("echo", "la la", base=True),
        LicenseTemplate("b", "same words"),
        LicenseTemplate("a", "Same words!"),
    ]
    assert scan_texts(spark, ["la la la same words"], templates)[0][3:8] == (
        2,
        0,
        1,
        "echo",
        "a,echo",
    )
    with pytest.raises(ValueError, match="at least one word"):
        LicenseScanner([LicenseTemplate("none", "?")])


def test_handles_edge_case_texts_duplicate_rows_column_collisions_and_empty_input(
    spark,
):
    assert {
        row[3:9]
        for row in scan_texts(spark, EDGE_CASE_TEXTS) + scan_texts(spark, [None])
    } == {(0, None, None, "", "", 0)}
    docs_df = with_placeholder_columns(
        create_documents_df(spark, ["All rights reserved"] * 2, [None, None]),
        "Labels",
        "_result",
    )
    first, second = LicenseScanner().scan(docs_df).collect()
    assert first == second and (first.labels, first["_result"]) == (
        "all-rights-reserved",
        "mine",
    )
    assert LicenseScanner().scan(docs_df.limit(0)).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.scan_licenses(spark, small_dir), statements.BASE_LICENSE_MATCHES, small_dir
    )
