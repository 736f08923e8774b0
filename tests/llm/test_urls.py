"""Tests for URL rules against hand-written and brute-force results. All URLs are made up for the tests."""

import random
from itertools import combinations

import pytest

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.llm import jobs, statements
from claimrisk.llm.urls import (
    SiteRule,
    TokenRule,
    classify_urls,
    label_by_host_words,
    mine_rules,
)
from tests.llm.texts import (
    assert_matches_sql,
    collect_sorted_rows,
    generate_text,
    with_placeholder_columns,
)


def create_pages_df(spark, urls):
    return create_small_dataframe(
        spark, list(enumerate(urls)), "page_id bigint, url string"
    )


def labelled(spark, rows):
    return create_small_dataframe(spark, rows, "url string, blocked boolean")


def reference_association_rules(baskets, labels, min_support_count):
    """Return the confidence and support of every minimal rule with up to three tokens."""
    rules = {}
    for tokens in (
        itemset
        for size in (1, 2, 3)
        for itemset in combinations(sorted(set.union(*baskets)), size)
    ):
        matched_labels = [
            blocked
            for basket, blocked in zip(baskets, labels)
            if basket.issuperset(tokens)
        ]
        if sum(matched_labels) >= max(
            min_support_count, 0.9 * len(matched_labels)
        ) and not any(set(antecedent) < set(tokens) for antecedent in rules):
            rules[tokens] = pytest.approx(
                (
                    sum(matched_labels) / len(matched_labels),
                    sum(matched_labels) / len(labels),
                )
            )
    return rules


def test_longest_site_rule_takes_precedence_and_overrides_mined_rules(spark):
    expected = {
        "HTTP://Bets.Example.NET/en/A?x#y": (
            "bets.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?a=/b": ("example.net", "", None, "allow"),
        "http://bets.Ä.test:80/x://example.com/de/": (
            "bets.Ä.test:80",
            "/x://example.com/de/",
            None,
            "block",
        ),
        "x://org/fr/\n#/": ("org", "/fr/\n", "org/fr/", "allow"),
        "bets.example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        create_pages_df(spark, expected),
        [TokenRule(("host:bets",), 1, 0.1)],
        jobs.SITE_RULES,
    )
    assert {row.url: row[2:6] for row in classified_df.collect()} == expected


def test_mined_rules_match_brute_force_and_classify_held_out_urls(spark):
    rng = random.Random(1)
    url_parts = [
        (
            rng.sample(["free", "bets", "news", "shop", "scam"], 2),
            rng.choice(["play", "read"]),
        )
        for _ in range(800)
    ]
    urls = [
        f"http://{'-'.join(host)}/{path}/{i}"
        for i, (host, path) in enumerate(url_parts)
    ]
    true_labels = [
        "scam" in host or ("free" in host and path == "play")
        for host, path in url_parts
    ]
    noisy_labels = [blocked != (rng.random() < 0.03) for blocked in true_labels[:600]]
    rules = mine_rules(labelled(spark, list(zip(urls, noisy_labels))), min_support=0.05)

    baskets = [
        {*(f"host:{word}" for word in host), f"path:{path}"} for host, path in url_parts
    ]
    expected = reference_association_rules(baskets, noisy_labels, 30)
    assert {rule.tokens: rule[1:] for rule in rules} == expected and (
        "host:free",
        "path:play",
    ) in expected
    assert [
        row.verdict == "block"
        for row in collect_sorted_rows(
            classify_urls(create_pages_df(spark, urls[600:]), rules)
        )
    ] == true_labels[600:]


@pytest.mark.parametrize("block_candidates", [700, 100_000])
def test_mined_rules_match_brute_force_with_many_frequent_tokens(
    spark, monkeypatch, block_candidates
):
    monkeypatch.setattr("claimrisk.llm.associations.BLOCK_CANDIDATES", block_candidates)
    rng = random.Random(2)
    paths = [
        set(rng.sample("abcdefghijklmnopqrstuv", rng.randint(1, 16)))
        for _ in range(400)
    ]
    # None of these three tokens predicts blocking on its own.
    paths += [set(rng.sample("akv", 2)) for _ in range(400)]
    # "a" and "twin" always co-occur, so each rule containing one has an equivalent containing the other.
    paths = [path | {"twin"} if "a" in path else path for path in paths]
    labels = [
        path >= {"a", "k", "v"} or path >= {"b", "u"} or rng.random() < 0.2
        for path in paths
    ]
    urls = [f"http://{i}/{'/'.join(sorted(path))}" for i, path in enumerate(paths)]
    rules = mine_rules(labelled(spark, list(zip(urls, labels))), min_support=0.025)
    expected = reference_association_rules(
        [{f"path:{word}" for word in path} for path in paths], labels, 20
    )
    assert {rule.tokens: rule[1:] for rule in rules} == expected and (
        "path:k",
        "path:twin",
        "path:v",
    ) in expected


def test_single_site_does_not_block_common_words_and_known_labels_are_preserved(
    spark, tmp_path
):
    sites = ["free-bets.test", "m.x-pills.test", "x-pills.test", "daily-news.test"]
    probe_urls = ["http://free-dictionary.test/", "http://x.test/", "http://porn.xxx/"]
    pages_df = create_pages_df(
        spark,
        [*probe_urls, *(f"http://{site}/{i}" for site in sites for i in range(9))],
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    label_by_host_words(pages_df, jobs.UNWANTED_HOST_WORDS).write.parquet(
        f"{tmp_path}/labels"
    )
    for labels_path in (None, f"{tmp_path}/labels"):
        actual = collect_sorted_rows(
            jobs.filter_urls(spark, str(tmp_path), labels_path)
        )
        assert [row.verdict for row in actual] == ["allow"] * 2 + ["block"] * 28 + [
            "allow"
        ] * 9
        assert actual[3].token_rule == "host:bets host:free host:test"


def test_rules_generalize_to_held_out_hosts(spark):
    rng = random.Random(3)
    neutral_words = generate_text(1, 3000).split()[1::4]
    blocked_words = ["wager", "tonic", "clickz"]
    sites = [
        (
            rng.choice(neutral_words),
            rng.choice(blocked_words if i % 5 == 0 else neutral_words),
        )
        for i in range(900)
    ]
    rows = [
        (f"http://{prefix}-{suffix}.test/{page}", suffix in blocked_words)
        for prefix, suffix in sites
        for page in range(4)
    ]
    actual = classify_urls(
        labelled(spark, rows[1200:]), mine_rules(labelled(spark, rows[:1200]))
    ).collect()
    assert all((row.verdict == "block") == row.blocked for row in actual)


def test_raises_when_rule_count_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("claimrisk.llm.associations.MAX_RULES", 2)
    with pytest.raises(ValueError, match="more than 2 rules"):
        mine_rules(labelled(spark, [(f"http://a.b.c/{i}", True) for i in range(3)]))


def test_long_urls_cause_no_combinatorial_explosion_or_missed_tokens(spark):
    path = generate_text(1, 500).replace(" ", "/")
    rows = [
        *((f"http://bad/{path}/{i}", True) for i in range(5)),
        (f"http://good/{path}", False),
    ]
    rules = mine_rules(labelled(spark, rows))
    assert [rule.tokens for rule in rules] == [("host:bad",)]
    long_url = f"http://{generate_text(2, 50_000).replace(' ', '.')}.bad"
    assert (
        classify_urls(create_pages_df(spark, [long_url]), rules).first().verdict
        == "block"
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, True), ("http://a", None)], [("http://a", True)] * 9]
)
def test_empty_null_or_duplicate_examples_yield_no_rules(spark, rows):
    assert (
        mine_rules(with_placeholder_columns(labelled(spark, rows), "items", "token"))
        == []
    )


def test_handles_tied_rules_duplicate_rows_column_collisions_and_empty_input(spark):
    pages_df = with_placeholder_columns(
        create_pages_df(spark, ["http://a.bc/de"] * 2).drop("page_id"),
        "Host",
        "_site",
        "_mined",
        "_w",
    )
    rules = [SiteRule("allow", "bc", "/de"), SiteRule("block", "a.bc", "/")]
    first, second = classify_urls(pages_df, [], rules).collect()
    assert first == second and (first.host, first.verdict, first["_site"]) == (
        "a.bc",
        "block",
        "mine",
    )
    assert classify_urls(pages_df.limit(0), []).collect() == []


def test_job_matches_reference_sql_and_blocks_by_mined_rules(spark, sample_dir):
    classified_df = jobs.filter_urls(spark, sample_dir)
    assert_matches_sql(classified_df, statements.MATCHING_SITE_RULES, sample_dir)
    assert {row.verdict for row in classified_df.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
