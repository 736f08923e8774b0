"""URL filtering: explicit site rules take precedence over association rules mined from labelled URLs."""

import math
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from claimrisk.functions.sql import (
    aggregate,
    with_columns,
    literal,
    literal_list,
    project,
)
from claimrisk.llm.associations import (
    find_subsets,
    build_postings,
    mine_minimal_rules,
    aggregate_itemset_counts,
)
from claimrisk.llm.frames import (
    with_struct_fields,
    apply_sharded_udf,
    staged_steps,
    cast_to_string,
    unique_column_name,
)
from claimrisk.operators.joins import skew_join
from claimrisk.sources.workspace import Store

ALLOW, BLOCK = "allow", "block"

_URL_PART_PATTERNS = {
    "host": "://([^/?#]*)",
    "path": "://[^/?#]*([^?#]*)",
    "query": r"://[^?#]*\??([^#]*)",
}


class SiteRule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class TokenRule(NamedTuple):
    """An association rule that blocks URLs containing all ``tokens``.

    ``confidence`` is the fraction of matching URLs labelled as blocked. ``support`` is the fraction of all URLs that
    both match and are labelled as blocked.
    """

    tokens: tuple[str, ...]
    confidence: float
    support: float


def label_by_host_words(
    pages: DataFrame, words: Iterable[str], url_column: str = "url"
) -> DataFrame:
    """Return weak seed labels as ``url`` and ``blocked``, which is true if the host contains any of ``words``."""
    url = cast_to_string(url_column)
    seed_tokens = literal_list(["", *(f"host:{word}" for word in words)])
    return project(
        pages, url=url, blocked=f"arrays_overlap({_tokens(url)}, array({seed_tokens}))"
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.9,
    min_urls: int = 3,
    max_rule_tokens: int = 3,
    min_hosts: int = 3,
) -> list[TokenRule]:
    """Mine ``url`` token sets that predict ``blocked`` with FP-growth, sorted by descending confidence and support.

    A token is a run of letters in the host, path or query. A rule must be supported by at least a ``min_support``
    fraction of the distinct URLs and by at least ``min_urls`` URLs. It is pruned if a subset of its tokens is already
    a rule. Support and confidence are exact: every token of every URL is counted, regardless of URL length.

    To prevent a single site from getting a common word blocked everywhere, a rule whose blocked URLs span fewer than
    ``min_hosts`` hosts also requires all the tokens those hosts have in common.

    Null URLs and labels are ignored. URLs are deduplicated and treated as blocked if any duplicate is blocked. Empty
    input produces no rules.
    """
    if max_rule_tokens < 1:
        raise ValueError("A rule needs at least one token.")
    valid_labels = project(
        labelled, url=cast_to_string("url"), blocked="boolean(blocked)"
    ).dropna()
    with staged_steps(labelled.sparkSession) as store:
        urls = aggregate(valid_labels, ["url"], positive="max(blocked)")
        urls = store(
            project(urls, "positive", row_hash="xxhash64(url)", tokens=_tokens("url"))
        )
        n_urls = urls.count()
        min_count = max(min_urls, math.ceil(min_support * n_urls), 1)
        mined = mine_minimal_rules(
            urls, min_count, min_confidence, max_rule_tokens, store
        )
        mined = (
            _restrict_rules_to_hosts(list(mined), urls, min_hosts, store)
            if mined
            else mined
        )

    rules = [
        TokenRule(tokens, blocked / total, blocked / n_urls)
        for tokens, (blocked, total) in mined.items()
    ]
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def _restrict_rules_to_hosts(
    rules: Sequence[tuple[str, ...]], urls: DataFrame, min_hosts: int, store: Store
) -> dict[tuple[str, ...], tuple[int, int]]:
    """Add common host tokens to rules supported by too few hosts. Return each rule's blocked and total URL counts."""
    postings_broadcast = urls.sparkSession.sparkContext.broadcast(build_postings(rules))

    def match_rules(token_lines: pa.Array) -> dict:
        return {
            "rules": [
                find_subsets(postings_broadcast.value, line.split())
                for line in token_lines.to_pylist()
            ]
        }

    matches = with_struct_fields(
        urls.filter("positive"),
        apply_sharded_udf(match_rules, "rules array<int>", "array_join(tokens, ' ')"),
    )
    host_tokens = "filter(tokens, _t -> startswith(_t, 'host:'))"
    rule_hosts = store(
        project(matches, host=host_tokens, rule="explode(rules)").distinct()
    )
    rules_to_restrict = aggregate(rule_hosts, ["rule"], hosts="count(*)").filter(
        f"hosts < {min_hosts}"
    )
    token_counts = aggregate(
        project(rule_hosts, "rule", token="explode(host)"),
        ["rule", "token"],
        hosts="count(*)",
    )
    restricted_rules = [set(tokens) for tokens in rules]
    for row in skew_join(token_counts, rules_to_restrict, ["rule", "hosts"]).collect():
        restricted_rules[row.rule].add(row.token)

    unique_rules = sorted({tuple(sorted(tokens)) for tokens in restricted_rules})
    counts = aggregate_itemset_counts(
        build_postings(unique_rules),
        project(urls, items="tokens", positives="int(positive)", total="1"),
    )
    return {
        unique_rules[rule_id]: (blocked, total)
        for rule_id, blocked, total in counts.collect()
    }


def build_host_word_rules(words: Iterable[str]) -> list[TokenRule]:
    """Build rules that preserve the ``label_by_host_words`` labels even for words too rare to be mined."""
    return [TokenRule((f"host:{word}",), 1.0, 0.0) for word in words]


def block_known_urls(
    classified: DataFrame, labelled: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Block ``classify_urls`` rows whose exact URL is blocked in ``labelled``, unless a site rule matched."""
    flag_column = unique_column_name(classified, "_known")
    blocklist = project(
        labelled.filter("boolean(blocked)"),
        **{url_column: cast_to_string("url"), flag_column: "true"},
    ).distinct()
    joined = skew_join(classified, blocklist, [url_column], "left")
    return project(
        with_columns(
            joined, verdict=f"if({flag_column} AND rule IS NULL, '{BLOCK}', verdict)"
        ),
        *classified.columns,
    )


def classify_urls(
    pages: DataFrame,
    token_rules: Sequence[TokenRule],
    site_rules: Sequence[SiteRule] = (),
    url_column: str = "url",
) -> DataFrame:
    """Add a ``verdict`` per URL: use the longest matching site rule, otherwise block if a token rule matches.

    Also adds ``host`` (ASCII-lowercased) and ``path``, the matched site ``rule`` as host plus path, and the first
    matching ``token_rule`` with its ``confidence``. Site rule ties are broken by longest host, then by input order.

    A URL that is null or has no '://' gets an empty host and path, and is allowed. All tokens are checked, regardless
    of URL length. Duplicate rows get identical results, and empty input gives empty output. Existing columns with the
    same names are overwritten.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in site_rules):
        raise ValueError(f"A site rule's verdict is {ALLOW!r} or {BLOCK!r}.")
    url = cast_to_string(url_column)
    site_col = unique_column_name(pages, "_site")
    match_col = unique_column_name(pages, "_mined")
    rule_metadata = [(" ".join(rule.tokens), rule.confidence) for rule in token_rules]
    rules_broadcast = pages.sparkSession.sparkContext.broadcast(
        (build_postings([rule.tokens for rule in token_rules]), rule_metadata)
    )

    def match_first_rule(token_lines: pa.Array) -> dict:
        postings, rules = rules_broadcast.value
        matches_per_url = (
            find_subsets(postings, line.split()) for line in token_lines.to_pylist()
        )
        first_matches = [
            rules[min(rule_ids)] if rule_ids else (None, None)
            for rule_ids in matches_per_url
        ]
        return dict(zip(["token_rule", "confidence"], zip(*first_matches)))

    token_match = apply_sharded_udf(
        match_first_rule,
        "token_rule string, confidence double",
        f"array_join({_tokens(url)}, ' ')",
    )
    parsed = with_columns(
        pages,
        **{
            site_col: f"named_struct('host', {_url_part_sql(url, 'host')}, 'path', {_url_part_sql(url, 'path')})"
        },
    )
    site_match = _longest_match_sql(site_rules, f"{site_col}.host", f"{site_col}.path")
    verdict = f"coalesce({site_match}.verdict, if({match_col}.token_rule IS NULL, '{ALLOW}', '{BLOCK}'))"
    result = (
        f"named_struct('host', {site_col}.host, 'path', {site_col}.path, 'rule', {site_match}.rule, 'verdict', {verdict}, "
        f"'token_rule', {match_col}.token_rule, 'confidence', {match_col}.confidence)"
    )
    return with_struct_fields(parsed.withColumn(match_col, token_match), result).drop(
        site_col, match_col
    )


def _url_part_sql(url: str, part: str) -> str:
    sql = f"regexp_extract(coalesce({url}, ''), {literal(_URL_PART_PATTERNS[part])}, 1)"
    return (
        f"translate({sql}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        if part == "host"
        else sql
    )


def _tokens(url: str) -> str:
    words = {
        part: rf"regexp_extract_all(lower({_url_part_sql(url, part)}), r'\p{{L}}+', 0)"
        for part in _URL_PART_PATTERNS
    }
    tokens = [f"transform({sql}, _w -> '{part}:' || _w)" for part, sql in words.items()]
    return f"array_distinct(concat({', '.join(tokens)}))"


def _longest_match_sql(rules: Sequence[SiteRule], host: str, path: str) -> str:
    cases = [
        f"WHEN endswith('.' || {host}, {literal('.' + rule.host.lower())}) "
        f"AND startswith({path}, {literal(rule.path)}) "
        f"THEN named_struct('rule', {literal(rule.host + rule.path)}, 'verdict', {literal(rule.verdict)})"
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    ]
    null_struct = "cast(NULL AS struct<rule: string, verdict: string>)"
    return f"(CASE {' '.join(cases)} ELSE {null_struct} END)" if cases else null_struct
