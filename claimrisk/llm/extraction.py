"""Extract web page main text as the maximum-scoring subsequence of words and tags (Pasternack and Roth, 2009)."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from claimrisk.functions.sql import aggregate, project
from claimrisk.llm.frames import (
    with_struct_fields,
    bounded_sample,
    apply_sharded_udf,
    cast_to_string,
)
from claimrisk.llm.html_units import Unit, parse_units

# Weight per token kind: positive for words, negative for tags.
Weights = Mapping[str, float]


class _TokenPrior(NamedTuple):
    """The prior probability that a token kind is content, and the maximum magnitude of its weight."""

    prior: float
    scale: float = 1.0


_WORD_PRIORS = {
    "headline word": _TokenPrior(0.99, scale=50),
    "prose word": _TokenPrior(0.9),
    "word of a long block": _TokenPrior(0.8),
    "loose word": _TokenPrior(0.1),
    "menu word": _TokenPrior(0.02),
}
_TAG_PRIORS = {
    **dict.fromkeys(
        ("paragraph", "heading", "inline", "link", "container"), _TokenPrior(0.99)
    ),
    **dict.fromkeys(("list", "table"), _TokenPrior(0.9)),
    **dict.fromkeys(("hinted container", "furniture"), _TokenPrior(0.5)),
    "page division": _TokenPrior(0.1, scale=0.8),
    "menu link": _TokenPrior(0.02),
    "landmark": _TokenPrior(0.01, scale=100_000),
}
# Strength of each prior, as a pseudocount of tokens.
_PRIOR_TOKENS = 20


def weights_from_counts(counts: Mapping[str, tuple[int, int]]) -> Weights:
    """Convert (content, total) token counts to scaled weights: P(content) for words, P(content) - 1 for tags."""
    weights = {}
    for kind, token_prior in (_WORD_PRIORS | _TAG_PRIORS).items():
        n_content, n_total = counts.get(kind, (0, 0))
        content_prob = (n_content + _PRIOR_TOKENS * token_prior.prior) / (
            n_total + _PRIOR_TOKENS
        )
        weights[kind] = token_prior.scale * (
            content_prob if kind in _WORD_PRIORS else content_prob - 1
        )
    return weights


def fit_weights(
    pages: DataFrame,
    label_column: str | None = None,
    max_pages: int = 2_000,
    html_column: str = "html",
) -> Weights:
    """Fit token weights on a hash-based sample of at most ``max_pages`` distinct labelled pages.

    ``label_column`` holds the ground-truth main text. If it is omitted, labels are inferred from pages with exactly one
    article element. Rows with a null page or label are ignored. With no rows, the weights fall back to the priors.
    """
    if label_column:
        examples = project(
            pages, html=cast_to_string(html_column), label=cast_to_string(label_column)
        ).dropna()
    else:
        unlabelled = project(
            pages, html=cast_to_string(html_column), label="string(NULL)"
        )
        examples = unlabelled.filter(r"html RLIKE r'(?i)<article\b'")

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = Counter()
        for batch in batches:
            for page, label in zip(*batch.to_pydict().values()):
                token_counts.update(_count_labelled_tokens(parse_units(page), label))
        if token_counts:
            rows = [
                dict(kind=kind, content=is_content, n=n)
                for (kind, is_content), n in token_counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    sample = bounded_sample(examples, max_pages)
    counts = sample.mapInArrow(count_tokens, "kind string, content boolean, n bigint")
    totals = aggregate(
        counts, ["kind"], in_content="sum(if(content, n, 0))", seen="sum(n)"
    )
    return weights_from_counts(
        {kind: (n_content, n_total) for kind, n_content, n_total in totals.collect()}
    )


def extract_main_text(
    pages: DataFrame, weights: Weights, html_column: str = "html"
) -> DataFrame:
    """Add ``text`` (from ``extract_page_text``) and ``n_chars`` (its length in code points) without a shuffle.

    Null pages, empty pages and pages with no article content produce ''. Malformed HTML is parsed on a best-effort
    basis, and long pages are not truncated. Duplicate rows get identical results, and empty input produces empty
    output. Existing columns with the same names are replaced.
    """

    def extract_shard(shard: pa.Array) -> dict:
        texts = [extract_page_text(page or "", weights) for page in shard.to_pylist()]
        return {"text": texts, "n_chars": list(map(len, texts))}

    return with_struct_fields(
        pages,
        apply_sharded_udf(
            extract_shard, "text string, n_chars bigint", cast_to_string(html_column)
        ),
    )


def extract_page_text(page: str, weights: Weights) -> str:
    """Return the text blocks of the highest-scoring region, joined by single spaces.

    Character references are decoded and whitespace is collapsed. Blocks are never split.
    """
    units = parse_units(page)
    region = find_best_region(score_unit(unit, weights) for unit in units)
    return " ".join(unit.text for unit in units[region] if unit.text)


def find_best_region(scores: Iterable[float]) -> slice:
    """Find the first maximum-sum subarray with Kadane's algorithm. Return an empty slice if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, i + 1)
            best_sum = running_sum
    return best_region


def score_unit(unit: Unit, weights: Weights) -> float:
    """Sum a unit's token weights. For non-menu text blocks, the tag penalty is capped at half the word score."""
    scores = [weights[kind] * count for kind, count in unit.tokens.items()]
    return (
        max(sum(scores), max(scores) / 2)
        if unit.text and "menu word" not in unit.tokens
        else sum(scores)
    )


def _count_labelled_tokens(units: list[Unit], label: str | None) -> Counter:
    """Count tokens by (kind, is_content). Content is the region best matching the label or the page's only article."""
    if label is not None:
        padded_label = f" {' '.join(label.split())} "
        matches = [
            bool(unit.text) and f" {unit.text} " in padded_label for unit in units
        ]
    elif len({unit.article for unit in units} - {0}) == 1:
        matches = [
            unit.article > 0 and "menu word" not in unit.tokens for unit in units
        ]
    else:
        return Counter()
    region = find_best_region(
        len(unit.text) if is_match else -len(unit.text)
        for unit, is_match in zip(units, matches)
    )
    # Skip tags before the first text block and after the last: no weights can select them, so they carry no signal.
    text_indices = [i for i, unit in enumerate(units) if unit.text]
    token_counts = Counter()
    for i in range(text_indices[0], text_indices[-1] + 1) if text_indices else ():
        for kind, count in units[i].tokens.items():
            token_counts[kind, region.start <= i < region.stop] += count
    return token_counts
