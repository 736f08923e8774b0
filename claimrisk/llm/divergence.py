"""Source divergence audit: compare the term distributions of the sources within each language.

A *group* is a (language, source) pair. Term counts are pre-aggregated within each task and then shuffled by term, so a
source that dominates the corpus causes no skew. Each group's sorted counts are split into *blocks* by term id range,
and groups are hash-partitioned into *tiles*. A task cogroups one block from two tiles and merges each pair of their
groups. This bounds task memory regardless of vocabulary size, and shuffles a group once per tile instead of per pair.
"""

from collections.abc import Iterator
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from claimrisk.functions.sql import aggregate, with_columns, project, union_all
from claimrisk.llm.frames import iter_shards, staged_steps, cast_to_string
from claimrisk.llm.sparse_merge import (
    SHARE_UNITS,
    Divergence,
    Profile,
    compute_divergence,
)
from claimrisk.llm.words import LETTERS, split_words, value_counts
from claimrisk.operators.joins import skew_join
from claimrisk.operators.ordering import with_row_number
from claimrisk.session import repartition_across_cores
from claimrisk.sources.workspace import stage

BLOCK_TERMS = 2**16
TILE_GROUPS = 8

_GROUP_KEYS = ("lang", "source")
_PAIR_TASK_KEYS = ("lang", "block", "first_tile", "second_tile")
# Shards larger than the default leave fewer partial counts for Spark to aggregate.
_SHARD_BYTES = 4 * 2**20


class SourceAudit(NamedTuple):
    """Two DataFrames with ``lang``, ``source``, ``item``, ``value`` and ``rank`` (by descending value per group).

    In ``pairs``, the item is another source, and the value is the sum of four additional columns: the contributions of
    terms that are ``shared``, ``only_here``, ``only_there`` and ``absent`` from both. In ``terms``, the item is a term
    that is overrepresented in the group relative to its language, and ``occurrences`` is its count in the group.
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> SourceAudit:
    """Compute pairwise source distances per language and each source's ``top_terms``, using exact arithmetic.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the V terms that
    appear in at least ``min_documents`` of its documents. In a group or language with N occurrences of those terms, a
    term's share is p = 1 + floor(SHARE_UNITS (count + smoothing) / (N + smoothing V)). The distance between two shares
    is floor((p - q)^2 / (p + q)).

    A null text, language or source is treated as ''. A group with no terms gets a uniform distribution, and all
    distances are 0 when V is 0. Ties are broken by the item's UTF-8 bytes. Rows are not deduplicated and long texts are
    not truncated. Other columns are ignored, and empty input produces empty results.
    """
    if smoothing < 1:
        raise ValueError(
            "Without smoothing, a group that has no terms would have no shares."
        )
    columns = {"lang": lang_column, "source": source_column, "text": text_column}
    texts = project(
        docs,
        **{
            name: f"coalesce({cast_to_string(column)}, '')"
            for name, column in columns.items()
        },
    )
    with staged_steps(docs.sparkSession) as store:
        counts = store(_count_terms(texts))
        vocabulary = store(_vocabulary(counts, min_documents))
        vocab_counts = store(
            counts.drop("documents").join(vocabulary, ["lang", "term"])
        )
        groups = store(
            _compute_group_totals(texts, vocab_counts, vocabulary, smoothing)
        )
        pairs = _with_rank(
            _compute_pairwise_distances(
                store(_build_term_blocks(vocab_counts, groups)), smoothing
            )
        )
        terms = _with_rank(
            _find_overrepresented_terms(vocab_counts, groups, smoothing)
        ).where(f"rank <= {top_terms}")
        return SourceAudit(stage(pairs), stage(terms))


def _count_terms(texts: DataFrame) -> DataFrame:
    """Compute term frequency (``occurrences``) and document frequency (``documents``) per group and ``term``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sort by group so that each shard spans few groups and pre-aggregates to few rows.
            sorted_batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEYS])
            yield from (
                _count_shard(sorted_batch[rows])
                for rows in iter_shards(sorted_batch["text"], _SHARD_BYTES)
            )

    counts = texts.mapInArrow(
        count_partition,
        "lang string, source string, term string, occurrences bigint, documents bigint",
    )
    return aggregate(
        counts,
        [*_GROUP_KEYS, "term"],
        occurrences="sum(occurrences)",
        documents="sum(documents)",
    )


def _count_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(shard["text"], LETTERS)
    terms, term_ids = words.numbered()
    lang_ids, source_ids = (
        shard[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_KEYS
    )
    _, first_rows, group_ids = np.unique(
        lang_ids * len(shard) + source_ids, return_index=True, return_inverse=True
    )

    stride = max(len(terms), 1)
    doc_term_keys, occurrences = value_counts(words.text_nos * stride + term_ids)
    group_term_keys, inverse = np.unique(
        group_ids[doc_term_keys // stride] * stride + doc_term_keys % stride,
        return_inverse=True,
    )
    return pa.record_batch(
        {
            **{
                name: shard[name].take(first_rows[group_term_keys // stride])
                for name in _GROUP_KEYS
            },
            "term": terms.take(group_term_keys % stride).cast(pa.string()),
            "occurrences": np.bincount(inverse, occurrences).astype(np.int64),
            "documents": np.bincount(inverse),
        }
    )


def _vocabulary(counts: DataFrame, min_documents: int) -> DataFrame:
    """Build each language's vocabulary, with a zero-based ``term_id`` and the language-wide count ``in_lang``."""
    terms = aggregate(
        counts, ["lang", "term"], in_lang="sum(occurrences)", documents="sum(documents)"
    )
    indexed_terms = with_row_number(
        terms.where(f"documents >= {min_documents}"), ["term"], ["lang"]
    )
    return project(indexed_terms, "lang", "term", "in_lang", term_id="place - 1")


def _compute_group_totals(
    texts: DataFrame, kept: DataFrame, vocabulary: DataFrame, smoothing: int
) -> DataFrame:
    """Return each group's smoothed ``total`` with its language's ``lang_total``, ``n_terms`` and ``n_groups``."""
    group_counts = union_all(
        [texts.select(*_GROUP_KEYS), kept.select(*_GROUP_KEYS, "occurrences")]
    )
    groups = aggregate(
        group_counts, _GROUP_KEYS, occurrences="coalesce(sum(occurrences), 0)"
    )
    lang_stats = aggregate(
        union_all([groups, vocabulary.select("lang", "term_id")]),
        ["lang"],
        n_groups="count(source)",
        n_terms="count(term_id)",
        lang_total=f"sum(occurrences) + {smoothing} * count(term_id)",
    )
    joined = skew_join(groups, lang_stats, ["lang"])
    return with_columns(joined, total=f"occurrences + {smoothing} * n_terms").drop(
        "occurrences"
    )


def _find_overrepresented_terms(
    kept: DataFrame, groups: DataFrame, smoothing: int
) -> DataFrame:
    def share_expr(count_column: str, total_column: str) -> str:
        return (
            f"1 + ({count_column} + {smoothing}) * {SHARE_UNITS}BD DIV {total_column}"
        )

    joined = skew_join(kept, groups, _GROUP_KEYS)
    shares = with_columns(
        joined,
        p=share_expr("occurrences", "total"),
        q=share_expr("in_lang", "lang_total"),
    )
    return project(
        shares.where("p > q"),
        *_GROUP_KEYS,
        "occurrences",
        item="term",
        value="(p - q) * (p - q) DIV (p + q)",
    )


def _build_term_blocks(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per group and vocabulary ``block``, with the group's ``entries`` sorted by term id."""
    entries_expr = "sort_array(collect_list(struct(term_id, occurrences)))"
    block_entries = aggregate(
        with_columns(kept, block=f"term_id DIV {BLOCK_TERMS}"),
        [*_GROUP_KEYS, "block"],
        entries=entries_expr,
    )
    last_block = f"greatest(n_terms - 1, 0) DIV {BLOCK_TERMS}"
    all_blocks = with_columns(
        groups.where("n_groups > 1"), block=f"explode(sequence(0, {last_block}))"
    )
    return project(
        with_columns(
            all_blocks.join(block_entries, [*_GROUP_KEYS, "block"], "left"),
            n_tiles=f"ceil(n_groups / {TILE_GROUPS})",
        ),
        *_GROUP_KEYS,
        "block",
        "total",
        "n_tiles",
        tile="pmod(xxhash64(source), n_tiles)",
        block_terms=f"least(n_terms - block * {BLOCK_TERMS}, {BLOCK_TERMS})",
        entries="coalesce(entries, array())",
    )


def _compute_pairwise_distances(blocks: DataFrame, smoothing: int) -> DataFrame:
    """Compute the distance from each group to every other in its language, merging each unordered pair only once."""

    def iter_profiles(tile: pa.Table) -> Iterator[tuple[str, Profile]]:
        for source, total, entries in zip(
            tile["source"].to_pylist(), tile["total"].to_pylist(), tile["entries"]
        ):
            yield source, Profile.of(
                *(array.to_numpy() for array in entries.values.flatten()),
                smoothing,
                total,
            )

    fields = {
        "lang": "string",
        "first": "string",
        "second": "string",
        **dict.fromkeys(Divergence._fields, "int64"),
    }

    def compare_tiles(task_key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        lang, _, first_tile, second_tile = (key.as_py() for key in task_key)
        is_same_tile = first_tile == second_tile
        pairs = (
            combinations(iter_profiles(left), 2)
            if is_same_tile
            else product(iter_profiles(left), iter_profiles(right))
        )
        rows = [
            dict(
                zip(
                    fields,
                    (
                        lang,
                        source_a,
                        source_b,
                        *compute_divergence(
                            profile_a, profile_b, left["block_terms"][0].as_py()
                        ),
                    ),
                )
            )
            for (source_a, profile_a), (source_b, profile_b) in pairs
        ]
        return pa.Table.from_pylist(rows, pa.schema(fields))

    def group_by_tile_pair(**tile_exprs: str) -> GroupedData:
        passthrough = {
            name: name
            for name in (*_GROUP_KEYS, "block", "total", "block_terms", "entries")
        }
        return repartition_across_cores(
            project(blocks, **passthrough, **tile_exprs), *_PAIR_TASK_KEYS
        ).groupBy(*_PAIR_TASK_KEYS)

    left_grouped = group_by_tile_pair(
        first_tile="tile", second_tile="explode(sequence(tile, n_tiles - 1))"
    )
    right_grouped = group_by_tile_pair(
        first_tile="explode(array_remove(sequence(0, tile), tile))", second_tile="tile"
    )
    block_distances = left_grouped.cogroup(right_grouped).applyInArrow(
        compare_tiles, from_arrow_schema(pa.schema(fields))
    )

    both_directions = "stack(2, first, second, only_first, only_second, second, first, only_second, only_first)"
    directed_pairs = block_distances.selectExpr(
        "lang",
        "shared",
        "absent",
        f"{both_directions} AS (source, item, only_here, only_there)",
    )
    component_sums = {
        name: f"sum({name})" for name in ("shared", "only_here", "only_there", "absent")
    }
    return aggregate(
        directed_pairs,
        [*_GROUP_KEYS, "item"],
        value=" + ".join(component_sums.values()),
        **component_sums,
    )


def _with_rank(rows: DataFrame) -> DataFrame:
    leading_columns = (*_GROUP_KEYS, "item", "value", "rank")
    ranked = with_columns(
        rows,
        rank="row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)",
    )
    return ranked.select(
        *leading_columns,
        *(name for name in rows.columns if name not in leading_columns),
    )
