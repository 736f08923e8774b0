"""Near duplicates by an exact Jaccard join on word shingles: the grouped prefix join of Bouros, Ge and Mamoulis (2012).

Work is shared at three levels, so that many copies of a text never turn into rows for all their pairs:

- Documents with equal sets are one *member*, known by the digest of its set.
- Members with the same prefix and size are one *group*. Only groups enter the join on prefix tokens.
- Groups that crowd on the same tokens enter that join together, as one *cell*. Any other group is a cell by itself.

Pairs of cells that pass the filters are expanded into bounded blocks of members, and each pair of blocks is verified in
one place. Members that are close to the most typical one of their cell are its *core*. They are connected already,
and are never compared with each other.

The first token that two similar sets share lies in the *lead* of the smaller one, about the first half of its prefix
(Xiao, Wang, Lin and Yu, 2008). Members whose leads are all their own, like the pages of one template, are therefore
not compared with each other either.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from claimrisk.functions.sql import aggregate, with_columns, literal, project, union_all
from claimrisk.llm.frames import (
    with_struct_fields,
    apply_sharded_udf,
    row_key,
    staged_steps,
    cast_to_string,
    unique_column_name,
)
from claimrisk.llm.set_blocks import Block, get_prefix, find_spanning_links
from claimrisk.llm.shingles import (
    HASH_BITS,
    estimate_frequency_levels,
    build_token_sets,
)
from claimrisk.llm.sieve import might_contain
from claimrisk.operators.components import connected_components
from claimrisk.operators.joins import skew_join
from claimrisk.session import repartition_across_cores
from claimrisk.sources.workspace import Store, stage

# A token is crowded if it stands in the prefixes of this many groups.
CROWD_SIZE = 16
# A block holds about this many members or tokens at most, whichever is reached first.
BLOCK_MEMBERS = 512
BLOCK_TOKENS = 2**17

# What a positive bigint has left beside a typicality.
_GROUP_BITS = 47
_LINKS_PER_BATCH = 4096
_PROFILE_SCHEMA = "size bigint, digest binary, group_id bigint, typicality int, prefix array<bigint>, tokens array<bigint>"


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = 2**22,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id``, ``component_size`` and ``n_links``.

    Words are what stands between ASCII white space, with A-Z lower-cased. A document's set is its distinct shingles,
    compared by hash; a text of fewer words is one shingle. Two documents link if the Jaccard similarity of their sets
    is ``threshold`` or more, ties included. ``component_id`` is the smallest id that links lead to, and no link is
    missed. ``counters`` is the size in bytes of the broadcast table of shingle frequencies, which changes speed only.

    A text that is null or has no word links with nothing. A very long one is compared whole. Every row gives one row,
    also where ids repeat. A null id counts as the smallest. Other columns are ignored; an empty table stays empty.
    """
    # Jaccard distance is a metric, so two sets within half the allowed distance of a third are certain to link.
    classes = _compute_components(
        docs,
        shingle_words,
        threshold,
        id_column,
        text_column,
        counters,
        core_radius=Fraction(1, 2),
    )
    columns = {
        id_column: "doc.id",
        "n_shingles": "size",
        "component_id": "first.id",
        "component_size": "documents",
    }
    return project(classes, **columns, n_links="n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = 2**22,
) -> DataFrame:
    """Of each of the ``similarity_classes``, the one row with the smallest id, with all its columns.

    Of rows that are equal in id and text, one stays.
    """
    key = unique_column_name(docs, "_key")
    classes = _compute_components(
        docs,
        shingle_words,
        threshold,
        id_column,
        text_column,
        counters,
        core_radius=Fraction(1),
    )
    doubtful = project(
        classes.filter("documents > 1 OR size = 0"), "first", **{key: "doc"}
    )
    keyed = with_columns(docs, **{key: row_key(id_column, text_column)})
    in_doubt = might_contain(doubtful, key)
    winners = (
        keyed.filter(in_doubt)
        .join(doubtful.filter(f"{key} != first"), key, "left_anti")
        .dropDuplicates([key])
    )
    return keyed.filter(~in_doubt).unionByName(winners).drop(key)


def _compute_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    id_column: str,
    text_column: str,
    counters: int,
    core_radius: Fraction,
) -> DataFrame:
    """For each ``doc``: the ``size`` of its set, the ``first`` of its class, the ``documents`` in that, ``n_links``.

    A core reaches as far as ``core_radius`` times the distance that the threshold allows. All pairs within a core count
    as links, so ``n_links`` is exact up to a radius of one half. The classes are exact up to a radius of 1.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
        )
    exact = Fraction(threshold).limit_denominator(10_000)
    texts = project(
        docs, doc=row_key(id_column, text_column), text=cast_to_string(text_column)
    )

    with staged_steps(docs.sparkSession) as store:
        levels = docs.sparkSession.sparkContext.broadcast(
            estimate_frequency_levels(texts.select("text"), shingle_words, counters)
        )
        profile = _build_profile_column(shingle_words, exact, levels)
        profiles = store(with_struct_fields(texts, profile).drop("text", "tokens"))
        entries = _find_shared_prefix_entries(profiles, exact, store)
        cells = store(_assign_cells(entries))
        pairs = store(
            _find_candidate_cell_pairs(entries.join(cells, "group_id"), exact)
        )
        members = store(_select_candidate_sets(profiles, cells, pairs))
        # Sets are larger than their texts, so they are not stored but made again for the few members that need them.
        fetched = members.join(
            texts.filter(might_contain(members, "doc")), "doc"
        ).dropDuplicates(["doc"])
        sets = with_struct_fields(
            fetched,
            _build_profile_column(shingle_words, exact, levels, with_tokens=True),
        )
        sets = store(
            _with_core_flag(
                store(sets.drop("doc", "text", "prefix")), 1 - core_radius * (1 - exact)
            )
        )
        blocks = store(_build_blocks(sets, exact))
        links = _verified_links(
            blocks, _find_candidate_block_pairs(blocks, pairs, exact), exact
        )
        links = store(links.unionByName(_build_core_links(blocks)))
        return stage(_label_components(profiles, links, store))


def _build_profile_column(
    shingle_words: int,
    threshold: Fraction,
    levels: Broadcast,
    with_tokens: bool = False,
) -> Column:
    def on_shard(texts: pa.Array) -> dict:
        sets = build_token_sets(texts, shingle_words, levels.value)
        prefixes = [get_prefix(tokens, threshold) for tokens in sets]
        return {
            "size": [len(tokens) for tokens in sets],
            "digest": [
                xxhash.xxh3_128_digest(tokens) if len(tokens) else None
                for tokens in sets
            ],
            "group_id": [
                xxhash.xxh3_64_intdigest(prefix, len(own)) >> 1
                for prefix, own in zip(prefixes, sets)
            ],
            "typicality": [
                256 * int((prefix >> HASH_BITS).sum()) // max(len(prefix), 1)
                for prefix in prefixes
            ],
            "prefix": _to_list_array(prefixes),
            "tokens": _to_list_array(sets) if with_tokens else [None] * len(sets),
        }

    return apply_sharded_udf(on_shard, _PROFILE_SCHEMA, "text")


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]), np.concatenate(arrays)
    )


def _find_shared_prefix_entries(
    profiles: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """One row per group and prefix ``token`` that two different sets have, which says whether it is ``in_lead``.

    A group's ``variety`` is 2 if it has several members, else 1. A crowded token's ``leader`` is its most typical
    group.
    """
    variety = "if(min(xxhash64(digest)) = max(xxhash64(digest)), 1, 2)"
    groups = aggregate(
        profiles, ["group_id", "size", "typicality", "prefix"], variety=variety
    )
    entries = groups.selectExpr(
        "* EXCEPT (prefix)", "posexplode(prefix) AS (place, token)"
    )
    # One number ranks the groups and names a cell, which keeps this aggregation hashed. Any cells give the same links.
    standing = (
        f"shiftleft(bigint(typicality), {_GROUP_BITS}) + group_id % {2**_GROUP_BITS}"
    )
    tokens = aggregate(
        entries, ["token"], reach="sum(variety)", leader=f"max({standing})"
    ).filter("reach > 1")
    shared = store(
        project(tokens, "token", leader=f"if(reach >= {CROWD_SIZE}, leader, NULL)")
    )
    # A set shares at least 2t / (1 + t) of its tokens with a similar one that is no smaller.
    above = threshold.numerator
    below = threshold.denominator
    in_lead = f"place * {below + above}L <= size * {below - above}"
    return store(
        project(entries, "token", "group_id", "size", "variety", in_lead=in_lead).join(
            shared, "token"
        )
    )


def _assign_cells(entries: DataFrame) -> DataFrame:
    """Each group's ``cell``, that of the best leader it meets or else its own, and whether it ``shares_lead``."""
    cell = "coalesce(max(leader), group_id)"
    return aggregate(
        entries, ["group_id", "variety"], cell=cell, shares_lead="any(in_lead)"
    )


def _size_filter_sql(threshold: Fraction) -> str:
    """SQL for whether the size ranges of ``a`` and ``b`` hold two sizes that could be similar."""
    above = threshold.numerator
    below = threshold.denominator
    return f"{below} * a.largest >= {above} * b.smallest AND {below} * b.largest >= {above} * a.smallest"


def _find_candidate_cell_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs of cells that pass the size filter and have enough prefix tokens in common, one in a lead.

    Similar sets of sizes x <= y share at least t (x + y) / (1 + t) tokens. Fewer than t y of these lie beyond the
    prefix that ends first, so more than t (x - t y) / (1 + t) are in both prefixes.
    """
    ranges = aggregate(
        entries,
        ["token", "cell"],
        smallest="min(size)",
        largest="max(size)",
        in_lead="any(in_lead)",
    )
    sides = [
        project(ranges, "token", **{side: "struct(cell, smallest, largest, in_lead)"})
        for side in "ab"
    ]
    meetings = (
        sides[0]
        .join(sides[1], "token")
        .filter(f"a.cell < b.cell AND {_size_filter_sql(threshold)}")
    )
    pairs = aggregate(
        with_columns(meetings, cell_a="a.cell", cell_b="b.cell"),
        ["cell_a", "cell_b"],
        common="count(*)",
        in_lead="any(a.in_lead OR b.in_lead)",
        x="min(least(a.smallest, b.smallest))",
        y="max(greatest(a.largest, b.largest))",
    )
    above = threshold.numerator
    below = threshold.denominator
    enough = (
        f"common * {below * (above + below)} > {above} * ({below} * x - {above} * y)"
    )
    return pairs.filter(f"in_lead AND {enough}").select("cell_a", "cell_b")


def _select_candidate_sets(
    profiles: DataFrame, cells: DataFrame, pairs: DataFrame
) -> DataFrame:
    """One ``doc`` for each distinct set that has to be compared with another, in its own ``cell`` or a paired one."""
    paired = pairs.selectExpr(
        "stack(2, cell_a, cell_b) AS cell", "2 AS variety", "true AS shares_lead"
    )
    wanted = aggregate(
        union_all([cells, paired]),
        ["cell"],
        is_wanted="sum(variety) > 1 AND any(shares_lead)",
    )
    groups = skew_join(cells, wanted.filter("is_wanted"), ["cell"], "left_semi")
    docs = skew_join(profiles.select("doc", "digest", "group_id"), groups, ["group_id"])
    return aggregate(
        docs, ["digest", "cell", "shares_lead"], doc="min(doc)", copies="count(*)"
    ).drop("digest")


def _with_core_flag(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``in_core``: whether a set is like the most typical member of its cell."""
    anchors = aggregate(
        sets,
        ["cell"],
        anchor="max_by(struct(size, tokens), struct(typicality, digest))",
    )
    above = threshold.numerator
    below = threshold.denominator
    similar = f"{above + below}L * size(array_intersect(tokens, anchor.tokens)) >= {above} * (size + anchor.size)"
    return with_columns(skew_join(sets, anchors, ["cell"]), in_core=similar).drop(
        "anchor"
    )


def _build_core_links(blocks: DataFrame) -> DataFrame:
    """What ``spanning_links`` would give for the pairs within each core. A core stays spread over its slices."""
    cores = blocks.filter("block.in_core").select(
        "block.cell", "block.slice", "members.digest", "members.copies"
    )
    sizes = aggregate(
        cores,
        ["cell"],
        neighbour="min(array_min(digest))",
        documents="sum(aggregate(copies, 0L, (total, own) -> total + own))",
        last_slice="max(slice)",
    )
    sized = cores.join(
        with_columns(sizes, slice="explode(sequence(0, last_slice))"), ["cell", "slice"]
    )
    linked = sized.selectExpr(
        "neighbour", "documents", "inline(arrays_zip(digest, copies)) AS (node, copies)"
    )
    return project(
        linked.filter("documents > copies"),
        "node",
        "neighbour",
        n_links="documents - copies",
    )


def _build_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Deal each cell into blocks. Keeping cores, leads and sizes apart lets whole pairs of blocks be skipped."""
    band_ratio = literal(math.log(1.1 / threshold**2))
    shelf = ["cell", "in_core", "shares_lead", "band"]
    shelved = with_columns(sets, band=f"floor(ln(size) / {band_ratio})")
    needed = f"ceil(greatest(count(*) / {BLOCK_MEMBERS}, sum(size) / {BLOCK_TOKENS}))"
    dealt = skew_join(shelved, aggregate(shelved, shelf, slices=needed), shelf)
    return aggregate(
        with_columns(
            dealt,
            block=f"struct({', '.join(shelf)}, pmod(xxhash64(digest), slices) AS slice)",
        ),
        ["block"],
        smallest="min(size)",
        largest="max(size)",
        n_members="count(*)",
        members="collect_list(struct(digest, group_id, copies, tokens))",
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, cell_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """The blocks ``a`` and ``b``, of paired cells or of one cell, between which a link may still be found."""
    pairs = cell_pairs.unionByName(
        project(blocks, cell_a="block.cell", cell_b="block.cell").distinct()
    )
    pairs = pairs.selectExpr(
        "*", "stack(3, true, true, true, false, false, true) AS (lead_a, lead_b)"
    )
    for side in "ab":
        outline = {f"cell_{side}": "block.cell", f"lead_{side}": "block.shares_lead"}
        outlines = project(
            blocks, **outline, **{side: "struct(block, smallest, largest, n_members)"}
        )
        pairs = pairs.join(outlines, list(outline))
    once = "(a.block < b.block OR a.block = b.block AND a.n_members > 1)"
    is_open = (
        f"cell_a != cell_b OR {once} AND NOT (a.block.in_core AND b.block.in_core)"
    )
    return project(
        pairs.filter(_size_filter_sql(threshold)).filter(is_open),
        a="a.block",
        b="b.block",
    )


def _verified_links(
    blocks: DataFrame, block_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """The ``spanning_links`` of each pair. Blocks are dealt by pair, so one with very many goes to many tasks."""
    wanted = project(
        block_pairs, pair="struct(a, b)", block="explode(array_distinct(array(a, b)))"
    )
    copies = skew_join(wanted, blocks.select("block", "members"), ["block"]).select(
        "pair", "members"
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["pair"].to_pylist(), batch["members"])
        )
        for _, own in groupby(rows, key=lambda row: row[0]):
            sides = [Block.of(members.values) for _, members in own]
            yield from find_spanning_links(sides[0], sides[-1], threshold)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(links(batches), _LINKS_PER_BATCH):
            yield pa.record_batch(
                dict(zip(["node", "neighbour", "n_links"], map(list, zip(*some))))
            )

    side_by_side = repartition_across_cores(copies, "pair").sortWithinPartitions("pair")
    return side_by_side.mapInArrow(
        verify, "node binary, neighbour binary, n_links bigint"
    )


def _label_components(profiles: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    docs = project(profiles.filter("size > 0"), "doc", "size", node="digest")
    components = connected_components(links.filter("node != neighbour"), store)
    # Documents with equal sets link to each other, so each adds one link to its set.
    facts = union_all(
        [
            project(docs, "node", "doc", n_links="1L"),
            links.drop("neighbour"),
            components,
        ]
    )
    own = {
        "first": "min(doc)",
        "documents": "count(doc)",
        "component": "coalesce(min(component), node)",
    }
    sets = store(aggregate(facts, ["node"], n_links="sum(n_links) - 1", **own))
    totals = aggregate(
        sets, ["component"], first="min(first)", documents="sum(documents)"
    )
    named = skew_join(sets.drop("first", "documents"), totals, ["component"])
    alone = project(
        profiles.filter("size = 0"),
        "doc",
        "size",
        first="doc",
        documents="1L",
        n_links="0L",
    )
    return docs.join(named, "node").drop("node", "component").unionByName(alone)
