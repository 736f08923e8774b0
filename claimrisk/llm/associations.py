"""Class association rule mining (Liu, Hsu and Ma, 1998): find minimal token sets that predict a label.

FP-growth enumerates every subset of a frequent basket, regardless of length. Two steps bound this without losing rules:

- Tokens that occur in exactly the same rows, such as those in a site's fixed path, are mined as a single *item*.
- Long baskets are split into short ones that together cover all of their small subsets. This can only overestimate
  support, so FP-growth's itemsets are treated as candidates and then counted exactly against the original baskets.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import chain, combinations, product

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from claimrisk.functions.sql import aggregate, with_columns, project
from claimrisk.operators.joins import skew_join
from claimrisk.sources.workspace import Store

# Approximate number of candidates per broadcast block. Each block requires one pass over the distinct baskets.
BLOCK_CANDIDATES = 100_000
# Cap the model size, since every executor holds the full rule set in memory.
MAX_RULES = 1_000_000

_ITEMS_PER_GROUP = 3

# Inverted index of itemsets: each (ID, itemset) pair is stored under one of its items.
Postings = dict[Hashable, list[tuple[int, Sequence[Hashable]]]]


def build_postings(itemsets: Sequence[Sequence[Hashable]]) -> Postings:
    """Build an inverted index of non-empty itemsets, keying each by its least frequent item."""
    item_counts = Counter(chain.from_iterable(itemsets))
    postings = defaultdict(list)
    for itemset_id, itemset in enumerate(itemsets):
        postings[min(itemset, key=item_counts.get)].append((itemset_id, itemset))
    return dict(postings)


def find_subsets(postings: Postings, items: Iterable[Hashable]) -> list[int]:
    """Return the IDs of the indexed itemsets that are subsets of ``items``."""
    basket = set(items)
    return [
        itemset_id
        for key in basket
        for itemset_id, itemset in postings.get(key, ())
        if basket.issuperset(itemset)
    ]


def mine_minimal_rules(
    df: DataFrame,
    min_positives: int,
    min_confidence: float,
    max_tokens: int,
    store: Store,
) -> dict[tuple[str, ...], tuple[int, int]]:
    """Mine minimal rules, mapping each rule's sorted tokens to its positive and total matching row counts.

    ``df`` must have a unique ``row_hash``, distinct ``tokens`` and the label ``positive``, and is scanned twice. No rule
    is a subset of another. Cost grows with the item count of a positive row raised to the power of ``max_tokens``.
    Raises ``ValueError`` instead of truncating the result if more than ``MAX_RULES`` sets qualify.
    """
    row_tokens_df = project(df, "row_hash", "positive", token="explode(tokens)")
    tokens_df = aggregate(
        row_tokens_df,
        ["token"],
        item="bit_xor(row_hash)",
        positives="count_if(positive)",
    )
    tokens_df = store(
        tokens_df.filter(f"positives >= {min_positives}").select("token", "item")
    )
    row_items_df = aggregate(
        skew_join(row_tokens_df, tokens_df, ["token"]),
        ["row_hash", "positive"],
        items="collect_set(item)",
    )
    baskets_df = store(project(row_items_df, "positive", items="sort_array(items)"))
    split_baskets_df = store(_split_baskets(baskets_df.filter("positive"), max_tokens))
    n_split_baskets = split_baskets_df.count()
    if not n_split_baskets:
        return {}

    itemsets_df = (
        FPGrowth(minSupport=(min_positives - 0.5) / n_split_baskets)
        .fit(split_baskets_df)
        .freqItemsets
    )
    candidates_df = store(
        project(
            itemsets_df.filter(f"size(items) <= {max_tokens}"),
            items="sort_array(items)",
        )
    )
    basket_counts_df = store(
        aggregate(
            baskets_df, ["items"], positives="count_if(positive)", total="count(*)"
        )
    )
    rules = _to_checked_dict(
        (items, (positives, total))
        for items, positives, total in _count_candidates(
            candidates_df, basket_counts_df
        )
        if positives >= min_positives and positives / total >= min_confidence
    )

    # Safe to collect: the number of frequent tokens is at most the average tokens per row divided by the support.
    tokens_by_item = defaultdict(list)
    for token, item in tokens_df.collect():
        tokens_by_item[item].append(token)
    return _to_checked_dict(
        (tuple(sorted(rule_tokens)), counts)
        for items, counts in rules.items()
        if not any(
            subset in rules
            for size in range(1, len(items))
            for subset in combinations(items, size)
        )
        for rule_tokens in product(*map(tokens_by_item.get, items))
    )


def _split_baskets(baskets_df: DataFrame, max_items: int) -> DataFrame:
    """Split each basket into small groups and emit every combination of ``max_items`` groups.

    Short baskets are returned unchanged.
    """
    combinations_df = project(baskets_df, rest="items", items="slice(items, 1, 0)")
    for remaining_groups in reversed(range(max_items)):
        max_offset = (
            f"greatest(size(rest) - 1 - {remaining_groups * _ITEMS_PER_GROUP}, 0)"
        )
        combinations_df = project(
            with_columns(
                combinations_df,
                skipped=f"explode(sequence(0, {max_offset}, {_ITEMS_PER_GROUP}))",
            ),
            items=f"concat(items, slice(rest, skipped + 1, {_ITEMS_PER_GROUP}))",
            rest=f"slice(rest, skipped + {_ITEMS_PER_GROUP + 1}, size(rest))",
        )
    return combinations_df.select("items")


def _count_candidates(
    candidates_df: DataFrame, baskets_df: DataFrame
) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """Yield each candidate itemset with ``positives`` and ``total`` summed over the baskets that contain it."""
    n_blocks = candidates_df.count() // BLOCK_CANDIDATES + 1
    for block_id in range(n_blocks):
        block_df = candidates_df.filter(
            f"pmod(xxhash64(items), {n_blocks}) = {block_id}"
        )
        itemsets = [tuple(items) for (items,) in block_df.collect()]
        for itemset_id, positives, total in aggregate_itemset_counts(
            build_postings(itemsets), baskets_df
        ).collect():
            yield itemsets[itemset_id], positives, total


def aggregate_itemset_counts(postings: Postings, baskets_df: DataFrame) -> DataFrame:
    """Sum ``positives`` and ``total`` over the baskets containing each indexed itemset, keyed by its ID (``number``)."""
    broadcast_postings = baskets_df.sparkSession.sparkContext.broadcast(postings)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positives, totals = Counter(), Counter()
        for basket in chain.from_iterable(batch.to_pylist() for batch in batches):
            for itemset_id in find_subsets(broadcast_postings.value, basket["items"]):
                positives[itemset_id] += basket["positives"]
                totals[itemset_id] += basket["total"]
        if totals:
            sums = {
                "positives": list(positives.values()),
                "total": list(totals.values()),
            }
            yield pa.record_batch({"number": list(totals), **sums})

    partial_sums_df = baskets_df.mapInArrow(
        count_partition, "number bigint, positives bigint, total bigint"
    )
    return aggregate(
        partial_sums_df, ["number"], positives="sum(positives)", total="sum(total)"
    )


def _to_checked_dict[Key, Value](
    rules: Iterable[tuple[Key, Value]],
) -> dict[Key, Value]:
    result = {}
    for key, value in rules:
        result[key] = value
        if len(result) > MAX_RULES:
            raise ValueError(
                f"There are more than {MAX_RULES} rules; ask for more support or confidence."
            )
    return result
