"""Benchmark decontamination: build an FM-index over each shard of training text and search it for benchmark n-grams."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from claimrisk.functions.sql import with_columns, project
from claimrisk.llm.fm_index import FmIndex
from claimrisk.llm.frames import (
    with_struct_fields,
    apply_sharded_udf,
    cast_to_string,
    unique_column_name,
    remove_spans,
)
from claimrisk.llm.words import (
    ALPHANUMERIC,
    Words,
    lookup_indices,
    concat_ranges,
    split_words,
    value_counts,
)

_FINDINGS_SCHEMA = (
    "n_words bigint, n_hit bigint, contaminated boolean, item_ids array<string>, "
    "spans array<struct<first_word: int, stop_word: int, start: int, stop: int>>"
)
# End-of-text sentinel in the index; it never occurs in a search pattern. Word symbols start at the next value.
_TEXT_END = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_column: str = "text",
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Find passages from ``benchmark`` (``item_id``, ``text``) in ``docs``, without shuffling ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. Every word in a matched window counts as a hit.
    Adds ``n_words``, ``n_hit``, ``contaminated``, the sorted matching ``item_ids``, and the merged ``spans`` of matched
    words, as word and byte offsets.

    The benchmark is broadcast to the executors' disks in blocks of about ``block_bytes`` of text. Each shard of
    ``docs`` is indexed once and searched one block at a time, so memory use does not grow with the benchmark.

    Null or empty texts have no words, so such documents are clean and such items match nothing. Items that share an
    id count as one, and a null id is treated as ''. Duplicate documents get identical results. With an empty benchmark,
    all documents are clean. Very long texts are indexed in full, using memory linear in their length.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    sc = docs.sparkSession.sparkContext
    blocks = [
        sc.broadcast(_build_windows(items, window_words))
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    return with_struct_fields(
        docs,
        apply_sharded_udf(
            partial(_search_shard, blocks),
            _FINDINGS_SCHEMA,
            cast_to_string(text_column),
        ),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_column: str = "text",
) -> DataFrame:
    """Run ``find_contamination`` and add ``clean_text`` with matched spans removed. Clean texts are unchanged."""
    temp_column = unique_column_name(docs, "_text")
    findings = find_contamination(
        with_columns(docs, **{temp_column: cast_to_string(text_column)}),
        benchmark,
        window_words,
        temp_column,
    )
    return with_struct_fields(
        findings, f"named_struct('clean_text', {remove_spans(temp_column, 'spans')})"
    ).drop(temp_column)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = project(
        benchmark, item_id="coalesce(string(item_id), '')", text=cast_to_string("text")
    ).distinct()
    total_bytes = items.selectExpr(
        "coalesce(sum(octet_length(item_id || text)), 0)"
    ).first()[0]
    n_blocks = total_bytes // block_bytes + 1
    for block in range(n_blocks):
        yield items.filter(
            f"text IS NOT NULL AND pmod(xxhash64(item_id, text), {n_blocks}) = {block}"
        ).toArrow()


def _build_windows(items: pa.Table, window_words: int) -> dict:
    """Return the items' word ids and, for each distinct window, its end offset, length and the items containing it."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    vocabulary, word_ids = words.numbered()
    lengths = np.minimum(words.counts(), window_words)
    n_windows = np.where(lengths > 0, words.counts() - lengths + 1, 0)
    item_indices = np.repeat(np.arange(len(items), dtype=np.int32), n_windows)
    stops = concat_ranges(words.bounds[:-1] + lengths, n_windows).astype(np.int32)
    lengths = lengths[item_indices].astype(np.int32)
    _, first_indices, window_ids, counts = np.unique(
        _pad_windows(word_ids + 1, stops, lengths), True, True, True, axis=0
    )
    return {
        "vocabulary": vocabulary,
        "numbers": word_ids,
        "stops": stops[first_indices],
        "lengths": lengths[first_indices],
        "owners": item_indices[np.argsort(window_ids)],
        "owner_bounds": np.append(0, np.cumsum(counts)).astype(np.int32),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _pad_windows(
    symbols: np.ndarray, stops: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row of symbols per window, left-padding shorter windows with zeros."""
    lookback = np.arange(lengths.max(initial=1), 0, -1)
    return np.where(
        lookback <= lengths[:, None],
        symbols[np.maximum(stops[:, None] - lookback, 0)],
        0,
    )


def _iter_broadcast_blocks(blocks: Sequence[Broadcast]) -> Iterator[dict]:
    """Yield each block. ``value`` stays cached in worker memory, so all but the first load from disk when possible."""
    yield blocks[0].value
    for block in blocks[1:]:
        yield (
            block.load_from_path(block._path)
            if getattr(block, "_path", None)
            else block.value
        )


def _search_shard(blocks: Sequence[Broadcast], texts: pa.Array) -> dict:
    """Search one shard for benchmark windows and return the findings for each text."""
    words = split_words(texts, ALPHANUMERIC)
    vocabulary, word_ids = words.numbered()
    index = FmIndex(np.insert(word_ids + _TEXT_END + 1, words.bounds[1:], _TEXT_END))
    text_ends = words.bounds[1:] + np.arange(len(texts))

    item_ids = defaultdict(set)
    span_starts = np.zeros(0, np.int64)
    span_stops = np.zeros(0, np.int64)
    for windows in _iter_broadcast_blocks(blocks):
        window_ids, positions = _find_occurrences(index, vocabulary, windows)
        starts = positions - np.searchsorted(text_ends, positions)
        for text_idx, item_id in _items_by_text(
            words.text_nos[starts], window_ids, windows
        ):
            item_ids[text_idx].add(item_id)
        stops = starts + windows["lengths"][window_ids]
        span_starts, span_stops = _merged(
            np.append(span_starts, starts), np.append(span_stops, stops), words.text_nos
        )

    text_indices = words.text_nos[span_starts]
    text_starts = words.bounds[text_indices]
    offsets = [
        span_starts - text_starts,
        span_stops - text_starts,
        words.starts[span_starts],
        words.stops[span_stops - 1],
    ]
    spans = pa.StructArray.from_arrays(
        offsets, ["first_word", "stop_word", "start", "stop"]
    )
    n_hit = np.bincount(text_indices, span_stops - span_starts, len(texts)).astype(
        np.int64
    )
    return {
        "n_words": words.counts(),
        "n_hit": n_hit,
        "contaminated": n_hit > 0,
        "item_ids": [
            sorted(item_ids.get(text_idx, ())) for text_idx in range(len(texts))
        ],
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
        ),
    }


def _find_occurrences(
    index: FmIndex, vocabulary: pa.Array, windows: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window id and position of each match, skipping windows with words outside the shard's vocabulary."""
    shard_word_ids = lookup_indices(vocabulary, windows["vocabulary"]).take(
        windows["numbers"]
    )
    unknown_cumsum = np.append(0, np.cumsum(shard_word_ids < 0))
    stops = windows["stops"]
    lengths = windows["lengths"]
    candidates = np.flatnonzero(
        unknown_cumsum[stops] == unknown_cumsum[stops - lengths]
    )
    matches, positions = index.find(
        _pad_windows(
            shard_word_ids + _TEXT_END + 1, stops[candidates], lengths[candidates]
        )
    )
    return candidates[matches], positions


def _items_by_text(
    text_indices: np.ndarray, window_ids: np.ndarray, windows: dict
) -> Iterator[tuple[int, str]]:
    bounds = windows["owner_bounds"]
    text_indices, window_ids = np.divmod(
        value_counts(text_indices * len(bounds) + window_ids)[0], len(bounds)
    )
    counts = bounds[window_ids + 1] - bounds[window_ids]
    item_indices = windows["owners"][concat_ranges(bounds[window_ids], counts)]
    n_items = max(len(windows["item_ids"]), 1)
    text_indices, item_indices = np.divmod(
        value_counts(np.repeat(text_indices, counts) * n_items + item_indices)[0],
        n_items,
    )
    return zip(
        text_indices.tolist(), windows["item_ids"].take(item_indices).to_pylist()
    )


def _merged(
    starts: np.ndarray, stops: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_stops[:-1]) | (
        np.diff(text_indices[starts]) > 0
    )
    return starts[is_boundary[:-1]], max_stops[is_boundary[1:]]
