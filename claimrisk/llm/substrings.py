"""Substring deduplication: keep only the first occurrence of each repeated passage in the corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimrisk.functions.sql import aggregate, with_columns, project, union_all
from claimrisk.llm.chunking import min_guaranteed_words, compute_chunk_runs
from claimrisk.llm.frames import (
    with_struct_fields,
    let,
    row_key,
    iter_shards,
    staged_steps,
    cast_to_string,
    unique_column_name,
    remove_spans,
)
from claimrisk.llm.sieve import might_contain
from claimrisk.sources.workspace import stage

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def deduplicate_passages(
    docs: DataFrame,
    passage_words: int = 50,
    max_chunk_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split texts into content-defined chunks and remove those that duplicate an earlier passage in the corpus.

    Chunks are only a few words long and recur by chance in a large corpus, so runs of consecutive chunks are compared
    by digest instead. The run length is the largest that guarantees a full run in every repeated passage of
    ``passage_words`` words: 28 words by default. Shorter repeats and chunks that cross a passage boundary are kept.
    Matching ignores whitespace differences and ASCII case. Occurrences are ordered by id, then by offset.

    Adds ``clean_text``, ``n_removed_spans``, ``n_removed_chars`` and ``has_repeat``, which is also true for the first
    occurrence. These overwrite existing columns of the same name.

    Null, empty and short texts are unchanged, and long texts are not truncated. Null ids sort first. Rows that share an
    id are distinguished by text; rows with the same id and text count as one document and get identical results. Empty
    input produces empty output. Occurrences are aggregated rather than compared pairwise, so a passage may appear in
    any number of documents.
    """
    run_words = min_guaranteed_words(passage_words, max_chunk_words)
    if max_chunk_words < 1 or run_words < 1:
        raise ValueError(
            f"Chunks of up to {max_chunk_words} words cannot reveal passages of {passage_words}."
        )
    key_col = unique_column_name(docs, "_key")
    spans_col = unique_column_name(docs, "_spans")
    keyed = with_columns(docs, **{key_col: row_key(id_column, text_column)})
    text = cast_to_string(text_column)

    with staged_steps(docs.sparkSession) as store:
        runs = store(
            _extract_chunk_runs(
                project(keyed, doc=key_col, text=text), run_words, max_chunk_words
            )
        )
        # Most runs are unique. Filter them out by counting on half the digest before aggregating wider rows.
        candidates = store(
            aggregate(runs, _DIGEST_COLUMNS[:1], copies="count(*)")
            .filter("copies > 1")
            .drop("copies")
        )
        positions = project(
            runs.join(candidates, _DIGEST_COLUMNS[:1], "left_semi"),
            *_DIGEST_COLUMNS,
            "stop",
            place="struct(doc, start)",
        )
        positions = store(positions)
        repeated = store(
            aggregate(
                positions, _DIGEST_COLUMNS, first="min(place)", last="max(place)"
            ).filter("first != last")
        )
        occurrences = project(
            positions.join(repeated, _DIGEST_COLUMNS),
            **{key_col: "place.doc"},
            span="if(place > first, named_struct('start', place.start, 'stop', stop), NULL)",
        )
        spans = aggregate(occurrences, [key_col], runs="sort_array(collect_set(span))")
        spans = stage(project(spans, key_col, **{spans_col: _merged("runs")}))

    summary = (
        f"named_struct('has_repeat', {spans_col} IS NOT NULL, 'n_removed_spans', bigint(coalesce(array_size({spans_col}), 0)), "
        f"'n_removed_chars', bigint(if(size({spans_col}) > 0, length({text}) - length(_clean), 0)), 'clean_text', _clean)"
    )
    might_match = might_contain(spans, key_col)
    joined = union_all(
        [
            keyed.filter(might_match).join(spans, key_col, "left"),
            keyed.filter(~might_match),
        ]
    )
    return with_struct_fields(
        joined, let("_clean", remove_spans(text, spans_col), summary)
    ).drop(key_col, spans_col)


def _extract_chunk_runs(
    docs: DataFrame, run_words: int, max_chunk_words: int
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_shards(batch["text"]):
                runs = compute_chunk_runs(
                    batch["text"][rows], run_words, max_chunk_words
                )
                offsets = {
                    "start": runs.starts.astype(np.int32),
                    "stop": runs.stops.astype(np.int32),
                }
                digests = dict(zip(_DIGEST_COLUMNS, runs.digests.T))
                yield pa.record_batch(
                    {
                        "doc": batch["doc"][rows].take(runs.text_nos),
                        **offsets,
                        **digests,
                    }
                )

    doc_type = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(
        process_batches,
        f"doc {doc_type}, start int, stop int, digest_high bigint, digest_low bigint",
    )


def _merged(runs: str) -> str:
    """Build SQL that merges overlapping spans. Assumes the runs are sorted with non-decreasing end offsets."""
    starts = f"filter({runs}, (_run, _i) -> coalesce(_run.start > get({runs}, _i - 1).stop, true)).start"
    stops = f"filter({runs}, (_run, _i) -> coalesce(_run.stop < get({runs}, _i + 1).start, true)).stop"
    return f"zip_with({starts}, {stops}, (_start, _stop) -> named_struct('start', _start, 'stop', _stop))"
