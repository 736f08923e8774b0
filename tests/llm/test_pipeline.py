"""Tests for the pipeline on a synthetic corpus with a targeted case for each stage."""

import pytest

import corpus_pipeline
from claimrisk.functions.sql import create_small_dataframe
from claimrisk.llm import jobs
from claimrisk.sources.workspace import stage
from tests.llm.texts import collect_sorted_rows, generate_text, with_placeholder_columns

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# The benchmark item appears in two documents but is too short to trigger passage deduplication.
PASSAGE = generate_text(100, 80)
ITEM = generate_text(101, 24)
TEXTS = {
    "clean": generate_text(1, 200),
    "very long": generate_text(2, 60_000),
    "junk": "$$$ " * 50,
    "missing": None,
    "exact copy": generate_text(1, 200),
    "near copy": f"{generate_text(1, 200)} and more",
    "first with passage": f"{generate_text(3, 100)} {PASSAGE}",
    "second with passage": f"{PASSAGE} {generate_text(4, 100)}",
    "leak": f"{generate_text(5, 100)} {ITEM}",
    "nothing but leak": ITEM,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, name, len(text or ""))
        for doc_id, (name, text) in enumerate(TEXTS.items())
    ]
    create_small_dataframe(spark, rows, DOCUMENTS_DDL).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_small_dataframe(
        spark, [(1, ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_stages_affect_only_target_documents_and_tokens_decode_to_cleaned_text(
    spark, data_dir
):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    before, stage_changes = TEXTS, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        cleaned_df = stage(transform(spark, docs_df, data_dir))
        assert (
            cleaned_df.dtypes == docs_df.dtypes
            and cleaned_df.filter("n_chars != length(text)").isEmpty()
        )
        after = {row.source: row.text for row in collect_sorted_rows(cleaned_df)}
        stage_changes.append(
            (
                set(before) - set(after),
                {name for name in after if after[name] != before[name]},
            )
        )
        docs_df, before = cleaned_df, after
    assert stage_changes == [
        ({"junk", "missing"}, set()),
        ({"exact copy", "near copy"}, set()),
        (set(), {"second with passage"}),
        ({"nothing but leak"}, {"leak"}),
    ]
    decoded_df = jobs.load_tokenizer(spark).decode(
        corpus_pipeline.run_pipeline(spark, data_dir)
    )
    assert [row.decoded_text for row in collect_sorted_rows(decoded_df)] == list(
        before.values()
    )


@pytest.mark.parametrize(
    ("number", "kept_ids"),
    [
        (0, [None, 3, 3]),
        (1, [None, 1, 2, 3]),
        *((n, [None, 1, 2, 3, 3]) for n in (2, 3, 4)),
    ],
)
def test_handles_nulls_duplicate_rows_column_collisions_and_empty_input(
    spark, data_dir, number, kept_ids
):
    _, transform = corpus_pipeline.STAGES[number]
    input_rows = [
        (None, generate_text(1, 60)),
        (1, None),
        (2, ""),
        *[(3, generate_text(2, 60))] * 2,
    ]
    docs_df = create_small_dataframe(
        spark, [(*row, None, None, None) for row in input_rows], DOCUMENTS_DDL
    )
    docs_df = with_placeholder_columns(
        docs_df,
        "kept",
        "clean_text",
        "others",
        "spans",
        "untouched",
        "token_ids",
        "_key",
    )
    output_rows = collect_sorted_rows(transform(spark, docs_df, data_dir))
    assert [row.doc_id for row in output_rows] == kept_ids
    assert transform is corpus_pipeline.STAGES[-1][1] or set(output_rows) <= set(
        docs_df.collect()
    )
    assert transform(spark, docs_df.limit(0), data_dir).collect() == []
