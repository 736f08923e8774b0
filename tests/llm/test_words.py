"""Tests for the helpers shared by all text operators."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.llm.frames import (
    with_struct_fields,
    bounded_sample,
    iter_shards,
    remove_spans,
)
from claimrisk.llm.words import ALPHANUMERIC, NON_SPACE, split_words
from tests.helpers import evaluate_expression, collect_sorted_tuples
from tests.llm.texts import tokenize_words


@pytest.mark.parametrize("characters", [ALPHANUMERIC, NON_SPACE])
@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text("aZ9 ,\né")))
def test_split_words_matches_regex_tokenization(characters, texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:], characters)
    assert words.by_text().to_pylist() == [
        tokenize_words(text, characters) for text in texts
    ]
    for word, text_index, start, stop in zip(
        words.words.to_pylist(), words.text_nos, words.starts, words.stops
    ):
        assert texts[text_index].encode()[start:stop].lower() == word.encode()


def test_shards_cover_all_texts_without_splitting_any():
    texts = pa.array(["abc", None, "defg", "x" * 50, "", "y"])
    assert list(iter_shards(texts, 5)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(iter_shards(texts[:0])) == []


def test_struct_fields_replace_only_columns_with_matching_names(spark):
    df = spark.sql("SELECT 1 AS Score, 2 AS _result, 3 AS `a.b`")
    assert with_struct_fields(
        df, "named_struct('score', Score + 8)"
    ).first().asDict() == {"_result": 2, "a.b": 3, "score": 9}


def test_remove_spans_uses_byte_offsets(spark):
    spans = "array(named_struct('start', 0, 'stop', 2), named_struct('start', 4, 'stop', 5))"
    assert evaluate_expression(
        spark, remove_spans("x", spans), ["äöxü", "abcde", None]
    ) == ["öü", "cd", None]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id % 5000 AS n")
    sample = collect_sorted_tuples(bounded_sample(df, 100))
    assert len(set(sample)) == 100 and sample == collect_sorted_tuples(
        bounded_sample(df.repartition(3), 100)
    )
    assert bounded_sample(df, 6000).count() == 5000
