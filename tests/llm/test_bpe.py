"""Test the BPE transducer against tiktoken and verify lossless encode/decode round trips."""

import base64
import hashlib
import os
import random
import struct
import sys

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.llm import jobs
from claimrisk.llm.bpe import SPLIT_PATTERN
from claimrisk.llm.transducer import Transducer, compile_merges
from claimrisk.llm.utf8 import Utf8StreamDecoder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_rows,
    generate_text,
    with_placeholder_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE), "rb") as file:
        return {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.load_tokenizer(spark)


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("capacity", [7, 100_000])
def test_transducer_matches_tiktoken_regardless_of_cache_capacity(ranks, capacity):
    transducer = Transducer(ranks, compile_merges(ranks), capacity)
    encode = make_tiktoken_encoder(ranks, "(?s).+")
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in ranks]
    for _ in range(1500):
        alphabet = rng.choice([tokens, tokens, "ab", "-=.", "0 1", "ÃÂé漢"])
        piece = "".join(rng.choices(alphabet, k=rng.randint(1, 12)))
        assert transducer[piece] == pack_token_ids(encode(piece))
    for char in "a-0.\n":
        assert all(
            transducer[char * length] == pack_token_ids(encode(char * length))
            for length in range(1, 140, 3)
        )


def test_compile_merges_rejects_invalid_vocabulary():
    with pytest.raises(ValueError, match="256 bytes"):
        compile_merges({b"a": 0})
    with pytest.raises(ValueError, match="cannot be made"):
        compile_merges(BYTE_RANKS | {b"abc": 256})


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xff"),
            max_size=5,
        ).map(bytes)
    )
)
def test_stream_decoder_matches_builtin_decode(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "a€".encode()] == ["a", "", "", "€"]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, ranks, tokenizer
):
    all_scripts = "'s ".join(
        chr(code)
        for code in range(0, sys.maxunicode // 4, 7)
        if not 0xD800 <= code < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>  I'LL\n\n  12 ",
        all_scripts,
        generate_text(1, 50_000),
        "漢" * 9000,
    ]
    for text, row in zip(
        texts,
        collect_sorted_rows(
            tokenizer.decode(tokenizer.encode(create_documents_df(spark, texts)))
        ),
        strict=True,
    ):
        assert row.token_ids == make_tiktoken_encoder(ranks)(text or "")
        assert row.decoded_text == (text or "")


def test_invalid_token_ids_decode_to_replacement_characters(spark, ranks, tokenizer):
    letter_id = ranks[b"a"]
    lead_byte_id = ranks[b"\xe2"]
    rows = [
        (0, None),
        (1, []),
        (2, [letter_id, None, -5, 10**6]),
        (3, [lead_byte_id, letter_id, lead_byte_id]),
    ]
    decoded = collect_sorted_rows(
        tokenizer.decode(
            create_small_dataframe(spark, rows, "id int, token_ids array<int>")
        )
    )
    assert [row.decoded_text for row in decoded] == [
        "",
        "",
        f"a{REPLACEMENT_CHAR * 3}",
        f"{REPLACEMENT_CHAR}a{REPLACEMENT_CHAR}",
    ]


def test_handles_duplicates_column_collisions_and_empty_input(spark, tokenizer):
    docs_df = with_placeholder_columns(
        create_documents_df(spark, ["Hello world"] * 2, [None, None]),
        "token_ids",
        "N_TOKENS",
        "_result",
    )
    first, second = tokenizer.fingerprint(tokenizer.encode(docs_df)).collect()
    assert first == second and (first.n_tokens, first["_result"]) == (2, "mine")
    assert tokenizer.decode(tokenizer.encode(docs_df.limit(0))).collect() == []


def test_job_hashes_token_ids_and_decoded_text(spark, ranks, small_dir):
    encode = make_tiktoken_encoder(ranks)
    expected = [
        (
            row.doc_id,
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(row.text.encode()).hexdigest(),
        )
        for row in collect_sorted_rows(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
        for ids in [encode(row.text)]
    ]
    assert collect_sorted_rows(jobs.tokenize_documents(spark, small_dir)) == expected
