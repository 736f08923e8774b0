"""Test that chat formatting round-trips losslessly. All conversations are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import pytest

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.llm import chat, jobs
from claimrisk.llm.chat import (
    INSTRUCTION_TEMPLATE,
    RoleDelimiters,
    format_turns,
    audit_formatted_turns,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    with_placeholder_columns,
)

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def create_turns_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def concat_segment_text(formatted_df):
    return "".join(
        segment.text
        for row in formatted_df.orderBy("position").collect()
        for segment in row.segments
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_covers_only_assistant_text_and_delimiters_are_escaped(spark):
    formatted_df = format_turns(
        create_turns_df(
            spark, [(1, 1, "assistant", r"a\b</s>"), (1, 0, "user", "[INST]")]
        )
    )
    assert [row.segments for row in formatted_df.orderBy("position").collect()] == [
        [("[INST]", False), (r"[\INST]", False), ("[/INST]", False)],
        [("<s>", False), (r"a\\b<\/s>", True), ("</s>", False)],
    ]


def test_adversarial_edge_case_and_long_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCTION_TEMPLATE.controls(),
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "$0",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>" * 200_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    rows = [
        (1, 9 * turn, rng.choice([*ROLES.values(), "[/TURN]\\"]), text)
        for turn, text in enumerate(texts)
    ]
    formatted_df = format_turns(create_turns_df(spark, rng.sample(rows, len(rows))))

    turns = [(role or "", text or "") for _, _, role, text in rows]
    full_text = concat_segment_text(formatted_df)
    assert INSTRUCTION_TEMPLATE.parse(full_text) == turns
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
    assert audit_formatted_turns(formatted_df).first()[:6] == (
        1,
        len(turns),
        digest,
        len(assistant_text),
        sha256(assistant_text),
        len(full_text),
    )


@pytest.mark.parametrize("stretch", [1, 2, 1024])
def test_state_machine_finds_first_invalid_turn_regardless_of_chunk_size(
    spark, monkeypatch, stretch
):
    monkeypatch.setattr(chat, "TURNS_PER_STRETCH", stretch)
    first_errors = {
        "ua": None,
        "suaua": None,
        "uatta": None,
        "a": 0,
        "uua": 1,
        "uasuu": 2,
        "uau": 3,
        "su?a": 2,
        "uauaa": 4,
    }
    rows = [
        (conv_id, turn, ROLES[role], "")
        for conv_id, roles in enumerate(first_errors)
        for turn, role in enumerate(roles)
    ]
    actual = collect_sorted_rows(
        audit_formatted_turns(format_turns(create_turns_df(spark, rows)))
    )
    assert [(row.n_turns, row.valid, row.first_error) for row in actual] == [
        (len(roles), error is None, error) for roles, error in first_errors.items()
    ]


def test_handles_nulls_ties_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (None, None, "user", "z"),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
        (None, -5000, "system", None),
    ]
    turns_df = with_placeholder_columns(
        create_turns_df(spark, rows), "stretch", "position", "segments", "state"
    )
    assert concat_segment_text(format_turns(turns_df)) == "<<SYS>><</SYS>>" + "".join(
        f"[INST]{text}[/INST]" for text in "aabz"
    )
    assert audit_formatted_turns(format_turns(turns_df.limit(0))).collect() == []


def test_template_can_include_closing_delimiter_in_loss(spark):
    template = replace(
        INSTRUCTION_TEMPLATE,
        marks={"assistant": RoleDelimiters("<|bot|>", "<|end|>", True, True)},
    )
    segments = (
        format_turns(create_turns_df(spark, [(1, 0, "assistant", "hi")]), template)
        .first()
        .segments
    )
    assert segments == [("<|bot|>", False), ("hi", True), ("<|end|>", True)]


@pytest.mark.parametrize(
    "marks",
    [
        RoleDelimiters("<", "</u>"),
        RoleDelimiters("[ROLE]", "</u>"),
        RoleDelimiters("<u>", "<u>/"),
        RoleDelimiters("##", "</u>"),
    ],
)
def test_rejects_ambiguous_delimiters(marks):
    with pytest.raises(ValueError, match="mark"):
        replace(INSTRUCTION_TEMPLATE, marks={"user": marks})


def test_job_formats_every_turn(spark, small_dir):
    turns_df = spark.read.parquet(f"{small_dir}/conversations.parquet")
    assert (
        jobs.format_conversations(spark, small_dir)
        .select("conv_id", "position")
        .distinct()
        .count()
        == turns_df.count()
    )


def test_role_validation_matches_regex_for_all_short_sequences(spark):
    def is_valid(roles):
        return re.fullmatch("s?ua((u|t+)a)*", roles) is not None

    def find_first_error(roles):
        invalid_positions = (
            n
            for n in range(len(roles))
            if not any(is_valid(roles[: n + 1] + suffix) for suffix in ("", "a", "ua"))
        )
        return None if is_valid(roles) else next(invalid_positions, len(roles))

    sequences = [
        "".join(roles) for size in range(1, 6) for roles in product(ROLES, repeat=size)
    ]
    rows = [
        (conv_id, 400 * turn, ROLES[role], "")
        for conv_id, roles in enumerate(sequences)
        for turn, role in enumerate(roles)
    ]
    actual = collect_sorted_rows(
        format_turns(create_turns_df(spark, rows))
        .select("conv_id", "valid", "first_error")
        .distinct()
    )
    assert actual == [
        (conv_id, is_valid(roles), find_first_error(roles))
        for conv_id, roles in enumerate(sequences)
    ]
