"""Chat formatting: validate turn order with a role state machine, and render turns as text with a loss mask."""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimrisk.functions.sql import (
    aggregate,
    with_columns,
    literal,
    literal_list,
    project,
)
from claimrisk.llm.frames import cast_to_string

# Conversations are split into buckets (the `stretch` column) of this many turn numbers, so that a very long
# conversation does not end up in a single task.
TURNS_PER_STRETCH = 1024


class RoleDelimiters(NamedTuple):
    """The delimiters around a role's turn, and whether the text and closing delimiter count towards the loss."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters used to render turns, and the allowed role transitions.

    The state is the previous turn's role, or None at the start. ``transitions`` lists the roles allowed in each state,
    and a conversation must end in one of ``final_roles``. A role missing from ``marks`` is rendered by name between
    the first two delimiters of ``other_marks``, followed by its text and the third delimiter.

    Text is escaped by inserting a backslash after every backslash and after the first character of every delimiter.
    This prevents turn injection and is fully reversible.
    """

    marks: Mapping[str, RoleDelimiters]
    other_marks: tuple[str, str, str]
    transitions: Mapping[str | None, Sequence[str]]
    final_roles: Sequence[str]

    def __post_init__(self) -> None:
        delimiters = self.controls()
        openings = [
            self.other_marks[0],
            *(delims.opening for delims in self.marks.values()),
        ]
        suffixes = [
            delimiter[start:]
            for delimiter in delimiters
            for start in range(1, len(delimiter))
        ]
        if any(len(delimiter) < 2 or "\\" in delimiter for delimiter in delimiters):
            raise ValueError("A mark needs two characters or more, and no backslash.")
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening mark of its own.")
        if any(
            delimiter != other and delimiter in other
            for delimiter in delimiters
            for other in delimiters
        ):
            raise ValueError("No mark may contain another.")
        if any(
            delimiter.startswith(suffix)
            for delimiter in delimiters
            for suffix in suffixes
        ):
            raise ValueError(
                "No mark may begin as one ends, or the end of a text could complete a mark."
            )

    def controls(self) -> list[str]:
        """Return all distinct delimiters, sorted."""
        return sorted(
            {
                *self.other_marks,
                *(
                    delimiter
                    for delims in self.marks.values()
                    for delimiter in delims[:2]
                ),
            }
        )

    def escaped(self, text: str) -> str:
        """Return SQL that escapes the expression ``text``."""
        pattern = rf"(?s)\\|(?={self._any_control()})."
        return rf"regexp_replace({text}, {literal(pattern)}, r'$0\\')"

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into a (role, text) pair per turn."""
        roles = {delims.opening: role for role, delims in self.marks.items()}
        parts = re.split(f"({self._any_control()})", formatted)
        turns, role_name = [], ""
        for delimiter, text in zip(parts[1::2], map(unescape, parts[2::2])):
            if delimiter == self.other_marks[0]:
                role_name = text
            elif delimiter in roles or delimiter == self.other_marks[1]:
                turns.append((roles.get(delimiter, role_name), text))
        return turns

    def _any_control(self) -> str:
        return "|".join(map(re.escape, self.controls()))


def unescape(text: str) -> str:
    """Undo ``ChatTemplate.escaped``."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCTION_TEMPLATE = ChatTemplate(
    marks={
        "system": RoleDelimiters("<<SYS>>", "<</SYS>>"),
        "user": RoleDelimiters("[INST]", "[/INST]"),
        "assistant": RoleDelimiters("<s>", "</s>", loss=True),
        "tool": RoleDelimiters("[TOOL_RESULTS]", "[/TOOL_RESULTS]"),
    },
    other_marks=("[ROLE]", "[TURN]", "[/TURN]"),
    transitions={
        None: ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["assistant", "tool"],
    },
    final_roles=["assistant"],
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Apply ``template`` to rows of ``conv_id``, ``turn``, ``role`` and ``text``, using only built-in functions.

    Returns one row per turn: ``conv_id``, its zero-based ``position``, and ``segments``, an array of ``text`` and
    ``loss`` structs. Each row also has its conversation's validation result: ``valid``, and ``first_error``, which is
    the position of the first turn with an invalid transition, or the number of turns if the conversation does not end
    in a final role. Invalid conversations are still formatted.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last. Ties are broken by role and then text, and duplicate rows count as separate turns. Texts are never
    truncated, and conversations are never collected in memory. Other columns are ignored. Empty input gives empty
    output.
    """
    bucketed_turns = project(
        turns,
        turn="bigint(turn)",
        stretch=f"named_struct('conv_id', conv_id, 'number', bigint(turn) DIV {TURNS_PER_STRETCH})",
        role=f"coalesce({cast_to_string('role')}, '')",
        text=f"coalesce({cast_to_string('text')}, '')",
    )
    bucket_row_number = (
        "row_number() OVER (PARTITION BY stretch ORDER BY turn NULLS LAST, role, text)"
    )
    return project(
        bucketed_turns.join(
            _validate_role_order(bucketed_turns.drop("text"), template), "stretch"
        ),
        conv_id="stretch.conv_id",
        position=f"turns_before + {bucket_row_number} - 1",
        segments=_segments_sql(template),
        valid="first_error IS NULL",
        first_error="first_error",
    )


def _validate_role_order(roles: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate role transitions within each bucket, and then across bucket boundaries."""
    over_bucket = "OVER (PARTITION BY stretch ORDER BY turn NULLS LAST, role)"
    buckets = aggregate(
        with_columns(
            roles,
            place=f"row_number() {over_bucket} - 1",
            state=f"lag(role) {over_bucket}",
        ),
        ["stretch"],
        n_turns="count(*)",
        first_role="min_by(role, place)",
        last_role="max_by(role, place)",
        refused=f"min(place) FILTER (WHERE place > 0 AND NOT {_transition_allowed_sql(template, 'role')})",
    )
    conv_spec = "PARTITION BY stretch.conv_id ORDER BY stretch.number NULLS LAST"
    over_conv = (
        f"OVER ({conv_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    buckets_with_offsets = with_columns(
        buckets,
        turns_before=f"sum(n_turns) OVER ({conv_spec}) - n_turns",
        state=f"lag(last_role) OVER ({conv_spec})",
    )
    first_invalid = f"min(turns_before + if({_transition_allowed_sql(template, 'first_role')}, refused, 0)) {over_conv}"
    has_valid_end = (
        f"last(last_role) {over_conv} IN ({literal_list(template.final_roles)})"
    )
    first_error = f"coalesce({first_invalid}, if({has_valid_end}, NULL, sum(n_turns) {over_conv}))"
    return project(
        buckets_with_offsets, "stretch", "turns_before", first_error=first_error
    )


def _transition_allowed_sql(template: ChatTemplate, role: str) -> str:
    conditions = [
        f"state <=> {'NULL' if state is None else literal(state)} AND {role} = {literal(next_role)}"
        for state, next_roles in template.transitions.items()
        for next_role in next_roles
    ]
    return f"({' OR '.join(conditions) or 'false'})"


def _segments_sql(template: ChatTemplate) -> str:
    def array_sql(*segments: tuple[str, bool]) -> str:
        return (
            "array("
            + ", ".join(
                f"named_struct('text', {text}, 'loss', {loss})"
                for text, loss in segments
            )
            + ")"
        )

    text = template.escaped("text")
    cases = [
        f"WHEN {literal(role)} THEN "
        + array_sql(
            (literal(delims.opening), False),
            (text, delims.loss),
            (literal(delims.closing), delims.loss_on_closing),
        )
        for role, delims in template.marks.items()
    ]
    role_prefix, role_suffix, closing = map(literal, template.other_marks)
    opening = f"{role_prefix} || {template.escaped('role')} || {role_suffix}"
    fallback = array_sql((opening, False), (text, False), (closing, False))
    return f"CASE role {' '.join(cases)} ELSE {fallback} END"


def audit_formatted_turns(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Audit the output of ``format_turns`` by parsing its segments. Returns one row per conversation:

    - ``n_turns`` and ``turns_sha256``, which hashes role, line feed, text, line feed for each parsed turn;
    - ``loss_chars`` and ``loss_sha256``, computed over all unescaped text that counts towards the loss;
    - ``formatted_chars``, ``valid`` and ``first_error``.

    Digests must be computed sequentially, so each conversation streams through one task, a batch of turns at a time.
    """
    schema = StructType.fromDDL(
        f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint, valid boolean, first_error bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        audits = (
            _audit_conversation(conv_turns, template)
            for _, conv_turns in groupby(turns, itemgetter("conv_id"))
        )
        for audit_batch in batched(audits, 4096):
            yield pa.RecordBatch.from_pylist(audit_batch, arrow_schema)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(audit_partition, schema)
    )


def _audit_conversation(turns: Iterator[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    audit = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for turn in turns:
        formatted_text = "".join(segment["text"] for segment in turn["segments"])
        loss_text = "".join(
            unescape(segment["text"]) for segment in turn["segments"] if segment["loss"]
        )
        for role, text in template.parse(formatted_text):
            turns_hash.update(f"{role}\n{text}\n".encode())
            audit["n_turns"] += 1
        loss_hash.update(loss_text.encode())
        audit["loss_chars"] += len(loss_text)
        audit["formatted_chars"] += len(formatted_text)
        audit |= {name: turn[name] for name in ("conv_id", "valid", "first_error")}
    return audit | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
