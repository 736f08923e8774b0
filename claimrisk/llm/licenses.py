"""Licence detection: match texts against a suffix automaton of templates and chain long matches into spans."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimrisk.llm.frames import with_struct_fields, apply_sharded_udf, cast_to_string
from claimrisk.llm.license_texts import TEMPLATES, LicenseTemplate
from claimrisk.llm.suffix_automaton import SuffixAutomaton
from claimrisk.llm.words import ALPHANUMERIC, lookup_indices, split_words

_FINDINGS_SCHEMA = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
    "score double, spans array<struct<label: string, first_word: bigint, stop_word: bigint, coverage: double>>"
)


class _Match(NamedTuple):
    """A word range ``[first, stop)`` of a text that matches ``covered`` template words, ending at ``template_stop``."""

    first: int
    stop: int
    template_stop: int
    covered: int


class LicenseScanner:
    """Finds licence ``templates`` in texts, tolerating filled-in names and changed words.

    A match must have at least ``min_match`` words or cover a whole template. Matches in the same order in both text and
    template, at most ``max_gap`` words apart, form a chain. A chain is reported if it covers at least ``min_coverage``
    of its template. Templates of up to ``exact_words`` words must match exactly, since a single changed word may
    indicate a different licence.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 30,
        min_coverage: float = 0.5,
        exact_words: int = 10,
    ):
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        if not templates or not words.counts().all():
            raise ValueError(
                "There must be a template, and each needs at least one word."
            )
        self._vocabulary, word_ids = words.numbered()
        sequences = [part.tolist() for part in np.split(word_ids, words.bounds[1:-1])]
        self._templates = templates
        self._lengths = words.counts().tolist()
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._shortest = min(min_match, *self._lengths)
        self._exact_words = exact_words
        self._automaton = automaton = SuffixAutomaton(sequences)

        # For each state, index its substrings' end positions in the longer templates and the templates they end with.
        self._ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        templates_by_final_state = defaultdict(list)
        for template_id, sequence in enumerate(sequences):
            match_stats = list(automaton.matching_statistics(sequence))
            templates_by_final_state[match_stats[-1][0]].append(template_id)
            for state, stop in match_stats if len(sequence) > exact_words else ():
                for suffix in automaton.suffix_states(state, min_match):
                    self._ends[suffix].append((template_id, stop))
        self._completed = [
            [
                template_id
                for suffix in automaton.suffix_states(state)
                for template_id in templates_by_final_state.get(suffix, ())
            ]
            for state in range(len(automaton.moves))
        ]

    def scan(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Scan each text for licences without a shuffle. Words are runs of letters, digits and non-ASCII characters.

        Adds the following columns, replacing any with the same name:

        - ``n_words``: the word count.
        - ``n_base``, ``base_labels``: the count and labels of base template matches.
        - ``first_word``, ``last_word``: the zero-based start positions of the first and last base template matches.
        - ``spans``: the detected licence spans.
        - ``labels``: the span and base labels, sorted and comma-separated.
        - ``score``: the highest span coverage. Both missing and inserted words reduce coverage.

        When spans mostly overlap, precedence goes to the most matched words, then the more complete template match,
        then label order. However, a span with gaps never suppresses the name of a different licence.

        A null or empty text has no words, no labels, a score of 0, and null ``first_word`` and ``last_word``. Runtime
        is linear in the text length. Duplicate rows get identical results, and empty input yields empty output.
        """
        return with_struct_fields(
            docs,
            apply_sharded_udf(
                self._scan_shard, _FINDINGS_SCHEMA, cast_to_string(text_column)
            ),
        )

    def _scan_shard(self, texts: pa.Array) -> dict:
        words = split_words(texts, ALPHANUMERIC)
        word_ids = lookup_indices(self._vocabulary, words.words)
        # An out-of-vocabulary word resets the automaton to its root, so runs too short to match can be skipped.
        run_ids = np.cumsum(word_ids < 0)
        candidate_indices = np.flatnonzero(
            np.bincount(run_ids, word_ids >= 0)[run_ids] >= self._shortest
        )
        bounds = np.searchsorted(candidate_indices, words.bounds).tolist()
        positions, word_ids = (
            candidate_indices - words.bounds[words.text_nos[candidate_indices]]
        ).tolist(), word_ids[candidate_indices].tolist()
        results = [
            self._findings(positions[start:stop], word_ids[start:stop])
            for start, stop in zip(bounds, bounds[1:])
        ]
        return {"n_words": words.counts()} | {
            name: [findings[name] for findings in results] for name in results[0]
        }

    def _findings(self, positions: list[int], word_ids: list[int]) -> dict:
        exact_matches, partial_matches = self._matches(positions, word_ids)
        base_matches = [
            (self._templates[template_id].label, match.first)
            for template_id, match in exact_matches
            if self._templates[template_id].base
        ]
        chains = [
            (template_id, chain)
            for template_id, matches in partial_matches.items()
            for chain in self._chains(matches)
        ]
        spans = self._winners(exact_matches + chains)
        base_labels = {label for label, _ in base_matches}
        starts = [start for _, start in base_matches]
        return {
            "n_base": len(base_matches),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base_labels)),
            "labels": ",".join(sorted(base_labels | {span[0] for span in spans})),
            "score": max((span[3] for span in spans), default=0.0),
            "spans": spans,
        }

    def _matches(
        self, positions: list[int], word_ids: list[int]
    ) -> tuple[list[tuple[int, _Match]], dict[int, list[_Match]]]:
        """Return exact template matches and, per template, right-maximal matches of at least ``min_match`` words."""
        exact_matches = []
        partial_matches = defaultdict(list)
        match_stats = [*self._automaton.matching_statistics(word_ids), (0, 0)]
        for position, (state, length), (_, next_length) in zip(
            positions, match_stats, match_stats[1:]
        ):
            if length < self._shortest:
                continue
            for template_id in self._completed[state]:
                if (template_length := self._lengths[template_id]) <= length:
                    exact_matches.append(
                        (
                            template_id,
                            _Match(
                                position + 1 - template_length,
                                position + 1,
                                template_length,
                                template_length,
                            ),
                        )
                    )
            if length >= max(self._min_match, next_length):
                for template_id, template_stop in self._ends.get(state, ()):
                    partial_matches[template_id].append(
                        _Match(
                            position + 1 - length, position + 1, template_stop, length
                        )
                    )
        return exact_matches, partial_matches

    def _chains(self, matches: list[_Match]) -> list[_Match]:
        """Return the chain covering the most words that ends at each match. Expects matches sorted by end position."""
        chains: list[_Match] = []
        for match in matches:
            best_chain = match
            template_start = match.template_stop - match.covered
            for chain in reversed(chains):
                if match.first - chain.stop > self._max_gap:
                    break
                new_words = min(
                    match.covered,
                    match.stop - chain.stop,
                    match.template_stop - chain.template_stop,
                )
                can_extend = (
                    new_words > 0
                    and template_start - chain.template_stop <= self._max_gap
                )
                if can_extend and chain.covered + new_words > best_chain.covered:
                    best_chain = match._replace(
                        first=chain.first, covered=chain.covered + new_words
                    )
            chains.append(best_chain)
        return chains

    def _winners(
        self, chains: list[tuple[int, _Match]]
    ) -> list[tuple[str, int, int, float]]:
        candidates = []
        for template_id, (start, stop, _, covered) in chains:
            if covered >= self._min_coverage * (
                template_length := self._lengths[template_id]
            ):
                coverage = covered / max(template_length, stop - start)
                candidates.append(
                    (
                        -covered,
                        template_length,
                        self._templates[template_id].label,
                        start,
                        stop,
                        coverage,
                    )
                )
        word_assignments = [None] * max((chain.stop for _, chain in chains), default=0)
        spans = []
        for _, template_length, label, start, stop, coverage in sorted(candidates):
            overlaps = [
                assignment for assignment in word_assignments[start:stop] if assignment
            ]
            if template_length <= self._exact_words:
                overlaps = [
                    (other_label, is_exact)
                    for other_label, is_exact in overlaps
                    if is_exact or other_label == label
                ]
            if 2 * len(overlaps) <= stop - start:
                word_assignments[start:stop] = [(label, coverage == 1)] * (stop - start)
                spans.append((label, start, stop, coverage))
        return sorted(spans, key=lambda span: span[1])
