"""Byte-pair encoding (BPE) as a finite-state transducer that reads each byte once, without backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged when re-encoded in
isolation (Berglund, Martens and van der Merwe, 2024). Validating a candidate tokenization therefore only requires
checking adjacent tokens. The transducer tracks all hypotheses in parallel and emits their common token prefix.
"""

import marshal
import math
from collections.abc import Mapping
from os.path import commonprefix
from struct import pack

# A candidate tokenization: the completed tokens not yet emitted, and the bytes of the current partial token.
Hypothesis = tuple[tuple[int, ...], bytes]

_START_STATE = 0


def compile_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each multi-byte token to the pair of tokens that forms it when merges are applied in rank order."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            min_rank, i = min(
                (ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if min_rank > rank:
                raise ValueError(
                    f"The token {token!r} cannot be made by merging tokens of lower rank."
                )
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges[rank] = (ranks[parts[0]], ranks[parts[1]])
    return merges


class Transducer(dict):
    """Maps a piece of text to its token ids, packed as little-endian unsigned 32-bit integers.

    A state is a set of active hypotheses. States and transitions are built lazily, and encoded pieces are cached.
    The caches are cleared at ``capacity`` transitions and half as many pieces respectively, which bounds memory
    without affecting results. The delay between reading a token's last byte and emitting it is bounded by the
    vocabulary, regardless of the input text.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: Mapping[int, tuple[int, int]],
        capacity: int = 400_000,
    ):
        super().__init__()
        self._ranks = ranks
        self._parts = merges
        self._merged = {parts: token for token, parts in merges.items()}
        self._unfinished = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._capacity = capacity
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._forget_states()

    def __missing__(self, piece: str) -> bytes:
        transitions = self._transitions
        state = _START_STATE
        emitted = []
        for byte in piece.encode():
            state, tokens = transitions.get(state << 8 | byte) or self._add_transition(
                state, byte
            )
            emitted.append(tokens)
        emitted.append(self._final_outputs[state])
        ids = b"".join(emitted)
        if len(self) >= self._capacity // 2:
            self.clear()
        # Cache only short pieces: long ones rarely repeat and would make the entry size unbounded.
        if len(piece) <= 32:
            self[piece] = ids
        return ids

    def _forget_states(self) -> None:
        self._transitions.clear()
        self._states: dict[bytes, int] = {}
        self._guesses: list[bytes] = []
        self._final_outputs: list[bytes] = []
        self._state_of((((), b""),))

    def _state_of(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Get or create the state id. The last hypothesis has no partial token and gives the output at end of input."""
        # Serialized states use a fifth of the memory. Marshal version 2 encodes equal values identically.
        serialized = marshal.dumps(hypotheses, 2)
        state = self._states.setdefault(serialized, len(self._guesses))
        if state == len(self._guesses):
            self._guesses.append(serialized)
            self._final_outputs.append(_pack_tokens(hypotheses[-1][0]))
        return state

    def _add_transition(self, state: int, byte: int) -> tuple[int, bytes]:
        hypotheses = marshal.loads(self._guesses[state])
        if len(self._transitions) >= self._capacity:
            self._forget_states()
            state = self._state_of(hypotheses)

        active = []
        completed = None
        symbol = bytes([byte])
        for tokens, partial in hypotheses:
            partial += symbol
            if partial in self._unfinished:
                active.append((tokens, partial))
            if completed is None and (token := self._ranks.get(partial)) is not None:
                if not tokens or self._stay_apart(tokens[-1], token):
                    completed = (*tokens, token)
        active.append((completed, b""))

        shared_prefix = commonprefix([tokens for tokens, _ in active])
        next_state = self._state_of(
            tuple(
                [(tokens[len(shared_prefix) :], partial) for tokens, partial in active]
            )
        )
        transition = self._transitions[state << 8 | byte] = (
            next_state,
            _pack_tokens(shared_prefix),
        )
        return transition

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE preserves the boundary between two adjacent tokens.

        Undoes the merges next to the boundary in reverse order, checking whether a merge across it would have taken
        priority. Ties in rank go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            left_parts = self._parts.get(left)
            right_parts = self._parts.get(right)
            if left_parts and (not right_parts or left > right):
                rank_limit, left = left, left_parts[1]
            elif right_parts:
                rank_limit, right = right + 1, right_parts[0]
            else:
                return True
        return False


def _pack_tokens(tokens: tuple[int, ...]) -> bytes:
    return pack(f"<{len(tokens)}I", *tokens)
